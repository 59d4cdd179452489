"""File utilities for any Hadoop-compatible file system, resolved from the path."""

import re
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literally(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec, defaulting to zstd for its high compression ratio."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def get_total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_file_size(spark: SparkSession, path: str) -> int | None:
    """Return the size in bytes of the file at ``path`` (no glob expansion), or None if there is no such file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else None


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's children, or an empty list if the folder does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the full path for each name from ``list_child_names``."""
    return [f"{folder}/{name}" for name in list_child_names(spark, folder)]


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read the first ``num_bytes`` bytes of a file, decompressing it if its extension matches a codec."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    )
    with closing(fs.open(hadoop_path)) as stream:
        codec = codec_factory.getCodec(hadoop_path)
        return bytes(
            (codec.createInputStream(stream) if codec else stream).readNBytes(num_bytes)
        )


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file; fails if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


class OwnedFolder:
    """A uniquely named folder created by this process. The process never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._spark = spark
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)

    def hand_over(self, folder: str) -> None:
        """Move Spark's part files into ``folder``, then delete this folder and its remaining contents."""
        for name in list_child_names(self._spark, self.path):
            if name.startswith("part-"):
                src_path, dst_path = (
                    _get_fs_and_path(self._spark, f"{parent}/{name}")[1]
                    for parent in (self.path, folder)
                )
                if not self._system.rename(src_path, dst_path):
                    raise OSError(f"{name} cannot be moved into {folder}.")
        self.remove()

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)
