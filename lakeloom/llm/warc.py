"""Archive web pages as dictionary-compressed WARC files, and read them back.

Records are compressed individually to allow random access by offset. To still exploit redundancy
across pages, they share a Zstandard dictionary stored at the start of every archive.

Tasks stream archives through ``pyarrow.fs``. Each task attempt writes uniquely named files, and only
files listed in the folder's index, which Spark commits, are part of the output. An executor failure
therefore cannot drop or duplicate records.
"""

from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakeloom.llm.batches import CHUNK_BYTES, byte_lengths, chunk_by_size
from lakeloom.llm.tables import unique_column_name, sparse_lookup
from lakeloom.llm.warc_format import (
    build_dictionary_frame,
    build_warcinfo_record,
    build_page_record,
    read_pages,
    build_record_compressor,
    train_dictionary,
)
from lakeloom.operators.joins import lookup
from lakeloom.storage.scratch import materialize

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
    }
)

# A dictionary only helps at the start of a record; after that, back-references within the record work better.
_SAMPLE_BYTES = 16 << 10


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of ``folder``, resolved using Spark's Hadoop configuration."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toUri()
        .toASCIIString()
    )


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original``: the id and url of the page storing a duplicate payload, or null if a page stores its own."""
    page_key = F.struct("page_id", "url")
    pages = pages.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    originals = (
        pages.where(F.length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.max(page_key).alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    joined = sparse_lookup(
        pages, materialize(originals.drop("copies"), "originals"), ["digest"]
    )
    original_ref = F.when(F.col("original") != page_key, F.col("original"))
    return joined.select("page_id", "url", "payload", original_ref.alias("original"))


def _sample_pages(pages: DataFrame, max_pages: int) -> list[dict]:
    """Randomly sample up to ``max_pages`` pages, truncating each payload to ``_SAMPLE_BYTES``."""
    sampled = pages.sample(fraction=min(1.0, max_pages / max(pages.count(), 1)), seed=0)
    truncated = sampled.withColumn("payload", F.substring("payload", 1, _SAMPLE_BYTES))
    return [
        row.asDict()
        for row in truncated.orderBy(F.xxhash64("page_id", "url")).take(max_pages)
    ]


def _write(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    dictionary: bytes,
    date: str,
    level: int,
    archive_bytes: int,
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    compressor = build_record_compressor(dictionary, level)
    pages = chain.from_iterable(
        batch[chunk].to_pylist()
        for batch in batches
        for chunk in chunk_by_size(byte_lengths(batch["payload"]))
    )
    for first_page in pages:
        file_name = f"{uuid4().hex}.warc.zst"
        index_entries = []
        fs.create_dir(path)
        with fs.open_output_stream(
            f"{path}/{file_name}", compression=None, buffer_size=CHUNK_BYTES
        ) as archive:
            offset = archive.write(
                build_dictionary_frame(dictionary)
                + compressor.compress(build_warcinfo_record(file_name, date))
            )
            for page in chain([first_page], pages):
                length = archive.write(
                    compressor.compress(build_page_record(date, **page))
                )
                index_entries.append(
                    (page["page_id"], page["url"], file_name, offset, length)
                )
                offset += length
                if offset >= archive_bytes:
                    break
        yield pa.record_batch(list(map(list, zip(*index_entries))), _INDEX_SCHEMA)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    dictionary_bytes: int = 110 << 10,
    dictionary_records: int = 2000,
    level: int = 3,
    archive_bytes: int = 128 << 20,
) -> DataFrame:
    """Write one WARC record per ``(page_id, url, html)`` row to a folder with no existing archives.

    The payload is the UTF-8 encoded html, or empty if the html is null. Null ids and null or empty urls
    are read back as null; characters not allowed in a URI are percent-encoded. Duplicate rows produce
    duplicate records. Other columns are ignored. Empty input produces an empty index and no archives.

    Args:
        fetched_at: timestamp written to each record. Defaults to the current time.
        min_revisit_bytes: payloads of at least this size are deduplicated and stored with the page that
            has the highest id (ties broken by url). Other pages with that payload get revisit records.
        dictionary_records: maximum number of records used to train the dictionary.
        archive_bytes: size at which the writer rolls over to a new archive.

    Returns:
        The index ``(page_id, url, archive, offset, length)``, which locates each record's frame.
    """
    spark = pages.sparkSession
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )

    samples = [
        build_warcinfo_record("", date),
        *(
            build_page_record(date, **page)
            for page in _sample_pages(pages, dictionary_records)
        ),
    ]
    write_partition = partial(
        _write,
        folder=_qualify_path(spark, folder),
        dictionary=train_dictionary(samples, dictionary_bytes, level),
        date=date,
        level=level,
        archive_bytes=archive_bytes,
    )
    index = _with_originals(pages, min_revisit_bytes).mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    index.write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of a folder written by ``write_archives``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def _read(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        pages, buffered_bytes, record_count = [], 0, 0
        with fs.open_input_stream(
            f"{path}/{entry['archive']}", compression=None
        ) as archive:
            for record_count, page in enumerate(read_pages(archive), 1):
                pages.append(page)
                buffered_bytes += len(page["record_id"]) + len(page["payload"] or b"")
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(pages, _RECORDS_SCHEMA)
                    pages, buffered_bytes = [], 0
        if record_count != entry["count"]:
            raise ValueError(
                f"{entry['archive']} holds {record_count} of its {entry['count']} records."
            )
        yield pa.RecordBatch.from_pylist(pages, _RECORDS_SCHEMA)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read one ``(record_id, record_type, refers_to_record, page_id, url, payload)`` row per archived page.

    Revisit records have a null payload; see ``resolve_revisits``. A corrupt or truncated archive fails the job.
    """
    archives = read_index(spark, folder).groupBy("archive").count()
    # Each row represents a whole file, so base the partition count on the number of files, not the data size.
    partitioned = archives.repartition(max(archives.count(), 1))
    return partitioned.mapInArrow(
        partial(_read, folder=_qualify_path(spark, folder)),
        from_arrow_schema(_RECORDS_SCHEMA),
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from the referenced response, and add that response's page id as ``refers_to``.

    The input is materialized, so reduce payloads to the data you need before calling this.
    """
    records = materialize(records, "records")
    response_col = unique_column_name(records, "response")
    is_revisit = F.col("record_type") == "revisit"
    responses = records.where(~is_revisit)
    revisits = records.where(is_revisit)
    referenced_responses = (
        responses.select(
            F.col("record_id").alias("refers_to_record"),
            F.struct("page_id", *columns).alias(response_col),
        )
        .join(
            revisits.select("refers_to_record").distinct(),
            "refers_to_record",
            "left_semi",
        )
        .dropDuplicates(["refers_to_record"])
    )
    updates = {name: F.col(response_col)[name] for name in columns} | {
        "refers_to": F.col(response_col)["page_id"]
    }
    resolved = (
        lookup(revisits, referenced_responses, ["refers_to_record"])
        .withColumns(updates)
        .drop(response_col)
    )
    return responses.withColumn("refers_to", F.lit(None).cast("long")).unionByName(
        resolved
    )
