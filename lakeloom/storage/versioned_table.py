"""A versioned Parquet dataset with atomic commits, without a transactional table format."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeloom.concurrency import run_concurrently
from lakeloom.frames import create_empty_df, null_safe_join_condition, union_all
from lakeloom.operators.key_filter import narrow, split_by_key_filter
from lakeloom.storage import files
from lakeloom.storage.views import parquet_relation, publish_view

_FULL, _CHANGES = "full", "changes"
# A compacted version's folder name sorts after those of the deltas it replaces.
_VERSION_FOLDER_PATTERN = re.compile(
    rf"v(\d+)-({_CHANGES}|folded(\d+)|{_FULL})-[0-9a-f]+"
)
_SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class Version:
    """A single write covering versions ``first`` through ``number``; ``first`` is None for a full snapshot."""

    number: int
    first: int | None
    path: str


@dataclass(frozen=True)
class VersionedTable:
    """A table where each write goes to a new folder and is committed by a ``_SUCCESS`` marker.

    An interrupted job therefore leaves the previous state readable, and a write can read from the
    table it replaces. The current state is the latest full snapshot plus subsequent deltas.
    Concurrent writers are not supported.

    Attributes:
        keys: the primary key columns, compared with null-safe equality. Required only
            for ``upsert``.
        max_changes: the maximum number of live versions before the newer ones are compacted into one.
        groups: SQL expressions that group rows for ``replace_groups``; an alternative to ``keys``.
        cluster_by: columns to sort by on write, so that filters on them can skip files.
        view: the name of a catalog view that exposes the current rows to any SQL reader.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str] = ()
    max_changes: int = 16
    groups: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    view: str | None = None

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the state prior to version ``before``. Empty until the first write.

        Args:
            near: an incoming batch to be merged, with some or all key columns. Stored rows with no
                matching key may be pruned, so the merge avoids shuffling the whole table.
        """
        return self._combine(self._live_versions(before), near)

    def read_with_replaced(self) -> DataFrame:
        """Return all rows in the files that ``read`` scans, including those superseded by later deltas."""
        return self._scan(self._live_versions())

    def written_in(self, version: int) -> DataFrame:
        """Return the rows written by a single ``append``, ``upsert`` or ``replace_groups``."""
        attempts = [v for v in self._attempts() if v.number == v.first == version]
        return self._scan([v for v in attempts if self._is_complete(v)][-1:])

    def latest_version(self) -> int:
        """Return the latest committed version number (0-based), or -1 if there is none."""
        return next(
            (v.number for v in reversed(self._attempts()) if self._is_complete(v)), -1
        )

    def overwrite(self, df: DataFrame, version: int | None = None) -> bool:
        """Overwrite the entire table. See ``append`` for ``version`` and the return value."""
        if (version_no := self._unwritten(version)) is not None:
            self.commit(self._write(df, version_no, first=None))
        return version_no is not None

    def stage(self, df: DataFrame) -> Version:
        """Stage an ``overwrite``: write a full snapshot that stays invisible to readers until ``commit``."""
        return self._write(df, self.latest_version() + 1, first=None)

    def commit(self, version: Version) -> None:
        """Commit a written version, making it visible to readers."""
        files.touch(self.spark, f"{version.path}/{_SUCCESS_MARKER}")
        self.publish()

    def append(self, df: DataFrame, version: int | None = None) -> bool:
        """Append rows. If ``version`` is already committed, skip the write and return False."""
        return (
            self.replace_groups(df.limit(0), df, version)
            if self.groups
            else self._change(df, None, version)
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> bool:
        """Upsert ``df``, which must have one row per key, replacing stored rows with matching keys.

        Only ``df`` is written, so the cost scales with the change rather than the table size. See
        ``append`` for ``version`` and the return value.
        """
        if not self.keys:
            raise ValueError(f"The table in {self.folder} has no keys to upsert by.")
        return self._change(df, None, version)

    def replace_groups(
        self, deletes_df: DataFrame, df: DataFrame, version: int | None = None
    ) -> bool:
        """Atomically delete all stored rows in the groups present in ``deletes_df`` and insert ``df``.

        Only ``df`` and the group tombstones are written. See ``append`` for ``version`` and the return value.
        """
        if not self.groups:
            raise ValueError(f"The table in {self.folder} has no groups to replace.")
        return self._change(
            df,
            self._with_groups(deletes_df).select(*self._group_names).distinct(),
            version,
        )

    def compact(self) -> None:
        """Compact all live versions into one full snapshot to make reads cheaper."""
        if len(live_versions := self._live_versions()) > 1:
            self._fold(live_versions, first=None)

    def publish(self) -> None:
        """Refresh ``view``, if configured, to expose the current rows."""
        if self.view:
            publish_view(
                self.spark,
                self.view,
                self.folder,
                self.schema,
                self._as_sql(self._live_versions()),
            )

    def unused_folders(self, idle: bool = False) -> list[str]:
        """List folders that no reader needs: aborted writes and versions superseded before the latest write.

        Unless the table is ``idle``, this excludes writes that may be in progress and the state before
        the latest write, which active readers or a stream replaying its last batch may need. This method
        deletes nothing; cleanup is left to the storage retention policy.
        """
        latest = self.latest_version()
        retained_versions = {
            *self._live_versions(),
            *([] if idle else self._live_versions(before=latest)),
        }
        return [
            v.path
            for v in self._attempts()
            if (idle or v.number < latest) and v not in retained_versions
        ]

    @property
    def _group_names(self) -> list[str]:
        return [f"_group_{index}" for index in range(len(self.groups))]

    def _with_groups(self, df: DataFrame) -> DataFrame:
        return df.withColumns(dict(zip(self._group_names, map(F.expr, self.groups))))

    def _unwritten(self, version: int | None) -> int | None:
        """Return the version number for a new write, or None if the table is already at or past ``version``."""
        latest = self.latest_version()
        return latest + 1 if version is None else version if version > latest else None

    def _change(
        self, df: DataFrame, tombstones_df: DataFrame | None, version: int | None
    ) -> bool:
        if (version_no := self._unwritten(version)) is not None:
            if tombstones_df is not None:
                tombstones_df = tombstones_df.withColumn(
                    "_retired_in", F.lit(version_no).cast("long")
                )
            self.commit(self._write(df, version_no, version_no, tombstones_df))
        if len(live_versions := self._live_versions()) > self.max_changes:
            # To limit write amplification, compact a version only together with at least as much newer data.
            sizes = [files.get_total_size(self.spark, v.path) for v in live_versions]
            start = next(
                (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
                len(live_versions) - 2,
            )
            self._fold(
                live_versions[start:], live_versions[start].first if start else None
            )
        return version_no is not None

    def _fold(self, versions: list[Version], first: int | None) -> None:
        compacted_df = self._combine(versions).hint("rebalance", *self.cluster_by)
        tombstones_df = (
            self._retired(versions) if self.groups and first is not None else None
        )
        self.commit(
            self._write(compacted_df, versions[-1].number, first, tombstones_df)
        )

    def _write(
        self,
        df: DataFrame,
        version_no: int,
        first: int | None,
        tombstones_df: DataFrame | None = None,
    ) -> Version:
        kind = (
            _FULL
            if first is None
            else _CHANGES if first == version_no else f"folded{first}"
        )
        version = Version(
            version_no, first, f"{self.folder}/v{version_no:010d}-{kind}-{uuid4().hex}"
        )
        df = df.to(self.schema)
        outputs = {
            self._rows_path(version): (
                df.sortWithinPartitions(*self.cluster_by) if self.cluster_by else df
            )
        }
        if tombstones_df is not None:
            outputs[f"{version.path}/retired"] = tombstones_df
        committer_options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
        }
        options = {
            "compression": files.get_parquet_codec(self.spark),
            **committer_options,
        }
        run_concurrently(
            self.spark,
            [
                partial(output_df.write.options(**options).parquet, path)
                for path, output_df in outputs.items()
            ],
        )
        return version

    def _combine(
        self, versions: list[Version], near: DataFrame | None = None
    ) -> DataFrame:
        """Merge consecutive versions, dropping rows superseded by a later version."""
        if len(versions) < 2 or not (self.keys or self.groups):
            return self._narrowed(self._scan(versions), near)

        version_col = F.col("_version")
        version_dfs = (
            self._scan([v]).withColumn("_version", F.lit(v.number)) for v in versions
        )
        stored_df = self._narrowed(union_all(version_dfs), near)
        is_latest = version_col == versions[-1].number
        if self.groups:
            join_keys = self._group_names
            keyed_df = self._with_groups(stored_df)
            tombstones_df = self._retired(versions[1:])
        else:
            join_keys, keyed_df = self.keys, stored_df
            changes_df = stored_df.where(version_col > versions[0].number)
            tombstones_df = changes_df.groupBy(*join_keys).agg(
                F.max(version_col).alias("_retired_in")
            )
        candidates_df, unaffected_df = split_by_key_filter(
            keyed_df.where(~is_latest), tombstones_df, join_keys
        )
        is_superseded = null_safe_join_condition("older", "retired", join_keys) & (
            version_col < F.col("_retired_in")
        )
        retained_df = candidates_df.alias("older").join(
            tombstones_df.alias("retired"), is_superseded, "left_anti"
        )
        return union_all(
            df.select(*self.schema.names)
            for df in (retained_df, unaffected_df, stored_df.where(is_latest))
        )

    def _as_sql(self, versions: list[Version]) -> list[str]:
        """Build one SQL query per version that selects its current rows."""
        if self.keys:
            raise ValueError(
                f"The table in {self.folder} is upserted into, and cannot be published as a view."
            )
        join_condition = " AND ".join(
            f"({group_expr}) <=> {col_name}"
            for group_expr, col_name in zip(self.groups, self._group_names)
        )
        queries = []
        for next_index, version in enumerate(versions, start=1):
            queries.append(
                f"SELECT * FROM {parquet_relation([self._rows_path(version)])}"
            )
            if self.groups and (
                tombstone_paths := [f"{v.path}/retired" for v in versions[next_index:]]
            ):
                queries[
                    -1
                ] += f" LEFT ANTI JOIN {parquet_relation(tombstone_paths)} ON {join_condition}"
        return queries

    def _rows_path(self, version: Version) -> str:
        return (
            f"{version.path}/rows"
            if self.groups and version.first is not None
            else version.path
        )

    def _retired(self, versions: list[Version]) -> DataFrame:
        schema = self._with_groups(self._scan([])).select(*self._group_names).schema
        reader = self.spark.read.schema(
            StructType(list(schema)).add("_retired_in", "long")
        )
        return reader.parquet(*[f"{v.path}/retired" for v in versions])

    def _scan(self, versions: list[Version]) -> DataFrame:
        if not versions:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(self._rows_path, versions)
        )

    def _narrowed(self, df: DataFrame, near: DataFrame | None) -> DataFrame:
        return (
            df
            if near is None
            else narrow(df, near, [key for key in self.keys if key in near.columns])
        )

    def _attempts(self) -> list[Version]:
        """List all write attempts, committed or not, oldest first."""
        matches = filter(
            None,
            map(
                _VERSION_FOLDER_PATTERN.fullmatch,
                files.list_child_names(self.spark, self.folder),
            ),
        )
        return [
            Version(
                int(m[1]),
                None if m[2] == _FULL else int(m[3] or m[1]),
                f"{self.folder}/{m[0]}",
            )
            for m in matches
        ]

    def _is_complete(self, version: Version) -> bool:
        return files.exists(self.spark, f"{version.path}/{_SUCCESS_MARKER}")

    def _live_versions(self, before: int | None = None) -> list[Version]:
        live_versions: list[Version] = []
        for version in reversed(self._attempts()):
            upper_bound = live_versions[0].first if live_versions else before
            if (
                upper_bound is None or version.number < upper_bound
            ) and self._is_complete(version):
                live_versions.insert(0, version)
                if version.first is None:
                    break
        return live_versions


def unused_folders(spark: SparkSession, folder: str, idle: bool = False) -> list[str]:
    """List the unused folders of the table in ``folder``; empty if it contains no table."""
    return VersionedTable(spark, folder, StructType()).unused_folders(idle)
