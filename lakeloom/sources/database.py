"""Read a relational database table over JDBC in parallel range partitions."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.times import from_micros
from lakeloom.operators.conform import coerce_to_timestamp, newer_than

# To balance partitions, the database computes a histogram whose oversized buckets are split iteratively.
_RANGES_PER_CONNECTION = 4
_MAX_REFINEMENTS = 4


def _to_jdbc_literal(value: object) -> str:
    if isinstance(value, datetime):
        return f"{{ts '{value.isoformat(' ')}'}}"
    return f"{{d '{value.isoformat()}'}}" if isinstance(value, date) else str(value)


def _compute_split_points(bucket: Row, num_ranges: int) -> set:
    """Return the boundaries that split a bucket into equal-width ranges."""
    width = bucket.high - bucket.low
    step = max(width // num_ranges, 1) if isinstance(width, int) else width / num_ranges
    return {min(bucket.low + step * i, bucket.high) for i in range(1, num_ranges)}


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC source that pushes the cursor filter down to the database, so older rows are never transferred.

    JDBC interprets naive timestamps in the JVM's time zone, so run Spark in the database's time zone.

    Attributes:
        table: a table name, or a parenthesized subquery with an alias.
        options: additional Spark JDBC options, such as ``fetchsize``.
        connections: the number of range partitions to read in parallel.
        split_column: the numeric, date or timestamp column to partition by; defaults to the cursor.
            It should be indexed. Partitions have roughly equal row counts even if its values are skewed.
    """

    url: str = field(repr=False)
    table: str
    cursor: str = "fecha_actualizacion"
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    split_column: str | None = None

    def check(self, spark: SparkSession) -> None:
        """Verify the connection by fetching the table's schema."""
        self._reader(spark).load(dbtable=self.table)

    def read(self, spark: SparkSession, after: datetime | None = None) -> DataFrame:
        """Read the table, capping parallel incremental reads at the maximum cursor value seen during planning.

        Partitions are read at different times. Without the cap, a change seen by a later partition could
        advance the watermark past a change that an earlier partition missed.
        """
        predicates, max_cursor = (
            self._plan(spark, after) if self.connections > 1 else (None, None)
        )
        df = self._reader(spark).jdbc(self.url, self.table, predicates=predicates)
        if after is None:
            return df
        df = newer_than(df, self.cursor, after)
        return (
            df
            if max_cursor is None
            else df.where(coerce_to_timestamp(df, self.cursor) <= F.lit(max_cursor))
        )

    def newest(self, spark: SparkSession) -> datetime | None:
        """Query the database for the maximum cursor value."""
        result_df = self._reader(spark).load(
            query=f'SELECT MAX("{self.cursor}") AS newest FROM {self.table}'
        )
        return from_micros(
            result_df.select(
                F.unix_micros(coerce_to_timestamp(result_df, "newest"))
            ).first()[0]
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        credentials = {
            name: value
            for name, value in (("user", self.user), ("password", self.password))
            if value
        }
        return spark.read.format("jdbc").options(
            **{"fetchsize": "10000", **self.options, **credentials, "url": self.url}
        )

    @property
    def _split(self) -> str:
        return f'"{self.split_column or self.cursor}"'

    def _bands(
        self, spark: SparkSession, after: datetime | None, bounds: list
    ) -> list[Row]:
        """Bucket new rows at ``bounds`` and return ``(low, high, size, newest)`` per non-empty bucket, in order."""
        cases = " ".join(
            f"WHEN {self._split} < {_to_jdbc_literal(bound)} THEN {i}"
            for i, bound in enumerate(bounds)
        )
        bucket_expr = f"CASE {cases} ELSE {len(bounds)} END" if bounds else "0"
        where_clause = (
            ""
            if after is None
            else f" WHERE \"{self.cursor}\" >= {{ts '{after:%Y-%m-%d %H:%M:%S}'}}"
        )
        subquery = f'SELECT {bucket_expr} AS band, {self._split} AS place, "{self.cursor}" AS changed FROM {self.table}{where_clause}'
        aggregates = "MIN(place) AS low, MAX(place) AS high, SUM(1e0) AS held, MAX(changed) AS newest"
        buckets_df = self._reader(spark).load(
            query=f"SELECT {aggregates} FROM ({subquery}) banded GROUP BY band"
        )
        buckets_df = buckets_df.withColumn(
            "newest", F.unix_micros(coerce_to_timestamp(buckets_df, "newest"))
        ).toDF("low", "high", "size", "newest")
        return sorted(
            buckets_df.collect(), key=lambda bucket: (bucket.low is None, bucket.low)
        )

    def _plan(
        self, spark: SparkSession, after: datetime | None
    ) -> tuple[list[str] | None, datetime | None]:
        """Return balanced partition predicates for the new rows, and their maximum cursor value.

        Every row matches exactly one predicate.
        """
        buckets = self._bands(spark, after, [])
        if not buckets or buckets[0].low is None:
            return None, None
        max_cursor = from_micros(buckets[0].newest)
        target_size = buckets[0].size / self.connections
        for _ in range(_MAX_REFINEMENTS):
            oversized = [
                bucket
                for bucket in buckets
                if bucket.size > target_size / 2 and bucket.low < bucket.high
            ]
            if not oversized:
                break
            split_points = [
                _compute_split_points(
                    bucket, round(_RANGES_PER_CONNECTION * bucket.size / target_size)
                )
                for bucket in oversized
            ]
            bounds = sorted({bucket.low for bucket in buckets[1:]}.union(*split_points))
            buckets = [
                bucket
                for bucket in self._bands(spark, after, bounds)
                if bucket.low is not None
            ]

        # Assign each bucket to the partition that would contain its middle row.
        partition_ids = [
            (end - bucket.size / 2) // target_size
            for bucket, end in zip(
                buckets, accumulate(bucket.size for bucket in buckets)
            )
        ]
        bounds = [
            _to_jdbc_literal(bucket.low)
            for bucket, (prev_id, curr_id) in zip(buckets[1:], pairwise(partition_ids))
            if curr_id != prev_id
        ]
        if not bounds:
            return None, max_cursor
        inner_predicates = [
            f"{self._split} >= {low} AND {self._split} < {high}"
            for low, high in pairwise(bounds)
        ]
        return [
            f"{self._split} < {bounds[0]} OR {self._split} IS NULL",
            *inner_predicates,
            f"{self._split} >= {bounds[-1]}",
        ], max_cursor
