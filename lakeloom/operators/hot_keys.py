"""Detect hot keys whose row count or join output is too large for a single task.

Detection only affects how rows are partitioned, never the result, so a sampled estimate is
sufficient. Any key that is not detected takes the regular, unsalted path.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from lakeloom.frames import all_not_null, union_all
from lakeloom.storage.scratch import materialize_with_metrics

# Session config: maximum number of rows, or joined row pairs, per key in a single task.
ROWS_PER_TASK = "spark.lakeloom.hotKeys.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 100_000

# Maximum number of hot keys to broadcast. Larger sets are materialized and use a shuffle join.
BROADCAST_KEYS = 1_000
MAX_SLICES = 32_768

_PROBES_PER_TASK = 1_000
_FINGERPRINT = ["_fingerprint_1", "_fingerprint_2"]
_SALTS = 64


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the ``ROWS_PER_TASK`` setting from the session config."""
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


def _with_fingerprint(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add two independent 64-bit hashes that together identify any key that contains no nulls."""
    return rows.withColumns(
        {
            name: F.xxhash64(F.lit(name), all_not_null(keys), *keys)
            for name in _FINGERPRINT
        }
    )


@dataclass(frozen=True)
class HotKeys:
    """All hot keys detected in the given columns, with no limit on their number.

    Attributes:
        table: each key's fingerprint and ``_slices``, the slice counts for its left and right rows.
        total_slices: the number of tasks to allocate to the left rows of all hot keys.
    """

    columns: Sequence[str]
    table: DataFrame
    count: int
    total_slices: int

    def with_slices(self, rows: DataFrame) -> DataFrame:
        """Add the ``_slices`` column, which is null for keys that are not hot."""
        hashed_df = _with_fingerprint(rows, self.columns)
        hot_keys_df = F.broadcast(self.table)
        keys = _FINGERPRINT
        if self.count > BROADCAST_KEYS:
            hashed_df = hashed_df.withColumn(
                "_salt", F.pmod(deterministic_salt(rows), F.lit(_SALTS)).cast("int")
            )
            hot_keys_df = self.table.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))
            )
            keys = [*_FINGERPRINT, "_salt"]
        return hashed_df.join(hot_keys_df, keys, "left").drop(*keys)


def _compute_grid_shape(
    left_count: Column, right_count: Column, num_cells: Column
) -> Column:
    """Return the slice count per side. Square cells minimize replication; a single-row side is not split."""
    right_slices = F.greatest(
        F.lit(1),
        F.least(num_cells, F.floor(F.sqrt(num_cells * right_count / left_count))),
    )
    return F.array(F.ceil(num_cells / right_slices), right_slices).cast("array<int>")


def find_hot_keys(
    keys: Sequence[str], left: DataFrame, right: DataFrame | None = None
) -> HotKeys | None:
    """Return the hot keys in ``left``, or in its join with ``right``, or None if there are none.

    Runs one small job that reads only the key columns. A side is only split for keys that were
    sampled on that side, and never for keys that contain a null.
    """
    spark = left.sparkSession
    task_limit = get_rows_per_task(spark)
    fraction = min(1.0, _PROBES_PER_TASK / task_limit)
    sides = {"left": left} if right is None else {"left": left, "right": right}
    keys_df = union_all(
        df.select(*keys, F.lit(side).alias("_side")) for side, df in sides.items()
    )

    m, n = (
        F.greatest(F.count_if(F.col("_side") == side) / fraction, F.lit(1.0))
        for side in ("left", "right")
    )
    is_joinable = F.bool_or(all_not_null(keys))
    num_cells = F.when(
        F.col("can_pair"),
        F.least(F.ceil(F.col("work") / task_limit), F.lit(MAX_SLICES)),
    ).otherwise(1)
    hot_df = (
        _with_fingerprint(keys_df.sample(fraction=fraction, seed=0), keys)
        .groupBy(*_FINGERPRINT)
        .agg(m.alias("m"), n.alias("n"), is_joinable.alias("can_pair"))
        .withColumn("work", F.expr("if(can_pair, m * n, greatest(m, n))"))
        .where(F.col("work") > task_limit)
        .select(
            *_FINGERPRINT,
            _compute_grid_shape(F.col("m"), F.col("n"), num_cells).alias("_slices"),
        )
    )
    collected_keys = hot_df.orderBy(*_FINGERPRINT).take(BROADCAST_KEYS + 1)
    if not collected_keys:
        return None
    if len(collected_keys) > BROADCAST_KEYS:
        table, count, slices = materialize_with_metrics(
            hot_df, "hot-keys", F.count("*"), F.sum(F.col("_slices")[0])
        )
    else:
        values = ", ".join(
            f"({hash_1}L, {hash_2}L, array{tuple(grid)})"
            for hash_1, hash_2, grid in collected_keys
        )
        table = spark.sql(f"VALUES {values}").toDF(*hot_df.columns)
        count = len(collected_keys)
        slices = sum(grid[0] for _, _, grid in collected_keys)
    return HotKeys(keys, table, count, min(slices, MAX_SLICES))


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether the planner's estimate of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def deterministic_salt(rows: DataFrame) -> Column:
    """Return a salt that distributes the rows of a key, even if they are all duplicates.

    Unlike ``rand``, it does not depend on row order, so a task retried after executor loss sends
    every row to the same partition.
    """
    return F.xxhash64(
        F.spark_partition_id(),
        *[f.name for f in rows.schema if isinstance(f.dataType, AtomicType)],
    )
