"""As-of join: match each row to the nearest preceding or following row in another table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.frames import all_not_null, union_all
from lakeloom.operators.timeline import Timeline


def as_of_join(
    df: DataFrame,
    updates: DataFrame,
    join_keys: Sequence[str],
    row_time: str,
    update_time: str,
    tie_break: Sequence[str] = (),
    forward: bool = False,
) -> DataFrame:
    """Join each row to the latest update with the same key at or before the row's timestamp.

    Both sides are unioned into one timeline per key, so the join takes a single sort regardless of how
    many rows and updates a key has. Null keys and null timestamps never match; such rows get nulls
    in the update columns.

    Args:
        tie_break: update columns used to order updates with equal timestamps, nulls first.
        forward: match the earliest update at or after the row's timestamp instead.
    """
    update_cols = [name for name in updates.columns if name not in join_keys]
    keyed_rows = df.where(all_not_null(join_keys))
    keyed_updates = updates.where(all_not_null(join_keys))

    # On equal timestamps, the update must precede the row in the fill direction so that it matches.
    events = union_all(
        [
            keyed_rows.withColumns(
                {"_time": F.col(row_time), "_turn": F.lit(-1 if forward else 1)}
            ),
            keyed_updates.withColumns({"_time": F.col(update_time), "_turn": F.lit(0)}),
        ]
    )
    all_keys = keyed_rows.select(*join_keys).union(keyed_updates.select(*join_keys))
    timeline = Timeline.of(
        events, join_keys, ["_time", "_turn", *tie_break], like=all_keys
    )

    is_update = F.col("_turn") == 0
    has_time = F.col("_time").isNotNull()
    with_nearest = timeline.with_next if forward else timeline.with_previous
    joined = (
        with_nearest("_match", F.when(is_update & has_time, F.struct(*update_cols)))
        .rows()
        .where(~is_update)
        .select(
            *df.columns,
            *[
                F.when(has_time, F.col("_match")[name]).alias(name)
                for name in update_cols
            ]
        )
    )
    return union_all([joined, df.where(~all_not_null(join_keys))])
