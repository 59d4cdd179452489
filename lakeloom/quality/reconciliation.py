"""Row reconciliation across pipeline stages, from the sources to gold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.frames import union_all
from lakeloom.functions.times import utc_day
from lakeloom.operators.compare import compare_groups
from lakeloom.operators.conform import coerce_to_timestamp
from lakeloom.quality.matching import union_sources, source_row_counts
from lakeloom.schemas import API, CSV, SQL
from lakeloom.silver.passengers import Sources


def _unpivot_stage_counts(totals: DataFrame) -> DataFrame:
    return totals.unpivot([], totals.columns, "stage", "row_count").fillna(0)


def reconcile_layers(
    sources: Sources, bronze: Sources, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Return ``(stage, row_count)`` for the sources, the stored layers and the check-in/ticket join."""
    layers = {f"source_{name}": df for name, df in zip((CSV, SQL, API), sources)}
    layers |= {f"bronze_{name}": df for name, df in zip((CSV, SQL, API), bronze)}
    layer_counts = [
        df.agg(F.count("*").alias(stage))
        for stage, df in {**layers, "gold": gold}.items()
    ]

    checkin_rows = F.col("checkin_rows")
    ticket_rows = F.col("ticket_rows")
    is_matched = F.isnotnull("passenger_id") & (checkin_rows > 0) & (ticket_rows > 0)
    join_counts = (
        union_sources(bronze[0], bronze[1], "passenger_id")
        .groupBy("passenger_id")
        .agg(*source_row_counts())
        .agg(
            F.sum(F.when(is_matched, checkin_rows * ticket_rows)).alias("merged_both"),
            F.sum(F.when(~is_matched, checkin_rows)).alias("merged_checkin_only"),
            F.sum(F.when(~is_matched, ticket_rows)).alias("merged_ticket_only"),
        )
    )
    # Weather rows without a timestamp never reach bronze, so a null updated_at means the join found no match.
    missing_weather_count = F.count_if(F.isnull("updated_at"))
    silver_counts = silver.agg(
        F.count("*").alias("silver"),
        missing_weather_count.alias("silver_without_weather"),
    )
    return union_all(
        map(_unpivot_stage_counts, [*layer_counts, join_counts, silver_counts])
    )


def audit_days(source: DataFrame, bronze: DataFrame, cursor_column: str) -> DataFrame:
    """Compare bronze with the current source data for each UTC day of ``cursor_column``.

    Incremental loads miss late-arriving rows, deletes and updates that do not change the cursor. A day
    is ``complete`` if it matches, ``short`` or ``surplus`` if row counts differ, or ``altered`` if only
    values differ. Rewind to the earliest mismatched day to backfill. Rows without a timestamp are
    grouped under a null day.
    """
    source_rows = F.col("left_rows")
    bronze_rows = F.col("right_rows")
    verdict = (
        F.when(F.col("is_same"), "complete")
        .when(bronze_rows < source_rows, "short")
        .when(bronze_rows > source_rows, "surplus")
        .otherwise("altered")
    )
    dfs_with_day = [
        df.withColumn("day", utc_day(coerce_to_timestamp(df, cursor_column)))
        for df in (source, bronze)
    ]
    return compare_groups(*dfs_with_day, "day").select(
        "day",
        source_rows.alias("source_rows"),
        bronze_rows.alias("bronze_rows"),
        verdict.alias("verdict"),
    )
