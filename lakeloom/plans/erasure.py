"""Job that erases passenger data from every layer of the lake."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.bronze.erasure import (
    PASSENGER_KEY,
    erase,
    filter_requested_passengers,
    without_passengers,
)
from lakeloom.concurrency import run_concurrently
from lakeloom.frames import union_all
from lakeloom.gold.publishing import on_days
from lakeloom.gold.tables import DAY, PASSENGER_SUMMARY
from lakeloom.plans import jobs, upkeep
from lakeloom.plans.lake import Lake
from lakeloom.schemas import CSV, SQL
from lakeloom.storage import files
from lakeloom.storage.scratch import materialize
from lakeloom.storage.versioned_table import VersionedTable
from lakeloom.storage.warehouse import Warehouse


def erase_passengers(lake: Lake, requests: DataFrame | str) -> DataFrame:
    """Erase passengers from bronze, silver and passenger_summary, and exclude them from future loads.

    Returns, per request, the number of rows deleted from each layer and of gold days affected.
    Watermarks and all other rows are unchanged. Rerunning an interrupted erasure completes it and
    reports the same counts; rerunning a completed one finds nothing to delete.

    Erased rows are no longer visible to readers but remain in superseded files, because no job deletes
    folders. Erasure is only complete once the folders listed by `list-unused --idle` are deleted.
    Sources, legacy datasets, streaming outputs and published reports are not modified.

    Args:
        requests: a DataFrame with a numeric ``passenger_id``, or the path to an equivalent Parquet dataset.
    """
    spark = lake.spark
    erasures = lake.erasures
    gold_df = lake.warehouse.read(PASSENGER_SUMMARY)
    requests = spark.read.parquet(requests) if isinstance(requests, str) else requests
    ids_df = materialize(
        requests.select(F.col("passenger_id").cast("long")).dropna().distinct(),
        "requests",
    )
    upkeep.refresh_silver(lake)

    # Persist the counts before deleting anything, so a restart does not recount partially erased data.
    existing_df = erasures.read()
    new_df = ids_df.join(
        existing_df.where(~F.col("finished")), "passenger_id", "left_anti"
    )
    counts_df = _count_rows(lake, gold_df, new_df).withColumn("finished", F.lit(False))
    erasures.overwrite(
        union_all([existing_df.join(new_df, "passenger_id", "left_anti"), counts_df])
    )

    erasures_df = erasures.read()
    steps = [partial(erase, lake.bronze(name), erasures_df) for name in (CSV, SQL)]
    steps += [
        partial(_erase_from_table, table, erasures_df)
        for table in (lake.quarantine, lake.silver)
    ]
    run_concurrently(
        spark, [*steps, partial(_erase_from_gold, lake.warehouse, erasures_df)]
    )
    _rebuild_derived_tables(lake)
    erasures.overwrite(erasures_df.withColumn("finished", F.lit(True)))
    return erasures_df.join(ids_df, "passenger_id", "left_semi").drop("finished")


def _count_rows(lake: Lake, gold_df: DataFrame, requests: DataFrame) -> DataFrame:
    """Count each requested passenger's rows per layer and distinct days in gold (``gold_days``)."""
    layers = {
        "checkin_rows": lake.bronze(CSV).read().select("passenger_id"),
        "ticket_rows": lake.bronze(SQL).read().select("passenger_id"),
        "silver_rows": lake.silver.read().select("passenger_id"),
        "gold_rows": gold_df.select("passenger_id", DAY),
    }
    all_layers_df = union_all(
        df.withColumns(
            {"passenger_id": F.col("passenger_id").cast("string"), "layer": F.lit(name)}
        )
        for name, df in layers.items()
    )
    counts_df = (
        filter_requested_passengers(all_layers_df, requests)
        .groupBy(F.col(PASSENGER_KEY).try_cast("long").alias("passenger_id"), DAY)
        .agg(*[F.count_if(F.col("layer") == name).alias(name) for name in layers])
        .groupBy("passenger_id")
        .agg(
            *[F.sum(name).alias(name) for name in layers],
            F.count_if(F.col("gold_rows") > 0).alias("gold_days"),
        )
    )
    return requests.join(counts_df, "passenger_id", "left").fillna(
        0, [*layers, "gold_days"]
    )


def _erase_from_table(table: VersionedTable, requests: DataFrame) -> None:
    """Erase with a full overwrite, since an incremental write would leave the rows in a version still in use."""
    if not filter_requested_passengers(table.read_with_replaced(), requests).isEmpty():
        table.overwrite(without_passengers(table.read(), requests))


def _erase_from_gold(warehouse: Warehouse, requests: DataFrame) -> None:
    """Rewrite only the affected day partitions. At most one row per day is collected to the driver."""

    def count_by_day(df: DataFrame) -> dict:
        return dict(df.groupBy(DAY).count().collect())

    gold_df = warehouse.read(PASSENGER_SUMMARY)
    if erased_counts := count_by_day(filter_requested_passengers(gold_df, requests)):
        affected_df = gold_df.where(on_days(erased_counts))
        days_to_drop = [
            day
            for day, count in count_by_day(affected_df).items()
            if count == erased_counts[day]
        ]
        warehouse.add_days(PASSENGER_SUMMARY, without_passengers(affected_df, requests))
        warehouse.drop_days(PASSENGER_SUMMARY, days_to_drop)


def _rebuild_derived_tables(lake: Lake) -> None:
    """Rebuild the lake's existing derived tables from the remaining bronze data."""
    rebuilds = [
        (lake.compacted_folder, jobs.compact_checkins),
        (lake.bookings.folder, jobs.rebuild_bookings),
        (lake.current_tickets.folder, upkeep.update_current_tickets),
        (lake.ticket_history.folder, upkeep.update_ticket_history),
        (lake.passenger_master.folder, upkeep.update_passenger_master),
    ]
    run_concurrently(
        lake.spark,
        [
            partial(job, lake)
            for folder, job in rebuilds
            if files.exists(lake.spark, folder)
        ],
    )
