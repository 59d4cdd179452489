"""Detect hard deletes and in-place updates. They do not advance the cursor, so a full snapshot is required."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.bronze.table import LOAD_NO, BronzeTable
from lakeloom.frames import union_all
from lakeloom.functions.times import from_micros
from lakeloom.operators.aggregates import max_row_per_key
from lakeloom.operators.compare import compare_groups
from lakeloom.operators.conform import coerce_to_timestamp
from lakeloom.operators.joins import lookup
from lakeloom.operators.key_filter import narrow, semi_join, anti_join
from lakeloom.schemas import TICKETS_SCHEMA
from lakeloom.silver.tickets import VERSION_ORDER
from lakeloom.storage.control_log import CORRECTION
from lakeloom.storage.scratch import materialize, materialize_with_metrics


def find_deleted_versions(bronze_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
    """Return the ticket versions in bronze that are missing from the snapshot, with their ``bronze_rows`` count.

    ``ticket_gone`` is true if the snapshot has no version of the ticket, and ``was_current`` if the version is
    the ticket's latest in bronze. Only id columns of the full tables are shuffled, and the snapshot is read once.
    """
    snapshot_ids = materialize(
        snapshot_df.select("version_id", "ticket_id"), "snapshot"
    )
    bronze_ids = bronze_df.select("version_id", "ticket_id").distinct()
    deleted_ids = materialize(
        bronze_ids.join(
            snapshot_ids.select("version_id").distinct(), "version_id", "left_anti"
        ),
        "deleted",
    )

    affected_df = narrow(
        bronze_df.select(*TICKETS_SCHEMA.names), deleted_ids, ["ticket_id"]
    )
    versions_df = affected_df.groupBy(*TICKETS_SCHEMA.names).agg(
        F.count("*").alias("bronze_rows")
    )
    latest_df = max_row_per_key(
        affected_df.select("ticket_id", *VERSION_ORDER), ["ticket_id"], VERSION_ORDER
    )
    remaining_df = (
        narrow(snapshot_ids, deleted_ids, ["ticket_id"])
        .select("ticket_id", F.lit(True).alias("survives"))
        .distinct()
    )
    status_df = latest_df.select(
        "ticket_id", F.col("version_id").alias("current")
    ).join(remaining_df, "ticket_id", "left")
    return lookup(
        versions_df.join(deleted_ids, "version_id", "left_semi"),
        status_df,
        ["ticket_id"],
        like=deleted_ids,
    ).select(
        *TICKETS_SCHEMA.names,
        "bronze_rows",
        F.isnull("survives").alias("ticket_gone"),
        F.col("version_id").eqNullSafe(F.col("current")).alias("was_current"),
    )


def reconcile_with_snapshot(
    bronze: BronzeTable, snapshot_df: DataFrame, key_column: str
) -> None:
    """Atomically update bronze to match a full snapshot of its source, including duplicates.

    Rows are compared by ``key_column``, and only batches with mismatched rows are rewritten. The old and
    new rows are saved as the step's receipt, which downstream layers use to detect changes. The watermark
    advances to the snapshot's latest timestamp, so the next load does not create duplicates.
    """
    latest_micros = F.unix_micros(
        F.max(coerce_to_timestamp(snapshot_df, bronze.cursor))
    )
    snapshot_df, latest_micros = materialize_with_metrics(
        bronze.admitted(snapshot_df), "snapshot", latest_micros
    )
    last_entry = bronze.resume()
    bronze_df = bronze.read()
    changed_keys = compare_groups(
        snapshot_df, union_all([snapshot_df.limit(0), bronze_df]), key_column
    ).where(~F.col("is_same"))
    changed_keys, changed_count = materialize_with_metrics(
        changed_keys.select(key_column), "unequal", F.count("*")
    )
    if not changed_count:
        return

    old_df = semi_join(bronze.read(entry_column="_entry"), changed_keys, [key_column])
    receipt, changes_df = bronze.keep_receipt(
        union_all([old_df, semi_join(snapshot_df, changed_keys, [key_column])])
    )
    new_df = changes_df.where(F.isnull("_entry")).select(
        *snapshot_df.columns, F.lit(last_entry.entry_no + 1).alias(LOAD_NO)
    )
    bronze.rewrite(
        lambda df: union_all([anti_join(df, changed_keys, [key_column]), new_df]),
        CORRECTION,
        entries=changes_df.agg(F.collect_set("_entry")).first()[0],
        mark=max(last_entry.mark, from_micros(latest_micros) or last_entry.mark),
        receipt=receipt,
    )
