"""Compact many small batches into a single deduplicated dataset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.bronze.table import LOAD_NO
from lakeloom.storage.versioned_table import VersionedTable


def deduplicate_deliveries(df: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in their delivery and load metadata.

    Partial aggregation counts duplicates within each task, so even a very large group shuffles only a few rows.
    """
    payload_columns = [
        name
        for name in df.columns
        if name not in ("delivered_at", "file_name", LOAD_NO)
    ]
    return df.groupBy(*payload_columns).agg(
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
        F.count("*").alias("copies"),
    )


def compact(df: DataFrame, folder: str) -> DataFrame:
    """Write the deduplicated rows to ``folder`` and read them back.

    The input batches and any earlier compaction remain readable throughout.
    """
    deduplicated_df = deduplicate_deliveries(df)
    table = VersionedTable(df.sparkSession, folder, deduplicated_df.schema.toNullable())
    table.overwrite(deduplicated_df)
    return table.read()
