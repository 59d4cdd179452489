"""The passenger master table: one row per passenger id, upserted from check-ins and tickets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.frames import union_all
from lakeloom.schemas import CSV, BOOLEAN, TIMESTAMP, SQL, STRING, make_schema
from lakeloom.silver.passengers import conform_checkins, conform_tickets
from lakeloom.storage.versioned_table import VersionedTable

# The field order of ``naming`` defines name precedence: check-ins over tickets, then the latest row.
MASTER_SCHEMA = make_schema(
    passenger_id=STRING,
    naming=make_schema(from_checkin=BOOLEAN, created_at=TIMESTAMP, name=STRING),
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    in_checkins=BOOLEAN,
    in_tickets=BOOLEAN,
)


def _aggregate_by_passenger(records: DataFrame) -> DataFrame:
    name_candidate = F.when(
        F.col("name").isNotNull(), F.struct("from_checkin", "created_at", "name")
    )
    return records.groupBy("passenger_id").agg(
        F.max(name_candidate).alias("naming"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
        F.bool_or("from_checkin").alias("in_checkins"),
        F.bool_or(~F.col("from_checkin")).alias("in_tickets"),
    )


def _merged(name: str) -> Column:
    merge_fn = F.least if name == "first_seen" else F.greatest
    return merge_fn(f"arrived.{name}", f"stored.{name}").alias(name)


def upsert_master(
    master: VersionedTable, checkins: DataFrame, tickets: DataFrame
) -> None:
    """Upsert a batch of check-ins and tickets into the master table.

    Every column is merged by minimum or maximum, so the upsert is idempotent and independent of batch order.
    """
    records = union_all(
        [
            conform_checkins(checkins).withColumn("from_checkin", F.lit(True)),
            conform_tickets(tickets).withColumn("from_checkin", F.lit(False)),
        ]
    ).where(F.col("passenger_id").isNotNull())
    incoming = _aggregate_by_passenger(records).alias("arrived")
    existing = master.read(near=records).alias("stored")
    master.upsert(
        incoming.join(existing, "passenger_id", "left").select(
            "passenger_id", *map(_merged, MASTER_SCHEMA.names[1:])
        )
    )


def select_master_columns(master: DataFrame) -> DataFrame:
    """Select the master table's output columns, flattening ``naming`` into the name and its source."""
    from_checkin = F.col("naming.from_checkin")
    name_source = (
        F.when(from_checkin, CSV).when(~from_checkin, SQL).alias("name_source")
    )
    return master.select(
        "passenger_id", "naming.name", name_source, *MASTER_SCHEMA.names[2:]
    )
