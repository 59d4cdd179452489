"""Airport reports: peak check-in periods, connectivity and route network centrality."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.frames import all_not_null
from lakeloom.functions.times import period_number, shift_timestamp, utc_day
from lakeloom.operators.conform import filter_valid_timestamps
from lakeloom.operators.graphs import page_rank, shortest_paths
from lakeloom.schemas import BOOKING_KEYS
from lakeloom.storage.scratch import materialize

# Time range of one airport's events sorted in each window partition. Must divide a day evenly.
_SLOT_DURATION = timedelta(minutes=10)


def checkin_peaks(
    checkins: DataFrame, span: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return total check-ins, the sliding-window peak and its earliest end time per airport and day.

    Each check-in emits +1 at its timestamp and -1 ``span`` later, so the window count is a running
    total. The total is computed within short time slots and then across slot totals, which avoids
    skew from sending all of a hub's check-ins to one task.
    """
    event_time = F.col("time")
    delta = F.col("change")
    arrivals = F.col("arrivals")
    entry_event = F.struct(F.col("created_at").alias("time"), F.lit(1).alias("change"))
    exit_event = F.struct(
        shift_timestamp("created_at", span).alias("time"), F.lit(-1).alias("change")
    )
    deltas = (
        filter_valid_timestamps(
            checkins.where(F.isnotnull("origin")).select(
                "origin", *BOOKING_KEYS, "created_at"
            ),
            "created_at",
        )
        .distinct()
        .select("origin", F.inline(F.array(entry_event, exit_event)))
        .groupBy("origin", event_time)
        .agg(F.sum(delta).alias("change"), F.count_if(delta > 0).alias("arrivals"))
        .withColumn("slot", period_number(event_time, _SLOT_DURATION))
    )

    peak_candidate = F.struct(
        F.col("load"), (-F.unix_micros(event_time)).alias("earliness")
    )
    slot_stats = (
        deltas.withColumn(
            "load",
            F.sum(delta).over(Window.partitionBy("origin", "slot").orderBy(event_time)),
        )
        .groupBy("origin", "slot", utc_day(event_time).alias("checkin_day"))
        .agg(
            F.sum(delta).alias("change"),
            F.sum(arrivals).alias("arrivals"),
            F.max(F.when(arrivals > 0, peak_candidate)).alias("peak"),
        )
    )

    count_at_slot_start = (
        F.sum(delta).over(Window.partitionBy("origin").orderBy("slot")) - delta
    )
    peak = F.max(F.struct("load", "peak.earliness"))
    return (
        slot_stats.withColumn("load", count_at_slot_start + F.col("peak.load"))
        .where(arrivals > 0)
        .groupBy("origin", "checkin_day")
        .agg(
            F.sum(arrivals).alias("checkins"),
            peak["load"].alias("peak_checkins"),
            F.timestamp_micros(-peak["earliness"]).alias("peak_end"),
        )
    )


def _build_leg_edges(checkins: DataFrame) -> DataFrame:
    legs = checkins.where(F.col("origin") != F.col("destination"))
    return legs.withColumnsRenamed({"origin": "src", "destination": "dst"})


def fewest_legs(checkins: DataFrame) -> DataFrame:
    """Return the shortest path length in legs and the first stop for each reachable airport pair."""
    paths = shortest_paths(_build_leg_edges(checkins).select("src", "dst").distinct())
    return paths.toDF("origin", "destination", "legs", "first_stop")


def hub_rank(checkins: DataFrame) -> DataFrame:
    """Return each airport's outbound and inbound bookings and its PageRank over booking-weighted routes."""
    booking_edges = _build_leg_edges(checkins).where(all_not_null(BOOKING_KEYS))
    routes = materialize(
        booking_edges.groupBy("src", "dst").agg(
            F.count_distinct(*BOOKING_KEYS).alias("weight")
        ),
        "routes",
    )
    airport_traffic = (
        routes.withColumn("node", F.explode(F.array("src", "dst")))
        .groupBy("node")
        .agg(
            F.sum(
                F.when(F.col("node") == F.col("src"), F.col("weight")).otherwise(0)
            ).alias("outbound"),
            F.sum(
                F.when(F.col("node") == F.col("dst"), F.col("weight")).otherwise(0)
            ).alias("inbound"),
        )
    )
    return airport_traffic.join(page_rank(routes), "node").withColumnRenamed(
        "node", "airport"
    )
