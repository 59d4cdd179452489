"""Forecast daily check-ins per airport."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.times import utc_day
from lakeloom.operators.conform import filter_valid_timestamps
from lakeloom.storage.scratch import materialize


def forecast_checkins(
    checkins: DataFrame,
    first_day: date,
    horizon_days: int = 14,
    history_weeks: int = 10,
    weekly_decay: float = 0.9,
) -> DataFrame:
    """Return forecast and actual daily check-ins from ``first_day`` for each airport with history.

    The forecast is the airport's weekly level times the weekday's share of weekly volume. The level is
    an exponentially weighted mean that decays by a factor of ``weekly_decay`` per week. Weekday shares
    are pooled across all airports, because a single airport's daily counts are too noisy.
    """
    day = F.col("forecast_day")
    actual_checkins = F.col("actual_checkins")
    last_day = first_day + timedelta(days=horizon_days - 1)
    daily_counts = materialize(
        filter_valid_timestamps(checkins.where(F.isnotnull("origin")), "created_at")
        .groupBy("origin", utc_day("created_at").alias("forecast_day"))
        .agg(F.count("*").alias("actual_checkins"))
        .where(day.between(first_day - timedelta(weeks=history_weeks), last_day)),
        "daily",
    )
    history = daily_counts.where(day < first_day)

    weekday_totals = history.agg(
        *[
            F.sum(F.when(F.weekday(day) == weekday, actual_checkins))
            for weekday in range(7)
        ]
    ).first()
    smoothed_totals = [(count or 0) + 1 for count in weekday_totals]
    weekday_shares = F.lit([count / sum(smoothed_totals) for count in smoothed_totals])

    lag_weeks = F.floor((F.datediff(F.lit(first_day), day) - 1) / 7)
    weight = F.pow(F.lit(weekly_decay), lag_weeks) / sum(
        weekly_decay**week for week in range(history_weeks)
    )
    return (
        history.groupBy("origin")
        .agg(F.sum(actual_checkins * weight).alias("weekly_level"))
        .withColumn(
            "forecast_day", F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
        )
        .join(daily_counts, ["origin", "forecast_day"], "left")
        .select(
            "origin",
            day,
            F.zeroifnull(actual_checkins).alias("actual_checkins"),
            (F.col("weekly_level") * F.get(weekday_shares, F.weekday(day))).alias(
                "forecast"
            ),
        )
    )
