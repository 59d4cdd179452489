"""Run the models on a directory of extracts, making predictions for a later holdout period."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lakeloom.functions.times import utc
from lakeloom.models import predictions
from lakeloom.models.demand import forecast_checkins
from lakeloom.models.segments import segment_passengers
from lakeloom.sources.extracts import Extracts

END_OF_TRAINING = utc(2024, 3, 1)


def flight_delay_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = END_OF_TRAINING
) -> DataFrame:
    """Predict flight delays at or after the cutoff using weather features."""
    extracts = Extracts(spark, data_dir)
    return predictions.predict_delays(
        extracts.flight_delays(), extracts.weather(), cutoff
    )


def ticket_fare_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = END_OF_TRAINING
) -> DataFrame:
    """Predict the expected price of tickets sold at or after the cutoff."""
    extracts = Extracts(spark, data_dir)
    return predictions.predict_fares(extracts.tickets(), extracts.checkins(), cutoff)


def no_show_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = END_OF_TRAINING
) -> DataFrame:
    """Predict the no-show probability of tickets sold at or after the cutoff."""
    extracts = Extracts(spark, data_dir)
    return predictions.predict_no_shows(extracts.tickets(), extracts.checkins(), cutoff)


def airport_demand_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 3, 11)
) -> DataFrame:
    """Forecast two weeks of daily check-ins per airport from the previous ten weeks."""
    return forecast_checkins(Extracts(spark, data_dir).checkins(), first_day)


def passenger_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster passengers into five segments by purchase frequency, mean price and premium fare share."""
    return segment_passengers(Extracts(spark, data_dir).tickets())
