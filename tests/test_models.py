"""Model tests: valid output on every dataset, holdout accuracy on the sample, and no data leakage."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakeloom.models import expected_sql, predictions, queries
from lakeloom.models.demand import forecast_checkins
from lakeloom.operators.conform import filter_valid_timestamps
from lakeloom.schemas import CHECKINS_SCHEMA, TICKETS_SCHEMA
from lakeloom.sources.extracts import Extracts
from tests.support import (
    assert_rows,
    utc_timestamp,
    pair_rows_by_key,
    collect_query_results,
    run_sql,
    table,
)

FIRST_FORECAST_DAY = date(2024, 3, 11)


@pytest.fixture(scope="class")
def results(spark, data_dir):
    prediction_queries = (
        queries.flight_delay_model,
        queries.ticket_fare_model,
        queries.no_show_model,
    )
    return collect_query_results(
        spark,
        data_dir,
        *prediction_queries,
        queries.airport_demand_forecast,
        queries.passenger_segments
    )


def held_out(sql, data_dir):
    return [row for row in run_sql(sql, data_dir).to_pylist() if not row["is_training"]]


def get_training_rows(sql, data_dir):
    return run_sql(sql, data_dir).to_pandas().query("is_training")


def get_daily_counts(data_dir):
    rows = run_sql(expected_sql.DAILY_CHECKINS, data_dir).to_pylist()
    return {(row["origin"], row["day"]): row["checkins"] for row in rows}


class TestAnyTables:
    def test_predicts_finite_delay_for_every_holdout_flight(self, results, data_dir):
        predicted_rows = results["flight_delay_model"]
        for row, expected in pair_rows_by_key(
            ["flight_id"],
            predicted_rows,
            held_out(expected_sql.FLIGHT_DELAYS, data_dir),
        ):
            assert row["actual_delay"] == pytest.approx(expected["actual_delay"])
            assert math.isfinite(row["predicted_delay"])

    def test_predicts_positive_price_for_every_holdout_ticket(self, results, data_dir):
        predicted_rows = results["ticket_fare_model"]
        for row, expected in pair_rows_by_key(
            ["ticket_id"],
            predicted_rows,
            held_out(expected_sql.TICKET_PRICES, data_dir),
        ):
            assert row["ticket_price"] == expected["ticket_price"]
            assert 0 < row["expected_price"] < math.inf

    def test_predicts_no_show_probability_for_every_holdout_ticket(
        self, results, data_dir
    ):
        predicted_rows = results["no_show_model"]
        for row, expected in pair_rows_by_key(
            ["ticket_id"],
            predicted_rows,
            held_out(expected_sql.TICKET_NO_SHOWS, data_dir),
        ):
            assert row["no_show"] == expected["no_show"]
            assert 0 <= row["probability"] <= 1

    def test_forecasts_two_weeks_for_every_airport_with_history(
        self, results, data_dir
    ):
        daily_counts = get_daily_counts(data_dir)
        airports = {
            origin
            for origin, day in daily_counts
            if date(2024, 1, 1) <= day < FIRST_FORECAST_DAY
        }
        forecast_days = [
            FIRST_FORECAST_DAY + timedelta(days=offset) for offset in range(14)
        ]
        expected = [
            {"origin": origin, "forecast_day": day}
            for origin in airports
            for day in forecast_days
        ]
        for row, _ in pair_rows_by_key(
            ["origin", "forecast_day"], results["airport_demand_forecast"], expected
        ):
            assert row["actual_checkins"] == daily_counts.get(
                (row["origin"], row["forecast_day"]), 0
            )
            assert 0 <= row["forecast"] < math.inf

    def test_assigns_segment_to_every_buyer(self, results, data_dir):
        buyers = run_sql(expected_sql.BUYERS, data_dir).to_pylist()
        for row, expected in pair_rows_by_key(
            ["passenger_id"], results["passenger_segments"], buyers
        ):
            assert row["segment"] in range(5)
            assert {column: row[column] for column in expected} == pytest.approx(
                expected
            )


@pytest.mark.parametrize("data_dir", ["sample"], indirect=True)
class TestAccuracy:
    def test_delay_model_beats_mean_baseline(self, results, data_dir):
        pdf = pd.DataFrame(results["flight_delay_model"])
        actual = pdf["actual_delay"]
        predicted = pdf["predicted_delay"]
        training_mean = get_training_rows(expected_sql.FLIGHT_DELAYS, data_dir)[
            "actual_delay"
        ].mean()
        assert actual.rank().corr(predicted.rank()) >= 0.25
        assert (actual - predicted).abs().mean() < (actual - training_mean).abs().mean()

    def test_fare_model_beats_median_baseline(self, results, data_dir):
        pdf = (
            pd.DataFrame(results["ticket_fare_model"])
            .astype(float)
            .query("ticket_price > 0")
        )
        training_prices = get_training_rows(expected_sql.TICKET_PRICES, data_dir)[
            "ticket_price"
        ].astype(float)
        baseline_error = (
            (pdf["ticket_price"] - training_prices[training_prices > 0].median())
            .abs()
            .median()
        )
        assert (
            pdf["ticket_price"] - pdf["expected_price"]
        ).abs().median() <= 0.6 * baseline_error

    def test_no_show_model_meets_auc_and_calibration_thresholds(
        self, results, data_dir
    ):
        pdf = pd.DataFrame(results["no_show_model"])
        is_no_show = pdf["no_show"]
        roc_auc = (
            pdf["probability"].rank()[is_no_show].mean() - (is_no_show.sum() + 1) / 2
        ) / (~is_no_show).sum()
        assert roc_auc >= 0.65
        assert pdf["probability"].mean() == pytest.approx(is_no_show.mean(), abs=0.04)

    def test_forecast_beats_seasonal_naive_baseline(self, results, data_dir):
        daily_counts = get_daily_counts(data_dir)
        pdf = pd.DataFrame(results["airport_demand_forecast"])
        last_week_days = [
            FIRST_FORECAST_DAY + timedelta(days=day.weekday() - 7)
            for day in pdf["forecast_day"]
        ]
        baseline = np.array(
            [daily_counts.get(key, 0) for key in zip(pdf["origin"], last_week_days)]
        )
        actual = pdf["actual_checkins"]
        assert ((actual - pdf["forecast"]) ** 2).sum() <= 0.9 * (
            (actual - baseline) ** 2
        ).sum()

    def test_segment_clusters_are_compact_and_converged(self, results):
        pdf = pd.DataFrame(results["passenger_segments"])
        features = np.column_stack(
            [np.log(pdf["tickets"]), np.log(pdf["mean_price"]), pdf["premium_share"]]
        )
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        labels = pdf["segment"].to_numpy()
        assert set(labels) == set(range(5))

        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        nearest_labels = (
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        assert (nearest_labels == labels).mean() >= 0.95
        assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()


def test_delay_model_has_no_target_leakage(spark, odd_dir):
    extracts = Extracts(spark, odd_dir)
    holdout_ids = [
        row["flight_id"] for row in held_out(expected_sql.FLIGHT_DELAYS, odd_dir)
    ]
    has_holdout_label = F.col("flight_id").isin(holdout_ids) & F.isnotnull(
        "delay_minutes"
    )
    delays_df = extracts.flight_delays()
    perturbed_df = delays_df.withColumn(
        "delay_minutes",
        F.when(has_holdout_label, 999).otherwise(F.col("delay_minutes")),
    )
    results = [
        predictions.predict_delays(df, extracts.weather(), queries.END_OF_TRAINING)
        for df in (delays_df, perturbed_df)
    ]
    assert holdout_ids
    assert_rows(*[df.drop("actual_delay") for df in results])


def test_fare_model_has_no_target_leakage(spark, odd_dir):
    extracts = Extracts(spark, odd_dir)
    holdout_ids = [
        row["ticket_id"] for row in held_out(expected_sql.TICKET_PRICES, odd_dir)
    ]
    tickets_df = extracts.tickets()
    masked_df = tickets_df.withColumn(
        "ticket_price",
        F.when(~F.col("ticket_id").isin(holdout_ids), F.col("ticket_price")),
    )
    results = [
        predictions.predict_fares(df, extracts.checkins(), queries.END_OF_TRAINING)
        for df in (tickets_df, masked_df)
    ]
    assert holdout_ids
    assert_rows(*[df.drop("ticket_price") for df in results])


def test_no_show_model_has_no_target_leakage(spark):
    ticket_rows = [
        (
            n,
            n,
            n,
            None,
            "FL1",
            None,
            utc_timestamp("2024-01-01" if n < 40 else "2024-04-01"),
            None,
            str(n % 3),
        )
        for n in range(80)
    ]
    tickets_df = table(spark, TICKETS_SCHEMA, *ticket_rows)
    results = []
    for checked_in_ids in (range(0, 40, 3), [*range(0, 40, 3), *range(40, 80)]):
        checkins_df = table(
            spark,
            CHECKINS_SCHEMA,
            *[(str(passenger_id), None, "FL1") for passenger_id in checked_in_ids]
        )
        results.append(
            predictions.predict_no_shows(
                tickets_df, checkins_df, queries.END_OF_TRAINING
            )
        )
    assert [df.where("no_show").count() for df in results] == [40, 0]
    assert_rows(*[df.drop("no_show") for df in results])


def test_forecast_uses_only_historical_data(spark, odd_dir):
    checkins_df = filter_valid_timestamps(
        Extracts(spark, odd_dir).checkins(), "created_at"
    )
    history_df = checkins_df.where(
        F.col("created_at") < utc_timestamp(str(FIRST_FORECAST_DAY))
    )
    assert_rows(
        *[
            forecast_checkins(df, FIRST_FORECAST_DAY).drop("actual_checkins")
            for df in (checkins_df, history_df)
        ]
    )
