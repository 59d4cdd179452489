"""Segment passengers by purchasing behaviour."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.concurrency import run_concurrently
from lakeloom.silver.tickets import get_active_tickets
from lakeloom.storage.scratch import materialize

PREMIUM_FARES = ("flex", "business")

# A standard deviation this small is floating-point error from summing identical values.
_CONSTANT_FEATURE_TOLERANCE = 1e-9


def _fit_kmeans(points: DataFrame, segments: int, seed: int) -> KMeansModel:
    return KMeans(
        k=segments, seed=seed, maxIter=30, tol=0.01, predictionCol="segment"
    ).fit(points)


def segment_passengers(
    tickets: DataFrame, segments: int = 5, starts: int = 4
) -> DataFrame:
    """Return each buyer's active ticket count, mean price, premium fare share and k-means ``segment``.

    K-means can converge to a poor local optimum, so it is run with ``starts`` different seeds and the
    model with the lowest training cost is used.
    """
    is_premium = F.col("fare_class").isin(*PREMIUM_FARES)
    buyers = materialize(
        get_active_tickets(tickets, "passenger_id", "ticket_price", "fare_class")
        .where(F.isnotnull("passenger_id") & (F.col("ticket_price") > 0))
        .groupBy("passenger_id")
        .agg(
            F.count("*").alias("tickets"),
            (F.sum("ticket_price").cast("double") / F.count("*")).alias("mean_price"),
            (F.count_if(is_premium) / F.count("*")).alias("premium_share"),
        ),
        "buyers",
    )
    features = {
        "frequency": F.log("tickets"),
        "price": F.log("mean_price"),
        "premium": F.col("premium_share"),
    }
    feature_stats = buyers.agg(
        *[
            F.struct(F.avg(feature), F.stddev_pop(feature))
            for feature in features.values()
        ]
    ).first()
    if feature_stats[0][0] is None:
        return buyers.withColumn("segment", F.lit(0))

    standardised = {
        name: (
            (feature - mean) / stddev
            if stddev > _CONSTANT_FEATURE_TOLERANCE
            else F.lit(0.0)
        )
        for (name, feature), (mean, stddev) in zip(features.items(), feature_stats)
    }
    features_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(buyers.withColumns(standardised))
    models = run_concurrently(
        tickets.sparkSession,
        [partial(_fit_kmeans, features_df, segments, seed) for seed in range(starts)],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select(*buyers.columns, "segment")
