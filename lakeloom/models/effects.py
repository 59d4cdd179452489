"""An additive model over categorical features, fitted using only group-by aggregations."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.operators.joins import lookup
from lakeloom.storage.scratch import materialize

PREDICTION = "prediction"


def typical(values: Column) -> Column:
    """Return an approximate median aggregate with at most 0.1% rank error and bounded memory use."""
    return F.approx_percentile(values, 0.5, 1000)


def predict_by_effects(
    df: DataFrame,
    target: Column,
    features: Sequence[str],
    agg_func: Callable[[Column], Column] = F.avg,
    prior_rows: float = 5.0,
) -> DataFrame:
    """Add a ``prediction`` column: the global aggregate of ``target`` plus one effect per feature.

    Rows with a non-null ``target`` form the training set. Each feature is fitted in turn to the residuals
    of the previous ones. Effects are shrunk towards zero by a pseudo-count of ``prior_rows``, so rare
    categories have little effect, and unseen or null categories have none.

    Args:
        df: scanned several times, so it should be materialized.
        agg_func: the aggregate used to fit the intercept and effects; ``typical`` is robust to outliers.
    """
    intercept = df.agg(agg_func(target)).first()[0]
    scored = df.withColumn(PREDICTION, F.lit(float(intercept or 0)))
    residual = target - F.col(PREDICTION)
    for feature in features:
        effect = agg_func(residual) * F.count("*") / (F.count("*") + prior_rows)
        effects = (
            scored.where(target.isNotNull())
            .groupBy(feature)
            .agg(effect.alias("_effect"))
        )
        scored = lookup(scored, materialize(effects, "effects"), [feature], like=df)
        scored = scored.withColumn(
            PREDICTION, F.col(PREDICTION) + F.zeroifnull("_effect")
        ).drop("_effect")
    return scored
