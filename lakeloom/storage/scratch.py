"""Scratch tables written to the cluster's shared storage so that they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lakeloom.storage.files import OwnedFolder

_run_folders: dict[tuple[str, str], str] = {}


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch folder, which is deleted when Spark exits."""
    root = _get_shared_root(spark)
    run_key = (spark.sparkContext.applicationId, root)
    if run_key not in _run_folders:
        folder = OwnedFolder(spark, root, "lakeloom")
        folder.remove_at_exit()
        _run_folders[run_key] = folder.path
    return f"{_run_folders[run_key]}/{label}-{uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back.

    This truncates the lineage, avoids recomputing a shared input, and gives the planner accurate
    size statistics for deciding whether to broadcast.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(rows: DataFrame, label: str, *metrics: Column) -> tuple:
    """Return the result of ``materialize``, followed by each aggregate metric observed during the write."""
    observation = Observation()
    named_metrics = {f"measure_{index}": metric for index, metric in enumerate(metrics)}
    materialized_df = materialize(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in named_metrics.items()]
        ),
        label,
    )
    return materialized_df, *map(observation.get.get, named_metrics)
