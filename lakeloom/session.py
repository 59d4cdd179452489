"""SparkSession setup and default configuration. None of these settings affects results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings, which can only be set at startup.
_STARTUP_CONF = {
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# The streaming queries accept arbitrarily late data, so their state must be kept off-heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

TUNING_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when one side's partitions are this small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    **STATE_STORE_CONF,
}


def apply_default_conf(
    spark: SparkSession, conf: Mapping[str, str] = TUNING_CONF
) -> SparkSession:
    """Apply ``conf`` to a session without overriding values set by the cluster or the user."""
    for key, value in conf.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``conf``, then fill in defaults with ``apply_default_conf``."""
    return apply_default_conf(
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_CONF, **(conf or {})})
        .getOrCreate()
    )
