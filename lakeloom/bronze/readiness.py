"""Pre-run checks of each source's availability and backlog."""

import logging
from collections.abc import Mapping
from datetime import timedelta
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lakeloom.concurrency import run_concurrently
from lakeloom.frames import create_literal_df
from lakeloom.functions.times import from_micros
from lakeloom.operators.conform import coerce_to_timestamp
from lakeloom.schemas import (
    CURSOR_COLUMNS,
    BOOLEAN,
    TIMESTAMP,
    LONG,
    STRING,
    make_schema,
)
from lakeloom.sources.base import Source, SourceUnavailable
from lakeloom.sources.database import DatabaseTable
from lakeloom.storage.control_log import ControlLog

logger = logging.getLogger(__name__)

READINESS_SCHEMA = make_schema(
    source=STRING, readable=BOOLEAN, mark=TIMESTAMP, pending_rows=LONG, newest=TIMESTAMP
)

# Read from just before the watermark to include the row that set it, which is the latest if none are pending.
_OVERLAP = timedelta(seconds=1)


def _inspect_source(name: str, source: Source, log: ControlLog) -> dict[str, object]:
    watermark = log.mark(name)

    def compute_stats(df: DataFrame) -> Row:
        timestamps_df = df.select(
            coerce_to_timestamp(df, CURSOR_COLUMNS[name]).alias("time")
        )
        return timestamps_df.agg(
            F.count_if(F.col("time") > F.lit(watermark)), F.unix_micros(F.max("time"))
        ).first()

    try:
        source.check(log.spark)
        pending_count, latest = compute_stats(
            source.read(log.spark, watermark - _OVERLAP)
        )
        latest = from_micros(latest)
        if latest is None and isinstance(source, DatabaseTable):
            latest = source.newest(log.spark)
        elif latest is None:
            latest = from_micros(compute_stats(source.read(log.spark))[1])
    except (SourceUnavailable, PySparkException, Py4JJavaError) as error:
        logger.warning("Source %s cannot be read: %s", name, error)
        return {"source": name, "readable": False, "mark": watermark}
    return {
        "source": name,
        "readable": True,
        "mark": watermark,
        "pending_rows": pending_count,
        "newest": latest,
    }


def check_readiness(sources: Mapping[str, Source], log: ControlLog) -> DataFrame:
    """Return one row per source with its availability, watermark, pending row count and latest timestamp.

    A failing source is reported as unreadable and does not prevent the others from being checked.
    Neither bronze nor the control log is modified.
    """
    reports = run_concurrently(
        log.spark,
        [
            partial(_inspect_source, name, source, log)
            for name, source in sources.items()
        ],
    )
    return create_literal_df(log.spark, READINESS_SCHEMA, reports)
