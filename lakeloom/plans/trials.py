"""Temporary lakes in the scratch folder, for testing jobs or replaying past deliveries."""

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from lakeloom.plans.lake import LAYERS, Lake
from lakeloom.storage import files
from lakeloom.storage.scratch import new_scratch_path


def write_scratch_config(spark: SparkSession, **settings: Any) -> str:
    """Write a configuration file for a new, empty lake with the given ``settings`` and return its path."""
    root = new_scratch_path(spark, "lake")
    defaults = {
        "folders": {layer: f"{root}/{layer}" for layer in LAYERS},
        "dataset": f"trial_{uuid4().hex}",
        "retry_delay_seconds": 0,
    }
    files.write_text(spark, f"{root}/config.json", json.dumps(defaults | settings))
    return f"{root}/config.json"


def create_scratch_lake(spark: SparkSession, **settings: Any) -> Lake:
    """Create a temporary lake from a configuration written by ``write_scratch_config``."""
    return Lake.from_config(spark, write_scratch_config(spark, **settings))
