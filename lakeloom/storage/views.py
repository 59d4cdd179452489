"""Catalog views over a layer's committed folders, so that readers can query tables by name."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from lakeloom.storage.files import literally


def quote_identifier(name: str) -> str:
    """Quote an arbitrary string as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def parquet_relation(folders: Sequence[str]) -> str:
    """Build a SQL relation over the Parquet files in the given folders of a single table."""
    parent = posixpath.commonprefix(list(folders)).rpartition("/")[0]
    glob_alternatives = ",".join(folder[len(parent) + 1 :] for folder in folders)
    return "parquet." + quote_identifier(
        literally(parent) + "/{" + glob_alternatives + "}"
    )


def publish_view(
    spark: SparkSession,
    view_name: str,
    folder: str,
    schema: StructType,
    queries: Sequence[str],
) -> None:
    """Atomically create or replace ``database.view`` as the union of ``queries`` on the table in ``folder``.

    If there are no queries, create an empty view with the given schema.
    """
    null_columns = ", ".join(
        f"CAST(NULL AS {column.dataType.simpleString()}) AS {quote_identifier(column.name)}"
        for column in schema
    )
    database = view_name.rpartition(".")[0]
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {{layer}}",
        layer=posixpath.dirname(folder),
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS {' UNION ALL '.join(queries or [f'SELECT {null_columns} WHERE false'])}"
    )
