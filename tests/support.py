"""Helpers for comparing Spark results with DuckDB and with plain Python values."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeloom.concurrency import run_concurrently


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def utc_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def table(
    spark: SparkSession, schema: StructType | str, *rows: tuple | dict
) -> DataFrame:
    """Create a DataFrame from the given rows, filling omitted values with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def list_parquet_files(folder: str | Path) -> set[Path]:
    """Recursively list the Parquet files under a local directory."""
    return set(Path(str(folder).removeprefix("file:")).rglob("*.parquet"))


def get_parquet_codecs(folder: str | Path) -> set[str]:
    """Return the compression codecs used by the Parquet files under a local directory."""
    footers = map(pq.read_metadata, list_parquet_files(folder))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_row_groups
    }


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def collect_query_results(
    spark: SparkSession, data_dir: str, *queries: Callable
) -> dict[str, list[dict]]:
    """Run the queries concurrently and return their rows, keyed by query name."""
    results = run_concurrently(
        spark,
        [lambda query=query: records(query(spark, data_dir)) for query in queries],
    )
    return {query.__name__: rows for query, rows in zip(queries, results)}


def _plain(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
    if isinstance(value, dict):
        return tuple(map(_plain, value.values()))
    return tuple(map(_plain, value)) if isinstance(value, list | tuple) else value


def _sort_key(value: object) -> str:
    if isinstance(value, tuple):
        return "\0".join(map(_sort_key, value))
    return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)


def _close(actual: object, expected: object) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(map(_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def _assert_rows_equal(
    actual_rows: Iterable[tuple | dict], expected_rows: Iterable[tuple | dict]
) -> None:
    actual_rows, expected_rows = (
        sorted(map(_plain, rows), key=_sort_key)
        for rows in (actual_rows, expected_rows)
    )
    for actual, expected in zip(actual_rows, expected_rows):
        assert _close(
            actual, expected
        ), f"{actual} != {expected} ({len(actual_rows)} rows for {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows for {len(expected_rows)}"


def assert_rows(df: DataFrame, expected: DataFrame | Iterable[tuple | dict]) -> None:
    """Assert that a DataFrame has the expected rows, including duplicate counts, in any order."""
    _assert_rows_equal(
        records(df), records(expected) if isinstance(expected, DataFrame) else expected
    )


def _describe_schema(relation: duckdb.DuckDBPyRelation) -> list[str]:
    return [
        f"{name} {dtype}".removesuffix(" WITH TIME ZONE")
        for name, dtype in zip(relation.columns, relation.types)
    ]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame matches the columns, types and rows of a DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    with duckdb.connect() as conn:
        schemas = [
            _describe_schema(conn.from_arrow(arrow_table))
            for arrow_table in (actual, expected)
        ]
        assert schemas[0] == schemas[1], schemas
        # EXCEPT ALL removes exact matches. The remaining rows may differ only by floating-point rounding.
        conn.register("actual", actual.cast(expected.schema)).register(
            "expected", expected
        )
        unmatched_rows = conn.sql("FROM actual EXCEPT ALL FROM expected").fetchall()
        _assert_rows_equal(
            unmatched_rows, conn.sql("FROM expected EXCEPT ALL FROM actual").fetchall()
        )


def pair_rows_by_key(
    key_columns: list[str], rows: list[dict], expected: list[dict]
) -> list[tuple[dict, dict]]:
    """Pair actual and expected rows by key, asserting that the key sets match and the actual keys are unique."""
    actual_by_key, expected_by_key = (
        {tuple(row[column] for column in key_columns): row for row in side}
        for side in (rows, expected)
    )
    assert actual_by_key.keys() == expected_by_key.keys()
    assert len(rows) == len(actual_by_key)
    return [(row, expected_by_key[key]) for key, row in actual_by_key.items()]


def exact_page_rank(edges: list[tuple], damping: float = 0.85) -> dict:
    """Compute PageRank for ``(src, dst, weight)`` edges by solving the linear system directly."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix.T, np.ones(len(nodes))
    )
    return dict(zip(nodes, scores / scores.sum()))
