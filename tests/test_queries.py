"""Compare every query that has an exact SQL equivalent against DuckDB on sample, edge-case and empty tables."""

import re

import pytest

from lakeloom.bronze import expected_sql as bronze_sql
from lakeloom.cli import QUERIES
from lakeloom.gold import expected_sql as gold_sql
from lakeloom.quality import expected_sql as quality_sql
from lakeloom.reports import expected_sql as reports_sql
from lakeloom.silver import expected_sql as silver_sql
from tests.support import assert_matches_sql

EXPECTED_SQL = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in (bronze_sql, silver_sql, gold_sql, quality_sql, reports_sql)
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="class")
def comparisons(spark, data_dir, side_by_side):
    def verify_query(name):
        df = QUERIES[name](spark, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython",
            df._jdf.queryExecution().simpleString(),
        )
        assert_matches_sql(df, EXPECTED_SQL[name], data_dir)

    return side_by_side(verify_query)


@pytest.mark.parametrize("name", EXPECTED_SQL)
class TestQuery:
    def test_matches_reference_sql_without_cross_joins_or_python_udfs(
        self, comparisons, name
    ):
        comparisons[name].result()


def test_only_approximate_queries_and_models_lack_reference_sql():
    queries_without_sql = {
        name
        for name in QUERIES.keys() - EXPECTED_SQL
        if not name.startswith("approx_") and "_model" not in name
    }
    assert queries_without_sql == {
        "airport_hub_rank",
        "airport_demand_forecast",
        "passenger_segments",
    }
