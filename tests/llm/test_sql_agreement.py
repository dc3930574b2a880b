"""Tests that corpus jobs expressible in SQL match the equivalent DuckDB queries."""

import pytest

from podiumcast.llm import queries, queries_sql
from tests.comparison import assert_matches_sql, get_sample_dir


@pytest.mark.parametrize(
    ("query", "statement", "scale"),
    [
        (
            queries.benchmark_contamination,
            queries_sql.BENCHMARK_CONTAMINATION,
            "sf0.01",
        ),
        (
            queries.pages_without_boilerplate,
            queries_sql.PAGES_WITHOUT_BOILERPLATE,
            "sf0.1",
        ),
        (queries.quality_verdicts, queries_sql.QUALITY_VERDICTS, "sf0.01"),
    ],
    ids=["contamination", "boilerplate", "quality"],
)
def test_result_matches_sql(spark, query, statement, scale):
    sample_dir = str(get_sample_dir(scale))
    assert_matches_sql(query(spark, sample_dir), statement, sample_dir)
