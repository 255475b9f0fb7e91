"""Check that every query with a SQL definition returns the same result as that definition."""

import pytest

from marketstrata.catalog import all_queries
from tests.support import assert_matches_sql_definition, has_sql_definition

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_definition(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, any_folder, name):
    assert_matches_sql_definition(QUERIES[name](spark, any_folder), any_folder, name)


@pytest.mark.parametrize(
    "name",
    [
        "available_tickers",
        "build_all_models",
        "co_mention_groups",
        "daily_run_incremental",
        "gated_gold_publish",
        "load_failure_report",
        "model_test_failures",
        "model_tests",
        "news_search_topk",
        "quality_gate_summary",
        "refresh_ticker_performance",
        "serve_daily_history",
        "serve_dashboard",
        "stream_news_bursts",
        "stream_quality_monitor",
    ],
)
def test_query_matches_sql_definition_on_empty_tables(spark, empty_folder, name):
    assert_matches_sql_definition(
        QUERIES[name](spark, empty_folder), empty_folder, name
    )
