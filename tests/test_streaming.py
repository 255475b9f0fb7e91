"""Tests for streaming restarts and crash recovery. The corrupted files and the access key are synthetic."""

import json

import pytest

from marketstrata import cli
from marketstrata.models.store import SUMMARY
from marketstrata.sources.inputs import InputReader
from marketstrata.sources.lake import RAW_NEWS, RAW_PRICES
from marketstrata.streaming import jobs
from marketstrata.streaming.replay import split_into_batches
from tests.support import (
    PRICE_HEADER,
    make_response,
    article,
    assert_same_rows,
    make_bar,
    day,
    make_table_df,
)

TRUNCATED_PRICE_CSV = f"{PRICE_HEADER}\n2025-12-01 00:00:00,1,1,1,1,1\ncut"


@pytest.fixture
def inbox(spark, tmp_path):
    return InputReader(spark, str(tmp_path / "inbox"))


def append_to_inbox(inbox, table_name, *rows):
    make_table_df(inbox.spark, table_name, rows).write.mode("append").parquet(
        inbox.path(table_name)
    )


@pytest.mark.parametrize("dies_at", [RAW_PRICES, "price_lines"])
def test_price_file_loads_exactly_once_after_mid_batch_crash(
    inbox, lake, crash_before_publishing, dies_at
):
    append_to_inbox(inbox, "price_fetches", make_response(1, f"{PRICE_HEADER}\ncut"))
    jobs.run_available_now(jobs.ingest_prices(inbox, lake))
    append_to_inbox(inbox, "price_fetches", make_response(2, TRUNCATED_PRICE_CSV))
    with crash_before_publishing(dies_at):
        jobs.run_available_now(jobs.ingest_prices(inbox, lake))
    append_to_inbox(inbox, "price_fetches", make_response(3, TRUNCATED_PRICE_CSV))
    jobs.run_available_now(jobs.ingest_prices(inbox, lake))
    assert_same_rows(
        lake.read(RAW_PRICES).select("fetch_id", "line_no"), [(2, 2), (3, 2)]
    )
    assert_same_rows(
        lake.read("price_lines").select("fetch_id", "line_no"), [(1, 2), (2, 3), (3, 3)]
    )


def test_news_stream_continues_after_batch_without_articles(inbox, lake):
    append_to_inbox(
        inbox, "news_responses", make_response(1, None, error="denied: not-a-real-key")
    )
    query = jobs.start_periodic_query(
        jobs.ingest_news(inbox, lake, "not-a-real-key"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        append_to_inbox(
            inbox,
            "news_responses",
            make_response(
                2, json.dumps({"status": "ok", "articles": [{"title": "Up"}]})
            ),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(lake.read(RAW_NEWS).select("response_id", "title"), [(2, "Up")])
    assert_same_rows(
        lake.read("news_fetch_errors").select("message"), [("denied: ***REDACTED***",)]
    )


def test_news_arriving_before_its_bar_is_counted(inbox, lake):
    append_to_inbox(inbox, RAW_PRICES)
    for table_name, row in ((RAW_NEWS, article()), (RAW_PRICES, make_bar())):
        append_to_inbox(inbox, table_name, row)
        assert (
            cli.main(["stream", "models", "--input", inbox.folder, "--lake", lake.root])
            == 0
        )
    assert_same_rows(
        lake.read(SUMMARY).select("ticker", "news_article_count"), [("A", 1)]
    )


def test_quality_monitor_counts_retried_batch_once_and_includes_late_data(
    inbox, lake, crash_before_publishing
):
    append_to_inbox(
        inbox, RAW_PRICES, make_bar(volume=0), make_bar(loaded="2025-03-04")
    )
    with crash_before_publishing(jobs.LOAD_QUALITY):
        jobs.run_available_now(jobs.monitor_quality(inbox, lake))
    append_to_inbox(inbox, RAW_PRICES, make_bar(loaded="2025-03-04"))
    jobs.run_available_now(jobs.monitor_quality(inbox, lake))
    counts_df = lake.read(jobs.LOAD_QUALITY).select(
        "load_date", "row_count", "no_volume"
    )
    assert_same_rows(counts_df, [(day("2025-12-20"), 1, 1), (day("2025-03-04"), 2, 0)])


def test_replay_batches_contain_each_row_exactly_once(spark):
    batches = [
        [row.id for row in batch_df.collect()]
        for batch_df in split_into_batches(spark.range(100), "id", 3)
    ]
    assert sum(batches, []) == list(range(100)) and min(map(len, batches)) >= 30
