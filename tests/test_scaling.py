"""Tests for the physical plan properties that jobs rely on when tables are large or skewed."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from marketstrata.analytics import market
from marketstrata.audit import revisions
from marketstrata.catalog import all_queries
from marketstrata.ingest import loads
from marketstrata.models.views import Models
from marketstrata.operators.joins import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    join_on_key,
    split_by_keys,
)
from marketstrata.operators.projection import repartition_small_scan
from marketstrata.operators.selection import filter_by_keys
from marketstrata.serving import overview, pages
from marketstrata.sources.scratch import materialize
from tests.support import (
    make_response,
    assert_same_rows,
    day,
    make_table_df,
    count_rows_shuffled,
)

SHUFFLE = "Exchange hashpartitioning"


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@pytest.fixture
def models(spark, awkward_folder, settings):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.autoBroadcastJoinThreshold": "10m",
        }
    )
    return Models.of(spark, awkward_folder)


@pytest.mark.parametrize(
    "model, shuffles",
    [
        ("bars", 1),
        ("articles", 1),
        ("performance", 2),
        ("news_volume", 2),
        ("summary", 3),
    ],
)
def test_models_have_expected_shuffle_count(models, model, shuffles):
    assert get_query_plan(getattr(models, model)).count(SHUFFLE) == shuffles


def test_partial_window_group_limit_precedes_every_shuffle(models):
    for df in (
        models.bars,
        models.articles,
        overview.news_feed(models.articles),
        market.top_movers(models.bars),
    ):
        plan = get_query_plan(df)
        assert (
            len(re.findall(rf"{SHUFFLE}.*\n.*WindowGroupLimit.*Partial", plan))
            == plan.count(SHUFFLE)
            > 0
        )


def test_unbounded_join_sides_are_not_auto_broadcast(models):
    joined_dfs = (
        models.summary,
        overview.headlines(models.bars, models.article_counts),
        revisions.adjusted_closes(
            models.bars, revisions.restatements(models.raw_prices)
        ),
        revisions.summary_as_of(
            models.raw_prices, models.raw_news, [day("2025-10-01")]
        ),
    )
    assert not any("Broadcast" in get_query_plan(df) for df in joined_dfs)


@pytest.mark.parametrize(
    "name",
    [
        "missing_tickers",
        "source_freshness",
        "failed_tickers_by_run",
        "layer_reconciliation",
        "model_tests",
    ],
)
def test_default_session_broadcasts_only_bounded_join_sides(
    plain_session, awkward_folder, name
):
    calendar_broadcasts = 1 if name == "failed_tickers_by_run" else 0
    assert (
        get_query_plan(all_queries()[name](plain_session, awkward_folder)).count(
            "BroadcastExchange"
        )
        == calendar_broadcasts
    )


def test_rolling_metrics_share_one_window_operator(models):
    assert (
        get_query_plan(models.performance).count("Window [")
        == get_query_plan(models.bars).count("Window [") + 1
    )


def test_gold_models_prune_unused_text_columns(models):
    assert "source:string" not in get_query_plan(models.summary)
    assert "source:string" in get_query_plan(models.news_volume)
    assert "description:string" not in get_query_plan(models.summary) + get_query_plan(
        models.news_volume
    )


def test_page_pushes_down_ticker_filter(models):
    assert "EqualTo(ticker,AAA)" in get_query_plan(
        pages.ARTICLES_PAGE.render(models.articles, "AAA")
    )


def test_skew_join_splits_hot_key_when_joining_with_own_aggregate(spark, settings):
    settings(
        {
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 4 = 0, id, -1) AS key"
    )
    joined_df = join_on_key(
        skewed_df, skewed_df.groupBy("key").agg(F.min("id").alias("least")), ["key"]
    )
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_query_plan(joined_df)


def test_join_side_is_broadcast_only_within_size_limit(spark):
    def is_broadcast(measured_bytes):
        return "Broadcast" in get_query_plan(
            spark.range(9).join(
                broadcast_if_small(spark.range(3), measured_bytes), "id"
            )
        )

    assert is_broadcast(MAX_BROADCAST_BYTES) and not is_broadcast(
        MAX_BROADCAST_BYTES + 1
    )


def test_bloom_filter_false_positives_do_not_drop_rows_or_split_keys(
    spark, monkeypatch
):
    monkeypatch.setattr("marketstrata.operators.joins._FILTER_WORDS", 2)
    df = spark.range(1000).selectExpr("id", "nullif(id % 500, 0) AS key")
    candidate_df, unmatched_df = split_by_keys(df, df.where("id < 50"), ["key"])
    assert_same_rows(candidate_df.union(unmatched_df), df)
    candidate_keys, unmatched_keys = (
        {row.key for row in split_df.collect()}
        for split_df in (candidate_df, unmatched_df)
    )
    assert (
        candidate_keys > {None, *range(1, 50)}
        and unmatched_keys
        and not candidate_keys & unmatched_keys
    )


def test_unmatched_keys_are_filtered_before_shuffle(spark, settings):
    settings({"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(1000).selectExpr("id", "-id AS value")
    assert (
        count_rows_shuffled(filter_by_keys(df, spark.range(5), max_listed=2), "value")
        == 5
    )


def test_already_loaded_responses_are_filtered_before_shuffle(spark, lake):
    # The failed requests are synthetic test data.
    responses_df = make_table_df(
        spark,
        "price_fetches",
        [make_response(fetch_id, None, error="timeout") for fetch_id in range(50)],
    )
    loads.load_prices(lake, responses_df.where("fetch_id != 7"), allow_empty=True)
    new_responses_df = loads._filter_new_responses(lake, loads.PRICE_FEED, responses_df)
    assert count_rows_shuffled(new_responses_df, "body") == 1
    assert_same_rows(
        new_responses_df.select(responses_df.columns),
        responses_df.where("fetch_id = 7"),
    )


def test_scan_is_repartitioned_only_when_cores_are_underutilized(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        SHUFFLE
        in get_query_plan(
            repartition_small_scan(spark.range(99, numPartitions=1), "id")
        )
    ) == (cores > 2)
    assert SHUFFLE not in get_query_plan(
        repartition_small_scan(spark.range(99, numPartitions=cores), "id")
    )


def test_materialize_uses_reliable_checkpoint(spark):
    assert (
        "ReliableCheckpointRDD"
        in materialize(spark.range(3)).rdd.toDebugString().decode()
    )
