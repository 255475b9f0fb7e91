import math
import random

from marketstrata.models import gold, silver
from tests.awkward import generate_edge_case_tables
from tests.support import (
    article,
    assert_same_rows,
    make_bar,
    day,
    make_date_range,
    make_table_df,
    time,
)


def bars_of(spark, *rows):
    return silver.bars(make_table_df(spark, "raw_stock_prices", rows))


def articles_of(spark, *rows):
    return silver.articles(make_table_df(spark, "raw_news_articles", rows))


def test_bar_is_dropped_when_latest_version_is_invalid(spark):
    older = [make_bar(ticker, loaded="2025-03-04") for ticker in "ABCDE"]
    newer = [
        make_bar("A", volume=0),
        make_bar("B", close=None),
        make_bar("C", close=math.nan),
        make_bar("D", "2025-03-03 16:00", 11.0),
    ]
    assert_same_rows(
        bars_of(spark, *older, *newer).select("ticker", "close"),
        [("D", 11.0), ("E", 10.0)],
    )


def test_timestamp_ties_are_broken_by_volume_then_finite_close(spark):
    bars_df = bars_of(
        spark,
        make_bar(close=99.0, volume=1),
        make_bar(close=math.inf),
        make_bar(close=12.0),
        make_bar(close=11.0),
    )
    assert_same_rows(bars_df.select("close"), [(12.0,)])


def test_computes_daily_return_and_price_range(spark):
    bars_df = bars_of(
        spark,
        make_bar("A", close=4.0, open=3.0, high=4.00005, low=3.0),
        make_bar("B", open=0.0, high=None),
    )
    expected = [("A", 33.3333, 1.0001), ("B", None, None)]
    assert_same_rows(
        bars_df.select("ticker", "daily_return_pct", "price_range"), expected
    )


def test_titles_are_validated_before_trimming(spark):
    titles = ["[Removed]", " [Removed] ", "  ", "", None, "\t", " Fine "]
    articles_df = articles_of(
        spark, *(article(url=str(i), title=title) for i, title in enumerate(titles))
    )
    assert_same_rows(articles_df.select("title"), [("[Removed]",), ("\t",), ("Fine ",)])


def test_articles_are_deduplicated_by_ticker_and_untrimmed_url(spark):
    keys = [("A", "u"), ("A", " u"), ("B", "u"), ("B", None), ("B", None)]
    articles_df = articles_of(spark, *(article(*key) for key in keys))
    assert_same_rows(
        articles_df.select("ticker", "url"),
        [("A", "u"), ("A", "u"), ("B", "u"), ("B", None)],
    )


def test_retraction_removes_earlier_article_version(spark):
    assert articles_of(
        spark, article(loaded="2025-03-04"), article(title="[Removed]")
    ).isEmpty()


def test_rolling_windows_are_row_based_and_allow_partial_frames(spark):
    dates = make_date_range("2025-01-01", 8, step=20)
    rows = [
        make_bar(date=date, close=i + 1.0, open=None) for i, date in enumerate(dates)
    ]
    first, *_, last = (
        gold.ticker_performance(bars_of(spark, *rows)).orderBy("date").collect()
    )
    assert first[2:] == (1.0, 100, 1.0, 1.0, 100, None)
    assert last[2:] == (8.0, 100, 5.0, 4.5, 700, None)


def test_volume_overflow_nulls_only_affected_totals(spark):
    bars_df = bars_of(
        spark, make_bar(volume=2**63 - 1), make_bar(date="2025-03-04"), make_bar("B")
    )
    totals_df = gold.ticker_performance(bars_df).select("ticker", "total_volume_7d")
    assert_same_rows(totals_df, [("A", 2**63 - 1), ("A", None), ("B", 100)])


def test_articles_without_bar_or_date_count_only_in_news_volume(spark):
    articles_df = articles_of(
        spark,
        *(
            article(url=str(i), source=source)
            for i, source in enumerate(["b", " B", "B", "", None])
        ),
        article(url="weekend", published="2025-03-01 23:59", source=None),
        article(url="undated", published=None),
    )
    summary_df = gold.daily_summary(
        bars_of(spark, make_bar(), make_bar(date="2025-03-04")),
        gold.daily_article_counts(articles_df),
    )
    assert_same_rows(
        summary_df.select("date", "news_article_count"),
        [(day("2025-03-03"), 5), (day("2025-03-04"), 0)],
    )
    assert_same_rows(
        gold.news_volume(articles_df).drop("ticker", "latest_article"),
        [
            (day("2025-03-03"), 5, ", B, b", time("2025-03-03 12:00")),
            (day("2025-03-01"), 1, "", time("2025-03-01 23:59")),
            (None, 1, "Wire", None),
        ],
    )


def test_silver_models_are_invariant_to_row_order_and_duplicates(spark):
    tables = generate_edge_case_tables()
    rng = random.Random(1)
    for build_model, rows in (
        (bars_of, tables["raw_stock_prices"]),
        (articles_of, tables["raw_news_articles"]),
    ):
        assert_same_rows(
            build_model(spark, *rng.sample(rows * 2, 2 * len(rows))),
            build_model(spark, *rows),
        )
