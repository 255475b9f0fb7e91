import pytest

from marketstrata.audit import completeness, revisions
from marketstrata.models import silver
from marketstrata.sources.inputs import InputReader
from marketstrata.sources.lake import RAW_NEWS, RAW_PRICES
from tests.support import (
    article,
    assert_matches_sql_definition,
    assert_same_rows,
    make_bar,
    day,
    make_date_range,
    make_table_df,
    time,
)

DAYS = make_date_range("2025-03-03", 5)


@pytest.mark.parametrize("crowded_above", [0, 100])
def test_restatements_match_sql_definition_regardless_of_skew_threshold(
    spark, awkward_folder, crowded_above
):
    restatements_df = revisions.restatements(
        InputReader(spark, awkward_folder).read(RAW_PRICES), crowded_above
    )
    assert_matches_sql_definition(restatements_df, awkward_folder, "price_restatements")


def test_stock_split_back_adjusts_bars_that_were_not_reloaded(spark):
    pre_split_bars = [
        make_bar(date=date, close=100.0, loaded="2025-03-07") for date in DAYS[:4]
    ]
    post_split_bars = [
        make_bar(date=date, close=25.0, loaded="2025-03-08") for date in DAYS[1:]
    ]
    raw_df = make_table_df(spark, RAW_PRICES, pre_split_bars + post_split_bars)
    restatements_df = revisions.restatements(raw_df)
    assert_same_rows(
        restatements_df, [("A", time("2025-03-08"), time("2025-03-07"), 3, 0.25)]
    )
    adjusted_df = revisions.adjusted_closes(silver.bars(raw_df), restatements_df)
    assert_same_rows(
        adjusted_df.select("missed_restatements", "adjusted_close"),
        [(1, 25.0)] + [(0, 25.0)] * 4,
    )


def test_summary_as_of_excludes_later_loads(spark):
    bars_df = make_table_df(
        spark,
        RAW_PRICES,
        [
            make_bar(loaded="2025-03-04"),
            make_bar(close=12.0, loaded="2025-04-01"),
            make_bar(volume=0),
        ],
    )
    news_df = make_table_df(
        spark,
        RAW_NEWS,
        [article(loaded="2025-03-04"), article(title="[Removed]", loaded="2025-05-05")],
    )
    as_of_dates = list(
        map(day, ("2025-03-01", "2025-04-01", "2025-05-01", "2025-06-01", "2026-01-01"))
    )
    summary_df = revisions.summary_as_of(bars_df, news_df, as_of_dates).select(
        "as_of", "close", "news_article_count"
    )
    assert_same_rows(
        summary_df,
        [
            (as_of_dates[1], 10.0, 1),
            (as_of_dates[2], 12.0, 1),
            (as_of_dates[3], 12.0, 0),
        ],
    )


def test_session_gap_spans_weekend_and_distinguishes_rejected_from_missing_bars(spark):
    sessions = [*DAYS, "2025-03-10", "2025-03-11", "2025-03-12"]
    calendar_df = make_table_df(
        spark,
        "market_calendar",
        [(day(date), time(date), time(date)) for date in sessions],
    )
    rows = [
        make_bar(date="2025-03-05"),
        make_bar(date="2025-03-07", volume=0),
        make_bar(date="2025-03-08"),
        make_bar(date="2025-03-11"),
    ]
    gaps_df = completeness.session_gaps(
        make_table_df(spark, RAW_PRICES, rows), calendar_df
    )
    assert_same_rows(gaps_df, [("A", day("2025-03-06"), day("2025-03-10"), 3, 2)])
