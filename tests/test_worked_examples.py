"""Edge case tests for queries, using inputs small enough to verify by hand. All text is synthetic."""

import json
import math

import pytest

from marketstrata.catalog import all_queries
from tests.support import (
    PRICE_HEADER,
    make_response,
    article,
    assert_same_rows,
    make_bar,
    day,
    make_date_range,
    time,
    write_inputs,
)

DAYS = make_date_range("2025-03-03", 40)
DATES = list(map(day, DAYS))


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, bars=(), articles=(), **tables):
        folder = write_inputs(
            tmp_path / name,
            {"raw_stock_prices": bars, "raw_news_articles": articles, **tables},
        )
        return all_queries()[name](spark, folder)

    return run_query


def make_bars_from_closes(ticker, closes, dates=DAYS):
    return [make_bar(ticker, date, float(close)) for date, close in zip(dates, closes)]


def make_bars_from_returns(ticker, returns_pct, dates=DAYS, **overrides):
    """Build bars that open at 100 and have the given open-to-close percentage returns."""
    return [
        make_bar(ticker, date, 100.0 + return_pct, open=100.0, **overrides)
        for date, return_pct in zip(dates, returns_pct)
    ]


def make_articles(ticker, date, count):
    return [
        article(ticker, f"{date}/{index}", published=date) for index in range(count)
    ]


def make_news_response(response_id, *articles, **metadata):
    return make_response(
        response_id, json.dumps({"status": "ok", "articles": articles}), **metadata
    )


def test_equal_moving_averages_do_not_trigger_crossover(run):
    # From the 30th bar on, the short average relative to the long one is: equal, above, equal, above, equal, below.
    bars = make_bars_from_closes(
        "A", [100] * 30 + [121, 79, 121, 79, 79]
    ) + make_bars_from_closes("EARLY", [100] * 20 + [150] + [50] * 9)
    assert_same_rows(
        run("moving_average_crossovers", bars),
        [("A", DATES[34], "down", 79.0, 97.0, 99.3)],
    )


def test_period_bars_handle_week_spanning_month_boundary(run):
    bars = [
        make_bar("A", "2025-03-30", 10.0, 1, open=None, high=None, low=None),
        make_bar("A", "2025-03-31", 11.0, 20, open=9.0, high=15.0, low=8.0),
        make_bar("A", "2025-04-01", 12.0, 300, high=13.0, low=7.0),
    ]
    expected = [
        ("A", "week", day("2025-03-24"), 1, None, None, None, 10.0, 1),
        ("A", "week", day("2025-03-31"), 2, 9.0, 15.0, 7.0, 12.0, 320),
        ("A", "month", day("2025-03-01"), 2, None, 15.0, 8.0, 11.0, 21),
        ("A", "month", day("2025-04-01"), 1, 12.0, 13.0, 7.0, 12.0, 300),
    ]
    assert_same_rows(run("period_bars", bars), expected)


def test_volatility_includes_only_returns_up_to_fifty_percent(run):
    bars = [
        make_bar("A", DAYS[0], 100.0, high=90.0, low=110.0),
        make_bar("A", DAYS[1], 151.0, open=100.0),
        make_bar("A", DAYS[2], 150.0, open=100.0, low=120.0),
        *make_bars_from_returns("B", [30] + [0] * 30),
    ]
    expected = [
        ("A", DATES[0], 1, None, None),
        ("A", DATES[2], 2, 50 / math.sqrt(2), 20.0),
        ("B", DATES[29], 30, math.sqrt(30), 0.0),
        ("B", DATES[30], 30, 0.0, 0.0),
    ]
    assert_same_rows(
        run("rolling_volatility", bars).where("ticker = 'A' OR bars = 30"), expected
    )


def test_max_drawdown_breaks_ties_by_earliest_date(run):
    bars = (
        make_bars_from_closes("A", [10, 10, 5, 0, 10, 20, 10])
        + make_bars_from_closes("UP", [1, 2])
        + make_bars_from_closes("DOWN", [4, 3])
    )
    expected = [
        ("A", 50.0, DATES[0], DATES[2], DATES[4]),
        ("UP", 0.0, *[None] * 3),
        ("DOWN", 25.0, *DATES[:2], None),
    ]
    assert_same_rows(run("max_drawdown", bars), expected)


def test_top_movers_keep_top_ten_and_break_ties_by_ticker(run):
    bars = [
        bar for ticker in "KJIHGFEDCBA" for bar in make_bars_from_returns(ticker, [1])
    ]
    bars += (
        make_bars_from_returns("Y", [0], volume=900)
        + make_bars_from_returns("Z", [-2])
        + make_bars_from_returns("WILD", [-51], volume=999)
    )
    expected = [
        *(
            (DATES[0], "gainers", rank, ticker, 1.0, 100)
            for rank, ticker in enumerate("ABCDEFGHIJ", 1)
        ),
        (DATES[0], "losers", 1, "Z", -2.0, 100),
        (DATES[0], "most_active", 1, "Y", 0.0, 900),
        *(
            (DATES[0], "most_active", rank, ticker, 1.0, 100)
            for rank, ticker in enumerate("ABCDEFGHI", 2)
        ),
    ]
    assert_same_rows(run("daily_top_movers", bars), expected)


def test_monthly_ranking_allows_ties_and_requires_previous_month(run):
    dates = ["2025-01-31", "2025-02-03", "2025-02-28"]
    february = day("2025-02-01")
    bars = (
        make_bars_from_closes("A", [10, 99, 11], dates)
        + make_bars_from_closes("B", [20, 22, 0], dates)
        + make_bars_from_closes("C", [10, 9, 9], dates)
    )
    bars += make_bars_from_closes("GAP", [10, 50], ["2025-01-31", "2025-03-03"])
    expected = [
        (february, "A", 11.0, 10.0, 1, 3),
        (february, "B", 22.0, 10.0, 1, 3),
        (february, "C", 9.0, -10.0, 3, 3),
    ]
    assert_same_rows(run("monthly_performance_ranking", bars), expected)


def test_market_index_compounds_daily_returns(run):
    bars = (
        make_bars_from_returns("A", [40, -50])
        + make_bars_from_returns("B", [-10, 10])
        + make_bars_from_returns("C", [0, 60])
    )
    expected = [
        (DATES[0], 3, 1, 1, 300, 10.0, 110.0),
        (DATES[1], 2, 1, 1, 200, -20.0, 88.0),
    ]
    assert_same_rows(run("market_breadth", bars), expected)


def test_beta_requires_thirty_bars(run):
    # The market return alternates between 1% and 3%.
    bars = (
        make_bars_from_returns("A", [0, 4] * 15)
        + make_bars_from_returns("FLAT", [2] * 30)
        + make_bars_from_returns("NEW", range(29), make_date_range("2025-06-01", 29))
    )
    assert_same_rows(
        run("ticker_beta", bars),
        [("A", 30, 2.0, -2.0, 1.0), ("FLAT", 30, 0.0, 2.0, None)],
    )


def test_lagged_correlation_detects_news_leading_returns_by_one_bar(run):
    # Correlate article counts 1, 0, 0, 0 with returns 0, -3, 0, 0 and a constant volume.
    result_df = run(
        "news_price_correlation",
        make_bars_from_returns("A", [0, -3, 0, 0]),
        make_articles("A", DAYS[0], 1),
    )
    expected = [
        ("A", -2, 2, None, None, None),
        ("A", -1, 3, None, None, None),
        ("A", 0, 4, 1 / 3, -1 / 3, None),
        ("A", 1, 3, -1.0, 1.0, None),
        ("A", 2, 2, None, None, None),
    ]
    assert_same_rows(result_df, expected)


def test_attention_spike_requires_four_times_trailing_thirty_day_average(run):
    articles = (
        make_articles("A", DAYS[0], 30)
        + make_articles("A", DAYS[30], 4)
        + make_articles("B", DAYS[0], 30)
        + make_articles("B", DAYS[30], 3)
    )
    articles += (
        make_articles("B", DAYS[31], 3)
        + make_articles("C", DAYS[0], 2)
        + make_articles("C", None, 5)
    )
    expected = [
        ("A", DATES[0], 30, 0, None),
        ("A", DATES[30], 4, 30, 4.0),
        ("B", DATES[0], 30, 0, None),
        ("B", DATES[31], 3, 3, 30.0),
    ]
    assert_same_rows(run("attention_spikes", articles=articles), expected)


def test_event_study_matches_spike_to_next_bar_within_seven_days(run):
    dates = [DAYS[0], DAYS[10], DAYS[11]]
    bars = make_bars_from_returns("A", [2, 10, -4], dates) + make_bars_from_returns(
        "B", [0, 2, 2], dates
    )
    spike_articles = make_articles("A", DAYS[3], 3) + make_articles("B", DAYS[2], 3)
    expected = [(-1, 1, 1.0, 1.0), (0, 1, 4.0, 4.0), (1, 1, -3.0, 3.0)]
    assert_same_rows(run("spike_event_study", bars, spike_articles), expected)


def test_news_exactly_at_market_close_belongs_to_same_session(run):
    friday, monday = "2025-03-07", "2025-03-10"
    calendar = [
        (day(date), time(f"{date} 14:30"), time(f"{date} 21:00"))
        for date in (friday, monday)
    ]
    times_of_day = "14:29", "14:30", "21:00", "21:00:00.000001"
    timestamps = [
        f"{date} {time_of_day}"
        for date in (friday, monday)
        for time_of_day in times_of_day
    ]
    articles = [
        article(url=timestamp, published=timestamp) for timestamp in (*timestamps, None)
    ]
    expected = [("A", day(friday), 3, 1, 2, 0), ("A", day(monday), 4, 2, 2, 1)]
    assert_same_rows(
        run("news_by_trading_session", articles=articles, market_calendar=calendar),
        expected,
    )


def test_null_empty_and_differently_cased_sources_are_grouped_separately(run):
    articles = [
        article("A"),
        article("B", source=" Wire "),
        article(url="undated", published=None),
    ]
    articles += [
        article(url=str(source), source=source) for source in ("wire", "", None)
    ]
    march = day("2025-03-01")
    expected = [
        (march, "Wire", 2, 2, 0.4, 1),
        *((march, source, 1, 1, 0.2, 2) for source in ("wire", "", None)),
    ]
    assert_same_rows(run("source_coverage_share", articles=articles), expected)


def test_peer_correlation_uses_overlapping_dates(run):
    bars = (
        make_bars_from_returns("A", [1, 2, 3, 4])
        + make_bars_from_returns("B", [1, 3, 2, 70])
        + make_bars_from_returns("C", [5, 5, 5])
    )
    shared_articles = [
        article(ticker, url) for ticker in "ABCD" for url in ("u", "v")
    ] + [article("E", "u"), article("E", " u")]
    expected = [("A", "B", 2, 3, 0.5), ("A", "C", 2, 3, None), ("B", "C", 2, 3, None)]
    expected += [(ticker, "D", 2, 0, None) for ticker in "ABC"]
    assert_same_rows(run("peer_return_correlation", bars, shared_articles), expected)


def test_article_revisions_compare_first_and_latest_titles(run):
    titles_by_url = {
        "edited": ["a", " [Removed]"],
        "retracted": [None, "[Removed]"],
        "blanked": ["a", " "],
        "padded": ["a", " a "],
        "restored": ["a", "b", "a"],
        "": ["a", "b"],
    }
    articles = [
        article(url=url, title=title, loaded=date)
        for url in titles_by_url
        for title, date in zip(titles_by_url[url], DAYS)
    ]
    load_stats = 2, time(DAYS[0]), time(DAYS[1])
    expected = [
        ("A", "edited", "edited", "a", "[Removed]", *load_stats),
        ("A", "retracted", "retracted", None, "[Removed]", *load_stats),
        ("A", "blanked", "blanked", "a", "", *load_stats),
    ]
    assert_same_rows(run("article_revisions", articles=articles * 2), expected)


def test_layer_reconciliation_accounts_for_every_raw_row(run):
    bars = [
        make_bar(),
        make_bar(),
        make_bar(date=DAYS[1]),
        make_bar(date=DAYS[1], volume=0, loaded="2025-12-21"),
    ]
    articles = [
        article(),
        article(),
        article(url="late", published=DAYS[1]),
        article(url="x", title=" "),
        article("B"),
    ]
    expected = [
        ("prices", "A", 4, 2, 1, 1, 1),
        ("news", "A", 4, 1, 1, 2, 1),
        ("news", "B", 1, 0, 0, 1, 0),
    ]
    assert_same_rows(run("layer_reconciliation", bars, articles), expected)


def test_backfill_window_covers_thirty_bars_before_run_date(run):
    bars = make_bars_from_closes(
        "A", [1] * 32, make_date_range("2025-10-31", 32)
    ) + make_bars_from_closes("B", [1, 1], ["2025-10-31", "2025-11-01"])
    result_df = run("backfill_window", bars).select(
        "ticker", "date", "age_bars", "within_30_days"
    )
    expected = [
        ("A", day(f"2025-11-{31 - age:02d}"), age, True) for age in range(1, 31)
    ]
    assert_same_rows(
        result_df,
        [
            *expected,
            ("B", day("2025-11-01"), 1, True),
            ("B", day("2025-10-31"), 2, False),
        ],
    )


def test_source_lagging_exactly_one_day_is_not_stale(run):
    bars = [
        make_bar("UNTRACKED", loaded="2025-12-21"),
        make_bar("A", volume=0),
        make_bar("B", loaded="2025-12-19 23:30"),
    ]
    result_df = run(
        "source_freshness",
        bars,
        [article(published=None)],
        ticker_universe=[("A", "a"), ("B", "b")],
    )
    expected = [
        ("A", "prices", time("2025-12-20"), DATES[0], 24.0, False),
        ("B", "prices", time("2025-12-19 23:30"), DATES[0], 24.5, True),
        ("A", "news", time("2025-12-20"), None, 0.0, False),
        ("B", "news", None, None, None, True),
    ]
    assert_same_rows(result_df, expected)


def test_load_counts_include_failed_and_duplicate_responses(run):
    body = PRICE_HEADER + "\n2025-12-01 00:00:00,1,1,1,1,1" * 2 + "\ncut"
    fetches = [
        make_response(1, body),
        make_response(2, body),
        make_response(3, body, "a", error="timeout"),
    ]
    result_df = run(
        "load_counts",
        price_fetches=fetches,
        news_responses=[make_news_response(1, {}, 7, {}), make_news_response(2)],
    )
    expected = [
        ("prices", "ticker", "A", 2, 2, 4),
        ("prices", "ticker", "a", 1, 0, 0),
        ("prices", "run", None, 3, 2, 4),
        ("news", "ticker", "A", 2, 1, 2),
        ("news", "run", None, 2, 1, 2),
    ]
    assert_same_rows(result_df.drop("run_date"), expected)


def test_ticker_with_only_invalid_rows_is_not_reported_missing(run):
    universe = [("A", "Alder"), ("B", "Birch OR Betula"), ("C", "Cedar")]
    bars = [make_bar("A", volume=0), make_bar("B"), make_bar("c")]
    result_df = run(
        "missing_tickers", bars, [article(title="")], ticker_universe=universe
    )
    expected = [
        ("B", "Birch OR Betula", '"Birch OR Betula" AND stock', True, False),
        ("C", "Cedar", '"Cedar" AND stock', False, False),
    ]
    assert_same_rows(result_df, expected)


def test_schema_drift_distinguishes_absent_from_null_and_numeric_strings_from_numbers(
    run,
):
    raw_article = {
        "source": "Wire",
        "title": "12",
        "description": None,
        "URL": [],
        "publishedAt": 12,
    }
    result_df = run(
        "response_schema_drift",
        news_responses=[
            make_news_response(1, raw_article, raw_article),
            make_news_response(2, {}, error="late"),
        ],
    )
    expected = [
        ("source", "string", 2, "wrong_type"),
        ("title", "string", 2, "ok"),
        ("description", "null", 2, "missing"),
        ("url", "absent", 2, "missing"),
        ("URL", "array", 2, "unused"),
        ("publishedAt", "number", 2, "wrong_type"),
    ]
    assert_same_rows(result_df.drop("run_date"), expected)


def test_chart_moving_averages_use_row_based_windows(run):
    bars = make_bars_from_closes("A", [80] + [10] * 7, DAYS[::2])
    result_df = run(
        "chart_series",
        bars,
        make_articles("A", DAYS[13], 5) + make_articles("A", DAYS[14], 2),
    )
    expected = [
        ("A", 1, DATES[0], 80.0, 80.0, 80.0, 0),
        ("A", 3, DATES[4], 10.0, 33.3333, 33.3333, 0),
        ("A", 7, DATES[12], 10.0, 20.0, 20.0, 0),
        ("A", 8, DATES[14], 10.0, 10.0, 18.75, 2),
    ]
    assert_same_rows(result_df.where("position IN (1, 3) OR position > 6"), expected)


def test_article_feed_sorts_null_dates_first_and_escapes_html_once(run):
    articles = [
        article(url="a?b&c", title="<'&amp;\">", published=None, source=None),
        *make_articles("A", "2025-03-05", 10),
    ]
    expected = [
        ("A", 1, None, "&lt;&#x27;&amp;amp;&quot;&gt;", "", "", "a?b&amp;c"),
        *(
            ("A", index + 2, "Mar 05, 2025", "Title", "Wire", "", f"2025-03-05/{index}")
            for index in range(9)
        ),
    ]
    assert_same_rows(run("article_feed", articles=articles), expected)
