import re

import pytest

from marketstrata.incremental.refresh import stage_new_loads
from marketstrata.models import gold, silver
from marketstrata.models.store import SUMMARY
from marketstrata.plans.build import build_models, building
from marketstrata.serving import overview, pages
from marketstrata.serving.dashboard import Dashboard
from marketstrata.sources.inputs import InputReader
from marketstrata.sources.lake import Lake
from tests.support import (
    article,
    assert_same_rows,
    make_bar,
    day,
    make_date_range,
    count_files_read,
    make_table_df,
    write_inputs,
)

PAGES = list(pages.PAGES.values())
DAYS = make_date_range("2025-03-03", 12)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    tables = {
        "raw_stock_prices": [make_bar("A"), *(make_bar("O'B", date) for date in DAYS)],
        "raw_news_articles": [
            article("NEWS"),
            article("O'B", "undated", published=None),
        ]
        + [article("O'B", date, published=date) for date in DAYS],
    }
    lake = Lake.scratch(spark).with_history(
        InputReader(spark, write_inputs(tmp_path_factory.mktemp("pages"), tables))
    )
    with building(lake) as build:
        build.publish()
    return lake


@pytest.mark.parametrize("page", PAGES)
@pytest.mark.parametrize("ticker", ["NEWS", "a", "' OR '1'='1"])
def test_page_rejects_ticker_without_bars(built, page, ticker):
    with pytest.raises(pages.UnknownTickerError):
        page.read(built, ticker)


@pytest.mark.parametrize("page, length", list(zip(PAGES, (12, 12, 13, 10))))
def test_pages_are_sorted_and_support_uppercase_column_names(built, page, length):
    page_df = page.read(built, "O'B", upper_case=True)
    assert all(name.isupper() for name in page_df.columns)
    assert [row.POSITION for row in page_df.collect()] == list(range(1, length + 1))


def test_news_pages_sort_by_date_descending_nulls_first(built):
    assert [row.url for row in pages.ARTICLES_PAGE.read(built, "O'B").take(2)] == [
        "undated",
        DAYS[-1],
    ]
    assert [row.date for row in pages.NEWS_VOLUME_PAGE.read(built, "O'B").take(2)] == [
        None,
        day(DAYS[-1]),
    ]


def test_default_ticker_is_first_with_bars_even_without_news(built):
    assert (
        pages.HISTORY_PAGE.read(built).count(),
        pages.NEWS_VOLUME_PAGE.read(built).count(),
    ) == (1, 0)


def test_read_sql_binds_parameters_as_literals(built):
    query = (
        "SELECT count(*) AS articles FROM silver_news_articles WHERE ticker = :ticker"
    )
    assert (
        pages.read_sql(built, query, {"ticker": "O'B"}, upper_case=True)
        .first()
        .ARTICLES
        == 13
    )
    assert pages.read_sql(built, query, {"ticker": "' OR '1'='1"}).first().articles == 0


def test_ticker_choices_fall_back_to_ticker_universe(spark):
    bars_df = silver.bars(
        make_table_df(spark, "raw_stock_prices", [make_bar(volume=0)])
    )
    choices_df = overview.ticker_choices(
        bars_df, make_table_df(spark, "ticker_universe", [("Z", "z"), ("B", "b")])
    )
    assert_same_rows(choices_df, [("B", 1), ("Z", 2)])


def test_tiles_format_headline_metrics(spark):
    bars = [
        make_bar("ONE", close=1234.5, volume=1_204_300, high=None),
        make_bar("DOWN", "2025-01-02", 100.001),
        make_bar("DOWN", close=100.0, high=101.005),
        make_bar("ZERO", "2025-01-02", 0.0),
        make_bar("ZERO", close=-1.0),
    ]
    counts_df = gold.daily_article_counts(
        silver.articles(make_table_df(spark, "raw_news_articles", [article("DOWN")]))
    )
    assert_same_rows(
        overview.tiles(
            overview.headlines(
                silver.bars(make_table_df(spark, "raw_stock_prices", bars)), counts_df
            )
        ),
        [
            ("ONE", "$1234.50", "$+0.00 (+0.00%)", "1,204,300", None, "0"),
            ("DOWN", "$100.00", "$-0.00 (-0.00%)", "100", "$1.01", "1"),
            ("ZERO", "$-1.00", None, "100", "$0.00", "0"),
        ],
    )


@pytest.mark.parametrize("monthly", [False, True])
def test_page_prunes_partitions_by_ticker_bucket(
    spark, lake, tmp_path, capsys, monthly
):
    bars = [
        make_bar(f"T{index}", date)
        for index in range(40)
        for date in ("2025-03-03", "2025-04-03")
    ]
    lake.with_history(
        InputReader(spark, write_inputs(tmp_path / "in", {"raw_stock_prices": bars}))
    )
    if monthly:
        stage_new_loads(lake).publish()
    else:
        build_models(lake)
    page_df = pages.HISTORY_PAGE.read(lake, "T7")
    assert len(page_df.collect()) == 2
    assert (
        4 * count_files_read(page_df)
        == len(lake.read(SUMMARY).inputFiles())
        == (8 if monthly else 4)
    )
    page_df.explain()
    assert re.search(r"PartitionFilters: \[.*bucket#\d+ = \d", capsys.readouterr().out)


def test_dashboard_shows_post_build_loads_only_in_news_feed(spark, lake, tmp_path):
    tables = {"raw_stock_prices": [make_bar()], "raw_news_articles": [article("NEWS")]}
    build_models(
        lake.with_history(InputReader(spark, write_inputs(tmp_path / "in", tables)))
    )
    lake.table("raw_stock_prices").append(
        make_table_df(
            spark, "raw_stock_prices", [make_bar(date="2025-03-04"), make_bar("B")]
        ),
        "late",
    )
    undated_df = make_table_df(
        spark, "raw_news_articles", [article(title="<b>", published=None)]
    )
    lake.table("raw_news_articles").append(undated_df, "late")
    tiles = ["$10.00", "$+0.00 (+0.00%)", "100", "$0.00", "0"]
    expected = [
        ("A", "selector", 1, None, "A", *[None] * 4),
        *(
            ("A", "tile", position, day("2025-03-03"), text, *[None] * 4)
            for position, text in enumerate(tiles, 1)
        ),
        ("A", "chart", 1, day("2025-03-03"), None, 10.0, 10.0, 10.0, 0),
        (
            "A",
            "article",
            1,
            None,
            "### [&lt;b&gt;](u)\n**Source:** *Wire* | **Published:** **\n",
            *[None] * 4,
        ),
    ]
    universe_df = make_table_df(spark, "ticker_universe", [("A", "a"), ("B", "b")])
    for ticker in (None, "A"):
        assert_same_rows(Dashboard(lake, universe_df, ticker).items(), expected)
    for ticker in ("B", "NEWS", "' OR '1'='1"):
        with pytest.raises(pages.UnknownTickerError):
            Dashboard(lake, universe_df, ticker)
