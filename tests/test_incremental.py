import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from marketstrata.incremental import bursts
from marketstrata.incremental.merges import merge_prices, stored_key_months
from marketstrata.incremental.refresh import (
    DERIVED_FROM,
    apply_batch,
    recompute_performance,
)
from marketstrata.models import gold, silver
from marketstrata.models.store import (
    ARTICLE_KEYS,
    LATEST_PERFORMANCE,
    NEWS_VOLUME,
    PERFORMANCE,
    STORED_ARTICLES,
    STORED_BARS,
    SUMMARY,
    read_stored_articles,
    read_stored_bars,
)
from marketstrata.sources.inputs import InputReader
from marketstrata.sources.lake import RAW_NEWS, RAW_PRICES
from tests.awkward import generate_edge_case_tables
from tests.support import (
    article,
    assert_matches_sql_definition,
    assert_same_rows,
    make_bar,
    day,
    make_date_range,
    count_files_read,
    make_table_df,
    count_rows_read,
    count_rows_shuffled,
    time,
    write_inputs,
)


def apply(lake, gold_tables, **batch):
    apply_batch(
        lake,
        {name: make_table_df(lake.spark, name, rows) for name, rows in batch.items()},
        gold_tables,
    )


def test_out_of_order_and_replayed_batches_match_full_build(lake, awkward_folder):
    tables = generate_edge_case_tables()
    rng = random.Random(1)
    shuffled = {
        name: rng.sample(tables[name], len(tables[name]))
        for name in (RAW_PRICES, RAW_NEWS)
    }
    for batch_index in (0, 1, 0, 2):
        apply(
            lake,
            DERIVED_FROM.keys(),
            **{name: rows[batch_index::3] for name, rows in shuffled.items()},
        )
    for name in (SUMMARY, PERFORMANCE, NEWS_VOLUME):
        assert_matches_sql_definition(lake.read(name), awkward_folder, name)
    assert_matches_sql_definition(
        lake.read(LATEST_PERFORMANCE), awkward_folder, "stream_latest_performance"
    )


def test_late_arriving_older_version_does_not_restore_deleted_rows(lake):
    apply(
        lake,
        [],
        raw_stock_prices=[make_bar(volume=0)],
        raw_news_articles=[article(title="[Removed]", published=None)],
    )
    apply(
        lake,
        [],
        raw_stock_prices=[make_bar(loaded="2025-03-04")],
        raw_news_articles=[article(loaded="2025-03-04")],
    )
    assert read_stored_bars(lake.table(STORED_BARS).current()).isEmpty()
    assert read_stored_articles(lake.table(STORED_ARTICLES).current()).isEmpty()


def test_correction_rewrites_only_affected_month_partitions(lake):
    tables = (SUMMARY, PERFORMANCE)
    history = [make_bar(date=date) for date in make_date_range("2025-01-01", 180)]
    apply(lake, tables, raw_stock_prices=history, raw_news_articles=[])
    partitions_before = {
        name: lake.table(name).current().slices for name in (STORED_BARS, *tables)
    }
    correction = make_bar(date="2025-03-20", close=11.0, loaded="2025-12-21")
    apply(lake, tables, raw_stock_prices=[correction], raw_news_articles=[])
    partitions_after = {
        name: lake.table(name).current().slices for name in partitions_before
    }
    rewritten = {
        name: sorted(
            dict(partitions_after[name].items() - partitions_before[name].items())
        )
        for name in partitions_before
    }
    assert rewritten == {
        STORED_BARS: ["2025-03"],
        SUMMARY: ["2025-03"],
        PERFORMANCE: ["2025-03", "2025-04"],
    }


def test_small_batch_does_not_shuffle_unchanged_rows_in_affected_partitions(
    spark, lake, monkeypatch
):
    tracked_columns = {
        STORED_BARS: "close",
        STORED_ARTICLES: "title",
        ARTICLE_KEYS: "key_hash",
        SUMMARY: "close",
        PERFORMANCE: "close",
        NEWS_VOLUME: "sources",
    }
    tables = (SUMMARY, PERFORMANCE, NEWS_VOLUME)
    keys = [
        (ticker, date)
        for ticker in "ABCDEFGH"
        for date in make_date_range("2025-01-01", 90)
    ]
    bars = [make_bar(*key) for key in keys]
    articles = [article(*key, published=key[1]) for key in keys]
    apply(lake, tables, raw_stock_prices=bars, raw_news_articles=articles)
    written_dfs = {}
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        written_dfs[path.split("/")[-3]] = writer._df
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    corrected_bars = [make_bar(date="2025-03-30", close=11.0, loaded="2025-12-21")]
    updated_articles = [
        article(url="2025-01-05", published="2025-02-05", loaded="2025-12-21"),
        article(
            "B", "2025-03-05", title="[Removed]", published=None, loaded="2025-12-21"
        ),
    ]
    apply(lake, tables, raw_stock_prices=corrected_bars, raw_news_articles=[])
    shuffle_counts = {
        name: count_rows_shuffled(written_dfs[name], tracked_columns[name])
        for name in (STORED_BARS, PERFORMANCE)
    }
    apply(lake, tables, raw_stock_prices=[], raw_news_articles=updated_articles)
    shuffle_counts |= {
        name: count_rows_shuffled(written_dfs[name], tracked_columns[name])
        for name in tracked_columns.keys() - shuffle_counts.keys()
    }
    assert all(0 < count <= 10 for count in shuffle_counts.values()), shuffle_counts

    bars = silver.bars(make_table_df(spark, RAW_PRICES, bars + corrected_bars))
    articles = silver.articles(
        make_table_df(spark, RAW_NEWS, articles + updated_articles)
    )
    assert_same_rows(
        lake.read(SUMMARY),
        gold.daily_summary(bars, gold.daily_article_counts(articles)),
    )
    assert_same_rows(lake.read(PERFORMANCE), gold.ticker_performance(bars))
    assert_same_rows(lake.read(NEWS_VOLUME), gold.news_volume(articles))


def test_window_frames_span_long_trading_halt_and_extend_past_deleted_bar(spark, lake):
    history = [
        make_bar(date=date, close=index + 1.0)
        for index, date in enumerate(make_date_range("2024-01-01", 50, step=9))
    ]
    updates = [
        make_bar(date="2025-12-01", close=99.0),
        make_bar(date="2025-03-17", volume=0, loaded="2025-12-21"),
    ]
    for rows in (history, updates):
        apply(lake, (PERFORMANCE, LATEST_PERFORMANCE), raw_stock_prices=rows)
    bars_df = silver.bars(make_table_df(spark, RAW_PRICES, history + updates))
    assert bars_df.count() == 50
    assert_same_rows(lake.read(PERFORMANCE), gold.ticker_performance(bars_df))
    assert_same_rows(lake.read(LATEST_PERFORMANCE), gold.latest_performance(bars_df))


@pytest.mark.parametrize("dies_at", [NEWS_VOLUME, STORED_ARTICLES])
def test_redated_article_is_removed_from_old_date_after_crash_and_retry(
    lake, crash_before_publishing, dies_at
):
    apply(lake, [NEWS_VOLUME], raw_news_articles=[article(url=None)])
    redated_articles = [article(url=None, published="2025-08-08", loaded="2025-12-21")]
    with crash_before_publishing(dies_at):
        apply(lake, [NEWS_VOLUME], raw_news_articles=redated_articles)
    apply(lake, [NEWS_VOLUME], raw_news_articles=redated_articles)
    assert_same_rows(
        lake.read(NEWS_VOLUME).select("date", "article_count"), [(day("2025-08-08"), 1)]
    )


def test_new_gold_table_is_backfilled_from_earlier_batches(lake):
    apply(lake, [], raw_stock_prices=[make_bar("A")], raw_news_articles=[article("A")])
    apply(lake, DERIVED_FROM.keys(), raw_stock_prices=[], raw_news_articles=[])
    assert [lake.read(name).count() for name in DERIVED_FROM] == [1] * 4


def test_batch_missing_required_source_table_raises(lake):
    with pytest.raises(ValueError, match=RAW_NEWS):
        apply(lake, [SUMMARY], raw_stock_prices=[make_bar()])


def test_late_article_merges_runs_across_month_boundary(spark, lake):
    def add_articles(*timestamps):
        bursts.update_runs(
            lake,
            make_table_df(
                spark, RAW_NEWS, [article(url=ts, published=ts) for ts in timestamps]
            ),
        )
        return bursts.filter_bursts(lake.read(bursts.RUNS_TABLE))

    initial_timestamps = (
        "2025-03-31 13:00",
        "2025-03-31 19:00",
        "2025-04-01 07:00",
        "2025-04-01 13:00:00.000001",
    )
    assert add_articles(*initial_timestamps).isEmpty()
    assert_same_rows(
        add_articles("2025-04-01 01:00"),
        [("A", time("2025-03-31 13:00"), time("2025-04-01 07:00"), 4)],
    )
    assert lake.read(bursts.RUNS_TABLE).count() == 2


def test_extending_continuous_run_rewrites_one_month_partition(spark, lake):
    timestamps = [
        f"{date} {hour:02d}:00"
        for date in make_date_range("2025-01-01", 360)
        for hour in range(0, 24, 6)
    ]
    sparse_articles = [
        article("B", date, published=date)
        for date in make_date_range("2025-01-01", 12, step=30)
    ]
    bursts.update_runs(
        lake,
        make_table_df(
            spark,
            RAW_NEWS,
            [
                *(article(url=ts, published=ts) for ts in timestamps[:-1]),
                *sparse_articles,
            ],
        ),
    )
    partitions_before = {
        name: lake.table(name).current().slices
        for name in (bursts.SIGHTINGS_TABLE, bursts.RUNS_TABLE)
    }
    bursts.update_runs(
        lake,
        make_table_df(
            spark, RAW_NEWS, [article(url=timestamps[0], published=timestamps[-1])]
        ),
    )
    for name, partitions in partitions_before.items():
        assert list(
            dict(lake.table(name).current().slices.items() ^ partitions.items())
        ) == ["2025-12"]
    assert_same_rows(
        bursts.filter_bursts(lake.read(bursts.RUNS_TABLE)),
        [("A", time(timestamps[0]), time(timestamps[-1]), 4 * 360 - 1)],
    )
    assert lake.read(bursts.RUNS_TABLE).count() == 13


def test_small_news_batch_prunes_key_index_files(spark, lake):
    apply(
        lake,
        [],
        raw_news_articles=[
            article(url=date, published=date)
            for date in make_date_range("2025-01-01", 90)
        ],
    )
    key_index = lake.table(ARTICLE_KEYS).current()
    key_df = spark.range(1).select(
        F.xxhash64(F.lit("A"), F.lit("2025-02-03")).alias("key_hash")
    )
    months_df = stored_key_months(key_index, key_df)
    assert [row.month for row in months_df.collect()] == [day("2025-02-01")]
    assert count_files_read(months_df) == 3 < len(key_index.read().inputFiles())


def test_late_bar_recomputes_history_only_for_affected_ticker(spark, lake):
    dates = make_date_range("2025-01-01", 300)
    history = [
        make_bar(ticker, date, close=index + 1.0)
        for ticker in "AB"
        for index, date in enumerate(dates)
    ]
    batch = [
        make_bar("A", dates[10], close=500.0, loaded="2025-12-21"),
        make_bar("B", "2025-12-01"),
    ]
    apply(lake, [PERFORMANCE], raw_stock_prices=history)
    recomputed_df, _ = recompute_performance(
        merge_prices(lake, make_table_df(spark, RAW_PRICES, batch))
    )
    affected_keys = [
        *(("A", day(date)) for date in dates[10:40]),
        ("B", day("2025-12-01")),
    ]
    assert_same_rows(recomputed_df.select("ticker", "date"), affected_keys)
    apply(lake, [PERFORMANCE], raw_stock_prices=batch)
    rebuilt_df = gold.ticker_performance(
        silver.bars(make_table_df(spark, RAW_PRICES, history + batch))
    )
    assert_same_rows(lake.read(PERFORMANCE), rebuilt_df)


def test_redelivered_article_does_not_rewrite_summary_or_key_index(lake):
    dates = ("2025-01-06", "2025-02-03", "2025-03-03")
    articles = [article(url=date, published=date) for date in dates]
    apply(
        lake,
        [SUMMARY],
        raw_stock_prices=[make_bar(date=date) for date in dates],
        raw_news_articles=articles,
    )
    partitions_before = {
        name: lake.table(name).current().slices for name in (SUMMARY, ARTICLE_KEYS)
    }
    batch = [
        article(url=dates[0], published=dates[0], loaded="2025-12-21"),
        article(url="late", published=dates[1]),
    ]
    apply(lake, [SUMMARY], raw_stock_prices=[], raw_news_articles=batch)
    for name, partitions in partitions_before.items():
        assert list(
            dict(lake.table(name).current().slices.items() ^ partitions.items())
        ) == ["2025-02"]
    assert_same_rows(
        lake.read(SUMMARY).select("date", "news_article_count"),
        zip(map(day, dates), (1, 2, 1)),
    )


def test_initial_batch_and_recent_bars_are_each_read_twice_with_many_short_history_tickers(
    spark, lake, tmp_path
):
    history = [
        make_bar(f"T{index}", date)
        for index in range(150)
        for date in make_date_range("2025-01-15", 6, step=30)
    ]
    batch = {
        RAW_PRICES: InputReader(
            spark, write_inputs(tmp_path / "in", {RAW_PRICES: history})
        ).read(RAW_PRICES)
    }
    assert (
        0
        < count_rows_read(spark, lambda: apply_batch(lake, batch, [LATEST_PERFORMANCE]))
        <= 3.5 * len(history)
    )
    assert_same_rows(
        lake.read(LATEST_PERFORMANCE),
        gold.latest_performance(silver.bars(batch[RAW_PRICES])),
    )


def test_article_counts_handle_null_keys_duplicates_and_saturated_bloom_filter(
    spark, lake, monkeypatch
):
    monkeypatch.setattr("marketstrata.operators.joins._FILTER_WORDS", 1)
    keys = [
        (ticker, date)
        for ticker in ("A", "B", None)
        for date in make_date_range("2025-01-01", 40, step=3)
    ]
    bars = [make_bar(*key) for key in keys]
    articles = [
        *(article(*key, published=key[1]) for key in keys),
        article(url=None, published="2025-02-03"),
    ]
    updates = 2 * [
        *(
            article(*key, published="2025-01-04", loaded="2025-12-21")
            for key in keys[::20]
        ),
        *(article(*key, published=key[1], loaded="2025-12-21") for key in keys[31:40]),
        article(url=None, published=None, loaded="2025-12-21"),
        article(url="2025-02-06", title=None, loaded="2025-12-21"),
        article(url="", title="", published="2025-04-01"),
    ]
    for prices, news in ((bars, articles), ([], updates), ([], [])):
        apply(
            lake,
            (SUMMARY, NEWS_VOLUME),
            raw_stock_prices=prices,
            raw_news_articles=news,
        )
    articles_df = silver.articles(make_table_df(spark, RAW_NEWS, articles + updates))
    summary_df = gold.daily_summary(
        silver.bars(make_table_df(spark, RAW_PRICES, bars)),
        gold.daily_article_counts(articles_df),
    )
    assert_same_rows(lake.read(SUMMARY), summary_df)
    assert_same_rows(lake.read(NEWS_VOLUME), gold.news_volume(articles_df))
