"""Tests for the ML models against holdout data and dense linear algebra references. Headlines are synthetic."""

import math
import random

import numpy as np
import pytest

from marketstrata.definitions import sql_definition
from marketstrata.ingest.queries import ingest_stock_prices
from marketstrata.learning import (
    anomalies,
    comovement,
    forecasts,
    queries,
    sentiment,
    topics,
)
from marketstrata.models import gold, silver
from tests.support import (
    article,
    assert_same_rows,
    make_bar,
    day,
    make_date_range,
    run_sql_definition,
    make_table_df,
    run_sql,
    sample_folder,
    time,
)

CUTOFF = queries.TRAINING_CUTOFF


@pytest.fixture(scope="module")
def sample():
    return sample_folder("sf0.01")


def build_daily_summary(spark, bars, articles=()):
    article_counts_df = gold.daily_article_counts(
        silver.articles(make_table_df(spark, "raw_news_articles", articles))
    )
    return gold.daily_summary(
        silver.bars(make_table_df(spark, "raw_stock_prices", bars)), article_counts_df
    )


def random_walk(ticker, dates, seed, swing=0.02):
    rng = random.Random(seed)
    close = 50.0
    bars_by_date = {}
    for date in dates:
        open_price = close
        close = close * math.exp(rng.gauss(0, swing))
        high_low = {
            "high": max(open_price, close) * 1.005,
            "low": min(open_price, close) * 0.995,
        }
        bars_by_date[date] = make_bar(
            ticker, date, close, rng.randint(800, 1_600), open=open_price, **high_low
        )
    return bars_by_date


def query_held_out_labels(folder):
    return run_sql(
        folder,
        f"""SELECT DISTINCT label_id, title, ticker, published_date AS date, sentiment AS label
            FROM headline_labels JOIN ({sql_definition('silver_news_articles')}) USING (url)
            WHERE labeled_at >= '{CUTOFF}' AND sentiment IN ('positive', 'neutral', 'negative')""",
    ).to_pandas()


def test_every_headline_is_scored(spark, any_folder):
    scored_pdf = queries.headline_sentiment(spark, any_folder).toPandas()
    title_counts = (
        run_sql_definition(any_folder, "silver_news_articles")
        .to_pandas()
        .title.value_counts()
    )
    assert_same_rows(zip(scored_pdf.title, scored_pdf.articles), title_counts.items())
    assert (
        scored_pdf.sentiment.isin(sentiment.SENTIMENT_LABELS).all()
        and scored_pdf.confidence.between(0, 1).all()
    )


def test_sentiment_holdout_accuracy_meets_threshold_and_is_reported(
    spark, sample, caplog
):
    with caplog.at_level("INFO", "marketstrata"):
        scored_pdf = queries.headline_sentiment(spark, sample).toPandas()
    holdout_pdf = (
        query_held_out_labels(sample)
        .drop_duplicates(["label_id", "title"])
        .merge(scored_pdf, on="title")
    )
    accuracy = (holdout_pdf.label == holdout_pdf.sentiment).mean()
    assert accuracy >= 0.65 and f"{accuracy:.1%}" in caplog.text
    confusion_counts = [
        (*cell, count)
        for cell, count in holdout_pdf.groupby(["label", "sentiment"]).size().items()
    ]
    assert_same_rows(queries.sentiment_confusion(spark, sample), confusion_counts)


def test_daily_sentiment_covers_every_dated_article(spark, any_folder):
    daily_pdf = queries.daily_news_sentiment(spark, any_folder).toPandas()
    volume_pdf = (
        run_sql_definition(any_folder, "gold_news_volume")
        .to_pandas()
        .dropna(subset="date")
    )
    columns = ["ticker", "date", "article_count"]
    assert_same_rows(daily_pdf[columns].values, volume_pdf[columns].values)
    assert (
        daily_pdf[list(sentiment.SENTIMENT_LABELS)].sum(axis=1)
        == daily_pdf.article_count
    ).all()
    assert np.allclose(
        daily_pdf.net_sentiment * daily_pdf.article_count,
        daily_pdf.positive - daily_pdf.negative,
    )


def test_sentiment_model_excludes_holdout_labels_and_never_predicts_unseen_class(spark):
    rows = [article(url=title, title=title) for title in ("up", "down")]
    articles_df = silver.articles(make_table_df(spark, "raw_news_articles", rows))
    labels = [
        ("up", "positive", "2025-09-30 23:59"),
        ("down", "negative", "2025-01-01"),
    ]
    labels += [("up", "unsure", "2025-01-01")]
    labels += [("up", "neutral", "2025-10-01")] * 9
    labels = make_table_df(
        spark,
        "headline_labels",
        [(i, url, label, time(ts)) for i, (url, label, ts) in enumerate(labels)],
    )
    model = sentiment.SentimentModel(
        sentiment.labelled_titles(articles_df, labels, CUTOFF)
    )
    assert dict(model.score(articles_df).select("title", "sentiment").collect()) == {
        "up": "positive",
        "down": "negative",
    }
    assert model.report_accuracy() == 0
    untrained_model = sentiment.SentimentModel(
        sentiment.labelled_titles(articles_df, labels, day("2020-01-01"))
    )
    assert_same_rows(
        untrained_model.score(articles_df).select("sentiment", "confidence"),
        [("neutral", 1 / 3)] * 2,
    )


def query_held_out_bars(folder, table, columns):
    return run_sql(
        folder,
        f"""SELECT ticker, date, {columns} FROM ({sql_definition(table)})
            WINDOW history AS (PARTITION BY ticker ORDER BY date)
            QUALIFY date >= '{CUTOFF}' AND row_number() OVER history > 7""",
    )


def test_volume_forecast_beats_previous_volume_baseline(spark, any_folder):
    result = queries.volume_forecast(spark, any_folder).toArrow()
    expected = query_held_out_bars(
        any_folder, "silver_stock_prices", "volume, lag(volume) OVER history"
    )
    assert_same_rows(result.drop_columns("predicted_volume"), expected)
    actual, previous, predicted = (
        np.log(result[index].to_numpy()) for index in (2, 3, 4)
    )
    assert np.linalg.norm(predicted - actual) <= 0.95 * np.linalg.norm(
        previous - actual
    )


def test_big_move_forecast_returns_probability_for_every_usable_holdout_bar(
    spark, any_folder
):
    result = queries.big_move_forecast(spark, any_folder).toArrow()
    expected = query_held_out_bars(
        any_folder, "usable_bars", "abs(daily_return_pct) > 3"
    )
    assert_same_rows(result.drop_columns("probability"), expected)
    assert result.to_pandas().probability.between(0, 1).all()


def test_big_move_forecast_meets_auc_threshold(spark, sample):
    result_pdf = queries.big_move_forecast(spark, sample).toPandas()
    positive_probs, negative_probs = (
        result_pdf.probability[result_pdf.big_move == label].to_numpy()
        for label in (True, False)
    )
    assert (positive_probs[:, None] > negative_probs).mean() >= 0.6


@pytest.mark.parametrize("forecast", [forecasts.next_volume, forecasts.big_move_chance])
@pytest.mark.parametrize(
    "first_day", ["2025-06-01", "2025-09-28"], ids=["trained", "nothing to train on"]
)
def test_forecast_does_not_leak_same_day_or_future_data(spark, forecast, first_day):
    dates = [date for date in make_date_range("2025-06-01", 140) if date >= first_day]
    as_of_date = "2025-10-10"
    history = random_walk("A", dates, seed=1)
    altered = history | random_walk("A", dates[dates.index(as_of_date) :], seed=2)

    def get_predictions(bars, articles):
        rows = forecast(
            build_daily_summary(spark, list(bars.values()), articles), CUTOFF
        ).collect()
        return {row.date: row[-1] for row in rows if row.date <= day(as_of_date)}

    assert get_predictions(altered, [article(published=as_of_date)]) == pytest.approx(
        get_predictions(history, []), rel=1e-6
    )


def build_return_matrix(folder):
    bars_pdf = run_sql_definition(folder, "usable_bars").to_pandas()
    bars_pdf = bars_pdf[bars_pdf.groupby("ticker").date.transform("size") >= 30]
    return bars_pdf.pivot(index="ticker", columns="date", values="daily_return_pct")


def test_clusters_are_compact_and_report_distance_to_centroid(spark, any_folder):
    matrix = build_return_matrix(any_folder)
    matrix = matrix[matrix.abs().sum(axis=1) > 0]
    vectors = matrix.fillna(0).div(np.linalg.norm(matrix.fillna(0), axis=1), axis=0)
    result_pdf = (
        queries.ticker_clusters(spark, any_folder)
        .toPandas()
        .set_index("ticker")
        .sort_index()
    )
    assert result_pdf.bars.to_dict() == matrix.count(axis=1).to_dict()
    assert set(result_pdf.cluster_id) == set(range(min(6, len(result_pdf))))
    centroids = vectors.groupby(result_pdf.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(vectors.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        result_pdf.distance, distances[range(len(result_pdf)), result_pdf.cluster_id]
    )
    assert np.allclose(result_pdf.distance, distances.min(axis=1))
    if len(result_pdf) >= 30:
        assert (result_pdf.distance**2).sum() < (
            len(result_pdf) - 6
        ) * vectors.var().sum()


def test_no_cluster_is_empty_when_tickers_move_identically(spark):
    dates = make_date_range("2025-01-01", 30)
    rows = [
        row
        for ticker in "ABCDEFGH"
        for row in random_walk(ticker, dates, ticker < "C").values()
    ]
    result = comovement.peer_clusters(
        silver.bars(make_table_df(spark, "raw_stock_prices", rows))
    ).collect()
    assert {row.cluster_id for row in result} == set(range(6)) and max(
        row.distance for row in result
    ) < 1e-9


def test_return_factors_match_principal_components(spark, any_folder):
    matrix = build_return_matrix(any_folder).fillna(0)
    _, singular_values, components = np.linalg.svd(
        matrix - matrix.mean(), full_matrices=False
    )
    result_pdf = queries.return_factors(spark, any_folder).toPandas()
    loadings = result_pdf.pivot(index="component", columns="date", values="loading")
    assert list(loadings.index) == [1, 2, 3] and list(loadings.columns) == list(
        matrix.columns
    )
    assert np.allclose(
        np.abs(loadings.to_numpy() @ components[:3].T), np.eye(3), atol=1e-8
    )
    assert np.allclose(
        result_pdf.groupby("component").explained_share.max(),
        (singular_values**2 / (singular_values**2).sum())[:3],
    )


def test_anomaly_detection_flags_bad_bars_that_pass_validation_rules(spark):
    dates = make_date_range("2025-06-01", 150)
    stable_bars = random_walk("CALM", dates, 1, swing=0.005)
    volatile_bars = random_walk("WILD", dates, 2, swing=0.06)
    new_listing_bars = random_walk("NEW", dates[-20:], 3)
    stable_bars["2025-10-10"] = make_bar("CALM", "2025-10-10", 500.0, 1_000)
    new_listing_bars["2025-10-20"] = make_bar(
        "NEW", "2025-10-20", new_listing_bars["2025-10-20"][5], 1_000, low=0.0
    )
    scored_df = anomalies.score_bars(
        build_daily_summary(
            spark,
            [
                *stable_bars.values(),
                *volatile_bars.values(),
                *new_listing_bars.values(),
            ],
        ),
        CUTOFF,
    )
    assert scored_df.where("score >= 0").count() == 28 + 28 + 20
    assert_same_rows(
        scored_df.where("is_anomaly").select(
            "ticker", "date", "signal", "passes_rules"
        ),
        [
            ("CALM", day("2025-10-10"), "price_level", True),
            ("NEW", day("2025-10-20"), "high_to_low", True),
        ],
    )


def test_anomaly_baseline_shifts_gradually_to_ticker_history(spark):
    dates = make_date_range("2025-08-01", 70)
    volatile_bars = [
        row
        for seed in range(6)
        for row in random_walk(f"W{seed}", dates, seed, swing=0.06).values()
    ]
    stable_bars = [
        make_bar(f"C{count:02d}", date)
        for count in (0, 5, 19, 20, 50)
        for date in dates[55 - count : 55]
    ]
    holdout_bars = [
        make_bar(f"C{count:02d}", "2025-12-01", open=9.0)
        for count in (0, 5, 19, 20, 50)
    ]
    scored_df = anomalies.score_bars(
        build_daily_summary(spark, [*volatile_bars, *stable_bars, *holdout_bars]),
        CUTOFF,
    )
    scores = [
        row.score for row in scored_df.where("ticker < 'W'").orderBy("ticker").collect()
    ]
    assert (
        scores[1:] == sorted(scores[1:])
        and scores[3] < 1.1 * scores[2]
        and scores[4] > 3 * scores[0]
    )


TOPIC_WORDS_BY_TICKER = {
    "BANK": ["loan", "deposit", "mortgage", "interest", "branch"],
    "CHIP": ["wafer", "server", "sensor", "memory", "foundry"],
    "FARM": ["wheat", "harvest", "tractor", "drought", "seed"],
    "RAIL": ["freight", "track", "wagon", "signal", "depot"],
}


def fit_and_check_topic_mix(spark, rows):
    """Return the topic mix for ``rows``, asserting that dominant topics match ``TOPIC_WORDS_BY_TICKER``."""
    mix_pdf = topics.monthly_topic_mix(
        silver.articles(make_table_df(spark, "raw_news_articles", rows)), topics=8
    ).toPandas()
    assert np.allclose(
        mix_pdf.groupby(["ticker", "month"], dropna=False).share.sum(), 1
    )
    dominant_pdf = (
        mix_pdf[mix_pdf.ticker.isin(TOPIC_WORDS_BY_TICKER)]
        .dropna()
        .sort_values("share")
        .groupby("ticker")
        .last()
    )
    assert (
        set(dominant_pdf.index) == set(TOPIC_WORDS_BY_TICKER)
        and dominant_pdf.topic_id.is_unique
    )
    assert all(
        set(row.top_terms.split(", ")) == set(TOPIC_WORDS_BY_TICKER[ticker])
        for ticker, row in dominant_pdf.iterrows()
    )
    return mix_pdf


def test_topic_model_recovers_synthetic_topics_and_ignores_company_names(spark):
    rng = random.Random(1)
    rows = [
        article(
            ticker,
            str(n),
            f"{ticker}corp {rng.choice(terms)} the",
            description=" ".join(rng.sample(terms, 4)),
        )
        for ticker, terms in TOPIC_WORDS_BY_TICKER.items()
        for n in range(60)
    ]
    mix_pdf = fit_and_check_topic_mix(
        spark,
        [*rows, article("BANK", "undated", "loan", None), article("MUTE", title="?!")],
    )
    assert mix_pdf.mentions[mix_pdf.topic_id == 0].sum() == 1 + sum(
        len(set(f"{row[2]} {row[3]}".split())) for row in rows
    )
    assert (
        len(mix_pdf) == 6 * 8
        and (mix_pdf.share[mix_pdf.ticker == "MUTE"] == 1 / 8).all()
    )
    assert not mix_pdf.top_terms.str.contains("corp|the").any()


def test_topic_model_handles_title_case_headlines_with_large_vocabulary(spark):
    rng = random.Random(2)
    rows = [
        article(
            ticker,
            str(n),
            " ".join(
                [*rng.sample(terms, 3), *(f"{ticker}{n}x{k}" for k in range(100))]
            ).title(),
        )
        for ticker, terms in TOPIC_WORDS_BY_TICKER.items()
        for n in range(60)
    ]
    assert (fit_and_check_topic_mix(spark, rows).mentions == 60 * 103).all()


@pytest.mark.parametrize("name", ["bar_anomaly_scores", "news_topics"])
def test_unsupervised_models_return_finite_results_on_edge_cases(
    spark, awkward_folder, name
):
    result_pdf = getattr(queries, name)(spark, awkward_folder).toPandas()
    assert len(result_pdf) and np.isfinite(result_pdf.select_dtypes("number")).all(
        axis=None
    )


@pytest.mark.parametrize(
    "name",
    [
        "headline_sentiment",
        "volume_forecast",
        "ticker_clusters",
        "return_factors",
        "bar_anomaly_scores",
        "news_topics",
    ],
)
def test_empty_tables_give_empty_results(spark, empty_folder, name):
    assert getattr(queries, name)(spark, empty_folder).collect() == []


def test_model_inference_works_after_ingestion_in_same_session(spark, sample):
    ingest_stock_prices(spark, sample)
    assert queries.big_move_forecast(spark, sample).collect()
