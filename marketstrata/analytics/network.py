"""Graph analytics on the co-mention network, which links tickers covered by the same articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstrata.analytics.market import usable_bars
from marketstrata.functions.statistics import array_correlation
from marketstrata.operators import graph, overlap
from marketstrata.operators.joins import join_on_key, hint_shuffle_join
from marketstrata.operators.projection import with_computed_once

# Minimum shared URLs for two tickers to count as peers, and to be linked in a connected component.
PEER_MIN_SHARED = 2
GROUP_MIN_SHARED = 3

_PAIR_COLUMN_NAMES = {
    "member": "ticker_a",
    "partner": "ticker_b",
    "shared": "shared_urls",
}


def _mentions(articles: DataFrame) -> DataFrame:
    """Build ticker-to-URL memberships. Articles without a URL create no links."""
    return overlap.build_memberships(
        articles.withColumn("url", F.nullif("url", F.lit(""))), "ticker", "url"
    )


def co_mentions(articles: DataFrame) -> DataFrame:
    """Return ticker pairs that share a URL, with the Jaccard similarity of their URL sets."""
    mentions = _mentions(articles)
    url_counts = mentions.groupBy("member").agg(F.count("group"))
    pairs = overlap.find_overlaps(mentions, at_least=1).withColumnsRenamed(
        _PAIR_COLUMN_NAMES
    )
    union_size = F.col("urls_a") + F.col("urls_b") - F.col("shared_urls")
    return (
        pairs.join(url_counts.toDF("ticker_a", "urls_a"), "ticker_a")
        .join(url_counts.toDF("ticker_b", "urls_b"), "ticker_b")
        .select(
            *_PAIR_COLUMN_NAMES.values(),
            (F.col("shared_urls") / union_size).alias("jaccard"),
        )
    )


def peer_correlations(articles: DataFrame, bars: DataFrame) -> DataFrame:
    """Correlate the daily returns of tickers that are repeatedly co-mentioned.

    Returns are joined as one map per ticker, with at most one entry per day, to keep one row per pair.
    """
    peers = overlap.find_overlaps(
        _mentions(articles), PEER_MIN_SHARED
    ).withColumnsRenamed(_PAIR_COLUMN_NAMES)
    returns_by_date = F.map_from_entries(
        F.collect_list(F.struct("date", "daily_return_pct"))
    )
    returns = usable_bars(bars).groupBy("ticker").agg(returns_by_date)
    for side in "ab":
        peers = join_on_key(
            peers,
            hint_shuffle_join(returns.toDF(f"ticker_{side}", side)),
            [f"ticker_{side}"],
            "left",
        )
    paired_returns = F.map_zip_with(
        "a",
        "b",
        lambda day, a, b: F.when(
            (a + b).isNotNull(), F.struct(a.alias("a"), b.alias("b"))
        ),
    )
    return with_computed_once(
        peers, "days", F.array_compact(F.map_values(paired_returns))
    ).select(
        *_PAIR_COLUMN_NAMES.values(),
        F.zeroifnull(F.array_size("days")).cast("long").alias("common_days"),
        array_correlation(F.col("days.a"), F.col("days.b")).alias("correlation"),
    )


def coverage_components(articles: DataFrame) -> DataFrame:
    """Return each covered ticker's connected component, labelled by its first ticker, and the component size."""
    mentions = _mentions(articles)
    edges = overlap.get_connecting_edges(
        overlap.build_pairing(mentions), GROUP_MIN_SHARED
    )
    roots = graph.find_component_roots(edges, "member", "partner")
    component_sizes = roots.groupBy(F.col("root").alias("group_ticker")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    return (
        mentions.select(F.col("member").alias("node"))
        .distinct()
        .join(roots, "node", "left")
        .select(
            F.col("node").alias("ticker"),
            F.coalesce("root", "node").alias("group_ticker"),
        )
        .join(component_sizes, "group_ticker", "left")
        .select(
            "ticker",
            "group_ticker",
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def coverage_pagerank(articles: DataFrame) -> DataFrame:
    """Compute each covered ticker's neighbour count and its PageRank weighted by shared URLs."""
    mentions = _mentions(articles)
    scores = graph.pagerank(mentions).join(
        overlap.count_partners(overlap.build_pairing(mentions)), "member", "left"
    )
    return scores.select(
        F.col("member").alias("ticker"),
        F.coalesce("partners", F.lit(0)).alias("neighbours"),
        "score",
    )
