"""Clustering and PCA on the daily return matrix, which has one row per ticker and one column per day.

Tickers far outnumber days, so the rows stay distributed. Only results whose size depends on the
number of days, such as cluster centroids and the covariance matrix, are collected to the driver.
"""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstrata.analytics.market import MIN_HISTORY, usable_bars
from marketstrata.functions.numbers import finite
from marketstrata.operators.selection import top_n_per_key
from marketstrata.session import create_local_df
from marketstrata.sources.scratch import materialize

_SEED = 7


@dataclass(frozen=True)
class ReturnMatrix:
    """``rows`` has ``ticker``, ``bars`` and the vector ``returns``; ``days`` has ``index`` and ``date``."""

    rows: DataFrame
    days: DataFrame


def return_matrix(bars: DataFrame) -> ReturnMatrix:
    """Build the return matrix for tickers with enough usable bars, filling missing days with 0."""
    returns_by_date = F.map_from_entries(
        F.collect_list(F.struct("date", "daily_return_pct"))
    )
    tickers = (
        usable_bars(bars)
        .groupBy("ticker")
        .agg(F.count("*").alias("bars"), returns_by_date.alias("by_day"))
    )
    tickers = materialize(
        tickers.where(F.col("bars") >= MIN_HISTORY).sortWithinPartitions("ticker")
    )
    days = tickers.select(F.explode(F.map_keys("by_day")).alias("date")).distinct()
    calendar = materialize(days.agg(F.sort_array(F.collect_list("date")).alias("days")))

    zeros = calendar.select(
        F.map_from_arrays("days", F.array_repeat(F.lit(0.0), F.size("days")))
    ).scalar()
    filled = F.map_zip_with(
        "zeros", "by_day", lambda day, zero, observed: F.coalesce(observed, zero)
    )
    returns = array_to_vector(F.sort_array(F.map_entries(filled))["value"])
    return ReturnMatrix(
        tickers.withColumn("zeros", zeros).select(
            "ticker", "bars", returns.alias("returns")
        ),
        calendar.select(F.posexplode("days").alias("index", "date")),
    )


def _fill_empty_clusters(assignments: DataFrame, num_clusters: int) -> DataFrame:
    """Reassign one ticker to each empty cluster from a cluster with more than one member.

    K-means leaves clusters empty when there are fewer distinct vectors than clusters.
    """
    members = top_n_per_key(
        assignments, ["cluster_id"], [F.asc("ticker")], num_clusters
    )
    members = sorted(members.select("ticker", "cluster_id", "position").collect())
    empty_ids = sorted(
        set(range(num_clusters)) - {member.cluster_id for member in members}
    )
    cluster_id = F.col("cluster_id")
    for empty_id, member in zip(
        empty_ids, (member for member in members if member.position > 1)
    ):
        cluster_id = F.when(F.col("ticker") == member.ticker, empty_id).otherwise(
            cluster_id
        )
    return assignments.withColumn("cluster_id", cluster_id)


def peer_clusters(bars: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Run k-means on L2-normalised return vectors, so tickers cluster by direction rather than volatility."""
    nonzero_rows = return_matrix(bars).rows.where(
        F.exists(vector_to_array(F.col("returns")), lambda value: value != 0)
    )
    normalised = materialize(
        Normalizer(inputCol="returns", outputCol="features")
        .transform(nonzero_rows)
        .drop("returns")
    )
    if normalised.count() <= num_clusters:
        assignments = normalised.withColumn("cluster_id", F.lit(0))
    else:
        # The block solver fails when there are fewer distinct vectors than clusters.
        model = KMeans(
            k=num_clusters,
            seed=_SEED,
            maxIter=200,
            solver="row",
            predictionCol="cluster_id",
        ).fit(normalised)
        assignments = model.transform(normalised)
    assignments = _fill_empty_clusters(assignments, num_clusters)

    centroids = assignments.groupBy("cluster_id").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
    )
    residuals = F.zip_with(
        vector_to_array(F.col("features")), "mean", lambda value, mean: value - mean
    )
    distance = F.sqrt(F.aggregate(residuals, F.lit(0.0), lambda acc, x: acc + x * x))
    with_centroids = assignments.join(F.broadcast(centroids), "cluster_id")
    return with_centroids.select(
        "ticker", "bars", "cluster_id", distance.alias("distance")
    )


def common_factors(bars: DataFrame, num_components: int = 3) -> DataFrame:
    """Return the top principal components, with each day's ``loading`` and the explained variance ratio.

    The result is empty for fewer than two tickers, as there is no variance to explain.
    """
    matrix = return_matrix(bars)
    factors = []
    if matrix.rows.count() > 1:
        model = PCA(k=num_components, inputCol="returns").fit(matrix.rows)
        factors = zip(
            model.pc.toArray().T.tolist(), model.explainedVariance.toArray().tolist()
        )
    rows = [
        (component, loadings, variance_ratio)
        for component, (loadings, variance_ratio) in enumerate(factors, start=1)
    ]
    components = create_local_df(
        bars.sparkSession, rows, "component INT, loadings ARRAY<DOUBLE>, share DOUBLE"
    )
    return (
        components.select(
            "component", "share", F.posexplode("loadings").alias("index", "loading")
        )
        .join(matrix.days, "index")
        .select(
            "component",
            "date",
            "loading",
            finite(F.col("share")).alias("explained_share"),
        )
    )
