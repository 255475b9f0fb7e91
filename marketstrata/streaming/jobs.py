"""Streaming jobs. Each returns an unstarted writer for ``run_available_now`` or ``start_periodic_query``.

Corrections can arrive for any past date, so no job uses a watermark. The state needed to apply
them is kept in lake tables rather than Spark's state store, and each micro-batch runs through
the same idempotent code as a nightly batch. An interrupted batch is replayed from the
checkpoint, so every input row takes effect exactly once.
"""

from collections.abc import Callable, Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketstrata.incremental.bursts import update_runs
from marketstrata.incremental.refresh import apply_batch
from marketstrata.ingest.loads import load_news, load_prices
from marketstrata.quality.arrivals import defects_per_load_day
from marketstrata.sources.inputs import InputReader
from marketstrata.sources.lake import RAW_NEWS, RAW_PRICES, Lake
from marketstrata.sources.schemas import column_names

LOAD_QUALITY = "gold_load_quality"


def _build_stream_writer(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    process_batch: Callable[[DataFrame], object],
) -> DataStreamWriter:
    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df)

    return stream_df.writeStream.option(
        "checkpointLocation", lake.checkpoint(name)
    ).foreachBatch(handle_batch)


def ingest_prices(
    inbox: InputReader, lake: Lake, access_key: str = ""
) -> DataStreamWriter:
    """Append incoming price files to the raw table and quarantine invalid lines."""
    fetches_df = inbox.stream("price_fetches")
    return _build_stream_writer(
        fetches_df,
        lake,
        "ingest_prices",
        lambda batch_df: load_prices(lake, batch_df, access_key, allow_empty=True),
    )


def ingest_news(inbox: InputReader, lake: Lake, access_key: str) -> DataStreamWriter:
    """Append incoming articles to the raw table and record failed responses with the access key redacted."""
    responses_df = inbox.stream("news_responses")
    return _build_stream_writer(
        responses_df,
        lake,
        "ingest_news",
        lambda batch_df: load_news(lake, batch_df, access_key, allow_empty=True),
    )


def maintain_models(
    inbox: InputReader,
    lake: Lake,
    raw_tables: Sequence[str],
    gold_tables: Collection[str] = (),
) -> DataStreamWriter:
    """Incrementally update the silver tables for ``raw_tables`` and the downstream ``gold_tables``.

    The raw streams are unioned into one query, so each table has a single writer regardless of arrival order.
    """
    tagged_dfs = (
        inbox.stream(name).withColumn("raw_table", F.lit(name)) for name in raw_tables
    )
    stream_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )

    def process_batch(batch_df: DataFrame) -> None:
        dfs_by_table = {
            name: batch_df.where(F.col("raw_table") == name).select(column_names(name))
            for name in raw_tables
        }
        apply_batch(lake, dfs_by_table, gold_tables)

    return _build_stream_writer(stream_df, lake, "models", process_batch)


def track_coverage(inbox: InputReader, lake: Lake) -> DataStreamWriter:
    """Incrementally sessionize each ticker's news into runs of closely spaced articles."""
    return _build_stream_writer(
        inbox.stream(RAW_NEWS),
        lake,
        "coverage",
        lambda batch_df: update_runs(lake, batch_df),
    )


def monitor_quality(inbox: InputReader, lake: Lake) -> DataStreamWriter:
    """Maintain defect counts per load date. The aggregation state is one small row per day."""
    counts_df = defects_per_load_day(inbox.stream(RAW_PRICES))
    return _build_stream_writer(
        counts_df, lake, "load_quality", lake.table(LOAD_QUALITY).overwrite
    ).outputMode("complete")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def start_periodic_query(writer: DataStreamWriter, every: str) -> StreamingQuery:
    """Start the query with a processing-time trigger interval such as ``"5 minutes"``."""
    return writer.trigger(processingTime=every).start()
