"""Replay historical data through a streaming job to backfill a new lake or test a change."""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from marketstrata.session import run_concurrently
from marketstrata.sources import files
from marketstrata.sources.inputs import InputReader
from marketstrata.sources.lake import RAW_NEWS, RAW_PRICES, Lake
from marketstrata.sources.scratch import new_scratch_path
from marketstrata.streaming.jobs import run_available_now

# The column that defines arrival order for each table.
ARRIVAL_ORDER = {
    RAW_PRICES: "ingested_at",
    RAW_NEWS: "ingested_at",
    "price_fetches": "fetch_id",
    "news_responses": "response_id",
}


def split_into_batches(
    df: DataFrame, order_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` roughly equal batches by ascending ``order_col``, which must be non-null."""
    boundaries = df.approxQuantile(
        order_col, [i / num_batches for i in range(1, num_batches)], 0.01
    ) or [0] * (num_batches - 1)
    batches = []
    for lower_bound, upper_bound in pairwise([None, *map(int, boundaries), None]):
        batch_df = (
            df if lower_bound is None else df.where(F.col(order_col) > lower_bound)
        )
        batches.append(
            batch_df
            if upper_bound is None
            else batch_df.where(F.col(order_col) <= upper_bound)
        )
    return batches


def replay(
    history: InputReader,
    tables: Sequence[str],
    job: Callable[[InputReader, Lake], DataStreamWriter],
    num_batches: int = 3,
) -> Lake:
    """Feed ``tables`` to ``job`` in batches through a scratch input folder, and return the resulting scratch lake.

    The job stops after each batch and resumes from its checkpoint for the next.
    """
    spark = history.spark
    staging_path = new_scratch_path(history.spark, "deliveries")

    def stage_batches(table: str) -> None:
        batches = enumerate(
            split_into_batches(history.read(table), ARRIVAL_ORDER[table], num_batches)
        )
        run_concurrently(
            spark,
            *(
                partial(df.write.parquet, f"{staging_path}/{table}/{batch_index}")
                for batch_index, df in batches
            ),
        )

    run_concurrently(spark, *(partial(stage_batches, table) for table in tables))
    inbox = InputReader(spark, new_scratch_path(spark, "inbox"))
    lake = Lake.scratch(spark)
    for batch_index in range(num_batches):
        for table in tables:
            files.move(
                spark, f"{staging_path}/{table}/{batch_index}", inbox.path(table)
            )
        run_available_now(job(inbox, lake))
    return lake
