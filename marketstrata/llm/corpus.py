"""Helpers for reading corpus columns and applying keep/drop decisions to corpus rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketstrata.operators.joins import broadcast_if_small
from marketstrata.session import overridden
from marketstrata.sources.scratch import materialize_as_parquet

# Estimated size of an ID and a key of up to 64 bytes in a broadcast hash table.
_DECISION_ROW_BYTES = 160
# Several copies of each Arrow batch are held off-heap, and Spark's default batches reach 64 MB.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4000000"}


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, the format passed to tasks."""
    return text_or_empty().cast("binary").alias("text")


def text_key() -> Column:
    """Hash the text to distinguish rows with a duplicate or null ``doc_id``."""
    return F.xxhash64(text_or_empty())


def materialise_text_scan(df: DataFrame, purpose: str) -> DataFrame:
    """Run ``materialize_as_parquet`` on a text scan, with Arrow batches limited to a few MB."""
    with overridden(df.sparkSession, _SMALL_ARROW_BATCH_CONF):
        return materialize_as_parquet(df, purpose)


def with_unique_id(df: DataFrame, id_col: str, purpose: str) -> DataFrame:
    """Add a unique ID column and materialise the result so that task retries cannot change the IDs."""
    return materialise_text_scan(
        df.withColumn(id_col, F.monotonically_increasing_id()), purpose
    )


def apply_keep_decisions(
    docs: DataFrame, key: Column, decisions: DataFrame
) -> DataFrame:
    """Return the rows of ``docs`` not rejected by ``decisions`` (doc_id, key, kept), preserving all columns.

    Decisions are matched to rows on ``doc_id`` and ``key``. If duplicates on those keys were both
    kept and rejected, exactly one is retained. Texts are shuffled only if the set of rejections
    is too large to broadcast.
    """
    keep_flags = decisions.groupBy("doc_id", "key").agg(
        F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all")
    )
    rejected = materialize_as_parquet(
        keep_flags.where(~F.col("all")).drop("all"), "rejected"
    )
    num_rejected, num_duplicate_keys = rejected.agg(
        F.count("*"), F.count_if("one_stays")
    ).first()
    if not num_rejected:
        return docs
    keyed_docs = docs.select(
        doc_id().alias("row_id"), key.alias("row_key"), F.struct("*").alias("row")
    )
    join_condition = F.equal_null("row_id", "doc_id") & (
        F.col("row_key") == F.col("key")
    )
    retained_docs = keyed_docs.join(
        broadcast_if_small(rejected, num_rejected * _DECISION_ROW_BYTES),
        join_condition,
        "left_anti",
    )
    if num_duplicate_keys:
        duplicates = keyed_docs.join(
            broadcast_if_small(
                rejected.where("one_stays"), num_duplicate_keys * _DECISION_ROW_BYTES
            ),
            join_condition,
            "left_semi",
        )
        row_number = F.row_number().over(
            Window.partitionBy("row_id", "row_key").orderBy(
                F.xxhash64(F.to_json("row"))
            )
        )
        retained_docs = retained_docs.union(
            duplicates.withColumn("place", row_number).where("place = 1").drop("place")
        )
    return retained_docs.select("row.*")
