"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes a session, the documents returned by the previous stage, and the folder with the
``labels`` and ``benchmark`` tables. All stages but the last return documents. To run them all::

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.llm.corpus import read_table
from marketstrata.llm.decontamination import drop_contaminated
from marketstrata.llm.exact_dedup import drop_exact_duplicates
from marketstrata.llm.near_dedup import drop_near_duplicates
from marketstrata.llm.packing import pack_pieces, build_sequences
from marketstrata.llm.quality import drop_low_quality
from marketstrata.llm.quality_model import fit_quality
from marketstrata.llm.tokens import tokenize_into_pieces
from marketstrata.session import build_session
from marketstrata.sources.scratch import materialize_as_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop low-quality documents based on their text and their source's quality in that language."""
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    return drop_low_quality(docs, model, host=F.col("source"), path=F.col("lang"))


def dedup_exact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cluster near-duplicates that share 80% of their five-word shingles, keeping the smallest id per cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 2048-token sequence."""
    return pack_pieces(tokenize_into_pieces(docs))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", dedup_exact),
    ("near_dedup", dedup_near),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents. Each result is written to shared storage and read back."""
    df = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        df = materialize_as_parquet(
            stage(spark, df, folder), name, release_shuffles=True
        )
    return df


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and write it as packed training sequences."
    )
    parser.add_argument(
        "input",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="folder for the sequences; it must not exist yet"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    build_sequences(run(spark, args.input)).write.mode("errorifexists").parquet(
        args.output
    )


if __name__ == "__main__":
    main()
