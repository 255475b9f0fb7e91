"""Queries that run the corpus operators on a dataset's ``documents`` table and return compact, comparable results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.llm.corpus import read_table
from marketstrata.llm.decontamination import flag_contamination
from marketstrata.llm.exact_dedup import flag_exact_duplicates
from marketstrata.llm.license_scan import scan_licenses
from marketstrata.llm.lm_scoring import score_texts
from marketstrata.llm.near_dedup import SimilarityConfig, find_near_duplicates
from marketstrata.llm.packing import pack_pieces
from marketstrata.llm.quality import score_quality
from marketstrata.llm.quality_model import fit_quality
from marketstrata.llm.secret_scan import PATTERNS, RANDOM, find_secrets
from marketstrata.llm.suffix_dedup import remove_repeated_substrings
from marketstrata.llm.tokens import tokenize_into_pieces
from marketstrata.llm.toxicity import SEED_WORDS, fit_chain, score_toxicity

# The three notices that the license report counts and locates.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def _count_secrets_of_kind(kind: str) -> Column:
    return (
        F.size(F.filter("secrets", lambda span: span["kind"] == kind))
        .cast("long")
        .alias(f"n_{kind}")
    )


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's match count per pattern, a digest of those spans, and all spans including random tokens."""
    pattern_spans = F.filter("secrets", lambda span: span["kind"] != RANDOM)
    return find_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(_count_secrets_of_kind(pattern.kind) for pattern in PATTERNS),
        F.sha2(_format_spans(pattern_spans), 256).alias("base_sha256"),
        _format_spans(F.col("secrets")).alias("spans"),
    )


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by word bigrams and mark the minimum id in each cluster as kept."""
    components = find_near_duplicates(
        read_table(spark, sf_dir, "documents"), SimilarityConfig(shingle_words=2)
    )
    return components.withColumn("kept", F.equal_null("doc_id", "component_id"))


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's base notice positions, license labels and permissiveness score."""
    scanned = scan_licenses(read_table(spark, sf_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(
            F.sort_array(F.array_distinct(F.flatten("base.labels"))), ","
        ).alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log probability under the subword and word models, holding out 10% from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_texts(read_table(spark, sf_dir, "documents"), is_held_out)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document quality. Documents have no URL, so ``source`` is used as the host and ``lang`` as the path."""
    docs = read_table(spark, sf_dir, "documents")
    return score_quality(
        docs,
        fit_quality(docs, read_table(spark, sf_dir, "labels")),
        F.col("source"),
        F.col("lang"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier substrings of 100+ bytes, and a digest of the remaining text."""
    return remove_repeated_substrings(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicate documents and mark the maximum id in each group as kept."""
    groups = flag_exact_duplicates(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(read_table(spark, sf_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document toxicity overall and by category. The labels have no categories, so these come from seed words."""
    docs = read_table(spark, sf_dir, "documents")
    classifier_chain = fit_chain(
        docs, read_table(spark, sf_dir, "labels"), ["toxic"], SEED_WORDS
    )
    category_columns = (f"categories.{category}" for category in SEED_WORDS)
    return score_toxicity(docs, classifier_chain).select(
        "doc_id", "toxic", "score", *category_columns
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the matching items."""
    return flag_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
