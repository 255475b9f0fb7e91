"""Document quality scoring from text and site-level priors, using hierarchical empirical Bayes.

Each path's rate of good documents is modeled as beta-distributed around its host's rate, and each
host's rate around the corpus rate. The dispersion is estimated from the corpus itself. Sites with
few documents are therefore shrunk towards their parent, while large sites are dominated by their
own data. The path's leave-one-out posterior is the prior for each document, which is then updated
with the classifier's evidence.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstrata.llm.corpus import (
    doc_id,
    apply_keep_decisions,
    materialise_text_scan,
    text_bytes,
    text_key,
)
from marketstrata.llm.quality_model import QualityModel
from marketstrata.llm.texts import Batches, slices
from marketstrata.operators.joins import broadcast_if_small, measure_bytes
from marketstrata.sources.scratch import materialize_as_parquet

THRESHOLD = 0.5
# Bounds on the prior weight, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e6
# Keep site priors away from 0 and 1 so that strong document-level evidence can always override them.
_PROBABILITY_EPSILON = 0.01


def url_host(url: Column) -> Column:
    """Extract the lowercased host from a URL, without the "www." prefix."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def url_section(url: Column) -> Column:
    """Extract the top-level directory from a URL path."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def _site_columns(host: Column, path: Column) -> list[Column]:
    return [
        F.coalesce(column.cast("string"), F.lit("")).alias(name)
        for name, column in (("host", host), ("path", path))
    ]


def _row_key(host: Column, path: Column) -> Column:
    return F.xxhash64(text_key(), *_site_columns(host, path))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _compute_evidence(model: QualityModel, batches: Batches) -> Batches:
    for batch in slices(batches):
        yield batch.drop_columns("text").append_column(
            "evidence", pa.array(model.evidence(batch["text"]))
        )


def estimate_prior_weight(
    groups: DataFrame, parent_size: Column, parent_good: Column
) -> float:
    """Estimate the parent prior's pseudo-count for ``groups`` (size, good) by the method of moments.

    Under a beta-binomial model, the groups' chi-squared statistic exceeds its degrees of freedom in
    proportion to 1 / (weight + 1).
    """
    size = F.col("size")
    parent_rate = parent_good / parent_size
    variance = parent_rate * (1 - parent_rate)
    dof = 1 - size / parent_size
    excess_variance = F.sum(
        (F.col("good") - size * parent_rate) ** 2 / size - variance * dof
    )
    correlation = groups.agg(
        F.try_divide(excess_variance, F.sum(variance * dof * (size - 1)))
    ).first()[0]
    if correlation is None or correlation <= 0:
        return _STRONGEST_PRIOR
    return min(max(1 / correlation - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR)


def _compute_posteriors(
    docs: DataFrame, model: QualityModel, host: Column, path: Column, threshold: float
) -> DataFrame:
    texts = docs.select(
        doc_id(),
        _row_key(host, path).alias("key"),
        *_site_columns(host, path),
        text_bytes()
    )
    schema = "doc_id long, key long, host string, path string, evidence double"
    doc_evidence = materialise_text_scan(
        texts.mapInArrow(partial(_compute_evidence, model), schema), "quality"
    )
    text_quality = F.col("text_quality")
    scored = doc_evidence.withColumn(
        "text_quality", _sigmoid(F.col("evidence") + float(model.training_log_odds))
    )

    path_stats = materialize_as_parquet(
        scored.groupBy("host", "path").agg(
            F.count("*").alias("size"), F.sum(text_quality).alias("good")
        ),
        "paths",
    )
    host_stats = materialize_as_parquet(
        path_stats.groupBy("host").agg(
            F.sum("size").alias("size"), F.sum("good").alias("good")
        ),
        "hosts",
    )
    corpus_size, corpus_good = host_stats.agg(F.sum("size"), F.sum("good")).first()
    site_stats = path_stats.join(
        broadcast_if_small(
            host_stats.toDF("host", "host_size", "host_good"), measure_bytes(host_stats)
        ),
        "host",
    )
    corpus_weight = estimate_prior_weight(
        host_stats, F.lit(corpus_size), F.lit(corpus_good)
    )
    host_weight = estimate_prior_weight(
        site_stats, F.col("host_size"), F.col("host_good")
    )

    # Use leave-one-out rates at every level to avoid double-counting the document's own evidence.
    corpus_rate = (
        F.lit(corpus_good)
        - text_quality
        + _sigmoid(F.lit(float(model.training_log_odds)))
    ) / F.lit(corpus_size)
    host_rate = (F.col("host_good") - text_quality + corpus_weight * corpus_rate) / (
        F.col("host_size") - 1 + corpus_weight
    )
    path_rate = (F.col("good") - text_quality + host_weight * host_rate) / (
        F.col("size") - 1 + host_weight
    )
    prior = F.col("site_quality")
    return (
        scored.join(
            broadcast_if_small(site_stats, measure_bytes(site_stats)), ["host", "path"]
        )
        .withColumn(
            "site_quality",
            _PROBABILITY_EPSILON + (1 - 2 * _PROBABILITY_EPSILON) * path_rate,
        )
        .withColumn("quality", _sigmoid(F.col("evidence") + F.log(prior / (1 - prior))))
        .withColumn("kept", F.col("quality") >= threshold)
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id``, ``host``, ``path``, three quality probabilities and a ``kept`` flag.

    ``text_quality`` uses only the text, ``site_quality`` uses only the site, and ``quality``
    combines both. A row is kept if ``quality`` is at least ``threshold``. ``host`` and ``path`` are
    column expressions over ``docs``, such as ``url_host`` and ``url_section``.

    Null or blank texts have quality 0, and long texts are not truncated. Null hosts are grouped as
    one host, and null paths as one path. Null ids are preserved. Duplicate rows are counted
    separately and receive the same scores. Empty input returns an empty DataFrame.
    """
    scored = _compute_posteriors(docs, model, host, path, threshold)
    return scored.select(
        "doc_id", "host", "path", "text_quality", "site_quality", "quality", "kept"
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, with all their columns."""
    return apply_keep_decisions(
        docs,
        _row_key(host, path),
        _compute_posteriors(docs, model, host, path, threshold),
    )
