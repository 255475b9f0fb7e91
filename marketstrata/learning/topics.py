"""Topic modelling of headlines and descriptions, with a monthly topic distribution per ticker.

Individual articles are short and their word co-occurrences are mostly set phrases, so articles are
pooled into one document per ticker and month. No terms are dropped, but likely proper nouns and terms
distributed uniformly across tickers and months are down-weighted. Feature hashing maps terms to a
fixed-size vector, so no vocabulary has to be collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstrata.operators.joins import join_on_key, hint_shuffle_join
from marketstrata.operators.mixtures import fit_topics
from marketstrata.operators.selection import top_n_per_key
from marketstrata.session import create_local_df
from marketstrata.sources.scratch import materialize

MIX_SCHEMA = "ticker STRING, month DATE, topic_id INT, top_terms STRING, share DOUBLE, mentions BIGINT"

_DOCUMENT_KEY = ("ticker", "month")
_WORD_PATTERN = r"[\p{L}\p{N}]+"
_NUM_FEATURES = 2**18
# In a large corpus every term has some gain. At this value a term is clearly non-uniform and gets half weight.
_CLEAR_GAIN_PER_USE = 0.3
# Weight floors for uniformly distributed terms and for terms that never appear in lower case.
_EVEN_WEIGHT, _NAME_WEIGHT = 0.001, 0.02
_NUM_TOP_TERMS = 5
_MAX_ITERATIONS = 20
_SEED = 7


def _term_counts(articles: DataFrame) -> DataFrame:
    """Count articles per document and lower-cased ``term``, in any case (``mentions``) and ``in_lower_case``.

    A document also has a row with a null term if one of its articles has no tokens.
    """
    raw_tokens = F.array_distinct(
        F.regexp_extract_all(
            F.concat_ws(" ", "title", "description"), F.lit(_WORD_PATTERN), 0
        )
    )
    normalised_tokens = F.transform("written", lambda token: F.lower(token))
    lowercase_tokens = F.filter(
        F.array_intersect("written", normalised_tokens),
        lambda token: token != F.upper(token),
    )
    tokenised = articles.select(
        "ticker",
        F.trunc("published_date", "month").alias("month"),
        raw_tokens.alias("written"),
    )
    # The union puts tokens that were already lower case first, so they can be counted by position.
    ordered = tokenised.select(
        *_DOCUMENT_KEY,
        F.size(lowercase_tokens).alias("plain"),
        F.array_union(lowercase_tokens, normalised_tokens).alias("terms")
    )
    terms = ordered.select(
        *_DOCUMENT_KEY, "plain", F.posexplode_outer("terms").alias("place", "term")
    )
    return terms.groupBy(*_DOCUMENT_KEY, "term").agg(
        F.count("term").alias("mentions"),
        F.expr("count_if(place < plain) AS in_lower_case"),
    )


def _log_likelihood_gain(counts: DataFrame, group_col: str) -> DataFrame:
    """Compute each term's log-likelihood gain from fitting one rate per group instead of a global rate.

    The ``gain`` is per mention, after an AIC-style penalty of one for each additional rate.
    """
    group_counts = counts.groupBy(group_col, "term").agg(
        *(F.sum(name).alias(name) for name in ("mentions", "in_lower_case"))
    )
    group_totals = counts.groupBy(group_col).agg(F.sum("mentions").alias("length"))
    num_groups, total_mentions = group_totals.agg(F.count("*"), F.sum("length")).first()
    term_mentions = F.sum("mentions")
    gain = (
        F.expr("sum(mentions * ln(mentions / length))") - (num_groups - 1)
    ) / term_mentions - F.ln(term_mentions / total_mentions)
    per_term = join_on_key(
        group_counts, hint_shuffle_join(group_totals), [group_col]
    ).groupBy("term")
    return per_term.agg(
        gain.alias("gain"),
        (F.sum("in_lower_case") / term_mentions).alias("lower_case_share"),
    )


def _weight_terms(counts: DataFrame) -> DataFrame:
    """Assign each document's terms a ``weight`` that grows logarithmically with their mention count.

    Log scaling stops one heavily covered ticker from dominating every topic. Proper nouns are
    down-weighted because the topics would otherwise just be the most-covered companies.
    """
    gains = _log_likelihood_gain(counts, "ticker").union(
        _log_likelihood_gain(counts, "month")
    )
    specificity = (F.greatest(F.max("gain"), F.lit(0.0)) / _CLEAR_GAIN_PER_USE) ** 4
    global_weight = (_EVEN_WEIGHT + specificity / (1 + specificity)) * (
        _NAME_WEIGHT + F.max("lower_case_share")
    )
    term_weights = materialize(gains.groupBy("term").agg(global_weight.alias("worth")))
    weight = (
        F.log2(1 + F.col("mentions"))
        * F.col("worth")
        / term_weights.agg(F.max("worth")).scalar()
    )
    return counts.join(hint_shuffle_join(term_weights), "term").select(
        *_DOCUMENT_KEY, "term", "mentions", weight.alias("weight")
    )


def _document_features(terms: DataFrame) -> DataFrame:
    """Return each document's ``mentions`` and up to ``_NUM_FEATURES`` hashed indices (``slots``) and ``weights``."""
    buckets = terms.groupBy(
        *_DOCUMENT_KEY, F.pmod(F.hash("term"), F.lit(_NUM_FEATURES)).alias("slot")
    ).agg(F.sum("mentions").alias("mentions"), F.sum("weight").alias("weight"))
    entries = F.sort_array(
        F.collect_list(F.when(F.col("weight") > 0, F.struct("slot", "weight")))
    )
    return buckets.groupBy(*_DOCUMENT_KEY).agg(
        F.sum("mentions").alias("mentions"),
        entries["slot"].alias("slots"),
        entries["weight"].alias("weights"),
    )


def _topic_labels(terms: DataFrame, distributions: DataFrame, topics: int) -> list[str]:
    """Label each topic with the highest-weighted terms in the documents it dominates."""
    per_term = join_on_key(
        terms, hint_shuffle_join(distributions.drop("mentions")), _DOCUMENT_KEY
    ).groupBy("term")
    topic_scores = F.array(
        *(
            F.sum(F.col("weight") * F.col("shares")[topic] ** 2)
            for topic in range(topics)
        )
    )
    scored_terms = per_term.agg(topic_scores.alias("masses")).select(
        "term", F.posexplode("masses").alias("topic_id", "mass")
    )
    top_terms = top_n_per_key(
        scored_terms, ["topic_id"], [F.desc("mass"), F.asc("term")], _NUM_TOP_TERMS
    ).collect()
    top_terms.sort(key=lambda row: row.position)
    return [
        ", ".join(row.term for row in top_terms if row.topic_id == topic)
        for topic in range(topics)
    ]


def monthly_topic_mix(articles: DataFrame, topics: int = 8) -> DataFrame:
    """Fit a topic model to all articles and return each ticker's monthly topic distribution.

    Every ticker and month with an article gets one row per topic, with that topic's ``share``.
    ``mentions`` is the number of term mentions behind the distribution; a month with none has
    uniform shares. Undated articles have a null month. Each training iteration scans every document.
    """
    counts = materialize(_term_counts(articles))
    if counts.isEmpty():
        return create_local_df(articles.sparkSession, [], MIX_SCHEMA)
    terms = materialize(_weight_terms(counts.where("term IS NOT NULL")))
    documents = materialize(
        _document_features(
            terms.unionByName(counts.where("term IS NULL"), allowMissingColumns=True)
        )
    )
    distributions = materialize(
        fit_topics(documents, topics, _MAX_ITERATIONS, _SEED).with_shares(documents)
    )

    top_terms = F.get(
        F.lit(_topic_labels(terms, distributions, topics)), "topic_id"
    ).alias("top_terms")
    per_topic = distributions.select(
        *_DOCUMENT_KEY, "mentions", F.posexplode("shares").alias("topic_id", "share")
    )
    return per_topic.select(*_DOCUMENT_KEY, "topic_id", top_terms, "share", "mentions")
