"""Search an article archive for news about each tracked company."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstrata.functions.text import normalise_text, words
from marketstrata.operators import joins
from marketstrata.operators.joins import (
    broadcast_if_small,
    salted_join,
    hint_shuffle_join,
    total_bytes,
)
from marketstrata.operators.projection import repartition_small_scan
from marketstrata.operators.selection import top_n_per_key

# Search defaults: the required keyword, article language and maximum results per ticker.
REQUIRED_WORD = "stock"
LANGUAGE = "en"
PAGE_SIZE = 20

_NAME_SEPARATOR = " OR "
# A non-word token, which prevents names from matching across field boundaries.
_FIELD_SEPARATOR = " | "


def search_phrase(company: Column) -> Column:
    """Build the news provider's search query for a company."""
    return F.concat(F.lit('"'), company, F.lit(f'" AND {REQUIRED_WORD}'))


def company_names(universe: DataFrame) -> DataFrame:
    """Return one row per ticker and company alias, with ``name`` tokenised into an array of words."""
    aliases = universe.select(
        "ticker", F.explode(F.split("company", _NAME_SEPARATOR)).alias("name")
    )
    return aliases.select("ticker", words(F.col("name")).alias("name")).where(
        F.size("name") > 0
    )


def company_mentions(
    archive: DataFrame, universe: DataFrame, required_word: str = REQUIRED_WORD
) -> DataFrame:
    """Return (ticker, article) pairs where the article contains ``required_word`` and a company name.

    Two equi-joins avoid a cross join of articles and companies. The first matches each article
    token to the first token of each name to get candidate phrase lengths. The second matches
    phrases of those lengths to the full names. The cost therefore scales with the size of the
    archive, even when thousands of names share a first token.
    """
    names = company_names(universe)
    prefixes = names.select(
        F.get("name", 0).alias("word"), F.size("name").alias("length")
    )
    phrases = names.select("ticker", F.array_join("name", " ").alias("phrase"))
    size_aggs = (
        F.max(F.size("name")),
        total_bytes(F.get("name", 0)),
        total_bytes("ticker", "name"),
    )
    max_name_tokens, prefixes_bytes, phrases_bytes = names.agg(*size_aggs).first()

    text_cols = ("title", "description", "content")
    article_cols = ("article_id", "published_at")
    keyword_prefilter = reduce(
        or_, (F.col(column).rlike(rf"(?iu)\Q{required_word}\E") for column in text_cols)
    )
    text = F.concat_ws(
        _FIELD_SEPARATOR, *(normalise_text(F.col(column)) for column in text_cols)
    )
    relevant_tokens = F.when(F.array_contains("words", required_word), F.col("words"))
    token_positions = (
        repartition_small_scan(archive, "article_id")
        .select(
            *article_cols, F.split(F.when(keyword_prefilter, text), " ").alias("words")
        )
        .select(
            *article_cols, "words", F.posexplode(relevant_tokens).alias("index", "word")
        )
    )
    if prefixes_bytes <= joins.MAX_BROADCAST_BYTES:
        candidates = token_positions.join(F.broadcast(prefixes.distinct()), "word")
    else:
        # Shuffle only the tokens a name could span, and salt the join to reduce skew from common words.
        trimmed = token_positions.withColumns(
            {
                "words": F.slice("words", F.col("index") + 1, max_name_tokens),
                "index": F.lit(0),
            }
        )
        candidates = salted_join(
            trimmed, prefixes.distinct(), "word", F.col("article_id")
        )
    phrase = F.array_join(F.slice("words", F.col("index") + 1, F.col("length")), " ")
    matches = candidates.select(*article_cols, phrase.alias("phrase")).join(
        broadcast_if_small(phrases, phrases_bytes), "phrase"
    )
    return matches.select("ticker", *article_cols).distinct()


def search_archive(
    archive: DataFrame,
    universe: DataFrame,
    page_size: int = PAGE_SIZE,
    language: str = LANGUAGE,
) -> DataFrame:
    """Return each ticker's latest matching articles, joining text columns only for the top ``page_size``."""
    candidates = archive.where(F.col("lang") == language)
    newest_first = [F.desc_nulls_last("published_at"), F.asc("article_id")]
    top_matches = top_n_per_key(
        company_mentions(candidates, universe), ["ticker"], newest_first, page_size
    )
    return (
        top_matches.drop("published_at")
        .join(hint_shuffle_join(candidates), "article_id")
        .select(
            "ticker", "position", "article_id", "source", "title", "url", "published_at"
        )
    )
