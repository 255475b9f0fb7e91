"""Parse landed news responses, each a JSON document with one ticker's latest articles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstrata.functions.epochs import epoch_micros, iso_micros
from marketstrata.ingest.redaction import redact
from marketstrata.operators.projection import with_computed_once

# The response schema. VARIANT distinguishes a missing field from an explicit null.
ENVELOPE_SCHEMA = "STRUCT<status STRING, message STRING>"
ARTICLE_SCHEMA = "STRUCT<source STRUCT<name VARIANT>, title VARIANT, description VARIANT, url VARIANT, publishedAt STRING>"

# Defaults for a missing publisher or error message.
UNKNOWN_SOURCE = "Unknown"
UNKNOWN_ERROR = "unknown"


def parse_responses(
    responses: DataFrame, article_schema: str = ARTICLE_SCHEMA
) -> DataFrame:
    """Parse each response into one row with either its ``articles`` or its ``failure`` type.

    ``failure`` is ``request`` if no response arrived, ``malformed`` if the body is not a single JSON
    object and ``status`` if the provider rejected the request. ``message`` is not yet redacted.
    Duplicate JSON keys resolve to the last value; this requires a session setting, which is enabled here.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The JSON parser stops after the first value. To detect trailing content, wrap the body in an array
    # with a sentinel it cannot contain: any trailing content keeps the sentinel from being the second element.
    sentinel = F.hex(F.xxhash64("body"))
    wrapped_body = F.try_parse_json(
        F.concat(F.lit("["), "body", F.lit(',{"status":"'), sentinel, F.lit('"}]'))
    )
    parsed = with_computed_once(responses, "listed", wrapped_body)

    envelopes = F.col("listed").try_cast(f"ARRAY<{ENVELOPE_SCHEMA}>")
    articles = F.try_variant_get("listed", "$[0].articles", f"ARRAY<{article_schema}>")
    document = F.get(envelopes, 0)
    is_malformed = document.isNull() | ~F.get(envelopes, 1)["status"].eqNullSafe(
        sentinel
    )
    failure = (
        F.when(F.col("error_text").isNotNull(), "request")
        .when(is_malformed, "malformed")
        .when(~document["status"].eqNullSafe("ok"), "status")
    )
    return parsed.select(
        "response_id",
        "run_date",
        "ticker",
        "fetched_at",
        epoch_micros(F.col("fetched_at")).alias("ingested_at"),
        failure.alias("failure"),
        F.coalesce(
            "error_text",
            F.when(~is_malformed, document["message"]),
            F.lit(UNKNOWN_ERROR),
        ).alias("message"),
        F.when(failure.isNull(), articles).alias("articles"),
    )


def explode_articles(parsed: DataFrame) -> DataFrame:
    """Explode the article arrays into one ``article`` row per JSON object, with a 1-based ``article_no``."""
    lineage_columns = ("response_id", "run_date", "ticker", "ingested_at")
    # With a non-outer explode, Spark would add a filter that evaluates the article array two more times.
    exploded = parsed.select(
        *lineage_columns, F.posexplode_outer("articles").alias("index", "article")
    )
    articles = exploded.where(F.col("article").isNotNull())
    return articles.select(
        *lineage_columns, (F.col("index") + 1).alias("article_no"), "article"
    )


def _text_field(field: str, default: str) -> Column:
    value = F.col(f"article.{field}")
    return F.when(value.isNull(), default).otherwise(value.cast("string"))


def article_rows(parsed: DataFrame) -> DataFrame:
    """Return the articles in the raw table's schema, preceded by their response ID and position."""
    return explode_articles(parsed).select(
        "response_id",
        "article_no",
        "ticker",
        _text_field("source.name", UNKNOWN_SOURCE).alias("source"),
        *(
            _text_field(field, "").alias(field)
            for field in ("title", "description", "url")
        ),
        iso_micros(F.col("article.publishedAt")).alias("published_at"),
        "ingested_at",
    )


def failed_news_requests(
    parsed: DataFrame, access_key: str, *extra_columns: str
) -> DataFrame:
    """Return the failed responses, with every occurrence of ``access_key`` redacted from their messages."""
    if not access_key:
        raise ValueError("The news access key is needed to redact error messages.")
    failures = parsed.where(F.col("failure").isNotNull()).withColumnRenamed(
        "failure", "kind"
    )
    return redact(
        failures.select(
            "response_id", "run_date", "ticker", "kind", "message", *extra_columns
        ),
        access_key,
    )
