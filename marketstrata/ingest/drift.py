"""Detect schema drift in the news provider's articles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstrata.ingest.news import explode_articles, parse_responses
from marketstrata.operators.projection import repartition_small_scan

# The article fields read during ingestion, and their expected JSON types.
EXPECTED_FIELDS = {
    "source": "object",
    "title": "string",
    "description": "string",
    "url": "string",
    "publishedAt": "string",
}
# Maps Spark type names to JSON types; any unlisted type is numeric.
_JSON_TYPES = {
    "VOID": "null",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
}


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )


def profile_article_fields(responses: DataFrame) -> DataFrame:
    """Count articles by run, field and JSON type, and check each type against the expected schema."""
    articles = explode_articles(
        parse_responses(
            repartition_small_scan(responses, "response_id"), "MAP<STRING, VARIANT>"
        )
    )
    field_names = F.array_union(F.map_keys("article"), F.lit(list(EXPECTED_FIELDS)))
    value = F.try_element_at("article", F.col("field"))
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    type_if_present = F.coalesce(_lookup(_JSON_TYPES, spark_type), F.lit("number"))
    json_type = F.when(value.isNull(), "absent").otherwise(type_if_present)
    counts = (
        articles.select("run_date", "article", F.explode(field_names).alias("field"))
        .groupBy("run_date", "field", json_type.alias("json_type"))
        .agg(F.count("*").alias("articles"))
    )
    expected_type = _lookup(EXPECTED_FIELDS, F.col("field"))
    status = (
        F.when(expected_type.isNull(), "unused")
        .when(F.col("json_type").isin("absent", "null"), "missing")
        .when(F.col("json_type") == expected_type, "ok")
        .otherwise("wrong_type")
    )
    return counts.withColumn("status", status)
