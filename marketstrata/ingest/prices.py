"""Parse landed price files, each containing one ticker's recent bars as unquoted CSV."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstrata.functions.epochs import epoch_micros, floor_div
from marketstrata.ingest.redaction import redact
from marketstrata.models.bronze import PRICE_COLUMNS
from marketstrata.operators.projection import with_computed_once

# The schema of a price line. Trailing fields, such as dividends and splits, are ignored.
LINE_SCHEMA = {
    "date": "TIMESTAMP_NTZ",
    "open": "DOUBLE",
    "high": "DOUBLE",
    "low": "DOUBLE",
    "close": "DOUBLE",
    "volume": "BIGINT",
}

NO_DATA = "No data returned"

_LOCAL_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
# Stricter than Spark's cast, which also accepts Java literals such as 1.5d and 0x1p3.
_NUMBER_PATTERN = r"\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?+\s*+"
# The provider sends a missing price as an empty field or NaN.
_PARSEABLE_PRICES_PATTERN = (
    rf"^[^,]*+,(?:(?:{_NUMBER_PATTERN}|NaN|),){{{len(PRICE_COLUMNS)}}}"
)


def _parse_local_timestamp(text: Column) -> Column:
    """Parse the leading date and time, dropping any UTC offset so a bar keeps its exchange's trading day."""
    return F.when(
        text.rlike(_LOCAL_TIMESTAMP_PATTERN),
        F.substring(text, 1, 19).try_cast("TIMESTAMP_NTZ"),
    )


def _parse_double(text: Column) -> Column:
    return F.nanvl(text.try_cast("DOUBLE"), F.lit(None))


def _parse_bigint(text: Column) -> Column:
    """A number cut toward zero, exact over all 64 bits. As a decimal, 1e-999999999 would take minutes."""
    as_decimal = F.when(F.abs(text.try_cast("DOUBLE")) < 1, 0).otherwise(
        text.try_cast("DECIMAL(38, 19)")
    )
    return F.coalesce(
        text.try_cast("BIGINT"),
        F.when(text.rlike(f"^{_NUMBER_PATTERN}$"), as_decimal.try_cast("BIGINT")),
    )


_PARSERS = {
    "TIMESTAMP_NTZ": _parse_local_timestamp,
    "DOUBLE": _parse_double,
    "BIGINT": _parse_bigint,
}


def has_price_lines() -> Column:
    """Check whether a request succeeded and returned at least one non-empty line after the header."""
    return F.col("error_text").isNull() & F.coalesce(
        F.col("body").rlike(r"\n(?!\r?\n|\z)"), F.lit(False)
    )


def parse_price_lines(fetches: DataFrame) -> DataFrame:
    """Parse successful responses into one row of typed fields per data line.

    ``reason`` is the first validation error for a ``line``, or null if it is valid. ``line_no``
    is 1-based and counts the header and empty lines.
    """
    lineage_columns = ("fetch_id", "run_date", "ticker", "ingested_at")
    body = F.replace("body", F.lit("\r\n"), F.lit("\n"))
    lines = (
        fetches.where("error_text IS NULL")
        .withColumn("ingested_at", epoch_micros(F.col("fetched_at")))
        .select(
            *lineage_columns, F.posexplode(F.split(body, "\n")).alias("index", "line")
        )
        .where("index > 0 AND line != ''")
    )
    typed_columns = {
        name: _PARSERS[data_type](F.get("fields", index))
        for index, (name, data_type) in enumerate(LINE_SCHEMA.items())
    }
    parsed = with_computed_once(lines, "fields", F.split("line", ",")).withColumns(
        typed_columns
    )

    has_overflow = F.greatest(*map(F.abs, PRICE_COLUMNS)) == math.inf
    reason = (
        F.when(F.size("fields") < len(LINE_SCHEMA), "short_line")
        .when(F.isnull("date"), "bad_date")
        .when(
            ~F.col("line").rlike(_PARSEABLE_PRICES_PATTERN) | has_overflow, "bad_price"
        )
        .when(F.isnull("volume"), "bad_volume")
    )
    line_no = (F.col("index") + 1).alias("line_no")
    return with_computed_once(parsed, "reason", reason).select(
        *lineage_columns, line_no, *LINE_SCHEMA, "reason", "line"
    )


def valid_price_rows(lines: DataFrame) -> DataFrame:
    """Return the valid lines in the raw table's schema, preceded by their fetch ID and line number."""
    return lines.where(F.col("reason").isNull()).select(
        "fetch_id",
        "line_no",
        floor_div(epoch_micros(F.col("date")), 1_000).alias("date"),
        "ticker",
        *PRICE_COLUMNS,
        "volume",
        "ingested_at",
    )


def invalid_price_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their source location and rejection reason."""
    return lines.where(F.col("reason").isNotNull()).select(
        "fetch_id", "line_no", "ticker", "line", "reason"
    )


def failed_price_requests(
    fetches: DataFrame, access_key: str = "", *extra_columns: str
) -> DataFrame:
    """Return the requests that failed (kind ``request``) or had no data lines (``empty``), with messages redacted."""
    failures = fetches.where(~has_price_lines()).select(
        "fetch_id",
        "run_date",
        "ticker",
        F.when(F.col("error_text").isNull(), "empty")
        .otherwise("request")
        .alias("kind"),
        F.coalesce("error_text", F.lit(NO_DATA)).alias("message"),
        *extra_columns,
    )
    return redact(failures, access_key)
