import html
import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketstrata.functions import epochs, numbers, statistics, text
from marketstrata.session import create_local_df
from tests.support import day, micros, time

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def apply(spark, function, values, kind):
    df = create_local_df(spark, [(value,) for value in values], f"value {kind}")
    return df.select(function(F.col("value"))).toArrow().column(0).to_pylist()


def round_with_decimal(value, decimals):
    denoised = Decimal(repr(value)).quantize(Decimal("1e-10"), ROUND_HALF_UP)
    return float(denoised.quantize(Decimal(10) ** -decimals, ROUND_HALF_UP))


@pytest.mark.parametrize("decimals", [2, 4])
def test_rounding_matches_decimal_near_midpoints(spark, decimals):
    rng = random.Random(decimals)
    midpoints = [
        (rng.randint(-(10**digits), 10**digits) + 0.5) / 10**decimals
        for digits in range(12)
        for _ in range(200)
    ]
    values = [
        midpoint + noise
        for midpoint in midpoints
        for noise in (0, 1e-12, -1e-12, 2e-11, -2e-11, 1e-10, -1e-10, 0.3e-4)
    ]
    result = apply(
        spark, lambda value: numbers.round_half_away(value, decimals), values, "DOUBLE"
    )
    assert result == [round_with_decimal(value, decimals) for value in values]


def test_rounding_preserves_extreme_values_and_normalizes_negative_zero(spark):
    result = apply(
        spark, numbers.round_half_away, [None, math.inf, 1e300, -1e-9], "DOUBLE"
    )
    assert list(map(str, result)) == ["None", "inf", "1e+300", "0.0"]


def test_finite_replaces_nan_and_infinity_with_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert apply(spark, numbers.finite, values, "DOUBLE") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_epoch_conversions_ignore_session_time_zone(spark):
    # In the session time zone, the first timestamp falls in a DST gap and the second in a DST overlap.
    timestamps = ["2025-03-09 02:30:00.000001", "2025-11-02 01:30"]
    timestamps += ["1969-12-31 23:59:59.999999", "1970-01-01", "2400-01-01"]
    micros_values = list(map(micros, timestamps))
    assert apply(spark, epochs.utc_time, micros_values, "BIGINT") == list(
        map(time, timestamps)
    )
    assert (
        apply(spark, epochs.epoch_micros, map(time, timestamps), "TIMESTAMP_NTZ")
        == micros_values
    )
    assert apply(spark, epochs.day_of_micros, micros_values, "BIGINT") == [
        day(timestamp[:10]) for timestamp in timestamps
    ]
    assert apply(spark, epochs.day_of_millis, [-1, 86_399_999], "BIGINT") == [
        day("1969-12-31"),
        day("1970-01-01"),
    ]


def test_parses_iso_timestamps(spark):
    expected = {
        "2025-12-01T10:00:00Z": "2025-12-01 10:00",
        "2025-12-01T10:00:00": "2025-12-01 10:00",
        "2025-12-01T10:00Z": "2025-12-01 10:00",
        "2025-12-01T23:00:00.25-05:00": "2025-12-02 04:00:00.25",
        "2025-12-01T10:00:00.123456789+0530": "2025-12-01 04:30:00.123456",
        "2025-12-01": None,
        "2025-02-30T10:00:00Z": None,
        "2025-12-01T10:00:00Z later": None,
        "yesterday": None,
        "": None,
        None: None,
    }
    assert apply(spark, epochs.iso_micros, expected, "STRING") == list(
        map(micros, expected.values())
    )


@few_examples
@given(st.lists(st.text(alphabet="&<>\"'amp;#é "), min_size=20))
def test_html_escaping_matches_standard_library(spark, texts):
    assert apply(spark, text.escape_html, [None, *texts], "STRING") == [
        "",
        *map(html.escape, texts),
    ]


def test_format_two_decimals_preserves_unrounded_sign(spark):
    result = apply(
        spark,
        lambda value: text.format_two_decimals(value, "+"),
        [1234.5, 1.005, -0.001, 0.0, None],
        "DOUBLE",
    )
    assert result == ["+1234.50", "+1.01", "-0.00", "+0.00", None]


def test_words_returns_lowercase_alphanumeric_tokens(spark):
    result = apply(spark, text.words, ["CAFÉ's R&D-2", " -- ", None], "STRING")
    assert result == [["café", "s", "r", "d", "2"], [], []]


def test_correlation_is_null_for_zero_variance_or_fewer_than_three_pairs(spark):
    groups = {
        "line": [(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (9.0, None)],
        "constant": [(1.0, 0.1), (2.0, 0.1), (3.0, 0.1), (None, 5.0)],
        "short": [(1.0, 2.0), (2.0, 1.0)],
    }
    rows = [(name, *pair) for name in groups for pair in groups[name]]
    df = create_local_df(spark, rows, "name STRING, x DOUBLE, y DOUBLE")
    result = dict(
        df.groupBy("name").agg(statistics.correlation(F.col("x"), F.col("y"))).collect()
    )
    assert result == {"line": pytest.approx(1), "constant": None, "short": None}
