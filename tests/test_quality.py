import pytest

from marketstrata.models.store import SUMMARY
from marketstrata.quality import arrivals, gate, rules, structure
from marketstrata.session import create_local_df
from tests.support import assert_same_rows, make_bar, day, make_table_df

VALID_ROW = {
    "ticker": "A",
    "open": 2.0,
    "high": 3.0,
    "low": 1.0,
    "close": 2.0,
    "volume": 0,
    "daily_return_pct": 50.0,
}
SCHEMA = "ticker STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, daily_return_pct DOUBLE"


def summary(spark, *row_overrides):
    return create_local_df(
        spark,
        [tuple((VALID_ROW | override).values()) for override in row_overrides],
        SCHEMA,
    )


@pytest.mark.parametrize(
    "change, rule",
    [
        *(
            ({column: None}, f"{column}_not_null")
            for column in ("open", "high", "low", "close", "volume", "ticker")
        ),
        ({"volume": -1}, "volume_min"),
        ({"daily_return_pct": 50.0001}, "return_range"),
        ({"daily_return_pct": -50.0001}, "return_range"),
        ({"low": 3.5}, "high_ge_low"),
        ({"close": 3.5}, "high_ge_close"),
    ],
)
def test_each_invalid_value_violates_exactly_one_rule(spark, change, rule):
    df = summary(spark, {}, change, {"daily_return_pct": None})
    assert [
        (result.rule, result.violations) for result in gate.validate(df).failed
    ] == [(rule, 1)]
    assert [
        row.rule for row in rules.violations(df, rules.SUMMARY_RULES).collect()
    ] == [rule]
    assert rules.filter_valid_rows(df, rules.SUMMARY_RULES).count() == 2


def test_summary_lists_failed_rules_in_sorted_order(spark):
    results = rules.evaluate(
        summary(spark, {"high": 0.5}, {"open": None}), rules.SUMMARY_RULES
    )
    failed_rules = "high_ge_close, high_ge_low, open_not_null"
    assert_same_rows(
        rules.summarize(results), [(2, 10, 7, 3, 70.0, False, failed_rules)]
    )


def test_quality_gate_raises_only_on_failure(spark):
    gate.validate(summary(spark)).enforce()
    with pytest.raises(gate.QualityError, match="volume_min"):
        gate.validate(summary(spark, {"volume": -1})).enforce()


def test_draft_failing_validation_is_not_published(spark, lake):
    table = lake.table(SUMMARY)

    def try_publish(*row_overrides):
        return gate.publish_if_valid(
            table.current().replace(summary(spark, *row_overrides))
        ).success

    assert not try_publish({"open": None}) and not table.exists()
    assert try_publish({})
    assert not try_publish({"ticker": "B"}, {"open": None})
    assert_same_rows(table.read(), summary(spark, {}))
    assert try_publish({"ticker": "C"})
    assert_same_rows(table.read(), summary(spark, {"ticker": "C"}))


def test_each_model_constraint_detects_violations(spark):
    date = day("2025-03-03")
    rows = [("A", date, 1.0)] * 3 + [
        ("a", date, 0.0),
        ("a", None, -1.0),
        (None, date, None),
    ]
    results_df = structure.check_model(
        SUMMARY,
        create_local_df(spark, rows, "ticker STRING, date DATE, close DOUBLE"),
        structure.MODEL_CONSTRAINTS[SUMMARY],
        make_table_df(spark, "ticker_universe", [("A", "Alder")]),
    )
    assert {
        (row.test, row.column_name): row.failures
        for row in results_df.collect()
        if not row.passed
    } == {
        ("not_null", "ticker"): 1,
        ("not_null", "date"): 1,
        ("not_null", "close"): 1,
        ("positive_close", "close"): 2,
        ("accepted_values", "ticker"): 2,
        ("unique_key", "ticker,date"): 1,
    }


def test_duplicate_detection_normalizes_signed_zeros_and_nan(spark):
    rows = [
        make_bar(open=0.0, low=None),
        make_bar(open=-0.0, low=float("nan"), loaded="2025-12-21"),
        make_bar("once"),
    ]
    duplicates_df = arrivals.find_duplicate_bars(
        make_table_df(spark, "raw_stock_prices", rows)
    )
    assert_same_rows(duplicates_df, [("A", day("2025-03-03"), 2, 2, 1)])
