"""Tests for rolling back loads in the historical data used to seed a lake."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marketstrata.plans import rollback
from marketstrata.sources.inputs import InputReader
from marketstrata.sources.lake import RAW_PRICES
from tests.support import (
    assert_same_rows,
    make_bar,
    day,
    make_date_range,
    make_table_df,
    count_rows_read,
)

JANUARY_BARS = [
    make_bar(date=date, loaded=date) for date in make_date_range("2025-01-01", 31)
]
JUNE_BARS = [
    make_bar(date="2025-06-02", loaded="2025-06-02"),
    make_bar(date="2025-06-02", close=11.0, loaded="2025-06-03"),
]
QUARANTINE = rollback.QUARANTINE_TABLES[RAW_PRICES]


def make_one_day_period(date):
    return rollback.Period(*map(day, make_date_range(date, 2)))


def start_from(lake, rows_by_file):
    inputs = InputReader(lake.spark, f"{lake.root}-history")
    for name, rows in rows_by_file.items():
        path = Path(inputs.path(RAW_PRICES), f"{name}.parquet")
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_table_df(lake.spark, RAW_PRICES, rows).toArrow(), path)
    lake.with_history(inputs)


def test_rollback_reads_and_rewrites_only_affected_history_files(spark, lake):
    start_from(lake, {"january": JANUARY_BARS, "june": JUNE_BARS})
    assert (
        0
        < count_rows_read(
            spark,
            lambda: rollback._quarantine_period(
                lake, RAW_PRICES, make_one_day_period("2025-06-03")
            ),
        )
        < len(JANUARY_BARS)
    )
    assert_same_rows(lake.read(RAW_PRICES), [*JANUARY_BARS, JUNE_BARS[0]])
    assert [
        rollback._quarantine_period(lake, RAW_PRICES, make_one_day_period(date))
        for date in ("2025-06-03", "2025-01-01")
    ] == [0, 1]
    assert_same_rows(lake.read(RAW_PRICES), [*JANUARY_BARS[1:], JUNE_BARS[0]])
    assert_same_rows(lake.read(QUARANTINE), [JANUARY_BARS[0], JUNE_BARS[1]])


@pytest.mark.parametrize(
    "names", [("month=1/a", "month=6/b"), ("january [1]", "june 6")]
)
def test_rollback_preserves_other_rows_with_partitioned_or_special_character_paths(
    lake, names
):
    start_from(lake, dict(zip(names, (JANUARY_BARS, JUNE_BARS))))
    assert (
        rollback._quarantine_period(lake, RAW_PRICES, make_one_day_period("2025-06-03"))
        == 1
    )
    assert_same_rows(lake.read(RAW_PRICES).drop("month"), [*JANUARY_BARS, JUNE_BARS[0]])


def test_affected_version_lookup_prunes_by_date_and_keeps_null_keys_and_duplicates(
    spark, lake
):
    def make_versions(time, loaded):
        dated_bars = [
            make_bar(ticker, f"2025-06-02 {time}", loaded=loaded)
            for ticker in ("A", "A", None)
        ]
        return [*dated_bars, (None, *dated_bars[0][1:])]

    june_bars = [
        *make_versions("00:00", "2025-06-02"),
        *make_versions("12:00", "2025-06-03"),
        *make_versions("23:59", "2025-06-04"),
    ]
    start_from(lake, {"january": 2 * JANUARY_BARS, "june": june_bars})
    period = make_one_day_period("2025-06-03")
    results = []
    assert rollback._quarantine_period(lake, RAW_PRICES, period) == 4
    rows_read = count_rows_read(
        spark,
        lambda: results.append(
            rollback._get_affected_versions(lake, RAW_PRICES, period)
        ),
    )
    assert_same_rows(results[0], june_bars)
    assert rows_read < 2 * len(JANUARY_BARS)
    assert rollback._get_affected_versions(
        lake, RAW_PRICES, make_one_day_period("2025-08-01")
    ).isEmpty()
