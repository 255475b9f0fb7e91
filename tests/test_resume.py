"""Tests for resuming a daily run interrupted between two gold tables. API responses are synthetic."""

import shutil

import pytest

from marketstrata.models.store import GOLD_MODELS, PERFORMANCE, SUMMARY
from marketstrata.models.views import Models
from marketstrata.plans.daily import run_daily
from marketstrata.plans.resume import resumed_or_new_build
from marketstrata.sources.inputs import InputReader
from tests.support import assert_same_rows
from tests.test_plans import ACCESS_KEY, landing


def run_until(last_step, inputs, lake):
    def interrupt_at_last_step(step):
        if step == last_step:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        run_daily(inputs, lake, ACCESS_KEY, on_step=interrupt_at_last_step)


@pytest.fixture
def inputs(spark, tmp_path):
    return InputReader(spark, landing(tmp_path / "in"))


def test_retry_publishes_and_validates_existing_drafts_and_next_run_rebuilds(
    inputs, lake, writes
):
    run_until(SUMMARY, inputs, lake)
    writes.clear()
    run_until(PERFORMANCE, inputs, lake)
    report = run_daily(inputs, lake, ACCESS_KEY, gated=True)
    assert not writes
    assert report.ok and len(report.tests) == 19 and len(report.verdict.results) == 10
    assert [lake.read(name).count() for name in GOLD_MODELS] == [2, 2, 2]
    run_until(SUMMARY, inputs, lake)
    assert writes.keys() == set(GOLD_MODELS)


def test_retry_rebuilds_after_new_load_or_expired_draft(spark, inputs, lake, tmp_path):
    later_inputs = InputReader(
        spark,
        landing(tmp_path / "later", "2025-12-29 00:00:00,11,13,10,12,600", number=2),
    )
    run_until(SUMMARY, inputs, lake)
    run_until(SUMMARY, later_inputs, lake)
    for folder in lake.table(PERFORMANCE).unused_folders():
        shutil.rmtree(folder)
    run_until(PERFORMANCE, later_inputs, lake)
    assert_same_rows(
        lake.read(PERFORMANCE).select("close"), [(10.0,), (11.0,), (12.0,)]
    )


def test_resumed_build_matches_fresh_build_with_nulls_and_duplicates(
    spark, lake, awkward_folder
):
    run_until(SUMMARY, InputReader(spark, awkward_folder), lake)
    with resumed_or_new_build(lake) as build:
        assert SUMMARY not in build.drafts
        for name, expected_df in Models(lake).silver_and_gold().items():
            assert build.models[name].columns == expected_df.columns
            assert_same_rows(build.models[name], expected_df)
