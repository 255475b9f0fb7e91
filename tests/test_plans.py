"""Tests for the daily run and the CLI. API responses and the access key are synthetic."""

import json
import re

import pytest

from marketstrata import cli
from marketstrata.definitions import sql_definition
from marketstrata.ingest.loads import EmptyLoadError
from marketstrata.models.store import GOLD_MODELS, NEWS_VOLUME, PERFORMANCE, SUMMARY
from marketstrata.models.views import MODEL_LAYERS, Models
from marketstrata.plans import queries
from marketstrata.plans.build import build_models
from marketstrata.plans.compaction import compact
from marketstrata.plans.daily import run_daily, run_daily_incrementally
from marketstrata.plans.rollback import Period
from marketstrata.sources.inputs import InputReader
from marketstrata.sources.lake import RAW_NEWS, RAW_PRICES, Lake
from tests.support import (
    PRICE_HEADER,
    make_response,
    article,
    assert_same_rows,
    make_bar,
    day,
    collect_sorted_rows,
    run_sql,
    write_inputs,
)

ACCESS_KEY = "not-a-real-key"
TABLES = (RAW_PRICES, RAW_NEWS, *GOLD_MODELS)


def landing(
    folder, price_line="2025-12-26 00:00:00-05:00,10,12,9,11,500", number=1, **overrides
):
    article_payload = {
        "title": "Up",
        "url": "new",
        "publishedAt": "2025-12-26T10:00:00Z",
    }
    default_tables = {
        "raw_stock_prices": [make_bar()],
        "raw_news_articles": [article()],
        "price_fetches": [make_response(number, f"{PRICE_HEADER}\n{price_line}")],
        "news_responses": [
            make_response(
                number, json.dumps({"status": "ok", "articles": [article_payload]})
            )
        ],
        "ticker_universe": [("A", "Alder")],
    }
    return write_inputs(folder, default_tables | overrides)


def snapshot_tables(lake):
    return {name: collect_sorted_rows(lake.read(name)) for name in TABLES}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    return InputReader(spark, landing(tmp_path_factory.mktemp("landing")))


@pytest.fixture(scope="module")
def finished(spark, inputs):
    lake = Lake.scratch(spark)
    report = run_daily(inputs, lake, ACCESS_KEY)
    assert report.ok and len(report.tests) == 19 and len(report.verdict.results) == 10
    return lake


@pytest.fixture
def command(monkeypatch, capsys):
    monkeypatch.setenv(cli.ACCESS_KEY_ENV_VAR, ACCESS_KEY)

    def run(*args):
        exit_code = cli.main(list(map(str, args)))
        return exit_code, "".join(capsys.readouterr())

    return run


@pytest.mark.parametrize("stop_after", ["loads", SUMMARY, NEWS_VOLUME])
def test_interrupted_run_completes_on_rerun(inputs, finished, lake, stop_after):
    def interrupt(step):
        if step == stop_after:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        run_daily(inputs, lake, ACCESS_KEY, on_step=interrupt)
    if stop_after == SUMMARY:
        assert lake.table(SUMMARY).exists() and not lake.table(PERFORMANCE).exists()
    assert run_daily(inputs, lake, ACCESS_KEY).ok
    assert snapshot_tables(lake) == snapshot_tables(finished)


def test_run_survives_executor_loss_after_every_step(
    inputs, finished, lake, lose_executors
):
    assert run_daily(inputs, lake, ACCESS_KEY, on_step=lambda step: lose_executors()).ok
    assert snapshot_tables(lake) == snapshot_tables(finished)


def test_empty_feed_aborts_run_before_build(spark, lake, tmp_path):
    with pytest.raises(EmptyLoadError):
        run_daily(
            InputReader(spark, landing(tmp_path / "in", news_responses=[])),
            lake,
            ACCESS_KEY,
        )
    assert not lake.table(SUMMARY).exists()


def test_gated_run_keeps_previous_gold_when_check_fails(
    spark, inputs, finished, lake, tmp_path
):
    assert run_daily(inputs, lake, ACCESS_KEY, gated=True).ok
    invalid_inputs = InputReader(
        spark, landing(tmp_path / "in", "2025-12-29 00:00:00,10,12,9,-1,500", number=2)
    )
    report = run_daily(invalid_inputs, lake, ACCESS_KEY, gated=True)
    assert report.verdict is None and [
        test.test for test in report.tests if not test.passed
    ] == ["positive_close"]
    assert lake.read(RAW_PRICES).count() == 3
    assert_same_rows(lake.read(SUMMARY), finished.read(SUMMARY))


def test_incremental_runs_match_full_rebuild_and_recover_load_from_crashed_run(
    spark, inputs, lake, tmp_path, crash_before_publishing
):
    second_inputs = InputReader(
        spark, landing(tmp_path / "2", "2025-12-29 00:00:00,11,13,10,12,600", number=2)
    )
    third_inputs = InputReader(
        spark, landing(tmp_path / "3", "2026-01-02 00:00:00,12,14,11,13,700", number=3)
    )
    assert run_daily_incrementally(inputs, lake, ACCESS_KEY).ok
    march_partition = lake.table(SUMMARY).current().slices["2025-03"]
    with crash_before_publishing(PERFORMANCE):
        run_daily_incrementally(second_inputs, lake, ACCESS_KEY)
    assert run_daily_incrementally(third_inputs, lake, ACCESS_KEY).ok
    assert lake.table(SUMMARY).current().slices["2025-03"] == march_partition
    assert lake.read(SUMMARY).count() == 4
    rebuilt_models = Models(lake).silver_and_gold()
    for name in GOLD_MODELS:
        assert_same_rows(lake.read(name), rebuilt_models[name])


def test_incremental_run_without_new_data_skips_writes_but_runs_all_checks(
    inputs, lake, writes
):
    first_report = run_daily_incrementally(inputs, lake, ACCESS_KEY)
    writes.clear()
    rerun_report = run_daily_incrementally(inputs, lake, ACCESS_KEY)
    assert not writes
    assert rerun_report.ok and (rerun_report.tests, rerun_report.verdict) == (
        first_report.tests,
        first_report.verdict,
    )


def test_lake_can_switch_from_rebuild_to_incremental_but_not_back(
    command, inputs, finished, lake
):
    def run(mode):
        return command(
            "daily-run", "--mode", mode, "--input", inputs.folder, "--lake", lake.root
        )

    assert run("rebuild")[0] == run("incremental")[0] == 0
    exit_code, output = run("rebuild")
    assert exit_code == 1 and "kept incrementally" in output
    assert snapshot_tables(lake) == snapshot_tables(finished)


def test_load_filters_by_run_date(command, lake, tmp_path):
    body = f"{PRICE_HEADER}\n2025-12-26 00:00:00,1,1,1,1,1"
    responses = [
        make_response(1, body, run="2025-12-29"),
        make_response(2, body, run="2025-12-30"),
    ]
    folder = write_inputs(tmp_path / "in", {"price_fetches": responses})
    assert (
        command(
            "load-prices",
            "--run-date",
            "2025-12-30",
            "--input",
            folder,
            "--lake",
            lake.root,
        )[0]
        == 0
    )
    assert_same_rows(lake.read(RAW_PRICES).select("fetch_id"), [(2,)])


def test_missing_input_error_includes_file_name(command, lake, tmp_path):
    exit_code, output = command("load-prices", "--input", tmp_path, "--lake", lake.root)
    assert exit_code == 1 and "price_fetches.parquet" in output


def test_build_registers_models_as_views(spark, inputs):
    queries.build_all_models(spark, inputs.folder)
    assert [
        spark.sql(f"SELECT ticker FROM {name}").first().ticker for name in MODEL_LAYERS
    ] == ["A"] * 7


def test_compaction_preserves_models_and_is_idempotent(spark, awkward_folder, tmp_path):
    source, compacted, recompacted = (
        InputReader(spark, str(folder))
        for folder in (awkward_folder, tmp_path / "1", tmp_path / "2")
    )
    for table in (RAW_PRICES, RAW_NEWS):
        assert_same_rows(
            compact(source, table, compacted), compact(compacted, table, recompacted)
        )
    assert_same_rows(Models(compacted).bars, Models(source).bars)
    assert_same_rows(Models(compacted).articles, Models(source).articles)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        compact(compacted, RAW_PRICES, compacted)


def test_cli_fails_fast_and_lists_missing_settings(monkeypatch, capsys):
    for env_var in (cli.ACCESS_KEY_ENV_VAR, "MARKETSTRATA_LAKE"):
        monkeypatch.delenv(env_var, raising=False)
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["daily-run", "--input", "anywhere"])
    assert exc_info.value.code == 2
    assert (
        f"--lake or MARKETSTRATA_LAKE; {cli.ACCESS_KEY_ENV_VAR}"
        in capsys.readouterr().err
    )


def test_rule_violation_fails_run_and_validation_but_not_model_tests(
    command, lake, tmp_path
):
    folder = landing(tmp_path / "in", "2025-12-26 00:00:00,10,10.5,9,11,500")
    assert command("daily-run", "--input", folder, "--lake", lake.root)[0] == 1
    assert command("test-models", "--input", folder, "--lake", lake.root)[0] == 0
    exit_code, output = command("validate", "--lake", lake.root)
    assert (
        exit_code == 1
        and "9 of 10" in output
        and "FAIL high_ge_close [high >= close]" in output
    )


def test_untracked_ticker_fails_model_tests(command, finished, tmp_path):
    exit_code, output = command(
        "test-models",
        "--input",
        landing(tmp_path, ticker_universe=[]),
        "--lake",
        finished.root,
    )
    assert exit_code == 1 and output.count("FAIL") == 3


def test_pipeline_steps_can_run_individually(
    command, inputs, finished, lake, monkeypatch
):
    monkeypatch.setenv("MARKETSTRATA_INPUT", inputs.folder)
    monkeypatch.setenv("MARKETSTRATA_LAKE", lake.root)
    assert command("validate")[0] == 1
    assert [
        command(step)[0]
        for step in ("load-prices", "load-news", "build", "test-models", "validate")
    ] == [0] * 5
    assert snapshot_tables(lake) == snapshot_tables(finished)
    assert [
        json.loads(line)["close"]
        for line in command("serve", "history")[1].splitlines()
    ] == [11.0, 10.0]
    assert command("serve", "history", "--ticker", "B")[0] == 1


def test_compact_refresh_and_query_commands(spark, command, finished, lake, tmp_path):
    assert (
        command("compact", "--lake", finished.root, "--output", tmp_path / "raw")[0]
        == 0
    )
    assert command("refresh", "--input", tmp_path / "raw", "--lake", lake.root)[0] == 0
    assert (
        command(
            "query",
            SUMMARY,
            "--input",
            tmp_path / "raw",
            "--output",
            tmp_path / "result",
        )[0]
        == 0
    )
    assert_same_rows(lake.read(SUMMARY), finished.read(SUMMARY))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")), finished.read(SUMMARY)
    )
    assert command("serve", "articles", "--lake", lake.root) == command(
        "serve", "articles", "--lake", finished.root
    )


def test_sql_command_binds_parameters(spark, command, finished, tmp_path):
    query = f"SELECT close FROM {SUMMARY} WHERE ticker = :ticker AND date > :since"
    bind_args = ("--bind", "ticker", "A", "--bind", "since", "2025-06-01")
    assert (
        command(
            "sql",
            query,
            *bind_args,
            "--lake",
            finished.root,
            "--output",
            tmp_path / "result",
        )[0]
        == 0
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "result")), [(11.0,)])


def test_unused_command_lists_superseded_folders(spark, command, lake):
    for row_count in (1, 2):
        lake.table(SUMMARY).overwrite(spark.range(row_count).toDF("ticker"))
    assert command("unused", "--lake", lake.root) == (0, "")
    (folder,) = command("unused", "--lake", lake.root, "--keep-versions", 1)[
        1
    ].splitlines()
    assert spark.read.parquet(folder).count() == 1


def test_gated_incremental_run_does_not_publish_invalid_load_until_corrected(
    command, inputs, finished, lake, tmp_path
):
    def run(folder):
        return command(
            "daily-run",
            "--mode",
            "incremental",
            "--gated",
            "--input",
            folder,
            "--lake",
            lake.root,
        )[0]

    assert run(inputs.folder) == 0
    assert (
        run(
            landing(
                tmp_path / "bad",
                "2025-12-29 00:00:00,10,12,9,-1,500\n2025-12-30 00:00:00,1,1,1,1,1",
                2,
            )
        )
        == 1
    )
    for name in GOLD_MODELS:
        assert_same_rows(lake.read(name), finished.read(name))
    assert (
        run(landing(tmp_path / "mended", "2025-12-29 00:00:00,10,12,9,12,501", 3)) == 0
    )
    assert_same_rows(
        lake.read(SUMMARY).select("close"), [(10.0,), (11.0,), (12.0,), (1.0,)]
    )


def test_every_failed_ticker_is_reported_and_can_be_queried(
    spark, command, lake, tmp_path
):
    failed_responses = [
        make_response(number, None, f"T{number:02d}", error=f"denied {ACCESS_KEY}")
        for number in range(50)
    ]
    folder = write_inputs(
        tmp_path / "in",
        {
            "news_responses": [
                *failed_responses,
                make_response(50, '{"status": "ok"}', "T07"),
            ]
        },
    )
    assert command("load-news", "--input", folder, "--lake", lake.root)[0] == 1
    load_output = command(
        "load-news", "--allow-empty", "--input", folder, "--lake", lake.root
    )[1]
    failures_output = command("load-failures", "--lake", lake.root)[1]
    for output in (load_output, failures_output):
        assert re.findall(r"(T\d\d) .*'denied \*\*\*REDACTED\*\*\*'", output) == [
            row[2] for row in failed_responses
        ]
    assert (
        failures_output.startswith("50 tickers")
        and "T07 (1 of 2 failed, recovered)" in failures_output
    )
    query = "SELECT count(DISTINCT ticker) AS tickers FROM news_fetch_errors"
    assert (
        command("sql", query, "--lake", lake.root, "--output", tmp_path / "result")[0]
        == 0
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "result")), [(50,)])


def test_duplicate_key_in_stored_gold_is_reported(command, inputs, lake):
    def get_failures():
        exit_code, output = command(
            "test-failures", "--input", inputs.folder, "--lake", lake.root
        )
        return exit_code, [
            list(json.loads(line).values())
            for line in output.splitlines()
            if line.startswith("{")
        ]

    build_models(lake.with_history(inputs))
    valid_df = lake.read(SUMMARY)
    lake.table(SUMMARY).overwrite(valid_df.union(valid_df))
    assert get_failures() == (
        1,
        [[SUMMARY, "unique_key", "ticker,date", "A", "2025-03-03", None, None, 2]],
    )
    lake.table(SUMMARY).overwrite(valid_df)
    assert get_failures() == (0, [])


def test_serve_command_returns_dashboard_sections(command, finished):
    sections = ("tickers", "tiles", "chart", "feed", "dashboard")
    assert [
        len(command("serve", section, "--lake", finished.root)[1].splitlines())
        for section in sections
    ] == [1, 1, 2, 2, 10]
    assert command("serve", "tiles", "--ticker", "B", "--lake", finished.root)[0] == 1


@pytest.mark.parametrize("mode", ["rebuild", "incremental"])
def test_rollback_restores_superseded_records(
    command, lake, tmp_path, crash_before_publishing, mode
):
    retraction = json.dumps(
        {"status": "ok", "articles": [{"title": "[Removed]", "url": "u"}]}
    )
    folder = landing(
        tmp_path / "in",
        "2025-03-03 00:00:00,11,11,11,11,5",
        news_responses=[make_response(1, retraction)],
    )
    run_args = ("daily-run", "--mode", mode, "--input", folder, "--lake", lake.root)
    rollback_args = ("rollback", "2025-12-29", "2025-12-30", "--lake", lake.root)
    command(*run_args)
    assert_same_rows(
        lake.read(SUMMARY).select("close", "news_article_count"), [(11.0, 0)]
    )
    with crash_before_publishing(PERFORMANCE):
        command(*rollback_args)
    for rerun_args in (rollback_args, run_args):
        assert command(*rerun_args)[0] == 0
        assert_same_rows(
            lake.read(SUMMARY).select("close", "news_article_count"), [(10.0, 1)]
        )
        assert_same_rows(lake.read(PERFORMANCE).select("avg_close_30d"), [(10.0,)])
    assert "history" in lake.table(RAW_PRICES).current().slices
    assert_same_rows(lake.read("withdrawn_stock_prices").select("close"), [(11.0,)])


def test_rollback_query_reports_diff_between_builds(spark, any_folder):
    filter_template = "FROM main.{} WHERE make_timestamp(ingested_at)::DATE NOT BETWEEN '2025-11-15' AND '2025-12-21'"
    filtered_ctes = ", ".join(
        f"{table} AS ({filter_template.format(table)})"
        for table in (RAW_PRICES, RAW_NEWS)
    )
    expected = []
    for model, value_col in zip(
        GOLD_MODELS, ("close", "avg_close_30d", "article_count")
    ):
        model_queries = (
            sql_definition(model),
            f"WITH {filtered_ctes} SELECT * FROM ({sql_definition(model)})",
        )
        tables = (run_sql(any_folder, sql).to_pylist() for sql in model_queries)
        old, new = (
            {(row["ticker"], row["date"]): row for row in rows} for rows in tables
        )
        for key in old | new:
            if old.get(key) != new.get(key):
                change_type = (
                    "insert"
                    if key not in old
                    else "delete" if key not in new else "update"
                )
                values = (
                    float(snapshot[key][value_col]) if key in snapshot else None
                    for snapshot in (old, new)
                )
                expected.append((model, *key, change_type, *values))
    assert {row[3] for row in expected} == {"insert", "update", "delete"}
    assert_same_rows(
        queries.rollback_loads(
            spark, any_folder, Period(day("2025-11-15"), day("2025-12-22"))
        ),
        expected,
    )
