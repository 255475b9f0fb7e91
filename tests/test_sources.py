from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from marketstrata.session import run_concurrently, create_local_df
from marketstrata.sources import scratch
from marketstrata.sources.inputs import InputReader
from marketstrata.sources.tables import MissingTable, Table, get_month_partitions
from tests.support import (
    assert_same_rows,
    make_bar,
    day,
    make_date_range,
    make_table_df,
    write_inputs,
)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


def make_dates_df(spark, *dates):
    return create_local_df(
        spark, [("A", date and day(date)) for date in dates], "ticker STRING, date DATE"
    )


def test_reading_unpublished_table_raises_with_table_name(table):
    with pytest.raises(MissingTable, match="a table"):
        table.read()


def test_draft_is_invisible_until_published_and_readers_keep_their_snapshot(
    spark, table
):
    snapshot_df = table.overwrite(spark.range(3))
    draft = table.current().replace(spark.range(5))
    assert (table.read().count(), draft.read().count()) == (3, 5)
    draft.publish()
    assert (table.read().count(), snapshot_df.count()) == (5, 3)


def test_failed_write_leaves_table_unchanged(spark, table):
    table.overwrite(spark.range(3))
    with pytest.raises(Exception, match="halfway"):
        table.overwrite(
            spark.range(9).selectExpr("if(id = 8, raise_error('halfway'), 1) AS id")
        )
    assert_same_rows(table.read(), spark.range(3))


def test_publishing_stale_draft_fails_on_write_conflict(spark, table):
    stale_draft = table.current().replace(spark.range(1))
    table.overwrite(spark.range(2))
    with pytest.raises(FileExistsError):
        stale_draft.publish()
    assert table.read().count() == 2


def test_resolves_latest_version_after_many_commits(spark, table):
    draft = table.current().replace(spark.range(1))
    assert [draft.rebased().publish().number for _ in range(18)] == list(range(1, 19))


def test_append_is_idempotent_per_load_id(spark, table):
    for load_id, row_count in [("first", 2), ("second", 3), ("first", 2)]:
        assert table.append(spark.range(row_count), load_id).count() == row_count
    assert table.read().count() == 5


def test_replace_months_preserves_other_partitions(spark, table):
    date_col = F.col("date")
    df = make_dates_df(spark, "2025-01-31", "2025-02-01", "2025-03-01", None)
    first_version = (
        table.current()
        .replace_months({"2025-01", "2025-02", "2025-03", "undated"}, df, date_col)
        .publish()
    )
    second_version = first_version.replace_months(
        {"2025-02", "2025-03"}, make_dates_df(spark, "2025-02-09"), date_col
    ).publish()
    assert_same_rows(
        table.read(), make_dates_df(spark, "2025-01-31", "2025-02-09", None)
    )
    assert second_version.slices["2025-01"] == first_version.slices["2025-01"]
    with pytest.raises(ValueError, match="2025-01"):
        second_version.replace_months(
            {"2025-02"}, make_dates_df(spark, "2025-01-09"), date_col
        )


def test_long_backfill_writes_one_file_per_small_month_partition(spark, table):
    date_col = F.col("date")
    df = make_dates_df(spark, *make_date_range("2022-01-01", 150, step=7)).repartition(
        4
    )
    months = get_month_partitions(df, date_col)
    assert (
        len(table.current().replace_months(months, df, date_col).read().inputFiles())
        == len(months)
        == 35
    )


def test_replace_months_rejects_table_not_partitioned_by_month(spark, table):
    table.overwrite(make_dates_df(spark, "2025-01-31"))
    with pytest.raises(ValueError, match="written whole"):
        table.current().replace_months({"2025-01"}, make_dates_df(spark), F.col("date"))


def test_unused_folders_are_listed_but_not_removed(spark, table):
    for row_count in range(3):
        table.overwrite(spark.range(row_count))
    (oldest_folder,) = table.unused_folders(keep_versions=2)
    assert spark.read.parquet(oldest_folder).count() == 0


def test_seeding_lake_from_history_leaves_source_files_unchanged(spark, lake, tmp_path):
    inputs = InputReader(
        spark, write_inputs(tmp_path / "in", {"raw_stock_prices": [make_bar("A")]})
    )
    original_bytes = Path(inputs.path("raw_stock_prices")).read_bytes()
    lake.with_history(inputs).table("raw_stock_prices").append(
        make_table_df(spark, "raw_stock_prices", [make_bar("B")]), "new"
    )
    assert_same_rows(
        lake.with_history(inputs).read("raw_stock_prices"),
        [make_bar("A"), make_bar("B")],
    )
    assert Path(inputs.path("raw_stock_prices")).read_bytes() == original_bytes


def test_scratch_paths_and_checkpoints_use_configured_folder(spark):
    checkpoint_folder = spark.conf.get(scratch.CHECKPOINT_SETTING)
    assert scratch.new_scratch_path(spark, "trial").startswith(checkpoint_folder)
    paths_before = set(Path(checkpoint_folder).glob("*/*"))
    assert scratch.materialize(spark.range(3)).count() == 3
    assert set(Path(checkpoint_folder).glob("*/*")) > paths_before


def test_cluster_requires_shared_checkpoint_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )


def test_concurrent_jobs_all_finish_before_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(4).count())
        )
    assert results == [4]
