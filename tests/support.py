"""Helpers for building small test inputs and comparing Spark results with their SQL definitions."""

import datetime as dt
import math
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import marketstrata
from marketstrata.definitions import sql_definition
from marketstrata.session import create_local_df
from marketstrata.sources.schemas import SCHEMAS

PACKAGE = Path(marketstrata.__file__).parent
PRICE_HEADER = "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits"
EPOCH = dt.datetime(1970, 1, 1)


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def has_sql_definition(name: str) -> bool:
    return any(PACKAGE.glob(f"*/sql/{name}.sql"))


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def time(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def micros(text: str | None) -> int | None:
    return (
        None if text is None else (time(text) - EPOCH) // dt.timedelta(microseconds=1)
    )


def make_date_range(start: str, count: int, step: int = 1) -> list[str]:
    return [
        (day(start) + dt.timedelta(days=index * step)).isoformat()
        for index in range(count)
    ]


def make_bar(
    ticker="A", date="2025-03-03", close=10.0, volume=100, loaded="2025-12-20", **prices
) -> tuple:
    """Build a raw price row. Open, high and low default to the close price."""
    open_high_low = (prices.get(name, close) for name in ("open", "high", "low"))
    return (micros(date) // 1000, ticker, *open_high_low, close, volume, micros(loaded))


def article(
    ticker="A",
    url="u",
    title="Title",
    published="2025-03-03 12:00",
    loaded="2025-12-20",
    source="Wire",
    description="",
) -> tuple:
    """Build a raw news row."""
    return (ticker, source, title, description, url, micros(published), micros(loaded))


def make_response(
    number: int,
    body: str | None,
    ticker="A",
    run="2025-12-29",
    error: str | None = None,
) -> tuple:
    """Build a landing table row for a price file or news response."""
    return (number, day(run), ticker, time(f"{run} 00:30"), error, body)


def make_table_df(spark: SparkSession, table: str, rows: Sequence[tuple]) -> DataFrame:
    return create_local_df(spark, rows, SCHEMAS[table])


def write_inputs(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write the input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(folder: str, name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against an input folder."""
    return run_sql(folder, sql_definition(name))


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        (value is None, value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    float_keys = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return [value is None for value in row], exact_keys, float_keys


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect the rows as tuples, sorted deterministically by value."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def _values_match(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-10, abs_tol=1e-10) or (
            math.isnan(value) and math.isnan(other)
        )
    return value == other


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, including duplicates, ignoring row order and floating-point noise."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql_definition(result_df: DataFrame, folder: str, name: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql_definition(folder, name)
    assert (
        actual.schema.names == expected.schema.names
    ), f"got {actual.schema}, expected {expected.schema}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"got {actual.schema}, expected {expected.schema}"
    assert_same_rows(actual, expected)


def count_files_read(collected_df: DataFrame) -> int:
    """Return the number of files scanned by a DataFrame that has already been collected."""

    def count_scanned_files(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numFiles").value()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return count_scanned_files(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        return sum(
            count_scanned_files(node.children().apply(index))
            for index in range(node.children().size())
        )

    return count_scanned_files(collected_df._jdf.queryExecution().executedPlan())


def count_rows_shuffled(df: DataFrame, column: str) -> int:
    """Collect ``df`` and return the number of rows written by shuffles whose schema includes ``column``."""

    def count_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return count_shuffle_records(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        shuffles_column = node_type == "ShuffleExchangeExec" and column in list(
            node.schema().fieldNames()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return records_written + sum(
            count_shuffle_records(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan())


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of rows its Spark jobs read from files."""
    context, tag = spark._jsc.sc(), uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForTag(tag)
        for stage_id in tracker.getJobInfo(job_id).get().stageIds()
    }
    # Spark evicts skipped stages from the status store first, so they may be missing.
    retained_stage_ids = (
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id).isDefined()
    )
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in retained_stage_ids
    )


def exact_pagerank(
    groups: Mapping[str, set], damping: float = 0.85
) -> dict[str, float]:
    """Compute exact PageRank with a dense linear solve, weighting edges by the number of shared groups."""
    weights = np.array(
        [
            [len(groups[node] & groups[other]) * (node != other) for other in groups]
            for node in groups
        ]
    )
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    num_nodes = len(groups)
    return dict(
        zip(
            groups,
            np.linalg.solve(
                np.eye(num_nodes) - damping * transition_matrix.T,
                np.full(num_nodes, (1 - damping) / num_nodes),
            ),
        )
    )


def least_squares(data: np.ndarray, terms: Sequence[str]) -> list[tuple]:
    """Regress the first column on the remaining columns (OLS with an intercept) and return one row per term."""
    target = data[:, 0]
    design = np.column_stack([np.ones(len(data)), data[:, 1:]])
    coefficients, (rss,), *_ = np.linalg.lstsq(design, target)
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(design.T @ design)) * rss / (len(data) - len(terms))
    )
    r_squared = 1 - rss / (target.var() * len(data))
    return [
        (*estimate, len(data), r_squared)
        for estimate in zip(terms, coefficients, std_errors)
    ]
