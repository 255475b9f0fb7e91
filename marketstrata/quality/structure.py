"""Structural tests for the silver and gold models: not-null, accepted tickers, positive values and unique keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from marketstrata.models.store import NEWS_VOLUME, PERFORMANCE, SUMMARY
from marketstrata.models.views import SILVER_NEWS, SILVER_PRICES
from marketstrata.operators.joins import hint_shuffle_join
from marketstrata.operators.selection import filter_by_keys
from marketstrata.session import run_concurrently


@dataclass(frozen=True)
class ModelConstraints:
    """Constraints that a model must satisfy. A ``unique_key`` must include the ticker."""

    required: Sequence[str]
    tracked_tickers_only: bool = False
    positive: Sequence[str] = ()
    unique_key: Sequence[str] = ()


MODEL_CONSTRAINTS = {
    SILVER_PRICES: ModelConstraints(required=("ticker", "date", "close")),
    SILVER_NEWS: ModelConstraints(required=("ticker", "title", "url")),
    SUMMARY: ModelConstraints(
        required=("ticker", "date", "close"),
        tracked_tickers_only=True,
        positive=("close",),
        unique_key=("ticker", "date"),
    ),
    PERFORMANCE: ModelConstraints(
        required=("ticker", "date"), tracked_tickers_only=True
    ),
    NEWS_VOLUME: ModelConstraints(
        required=("ticker", "date", "article_count"), tracked_tickers_only=True
    ),
}

FAILURES_TABLE = "model_test_failures"
# Columns reported for a failing row in addition to ticker and date, if the model has them.
_REPORTED_COLUMNS = (("close", "double"), ("title", "string"))


def not_positive(column: str) -> Column:
    return F.col(column) <= 0


def _build_row_tests(constraints: ModelConstraints) -> dict[tuple[str, str], Column]:
    """Return the failure condition of each row-level test, keyed by (test, column)."""
    null_tests = {
        ("not_null", column): F.isnull(column) for column in constraints.required
    }
    return null_tests | {
        (f"positive_{column}", column): not_positive(column)
        for column in constraints.positive
    }


def check_model(
    name: str, rows: DataFrame, constraints: ModelConstraints, universe: DataFrame
) -> DataFrame:
    """Test a model in a single pass and return one row per test with its ``failures`` count.

    Rows are aggregated by ticker before the join to the tracked tickers, so each ticker is looked up once.
    """
    row_tests = _build_row_tests(constraints)
    count_exprs = [
        F.count("*").alias("copies"),
        *(F.count_if(row_tests[test]).alias("_".join(test)) for test in row_tests),
    ]
    failure_counts = {test: F.sum("_".join(test)) for test in row_tests}

    if constraints.unique_key:
        per_key = rows.groupBy(*constraints.unique_key).agg(
            *count_exprs, F.expr("int(count(*) > 1) AS repeated")
        )
        sum_exprs = (
            F.sum(count_col).alias(count_col)
            for count_col in per_key.columns
            if count_col not in constraints.unique_key
        )
        counts = per_key.groupBy("ticker").agg(*sum_exprs)
        failure_counts["unique_key", ",".join(constraints.unique_key)] = F.sum(
            "repeated"
        )
    else:
        counts = (
            rows.groupBy("ticker").agg(*count_exprs)
            if constraints.tracked_tickers_only
            else rows.agg(*count_exprs)
        )
    if constraints.tracked_tickers_only:
        counts = counts.join(
            hint_shuffle_join(universe.selectExpr("ticker", "true AS tracked")),
            "ticker",
            "left",
        )
        untracked_count = F.expr(
            "sum(copies) FILTER (WHERE ticker IS NOT NULL AND tracked IS NULL)"
        )
        failure_counts["accepted_values", "ticker"] = untracked_count

    result_structs = (
        F.struct(F.lit(test), F.lit(column), F.zeroifnull(count))
        for (test, column), count in failure_counts.items()
    )
    per_test = counts.agg(F.array(*result_structs).alias("results")).select(
        F.lit(name), F.inline("results")
    )
    return per_test.toDF("model", "test", "column_name", "failures").withColumn(
        "passed", F.expr("failures = 0")
    )


def run_model_tests(models: Mapping[str, DataFrame], universe: DataFrame) -> list[Row]:
    """Run all structural tests on the silver and gold ``models``, one job per model, even if some tests fail."""

    def collect_results(name: str) -> list[Row]:
        return check_model(
            name, models[name], MODEL_CONSTRAINTS[name], universe
        ).collect()

    return list(
        chain(
            *run_concurrently(
                universe.sparkSession,
                *(partial(collect_results, name) for name in MODEL_CONSTRAINTS),
            )
        )
    )


def _get_model_failing_rows(
    name: str, rows: DataFrame, constraints: ModelConstraints, universe: DataFrame
) -> DataFrame:
    def build_test_label(test: str, column: str) -> Column:
        return F.struct(F.lit(test).alias("test"), F.lit(column).alias("column_name"))

    rows = rows.withColumnRenamed("published_date", "date").withColumn(
        "num_records", F.lit(1).cast("long")
    )
    failed_tests = F.array_compact(
        F.array(
            *(
                F.when(condition, build_test_label(*test))
                for test, condition in _build_row_tests(constraints).items()
            )
        )
    )
    failure_dfs = [rows.withColumn("failed", F.explode(failed_tests))]
    if constraints.tracked_tickers_only:
        untracked = (
            rows.select("ticker")
            .dropna()
            .distinct()
            .join(hint_shuffle_join(universe), "ticker", "left_anti")
        )
        failure_dfs.append(
            filter_by_keys(rows, untracked).withColumn(
                "failed", build_test_label("accepted_values", "ticker")
            )
        )
    if key := constraints.unique_key:
        duplicate_keys = (
            rows.groupBy(*key)
            .agg(F.count("*").alias("num_records"))
            .where("num_records > 1")
        )
        failure_dfs.append(
            duplicate_keys.withColumn(
                "failed", build_test_label("unique_key", ",".join(key))
            )
        )

    def select_report_columns(df: DataFrame) -> DataFrame:
        details = (
            column if column in df.columns else F.lit(None).cast(dtype).alias(column)
            for column, dtype in _REPORTED_COLUMNS
        )
        return df.select(
            F.lit(name).alias("model"),
            "failed.*",
            "ticker",
            "date",
            *details,
            "num_records",
        )

    return reduce(DataFrame.union, map(select_report_columns, failure_dfs))


def get_failing_rows(models: Mapping[str, DataFrame], universe: DataFrame) -> DataFrame:
    """Return each failing row once per failed test. A duplicate key is reported as one row with ``num_records``."""
    jobs = (
        partial(_get_model_failing_rows, name, models[name], constraints, universe)
        for name, constraints in MODEL_CONSTRAINTS.items()
    )
    return reduce(DataFrame.union, run_concurrently(universe.sparkSession, *jobs))


def format_test_results(results: Sequence[Row]) -> str:
    """Format the results of ``run_model_tests`` as text, one line per test."""
    header = f"model tests: {sum(result.passed for result in results)} of {len(results)} passed"
    details = [
        f"  {'pass' if result.passed else 'FAIL'} {result.model} {result.test}({result.column_name}): "
        f"{result.failures} failures"
        for result in results
    ]
    return "\n".join([header, *details])
