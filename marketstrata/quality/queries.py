"""Data quality queries, each run on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.models.silver import BAR_KEY, BAR_VALUE_COLUMNS
from marketstrata.models.store import SUMMARY, draft_gold, write_gold
from marketstrata.models.views import SILVER_NEWS, SILVER_PRICES, Models
from marketstrata.plans.build import building
from marketstrata.quality import arrivals, rules, structure
from marketstrata.quality.gate import publish_if_valid
from marketstrata.quality.rules import SUMMARY_RULES
from marketstrata.session import cached, create_local_df
from marketstrata.sources.inputs import InputReader
from marketstrata.sources.lake import Lake


def _evaluate_stored_summary(spark: SparkSession, folder: str) -> DataFrame:
    summary = write_gold(Lake.scratch(spark), SUMMARY, Models.of(spark, folder).summary)
    return rules.evaluate(summary, SUMMARY_RULES)


def model_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run the 19 structural tests on the silver and gold models, caching each silver model to compute it once."""
    inputs = InputReader(spark, folder)
    models = Models(inputs).silver_and_gold()
    with cached(models[SILVER_PRICES]), cached(models[SILVER_NEWS]):
        results = structure.run_model_tests(models, inputs.read("ticker_universe"))
    return create_local_df(
        spark,
        results,
        "model STRING, test STRING, column_name STRING, failures BIGINT, passed BOOLEAN",
    )


def model_test_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Build the models, then write and return the rows that fail each structural test."""
    inputs = InputReader(spark, folder)
    lake = Lake.scratch(spark).with_history(inputs)
    with building(lake) as build:
        build.publish()
        failing_rows = structure.get_failing_rows(
            build.models, inputs.read("ticker_universe")
        )
        return lake.table(structure.FAILURES_TABLE).overwrite(failing_rows)


def gold_quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result of each of the ten rules on the stored daily summary."""
    return _evaluate_stored_summary(spark, folder).select(
        "rule", "evaluated", "violations", "success"
    )


def quality_gate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the overall result of the ten rules on the stored daily summary."""
    return rules.summarize(_evaluate_stored_summary(spark, folder))


def failed_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rules that the stored daily summary fails, with their conditions."""
    failed = _evaluate_stored_summary(spark, folder).where(~F.col("success"))
    return failed.select("rule", "condition", "evaluated", "violations")


def gated_gold_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Attempt a gated publish of the valid summary rows, then of all rows, and report the visible row counts."""
    lake = Lake.scratch(spark)
    full_draft = draft_gold(lake, SUMMARY, Models.of(spark, folder).summary)
    valid_draft = draft_gold(
        lake, SUMMARY, rules.filter_valid_rows(full_draft.read(), SUMMARY_RULES)
    )
    attempts = []
    for attempt, candidate in enumerate((valid_draft, full_draft), start=1):
        validation = publish_if_valid(candidate.rebased())
        visible_rows = lake.read(SUMMARY).count()
        attempts.append(
            (
                attempt,
                validation.rows_checked,
                len(validation.failed),
                validation.success,
                visible_rows,
            )
        )
    schema = "attempt INT, candidate_rows BIGINT, rules_failed INT, published BOOLEAN, visible_rows BIGINT"
    return create_local_df(spark, attempts, schema)


def quality_violation_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the invalid bars, with one row per bar and violated rule."""
    violations = rules.violations(Models.of(spark, folder).bars, SUMMARY_RULES)
    quarantine = Lake.scratch(spark).table("summary_violations")
    return quarantine.overwrite(
        violations.select(*BAR_KEY, "rule", *BAR_VALUE_COLUMNS, "daily_return_pct")
    )


def nonpositive_close_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bars with a zero or negative close."""
    return (
        Models.of(spark, folder)
        .bars.where(structure.not_positive("close"))
        .select(*BAR_KEY, "close")
    )


def duplicate_price_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bar keys loaded more than once, with their number of distinct value variants."""
    return arrivals.find_duplicate_bars(Models.of(spark, folder).raw_prices)
