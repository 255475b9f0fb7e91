"""Declarative row-level quality rules, evaluated in a single pass over a table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A SQL condition that every row should satisfy. Rows where it evaluates to null are skipped."""

    name: str
    condition: str


def not_null(column: str) -> Rule:
    return Rule(f"{column}_not_null", f"{column} IS NOT NULL")


# A daily price move larger than this percentage is treated as bad data.
MAX_DAILY_MOVE_PCT = 50

# Quality rules that the daily summary must pass.
SUMMARY_RULES = (
    *map(not_null, ("open", "high", "low", "close", "volume", "ticker")),
    Rule("volume_min", "volume >= 0"),
    Rule(
        "return_range",
        f"daily_return_pct BETWEEN -{MAX_DAILY_MOVE_PCT} AND {MAX_DAILY_MOVE_PCT}",
    ),
    Rule("high_ge_low", "high >= low"),
    Rule("high_ge_close", "high >= close"),
)


def evaluate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its condition and its ``evaluated`` and ``violations`` row counts."""
    result_structs = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(rule.condition).alias("condition"),
            F.count("*").alias("rows_checked"),
            F.count(F.expr(rule.condition)).alias("evaluated"),
            F.count_if(~F.expr(rule.condition)).alias("violations"),
        )
        for rule in rules
    ]
    per_rule = df.agg(F.array(*result_structs).alias("results")).select(
        F.inline("results")
    )
    return per_rule.withColumn("success", F.col("violations") == 0)


def summarize(results: DataFrame) -> DataFrame:
    """Aggregate the output of ``evaluate`` into one row with the overall status and the failed rules."""
    success = F.col("success")
    return results.agg(
        F.max("rows_checked").alias("rows_checked"),
        F.count("*").cast("int").alias("rules_checked"),
        F.count_if(success).cast("int").alias("rules_passed"),
        F.count_if(~success).cast("int").alias("rules_failed"),
        (F.count_if(success) * 100 / F.count("*")).alias("success_percent"),
        F.bool_and(success).alias("success"),
        F.array_join(
            F.sort_array(F.collect_list(F.when(~success, F.col("rule")))), ", "
        ).alias("failed_rules"),
    )


def violated_rules(rules: Sequence[Rule]) -> Column:
    """Return an array column with the names of the rules each row violates."""
    return F.array_remove(
        F.array(
            *(
                F.when(~F.expr(rule.condition), rule.name).otherwise("")
                for rule in rules
            )
        ),
        "",
    )


def violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each invalid row once per ``rule`` it violates."""
    return df.withColumn("rule", F.explode(violated_rules(rules)))


def filter_valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows with no rule violations."""
    return df.where(F.size(violated_rules(rules)) == 0)
