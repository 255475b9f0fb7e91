"""Quality gate that validates a table and publishes it only if every rule passes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from marketstrata.quality.rules import SUMMARY_RULES, Rule, evaluate
from marketstrata.sources.tables import Version


class QualityError(RuntimeError):
    """Raised when a table violates at least one quality rule."""


@dataclass(frozen=True)
class ValidationResult:
    """The outcome of validating a table, with one result per rule."""

    results: Sequence[Row]

    @property
    def failed(self) -> list[Row]:
        return [result for result in self.results if not result.success]

    @property
    def success(self) -> bool:
        return not self.failed

    @property
    def rows_checked(self) -> int:
        return self.results[0].rows_checked

    def enforce(self) -> None:
        """Raise ``QualityError`` unless every rule passed."""
        if self.failed:
            raise QualityError(
                f"Failed rules: {', '.join(result.rule for result in self.failed)}"
            )

    def __str__(self) -> str:
        total = len(self.results)
        passed = len(self.results) - len(self.failed)
        header = (
            f"quality gate {'passed' if self.success else 'FAILED'}: "
            f"{passed} of {total} rules hold ({passed / total:.2%}) on {self.rows_checked} rows"
        )
        details = [
            f"  {'pass' if result.success else 'FAIL'} {result.rule} [{result.condition}]: "
            f"{result.violations} of {result.evaluated} rows break it"
            for result in self.results
        ]
        return "\n".join([header, *details])


def validate(df: DataFrame, rules: Sequence[Rule] = SUMMARY_RULES) -> ValidationResult:
    """Evaluate every rule without stopping at the first failure."""
    return ValidationResult(evaluate(df, rules).collect())


def publish_if_valid(
    draft: Version, rules: Sequence[Rule] = SUMMARY_RULES
) -> ValidationResult:
    """Validate a draft version's files and publish it only if every rule passes."""
    validation = validate(draft.read(), rules)
    if validation.success:
        draft.publish()
    return validation
