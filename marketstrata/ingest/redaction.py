"""Redact a provider's access key from error messages before they are stored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstrata.session import create_local_df

REDACTED = "***REDACTED***"


def redact(failures: DataFrame, access_key: str) -> DataFrame:
    """Replace every literal occurrence of ``access_key`` in ``message``. An empty key is a no-op."""
    if not access_key:
        return failures
    # Pass the key as a scalar subquery; a literal would leak into query plans and event logs.
    secret = create_local_df(
        failures.sparkSession, [(access_key,)], "access_key STRING"
    ).scalar()
    return failures.withColumn("message", F.replace("message", secret, F.lit(REDACTED)))
