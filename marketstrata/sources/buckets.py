"""Hash partitioning by a column, so that lookups of a few values can prune most of a table's files."""

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BUCKET = "bucket"
_FEWEST, _MOST = 4, 256


@dataclass(frozen=True)
class Buckets:
    """A bucketing spec that assigns rows to ``count`` partitions by the hash of ``column``."""

    column: str
    count: int

    @classmethod
    def sized_for(cls, spark: SparkSession, column: str) -> "Buckets":
        """Scale the bucket count with default parallelism, assuming larger clusters hold larger tables."""
        return cls(
            column, min(max(spark.sparkContext.defaultParallelism // 4, _FEWEST), _MOST)
        )

    def of(self, value: Column | None = None) -> Column:
        """Return the bucket ID for ``value``, which defaults to the bucketing column."""
        return F.pmod(
            F.hash(self.column if value is None else value), F.lit(self.count)
        )
