"""Reader for a folder of input tables, each a Parquet file or folder named ``<table>.parquet``."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from marketstrata.sources import files
from marketstrata.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class InputReader:
    """Reads input tables with their declared schemas, in batch or streaming mode.

    ``run_date`` selects the responses of one daily run from a folder that holds several runs.
    ``runs_before`` selects only the runs before the given date.
    ``files_per_batch`` limits the files per micro-batch, so a stream processes a backlog incrementally.
    """

    spark: SparkSession
    folder: str
    run_date: dt.date | None = None
    files_per_batch: int | None = None
    runs_before: dt.date | None = None

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def has(self, table: str) -> bool:
        return files.exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        return self._load(self.spark.read, table)

    def stream(self, table: str) -> DataFrame:
        """Stream files from the table's folder and its subfolders, reading each file once."""
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # By default Spark skips files more than a week older than the latest one it has seen.
        return self._load(reader.option("maxFileAge", "36500d"), table)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, table: str
    ) -> DataFrame:
        df = reader.schema(SCHEMAS[table]).parquet(self.path(table))
        if self.run_date and "run_date" in df.columns:
            df = df.where(F.col("run_date") == self.run_date)
        if self.runs_before and "run_date" in df.columns:
            df = df.where(F.col("run_date") < self.runs_before)
        return df
