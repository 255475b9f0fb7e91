"""Reader for a landing folder of raw provider responses, one file per request::

    <folder>/price_fetches/2025-12-29/ABC.csv       the response for ticker ABC in that day's run
    <folder>/price_fetches/2025-12-29/XYZ.error     the error from the failed request for XYZ
    <folder>/price_fetches/2025-12-29/XYZ@2.csv     a retry; the suffix after @ is arbitrary
    <folder>/news_responses/2025-12-29/ABC.json
    <folder>/ticker_universe.csv                    with the header ticker,company

A file's modification time is its load timestamp. All other tables are read as Parquet.
"""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from marketstrata.functions.epochs import utc_time
from marketstrata.sources.inputs import InputReader
from marketstrata.sources.schemas import SCHEMAS, column_names

_ANSWER_SUFFIXES = {"price_fetches": "csv", "news_responses": "json"}
_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP_LTZ, length BIGINT, content BINARY"
)


class LandingReader(InputReader):
    """Exposes a landing folder as input tables. Files are read on the executors."""

    def path(self, table: str) -> str:
        if table in _ANSWER_SUFFIXES:
            return f"{self.folder}/{table}/{self.run_date or ''}"
        return (
            f"{self.folder}/{table}.csv"
            if table == "ticker_universe"
            else super().path(table)
        )

    def _load(
        self, reader: DataFrameReader | DataStreamReader, table: str
    ) -> DataFrame:
        if table in _ANSWER_SUFFIXES:
            reader = reader.options(
                recursiveFileLookup=True,
                pathGlobFilter=f"*.{{{_ANSWER_SUFFIXES[table]},error}}",
            )
            return _parse_response_files(
                reader.load(self.path(table), "binaryFile", _FILE_SCHEMA)
            ).toDF(*column_names(table))
        if table == "ticker_universe":
            return reader.csv(
                self.path(table),
                SCHEMAS[table],
                header=True,
                escape='"',
                enforceSchema=False,
            )
        return super()._load(reader, table)


def _parse_response_files(files_df: DataFrame) -> DataFrame:
    """Parse each file into an ID, run date, ticker, load timestamp, error text and body."""
    fetched_at = utc_time(F.unix_micros("modificationTime"))
    run_date = F.regexp_extract("path", r"/(\d{4}-\d\d-\d\d)/[^/]+$", 1).try_cast(
        "DATE"
    )
    text = F.make_valid_utf8(F.col("content").cast("string"))
    is_error = F.col("path").endswith(".error")
    return files_df.select(
        F.xxhash64(F.substring_index("path", "/", -2)),
        F.coalesce(run_date, fetched_at.cast("date")),
        F.regexp_extract("path", r"/([^/@]+)(?:@[^/]*)?\.\w+$", 1),
        fetched_at,
        F.when(is_error, text),
        F.when(~is_error, text),
    )
