"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder in place exposes partial writes, and loses data if the job fails.
Instead, every write goes to a new folder, and a small numbered manifest lists the folders that
make up the table::

    <table>/data/<write>/...        immutable data files written by Spark
    <table>/versions/000007.json    manifest: the schema, and one folder per slice

A slice is a logical partition that is replaced as a unit: the whole table, one month, or one load.
Rows are invisible to readers until their version is published, so they can be validated first
(write-audit-publish). A table supports one writer at a time. This module never deletes data.
``Table.unused_folders`` lists the data folders that can be expired; manifests must be retained.
"""

import json
from bisect import bisect_left
from collections.abc import Collection, Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketstrata.session import create_local_df
from marketstrata.sources import files
from marketstrata.sources.buckets import BUCKET, Buckets

UNDATED = "undated"
_UNPARTITIONED = "all"
_DATA_PREFIX = "data/"
_MONTH_COLUMN = "month_start"
# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_MONTHS_PER_TASK = 24
_MAX_SCANS = 24
# Target Parquet input size per rewrite task, small enough to sort in memory.
_BYTES_PER_TASK = 16 * 2**20


class MissingTable(LookupError):
    """Raised when reading a table that has no published version."""


class UpdateConflict(ValueError):
    """Raised on a full rebuild of month-partitioned tables, or a monthly update of unpartitioned ones."""


def _truncate_to_month(date_col: Column) -> Column:
    return F.trunc(date_col.cast("date"), "month").alias(_MONTH_COLUMN)


def _month_partition_name(month_start: str | None) -> str:
    return (
        UNDATED
        if month_start in (None, _NULL_PARTITION)
        else month_start.removesuffix("-01")
    )


def get_month_partitions(df: DataFrame, date_col: Column) -> set[str]:
    """Return the month partitions in ``df``, such as ``2025-03``. Collects only one row per month."""
    months_df = df.select(_truncate_to_month(date_col)).distinct()
    return {
        _month_partition_name(start)
        for (start,) in months_df.select(F.col(_MONTH_COLUMN).cast("string")).collect()
    }


def month_number(month: str) -> int:
    """Convert a dated month partition name to ``12 * year + month``. The year may have any number of digits."""
    year, month_of_year = map(int, month.rsplit("-", 1))
    return 12 * year + month_of_year


@dataclass(frozen=True)
class Table:
    """A versioned table at ``path``, optionally hash-partitioned by the ``bucket_by`` column."""

    spark: SparkSession
    path: str
    bucket_by: str | None = None

    def current(self) -> "Version":
        """Return the latest published version, or the empty version 0 if there is none."""
        return self.version(self._newest_number())

    def version(self, number: int) -> "Version":
        """Return the table snapshot with the given version ``number``."""
        if number == 0:
            return Version(
                self,
                0,
                None,
                {},
                self.bucket_by and Buckets.sized_for(self.spark, self.bucket_by),
            )
        manifest = json.loads(files.read_text(self.spark, self.version_file(number)))
        buckets = manifest.get("buckets") and Buckets(*manifest["buckets"])
        return Version(
            self,
            number,
            StructType.fromJson(manifest["schema"]),
            manifest["slices"],
            buckets,
        )

    def exists(self) -> bool:
        return self._is_published(1)

    def read(self) -> DataFrame:
        return self.current().read()

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        return self.current().replace(df).publish().read()

    def append(self, df: DataFrame, load_id: str) -> DataFrame:
        """Append ``df`` as the slice ``load_id`` unless it already exists, and return that slice's stored rows."""
        version = self.current()
        if load_id not in version.slices:
            version = version.add(df, load_id).publish()
        return version.read([load_id])

    def start_from(self, path: str, schema: str) -> None:
        """Initialize a new table as a shallow clone of the Parquet data at ``path``, which is never modified."""
        if not self.exists():
            initial_slices = {"history": files.qualify_path(self.spark, path)}
            Version(self, 1, StructType.fromDDL(schema), initial_slices).publish()

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List data folders not referenced by the latest ``keep_versions`` versions, including unpublished writes."""
        if keep_versions < 1:
            raise ValueError("At least the current version must be kept.")
        retained_versions = map(
            self.version, range(self._newest_number() + 1)[-keep_versions:]
        )
        referenced_folders = {
            folder.split("/")[1]
            for version in retained_versions
            for folder in version.slices.values()
        }
        data_folders = files.list_names(self.spark, f"{self.path}/{_DATA_PREFIX}")
        return sorted(
            f"{self.path}/{_DATA_PREFIX}{name}"
            for name in data_folders
            if name not in referenced_folders
        )

    def version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:06d}.json"

    def _is_published(self, number: int) -> bool:
        return files.exists(self.spark, self.version_file(number))

    def _newest_number(self) -> int:
        """Find the latest version number by binary search. Versions are contiguous, so no listing is needed."""
        upper_bound = 1
        while self._is_published(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda number: not self._is_published(number),
        )


@dataclass(frozen=True)
class Version:
    """A table snapshot. Write methods return the next version as an unpublished draft."""

    table: Table
    number: int
    schema: StructType | None
    slices: Mapping[str, str]
    buckets: Buckets | None = None

    def read(
        self,
        slices: Collection[str] | None = None,
        if_new: str | StructType | None = None,
    ) -> DataFrame:
        """Read the named slices, or all by default. A new table reads as empty if ``if_new`` supplies a schema."""
        return (
            self._scan(slices, if_new).drop(BUCKET)
            if self.buckets
            else self._scan(slices, if_new)
        )

    def read_by_month(
        self, months: Collection[str], if_new: str | StructType | None = None
    ) -> DataFrame:
        """Like ``read``, but coalesce each month separately into as few tasks as its size allows.

        The rows can then be rewritten without a shuffle and without producing small files. Above
        ``_MAX_SCANS`` months, several months share a scan to keep the query plan small.
        """
        spark = self.table.spark
        stored_months = sorted(self.slices.keys() & set(months))

        def scan_months(month_group: Sequence[str]) -> DataFrame:
            size_bytes = sum(
                files.size(spark, f"{self.table.path}/{self.slices[month]}")
                for month in month_group
            )
            # Use at least two partitions, because Spark runs a union of single partitions as one task.
            return self.read(month_group).coalesce(
                max(size_bytes // _BYTES_PER_TASK + 1, 2)
            )

        scans = [
            scan_months(stored_months[offset::_MAX_SCANS])
            for offset in range(min(len(stored_months), _MAX_SCANS))
        ]
        return (
            reduce(DataFrame.union, scans)
            if scans
            else self.read(stored_months, if_new)
        )

    def read_buckets(self, bucket_ids: Collection[int | Column]) -> DataFrame:
        """Read the given buckets. Partition pruning skips the files of all other buckets."""
        return (
            self._scan(None, None).where(F.col(BUCKET).isin(*bucket_ids)).drop(BUCKET)
        )

    def _scan(
        self, slices: Collection[str] | None, if_new: str | StructType | None
    ) -> DataFrame:
        spark = self.table.spark
        schema = self.schema or if_new
        if schema is None:
            raise MissingTable(f"Nothing is published at {self.table.path}")
        folders = [
            folder
            for name, folder in self.slices.items()
            if slices is None or name in slices
        ]
        if self.buckets and self.schema:
            schema = StructType(list(schema)).add(BUCKET, "integer")
        if not folders:
            return create_local_df(spark, [], schema)
        paths = [
            f"{self.table.path}/{folder}" if folder.startswith(_DATA_PREFIX) else folder
            for folder in folders
        ]
        # This option lets Spark read bucket partitions from different write folders as one table.
        return (
            spark.read.schema(schema)
            .option("ignoreInvalidPartitionPaths", True)
            .parquet(*paths)
        )

    def added_since(self, number: int) -> DataFrame:
        """Read the slices that were added or replaced after version ``number``."""
        return self.read(
            dict(self.slices.items() - self.table.version(number).slices.items())
        )

    def replace(self, df: DataFrame) -> "Version":
        """Return a draft that contains only ``df``."""
        return self.emptied().add(df, _UNPARTITIONED)

    def add(
        self, df: DataFrame, slice_name: str, instead_of: Collection[str] = ()
    ) -> "Version":
        """Return a draft that adds ``df`` as ``slice_name`` and drops the slices in ``instead_of``."""
        return self._next(df, {slice_name: self._write(df)}, instead_of)

    def replace_months(
        self,
        months: Collection[str],
        df: DataFrame,
        date_col: Column,
        *retained_dfs: DataFrame,
    ) -> "Version":
        """Return a draft that overwrites ``months`` with ``df`` and ``retained_dfs``; other months keep their files.

        Each task writes one file per month it holds. A backfill of many months would produce small
        files, so only then is ``df`` rebalanced by month, which also splits large months.
        ``retained_dfs`` are never shuffled, so they should come from ``read_by_month``.
        """
        if _UNPARTITIONED in self.slices:
            raise UpdateConflict(
                f"{self.table.path} was written whole and cannot be updated by month."
            )
        with_month_df, *retained_dfs = (
            part_df.select("*", _truncate_to_month(date_col))
            for part_df in (df, *retained_dfs)
        )
        folder = self._write(
            with_month_df,
            [_MONTH_COLUMN],
            len(months) > _MAX_MONTHS_PER_TASK,
            retained_dfs,
        )
        new_slices = {
            _month_partition_name(
                name.removeprefix(f"{_MONTH_COLUMN}=")
            ): f"{folder}/{name}"
            for name in files.list_names(
                self.table.spark, f"{self.table.path}/{folder}"
            )
            if name.startswith(_MONTH_COLUMN)
        }
        if unexpected_months := sorted(new_slices.keys() - set(months)):
            raise ValueError(
                f"Rows fall outside the months being replaced: {unexpected_months}"
            )
        return self._next(df, new_slices, months)

    def emptied(self) -> "Version":
        """Return an empty version with the same number, as the base for a full overwrite."""
        return replace(self.table.version(0), number=self.number)

    def rebased(self) -> "Version":
        """Return a draft with the same files, renumbered to follow the latest published version."""
        return replace(self, number=self.table.current().number + 1)

    def publish(self) -> "Version":
        """Commit this draft, making it visible to readers. Fails if another version was published in the meantime."""
        buckets = self.buckets and astuple(self.buckets)
        manifest = json.dumps(
            {
                "schema": self.schema.jsonValue(),
                "slices": self.slices,
                "buckets": buckets,
            }
        )
        files.create_text(
            self.table.spark, self.table.version_file(self.number), manifest
        )
        return self

    def _write(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        shuffle: bool = False,
        retained_dfs: Sequence[DataFrame] = (),
    ) -> str:
        """Write a new data folder and return its path relative to the table.

        Partitioned files are sorted by the bucket column, or by ticker if there is none, so a
        filter on that column skips most Parquet pages.
        """
        if self.buckets:
            df, *retained_dfs = (
                part_df.withColumn(BUCKET, self.buckets.of())
                for part_df in (df, *retained_dfs)
            )
            partition_by = [*partition_by, BUCKET]
            shuffle = True
        if partition_by:
            df = reduce(
                DataFrame.unionByName,
                retained_dfs,
                df.hint("rebalance", *partition_by) if shuffle else df,
            )
            df = df.sortWithinPartitions(
                *partition_by, self.buckets.column if self.buckets else "ticker"
            )
        folder = f"{_DATA_PREFIX}{uuid4().hex}"
        # The manifest marks a write as complete, so no _SUCCESS file is needed.
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.partitionBy(*partition_by).parquet(
            f"{self.table.path}/{folder}", compression="zstd"
        )
        return folder

    def _next(
        self,
        df: DataFrame,
        new_slices: Mapping[str, str],
        dropped_slices: Collection[str],
    ) -> "Version":
        retained_slices = {
            name: folder
            for name, folder in self.slices.items()
            if name not in dropped_slices
        }
        return replace(
            self,
            number=self.number + 1,
            schema=df.schema,
            slices={**retained_slices, **new_slices},
        )
