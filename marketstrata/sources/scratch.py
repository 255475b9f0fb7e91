"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from marketstrata.session import overridden
from marketstrata.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@cache
def _local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="marketstrata-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder only in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    master = spark.sparkContext.master
    if master == "local" or master.startswith("local["):
        return _local_temp_folder()
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_checkpoint_folder(spark))
    return df.checkpoint()


def materialize_as_parquet(
    df: DataFrame, prefix: str, release_shuffles: bool = False
) -> DataFrame:
    """Write ``df`` as Parquet to a new scratch folder and read it back.

    Unlike a checkpoint, the copy is compressed and supports column pruning. With
    ``release_shuffles``, Spark deletes the upstream shuffle files immediately instead of deferring cleanup.
    The folder is deleted when the application exits.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, prefix)
    with overridden(spark, _SHUFFLE_CLEANUP_SETTINGS if release_shuffles else {}):
        df.write.mode("errorifexists").parquet(folder)
    files.delete_on_exit(spark, folder)
    return spark.read.schema(df.schema).parquet(folder)
