"""Lightweight file operations on any Hadoop-compatible file system available to the session."""

from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Get the Hadoop FileSystem and Path objects from the JVM, since PySpark has no wrappers for them."""
    hadoop_path = getattr(spark._jvm, _PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it is valid from any working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    entries = fs.listStatus(hadoop_path)
    return [entries[index].getPath().getName() for index in range(len(entries))]


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder, recursively."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, path: str, folder: str) -> None:
    """Atomically move a file or folder into ``folder`` by renaming it."""
    fs, source_path = _get_fs_and_path(spark, path)
    _, target_dir = _get_fs_and_path(spark, folder)
    if not (
        fs.mkdirs(target_dir)
        and fs.rename(source_path, target_dir.suffix(f"/{source_path.getName()}"))
    ):
        raise OSError(f"Could not move {path} into {folder}")


def delete_on_exit(spark: SparkSession, folder: str) -> None:
    """Mark a folder for deletion when the application exits. Use only for folders this application created."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.deleteOnExit(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a text file by renaming a temporary file. Never overwrites an existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(spark, f"{path}.{uuid4().hex}.pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
