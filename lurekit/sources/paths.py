"""File-system lookups that work on any Hadoop-supported file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def path_kind(spark: SparkSession, path: str) -> str | None:
    """'file', 'dir' or None (absent), through the Hadoop file system of ``path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return None
    return "file" if fs.getFileStatus(hadoop_path).isFile() else "dir"


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders below ``path`` that a Spark job has written to the end."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    folders = [str(status.getPath()) for status in fs.listStatus(hadoop_path) if status.isDirectory()]
    return [f for f in folders if path_kind(spark, f"{f}/_SUCCESS") == "file"]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder with its files; callers pass only folders that they wrote themselves."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
