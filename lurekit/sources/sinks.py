"""Writing prepared data for model builders: headered CSV files.

Spark writes one file per partition under the target folder, each with the
header line ``text,label``; there is no index column.  An empty text is
written as an empty field.  Writing never removes anything: a target folder
that already exists is an error.  To replace an export at a fixed path, each run
is published in a folder of its own below it, and readers take the latest
finished one.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from lurekit.sources.paths import finished_folders

TRAINING_SCHEMA = "text string, label long"


def write_training_csv(training: DataFrame, path: str) -> None:
    """Write a (text, label) table as headered CSV into a new folder."""
    (
        training.select("text", "label")
        .write.option("header", True)
        .option("emptyValue", "")
        .option("escape", '"')
        .csv(path)
    )


def publish_training_csv(training: DataFrame, path: str) -> str:
    """Write a run's training set below a fixed path, where it replaces the run before for readers; returns its folder."""
    folder = os.path.join(path, f"run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    write_training_csv(training, folder)
    return folder


def read_published_csv(spark: SparkSession, path: str) -> DataFrame:
    """The training set of the latest run that finished writing below ``path``."""
    runs = finished_folders(spark, path)
    if not runs:
        raise FileNotFoundError(f"no finished export below {path}")
    return read_training_csv(spark, max(runs))


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a training set written by ``write_training_csv``; empty fields read as ''."""
    from pyspark.sql import functions as F

    df = spark.read.schema(TRAINING_SCHEMA).option("header", True).csv(path)
    return df.select(F.coalesce("text", F.lit("")).alias("text"), "label")
