"""Reading the message tables of a data folder.

Each table is one Parquet dataset named ``<name>.parquet`` under a base
folder.  Scans stay lazy so that Catalyst prunes columns and pushes filters
into the Parquet reader.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


#: Session setting with the number of partitions that text-cleaning jobs spread a table over.
PARTITIONS_SETTING = "spark.lurekit.inputPartitions"


def spread_rows(df: DataFrame) -> DataFrame:
    """``df`` in as many partitions as the session asks for, or as it was read.

    Cleaning text is CPU-bound and one row group is one task, so a small table
    in a single file gains from ``PARTITIONS_SETTING``.  Tables of many files
    need no such shuffle.
    """
    wanted = df.sparkSession.conf.get(PARTITIONS_SETTING, None)
    return df.repartition(int(wanted)) if wanted else df


def read_table(spark: SparkSession, base: str, name: str, spread: bool = False) -> DataFrame:
    """Scan a table; jobs that clean text ask for ``spread`` (see ``spread_rows``)."""
    df = spark.read.parquet(table_path(base, name))
    return spread_rows(df) if spread else df


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for job outputs and stream checkpoints.

    It lies under the shared checkpoint folder the session names in
    ``spark.checkpoint.dir``.  Only a local session without that setting gets a
    new temporary folder instead.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        base = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", base)
    return os.path.join(base.removeprefix("file:"), f"{purpose}-{uuid.uuid4().hex}")


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for jobs that run Python on executors).

    Zips the imported package once per application and adds it with
    ``addPyFile``, which distributes it to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    import shutil

    import lurekit

    pkg_dir = os.path.dirname(os.path.abspath(lurekit.__file__))
    # A staging copy on the Spark driver's own disk; addPyFile serves it to executors.
    staging = tempfile.mkdtemp(prefix="lurekit-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "lurekit"), "zip", os.path.dirname(pkg_dir), "lurekit")
    sc.addPyFile(archive)
    _shipped.add(sc.applicationId)
