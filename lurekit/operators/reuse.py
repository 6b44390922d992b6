"""Materialising an intermediate result that several branches of a job read.

Spark recomputes a shared DataFrame once per branch, and filters on grouping
keys are pushed below a shared aggregation, so branches stop sharing its
shuffle.  A reliable checkpoint writes the result once to the shared
checkpoint folder named by ``spark.checkpoint.dir`` and cuts the lineage, so
every branch reads the same files and a lost executor does not force the
upstream work to run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` eagerly into the session's checkpoint folder."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
