"""Loading a dataset from a folder on any Spark-readable file system.

``load_dataset`` tries ``dataset``, ``dataset.csv``, ``dataset.txt``,
``dataset.xlsx`` and ``dataset.parquet`` in that order and returns the first
that loads to its last record, raising with every candidate's error when none
does.  CSV and text files use Spark's CSV reader (header, quoted multi-line fields, doubled
quotes, fail-fast on malformed records); workbooks are read in parallel, one
per task, through ``binaryFile`` and ``mapInPandas``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lurekit.plans.tables import ship_package
from lurekit.sources import files
from lurekit.sources.landing import CANDIDATES


class NoDatasetFound(FileNotFoundError):
    """No candidate dataset file in the folder could be loaded."""


def _csv(spark: SparkSession, path: str, sep: str) -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("sep", sep)
        .option("mode", "FAILFAST")
        .option("inferSchema", True)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """A comma-separated file with a header line."""
    return _csv(spark, path, ",")


def header_separator(spark: SparkSession, path: str) -> str:
    """Tab when the file's first line has a tab and no comma, else comma."""
    first = spark.read.text(path).limit(1).collect()
    line = first[0].value if first else ""
    return "\t" if "\t" in line and "," not in line else ","


def read_delimited(spark: SparkSession, path: str, sep: str | None = None) -> DataFrame:
    """An extensionless or .txt file, tab- or comma-separated by its header line."""
    return _csv(spark, path, sep or header_separator(spark, path))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _workbook_rows(columns: list[str]):
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                try:
                    header, records = files.parse_xlsx(bytes(content))
                except files.UnreadableFile:
                    continue  # told by ``workbook_headers``
                rows = [dict(zip(header, r)) for r in records]
                yield pd.DataFrame([[row.get(c) for c in columns] for row in rows], columns=columns, dtype=object)

    return parse


def _headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                yield pd.DataFrame({"path": [path], "header": [files.parse_xlsx(bytes(content))[0]], "error": [None]})
            except files.UnreadableFile as e:
                yield pd.DataFrame({"path": [path], "header": [None], "error": [str(e)]})


def _workbooks(spark: SparkSession, path: str) -> DataFrame:
    ship_package(spark)
    return spark.read.format("binaryFile").load(path).select("path", "content").repartition(F.col("path"))


def workbook_headers(spark: SparkSession, path: str) -> DataFrame:
    """``path`` and ``header`` of each workbook, or the ``error`` that keeps it from being read."""
    return _workbooks(spark, path).mapInPandas(_headers, "path string, header array<string>, error string")


def read_xlsx(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """First sheet of each workbook under ``path`` (row 1 as header), as string columns.

    The output has the given ``columns``, or those of all workbooks in order of
    first appearance; a workbook without one of them gives nulls.  Damaged
    workbooks are left out and told by ``workbook_headers``; when none can be
    read, that is an error.
    """
    if columns is None:
        headers = workbook_headers(spark, path)
        names = headers.select("path", F.posexplode("header").alias("at", "name")).groupBy("name").agg(F.min(F.struct("path", "at")).alias("first"))
        columns = [r["name"] for r in names.orderBy("first").collect()]  # a row per column name
        if not columns:
            errors = [f"{r.path}: {r.error}" for r in headers.where("error is not null").limit(10).collect()]
            raise NoDatasetFound(f"no readable workbook under {path}: {'; '.join(errors)}")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return _workbooks(spark, path).mapInPandas(_workbook_rows(columns), schema)


READERS = {
    "dataset": read_delimited,
    "dataset.csv": read_csv,
    "dataset.txt": read_delimited,
    "dataset.xlsx": read_xlsx,
    "dataset.parquet": read_parquet,
}


def load_dataset(spark: SparkSession, folder: str) -> tuple[str, DataFrame]:
    """The first candidate dataset file of ``folder`` that loads: (file name, table)."""
    errors = []
    for name in CANDIDATES:
        path = f"{folder.rstrip('/')}/{name}"
        try:
            df = READERS[name](spark, path)
            if not df.columns:
                raise files.UnreadableFile("no header line")
            # A file may break further down: only a full read tells.
            df.write.format("noop").mode("overwrite").save()
            return name, df
        except Exception as e:
            errors.append(f"{name}: {str(e).splitlines()[0] if str(e) else type(e).__name__}")
    raise NoDatasetFound(f"no dataset loads in {folder}: " + "; ".join(errors))
