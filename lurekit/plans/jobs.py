"""Whole preparation jobs: from a raw table to files for model builders.

``prepare_corpus`` is the end-to-end run: bind the text and label columns by
name, normalise labels, clean text, write the prepared rows once as Parquet
(so the costly cleaning runs once and later steps restart from files, not from
lineage), then derive every report and export from that table.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurekit.operators import labels, prepare, terms
from lurekit.plans.tables import read_table, work_dir
from lurekit.sources.sinks import TRAINING_SCHEMA, publish_training_csv, read_published_csv, read_training_csv, write_training_csv

#: Rows of the sample written beside a training set that has more.
SAMPLE_ROWS = 100


@dataclass
class PreparationResult:
    out_dir: str
    training_path: str
    sample_path: str | None
    reports: dict[str, str]


def prepare_table(raw: DataFrame, by_type: bool = False) -> DataFrame:
    """Bind text and label by name, or else by type if asked to (failing if none matches), then prepare."""
    text_col, label_col = prepare.bind_columns(raw.schema)[:2] if by_type else prepare.bind_by_name(raw.columns)
    if text_col is None or label_col is None:
        raise prepare.ColumnBindingError(f"no text or label column by name among {raw.columns}")
    return prepare.prepare(prepare.standardize(raw, text_col, label_col))


def with_row_order(raw: DataFrame) -> DataFrame:
    """Give a table without export columns a file-order ``msg_id`` and a constant ``ingested_at``.

    The id follows file order within each split; it is frozen when the
    prepared table is written, so every report sees the same ids.
    """
    out = raw
    if "msg_id" not in raw.columns:
        out = out.withColumn("msg_id", F.monotonically_increasing_id())
    if "ingested_at" not in raw.columns:
        out = out.withColumn("ingested_at", F.timestamp_seconds(F.lit(0)))
    return out


def run_preparation(spark: SparkSession, raw: DataFrame, out_dir: str, by_type: bool = False) -> PreparationResult:
    """Prepare ``raw`` and write the training set, the sample and the reports under ``out_dir``.

    ``by_type`` also accepts a table whose text or label column only its type tells.
    """
    prepared_path = os.path.join(out_dir, "prepared")
    with_row_order(prepare_table(raw, by_type)).write.parquet(prepared_path)
    prepared = spark.read.parquet(prepared_path)

    training_path = os.path.join(out_dir, "clean_training_data")
    write_training_csv(prepare.training_set(prepared), training_path)
    sample_path = os.path.join(out_dir, "sample_data")
    wrote_sample = prepare.has_more_rows(prepared, SAMPLE_ROWS)
    if wrote_sample:
        write_training_csv(prepare.training_set(prepare.draw_rows(prepared, SAMPLE_ROWS)).coalesce(1), sample_path)

    reports = {
        "class_distribution": labels.class_distribution_of(prepared),
        "top_words": terms.top_words(prepared),
        "class_corpus": terms.class_corpus(prepared),
        "avg_length_by_class": terms.avg_length_by_class(prepared),
        "term_weights": terms.term_weights(prepared),
        "eda_summary": terms.eda_summary(prepared),
    }
    paths = {name: os.path.join(out_dir, "reports", name) for name in reports}

    def write(name: str) -> None:
        reports[name].write.parquet(paths[name])

    # The reports are independent small jobs over the same prepared table;
    # submitting them together lets the scheduler overlap their stages.
    with ThreadPoolExecutor(max_workers=len(reports)) as pool:
        list(pool.map(write, reports))
    return PreparationResult(out_dir, training_path, sample_path if wrote_sample else None, paths)


def prepare_corpus(spark: SparkSession, base: str) -> DataFrame:
    """The whole preparation run over ``mail_messages``; returns the written training set."""
    result = run_preparation(spark, read_table(spark, base, "mail_messages", spread=True), work_dir(spark, "prepare-corpus"))
    return read_training_csv(spark, result.training_path)


def export_training_set(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the training set of ``mail_messages`` as CSV and read it back.

    At a fixed ``path``, each run replaces the one before for readers.
    """
    path = path or os.path.join(work_dir(spark, "training-set"), "clean_training_data")
    prepared = prepare.prepare_messages(read_table(spark, base, "mail_messages", spread=True))
    publish_training_csv(prepare.training_set(prepared), path)
    return read_published_csv(spark, path)


def export_sample(spark: SparkSession, base: str, n: int = SAMPLE_ROWS, seed: int = 42) -> DataFrame:
    """Write the 100-row sample CSV when the training set is large enough; read it back."""
    path = os.path.join(work_dir(spark, "sample"), "sample_data")
    mail = read_table(spark, base, "mail_messages")
    if not prepare.has_more_rows(mail, n):
        return spark.createDataFrame([], TRAINING_SCHEMA)
    drawn = prepare.prepare_messages(prepare.draw_rows(mail, n, seed))
    write_training_csv(prepare.training_set(drawn).coalesce(1), path)
    return read_training_csv(spark, path)


def standardize_sms_export(spark: SparkSession, base: str) -> DataFrame:
    """Prepare the legacy two-column export, its columns bound by name or type."""
    raw = read_table(spark, base, "sms_export", spread=True)
    text_col, label_col, _, _ = prepare.bind_columns(raw.schema)
    return prepare.prepare(prepare.standardize(raw, text_col, label_col)).select(
        "text", "label", "cleaned_text", "text_length", "word_count"
    )
