"""Jobs that score ``score_requests`` with the models in ``scoring_models``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lurekit.functions import clean_scoring_text as scoring_cleaner
from lurekit.operators import monitoring, scoring
from lurekit.plans.tables import read_table, table_path, work_dir


def requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "score_requests", spread=True)


def models(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(table_path(base, "scoring_models"))


def clean_scoring_text(spark: SparkSession, base: str) -> DataFrame:
    return requests(spark, base).select("request_id", scoring_cleaner("email_text").alias("cleaned_text"))


def split_blank_requests(spark: SparkSession, base: str) -> DataFrame:
    _, rejected = scoring.split_blank(requests(spark, base))
    return rejected.select("request_id", "received_at", "email_text", "reason")


def load_scoring_model(spark: SparkSession, base: str, model_id: int = scoring.DEFAULT_MODEL_ID) -> DataFrame:
    return scoring.load_scoring_model(models(spark, base), model_id)


def vectorize_messages(spark: SparkSession, base: str, model_id: int = scoring.DEFAULT_MODEL_ID) -> DataFrame:
    return scoring.vectorize_messages(requests(spark, base), models(spark, base), model_id)


def predict_class(spark: SparkSession, base: str, model_id: int = scoring.DEFAULT_MODEL_ID) -> DataFrame:
    return scoring.predict_class(requests(spark, base), models(spark, base), model_id)


def score_batch(spark: SparkSession, base: str, model_id: int = scoring.DEFAULT_MODEL_ID) -> DataFrame:
    """Score the request table: verdicts and quarantined rejects are written as Parquet tables."""
    out = work_dir(spark, "score-batch")
    verdicts, rejects = scoring.score(requests(spark, base), models(spark, base), model_id)
    rejects.select("request_id", "received_at", "email_text", "reason").write.parquet(os.path.join(out, "rejects"))
    verdicts.select("request_id", "label", "confidence", "is_phishing").write.parquet(os.path.join(out, "verdicts"))
    return spark.read.parquet(os.path.join(out, "verdicts"))


def score_all_models(spark: SparkSession, base: str) -> DataFrame:
    return scoring.score_all_models(requests(spark, base), models(spark, base))


def term_hit_counts(spark: SparkSession, base: str) -> DataFrame:
    return scoring.term_hit_counts(requests(spark, base), models(spark, base))


def verdict_counts(spark: SparkSession, base: str, model_id: int = scoring.DEFAULT_MODEL_ID) -> DataFrame:
    return scoring.verdict_counts(requests(spark, base), models(spark, base), model_id)


def evaluate_model_table(spark: SparkSession, base: str) -> DataFrame:
    return scoring.evaluate_model_table(read_table(spark, base, "mail_messages", spread=True), models(spark, base))


def confusion_matrix_by_mailbox(spark: SparkSession, base: str, model_id: int = scoring.DEFAULT_MODEL_ID) -> DataFrame:
    return scoring.confusion_matrix_by_mailbox(read_table(spark, base, "mail_messages", spread=True), models(spark, base), model_id)


def verdict_drift_by_day(spark: SparkSession, base: str, model_id: int = scoring.DEFAULT_MODEL_ID) -> DataFrame:
    return monitoring.verdict_drift_by_day(requests(spark, base), models(spark, base), model_id)
