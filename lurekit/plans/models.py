"""Jobs that fit, evaluate and apply the phishing classifier."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from lurekit.operators import calibration, classifier, scoring
from lurekit.plans.tables import read_table, work_dir


def fit_and_save(spark: SparkSession, base: str) -> tuple[str, DataFrame]:
    """Fit on ``mail_messages`` with fold 0 held out; save the model, held-out rows and their quality.

    Returns (model path, held-out rows read back from the written table).
    """
    model, held = classifier.train(read_table(spark, base, "mail_messages", spread=True))
    out = work_dir(spark, "classifier")
    path = os.path.join(out, "model")
    model.write().save(path)
    held.write.parquet(os.path.join(out, "held_out"))
    held = spark.read.parquet(os.path.join(out, "held_out"))
    classifier.quality(held).write.parquet(os.path.join(out, "held_out_quality"))
    return path, held


def train_classifier(spark: SparkSession, base: str) -> DataFrame:
    _, held = fit_and_save(spark, base)
    return held


def evaluate_fitted_classifier(spark: SparkSession, base: str) -> DataFrame:
    _, held = fit_and_save(spark, base)
    return classifier.quality(held)


def cross_validated_classifier(spark: SparkSession, base: str) -> DataFrame:
    return classifier.cross_validate(read_table(spark, base, "mail_messages", spread=True))


def score_saved(spark: SparkSession, requests: DataFrame, model_path: str, out_dir: str) -> DataFrame:
    """Score requests with a saved classifier.

    Writes ``verdicts`` and the quarantined ``rejects`` (with their reason)
    under ``out_dir`` and returns the written verdicts.
    """
    verdicts, rejects = classifier.score_with_model(requests, PipelineModel.load(model_path))
    rejects.write.parquet(os.path.join(out_dir, "rejects"))
    verdicts.write.parquet(os.path.join(out_dir, "verdicts"))
    return spark.read.parquet(os.path.join(out_dir, "verdicts"))


def score_with_fitted(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Verdicts on ``score_requests`` by the classifier saved at ``model_path``; without a path, one is fitted first."""
    path = model_path or fit_and_save(spark, base)[0]
    return score_saved(spark, read_table(spark, base, "score_requests", spread=True), path, work_dir(spark, "fitted-scores"))


def calibrate_confidence(spark: SparkSession, base: str) -> DataFrame:
    """How often each score of each saved model means phishing; the table is stored for scoring jobs."""
    path = os.path.join(work_dir(spark, "calibration"), "confidence")
    mail, models = read_table(spark, base, "mail_messages", spread=True), read_table(spark, base, "scoring_models")
    calibration.calibrate(scoring.labelled_scores(mail, models)).write.parquet(path)
    return spark.read.parquet(path)


def suspect_labels(spark: SparkSession, base: str) -> DataFrame:
    """Messages whose analyst label is probably wrong."""
    return classifier.suspect_labels(read_table(spark, base, "mail_messages", spread=True))
