"""Streaming jobs run to completion over the tables of a data folder.

Each function starts the stream with an ``availableNow`` trigger (process
everything present, then stop), waits for it and returns the written output.
Checkpoints and outputs live in a fresh folder under the session's shared
checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurekit.operators import scoring
from lurekit.plans.tables import spread_rows, table_path, work_dir
from lurekit.streaming import bursts, jobs
from lurekit.streaming.jobs import StreamSource


def _wait(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _source(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spread_rows(StreamSource.of(spark, table_path(base, name)).read(spark))


def _model(spark: SparkSession, base: str, model_id: int) -> scoring.LinearModel:
    (model,) = scoring.load_models(spark.read.parquet(table_path(base, "scoring_models")), model_id)
    return model


def score_stream(spark: SparkSession, base: str, model_id: int = scoring.DEFAULT_MODEL_ID) -> DataFrame:
    root = work_dir(spark, "score-stream")
    source = _source(spark, base, "score_requests")
    verdicts, rejects = os.path.join(root, "verdicts"), os.path.join(root, "rejects")
    _wait(*jobs.score_stream(source, _model(spark, base, model_id), verdicts, rejects, os.path.join(root, "_checkpoints")))
    return spark.read.parquet(verdicts)


def stream_rejected_requests(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "reject-stream")
    source = _source(spark, base, "score_requests")
    out = os.path.join(root, "rejects")
    _wait(jobs.reject_stream(source, out, os.path.join(root, "_checkpoint")))
    return spark.read.parquet(out)


def _fill_verdicts(spark: SparkSession, counts: DataFrame) -> DataFrame:
    names = spark.createDataFrame([(v,) for v in scoring.VERDICTS], "verdict string")
    return names.join(counts, "verdict", "left").select("verdict", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def stream_verdict_counts(spark: SparkSession, base: str, model_id: int = scoring.DEFAULT_MODEL_ID) -> DataFrame:
    root = work_dir(spark, "verdict-count-stream")
    source = _source(spark, base, "score_requests")
    out = os.path.join(root, "counts")
    _wait(jobs.verdict_count_stream(source, _model(spark, base, model_id), out, os.path.join(root, "_checkpoint")))
    counts = jobs.read_latest(spark, out)
    if counts is None:
        counts = spark.createDataFrame([], "verdict string, n long")
    return _fill_verdicts(spark, counts)


def streaming_label_counts(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "label-count-stream")
    source = _source(spark, base, "mail_messages")
    out = os.path.join(root, "counts")
    _wait(jobs.label_count_stream(source, out, os.path.join(root, "_checkpoint")))
    counts = jobs.read_latest(spark, out)
    if counts is None:
        return spark.createDataFrame([], "label long, n long")
    return counts.orderBy(F.desc("n"), "label")


def streaming_top_words(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "top-word-stream")
    source = _source(spark, base, "mail_messages")
    out = os.path.join(root, "top")
    _wait(jobs.top_word_stream(source, out, os.path.join(root, "_checkpoint")))
    top = jobs.read_latest(spark, out)
    if top is None:
        return spark.createDataFrame([], "rank int, word string, n long")
    return top.orderBy("rank")


def prepare_stream(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "prepare-stream")
    source = _source(spark, base, "mail_messages")
    out = os.path.join(root, "prepared")
    _wait(jobs.prepare_stream(source, out, os.path.join(root, "_checkpoint")))
    return spark.read.parquet(out)


def score_stream_once(spark: SparkSession, base: str, model_id: int = scoring.DEFAULT_MODEL_ID) -> DataFrame:
    """One verdict for each valid request, although some are delivered again."""
    root = work_dir(spark, "score-once-stream")
    out = os.path.join(root, "outcomes")
    _wait(jobs.score_once_stream(_source(spark, base, "score_requests"), _model(spark, base, model_id), out, os.path.join(root, "_checkpoint")))
    return jobs.read_outcomes(spark, out)[0]


def sender_burst_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Bursts of three or more messages from one sender domain."""
    root = work_dir(spark, "burst-stream")
    out = os.path.join(root, "alerts")
    _wait(bursts.burst_stream(_source(spark, base, "mail_messages"), out, os.path.join(root, "_checkpoint")))
    return bursts.current_bursts(spark, out)
