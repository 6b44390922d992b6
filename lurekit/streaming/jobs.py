"""Structured Streaming versions of the scoring and preparation jobs.

Sources are folders of Parquet files read with the file source, in file order.
Row-wise jobs (scoring, quarantine, preparation) are stateless and append to a
Parquet file sink; the sink's commit log and the checkpoint make the output
exactly-once across stops and restarts.  Running counts keep their state in
the checkpointed state store and rewrite a small result table after each
micro-batch, so after a restart the table again holds the totals over all
input.  Nothing is windowed or watermarked: late rows count like any other.
"""

from __future__ import annotations

import os
import uuid
from collections import deque
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lurekit.functions import WS, normalize_label
from lurekit.operators import prepare, scoring
from lurekit.operators.terms import ranked_words
from lurekit.sources.paths import path_kind, remove_folder
from lurekit.streaming.state import start_with_state

#: Result folders that a running count keeps, so that readers of the one before the last are not disturbed.
KEPT_RESULTS = 10
OUTCOMES = "request_id long, received_at timestamp, label string, confidence double, is_phishing boolean, email_text string, reason string, outcome string"


@dataclass
class StreamSource:
    """A Parquet input folder, optionally narrowed to matching file names."""

    folder: str
    file_glob: str | None = None
    max_files_per_trigger: int | None = None

    @staticmethod
    def of(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> "StreamSource":
        """A folder as is; a single file becomes its folder plus a name filter."""
        if path_kind(spark, path) == "file":
            folder, name = path.rstrip("/").rsplit("/", 1)
            return StreamSource(folder, name, max_files_per_trigger)
        return StreamSource(path, None, max_files_per_trigger)

    def read(self, spark: SparkSession) -> DataFrame:
        schema = self._schema(spark)
        reader = spark.readStream.schema(schema)
        if self.file_glob:
            reader = reader.option("pathGlobFilter", self.file_glob)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(self.folder)

    def _schema(self, spark: SparkSession):
        path = f"{self.folder}/{self.file_glob}" if self.file_glob else self.folder
        return spark.read.parquet(path).schema


def _start(df: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(path)


def _start_table(df: DataFrame, path: str, checkpoint: str, available_now: bool, finish=None) -> StreamingQuery:
    """Complete-mode aggregation whose result after each micro-batch goes to its own folder.

    Each batch writes ``path/result=<id>-<uuid>``; a replayed batch writes a
    second folder with the same rows.  A running stream keeps its last
    ``KEPT_RESULTS`` folders and removes the older ones that it wrote itself.
    Read the current result with ``read_latest``.
    """
    written: deque[str] = deque()

    def write(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        written.append(os.path.join(path, f"result={batch_id:019d}-{uuid.uuid4().hex}"))
        out.write.parquet(written[-1])
        while len(written) > KEPT_RESULTS:
            remove_folder(batch.sparkSession, written.popleft())

    writer = df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The result table of the latest committed micro-batch written by ``_start_table``.

    None when no micro-batch has written a result yet.
    """
    if path_kind(spark, path) is None:
        return None
    results = spark.read.parquet(path)
    last = results.agg(F.max("result").alias("last")).first().last
    return results.where(F.col("result") == last).drop("result")


def _blank(text: Column) -> Column:
    return text.isNull() | ~text.rlike(f"[^{WS}]")


def score_stream(
    requests: DataFrame,
    model: scoring.LinearModel,
    verdict_path: str,
    reject_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Score requests as they arrive; verdicts and rejects go to two Parquet tables."""
    valid, rejected = scoring.split_blank(requests)
    z = scoring.linear_score(scoring.present_terms(scoring.scoring_words("email_text"), model), model)
    verdicts = valid.select("request_id", *scoring.verdict_columns(z))
    rejects = rejected.select("request_id", "received_at", "email_text", "reason")
    q1 = _start(verdicts, verdict_path, os.path.join(checkpoint_dir, "verdicts"), available_now)
    q2 = _start(rejects, reject_path, os.path.join(checkpoint_dir, "rejects"), available_now)
    return q1, q2


def score_once_stream(requests: DataFrame, model: scoring.LinearModel, path: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Score or reject each request once, however often and late clients deliver it again.

    The ids seen so far are kept for good, on disk.  Verdicts and rejects go to
    one Parquet table, parted by ``outcome``, so that both share those ids and
    each micro-batch is committed as a whole.  ``read_outcomes`` reads them.
    """
    once = requests.select("request_id", "received_at", "email_text").dropDuplicates(["request_id"])
    text = F.col("email_text")
    z = scoring.linear_score(scoring.present_terms(scoring.scoring_words(text), model), model)
    reason = F.when(text.isNull(), F.lit("null")).when(_blank(text), F.lit("blank"))
    judged = once.withColumn("reason", reason).withColumn("z", z)
    verdict = [F.when(F.col("reason").isNull(), c).alias(name) for c, name in zip(scoring.verdict_columns(F.col("z")), ("label", "confidence", "is_phishing"))]
    kept_text = F.when(F.col("reason").isNotNull(), text).alias("email_text")
    outcome = F.when(F.col("reason").isNull(), F.lit("verdict")).otherwise(F.lit("reject")).alias("outcome")
    return start_with_state(judged.select("request_id", "received_at", *verdict, kept_text, "reason", outcome), path, checkpoint_dir, available_now, ["outcome"])


def read_outcomes(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(verdicts, rejects) written by ``score_once_stream``."""
    outcomes = spark.read.schema(OUTCOMES).parquet(path)
    verdicts = outcomes.where("outcome = 'verdict'").select("request_id", "label", "confidence", "is_phishing")
    return verdicts, outcomes.where("outcome = 'reject'").select("request_id", "received_at", "email_text", "reason")


def reject_stream(requests: DataFrame, reject_path: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    _, rejected = scoring.split_blank(requests)
    rejects = rejected.select("request_id", "received_at", "email_text", "reason")
    return _start(rejects, reject_path, checkpoint_dir, available_now)


def verdict_count_stream(
    requests: DataFrame, model: scoring.LinearModel, table_path: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Running counts of phishing, safe and rejected requests."""
    text = F.col("email_text")
    z = scoring.linear_score(scoring.present_terms(scoring.scoring_words(text), model), model)
    verdict = F.when(_blank(text), F.lit("rejected")).when(z > 0, F.lit("phishing")).otherwise(F.lit("safe"))
    counts = requests.select(verdict.alias("verdict")).groupBy("verdict").agg(F.count(F.lit(1)).alias("n"))
    return _start_table(counts, table_path, checkpoint_dir, available_now)


def label_count_stream(mail: DataFrame, table_path: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Running rows per normalised label."""
    counts = mail.select(normalize_label("category").alias("label")).groupBy("label").agg(
        F.count(F.lit(1)).alias("n")
    )
    return _start_table(counts, table_path, checkpoint_dir, available_now)


def top_word_stream(
    mail: DataFrame, table_path: str, checkpoint_dir: str, n: int = 20, k: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Running top ``n`` content words of class ``k``, ties to the word seen first.

    The state holds each word's count and first sight, so the ranking does not
    depend on the order in which files arrive.
    """
    prepared = prepare.prepare_messages(mail).where(F.col("label") == F.lit(k).cast("long"))
    state = ranked_words(prepared, [])
    order = [F.desc("n"), "first_key", "first_pos"]

    def rank(batch: DataFrame) -> DataFrame:
        top = batch.orderBy(*order).limit(n)
        return top.select(
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
            "word",
            F.col("n").cast("long").alias("n"),
        )

    return _start_table(state, table_path, checkpoint_dir, available_now, finish=rank)


def prepare_stream(mail: DataFrame, table_path: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Prepare labelled messages as they are exported and append them to a Parquet table."""
    return _start(prepare.prepare_messages(mail), table_path, checkpoint_dir, available_now)
