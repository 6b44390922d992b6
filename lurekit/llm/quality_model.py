"""Text quality scored by a factorisation machine.

Features are hashed words, bins of structure statistics and bins of numeric
metadata.  Besides its own weight each feature has a short vector, and every
pair of features adds the product of their vectors.  The sum over all pairs is
half the squared sum of the vectors minus the sum of their squares, so a text
is scored in time linear in its features.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurekit.llm.batches import held_out, map_batches, texts
from lurekit.plans.tables import read_table

WORD_BITS = 15
BINS = 16
STATISTICS = 9
#: Labelled texts that the model is fitted on at most, drawn by a hash of their id.
TRAINING_ROWS = 6000
ACCEPTED = 0.7
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _byte_classes() -> np.ndarray:
    """1 lower case or beyond ASCII, 2 upper case, 3 digit, 4 sentence mark, 5 other sign, 0 white space."""
    kinds = np.zeros(256, "u1")
    for b in range(256):
        c = chr(b)
        kinds[b] = 1 if b > 127 or c.islower() else 2 if c.isupper() else 3 if c.isdigit() else 4 if c in ".,;:'\"?()-" else 0 if c.isspace() else 5
    return kinds


class Features:
    """Turns a text and its metadata into (feature numbers, values)."""

    def __init__(self):
        self.classes, self.buckets = _byte_classes(), {}

    def bucket(self, word: str) -> int:
        found = self.buckets.get(word)
        if found is None:
            if len(self.buckets) >= 500_000:
                self.buckets.clear()
            found = self.buckets[word] = zlib.crc32(word.encode("utf-8", "replace")) >> (32 - WORD_BITS)
        return found

    def __call__(self, text: str, metadata: list[float]) -> tuple[np.ndarray, np.ndarray]:
        words = WORDS.findall(text)
        ids, counts = np.unique(np.fromiter(map(self.bucket, words), "i4", len(words)), return_counts=True)
        values = np.log1p(counts).astype("f4")
        norm = np.sqrt((values * values).sum()) or 1.0
        kinds = np.bincount(self.classes[np.frombuffer(text.encode("utf-8", "replace"), "u1")], minlength=6)
        shown, lines = max(1, kinds[1:].sum()), [x for x in text.split("\n") if x and not x.isspace()]
        repeats = sum(a == b for a, b in zip(words, words[1:]))
        ratios = [kinds[2] / shown, kinds[3] / shown, kinds[4] / shown, kinds[5] / shown, 1 - len(ids) / max(1, len(words)), repeats / max(1, len(words)), 1 - len(set(lines)) / max(1, len(lines))]
        sizes = [np.log2(1 + len(words)) / 20, min(1.0, shown / max(1, len(words)) / 32), *(np.log2(1 + max(0.0, m or 0.0)) / 40 for m in metadata)]
        # Ratios are binned on a square-root scale: the difference of none and few matters most.
        bins = [min(BINS - 1, int(np.ceil(np.sqrt(r) * (BINS - 1)))) for r in ratios] + [min(BINS - 1, int(s * BINS)) for s in sizes]
        extra = (1 << WORD_BITS) + np.arange(len(bins), dtype="i4") * BINS + np.array(bins, "i4")
        return np.concatenate([ids, extra]), np.concatenate([values / norm, np.ones(len(bins), "f4")])


class FactorisationMachine:
    """Logistic factorisation machine fitted with adaptive gradient steps."""

    def __init__(self, size: int, rank: int = 4, seed: int = 7):
        self.bias, self.weights = 0.0, np.zeros(size, "f4")
        self.learned = False  # whether any row was there to fit on
        self.vectors = np.random.default_rng(seed).normal(0, 0.01, (size, rank)).astype("f4")

    def margin(self, ids: np.ndarray, values: np.ndarray) -> float:
        scaled = self.vectors[ids] * values[:, None]
        total = scaled.sum(0)
        return self.bias + float(self.weights[ids] @ values) + 0.5 * float(total @ total - (scaled * scaled).sum())

    def score(self, ids: np.ndarray, values: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.margin(ids, values), -30, 30))))

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 6, rate: float = 0.1, decay: float = 1e-5) -> None:
        self.learned = len(rows) > 0
        share = (labels.sum() + 1) / (len(labels) + 2)
        self.bias = float(np.log(share / (1 - share)))
        seen_w, seen_v = np.full(len(self.weights), 1e-2, "f4"), np.full(self.vectors.shape, 1e-2, "f4")
        order = np.random.default_rng(11)
        for _ in range(epochs):
            for i in order.permutation(len(rows)):
                ids, values = rows[i]
                error = self.score(ids, values) - labels[i]
                own = self.vectors[ids]
                total = values @ own
                step_w = error * values + decay * self.weights[ids]
                step_v = error * values[:, None] * (total - own * values[:, None]) + decay * own
                seen_w[ids] += step_w**2
                seen_v[ids] += step_v**2
                self.weights[ids] -= rate * step_w / np.sqrt(seen_w[ids])
                self.vectors[ids] -= rate * step_v / np.sqrt(seen_v[ids])
                self.bias -= 0.01 * error


def fit_quality(df: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str, metadata: list[str], limit: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit on at most ``limit`` labelled texts outside the held-out quarter.

    Without any usable label the model scores every text 0.5.
    """
    chosen = (
        labels.where(F.col(label_column).isNotNull() & ~held_out(F.col(id_column)))
        .select(F.col(id_column).alias("row_id"), F.col(label_column).cast("double").alias("label"))
        .orderBy(F.xxhash64("row_id"), "row_id", "label").limit(limit)
    )
    picked = df.select(F.col(id_column).alias("row_id"), F.col(text_column).alias("text"), *(F.col(c).cast("double").alias(f"m{i}") for i, c in enumerate(metadata)))
    picked = picked.join(F.broadcast(chosen), "row_id").select("label", "text", *(f"m{i}" for i in range(len(metadata))))

    def make():
        features = Features()

        def extract(batch: pa.RecordBatch):
            extras = list(zip(*(c.to_pylist() for c in batch.columns[2:]))) or [()] * batch.num_rows
            found = [features(t, m) for t, m in zip(texts(batch.column(1)), extras)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([i.astype("<i4").tobytes() for i, _ in found]), pa.array([v.astype("<f4").tobytes() for _, v in found])], ["label", "ids", "vals"])

        return extract

    rows = map_batches(picked, make, "label double, ids binary, vals binary").collect()  # bounded by ``limit``
    rows.sort(key=lambda r: (r.label, bytes(r.ids), bytes(r.vals)))
    model = FactorisationMachine((1 << WORD_BITS) + (STATISTICS + len(metadata)) * BINS)
    model.fit([(np.frombuffer(r.ids, "<i4"), np.frombuffer(r.vals, "<f4")) for r in rows], np.array([r.label for r in rows]))
    return model


def score_quality(df: DataFrame, model: FactorisationMachine, text_column: str, metadata: list[str]) -> DataFrame:
    """Append ``quality_score`` (0 to 1) to every row, in place of an earlier column of that name; a null text is scored as an empty one."""
    kept = [c for c in df.columns if c != "quality_score"]

    def make():
        features, n = Features(), len(kept)

        def score(batch: pa.RecordBatch):
            extras = list(zip(*(c.to_pylist() for c in batch.columns[n + 1 :]))) or [()] * batch.num_rows
            scores = [model.score(*features(t, m)) for t, m in zip(texts(batch.column(n)), extras)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:n], pa.array(scores, pa.float64())], [*(f"c{i}" for i in range(n)), "quality_score"])

        return score

    own = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)]
    schema = ", ".join(f"c{i} {df.schema[c].dataType.simpleString()}" for i, c in enumerate(kept))
    inputs = df.select(*own, F.col(text_column).alias("scored_text"), *(F.col(c).cast("double").alias(f"m{i}") for i, c in enumerate(metadata)))
    return map_batches(inputs, make, f"{schema}, quality_score double").toDF(*kept, "quality_score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    documents = read_table(spark, folder, "documents")
    model = fit_quality(documents, read_table(spark, folder, "labels"), "doc_id", "text", "quality", ["n_chars"])
    # The text itself is only read by the model, not returned.
    scored = score_quality(documents.select("doc_id", "text", "n_chars"), model, "text", ["n_chars"])
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= ACCEPTED).cast("int").alias("predicted"))
