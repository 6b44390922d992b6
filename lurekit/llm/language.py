"""Language identification by sparse multinomial logistic regression.

Features are hashed character n-grams weighted by frequency in the text and
inverse document frequency.  Weights are trained with the
follow-the-regularised-leader rule under an elastic-net penalty, which leaves
most of them at zero; a temperature fitted on texts kept back from training
calibrates the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lurekit.llm.batches import held_out, map_batches, texts
from lurekit.plans.tables import read_table, ship_package

HASH_BITS = 16
#: Texts the model is fitted on at most, drawn in turn from every language by a hash of their id.
TRAINING_ROWS = 4000
#: Characters hashed at a time, so that memory does not follow the longest text.
SLICE = 1 << 18


def ngrams(text: str):
    """Hash numbers of the character 1-, 2- and 3-grams of a text, slice by slice."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    for at in range(0, len(points), SLICE):
        c = points[max(0, at - 2) : at + SLICE]
        one = c * np.uint32(2654435761)
        two = (one[:-1] ^ c[1:]) * np.uint32(2246822519)
        three = (two[:-1] ^ c[2:]) * np.uint32(3266489917)
        skip = min(at, 2)  # characters repeated from the slice before
        yield np.concatenate([one[skip:], two[max(0, skip - 1) :], three]) >> np.uint32(32 - HASH_BITS)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


class LanguageModel:
    """Weights per n-gram and language, with the document frequencies folded in."""

    def __init__(self, languages: list[str], table: np.ndarray, bias: np.ndarray, temperature: float):
        self.languages, self.table, self.bias, self.temperature = languages, table, bias, temperature

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` with 0 for a text without letters."""
        if not self.languages or not any(map(str.isalpha, text)):
            return "und", 0.0
        total, n = np.zeros(len(self.languages)), 0
        for grams in ngrams(text):
            total += self.table[grams].sum(0)
            n += len(grams)
        p = softmax((total / n + self.bias) / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: list[str], idf: np.ndarray, epochs: int = 3, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.002, l2: float = 0.01) -> LanguageModel:
    """Fit on (n-gram numbers, shares of the text); every fifth text of a language calibrates the temperature."""
    languages = sorted(set(labels))
    if len(languages) < 2:
        return LanguageModel(languages, np.zeros((1 << HASH_BITS, len(languages)), "f4"), np.zeros(len(languages)), 1.0)
    target = np.array([languages.index(x) for x in labels])
    scale = 20.0
    lead, squares = np.zeros((1 << HASH_BITS, len(languages))), np.zeros((1 << HASH_BITS, len(languages)))

    def weights(ids):
        z = lead[ids]
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(squares[ids])) / alpha + l2))

    fitted = np.ones(len(rows), bool)
    if len(rows) >= 50:
        for i in range(len(languages)):
            fitted[np.flatnonzero(target == i)[4::5]] = False
    order = np.random.default_rng(5)
    for _ in range(epochs):
        for i in order.permutation(np.flatnonzero(fitted)):
            ids, share = rows[i]
            x, w = share * idf[ids] * scale, weights(ids)
            error = softmax(x @ w)
            error[target[i]] -= 1
            step = x[:, None] * error
            grown = squares[ids] + step**2
            lead[ids] += step - (np.sqrt(grown) - np.sqrt(squares[ids])) / alpha * w
            squares[ids] = grown
    table = (weights(np.arange(1 << HASH_BITS)) * idf[:, None] * scale).astype("f4")
    kept = np.flatnonzero(~fitted) if not fitted.all() else np.arange(len(rows))
    margins = np.array([rows[i][1] @ table[rows[i][0]] for i in kept])
    losses = {t: -np.log(softmax(margins / t)[np.arange(len(kept)), target[kept]] + 1e-12).mean() for t in np.geomspace(0.05, 20, 60)}
    return LanguageModel(languages, table, np.zeros(len(languages)), float(min(losses, key=losses.get)))


def _text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of texts that hold each n-gram; -1 stands for all texts."""
    seen, n = np.zeros(1 << HASH_BITS, "i8"), 0
    for batch in batches:
        for text in texts(batch.column(0)):
            held = np.zeros(1 << HASH_BITS, bool)
            for grams in ngrams(text):
                held[grams] = True
            seen += held
            n += 1
    found = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(found, -1).astype("i4")), pa.array(np.append(seen[found], n))], ["gram", "n"])


def inverse_frequencies(df: DataFrame, text_column: str) -> np.ndarray:
    """Inverse document frequency of every n-gram number over all texts."""
    ship_package(df.sparkSession)
    counts = df.select(text_column).mapInArrow(_text_counts, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect()  # at most one row per n-gram number
    seen = np.zeros((1 << HASH_BITS) + 1)
    for r in counts:
        seen[r.gram] = r.n
    return np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1


def fit_language(df: DataFrame, id_column: str, text_column: str, language_column: str, limit: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on at most ``limit`` texts with a known language outside the held-out quarter.

    Every language gives equally many texts, or all it has.  Document
    frequencies are those of all such texts.
    """
    known = df.where(F.col(language_column).isNotNull() & F.col(text_column).rlike(r"\p{L}") & ~held_out(F.col(id_column)))
    ids = known.select(F.col(id_column).alias("row_id"), F.col(language_column).alias("language"), F.xxhash64(id_column).alias("draw"))
    ranked = ids.withColumn("turn", F.row_number().over(Window.partitionBy("language").orderBy("draw", "row_id"))).where(F.col("turn") <= limit)
    chosen = ranked.orderBy("turn", "draw", "row_id").limit(limit).select("row_id").distinct()
    picked = known.select(F.col(id_column).alias("row_id"), F.col(language_column).alias("language"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "row_id")

    def make():
        def extract(batch: pa.RecordBatch):
            ids, shares = [], []
            for text in texts(batch.column(1)):
                counts = sum(np.bincount(g, minlength=1 << HASH_BITS) for g in ngrams(text))
                found = np.flatnonzero(counts)
                ids.append(found.astype("<i4").tobytes())
                shares.append((counts[found] / counts.sum()).astype("<f4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids), pa.array(shares)], ["language", "ids", "shares"])

        return extract

    rows = map_batches(picked.select("language", "text"), make, "language string, ids binary, shares binary").collect()  # bounded by ``limit``
    rows.sort(key=lambda r: (bytes(r.ids), bytes(r.shares), r.language))
    return train([(np.frombuffer(r.ids, "<i4"), np.frombuffer(r.shares, "<f4")) for r in rows], [r.language for r in rows], inverse_frequencies(known, text_column))


def identify_language(df: DataFrame, model: LanguageModel, id_column: str, text_column: str) -> DataFrame:
    """``id_column``, ``lang_pred`` and ``score`` of every text, read whole."""
    kind = df.schema[id_column].dataType.simpleString()

    def make():
        def predict(batch: pa.RecordBatch):
            found = [model.predict(t) for t in texts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([p for _, p in found], pa.float64())], ["row_id", "lang_pred", "score"])

        return predict

    return map_batches(df.select(id_column, text_column), make, f"row_id {kind}, lang_pred string, score double").withColumnRenamed("row_id", id_column)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    documents = read_table(spark, folder, "documents")
    model = fit_language(documents, "doc_id", "text", "lang")
    return identify_language(documents, model, "doc_id", "text").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
