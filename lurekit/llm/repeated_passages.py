"""Passages that several documents share, by a sparse suffix array over words.

Of all suffixes only those that start at a minimiser are kept: the position
whose next words hash lowest among its neighbours.  The choice depends on the
words alone, so equal passages keep the same suffixes.  Around suffixes that
begin alike, every passage of the least length is sorted with its copies, and
the match with the document before is extended to the left and right, word by
word, in the full texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurekit.llm.batches import map_batches, texts
from lurekit.llm.matching import of_chosen, repeated_keys
from lurekit.llm.shingle_join import mix, word_hashes
from lurekit.operators.reuse import materialize
from lurekit.plans.tables import read_table, work_dir

LEAST_WORDS = 50
#: Words that order a suffix, and suffixes of which one is kept: together no longer than a passage.
PREFIX, SPARSE = 40, LEAST_WORDS - 40 + 1
_FACTOR = 0x9E3779B97F4A7C15
SLICE = 1 << 18
PAIR = "doc long, at long, other long, other_at long, edge int, part int, key long"


def prefixes(words: np.ndarray, length: int = PREFIX) -> np.ndarray:
    """A hash of the next ``length`` words at every position that has so many, built by doubling."""
    found, width = words, 1
    for step in f"{length:b}"[1:]:
        found = found[:-width] * np.uint64(pow(_FACTOR, width, 1 << 64)) + found[width:]
        width *= 2
        if step == "1":
            found = found[:-1] * np.uint64(_FACTOR) + words[width : width + len(found) - 1]
            width += 1
    return mix(found)


def suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the kept suffixes."""
    if len(words) < LEAST_WORDS:
        return np.empty(0, "u8"), np.empty(0, "i8")
    found, kept = prefixes(words), []
    for start in range(0, len(found) - SPARSE + 1, SLICE):
        window = np.lib.stride_tricks.sliding_window_view(found[start : start + SLICE + SPARSE - 1], SPARSE)
        kept.append(start + np.unique(window.argmin(1) + np.arange(len(window))))
    places = np.unique(np.concatenate(kept))
    return found[places], places


def _suffixes():
    def find(batch: pa.RecordBatch):
        docs, keys, places = [], [], []
        for doc, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
            key, place = suffixes(word_hashes(text))
            keys.append(key)
            places.append(place)
            docs.append(np.full(len(key), doc, "i8"))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view("i8")), pa.array(np.concatenate(docs)), pa.array(np.concatenate(places))], ["key", "doc", "at"])

    return find


def _passages():
    """Every passage of ``LEAST_WORDS`` words that may have kept one of the given suffixes."""

    def find(batch: pa.RecordBatch):
        for doc, places, words in zip(*(c.to_pylist() for c in batch.columns)):
            if len(words) < 4 * LEAST_WORDS:
                continue
            found, places = prefixes(np.frombuffer(words, "<u4").astype("u8"), LEAST_WORDS), np.array(places)
            change = np.zeros(len(found) + 1, "i8")
            np.add.at(change, np.clip(places - SPARSE + 1, 0, len(found)), 1)
            np.add.at(change, np.clip(places + 1, 0, len(found)), -1)
            at = np.flatnonzero(np.cumsum(change[:-1]))
            yield pa.RecordBatch.from_arrays([pa.array(found[at].view("i8")), pa.array(np.full(len(at), doc, "i8")), pa.array(at)], ["key", "doc", "at"])

    return find


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each passage with the last copy in the document before.

    Expects rows sorted by key, doc and place, and all rows of a key and doc
    in one task.  Those of the task's first document and its last row are also
    given, as edges 1 and 2, to be compared with the tasks next to it.
    """
    part, last = TaskContext.get().partitionId(), None

    def rows(key, doc, at, other, other_at, edge):
        n = len(key)
        return pa.RecordBatch.from_arrays([*map(pa.array, (doc, at, other, other_at)), pa.array(np.full(n, edge, "i4")), pa.array(np.full(n, part, "i4")), pa.array(key)], ["doc", "at", "other", "other_at", "edge", "part", "key"])

    for batch in batches:
        if not batch.num_rows:
            continue
        key, doc, at = (c.to_numpy() for c in batch.columns)
        new = 0 if last is None else len(last[0])
        if new:
            key, doc, at = (np.concatenate([x, c]) for x, c in zip(last, (key, doc, at)))
        starts = np.concatenate([[0], 1 + np.flatnonzero((key[1:] != key[:-1]) | (doc[1:] != doc[:-1]))])
        row = np.arange(new, len(key))
        before = starts[np.searchsorted(starts, row, "right") - 1] - 1
        first = row[before < 0]
        if len(first):
            yield rows(key[first], doc[first], at[first], doc[first], at[first], 1)
        same = (before >= 0) & (key[before] == key[row])
        row, before = row[same], before[same]
        if len(row):
            yield rows(np.zeros(len(row), "i8"), doc[row], at[row], doc[before], at[before], 0)
        # The last row, and the one before its document, are all that later rows need.
        kept = [starts[-1] - 1, -1] if starts[-1] else [-1]
        last = key[kept], doc[kept], at[kept]
    if last is not None:
        key, doc, at = (c[-1:] for c in last)
        yield rows(key, doc, at, doc, at, 2)


def matches_of(x: np.ndarray, y: np.ndarray, anchors: np.ndarray, shifts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Start, end and shift of matches that together hold the passages at all anchors, from the last one on."""
    order = np.argsort(anchors, kind="stable")
    anchors, shifts = anchors[order], shifts[order]
    i = len(anchors) - 1
    while i >= 0:
        at, shift = int(anchors[i]), int(shifts[i])
        low, high = max(0, shift), min(len(x), len(y) + shift)
        # Words that differ along this alignment end a match.
        ends = np.concatenate([[low - 1], low + np.flatnonzero(x[low:high] != y[low - shift : high - shift]), [high]])
        k = int(np.searchsorted(ends, at, "right"))
        if 0 < k < len(ends) and ends[k] - at >= LEAST_WORDS and ends[k - 1] < at:
            start = int(ends[k - 1]) + 1
            yield start, int(ends[k]), shift
            i = int(np.searchsorted(anchors, start)) - 1  # passages from there on lie within this match
        else:
            i -= 1


def _extend():
    def extend(batch: pa.RecordBatch):
        found = []
        for doc, other, anchors, shifts, left, right in zip(*(c.to_pylist() for c in batch.columns)):
            for start, end, shift in matches_of(np.frombuffer(left, "<u4"), np.frombuffer(right, "<u4"), np.array(anchors), np.array(shifts)):
                found.append((doc, start, end, other, start - shift))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["doc", "start", "end", "copy_of", "copy_start"])

    return extend


def find_repeats(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages of at least ``LEAST_WORDS`` words that an earlier document also has.

    One row per match: the id, ``start`` and ``end`` (word positions, end
    excluded) and the document and position it repeats (``copy_of``,
    ``copy_start``).  Words lie between ASCII white space; A-Z count as a-z.
    The copy with the smallest id is not reported.  Null, empty and short
    texts have no passages; repeated rows of one id count as one document, and
    repeats inside a document are left alone.
    """
    documents = df.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    kept = map_batches(documents, _suffixes, "key long, doc long, at long")
    shared = materialize(kept.repartition("key").sortWithinPartitions("key").mapInArrow(repeated_keys, "key long, doc long, at long"))
    words = of_chosen(documents, shared.select("doc"), lambda text: (word_hashes(text) >> np.uint64(32)).astype("<u4").tobytes())
    places = shared.groupBy("doc").agg(F.collect_set("at").alias("places"))
    passages = map_batches(places.join(words, "doc").select("doc", "places", "payload"), _passages, "key long, doc long, at long")
    # A range partitioning also splits a passage that very many documents share.
    ordered = passages.repartitionByRange("key", "doc").sortWithinPartitions("key", "doc", "at")
    # There is a row for every repeated word: Parquet takes a fraction of a checkpoint's space.
    path = work_dir(df.sparkSession, "repeated-passages")
    ordered.mapInArrow(_neighbours, PAIR).write.parquet(path)
    compared = df.sparkSession.read.schema(PAIR).parquet(path)
    pairs = compared.where("edge = 0").select("doc", "at", "other", "other_at")
    first, last = compared.where("edge = 1").alias("f"), compared.where("edge = 2").alias("l")
    across = first.join(last, F.expr("f.part = l.part + 1 and f.key = l.key and f.doc != l.doc")).select("f.doc", "f.at", F.col("l.doc").alias("other"), F.col("l.at").alias("other_at"))
    matches = pairs.union(across).groupBy("doc", "other").agg(F.collect_list("at").alias("anchors"), F.collect_list(F.col("at") - F.col("other_at")).alias("shifts"))
    sides = matches.join(words.withColumnRenamed("payload", "left"), "doc").join(words.select(F.col("doc").alias("other"), F.col("payload").alias("right")), "other")
    found = map_batches(sides.select("doc", "other", "anchors", "shifts", "left", "right"), _extend, "doc long, start long, end long, copy_of long, copy_start long").distinct()
    return found.withColumnRenamed("doc", id_column)


def cut_repeats(df: DataFrame, repeats: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The table with the passages in ``repeats`` cut from its texts; every row and other text stays."""
    spans = repeats.groupBy(F.col(id_column).alias("cut_id")).agg(F.collect_set(F.struct("start", "end")).alias("cut_spans"))
    touched = df.join(spans.select("cut_id", F.col("cut_spans.start").alias("cut_starts"), F.col("cut_spans.end").alias("cut_ends")), F.col(id_column) == F.col("cut_id"), "left")

    def make():
        def cut(batch: pa.RecordBatch):
            *kept, text, starts, ends = batch.columns
            cuts = [list(zip(a or [], b or [])) for a, b in zip(starts.to_pylist(), ends.to_pylist())]
            shorter = [without(t, c) if c else t for t, c in zip(text.to_pylist(), cuts)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(shorter, pa.string())], [*(f"c{i}" for i in range(len(kept))), "cut_text"])

        return cut

    others = [c for c in df.columns if c != text_column]
    schema = "".join(f"c{i} {df.schema[c].dataType.simpleString()}, " for i, c in enumerate(others))
    inputs = touched.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)), text_column, "cut_starts", "cut_ends")
    return map_batches(inputs, make, f"{schema}cut_text string").toDF(*others, text_column).select(*(f"`{c}`" for c in df.columns))


def without(text: str, spans: list[tuple[int, int]]) -> str:
    """A text without some of its words and the white space after them."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), "u1")
    blank = (raw == 32) | (raw >= 9) & (raw <= 13)
    starts = np.append(np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]])), len(raw))
    kept = np.ones(len(raw), bool)
    for start, end in spans:
        kept[starts[min(start, len(starts) - 1)] : starts[min(end, len(starts) - 1)]] = False
    return raw[kept].tobytes().decode("utf-8", "replace")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 words or more that a document repeats from an earlier one."""
    return find_repeats(read_table(spark, folder, "documents"))
