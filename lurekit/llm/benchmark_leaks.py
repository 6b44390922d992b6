"""Benchmark passages that leaked into documents, found by one Aho-Corasick automaton.

Texts become lines of lower-case words.  A leak is a run of ten words that an
item also has, or the whole item if it is shorter.  Every such run holds one of
the pieces of half its length that follow one another in the item, so the
automaton only stores those: it grows with the benchmark's text, not with the
number of runs.  Each document is scanned once; where a piece occurs, the runs
around it are looked up, and their places are mapped back to the original text.
"""

from __future__ import annotations

import re
from functools import lru_cache, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurekit.llm.batches import map_batches, texts
from lurekit.plans.tables import read_table

WINDOW = 10
#: Bytes of item text in one automaton (some 100 times as much memory); a larger benchmark is searched in several scans.
ITEM_BYTES = 2 << 20

# A word is a run of ASCII letters, digits and characters beyond ASCII.
WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
_LOWER = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words_of(text: str) -> list[bytes]:
    """The words in UTF-8, A-Z in lower case."""
    return text.encode("utf-8", "replace").translate(_LOWER).split()


class LeakFinder:
    """Searches texts for the word runs of some items."""

    def __init__(self, items: tuple[tuple[str, str], ...], window: int = WINDOW):
        self.automaton, self.runs = ahocorasick.Automaton(), {}
        pieces: dict[bytes, set[int]] = {}
        for item, text in items:
            words = words_of(text)
            width = min(window, len(words))
            step = (width + 1) // 2
            for at in range(len(words) - width + 1 if width else 0):
                self.runs.setdefault(b" ".join(words[at : at + width]), set()).add(item)
            for at in range(0, len(words) - step + 1, step or 1):
                pieces.setdefault(b" ".join(words[at : at + step]), set()).add(width)
        for piece, widths in pieces.items():
            # One character for each byte keeps places in the text and in UTF-8 the same.
            self.automaton.add_word(f" {piece.decode('latin-1')} ", (piece.count(b" ") + 1, sorted(widths)))
        self.automaton.make_automaton()

    def search(self, text: str) -> tuple[int, list[tuple[int, int, set[str]]]]:
        """The number of words, and first word, width and items of every leaked run."""
        words = words_of(text)
        line = b" %b " % b" ".join(words)
        ends = list(self.automaton.iter(line.decode("latin-1"))) if self.runs else []
        if not ends:
            return len(words), []
        gaps = np.flatnonzero(np.frombuffer(line, "u1") == 32).tolist()
        after = np.searchsorted(gaps, [end for end, _ in ends]).tolist()
        tried = {(start, width) for last, (_, (step, widths)) in zip(after, ends) for width in widths for start in range(max(0, last - width), min(last - step, len(words) - width) + 1)}
        found = ((start, width, self.runs.get(line[gaps[start] + 1 : gaps[start + width]])) for start, width in sorted(tried))
        return len(words), [leak for leak in found if leak[2]]


@lru_cache(maxsize=1)
def finder(items: tuple[tuple[str, str], ...]) -> LeakFinder:
    """The searcher that all tasks of a Python worker share."""
    return LeakFinder(items)


def _spans(text: str, leaks: list[tuple[int, int, set[str]]]) -> list[dict]:
    """Character places of each item's leaked runs, runs that touch joined."""
    places, open_runs, spans = [m.span() for m in WORD.finditer(text)], {}, []
    for start, width, items in leaks:
        for item in items:
            if item in open_runs and start <= open_runs[item][1]:
                open_runs[item][1] = max(open_runs[item][1], start + width)
            else:
                open_runs[item] = [start, start + width]
                spans.append((item, open_runs[item]))
    return [{"item": item, "start": places[first][0], "end": places[end - 1][1]} for item, (first, end) in spans]


def _scan(documents: DataFrame, items: DataFrame, id_type: str) -> DataFrame:
    """One pass over the documents with one automaton."""
    given = documents.sparkSession.sparkContext.broadcast(tuple(sorted({(r["item"], r["text"]) for r in items.collect()})))  # at most about ITEM_BYTES

    def make():
        own = finder(given.value)

        def scan(batch: pa.RecordBatch):
            found = [(t, *own.search(t)) for t in texts(batch.column(1))]
            hit = [sorted({w for start, width, _ in leaks for w in range(start, start + width)}) for _, _, leaks in found]
            spans = [_spans(t, leaks) if leaks else [] for t, _, leaks in found]
            columns = [pa.array([n for _, n, _ in found], pa.int64()), pa.array(hit, pa.list_(pa.int32())), pa.array(spans, pa.list_(pa.struct([("item", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *columns], ["id", "print", "n_words", "hit", "spans"])

        return scan

    return map_batches(documents, make, f"id {id_type}, print long, n_words long, hit array<int>, spans array<struct<item:string,start:long,end:long>>")


def find_leaks(documents: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """What every document shares with the items of a benchmark.

    Columns: ``id_column``, ``n_words``, ``n_hit`` (words inside leaked runs),
    ``items`` (their items' ids as sorted strings) and ``spans`` (item, start
    and end of each leaked passage, in characters of the original text).  Null
    and empty texts have no words, and items without words leak nowhere.
    Repeated rows each get their row, an item's repeated rows count as one
    item, and items without an id are left out.
    """
    id_type = documents.schema[id_column].dataType.simpleString()
    given = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("print"))
    named = items.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text")).dropna()
    scans = -(-(named.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // ITEM_BYTES)
    found = [_scan(given, named.where(F.pmod(F.xxhash64("item", "text"), F.lit(scans)) == i), id_type) for i in range(scans)]
    if scans > 1:
        leaked = reduce(DataFrame.union, [f.where(F.size("spans") > 0).distinct() for f in found]).groupBy(F.col("id").alias("leaked_id"), F.col("print").alias("leaked_print"))
        leaked = leaked.agg(F.array_distinct(F.flatten(F.collect_list("hit"))).alias("all_hit"), F.flatten(F.collect_list("spans")).alias("all_spans"))
        every = found[0].join(leaked, F.col("id").eqNullSafe(F.col("leaked_id")) & (F.col("print") == F.col("leaked_print")), "left")
        found = [every.select("id", "n_words", F.coalesce("all_hit", "hit").alias("hit"), F.coalesce("all_spans", "spans").alias("spans"))]
    return found[0].select(
        F.col("id").alias(id_column), "n_words", F.size("hit").cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct("spans.item")).alias("items"), F.array_sort("spans").alias("spans"),
    )


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words and which benchmark items every document leaks."""
    found = find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )
