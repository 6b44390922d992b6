"""Helpers for joining documents on hashed keys and comparing the candidates in full."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurekit.llm.batches import map_batches, texts
from lurekit.operators.reuse import materialize

#: Bits of the filter that picks documents before the join; a full filter only costs time.
FILTER_BITS = 1 << 23
#: Rows of one key that are held in memory at most.
LONG_GROUP = 1_000_000


def repeated_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose first column occurs twice or more, from rows sorted by it.

    Keeps one row between batches, however many rows share a key.
    """
    last, given = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy() for c in batch.columns]
        if last is not None:
            columns = [np.concatenate([x, c]) for x, c in zip(last, columns)]
        same = columns[0][1:] == columns[0][:-1]
        kept = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        new = kept.copy()
        new[0] &= last is None or not given
        last, given = [c[-1:] for c in columns], bool(kept[-1])
        if new.any():
            yield pa.RecordBatch.from_arrays([pa.array(c[new]) for c in columns], batch.schema.names)


def distinct_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, doc, name) of keys with several documents, one key for each set of documents and region.

    The first 16 bits of a key name its region.
    Expects rows sorted by both.  Copies share most of their keys, so naming
    their group once a task spares nearly all rows.  ``name`` is made from the
    region and the documents, so it is the same in every task.  A group longer than
    ``LONG_GROUP`` is passed on as it is read instead of being gathered.
    """
    seen: set[int] = set()
    key, doc, passed = np.empty(0, "i8"), np.empty(0, "i8"), None

    def rows_of(*columns: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "doc", "name"])

    def groups(key: np.ndarray, doc: np.ndarray) -> pa.RecordBatch | None:
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])])
        key, doc = key[new], doc[new]
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        sizes = np.diff(np.append(starts, len(key)))
        spread = (doc.view("u8") ^ (doc.view("u8") >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        spread = (spread ^ (spread >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
        marks = np.add.reduceat(spread ^ (spread >> np.uint64(32)), starts) ^ (key[starts].view("u8") >> np.uint64(48)) * np.uint64(0x9E3779B97F4A7C15)
        several = np.flatnonzero(sizes > 1)
        _, first = np.unique(marks[several], return_index=True)
        chosen = [i for i in several[first].tolist() if int(marks[i]) not in seen]
        if len(seen) > 2_000_000:
            seen.clear()
        seen.update(marks[chosen].tolist())
        kept = np.zeros(len(starts), bool)
        kept[chosen] = True
        rows = np.repeat(kept, sizes)
        names = (key[starts].view("u8") >> np.uint64(48) << np.uint64(48) | marks >> np.uint64(16)).view("i8")
        return rows_of(key[rows], doc[rows], np.repeat(names[kept], sizes[kept])) if rows.any() else None

    for batch in batches:
        if not batch.num_rows:
            continue
        key, doc = np.concatenate([key, batch.column(0).to_numpy()]), np.concatenate([doc, batch.column(1).to_numpy()])
        if passed is not None:
            end = np.searchsorted(key, passed, "right")
            if end:
                yield rows_of(key[:end], doc[:end], key[:end])
            key, doc = key[end:], doc[end:]
            if not len(key):
                continue
            passed = None
        end = np.searchsorted(key, key[-1])
        if end and (found := groups(key[:end], doc[:end])):
            yield found
        key, doc = key[end:], doc[end:]
        if len(key) > LONG_GROUP:
            yield rows_of(key, doc, key)
            passed, key, doc = int(key[-1]), key[:0], doc[:0]
    if len(key) and (found := groups(key, doc)):
        yield found


def of_chosen(documents: DataFrame, chosen: DataFrame, payload: Callable[[str], bytes]) -> DataFrame:
    """``doc`` and ``payload(text)`` of the documents whose ``doc`` is in ``chosen``, stored.

    A bit filter of fixed size passes over the other documents where they are
    read, so that nothing is shuffled.  It lets a few others through, and
    repeated rows of an id stay.
    """
    place = F.pmod(F.xxhash64("doc"), F.lit(FILTER_BITS))
    bits = F.expr(f"shiftleft(1L, cast(pmod(xxhash64(doc), {FILTER_BITS}) & 63 as int))")
    table = np.zeros(FILTER_BITS // 64, "i8")
    for row in chosen.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bits).alias("bits")).toLocalIterator():  # at most FILTER_BITS / 64 rows
        table[row["word"]] = row["bits"]

    def make():
        def pick(batch: pa.RecordBatch):
            at = batch.column(2).to_numpy()
            wanted = np.flatnonzero(table[at >> 6].view("u8") >> (at & 63).astype("u8") & np.uint64(1))
            if len(wanted):
                found = batch.take(pa.array(wanted))
                yield pa.RecordBatch.from_arrays([found.column(0), pa.array([payload(t) for t in texts(found.column(1))], pa.binary())], ["doc", "payload"])

        return pick

    return materialize(map_batches(documents.select("doc", "text", place.alias("place")), make, "doc long, payload binary"))
