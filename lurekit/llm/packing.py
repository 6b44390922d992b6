"""Packing token sequences into fixed windows with minimum bin slack.

Every document is cut into full windows and one remainder.  Only the number of
remainders of each length is needed to plan: a subset-sum over a bitset finds
the lengths that fill a window best, the counts it used are traced back, and
that pattern is repeated as often as the remaining counts allow.  The plan
therefore has a bounded size whatever the number of documents, and documents
are then dealt to its places by their rank within their length.
"""

from __future__ import annotations

import json
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lurekit.llm.batches import map_batches, texts
from lurekit.llm.bpe import byte_symbols
from lurekit.operators.reuse import materialize
from lurekit.plans.tables import read_table

#: Rows ranked together; hot lengths are split into groups of about this many.
GROUP_ROWS = 2000


#: How byte-level tokenizers cut a text into words.
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def load_encoding(tokenizer_file: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a file; its ids must follow the order of its merges, as is usual."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    vocabulary, byte = spec["model"]["vocab"], {c: b for b, c in enumerate(byte_symbols())}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ids = [vocabulary["".join(pair)] for pair in spec["model"]["merges"]]
    if ids != sorted(ids):
        raise ValueError(f"ids in {tokenizer_file} don't follow the order of merges")
    ranks = {bytes(map(byte.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


#: White space that the pattern could not take in one go; Unicode's, without the separators U+001C to U+001F.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text.

    A long run of white space is a word of its own but for its last character,
    which belongs to what follows; at the end of the text, or before a special
    token, it is one as a whole.
    """
    ids, done = [], 0
    for run in LONG_SPACE.finditer(text) if len(text) >= 50000 else ():
        last = run.end() == len(text) or any(text.startswith(t, run.end()) for t in encoding.special_tokens_set)
        end = run.end() if last else run.end() - 1
        ids += encoding.encode(text[done : run.start()], allowed_special="all")
        ids += encoding._encode_single_piece(text[run.start() : end])
        done = end
    return ids + encoding.encode(text[done:], allowed_special="all")


def cut_documents(df: DataFrame, id_column: str, text_column: str, tokenizer_file: str, window: int, end_id: int) -> DataFrame:
    """One row per piece: full windows and the remainder of every document."""
    kind = df.schema[id_column].dataType.simpleString()

    def make():
        encoding = load_encoding(tokenizer_file)

        def cut(batch: pa.RecordBatch):
            row, start, length, crc, total = [], [], [], [], []
            for i, text in enumerate(texts(batch.column(1))):
                ids = np.array([*encode(encoding, text), end_id], "<u4")
                n = len(ids)
                for at in range(0, n, window):
                    piece = ids[at : at + window]
                    row.append(i)
                    start.append(at)
                    length.append(len(piece))
                    crc.append(zlib.crc32(piece))
                    total.append(n)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), *(pa.array(x, pa.int64()) for x in (start, length, crc, total))], ["row_id", "start", "length", "ids_crc32", "doc_tokens"])

        return cut

    out = map_batches(df.select(id_column, text_column), make, f"row_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")
    return out.withColumnRenamed("row_id", id_column)


def fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The available lengths, with counts, whose sum comes closest to ``capacity``."""
    reachable, steps = 1, []
    for length in sorted(counts, reverse=True):
        left, bundle = min(counts[length], capacity // length), 1
        while left > 0 and not reachable >> capacity & 1:
            take = min(bundle, left)
            steps.append((length, take, reachable))
            reachable |= (reachable << length * take) & ((2 << capacity) - 1)
            left, bundle = left - take, bundle * 2
    at, used = reachable.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> at & 1:
            at -= length * take
            used[length] = used.get(length, 0) + take
    return used


def plan_windows(counts: dict[int, int], window: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces: (length, first rank, first sequence, pieces a sequence, offset in it).

    The longest piece left is placed first and the rest of its window filled
    with the best subset of the others.
    """
    left, dealt, places, sequence = {k: v for k, v in counts.items() if v > 0}, {}, [], 0
    while left:
        longest = max(left)
        others = {k: v - (k == longest) for k, v in left.items() if v > (k == longest) and k <= window - longest}
        used = fill(others, window - longest) if others else {}
        used[longest] = used.get(longest, 0) + 1
        times, offset = min(left[k] // n for k, n in used.items()), 0
        for length in sorted(used, reverse=True):
            n = used[length]
            places.append((length, dealt.get(length, 0), sequence, n, offset))
            dealt[length] = dealt.get(length, 0) + n * times
            offset += length * n
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return places


def pack(pieces: DataFrame, id_column: str, window: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``window`` tokens.

    ``pieces`` must be stored (a checkpoint or a table), as it is read twice.
    An empty table gives an empty result; repeated rows get places of their own.
    """
    by_length = pieces.groupBy("length").count().collect()  # at most ``window`` rows
    groups = max(1, sum(r["count"] for r in by_length) // GROUP_ROWS)
    keyed = pieces.withColumn("part", F.pmod(F.xxhash64(id_column, "start"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = keyed.groupBy("length", "part").count().select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "part").orderBy(id_column, "start")
    ranked = keyed.withColumn("place", F.row_number().over(within) - 1).join(first, ["length", "part"]).withColumn("place", F.col("place") + F.col("first"))
    places = np.array(plan_windows({r["length"]: r["count"] for r in by_length}, window), "i8").reshape(-1, 5)
    places, columns = places[np.lexsort((places[:, 1], places[:, 0]))], pieces.columns

    def make():
        table = {k: places[places[:, 0] == k] for k in np.unique(places[:, 0]).tolist()}

        def deal(batch: pa.RecordBatch):
            length, place = (batch.column(n).to_numpy() for n in ("length", "place"))
            sequence, offset = np.empty_like(place), np.empty_like(place)
            for k in np.unique(length).tolist():
                mine, rows = length == k, table[k]
                _, low, base, n, at = rows[np.searchsorted(rows[:, 1], place[mine], "right") - 1].T
                sequence[mine], offset[mine] = base + (place[mine] - low) // n, at + (place[mine] - low) % n * k
            kept = [batch.column(n) for n in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], [*columns, "sequence_id", "offset"])

        return deal

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return map_batches(ranked.select(*columns, "place"), make, f"{schema}, sequence_id long, offset long")


def pack_documents(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizer_file: str | None = None, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of all texts with their place in sequences of at most ``window`` tokens.

    Every text ends with ``end_id``; a null or empty text is that id alone.
    Other columns are ignored.  ``tokenizer_file`` must exist on every executor.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(materialize(cut_documents(df, id_column, text_column, file, window, end_id)), id_column, window)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
