"""Byte-pair encoding and decoding with word-end symbols.

A word starts as a doubly linked list of byte symbols.  A priority queue holds
the merge rank of every adjacent pair; the lowest rank is merged first and
queue entries whose symbols have changed since are skipped.  Decoding joins
the vocabulary strings of the ids.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurekit.llm.batches import PieceCache, map_batches, texts
from lurekit.plans.tables import read_table

#: Characters with the Unicode property White_Space.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Contractions, runs of letters, single digits and runs of anything else.
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{WHITE_SPACE}\p{{L}}\p{{N}}]+")
#: Widths of packed ids and places, and marks beyond any id for bytes without a symbol and merged symbols.
ID_BITS, PLACE_BITS = 20, 40
UNKNOWN, GONE = (1 << ID_BITS) - 2, (1 << ID_BITS) - 1
#: Control characters that str.split takes for white space and the tokenizer does not.
SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable stand-in of each byte: itself where visible in Latin-1, else the next character from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder of one tokenizer file (BPE model, NFC and lower-casing normaliser)."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        self.vocabulary: dict[str, int] = spec["model"]["vocab"]
        self.word_end: str = spec["model"]["end_of_word_suffix"] or ""
        self.strings = {i: s for s, i in self.vocabulary.items()}
        # Ids of a pair of symbols, packed into one number, to the rank and id of their merger.
        self.merges = {}
        for rank, (left, right) in enumerate(spec["model"]["merges"]):
            self.merges[self.vocabulary[left] << ID_BITS | self.vocabulary[right]] = rank << ID_BITS | self.vocabulary[left + right]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings |= {i: s for s, i in self.special.items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.inner = [self.vocabulary.get(s, UNKNOWN) for s in byte_symbols()]
        self.last = [self.vocabulary.get(s + self.word_end, UNKNOWN) for s in byte_symbols()]
        self.cache, self.words = PieceCache(self._encode_piece), PieceCache(self.merge)

    def merge(self, word: str) -> bytes:
        """The symbol ids of one word after all merges, lowest rank first, leftmost first among equals."""
        raw = word.encode("utf-8", "replace")
        symbols = [self.inner[b] for b in raw]
        end = len(symbols)
        symbols[-1] = self.last[raw[-1]]
        merges, push, pop = self.merges, heapq.heappush, heapq.heappop
        queue = [merger >> ID_BITS << PLACE_BITS | i for i in range(end - 1) if (merger := merges.get(symbols[i] << ID_BITS | symbols[i + 1]))]
        if queue:
            heapq.heapify(queue)
            following, previous = list(range(1, end + 1)), list(range(-1, end - 1))
            while queue:
                entry = pop(queue)
                i = entry & (1 << PLACE_BITS) - 1
                j = following[i]
                # Stale unless the symbols at this place still merge with the rank they had.
                if symbols[i] == GONE or j >= end or not (merger := merges.get(symbols[i] << ID_BITS | symbols[j])) or merger >> ID_BITS != entry >> PLACE_BITS:
                    continue
                symbols[i], symbols[j] = merger & (1 << ID_BITS) - 1, GONE
                following[i] = k = following[j]
                if k < end:
                    previous[k] = i
                    if merger := merges.get(symbols[i] << ID_BITS | symbols[k]):
                        push(queue, merger >> ID_BITS << PLACE_BITS | i)
                if (h := previous[i]) >= 0 and (merger := merges.get(symbols[h] << ID_BITS | symbols[i])):
                    push(queue, merger >> ID_BITS << PLACE_BITS | h)
        return array("i", [s for s in symbols if s < UNKNOWN]).tobytes()

    def _encode_piece(self, piece: str) -> bytes:
        # Σ is lower-cased without regard to its place in the word.
        plain = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
        return b"".join(map(self.words.__getitem__, WORDS.findall(plain)))

    def _encode_plain(self, text: str) -> bytes:
        pieces = re.split(f"[{WHITE_SPACE}]+", text) if SEPARATORS.search(text) else text.split()
        return b"".join(map(self.cache.__getitem__, pieces))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; the strings of special tokens become their ids."""
        if self.special_pattern is None or not any(s in text for s in self.special):
            return np.frombuffer(self._encode_plain(text), "<i4")
        parts = self.special_pattern.split(text)
        return np.frombuffer(b"".join(np.array([self.special[p]], "<i4").tobytes() if p in self.special else self._encode_plain(p) for p in parts), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(map(self.strings.__getitem__, ids.tolist()))


def encode_and_decode(df: DataFrame, id_column: str, text_column: str, tokenizer_file: str) -> DataFrame:
    """``id_column``, ``ids`` (array of int) and ``decoded`` (string) of every text.

    A null text counts as empty: no ids, empty string.  Repeated rows give
    repeated results, other columns are ignored, and texts of any length are
    encoded whole.  ``tokenizer_file`` must exist on every executor.
    """
    kind = df.schema[id_column].dataType.simpleString()

    def make():
        bpe = WordBpe(tokenizer_file)

        def encode(batch: pa.RecordBatch):
            found = [bpe.encode(t) for t in texts(batch.column(1))]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype("i4")
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, pa.array([bpe.decode(x) for x in found], pa.string())], ["row_id", "ids", "decoded"])

        return encode

    out = map_batches(df.select(id_column, text_column), make, f"row_id {kind}, ids array<int>, decoded string")
    return out.withColumnRenamed("row_id", id_column)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and checksums of the ids and of the decoded text of every document."""
    encoded = encode_and_decode(read_table(spark, folder, "documents"), "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
