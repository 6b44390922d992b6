"""Documents linked by Jaccard similarity of word shingles, with parity sketches.

Every shingle toggles one bit of a sketch, so the Hamming distance of two
sketches never exceeds the symmetric difference of the sets.  Documents of
similar size also cut their sets into the same number of blocks and XOR the
shingles of each.  Linked sets differ in so few shingles that, by the
pigeonhole principle, some blocks stay equal: those are joined, pairs whose
sketches are too far apart are dropped, and the rest is verified exactly.
Large sets are first cut into regions of the hashes, each with its own sketch:
linked sets are as similar in at least one region as they are on the whole.

Pairs are never listed within a group of copies: equal sets are one
representative, each representative is first tried against the document it
shares most blocks with, and only pairs still in different components follow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurekit.llm.batches import map_batches, texts
from lurekit.llm.components import connected_components
from lurekit.llm.matching import distinct_groups, of_chosen
from lurekit.operators.reuse import materialize
from lurekit.plans.tables import read_table, work_dir

WORDS = 5
SKETCH_WORDS = 8  # of 64 bits
#: Sets up to this size use each shingle as a block.
SMALL_SET = 32
#: Binary logarithm of the blocks in a region, so that it has about half as many shingles as its sketch has bits.
REGION_BLOCKS = 7
#: The first bits of a key name the region.
KEY_BITS = 48
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * _ODD[0]
    x = (x ^ (x >> np.uint64(29))) * _ODD[1]
    return x ^ (x >> np.uint64(32))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    return tuple(np.multiply.accumulate(np.append(np.uint64(1), np.full(size - 1, x, "u8"))) for x in (_ODD[0], np.uint64(pow(int(_ODD[0]), -1, 1 << 64))))


#: Bytes hashed at a time, which bounds memory for long texts, and the powers for so many.
SLICE = 1 << 15
_SLICE_POWERS = _powers(2 * SLICE)
#: A random number for each byte: none for white space, and the same for A-Z as for a-z.
_CODES = np.array([0 if bytes([b]).isspace() else xxhash.xxh64_intdigest(bytes([b]).lower()) for b in range(256)], "u8")


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the words between ASCII white space, A-Z in lower case.

    A word's hash is the polynomial of its bytes.  All words of a slice are
    summed at once from its start, then shifted back to their own.
    """
    raw = np.frombuffer(text.encode("utf-8", "replace"), "u1")
    shown = np.append(False, _CODES[raw] != 0)
    starts = np.flatnonzero(shown[1:] > shown[:-1])
    found, first = np.empty(len(starts), "u8"), 0
    while first < len(starts):
        begin = starts[first]
        last = int(np.searchsorted(starts, begin + SLICE))
        codes = _CODES[raw[begin : starts[last] if last < len(starts) else len(raw)]]
        up, down = _SLICE_POWERS if len(codes) <= 2 * SLICE else _powers(len(codes))
        own = starts[first:last] - begin
        found[first:last] = np.add.reduceat(codes * up[: len(codes)], own) * down[own]
        first = last
    return mix(found)


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of the word windows; a shorter text is one shingle, an empty one has none."""
    words = word_hashes(text)
    width = min(WORDS, len(words))
    if not width:
        return words
    found = np.full(len(words) - width + 1, width, "u8")
    for i in range(width):
        found = found * _ODD[2] + words[i : len(words) - width + 1 + i]
    return np.unique(mix(found))


def sketch(found: np.ndarray) -> np.ndarray:
    """Parity of the shingles that fall on each bit."""
    bits = np.bincount((found & np.uint64(64 * SKETCH_WORDS - 1)).astype("i8"), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(bits.astype("u1")).view("<i8")


def level(size: int) -> int:
    """Binary logarithm of the number of blocks for sets of this size; 64 stands for one block a shingle."""
    return 64 if size <= SMALL_SET else (size - 1).bit_length() - 1


def regions(found: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Level, number and shingles of every region, for the set's own size and for sets a third larger.

    Of linked sets, at least one region reaches the similarity as well: else
    the differences of all regions would add up to too many.
    """
    for bits in sorted({level(len(found)), level(4 * len(found) // 3)}):
        count = 1 << max(0, bits - REGION_BLOCKS) if bits < 64 else 1
        ends = np.searchsorted(found, np.arange(1, count, dtype="u8") << np.uint64(64 - count.bit_length() + 1)) if count > 1 else []
        for number, part in enumerate(np.split(found, ends)):
            if len(part):
                yield bits, count + number, part


def block_keys(found: np.ndarray) -> np.ndarray:
    """Keys of which any two linked sets share at least one, in a region that is linked as well.

    At most a third of ``n`` shingles differ between linked sets, so of equal
    blocks in any common order the first ``n // 3 + 1`` of each set must meet.
    """
    keys = []
    for bits, region, part in regions(found):
        if bits == 64:
            blocks = part
        else:
            number = part >> np.uint64(64 - bits)
            starts = np.flatnonzero(np.concatenate([[True], number[1:] != number[:-1]]))
            blocks = np.bitwise_xor.reduceat(mix(part), starts) ^ mix(number[starts])
        blocks, kept = mix(blocks + np.uint64(bits)) >> np.uint64(64 - KEY_BITS), len(part) // 3 + 1
        blocks = np.partition(blocks, kept - 1)[:kept] if kept < len(blocks) else blocks
        keys.append(blocks | np.uint64((region << KEY_BITS) % (1 << 64)))
    return np.concatenate(keys)


SKETCHES = pa.list_(pa.struct([("region", pa.int64()), ("size", pa.int64()), ("bits", pa.list_(pa.int64()))]))


def _describe():
    def describe(batch: pa.RecordBatch):
        sets = [shingles(t) for t in texts(batch.column(1))]
        prints = [[int(x.sum(dtype="u8")), int(np.bitwise_xor.reduce(mix(x)))] if len(x) else [0, 0] for x in sets]
        low, high = (pa.array(np.array([p[i] for p in prints], "u8").view("i8")) for i in (0, 1))
        sketches = [{region: {"region": region % (1 << 64 - KEY_BITS), "size": len(part), "bits": sketch(part)} for _, region, part in regions(x)} for x in sets]
        rows = pa.array([list(x.values()) for x in sketches], SKETCHES)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(x) for x in sets], pa.int64()), low, high, rows], ["doc", "n", "low", "high", "sketches"])

    return describe


def _keys():
    seen: set[bytes] = set()

    def new(own: np.ndarray) -> bool:
        mark = xxhash.xxh3_128_digest(own.tobytes())
        if len(seen) > 1_000_000:
            seen.clear()
        return len(own) > 0 and mark not in seen and not seen.add(mark)

    def find(batch: pa.RecordBatch):
        # Of equal sets in one task, the keys of the first are enough.
        keys = [block_keys(x) if new(x) else x[:0] for x in (shingles(t) for t in texts(batch.column(1)))]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view("i8")), pa.array(np.repeat(batch.column(0).to_numpy(), [len(k) for k in keys]))], ["key", "doc"])

    return find


def _close(a: str, b: str):
    """Sizes and sketches of a region of two sides allow the similarity."""
    apart = sum((F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    small, large = F.least(f"{a}.size", f"{b}.size"), F.greatest(f"{a}.size", f"{b}.size")
    return (4 * small >= 3 * large) & (7 * apart <= small + large)


def long_sketch(found: np.ndarray) -> bytes:
    """The size of a set and its parity sketch, with at least two bits a shingle."""
    width = max(64, 1 << (2 * len(found)).bit_length())
    bits = np.bincount((found & np.uint64(width - 1)).astype("i8"), minlength=width) & 1
    return len(found).to_bytes(8, "little") + np.packbits(bits.astype("u1"), bitorder="little").tobytes()


def may_link(left: bytes, right: bytes) -> bool:
    """Whether two long sketches allow the similarity; the longer one is folded onto the shorter."""
    sizes = int.from_bytes(left[:8], "little") + int.from_bytes(right[:8], "little")
    x, y = sorted((np.frombuffer(s, "u8", offset=8) for s in (left, right)), key=len)
    return 7 * int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)).sum()) <= sizes


def linked(left: bytes, right: bytes) -> bool:
    """Whether two shingle sets reach the similarity."""
    x, y = np.frombuffer(left, "u8"), np.frombuffer(right, "u8")
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= 75 * (len(x) + len(y) - common)


def _compared(pairs: DataFrame, documents: DataFrame, payload: Callable[[np.ndarray], bytes], test: Callable[[bytes, bytes], bool]) -> DataFrame:
    """The pairs whose payloads, made from the shingles of both sides, pass the test."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc"))
    found = of_chosen(documents, ends, lambda text: payload(shingles(text)))
    joined = pairs.join(found.select(F.col("doc").alias("a"), F.col("payload").alias("left")), "a").join(found.select(F.col("doc").alias("b"), F.col("payload").alias("right")), "b")

    def make():
        def compare(batch: pa.RecordBatch):
            good = [test(x.as_py(), y.as_py()) for x, y in zip(batch.column(2), batch.column(3))]
            yield batch.select(["a", "b"]).filter(pa.array(good))

        return compare

    return materialize(map_batches(joined.select("a", "b", "left", "right"), make, "a long, b long").distinct())


def verify(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) that link: those that long sketches leave are compared in full."""
    return _compared(_compared(materialize(pairs), documents, long_sketch, may_link), documents, np.ndarray.tobytes, linked)


def _stored(df: DataFrame) -> DataFrame:
    """The table, written once as Parquet: smaller than a checkpoint, and later steps read only the columns they need."""
    path = work_dir(df.sparkSession, "near-duplicates")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def link_documents(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``n_shingles`` and ``component_id`` of every row.

    Two rows link when their sets of five-word shingles have a Jaccard
    similarity of 0.75 or more.  ``component_id`` is the smallest id reachable
    by links.  A null or empty text has no shingles and links with nothing, nor
    does a row without an id, whose component is null; repeated rows are copies
    like any other; ids must be integers.
    """
    documents = df.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    described = _stored(map_batches(documents, _describe, "doc long, n long, low long, high long, sketches array<struct<region:long,size:long,bits:array<long>>>"))
    filled = described.where("n > 0 and doc is not null")
    copies = filled.groupBy("n", "low", "high").agg(F.min("doc").alias("head"))
    heads = materialize(filled.select("doc", "n", "low", "high").join(copies, ["n", "low", "high"]).select("doc", "head").distinct())
    facts = _stored(described.join(heads.where("doc = head").select("doc"), "doc", "left_semi").dropDuplicates(["doc"]).select("doc", F.inline("sketches")))

    # Keys go straight into the shuffle: there is one for about every second shingle.
    keys = map_batches(documents.where("doc is not null"), _keys, "key long, doc long")
    repeated = keys.repartition("key").sortWithinPartitions("key", "doc").mapInArrow(distinct_groups, "key long, doc long, name long")
    sizes = F.count("*")
    # Every task names the groups it meets: what several tasks say is merged before anything is joined.
    named = repeated.groupBy(F.col("name").alias("key"), "doc").agg(sizes.alias("weight"))
    blocks = _stored(named.join(heads, "doc").groupBy("key", F.col("head").alias("doc")).agg(F.max("weight").alias("weight")))
    # A passage gives many keys to the same documents: one of them a region is enough.
    groups = blocks.groupBy("key").agg(sizes.alias("g"), F.min("doc").alias("first"), F.bit_xor(F.xxhash64("doc")).alias("members"), F.max("weight").alias("weight")).where("g > 1")
    groups = groups.groupBy(F.shiftrightunsigned("key", KEY_BITS).alias("region"), "g", "first", "members").agg(F.min("key").alias("key"), F.sum("weight").alias("weight"))
    blocks = _stored(blocks.select("key", "doc").join(groups.select("key", "region", "first", "weight"), "key"))

    # First try: each document against the first document that it shares most blocks of a region with.
    shared = blocks.where("doc != first").groupBy("doc", "first", "region").agg(F.sum("weight").alias("count"))
    tried = shared.groupBy("doc").agg(F.max_by(F.struct("first", "region"), F.struct("count", -F.col("first"), "region")).alias("best")).select("doc", "best.*")
    sides = tried.alias("t").join(facts.alias("x"), F.expr("t.doc = x.doc and t.region = x.region")).join(facts.alias("y"), F.expr("t.first = y.doc and t.region = y.region"))
    tried = materialize(sides.where(_close("x", "y")).select(F.col("y.doc").alias("a"), F.col("x.doc").alias("b")).distinct())
    links = verify(tried, documents)
    groups = connected_components(links)

    # Then every pair that shares a block and is not connected yet; within a block, the
    # largest component is only compared with the others, never with itself.
    placed = blocks.select("key", "region", "doc").join(groups.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    placed = _stored(placed)
    counted = placed.groupBy("key", "component").count().groupBy("key").agg(sizes.alias("parts"), F.max_by("component", F.struct("count", "component")).alias("main")).where("parts > 1").drop("parts")
    open_blocks = placed.join(counted, "key").withColumn("largest", F.col("component") == F.col("main")).join(facts, ["doc", "region"])
    open_blocks = _stored(open_blocks.select("key", "doc", "component", "largest", F.col("size").cast("int").alias("size"), "bits"))
    x, y = open_blocks.where("not largest").alias("x"), open_blocks.alias("y")
    once = F.col("y.largest") | (F.col("x.doc") < F.col("y.doc"))
    rest = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component")) & once & _close("x", "y"))
    rest = rest.select(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")).distinct().join(tried.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti")
    groups = connected_components(links.union(verify(rest, documents)))

    members = heads.select("doc", "head").join(groups.withColumnRenamed("node", "head"), "head", "left").select("doc", F.coalesce("component", "head").alias("component"))
    members = members.groupBy("doc").agg(F.min("component").alias("component"))
    out = described.select("doc", "n").join(members, "doc", "left")
    return out.select(F.col("doc").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near-duplicate documents that each document belongs to."""
    return link_documents(read_table(spark, folder, "documents"))
