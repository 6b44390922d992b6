"""Hard negatives for contrastive training, by scanning vectors one dimension at a time.

Vectors are stored by dimension, in blocks with the least and greatest value
of each.  For an anchor, dimensions are read from its largest component down.
What the unread ones can still add bounds every candidate's product, and
candidates that can no longer come first in a wanted range of scores drop out,
until the exact products of the last ones are known.  One scan finds the
anchor's positives, a second one the negatives in the range of each positive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lurekit.llm.batches import map_batches
from lurekit.operators.reuse import materialize
from lurekit.plans.tables import ship_package, work_dir

#: Vectors in a block, anchors that travel together, and dimensions read between two looks at the bounds.
BLOCK, TOGETHER, STEP = 4096, 64, 8
#: Parts of the vectors that every anchor is sent to; so many tasks can share the work.
SLICES = 1000
#: Anchors whose best rows a task remembers at a time.
REMEMBERED = 20_000


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are padded with zeros."""
    flat, ends = column.flatten().to_numpy(zero_copy_only=False), np.cumsum(column.value_lengths().to_numpy())
    out = np.zeros((len(column), width))
    if len(flat) == out.size:
        return flat.reshape(out.shape)
    for row, end, start in zip(out, ends, np.append(0, ends)):
        row[: end - start] = flat[start:end]
    return out


def _blocks(df: DataFrame, width: int) -> DataFrame:
    """Vectors (id, label, v) stored by dimension, in blocks."""

    def make():
        number = TaskContext.get().partitionId()

        def pack(batch: pa.RecordBatch):
            nonlocal number
            ids, labels, vectors = batch.column(0).to_numpy(), batch.column(1).to_numpy(), matrix(batch.column(2), width)
            rows = []
            for at in range(0, len(ids), BLOCK):
                own = np.ascontiguousarray(vectors[at : at + BLOCK].T)
                rows.append((number, ids[at : at + BLOCK].tobytes(), labels[at : at + BLOCK].tobytes(), own.tobytes(), np.stack([own.min(1), own.max(1)]).tobytes()))
                number += 1_000_003
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["number", "ids", "labels", "columns", "range"])

        return pack

    path = work_dir(df.sparkSession, "vector-blocks")
    map_batches(df, make, "number long, ids binary, labels binary, columns binary, range binary").write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _packed_anchors(anchors: DataFrame, width: int) -> DataFrame:
    """Anchors (id, label, v, lows, highs) in groups, with their ranges of wanted scores."""

    def make():
        def pack(batch: pa.RecordBatch):
            vectors, rows = matrix(batch.column(2), width), []
            for at in range(0, len(vectors), TOGETHER):
                part = batch.slice(at, TOGETHER)
                rows.append((part.column(0).to_pylist(), part.column(1).to_pylist(), vectors[at : at + TOGETHER].tobytes(), part.column(3).to_pylist(), part.column(4).to_pylist()))
            types = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.list_(pa.float64())), pa.list_(pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["anchors", "anchor_labels", "vectors", "lows", "highs"])

        return pack

    return map_batches(anchors, make, "anchors array<long>, anchor_labels array<long>, vectors binary, lows array<array<double>>, highs array<array<double>>")


def scan(anchor: np.ndarray, columns: np.ndarray, ranges: np.ndarray, at: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and products of the candidates ``at`` that may be among the ``k`` best of any range ``lows`` to ``highs``."""
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = (ranges * anchor)[:, order]
    rest_low, rest_high = (np.append(np.cumsum(e[::-1])[::-1], 0.0) for e in (ends.min(0), ends.max(0)))
    products = np.zeros(len(at))
    for read in range(0, len(order), STEP):
        dimensions = order[read : read + STEP]
        products = products + anchor[dimensions] @ columns[np.ix_(dimensions, at)]
        done = min(read + STEP, len(order))
        least, most = products + rest_low[done], products + rest_high[done]
        kept = np.zeros(len(at), bool)
        for low, high in zip(lows, highs):
            sure = least[(least >= low) & (most <= high)]
            if len(sure) >= k:  # so many surely lie in the range: others must reach the last of them
                low = np.partition(sure, -k)[-k]
            kept |= (most >= low) & (least <= high)
        at, products = at[kept], products[kept]
        if not len(at):
            break
    return at, products


def _best(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _search(blocks: DataFrame, slices: int, anchors: DataFrame, width: int, same_label: bool, k: int) -> DataFrame:
    """Per anchor and range (``place``), the ``k`` best rows of its label or of all others: ``rank``, ``id``, ``score``."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

        def flush():
            for (anchor, place), (scores, ids) in best.items():
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), anchor)), pa.array(np.full(len(ids), place, "i4")), pa.array(ids), pa.array(scores.astype("i8"))], ["anchor", "place", "id", "score"])
            best.clear()

        for batch in batches:
            for ids, labels, columns, ranges, *group in zip(*(c.to_pylist() for c in batch.columns)):
                ids, labels = np.frombuffer(ids, "i8"), np.frombuffer(labels, "i8")
                columns, ranges = np.frombuffer(columns).reshape(width, -1), np.frombuffer(ranges).reshape(2, -1)
                own, own_labels, vectors, lows, highs = group
                for anchor, label, vector, low, high in zip(own, own_labels, np.frombuffer(vectors).reshape(-1, width), lows, highs):
                    # Rows of the range that an earlier block gave raise its lower end.
                    known = [best.get((anchor, place)) for place in range(len(low))]
                    least = np.array([max(x, b[0][-1]) if b and len(b[0]) == k else x for x, b in zip(low, known)])
                    at, products = scan(vector, columns, ranges, np.flatnonzero(((labels == label) == same_label) & (ids != anchor)), least, np.array(high), k)
                    for place in range(len(low)):
                        good = (products >= least[place]) & (products <= high[place])
                        if good.any():
                            scores, found = products[good], ids[at[good]]
                            if known[place]:
                                scores, found = np.append(known[place][0], scores), np.append(known[place][1], found)
                            first = np.lexsort((found, -scores))[:k]
                            best[anchor, place] = scores[first], found[first]
                if len(best) > REMEMBERED:
                    yield from flush()
        yield from flush()

    asked = _packed_anchors(anchors, width).withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    pairs = blocks.withColumn("slice", F.pmod("number", F.lit(slices)).cast("int")).join(asked, "slice")
    pairs = pairs.select("ids", "labels", "columns", "range", "anchors", "anchor_labels", "vectors", "lows", "highs")
    return _best(pairs.mapInArrow(solve, "anchor long, place int, id long, score long"), k)


def mine_negatives(
    df: DataFrame, anchors: DataFrame, id_column: str, vector_column: str, label_column: str,
    positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    A score is the inner product with the anchor; vectors hold whole numbers,
    and shorter ones count as padded with zeros.  An anchor's positives are
    the best other rows of its label.  For each, the best rows of other labels
    are returned that score ``least_percent`` to ``most_percent`` of what it
    does.  Ties go to the smaller id.  Rows with a null id, label or vector
    take no part, an anchor given twice is answered once, and other repeated
    rows are ranked side by side.
    """
    spark = df.sparkSession
    ship_package(spark)

    def vectors(table: DataFrame) -> DataFrame:
        return table.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), F.col(vector_column).cast("array<double>").alias("v")).dropna()

    data, asked = vectors(df), materialize(vectors(anchors).dropDuplicates(["id"]))
    width = data.union(asked).agg(F.max(F.size("v"))).first()[0] or 1
    blocks = _blocks(data, width)
    slices = max(1, min(SLICES, blocks.count()))
    anywhere = (F.array(F.lit(x).cast("double")).alias(c) for x, c in (("-inf", "lows"), ("inf", "highs")))
    near = materialize(_search(blocks, slices, asked.select("*", *anywhere), width, True, positives))

    # Whole scores between the two shares of the positive's.
    low, high = F.ceil(F.col("score") * least_percent / F.lit(100)), F.floor(F.col("score") * most_percent / F.lit(100))
    wanted = near.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", low.cast("double").alias("low"), high.cast("double").alias("high")))).alias("wanted"))
    asked = asked.join(wanted, "id").select("id", "label", "v", F.col("wanted.low").alias("lows"), F.col("wanted.high").alias("highs"))
    found = _search(blocks, slices, asked, width, False, negatives)
    positive = near.select("anchor", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(positive, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
