"""Exact nearest vectors by inner product, as a Voronoi join.

Every vector belongs to the cell of its nearest pivot.  From each cell's size
and radius follow bounds on the products between any two cells: a lower bound
that at least k products of a query cell reach, and an upper bound that rules
out cells which cannot.  Queries are only sent to the remaining cells, and
products are computed there, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lurekit.llm.batches import map_batches
from lurekit.operators.reuse import materialize
from lurekit.plans.tables import read_table, ship_package

#: Pivots drawn by a hash of the vectors' ids, and vectors of a cell in one block at most.
PIVOTS, BLOCK = 64, 4096


def _padded(vectors: list, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def _blocks(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Vectors packed by cell: ids, matrix, count and largest distance to the pivot."""

    def make():
        lengths = (pivots**2).sum(1)

        def pack(batch: pa.RecordBatch):
            ids, vectors = batch.column(0).to_numpy(), _padded(batch.column(1).to_pylist(), pivots.shape[1])
            cells = (lengths - 2 * vectors @ pivots.T).argmin(1)
            rows = []
            for cell in np.unique(cells).tolist():
                mine = np.flatnonzero(cells == cell)
                for at in range(0, len(mine), BLOCK):
                    own = vectors[mine[at : at + BLOCK]]
                    rows.append((cell, ids[mine[at : at + BLOCK]].tobytes(), own.tobytes(), len(own), float(np.linalg.norm(own - pivots[cell], axis=1).max())))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["cell", "ids", "vectors", "n", "radius"])

        return pack

    return materialize(map_batches(df, make, "cell long, ids binary, vectors binary, n long, radius double"))


def _routes(pivots: np.ndarray, queries: list, data: list, k: int, own_rows: int) -> list[tuple[int, int]]:
    """(data cell, query cell) pairs that may hold one of the k best products; up to ``own_rows`` rows are the query's own."""
    if not queries or not data:
        return []
    cells, sizes, reach = (np.array(x) for x in zip(*((r["cell"], r["n"], r["radius"]) for r in data)))
    norms, routes = np.linalg.norm(pivots, axis=1), []
    for q in queries:
        i, own = q["cell"], q["radius"]
        middle, slack = pivots[cells] @ pivots[i], own * norms[cells] + reach * norms[i] + own * reach
        order = np.argsort(slack - middle)
        enough = np.searchsorted(np.cumsum(sizes[order]), k + own_rows)
        least = (middle - slack)[order[enough]] if enough < len(order) else -np.inf
        routes += [(int(c), i) for c in cells[middle + slack >= least - 1e-6 * (1 + abs(least))]] if np.isfinite(least) else [(int(c), i) for c in cells]
    return routes


def nearest(df: DataFrame, queries: DataFrame, id_column: str, vector_column: str, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``id_column`` and ``score`` of the ``k`` largest products of every query.

    Vectors hold whole numbers; shorter ones count as padded with zeros.  Null
    vectors must be left out before.  Rows with the query's own id are never
    its results, ties go to the smaller id, and a query id given twice is
    answered once.
    """
    data = df.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
    asked = queries.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("v")).dropDuplicates(["id"])
    chosen = data.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    width = data.agg(F.max(F.size("v"))).first()[0] or 1
    pivots = np.unique(_padded([r["v"] for r in chosen], width), axis=0) if chosen else np.zeros((1, width))
    blocks, query_blocks = _blocks(data, pivots), _blocks(asked, pivots)
    summary = [b.groupBy("cell").agg(F.sum("n").alias("n"), F.max("radius").alias("radius")).collect() for b in (query_blocks, blocks)]  # a row per pivot
    own_rows = data.select("id").join(asked.select("id"), "id").groupBy("id").count().agg(F.max("count")).first()[0] or 0
    spark = df.sparkSession
    routes = spark.createDataFrame(_routes(pivots, *summary, k, own_rows), "cell long, query_cell long")  # at most PIVOTS squared
    # Queries travel, in as many copies as they have cells to visit; every data block moves once.
    asking = query_blocks.withColumnRenamed("cell", "query_cell").join(F.broadcast(routes), "query_cell").select("cell", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}

        def flush():
            for own, (scores, ids) in best.items():
                query = np.repeat(np.frombuffer(own, "i8"), scores.shape[1])
                real = np.isfinite(scores.ravel())
                yield pa.RecordBatch.from_arrays([pa.array(query[real]), pa.array(ids.ravel()[real]), pa.array(scores.ravel()[real].astype("i8"))], ["query_id", "id", "score"])
            best.clear()

        for batch in batches:
            for own, query, ids, vectors in zip(*(c.to_pylist() for c in batch.columns)):
                own_ids, other = np.frombuffer(own, "i8"), np.frombuffer(ids, "i8")
                scores = np.frombuffer(query).reshape(len(own_ids), -1) @ np.frombuffer(vectors).reshape(len(other), -1).T
                scores[own_ids[:, None] == other[None, :]] = -np.inf
                found = np.broadcast_to(other, scores.shape)
                if own in best:
                    scores, found = np.hstack([best[own][0], scores]), np.hstack([best[own][1], found])
                order = np.lexsort((found, -scores), axis=1)[:, :k]
                best[own] = np.take_along_axis(scores, order, 1), np.take_along_axis(found, order, 1)
                if len(best) > 1000:
                    yield from flush()
        yield from flush()

    ship_package(spark)
    pairs = asking.join(blocks, "cell").select("query_ids", "query_vectors", "ids", "vectors")
    ranked = pairs.mapInArrow(solve, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return ranked.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")


def whole_numbers(df: DataFrame, vector_column: str, scale: int) -> DataFrame:
    """Components as ``floor(scale * x)``; vectors that are null or hold null or non-finite components go."""
    v = F.col(vector_column)
    usable = v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return df.where(F.coalesce(usable, F.lit(False))).withColumn(vector_column, F.transform(v, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = whole_numbers(read_table(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding", 256)
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), "vec_id", "embedding", 5)
