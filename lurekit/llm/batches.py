"""Running a function over Arrow batches of a table, and learning splits."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurekit.plans.tables import ship_package


def map_batches(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]], schema: str) -> DataFrame:
    """Apply a batch function in every task; ``make`` builds it once per task (models, caches)."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            if batch.num_rows:
                yield from function(batch)

    return df.mapInArrow(run, schema)


def texts(column: pa.Array) -> list[str]:
    """Python strings of a column; null becomes the empty text."""
    return [t or "" for t in column.to_pylist()]


def held_out(row_id: Column) -> Column:
    """A quarter of the ids, by checksum, which no model learns from."""
    return F.coalesce(F.crc32(row_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


class PieceCache(dict):
    """Token ids of text pieces as bytes, encoded on first use.

    A full cache becomes the older generation and replaces the one before, so
    memory stays bounded while pieces that keep coming back are kept.
    """

    def __init__(self, encode: Callable[[str], bytes], limit: int = 400_000):
        super().__init__()
        self.encode, self.limit, self.older = encode, limit, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = self.encode(piece)
            if len(piece) > 64:
                return ids
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[piece] = ids
        return ids
