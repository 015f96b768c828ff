"""A count-min sketch that tells keys seen once from keys that may be seen more often."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of cells; a key is counted in one cell of each.
ROWS = 3

#: Cells that are counted, compressed and merged together.
BLOCK = 1 << 16

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


class Sketch:
    """Counts up to 2 of 64-bit keys. It never counts a key less often than it was seen."""

    def __init__(self, width: int, cells: np.ndarray | None = None):
        """``width`` is a power of two, and at least ``BLOCK``."""
        self.width = width
        self.cells = np.zeros(ROWS * width, dtype=np.uint8) if cells is None else cells

    def _places(self, keys: np.ndarray) -> np.ndarray:
        mixed = (keys[None, :] ^ keys[None, :] >> np.uint64(31)) * _ODD[:, None]
        row = np.arange(ROWS, dtype=np.int64)[:, None] * self.width
        return row + (mixed >> np.uint64(65 - self.width.bit_length())).astype(np.int64)

    def add(self, keys: np.ndarray) -> None:
        places, n = np.unique(self._places(keys), return_counts=True)
        self.cells[places] = np.minimum(self.cells[places] + np.minimum(n, 2), 2)

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        return self.cells[self._places(keys)].min(axis=0)


def width_for(keys: int, most: int) -> int:
    """Cells of a row that keep most keys apart, and ``most`` at most (a power of two)."""
    return min(max(1 << (4 * keys).bit_length(), BLOCK), most)


def count_keys(keys: DataFrame, width: int) -> Sketch:
    """The sketch of the only column of ``keys`` (long).

    Each task counts its rows in a sketch of its own and sends on the blocks of
    cells that it used, compressed. Blocks are added up one by one, so a merging
    task holds one copy of its blocks however many tasks sent them. What reaches
    the driver is one sketch, of ``ROWS * width`` bytes at most.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Sketch(width)
        for batch in batches:
            own.add(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
        for k, cells in enumerate(own.cells.reshape(-1, BLOCK)):
            if cells.any():
                yield pa.RecordBatch.from_pydict({"block": pa.array([k], pa.int32()),
                                                  "cells": pa.array([zlib.compress(cells, 1)], pa.binary())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells in zip(*(c.to_pylist() for c in batch.columns)):
                found = np.frombuffer(zlib.decompress(cells), dtype=np.uint8)
                sums[block] = np.minimum(sums[block] + found, 2) if block in sums else found
        yield pa.RecordBatch.from_pydict({"block": pa.array(list(sums), pa.int32()),
                                          "cells": pa.array([zlib.compress(c, 1) for c in sums.values()], pa.binary())})

    blocks = keys.mapInArrow(count, "block int, cells binary").repartition("block").mapInArrow(merge, "block int, cells binary")
    whole = Sketch(width)
    for row in blocks.toLocalIterator():
        whole.cells[row["block"] * BLOCK:(row["block"] + 1) * BLOCK] = np.frombuffer(zlib.decompress(row["cells"]), np.uint8)
    return whole


def add_estimates(rows: DataFrame, sketch: Sketch, columns: dict[str, str]) -> DataFrame:
    """``rows`` with a flag for each of ``columns`` (key column to flag): the key was seen once, for certain."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import BooleanType, StructType

    schema = StructType(list(rows.schema))
    for flag in columns.values():
        schema = schema.add(flag, BooleanType())
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags = [pa.array(sketch.estimate(batch.column(batch.schema.get_field_index(key))
                                              .to_numpy(zero_copy_only=False).view(np.uint64)) == 1) for key in columns]
            yield pa.RecordBatch.from_arrays([*(c.cast(f.type) for c, f in zip(batch.columns, arrow)), *flags], schema=arrow)

    return rows.mapInArrow(run, schema)
