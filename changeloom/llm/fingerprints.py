"""Fingerprints of documents that stay comparable when one is much longer than the other.

A fingerprint holds every shingle hash below a fixed fraction of the hash range. So it
grows with the text, and whether a shingle is kept never depends on the rest of the
document: the union of fingerprints is the fingerprint of the texts together, and
the share of a short text that a long one contains can be read off, which a sketch
of fixed size can't tell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StructType

from changeloom.llm.neardup import shingles

#: The share of all shingles that a fingerprint keeps.
FRACTION = 1 / 8

#: Rows of texts handled at once.
ROWS = 64


def sketch(text: str | None, fraction: float = FRACTION) -> np.ndarray:
    """The hashes of a text's five-word shingles below ``fraction`` of the hash range, ascending.

    A text too short to keep any keeps its least one, so that only texts without a
    word have an empty fingerprint.
    """
    hashes = shingles(text)
    # Halved, so that the hashes are positive as signed numbers.
    return hashes[:max(int(np.searchsorted(hashes, np.uint64(min(int(fraction * 2**64), 2**64 - 1)))), 1)] >> np.uint64(1)


def add_sketches(rows: DataFrame, texts: dict[str, str], fraction: float = FRACTION) -> DataFrame:
    """``rows`` with the fingerprint (array<long>) of each of ``texts``, given as text column to new column.

    A text that stands again in the row after, in the same or another column, is
    not fingerprinted again.
    """
    schema = StructType(list(rows.schema))
    for name in texts.values():
        schema = schema.add(name, ArrayType(LongType()))
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: dict[str | None, np.ndarray] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                columns = [part.column(part.schema.get_field_index(c)).to_pylist() for c in texts]
                found = []
                for row in zip(*columns):
                    now = {t: before[t] if t in before else sketch(t, fraction) for t in set(row)}
                    found.append([now[t] for t in row])
                    before = now
                new = [pa.array([f[k].view(np.int64) for f in found], pa.list_(pa.int64())) for k in range(len(columns))]
                yield pa.RecordBatch.from_arrays([*(c.cast(f.type) for c, f in zip(part.columns, arrow)),
                                                  *(a.cast(f.type) for a, f in zip(new, list(arrow)[-len(new):]))],
                                                 schema=arrow)

    return rows.mapInArrow(run, schema)


def resemblance(a: str, b: str) -> Column:
    """The share of two texts' shingles that both have; texts without a word are like each other alone."""
    common, both = F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))
    return F.when(both == 0, F.lit(1.0)).otherwise(common / both)


def containment(part: str, whole: str) -> Column:
    """The share of the first text's shingles that the second has too; a text without a word is in every other."""
    own = F.size(part)
    return F.when(own == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(part, whole)) / own)


def merge_sketches(rows: DataFrame, keys: list[str], sketch_column: str) -> DataFrame:
    """The fingerprints of groups of texts, one row (keys, hash) for each hash, as a group may be of any size."""
    return rows.select(*keys, F.explode(sketch_column).alias("hash")).distinct()


def group_containment(rows: DataFrame, sketch_column: str, groups: DataFrame, row_key: str, group_key: str) -> DataFrame:
    """How much of each text every group of ``groups`` (see ``merge_sketches``) has: row_key, group_key, contained.

    Groups that have nothing of a text are left out. Equal row_keys count as one text.
    """
    own = rows.select(row_key, F.explode(sketch_column).alias("hash")).distinct()
    sizes = own.groupBy(row_key).agg(F.count("*").alias("_size"))
    common = own.join(groups, "hash").groupBy(row_key, group_key).agg(F.count("*").alias("_common"))
    return common.join(sizes, row_key).select(row_key, group_key, (F.col("_common") / F.col("_size")).alias("contained"))
