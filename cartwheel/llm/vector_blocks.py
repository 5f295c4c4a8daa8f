"""Compares a set of queries with all vectors of a table, block by block.

Rows are dealt into blocks that fit a task.  Every query is copied to the blocks
that it has to meet, and a block's rows arrive before its queries, so a task holds
one block and streams any number of queries past it.  Only what a block returns
for a query goes on to the next shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A block holds about so many vectors; small tables have blocks for several cores.
BLOCK_ROWS = 50_000
LEAST_BLOCKS = 16
# So many scores of queries with a block are held at a time.
_SCORES = 4_000_000


@dataclass
class Vectors:
    """Ids, vectors and the other columns of some rows, as numpy arrays."""
    ids: np.ndarray
    vectors: np.ndarray
    more: dict[str, np.ndarray | pa.Array]

    def __len__(self) -> int:
        return len(self.ids)


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """A column of equally long lists, with one row each."""
    if not len(vectors):
        return np.empty((0, 0))
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.float64)


def usable_vectors(embeddings: DataFrame, *columns: str) -> DataFrame:
    """``vec_id``, ``embedding`` and ``columns`` of the rows that can be compared.

    Left out are rows with a null in these columns, with an empty vector, with a null
    or non-finite component, or with a vector of another length than most.  Of rows
    that share a ``vec_id`` the one with the smallest vector counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = embeddings.select("vec_id", "embedding", *columns).dropna().where(
        finite & (F.size("embedding") > 0))
    length = whole.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return (whole.where(F.size("embedding") == (length.n if length else 0))
            .groupBy("vec_id").agg(F.min(F.struct("embedding", *columns)).alias("row"))
            .select("vec_id", "row.*"))


def scored(names: list[str], found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """One row for each query, id and score, from the ids and scores found for each query."""
    queries, ids, scores = zip(*found)
    return pa.RecordBatch.from_arrays(
        [np.repeat(queries, [len(x) for x in ids]), np.concatenate(ids), np.concatenate(scores)], names)


def block_count(rows: int) -> int:
    return max(LEAST_BLOCKS, -(-rows // BLOCK_ROWS))


def dealt(blocks: int | Column) -> Column:
    """The place of a row among ``blocks``."""
    return F.pmod(F.xxhash64("vec_id"), blocks)


def meet(rows: DataFrame, queries: DataFrame, blocks: int,
         visit: Callable[[Vectors, Vectors], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``visit(block, queries)`` yields for each block and some of its queries at a time.

    ``rows`` and ``queries`` have ``block``, ``vec_id``, ``embedding`` and the same
    other columns.
    """
    names = [c for c in rows.columns if c not in ("block", "vec_id", "embedding")]

    def vectors(batch: pa.RecordBatch) -> Vectors:
        return Vectors(batch.column("vec_id").to_numpy(), as_matrix(batch.column("embedding")),
                       {c: batch.column(c) for c in names})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, held = None, [], None
        for batch in batches:
            keys = np.column_stack([batch.column("block").to_numpy(),
                                    batch.column("asks").to_numpy(zero_copy_only=False)])
            ends = [*(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
            for start, end in zip([0, *ends], ends):
                if start == end:
                    continue
                if keys[start, 0] != block:
                    block, parts, held = keys[start, 0], [], None
                piece = batch.slice(start, end - start)
                if not keys[start, 1]:
                    parts.append(piece)
                    continue
                if held is None and parts:
                    held = vectors(pa.Table.from_batches(parts).combine_chunks().to_batches()[0])
                    parts = []
                if held is not None:
                    step = max(1, _SCORES // len(held))
                    for first in range(0, end - start, step):
                        yield from visit(held, vectors(piece.slice(first, step)))

    met = rows.withColumn("asks", F.lit(False)).unionByName(queries.withColumn("asks", F.lit(True)))
    return (met.repartition(blocks, "block").sortWithinPartitions("block", "asks", "vec_id")
            .mapInArrow(run, schema))
