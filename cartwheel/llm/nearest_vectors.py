"""Approximate nearest neighbours by learned partitions.

1. The neighbour graph of a sample of the vectors is cut into balanced partitions,
   so that few neighbours are separated.
2. A small classifier learns from it in which partitions a vector's neighbours lie.
   It gives every row of the table its partition.
3. A query goes to its most probable partitions and is compared exactly with all
   their rows.  How far down a query has to go is measured with sampled vectors that
   the classifier has not seen, so that ``RECALL`` of the neighbours are met.

Vectors with clusters need few partitions.  Where neighbours are hardly nearer than
other vectors, most partitions are searched, and the recall still holds.

Defined results for odd input: rows without a usable vector take no part (see
:func:`cartwheel.llm.vector_blocks.usable_vectors`, also for repeated rows), nor do
vectors of zeros; ties go to the smaller id; tables of a few hundred rows have one
partition and are searched exactly; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.columns import top_k
from cartwheel.llm.common import stored, table
from cartwheel.llm.vector_blocks import (BLOCK_ROWS, Vectors, as_matrix, dealt, meet, scored,
                                         usable_vectors)

NEAREST = 5
# The index is fitted on at most so many vectors; one in eight of them only measures it.
SAMPLE = 4_608
PARTITIONS = 16
LEAST_SAMPLED = 64  # vectors of the sample in a partition
NEIGHBOURS = 10
RECALL = 0.97
# Scores this close to the last place are worked out again, in one order of additions.
_CLOSE = 1e-9


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def neighbours(queries: np.ndarray, rows: np.ndarray, k: int, same: bool = False) -> np.ndarray:
    """The places in ``rows`` of each query's ``k`` nearest; itself not counted if both are the ``same``."""
    found = []
    for start in range(0, len(queries), 512):
        scores = queries[start:start + 512] @ rows.T
        if same:
            scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
        found.append(np.argpartition(-scores, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def halves(edges: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
    """Cut a graph of ``n`` vertices into two equal sides with few edges between them."""
    ends = np.concatenate([edges, edges[:, ::-1]])
    degree = np.maximum(np.bincount(ends[:, 0], minlength=n), 1)
    place = rng.normal(size=n)
    for _ in range(50):  # smoothed along the edges, neighbours come to lie together
        place = (place + np.bincount(ends[:, 0], place[ends[:, 1]], n) / degree) / 2
        place = (place - place.mean()) / (place.std() or 1)
    side = np.zeros(n, bool)
    side[np.argsort(place, kind="stable")[n // 2:]] = True
    for _ in range(30):  # swap vertices that have more neighbours on the other side
        across = side[ends[:, 0]] != side[ends[:, 1]]
        gain = np.bincount(ends[:, 0], np.where(across, 1.0, -1.0), n)
        left, right = (np.flatnonzero(side == s) for s in (False, True))
        left, right = (x[np.argsort(-gain[x], kind="stable")][:n // 2] for x in (left, right))
        pairs = min(len(left), len(right))
        better = int((gain[left[:pairs]] + gain[right[:pairs]] > 0).sum())
        swapped = (better + 3) // 4  # not all at once, as swapped neighbours change each other's gain
        if not better:
            break
        side[left[:swapped]], side[right[:swapped]] = True, False
    return side


def balanced_partitions(near: np.ndarray, partitions: int, rng: np.random.Generator) -> np.ndarray:
    """The partition of each vertex of a neighbour graph, by repeated halving."""
    edges = np.column_stack([np.repeat(np.arange(len(near)), near.shape[1]), near.ravel()])
    part = np.zeros(len(near), np.int64)
    while partitions > 1:
        cut = part * 2
        for p in np.unique(part):
            own = np.flatnonzero(part == p)
            place = np.full(len(near), -1)
            place[own] = np.arange(len(own))
            inner = place[edges]
            cut[own] += halves(inner[(inner >= 0).all(axis=1)], len(own), rng)
        part, partitions = cut, partitions // 2
    return part


@dataclass
class Router:
    """A linear classifier of partitions and how much of its probability a query has to cover."""
    weights: np.ndarray
    cover: float

    @property
    def partitions(self) -> int:
        return self.weights.shape[1]

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        logits = np.column_stack([unit(vectors), np.ones(len(vectors))]) @ self.weights
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def own(self, vectors: np.ndarray) -> np.ndarray:
        """The partition that holds a vector."""
        return self.probabilities(vectors).argmax(axis=1)

    def before(self, vectors: np.ndarray) -> np.ndarray:
        """For each partition, the probability of all that are searched before it."""
        p = self.probabilities(vectors)
        order = np.argsort(-p, axis=1, kind="stable")
        ranked = np.take_along_axis(p, order, axis=1)
        before = np.empty_like(p)
        np.put_along_axis(before, order, np.cumsum(ranked, axis=1) - ranked, axis=1)
        return before

    def searched(self, vectors: np.ndarray) -> np.ndarray:
        """Whether each vector's neighbours are looked for in each partition."""
        return (self.before(vectors) <= self.cover) | (self.probabilities(vectors).argmax(
            axis=1)[:, None] == np.arange(self.partitions))


def fit_router(sample: np.ndarray) -> Router:
    """Partition the sample's neighbour graph and learn to route to its partitions."""
    rng = np.random.default_rng(1)
    kept = len(sample) // 8
    unseen, rows = unit(sample[:kept]), unit(sample[kept:])
    partitions = min(PARTITIONS, 2 ** (len(rows) // LEAST_SAMPLED).bit_length() // 2) or 1
    if partitions == 1:
        return Router(np.zeros((sample.shape[1] + 1, 1)), 1.0)
    near = neighbours(rows, rows, NEIGHBOURS, same=True)
    part = balanced_partitions(near, partitions, rng)
    # A vector's target: where it and its neighbours lie.
    target = np.eye(partitions)[np.column_stack([part, part[near]])].mean(axis=1)
    inputs = np.column_stack([rows, np.ones(len(rows))])
    router, speed = Router(np.zeros((inputs.shape[1], partitions)), 1.0), 0.0
    for _ in range(300):
        slope = inputs.T @ (router.probabilities(rows) - target) / len(rows) + 1e-4 * router.weights
        speed = 0.9 * speed - 4 * slope
        router.weights = router.weights + speed
    near = neighbours(unseen, rows, NEAREST)
    needed = np.take_along_axis(router.before(unseen), router.own(rows)[near], axis=1)
    router.cover = float(np.quantile(needed, RECALL))
    return router


def nearest_in_block(block: Vectors, queries: Vectors) -> Iterator[pa.RecordBatch]:
    """For each query, its nearest rows of the block by cosine."""
    lengths = np.sqrt((block.vectors * block.vectors).sum(axis=1))
    asked = np.sqrt((queries.vectors * queries.vectors).sum(axis=1))
    found = []
    scores = (queries.vectors @ block.vectors.T) / lengths / asked[:, None]
    for query, vector, length, near in zip(queries.ids, queries.vectors, asked, scores):
        near[block.ids == query] = -np.inf
        k = min(NEAREST, len(near))
        close = np.flatnonzero((near >= np.partition(near, len(near) - k)[len(near) - k] - _CLOSE)
                               & (near > -np.inf))
        exact = (block.vectors[close] * vector).sum(axis=1) / (lengths[close] * length)
        best = np.argsort(-exact, kind="stable")[:k]
        found.append((query, block.ids[close[best]], exact[best]))
    yield scored(["query_id", "vec_id", "score"], found)


def nearest_vectors(embeddings: DataFrame, queries: Column) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest other rows of each query, by cosine.

    ``embeddings`` has ``vec_id`` and ``embedding``; ``queries`` tells which of its rows
    are queries.
    """
    rows = stored(usable_vectors(embeddings).where(F.exists("embedding", lambda x: x != 0)), "nearest-vectors")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    router = fit_router(as_matrix(sample.column("embedding").combine_chunks())) if len(sample) else (
        Router(np.zeros((1, 1)), 1.0))

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = router.own(as_matrix(batch.column("embedding"))) if len(batch) else np.empty(0, np.int64)
            yield batch.append_column("part", pa.array(part, pa.int64()))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                query, part = np.nonzero(router.searched(as_matrix(batch.column("embedding"))))
                yield batch.take(pa.array(query)).append_column("part", pa.array(part, pa.int64()))

    schema = ", ".join(f"{c} {kind}" for c, kind in [*rows.dtypes, ("part", "bigint")])
    placed = stored(rows.mapInArrow(own, schema), "nearest-partitions")
    # A large partition is cut into several blocks.
    sizes = {r.part: -(-r["count"] // BLOCK_ROWS) for r in placed.groupBy("part").count().collect()}
    counts = [sizes.get(p, 1) for p in range(router.partitions)]
    cut = F.get(F.lit(counts), F.col("part").cast("int"))
    offset = F.get(F.lit([sum(counts[:p]) for p in range(len(counts))]), F.col("part").cast("int"))
    asking = rows.where(queries).mapInArrow(searched, schema).withColumn(
        "block", F.explode(F.sequence(offset, offset + cut - 1))).drop("part")
    found = meet(placed.withColumn("block", offset + dealt(cut)).drop("part"),
                 asking.withColumn("block", F.col("block").cast("bigint")), sum(counts),
                 nearest_in_block, "query_id bigint, vec_id bigint, score double")
    ranked = top_k(found, ["query_id"], [F.desc("score"), F.asc("vec_id")], NEAREST)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The nearest neighbours of every 50th vector among all vectors."""
    return nearest_vectors(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
