"""Pairs of customers who share products, compared block by block.

Where most baskets share something, nearly all customers meet, and a row per pair that
meets is far more than any list of purchases.  Here customers are dealt into blocks, and
a task compares the baskets of two blocks.  It adds up what they share in a small matrix
and returns only pairs that reach the cutoff or, if asked, can be among the best of a
customer.  Baskets are copied once per block, pairs are not shuffled.

Baskets travel as a row each.  A task holds those of one block and a few rows of the
other, so its memory does not grow with the number of customers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A block holds about so many customers and purchases.
BLOCK_CUSTOMERS = 32_768
BLOCK_PURCHASES = 2_000_000
LEAST_BLOCKS = 4
# A held block is compared with at most so many customers at a time.
SLICE_CUSTOMERS = 8_192
# Pairs that are counted at a time.
CELLS = 2_000_000


class Block:
    """The baskets of some customers: a matrix for popular products, a list for the others.

    ``weighted`` baskets also have the weights of their purchases, in the same form.
    """

    def __init__(self, baskets: pa.RecordBatch, popular: int, weighted: bool = False):
        self.ids = baskets.column("customer_id").to_numpy()
        held, others = baskets.column("popular"), baskets.column("others")
        n_held, n_others = (x.value_lengths().to_numpy() for x in (held, others))
        rows = np.arange(len(self.ids))
        self.sizes = n_held + n_others
        self.popular = np.zeros((len(rows), popular), np.float32)
        self.popular[np.repeat(rows, n_held), held.flatten().to_numpy()] = 1
        self.owners, self.products = np.repeat(rows, n_others), others.flatten().to_numpy()
        # What is added up for each customer that buys the same.
        self.matrices, self.weights = [self.popular], [None]
        if weighted:
            of_popular, of_others = (baskets.column(f"{x}_weights").flatten().to_numpy() for x in ("popular", "others"))
            self.matrices.append(np.zeros(self.popular.shape))
            self.matrices[1][np.repeat(rows, n_held), held.flatten().to_numpy()] = of_popular
            self.weights.append(of_others)

    @cached_property
    def different(self) -> tuple[np.ndarray, np.ndarray]:
        """The different products that are not popular, and the place of each purchase's product among them."""
        return np.unique(self.products, return_inverse=True)


def _shared(left: Block, right: Block) -> Iterator[tuple[int, list[np.ndarray]]]:
    """How many products each customer of ``left`` shares with each of ``right``, a few rows at a time.

    If ``right`` is weighted, the summed weights of its purchases of these products come second.
    """
    width = len(right.ids)
    order = np.argsort(right.products, kind="stable")
    products, buyers = right.products[order], right.owners[order]
    weights = [None if x is None else x[order] for x in right.weights]
    different, place = left.different
    first = np.searchsorted(products, different)
    found = (np.searchsorted(products, different, "right") - first)[place]
    first = first[place]
    _, own, same = np.intersect1d(left.ids, right.ids, return_indices=True)
    step = max(1, CELLS // width)
    for start in range(0, len(left.ids), step):
        sums = [left.popular[start:start + step] @ x.T for x in right.matrices]
        at, end = np.searchsorted(left.owners, (start, start + step))
        while at < end:
            ends = np.cumsum(found[at:end])
            until = at + max(1, int(np.searchsorted(ends, CELLS)))
            n = found[at:until]
            buyer = np.arange(n.sum()) + np.repeat(first[at:until] - np.cumsum(n) + n, n)
            cells = np.repeat((left.owners[at:until] - start) * width, n) + buyers[buyer]
            for total, values in zip(sums, weights):
                total += np.bincount(cells, None if values is None else values[buyer],
                                     total.size).reshape(total.shape)
            at = until
        here = (own >= start) & (own < start + step)
        for total in sums:
            total[own[here] - start, same[here]] = 0  # customers are not their own neighbours
        yield start, sums


def _least_of_best(values: np.ndarray, best: int) -> np.ndarray:
    """A value that at least ``best`` of each row reach: so many parts of it have one that does."""
    return np.min([x.max(axis=1) for x in np.array_split(values, best, axis=1)], axis=0)


def _best_of_rows(row: np.ndarray, values: np.ndarray, ids: np.ndarray, best: int) -> np.ndarray:
    """Where the ``best`` highest values of each row are, ties to smaller ids."""
    order = np.lexsort((ids, -values, row))
    row = row[order]
    return order[np.arange(len(order)) - np.searchsorted(row, row) < best]


def _close(left: Block, right: Block, cutoff: float, best: int | None) -> Iterator[list[np.ndarray]]:
    for start, (shared,) in _shared(left, right):
        sizes = left.sizes[start:start + len(shared)]
        scores = shared / ((sizes[:, None] + right.sizes).astype(np.float32) - shared)
        least = np.full(len(shared), cutoff, np.float32)
        if best is not None and len(right.ids) >= best:
            least = np.maximum(least, _least_of_best(scores, best))
        row, column = np.nonzero(scores >= least[:, None] * np.float32(1 - 1e-5))
        both = shared[row, column].astype(np.float64)
        score = both / (sizes[row] + right.sizes[column] - both)
        kept = np.flatnonzero(score >= cutoff)
        if best is not None:
            kept = kept[_best_of_rows(row[kept], score[kept], right.ids[column[kept]], best)]
        yield [left.ids[start + row[kept]], right.ids[column[kept]], score[kept]]


def _meeting(left: Block, right: Block, best: int | None) -> Iterator[list[np.ndarray]]:
    for start, (shared, weight) in _shared(left, right):
        met = shared > 0
        if best is not None and len(right.ids) >= best:
            met &= weight >= _least_of_best(weight, best)[:, None]
        row, column = np.nonzero(met)
        if best is not None:
            kept = _best_of_rows(row, weight[row, column], right.ids[column], best)
            row, column = row[kept], column[kept]
        yield [left.ids[start + row], right.ids[column],
               *[np.rint(x[row, column]).astype(np.int64) for x in (shared, weight)]]


def _blocks(baskets: DataFrame) -> int:
    size = baskets.agg(F.count("*").alias("customers"), F.coalesce(
        F.sum(F.size("popular") + F.size("others")), F.lit(0)).alias("purchases")).first()
    return max(LEAST_BLOCKS, ceil(size.customers / BLOCK_CUSTOMERS), ceil(size.purchases / BLOCK_PURCHASES))


def _compared(baskets: DataFrame, customers: DataFrame | None, popular: int, weighted: bool,
              compare: Callable[[Block, Block], Iterator[list[np.ndarray]]], schema: str) -> DataFrame:
    """What ``compare`` finds in every two blocks of baskets, the first of ``customers`` only.

    With ``weighted``, the second block has weights.
    """
    compared = baskets if customers is None else baskets.join(
        customers.select("customer_id").distinct(), "customer_id", "left_semi")
    rights = _blocks(baskets)
    lefts = rights if customers is None else _blocks(compared)

    def dealt(some: DataFrame, blocks: int, others: int) -> DataFrame:
        return some.select(F.pmod(F.xxhash64("customer_id"), F.lit(blocks)).cast("int").alias("own"), F.explode(
            F.sequence(F.lit(0), F.lit(others - 1))).alias("other"), *baskets.columns)

    # Rows of a task have its number twice, plus one in the second block.
    task = F.col("own") * rights + F.col("other"), F.col("other") * rights + F.col("own")
    rows = [dealt(some, *sizes).select((2 * number + second).alias("place"), *baskets.columns)
            for second, (some, sizes, number) in enumerate(
                zip((compared, baskets), ((lefts, rights), (rights, lefts)), task))]
    names = [x.split()[0] for x in schema.split(", ")]

    def compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, left, left_place = [], None, None
        for batch in batches:
            places = batch.column("place").to_numpy()
            starts = np.flatnonzero(np.diff(places, prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(places)]):
                place = int(places[start])
                if place % 2 == 0:
                    if place != left_place:
                        held, left, left_place = [], None, place
                    held.append(batch.slice(start, end - start))
                elif place - 1 == left_place:
                    if left is None:
                        left, held = Block(pa.concat_batches(held), popular), []
                    for first in range(start, end, SLICE_CUSTOMERS):
                        right = Block(batch.slice(first, min(SLICE_CUSTOMERS, end - first)), popular, weighted)
                        for columns in compare(left, right):
                            yield pa.RecordBatch.from_arrays(columns, names)

    return (rows[0].unionByName(rows[1]).repartitionById(lefts * rights, F.floor(F.col("place") / 2).cast("int"))
            .sortWithinPartitions("place").mapInArrow(compare_all, schema))


def close_baskets(baskets: DataFrame, cutoff: float, popular: int, customers: DataFrame | None = None,
                  best: int | None = None) -> DataFrame:
    """(customer_id, neighbor_id, score) of all pairs with a Jaccard similarity of at least ``cutoff``, both ways.

    ``baskets`` has a row per ``customer_id`` with the numbers, below ``popular``, of the ``popular``
    products in the basket and the ids of the ``others``.  ``customers`` limits the first column.  With
    ``best``, pairs that cannot be among so many best of their first customer may be left out.
    """
    return _compared(baskets, customers, popular, False, lambda left, right: _close(left, right, cutoff, best),
                     "customer_id bigint, neighbor_id bigint, score double")


def meeting_baskets(baskets: DataFrame, popular: int, customers: DataFrame | None = None,
                    best: int | None = None) -> DataFrame:
    """(customer_id, neighbor_id, shared_products, weight) of all pairs that share a product, both ways.

    ``weight`` sums the neighbour's weights of the shared products, which are above 0.  ``baskets``
    are those of :func:`close_baskets` with the lists ``popular_weights`` and ``others_weights``.
    With ``best``, pairs of a lower weight than so many others of their first customer may be left out.
    """
    return _compared(baskets, customers, popular, True, lambda left, right: _meeting(left, right, best),
                     "customer_id bigint, neighbor_id bigint, shared_products bigint, weight bigint")
