"""Hard negatives for contrastive training, by a secondary sort.

An anchor's positives are its best rows of the same label.  Each positive opens a
window of scores somewhat below its own, and the best rows of other labels in that
window are its hard negatives: close enough to teach something, and too far to be
unlabelled positives.

The rows that matter for an anchor are put in falling order of their score by the
shuffle itself: their keys (anchor, falling score, id) are sorted within partitions
that are dealt by anchor.  One pass over the sorted rows opens windows at positives
and fills them with the negatives that follow, so an anchor's rows are never held
together.  Two passes over the vectors keep that shuffle small.  The first finds the
positives; the second returns from every block only the first few rows of each
window, of which the merged stream takes the best.

Defined results for odd input: rows without a label or a usable vector take no part
(see :func:`cartwheel.llm.vector_blocks.usable_vectors`, also for repeated rows);
ties go to the smaller id; an anchor without positives, or whose positives score
below 0, has no rows; scores are exact integers, cut to 64 bits; an empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import top_k
from cartwheel.llm.common import stored
from cartwheel.llm.vector_blocks import Vectors, block_count, dealt, meet, scored, usable_vectors

POSITIVES = 5
NEGATIVES = 3
# A negative scores at least and at most so many hundredths of its positive.
LOWEST, HIGHEST = 50, 95
# Components are compared as whole numbers of this fraction, so that scores are exact.
STEPS = 256
_LONGEST = 2 ** 63 - 1


def whole_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` and ``b`` in whole steps."""
    a, b = np.floor(a * STEPS), np.floor(b * STEPS)
    if np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2 ** 53:
        return (a @ b.T).astype(np.int64)  # exact, as doubles hold every sum
    a, b = (np.array([[int(x) for x in row] for row in m], object) for m in (a, b))
    return np.clip(a @ b.T, -_LONGEST, _LONGEST).astype(np.int64)


def first(scores: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` places ``among`` with the highest scores; ties go to the earlier place."""
    if len(among) > k:
        own = scores[among]
        among = among[own >= np.partition(own, len(own) - k)[len(own) - k]]
    return among[np.argsort(-scores[among], kind="stable")[:k]]


def best_positives(block: Vectors, anchors: Vectors) -> Iterator[pa.RecordBatch]:
    """For each anchor, its best rows of the same label in the block."""
    labels, found = block.more["label"].to_numpy(), []
    for anchor, label, scores in zip(anchors.ids, anchors.more["label"].to_numpy(),
                                     whole_scores(anchors.vectors, block.vectors)):
        best = first(scores, np.flatnonzero((labels == label) & (block.ids != anchor)), POSITIVES)
        found.append((anchor, block.ids[best], scores[best]))
    yield scored(["anchor_id", "vec_id", "score"], found)


def window(positive: int) -> tuple[int, int]:
    """The lowest and the highest score of a positive's negatives."""
    return -(-LOWEST * positive // 100), HIGHEST * positive // 100


def best_negatives(block: Vectors, anchors: Vectors) -> Iterator[pa.RecordBatch]:
    """For each anchor, the rows of other labels that are among the first of a window in the block."""
    labels, found = block.more["label"].to_numpy(), []
    for anchor, label, positives, scores in zip(
            anchors.ids, anchors.more["label"].to_numpy(), anchors.more["positives"].to_pylist(),
            whole_scores(anchors.vectors, block.vectors)):
        other = labels != label
        best = np.unique(np.concatenate([
            first(scores, np.flatnonzero(other & (scores >= low) & (scores <= high)), NEGATIVES)
            for low, high in map(window, set(positives))]))
        found.append((anchor, block.ids[best], scores[best]))
    yield scored(["anchor_id", "vec_id", "score"], found)


def fill_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Negatives of every positive, from rows in the order of their keys.

    A positive comes before the negatives of an equal score, which only match at 0.
    """
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    last, opened = None, []
    for batch in batches:
        rows = []
        for anchor, falling, negative, vec_id in zip(*(x.to_pylist() for x in batch.column("key").flatten())):
            if anchor != last:
                last, opened = anchor, []
            score = -falling
            if not negative:
                opened.append([vec_id, score, *window(score), 0])
                continue
            for place in opened:
                positive, positive_score, low, high, taken = place
                if low <= score <= high and taken < NEGATIVES:
                    place[-1] += 1
                    rows.append((anchor, positive, taken + 1, vec_id, positive_score, score))
        columns = zip(*rows) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, pa.int32() if c == "rank" else pa.int64()) for c, x in zip(names, columns)], names)


def hard_negatives(embeddings: DataFrame, anchors: Column) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``; ``anchors`` tells which
    of its rows are anchors.
    """
    rows = stored(usable_vectors(embeddings, "label"), "negatives-vectors")
    blocks = block_count(rows.count())
    dealt_rows = rows.withColumn("block", dealt(blocks))
    asking = rows.where(anchors).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    pairs = "anchor_id bigint, vec_id bigint, score bigint"
    positives = stored(top_k(
        meet(dealt_rows, asking, blocks, best_positives, pairs), ["anchor_id"],
        [F.desc("score"), F.asc("vec_id")], POSITIVES).drop("rank"), "negatives-positives")
    windows = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list("score").alias("positives"))
    negatives = meet(dealt_rows.withColumn("positives", F.lit(None).cast("array<bigint>")),
                     asking.join(windows, "vec_id"), blocks, best_negatives, pairs)
    sides = [df.select(F.struct("anchor_id", (-F.col("score")).alias("falling"),
                                F.lit(negative).alias("negative"), "vec_id").alias("key"))
             for df, negative in ((positives, False), (negatives, True))]
    return (sides[0].unionByName(sides[1]).repartition("key.anchor_id").sortWithinPartitions("key")
            .mapInArrow(fill_windows, "anchor_id bigint, positive_id bigint, rank int, "
                                      "negative_id bigint, positive_score bigint, negative_score bigint"))
