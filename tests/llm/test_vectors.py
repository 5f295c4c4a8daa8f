"""Hard negatives and nearest neighbours against plain versions on made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import vector_blocks
from cartwheel.llm.hard_negatives import hard_negatives, whole_scores
from cartwheel.llm.nearest_vectors import balanced_partitions, nearest_vectors, neighbours, unit

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, block int"


def table(spark, vectors, labels=None, first=0):
    """Rows with extra columns whose names the operators use themselves."""
    labels = labels or [0] * len(vectors)
    return spark.createDataFrame([
        (first + i, None if v is None else [None if x is None else float(x) for x in v], label, "extra", 1)
        for i, (v, label) in enumerate(zip(vectors, labels))], SCHEMA)


def odd_vectors(n: int, clusters: int = 0) -> list:
    """Vectors with copies, ties and values that cannot be compared."""
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(n, 8)) / 3
    if clusters:
        vectors = vectors / 4 + rng.normal(size=(clusters, 8))[rng.integers(0, clusters, n)]
    vectors = vectors.astype(np.float32).tolist()
    vectors[60:100] = [vectors[50]] * 40
    vectors[3:8] = [None, [], [math.nan] * 8, [1.0] * 7 + [math.inf], [1.0, None] * 4]
    vectors[8], vectors[9] = [0.0] * 8, [1.0] * 3
    return vectors


def usable(vectors) -> dict[int, np.ndarray]:
    return {i: np.array(v, np.float64) for i, v in enumerate(vectors)
            if v is not None and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)}


@pytest.mark.parametrize("block_rows", [vector_blocks.BLOCK_ROWS, 7])
def test_hard_negatives_are_those_of_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", block_rows)
    vectors = odd_vectors(300)
    labels = [None if i % 41 == 0 else i % 3 for i in range(300)]
    whole = {i: [math.floor(256 * x) for x in v] for i, v in usable(vectors).items() if labels[i] is not None}
    expected = []
    for anchor in whole:
        if anchor % 10:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(whole[anchor], whole[i])), i) for i in whole if i != anchor)
        for falling, positive in [(s, i) for s, i in ranked if labels[i] == labels[anchor]][:5]:
            near = [(s, i) for s, i in ranked if labels[i] != labels[anchor]
                    and 50 * -falling <= 100 * -s <= 95 * -falling][:3]
            expected += [(anchor, positive, rank, i, -falling, -s) for rank, (s, i) in enumerate(near, 1)]
    given = table(spark, vectors, labels)
    found = hard_negatives(given.unionByName(given.where("vec_id % 5 = 0")), F.col("vec_id") % 10 == 0)
    assert len(expected) > 100
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_scores_beyond_doubles_stay_exact():
    a, b = np.array([[3e6, 1.0]]), np.array([[3e6, 1.0], [1e300, 0.0]])
    assert whole_scores(a, b).tolist() == [[(256 * 3_000_000) ** 2 + 256 ** 2, 2 ** 63 - 1]]


def plain_nearest(vectors: dict[int, np.ndarray], query: int) -> list[tuple[float, int]]:
    own = vectors[query]
    return sorted((-float((own * v).sum()) / math.sqrt((own * own).sum()) / math.sqrt((v * v).sum()), i)
                  for i, v in vectors.items() if i != query)[:5]


@pytest.mark.parametrize("n, clusters", [(100, 0), (3_000, 0), (3_000, 40)])
def test_most_neighbours_are_found_and_scored_exactly(spark, monkeypatch, n, clusters):
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", 500)
    vectors = odd_vectors(n, clusters)
    plain = {i: v for i, v in usable(vectors).items() if v.any()}
    rows = nearest_vectors(table(spark, vectors), F.col("vec_id") % 20 == 0).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    met = wanted = 0
    for query in (i for i in plain if i % 20 == 0):
        best = plain_nearest(plain, query)
        assert len(found[query]) == 5
        assert found[query] == sorted(found[query], key=lambda x: (-x[1], x[0]))
        for vec_id, score in found[query]:
            a, b = plain[query], plain[vec_id]
            assert score == pytest.approx(float(a @ b) / math.sqrt(a @ a) / math.sqrt(b @ b), abs=1e-12)
        met += len({i for _, i in best} & {i for i, _ in found[query]})
        wanted += 5
    assert met >= (wanted if n == 100 else 0.9 * wanted)
    if clusters == 0:  # copies of one vector tie, and the smallest ids win
        assert [i for i, _ in found[60]] == [50, 61, 62, 63, 64]


def test_partitions_are_balanced_and_keep_clusters_together():
    rng = np.random.default_rng(3)
    cluster = np.arange(800) % 8
    vectors = unit(rng.normal(size=(8, 16))[cluster] + rng.normal(size=(800, 16)) / 10)
    near = neighbours(vectors, vectors, 10, same=True)
    part = balanced_partitions(near, 8, rng)
    assert np.bincount(part).tolist() == [100] * 8
    assert (part[near] == part[:, None]).mean() > 0.9


def test_few_vectors_and_none(spark):
    two = table(spark, [[1, 0], [1, 1]], [0, 1])
    assert [tuple(r)[:3] for r in nearest_vectors(two, F.col("vec_id") == 0).collect()] == [(0, 1, 1)]
    assert hard_negatives(two, F.col("vec_id") == 0).count() == 0
    assert nearest_vectors(two.limit(0), F.col("vec_id") == 0).count() == 0
    assert hard_negatives(two.limit(0), F.col("vec_id") == 0).count() == 0
