"""The hand-made fixture against its known answers."""

import tempfile

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import batch
from tests.fixture import write_fixture


@pytest.fixture(scope="module")
def root(spark):
    return write_fixture(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_row_counts(spark, root):
    assert batch.order_lines(spark, root).count() == 18
    assert batch.purchase_counts(spark, root).count() == 14
    assert batch.purchase_edges(spark, root).count() == 13
    assert batch.union_event_counts(spark, root).count() == 9
    assert batch.jaccard_pairs(spark, root).count() == 18


def test_catalog(spark, root):
    assert rows(batch.category_vertices(spark, root), "category_id", "category_name") == [
        (1, "fruit"), (2, "dairy")]
    names = dict(rows(batch.product_vertices(spark, root), "product_id", "product_name"))
    assert names[11] == "Pear, green" and names[21] == 'Yogurt "Greek"'


def test_purchase_counts_are_exact(spark, root):
    edges = {(c, p): (t, r) for c, p, t, r in rows(batch.purchase_edges(spark, root), "customer_id",
                                                    "product_id", "total_order", "reorder_count")}
    assert edges[(2, 10)] == (3, 2)
    assert edges[(1, 10)] == (2, 1)
    assert 6 not in {c for c, _ in edges}


def test_landing_lists(spark, root):
    got = {}
    for c, rank, p, score in rows(batch.landing_lists(spark, root), "customer_id", "rank",
                                  "product_id", "score"):
        got.setdefault(c, []).append((p, score))
    assert got == {
        1: [(11, 4), (21, 4), (12, 2), (10, 1), (20, 1)],
        2: [(20, 4), (10, 1), (11, 1), (12, 1)],
        3: [(11, 4), (21, 4), (20, 2), (10, 1)],
        4: [(21, 5), (11, 3), (20, 3), (10, 2), (12, 1)],
        5: [(10, 3), (11, 1), (12, 1)],
    }


def test_similar_customers(spark, root):
    got = {}
    for c, rank, n, score in rows(batch.similar_customers(spark, root), "customer_id", "rank",
                                  "neighbor_id", "score"):
        got.setdefault(c, []).append((n, round(score, 6)))
    third, quarter = round(1 / 3, 6), 0.25
    assert got == {
        1: [(3, round(2 / 3, 6)), (4, third), (5, third)],
        2: [(4, round(2 / 3, 6)), (1, quarter), (5, quarter)],
        3: [(1, round(2 / 3, 6)), (4, quarter), (5, quarter)],
        4: [(2, round(2 / 3, 6)), (1, third), (3, quarter)],
        5: [(1, third), (2, quarter), (3, quarter)],
    }


def test_similarity_stats(spark, root):
    row = batch.similarity_stats(spark, root).first()
    assert (row.nodes, row.similarity_pairs) == (6, 15)
    assert row.min_score == pytest.approx(0.25)
    assert row.max_score == pytest.approx(2 / 3)
    assert row.mean_score == pytest.approx(0.383333, abs=1e-6)
    assert row.p75_score == pytest.approx(0.5)


def test_popularity(spark, root):
    assert rows(batch.product_popularity(spark, root), "product_id", "total_order") == [
        (10, 7), (11, 3), (12, 1), (20, 3), (21, 2), (22, 1)]


def test_interaction_edges_overwrite_and_nulls(spark, root):
    assert rows(batch.interaction_edges(spark, root), "customer_id", "product_id", "view_count",
                "atc_count", "trans_count") == [
        (1, 10, 1, 1, None), (2, 11, 1, None, None), (3, 12, None, None, 1), (3, 20, 1, None, None)]


def test_view_and_cart_lists(spark, root):
    def lists(df):
        out = {}
        for c, s, rank, p in rows(df, "customer_id", "seed_product_id", "rank", "product_id"):
            out.setdefault((c, s), []).append(p)
        return out

    assert lists(batch.recommend_view_all(spark, root)) == {
        (1, 10): [10, 11, 12], (2, 11): [11], (3, 12): [12], (3, 20): [20]}
    assert lists(batch.recommend_cart_all(spark, root)) == {
        (1, 10): [11, 12], (2, 11): [10], (3, 12): [10], (3, 20): [21]}


def test_request_log_and_unanswered(spark, root):
    answered = {r.request_id for r in batch.answer_request_log(spark, root)
                .select("request_id").distinct().collect()}
    assert answered == {1, 2, 3, 4, 5, 6, 7, 8, 9}
    reasons = dict(rows(batch.unanswered_requests(spark, root), "request_id", "reason"))
    assert reasons == {10: "closed_gate", 11: "unknown_customer", 12: "closed_gate",
                       13: "no_candidates", 14: "bad_page", 15: "no_seed"}


def test_quarantine_reasons(spark, root):
    reasons = rows(batch.quarantined_order_lines(spark, root).groupBy("reason").count(),
                   "reason", "count")
    assert reasons == [("not_prior", 1), ("unknown_order", 1), ("unknown_product", 1)]


def test_rejected_event_reasons(spark, root):
    reasons = rows(batch.rejected_event_rows(spark, root).groupBy("reason").count(),
                   "reason", "count")
    assert reasons == [("not_customer", 1), ("unknown_event", 1), ("unknown_product", 1)]


def test_catalog_has_no_issues(spark, root):
    assert batch.catalog_issues(spark, root).count() == 0
    assert batch.category_lookup(spark, root).where(F.col("category_id") == 2).first() \
        .category_name == "dairy"
