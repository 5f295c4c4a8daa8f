"""Every main query over empty raw tables: no rows, no failures."""

import tempfile

import pytest

from cartwheel.plans import batch, stored
from cartwheel.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def empty_root(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name", ["purchase_edges", "interaction_edges", "co_purchasers",
                                  "jaccard_pairs", "similar_customers", "landing_scores",
                                  "recommend_landing", "recommend_view", "recommend_cart",
                                  "answer_request_log", "unanswered_requests",
                                  "rejected_event_rows", "customer_communities",
                                  "category_top_products"])
def test_empty_tables_give_empty_results(spark, empty_root, name):
    assert getattr(batch, name)(spark, empty_root).count() == 0


def test_empty_similarity_summary(spark, empty_root):
    row = batch.similarity_stats(spark, empty_root).first()
    assert (row.nodes, row.similarity_pairs) == (0, 0)
    assert row.min_score is None and row.p75_score is None


def test_empty_graph_build(spark, empty_root):
    counts = {r.table_name: r.row_count for r in stored.build_graph(spark, empty_root).collect()}
    assert len(counts) == 7 and set(counts.values()) == {0}
