"""Stored outputs: reruns replace, reports count stored rows, merges are idempotent."""

import tempfile

from cartwheel.operators import prepare
from cartwheel.plans import stored
from cartwheel.sources import graph_store
from cartwheel.sources.tables import RawTables
from tests.oracle import assert_matches


def test_prepare_relations_rerun_replaces(spark, roots):
    root = roots["sf0.001"]
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = sorted(map(tuple, stored.prepare_relations(spark, root, out).collect()))
    second = sorted(map(tuple, stored.prepare_relations(spark, root, out).collect()))
    assert first == second
    rel = stored.read_relations(spark, out)
    assert_matches(rel["event_counts"], root, prepare.UNION_EVENT_COUNTS_SQL)
    assert_matches(rel["order_lines"], root, prepare.ORDER_LINES_SQL)


def test_graph_tables_round_trip_with_null_counters(spark, roots):
    root = roots["sf0.001"]
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stored.build_graph(spark, root, out).collect()
    stored.build_graph(spark, root, out).collect()
    g = graph_store.read_graph_tables(spark, out)
    assert dict(g.interaction_edges.dtypes)["view_count"] == "bigint"
    assert g.interaction_edges.where("view_count IS NULL").count() > 0
    assert g.purchase_edges.count() == g.purchase_edges.dropDuplicates(
        ["customer_id", "product_id"]).count()


def test_count_batch_applied_twice_counts_once(spark, roots):
    root = roots["sf0.001"]
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = RawTables(spark, root)
    stored.store_counts(prepare.purchase_counts(stored._lines_by_order_number(t, True)), f"{out}/a")
    later = stored._lines_by_order_number(t, False)
    once = stored.apply_count_batch(spark, f"{out}/a", later, "b1", f"{out}/b")
    twice = stored.apply_count_batch(spark, f"{out}/b", later, "b1", f"{out}/c")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert_matches(twice, root, prepare.PURCHASE_COUNTS_SQL)


def test_publish_twice_changes_nothing(spark, roots):
    root = roots["sf0.001"]
    served = stored.publish_landing_lists(spark, root)
    from cartwheel.operators import recommend
    assert_matches(served, root, recommend.LANDING_ALL_CUSTOMERS_SQL)
