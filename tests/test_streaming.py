"""Streams that run again, or again after a lost commit, end with the batch result, nothing doubled."""

import os
import tempfile

from pyspark.sql import functions as F

from cartwheel.operators import graph, prepare, quality, recommend
from cartwheel.plans import batch, stored
from cartwheel.sources.tables import RawTables, SCHEMAS
from cartwheel.streaming import streams
from tests.oracle import assert_matches


def _split_root(spark, root, parts=3):
    """A copy of the raw tables with the streamed ones split over several files."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in SCHEMAS:
        df = spark.read.schema(SCHEMAS[name]).parquet(f"{root}/{name}.parquet")
        n = parts if name in ("order_products", "shop_events", "app_events", "site_visits", "rec_requests") else 1
        df.repartition(n).write.mode("overwrite").parquet(f"{out}/{name}.parquet")
    return out


def _forget_last_commit(commits):
    """As if the stream had stopped between a batch's output and its commit."""
    last = max((name for name in os.listdir(commits) if name.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(f"{commits}/{name}")
    return last


def test_event_counts_resume_without_double_counting(spark, roots):
    root = _split_root(spark, roots["sf0.001"])
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    streams.maintain_event_counts(spark, root, folder, max_files=1)
    _forget_last_commit(f"{folder}/checkpoints/event_counts/commits")
    table = streams.maintain_event_counts(spark, root, folder, max_files=1)
    assert_matches(table.read(), roots["sf0.001"], prepare.UNION_EVENT_COUNTS_SQL)


def test_purchase_counts_resume(spark, roots):
    root = _split_root(spark, roots["sf0.001"])
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    prior = prepare.prior_orders(RawTables(spark, root).customer_orders)
    streams.maintain_purchase_counts(spark, root, prior, folder, max_files=1)
    _forget_last_commit(f"{folder}/checkpoints/purchase_counts/commits")
    table = streams.maintain_purchase_counts(spark, root, prior, folder, max_files=1)
    assert_matches(table.read(), roots["sf0.001"], prepare.PURCHASE_COUNTS_SQL)


def test_interaction_edges_resume(spark, roots):
    root = _split_root(spark, roots["sf0.001"])
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = RawTables(spark, root)
    customers = graph.customer_vertices(batch.raw_purchase_edges(t))
    products = t.products.select("product_id")
    streams.maintain_interaction_edges(spark, root, customers, products, folder, max_files=1)
    _forget_last_commit(f"{folder}/checkpoints/interaction_edges/commits")
    table = streams.maintain_interaction_edges(spark, root, customers, products, folder, max_files=1)
    assert_matches(table.read(), roots["sf0.001"], graph.INTERACTION_EDGES_SQL)


def test_requests_answered_exactly_once(spark, roots):
    """Also when the stream stops after a batch's answers are written but before it is committed."""
    root = _split_root(spark, roots["sf0.001"])
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stored.build_graph(spark, root, f"{folder}/graph").collect()
    streams.store_served_lists(spark, f"{folder}/graph", RawTables(spark, root).products)
    streams.answer_stream(spark, root, f"{folder}/graph", folder, max_files=1)
    commits = f"{folder}/checkpoints/answers/commits"
    last = _forget_last_commit(commits)
    answers = streams.answer_stream(spark, root, f"{folder}/graph", folder, max_files=1)
    assert os.path.exists(f"{commits}/{last}")
    assert_matches(answers, roots["sf0.001"], recommend.ANSWER_REQUEST_LOG_SQL)


def test_reminders_after_a_lost_commit(spark, roots):
    """Visits arrive in random order, and one batch is logged twice."""
    root = _split_root(spark, roots["sf0.001"], parts=4)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = RawTables(spark, root)
    customers = graph.customer_vertices(batch.raw_purchase_edges(t))
    streams.maintain_cart_reminders(spark, root, customers, t.products, folder, max_files=1)
    _forget_last_commit(f"{folder}/checkpoints/reminders/commits")
    reminders = streams.maintain_cart_reminders(spark, root, customers, t.products, folder, max_files=1)
    assert assert_matches(reminders, roots["sf0.001"], streams.CART_REMINDERS_SQL) > 10


def test_quarantine_resume(spark, roots):
    root = _split_root(spark, roots["sf0.001"])
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = RawTables(spark, root)
    customers = graph.customer_vertices(batch.raw_purchase_edges(t))
    streams.quarantine_stream(spark, root, customers, t.products, folder, max_files=1)
    _forget_last_commit(f"{folder}/checkpoints/rejected_events/commits")
    rows = streams.quarantine_stream(spark, root, customers, t.products, folder, max_files=1)
    assert_matches(rows.select("source_index", "event_ts", "visitor_id", "event", "item_id",
                               "reason"), roots["sf0.001"], quality.REJECTED_EVENTS_SQL)
    assert rows.where(F.col("reason").isNull()).count() == 0


def test_compacted_event_counts_read_the_same(spark, roots):
    root = _split_root(spark, roots["sf0.001"], parts=4)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    streams.maintain_event_counts(spark, root, folder, max_files=1, compact_every=2)
    table = streams.maintain_event_counts(spark, root, folder, max_files=1, compact_every=2)
    assert any(name.startswith("through-")
               for name in streams._list_names(spark, f"{folder}/event_counts_snapshots"))
    assert_matches(table.read(), roots["sf0.001"], prepare.UNION_EVENT_COUNTS_SQL)
