"""Jobs that store their results: relations, graph tables and served lists.

Each job takes ``(spark, root)`` plus an optional ``out`` folder; without one it
writes below a fresh run folder in the shared ``spark.checkpoint.dir``.  Writes
use Spark's overwrite commit, so a rerun or a restart after a failure replaces
the output instead of adding to it, and every returned report is counted from
the stored files.  Updates (upserts, merges, refreshes) always write a new
table rather than overwriting one the same plan reads.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.columns import CP
from cartwheel.operators import catalog, graph, prepare, recommend, similarity
from cartwheel.operators.graph import Graph
from cartwheel.plans import batch
from cartwheel.session import cut_lineage, new_run_dir
from cartwheel.sources import csv, graph_store
from cartwheel.sources.tables import RawTables

RELATIONS = ("order_lines", "purchase_counts", "event_counts")


def _out(spark: SparkSession, out: str | None, job: str) -> str:
    return out or new_run_dir(spark, job)


def relation_row_counts(spark: SparkSession, out: str, names=RELATIONS) -> DataFrame:
    counts = [csv.scan_relation_parts(spark, f"{out}/{n}", csv.RELATION_SCHEMAS[n])
              .agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    return reduce(DataFrame.unionByName, counts)


def store_relations(t: RawTables, out: str) -> DataFrame:
    """Compute and store the three relations as headerless CSV folders under ``out``."""
    def store(name: str, df: DataFrame) -> DataFrame:
        schema = csv.RELATION_SCHEMAS[name]
        csv.write_relation_csv(df.select(*schema.fieldNames()), f"{out}/{name}")
        return csv.scan_relation_parts(t.spark, f"{out}/{name}", schema)

    lines = store("order_lines", batch.raw_order_lines(t))
    store("purchase_counts", prepare.purchase_counts(lines))
    store("event_counts", batch.raw_event_counts(t))
    return relation_row_counts(t.spark, out)


def prepare_relations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raw logs to the order-line, purchase-count and event-count relation folders."""
    return store_relations(RawTables(spark, root), _out(spark, out, "prepare_relations"))


def read_relations(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {n: csv.scan_relation_parts(spark, f"{folder}/{n}", csv.RELATION_SCHEMAS[n])
            for n in RELATIONS}


def store_graph(g: Graph, out: str) -> DataFrame:
    return graph_store.write_graph_tables(g, out)


def build_and_store_graph(products: DataFrame, aisles: DataFrame, counts: DataFrame,
                          event_counts: DataFrame, out: str) -> DataFrame:
    """Build the graph table by table, storing each under ``out``; report stored rows.

    Each stage reads the stored tables of the stages before it.  A failure
    raises before the report exists, so a partial graph is never reported.
    """
    store = graph_store.storing(out)
    catalog_tables = graph.load_catalog(products, aisles)
    names = ["product_vertices", "category_vertices", "product_categories"]
    # The catalog tables are independent: store them as concurrent Spark jobs.
    with ThreadPoolExecutor(len(names)) as pool:
        stored_catalog = dict(zip(names, pool.map(
            lambda name: store(name, getattr(catalog_tables, name)), names)))

    def step(name: str, df: DataFrame) -> DataFrame:
        return stored_catalog[name] if name in stored_catalog else store(name, df)

    graph.build_graph(products, aisles, counts, event_counts, materialize=step).resolve()
    return graph_store.row_counts(products.sparkSession, out, Graph.table_names())


def _raw_graph_to(spark: SparkSession, root: str, out: str) -> DataFrame:
    t = RawTables(spark, root)
    return build_and_store_graph(t.products, t.aisles, batch.raw_purchase_counts(t),
                                 batch.raw_event_counts(t), out)


def build_graph(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the seven graph tables from the raw logs and store them."""
    return _raw_graph_to(spark, root, _out(spark, out, "build_graph"))


def write_graph_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store every graph table as a Parquet folder and report rows read back."""
    return _raw_graph_to(spark, root, _out(spark, out, "write_graph_tables"))


def graph_from_relations(spark: SparkSession, relations: str, products: DataFrame,
                         aisles: DataFrame, out: str) -> DataFrame:
    """Build and store the graph from stored purchase-count and event-count folders."""
    rel = read_relations(spark, relations)
    return build_and_store_graph(products, aisles, rel["purchase_counts"], rel["event_counts"],
                                 out)


def load_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the catalog stage: product vertices, category vertices and category edges."""
    t = RawTables(spark, root)
    cat = graph.load_catalog(t.products, t.aisles)
    folder = _out(spark, out, "load_catalog")
    names = ["product_vertices", "category_vertices", "product_categories"]
    for name in names:
        graph_store.write_table(getattr(cat, name), folder, name)
    return graph_store.row_counts(spark, folder, names)


def load_purchase_relation(spark: SparkSession, counts_folder: str, products: DataFrame,
                           out: str) -> DataFrame:
    """Store purchase edges and customer vertices from a stored purchase-count folder."""
    counts = csv.scan_relation_parts(spark, counts_folder, csv.RELATION_SCHEMAS["purchase_counts"])
    edges = cut_lineage(graph.purchase_edges(counts, products))
    graph_store.write_table(edges, out, "purchase_edges")
    graph_store.write_table(graph.customer_vertices(edges), out, "customer_vertices")
    return graph_store.row_counts(spark, out, ["purchase_edges", "customer_vertices"])


def load_interaction_relation(spark: SparkSession, events_folder: str, customers: DataFrame,
                              products: DataFrame, out: str) -> DataFrame:
    """Store interaction edges from a stored event-count folder.

    Counts are read with their fixed schema; known types of existing customers
    and products become counters, a later source replacing an earlier one.
    Loading the same folder again stores the same table.
    """
    counts = csv.scan_relation_parts(spark, events_folder, csv.RELATION_SCHEMAS["event_counts"])
    valid = graph.valid_interactions(prepare.known_events(counts), customers, products)
    graph_store.write_table(graph.interaction_edges(valid), out, "interaction_edges")
    return graph_store.row_counts(spark, out, ["interaction_edges"])


def _store_and_read(df: DataFrame, folder: str, name: str) -> DataFrame:
    graph_store.write_table(df, folder, name)
    return graph_store.read_table(df.sparkSession, folder, name)


def landing_all_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the top-10 landing list of every customer with a purchase edge."""
    folder = _out(spark, out, "landing_all_customers")
    return _store_and_read(batch.landing_lists(spark, root), folder, "landing_lists")


def seed_lists(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the view and cart list of every seed product, for serving any request table."""
    t = RawTables(spark, root)
    g = batch.raw_graph(t)
    lists = recommend.served_seed_lists(g, batch.raw_popularity(t, g))
    return _store_and_read(lists, _out(spark, out, "seed_lists"), "seed_lists")


def answer_from_csv(tables: csv.CsvTables, requests: DataFrame, out: str) -> DataFrame:
    """Prepare the relations, build the graph and answer ``requests``, all from CSV logs.

    The relations and the graph are stored under ``out``; each step reads what the
    one before it stored.
    """
    spark = tables.spark
    products, aisles = cut_lineage(tables.products), cut_lineage(tables.aisles)
    store_relations(tables, f"{out}/relations")
    graph_from_relations(spark, f"{out}/relations", products, aisles, f"{out}/graph")
    g = graph_store.read_graph_tables(spark, f"{out}/graph")
    popularity = recommend.product_popularity(products, g.purchase_edges)
    return recommend.answer_request_log(requests, g, popularity)


def quarantine_order_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store every order line that reaches no purchase edge, with its reason."""
    folder = _out(spark, out, "quarantine_order_lines")
    return _store_and_read(batch.quarantined_order_lines(spark, root), folder,
                           "quarantined_order_lines")


def rejected_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store every raw event row that reaches no interaction edge, with its reason."""
    folder = _out(spark, out, "rejected_events")
    return _store_and_read(batch.rejected_event_rows(spark, root), folder, "rejected_events")


def similarity_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Recompute and store the similarity edges; return their summary statistics."""
    folder = _out(spark, out, "similarity_refresh")
    t = RawTables(spark, root)
    edges = batch.stored_purchase_edges(t)
    pairs = similarity.jaccard_pairs(edges, 0.1, best=3)
    stored = _store_and_read(similarity.similar_customers(pairs, 3), folder, "similar_customers")
    return similarity.similarity_stats(graph.customer_vertices(edges), stored)


def upsert_interactions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge app-event counters into stored web-event interaction edges, as a new table.

    The stored edges come from ``shop_events`` alone and the incoming ones from
    ``app_events`` alone, over the same customers and catalog.  The merge is
    written to a new folder; merging the same incoming edges into it again
    yields the same rows.
    """
    t = RawTables(spark, root)
    folder = _out(spark, out, "upsert_interactions")
    customers = graph.customer_vertices(batch.stored_purchase_edges(t))

    def edges_of(events: DataFrame) -> DataFrame:
        counts = prepare.union_event_counts([events])
        return graph.interaction_edges(
            graph.valid_interactions(prepare.known_events(counts), customers, t.products))

    existing = _store_and_read(edges_of(t.shop_events), folder, "interaction_edges_v0")
    incoming = _store_and_read(edges_of(t.app_events), folder, "incoming_edges")
    return _store_and_read(graph.upsert_interactions(existing, incoming), folder,
                           "interaction_edges_v1")


# Merging batches of order lines into stored purchase counts.

_LEDGER = "applied_batches"


def merge_counts(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Stored purchase counts plus the counts of a batch of order lines."""
    batch_counts = prepare.purchase_counts(lines).select(
        *CP, F.col("total_order").alias("batch_total"),
        F.col("reorder_count").alias("batch_reorders"))
    merged = stored.join(batch_counts, CP, "full_outer")
    return merged.select(
        *CP,
        (F.coalesce("total_order", F.lit(0)) + F.coalesce("batch_total", F.lit(0)))
        .cast("long").alias("total_order"),
        (F.coalesce("reorder_count", F.lit(0)) + F.coalesce("batch_reorders", F.lit(0)))
        .cast("long").alias("reorder_count"))


def apply_count_batch(spark: SparkSession, current: str, lines: DataFrame, batch_id: str,
                      target: str) -> DataFrame:
    """Merge one batch into the counts stored at ``current``, writing ``target``.

    The stored folder carries a ledger of applied batch ids; a batch already in
    it is not counted again, so retries and duplicate deliveries are harmless.
    """
    stored = graph_store.read_table(spark, current, "purchase_counts")
    ledger = graph_store.read_table(spark, current, _LEDGER)
    seen = ledger.where(F.col("batch_id") == F.lit(batch_id)).limit(1).count() > 0
    merged = stored if seen else merge_counts(stored, lines)
    new_ledger = ledger if seen else ledger.unionByName(
        spark.range(1).select(F.lit(batch_id).alias("batch_id")))
    graph_store.write_table(merged, target, "purchase_counts")
    graph_store.write_table(new_ledger, target, _LEDGER)
    return graph_store.read_table(spark, target, "purchase_counts")


def _lines_by_order_number(t: RawTables, early: bool, cutoff: int = 10) -> DataFrame:
    number = F.col("order_number")
    orders = t.customer_orders.where(number <= cutoff if early else number > cutoff)
    return prepare.order_lines(prepare.prior_orders(orders), prepare.order_items(t.order_products))


def store_counts(counts: DataFrame, folder: str) -> None:
    spark = counts.sparkSession
    graph_store.write_table(counts, folder, "purchase_counts")
    graph_store.write_table(spark.range(0).select(F.lit("").alias("batch_id")), folder, _LEDGER)


def merge_purchase_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge later orders' lines into stored counts of earlier ones, twice, idempotently.

    Stored: counts over orders numbered up to 10.  Batch: lines of later
    orders.  The batch is applied and then delivered again; the second
    application is recognised and changes nothing.
    """
    t = RawTables(spark, root)
    folder = _out(spark, out, "merge_purchase_counts")
    store_counts(prepare.purchase_counts(_lines_by_order_number(t, True)), f"{folder}/v0")
    later = _lines_by_order_number(t, False)
    apply_count_batch(spark, f"{folder}/v0", later, "orders-after-10", f"{folder}/v1")
    return apply_count_batch(spark, f"{folder}/v1", later, "orders-after-10", f"{folder}/v2")


# Serving landing lists.


def publish_lists(served: DataFrame, fresh: DataFrame) -> DataFrame:
    """The served table after replacing each changed customer's whole list.

    Customers whose list is unchanged keep their stored rows; changed and new
    customers get their fresh list; customers without a fresh list are
    removed.  Publishing the same lists twice gives the same table.
    """
    def signature(df: DataFrame) -> DataFrame:
        row = F.struct("rank", "product_id", "product_name", "score")
        return df.groupBy("customer_id").agg(F.sort_array(F.collect_list(row)).alias("sig"))

    old_sig = signature(served).withColumnRenamed("sig", "old_sig")
    new_sig = signature(fresh).withColumnRenamed("sig", "new_sig")
    unchanged = old_sig.join(new_sig, "customer_id").where(
        F.col("old_sig") == F.col("new_sig")).select("customer_id")
    kept = served.join(unchanged, "customer_id", "left_semi")
    replaced = fresh.join(unchanged, "customer_id", "left_anti")
    return kept.unionByName(replaced)


def publish_landing_lists(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish fresh landing lists over a served table built from earlier orders.

    The served table starts as the landing lists of orders numbered up to 10;
    the fresh lists use all orders.  Each publish writes a new version.
    """
    t = RawTables(spark, root)
    folder = _out(spark, out, "publish_landing_lists")
    vertices = catalog.product_vertices(t.products)
    early_edges = cut_lineage(graph.purchase_edges(
        prepare.purchase_counts(_lines_by_order_number(t, True)), t.products))
    served = _store_and_read(recommend.recommend_landing(early_edges, vertices), folder,
                             "served_v0")
    fresh = _store_and_read(batch.landing_lists(spark, root), folder, "fresh_lists")
    published = _store_and_read(publish_lists(served, fresh), folder, "served_v1")
    return _store_and_read(publish_lists(published, fresh), folder, "served_v2")


# Refreshing a stored graph with newer orders.


def refresh_graph(spark: SparkSession, base: str, later_lines: DataFrame,
                  event_counts: DataFrame, products: DataFrame, out: str) -> DataFrame:
    """Bring the graph stored at ``base`` up to date with a batch of order lines.

    The batch is merged into the stored purchase edges; customer vertices gain
    the new buyers; interaction edges gain the new vertices' events; and
    similarity lists are recomputed only for customers who share a product with
    a customer whose basket gained a product (everyone else's pairs, and so their
    lists, are unchanged).
    """
    old = graph_store.read_graph_tables(spark, base)
    later_lines = later_lines.join(products.select("product_id"), "product_id", "left_semi")
    edges = cut_lineage(merge_counts(old.purchase_edges, later_lines))
    customers = graph.customer_vertices(edges)
    new_customers = customers.join(old.customer_vertices, "customer_id", "left_anti")
    new_valid = graph.valid_interactions(prepare.known_events(event_counts), new_customers,
                                         products)
    interactions = old.interaction_edges.unionByName(graph.interaction_edges(new_valid))

    changed = edges.join(old.purchase_edges, CP, "left_anti").select("customer_id").distinct()
    touched_products = edges.join(changed, "customer_id", "left_semi").select("product_id") \
        .distinct()
    affected = cut_lineage(edges.join(touched_products, "product_id", "left_semi")
                           .select("customer_id").distinct())
    recomputed = similarity.similar_customers(
        similarity.jaccard_pairs(edges, 0.1, customers=affected, best=3), 3)
    kept = old.similar_customers.join(affected, "customer_id", "left_anti")
    refreshed = Graph(product_vertices=old.product_vertices,
                      category_vertices=old.category_vertices,
                      product_categories=old.product_categories,
                      customer_vertices=customers, purchase_edges=edges,
                      interaction_edges=interactions,
                      similar_customers=kept.unionByName(recomputed))
    return store_graph(refreshed, out)


def incremental_graph_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the graph of orders numbered up to 10, then refresh it with the later orders."""
    t = RawTables(spark, root)
    folder = _out(spark, out, "incremental_graph_refresh")
    early_counts = prepare.purchase_counts(_lines_by_order_number(t, True))
    event_counts = cut_lineage(batch.raw_event_counts(t))
    build_and_store_graph(t.products, t.aisles, early_counts, event_counts, f"{folder}/base")
    return refresh_graph(spark, f"{folder}/base", _lines_by_order_number(t, False),
                         event_counts, t.products, f"{folder}/refreshed")

def write_purchase_relation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store purchase counts as headerless CSV parts and read them back."""
    folder = f"{_out(spark, out, 'write_relation_csv')}/purchase_counts"
    counts = batch.raw_purchase_counts(RawTables(spark, root)).select(
        *csv.RELATION_SCHEMAS["purchase_counts"].fieldNames())
    csv.write_relation_csv(counts, folder)
    return csv.scan_relation_parts(spark, folder, csv.RELATION_SCHEMAS["purchase_counts"])


# Reference SQL for the stored reports (DuckDB dialect), used by the tests.


def _report_sql(tables: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM ({sql})"
        for name, sql in tables.items())


def _graph_report_tables() -> dict[str, str]:
    from cartwheel.operators import similarity as sim
    return {
        "product_vertices": catalog.PRODUCT_VERTICES_SQL,
        "category_vertices": catalog.CATEGORY_VERTICES_SQL,
        "product_categories": catalog.PRODUCT_CATEGORIES_SQL,
        "customer_vertices": graph.CUSTOMER_VERTICES_SQL,
        "purchase_edges": graph.PURCHASE_EDGES_SQL,
        "interaction_edges": graph.INTERACTION_EDGES_SQL,
        "similar_customers": sim.SIMILAR_CUSTOMERS_SQL,
    }


PREPARE_RELATIONS_SQL = _report_sql({
    "order_lines": prepare.ORDER_LINES_SQL,
    "purchase_counts": prepare.PURCHASE_COUNTS_SQL,
    "event_counts": prepare.UNION_EVENT_COUNTS_SQL,
})

GRAPH_TABLE_COUNTS_SQL = _report_sql(_graph_report_tables())

CATALOG_TABLE_COUNTS_SQL = _report_sql({
    "product_vertices": catalog.PRODUCT_VERTICES_SQL,
    "category_vertices": catalog.CATEGORY_VERTICES_SQL,
    "product_categories": catalog.PRODUCT_CATEGORIES_SQL,
})

PURCHASE_TABLE_COUNTS_SQL = _report_sql({
    "purchase_edges": graph.PURCHASE_EDGES_SQL,
    "customer_vertices": graph.CUSTOMER_VERTICES_SQL,
})

INTERACTION_TABLE_COUNTS_SQL = _report_sql({"interaction_edges": graph.INTERACTION_EDGES_SQL})
