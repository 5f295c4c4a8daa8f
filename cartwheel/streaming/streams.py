"""Continuous versions of the preparation, graph and answering jobs.

Sources are read with ``readStream`` and fixed schemas; progress lives in each
query's checkpoint folder, so a stopped job restarts where it left off.  Exact
counts keep every late row, so the aggregations carry no watermark: their
state holds one entry per key, like the batch result.  Results are kept in
stored tables through ``foreachBatch``: every micro-batch logs only the rows
it changed under its batch id, so a batch replayed after a failure rewrites
its own rows instead of applying them twice, and a batch costs in proportion
to its changes rather than to the whole table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.columns import CP, EVENT_COUNTERS
from cartwheel.operators import graph, prepare, quality, recommend, visits
from cartwheel.plans import batch, stored
from cartwheel.session import cut_lineage, new_run_dir
from cartwheel.sources import graph_store
from cartwheel.sources.tables import EVENT_SOURCES, SCHEMAS, RawTables, table_path

COUNT_KEYS = CP + ["event", "source_index"]


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream raw table ``name``: a folder of Parquet files, or a single file.

    A single-file table is streamed through a glob pattern that matches only
    that file, since stream sources watch folders or patterns.
    """
    path = table_path(root, name)
    if not _is_dir(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def event_streams(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Both clickstreams as one stream, tagged with their source index."""
    tagged = [read_stream(spark, root, name, max_files)
              .withColumn("source_index", F.lit(i).cast("long"))
              for i, name in enumerate(EVENT_SOURCES)]
    return reduce(DataFrame.unionByName, tagged)


def _list_names(spark: SparkSession, folder: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


class ChangeLog:
    """A table kept as a log of per-batch changes: the latest row per key is current.

    Each micro-batch writes only the rows it changed, to its own
    ``batch_id=N`` partition, with overwrite, so a batch replayed after a
    failure replaces its own partition and nothing is applied twice.  The cost
    of a batch is proportional to its changes, not to the table.  Reading
    takes, per key, the row of the highest batch id (null keys group together,
    as in the batch result).  Every ``compact_every`` batches a snapshot of the
    current table is written beside the log, and reads start from the newest
    snapshot, so they never aggregate more than that many batches of changes.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: list[str], schema: str,
                 compact_every: int = 100):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.snapshots = f"{self.folder}_snapshots"
        self.keys = keys
        self.schema = schema
        self.compact_every = compact_every

    def write(self, changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(f"{self.folder}/batch_id={batch_id}")
        if batch_id > 0 and batch_id % self.compact_every == 0:
            self._latest(through=batch_id).write.mode("overwrite").parquet(
                f"{self.snapshots}/through-{batch_id:012d}")

    def _snapshot(self, through: int | None) -> tuple[int, DataFrame | None]:
        done = []
        for name in _list_names(self.spark, self.snapshots):
            if name.startswith("through-") and _is_dir(self.spark, f"{self.snapshots}/{name}"):
                marker = f"{self.snapshots}/{name}/_SUCCESS"
                if _exists(self.spark, marker):
                    done.append(int(name.split("-", 1)[1]))
        done = [n for n in done if through is None or n < through]
        if not done:
            return -1, None
        newest = max(done)
        return newest, self.spark.read.parquet(f"{self.snapshots}/through-{newest:012d}")

    def _latest(self, through: int | None = None) -> DataFrame:
        empty = self.spark.createDataFrame([], self.schema)
        since, snapshot = self._snapshot(through)
        parts = []
        if snapshot is not None:
            parts.append(snapshot.withColumn("batch_id", F.lit(since).cast("long")))
        if _is_dir(self.spark, self.folder):
            log = self.spark.read.parquet(self.folder).withColumn(
                "batch_id", F.col("batch_id").cast("long"))
            log = log.where(F.col("batch_id") > F.lit(since))
            if through is not None:
                log = log.where(F.col("batch_id") <= F.lit(through))
            parts.append(log.select(*empty.columns, "batch_id"))
        if not parts:
            return empty
        rows = reduce(DataFrame.unionByName, parts)
        values = [c for c in empty.columns if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(
            F.max(F.struct("batch_id", *values)).alias("latest"))
        return (latest.select(*self.keys, *[F.col(f"latest.{v}").alias(v) for v in values])
                .select(*empty.columns))

    def read(self) -> DataFrame:
        return self._latest()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


_EVENT_COUNTS_SCHEMA = ("customer_id long, product_id long, event string, event_count long, "
                        "source_index long")


def maintain_event_counts(spark: SparkSession, root: str, folder: str,
                          max_files: int | None = None, compact_every: int = 100) -> ChangeLog:
    """Run (or resume) the per-source event-count stream into ``folder`` until caught up."""
    table = ChangeLog(spark, f"{folder}/event_counts", COUNT_KEYS, _EVENT_COUNTS_SCHEMA,
                      compact_every)
    events = event_streams(spark, root, max_files)
    counts = events.select(F.col("visitor_id").alias("customer_id"),
                           F.col("item_id").alias("product_id"), "event", "source_index")
    running = counts.groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias("event_count"))
    _run(running.writeStream.outputMode("update").foreachBatch(table.write),
         f"{folder}/checkpoints/event_counts")
    return table


def stream_event_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-source event counts kept current as both clickstreams arrive.

    The stream runs until both sources are consumed, then is started again
    from its checkpoint (a restart): nothing is counted twice.
    """
    folder = out or new_run_dir(spark, "stream_event_counts")
    maintain_event_counts(spark, root, folder)
    return maintain_event_counts(spark, root, folder).read()


_EDGE_SCHEMA = ("customer_id long, product_id long, view_count long, atc_count long, "
                "trans_count long")


def maintain_interaction_edges(spark: SparkSession, root: str, customers: DataFrame,
                               products: DataFrame, folder: str,
                               max_files: int | None = None) -> ChangeLog:
    """Run (or resume) the interaction-edge stream into ``folder`` until caught up.

    The stream's state holds, per (customer, product), the count of every
    known event type from every source; each batch turns its touched pairs
    into finished edges (the highest source holding a type wins, absent types
    are null) and logs those of known customers and products.  Events are counted
    before they meet those tables, so a promoted product costs a row per pair.
    """
    table = ChangeLog(spark, f"{folder}/interaction_edges", CP, _EDGE_SCHEMA)
    events = event_streams(spark, root, max_files)
    keyed = events.select(F.col("visitor_id").alias("customer_id"),
                          F.col("item_id").alias("product_id"), "event", "source_index")
    per_source = [F.count(F.when((F.col("event") == F.lit(event))
                                 & (F.col("source_index") == F.lit(i)), 1)).alias(f"{col}_{i}")
                  for event, col in EVENT_COUNTERS for i in range(len(EVENT_SOURCES))]
    running = prepare.known_events(keyed).groupBy(*CP).agg(*per_source)
    latest_source = [F.coalesce(*[F.when(F.col(f"{col}_{i}") > 0, F.col(f"{col}_{i}"))
                                  for i in reversed(range(len(EVENT_SOURCES)))]).alias(col)
                     for _, col in EVENT_COUNTERS]

    def log_edges(updates: DataFrame, batch_id: int) -> None:
        known = (updates.join(customers.select("customer_id"), "customer_id", "left_semi")
                 .join(products.select("product_id"), "product_id", "left_semi"))
        table.write(known.select(*CP, *latest_source), batch_id)

    _run(running.writeStream.outputMode("update").foreachBatch(log_edges),
         f"{folder}/checkpoints/interaction_edges")
    return table


def stream_interaction_edges(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Interaction edges kept current as both clickstreams stream in."""
    t = RawTables(spark, root)
    folder = out or new_run_dir(spark, "stream_interaction_edges")
    customers = cut_lineage(graph.customer_vertices(batch.raw_purchase_edges(t)))
    products = t.products.select("product_id")
    maintain_interaction_edges(spark, root, customers, products, folder)
    return maintain_interaction_edges(spark, root, customers, products, folder).read()


_COUNTS_SCHEMA = "customer_id long, product_id long, total_order long, reorder_count long"


def maintain_purchase_counts(spark: SparkSession, root: str, prior: DataFrame, folder: str,
                             max_files: int | None = None) -> ChangeLog:
    """Run (or resume) the purchase-count stream into ``folder`` until caught up."""
    table = ChangeLog(spark, f"{folder}/purchase_counts", CP, _COUNTS_SCHEMA)
    items = prepare.order_items(read_stream(spark, root, "order_products", max_files))
    running = prepare.purchase_counts(prepare.order_lines(prior, items))
    _run(running.writeStream.outputMode("update").foreachBatch(table.write),
         f"{folder}/checkpoints/purchase_counts")
    return table


def stream_purchase_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Purchase counts kept current as order lines stream in against fixed order headers."""
    folder = out or new_run_dir(spark, "stream_purchase_counts")
    prior = cut_lineage(prepare.prior_orders(RawTables(spark, root).customer_orders))
    maintain_purchase_counts(spark, root, prior, folder)
    return maintain_purchase_counts(spark, root, prior, folder).read()


_ANSWER_SCHEMA = ("request_id long, page string, customer_id long, seed_product_id long, "
                  "rank long, product_id long, product_name string, score long")


def store_served_lists(spark: SparkSession, graph_root: str, products: DataFrame) -> None:
    """Store every customer's landing list and every seed's lists beside the graph."""
    g = graph_store.read_graph_tables(spark, graph_root)
    popularity = recommend.product_popularity(products, g.purchase_edges)
    graph_store.write_table(recommend.recommend_landing(g.purchase_edges, g.product_vertices),
                            graph_root, "landing_lists")
    graph_store.write_table(recommend.served_seed_lists(g, popularity), graph_root, "seed_lists")


def answer_stream(spark: SparkSession, root: str, graph_root: str, folder: str,
                  max_files: int | None = None) -> DataFrame:
    """Run (or resume) request answering into ``folder``; return all stored answers.

    A micro-batch only looks up the lists that :func:`store_served_lists` left at
    ``graph_root``.  Its answers are written under its batch id with overwrite, so
    a replayed batch replaces its own answers and every request is answered
    exactly once.
    """
    landing, lists, interactions = (graph_store.read_table(spark, graph_root, name) for name in (
        "landing_lists", "seed_lists", "interaction_edges"))
    answers = f"{folder}/answers"

    def answer(requests: DataFrame, batch_id: int) -> None:
        rows = recommend.answer_from_lists(requests, landing, lists, interactions)
        rows.write.mode("overwrite").parquet(f"{answers}/batch-{batch_id:012d}")

    requests = read_stream(spark, root, "rec_requests", max_files)
    _run(requests.writeStream.foreachBatch(answer), f"{folder}/checkpoints/answers")
    return spark.read.schema(_ANSWER_SCHEMA).parquet(f"{answers}/batch-*")


def stream_answer_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Answer recommendation requests as they arrive, from lists made beforehand."""
    folder = out or new_run_dir(spark, "stream_answer_requests")
    stored.build_graph(spark, root, f"{folder}/graph").collect()
    store_served_lists(spark, f"{folder}/graph", RawTables(spark, root).products)
    answer_stream(spark, root, f"{folder}/graph", folder)
    return answer_stream(spark, root, f"{folder}/graph", folder)


def quarantine_stream(spark: SparkSession, root: str, customers: DataFrame, products: DataFrame,
                      folder: str, max_files: int | None = None) -> DataFrame:
    """Run (or resume) the event quarantine into a Parquet file sink; return its rows.

    The file sink's commit log makes appends exactly-once across restarts.
    """
    sources = [read_stream(spark, root, name, max_files) for name in EVENT_SOURCES]
    rejected = quality.rejected_events(sources, customers, products)
    sink = f"{folder}/rejected_events"
    _run(rejected.writeStream.format("parquet").option("path", sink).outputMode("append"),
         f"{folder}/checkpoints/rejected_events")
    return spark.read.parquet(sink)


def stream_rejected_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Unusable raw events of both clickstreams, quarantined continuously with reasons."""
    t = RawTables(spark, root)
    folder = out or new_run_dir(spark, "stream_rejected_events")
    customers = cut_lineage(graph.customer_vertices(batch.raw_purchase_edges(t)))
    quarantine_stream(spark, root, customers, t.products, folder)
    return quarantine_stream(spark, root, customers, t.products, folder)


_CART_SCHEMA = "customer_id long, product_id long, carted_at timestamp, bought_at timestamp"


def maintain_open_carts(spark: SparkSession, root: str, customers: DataFrame, products: DataFrame,
                        folder: str, max_files: int | None = None) -> DataFrame:
    """Run (or resume) the cart stream into ``folder``; return the carts still open.

    State holds the latest add-to-cart and purchase time per customer and product,
    so late and repeated events need no special care.
    """
    table = ChangeLog(spark, f"{folder}/carts", CP, _CART_SCHEMA)
    events = event_streams(spark, root, max_files).where(
        F.col("event").isin("addtocart", "transaction"))
    latest = events.groupBy(F.col("visitor_id").alias("customer_id"),
                            F.col("item_id").alias("product_id")).agg(*[
        F.max(F.when(F.col("event") == event, F.col("event_ts"))).alias(name)
        for event, name in (("addtocart", "carted_at"), ("transaction", "bought_at"))])

    def log_carts(updates: DataFrame, batch_id: int) -> None:
        known = (updates.join(customers.select("customer_id"), "customer_id", "left_semi")
                 .join(products.select("product_id"), "product_id", "left_semi"))
        table.write(known, batch_id)

    _run(latest.writeStream.outputMode("update").foreachBatch(log_carts),
         f"{folder}/checkpoints/carts")
    return table.read().where(
        F.col("carted_at").isNotNull()
        & (F.col("bought_at").isNull() | (F.col("carted_at") > F.col("bought_at")))).drop("bought_at")


def stream_open_carts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Products that customers put in their cart and haven't bought since."""
    t = RawTables(spark, root)
    folder = out or new_run_dir(spark, "stream_open_carts")
    customers = cut_lineage(graph.customer_vertices(batch.raw_purchase_edges(t)))
    maintain_open_carts(spark, root, customers, t.products, folder)
    return maintain_open_carts(spark, root, customers, t.products, folder)


_VISIT_HOURS_SCHEMA = ("customer_id long, hour long, product_id long, first timestamp, last timestamp, "
                       "carted_at timestamp, bought_at timestamp")
_REMINDERS_SCHEMA = ("customer_id long, "
                     "reminders array<struct<due_at: timestamp, product_id: long, carted_at: timestamp>>")


def maintain_cart_reminders(spark: SparkSession, root: str, customers: DataFrame, products: DataFrame,
                            folder: str, max_files: int | None = None) -> DataFrame:
    """Run (or resume) the reminder stream into ``folder``; return the reminders due by now.

    State holds, per customer, hour and product, the first and last events, which late and
    repeated rows update like any other.  A batch works out all reminders of the customers
    it touched anew, so that a late row can also move or withdraw one.  The latest event of
    anyone tells what time it is.
    """
    hours = ChangeLog(spark, f"{folder}/visit_hours", ["customer_id", "hour", "product_id"], _VISIT_HOURS_SCHEMA)
    reminders = ChangeLog(spark, f"{folder}/reminders", ["customer_id"], _REMINDERS_SCHEMA)
    known = customers.select(F.col("customer_id").alias("visitor_id"), "customer_id")
    events = read_stream(spark, root, "site_visits", max_files).join(known, "visitor_id", "left")

    def log_reminders(updates: DataFrame, batch_id: int) -> None:
        hours.write(updates, batch_id)
        changed = spark.read.parquet(f"{hours.folder}/batch_id={batch_id}").select("customer_id").distinct().where(
            F.col("customer_id").isNotNull())
        due = visits.cart_reminders(hours.read().join(changed, "customer_id", "left_semi"), products)
        listed = due.groupBy("customer_id").agg(
            F.array_sort(F.collect_list(F.struct("due_at", "product_id", "carted_at"))).alias("reminders"))
        reminders.write(changed.join(listed, "customer_id", "left"), batch_id)

    _run(visits.visit_hours(events).writeStream.outputMode("update").foreachBatch(log_reminders),
         f"{folder}/checkpoints/reminders")
    now = hours.read().agg(F.max("last").alias("now"))
    return (reminders.read().select("customer_id", F.inline("reminders")).join(F.broadcast(now))
            .where(F.col("due_at") <= F.col("now")).drop("now"))


def stream_cart_reminders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One reminder of what a customer left in the cart, a day after they went quiet."""
    t = RawTables(spark, root)
    folder = out or new_run_dir(spark, "stream_cart_reminders")
    customers = cut_lineage(graph.customer_vertices(batch.raw_purchase_edges(t)))
    maintain_cart_reminders(spark, root, customers, t.products, folder)
    return maintain_cart_reminders(spark, root, customers, t.products, folder)


CART_REMINDERS_SQL = f"""
WITH r AS (SELECT * FROM site_visits WHERE visitor_id IN (SELECT customer_id FROM ({graph.CUSTOMER_VERTICES_SQL}))),
b AS (SELECT *, CASE WHEN event_ts - lag(event_ts) OVER (PARTITION BY visitor_id ORDER BY event_ts)
                          >= INTERVAL 24 HOUR THEN 1 ELSE 0 END AS new FROM r),
s AS (SELECT *, SUM(new) OVER (PARTITION BY visitor_id ORDER BY event_ts) AS spell FROM b),
d AS (SELECT visitor_id, spell, MAX(event_ts) + INTERVAL 24 HOUR AS due_at FROM s GROUP BY 1, 2),
p AS (SELECT visitor_id, spell, item_id, MAX(event_ts) FILTER (event = 'addtocart') AS carted_at,
             MAX(event_ts) FILTER (event = 'transaction') AS bought_at
      FROM s WHERE item_id IN (SELECT product_id FROM products) GROUP BY 1, 2, 3)
SELECT visitor_id AS customer_id, due_at, item_id AS product_id, carted_at
FROM p JOIN d USING (visitor_id, spell)
WHERE carted_at IS NOT NULL AND (bought_at IS NULL OR carted_at > bought_at)
  AND due_at <= (SELECT MAX(event_ts) FROM site_visits)
"""

OPEN_CARTS_SQL = f"""
WITH e AS (SELECT * FROM shop_events UNION ALL SELECT * FROM app_events),
m AS (SELECT visitor_id AS customer_id, item_id AS product_id,
             MAX(event_ts) FILTER (event = 'addtocart') AS carted_at,
             MAX(event_ts) FILTER (event = 'transaction') AS bought_at
      FROM e WHERE visitor_id IN (SELECT customer_id FROM ({graph.CUSTOMER_VERTICES_SQL}))
        AND item_id IN (SELECT product_id FROM products) GROUP BY 1, 2)
SELECT customer_id, product_id, carted_at FROM m
WHERE carted_at IS NOT NULL AND (bought_at IS NULL OR carted_at > bought_at)
"""
