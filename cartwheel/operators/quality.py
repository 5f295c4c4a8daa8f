"""Data-quality reports: rows that cannot take part in the graph, and why.

Each report is one pass of left joins against the catalog, the order headers
or the customer vertices, plus a first-matching-reason ``CASE``; the rows are
the input's own values, repeats kept, so accepted plus rejected rows always
add up to the rows read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import (CART, KNOWN_EVENT_TYPES, LANDING, PRIOR, VIEW,
                                          splittable)
from cartwheel.operators import graph, recommend
from cartwheel.operators.graph import Graph


def _flag(df: DataFrame, key: str, flag: str, rename: str | None = None) -> DataFrame:
    """The keys of ``df``, which are unique there, with a true ``flag`` column.

    Read straight from their table, so that the join shuffles both sides itself and
    adaptive execution can split a key that many rows refer to.
    """
    return df.select(F.col(key).alias(rename or key), F.lit(True).alias(flag))


def quarantine_order_lines(customer_orders: DataFrame, order_products: DataFrame,
                           products: DataFrame) -> DataFrame:
    """Order lines that reach no purchase edge, with the first reason that applies."""
    orders = customer_orders.select("order_id", "eval_set", F.lit(True).alias("known_order"))
    lines = (order_products.join(orders, "order_id", "left")
             .join(_flag(products, "product_id", "known_product"), "product_id", "left"))
    is_prior = F.coalesce(F.col("eval_set") == F.lit(PRIOR), F.lit(False))
    reason = (F.when(F.col("known_order").isNull(), "unknown_order")
              .when(~is_prior, "not_prior")
              .when(F.col("known_product").isNull(), "unknown_product"))
    return (lines.select("order_id", "product_id", "add_to_cart_order", "reordered",
                         reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def rejected_events(sources: list[DataFrame], customers: DataFrame,
                    products: DataFrame) -> DataFrame:
    """Raw event rows of every source that reach no interaction edge, with the reason."""
    rows = reduce(DataFrame.unionByName, [
        src.select(F.lit(i).cast("long").alias("source_index"), "event_ts", "visitor_id",
                   "event", "item_id")
        for i, src in enumerate(sources)])
    checked = (rows.join(_flag(products, "product_id", "known_product", "item_id"),
                         "item_id", "left")
               .join(_flag(customers, "customer_id", "is_customer", "visitor_id"),
                     "visitor_id", "left"))
    reason = (F.when(F.col("item_id").isNull() | F.col("event").isNull(), "null_field")
              .when(~F.col("event").isin(*KNOWN_EVENT_TYPES), "unknown_event")
              .when(F.col("known_product").isNull(), "unknown_product")
              .when(F.col("is_customer").isNull(), "not_customer"))
    return (checked.select("source_index", "event_ts", "visitor_id", "event", "item_id",
                           reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def customers_with_landing_list(edges: DataFrame) -> DataFrame:
    """Customers whose landing list is non-empty, without scoring anything.

    ``u`` has a landing path exactly when some product ``s`` it bought was also
    bought by another customer with at least two products.  With ``m(s)`` the
    number of such buyers of ``s`` (u included when u itself has two or more),
    that is ``max over s in P(u) of m(s) - [|P(u)| >= 2] >= 1``.
    """
    sizes = edges.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    with_sizes = edges.select("customer_id", "product_id").join(sizes, "customer_id")
    m = (with_sizes.where(F.col("n") >= 2).groupBy("product_id")
         .agg(F.count(F.lit(1)).alias("m")))
    best = (with_sizes.join(m, "product_id", "left")
            .groupBy("customer_id", "n").agg(F.max(F.coalesce("m", F.lit(0))).alias("best_m")))
    own = F.when(F.col("n") >= 2, 1).otherwise(0)
    return best.where(F.col("best_m") - own >= 1).select("customer_id")


def unanswered_requests(log: DataFrame, g: Graph) -> DataFrame:
    """Every logged request that yields no recommendation, with the first reason that applies.

    A request is answered exactly when the request log gives it a list, so the
    two reports partition the log.
    """
    page, seed = F.col("page"), F.col("seed_product_id")
    keys = log.select("request_id", "page", "customer_id", "seed_product_id")
    gate = g.interaction_edges.select("customer_id", F.col("product_id").alias("seed_product_id"),
                                      F.lit(True).alias("gate_open"))
    seeds = recommend.open_gate(recommend.seed_requests(log, (VIEW, CART)), g.interaction_edges)
    view_seeds = (recommend.seed_candidates(seeds, g, g.interaction_edges, True)
                  .select("seed_product_id").distinct().withColumn("view_list", F.lit(True)))
    cart_seeds = (recommend.seed_candidates(seeds, g, g.purchase_edges, False)
                  .select("seed_product_id").distinct().withColumn("cart_list", F.lit(True)))
    # Requests without a seed, which are most landing requests, stay out of the seed joins.
    seed_flags = ["gate_open", "has_category", "view_list", "cart_list"]
    with_seed = (keys.where(seed.isNotNull())
                 .join(gate, ["customer_id", "seed_product_id"], "left")
                 .join(_flag(g.product_categories, "product_id", "has_category",
                             "seed_product_id"), "seed_product_id", "left")
                 .join(splittable(view_seeds), "seed_product_id", "left")
                 .join(splittable(cart_seeds), "seed_product_id", "left"))
    without_seed = keys.where(seed.isNull()).withColumns(
        {c: F.lit(None).cast("boolean") for c in seed_flags})
    checked = (with_seed.unionByName(without_seed)
               .join(_flag(g.customer_vertices, "customer_id", "known_customer"), "customer_id",
                     "left")
               .join(customers_with_landing_list(g.purchase_edges)
                     .withColumn("landing_list", F.lit(True)), "customer_id", "left"))
    on_seed_page = page.isin(VIEW, CART)
    answered = (((page == LANDING) & F.col("known_customer").isNotNull()
                 & F.col("landing_list").isNotNull())
                | ((page == VIEW) & F.col("gate_open").isNotNull()
                   & F.col("view_list").isNotNull())
                | ((page == CART) & F.col("gate_open").isNotNull()
                   & F.col("cart_list").isNotNull()))
    reason = (F.when(page.isNull() | ~page.isin(LANDING, VIEW, CART), "bad_page")
              .when(on_seed_page & seed.isNull(), "no_seed")
              .when(F.col("known_customer").isNull(), "unknown_customer")
              .when(on_seed_page & F.col("gate_open").isNull(), "closed_gate")
              .when(on_seed_page & F.col("has_category").isNull(), "no_category")
              .otherwise("no_candidates"))
    return (checked.where(~F.coalesce(answered, F.lit(False)))
            .select("request_id", "page", reason.alias("reason")))


# Reference SQL over the raw tables (DuckDB dialect), used by the tests.

QUARANTINE_ORDER_LINES_SQL = """
SELECT l.order_id, l.product_id, l.add_to_cart_order, l.reordered,
  CASE WHEN o.order_id IS NULL THEN 'unknown_order'
       WHEN o.eval_set IS NULL OR o.eval_set <> 'prior' THEN 'not_prior'
       WHEN l.product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
  END AS reason
FROM order_products l LEFT JOIN customer_orders o ON o.order_id = l.order_id
WHERE o.order_id IS NULL OR o.eval_set IS NULL OR o.eval_set <> 'prior'
   OR l.product_id NOT IN (SELECT product_id FROM products)
"""

REJECTED_EVENTS_SQL = f"""
WITH cv AS ({graph.CUSTOMER_VERTICES_SQL}),
ev AS (SELECT 0::BIGINT AS source_index, event_ts, visitor_id, event, item_id FROM shop_events
       UNION ALL
       SELECT 1::BIGINT, event_ts, visitor_id, event, item_id FROM app_events),
r AS (SELECT *, CASE
        WHEN item_id IS NULL OR event IS NULL THEN 'null_field'
        WHEN event NOT IN ('view', 'addtocart', 'transaction') THEN 'unknown_event'
        WHEN item_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
        WHEN visitor_id NOT IN (SELECT customer_id FROM cv) THEN 'not_customer'
      END AS reason FROM ev)
SELECT * FROM r WHERE reason IS NOT NULL
"""

UNANSWERED_REQUESTS_SQL = recommend.UNANSWERED_REQUESTS_SQL

