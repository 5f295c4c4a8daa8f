"""Preparation: raw order and event logs to the three relations.

* order lines: every order line of a ``prior`` order, attached to its customer;
* purchase counts: order lines and reorder flags per (customer, product);
* event counts: events per (customer, product, event type), per source.

All of it is scans, one equi-join and partial-then-final aggregations, so
Spark combines counts map-side before shuffling and a hot (customer, product)
or (visitor, item) group costs no more than a cold one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import CP, KNOWN_EVENT_TYPES, PRIOR, integer_or_fail


def prior_orders(customer_orders: DataFrame) -> DataFrame:
    """Order headers marked exactly ``prior`` (case and blanks matter; null never matches)."""
    return (customer_orders.where(F.col("eval_set") == F.lit(PRIOR))
            .select("order_id", F.col("user_id").alias("customer_id")))


def order_items(order_products: DataFrame) -> DataFrame:
    """(order_id, product_id, reordered) of every order line, repeats kept.

    The reorder flag must be an integer: a null or non-integer flag fails the
    job rather than being dropped or defaulted.
    """
    dtype = dict(order_products.dtypes)["reordered"]
    return order_products.select(
        F.col("order_id").cast("long").alias("order_id"),
        F.col("product_id").cast("long").alias("product_id"),
        integer_or_fail("reordered", dtype,
                        "order line has a null or non-integer reorder flag").alias("reordered"))


def event_keys(events: DataFrame) -> DataFrame:
    """(customer_id, product_id, event) of every raw event, nothing filtered."""
    return events.select(F.col("visitor_id").alias("customer_id"),
                         F.col("item_id").alias("product_id"), "event")


def order_lines(prior: DataFrame, items: DataFrame) -> DataFrame:
    """Order lines of prior orders with their customer; unmatched lines dropped."""
    return (items.join(prior, "order_id", "inner")
            .select("order_id", "customer_id", "product_id", "reordered"))


def purchase_counts(lines: DataFrame) -> DataFrame:
    """Per (customer, product): number of order lines and sum of reorder flags."""
    return lines.groupBy(*CP).agg(
        F.count(F.lit(1)).alias("total_order"),
        F.sum("reordered").cast("long").alias("reorder_count"))


def event_counts(keys: DataFrame) -> DataFrame:
    """Events per (customer, product, event) as logged; nulls form their own groups."""
    return keys.groupBy(*CP, "event").agg(F.count(F.lit(1)).alias("event_count"))


def union_event_counts(sources: list[DataFrame]) -> DataFrame:
    """Event counts of each source, stacked with its ``source_index``, never summed.

    ``sources`` are raw event tables in source order; a later source's counts
    replace an earlier one's when edges are built.
    """
    counted = [event_counts(event_keys(src)).withColumn("source_index", F.lit(i).cast("long"))
               for i, src in enumerate(sources)]
    return reduce(DataFrame.unionByName, counted)


def known_events(counts: DataFrame) -> DataFrame:
    """Event counts of the three types that create interaction edges (exact match)."""
    return counts.where(F.col("event").isin(*KNOWN_EVENT_TYPES))


# Reference SQL over the raw tables (DuckDB dialect), used by the tests.

PRIOR_ORDERS_SQL = """
SELECT order_id, user_id AS customer_id FROM customer_orders WHERE eval_set = 'prior'
"""

ORDER_ITEMS_SQL = """
SELECT order_id, product_id, CAST(reordered AS BIGINT) AS reordered FROM order_products
"""

EVENT_KEYS_SQL = """
SELECT visitor_id AS customer_id, item_id AS product_id, event FROM shop_events
"""

ORDER_LINES_SQL = f"""
SELECT i.order_id, o.customer_id, i.product_id, i.reordered
FROM ({ORDER_ITEMS_SQL}) i JOIN ({PRIOR_ORDERS_SQL}) o ON i.order_id = o.order_id
"""

PURCHASE_COUNTS_SQL = f"""
SELECT customer_id, product_id, COUNT(*) AS total_order,
       CAST(SUM(reordered) AS BIGINT) AS reorder_count
FROM ({ORDER_LINES_SQL}) GROUP BY customer_id, product_id
"""

EVENT_COUNTS_SQL = """
SELECT visitor_id AS customer_id, item_id AS product_id, event, COUNT(*) AS event_count
FROM shop_events GROUP BY visitor_id, item_id, event
"""

UNION_EVENT_COUNTS_SQL = """
SELECT visitor_id AS customer_id, item_id AS product_id, event, COUNT(*) AS event_count,
       CAST(0 AS BIGINT) AS source_index
FROM shop_events GROUP BY visitor_id, item_id, event
UNION ALL
SELECT visitor_id, item_id, event, COUNT(*), CAST(1 AS BIGINT)
FROM app_events GROUP BY visitor_id, item_id, event
"""

KNOWN_EVENTS_SQL = f"""
SELECT * FROM ({UNION_EVENT_COUNTS_SQL}) WHERE event IN ('view', 'addtocart', 'transaction')
"""
