"""Descriptive profiles of products and customers from the purchase edges.

The purchase edges carry reorder counts that the recommendations never read;
these profiles put them to use: how often each product is bought again, and
how each customer's order lines spread over the categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators import catalog, graph


def product_reorder_rates(edges: DataFrame) -> DataFrame:
    """Per product: buyers, order lines, reordered lines and the reorder rate."""
    return edges.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum("total_order").cast("long").alias("order_lines"),
        F.sum("reorder_count").cast("long").alias("reordered_lines"),
        (F.sum("reorder_count") / F.sum("total_order")).cast("double").alias("reorder_rate"))


def customer_category_shares(edges: DataFrame, categories: DataFrame) -> DataFrame:
    """Per customer and category: order lines there and their share of the customer's lines.

    Purchases of products without a category are left out of both the lines
    and the customer's total.
    """
    lines = (edges.join(categories.select("product_id", "category_id"), "product_id")
             .groupBy("customer_id", "category_id")
             .agg(F.sum("total_order").cast("long").alias("order_lines")))
    total = F.sum("order_lines").over(Window.partitionBy("customer_id"))
    return lines.select("customer_id", "category_id", "order_lines",
                        (F.col("order_lines") / total).cast("double").alias("share"))


# Reference SQL over the raw tables (DuckDB dialect), used by the tests.

PRODUCT_REORDER_RATES_SQL = f"""
SELECT product_id, COUNT(*) AS buyers, CAST(SUM(total_order) AS BIGINT) AS order_lines,
       CAST(SUM(reorder_count) AS BIGINT) AS reordered_lines,
       CAST(SUM(reorder_count) AS DOUBLE) / SUM(total_order) AS reorder_rate
FROM ({graph.PURCHASE_EDGES_SQL}) GROUP BY product_id
"""

CUSTOMER_CATEGORY_SHARES_SQL = f"""
WITH lines AS (
  SELECT pe.customer_id, pc.category_id, CAST(SUM(pe.total_order) AS BIGINT) AS order_lines
  FROM ({graph.PURCHASE_EDGES_SQL}) pe
  JOIN ({catalog.PRODUCT_CATEGORIES_SQL}) pc ON pc.product_id = pe.product_id
  GROUP BY pe.customer_id, pc.category_id)
SELECT customer_id, category_id, order_lines,
       CAST(order_lines AS DOUBLE) / SUM(order_lines) OVER (PARTITION BY customer_id) AS share
FROM lines
"""
