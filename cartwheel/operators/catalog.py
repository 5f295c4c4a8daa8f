"""Catalog stage: product vertices, the category lookup and category edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def category_lookup(aisles: DataFrame) -> DataFrame:
    """One name per category id; the line with the largest ``line_no`` wins.

    The name is taken exactly as stored (it may be null).  Rows without an id
    are ignored.  ``max`` over a (line_no, name) struct picks the last line in
    one partial-then-final aggregation.
    """
    last = F.max(F.struct("line_no", "aisle")).alias("last")
    return (aisles.where(F.col("aisle_id").isNotNull())
            .groupBy("aisle_id").agg(last)
            .select(F.col("aisle_id").alias("category_id"),
                    F.col("last.aisle").alias("category_name")))


def product_vertices(products: DataFrame) -> DataFrame:
    """One vertex per catalog row, names unchanged."""
    return products.select("product_id", "product_name")


def product_categories(products: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each product with a known category, and that category's name."""
    return (products.select("product_id", F.col("aisle_id").alias("category_id"))
            .join(lookup, "category_id", "inner")
            .select("product_id", "category_id", "category_name"))


def category_vertices(products: DataFrame, lookup: DataFrame) -> DataFrame:
    """Categories that at least one catalog product belongs to.

    A semi-join of the small lookup against the products' category ids equals
    the distinct categories of the category edges, without a distinct over the
    whole catalog.
    """
    used = products.select(F.col("aisle_id").alias("category_id"))
    return lookup.join(used, "category_id", "left_semi").select("category_id", "category_name")


def catalog_issues(products: DataFrame, lookup: DataFrame) -> DataFrame:
    """Products that get no category edge: ``null_aisle`` or ``unknown_aisle``."""
    missing = products.join(lookup.select(F.col("category_id").alias("aisle_id")),
                            "aisle_id", "left_anti")
    reason = F.when(F.col("aisle_id").isNull(), "null_aisle").otherwise("unknown_aisle")
    return missing.select("product_id", "aisle_id", reason.alias("reason"))


# Reference SQL over the raw tables (DuckDB dialect), used by the tests.

CATEGORY_LOOKUP_SQL = """
SELECT aisle_id AS category_id, arg_max_null(aisle, line_no) AS category_name
FROM aisles WHERE aisle_id IS NOT NULL GROUP BY aisle_id
"""

PRODUCT_VERTICES_SQL = """
SELECT product_id, product_name FROM products
"""

PRODUCT_CATEGORIES_SQL = f"""
SELECT p.product_id, l.category_id, l.category_name
FROM products p JOIN ({CATEGORY_LOOKUP_SQL}) l ON p.aisle_id = l.category_id
"""

CATEGORY_VERTICES_SQL = f"""
SELECT DISTINCT category_id, category_name FROM ({PRODUCT_CATEGORIES_SQL})
"""

CATALOG_ISSUES_SQL = f"""
SELECT product_id, aisle_id,
       CASE WHEN aisle_id IS NULL THEN 'null_aisle' ELSE 'unknown_aisle' END AS reason
FROM products
WHERE product_id NOT IN (SELECT product_id FROM ({PRODUCT_CATEGORIES_SQL}))
"""
