"""The products that most orders hold together, and the paths customers take from order to order.

Both are paths through products: a holder (an order or a customer) follows a path if
it has the path's products at rising places.  The place of a product in an order is its
own id, which makes every set one path; the place of a customer's purchase is the number
of the order.

The ``k`` most common paths are found exactly, shortest first.  A path is never more
common than the shorter paths within it, and these come first among equals, so:

* the k-th count among the paths of a few popular products is a lower bound for the
  k-th of all.  Products and pairs below it are dropped before anything is combined;
* only paths among the ``k`` best so far can grow into one of the ``k`` best.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import cut_lineage

LEAST_PRODUCTS = 3
FIRST_PRODUCTS = 32


def _grown(paths: DataFrame, held: DataFrame, on: list[str]) -> DataFrame:
    """``paths`` with one more product, which lies behind their end.

    A holder has one row per path and one per product, so every longer path is made once
    and nothing has to be grouped, however many paths there are.
    """
    later = F.filter("places", lambda place: place > F.col("end"))
    return (paths.join(held, on)
            .where((F.col("last") > F.col("end")) & ~F.array_contains("items", F.col("product_id")))
            .select("holder", F.concat("items", F.array("product_id")).alias("items"),
                    F.array_min(later).alias("end")))


def _counted(paths: DataFrame) -> DataFrame:
    return paths.groupBy("items").agg(F.count("*").alias("holders"))


def _order() -> list[Column]:
    return [F.desc("holders"), F.size("items"), F.col("items")]


def _shortest(held: DataFrame, least: int) -> DataFrame:
    """Every holder's paths of ``LEAST_PRODUCTS`` products and the places where they end at the earliest.

    Paths that fewer than ``least`` holders follow are left out on the way.
    """
    paths = held.select("holder", F.array("product_id").alias("items"), F.array_min("places").alias("end"))
    for length in range(2, LEAST_PRODUCTS + 1):
        paths = _grown(paths, held, ["holder"])
        if least > 1 and length < LEAST_PRODUCTS:
            paths = cut_lineage(paths)
            paths = paths.join(_counted(paths).where(F.col("holders") >= least), "items", "left_semi")
    return paths


def _least_holders(held: DataFrame, products: DataFrame, k: int) -> int:
    """A count that at least ``k`` of the shortest paths reach, or 1."""
    number, total = FIRST_PRODUCTS, products.count()
    while True:
        popular = products.orderBy(F.desc("holders"), "product_id").limit(number)
        best = _counted(_shortest(held.join(popular, "product_id", "left_semi"), 1)).orderBy(
            F.desc("holders")).limit(k).agg(F.count("*").alias("n"), F.min("holders").alias("least")).first()
        if best.n == k:
            return best.least
        if number >= total:
            return 1
        number *= 4


def common_paths(held: DataFrame, k: int) -> DataFrame:
    """(rank, product_ids, holders): the ``k`` paths of three or more products that most holders follow.

    ``held`` has ``holder``, ``product_id`` and ``place``.  Ties go to fewer products, then
    to the smaller ids from first to last.
    """
    held = cut_lineage(held.groupBy("holder", "product_id").agg(
        F.collect_set("place").alias("places"), F.max("place").alias("last")))
    products = cut_lineage(held.groupBy("product_id").agg(F.count("holder").alias("holders")))
    least = _least_holders(held, products, k)
    held = cut_lineage(held.join(products.where(F.col("holders") >= least), "product_id", "left_semi"))
    paths = cut_lineage(_shortest(held, least))
    best = cut_lineage(_counted(paths).orderBy(*_order()).limit(k))
    length = LEAST_PRODUCTS
    while True:
        # Two paths that overlap in all but their ends make a longer one.
        last = best.where(F.size("items") == length)
        left = last.select("items", F.slice("items", 2, length - 1).alias("inner"))
        right = last.select(F.slice("items", 1, length - 1).alias("inner"),
                            F.element_at("items", -1).alias("product_id"))
        candidates = cut_lineage(left.join(right, "inner").where(
            ~F.array_contains("items", F.col("product_id"))).select("items", "product_id"))
        if candidates.isEmpty():
            break
        paths = cut_lineage(_grown(paths.join(candidates, "items"), held, ["holder", "product_id"]))
        best = cut_lineage(best.unionByName(_counted(paths)).orderBy(*_order()).limit(k))
        length += 1
    return best.select(F.row_number().over(Window.orderBy(*_order())).cast("long").alias("rank"),
                       F.col("items").alias("product_ids"), "holders")


def frequent_baskets(lines: DataFrame, products: DataFrame, k: int = 1_000) -> DataFrame:
    """(rank, product_ids, orders): the sets of three or more products that most orders hold."""
    held = lines.join(products.select("product_id"), "product_id", "left_semi").select(
        F.col("order_id").alias("holder"), "product_id", F.col("product_id").alias("place"))
    return common_paths(held, k).withColumnRenamed("holders", "orders")


def order_sequences(lines: DataFrame, orders: DataFrame, products: DataFrame, k: int = 1_000) -> DataFrame:
    """(rank, product_ids, customers): the most common ways through three or more products.

    ``orders`` has the ``order_number`` of each order.
    """
    held = lines.join(products.select("product_id"), "product_id", "left_semi").join(
        orders.select("order_id", "order_number"), "order_id").select(
        F.col("customer_id").alias("holder"), "product_id", F.col("order_number").alias("place"))
    return common_paths(held, k).withColumnRenamed("holders", "customers")
