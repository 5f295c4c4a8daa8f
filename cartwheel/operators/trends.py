"""How sales and interest develop: subtotals of all kinds, trending products, customers' baskets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import KNOWN_EVENT_TYPES, top_k
from cartwheel.operators import catalog, prepare

# Registers of a customer sketch, as a power of two: a standard error of 0.8%.
SKETCH_SIZE = 14
# Products that an hour's summary tells apart.  Counts are off by at most 0.05% of all events.
SUMMARY_ITEMS = 6_000
PERIODS = {"day": "DAY", "week": "WEEK", "month": "MONTH"}


def sales_cube(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, orders and estimated customers for every grouping by department, weekday and hour.

    ``orders`` are the headers of the counted orders, with ``customer_id``.  Lines are
    counted per order and department first.  An order has one weekday and hour, so orders
    add up over these; subtotals over all departments come from whole orders.  Customers
    are counted by sketches that merge.
    """
    times = ["order_dow", "order_hour_of_day"]
    parts = (lines.select("order_id", "product_id")
             .join(products.select("product_id", "department_id"), "product_id", "left")
             .groupBy("order_id", "department_id").agg(F.count("*").alias("lines"))
             .join(orders.select("order_id", "customer_id", *times), "order_id"))
    whole = parts.groupBy("order_id", "customer_id", *times).agg(F.sum("lines").alias("lines"))

    def cube(counted: DataFrame, fixed: list[str]) -> DataFrame:
        cells = counted.groupBy(*fixed, *times).agg(
            F.sum("lines").alias("lines"), F.count("*").alias("orders"),
            F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("sketch"))
        sets = [[*fixed, *more] for more in (times, times[:1], times[1:], [])]
        return cells.groupingSets(sets, *fixed, *times).agg(
            *[(F.grouping(c) == 0).alias(name) for c, name in zip(times, ("by_weekday", "by_hour"))],
            F.sum("lines").alias("lines"), F.sum("orders").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"))

    columns = ["by_department", "by_weekday", "by_hour", "department_id", *times, "lines", "orders",
               "customers"]
    return cube(parts, ["department_id"]).withColumn("by_department", F.lit(True)).select(columns).unionByName(
        cube(whole, []).withColumns({"by_department": F.lit(False),
                                     "department_id": F.lit(None).cast("long")}).select(columns))


def hourly_interest(sources: list[DataFrame], products: DataFrame) -> DataFrame:
    """One summary per hour (``hour``, ``summary``) of the products that events name most often."""
    events = reduce(DataFrame.unionByName, [s.select("event_ts", "event", "item_id") for s in sources])
    known = events.where(F.col("event").isin(*KNOWN_EVENT_TYPES)).join(
        products.select(F.col("product_id").alias("item_id")), "item_id", "left_semi")
    return known.groupBy(F.date_trunc("hour", "event_ts").alias("hour")).agg(
        F.expr(f"approx_top_k_accumulate(item_id, {SUMMARY_ITEMS})").alias("summary"))


def trending_products(summaries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most sought products of every day, week and month, from hourly summaries."""
    found = []
    for period, unit in PERIODS.items():
        merged = summaries.groupBy(F.to_date(F.date_trunc(unit, "hour")).alias("period_start")).agg(
            F.expr(f"approx_top_k_combine(summary, {SUMMARY_ITEMS})").alias("summary"))
        # More than k, so that ties for the last place are decided here.
        found.append(merged.select(
            F.lit(period).alias("period"), "period_start",
            F.explode(F.expr(f"approx_top_k_estimate(summary, {100 * k})")).alias("x")))
    counted = reduce(DataFrame.unionByName, found).select(
        "period", "period_start", F.col("x.item").alias("product_id"), F.col("x.count").alias("events"))
    return top_k(counted, ["period", "period_start"], [F.desc("events"), F.asc("product_id")], k).select(
        "period", "period_start", "rank", "product_id", "events")


def basket_size_trend(lines: DataFrame, orders: DataFrame, categories: DataFrame) -> DataFrame:
    """(customer_id, orders, size_slope, mix_change): how a customer's baskets develop.

    ``size_slope`` is the slope of the basket size over the customer's orders in turn.
    ``mix_change`` is the distance between the category shares of the earlier and the
    later orders: 0 for the same mix, 1 for nothing in common.
    """
    customer = Window.partitionBy("customer_id")
    baskets = (lines.select("customer_id", "order_id", "product_id").distinct()
               .join(categories.select("product_id", "category_id"), "product_id", "left")
               .groupBy("customer_id", "order_id", "category_id").agg(F.count("*").alias("n"))
               .join(orders.select("order_id", "order_number"), "order_id")
               .withColumn("turn", F.dense_rank().over(customer.orderBy("order_number", "order_id")))
               .withColumn("turns", F.max("turn").over(customer)))
    sizes = baskets.groupBy("customer_id", "turn").agg(F.sum("n").alias("size")).groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.round(F.regr_slope("size", "turn"), 6).alias("size_slope"))
    early = F.col("turn") * 2 <= F.col("turns")
    halves = baskets.groupBy("customer_id", "category_id").agg(
        F.sum(F.when(early, F.col("n")).otherwise(0)).alias("early"),
        F.sum(F.when(early, 0).otherwise(F.col("n"))).alias("late"))
    shares = [F.try_divide(F.col(half), F.sum(half).over(customer)) for half in ("early", "late")]
    mixes = halves.withColumn("moved", F.abs(shares[0] - shares[1])).groupBy("customer_id").agg(
        F.round(F.sum("moved") / 2, 6).alias("mix_change"))
    return sizes.join(mixes, "customer_id").select("customer_id", "orders", "size_slope", "mix_change")


# Reference SQL over the raw tables (DuckDB dialect), used by the tests.

# Customers are counted exactly here and estimated above.
SALES_CUBE_SQL = """
WITH l AS (SELECT o.order_id, o.user_id, p.department_id, o.order_dow, o.order_hour_of_day
           FROM order_products i JOIN customer_orders o USING (order_id)
           LEFT JOIN products p USING (product_id) WHERE o.eval_set = 'prior')
SELECT grouping(department_id) = 0 AS by_department, grouping(order_dow) = 0 AS by_weekday,
       grouping(order_hour_of_day) = 0 AS by_hour, department_id, order_dow, order_hour_of_day,
       COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT user_id) AS customers
FROM l GROUP BY CUBE (department_id, order_dow, order_hour_of_day)
"""

TRENDING_PRODUCTS_SQL = """
WITH e AS (SELECT * FROM shop_events UNION ALL SELECT * FROM app_events),
k AS (SELECT event_ts, item_id AS product_id FROM e WHERE event IN ('view', 'addtocart', 'transaction')
        AND item_id IN (SELECT product_id FROM products)),
c AS (SELECT period, CAST(date_trunc(period, event_ts) AS DATE) AS period_start, product_id, COUNT(*) AS events
      FROM k, (VALUES ('day'), ('week'), ('month')) AS p(period) GROUP BY 1, 2, 3)
SELECT * FROM (SELECT period, period_start, row_number() OVER (
                 PARTITION BY period, period_start ORDER BY events DESC, product_id) AS rank, product_id, events
               FROM c) WHERE rank <= 10
"""

BASKET_SIZE_TREND_SQL = f"""
WITH c AS ({catalog.PRODUCT_CATEGORIES_SQL}), l AS ({prepare.ORDER_LINES_SQL}),
b AS (SELECT DISTINCT l.customer_id, l.order_id, o.order_number, l.product_id, c.category_id
      FROM l JOIN customer_orders o USING (order_id) LEFT JOIN c USING (product_id)),
t AS (SELECT *, dense_rank() OVER (PARTITION BY customer_id ORDER BY order_number, order_id) AS turn FROM b),
n AS (SELECT customer_id, MAX(turn) AS turns FROM t GROUP BY 1),
s AS (SELECT customer_id, COUNT(*) AS orders, round(regr_slope(size, turn), 6) AS size_slope
      FROM (SELECT customer_id, turn, COUNT(*) AS size FROM t GROUP BY 1, 2) GROUP BY 1),
h AS (SELECT customer_id, category_id, COUNT(*) FILTER (turn * 2 <= turns) AS early,
             COUNT(*) FILTER (turn * 2 > turns) AS late
      FROM t JOIN n USING (customer_id) GROUP BY 1, 2),
w AS (SELECT customer_id, SUM(early) AS early, SUM(late) AS late FROM h GROUP BY 1)
SELECT customer_id, orders, size_slope,
       (SELECT CASE WHEN w.early > 0 THEN round(SUM(abs(h.early / w.early - h.late / w.late)) / 2, 6) END
        FROM h WHERE h.customer_id = s.customer_id) AS mix_change
FROM s JOIN w USING (customer_id)
"""
