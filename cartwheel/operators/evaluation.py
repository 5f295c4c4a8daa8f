"""How well recommendations foresee and lead to purchases."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import CP, EVENT_COUNTERS, KNOWN_EVENT_TYPES
from cartwheel.operators import graph, recommend

HELD_OUT = "train"


def held_out_products(orders: DataFrame, lines: DataFrame, products: DataFrame,
                      customers: DataFrame) -> DataFrame:
    """Distinct catalog products in each known customer's held-out orders."""
    later = orders.where(F.col("eval_set") == F.lit(HELD_OUT)).select(
        "order_id", F.col("user_id").alias("customer_id"))
    return (lines.select("order_id", "product_id").join(later, "order_id").select(*CP).distinct()
            .join(products.select("product_id"), "product_id", "left_semi")
            .join(customers, "customer_id", "left_semi"))


def evaluate_lists(lists: dict[str, DataFrame], bestsellers: DataFrame, held_out: DataFrame,
                   edges: DataFrame) -> DataFrame:
    """Per list and rank, how often the product shown is among the customer's held-out ones.

    ``lists`` hold ``customer_id``, ``rank`` and ``product_id``.  ``bestsellers`` is one
    list of a few products that everyone sees.
    """
    customers = held_out.select("customer_id").distinct()
    shown = [df.select(*CP, "rank").join(customers, "customer_id", "left_semi")
             .select(F.lit(name).alias("list_name"), "*") for name, df in lists.items()]
    shown.append(customers.join(F.broadcast(bestsellers))
                 .select(F.lit("popular").alias("list_name"), *CP, "rank"))
    marked = (reduce(DataFrame.unionByName, shown)
              .join(held_out.withColumn("hit", F.lit(True)), CP, "left")
              .join(edges.select(*CP, F.lit(True).alias("known")), CP, "left"))
    return marked.groupBy("list_name", "rank").agg(
        F.count("*").alias("shown"), F.count("hit").alias("hits"),
        F.count_if(F.col("hit") & F.col("known").isNull()).alias("new_hits")).withColumn(
        "hit_rate", F.col("hits") / F.col("shown"))


def bestsellers(popularity: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most popular products overall."""
    return (popularity.orderBy(F.desc("total_order"), F.asc("product_id")).limit(k)
            .groupBy().agg(F.array_sort(F.collect_list(
                F.struct((-F.col("total_order")).alias("o"), "product_id"))).alias("top"))
            .select(F.posexplode("top").alias("place", "p"))
            .select((F.col("place") + 1).cast("long").alias("rank"), "p.product_id"))


def follow_through(answers: DataFrame, requests: DataFrame, sources: list[DataFrame]) -> DataFrame:
    """Per page and rank, how often the product shown was viewed, added or bought before the next request.

    An event belongs to the latest request that showed its product to the customer, if
    no other request came in between.
    """
    times = requests.select("customer_id", "requested_at").distinct()
    until = F.lead("requested_at").over(Window.partitionBy("customer_id").orderBy("requested_at"))
    spans = requests.select("request_id", "customer_id", "requested_at").join(
        times.withColumn("until", until), ["customer_id", "requested_at"]).select(
        "request_id", "requested_at", "until")
    shown = answers.select("request_id", "page", "rank", *CP).join(spans, "request_id")
    events = reduce(DataFrame.unionByName, [
        source.where(F.col("event").isin(*KNOWN_EVENT_TYPES)).select(
            F.col("visitor_id").alias("customer_id"), F.col("item_id").alias("product_id"),
            "event", F.col("event_ts").alias("at")) for source in sources])
    # At one instant the request comes first: what happens then counts for it.
    starts = shown.select(*CP, F.col("requested_at").alias("at"), F.struct("requested_at", "until").alias("span"),
                          F.lit(False).alias("happened")).distinct()
    rows = starts.unionByName(events.join(answers.select(*CP).distinct(), CP, "left_semi").withColumn(
        "happened", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy(*CP).orderBy("at", "happened").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    names = ("viewed", "added", "bought")
    followed = (rows.withColumn("span", F.max("span").over(so_far)).where(
        F.col("happened") & F.col("span").isNotNull()
        & (F.col("span.until").isNull() | (F.col("at") < F.col("span.until"))))
        .groupBy(*CP, F.col("span.requested_at").alias("requested_at")).agg(*[
            F.max(F.col("event") == event).alias(name) for name, (event, _) in zip(names, EVENT_COUNTERS)]))
    return shown.join(followed, [*CP, "requested_at"], "left").groupBy("page", "rank").agg(
        F.count("*").alias("shown"), *[F.count_if(name).alias(name) for name in names])


BESTSELLERS_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY total_order DESC, product_id) AS rank, product_id
FROM ({recommend.PRODUCT_POPULARITY_SQL}) QUALIFY rank <= 10
"""

EVALUATE_RECOMMENDATIONS_SQL = f"""
WITH pe AS ({graph.PURCHASE_EDGES_SQL}),
h AS (SELECT DISTINCT o.user_id AS customer_id, l.product_id
      FROM customer_orders o JOIN order_products l USING (order_id)
      WHERE o.eval_set = 'train' AND l.product_id IN (SELECT product_id FROM products)
        AND o.user_id IN (SELECT customer_id FROM pe)),
c AS (SELECT DISTINCT customer_id FROM h),
s AS (SELECT 'landing' AS list_name, customer_id, rank, product_id FROM ({recommend.LANDING_ALL_CUSTOMERS_SQL})
      UNION ALL SELECT 'similar', customer_id, rank, product_id FROM ({recommend.RECOMMEND_FROM_SIMILAR_SQL})
      UNION ALL SELECT 'popular', customer_id, rank, product_id FROM c, ({BESTSELLERS_SQL}))
SELECT list_name, rank, COUNT(*) AS shown, COUNT(h.product_id) AS hits,
       COUNT(*) FILTER (h.product_id IS NOT NULL AND pe.product_id IS NULL) AS new_hits,
       COUNT(h.product_id) / COUNT(*) AS hit_rate
FROM s JOIN c USING (customer_id)
LEFT JOIN h ON h.customer_id = s.customer_id AND h.product_id = s.product_id
LEFT JOIN pe ON pe.customer_id = s.customer_id AND pe.product_id = s.product_id
GROUP BY 1, 2
"""

FOLLOW_THROUGH_SQL = f"""
WITH a AS ({recommend.ANSWER_REQUEST_LOG_SQL}),
e AS (SELECT * FROM shop_events UNION ALL SELECT * FROM app_events),
r AS (SELECT request_id, requested_at AS t0,
             (SELECT MIN(n.requested_at) FROM rec_requests n
              WHERE n.customer_id = q.customer_id AND n.requested_at > q.requested_at) AS t1
      FROM rec_requests q),
m AS (SELECT a.request_id, a.page, a.rank, MAX(event = 'view') AS v, MAX(event = 'addtocart') AS c,
             MAX(event = 'transaction') AS b
      FROM a JOIN r USING (request_id)
      LEFT JOIN e ON e.visitor_id = a.customer_id AND e.item_id = a.product_id
                 AND e.event_ts >= t0 AND (t1 IS NULL OR e.event_ts < t1)
      GROUP BY 1, 2, 3)
SELECT page, rank, COUNT(*) AS shown, COUNT(*) FILTER (v) AS viewed, COUNT(*) FILTER (c) AS added,
       COUNT(*) FILTER (b) AS bought
FROM m GROUP BY 1, 2
"""
