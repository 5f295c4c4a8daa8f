"""Customer similarity over purchase sets.

Exact Jaccard similarity ``|P(a) & P(b)| / |P(a) | P(b)|`` for every pair of
customers that share a product.  Most baskets share something, so
:mod:`cartwheel.functions.baskets` compares whole blocks of baskets and returns only
the pairs that reach the cutoff.  Co-purchasers, all pairs that meet, come from the
same comparison, so that none of them is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.baskets import close_baskets, meeting_baskets
from cartwheel.functions.columns import top_k
from cartwheel.functions.pair_sums import meetings, member_lists, pair_sums
from cartwheel.operators import graph
from cartwheel.session import cut_lineage

# So many products with the most buyers get a number, and a column of their own in comparisons.
POPULAR = 128
# Steps between 0 and 1 in which approximate statistics count scores.
SCORE_STEPS = 1_000_000


def _weighted_baskets(edges: DataFrame) -> DataFrame:
    """Baskets for :func:`meeting_baskets`, weighted by ``total_order``."""
    popular = F.col("bit").isNotNull()
    return cut_lineage(_numbered(edges.select("customer_id", "product_id", "total_order")).groupBy("customer_id").agg(
        F.collect_list(F.when(popular, F.struct("bit", "total_order"))).alias("x"),
        F.collect_list(F.when(~popular, F.struct("product_id", "total_order"))).alias("y")).select(
        "customer_id", F.col("x.bit").alias("popular"), F.col("x.total_order").alias("popular_weights"),
        F.col("y.product_id").alias("others"), F.col("y.total_order").alias("others_weights")))


def co_purchasers(edges: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Ordered pairs of different customers sharing a product.

    ``shared_products`` counts the distinct shared products and ``weight`` sums
    the neighbour's ``total_order`` over them.  ``customers`` optionally limits
    the first column to the given customer ids.
    """
    return meeting_baskets(_weighted_baskets(edges), POPULAR, customers)


def closest_purchasers(edges: DataFrame, customers: DataFrame, k: int) -> DataFrame:
    """For each of ``customers``, the ``k`` others who ordered most of the products they share.

    (customer_id, neighbor_id, weight) as in :func:`co_purchasers`.
    """
    near = meeting_baskets(_weighted_baskets(edges), POPULAR, customers, best=k)
    return top_k(near, ["customer_id"], [F.desc("weight"), F.asc("neighbor_id")], k).select(
        "customer_id", "neighbor_id", "weight")


def customer_baskets(edges: DataFrame) -> DataFrame:
    """Each customer's ascending list of distinct purchased products and its length."""
    return edges.groupBy("customer_id").agg(
        F.sort_array(F.collect_list("product_id")).alias("product_ids"),
        F.count(F.lit(1)).alias("basket_size"))


def _both_ways(scored: DataFrame) -> DataFrame:
    ways = F.array(*[F.struct(F.col(a).alias("customer_id"), F.col(b).alias("neighbor_id"))
                     for a, b in (("left_id", "right_id"), ("right_id", "left_id"))])
    return scored.select(F.explode(ways).alias("pair"), "score").select("pair.*", "score")


def _numbered(edges: DataFrame) -> DataFrame:
    """``edges`` with the number of the product, ``bit``, if it is one of the ``POPULAR`` with the most buyers."""
    by_buyers = [F.desc("buyers"), F.asc("product_id")]
    popular = (edges.groupBy("product_id").agg(F.count("*").alias("buyers")).orderBy(*by_buyers).limit(POPULAR)
               .select("product_id", (F.row_number().over(Window.orderBy(*by_buyers)) - 1).alias("bit")))
    return edges.join(F.broadcast(popular), "product_id", "left")


def basket_products(edges: DataFrame, cutoff: float) -> DataFrame:
    """Each purchase with the product's number, ``bit``, if it is popular, and whether customers must ``meet`` in it.

    A basket of n products leaves out its most popular ones, fewer than ``cutoff * n``.
    """
    basket = Window.partitionBy("customer_id")
    spare = F.ceil(F.count("*").over(basket) * cutoff - 1e-9) - 1
    place = F.row_number().over(basket.orderBy(F.asc_nulls_last("bit"), "product_id"))
    return _numbered(edges.select("customer_id", "product_id")).select(
        "customer_id", "product_id", "bit", (F.col("bit").isNull() | (place > spare)).alias("meet"))


def jaccard_pairs(edges: DataFrame, cutoff: float = 0.1, customers: DataFrame | None = None,
                  best: int | None = None) -> DataFrame:
    """(customer_id, neighbor_id, score) for every pair with Jaccard >= ``cutoff``, both ways.

    With ``customers`` only pairs whose first customer is listed are returned, for
    refreshing the lists of some customers.  With ``best`` pairs may be left out that are
    not among so many best of their first customer.
    """
    baskets = cut_lineage(basket_products(edges, cutoff).groupBy("customer_id").agg(
        F.collect_list("bit").alias("popular"),
        F.collect_list(F.when(F.col("bit").isNull(), F.col("product_id"))).alias("others")))
    return close_baskets(baskets, cutoff, POPULAR, customers, best)


# A pair at the cutoff of 0.1 meets in at least one of so many sketches with a
# probability of 99%, and nearly always when it is more similar.
SKETCHES = 44


def approx_jaccard_pairs(edges: DataFrame, cutoff: float = 0.1) -> DataFrame:
    """Jaccard pairs proposed by MinHash, with their exact scores.

    A customer's sketches are the products with the smallest hashes among their
    purchases.  Customers with an equal sketch are proposed, every other pair is
    left out unseen; this saves work where most baskets that overlap at all
    overlap little, as in a very wide catalog.
    """
    sketches = edges.groupBy("customer_id").agg(*[
        F.min(F.xxhash64("product_id", F.lit(i))).alias(f"s{i}") for i in range(SKETCHES)])
    placed = sketches.select("customer_id", F.explode(F.array(*[
        F.xxhash64(f"s{i}", F.lit(i)) for i in range(SKETCHES)])).alias("sketch"),
        F.lit(1).cast("long").alias("one"))
    lists = member_lists(placed, "sketch", "customer_id", "one")
    proposed = pair_sums(meetings(lists, lists, "sketch"), upper_only=True)
    baskets = edges.groupBy("customer_id").agg(F.collect_list("product_id").alias("products"))
    for side in ("left", "right"):
        proposed = proposed.join(baskets.select(F.col("customer_id").alias(f"{side}_id"),
                                                F.col("products").alias(side)), f"{side}_id")
    shared = F.size(F.array_intersect("left", "right"))
    scored = proposed.withColumn("score", shared / (F.size("left") + F.size("right") - shared)).where(
        F.col("score") >= cutoff)
    return _both_ways(scored)


def similar_customers(pairs: DataFrame, k: int = 3) -> DataFrame:
    """Each customer's ``k`` best neighbours by score, ties by smaller neighbour id."""
    ranked = top_k(pairs, ["customer_id"], [F.desc("score"), F.asc("neighbor_id")], k)
    return ranked.select("customer_id", "rank", "neighbor_id", "score")


def similarity_stats(customers: DataFrame, similar: DataFrame, exact: bool = True) -> DataFrame:
    """One row: customer count, kept edges and the score distribution.

    The 75th percentile interpolates linearly at position 0.75 x (n - 1).  With
    ``exact=False`` scores are first counted in ``SCORE_STEPS`` equal steps, which
    bounds the state however many different scores there are; each step counts
    with its smallest score.
    """
    steps = similar.withColumn("step", F.round(F.col("score") * SCORE_STEPS)) if not exact else (
        similar.withColumn("step", F.col("score")))
    counted = steps.groupBy("step").agg(
        F.count(F.lit(1)).alias("n"), F.min("score").alias("low"), F.max("score").alias("high"),
        F.sum("score").alias("total"))
    scores = counted.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("similarity_pairs"),
        F.min("low").cast("double").alias("min_score"),
        F.max("high").cast("double").alias("max_score"),
        (F.sum("total") / F.sum("n")).cast("double").alias("mean_score"),
        F.percentile("low", F.lit(0.75), F.col("n")).cast("double").alias("p75_score"))
    nodes = customers.agg(F.count(F.lit(1)).alias("nodes"))
    return nodes.crossJoin(scores)


def approx_product_buyers(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per product (HyperLogLog++), straight from order lines."""
    return lines.groupBy("product_id").agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("buyers_estimate"))


# Reference SQL over the raw tables (DuckDB dialect), used by the tests.

_PE = f"WITH pe AS ({graph.PURCHASE_EDGES_SQL})"

CO_PURCHASERS_SQL = f"""
{_PE}
SELECT a.customer_id, b.customer_id AS neighbor_id, COUNT(*) AS shared_products,
       CAST(SUM(b.total_order) AS BIGINT) AS weight
FROM pe a JOIN pe b ON a.product_id = b.product_id AND a.customer_id <> b.customer_id
GROUP BY a.customer_id, b.customer_id
"""

CUSTOMER_BASKETS_SQL = f"""
{_PE}
SELECT customer_id, list_sort(list(product_id)) AS product_ids, COUNT(*) AS basket_size
FROM pe GROUP BY customer_id
"""

JACCARD_PAIRS_SQL = f"""
{_PE},
sizes AS (SELECT customer_id, COUNT(*) AS n FROM pe GROUP BY customer_id),
ov AS (SELECT a.customer_id, b.customer_id AS neighbor_id, COUNT(*) AS shared
       FROM pe a JOIN pe b ON a.product_id = b.product_id AND a.customer_id <> b.customer_id
       GROUP BY a.customer_id, b.customer_id),
sc AS (SELECT ov.customer_id, ov.neighbor_id,
              CAST(shared AS DOUBLE) / (sa.n + sb.n - shared) AS score
       FROM ov JOIN sizes sa ON sa.customer_id = ov.customer_id
               JOIN sizes sb ON sb.customer_id = ov.neighbor_id)
SELECT * FROM sc WHERE score >= 0.1
"""

SIMILAR_CUSTOMERS_SQL = f"""
SELECT customer_id, rank, neighbor_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, neighbor_id) AS rank
  FROM ({JACCARD_PAIRS_SQL})) WHERE rank <= 3
"""

SIMILARITY_STATS_SQL = f"""
SELECT (SELECT COUNT(*) FROM ({graph.CUSTOMER_VERTICES_SQL})) AS nodes,
       COUNT(*) AS similarity_pairs, MIN(score) AS min_score, MAX(score) AS max_score,
       AVG(score) AS mean_score, quantile_cont(score, 0.75) AS p75_score
FROM ({SIMILAR_CUSTOMERS_SQL})
"""
