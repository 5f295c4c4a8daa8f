"""Recommendations for whole tables of requests.

Landing page (per customer)
    ``score(u, r) = sum of t(c, s)`` over every path ``u -> s <- c -> r`` with
    ``c != u`` and ``r != s``, where ``t(c, s)`` is the neighbour's order count
    on the shared product ``s``.  Enumerating paths costs billions of rows even
    on small data, so the score is factorised through a product-pair weight
    ``G(s, r) = sum over customers c who bought s and r of t(c, s)``::

        score(u, r) = sum_s A(u, s) G(s, r) - A(u, r) (Tot(u) + Pop(r) - t(u, r))

    ``A`` marks purchases, ``Tot(u)`` is u's total order lines and ``Pop(r)`` the
    product's; the subtracted term removes the paths through ``c = u`` and
    ``s = r`` (inclusion-exclusion).  The correction enters as extra rows of the
    same aggregation, so the score is one join and one aggregation.  A pair has
    a path exactly when its score is positive.

    The best products of a customer are nearly always popular ones.  Lists are
    therefore made of the ``TRIED`` most popular products first.  A product with at
    most n buyers adds at most the n largest ``t(c, s)`` for each s in the basket; a
    list whose last score is above that sum is final.  Only customers for whom this
    leaves a doubt are scored again, against four times as many products each time.

Product view / add to cart (per customer and seed product)
    A request is answered only if the customer has an interaction edge to the
    seed ("the gate").  Past the gate the answer depends only on the seed, so
    candidate lists are computed once per distinct seed and joined back to the
    requests: the seed's buyers (the peers) and the same-category products they
    interacted with (view) or bought (cart, seed excluded), ranked by
    popularity.  Joining requests to a popular seed's list emits rows in
    proportion to the output.  The lists are dealt out anew before the join, so
    that it shuffles both sides itself and adaptive execution can split the rows
    of a popular seed across tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import CART, LANDING, VIEW, splittable, top_k
from cartwheel.functions.pair_sums import best_of_few, meetings, member_lists, pair_sums
from cartwheel.operators import catalog, graph, prepare, similarity
from cartwheel.operators.graph import Catalog, Graph
from cartwheel.session import cut_lineage

LANDING_K = 10
CART_K = 10
TRIED = 512


def product_popularity(products: DataFrame, edges: DataFrame) -> DataFrame:
    """Total order lines per catalog product, 0 for products never bought."""
    sums = edges.groupBy("product_id").agg(F.sum("total_order").alias("total_order"))
    return (products.select("product_id").join(sums, "product_id", "left")
            .select("product_id", F.coalesce("total_order", F.lit(0)).cast("long")
                    .alias("total_order")))


def product_pair_weights(edges: DataFrame, shared: DataFrame | None = None,
                         products: DataFrame | None = None) -> DataFrame:
    """``G(s, r)``: sum of ``t(c, s)`` over customers c who bought both s and r.

    ``shared`` and ``products`` optionally limit s and r to their ``product_id``.
    """
    left, right = (edges if only is None else edges.join(only.select("product_id"), "product_id", "left_semi")
                   for only in (shared, products))
    right = right.withColumn("one", F.lit(1).cast("long"))
    return pair_sums(meetings(
        member_lists(left, "customer_id", "product_id", "total_order"),
        member_lists(right, "customer_id", "product_id", "one"), "customer_id")).select(
        F.col("left_id").alias("shared_product_id"), F.col("right_id").alias("product_id"),
        F.col("weight").alias("g"))


def _excess(scored: DataFrame, weights: DataFrame) -> DataFrame:
    """The paths through c = u and s = r, which every purchase of u adds too much, below 0."""
    totals = scored.groupBy("customer_id").agg(F.sum("total_order").alias("customer_total"))
    popularity = weights.where(F.col("shared_product_id") == F.col("product_id")).select(
        "product_id", F.col("g").alias("popularity"))
    return scored.join(totals, "customer_id").join(popularity, "product_id").select(
        F.col("customer_id").alias("left_id"), F.col("product_id").alias("right_id"),
        (F.col("total_order") - F.col("customer_total") - F.col("popularity")).alias("weight"))


def landing_scores(edges: DataFrame, customers: DataFrame | None = None,
                   best: int | None = None, weights: DataFrame | None = None) -> DataFrame:
    """(customer_id, product_id, score) for every pair reached by a three-hop path.

    ``customers`` optionally limits the scored customers; neighbours and the
    weights always range over all purchase edges.  The buyers of a product meet
    the product's weights, and the sums of these meetings are the scores.  With
    ``best`` only that many highest scores are returned per customer.  ``weights`` are the
    stored :func:`product_pair_weights`, if only some products are to be scored.
    """
    scored = edges if customers is None else edges.join(
        customers.select("customer_id").distinct(), "customer_id", "left_semi")
    weights = weights or cut_lineage(product_pair_weights(edges))
    buyers = member_lists(scored.withColumn("one", F.lit(1).cast("long")), "product_id",
                          "customer_id", "one")
    lists = member_lists(weights, "shared_product_id", "product_id", "g").withColumnRenamed(
        "shared_product_id", "product_id")
    return (pair_sums(meetings(buyers, lists, "product_id"), also=_excess(scored, weights), best=best)
            .where(F.col("weight") > 0)
            .select(F.col("left_id").alias("customer_id"), F.col("right_id").alias("product_id"),
                    F.col("weight").alias("score")))


def _popular_landing_scores(edges: DataFrame, customers: DataFrame | None, k: int, popular: DataFrame) -> DataFrame:
    """The ``k`` highest :func:`landing_scores` of each customer among a few ``popular`` products."""
    scored = edges if customers is None else edges.join(
        customers.select("customer_id").distinct(), "customer_id", "left_semi")
    shared = None if customers is None else scored.select("product_id").distinct()
    weights = cut_lineage(product_pair_weights(edges, shared, popular))
    return best_of_few(
        scored.select(F.col("product_id").alias("group"), F.col("customer_id").alias("left_id")),
        weights.select(F.col("shared_product_id").alias("group"), F.col("product_id").alias("right_id"),
                       F.col("g").alias("weight")),
        _excess(scored, weights), sorted(r.product_id for r in popular.collect()), k).select(
        F.col("left_id").alias("customer_id"), F.col("right_id").alias("product_id"),
        F.col("weight").alias("score"))


def _most_of_others(edges: DataFrame, buyers: int) -> DataFrame:
    """Per shared product s, the most that a product with at most ``buyers`` buyers can gain from it."""
    by_weight = Window.partitionBy("product_id").orderBy(F.desc("total_order"))
    taken = F.least("n", F.greatest(F.lit(0), buyers + F.col("n") - F.sum("n").over(by_weight)))
    return (edges.groupBy("product_id", "total_order").agg(F.count("*").alias("n"))
            .withColumn("gain", F.col("total_order") * taken)
            .groupBy("product_id").agg(F.sum("gain").alias("gain")))


def best_landing_scores(edges: DataFrame, customers: DataFrame | None, k: int) -> DataFrame:
    """The ``k`` highest :func:`landing_scores` of each customer."""
    ranked = edges.groupBy("product_id").agg(F.count("*").alias("buyers")).orderBy(F.desc("buyers"), "product_id")
    tried, final = TRIED, []
    while True:
        popular = cut_lineage(ranked.limit(tried))
        next_one = ranked.offset(tried).first()
        lists = cut_lineage(_popular_landing_scores(edges, customers, k, popular))
        if next_one is None:
            break
        last = lists.groupBy("customer_id").agg(F.when(F.count("*") == k, F.min("score")).alias("last"))
        baskets = edges if customers is None else edges.join(customers, "customer_id", "left_semi")
        doubtful = cut_lineage(
            baskets.select("customer_id", "product_id").join(_most_of_others(edges, next_one.buyers), "product_id")
            .groupBy("customer_id").agg(F.sum("gain").alias("most")).join(last, "customer_id", "left")
            .where(F.coalesce("last", F.lit(0)) <= F.col("most")).select("customer_id"))
        if doubtful.isEmpty():
            break
        final.append(lists.join(doubtful, "customer_id", "left_anti"))
        customers, tried = doubtful, 4 * tried
    return reduce(DataFrame.unionByName, [*final, lists])


def _with_names(df: DataFrame, vertices: DataFrame) -> DataFrame:
    return df.join(vertices.select("product_id", "product_name"), "product_id", "left")


def recommend_landing(edges: DataFrame, vertices: DataFrame,
                      customers: DataFrame | None = None, k: int = LANDING_K) -> DataFrame:
    """Top ``k`` landing products per customer by score, ties by smaller product id."""
    ranked = top_k(best_landing_scores(edges, customers, k), ["customer_id"],
                   [F.desc("score"), F.asc("product_id")], k)
    return _with_names(ranked, vertices).select(
        "customer_id", "rank", "product_id", "product_name", "score")


def landing_requests(requests: DataFrame) -> DataFrame:
    """Distinct customers of requests for the landing page (any seed ignored)."""
    return requests.where(F.col("page") == F.lit(LANDING)).select("customer_id").distinct()


def seed_requests(requests: DataFrame, pages: tuple[str, ...]) -> DataFrame:
    """Distinct (customer_id, seed_product_id) of requests on ``pages`` with a seed."""
    return (requests.where(F.col("page").isin(*pages) & F.col("seed_product_id").isNotNull())
            .select("customer_id", "seed_product_id").distinct())


def open_gate(requests: DataFrame, interactions: DataFrame) -> DataFrame:
    """Requests whose (customer, seed) has an interaction edge, of any event type."""
    gate = interactions.select("customer_id", F.col("product_id").alias("seed_product_id"))
    return requests.join(gate, ["customer_id", "seed_product_id"], "left_semi")


def _seed_peer_rows(seeds: DataFrame, g: Graph) -> DataFrame:
    """The rows of ``seeds`` that have a category, with their ``category_id`` and each buyer as ``peer_id``."""
    categories = g.product_categories.select(F.col("product_id").alias("seed_product_id"),
                                             "category_id")
    buyers = g.purchase_edges.select(F.col("product_id").alias("seed_product_id"),
                                     F.col("customer_id").alias("peer_id"))
    return (splittable(seeds.join(categories, "seed_product_id"))
            .join(buyers, "seed_product_id"))


def seed_peers(requests: DataFrame, g: Graph) -> DataFrame:
    """Per gated request, the seed's buyers (``peer_id``) and the seed's category."""
    return _seed_peer_rows(open_gate(requests, g.interaction_edges), g).select(
        "customer_id", "seed_product_id", "peer_id", "category_id")


def seed_candidates(seeds: DataFrame, g: Graph, peer_edges: DataFrame,
                    include_seed: bool) -> DataFrame:
    """Distinct (seed_product_id, product_id): same-category products of the seed's peers.

    ``peer_edges`` are the peers' interaction edges (view lists) or purchase
    edges (cart lists).  Joining on (peer, category) keeps only same-category
    products, so rows of other categories are never produced.  The join's
    output is linear in its inputs; adaptive execution splits a skewed
    partition if one peer holds many rows.
    """
    peers = _seed_peer_rows(seeds.select("seed_product_id").distinct(), g)
    peer_items = (peer_edges.select(F.col("customer_id").alias("peer_id"), "product_id")
                  .join(g.product_categories.select("product_id", "category_id"), "product_id"))
    reached = peers.join(peer_items, ["peer_id", "category_id"])
    candidates = reached.select("seed_product_id", "product_id").distinct()
    if not include_seed:
        candidates = candidates.where(F.col("product_id") != F.col("seed_product_id"))
    return candidates


def _candidates_for_requests(requests: DataFrame, g: Graph, peer_edges: DataFrame,
                             include_seed: bool) -> DataFrame:
    gated = open_gate(requests, g.interaction_edges)
    candidates = seed_candidates(gated, g, peer_edges, include_seed)
    return (gated.join(splittable(candidates), "seed_product_id")
            .select("customer_id", "seed_product_id", "product_id"))


def view_candidates(requests: DataFrame, g: Graph) -> DataFrame:
    """Per gated request: distinct same-category products its peers interacted with."""
    return _candidates_for_requests(requests, g, g.interaction_edges, include_seed=True)


def cart_candidates(requests: DataFrame, g: Graph) -> DataFrame:
    """Per gated request: distinct same-category products its peers bought, seed excluded."""
    return _candidates_for_requests(requests, g, g.purchase_edges, include_seed=False)


def seed_lists(seeds: DataFrame, g: Graph, popularity: DataFrame, peer_edges: DataFrame,
               include_seed: bool, k: int | None) -> DataFrame:
    """Ranked list per seed: (seed_product_id, rank, product_id, product_name, total_order)."""
    candidates = seed_candidates(seeds, g, peer_edges, include_seed).join(popularity, "product_id")
    ranked = top_k(candidates, ["seed_product_id"],
                   [F.desc("total_order"), F.asc("product_id")], k)
    return _with_names(ranked, g.product_vertices).select(
        "seed_product_id", "rank", "product_id", "product_name", "total_order")


def _answer_seed_requests(gated: DataFrame, g: Graph, popularity: DataFrame,
                          peer_edges: DataFrame, include_seed: bool, k: int | None) -> DataFrame:
    lists = seed_lists(gated, g, popularity, peer_edges, include_seed, k)
    return (gated.join(splittable(lists), "seed_product_id")
            .select("customer_id", "seed_product_id", "rank", "product_id", "product_name",
                    "total_order"))


def recommend_view(requests: DataFrame, g: Graph, popularity: DataFrame,
                   k: int | None = None, gated: bool = False) -> DataFrame:
    """All view candidates per gated (customer, seed), by popularity then product id.

    ``gated`` says that every request is known to have its interaction edge.
    """
    requests = requests if gated else open_gate(requests, g.interaction_edges)
    return _answer_seed_requests(requests, g, popularity, g.interaction_edges, True, k)


def recommend_cart(requests: DataFrame, g: Graph, popularity: DataFrame,
                   k: int | None = CART_K, gated: bool = False) -> DataFrame:
    """Up to ``k`` cart candidates per gated (customer, seed), deduplicated before the limit."""
    requests = requests if gated else open_gate(requests, g.interaction_edges)
    return _answer_seed_requests(requests, g, popularity, g.purchase_edges, False, k)


def category_top_products(g: Graph | Catalog, popularity: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most popular products of each category, ties by smaller product id."""
    ranked = top_k(g.product_categories.select("product_id", "category_id").join(popularity,
                                                                                 "product_id"),
                   ["category_id"], [F.desc("total_order"), F.asc("product_id")], k)
    return _with_names(ranked, g.product_vertices).select(
        "category_id", "rank", "product_id", "product_name", "total_order")


def served_seed_lists(g: Graph, popularity: DataFrame) -> DataFrame:
    """The view and cart list of every product that has a category and a buyer."""
    seeds = g.product_categories.join(g.purchase_edges, "product_id", "left_semi").select(
        F.col("product_id").alias("seed_product_id"))
    lists = [seed_lists(seeds, g, popularity, peer_edges, include_seed, k).select(
        F.lit(page).alias("page"), "*")
        for page, peer_edges, include_seed, k in ((VIEW, g.interaction_edges, True, None),
                                                  (CART, g.purchase_edges, False, CART_K))]
    return reduce(DataFrame.unionByName, lists)


def recommend_from_similar(edges: DataFrame, similar: DataFrame, vertices: DataFrame,
                           k: int = 10) -> DataFrame:
    """Products that a customer's most similar customers bought and the customer did not."""
    bought = edges.select(F.col("customer_id").alias("neighbor_id"), "product_id", "total_order")
    candidates = (similar.select("customer_id", "neighbor_id").join(bought, "neighbor_id")
                  .groupBy("customer_id", "product_id")
                  .agg(F.count("*").alias("neighbours"), F.sum("total_order").alias("total_order"))
                  .join(edges.select("customer_id", "product_id"), ["customer_id", "product_id"],
                        "left_anti"))
    ranked = top_k(candidates, ["customer_id"],
                   [F.desc("neighbours"), F.desc("total_order"), F.asc("product_id")], k)
    return _with_names(ranked, vertices).select(
        "customer_id", "rank", "product_id", "product_name", "neighbours", "total_order")


def products_bought_together(lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Each product's ``k`` most frequent companions in an order, with confidence and lift."""
    held = (lines.select("order_id", "product_id").distinct()
            .join(products.select("product_id"), "product_id", "left_semi")
            .withColumn("one", F.lit(1).cast("long")))
    lists = member_lists(held, "order_id", "product_id", "one")
    together = pair_sums(meetings(lists, lists, "order_id")).where(
        F.col("left_id") != F.col("right_id")).select(
        F.col("left_id").alias("product_id"), F.col("right_id").alias("partner_id"),
        F.col("weight").alias("orders_together"))
    ranked = top_k(together, ["product_id"], [F.desc("orders_together"), F.asc("partner_id")], k)
    orders = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    everything = held.agg(F.count_distinct("order_id").alias("all_orders"))
    confidence = F.col("orders_together") / F.col("orders")
    return (ranked.join(orders, "product_id")
            .join(orders.select(F.col("product_id").alias("partner_id"),
                                F.col("orders").alias("partner_orders")), "partner_id")
            .join(F.broadcast(everything))  # one row
            .select("product_id", "rank", "partner_id", "orders_together",
                    confidence.alias("confidence"),
                    (F.col("orders_together") * F.col("all_orders")
                     / (F.col("orders") * F.col("partner_orders"))).alias("lift")))


_LOG_COLUMNS = ["request_id", "page", "customer_id", "seed_product_id", "rank", "product_id",
                "product_name", "score"]


def answer_from_lists(log: DataFrame, landing_lists: DataFrame, served_lists: DataFrame,
                      interactions: DataFrame) -> DataFrame:
    """Answer requests by looking up stored landing lists and :func:`served_seed_lists`."""
    keys = log.select("request_id", "page", "customer_id", "seed_product_id")
    landing = keys.where(F.col("page") == F.lit(LANDING)).join(landing_lists, "customer_id")
    seeded = keys.where(F.col("page").isin(VIEW, CART) & F.col("seed_product_id").isNotNull())
    listed = open_gate(seeded, interactions).join(served_lists, ["page", "seed_product_id"])
    return landing.select(*_LOG_COLUMNS).unionByName(
        listed.withColumn("score", F.col("total_order")).select(*_LOG_COLUMNS))


def answer_request_log(log: DataFrame, g: Graph, popularity: DataFrame) -> DataFrame:
    """One row per (request_id, rank): the list each logged request's page calls for.

    Landing rows carry the landing score, view and cart rows the popularity.
    Lists are computed once per customer or seed and joined back to every
    request, so repeated requests cost nothing extra.
    """
    keys = log.select("request_id", "page", "customer_id", "seed_product_id")
    landing_log = keys.where(F.col("page") == F.lit(LANDING))
    landing = recommend_landing(g.purchase_edges, g.product_vertices,
                                landing_requests(log))
    answered = [landing_log.join(landing, "customer_id").select(*_LOG_COLUMNS)]
    for page, peer_edges, include_seed, k in ((VIEW, g.interaction_edges, True, None),
                                              (CART, g.purchase_edges, False, CART_K)):
        page_log = keys.where((F.col("page") == F.lit(page))
                              & F.col("seed_product_id").isNotNull())
        requests = open_gate(page_log.select("customer_id", "seed_product_id").distinct(),
                             g.interaction_edges)
        lists = seed_lists(requests, g, popularity, peer_edges, include_seed, k)
        gated_log = open_gate(page_log, g.interaction_edges)
        answered.append(gated_log.join(splittable(lists), "seed_product_id")
                        .withColumn("score", F.col("total_order"))
                        .select(*_LOG_COLUMNS))
    return reduce(DataFrame.unionByName, answered)


# Reference SQL over the raw tables (DuckDB dialect), used by the tests.  The
# landing queries enumerate the three-hop paths directly, as the score is
# defined, rather than using the factorised form above.

_CTES = f"""
pe AS ({graph.PURCHASE_EDGES_SQL}),
ie AS ({graph.INTERACTION_EDGES_SQL}),
pc AS ({catalog.PRODUCT_CATEGORIES_SQL}),
pop AS (SELECT p.product_id, CAST(COALESCE(SUM(pe.total_order), 0) AS BIGINT) AS total_order
        FROM products p LEFT JOIN pe ON pe.product_id = p.product_id GROUP BY p.product_id)
"""

PRODUCT_POPULARITY_SQL = f"""
WITH {_CTES} SELECT product_id, total_order FROM pop
"""


def _landing_paths_sql(customer_filter: str) -> str:
    return f"""
SELECT u.customer_id, r.product_id, CAST(SUM(c.total_order) AS BIGINT) AS score
FROM pe u JOIN pe c ON c.product_id = u.product_id AND c.customer_id <> u.customer_id
JOIN pe r ON r.customer_id = c.customer_id AND r.product_id <> u.product_id
WHERE {customer_filter}
GROUP BY u.customer_id, r.product_id
"""


LANDING_SCORES_SQL = f"""
WITH {_CTES} {_landing_paths_sql("TRUE")}
"""


def _landing_top_body(customer_filter: str) -> str:
    return f"""
sc AS ({_landing_paths_sql(customer_filter)}),
rk AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id)
              AS rank FROM sc)
SELECT rk.customer_id, rk.rank, rk.product_id, p.product_name, rk.score
FROM rk JOIN products p ON p.product_id = rk.product_id WHERE rk.rank <= 10
"""


def _landing_top_sql(customer_filter: str) -> str:
    return f"WITH {_CTES}, {_landing_top_body(customer_filter)}"


_LANDING_REQUESTERS = "u.customer_id IN (SELECT customer_id FROM rec_requests WHERE page = 'landing')"

RECOMMEND_LANDING_SQL = _landing_top_sql(_LANDING_REQUESTERS)

LANDING_ALL_CUSTOMERS_SQL = _landing_top_sql("TRUE")


def _gated_sql(requests: str) -> str:
    return f"""
SELECT * FROM ({requests}) q WHERE EXISTS (
  SELECT 1 FROM ie WHERE ie.customer_id = q.customer_id AND ie.product_id = q.seed_product_id)
"""


def _seed_requests_sql(pages: str) -> str:
    return f"""
SELECT DISTINCT customer_id, seed_product_id FROM rec_requests
WHERE page IN ({pages}) AND seed_product_id IS NOT NULL
"""


_INTERACTION_REQUESTS = "SELECT customer_id, product_id AS seed_product_id FROM ie"


def _seed_peers_sql(requests: str) -> str:
    return f"""
SELECT g.customer_id, g.seed_product_id, pe.customer_id AS peer_id, pc.category_id
FROM ({_gated_sql(requests)}) g
JOIN pc ON pc.product_id = g.seed_product_id
JOIN pe ON pe.product_id = g.seed_product_id
"""


def _candidates_sql(requests: str, peer_edges: str, exclude_seed: bool) -> str:
    seed_filter = "AND e.product_id <> sp.seed_product_id" if exclude_seed else ""
    return f"""
SELECT DISTINCT sp.customer_id, sp.seed_product_id, e.product_id
FROM ({_seed_peers_sql(requests)}) sp
JOIN {peer_edges} e ON e.customer_id = sp.peer_id {seed_filter}
JOIN pc c2 ON c2.product_id = e.product_id AND c2.category_id = sp.category_id
"""


def _ranked_list_sql(requests: str, peer_edges: str, exclude_seed: bool, limit: str) -> str:
    return f"""
SELECT customer_id, seed_product_id, rank, product_id, product_name, total_order FROM (
  SELECT c.customer_id, c.seed_product_id, c.product_id, p.product_name, pop.total_order,
         row_number() OVER (PARTITION BY c.customer_id, c.seed_product_id
                            ORDER BY pop.total_order DESC, c.product_id) AS rank
  FROM ({_candidates_sql(requests, peer_edges, exclude_seed)}) c
  JOIN pop ON pop.product_id = c.product_id
  JOIN products p ON p.product_id = c.product_id)
WHERE {limit}
"""


_BOTH_PAGES = _seed_requests_sql("'view', 'cart'")

SEED_PEERS_SQL = f"WITH {_CTES} {_seed_peers_sql(_BOTH_PAGES)}"
VIEW_CANDIDATES_SQL = f"WITH {_CTES} {_candidates_sql(_BOTH_PAGES, 'ie', False)}"
CART_CANDIDATES_SQL = f"WITH {_CTES} {_candidates_sql(_BOTH_PAGES, 'pe', True)}"
_VIEW_PAGE = _seed_requests_sql("'view'")
_CART_PAGE = _seed_requests_sql("'cart'")
RECOMMEND_VIEW_SQL = f"WITH {_CTES} {_ranked_list_sql(_VIEW_PAGE, 'ie', False, 'TRUE')}"
RECOMMEND_CART_SQL = f"WITH {_CTES} {_ranked_list_sql(_CART_PAGE, 'pe', True, 'rank <= 10')}"
RECOMMEND_VIEW_ALL_SQL = f"WITH {_CTES} {_ranked_list_sql(_INTERACTION_REQUESTS, 'ie', False, 'TRUE')}"
RECOMMEND_CART_ALL_SQL = f"WITH {_CTES} {_ranked_list_sql(_INTERACTION_REQUESTS, 'pe', True, 'rank <= 10')}"

CATEGORY_TOP_PRODUCTS_SQL = f"""
WITH {_CTES}
SELECT category_id, rank, product_id, product_name, total_order FROM (
  SELECT pc.category_id, pc.product_id, p.product_name, pop.total_order,
         row_number() OVER (PARTITION BY pc.category_id
                            ORDER BY pop.total_order DESC, pc.product_id) AS rank
  FROM pc JOIN pop ON pop.product_id = pc.product_id
  JOIN products p ON p.product_id = pc.product_id)
WHERE rank <= 10
"""

_ANSWER_LOG_BODY = f"""
landing AS (WITH {_landing_top_body(_LANDING_REQUESTERS)}),
vw AS ({_ranked_list_sql(_VIEW_PAGE, 'ie', False, 'TRUE')}),
ct AS ({_ranked_list_sql(_CART_PAGE, 'pe', True, 'rank <= 10')}),
answers AS (
  SELECT r.request_id, r.page, r.customer_id, r.seed_product_id, l.rank, l.product_id,
         l.product_name, l.score
  FROM rec_requests r JOIN landing l ON l.customer_id = r.customer_id WHERE r.page = 'landing'
  UNION ALL
  SELECT r.request_id, r.page, r.customer_id, r.seed_product_id, v.rank, v.product_id,
         v.product_name, v.total_order
  FROM rec_requests r JOIN vw v
    ON v.customer_id = r.customer_id AND v.seed_product_id = r.seed_product_id
  WHERE r.page = 'view'
  UNION ALL
  SELECT r.request_id, r.page, r.customer_id, r.seed_product_id, c.rank, c.product_id,
         c.product_name, c.total_order
  FROM rec_requests r JOIN ct c
    ON c.customer_id = r.customer_id AND c.seed_product_id = r.seed_product_id
  WHERE r.page = 'cart')
"""

ANSWER_REQUEST_LOG_SQL = f"""
WITH {_CTES}, {_ANSWER_LOG_BODY}
SELECT * FROM answers
"""

UNANSWERED_REQUESTS_SQL = f"""
WITH {_CTES}, {_ANSWER_LOG_BODY}
SELECT r.request_id, r.page,
  CASE
    WHEN r.page IS NULL OR r.page NOT IN ('landing', 'view', 'cart') THEN 'bad_page'
    WHEN r.page IN ('view', 'cart') AND r.seed_product_id IS NULL THEN 'no_seed'
    WHEN r.customer_id NOT IN (SELECT customer_id FROM pe) THEN 'unknown_customer'
    WHEN r.page IN ('view', 'cart') AND NOT EXISTS (
      SELECT 1 FROM ie WHERE ie.customer_id = r.customer_id
                         AND ie.product_id = r.seed_product_id) THEN 'closed_gate'
    WHEN r.page IN ('view', 'cart')
         AND r.seed_product_id NOT IN (SELECT product_id FROM pc) THEN 'no_category'
    ELSE 'no_candidates'
  END AS reason
FROM rec_requests r
WHERE r.request_id NOT IN (SELECT request_id FROM answers)
"""

RECOMMEND_FROM_SIMILAR_SQL = f"""
WITH sim AS ({similarity.SIMILAR_CUSTOMERS_SQL}), pe AS ({graph.PURCHASE_EDGES_SQL}),
c AS (SELECT sim.customer_id, pe.product_id, COUNT(*) AS neighbours, SUM(total_order) AS total_order
      FROM sim JOIN pe ON pe.customer_id = sim.neighbor_id
      WHERE NOT EXISTS (SELECT 1 FROM pe own WHERE own.customer_id = sim.customer_id
                        AND own.product_id = pe.product_id)
      GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id
             ORDER BY neighbours DESC, total_order DESC, product_id) AS rank FROM c)
SELECT r.customer_id, r.rank, r.product_id, p.product_name, r.neighbours,
       CAST(r.total_order AS BIGINT) AS total_order
FROM r JOIN products p USING (product_id) WHERE rank <= 10
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH held AS (SELECT DISTINCT order_id, product_id FROM ({prepare.ORDER_LINES_SQL})
              WHERE product_id IN (SELECT product_id FROM products)),
n AS (SELECT product_id, COUNT(*) AS orders FROM held GROUP BY 1),
t AS (SELECT a.product_id, b.product_id AS partner_id, COUNT(*) AS orders_together
      FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id
      GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id
             ORDER BY orders_together DESC, partner_id) AS rank FROM t)
SELECT r.product_id, r.rank, r.partner_id, r.orders_together, r.orders_together / a.orders AS confidence,
       r.orders_together * (SELECT COUNT(DISTINCT order_id) FROM held) / (a.orders * b.orders) AS lift
FROM r JOIN n a ON a.product_id = r.product_id JOIN n b ON b.product_id = r.partner_id
WHERE rank <= 10
"""
