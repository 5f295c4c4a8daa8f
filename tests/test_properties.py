"""Laws, brute-force comparisons and skew cases that the reference SQL cannot state."""

import tempfile
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.functions import baskets
from cartwheel.operators import communities, graph, influence, prepare, recommend, similarity
from cartwheel.plans import batch, stored
from cartwheel.sources.tables import SCHEMAS, RawTables
from tests.fixture import write_fixture
from tests.oracle import assert_matches, sql_rows


@pytest.mark.parametrize("cells", [7, 2_000_000])
def test_best_neighbours_from_blocks_equal_those_of_all_pairs(spark, monkeypatch, cells):
    """Made-up baskets with many equal scores and copies, some of the customers only."""
    monkeypatch.setattr(baskets, "CELLS", cells)
    monkeypatch.setattr(similarity, "POPULAR", 5)
    rng = np.random.default_rng(5)
    held = {c: set(rng.integers(0, 30, rng.integers(1, 9)).tolist()) if c % 5 else {1, 2, 29} for c in range(90)}
    edges = spark.createDataFrame([(c, p) for c, x in held.items() for p in x], "customer_id long, product_id long")
    some = spark.createDataFrame([(c,) for c in range(0, 90, 2)], "customer_id long")
    expected = set()
    for c in range(0, 90, 2):
        scores = sorted((-len(held[c] & x) / len(held[c] | x), n) for n, x in held.items() if n != c)
        expected |= {(c, i + 1, n, -s) for i, (s, n) in enumerate(scores[:3]) if -s >= 0.1}
    pairs = similarity.jaccard_pairs(edges, 0.1, some, best=3)
    assert {tuple(r) for r in similarity.similar_customers(pairs, 3).collect()} == expected
    assert pairs.count() < similarity.jaccard_pairs(edges, 0.1, some).count()


def test_co_purchasers_from_blocks_equal_those_of_all_pairs(spark, monkeypatch):
    """Made-up purchases, a few pairs counted at a time and no row sent on to be added up."""
    monkeypatch.setattr(baskets, "CELLS", 7)
    monkeypatch.setattr(similarity, "POPULAR", 5)
    rng = np.random.default_rng(8)
    held = rng.integers(1, 9, (60, 30)) * (rng.random((60, 30)) < 0.1)
    edges = spark.createDataFrame([(int(c), int(p), int(held[c, p])) for c, p in zip(*np.nonzero(held))],
                                  "customer_id long, product_id long, total_order long")
    some = spark.createDataFrame([(c,) for c in range(0, 60, 2)], "customer_id long")
    shared, weight = (held > 0).astype(int) @ (held > 0).T, (held > 0) @ held.T
    expected = {(c, n, shared[c, n], weight[c, n]) for c, n in zip(*np.nonzero(shared)) if c != n and c % 2 == 0}
    found = similarity.co_purchasers(edges, some)
    assert {tuple(r) for r in found.collect()} == expected
    assert "left_id" not in found._jdf.queryExecution().toString()
    closest = {c: sorted((-w, n) for a, n, _, w in expected if a == c)[:4] for c in range(0, 60, 2)}
    assert {tuple(r) for r in similarity.closest_purchasers(edges, some, 4).collect()} == {
        (c, n, -w) for c, near in closest.items() for w, n in near}


def test_baskets_reach_comparisons_in_rows_of_their_own(spark):
    """Rows that hold a whole block of baskets would fill the memory of a task."""
    edges = spark.createDataFrame([(c, p, 1) for c in range(9) for p in range(c, 9)],
                                  "customer_id long, product_id long, total_order long")
    for pairs in (similarity.jaccard_pairs(edges, 0.1), similarity.co_purchasers(edges)):
        assert "collect_list" not in pairs._jdf.queryExecution().optimizedPlan().toString()


def _skewed_root(spark):
    """Made-up raw tables where one product is in almost every basket."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rng = np.random.default_rng(11)
    orders, lines, events = [], [], []
    order_id = 0
    for customer in range(1, 121):
        for number in range(1, 4):
            order_id += 1
            orders.append((order_id, customer, "prior", number, 0, 0, None))
            basket = {1} if customer % 7 else set()
            basket |= set(int(p) for p in rng.integers(2, 40, rng.integers(1, 5)))
            for pos, product in enumerate(sorted(basket)):
                lines.append((order_id, product, pos + 1, int(number > 1)))
        events.append((None, customer, "view", 1, None))
        events.append((None, customer, "view", int(rng.integers(2, 40)), None))
    ts = F.lit("2026-03-02 00:00:00").cast("timestamp")
    tables = {
        "aisles": [(1, "hot", 1), (2, "cold", 2)],
        "products": [(p, f"p{p}", 1 + p % 2, 0) for p in range(1, 40)],
        "customer_orders": orders, "order_products": lines,
        "rec_requests": [(i, None, c, "view" if i % 2 else "cart", 1)
                         for i, c in enumerate(range(1, 121))],
    }
    for name, data in tables.items():
        df = spark.createDataFrame(data, SCHEMAS[name])
        if name == "rec_requests":
            df = df.withColumn("requested_at", ts).select(*SCHEMAS[name].fieldNames())
        df.coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    for name in ("shop_events", "app_events"):
        df = spark.createDataFrame(events, SCHEMAS[name]).withColumn("event_ts", ts)
        df.select(*SCHEMAS[name].fieldNames()).coalesce(1).write.mode("overwrite") \
            .parquet(f"{root}/{name}.parquet")
    return root


def test_hot_product_matches_brute_force(spark):
    root = _skewed_root(spark)
    assert_matches(batch.co_purchasers(spark, root), root, similarity.CO_PURCHASERS_SQL)
    assert_matches(batch.jaccard_pairs(spark, root), root, similarity.JACCARD_PAIRS_SQL)
    assert_matches(batch.landing_scores(spark, root), root, recommend.LANDING_SCORES_SQL)
    assert_matches(batch.recommend_view(spark, root), root, recommend.RECOMMEND_VIEW_SQL)
    assert_matches(batch.recommend_cart(spark, root), root, recommend.RECOMMEND_CART_SQL)
    assert_matches(batch.answer_request_log(spark, root), root,
                   recommend.ANSWER_REQUEST_LOG_SQL)


def test_a_hot_seed_is_split_in_the_final_plan(spark):
    """With low thresholds, adaptive execution splits the buyers of the product in nearly every basket."""
    low = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
           "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256b",
           "spark.sql.adaptive.coalescePartitions.enabled": "false",
           "spark.sql.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    root = _skewed_root(spark)
    before = {key: spark.conf.get(key, None) for key in low}
    try:
        for key, value in low.items():
            spark.conf.set(key, value)
        for query in (batch.seed_peers, batch.recommend_view, batch.rejected_event_rows, batch.interaction_edges):
            df = query(spark, root)
            df.collect()
            assert "skew=true" in df._jdf.queryExecution().executedPlan().toString(), query.__name__
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_purchase_counts_do_not_depend_on_partitioning(spark, roots):
    t = RawTables(spark, roots["odd"])
    lines = batch.raw_order_lines(t)
    one = sorted(map(tuple, prepare.purchase_counts(lines.repartition(1)).collect()))
    many = sorted(map(tuple, prepare.purchase_counts(lines.repartition(13, "order_id")).collect()))
    assert one == many


def test_order_items_fail_on_bad_flags(spark):
    bad = spark.createDataFrame([(1, 2, 1, "1"), (1, 3, 2, "1.5")],
                                "order_id long, product_id long, add_to_cart_order long, "
                                "reordered string")
    with pytest.raises(Exception):
        prepare.order_items(bad).collect()
    null = spark.createDataFrame([(1, 2, 1, None)], SCHEMAS["order_products"])
    with pytest.raises(Exception):
        prepare.order_items(null).collect()


def test_upsert_is_idempotent_and_equals_both_sources(spark, roots):
    root = roots["odd"]
    merged = stored.upsert_interactions(spark, root)
    again = graph.upsert_interactions(merged, merged)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    assert_matches(merged, root, graph.INTERACTION_EDGES_SQL)


def test_single_requests_equal_batch_answers(spark, roots):
    root = roots["sf0.001"]
    t = RawTables(spark, root)
    g = batch.raw_graph(t)
    pop = recommend.product_popularity(t.products, g.purchase_edges)
    requests = recommend.seed_requests(t.rec_requests, ("view",)).collect()[:5]
    together = recommend.recommend_view(
        spark.createDataFrame(requests, "customer_id long, seed_product_id long"), g, pop)
    each = [recommend.recommend_view(spark.createDataFrame([r], "customer_id long, "
                                                                "seed_product_id long"), g, pop)
            for r in requests]
    alone = sorted(row for df in each for row in map(tuple, df.collect()))
    assert sorted(map(tuple, together.collect())) == alone


def _components_by_union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_communities_equal_union_find(spark, roots, scale):
    root = roots[scale]
    got = {r.customer_id: (r.component_id, r.component_size)
           for r in batch.customer_communities(spark, root).collect()}
    g = batch.raw_graph(RawTables(spark, root))
    vertices = [r.customer_id for r in g.customer_vertices.collect()]
    edges = [(r.customer_id, r.neighbor_id) for r in g.similar_customers.collect()]
    assert got == _components_by_union_find(vertices, edges)


def test_communities_of_a_long_chain(spark):
    n = 300
    vertices = spark.range(1, n + 1).select(F.col("id").alias("vertex_id"))
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, n)] + [(n + 5, n + 6)],
                                  "src long, dst long")
    labels = {r.vertex_id: r.component_id
              for r in communities.connected_components(vertices, chain).collect()}
    assert set(labels.values()) == {1}
    assert len(labels) == n


def test_approximate_outputs_stay_within_bounds(spark, roots):
    root = roots["odd"]
    _, exact = sql_rows(root, f"SELECT product_id, COUNT(*) FROM ({graph.PURCHASE_EDGES_SQL}) "
                              "GROUP BY product_id")
    exact = dict(exact)
    got = {r.product_id: r.buyers_estimate for r in batch.approx_product_buyers(spark, root)
           .collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[p] - n) <= 0.05 * n + 2 for p, n in exact.items())
    scores = np.sort([r.score for r in batch.similar_customers(spark, root).collect()])
    p75 = batch.approx_similarity_stats(spark, root).first().p75_score
    assert np.quantile(scores, 0.74) <= p75 <= np.quantile(scores, 0.76)


def test_learned_model_ranks_and_beats_chance(spark, roots):
    root = roots["odd"]
    t = RawTables(spark, root)
    lists = batch.learned_landing_model(spark, root)
    per_customer = lists.groupBy("customer_id").agg(F.count("*").alias("n"),
                                                    F.max("rank").alias("top"))
    assert per_customer.where((F.col("n") > 10) | (F.col("n") != F.col("top"))).count() == 0
    edges = batch.raw_purchase_edges(t)
    hits = lists.join(edges, ["customer_id", "product_id"]).count()
    catalog_size = t.products.count()
    chance = lists.count() * edges.count() / (catalog_size * edges.select("customer_id")
                                              .distinct().count())
    assert hits > 2 * chance


def test_fixture_refresh_equals_full_build(spark):
    root = write_fixture(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    full = {r.table_name: r.row_count for r in stored.build_graph(spark, root).collect()}
    refreshed = {r.table_name: r.row_count
                 for r in stored.incremental_graph_refresh(spark, root).collect()}
    assert full == refreshed


def test_customers_who_share_one_popular_product_are_found_approximately(spark):
    edges = spark.createDataFrame([(c, 1, 1) for c in range(100)], "customer_id long, product_id long, total_order long")
    lists = similarity.similar_customers(similarity.approx_jaccard_pairs(edges), 3)
    assert lists.count() == 300


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_similarity_keeps_exact_scores_and_most_ranks(spark, roots, scale):
    root = roots[scale]
    _, exact = sql_rows(root, similarity.SIMILAR_CUSTOMERS_SQL)
    _, pairs = sql_rows(root, similarity.JACCARD_PAIRS_SQL)
    true_scores = {(a, b): s for a, b, s in pairs}
    got = [tuple(r) for r in batch.approx_similar_customers(spark, root).collect()]
    assert all(c != n and abs(true_scores[(c, n)] - s) < 1e-9 and s >= 0.1
               for c, _, n, s in got)
    by_rank = {(c, r): s for c, r, _, s in exact}
    matched = sum(1 for c, r, _, s in got if (c, r) in by_rank and abs(by_rank[(c, r)] - s) < 1e-9)
    assert matched >= 0.9 * len(exact)


MARKET_SIMILAR_SQL = """
WITH b AS (SELECT DISTINCT customer_id, listing_id FROM read_parquet('{root}/market_lines.parquet')
           WHERE listing_id IS NOT NULL),
n AS (SELECT customer_id, COUNT(*) AS n FROM b GROUP BY 1),
o AS (SELECT x.customer_id, y.customer_id AS neighbor_id, COUNT(*) AS shared
      FROM b x JOIN b y ON x.listing_id = y.listing_id AND x.customer_id <> y.customer_id GROUP BY 1, 2),
s AS (SELECT o.customer_id, o.neighbor_id, shared / (p.n + q.n - shared) AS score
      FROM o JOIN n p ON p.customer_id = o.customer_id JOIN n q ON q.customer_id = o.neighbor_id)
SELECT customer_id, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY score DESC, neighbor_id) AS rank,
       score FROM s WHERE score >= 0.1 QUALIFY rank <= 3
"""


def test_similar_market_customers_are_nearly_all_found(spark, roots):
    root = roots["sf0.01"]
    _, exact = sql_rows(root, MARKET_SIMILAR_SQL.format(root=root))
    got = {(r.customer_id, r.rank): r.score for r in batch.similar_market_customers(spark, root).collect()}
    assert sum(abs(got.get((c, r), -1) - s) < 1e-9 for c, r, s in exact) >= 0.95 * len(exact)


def test_served_seed_lists_are_those_of_the_requests(spark, roots):
    root = roots["odd"]
    t = RawTables(spark, root)
    lists = stored.seed_lists(spark, root)
    g = batch.raw_graph(t)
    for page, answered in (("view", batch.recommend_view(spark, root)),
                           ("cart", batch.recommend_cart(spark, root))):
        requests = recommend.open_gate(recommend.seed_requests(t.rec_requests, (page,)),
                                       g.interaction_edges)
        looked_up = requests.join(lists.where(F.col("page") == page), "seed_product_id").select(
            answered.columns)
        assert sorted(map(tuple, looked_up.collect()), key=str) == sorted(
            map(tuple, answered.collect()), key=str)


def test_customers_do_not_meet_in_a_product_that_is_in_every_third_basket(spark):
    """Made up: 600 customers with 20 products each, 200 of whom bought the same one."""
    rows = [(c, p, 1) for c in range(600) for p in range(1000 + c // 2 * 19, 1000 + c // 2 * 19 + 19 + c % 3)]
    rows += [(c, 1, 1) for c in range(0, 600, 3)]
    edges = spark.createDataFrame(rows, "customer_id long, product_id long, total_order long")
    products = similarity.basket_products(edges, 0.1)
    assert products.where("product_id = 1").count() == 200
    assert products.where("product_id = 1 AND meet").count() == 0
    baskets = {}
    for c, p, _ in rows:
        baskets.setdefault(c, set()).add(p)
    expected = {(a, b) for a in baskets for b in baskets
                if a != b and 10 * len(baskets[a] & baskets[b]) >= len(baskets[a] | baskets[b])}
    assert {(r.customer_id, r.neighbor_id) for r in similarity.jaccard_pairs(edges).collect()} == expected


@pytest.mark.parametrize("tried", [1, 12, 30])
def test_landing_lists_do_not_depend_on_how_many_products_are_tried_first(spark, roots, monkeypatch, tried):
    monkeypatch.setattr(recommend, "TRIED", tried)
    for scale in ("sf0.001", "odd"):
        assert_matches(batch.recommend_landing(spark, roots[scale]), roots[scale], recommend.RECOMMEND_LANDING_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_influence_solves_its_equation(spark, roots, scale):
    """Against the linear system, also with customers who resemble nobody."""
    edges = batch.stored_purchase_edges(RawTables(spark, roots[scale]))
    customers = graph.customer_vertices(edges)
    similar = similarity.similar_customers(similarity.jaccard_pairs(edges), 3).where("customer_id % 4 != 0")
    found = {r.customer_id: r.influence for r in influence.customer_influence(customers, similar).collect()}
    ids = sorted(r.customer_id for r in customers.collect())
    place, n = {c: i for i, c in enumerate(ids)}, len(ids)
    passed_on = np.zeros((n, n))
    for r in similar.collect():
        passed_on[place[r.neighbor_id], place[r.customer_id]] = r.score
    sums = passed_on.sum(axis=0)
    passed_on = np.where(sums > 0, passed_on / np.where(sums > 0, sums, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * passed_on, np.full(n, 0.15 / n))
    assert (sums == 0).any() and sorted(found) == ids
    assert np.abs(np.array([found[c] for c in ids]) / exact - 1).max() < 1e-4
    assert sum(found.values()) == pytest.approx(1)
