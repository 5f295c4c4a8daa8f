"""Batch queries over the raw tables under ``root``.

Every function takes ``(spark, root)``, reads the raw Parquet tables with
their fixed schemas and returns a DataFrame; nothing is collected.  Queries that read
a shared table several times store it first, which starts a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.columns import CART, PRIOR, VIEW
from cartwheel.operators import (catalog, evaluation, explanations, forecast, graph, influence, patterns, prepare, quality, recommend,
                                  similarity, trends, visits)
from cartwheel.operators.graph import Graph
from cartwheel.session import checkpoint_edges, checkpoint_purchases, cut_lineage
from cartwheel.sources.tables import RawTables


def raw_purchase_counts(t: RawTables) -> DataFrame:
    return prepare.purchase_counts(raw_order_lines(t))


def raw_order_lines(t: RawTables) -> DataFrame:
    return prepare.order_lines(prepare.prior_orders(t.customer_orders),
                               prepare.order_items(t.order_products))


def raw_event_counts(t: RawTables) -> DataFrame:
    return prepare.union_event_counts(t.event_sources())


def raw_graph(t: RawTables, materialize: bool = True, purchases_only: bool = False) -> Graph:
    """The full graph built from the raw tables.

    The edge tables are read by many branches of a query, and the optimizer
    pushes different filters into each branch, so the branches would not share
    one scan of the raw logs.  By default the edge tables are therefore
    checkpointed once and every branch reads the stored copy.
    ``materialize=False`` keeps them lazy (for a query that reads them once);
    ``purchases_only`` checkpoints just the purchase edges.
    """
    step = checkpoint_purchases if purchases_only else checkpoint_edges if materialize else None
    return graph.build_graph(t.products, t.aisles, raw_purchase_counts(t), raw_event_counts(t),
                             materialize=step)


def raw_purchase_edges(t: RawTables) -> DataFrame:
    return graph.purchase_edges(raw_purchase_counts(t), t.products)


def stored_purchase_edges(t: RawTables) -> DataFrame:
    """Purchase edges checkpointed, for queries that read them several times."""
    return cut_lineage(raw_purchase_edges(t))


def raw_popularity(t: RawTables, g: Graph) -> DataFrame:
    return recommend.product_popularity(t.products, g.purchase_edges)


# Preparation


def prior_orders(spark: SparkSession, root: str) -> DataFrame:
    return prepare.prior_orders(RawTables(spark, root).customer_orders)


def order_items(spark: SparkSession, root: str) -> DataFrame:
    return prepare.order_items(RawTables(spark, root).order_products)


def event_keys(spark: SparkSession, root: str) -> DataFrame:
    return prepare.event_keys(RawTables(spark, root).shop_events)


def order_lines(spark: SparkSession, root: str) -> DataFrame:
    return raw_order_lines(RawTables(spark, root))


def purchase_counts(spark: SparkSession, root: str) -> DataFrame:
    return raw_purchase_counts(RawTables(spark, root))


def event_counts(spark: SparkSession, root: str) -> DataFrame:
    return prepare.event_counts(prepare.event_keys(RawTables(spark, root).shop_events))


def union_event_counts(spark: SparkSession, root: str) -> DataFrame:
    return raw_event_counts(RawTables(spark, root))


def known_events(spark: SparkSession, root: str) -> DataFrame:
    return prepare.known_events(raw_event_counts(RawTables(spark, root)))


# Catalog


def category_lookup(spark: SparkSession, root: str) -> DataFrame:
    return catalog.category_lookup(RawTables(spark, root).aisles)


def product_vertices(spark: SparkSession, root: str) -> DataFrame:
    return catalog.product_vertices(RawTables(spark, root).products)


def product_categories(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return catalog.product_categories(t.products, catalog.category_lookup(t.aisles))


def category_vertices(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return catalog.category_vertices(t.products, catalog.category_lookup(t.aisles))


def catalog_issues(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return catalog.catalog_issues(t.products, catalog.category_lookup(t.aisles))


# Graph


def purchase_edges(spark: SparkSession, root: str) -> DataFrame:
    return raw_purchase_edges(RawTables(spark, root))


def customer_vertices(spark: SparkSession, root: str) -> DataFrame:
    return graph.customer_vertices(raw_purchase_edges(RawTables(spark, root)))


def valid_interactions(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    customers = graph.customer_vertices(raw_purchase_edges(t))
    return graph.valid_interactions(prepare.known_events(raw_event_counts(t)), customers,
                                    t.products)


def interaction_edges(spark: SparkSession, root: str) -> DataFrame:
    return raw_graph(RawTables(spark, root), materialize=False).interaction_edges


# Similarity


def co_purchasers(spark: SparkSession, root: str) -> DataFrame:
    return similarity.co_purchasers(stored_purchase_edges(RawTables(spark, root)))


def customer_baskets(spark: SparkSession, root: str) -> DataFrame:
    return similarity.customer_baskets(raw_purchase_edges(RawTables(spark, root)))


def jaccard_pairs(spark: SparkSession, root: str) -> DataFrame:
    return similarity.jaccard_pairs(stored_purchase_edges(RawTables(spark, root)), 0.1)


def _similarity_of(t: RawTables) -> tuple[DataFrame, DataFrame]:
    """Customer vertices and top-3 similarity edges from checkpointed purchase edges."""
    edges = stored_purchase_edges(t)
    pairs = similarity.jaccard_pairs(edges, 0.1, best=3)
    return graph.customer_vertices(edges), similarity.similar_customers(pairs, 3)


def similar_customers(spark: SparkSession, root: str) -> DataFrame:
    return _similarity_of(RawTables(spark, root))[1]


def similarity_stats(spark: SparkSession, root: str) -> DataFrame:
    return similarity.similarity_stats(*_similarity_of(RawTables(spark, root)))


def approx_similar_customers(spark: SparkSession, root: str) -> DataFrame:
    edges = stored_purchase_edges(RawTables(spark, root))
    pairs = similarity.approx_jaccard_pairs(edges, 0.1)
    return similarity.similar_customers(pairs, 3)


def similar_market_customers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate top-3 similar customers of the marketplace, whose catalog is very wide."""
    lines = spark.read.parquet(f"{root}/market_lines.parquet")
    baskets = cut_lineage(lines.where(F.col("listing_id").isNotNull()).select(
        "customer_id", F.col("listing_id").alias("product_id")).distinct())
    return similarity.similar_customers(similarity.approx_jaccard_pairs(baskets, 0.1), 3)


def approx_similarity_stats(spark: SparkSession, root: str) -> DataFrame:
    return similarity.similarity_stats(*_similarity_of(RawTables(spark, root)), exact=False)


def approx_product_buyers(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return similarity.approx_product_buyers(
        raw_order_lines(t).join(t.products.select("product_id"), "product_id", "left_semi"))


# Recommendations


def product_popularity(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return recommend.product_popularity(t.products, raw_purchase_edges(t))


def landing_scores(spark: SparkSession, root: str) -> DataFrame:
    return recommend.landing_scores(stored_purchase_edges(RawTables(spark, root)))


def recommend_landing(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    edges = stored_purchase_edges(t)
    return recommend.recommend_landing(edges, catalog.product_vertices(t.products),
                                       recommend.landing_requests(t.rec_requests))


def landing_lists(spark: SparkSession, root: str) -> DataFrame:
    """Top-10 landing lists of every customer with a purchase edge."""
    t = RawTables(spark, root)
    return recommend.recommend_landing(stored_purchase_edges(t), catalog.product_vertices(t.products))


def landing_explanations(spark: SparkSession, root: str) -> DataFrame:
    """Who and what contributes most to each product of every customer's landing list."""
    t = RawTables(spark, root)
    edges = stored_purchase_edges(t)
    lists = cut_lineage(recommend.recommend_landing(edges, catalog.product_vertices(t.products)))
    return explanations.landing_explanations(lists, edges)


def _both_page_requests(t: RawTables) -> DataFrame:
    return recommend.seed_requests(t.rec_requests, (VIEW, CART))


def seed_peers(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return recommend.seed_peers(_both_page_requests(t), raw_graph(t, purchases_only=True))


def view_candidates(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return recommend.view_candidates(_both_page_requests(t), raw_graph(t))


def cart_candidates(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return recommend.cart_candidates(_both_page_requests(t), raw_graph(t))


def recommend_view(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    g = raw_graph(t)
    return recommend.recommend_view(recommend.seed_requests(t.rec_requests, (VIEW,)), g,
                                    raw_popularity(t, g))


def recommend_cart(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    g = raw_graph(t)
    return recommend.recommend_cart(recommend.seed_requests(t.rec_requests, (CART,)), g,
                                    raw_popularity(t, g))


def _interaction_requests(g: Graph) -> DataFrame:
    return g.interaction_edges.selectExpr("customer_id", "product_id AS seed_product_id")


def recommend_view_all(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    g = raw_graph(t)
    return recommend.recommend_view(_interaction_requests(g), g, raw_popularity(t, g), gated=True)


def recommend_cart_all(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    g = raw_graph(t)
    return recommend.recommend_cart(_interaction_requests(g), g, raw_popularity(t, g), gated=True)


def recommend_from_similar(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    edges = stored_purchase_edges(t)
    similar = similarity.similar_customers(similarity.jaccard_pairs(edges, 0.1, best=3), 3)
    return recommend.recommend_from_similar(edges, similar, catalog.product_vertices(t.products))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return recommend.products_bought_together(cut_lineage(raw_order_lines(t)), t.products)


def category_top_products(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    popularity = recommend.product_popularity(t.products, raw_purchase_edges(t))
    return recommend.category_top_products(graph.load_catalog(t.products, t.aisles), popularity)


def answer_request_log(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    g = raw_graph(t)
    log = cut_lineage(t.rec_requests.select("request_id", "page", "customer_id",
                                            "seed_product_id"))
    return recommend.answer_request_log(log, g, raw_popularity(t, g))


def evaluate_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Hit rates of landing, similar-customer and bestseller lists on held-out orders."""
    t = RawTables(spark, root)
    edges, vertices = stored_purchase_edges(t), catalog.product_vertices(t.products)
    similar = similarity.similar_customers(similarity.jaccard_pairs(edges, 0.1, best=3), 3)
    lists = {"landing": recommend.recommend_landing(edges, vertices),
             "similar": recommend.recommend_from_similar(edges, similar, vertices)}
    held_out = cut_lineage(evaluation.held_out_products(
        t.customer_orders, t.order_products, t.products, graph.customer_vertices(edges)))
    top = evaluation.bestsellers(recommend.product_popularity(t.products, edges))
    return evaluation.evaluate_lists(lists, top, held_out, edges)


def recommendation_follow_through(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return evaluation.follow_through(cut_lineage(answer_request_log(spark, root)), t.rec_requests,
                                     t.event_sources())


# Data quality


def quarantined_order_lines(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return quality.quarantine_order_lines(t.customer_orders, t.order_products, t.products)


def rejected_event_rows(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    customers = cut_lineage(graph.customer_vertices(raw_purchase_edges(t)))
    return quality.rejected_events(t.event_sources(), customers, t.products)


def unanswered_requests(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return quality.unanswered_requests(t.rec_requests, raw_graph(t))


# Graph algorithms and models


def customer_communities(spark: SparkSession, root: str) -> DataFrame:
    from cartwheel.operators import communities

    return communities.customer_communities(*_similarity_of(RawTables(spark, root)))


def customer_influence(spark: SparkSession, root: str) -> DataFrame:
    return influence.customer_influence(*_similarity_of(RawTables(spark, root)))


def learned_landing_model(spark: SparkSession, root: str) -> DataFrame:
    from cartwheel.operators import model

    t = RawTables(spark, root)
    return model.learned_landing_lists(stored_purchase_edges(t),
                                       catalog.product_vertices(t.products))


def reorder_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return forecast.reorder_forecast(raw_order_lines(t), t.customer_orders, t.order_products,
                                     raw_purchase_edges(t))


# Profiles


def product_reorder_rates(spark: SparkSession, root: str) -> DataFrame:
    from cartwheel.operators import profiles

    return profiles.product_reorder_rates(raw_purchase_edges(RawTables(spark, root)))


def customer_category_shares(spark: SparkSession, root: str) -> DataFrame:
    from cartwheel.operators import profiles

    t = RawTables(spark, root)
    return profiles.customer_category_shares(
        raw_purchase_edges(t), catalog.product_categories(t.products,
                                                          catalog.category_lookup(t.aisles)))


# Visits, patterns and trends


def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    return visits.session_funnel(RawTables(spark, root).site_visits)


def request_context(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return visits.request_context(t.rec_requests, t.event_sources())


def frequent_baskets(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return patterns.frequent_baskets(raw_order_lines(t), t.products)


def order_sequences(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return patterns.order_sequences(raw_order_lines(t), t.customer_orders, t.products)


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    prior = t.customer_orders.where(F.col("eval_set") == PRIOR).withColumnRenamed("user_id", "customer_id")
    return trends.sales_cube(prior, t.order_products, t.products)


def trending_products(spark: SparkSession, root: str) -> DataFrame:
    """The most sought products of all periods, from summaries stored per hour."""
    t = RawTables(spark, root)
    return trends.trending_products(cut_lineage(trends.hourly_interest(t.event_sources(), t.products)))


def basket_size_trend(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return trends.basket_size_trend(
        raw_order_lines(t), t.customer_orders,
        catalog.product_categories(t.products, catalog.category_lookup(t.aisles)))
