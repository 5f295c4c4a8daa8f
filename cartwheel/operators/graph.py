"""The purchase graph as tables: vertices, edges and their assembly.

Vertices are ``product_vertices``, ``category_vertices`` and
``customer_vertices``; edges are ``product_categories`` (product to category),
``purchase_edges`` (customer to product, with counts), ``interaction_edges``
(customer to product, with per-type event counters) and ``similar_customers``
(customer to customer, ranked).  Every table is keyed by natural ids, so graph
patterns of fixed length are plain equi-joins.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import CP, COUNTER_COLUMNS, EVENT_COUNTERS
from cartwheel.operators import catalog, prepare


def purchase_edges(counts: DataFrame, products: DataFrame) -> DataFrame:
    """Purchase counts of catalog products only, unchanged."""
    return counts.join(products.select("product_id"), "product_id", "left_semi") \
        .select("customer_id", "product_id", "total_order", "reorder_count")


def customer_vertices(edges: DataFrame) -> DataFrame:
    """Customers with at least one purchase edge."""
    return edges.select("customer_id").distinct()


def valid_interactions(known: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Known-type event counts whose visitor is a customer and whose item is in the catalog."""
    return (known.join(customers.select("customer_id"), "customer_id", "left_semi")
            .join(products.select("product_id"), "product_id", "left_semi")
            .select(*known.columns))


def interaction_edges(valid: DataFrame) -> DataFrame:
    """One edge per (customer, product) with view, add-to-cart and transaction counters.

    Each counter is the count of the highest ``source_index`` holding that
    type: ``max`` over a (source_index, event_count) struct, restricted to the
    type, picks it in a single aggregation.  A type absent from every source
    stays null.  Rows are dealt out by customer and product first: they come from
    a join on the product, where all customers of a popular one are in one task.
    """
    picks = [F.max(F.when(F.col("event") == F.lit(event),
                          F.struct("source_index", "event_count"))).alias(column)
             for event, column in EVENT_COUNTERS]
    return (valid.repartition(*CP).groupBy(*CP).agg(*picks)
            .select(*CP, *[F.col(f"{c}.event_count").alias(c) for c in COUNTER_COLUMNS]))


def upsert_interactions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge newer counters into stored edges: insert new pairs, overwrite supplied counters.

    A counter takes the incoming value when incoming has the pair and the value
    is not null, else the stored one.  Re-applying the same ``incoming`` gives
    the same table.
    """
    old = existing.select(*CP, *[F.col(c).alias(f"old_{c}") for c in COUNTER_COLUMNS])
    new = incoming.select(*CP, *[F.col(c).alias(f"new_{c}") for c in COUNTER_COLUMNS])
    merged = old.join(new, CP, "full_outer")
    return merged.select(*CP, *[F.coalesce(f"new_{c}", f"old_{c}").alias(c)
                                for c in COUNTER_COLUMNS])


class Graph:
    """The seven graph tables (lazy DataFrames).

    ``similar_customers`` may be given as a function that builds it, so that
    jobs which never read the similarity edges never plan them.
    """

    _TABLES = ("product_vertices", "category_vertices", "product_categories",
               "customer_vertices", "purchase_edges", "interaction_edges", "similar_customers")

    def __init__(self, product_vertices: DataFrame, category_vertices: DataFrame,
                 product_categories: DataFrame, customer_vertices: DataFrame,
                 purchase_edges: DataFrame, interaction_edges: DataFrame,
                 similar_customers: DataFrame | Callable[[], DataFrame]):
        self.product_vertices = product_vertices
        self.category_vertices = category_vertices
        self.product_categories = product_categories
        self.customer_vertices = customer_vertices
        self.purchase_edges = purchase_edges
        self.interaction_edges = interaction_edges
        self._similar = similar_customers

    @property
    def similar_customers(self) -> DataFrame:
        if callable(self._similar):
            self._similar = self._similar()
        return self._similar

    def resolve(self) -> "Graph":
        """Plan every table now; under a storing or checkpointing build this runs the last stage."""
        _ = self.similar_customers
        return self

    @classmethod
    def table_names(cls) -> list[str]:
        return list(cls._TABLES)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.table_names()}


@dataclass(frozen=True)
class Catalog:
    products: DataFrame
    product_vertices: DataFrame
    category_vertices: DataFrame
    product_categories: DataFrame


def load_catalog(products: DataFrame, aisles: DataFrame) -> Catalog:
    lookup = catalog.category_lookup(aisles)
    return Catalog(products=products,
                   product_vertices=catalog.product_vertices(products),
                   category_vertices=catalog.category_vertices(products, lookup),
                   product_categories=catalog.product_categories(products, lookup))


def build_graph(products: DataFrame, aisles: DataFrame, counts: DataFrame,
                event_counts: DataFrame, similarity_k: int = 3,
                similarity_cutoff: float = 0.1,
                materialize: Callable[[str, DataFrame], DataFrame] | None = None) -> Graph:
    """Assemble the graph in dependency order: catalog, purchases, interactions, similarity.

    ``counts`` are purchase counts and ``event_counts`` the stacked per-source
    event counts (with ``source_index``).  ``materialize(name, df)`` is applied
    to each table as soon as it is built and returns the table later stages
    read: a checkpoint, or the table stored under ``name`` and read back.
    The similarity edges are planned (and materialized) only when first read,
    so jobs that never read them pay nothing for them.
    """
    from cartwheel.operators import similarity

    keep = materialize or (lambda _name, df: df)
    cat = load_catalog(products, aisles)
    vertices = keep("product_vertices", cat.product_vertices)
    category_vertices = keep("category_vertices", cat.category_vertices)
    categories = keep("product_categories", cat.product_categories)
    edges = keep("purchase_edges", purchase_edges(counts, products))
    customers = keep("customer_vertices", customer_vertices(edges))
    valid = valid_interactions(prepare.known_events(event_counts), customers, products)
    interactions = keep("interaction_edges", interaction_edges(valid))

    def similar() -> DataFrame:
        pairs = similarity.jaccard_pairs(edges, similarity_cutoff, best=similarity_k)
        return keep("similar_customers", similarity.similar_customers(pairs, similarity_k))

    return Graph(product_vertices=vertices,
                 category_vertices=category_vertices,
                 product_categories=categories,
                 customer_vertices=customers,
                 purchase_edges=edges,
                 interaction_edges=interactions,
                 similar_customers=similar)


# Reference SQL over the raw tables (DuckDB dialect), used by the tests.

PURCHASE_EDGES_SQL = f"""
SELECT * FROM ({prepare.PURCHASE_COUNTS_SQL})
WHERE product_id IN (SELECT product_id FROM products)
"""

CUSTOMER_VERTICES_SQL = f"""
SELECT DISTINCT customer_id FROM ({PURCHASE_EDGES_SQL})
"""

VALID_INTERACTIONS_SQL = f"""
SELECT * FROM ({prepare.KNOWN_EVENTS_SQL})
WHERE customer_id IN (SELECT customer_id FROM ({CUSTOMER_VERTICES_SQL}))
  AND product_id IN (SELECT product_id FROM products)
"""

INTERACTION_EDGES_SQL = f"""
SELECT customer_id, product_id,
       arg_max(event_count, source_index) FILTER (WHERE event = 'view') AS view_count,
       arg_max(event_count, source_index) FILTER (WHERE event = 'addtocart') AS atc_count,
       arg_max(event_count, source_index) FILTER (WHERE event = 'transaction') AS trans_count
FROM ({VALID_INTERACTIONS_SQL}) GROUP BY customer_id, product_id
"""
