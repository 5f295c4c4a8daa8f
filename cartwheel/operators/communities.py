"""Customer communities: connected components of the similarity edges.

Components are found with the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
every round is a few joins and aggregates over the edge list, the number of
rounds grows with the logarithm of the component sizes rather than their
diameter, and each round's edges are checkpointed so that lineage stays short
and a lost executor costs one round.  The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import splittable
from cartwheel.session import cut_lineage


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest id in u's closed neighbourhood."""
    sym = _both_ways(edges)
    smallest = sym.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("m"))
    return (sym.where(F.col("dst") > F.col("src")).join(splittable(smallest), "src")
            .select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    sym = _both_ways(edges)
    down = sym.where(F.col("dst") < F.col("src"))
    smallest = down.groupBy("src").agg(F.min("dst").alias("m"))
    linked = down.join(splittable(smallest), "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    own = smallest.select("src", F.col("m").alias("dst"))
    return linked.unionByName(own).where(F.col("src") != F.col("dst")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and summed hashes of a set of edges: equal for equal sets."""
    hashes = F.xxhash64("src", "dst").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(hashes)).first())


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(vertex_id, component_id): the smallest vertex id of each vertex's component.

    ``vertices`` has ``vertex_id``; ``edges`` has ``src`` and ``dst`` (taken
    without direction).  Rounds go on until one changes nothing.
    """
    current = cut_lineage(edges.where(F.col("src") != F.col("dst"))
                          .select(F.greatest("src", "dst").alias("src"),
                                  F.least("src", "dst").alias("dst")).distinct())
    before, state = None, _fingerprint(current)
    while state != before:
        current = cut_lineage(_small_star(_large_star(current)))
        before, state = state, _fingerprint(current)
    labels = current.groupBy("src").agg(F.min("dst").alias("component_id"))
    return (vertices.select("vertex_id")
            .join(labels.withColumnRenamed("src", "vertex_id"), "vertex_id", "left")
            .select("vertex_id", F.coalesce("component_id", "vertex_id").alias("component_id")))


def customer_communities(customers: DataFrame, similar: DataFrame) -> DataFrame:
    """Each customer's community (smallest member id) and the community's size."""
    components = connected_components(
        customers.select(F.col("customer_id").alias("vertex_id")),
        similar.select(F.col("customer_id").alias("src"), F.col("neighbor_id").alias("dst")))
    sizes = components.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return (components.join(sizes, "component_id")
            .select(F.col("vertex_id").alias("customer_id"), "component_id", "component_size"))
