"""Typical customers: PageRank over the similarity edges.

The rank of a customer is what others pass on to them, in proportion to their scores,
plus an equal share for everyone; whoever resembles nobody passes their rank on to all
alike.  That equal share is one constant, so ranks are first worked out with a share of 1
and then scaled to a sum of 1, and no round has to add up all customers.

A job runs ``STEPS`` rounds and stores the result, which keeps plans short and lets a
lost executor cost one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import cut_lineage

DAMPING = 0.85
TOLERANCE = 1e-4
STEPS = 6


def customer_influence(customers: DataFrame, similar: DataFrame, damping: float = DAMPING,
                       tolerance: float = TOLERANCE) -> DataFrame:
    """(customer_id, influence) of all ``customers``; every value is within ``tolerance`` of the exact one.

    ``similar`` has weighted edges from ``customer_id`` to ``neighbor_id`` with a ``score``.
    """
    totals = similar.groupBy("customer_id").agg(F.sum("score").alias("total"))
    edges = cut_lineage(similar.join(totals, "customer_id").select(
        "customer_id", "neighbor_id", (damping * F.col("score") / F.col("total")).alias("share")))
    # Ranks are at least 1.  Each round passes on at most ``damping`` of the last change, so
    # the changes still to come add up to less than this share of it.
    to_come = damping / (1 - damping)
    ranks = cut_lineage(customers.select("customer_id", F.lit(1.0).alias("rank"), F.lit(0.0).alias("before")))
    change = ranks.count()
    while change * to_come > tolerance / 2:
        for _ in range(STEPS):
            passed_on = (ranks.join(edges, "customer_id").groupBy(F.col("neighbor_id").alias("customer_id"))
                         .agg(F.sum(F.col("rank") * F.col("share")).alias("received")))
            ranks = ranks.join(passed_on, "customer_id", "left").select(
                "customer_id", (1 + F.coalesce("received", F.lit(0.0))).alias("rank"), F.col("rank").alias("before"))
        ranks = cut_lineage(ranks)
        change = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("before")))).first()[0] or 0
    total = ranks.agg(F.sum("rank").alias("total"))
    return ranks.join(F.broadcast(total)).select("customer_id", (F.col("rank") / F.col("total")).alias("influence"))
