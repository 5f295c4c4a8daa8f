"""Forecasts which products a customer bought before their next order holds.

A logistic regression on a customer's history with each product.  It learns from
orders whose lines are known, in ``FOLDS`` parts: an order is forecast by the model
of the other parts, so its own lines never touch its probabilities.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import CP, PRIOR, splittable
from cartwheel.session import cut_lineage

# Target orders: the lines of the first kind are known and teach the model.
KNOWN, OPEN = "train", "test"
FOLDS = 2
FEATURES = ["share_odds", "recent_odds", "orders_since", "history"]


def _odds(part: Column, whole: Column) -> Column:
    return F.log((part + 0.5) / (F.greatest(whole - part, F.lit(0)) + 0.5))


def order_histories(lines: DataFrame, orders: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per target order and product that its customer bought before, with ``FEATURES``.

    ``lines`` are those of prior orders.  ``share`` is the part of the customer's prior
    orders that hold the product.
    """
    number = F.coalesce("order_number", F.lit(0))
    prior = orders.where(F.col("eval_set") == PRIOR).select("order_id", "user_id", number.alias("number"))
    bought = (lines.join(prior.select("order_id", "number"), "order_id").groupBy(*CP).agg(
        F.count_distinct("order_id").alias("held"), F.min("number").alias("first"), F.max("number").alias("last"))
        .join(edges.select(*CP), CP, "left_semi"))
    customers = prior.groupBy("user_id").agg(
        F.count_distinct("order_id").alias("orders"), F.max("number").alias("latest"))
    targets = orders.where(F.col("eval_set").isin(KNOWN, OPEN)).select(
        F.col("order_id"), "user_id", (F.col("eval_set") == KNOWN).alias("known")).distinct()
    context = targets.join(customers, "user_id").withColumnRenamed("user_id", "customer_id")
    return bought.join(splittable(context), "customer_id").select(
        "order_id", "product_id", "known", (F.col("held") / F.col("orders")).alias("share"),
        _odds(F.col("held"), F.col("orders")).alias("share_odds"),
        _odds(F.col("held"), F.col("latest") - F.col("first") + 1).alias("recent_odds"),
        F.log1p(F.col("latest") - F.col("last")).alias("orders_since"),
        F.log("orders").alias("history"), F.pmod(F.xxhash64("order_id"), F.lit(FOLDS)).alias("fold"))


def _fitted(rows: DataFrame) -> Column:
    """The probability as a column expression, learned from labelled ``rows``."""
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    model = LogisticRegression(labelCol="held", maxIter=50).fit(vectors.select("features", "held"))
    score = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients.toArray().tolist()):
        score = score + F.col(name) * weight
    return 1 / (1 + F.exp(-score))


def reorder_forecast(lines: DataFrame, orders: DataFrame, order_products: DataFrame,
                     edges: DataFrame) -> DataFrame:
    """(order_id, product_id, probability) for every target order and product bought before.

    Where the known orders of the other parts show only one outcome, or there are
    none, the probability is the share of prior orders that hold the product.
    """
    held = order_products.select("order_id", "product_id", F.lit(1.0).alias("held")).distinct()
    rows = cut_lineage(order_histories(lines, orders, edges).join(held, ["order_id", "product_id"], "left")
                       .withColumn("held", F.when(F.col("known"), F.coalesce("held", F.lit(0.0)))))
    seen = {(r.fold, r.held) for r in rows.where("known").select("fold", "held").distinct().collect()}
    probability = F.col("share")
    for fold in range(FOLDS):
        if len({outcome for part, outcome in seen if part != fold}) == 2:
            model = _fitted(rows.where(F.col("known") & (F.col("fold") != fold)))
            probability = F.when(F.col("fold") == fold, model).otherwise(probability)
    return rows.select("order_id", "product_id", probability.alias("probability"))
