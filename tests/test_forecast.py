"""Forecasts of reordered products: quality, and independence of an order's own lines."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cartwheel.operators import forecast
from cartwheel.plans import batch
from cartwheel.session import cut_lineage
from cartwheel.sources.tables import RawTables

KEY = ["order_id", "product_id"]


def _forecast(t, order_products):
    return forecast.reorder_forecast(batch.raw_order_lines(t), t.customer_orders, order_products,
                                     batch.raw_purchase_edges(t))


def test_forecasts_rank_as_well_as_past_shares_and_are_calibrated(spark, roots):
    t = RawTables(spark, roots["sf0.1"])
    found = cut_lineage(batch.reorder_forecast(spark, t.root))
    shares = forecast.order_histories(batch.raw_order_lines(t), t.customer_orders, batch.raw_purchase_edges(t))
    held = t.order_products.select(*KEY, F.lit(1.0).alias("held")).distinct()
    rows = cut_lineage(found.join(shares.where("known").select(*KEY, "share"), KEY).join(held, KEY, "left")
                       .fillna(0.0, ["held"]))
    areas = [BinaryClassificationEvaluator(rawPredictionCol=c, labelCol="held").evaluate(rows)
             for c in ("probability", "share")]
    means = rows.agg(F.avg("probability"), F.avg("held")).first()
    assert areas[0] >= areas[1] - 0.01
    assert abs(means[0] / means[1] - 1) < 0.1
    assert found.where("probability IS NULL OR probability NOT BETWEEN 0 AND 1").isEmpty()
    assert found.count() == found.select(*KEY).distinct().count() == shares.count()


def test_an_order_is_forecast_without_its_own_lines(spark, roots):
    t = RawTables(spark, roots["sf0.001"])
    order = t.customer_orders.where("eval_set = 'train'").agg(F.max("order_id")).first()[0]
    own = F.col("order_id") == order
    forecasts = [{r.product_id: r.probability for r in _forecast(t, lines).where(own).collect()}
                 for lines in (t.order_products, t.order_products.where(~own))]
    assert forecasts[0] and forecasts[0].keys() == forecasts[1].keys()
    assert all(abs(forecasts[0][p] - forecasts[1][p]) < 1e-6 for p in forecasts[0])


def test_without_known_orders_the_past_share_is_given(spark, roots):
    t = RawTables(spark, roots["sf0.001"])
    orders = t.customer_orders.where("eval_set <> 'train'")
    found = forecast.reorder_forecast(batch.raw_order_lines(t), orders, t.order_products,
                                      batch.raw_purchase_edges(t))
    shares = forecast.order_histories(batch.raw_order_lines(t), orders, batch.raw_purchase_edges(t))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, shares.select(*KEY, "share").collect()))
