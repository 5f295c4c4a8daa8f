"""Sessions of a visitor's events, and what led to a request.

One crawler or till can make a large part of all events.  Events are therefore worked
up per visitor and hour first, which deals a busy visitor's events to many tasks.  What
is left of an hour is a few rows, and only these meet per visitor.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import KNOWN_EVENT_TYPES

SESSION_MINUTES = 30


def _hour(time: str) -> Column:
    return F.floor(F.unix_seconds(time) / 3600)


def _breaks(pause: Column, window, start: str, end: str) -> Column:
    """How many pauses longer than ``pause`` lie before a row."""
    before = F.lag(end).over(window)
    return F.when(F.col(start) > before + pause, 1).otherwise(0)


def session_funnel(visits: DataFrame, minutes: int = SESSION_MINUTES) -> DataFrame:
    """(visitor_id, session_start, session_end, events, stage) of every session.

    A session ends where a visitor pauses for more than ``minutes``.  Its stage is the
    last of view, addtocart and transaction that it reaches in this order.  Only the
    events' own times count, so late rows fall into place; repeated rows count once.
    """
    view, cart, bought = (F.when(F.col("event") == e, F.col("event_ts")) for e in KNOWN_EVENT_TYPES)
    pause = F.make_dt_interval(mins=F.lit(minutes))
    rows = visits.withColumn("hour", _hour("event_ts")).repartition("visitor_id", "hour").distinct()
    in_hour = Window.partitionBy("visitor_id", "hour").orderBy("event_ts")
    piece = Window.partitionBy("visitor_id", "hour", "piece")
    # The unbroken pieces of an hour: when they first see a view, a cart and a cart after a view.
    pieces = (rows.withColumn("new", _breaks(pause, in_hour, "event_ts", "event_ts"))
              .withColumn("piece", F.sum("new").over(in_hour))
              .withColumn("viewed", F.min(view).over(piece))
              .groupBy("visitor_id", "hour", "piece").agg(
        F.min("event_ts").alias("start"), F.max("event_ts").alias("end"), F.count("*").alias("n"),
        F.min("viewed").alias("viewed"), F.min(cart).alias("carted"),
        F.min(F.when(F.col("event_ts") >= F.col("viewed"), cart)).alias("carted_after"),
        F.max(bought).alias("bought")))
    by_start = Window.partitionBy("visitor_id").orderBy("start")
    session = Window.partitionBy("visitor_id", "session")
    joined = (pieces.withColumn("new", _breaks(pause, by_start, "start", "end"))
              .withColumn("session", F.sum("new").over(by_start))
              .withColumn("first_view", F.min("viewed").over(session)))
    carted = F.when(F.col("first_view") < F.col("start"), F.col("carted")).when(
        F.col("first_view") == F.col("viewed"), F.col("carted_after"))
    sessions = joined.groupBy("visitor_id", "session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"),
        F.sum("n").alias("events"), F.min("first_view").alias("viewed"), F.min(carted).alias("carted"),
        F.max("bought").alias("bought"))
    stage = (F.when(F.col("bought") >= F.col("carted"), "transaction")
             .when(F.col("carted").isNotNull(), "addtocart")
             .when(F.col("viewed").isNotNull(), "view").otherwise("none"))
    return sessions.select("visitor_id", "session_start", "session_end", "events", stage.alias("stage"))


def request_context(requests: DataFrame, sources: list[DataFrame]) -> DataFrame:
    """Every request with its customer's latest earlier view, addtocart or transaction.

    Of events at one instant the one furthest down the funnel counts, then the smaller
    product id.  A request looks back in its own hour, and otherwise at the last events
    of earlier hours.
    """
    events = reduce(DataFrame.unionByName, [s.select(
        F.col("visitor_id").alias("customer_id"), "event_ts", "event", "item_id") for s in sources]).where(
        F.col("event").isin(*KNOWN_EVENT_TYPES) & F.col("item_id").isNotNull()).join(
        requests.select("customer_id").distinct(), "customer_id", "left_semi")
    depth = F.array_position(F.array(*map(F.lit, KNOWN_EVENT_TYPES)), F.col("event"))
    # The largest of these is the latest event, with ties decided.
    moment = F.struct("event_ts", depth.alias("depth"), (-F.col("item_id")).alias("minus_id"), "event")
    rows = events.select("customer_id", F.col("event_ts").alias("at"), F.lit(None).cast("long").alias("request_id"),
                         F.lit(True).alias("happened"), moment.alias("moment"))
    rows = rows.unionByName(requests.select("customer_id", F.col("requested_at").alias("at"), "request_id",
                                            F.lit(False).alias("happened")), allowMissingColumns=True)
    hour = Window.partitionBy("customer_id", "hour")
    # At one instant, requests come before events and so do not see them.
    so_far = hour.orderBy("at", "happened").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = (rows.withColumn("hour", _hour("at")).repartition("customer_id", "hour")
            .withColumn("seen", F.max("moment").over(so_far))
            .withColumn("last", F.max("moment").over(hour))
            .where(~F.col("happened") | (F.col("moment") == F.col("last"))))
    earlier = Window.partitionBy("customer_id").orderBy("hour").rangeBetween(Window.unboundedPreceding, -1)
    found = seen.withColumn("found", F.coalesce("seen", F.max("last").over(earlier))).where(~F.col("happened"))
    return found.select("request_id", "found.event_ts", "found.event",
                        (-F.col("found.minus_id")).alias("product_id"))


def visit_hours(events: DataFrame) -> DataFrame:
    """What reminders need to know of each customer, hour and product in the cart.

    ``events`` have the ``customer_id`` beside the visitor, null for strangers, whose hours
    are kept together.  Rows without a product cover all other events of the hour.
    """
    carts = F.col("event").isin("addtocart", "transaction") & F.col("customer_id").isNotNull()
    return events.groupBy("customer_id", _hour("event_ts").alias("hour"),
                          F.when(carts, F.col("item_id")).alias("product_id")).agg(
        F.min("event_ts").alias("first"), F.max("event_ts").alias("last"),
        *[F.max(F.when(F.col("event") == event, F.col("event_ts"))).alias(name)
          for event, name in (("addtocart", "carted_at"), ("transaction", "bought_at"))])


def cart_reminders(hours: DataFrame, products: DataFrame, quiet_hours: int = 24) -> DataFrame:
    """(customer_id, due_at, product_id, carted_at): what is left in carts when customers go quiet.

    A spell of activity ends when a customer does nothing for ``quiet_hours``; then its
    reminder is due.
    """
    pause = F.make_dt_interval(hours=F.lit(quiet_hours))
    by_hour = Window.partitionBy("customer_id").orderBy("hour")
    before = F.max("last").over(by_hour.rangeBetween(Window.unboundedPreceding, -1))
    began = F.min("first").over(Window.partitionBy("customer_id", "hour"))
    spells = (hours.withColumns({"before": before, "began": began})
              .withColumn("opens", F.when(F.col("before").isNull() | (F.col("began") >= F.col("before") + pause),
                                          F.col("hour")))
              .withColumn("spell", F.max("opens").over(by_hour))
              .withColumn("due_at", F.max("last").over(Window.partitionBy("customer_id", "spell")) + pause))
    carts = spells.where(F.col("product_id").isNotNull()).groupBy("customer_id", "due_at", "product_id").agg(
        F.max("carted_at").alias("carted_at"), F.max("bought_at").alias("bought_at"))
    left = F.col("carted_at").isNotNull() & (
        F.col("bought_at").isNull() | (F.col("carted_at") > F.col("bought_at")))
    return carts.where(left).drop("bought_at").join(products.select("product_id"), "product_id", "left_semi").select(
        "customer_id", "due_at", "product_id", "carted_at")


# Reference SQL over the raw tables (DuckDB dialect), used by the tests.

SESSION_FUNNEL_SQL = """
WITH r AS (SELECT DISTINCT * FROM site_visits),
b AS (SELECT *, CASE WHEN event_ts - lag(event_ts) OVER (PARTITION BY visitor_id ORDER BY event_ts)
                          > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new FROM r),
s AS (SELECT *, SUM(new) OVER (PARTITION BY visitor_id ORDER BY event_ts) AS session FROM b),
v AS (SELECT visitor_id, session, MIN(event_ts) AS session_start, MAX(event_ts) AS session_end,
             COUNT(*) AS events, MIN(event_ts) FILTER (event = 'view') AS viewed
      FROM s GROUP BY 1, 2),
c AS (SELECT s.visitor_id, s.session, MIN(event_ts) AS carted FROM s JOIN v USING (visitor_id, session)
      WHERE event = 'addtocart' AND event_ts >= viewed GROUP BY 1, 2),
t AS (SELECT DISTINCT s.visitor_id, s.session FROM s JOIN c USING (visitor_id, session)
      WHERE event = 'transaction' AND event_ts >= carted)
SELECT v.visitor_id, session_start, session_end, events,
       CASE WHEN t.session IS NOT NULL THEN 'transaction' WHEN c.session IS NOT NULL THEN 'addtocart'
            WHEN viewed IS NOT NULL THEN 'view' ELSE 'none' END AS stage
FROM v LEFT JOIN c ON c.visitor_id = v.visitor_id AND c.session = v.session
       LEFT JOIN t ON t.visitor_id = v.visitor_id AND t.session = v.session
"""

REQUEST_CONTEXT_SQL = """
WITH e AS (SELECT * FROM shop_events UNION ALL SELECT * FROM app_events),
m AS (SELECT r.request_id, e.event_ts, e.event, e.item_id AS product_id,
             row_number() OVER (PARTITION BY r.request_id ORDER BY e.event_ts DESC,
               CASE e.event WHEN 'transaction' THEN 1 WHEN 'addtocart' THEN 2 ELSE 3 END, e.item_id) AS place
      FROM rec_requests r JOIN e ON e.visitor_id = r.customer_id AND e.event_ts < r.requested_at
      WHERE e.event IN ('view', 'addtocart', 'transaction') AND e.item_id IS NOT NULL)
SELECT r.request_id, m.event_ts, m.event, m.product_id
FROM rec_requests r LEFT JOIN m ON m.request_id = r.request_id AND m.place = 1
"""
