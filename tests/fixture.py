"""A small hand-made set of raw tables with known answers.

The rows are made up for the tests.  They hold a renamed category id, an
unused category, quoted names, an order that is not prior, an unknown order
and product, an unknown event type, a visitor who never bought, and a second
event source that overwrites one counter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from cartwheel.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)

AISLES = [(1, "fruit", 1), (2, "old name", 2), (2, "dairy", 3), (3, "unused", 4)]
PRODUCTS = [(10, "Apple", 1, 0), (11, "Pear, green", 1, 0), (12, "Plum", 1, 0),
            (20, "Milk", 2, 0), (21, 'Yogurt "Greek"', 2, 0), (22, "Butter", 2, 0)]
ORDERS = [(1, 1, "prior"), (2, 1, "prior"), (3, 2, "prior"), (4, 2, "prior"), (5, 2, "prior"),
          (6, 3, "prior"), (7, 4, "prior"), (8, 5, "prior"), (9, 6, "prior"), (10, 1, "other"),
          (11, 7, "prior")]
ITEMS = [(1, 10, 0), (1, 20, 0), (2, 10, 1), (3, 10, 0), (3, 11, 0), (3, 21, 0), (4, 10, 1),
         (4, 11, 1), (5, 10, 1), (6, 10, 0), (6, 12, 0), (6, 20, 0), (7, 10, 0), (7, 11, 0),
         (8, 20, 0), (8, 21, 0), (9, 99, 0), (10, 12, 0), (11, 22, 0), (77, 10, 0)]
SHOP_EVENTS = [(1, "view", 10), (1, "view", 10), (1, "addtocart", 10), (2, "view", 11),
               (3, "transaction", 12), (3, "view", 20), (4, "wishlist", 12), (6, "view", 10),
               (1, "view", 99)]
APP_EVENTS = [(1, "view", 10)]
REQUESTS = [(1, "landing", 1, None), (2, "view", 1, 10), (3, "cart", 1, 10), (4, "view", 2, 11),
            (5, "cart", 2, 11), (6, "view", 3, 12), (7, "cart", 3, 12), (8, "view", 3, 20),
            (9, "cart", 3, 20), (10, "view", 4, 12), (11, "cart", 6, 10), (12, "view", 1, 20),
            (13, "landing", 7, None), (14, "checkout", 1, 10), (15, "view", 1, None)]


def _events(rows):
    return [(T0 + dt.timedelta(seconds=i), visitor, event, item, None)
            for i, (visitor, event, item) in enumerate(rows)]


def write_fixture(spark: SparkSession, root: str) -> str:
    """Write the fixture as raw Parquet tables under ``root``."""
    tables = {
        "aisles": AISLES,
        "products": PRODUCTS,
        "customer_orders": [(o, u, e, i + 1, 0, 0, None) for i, (o, u, e) in enumerate(ORDERS)],
        "order_products": [(o, p, i + 1, r) for i, (o, p, r) in enumerate(ITEMS)],
        "shop_events": _events(SHOP_EVENTS),
        "app_events": _events(APP_EVENTS),
        "rec_requests": [(r, T0, c, page, seed) for r, page, c, seed in REQUESTS],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite") \
            .parquet(f"{root}/{name}.parquet")
    return root
