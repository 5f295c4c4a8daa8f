"""The raw input tables, read with fixed schemas.

Every job reads its inputs through :func:`read_table`, so that a column that
changes type upstream fails the read instead of silently changing results, and
so that Parquet column pruning and filter pushdown apply to each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_EVENT_SCHEMA = _schema(("event_ts", _TS), ("visitor_id", _L), ("event", _S),
                        ("item_id", _L), ("transaction_id", _L))

SCHEMAS: dict[str, T.StructType] = {
    # Category lookup: id, name and the 1-based line position in the source file.
    "aisles": _schema(("aisle_id", _L), ("aisle", _S), ("line_no", _L)),
    "products": _schema(("product_id", _L), ("product_name", _S), ("aisle_id", _L),
                        ("department_id", _L)),
    "customer_orders": _schema(("order_id", _L), ("user_id", _L), ("eval_set", _S),
                               ("order_number", _L), ("order_dow", _L),
                               ("order_hour_of_day", _L),
                               ("days_since_prior_order", T.DoubleType())),
    "order_products": _schema(("order_id", _L), ("product_id", _L),
                              ("add_to_cart_order", _L), ("reordered", _L)),
    "shop_events": _EVENT_SCHEMA,
    "app_events": _EVENT_SCHEMA,
    "site_visits": _EVENT_SCHEMA,
    "rec_requests": _schema(("request_id", _L), ("requested_at", _TS), ("customer_id", _L),
                            ("page", _S), ("seed_product_id", _L)),
}

# The clickstream sources in source-index order: a higher index is a later
# source whose counters replace those of earlier ones.
EVENT_SOURCES = ("shop_events", "app_events")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` stored as Parquet under ``root``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class RawTables:
    """Lazy accessors for the raw tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def event_sources(self) -> list[DataFrame]:
        return [read_table(self.spark, self.root, n) for n in EVENT_SOURCES]
