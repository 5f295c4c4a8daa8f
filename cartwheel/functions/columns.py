"""Constants and column expressions used across operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The event types that create or update an interaction edge, matched exactly
# (case-sensitive), with the counter column each one fills.
EVENT_COUNTERS = (
    ("view", "view_count"),
    ("addtocart", "atc_count"),
    ("transaction", "trans_count"),
)
KNOWN_EVENT_TYPES = tuple(event for event, _ in EVENT_COUNTERS)
COUNTER_COLUMNS = tuple(column for _, column in EVENT_COUNTERS)

# Request pages and the order-header marker of the history used for training.
LANDING, VIEW, CART = "landing", "view", "cart"
PRIOR = "prior"

CP = ["customer_id", "product_id"]


def top_k(df: DataFrame, partition_by: list[str], order_by: list[Column],
          k: int | None, rank_col: str = "rank") -> DataFrame:
    """Number rows 1..n within each partition in the given order; keep ``rank <= k``.

    With a constant ``k`` Spark plans this as a window group limit, which keeps
    only the first ``k`` rows of each partition before and after the shuffle.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    ranked = df.withColumn(rank_col, F.row_number().over(window).cast("long"))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= k)
    return ranked


def splittable(df: DataFrame) -> DataFrame:
    """``df`` dealt out anew, for a join on a key by which it is already partitioned.

    Such a join would reuse the partitioning, and Spark can split a skewed key only
    where the join shuffles both sides itself.
    """
    return df.hint("rebalance")


def integer_or_fail(col: str, dtype: str, message: str) -> Column:
    """``col`` as bigint; raise an error for nulls and non-integer values.

    Integral columns only need the null check; strings must be plain decimal
    integers and fractional numbers must have no fractional part.
    """
    c = F.col(col)
    if dtype in ("bigint", "int", "smallint", "tinyint"):
        bad = c.isNull()
        value = c.cast("long")
    elif dtype == "string":
        text = F.trim(c)
        bad = c.isNull() | ~text.rlike(r"^[+-]?[0-9]+$")
        value = F.when(~bad, text).cast("long")
    else:
        bad = c.isNull() | (c != F.floor(c))
        value = F.when(~bad, c).cast("long")
    return F.when(bad, F.raise_error(F.lit(message))).otherwise(value)
