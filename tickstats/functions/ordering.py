"""Orderings shared by the window and top-k operators.

Spark sorts NaN above every number, which is exactly the order the reports
need, so the only decisions here are the tie-break columns and where NULLs go.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tick_order_asc() -> list[Column]:
    """A symbol's rows in time order: timestamp, price, category; NULLs first."""
    return [
        F.col("timestamp").asc_nulls_first(),
        F.col("price").asc_nulls_first(),
        F.col("category").asc_nulls_first(),
    ]


def tick_order_key() -> Column:
    """The time-order key as one struct; struct ordering also puts NULLs first,
    so ``max_by(x, tick_order_key())`` picks the last row of a symbol."""
    return F.struct("timestamp", "price", "category")


def newest_first(with_category: bool = True) -> list[Column]:
    """Newest rows first across all symbols: timestamp, symbol, price[, category], descending, NULLs last."""
    order = [
        F.col("timestamp").desc_nulls_last(),
        F.col("symbol").desc_nulls_last(),
        F.col("price").desc_nulls_last(),
    ]
    if with_category:
        order.append(F.col("category").desc_nulls_last())
    return order
