"""Display-ready views of the dashboard tables.

Only these views round; the stored analytic values never are.  Decimals:
5 for prices, 6 for price ranges, 8 for volatility.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.functions.formatting import dollar_prefixed, dollar_suffixed, fixed, local_time

PRICE_DECIMALS = 5
RANGE_DECIMALS = 6
VOLATILITY_DECIMALS = 8


def symbol_table(ordered_stats: DataFrame) -> DataFrame:
    """The solid-first recent per-symbol table with prices as text."""
    return ordered_stats.select(
        "symbol",
        "category",
        *[fixed(F.col(c), PRICE_DECIMALS).alias(c) for c in ("avg_price", "min_price", "max_price")],
        "position",
    )


def ranking_labels(ranking: DataFrame) -> DataFrame:
    """Bar labels for the price-range ranking, e.g. '10.000000 $'."""
    return ranking.select("symbol", dollar_suffixed(F.col("price_range"), RANGE_DECIMALS).alias("label"), "position")


def volatility_labels(volatility: DataFrame) -> DataFrame:
    return volatility.select("category", fixed(F.col("volatility"), VOLATILITY_DECIMALS).alias("label"))


def category_cards(summary: DataFrame) -> DataFrame:
    """Upper-case title and dollar-prefixed average, minimum and maximum."""
    return summary.select(
        F.upper("category").alias("title"),
        *[dollar_prefixed(F.col(c), PRICE_DECIMALS).alias(c) for c in ("avg_price", "min_price", "max_price")],
    )


def snapshot_table(latest: DataFrame, zone: str = "UTC", pattern: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """The newest snapshot rows with a dollar price and the time as local text."""
    return latest.select(
        "position",
        "symbol",
        dollar_prefixed(F.col("price"), PRICE_DECIMALS).alias("price"),
        local_time(F.col("timestamp"), zone, pattern).alias("time"),
    )
