"""Alerts: abnormal volatility and price-threshold crossings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstats.operators import history as H


def daily_volatility(variations: DataFrame, key: str, min_variations: int = 5) -> DataFrame:
    """Sample deviation of each ``key``'s variations per UTC day (days with at
    least ``min_variations`` variations)."""
    return (
        variations.groupBy(F.col(key).alias("key"), F.to_date("timestamp").alias("day"))
        .agg(F.stddev_samp("variation").alias("volatility"), F.count("variation").alias("variations"))
        .where(F.col("variations") >= min_variations)
    )


def abnormal_volatility(
    daily: DataFrame, lookback_days: int = 30, min_history: int = 7, threshold: float = 3.0
) -> DataFrame:
    """Days whose volatility lies ``threshold`` standard deviations above the
    mean of the key's previous ``lookback_days`` active days.  After a baseline
    without any spread, such as a pegged price, every higher day counts, with an
    infinite score.

    The window is per key over its days, so it holds one row per active day.
    """
    history = Window.partitionBy("key").orderBy("day").rowsBetween(-lookback_days, -1)
    # A day with a NaN price has no volatility to judge or to compare with.
    scored = daily.where(~F.isnan("volatility")).select(
        "*",
        F.avg("volatility").over(history).alias("baseline_mean"),
        F.stddev_samp("volatility").over(history).alias("baseline_std"),
        F.count("volatility").over(history).alias("baseline_days"),
    )
    above = F.col("volatility") - F.col("baseline_mean")
    z = F.when(F.col("baseline_std") > 0, above / F.col("baseline_std")).when(above > 0, F.lit(float("inf")))
    return scored.where(F.col("baseline_days") >= min_history).select(
        "key", "day", "volatility", "baseline_mean", "baseline_std", z.alias("zscore")
    ).where(F.col("zscore") >= threshold)


def volatility_alerts(ticks: DataFrame, lookback_days: int = 30, min_history: int = 7, threshold: float = 3.0) -> DataFrame:
    """Abnormal daily volatility of every category and every symbol, as
    ``scope, key, day, volatility, baseline_mean, baseline_std, zscore``."""
    variations = H.price_variation(ticks)
    parts = []
    for scope, key in (("category", "category"), ("symbol", "symbol")):
        found = abnormal_volatility(daily_volatility(variations, key), lookback_days, min_history, threshold)
        parts.append(found.select(F.lit(scope).alias("scope"), "*"))
    return parts[0].unionByName(parts[1])


def crossings(ticks: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Ticks whose price crosses its symbol's threshold from the previous tick.

    ``ticks`` carry ``previous_price``; ``thresholds`` is ``(symbol, threshold)``,
    a user list.  Direction 'up' when the price
    reaches the threshold from below, 'down' when it falls to it from above;
    NULL and NaN prices never cross.
    """
    joined = ticks.join(thresholds.select("symbol", "threshold"), "symbol").where(~F.isnan("price") & ~F.isnan("previous_price"))
    up = (F.col("previous_price") < F.col("threshold")) & (F.col("price") >= F.col("threshold"))
    down = (F.col("previous_price") > F.col("threshold")) & (F.col("price") <= F.col("threshold"))
    direction = F.when(up, F.lit("up")).when(down, F.lit("down"))
    return joined.select(
        "symbol", "timestamp", "previous_price", "price", "threshold", direction.alias("direction")
    ).where(F.col("direction").isNotNull())
