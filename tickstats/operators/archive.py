"""Hourly bars in place of old ticks, and the reports over bars and ticks together."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.operators import moments as M


class Archive(NamedTuple):
    """What stays of archived ticks: bars for prices, and moments and ends of hours for the volatility."""

    bars: DataFrame
    moments: DataFrame
    ends: DataFrame


def hourly_bars(ticks: DataFrame) -> DataFrame:
    """Tick counts and the average, lowest and highest price for each symbol, stored category and UTC hour."""
    midnight = F.to_date("timestamp").cast("timestamp_ntz")
    hour = midnight + F.make_dt_interval(F.lit(0), F.hour("timestamp"))
    return ticks.groupBy("symbol", "category", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("ticks"), F.count("price").alias("priced_ticks"),
        F.avg("price").alias("avg_price"), F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def archived(ticks: DataFrame) -> Archive:
    sliced = M.with_slice_keys(ticks)
    return Archive(hourly_bars(ticks), M.slice_moments(sliced), M.slice_ends(sliced))


def _summary(bars: DataFrame, by: str) -> DataFrame:
    total = F.sum(F.col("avg_price") * F.col("priced_ticks"))
    return bars.groupBy(by).agg(
        F.try_divide(total, F.sum("priced_ticks")).alias("avg_price"), F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"), F.sum("ticks").alias("ticks"))


def reports_with_archive(archive: Archive, ticks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The symbol summary and the category comparison of the whole history, of which ``ticks`` are the rest.

    The change from the last archived tick of a symbol to its next one counts too.  A tick that
    arrives after its hour was archived is taken to follow that hour's other ticks.
    """
    rest = archived(ticks)
    bars, moments, ends = (old.unionByName(new) for old, new in zip(archive, rest))
    volatility = M.volatility_from_slices(moments, ends).withColumnRenamed("category", "of")
    comparison = _summary(bars, "category").join(volatility, F.col("category").eqNullSafe(F.col("of")), "left")
    return _summary(bars, "symbol").drop("ticks"), comparison.select("category", "avg_price", "min_price", "max_price", "volatility", "ticks")
