"""Split the tick history into clean ticks and rows to set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.functions.typing import strip_white


def split_history(ticks: DataFrame, markets: DataFrame) -> DataFrame:
    """``symbol, price, timestamp, category, reason``: clean ticks have no reason, all others keep their values.

    A symbol is repaired to the listed one that it equals, exactly or else without
    surrounding white space and in upper case.  A clean tick needs such a symbol and a finite price above 0;
    repeats count once, and its category is the symbol's tier today.  Every other row stays as
    often as it occurs, with the first reason that applies: ``unknown_symbol``, then ``bad_price``.

    One aggregate serves both parts, so the history is read once and copies are combined before the shuffle.
    """
    listed = markets.select(F.col("symbol").alias("listed"), "tier")
    exact, repaired = listed.toDF("exact", "exact_tier"), listed.toDF("repaired", "repaired_tier")
    known = ticks.join(exact, F.col("symbol") == F.col("exact"), "left").join(
        repaired, F.upper(strip_white(F.col("symbol"))) == F.col("repaired"), "left")
    clean, price = F.coalesce("exact", "repaired"), F.col("price")
    bad_price = ~F.coalesce((price > 0) & (price < float("inf")), F.lit(False))
    reason = F.when(clean.isNull(), "unknown_symbol").when(bad_price, "bad_price")
    tier = F.when(F.col("exact").isNotNull(), F.col("exact_tier")).otherwise(F.col("repaired_tier"))
    parted = known.select(
        F.when(reason.isNull(), clean).otherwise(F.col("symbol")).alias("symbol"), "price", "timestamp",
        F.when(reason.isNull(), tier).otherwise(F.col("category")).alias("category"), reason.alias("reason"))
    rows = parted.groupBy(*parted.columns).agg(F.count(F.lit(1)).alias("copies"))
    times = F.when(F.col("reason").isNull(), F.lit(1).cast("long")).otherwise(F.col("copies"))
    return rows.select(*parted.columns, F.explode(F.sequence(F.lit(1).cast("long"), times)).alias("copy")).drop("copy")
