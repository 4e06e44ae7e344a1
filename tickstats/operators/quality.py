"""Data-quality reports over the tick history.

Copies are rows equal in all four columns, NULL equal to NULL and NaN equal
to NaN (Spark's grouping normalises NaN); text compares exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.functions.typing import strip_white
from tickstats.operators.keys import symbol_key
from tickstats.schema import MEME, SOLID, TICK_COLUMNS


def duplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Distinct row values stored at least twice, with their number of copies."""
    return (
        ticks.groupBy(*TICK_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def dedupe(ticks: DataFrame) -> DataFrame:
    """Each distinct row once (a partial/final aggregate on all four columns)."""
    return ticks.select(*TICK_COLUMNS).distinct()


def conflicting_ticks(ticks: DataFrame) -> DataFrame:
    """(symbol, timestamp) pairs observed with at least two distinct non-NULL prices.

    Rows are first counted per (symbol, timestamp, price), which combines
    copies map-side, so even a large replayed batch is reduced before any
    shuffle; the second aggregate then sees one row per distinct price.
    """
    per_price = ticks.groupBy(symbol_key().alias("_skey"), "symbol", "timestamp", "price").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return (
        per_price.groupBy("_skey", "symbol", "timestamp")
        .agg(
            F.count("price").alias("distinct_prices"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.sum("_rows").alias("rows"),
        )
        .where(F.col("distinct_prices") >= 2)
        .drop("_skey")
    )


def history_quality_report(ticks: DataFrame, markets: DataFrame) -> DataFrame:
    """One row of data-quality counts over the whole history.

    Rows are first counted per distinct value (copies combine map-side);
    every count is then taken from those distinct rows.
    """
    universe = markets.select(F.col("symbol").alias("_known")).distinct()
    distinct_rows = ticks.groupBy(*TICK_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    flagged = distinct_rows.join(universe, distinct_rows["symbol"] == universe["_known"], "left").withColumn(
        "_listed", F.col("_known").isNotNull()
    )

    def count_if(cond):
        return F.sum(F.when(cond, F.col("_n")).otherwise(F.lit(0)))

    price, category = F.col("price"), F.col("category")
    counted = {
        "rows": F.sum("_n"),
        "null_symbol": count_if(F.col("symbol").isNull()),
        "unknown_symbol": count_if(F.col("symbol").isNotNull() & ~F.col("_listed")),
        "null_price": count_if(price.isNull()),
        "nan_price": count_if(F.isnan(price)),
        "nonpositive_price": count_if(price <= 0),
        "null_category": count_if(category.isNull()),
        "other_category": count_if(category.isNotNull() & ~category.isin(SOLID, MEME)),
        "duplicate_rows": F.sum(F.col("_n") - 1),
    }
    # Two distinct non-NULL prices exactly when the smallest and largest
    # differ (NaN sorts last and equals NaN).
    conflicting = F.coalesce(F.min("price") != F.max("price"), F.lit(False)).cast("bigint")
    per_key = flagged.groupBy(symbol_key().alias("_skey"), "timestamp").agg(
        *[expr.alias(name) for name, expr in counted.items()], conflicting.alias("conflicting_keys")
    )
    return per_key.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in (*counted, "conflicting_keys")]
    )


def unknown_symbols(ticks: DataFrame, markets: DataFrame) -> DataFrame:
    """History symbols missing from the universe, with activity and the universe
    symbol they probably mean (equal after trimming and upper-casing).

    The history is first reduced to one row per symbol; both joins then work
    on per-symbol data bounded by the number of distinct symbols.
    """
    activity = (
        ticks.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("ticks"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )
    known = markets.select("symbol").distinct()
    unknown = activity.join(known, "symbol", "left_anti")
    candidates = known.select(F.col("symbol").alias("close_match"))
    return unknown.join(
        candidates, F.upper(strip_white(unknown["symbol"])) == candidates["close_match"], "left"
    ).select("symbol", "ticks", "first_timestamp", "last_timestamp", "close_match")


def category_drift(ticks: DataFrame, markets: DataFrame) -> DataFrame:
    """Universe symbols whose stored history category disagrees with their tier.

    History rows are first aggregated per (symbol, category), so the join with
    the universe sees one row per pair instead of one per tick.
    """
    per_category = (
        ticks.where(F.col("category").isNotNull() & F.col("symbol").isNotNull())
        .groupBy("symbol", "category")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("timestamp").alias("_first"),
            F.max("timestamp").alias("_last"),
        )
    )
    tiers = markets.select("symbol", "tier")
    return (
        per_category.join(tiers, "symbol")
        .where(F.col("category") != F.col("tier"))
        .groupBy("symbol", "tier")
        .agg(
            F.sum("_n").alias("mismatched_ticks"),
            F.min("_first").alias("first_mismatch"),
            F.max("_last").alias("last_mismatch"),
        )
    )


def reclassify(ticks: DataFrame, solid: DataFrame) -> DataFrame:
    """Every row with its category recomputed from the current solid set."""
    from tickstats.operators.membership import classify

    return classify(ticks.select(*TICK_COLUMNS), solid).select(*TICK_COLUMNS)
