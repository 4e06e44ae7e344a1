"""Volatility kept as mergeable moments, so new ticks update it without
re-reading the whole history.

The history is cut into (symbol, UTC hour) slices.  Each slice keeps

* the moments ``(n, mean, m2)`` of the variations between its own
  consecutive rows, per category of the later row, and
* its first row's price and category and its last row's price.

The variation that crosses from one slice to the symbol's next non-empty slice
comes from the slice ends.  Category volatility is the pooled sample deviation
of all these moments, combined with the parallel-variance formula
``M2 = sum(m2_i) + sum(n_i * (mean_i - mean)^2)``.  New ticks only change the
slices they fall into (and the crossing variations next to them).

Where the ticks themselves stay stored, slices are UTC months instead: most symbols
send less than a tick an hour, so hourly slices would be as many as the ticks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstats.functions.ordering import tick_order_asc, tick_order_key
from tickstats.operators.history import DEFAULT_ROWS_PER_TASK, price_variation
from tickstats.operators.keys import symbol_key
from tickstats.schema import TICK_COLUMNS

SLICE_KEYS = ["skey", "slice"]

# Slice length: one hour keeps the rows a rebuild orders in one task small even
# for a symbol holding a large share of all ticks.
SLICE_MICROS = 3_600_000_000
_EPOCH = "1970-01-01 00:00:00"

MOMENTS = T.StructType([
    T.StructField("skey", T.StringType()),
    T.StructField("slice", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("m2", T.DoubleType()),
])

ENDS = T.StructType([
    T.StructField("skey", T.StringType()),
    T.StructField("slice", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("last_price", T.DoubleType()),
])

MONTH_MOMENTS = T.StructType([f for f in MOMENTS.fields if f.name != "skey"])


def with_slice_keys(ticks: DataFrame) -> DataFrame:
    """Add the symbol key and the hour slice (counted from the epoch, independent
    of any time zone)."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col("timestamp"))
    return ticks.select(
        *TICK_COLUMNS,
        symbol_key().alias("skey"),
        F.floor(micros / SLICE_MICROS).cast("bigint").alias("slice"),
    )


def month_slice() -> Column:
    """The UTC month of a tick, counted from year 0."""
    return (F.year("timestamp") * 12 + F.month("timestamp") - 1).cast("bigint")


def with_month_keys(ticks: DataFrame) -> DataFrame:
    """Add the symbol key and the month slice."""
    return ticks.select(*TICK_COLUMNS, symbol_key().alias("skey"), month_slice().alias("slice"))


def month_moments(ticks: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Moments of the variations between a symbol's ticks of the same month, pooled per
    month and category of the later row.  ``price_variation`` spreads hot symbols over tasks."""
    series = F.concat(F.coalesce(month_slice().cast("string"), F.lit("")), F.lit(" "), symbol_key())
    changes = price_variation(ticks, rows_per_task, series=series)
    return changes.groupBy(month_slice().alias("slice"), "category").agg(
        F.count("variation").alias("n"),
        F.avg("variation").alias("mean"),
        (F.var_pop("variation") * F.count("variation")).alias("m2"),
    ).where(F.col("n") > 0)


def slice_moments(sliced: DataFrame) -> DataFrame:
    """Moments of the variations inside each slice, per category of the later row.

    Identical rows are first combined (map-side, before any shuffle), so a
    replayed batch does not land in one task.  Each distinct row carries its
    variation from the previous distinct row; its other copies follow an
    identical row and add variations of 0 (NaN for a NaN price), merged into
    the moments in closed form.
    """
    distinct = sliced.groupBy(*SLICE_KEYS, *TICK_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    order = Window.partitionBy(*SLICE_KEYS).orderBy(*tick_order_asc())
    repeats = F.col("copies") > 1
    parts = distinct.select(
        *SLICE_KEYS,
        "category",
        (F.col("price") - F.lag("price").over(order)).alias("v"),
        F.when(repeats & F.col("price").isNotNull(), F.col("copies") - 1).otherwise(F.lit(0)).alias("zeros"),
        (repeats & F.isnan("price")).alias("nan_zero"),
    )
    first = parts.groupBy(*SLICE_KEYS, "category").agg(
        F.count("v").alias("n_v"),
        F.avg("v").alias("mean_v"),
        (F.var_pop("v") * F.count("v")).alias("m2_v"),
        F.sum("zeros").alias("n_zero"),
        F.max("nan_zero").alias("has_nan"),
    )
    n = F.col("n_v") + F.col("n_zero")
    mean_v = F.coalesce(F.col("mean_v"), F.lit(0.0))
    mean = F.when(F.col("has_nan"), F.lit(float("nan"))).otherwise(F.col("n_v") * mean_v / n)
    m2 = F.when(F.col("has_nan"), F.lit(float("nan"))).otherwise(
        F.coalesce(F.col("m2_v"), F.lit(0.0)) + F.col("n_v") * F.col("n_zero") / n * mean_v * mean_v
    )
    return first.where(n > 0).select(*SLICE_KEYS, "category", n.cast("bigint").alias("n"), mean.alias("mean"),
                                     m2.alias("m2"))


def slice_ends(sliced: DataFrame) -> DataFrame:
    """First row's price and category and last row's price of every slice."""
    return sliced.groupBy(*SLICE_KEYS).agg(
        F.min_by(F.struct("price", "category"), tick_order_key()).alias("first"),
        F.max_by("price", tick_order_key()).alias("last_price"),
    ).select(*SLICE_KEYS, "first.price", "first.category", "last_price")


def crossing_moments(ends: DataFrame) -> DataFrame:
    """The variation from each slice's first row back to the symbol's previous
    slice's last row, as one-value moments.  ``ends`` has one row per slice,
    so a symbol's window holds one row per active hour or month."""
    previous = F.lag("last_price").over(Window.partitionBy("skey").orderBy("slice"))
    crossing = ends.select("category", (F.col("price") - previous).alias("v")).where(F.col("v").isNotNull())
    return crossing.select("category", F.lit(1).cast("bigint").alias("n"), F.col("v").alias("mean"),
                           F.lit(0.0).alias("m2"))


def pooled_volatility(moments: DataFrame) -> DataFrame:
    """Sample standard deviation per category from ``(category, n, mean, m2)``
    rows, for categories with at least two variations."""
    totals = moments.groupBy(F.col("category").alias("_c")).agg(
        F.sum("n").alias("count_all"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("grand_mean")
    )
    joined = moments.join(totals, F.col("category").eqNullSafe(F.col("_c"))).select(
        "category", "n", "mean", "m2", "count_all", "grand_mean"
    )
    spread = F.col("n") * F.pow(F.col("mean") - F.col("grand_mean"), 2)
    pooled = joined.groupBy("category", "count_all").agg((F.sum("m2") + F.sum(spread)).alias("m2_all"))
    return pooled.where(F.col("count_all") >= 2).select(
        "category", F.sqrt(F.col("m2_all") / (F.col("count_all") - 1)).alias("volatility")
    )


def volatility_from_slices(moments: DataFrame, ends: DataFrame) -> DataFrame:
    inside = moments.select("category", "n", "mean", "m2")
    return pooled_volatility(inside.unionByName(crossing_moments(ends)))
