"""Operators that follow a symbol's ticks through time without keeping a whole symbol in one task.

Time is cut into slices of equal width for every symbol.  A slice is ordered
by itself; what it needs from earlier ones is a single summary row per slice,
carried forward.  The width changes how work spreads, never the result.

Rows count when they have a symbol (exact text) and a finite price above 0.
Ticks of one symbol and time are combined before they are ordered, so a
replayed batch, however large, costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_SECONDS = 86_400


def usable(ticks: DataFrame) -> DataFrame:
    """The rows with a symbol and a finite price above 0."""
    price = F.col("price")
    return ticks.where(F.col("symbol").isNotNull() & (price > 0) & (price < float("inf")))


def _slice(seconds: int) -> Column:
    start = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.floor(F.timestamp_diff("SECOND", start, F.col("timestamp")) / seconds).alias("slice")


def as_of(rows: DataFrame, ticks: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Match every row (``symbol, price, timestamp``) with its symbol's newest tick not after it.

    Adds ``history_price`` and ``history_timestamp``, NULL when there is no such
    tick; of ticks at one time the larger price counts.  Rows repeat as
    often as they do in ``rows``; rows without symbol or time match nothing.

    Rows and ticks share one shuffle.  The first ticks of a slice are preceded by one row that
    carries the newest tick of all earlier slices.
    """
    found = usable(ticks).groupBy("symbol", "timestamp").agg(F.max("price").alias("price")).withColumn("slice", _slice(slice_seconds))
    tick = F.struct("timestamp", "price")
    asked = rows.groupBy("symbol", "price", "timestamp").agg(F.count(F.lit(1)).alias("copies")).withColumn("slice", _slice(slice_seconds))
    # The newest tick of each slice, and a mark for slices that only hold rows.
    ends = found.groupBy("symbol", "slice").agg(F.max(tick).alias("tick"))
    slices = ends.unionByName(asked.select("symbol", "slice").distinct(), allowMissingColumns=True)
    slices = slices.groupBy("symbol", "slice").agg(F.max("tick").alias("tick"))
    earlier = Window.partitionBy("symbol").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("symbol", "slice", F.max("tick").over(earlier).alias("tick"), F.lit(0).alias("turn"))
    events = (
        carried.unionByName(found.select("symbol", "slice", "timestamp", tick.alias("tick"), F.lit(1).alias("turn")), allowMissingColumns=True)
        .unionByName(asked.withColumn("turn", F.lit(2)), allowMissingColumns=True)
    )
    so_far = Window.partitionBy("symbol", "slice").orderBy(F.col("timestamp").asc_nulls_first(), "turn").rowsBetween(Window.unboundedPreceding, 0)
    matched = events.withColumn("match", F.last("tick", ignorenulls=True).over(so_far)).where("turn = 2")
    return matched.select(
        "symbol", "price", "timestamp", F.col("match.price").alias("history_price"), F.col("match.timestamp").alias("history_timestamp"),
        F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"),
    ).drop("copy")


def reconcile(snapshot: DataFrame, ticks: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Every usable snapshot row beside the price that the history had at its time.

    ``difference`` is the snapshot's price over the history's, minus 1.
    """
    rows = usable(snapshot).where(F.col("timestamp").isNotNull()).select("symbol", "price", "timestamp")
    return as_of(rows, ticks, slice_seconds).withColumn("difference", F.col("price") / F.col("history_price") - 1)


def max_drawdown(ticks: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """The largest fall of each symbol from an earlier peak, and that of its last row: ``max_drawdown, last_drawdown``.

    Ticks are ordered by time and price.  A slice is summed up by its highest and lowest price and its largest
    fall.  Behind an earlier peak, its largest fall is the greater one of its own and
    that from the peak to its lowest price, so slices merge without their rows.
    """
    moments = usable(ticks).groupBy("symbol", "timestamp").agg(F.min("price").alias("low"), F.max("price").alias("high"))
    in_slice = Window.partitionBy("symbol", "slice").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)
    fall = lambda low, peak: F.greatest(F.lit(0.0), F.coalesce(1 - low / peak, F.lit(0.0)))
    falls = moments.withColumn("slice", _slice(slice_seconds)).withColumn("fall", fall(F.col("low"), F.max("high").over(in_slice)))
    slices = falls.groupBy("symbol", "slice").agg(
        F.max("high").alias("peak"), F.min("low").alias("low"), F.max("fall").alias("fall"), F.max(F.struct("timestamp", "high")).alias("last"))
    earlier = Window.partitionBy("symbol").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    merged = slices.withColumn("fall", F.greatest("fall", fall(F.col("low"), F.max("peak").over(earlier))))
    return merged.groupBy("symbol").agg(
        F.max("fall").alias("max_drawdown"), (1 - F.max("last")["high"] / F.max("peak")).alias("last_drawdown"))


def price_change(ticks: DataFrame, hours: int = 24) -> DataFrame:
    """Each symbol's change, high and low over the ``hours`` that end with the newest tick of all symbols.

    Symbols need a tick in the period and one before it.  The end of the period is read inside the
    plan, and one aggregate serves both sides of its start.
    """
    rows = usable(ticks)
    end = rows.agg(F.max("timestamp")).scalar()
    recent = F.col("timestamp") > end - F.expr(f"INTERVAL {hours} HOURS")
    newest = lambda side: F.max(F.when(side, F.struct("timestamp", "price")))["price"]
    found = rows.groupBy("symbol").agg(
        newest(recent).alias("last_price"), newest(~recent).alias("previous_price"),
        F.max(F.when(recent, F.col("price"))).alias("high"), F.min(F.when(recent, F.col("price"))).alias("low"))
    change = F.col("last_price") / F.col("previous_price") - 1
    return found.where("last_price IS NOT NULL AND previous_price IS NOT NULL").select(
        "symbol", "last_price", "previous_price", change.alias("change"), "high", "low")


def _around(rows: DataFrame, reach: int, *keys: str) -> DataFrame:
    """``rows`` with the prices of the ``reach`` rows before and after each, as ``around``."""
    in_order = Window.partitionBy(*keys).orderBy("timestamp", "price")
    prices = lambda first, last: F.collect_list("price").over(in_order.rowsBetween(first, last))
    return rows.withColumn("before", prices(-reach, -1)).withColumn("after", prices(1, reach))


def price_spikes(ticks: DataFrame, factor: float = 2.0, reach: int = 5, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Ticks more than ``factor`` times above or below the ``usual_price`` around them.

    The usual price is the median of the ``reach`` ticks before and after a tick, by time and price;
    a symbol's first and last tick have none.  Ticks inside a slice find their
    neighbours there.  Those near its ends find them among the ends of all slices of the symbol.
    """
    found = usable(ticks).select("symbol", "timestamp", "price").distinct().withColumn("slice", _slice(slice_seconds))
    in_slice = Window.partitionBy("symbol", "slice").orderBy("timestamp", "price")
    size = F.count(F.lit(1)).over(Window.partitionBy("symbol", "slice"))
    to_end = found.withColumn("place", F.row_number().over(in_slice)).withColumn("to_end", F.least("place", size - F.col("place") + 1))
    inner = _around(to_end, reach, "symbol", "slice").where(F.col("to_end") > reach)
    outer = _around(to_end.where(F.col("to_end") <= 2 * reach), reach, "symbol").where(F.col("to_end") <= reach)
    both = inner.unionByName(outer).where((F.size("before") > 0) & (F.size("after") > 0))
    near = F.sort_array(F.concat("before", "after"))
    middle = lambda at: F.get("near", F.floor(at).cast("int"))
    usual = both.withColumn("near", near).withColumn("usual_price", (middle((F.size("near") - 1) / 2) + middle(F.size("near") / 2)) / 2)
    far = (F.col("price") > F.col("usual_price") * factor) | (F.col("price") < F.col("usual_price") / factor)
    return usual.where(far).select("symbol", "timestamp", "price", "usual_price")


def outside_history(rows: DataFrame, ticks: DataFrame, seconds: int = 3_600) -> DataFrame:
    """The distinct usable ``rows`` (``symbol, price, timestamp``) without a tick of their symbol within ``seconds``.

    A tick exactly that far away still counts as near.  Ticks of one slice, as wide as the reach, lie close enough
    together to cover the whole time between them, so each slice becomes one span that matters for itself and its
    two neighbours.
    """
    reach = F.expr(f"INTERVAL {seconds} SECONDS")
    spans = usable(ticks).groupBy("symbol", _slice(seconds)).agg(
        (F.min("timestamp") - reach).alias("start"), (F.max("timestamp") + reach).alias("end"))
    near = F.explode(F.array(*[F.col("slice") + n for n in (-1, 0, 1)])).alias("slice")
    spans = spans.select("symbol", near, "start", "end").alias("spans")
    asked = usable(rows).where(F.col("timestamp").isNotNull()).select("symbol", "price", "timestamp").distinct()
    asked = asked.withColumn("slice", _slice(seconds)).alias("asked")
    covered = (F.col("asked.symbol") == F.col("spans.symbol")) & (F.col("asked.slice") == F.col("spans.slice")) & (
        F.col("asked.timestamp").between(F.col("spans.start"), F.col("spans.end")))
    return asked.join(spans, covered, "left_anti").drop("slice")


def active_days(ticks: DataFrame) -> DataFrame:
    """The first and last tick of every symbol and UTC day: ``symbol, day, first, last``; any price counts."""
    return ticks.where(F.col("symbol").isNotNull()).groupBy("symbol", F.to_date("timestamp").alias("day")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))


def feed_gaps(days: DataFrame) -> DataFrame:
    """Stretches of 24 hours or more without a tick: ``symbol, gap_start, gap_end, hours``.

    ``days`` are active days.  Two ticks of one day are less than 24 hours apart, so a gap can only lie between the
    last tick of a day and the first of the symbol's next one.  A gap up to the newest tick of all symbols
    is open: it has no end yet.
    """
    following = F.lead("first").over(Window.partitionBy("symbol").orderBy("day"))
    newest = days.agg(F.max("last")).scalar()
    gaps = days.select("symbol", F.col("last").alias("gap_start"), following.alias("gap_end"))
    length = F.timestamp_diff("MICROSECOND", F.col("gap_start"), F.coalesce("gap_end", newest)) / 3.6e9
    return gaps.withColumn("hours", length).where("hours >= 24")
