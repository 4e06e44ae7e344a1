"""Reports over the whole tick history.

Grouping is by exact symbol text (case and spaces matter) and a NULL symbol
forms its own group.  NULL prices are skipped by the statistics, and NaN, which
Spark orders above every number, makes a maximum (and so an average or range)
NaN.  All aggregations are partial/final hash aggregates, so a symbol holding
a large share of the rows is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstats.functions.ordering import newest_first, tick_order_asc, tick_order_key
from tickstats.operators.keys import symbol_key
from tickstats.schema import TICK_COLUMNS

# A symbol with more rows than this is split into time slices of about this
# many rows, so no single task has to sort a hot symbol's whole history.
DEFAULT_ROWS_PER_TASK = 4_000_000

_EPOCH = "1970-01-01 00:00:00"


def _micros(ts: str = "timestamp"):
    """Microseconds since the epoch of a TIMESTAMP_NTZ, independent of any time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(ts))


# Most hot symbols the driver takes in as a broadcast list; more are joined by shuffle.
MAX_BROADCAST_HOT_SYMBOLS = 100_000


def hot_symbol_slices(
    ticks: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK, series: Column | None = None
) -> DataFrame | None:
    """Symbols holding more than ``rows_per_task`` rows, with a slice width in
    microseconds that gives each time slice about ``rows_per_task`` rows.

    Returns None when no symbol is hot.  There are fewer than
    ``total rows / rows_per_task`` hot symbols; up to
    ``MAX_BROADCAST_HOT_SYMBOLS`` of them come back as a small broadcast table,
    beyond that as a lazily joined DataFrame.  ``series`` is as in ``price_variation``.
    """
    per_symbol = ticks.groupBy((symbol_key() if series is None else series).alias("_skey")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(_micros()).alias("_t0"),
        F.max(_micros()).alias("_t1"),
    )
    # The share of the span comes first: microseconds times rows would not fit into 64 bits.
    width = F.greatest(
        F.lit(1).cast("bigint"),
        ((F.col("_t1") - F.col("_t0") + 1) * (F.lit(rows_per_task) / F.col("_n"))).cast("bigint"),
    )
    hot = per_symbol.where(F.col("_n") > rows_per_task).select("_skey", "_t0", width.alias("_width"))
    found = hot.limit(MAX_BROADCAST_HOT_SYMBOLS + 1).collect()
    if not found:
        return None
    if len(found) > MAX_BROADCAST_HOT_SYMBOLS:
        return hot
    return F.broadcast(ticks.sparkSession.createDataFrame(found, hot.schema))


def price_variation(
    ticks: DataFrame,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    keep: tuple[str, ...] = (),
    series: Column | None = None,
) -> DataFrame:
    """Add ``previous_price`` and ``variation`` to every tick.

    Within a symbol, rows are ordered by timestamp, price and category
    (ascending, NULLs first, NaN after every number); ``previous_price`` is the
    price of the row just before and ``variation = price - previous_price``.

    Most symbols are windowed whole.  A hot symbol (more than ``rows_per_task``
    rows) is cut into time slices that are windowed in separate tasks; the
    first row of each slice then takes the last price of the symbol's previous
    non-empty slice, carried in by one extra row per slice.  Within a hot
    symbol, a group of identical rows larger than ``rows_per_task`` goes
    through the window as one row and is expanded afterwards in chunks spread
    over tasks.  Columns named in ``keep`` are carried through unchanged.
    ``series``, a never-NULL text, tells apart rows that do not follow each other; by
    default each symbol is one series.
    """
    columns = [*TICK_COLUMNS, *keep]
    series = symbol_key() if series is None else series
    keyed = ticks.select(*columns, series.alias("_skey"))
    # An input of at most rows_per_task rows cannot hold a hot symbol; counting
    # rows is cheaper than the per-symbol probe.
    small = ticks.count() <= rows_per_task
    hot = None if small else hot_symbol_slices(ticks, rows_per_task, series)
    if hot is None:
        whole = Window.partitionBy("_skey").orderBy(*tick_order_asc())
        previous = F.lag("price").over(whole)
        return keyed.select(
            *columns,
            previous.alias("previous_price"),
            (F.col("price") - previous).alias("variation"),
        )

    sliced = keyed.join(hot, "_skey", "left").withColumn(
        "_slice",
        F.coalesce(F.floor((_micros() - F.col("_t0")) / F.col("_width")), F.lit(0)).cast("bigint"),
    )
    rows, groups = _collapse_hot_copies(sliced, columns, rows_per_task)
    # One carry row per slice of a hot symbol: the last price of the previous
    # non-empty slice, sorted ahead of the slice's own rows.  Rows and carry
    # rows share one shuffle, and the first row of each slice takes its
    # previous price from the carry row.
    carry = (
        rows.where(F.col("_width").isNotNull())
        .groupBy("_skey", "_slice")
        .agg(F.max_by("price", tick_order_key()).alias("_last"))
        .select(
            "_skey",
            "_slice",
            F.lag("_last").over(Window.partitionBy("_skey").orderBy("_slice")).alias("price"),
            F.lit(0).alias("_own"),
        )
    )
    own = rows.select(*columns, "_skey", "_slice", "_copies", F.lit(1).alias("_own"))
    in_slice = Window.partitionBy("_skey", "_slice").orderBy(F.col("_own"), *tick_order_asc())
    previous = F.lag("price").over(in_slice)
    windowed = (
        own.unionByName(carry, allowMissingColumns=True)
        .select(*columns, "_own", previous.alias("previous_price"))
        .where(F.col("_own") == 1)
        .select(*columns, "previous_price", (F.col("price") - F.col("previous_price")).alias("variation"))
    )
    if groups is None:
        return windowed
    return windowed.unionByName(_other_copies(groups, columns, rows_per_task))


def _collapse_hot_copies(
    sliced: DataFrame, columns: list[str], rows_per_task: int
) -> tuple[DataFrame, DataFrame | None]:
    """Replace each group of identical rows of a hot symbol that holds more than
    ``rows_per_task`` copies by one row, and return the groups (with their
    ``_copies`` count) beside the rows.

    Identical rows share a timestamp, so time slices cannot split them; the
    groups are found by an aggregate over the hot symbols' rows only (copies
    combine map-side), and there are fewer than rows / ``rows_per_task``.
    """
    keys = ["_skey", "_slice", *columns]
    plain = sliced.drop("_t0").withColumn("_copies", F.lit(1).cast("bigint"))
    # Such a group sits in one slice.  Counting rows per slice (a map-side
    # aggregate with one row per slice) finds the slices above twice the
    # target; only those are searched.  A slice below that is left whole: its
    # task orders at most twice the target, copies or not.
    heavy = (
        sliced.where(F.col("_width").isNotNull())
        .groupBy("_skey", "_slice")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 2 * rows_per_task)
        .select("_skey", "_slice")
    )
    heavy_found = heavy.limit(MAX_BROADCAST_HOT_SYMBOLS + 1).collect()
    if not heavy_found:
        return plain, None
    if len(heavy_found) <= MAX_BROADCAST_HOT_SYMBOLS:
        heavy = F.broadcast(sliced.sparkSession.createDataFrame(heavy_found, heavy.schema))
    groups = (
        sliced.join(heavy, ["_skey", "_slice"], "left_semi")
        .groupBy(*keys, "_width")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > rows_per_task)
    )
    found = groups.limit(MAX_BROADCAST_HOT_SYMBOLS + 1).collect()
    if not found:
        return plain, None
    if len(found) <= MAX_BROADCAST_HOT_SYMBOLS:
        groups = F.broadcast(sliced.sparkSession.createDataFrame(found, groups.schema))
    marks = groups.select(*[F.col(k).alias(f"_g{i}") for i, k in enumerate(keys)])
    same = [plain[k].eqNullSafe(marks[f"_g{i}"]) for i, k in enumerate(keys)]
    condition = same[0]
    for part in same[1:]:
        condition = condition & part
    rows = plain.join(marks, condition, "left_anti").unionByName(groups.select(*plain.columns))
    return rows, groups


def _other_copies(groups: DataFrame, columns: list[str], chunk: int) -> DataFrame:
    """All copies but the first of each collapsed group: each follows an
    identical row, so its previous price is its own price.  They need no
    window; the copies are generated in chunks of ``chunk`` spread over tasks."""
    last_chunk = F.floor((F.col("_copies") - 2) / chunk).cast("bigint")
    spread = groups.select(
        *columns, "_copies", F.explode(F.sequence(F.lit(0).cast("bigint"), last_chunk)).alias("_chunk")
    ).repartition("_chunk", *columns[:1])
    start = F.col("_chunk") * chunk + 2
    stop = F.least((F.col("_chunk") + 1) * chunk + 1, F.col("_copies"))
    copies = spread.select(*columns, F.explode(F.sequence(start, stop)).alias("_copy"))
    return copies.select(
        *columns, F.col("price").alias("previous_price"), (F.col("price") - F.col("price")).alias("variation")
    )


def symbol_summary(ticks: DataFrame) -> DataFrame:
    """Average, minimum and maximum price per symbol; every symbol kept."""
    return ticks.groupBy("symbol").agg(
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def category_summary(ticks: DataFrame) -> DataFrame:
    """The same statistics per stored category, every tick weighing the same."""
    return ticks.groupBy("category").agg(
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def ranges_from_summary(summary: DataFrame) -> DataFrame:
    """``price_range`` of symbols whose price moved (range > 0, NaN kept)."""
    price_range = F.col("max_price") - F.col("min_price")
    return summary.select("symbol", price_range.alias("price_range")).where(F.col("price_range") > 0)


def price_range(ticks: DataFrame) -> DataFrame:
    """Maximum minus minimum price per symbol, for symbols whose price moved."""
    stats = ticks.groupBy("symbol").agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    return ranges_from_summary(stats)


def rank_ranges(ranges: DataFrame) -> DataFrame:
    """Number the ranked symbols from 1: largest range first (NaN first), ties by
    symbol ascending with NULL last.

    The input has one row per symbol that moved, so the single ordered window
    sees at most the symbol universe.
    """
    order = Window.orderBy(F.col("price_range").desc_nulls_last(), F.col("symbol").asc_nulls_last())
    return ranges.select("symbol", "price_range", F.row_number().over(order).alias("position"))


def price_range_ranking(ticks: DataFrame) -> DataFrame:
    return rank_ranges(price_range(ticks))


def volatility(ticks: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Sample standard deviation of variations, pooled per category of the later
    row, for categories with at least two variations (0.0 kept)."""
    return (
        price_variation(ticks, rows_per_task)
        .groupBy("category")
        .agg(F.stddev_samp("variation").alias("volatility"), F.count("variation").alias("_n"))
        .where(F.col("_n") >= 2)
        .select("category", "volatility")
    )


def return_volatility(ticks: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Sample standard deviation of relative price changes per category of the later row.

    Unlike ``volatility`` it does not depend on price levels.  Ticks without a
    symbol and changes from a price of 0 are left out; categories need two changes.
    """
    changes = price_variation(ticks.where(F.col("symbol").isNotNull()), rows_per_task)
    change = F.when(F.col("previous_price") != 0, F.col("price") / F.col("previous_price") - 1)
    return (
        changes.select("category", change.alias("change"))
        .groupBy("category")
        .agg(F.stddev_samp("change").alias("return_volatility"), F.count("change").alias("_n"))
        .where(F.col("_n") >= 2)
        .select("category", "return_volatility")
    )


def symbol_volatility(ticks: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Each symbol's own variation deviation, for symbols with at least two variations."""
    return (
        price_variation(ticks, rows_per_task)
        .groupBy("symbol")
        .agg(F.stddev_samp("variation").alias("volatility"), F.count("variation").alias("variations"))
        .where(F.col("variations") >= 2)
    )


def symbol_report(ticks: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """One row per symbol: price statistics, range, own volatility, tick count and
    the category of its last row in time order."""
    n_var = F.count("variation")
    return (
        price_variation(ticks, rows_per_task)
        .groupBy("symbol")
        .agg(
            F.avg("price").alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.count(F.lit(1)).alias("ticks"),
            F.stddev_samp("variation").alias("_vol"),
            n_var.alias("_n"),
            F.max_by("category", tick_order_key()).alias("last_category"),
        )
        .select(
            "symbol",
            "avg_price",
            "min_price",
            "max_price",
            (F.col("max_price") - F.col("min_price")).alias("price_range"),
            "ticks",
            F.when(F.col("_n") >= 2, F.col("_vol")).alias("volatility"),
            "last_category",
        )
    )


def category_comparison(ticks: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Per stored category: price statistics, volatility (NULL below two
    variations) and tick count, side by side."""
    return (
        price_variation(ticks, rows_per_task)
        .groupBy("category")
        .agg(
            F.avg("price").alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.stddev_samp("variation").alias("_vol"),
            F.count("variation").alias("_n"),
            F.count(F.lit(1)).alias("ticks"),
        )
        .select(
            "category",
            "avg_price",
            "min_price",
            "max_price",
            F.when(F.col("_n") >= 2, F.col("_vol")).alias("volatility"),
            "ticks",
        )
    )


def latest_ticks(ticks: DataFrame, n: int = 50) -> DataFrame:
    """The newest ``n`` ticks across all symbols with ``position`` 1..n.

    Sort-and-limit plans as a top-k (each task keeps its own best ``n``), so
    the global step sees only ``n`` rows per task.
    """
    with_category = "category" in ticks.columns
    order = newest_first(with_category)
    top = ticks.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), *ticks.columns)


def latest_price_per_symbol(ticks: DataFrame) -> DataFrame:
    """The last usable (non-NULL, non-NaN) price of every symbol in time order."""
    last = F.max_by(F.struct(*TICK_COLUMNS), tick_order_key()).alias("last")
    return (
        ticks.where(F.col("price").isNotNull() & ~F.isnan("price"))
        .groupBy("symbol")
        .agg(last)
        .select("last.*")
    )


def symbol_activity(ticks: DataFrame) -> DataFrame:
    """Tick counts, first and last tick time and number of active UTC days per symbol.

    Days are counted by first aggregating per (symbol, day) and then per
    symbol, which avoids a distinct aggregate's row expansion.
    """
    usable = F.col("price").isNotNull() & ~F.isnan("price")
    per_day = ticks.groupBy("symbol", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count(F.when(usable, F.lit(1))).alias("priced_ticks"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return per_day.groupBy("symbol").agg(
        F.sum("ticks").alias("ticks"),
        F.sum("priced_ticks").alias("priced_ticks"),
        F.min("first_timestamp").alias("first_timestamp"),
        F.max("last_timestamp").alias("last_timestamp"),
        F.count(F.lit(1)).alias("active_days"),
    )


def distinct_symbols_per_day(ticks: DataFrame) -> DataFrame:
    """Distinct non-NULL symbols per UTC day and stored category.

    Counted exactly in two aggregation steps: (day, category, symbol) is bounded
    by the active universe per day, so this costs no more than a sketch and
    is exact for every group size.
    """
    return (
        ticks.where(F.col("symbol").isNotNull())
        .select(F.to_date("timestamp").alias("day"), "category", "symbol")
        .distinct()
        .groupBy("day", "category")
        .agg(F.count(F.lit(1)).alias("symbols"))
    )


def price_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of usable prices per symbol.

    ``percentile_approx`` merges mergeable quantile summaries across tasks, so
    a hot symbol is summarised map-side; ``accuracy`` bounds the rank error to
    ``n / accuracy``.
    """
    usable = ticks.where(F.col("price").isNotNull() & ~F.isnan("price"))
    q = F.percentile_approx("price", [0.5, 0.95], accuracy)
    return (
        usable.groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("usable"), q.alias("_q"))
        .select("symbol", "usable", F.col("_q")[0].alias("median_price"), F.col("_q")[1].alias("p95_price"))
    )


def daily_candles(ticks: DataFrame) -> DataFrame:
    """Open, high, low and close price and tick count per symbol and UTC day.

    Only usable prices (non-NULL, not NaN) count; open and close are the first
    and last of them in time order (timestamp, then price, then category).
    A partial/final aggregate per (symbol, day), so a hot symbol is combined
    map-side.
    """
    usable = ticks.where(F.col("price").isNotNull() & ~F.isnan("price"))
    return usable.groupBy("symbol", F.to_date("timestamp").alias("day")).agg(
        F.min_by("price", tick_order_key()).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", tick_order_key()).alias("close_price"),
        F.count(F.lit(1)).alias("ticks"),
    )
