"""Daily closing prices and what is learned from them.

A close is the price of a symbol's newest usable tick of a UTC day (the larger price at
equal times).  There is one row per symbol and day, whatever the number of ticks.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstats.operators.timeline import usable
from tickstats.schema import SOLID


def daily_closes(ticks: DataFrame) -> DataFrame:
    """``symbol, day, close`` for every day with a usable tick."""
    newest = F.max(F.struct("timestamp", "price"))["price"]
    return usable(ticks).groupBy("symbol", F.to_date("timestamp").alias("day")).agg(newest.alias("close"))


def daily_returns(ticks: DataFrame) -> DataFrame:
    """``symbol, day, change`` of days whose calendar day before has a close too."""
    by_day = Window.partitionBy("symbol").orderBy("day")
    before = F.when(F.date_add(F.lag("day").over(by_day), 1) == F.col("day"), F.lag("close").over(by_day))
    return daily_closes(ticks).select("symbol", "day", (F.col("close") / before - 1).alias("change")).where("change IS NOT NULL")


def solid_correlation(ticks: DataFrame, markets: DataFrame, least_days: int = 3) -> DataFrame:
    """How closely each symbol's daily returns follow the mean return of the solid ones.

    ``correlation`` is NULL when either side is the same on all ``days``.  Symbols
    outside the universe do not count.
    """
    tiers = markets.select(F.col("symbol").alias("listed"), "tier")
    returns = daily_returns(ticks)
    returns = returns.join(tiers, returns["symbol"] == tiers["listed"]).drop("listed")
    solid = returns.where(F.col("tier") == SOLID).groupBy("day").agg(F.avg("change").alias("solid"))
    moves = F.min("change") < F.max("change")
    solid_moves = F.min("solid") < F.max("solid")
    # corr() fails on symbols that never move.
    correlation = F.try_divide(F.covar_pop("change", "solid"), F.stddev_pop("change") * F.stddev_pop("solid"))
    return returns.join(solid, "day").groupBy("symbol", "tier").agg(
        F.count(F.lit(1)).alias("days"), F.when(moves & solid_moves, correlation).alias("correlation")
    ).where(F.col("days") >= least_days)


def category_index(ticks: DataFrame, markets: DataFrame) -> DataFrame:
    """A price index of each tier for every day: ``tier, day, symbols, index``, 100 on the first day.

    From day to day an index moves by the geometric mean of its symbols' close over their
    previous close.  A symbol without ticks keeps its close, so it moves by 1 and only counts.
    """
    tiers = markets.select(F.col("symbol").alias("listed"), "tier")
    closes = daily_closes(ticks)
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("day"))
    moves = closes.join(tiers, closes["symbol"] == tiers["listed"]).select(
        "tier", "day", F.log(F.col("close") / before).alias("move"), before.isNull().cast("long").alias("new")
    ).groupBy("tier", "day").agg(F.coalesce(F.sum("move"), F.lit(0.0)).alias("move"), F.sum("new").alias("new"))
    first, last = (moves.agg(end("day")).scalar() for end in (F.min, F.max))
    days = moves.select("tier").distinct().select("tier", F.explode(F.sequence(first, last)).alias("day"), F.lit(0.0).alias("move"), F.lit(0).alias("new"))
    by_day = moves.unionByName(days).groupBy("tier", "day").agg(F.sum("move").alias("move"), F.sum("new").alias("new"))
    so_far = Window.partitionBy("tier").orderBy("day")
    steps = by_day.withColumn("symbols", F.sum("new").over(so_far))
    step = F.coalesce(F.try_divide(F.col("move"), F.col("symbols") - F.col("new")), F.lit(0.0))
    return steps.withColumn("step", step).select("tier", "day", "symbols", (100 * F.exp(F.sum("step").over(so_far))).alias("index"))


# ---------------------------------------------------------------- forecast

LAGS = (1, 2, 5, 10)
LARGEST_STEP = 0.2  # of a logarithmic return; single bad ticks would rule the fit otherwise


def _features(closes: DataFrame) -> DataFrame:
    """Each close beside the one before it and logarithmic returns that end there, missing ones as 0."""
    by_day = Window.partitionBy("symbol").orderBy("day")
    limited = lambda x: F.greatest(F.lit(-LARGEST_STEP), F.least(F.lit(LARGEST_STEP), x))
    step = lambda old, new: limited(F.coalesce(F.log(F.lag("close", new).over(by_day) / F.lag("close", old).over(by_day)), F.lit(0.0)))
    past = F.avg(F.log("close")).over(by_day.rowsBetween(-10, -1))
    return closes.select(
        "symbol", "day", "close", F.lag("close").over(by_day).alias("previous_close"),
        *[step(1 + n, 1).alias(f"past_{n}") for n in LAGS],
        limited(F.log(F.lag("close").over(by_day)) - past).alias("above_mean"),
        limited(F.log(F.col("close") / F.lag("close").over(by_day))).alias("label"),
    ).where("previous_close IS NOT NULL")


def forecast_closes(ticks: DataFrame, test_days: int = 30) -> DataFrame:
    """Forecast the closes of the newest ``test_days`` days: ``symbol, day, close, previous_close, forecast``.

    A ridge regression learns the next logarithmic return from past ones, on the days before the first test day
    only; a forecast reads closes before its day.  So later ticks never change it.  With nothing to learn from,
    the forecast is the previous close.
    """
    rows = _features(daily_closes(ticks))
    last = daily_closes(ticks).agg(F.max("day")).scalar()
    first_test = F.date_sub(last, test_days - 1)
    names = [*[f"past_{n}" for n in LAGS], "above_mean"]
    ready = VectorAssembler(inputCols=names, outputCol="features")
    tested, known = rows.where(F.col("day") >= first_test), ready.transform(rows.where(F.col("day") < first_test))
    if known.isEmpty():
        return tested.select("symbol", "day", "close", "previous_close", F.col("previous_close").alias("forecast"))
    model = LinearRegression(regParam=0.01, solver="normal").fit(known)
    step = F.greatest(F.lit(-LARGEST_STEP), F.least(F.lit(LARGEST_STEP), F.col("prediction")))
    return model.transform(ready.transform(tested)).select(
        "symbol", "day", "close", "previous_close", (F.col("previous_close") * F.exp(step)).alias("forecast"))
