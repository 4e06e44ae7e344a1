"""Symbols that rise and fall together.

Every pair of symbols is compared, but no pair is ever a row of a table.  The universe is cut into blocks of symbols, and one
task compares two blocks by products of their matrices of daily returns, of which it only returns the best partners.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstats.operators.daily import daily_returns

# Tasks get this module's functions by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SYMBOLS_PER_BLOCK = 1_000
DIGITS = 12  # correlations that agree this far are equal, as the last digits depend on the order of additions
_UNSURE = 1e-8  # a smaller share of the variance may be lost in a difference of sums
_ERROR = 1e-6  # largest error of a correlation taken from sums
_FOUND = "symbol string, other_symbol string, days long, correlation double"


def _matrix(series: pd.DataFrame, days: np.ndarray) -> np.ndarray:
    """One row of returns per symbol, NaN on days without one."""
    found = np.full((len(series), len(days)), np.nan)
    for row, (at, changes) in enumerate(zip(series["days"], series["changes"])):
        found[row, np.searchsorted(days, at)] = changes
    return found


def _prepared(returns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which days there are, standardised returns, and each return's number among the symbol's different ones."""
    there = ~np.isnan(returns)
    spread = np.nanstd(returns, axis=1, keepdims=True)
    scaled = (returns - np.nanmean(returns, axis=1, keepdims=True)) / np.where(spread > 0, spread, 1)
    numbers = np.array([np.unique(row, return_inverse=True)[1] for row in returns], dtype=float)
    return there.astype(float), np.where(there, scaled, 0), np.where(there, numbers, 0)


def _correlations(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """The correlation of ``one`` series with each of ``many`` over the days they share."""
    shared = ~np.isnan(many) & ~np.isnan(one)
    n = shared.sum(axis=1, keepdims=True)
    from_mean = lambda x: np.where(shared, x - np.where(shared, x, 0).sum(axis=1, keepdims=True) / n, 0)
    x, y = from_mean(np.broadcast_to(one, many.shape)), from_mean(many)
    x, y = (z / np.abs(z).max(axis=1, keepdims=True) for z in (x, y))
    return np.clip((x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1)), -1, 1)


def _best_partners(mine: pd.DataFrame, others: pd.DataFrame, best: int, least_days: int) -> pd.DataFrame:
    """The ``best`` partners among ``others`` of each symbol of ``mine``.

    Sums over shared days, which are matrix products, tell which partners can be among the best; those are compared
    exactly.  Whether a return is the same on all shared days is told by whole numbers, without rounding.
    """
    days = np.unique(np.concatenate([*mine["days"], *others["days"]]))
    left, right = _matrix(mine, days), _matrix(others, days)
    (has_x, x, nx), (has_y, y, ny) = _prepared(left), _prepared(right)
    n = has_x @ has_y.T
    spread = lambda squares, sums: n * squares - sums * sums
    moves = (spread(nx * nx @ has_y.T, nx @ has_y.T) > 0) & (spread(has_x @ (ny * ny).T, has_x @ ny.T) > 0)
    names, partners = mine["symbol"].to_numpy(), others["symbol"].to_numpy()
    comparable = (n >= least_days) & moves & (names[:, None] != partners[None, :])
    xx, yy, sx, sy = x * x @ has_y.T, has_x @ (y * y).T, x @ has_y.T, has_x @ y.T
    vx, vy = spread(xx, sx), spread(yy, sy)
    sure = comparable & (vx > _UNSURE * n * xx) & (vy > _UNSURE * n * yy)
    rough = np.where(sure, (n * (x @ y.T) - sx * sy) / np.sqrt(np.where(sure, vx * vy, 1)), -np.inf)
    found = []
    for row in range(len(names)):
        enough = np.sort(rough[row])[-best] if len(partners) >= best else -np.inf
        near = np.flatnonzero(comparable[row] & (~sure[row] | (rough[row] >= enough - _ERROR)))
        exact = _correlations(left[row], right[near]) if len(near) else []
        ranked = sorted(zip(-np.round(exact, DIGITS), partners[near], n[row, near], exact))
        found += [(names[row], other, int(shared), value) for _, other, shared, value in ranked[:best]]
    return pd.DataFrame(found, columns=["symbol", "other_symbol", "days", "correlation"])


def similar_symbols(
    ticks: DataFrame, markets: DataFrame, best: int = 5, least_days: int = 20, symbols_per_block: int = SYMBOLS_PER_BLOCK
) -> DataFrame:
    """The ``best`` partners of every listed symbol by the correlation of daily returns: ``symbol, other_symbol, days, correlation``.

    Two symbols are comparable when both have returns on ``least_days`` days, and neither's is the same on all
    of them.  Equal correlations rank by the partner's name.
    """
    returns = daily_returns(ticks.join(markets.select("symbol"), "symbol", "left_semi"))
    by_day = F.sort_array(F.collect_list(F.struct(F.unix_date("day").alias("day"), "change")))
    series = returns.groupBy("symbol").agg(by_day.alias("found")).select(
        "symbol", F.col("found.day").alias("days"), F.col("found.change").alias("changes"))
    blocks = max(1, math.ceil(markets.count() / symbols_per_block))
    block, every = F.pmod(F.xxhash64("symbol"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    mine = series.select("*", F.lit(True).alias("mine"), block.cast("int").alias("a"), every.alias("b"))
    others = series.select("*", F.lit(False).alias("mine"), every.alias("a"), block.cast("int").alias("b"))

    def compare(both: pd.DataFrame) -> pd.DataFrame:
        left, right = both[both["mine"]], both[~both["mine"]]
        if left.empty or right.empty:
            return pd.DataFrame({"symbol": [], "other_symbol": [], "days": [], "correlation": []})
        return _best_partners(left, right, best, least_days)

    found = mine.union(others).groupBy("a", "b").applyInPandas(compare, _FOUND)
    nth = F.row_number().over(Window.partitionBy("symbol").orderBy(F.round("correlation", DIGITS).desc(), "other_symbol"))
    return found.withColumn("nth", nth).where(F.col("nth") <= best).drop("nth")
