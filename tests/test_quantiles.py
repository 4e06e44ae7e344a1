"""Approximate quantiles against exact ranks: each answer is one of the
symbol's usable prices whose rank lies within 1% of n of the exact rank."""

from __future__ import annotations

import math

import pandas as pd

from tickstats.plans.history_reports import approx_price_quantiles


def _rank_range(values, value):
    """1-based ranks the value occupies in the sorted list (ties take any)."""
    first = sum(1 for v in values if v < value) + 1
    last = sum(1 for v in values if v <= value)
    return first, last


def test_quantiles_within_rank_tolerance(spark, data_root):
    folder = f"{data_root}/odd"
    ticks = pd.read_parquet(f"{folder}/tick_history.parquet")
    usable = ticks[ticks.price.notna() & ~ticks.price.apply(lambda p: isinstance(p, float) and math.isnan(p))]
    groups = {k: sorted(g.price) for k, g in usable.groupby(usable.symbol.fillna("\0null"))}
    rows = approx_price_quantiles(spark, folder).collect()
    assert len(rows) == len(groups)
    for row in rows:
        values = groups["\0null" if row.symbol is None else row.symbol]
        n = len(values)
        assert row.usable == n
        for q, got in ((0.5, row.median_price), (0.95, row.p95_price)):
            exact_rank = math.ceil(q * n)
            first, last = _rank_range(values, got)
            assert first <= last, f"{got} is not a price of {row.symbol}"
            tolerance = 0.01 * n
            if tolerance < 1:
                assert got == values[exact_rank - 1]
            else:
                assert first - tolerance <= exact_rank <= last + tolerance
