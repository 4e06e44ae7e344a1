"""A symbol with more ticks than one task takes, over a span so long that microseconds times rows exceed 64 bits."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_same_rows
from tests.fixtures import history
from tickstats.operators import history as H

ROWS_PER_TASK = 100
REPORTS = [
    H.category_comparison,
    H.return_volatility,
    H.price_variation,
    H.symbol_report,
    H.symbol_volatility,
    H.volatility,
]


@pytest.fixture(scope="module")
def ticks(spark):
    # Made up for the test: one tick every 40 years.
    start = dt.datetime(1000, 1, 1)
    rows = [("HOT", float(i * i % 17), start + dt.timedelta(days=14_610 * i), "meme" if i % 3 else "solid") for i in range(150)]
    return history(spark, rows + [("FEW", 1.0, start, "meme"), ("FEW", 3.0, dt.datetime(2025, 1, 1), "meme")])


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_long_span_of_a_hot_symbol(ticks, report):
    assert_same_rows(report(ticks, ROWS_PER_TASK).collect(), report(ticks).collect())
