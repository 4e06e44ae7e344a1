"""Generated histories: the Spark reports equal a plain-Python computation,
whatever the row order, partitioning or hot-symbol slicing."""

from __future__ import annotations

import datetime as dt
import math
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.conftest import assert_same_rows
from tickstats.operators import history as H
from tickstats.schema import TICKS

START = dt.datetime(2025, 3, 1)

# Made-up ticks: few symbols and times so that ties, copies and NULLs are common.
tick = st.tuples(
    st.sampled_from(["AAA", "BBB", "aaa", None]),
    st.one_of(st.none(), st.sampled_from([1.0, 2.5, 100.0, 1e-8]), st.just(float("nan"))),
    st.integers(min_value=0, max_value=5).map(lambda h: START + dt.timedelta(hours=h)),
    st.sampled_from(["solid", "meme", None]),
)


# The same, with every price a number.
priced_tick = st.tuples(
    st.sampled_from(["AAA", "BBB", "aaa", None]),
    st.sampled_from([1.0, 2.5, 100.0, 1e-8]),
    st.integers(min_value=0, max_value=5).map(lambda h: START + dt.timedelta(hours=h)),
    st.sampled_from(["solid", "meme", None]),
)


def _order_key(row):
    _, price, ts, category = row
    price_key = (0, 0.0) if price is None else ((2, 0.0) if math.isnan(price) else (1, price))
    return (ts, price_key, (0, "") if category is None else (1, category))


def brute_variations(rows):
    out = []
    for symbol in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == symbol), key=_order_key)
        previous = None
        for i, row in enumerate(ordered):
            prev_price = ordered[i - 1][1] if i else None
            variation = None if prev_price is None or row[1] is None else row[1] - prev_price
            out.append((*row, prev_price, variation))
            previous = row
    return out


def brute_volatility(rows):
    groups = {}
    for *_, category, _prev, variation in brute_variations(rows):
        if variation is not None:
            groups.setdefault(category, []).append(variation)
    result = []
    for category, values in groups.items():
        if len(values) >= 2:
            result.append((category, float("nan") if any(math.isnan(v) for v in values) else statistics.stdev(values)))
    return result


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(tick, min_size=1, max_size=25))
def test_variation_and_volatility_match_plain_python(spark, rows):
    df = spark.createDataFrame(rows, TICKS)
    expected = brute_variations(rows)
    assert_same_rows(H.price_variation(df).collect(), expected)
    assert_same_rows(H.price_variation(df.repartition(3), rows_per_task=2).collect(), expected)
    assert_same_rows(H.volatility(df).collect(), brute_volatility(rows))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(priced_tick, min_size=2, max_size=25))
def test_variations_sum_to_last_minus_first(spark, rows):
    df = spark.createDataFrame(rows, TICKS)
    sums = {}
    for r in H.price_variation(df).collect():
        if r.variation is not None:
            sums[r.symbol] = sums.get(r.symbol, 0.0) + r.variation
    for symbol, total in sums.items():
        ordered = sorted((r for r in rows if r[0] == symbol), key=_order_key)
        assert math.isclose(total, ordered[-1][1] - ordered[0][1], rel_tol=1e-9, abs_tol=1e-9)
