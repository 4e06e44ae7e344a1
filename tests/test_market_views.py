"""Views of price movements against plain Python on small made-up rows, with ties, gaps, odd prices and late rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest

from tests.conftest import assert_same_rows
from tests.fixtures import history, markets, ts
from tickstats.operators import daily as DY
from tickstats.operators import timeline as TL
from tickstats.operators.cleaning import split_history
from tickstats.plans.maintenance import clean_stored_history
from tickstats.schema import FETCH_RUNS, QUOTE_RESPONSES, SNAPSHOT, TICKS
from tickstats.store import TickStore

START = ts("2025-03-01T00:00:00")
ODD_PRICES = [None, float("nan"), float("inf"), 0.0, -1.0]


def ticks(seed: int, n: int = 300, seconds: int = 200_000) -> list[tuple]:
    """Made-up ticks of four symbols in no order: ties, repeats, odd prices and a missing symbol."""
    draw = random.Random(seed)
    rows = []
    for _ in range(n):
        price = draw.choice(ODD_PRICES) if draw.random() < 0.1 else float(draw.randint(1, 9))
        at = START + dt.timedelta(seconds=draw.randint(0, seconds) // 500 * 500, microseconds=draw.choice([0, 1]))
        rows.append((draw.choice(["AAA", "BBB", "CCC", "ccc", None]), price, at, "meme"))
    return rows + rows[:20] + [("DDD", 5.0, START, "meme")] * 50


def usable(rows):
    return [r for r in rows if r[0] is not None and r[1] is not None and 0 < r[1] < math.inf]


@pytest.mark.parametrize("width", [1, 3_000, 86_400, 10**9])
def test_snapshot_prices_beside_the_history(spark, width):
    rows = ticks(1)
    asked = [r[:3] for r in ticks(2, 150, 260_000)] + [("AAA", 2.0, None), ("new", 1.0, START), ("AAA", 3.0, START - dt.timedelta(days=9))]
    expected = []
    for symbol, price, at in usable(asked):
        if at is not None:
            past = [(t, p) for s, p, t, _ in usable(rows) if s == symbol and t <= at]
            t, p = max(past, default=(None, None))
            expected.append((symbol, price, at, p, t, None if p is None else price / p - 1))
    got = TL.reconcile(spark.createDataFrame(asked, SNAPSHOT), history(spark, rows), width)
    assert_same_rows(got.collect(), expected)


@pytest.mark.parametrize("width", [1, 3_000, 86_400, 10**9])
def test_drawdown_is_the_same_for_any_slices(spark, width):
    rows = ticks(3)
    expected = []
    for symbol in {r[0] for r in usable(rows)}:
        peak, falls = 0.0, []
        for _, price in sorted((t, p) for s, p, t, _ in usable(rows) if s == symbol):
            peak = max(peak, price)
            falls.append(1 - price / peak)
        expected.append((symbol, max(falls), falls[-1]))
    assert_same_rows(TL.max_drawdown(history(spark, rows), width).collect(), expected)


@pytest.mark.parametrize("width", [1, 3_000, 86_400, 10**9])
def test_spikes_are_the_same_for_any_slices(spark, width):
    rows, expected = ticks(6), []
    for symbol in {r[0] for r in usable(rows)}:
        mine = sorted({(t, p) for s, p, t, _ in usable(rows) if s == symbol})
        for i, (at, price) in enumerate(mine[1:-1], 1):
            usual = statistics.median(p for _, p in mine[max(i - 5, 0) : i] + mine[i + 1 : i + 6])
            if price > 2 * usual or price < usual / 2:
                expected.append((symbol, at, price, usual))
    assert len(expected) > 20
    assert_same_rows(TL.price_spikes(history(spark, rows), slice_seconds=width).collect(), expected)


def test_index_of_each_tier(spark):
    at = lambda n, hour=12: START + dt.timedelta(days=n, hours=hour)
    rows = [("CCC", 1.0, at(0), ""), ("CCC", 9.0, at(1, 3), ""), ("CCC", 4.0, at(1), ""), ("CCC", 2.0, at(1), ""), ("DDD", 7.0, at(1), ""), ("DDD", 7.0, at(3), ""),
            ("CCC", 1.0, at(3), ""), ("AAA", 5.0, at(2), ""), ("AAA", 10.0, at(4), ""), ("off list", 5.0, at(9), ""), ("AAA", float("nan"), at(8), "")]
    day = lambda n: at(n).date()
    expected = [("meme", day(0), 1, 100.0), ("meme", day(1), 2, 400.0), ("meme", day(2), 2, 400.0), ("meme", day(3), 2, 200.0), ("meme", day(4), 2, 200.0),
                ("solid", day(0), 0, 100.0), ("solid", day(1), 0, 100.0), ("solid", day(2), 1, 100.0), ("solid", day(3), 1, 100.0), ("solid", day(4), 1, 200.0)]
    assert_same_rows(DY.category_index(history(spark, rows), markets(spark)).collect(), expected)
    assert DY.category_index(history(spark, []), markets(spark)).collect() == []


def test_change_over_a_day(spark):
    rows = ticks(4)
    end = max(r[2] for r in usable(rows))
    start, expected = end - dt.timedelta(hours=24), []
    for symbol in {r[0] for r in usable(rows)}:
        mine = sorted((t, p) for s, p, t, _ in usable(rows) if s == symbol)
        before, within = [x for x in mine if x[0] <= start], [x for x in mine if x[0] > start]
        if before and within:
            prices = [p for _, p in within]
            expected.append((symbol, prices[-1], before[-1][1], prices[-1] / before[-1][1] - 1, max(prices), min(prices)))
    assert len(expected) > 2
    assert_same_rows(TL.price_change(history(spark, rows)).collect(), expected)
    assert TL.price_change(history(spark, [])).collect() == []


def test_correlation_skips_days_with_gaps(spark):
    day = lambda n, hour=12: START + dt.timedelta(days=n, hours=hour)
    closes = {"AAA": {0: 1.0, 1: 2.0, 2: 3.0, 3: 6.0, 5: 9.0, 6: 18.0}, "CCC": {0: 9.0, 1: 8.0, 2: 7.0, 3: 5.0, 4: 5.0, 6: 1.0},
              "DDD": {n: 5.0 for n in range(8)}, "EEE": {0: 1.0, 2: 2.0, 3: 4.0, 5: 1.0}, "off list": {n: 1.0 + n for n in range(8)}}
    rows = [(s, p, day(n), "meme") for s, prices in closes.items() for n, p in prices.items()] + [("AAA", 7.0, day(1, 3), "meme")]
    got = {r["symbol"]: r for r in DY.solid_correlation(history(spark, rows), markets(spark)).collect()}
    # AAA is the only solid symbol with ticks; its returns on days 1, 2, 3 and 6 are 1, 0.5, 1 and 1.
    x, y = [1.0, 0.5, 1.0], [8 / 9 - 1, 7 / 8 - 1, 5 / 7 - 1]
    mx, my = sum(x) / 3, sum(y) / 3
    expected = sum((a - mx) * (b - my) for a, b in zip(x, y)) / math.sqrt(sum((a - mx) ** 2 for a in x) * sum((b - my) ** 2 for b in y))
    assert set(got) == {"AAA", "CCC", "DDD"}
    assert (got["AAA"]["days"], got["CCC"]["days"], got["DDD"]["days"]) == (4, 3, 4)
    assert math.isclose(got["AAA"]["correlation"], 1) and got["DDD"]["correlation"] is None
    assert math.isclose(got["CCC"]["correlation"], expected)


def test_forecasts_do_not_see_what_comes(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.01/tick_history.parquet").select(*TICKS.fieldNames())
    found = {(r["symbol"], r["day"]): r for r in DY.forecast_closes(rows).collect()}
    errors = sorted(abs(math.log(r["forecast"] / r["close"])) for r in found.values())
    naive = sorted(abs(math.log(r["previous_close"] / r["close"])) for r in found.values())
    assert errors[len(errors) // 2] <= 1.1 * naive[len(naive) // 2] + 0.01
    days = sorted({d for _, d in found})
    assert len(days) == 30
    changed = rows.selectExpr("symbol", f"CASE WHEN timestamp >= '{days[10]}' THEN price * 7 ELSE price END AS price", "timestamp", "category")
    after = {(r["symbol"], r["day"]): r for r in DY.forecast_closes(changed).collect()}
    assert after.keys() == found.keys()
    for key, row in found.items():
        if key[1] <= days[10]:
            assert math.isclose(after[key]["forecast"], row["forecast"], rel_tol=1e-9)


def test_forecast_without_anything_to_learn_from(spark):
    rows = [("AAA", 2.0, START, "solid"), ("AAA", 3.0, START + dt.timedelta(days=2), "solid"), ("BBB", 1.0, START, "solid")]
    assert [tuple(r) for r in DY.forecast_closes(history(spark, rows)).collect()] == [("AAA", dt.date(2025, 3, 3), 3.0, 2.0, 2.0)]


def test_cleaning_parts_the_history(spark, tmp_path):
    at, nan = START, float("nan")
    rows = [("AAA", 1.0, at, None), ("AAA", 1.0, at, "meme"), (" aaa\t", 1.0, at, "meme"), ("AAA", 2.0, at, "meme"), ("ccc", 3.0, at, "solid")]
    odd = [(None, 1.0, at, "meme"), ("zzz", nan, at, "meme"), ("zzz", nan, at, "meme"), ("aaa ", nan, at, "x"), ("AAA", None, at, None), ("AAA", 0.0, at, "solid")]
    store = TickStore(spark, str(tmp_path))
    clean, aside = clean_stored_history(store, history(spark, rows + odd), markets(spark))
    expected = [("AAA", 1.0, at, "solid"), ("AAA", 2.0, at, "solid"), ("CCC", 3.0, at, "meme")]
    assert_same_rows(clean.collect(), expected)
    assert_same_rows(aside.collect(), [(*r, "unknown_symbol" if r[0] in (None, "zzz") else "bad_price") for r in odd])
    assert len(store.versions("clean_history")) == 1
    again = split_history(clean, markets(spark))
    assert_same_rows(again.drop("reason").collect(), expected)
