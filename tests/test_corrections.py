"""Corrections of a stored history on small made-up rows: withdrawn runs, filled holes, archived ticks; also gaps of feeds and similar symbols."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from tests.conftest import assert_same_rows
from tests.fixtures import history, markets, ts
from tickstats.operators import history as H
from tickstats.operators.membership import solid_set
from tickstats.operators.similarity import similar_symbols
from tickstats.operators.timeline import active_days, feed_gaps, outside_history
from tickstats.plans import corrections as CO
from tickstats.plans.ingest import rebuild_reports, refresh
from tickstats.schema import FETCH_RUNS, QUOTE_RESPONSES, SNAPSHOT, TICKS
from tickstats.store import TickStore

START = ts("2025-03-01T00:00:00")
HOUR = dt.timedelta(hours=1)


def stored(spark, folder, rows) -> TickStore:
    store = TickStore(spark, str(folder))
    store.replace("history", history(spark, rows))
    return store


def assert_reports_of(store, rows):
    """The four stored reports are those of a history that holds ``rows``."""
    assert_same_rows(store.read("summary").collect(), H.symbol_summary(rows).collect())
    assert_same_rows(store.read("ranking").collect(), H.price_range_ranking(rows).collect())
    assert_same_rows(store.read("category_summary").collect(), H.category_summary(rows).collect())
    assert_same_rows(store.read("volatility").collect(), H.volatility(rows).collect())


def draw_ticks(seed: int, days: int, n: int = 400) -> list[tuple]:
    draw = random.Random(seed)
    prices = [None, float("nan"), 0.0, *map(float, range(1, 9))] if seed % 2 else [None, *map(float, range(1, 30))]
    return [
        (draw.choice(["AAA", "BBB", "CCC", None]), draw.choice(prices), START + dt.timedelta(minutes=draw.randrange(days * 1440)), draw.choice(["solid", "meme", None]))
        for _ in range(n)
    ]


def test_withdrawn_runs_are_as_if_they_had_never_been(spark, tmp_path):
    runs = spark.createDataFrame([(n, START, START, 1, "ab"[n % 2], "") for n in range(4)] + [(9, START, START, 1, "a", "")], FETCH_RUNS)
    quote = lambda n, run, price: (n, run, "AAA", f'{{"symbol": "AAA", "price": "{price}"}}', START)
    # Runs 0 and 1 delivered the same tick, which the history held before too; run 9 is bad.
    answers = [quote(1, 0, 5), quote(2, 1, 5), quote(3, 2, 7), quote(4, 3, 8), quote(4, 3, 8), quote(5, 9, "none")]
    responses = spark.createDataFrame(answers, QUOTE_RESPONSES)
    first = [("AAA", 5.0, START, "solid"), ("BBB", 1.0, START, None)]
    store = stored(spark, tmp_path, first)
    refresh(store, runs, responses, solid_set(markets(spark)))
    assert store.read("history", TICKS).count() == 6
    expected = [*first, ("AAA", 5.0, START, "solid"), ("AAA", 8.0, START, "solid")]
    for _ in range(2):
        assert_same_rows(CO.withdraw_stored_runs(store, runs, "a").collect(), expected)
    assert_reports_of(store, history(spark, expected))
    # The bad response is mended later, but its run stays withdrawn.
    mended = spark.createDataFrame([*answers[:-1], quote(5, 9, 6)], QUOTE_RESPONSES)
    refresh(store, runs, mended, solid_set(markets(spark)))
    assert_same_rows(store.read("history", TICKS).collect(), expected)


def test_a_stopped_withdrawal_is_finished_by_the_next_call(spark, tmp_path, monkeypatch):
    runs = spark.createDataFrame([(1, START, START, 1, "a", "")], FETCH_RUNS)
    responses = spark.createDataFrame([(n, 1, "AAA", '{"symbol": "AAA", "price": 3}', START) for n in (1, 2)], QUOTE_RESPONSES)
    store = stored(spark, tmp_path, [("AAA", 3.0, START, "solid")] * 3)
    refresh(store, runs, responses, solid_set(markets(spark)))

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(CO, "rebuild_reports", stop)
        with pytest.raises(KeyboardInterrupt):
            CO.withdraw_stored_runs(store, runs, "a")
    with monkeypatch.context() as patched:
        patched.setattr(store, "batches", lambda name: [] if name == "applied_withdrawals" else TickStore.batches(store, name))
        assert CO.withdraw_stored_runs(store, runs, "a").count() == 3


def test_holes_are_filled_once(spark, tmp_path):
    ticks = [r for r in draw_ticks(1, 9, 120)]
    ticks += [("DDD", 1.0, START + 5 * HOUR, "meme"), ("DDD", None, START + 7 * HOUR, "meme")]
    asked = [r[:3] for r in draw_ticks(3, 12, 200)] * 2 + [("AAA", 2.0, None), ("new", 1.0, START)]
    moment = dt.timedelta(microseconds=1)
    asked += [("DDD", 1.0, START + h * HOUR + d) for h in (4, 6) for d in (-moment, dt.timedelta(0), moment)]
    usable = lambda r: r[0] is not None and r[1] is not None and r[1] > 0 and r[2] is not None
    expected = {
        (s, p, at) for s, p, at in filter(usable, asked)
        if not any(s == t[0] and abs(at - t[2]) <= HOUR for t in filter(usable, ticks))}
    snapshot = spark.createDataFrame(asked, SNAPSHOT)
    assert_same_rows(outside_history(snapshot, history(spark, ticks)).collect(), expected)
    assert {r[2] for r in expected if r[0] == "DDD"} == {START + 4 * HOUR - moment, START + 6 * HOUR + moment}

    store = stored(spark, tmp_path, ticks)
    solid = solid_set(markets(spark))
    filled = [(*r, "solid" if r[0] in ("AAA", "BBB") else "meme") for r in expected]
    assert_same_rows(CO.backfill_stored_history(store, snapshot, solid).collect(), filled)
    assert_same_rows(store.read("history", TICKS).collect(), [*ticks, *filled])
    assert_reports_of(store, history(spark, [*ticks, *filled]))
    assert CO.backfill_stored_history(store, snapshot, solid).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_reports_stay_when_ticks_are_archived(spark, tmp_path, seed, monkeypatch):
    ticks = draw_ticks(seed, 20) + [("AAA", 4.0, START + 3 * HOUR, "solid")] * 5
    store = stored(spark, tmp_path, ticks)
    newest = max(r[2] for r in ticks)
    cut = dt.datetime.combine(newest.date(), dt.time()) - dt.timedelta(days=10)

    # A run that stops before the ticks leave the history archives nothing.
    with monkeypatch.context() as patched:
        patched.setattr(store, "_set_covers", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            CO.archive_stored_ticks(store, 10)
    rebuild_reports(store)
    assert_reports_of(store, history(spark, ticks))

    bars = CO.archive_stored_ticks(store, 10)
    assert sum(r["ticks"] for r in bars.collect()) == sum(r[2] < cut for r in ticks)
    assert_same_rows(store.read("history", TICKS).collect(), [r for r in ticks if r[2] >= cut])
    assert_reports_of(store, history(spark, ticks))
    # Archived hours are no holes.
    old = spark.createDataFrame([("ZZZ", 1.0, cut - 2 * HOUR)], SNAPSHOT)
    assert CO.backfill_stored_history(store, old, solid_set(markets(spark))).count() == 0

    later = [("BBB", 9.0, newest + dt.timedelta(days=6), "solid"), ("CCC", 2.0, newest + dt.timedelta(days=5), "meme")]
    store.append("history", history(spark, later), "later")
    bars = CO.archive_stored_ticks(store, 10)
    assert sum(r["ticks"] for r in bars.collect()) == sum(r[2] < cut + dt.timedelta(days=6) for r in ticks)
    assert_reports_of(store, history(spark, ticks + later))


def test_gaps_of_feeds(spark):
    day = dt.timedelta(days=1)
    moment = dt.timedelta(microseconds=1)
    at = {"AAA": [0 * day, day, 2 * day - moment, 5 * day, 5 * day], "BBB": [4 * day], "CCC": [4 * day + moment], "DDD": [3 * day, 5 * day]}
    rows = [(s, None, START + x, "meme") for s, times in at.items() for x in times] + [(None, 1.0, START + 99 * day, "meme")]
    random.Random(1).shuffle(rows)
    expected = [
        ("AAA", START, START + day, 24.0), ("AAA", START + 2 * day - moment, START + 5 * day, 72 + 1 / 3.6e9),
        ("BBB", START + 4 * day, None, 24.0), ("DDD", START + 3 * day, START + 5 * day, 48.0)]
    assert_same_rows(feed_gaps(active_days(history(spark, rows))).collect(), expected)
    assert feed_gaps(active_days(history(spark, []))).collect() == []


@pytest.mark.parametrize("per_block", [2, 1_000])
def test_partners_of_every_symbol(spark, per_block):
    draw = random.Random(4)
    names = [f"S{n}" for n in range(9)]
    closes = {s: {d: float(draw.randint(50, 99)) for d in range(40) if draw.random() < 0.95} for s in names}
    closes["S7"], closes["S8"] = closes["S1"], {d: 3.0 for d in range(40)}  # a twin, and one that never moves
    closes["S6"] = {d: closes["S6"].get(d, 1.0) for d in range(12)}  # too few days
    closes["S5"] = {d: 5.0 if d else 5e6 for d in range(40)}  # moves on one day, far more than all others
    change = {s: {d: c[d] / c[d - 1] - 1 for d in c if d - 1 in c} for s, c in closes.items()}
    expected = []
    for s in names:
        partners = []
        for o in names:
            days = sorted(change[s].keys() & change[o].keys())
            x, y = [change[s][d] for d in days], [change[o][d] for d in days]
            if s != o and len(days) >= 20 and len(set(x)) > 1 and len(set(y)) > 1:
                partners.append((-round(statistics.correlation(x, y), 12), o, len(days)))
        expected += [(s, o, n, -c) for c, o, n in sorted(partners)[:5]]
    assert len(expected) >= 25
    rows = [(s, p, START + dt.timedelta(days=d), "meme") for s, c in closes.items() for d, p in c.items()]
    listed = spark.createDataFrame([(s,) for s in names], "symbol string")
    found = similar_symbols(history(spark, rows + [("off list", 1.0, START, "meme")]), listed, symbols_per_block=per_block)
    assert_same_rows(found.collect(), expected)
    assert similar_symbols(history(spark, []), listed).collect() == []
