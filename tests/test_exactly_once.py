"""Jobs that append or merge apply every collector run once, also when they
are stopped half-way and started again."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_same_rows, duck_for
from tests.fixtures import history, ts
from tickstats.operators import history as H
from tickstats.operators.membership import solid_set
from tickstats.plans import ingest, merges
from tickstats.schema import TICKS
from tickstats.sources.tables import read_fetch_runs, read_markets, read_quote_responses
from tickstats.store import TickStore


@pytest.fixture()
def folder(data_root):
    return f"{data_root}/sf0.001"


def _inputs(spark, folder):
    return (
        read_fetch_runs(spark, folder),
        read_quote_responses(spark, folder),
        solid_set(read_markets(spark, folder)),
    )


def test_refresh_twice_appends_once_and_reports_cover_the_union(spark, folder):
    store = ingest.history_store(spark, folder, "refresh-test")
    base = store.read("history", TICKS).count()
    first = ingest.refresh(store, *_inputs(spark, folder)).count()
    second = ingest.refresh(store, *_inputs(spark, folder)).count()
    assert first > 0 and second == 0
    assert store.read("history", TICKS).count() == base + first
    duck = duck_for(folder)
    assert_same_rows(store.read("summary").collect(), duck.execute(merges.MERGE_SYMBOL_SUMMARY_SQL).fetchall())
    assert_same_rows(store.read("volatility").collect(), duck.execute(merges.INCREMENTAL_VOLATILITY_SQL).fetchall())


def test_merge_applies_each_run_once(spark, folder):
    store = ingest.history_store(spark, folder, "merge-test")
    new = merges.new_accepted_ticks(spark, folder)
    merges.merge_summary(store, "symbol", "state", new)
    result = merges.merge_summary(store, "symbol", "state", new).collect()
    assert store.current_version("state") == 3
    assert_same_rows(result, duck_for(folder).execute(merges.MERGE_SYMBOL_SUMMARY_SQL).fetchall())


def test_incremental_volatility_recovers_a_staged_batch(spark, folder):
    store = ingest.history_store(spark, folder, "volatility-test")
    merges.build_volatility_state(store, store.read("history", TICKS))
    new = merges.new_accepted_ticks(spark, folder)
    # Stop after staging version 2, before applying it.
    store.append("volatility_batches", new.select(*ingest.STAGED.fieldNames()), "00000002")
    merges.apply_once(
        store, "volatility", new, lambda: None, lambda b, v: merges.apply_volatility_batch(store, b, v)
    )
    assert_same_rows(
        store.read("volatility").collect(), duck_for(folder).execute(merges.INCREMENTAL_VOLATILITY_SQL).fetchall()
    )


def test_ticks_appended_during_a_rewrite_stay(spark, tmp_path):
    store = TickStore(spark, str(tmp_path))
    batch = lambda *xs: spark.createDataFrame([(x,) for x in xs], "x int")
    rows = lambda: sorted(r["x"] for r in store.read("t").collect())
    store.replace("t", batch(1, 1))
    store.append("t", batch(2, 2), "early")

    def distinct(found):
        store.append("t", batch(3), "late")
        return found.distinct()

    store.rewrite("t", distinct)
    assert rows() == [1, 2, 3] and store.batches("t") == ["late"]
    store.append("t", batch(2, 2), "early")  # a retry of a batch that the rewrite took in
    store.append("t", batch(4), "next")
    assert rows() == [1, 2, 3, 4]
    store.rewrite("t", lambda found: found)
    assert rows() == [1, 2, 3, 4] and store.batches("t") == []
    store.replace("t", batch(9))
    assert rows() == [9]


def test_volatility_state_has_a_row_per_symbol_and_month(spark, tmp_path):
    start = ts("2025-01-30T12:00:00")
    rows = [(s, float(i * i % 11), start + dt.timedelta(hours=i), "meme") for s in ("AAA", "BBB", None) for i in range(60)]
    late = [("AAA", 7.0, ts("2025-01-31T00:30:00"), "solid"), ("BBB", 9.0, ts("2025-03-01T00:00:00"), "meme")]
    store = TickStore(spark, str(tmp_path))
    merges.build_volatility_state(store, history(spark, rows))
    assert store.read("vol_ends").count() == 6
    merges.apply_volatility_batch(store, history(spark, late), 2)
    assert store.read("vol_ends").count() == 7
    assert_same_rows(store.read("volatility").collect(), H.volatility(history(spark, rows + late)).collect())
