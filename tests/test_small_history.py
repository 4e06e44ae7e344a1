"""Hand-computed answers on a twelve-row history."""

from __future__ import annotations

import math

import pytest

from tests.conftest import assert_same_rows
from tests.fixtures import history, markets, ts
from tickstats.operators import history as H
from tickstats.operators import recent as R
from tickstats.operators.membership import solid_set


def test_variations_in_time_order(spark):
    rows = H.price_variation(history(spark)).orderBy("symbol", "timestamp").collect()
    by_symbol = {}
    for r in rows:
        by_symbol.setdefault(r.symbol, []).append(r.variation)
    assert by_symbol == {
        "AAA": [None, 10.0, -5.0],
        "BBB": [None, 4.0],
        "CCC": [None, 1.0, 2.0, -3.0],
        "DDD": [None, 0.0],
        "EEE": [None],
    }


def test_symbol_summary_keeps_every_symbol(spark):
    assert_same_rows(
        H.symbol_summary(history(spark)).collect(),
        [("AAA", 105.0, 100.0, 110.0), ("BBB", 12.0, 10.0, 14.0), ("CCC", 2.0, 1.0, 4.0),
         ("DDD", 0.5, 0.5, 0.5), ("EEE", 3.5, 3.5, 3.5)],
    )


def test_category_summary_weighs_ticks(spark):
    assert_same_rows(
        H.category_summary(history(spark)).collect(),
        [("solid", 339 / 5, 10.0, 110.0), ("meme", 12.5 / 7, 0.5, 4.0)],
    )


def test_price_range_drops_flat_and_single_tick_symbols(spark):
    assert_same_rows(H.price_range(history(spark)).collect(), [("AAA", 10.0), ("BBB", 4.0), ("CCC", 3.0)])


def test_ranking_order(spark):
    rows = H.price_range_ranking(history(spark)).orderBy("position").collect()
    assert [(r.symbol, r.position) for r in rows] == [("AAA", 1), ("BBB", 2), ("CCC", 3)]


def test_volatility_is_pooled_sample_deviation(spark):
    assert_same_rows(
        H.volatility(history(spark)).collect(),
        [("solid", math.sqrt(114 / 2)), ("meme", math.sqrt(14 / 3))],
    )


def test_enrich_ranking(spark):
    t = history(spark)
    summary = H.symbol_summary(t)
    assert_same_rows(
        R.enrich_ranking(H.price_range(t), summary).collect(),
        [("AAA", 10.0, 105.0), ("BBB", 4.0, 12.0), ("CCC", 3.0, 2.0)],
    )


def test_recent_views_with_n_4(spark):
    t = history(spark)
    latest = H.latest_ticks(t, 4).orderBy("position").collect()
    assert [(r.symbol, r.price) for r in latest] == [("CCC", 1.0), ("CCC", 4.0), ("AAA", 105.0), ("DDD", 0.5)]
    stats = R.recent_symbol_stats(t, 4)
    assert_same_rows(R.recent_category_mean(stats).collect(), [("solid", 105.0), ("meme", 1.5)])
    ordered = R.solid_first(stats, solid_set(markets(spark))).orderBy("position").collect()
    assert [r.symbol for r in ordered] == ["AAA", "CCC", "DDD"]


def test_recent_category_mean_weighs_symbols(spark):
    stats = R.recent_symbol_stats(history(spark), 50)
    assert_same_rows(R.recent_category_mean(stats).collect(), [("solid", 58.5), ("meme", 2.0)])


@pytest.mark.parametrize("rows_per_task", [1, 2, 3])
def test_hot_symbol_slices_give_the_same_variations(spark, rows_per_task):
    t = history(spark)
    whole = H.price_variation(t).collect()
    sliced = H.price_variation(t, rows_per_task=rows_per_task).collect()
    assert_same_rows(sliced, whole)


def test_large_groups_of_copies_give_the_same_variations(spark):
    # A made-up replayed batch: one row stored nine times, plus its neighbours.
    rows = [("AAA", 5.0, ts("2025-01-01T00:00:00"), "solid")] * 9 + [
        ("AAA", 4.0, ts("2024-12-31T23:00:00"), "solid"),
        ("AAA", 6.0, ts("2025-01-01T00:00:00"), "solid"),
        ("AAA", float("nan"), ts("2025-01-01T01:00:00"), None),
        ("AAA", float("nan"), ts("2025-01-01T01:00:00"), None),
        ("AAA", float("nan"), ts("2025-01-01T01:00:00"), None),
        ("BBB", None, ts("2025-01-01T00:00:00"), "meme"),
        ("BBB", None, ts("2025-01-01T00:00:00"), "meme"),
        ("BBB", None, ts("2025-01-01T00:00:00"), "meme"),
        ("BBB", 1.0, ts("2025-01-01T00:00:01"), "meme"),
    ]
    t = history(spark, rows)
    whole = H.price_variation(t).collect()
    for rows_per_task in (1, 2, 4):
        assert_same_rows(H.price_variation(t, rows_per_task=rows_per_task).collect(), whole)
    assert_same_rows(H.volatility(t, rows_per_task=2).collect(), H.volatility(t).collect())


def test_slice_moments_with_copies_match_volatility(spark):
    from tickstats.operators import moments as M

    # Made-up rows: copies of numbers, of NaN and of NULL prices, across hours and categories.
    rows = [("AAA", 5.0, ts("2025-01-01T00:00:00"), "solid")] * 4 + [
        ("AAA", 4.0, ts("2024-12-31T23:30:00"), "meme"),
        ("AAA", 7.0, ts("2025-01-01T02:00:00"), "solid"),
        ("AAA", 7.0, ts("2025-01-01T02:00:00"), "solid"),
        ("BBB", None, ts("2025-01-01T00:00:00"), "meme"),
        ("BBB", None, ts("2025-01-01T00:00:00"), "meme"),
        ("BBB", 1.0, ts("2025-01-01T00:10:00"), "meme"),
        ("BBB", 3.0, ts("2025-01-01T05:10:00"), None),
        ("BBB", 3.0, ts("2025-01-01T05:10:00"), None),
    ]
    t = history(spark, rows)
    sliced = M.with_slice_keys(t)
    got = M.volatility_from_slices(M.slice_moments(sliced), M.slice_ends(sliced)).collect()
    assert_same_rows(got, H.volatility(t).collect())
    nan_rows = rows + [("CCC", float("nan"), ts("2025-01-01T00:00:00"), "meme")] * 2 + [
        ("CCC", 1.0, ts("2025-01-01T00:00:01"), "meme")]
    t = history(spark, nan_rows)
    sliced = M.with_slice_keys(t)
    got = M.volatility_from_slices(M.slice_moments(sliced), M.slice_ends(sliced)).collect()
    assert_same_rows(got, H.volatility(t).collect())
