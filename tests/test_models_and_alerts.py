"""Learned views are checked by held-out accuracy and stability; alerts
against brute-force computations on small made-up histories."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest

from tests.conftest import assert_same_rows
from tests.fixtures import history
from tickstats.operators import alerts as AL
from tickstats.operators import behaviour as B
from tickstats.operators import history as H
from tickstats.sources.tables import read_markets, read_ticks


@pytest.fixture(scope="module")
def features(spark, data_root):
    return B.behaviour_features(read_ticks(spark, f"{data_root}/sf0.1")).cache()


def test_tier_classifier_held_out_balanced_accuracy(spark, data_root, features):
    scored = B.tier_classifier(features, read_markets(spark, f"{data_root}/sf0.1"))
    held = scored.where("held_out AND tier IS NOT NULL").toPandas()
    assert len(held) > 100
    recalls = [
        (held[held.tier == tier].predicted_tier == tier).mean()
        for tier in ("solid", "meme")
        if (held.tier == tier).any()
    ]
    assert sum(recalls) / len(recalls) >= 0.8
    assert scored.count() == features.count()


def test_clusters_are_stable_and_cover_every_symbol(features):
    first = {r.symbol: r.cluster for r in B.behaviour_clusters(features, k=4).collect()}
    second = {r.symbol: r.cluster for r in B.behaviour_clusters(features, k=4).collect()}
    assert first == second
    assert len(first) == features.count() and set(first.values()) == {0, 1, 2, 3}


def _brute_daily_zscores(rows, lookback, min_history, threshold, min_variations):
    frame = pd.DataFrame(rows, columns=["symbol", "price", "timestamp", "category"]).sort_values(
        ["symbol", "timestamp", "price"])
    frame["variation"] = frame.groupby("symbol")["price"].diff()
    frame["day"] = frame["timestamp"].dt.date
    daily = frame.dropna(subset=["variation"]).groupby(["symbol", "day"])["variation"].agg(["std", "count"])
    daily = daily[daily["count"] >= min_variations].reset_index()
    alerts = []
    for symbol, group in daily.groupby("symbol"):
        vols = list(group["std"])
        days = list(group["day"])
        for i in range(len(vols)):
            base = vols[max(0, i - lookback):i]
            if len(base) < min_history:
                continue
            mean = sum(base) / len(base)
            std = math.sqrt(sum((x - mean) ** 2 for x in base) / (len(base) - 1))
            if std > 0 and (vols[i] - mean) / std >= threshold:
                alerts.append((symbol, days[i]))
    return sorted(alerts)


def test_volatility_alerts_match_brute_force(spark):
    # A made-up calm symbol with one wild day.
    start = dt.datetime(2025, 1, 1)
    rows = []
    for day in range(20):
        swing = 50.0 if day == 15 else 1.0 + 0.1 * (day % 3)
        for i in range(8):
            price = 100.0 + (swing if i % 2 else 0.0)
            rows.append(("AAA", price, start + dt.timedelta(days=day, minutes=i), "meme"))
    found = AL.abnormal_volatility(
        AL.daily_volatility(H.price_variation(history(spark, rows)), "symbol"), 30, 7, 3.0
    ).collect()
    assert sorted((r.key, r.day) for r in found) == _brute_daily_zscores(rows, 30, 7, 3.0, 5)
    assert [r.day for r in found] == [dt.date(2025, 1, 16)]


def test_price_crossings_match_brute_force(spark):
    # Made-up prices wandering around a threshold of 10.
    start = dt.datetime(2025, 1, 1)
    prices = [9.0, 11.0, 10.0, 10.0, 8.0, 12.0, None, 9.0]
    rows = [("AAA", p, start + dt.timedelta(seconds=i), "meme") for i, p in enumerate(prices)]
    thresholds = spark.createDataFrame([("AAA", 10.0)], "symbol string, threshold double")
    got = AL.crossings(H.price_variation(history(spark, rows)), thresholds).collect()
    expected = []
    for prev, cur, i in zip(prices, prices[1:], range(1, len(prices))):
        if prev is None or cur is None:
            continue
        if prev < 10.0 <= cur:
            expected.append(("AAA", start + dt.timedelta(seconds=i), prev, cur, 10.0, "up"))
        elif prev > 10.0 >= cur:
            expected.append(("AAA", start + dt.timedelta(seconds=i), prev, cur, 10.0, "down"))
    assert_same_rows(got, expected)
