"""Small hand-made inputs with hand-computed answers (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from tickstats.schema import TICKS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# Solid set {AAA, BBB}; rows deliberately out of time order.
SMALL_HISTORY = [
    ("AAA", 105.0, ts("2025-01-01T00:02:00"), "solid"),
    ("AAA", 100.0, ts("2025-01-01T00:00:00"), "solid"),
    ("AAA", 110.0, ts("2025-01-01T00:01:00"), "solid"),
    ("BBB", 14.0, ts("2025-01-01T00:01:01"), "solid"),
    ("BBB", 10.0, ts("2025-01-01T00:00:01"), "solid"),
    ("CCC", 4.0, ts("2025-01-01T00:02:02"), "meme"),
    ("CCC", 1.0, ts("2025-01-01T00:00:02"), "meme"),
    ("CCC", 1.0, ts("2025-01-01T00:03:02"), "meme"),
    ("CCC", 2.0, ts("2025-01-01T00:01:02"), "meme"),
    ("DDD", 0.5, ts("2025-01-01T00:00:03"), "meme"),
    ("DDD", 0.5, ts("2025-01-01T00:01:03"), "meme"),
    ("EEE", 3.5, ts("2025-01-01T00:00:04"), "meme"),
]

SMALL_MARKETS = [
    (s, s[:3], "USDT", tier, 2, ts("2024-01-01T00:00:00"))
    for s, tier in [("AAA", "solid"), ("BBB", "solid"), ("CCC", "meme"), ("DDD", "meme"), ("EEE", "meme")]
]


def history(spark, rows=None):
    return spark.createDataFrame(SMALL_HISTORY if rows is None else rows, TICKS)


def markets(spark):
    return spark.createDataFrame(
        SMALL_MARKETS,
        "symbol string, base_asset string, quote_asset string, tier string, price_decimals int, listed_at timestamp_ntz",
    )
