"""Hand-computed results on small made-up inputs that arrive late, out of order or in odd forms."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tickstats.operators import alerts, history
from tickstats.operators.snapshot import type_snapshot
from tickstats.plans.merges import summary_state, summary_view, upsert_summary
from tickstats.schema import TICKS
from tickstats.sources.files import read_snapshot_csv
from tickstats.store import TickStore
from tickstats.streaming import jobs as J
from tickstats.streaming.sources import stream_new_files, stream_table

START = datetime(2025, 3, 1)


def _ticks(spark, rows):
    return spark.createDataFrame([(s, p, START + timedelta(minutes=m), "meme") for s, p, m in rows], TICKS)


def test_merging_a_key_without_prices(spark):
    state = summary_state(_ticks(spark, [("A", None, 0), ("B", 3.0, 0)]), "symbol")
    delta = summary_state(_ticks(spark, [("A", 5.0, 1), ("B", None, 1), ("C", None, 1)]), "symbol")
    merged = {r["symbol"]: tuple(r)[1:] for r in summary_view(upsert_summary(state, delta, "symbol"), "symbol").collect()}
    assert merged == {"A": (5.0, 5.0, 5.0), "B": (3.0, 3.0, 3.0), "C": (None, None, None)}


def test_csv_files_with_other_column_orders(spark, tmp_path):
    folder = tmp_path / "two words"
    folder.mkdir()
    (folder / "a.csv").write_text("symbol,price,timestamp\nA,1.5,2025-01-01T00:00:00\nsymbol,price,timestamp\n")
    (folder / "b.csv").write_text("timestamp,symbol,price\n2025-01-02T00:00:00,B,2.5\n")
    (folder / "c.csv").write_text("price,symbol\n3.5,C\n")
    want = [("A", 1.5), ("B", 2.5), ("C", 3.5), ("symbol", None)]
    assert sorted((r["symbol"], r["price"]) for r in type_snapshot(read_snapshot_csv(spark, str(folder))).collect()) == want
    output = str(tmp_path / "table")
    J.run(J.snapshot_load_stream(stream_new_files(spark, str(folder), 1), output, str(tmp_path / "checkpoint")))
    loaded = J.read_snapshot_output(spark, output)
    assert sorted((r["symbol"], r["price"]) for r in loaded.collect()) == want
    assert loaded.where("symbol = 'B'").first()["timestamp"] == datetime(2025, 1, 2)


def test_volatility_alerts_after_a_flat_or_broken_day(spark):
    days = [("flat", d, 0.0) for d in range(8)] + [("flat", 8, 0.5)]
    days += [("odd", d, 1.0 + d % 2) for d in range(18)] + [("odd", 18, float("nan")), ("odd", 19, 1.5), ("odd", 20, 50.0)]
    daily = spark.createDataFrame([(k, (START + timedelta(days=d)).date(), v) for k, d, v in days], "key string, day date, volatility double")
    found = {(r["key"], r["day"].day): r["zscore"] for r in alerts.abnormal_volatility(daily).collect()}
    assert set(found) == {("flat", 9), ("odd", 21)} and math.isinf(found["flat", 9])


def test_return_volatility_ignores_the_price_level(spark):
    rows = [("A", 1.0, 0), ("A", 2.0, 1), ("A", 1.0, 2), ("B", 100.0, 0), ("B", 200.0, 1), ("B", 0.0, 2), ("B", 5.0, 3), (None, 1.0, 0), (None, 9.0, 1)]
    (row,) = history.return_volatility(_ticks(spark, rows)).collect()
    # The returns are 1, -0.5, 1 and -1; the one after the price of 0 is left out.
    assert row["category"] == "meme" and math.isclose(row["return_volatility"], 1.0307764064044151)


def test_price_alerts_do_not_depend_on_batches(spark, tmp_path):
    # B crosses upwards at minute 2 only if its late tick of minute 1 counts.
    rows = [("A", 1.0, 0), ("A", None, 1), ("A", 3.0, 2), ("A", 1.0, 3), ("B", 3.0, 0), ("B", 3.0, 2), ("B", 1.0, 1), ("C", 9.0, 0)]
    limits = spark.createDataFrame([("A", 2.0), ("B", 2.0)], "symbol string, threshold double")
    results = []
    for name, parts in (("one", [rows]), ("many", [[r] for r in rows])):
        for part in parts:
            _ticks(spark, part).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        store = TickStore(spark, str(tmp_path / f"{name}-store"))
        J.run(J.price_alerts_stream(stream_table(spark, str(tmp_path / name), TICKS, 1), limits, store, f"{store.root}/_checkpoint"))
        results.append(sorted((r["symbol"], r["timestamp"].minute, r["direction"]) for r in store.read("price_alerts").collect()))
    assert results[0] == results[1] == [("A", 3, "down"), ("B", 1, "down"), ("B", 2, "up")]


def test_many_appended_batches_are_one_scan(spark, tmp_path):
    store = TickStore(spark, str(tmp_path))
    for i in range(5):
        store.append("t", spark.range(i, i + 1), f"{i:03d}")
    table = store.read("t")
    assert sorted(r["id"] for r in table.collect()) == list(range(5))
    assert table._jdf.queryExecution().executedPlan().toString().count("FileScan") <= 2
    assert table.where(F.col("id") == 3).count() == 1
