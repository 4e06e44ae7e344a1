"""Stored-history jobs: compaction keeps rows and appends, exports read back,
quote ingestion as a stream over several micro-batches."""

from __future__ import annotations

import glob
import json
import math
import tempfile

from pyspark.sql import Window

from tests.conftest import assert_same_rows, duck_for
from tests.fixtures import history, ts
from tickstats.operators import history as H
from tickstats.operators import snapshot as SN
from tickstats.plans import ingest, maintenance, publish
from tickstats.schema import FETCH_RUNS, QUOTE_RESPONSES, TICKS
from tickstats.sources.tables import  read_snapshot_rows, read_ticks
from tickstats.store import TickStore
from tickstats.streaming import jobs as J
from tickstats.streaming.sources import stream_table


def test_compaction_keeps_rows_and_later_appends(spark, data_root):
    folder = f"{data_root}/odd"
    store = ingest.history_store(spark, folder, "compact-test")
    before = store.read("history", TICKS).collect()
    maintenance.compact_stored_history(store, target_file_bytes=64 * 1024)
    assert_same_rows(store.read("history", TICKS).collect(), before)
    store.append("history", history(spark, [("NEW", 1.0, ts("2025-06-01T00:00:00"), "meme")]), "after")
    assert store.read("history", TICKS).count() == len(before) + 1


def test_exports_read_back_as_the_data_sets(spark, data_root):
    folder = f"{data_root}/odd"
    store = TickStore(spark, tempfile.mkdtemp(prefix="export-test-"), fmt="json",
                      options={"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    ticks = read_ticks(spark, folder)
    datasets = publish.dashboard_datasets(ticks, SN.type_snapshot(read_snapshot_rows(spark, folder)))
    exported = publish.export_datasets(store, datasets).collect()
    for name, df in datasets.items():
        records = [json.loads(r.record) for r in exported if r.dataset == name]
        expected = [r.asDict() for r in df.collect()]
        assert len(records) == len(expected)
        for record in records:
            for value in record.values():
                assert value is not None
            stamp = record.get("timestamp")
            if stamp is not None:
                assert len(stamp.split(".")[-1]) == 6
        as_rows = [tuple(rec.get(c) for c in df.columns) for rec in records]
        expected_rows = [
            tuple(v.isoformat(timespec="microseconds") if hasattr(v, "isoformat") else v for v in row.values())
            for row in expected
        ]
        assert_same_rows(as_rows, expected_rows)


def test_quote_stream_survives_a_compacted_history(spark, tmp_path):
    # Made-up runs of two symbols: run 1 is whole at once, run 2 later, run 3 stays short of an answer.
    at = ts("2025-04-01T00:00:00")
    runs = spark.createDataFrame([(n, at, at, 2, "a", "") for n in (1, 2, 3)], FETCH_RUNS)
    solid = spark.createDataFrame([("AAA",)], "symbol string")
    landing, store = str(tmp_path / "landing"), TickStore(spark, str(tmp_path / "store"))
    store.replace("history", history(spark, [("AAA", 1.0, at, "solid")]))

    def arrive(*rows):
        answers = [(i, run, s, f'{{"symbol": "{s}", "price": {price}}}' if price else "cut", at) for i, run, s, price in rows]
        spark.createDataFrame(answers, QUOTE_RESPONSES).coalesce(1).write.mode("append").parquet(landing)
        J.run(J.ingest_quotes_stream(stream_table(spark, landing, QUOTE_RESPONSES), runs, solid, store, store.root + "/_checkpoint"))
        return sorted((r["symbol"], r["price"]) for r in store.read("history", TICKS).collect())

    first = [("AAA", 1.0), ("AAA", 1.0), ("BBB", 2.0)]
    assert arrive((1, 1, "AAA", 1), (2, 1, "BBB", 2), (3, 2, "AAA", 3)) == first
    maintenance.compact_stored_history(store)
    assert arrive((3, 2, "AAA", 3), (4, 2, "BBB", 4), (5, 3, "AAA", 5)) == sorted(first + [("AAA", 3.0), ("BBB", 4.0)])
    maintenance.compact_stored_history(store)
    # A late bad answer takes back run 1, and only one of two equal ticks.
    left = [("AAA", 1.0), ("AAA", 3.0), ("BBB", 4.0)]
    assert arrive((6, 1, "BBB", None)) == left
    J.settle_runs(store, runs, solid)
    assert sorted((r["symbol"], r["price"]) for r in store.read("history", TICKS).collect()) == sorted(left + [("AAA", 5.0)])
    assert sorted(r["response_id"] for r in J.ingested_ticks(store).collect()) == [3, 4, 5]


def test_dashboard_panels_carry_the_stored_reports(spark, data_root):
    from tickstats.plans.publish import dashboard_tables

    folder = f"{data_root}/sf0.01"
    panels = dashboard_tables(spark, folder).cache()
    names = {r.panel for r in panels.select("panel").distinct().collect()}
    assert names == {
        "symbol_table", "category_bars", "range_bars", "volatility_bars", "category_cards",
        "range_vs_average", "meme_scatter", "snapshot_table",
    }
    bars = {r.key: r.value for r in panels.where("panel = 'volatility_bars'").collect()}
    expected = {r.category: r.volatility for r in H.volatility(read_ticks(spark, folder)).collect()}
    assert set(bars) == set(expected)
    for key, value in expected.items():
        assert math.isclose(bars[key], value, rel_tol=1e-9)
    ranks = panels.where("panel = 'range_bars' AND metric = 'position'").count()
    assert ranks == H.price_range(read_ticks(spark, folder)).count()
