"""Edge cases of the reports, typing, formatting and file round trips.
All rows are made up for the tests."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tests.fixtures import history, markets, ts
from tickstats.functions import formatting as FM
from tickstats.functions import typing as TY
from tickstats.operators import history as H
from tickstats.operators import recent as R
from tickstats.operators.membership import classify, filter_members, solid_set
from tickstats.plans.publish import typed_csv_snapshot
from tickstats.schema import QUOTE_RESPONSES, TICKS
from tickstats.sources.files import read_snapshot_csv, write_snapshot_csv
from tickstats.store import TickStore


def test_empty_history_gives_empty_reports_with_schemas(spark):
    empty = history(spark, [])
    for df, cols in [
        (H.symbol_summary(empty), ["symbol", "avg_price", "min_price", "max_price"]),
        (H.category_summary(empty), ["category", "avg_price", "min_price", "max_price"]),
        (H.price_range_ranking(empty), ["symbol", "price_range", "position"]),
        (H.volatility(empty), ["category", "volatility"]),
    ]:
        assert df.columns == cols
        assert df.count() == 0


def test_volatility_needs_two_variations_and_keeps_zero(spark):
    rows = [
        ("A", 1.0, ts("2025-01-01T00:00:00"), "one"),
        ("A", 2.0, ts("2025-01-01T00:01:00"), "one"),
        ("B", 5.0, ts("2025-01-01T00:00:00"), "flat"),
        ("B", 6.0, ts("2025-01-01T00:01:00"), "flat"),
        ("B", 7.0, ts("2025-01-01T00:02:00"), "flat"),
    ]
    assert_same_rows(H.volatility(history(spark, rows)).collect(), [("flat", 0.0)])


def test_crossing_variation_counts_for_the_later_category_and_null_is_a_group(spark):
    rows = [
        ("A", 1.0, ts("2025-01-01T00:00:00"), "meme"),
        ("A", 3.0, ts("2025-01-01T00:01:00"), "solid"),
        ("A", 4.0, ts("2025-01-01T00:02:00"), "solid"),
        ("A", 2.0, ts("2025-01-01T00:03:00"), None),
        ("A", 2.0, ts("2025-01-01T00:04:00"), None),
    ]
    variations = {(r.category, r.variation) for r in H.price_variation(history(spark, rows)).collect()}
    assert ("solid", 2.0) in variations and ("solid", 1.0) in variations
    assert (None, -2.0) in variations and (None, 0.0) in variations
    summary = {r.category: r.avg_price for r in H.category_summary(history(spark, rows)).collect()}
    assert summary == {"meme": 1.0, "solid": 3.5, None: 2.0}


def test_same_answer_for_any_partitioning(spark):
    rows = [
        ("A", 1.0, ts("2025-01-01T00:00:00"), "meme"),
        ("A", 9.0, ts("2025-01-01T00:00:00"), "meme"),
        ("A", 5.0, ts("2025-01-01T00:00:00"), "solid"),
        ("A", 3.0, ts("2025-01-01T00:00:01"), "meme"),
    ] * 3
    base = H.volatility(history(spark, rows)).collect()
    for n in (1, 3, 7):
        assert_same_rows(H.volatility(history(spark, rows).repartition(n)).collect(), base)


def test_latest_ticks_cut_is_exact_and_stable(spark):
    rows = [("S%02d" % i, float(i), ts("2025-01-01T00:00:00"), "meme") for i in range(51)]
    first = H.latest_ticks(history(spark, rows)).orderBy("position").collect()
    again = H.latest_ticks(history(spark, rows).repartition(5)).orderBy("position").collect()
    assert len(first) == 50 and first == again
    assert first[0].symbol == "S50" and first[-1].symbol == "S01"


def test_enrich_ranking_defaults_only_when_unmatched(spark):
    ranking = spark.createDataFrame([("A", 1.0), ("B", 2.0), (None, 3.0)], "symbol string, price_range double")
    summary = spark.createDataFrame([("B", None), (None, 7.0)], "symbol string, avg_price double")
    assert_same_rows(
        R.enrich_ranking(ranking, summary).collect(), [("A", 1.0, 0.0), ("B", 2.0, None), (None, 3.0, 7.0)]
    )


def test_null_symbol_is_meme_and_never_a_member(spark):
    rows = [(None, 1.0, ts("2025-01-01T00:00:00"), None), ("AAA", 2.0, ts("2025-01-01T00:00:00"), None)]
    solid = solid_set(markets(spark))
    classified = {r.symbol: r.category for r in classify(history(spark, rows), solid).collect()}
    assert classified == {None: "meme", "AAA": "solid"}
    assert [r.symbol for r in filter_members(history(spark, rows), solid, keep=False).collect()] == [None]


def test_recent_stats_skip_null_prices(spark):
    rows = [("A", None, ts("2025-01-01T00:00:02"), "meme"), ("A", 4.0, ts("2025-01-01T00:00:01"), "solid")]
    (row,) = R.recent_symbol_stats(history(spark, rows)).collect()
    assert (row.category, row.avg_price, row.min_price, row.max_price) == ("meme", 4.0, 4.0, 4.0)


def test_price_and_time_typing(spark):
    cases = [
        ("61234.5", "2025-01-01T00:00:00.123456", 61234.5, ts("2025-01-01T00:00:00.123456")),
        (" 1.3e-05 ", "2025-01-01 00:00:00", 1.3e-05, ts("2025-01-01T00:00:00")),
        ("abc", "bad", None, None),
        ("12abc", "2025-01-01T02:00:00+02:00", None, ts("2025-01-01T00:00:00")),
        ("", "2025-01-01T00:00:00Z", None, ts("2025-01-01T00:00:00")),
        ("186,828", "2025-02-30T00:00:00", None, None),
        ("NaN", "2025-01-01T00:00:00.5-01:30", float("nan"), ts("2025-01-01T01:30:00.5")),
    ]
    df = spark.createDataFrame([(p, t) for p, t, _, _ in cases], "p string, t string")
    got = df.select(TY.price_from_text(F.col("p")), TY.timestamp_from_text(F.col("t"))).collect()
    assert_same_rows([tuple(r) for r in got], [(p, t) for _, _, p, t in cases])


def test_fixed_decimals(spark):
    df = spark.createDataFrame([(0.000035,), (-2.5,), (float("nan"),), (None,), (1e-8,)], "x double")
    got = [r[0] for r in df.select(FM.fixed(F.col("x"), 5)).collect()]
    assert got == ["0.00004", "-2.50000", None, None, "0.00000"]


def test_csv_binds_by_header_and_keeps_microseconds(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    with open(os.path.join(folder, "part.csv"), "w", newline="") as fh:
        fh.write("timestamp,symbol,price\r\n2025-01-01T00:00:00.123456,AAA,1.5\r\n")
    (row,) = read_snapshot_csv(spark, folder).collect()
    assert (row.symbol, row.price, row.timestamp) == ("AAA", "1.5", "2025-01-01T00:00:00.123456")
    out = tempfile.mkdtemp(prefix="csv-out-") + "/snap"
    ticks = spark.createDataFrame([("AAA", 1.345e-05, ts("2025-01-01T00:00:00.000001"))],
                                  "symbol string, price double, timestamp timestamp_ntz")
    write_snapshot_csv(ticks, out)
    (back,) = typed_csv_snapshot(spark, out).collect()
    assert (back.symbol, back.price, back.timestamp) == ("AAA", 1.345e-05, ts("2025-01-01T00:00:00.000001"))


def test_store_appends_are_idempotent_per_batch(spark):
    store = TickStore(spark, tempfile.mkdtemp(prefix="store-test-"))
    batch = history(spark, [("A", 1.0, ts("2025-01-01T00:00:00"), "meme")])
    store.append("history", batch, "b1")
    store.append("history", batch, "b1")
    assert store.read("history", TICKS).count() == 1
    store.append("history", batch, "b2")
    assert store.read("history", TICKS).count() == 2
    store.replace("history", batch)
    assert store.read("history", TICKS).count() == 1


def test_normalize_ticks_types_text_and_numbers(spark):
    from tickstats.operators.snapshot import normalize_ticks

    text = spark.createDataFrame([("A", "1.5", "2025-01-01T00:00:00Z", "meme"), ("B", "x", "bad", None)],
                                 "symbol string, price string, timestamp string, category string")
    assert [tuple(r) for r in normalize_ticks(text).collect()] == [
        ("A", 1.5, ts("2025-01-01T00:00:00"), "meme"), ("B", None, None, None)]
    numbers = spark.createDataFrame([("A", 2, ts("2025-01-01T00:00:00"))], "symbol string, price int, timestamp timestamp_ntz")
    assert dict(normalize_ticks(numbers).dtypes) == {"symbol": "string", "price": "double", "timestamp": "timestamp_ntz"}


def test_store_readers_ignore_uncommitted_versions_and_batches(spark):
    store = TickStore(spark, tempfile.mkdtemp(prefix="store-commit-test-"))
    one = history(spark, [("A", 1.0, ts("2025-01-01T00:00:00"), "meme")])
    store.replace("history", one)
    # A version and a batch whose writes never committed (no _SUCCESS marker).
    two = history(spark, [("B", 2.0, ts("2025-01-01T00:00:00"), "meme")] * 3)
    two.write.parquet(store.root + "/history/v00000002")
    os.remove(store.root + "/history/v00000002/_SUCCESS")
    two.write.parquet(store.root + "/history/v00000001.appends/batch=half")
    os.remove(store.root + "/history/v00000001.appends/batch=half/_SUCCESS")
    assert [r.symbol for r in store.read("history", TICKS).collect()] == ["A"]
    assert store.current_version("history") == 1


def test_csv_keeps_empty_text_and_line_breaks(spark, tmp_path):
    # Made-up cells that look like CSV syntax.
    rows = [("", "1", "t"), (None, "1", None), ("A\nB", "x", ""), ('q"u', "a,b", "c\\"), ('\\"', " s ", "\r\n"), ("\r", "'", "z"), (None, None, None)]
    write_snapshot_csv(spark.createDataFrame(rows, "symbol string, price string, timestamp string"), str(tmp_path / "csv"))
    assert sorted(map(str, map(tuple, read_snapshot_csv(spark, str(tmp_path / "csv")).collect()))) == sorted(map(str, rows))
