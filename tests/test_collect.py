"""The quote source against local files standing in for the endpoint (made-up bodies)."""

from __future__ import annotations

import os
import tempfile

from tests.fixtures import markets, ts
from tickstats.plans.collect import collect, poll_universe
from tickstats.sources.quote_endpoint import quote_options
from tickstats.schema import FETCH_RUNS, TICKS
from tickstats.store import TickStore
from tickstats.streaming.jobs import ingest_quotes_stream


def test_every_symbol_is_requested_once_and_failures_are_recorded(spark):
    folder = tempfile.mkdtemp(prefix="endpoint-")
    for symbol in ("AAA", "BBB", "CCC"):
        with open(os.path.join(folder, f"{symbol}.json"), "w") as fh:
            fh.write('{"symbol":"%s","price":"1.50000000"}' % symbol)
    store = TickStore(spark, tempfile.mkdtemp(prefix="collect-"))
    rows = {r.requested_symbol: r for r in collect(store, markets(spark), f"file://{folder}/{{symbol}}.json").collect()}
    assert sorted(rows) == ["AAA", "BBB", "CCC", "DDD", "EEE"]
    assert rows["AAA"].payload == '{"symbol":"AAA","price":"1.50000000"}' and rows["AAA"].error is None
    assert rows["DDD"].payload is None and rows["DDD"].error
    assert all(r.fetched_at is not None for r in rows.values())


def endpoint(**bodies: str) -> str:
    folder = tempfile.mkdtemp(prefix="endpoint-")
    for symbol, body in bodies.items():
        with open(os.path.join(folder, symbol), "w", newline="") as fh:
            fh.write(body)
    return f"file://{folder}/{{symbol}}"


def test_one_batch_read_asks_every_symbol_once(spark):
    body = '{"symbol":"é",\r\n"price":"1"}'
    options = quote_options(spark, markets(spark), endpoint(AAA=body))
    rows = {r.requested_symbol: r for r in spark.read.format("quotes").options(**options, tasks=2).load().collect()}
    assert sorted(rows) == ["AAA", "BBB", "CCC", "DDD", "EEE"] and {r["round"] for r in rows.values()} == {1}
    assert rows["AAA"].payload == body and rows["BBB"].payload is None and rows["BBB"].error


def test_polling_goes_on_after_the_last_finished_round(spark):
    root, template = tempfile.mkdtemp(prefix="polling-"), endpoint(AAA="{}", BBB="[]")
    store = TickStore(spark, f"{root}/store")
    poll = lambda rounds: poll_universe(store, markets(spark), template, rounds, f"{root}/checkpoint").collect()
    first = poll(2)
    assert sorted({r["round"] for r in first}) == [1, 2] and len(first) == 10
    assert sorted(poll(2)) == sorted(first)  # nothing is left to do
    rows = poll(4)
    assert sorted((r["round"], r.requested_symbol) for r in rows) == [(n, s) for n in (1, 2, 3, 4) for s in ("AAA", "BBB", "CCC", "DDD", "EEE")]
    assert set(map(tuple, first)) <= set(map(tuple, rows))
    times = [[r.fetched_at for r in rows if r["round"] == n] for n in (1, 2, 3, 4)]
    assert all(max(a) < min(b) for a, b in zip(times, times[1:]))


def test_polled_quotes_feed_the_ingest_stream(spark):
    root, answer = tempfile.mkdtemp(prefix="polled-ingest-"), '{"symbol":"%s","price":"%s"}'
    asked = markets(spark).where("symbol < 'CCC'")
    options = quote_options(spark, asked, endpoint(AAA=answer % ("AAA", 1.5), BBB=answer % ("BBB", 2)))
    quotes = spark.readStream.format("quotes").options(**options).load()
    responses = quotes.selectExpr("xxhash64(round, requested_symbol) AS response_id", "round AS run_id", "requested_symbol", "payload", "fetched_at")
    runs = spark.createDataFrame([(1, ts("2025-01-01T00:00:00"), ts("2025-01-01T00:01:00"), 2, "poll", "")], FETCH_RUNS)
    store = TickStore(spark, f"{root}/store")
    ingest_quotes_stream(responses, runs, asked.select("symbol"), store, f"{root}/checkpoint").awaitTermination()
    assert sorted((r.symbol, r.price, r.category) for r in store.read("history", TICKS).collect()) == [("AAA", 1.5, "solid"), ("BBB", 2.0, "solid")]
