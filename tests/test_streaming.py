"""Streams over a history split into files that arrive out of time order:
after every file has arrived (across a restart) each stored table equals the
batch report on the whole table."""

from __future__ import annotations

import glob
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tickstats.operators import history as H
from tickstats.operators.timeline import active_days, feed_gaps
from tickstats.schema import TICKS
from tickstats.store import TickStore
from tickstats.streaming import jobs as J
from tickstats.streaming.sources import stream_table


@pytest.fixture(scope="module")
def history_files(spark, data_root):
    ticks = spark.read.parquet(f"{data_root}/sf0.001/tick_history.parquet")
    folder = tempfile.mkdtemp(prefix="history-files-")
    # Random split: every file mixes old and new rows, so later files carry late ticks.
    ticks.repartition(6, F.rand(seed=7)).write.mode("overwrite").parquet(folder + "/all")
    return ticks, sorted(glob.glob(folder + "/all/part-*.parquet"))


def _run_in_two_parts(spark, files, start_query):
    landing = tempfile.mkdtemp(prefix="landing-")
    store = TickStore(spark, tempfile.mkdtemp(prefix="stream-store-"))
    checkpoint = store.root + "/_checkpoint"
    for part in (files[:2], files[2:]):
        for path in part:
            shutil.copy(path, landing)
        stream = stream_table(spark, landing, TICKS, max_files_per_trigger=1)
        J.run(start_query(stream, store, checkpoint))
    return store


@pytest.mark.parametrize(
    "start, table, expected",
    [
        (J.symbol_summary_stream, "summary", H.symbol_summary),
        (J.category_summary_stream, "category_summary", H.category_summary),
        (J.price_range_stream, "ranking", H.price_range),
        (J.latest_ticks_stream, "latest_ticks", H.latest_ticks),
        (J.volatility_stream, "volatility", H.volatility),
        (J.feed_gaps_stream, "feed_gaps", lambda ticks: feed_gaps(active_days(ticks))),
    ],
)
def test_stream_equals_batch_after_restart(spark, history_files, start, table, expected):
    ticks, files = history_files
    store = _run_in_two_parts(spark, files, start)
    assert_same_rows(store.read(table).collect(), expected(ticks).collect())
    if table == "volatility":
        assert store.current_version("volatility") == len(files) + 1
