"""Streaming jobs over a data folder: the tick history and quote responses are
read as streams of appended rows, and each job runs until the data available
now is processed, then returns the table it keeps current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstats.operators.membership import solid_set
from tickstats.plans import history_reports as HR
from tickstats.plans.ingest import REFRESH_REPORTS_SQL
from tickstats.schema import QUOTE_RESPONSES, TICKS
from tickstats.session import fresh_folder
from tickstats.sources.tables import read_fetch_runs, read_markets, table_path
from tickstats.store import TickStore
from tickstats.streaming import jobs as J
from tickstats.streaming.sources import stream_new_files, stream_table


# After every row has arrived, each stream's table equals the batch report
# over the whole input.
STREAM_SYMBOL_SUMMARY_SQL = HR.SYMBOL_SUMMARY_SQL
STREAM_CATEGORY_SUMMARY_SQL = HR.CATEGORY_SUMMARY_SQL
STREAM_PRICE_RANGE_SQL = HR.PRICE_RANGE_SQL
STREAM_LATEST_TICKS_SQL = HR.LATEST_TICKS_SQL
STREAM_VOLATILITY_SQL = HR.VOLATILITY_SQL
STREAM_INGEST_QUOTES_SQL = REFRESH_REPORTS_SQL

STREAM_FEED_GAPS_SQL = """
WITH t AS (SELECT DISTINCT symbol, "timestamp" FROM tick_history WHERE symbol IS NOT NULL),
g AS (SELECT symbol, "timestamp" AS gap_start, lead("timestamp") OVER (PARTITION BY symbol ORDER BY "timestamp") AS gap_end,
             max("timestamp") OVER () AS newest FROM t)
SELECT symbol, gap_start, gap_end, date_diff('microsecond', gap_start, coalesce(gap_end, newest)) / 3.6e9 AS hours
FROM g WHERE coalesce(gap_end, newest) - gap_start >= INTERVAL 24 HOURS
"""


def _store(spark: SparkSession, purpose: str) -> tuple[TickStore, str]:
    root = fresh_folder(spark, purpose)
    return TickStore(spark, root), f"{root}/_checkpoint"


def _history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, "tick_history"), TICKS)


def stream_symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    store, checkpoint = _store(spark, "stream-summary")
    J.run(J.symbol_summary_stream(_history_stream(spark, data_dir), store, checkpoint))
    return store.read("summary")


def stream_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    store, checkpoint = _store(spark, "stream-category-summary")
    J.run(J.category_summary_stream(_history_stream(spark, data_dir), store, checkpoint))
    return store.read("category_summary")


def stream_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    store, checkpoint = _store(spark, "stream-price-range")
    J.run(J.price_range_stream(_history_stream(spark, data_dir), store, checkpoint))
    return store.read("ranking")


def stream_latest_ticks(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    store, checkpoint = _store(spark, "stream-latest-ticks")
    J.run(J.latest_ticks_stream(_history_stream(spark, data_dir), store, checkpoint, n))
    return store.read("latest_ticks")


def stream_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    store, checkpoint = _store(spark, "stream-volatility")
    J.run(J.volatility_stream(_history_stream(spark, data_dir), store, checkpoint))
    return store.read("volatility")


def stream_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of a day or more in which a symbol sent nothing; those that last still have no end."""
    store, checkpoint = _store(spark, "stream-feed-gaps")
    J.run(J.feed_gaps_stream(_history_stream(spark, data_dir), store, checkpoint))
    return store.read("feed_gaps")


def stream_ingest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the quote responses into a history, settle the runs that are short of answers,
    and return the ingested ticks."""
    store, checkpoint = _store(spark, "stream-ingest")
    fetch_runs = read_fetch_runs(spark, data_dir)
    solid = solid_set(read_markets(spark, data_dir))
    responses = stream_table(spark, table_path(data_dir, "quote_responses"), QUOTE_RESPONSES)
    J.run(J.ingest_quotes_stream(responses, fetch_runs, solid, store, checkpoint))
    J.settle_runs(store, fetch_runs, solid)
    return J.ingested_ticks(store)


def stream_load_snapshot_folder(spark: SparkSession, csv_folder: str, output: str, checkpoint: str) -> DataFrame:
    """Type the snapshot CSV files in ``csv_folder`` into the Parquet table at
    ``output`` (each file once) and return the table."""
    J.run(J.snapshot_load_stream(stream_new_files(spark, csv_folder), output, checkpoint))
    return J.read_snapshot_output(spark, output)
