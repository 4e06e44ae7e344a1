"""Corrections of the stored history: withdraw a collector's runs, fill holes from snapshots, archive old ticks.

Each job changes the history in one step, can be called again after a stop, and then rebuilds the four reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.operators.membership import classify, solid_set
from tickstats.operators.quotes import accepted_ticks
from tickstats.operators.snapshot import type_snapshot
from tickstats.operators.timeline import outside_history
from tickstats.plans.archive_tables import move_to_archive, read_archive
from tickstats.plans.ingest import (
    ACCEPTED_TICKS_CTE, MARKER, RUN_LEDGER, STAGED, finish_pending_batches, history_store, new_batch_id, rebuild_reports, stage_new_ticks)
from tickstats.plans.snapshot_reports import TYPED_SNAPSHOT_CTE
from tickstats.schema import TICK_COLUMNS, TICKS
from tickstats.sources.tables import read_fetch_runs, read_markets, read_quote_responses, read_snapshot_rows
from tickstats.store import TickStore

WITHDRAW_RUNS_SQL = ACCEPTED_TICKS_CTE + """
, others AS (
  SELECT response_id FROM quote_responses JOIN fetch_runs USING (run_id)
  WHERE collector > (SELECT min(collector) FROM fetch_runs)),
rest AS (
  SELECT symbol, price FROM tick_history
  UNION ALL SELECT symbol, price FROM batch WHERE response_id IN (SELECT response_id FROM others))
SELECT symbol, count(*) AS ticks, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM rest GROUP BY symbol
"""

BACKFILL_HISTORY_SQL = TYPED_SNAPSHOT_CTE + """
, s AS (SELECT DISTINCT symbol, price, "timestamp" FROM typed
        WHERE symbol IS NOT NULL AND price > 0 AND price < 'Infinity'::DOUBLE AND "timestamp" IS NOT NULL),
h AS (SELECT symbol, "timestamp" AS at FROM tick_history WHERE symbol IS NOT NULL AND price > 0 AND price < 'Infinity'::DOUBLE),
b AS (SELECT s.*, h.at AS before FROM s ASOF LEFT JOIN h ON s.symbol = h.symbol AND s."timestamp" >= h.at),
n AS (SELECT b.*, h.at AS after FROM b ASOF LEFT JOIN h ON b.symbol = h.symbol AND b."timestamp" <= h.at)
SELECT symbol, price, "timestamp",
       CASE WHEN symbol IN (SELECT symbol FROM markets WHERE tier = 'solid') THEN 'solid' ELSE 'meme' END AS category
FROM n WHERE coalesce("timestamp" - before > INTERVAL 1 HOUR, true) AND coalesce(after - "timestamp" > INTERVAL 1 HOUR, true)
"""

ARCHIVE_OLD_TICKS_SQL = """
SELECT symbol, category, date_trunc('hour', "timestamp") AS hour, count(*) AS ticks, count(price) AS priced_ticks,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM tick_history WHERE "timestamp" < (SELECT max("timestamp")::DATE - 90 FROM tick_history) GROUP BY ALL
"""


def withdraw_stored_runs(store: TickStore, fetch_runs: DataFrame, collector: str) -> DataFrame:
    """Take the ticks of all runs of ``collector`` back out of the history and return what remains.

    One row equal to each tick goes; further equal rows stay.  The runs are recorded first, so no later refresh
    ingests them, and a call after a stop finishes the withdrawal that was under way.  A tick that has been archived, or
    given another category since, has no equal row any more and stays as it is.
    """
    finish_pending_batches(store)
    runs = fetch_runs.where(F.col("collector") == collector).select("run_id")
    new = runs.join(store.read("withdrawn_runs", RUN_LEDGER), "run_id", "left_anti")
    if not new.isEmpty():
        store.append("withdrawn_runs", new, new_batch_id())
    done = set(store.batches("applied_withdrawals"))
    for batch in store.batches("withdrawn_runs"):
        if batch not in done:
            withdrawn = store.read_batch("withdrawn_runs", batch, RUN_LEDGER)
            gone = store.read("staged_ticks", STAGED).join(withdrawn, "run_id", "left_semi").select(*TICK_COLUMNS)
            if not gone.isEmpty():
                store.rewrite("history", lambda history, gone=gone: history.exceptAll(gone), TICKS, once=f"withdrawal-{batch}")
            store.append("applied_withdrawals", store.spark.createDataFrame([(batch,)], MARKER), batch)
    rebuild_reports(store)
    return store.read("history", TICKS)


def backfill_stored_history(store: TickStore, snapshot: DataFrame, solid: DataFrame) -> DataFrame:
    """Append the snapshot prices from times at which the history has none, and return them.

    An appended price closes its own hole, so another call adds nothing, also after a stop.  Hours that have been archived are no holes.
    """
    finish_pending_batches(store)
    if archive := read_archive(store):
        until = archive.bars.agg(F.max("hour")).scalar() + F.expr("INTERVAL 1 HOUR")
        snapshot = snapshot.where(F.coalesce(F.col("timestamp") >= until, F.lit(True)))
    found = classify(outside_history(snapshot, store.read("history", TICKS)), solid)
    batch = f"backfill-{new_batch_id()}"
    store.append("history", found.select(*TICK_COLUMNS), batch)
    added = store.read_batch("history", batch, TICKS)
    rebuild_reports(store)
    return added


def archive_stored_ticks(store: TickStore, days: int = 90) -> DataFrame:
    """Replace ticks older than ``days`` days by hourly bars, and return all bars of the archive.

    The four reports stay as they are.  Later calls archive the days that have become old since.
    """
    finish_pending_batches(store)
    move_to_archive(store, new_batch_id(), days)
    rebuild_reports(store)
    return read_archive(store).bars


def withdraw_runs(spark: SparkSession, data_dir: str, collector: str | None = None) -> DataFrame:
    """Ingest all accepted runs, take one collector's back (by default the first by name) and sum up what remains."""
    store = history_store(spark, data_dir, "withdraw")
    fetch_runs = read_fetch_runs(spark, data_dir)
    if collector is None:
        collector = fetch_runs.agg(F.min("collector")).first()[0]
    solid = solid_set(read_markets(spark, data_dir))
    stage_new_ticks(store, accepted_ticks(fetch_runs, read_quote_responses(spark, data_dir), solid), new_batch_id())
    return withdraw_stored_runs(store, fetch_runs, collector).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("ticks"), F.avg("price").alias("avg_price"), F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill holes of the history with snapshot prices taken while it had none."""
    snapshot = type_snapshot(read_snapshot_rows(spark, data_dir))
    return backfill_stored_history(history_store(spark, data_dir, "backfill"), snapshot, solid_set(read_markets(spark, data_dir)))


def archive_old_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace ticks older than 90 days by hourly bars, so that the history stops growing."""
    return archive_stored_ticks(history_store(spark, data_dir, "archive"))
