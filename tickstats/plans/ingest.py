"""Refresh: turn accepted collector runs into ticks, append them to the history
once, and rebuild the four history reports.

Exactly-once protocol (each step is a Spark write that commits atomically):

1. the new ticks of accepted runs not yet ingested are written as a staged
   batch (materialised once, so later steps never re-read the source);
2. the batch's run ids are appended to the ``ingested_runs`` ledger, naming
   the batch; from then on those runs are never selected again;
3. the staged ticks are appended to the history under the same batch name;
4. the batch is marked applied.

A restart first finishes every ledger batch not marked applied (step 3
overwrites its own partial attempt), so a stop at any point appends no run
twice and loses none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstats.operators import history as H
from tickstats.operators.archive import reports_with_archive
from tickstats.operators.membership import solid_set
from tickstats.operators.quotes import accepted_ticks
from tickstats.plans.archive_tables import read_archive
from tickstats.schema import INGESTED_TICKS, TICK_COLUMNS, TICKS
from tickstats.session import fresh_folder
from tickstats.sources.tables import read_fetch_runs, read_markets, read_quote_responses, table_path
from tickstats.plans.quote_reports import CHECKED_RESPONSES_CTE
from tickstats.store import TickStore

# Staged ticks keep the run they came from, which is what the ledger records.
STAGED = T.StructType([T.StructField("run_id", T.LongType()), *INGESTED_TICKS.fields])
RUN_LEDGER = T.StructType([T.StructField("run_id", T.LongType())])
MARKER = T.StructType([T.StructField("batch", T.StringType())])

OUTPUT_COLUMNS = INGESTED_TICKS.fieldNames()

# Ticks of accepted runs: finished runs whose distinct responses are all good.
ACCEPTED_TICKS_CTE = CHECKED_RESPONSES_CTE + """
, bad_runs AS (SELECT DISTINCT run_id FROM c WHERE reason IS NOT NULL),
accepted AS (SELECT run_id FROM fetch_runs WHERE finished_at IS NOT NULL
             AND run_id NOT IN (SELECT run_id FROM bad_runs)),
batch AS (
  SELECT response_id, symbol, price, fetched_at AS "timestamp",
         CASE WHEN symbol IN (SELECT symbol FROM markets WHERE tier = 'solid') THEN 'solid' ELSE 'meme' END
           AS category
  FROM g WHERE run_id IN (SELECT run_id FROM accepted)),
history_and_batch AS (
  SELECT symbol, price, "timestamp", category FROM tick_history
  UNION ALL SELECT symbol, price, "timestamp", category FROM batch)
"""

REFRESH_REPORTS_SQL = ACCEPTED_TICKS_CTE + "SELECT * FROM batch"


def new_batch_id() -> str:
    return uuid.uuid4().hex


def history_store(spark: SparkSession, data_dir: str, purpose: str) -> TickStore:
    """A fresh store whose history is the data folder's tick history (linked, not copied)."""
    store = TickStore(spark, fresh_folder(spark, purpose))
    store.link("history", table_path(data_dir, "tick_history"))
    return store


def finish_pending_batches(store: TickStore) -> None:
    """Append every ledger batch that is not yet marked applied to the history."""
    applied = set(store.batches("applied_batches"))
    for batch in store.batches("ingested_runs"):
        if batch in applied:
            continue
        staged = store.read_batch("staged_ticks", batch, STAGED)
        store.append("history", staged.select(*TICK_COLUMNS), batch)
        store.append("applied_batches", store.spark.createDataFrame([(batch,)], MARKER), batch)


def stage_new_ticks(store: TickStore, ticks: DataFrame, batch: str) -> DataFrame:
    """Stage the ticks of runs neither in the ledger nor withdrawn, record their runs, and
    return the staged batch as written."""
    taken = store.read("ingested_runs", RUN_LEDGER).union(store.read("withdrawn_runs", RUN_LEDGER))
    fresh = ticks.join(taken, "run_id", "left_anti").select(*STAGED.fieldNames())
    store.append("staged_ticks", fresh, batch)
    staged = store.read_batch("staged_ticks", batch, STAGED)
    store.append("ingested_runs", staged.select("run_id").distinct(), batch)
    return staged


def rebuild_reports(store: TickStore, rows_per_task: int = H.DEFAULT_ROWS_PER_TASK) -> None:
    """Replace summary, ranking, category summary and volatility from the whole
    history (read after the append) and its archive.  Two passes over the history: one per-symbol
    aggregate, one variation window feeding the per-category aggregate; the
    small results are read back to derive the other two tables."""
    history = store.read("history", TICKS)
    if archive := read_archive(store):
        summary, comparison = reports_with_archive(archive, history)
    else:
        summary, comparison = H.symbol_summary(history), H.category_comparison(history, rows_per_task)
    store.replace("summary", summary)
    store.replace("ranking", H.rank_ranges(H.ranges_from_summary(store.read("summary"))))
    store.replace("category_comparison", comparison)
    comparison = store.read("category_comparison")
    store.replace("category_summary", comparison.select("category", "avg_price", "min_price", "max_price"))
    store.replace("volatility", comparison.where(F.col("volatility").isNotNull()).select("category", "volatility"))


def refresh(
    store: TickStore,
    fetch_runs: DataFrame,
    responses: DataFrame,
    solid: DataFrame,
    batch: str | None = None,
) -> DataFrame:
    """Ingest every accepted run not yet ingested, append its ticks to the
    history once, rebuild the reports and return the ingested ticks."""
    finish_pending_batches(store)
    batch = batch or new_batch_id()
    staged = stage_new_ticks(store, accepted_ticks(fetch_runs, responses, solid), batch)
    finish_pending_batches(store)
    rebuild_reports(store)
    return staged.select(*OUTPUT_COLUMNS)


def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a store holding the data folder's history with its collector runs."""
    store = history_store(spark, data_dir, "refresh")
    return refresh(
        store,
        read_fetch_runs(spark, data_dir),
        read_quote_responses(spark, data_dir),
        solid_set(read_markets(spark, data_dir)),
    )
