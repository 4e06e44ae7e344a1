"""History maintenance: de-duplicate, reclassify and compact the stored history.

Each job computes the new history from the current one and writes it as the
next version of the table, so readers switch from the old rows to the new
ones in one step.  Ticks appended while a job runs stay in the history.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.operators import quality as Q
from tickstats.operators.cleaning import split_history
from tickstats.operators.membership import solid_set
from tickstats.plans.ingest import finish_pending_batches, history_store
from tickstats.schema import TICK_COLUMNS, TICKS
from tickstats.session import fresh_folder
from tickstats.sources.tables import read_markets, read_ticks
from tickstats.store import TickStore

DEDUPE_HISTORY_SQL = """
SELECT DISTINCT symbol, price, "timestamp", category FROM tick_history
"""

RECLASSIFY_HISTORY_SQL = """
SELECT symbol, price, "timestamp",
       CASE WHEN symbol IN (SELECT symbol FROM markets WHERE tier = 'solid') THEN 'solid' ELSE 'meme' END AS category
FROM tick_history
"""

COMPACT_HISTORY_SQL = """
SELECT symbol, price, "timestamp", category FROM tick_history
"""

CLEAN_HISTORY_SQL = """
WITH known AS (
  SELECT coalesce(e.symbol, r.symbol) AS symbol, price, "timestamp", CASE WHEN e.symbol IS NULL THEN r.tier ELSE e.tier END AS category
  FROM tick_history t LEFT JOIN markets e ON t.symbol = e.symbol
  LEFT JOIN markets r ON upper(regexp_replace(t.symbol, '^\\s+|\\s+$', '', 'g')) = r.symbol)
SELECT DISTINCT * FROM known WHERE symbol IS NOT NULL AND price > 0 AND price < 'Infinity'::DOUBLE
"""

# Target size of one compacted history file.
TARGET_FILE_BYTES = 256 * 1024 * 1024


def dedupe_stored_history(store: TickStore) -> DataFrame:
    """Replace the history with each distinct row once; running it twice changes nothing."""
    finish_pending_batches(store)
    store.rewrite("history", Q.dedupe, TICKS)
    return store.read("history", TICKS)


def reclassify_stored_history(store: TickStore, solid: DataFrame) -> DataFrame:
    """Replace the history with every row's category recomputed from ``solid``."""
    finish_pending_batches(store)
    store.rewrite("history", lambda history: Q.reclassify(history, solid), TICKS)
    return store.read("history", TICKS)


def compact_stored_history(store: TickStore, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite the history, grown from many small appends, as files of about
    ``target_file_bytes`` holding exactly the same rows.

    Rows are range-partitioned on (symbol, timestamp): a hot symbol's rows are
    split over several files by time, and files cover narrow symbol and time
    ranges, which lets later scans skip row groups by their min/max statistics.
    """
    finish_pending_batches(store)
    files = max(1, math.ceil(store.stored_bytes("history") / target_file_bytes))

    def compacted(history: DataFrame) -> DataFrame:
        # The row id breaks ties between identical rows, so a large replayed batch
        # (one symbol and timestamp) is still spread over several files.
        return (
            history.withColumn("_row", F.monotonically_increasing_id())
            .repartitionByRange(files, "symbol", "timestamp", "_row")
            .sortWithinPartitions("symbol", "timestamp")
            .select(*TICK_COLUMNS)
        )

    store.rewrite("history", compacted, TICKS)
    return store.read("history", TICKS)


def clean_stored_history(store: TickStore, history: DataFrame, markets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write the clean history and the quarantine; return both as stored.

    They are the two partitions of one table version, so readers see both change in one step.  The history stays as it is.
    """
    split = split_history(history, markets).withColumn("part", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    store.replace("clean_history", split, partition_by=("part",))
    stored = store.read("clean_history", split.schema)
    return stored.where("part = 'clean'").select(*TICK_COLUMNS), stored.where("part = 'quarantine'").select(*TICK_COLUMNS, "reason")


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tick history the reports can trust, beside a quarantine of the unusable rows."""
    store = TickStore(spark, fresh_folder(spark, "clean"))
    return clean_stored_history(store, read_ticks(spark, data_dir), read_markets(spark, data_dir))[0]


def dedupe_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_stored_history(history_store(spark, data_dir, "dedupe"))


def reclassify_history(spark: SparkSession, data_dir: str) -> DataFrame:
    store = history_store(spark, data_dir, "reclassify")
    return reclassify_stored_history(store, solid_set(read_markets(spark, data_dir)))


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return compact_stored_history(history_store(spark, data_dir, "compact"))
