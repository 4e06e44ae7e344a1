"""Incremental jobs: fold batches of new ticks into stored summaries and
volatility instead of recomputing them from the whole history.

Apply-once protocol for a state table ``S`` at version ``k``: the new ticks
(runs not yet in ``S``'s ledger) are staged as ledger batch ``k+1``; then
``S`` version ``k+1`` is written from version ``k`` and that batch.  A restart
first applies every staged batch numbered above the state's current version,
in order, so a stop at any point counts no run twice and loses none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstats.operators import moments as M
from tickstats.operators import snapshot as SN
from tickstats.operators.keys import symbol_key
from tickstats.operators.membership import solid_set
from tickstats.operators.quotes import accepted_ticks
from tickstats.plans.ingest import ACCEPTED_TICKS_CTE, STAGED, history_store
from tickstats.plans.snapshot_reports import TYPED_SNAPSHOT_CTE
from tickstats.schema import TICK_COLUMNS, TICKS
from tickstats.sources.tables import read_fetch_runs, read_markets, read_quote_responses, read_snapshot_rows
from tickstats.store import TickStore

# ---------------------------------------------------------------- SQL statements
# Each incremental result equals the full report over the history plus the
# batch of accepted ticks.

MERGE_SYMBOL_SUMMARY_SQL = ACCEPTED_TICKS_CTE + """
SELECT symbol, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM history_and_batch GROUP BY symbol
"""

MERGE_CATEGORY_SUMMARY_SQL = ACCEPTED_TICKS_CTE + """
SELECT category, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM history_and_batch GROUP BY category
"""

INCREMENTAL_VOLATILITY_SQL = ACCEPTED_TICKS_CTE + """
, v AS (
  SELECT category, price - lag(price) OVER (PARTITION BY symbol
      ORDER BY "timestamp" NULLS FIRST, price NULLS FIRST, category NULLS FIRST) AS variation
  FROM history_and_batch)
SELECT category, stddev_samp(variation) AS volatility FROM v
GROUP BY category HAVING count(variation) >= 2
"""

MERGE_LATEST_PRICES_SQL = TYPED_SNAPSHOT_CTE + """
, candidates AS (
  SELECT symbol, price, "timestamp", 'history' AS source, 1 AS rank FROM tick_history
  UNION ALL SELECT symbol, price, "timestamp", 'snapshot', 0 FROM typed)
SELECT symbol,
       arg_max(price, ("timestamp", price, rank)) AS price,
       max("timestamp") AS "timestamp",
       arg_max(source, ("timestamp", price, rank)) AS source
FROM candidates
WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
GROUP BY symbol
"""

# ---------------------------------------------------------------- apply once


def _batch_name(version: int) -> str:
    return f"{version:08d}"


def apply_once(
    store: TickStore,
    state: str,
    new_ticks: DataFrame,
    initial: Callable[[], None],
    apply: Callable[[DataFrame, int], None],
) -> None:
    """Fold ``new_ticks`` (with ``run_id``) into state table ``state`` exactly once.

    ``initial()`` writes version 1 when the state does not exist yet;
    ``apply(batch, version)`` writes ``version`` from the previous version and a
    staged batch, and must only overwrite outputs numbered ``version``.
    """
    ledger = f"{state}_batches"
    if not store.exists(state):
        initial()
    current = store.current_version(state)
    for batch in store.batches(ledger):
        if int(batch) > current:
            apply(store.read_batch(ledger, batch, STAGED), int(batch))
            current = int(batch)
    taken = store.read(ledger, STAGED).select("run_id").distinct()
    fresh = new_ticks.join(taken, "run_id", "left_anti").select(*STAGED.fieldNames())
    target = current + 1
    store.append(ledger, fresh, _batch_name(target))
    apply(store.read_batch(ledger, _batch_name(target), STAGED), target)


def new_accepted_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified ticks of the data folder's accepted collector runs."""
    return accepted_ticks(
        read_fetch_runs(spark, data_dir),
        read_quote_responses(spark, data_dir),
        solid_set(read_markets(spark, data_dir)),
    )


# ---------------------------------------------------------------- summaries

SUMMARY_STATE = ["n", "total", "min_price", "max_price"]


def summary_state(ticks: DataFrame, key: str) -> DataFrame:
    """Mergeable per-key state: count and sum of non-NULL prices, minimum, maximum."""
    return ticks.groupBy(key).agg(
        F.count("price").alias("n"),
        F.sum("price").alias("total"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def upsert_summary(state: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """State rows for keys in ``delta`` merged with it; all other rows unchanged.
    Keys match null-safely, so a NULL key is one group."""
    s = state.withColumn("_k", symbol_key(key))
    d = delta.withColumn("_k", symbol_key(key))
    untouched = s.join(d.select("_k"), "_k", "left_anti")
    both = d.alias("d").join(s.alias("s"), "_k", "left")
    merged = both.select(
        F.col(f"d.{key}").alias(key),
        (F.col("d.n") + F.coalesce(F.col("s.n"), F.lit(0))).alias("n"),
        # A side without prices has a NULL total; it must not erase the other side's.
        (F.coalesce("d.total", F.lit(0.0)) + F.coalesce("s.total", F.lit(0.0))).alias("total"),
        F.least(F.col("d.min_price"), F.col("s.min_price")).alias("min_price"),
        F.greatest(F.col("d.max_price"), F.col("s.max_price")).alias("max_price"),
    )
    return untouched.select(key, *SUMMARY_STATE).unionByName(merged)


def summary_view(state: DataFrame, key: str) -> DataFrame:
    avg = F.when(F.col("n") > 0, F.col("total") / F.col("n"))
    return state.select(key, avg.alias("avg_price"), "min_price", "max_price")


def merge_summary(store: TickStore, key: str, state: str, new_ticks: DataFrame) -> DataFrame:
    def initial():
        store.replace(state, summary_state(store.read("history", TICKS), key))

    def apply(batch: DataFrame, version: int):
        delta = summary_state(batch, key)
        store.replace(state, upsert_summary(store.read(state), delta, key), version=version)

    apply_once(store, state, new_ticks, initial, apply)
    return summary_view(store.read(state), key)


def merge_symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    store = history_store(spark, data_dir, "merge-symbol-summary")
    return merge_summary(store, "symbol", "symbol_summary_state", new_accepted_ticks(spark, data_dir))


def merge_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    store = history_store(spark, data_dir, "merge-category-summary")
    return merge_summary(store, "category", "category_summary_state", new_accepted_ticks(spark, data_dir))


# ---------------------------------------------------------------- latest prices

LATEST_PRICES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
])


def upsert_latest_prices(store: TickStore, observations: DataFrame) -> DataFrame:
    """Upsert per-symbol observations; a stored row is replaced only by a newer
    one (greater timestamp, then larger price; a full tie keeps the stored row)."""
    stored = store.read("latest_prices", LATEST_PRICES)
    newest_new = SN.latest_observations_of(observations)
    candidates = stored.withColumn("_rank", F.lit(1)).unionByName(newest_new.withColumn("_rank", F.lit(0)))
    pick = F.max_by(F.struct(*LATEST_PRICES.fieldNames()), F.struct("timestamp", "price", "_rank"))
    touched = candidates.join(newest_new.select("symbol"), "symbol", "left_semi")
    changed = touched.groupBy("symbol").agg(pick.alias("row")).select("row.*")
    untouched = stored.join(newest_new.select("symbol"), "symbol", "left_anti")
    store.replace("latest_prices", untouched.unionByName(changed))
    return store.read("latest_prices", LATEST_PRICES)


def merge_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the history's newest prices, then the typed snapshot's."""
    store = history_store(spark, data_dir, "merge-latest-prices")
    history = store.read("history", TICKS).select("symbol", "price", "timestamp", F.lit("history").alias("source"))
    upsert_latest_prices(store, history)
    typed = SN.type_snapshot(read_snapshot_rows(spark, data_dir))
    return upsert_latest_prices(store, typed.withColumn("source", F.lit("snapshot")))


# ---------------------------------------------------------------- volatility


VOL_TICKS = T.StructType([*TICKS.fields, T.StructField("month", T.LongType())])


def _by_month(ticks: DataFrame) -> DataFrame:
    """Stored ticks are partitioned by month, so a batch rereads only the months
    it touches (a list bounded by the calendar, not by the data)."""
    return ticks.select(*TICK_COLUMNS, M.month_slice().alias("month"))


def _among(column: str, months: list[int | None]) -> Column:
    found = F.coalesce(F.col(column).isin([m for m in months if m is not None]), F.lit(False))
    return found | F.col(column).isNull() if None in months else found


def build_volatility_state(store: TickStore, ticks: DataFrame) -> None:
    """Version 1 of the volatility state: moments of each month, ends of each symbol's
    months, and the ticks themselves laid out by month for later rebuilds."""
    store.replace("vol_moments", M.month_moments(ticks), version=1)
    store.replace("vol_ends", M.slice_ends(M.with_month_keys(ticks)), version=1)
    store.replace("vol_ticks", _by_month(ticks), version=1, partition_by=("month",))
    moments, ends = store.read("vol_moments", M.MONTH_MOMENTS), store.read("vol_ends", M.ENDS)
    store.replace("volatility", M.volatility_from_slices(moments, ends), version=1)


def apply_volatility_batch(store: TickStore, batch: DataFrame, version: int) -> None:
    """Fold a batch of ticks into the volatility state as ``version``.

    Only the months the batch touches are rebuilt: their stored ticks are read,
    merged with the batch, and their moments and ends replaced.  Crossing
    variations and the pooled result are then recomputed from these small tables.
    """
    ticks = batch.select(*TICK_COLUMNS)
    if store.current_version("vol_ends") < version:
        months = [r[0] for r in ticks.select(M.month_slice()).distinct().collect()]
        stored = store.read("vol_ticks", VOL_TICKS).where(_among("month", months))
        rebuilt = stored.select(*TICK_COLUMNS).unionByName(ticks)
        moments = store.read("vol_moments", M.MONTH_MOMENTS).where(~_among("slice", months))
        ends = store.read("vol_ends", M.ENDS).where(~_among("slice", months))
        store.replace("vol_moments", moments.unionByName(M.month_moments(rebuilt)), version=version)
        store.replace("vol_ends", ends.unionByName(M.slice_ends(M.with_month_keys(rebuilt))), version=version)
    store.append("vol_ticks", _by_month(ticks), _batch_name(version), partition_by=("month",))
    result = M.volatility_from_slices(store.read("vol_moments", M.MONTH_MOMENTS), store.read("vol_ends", M.ENDS))
    store.replace("volatility", result, version=version)


def incremental_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    store = history_store(spark, data_dir, "incremental-volatility")

    def initial():
        build_volatility_state(store, store.read("history", TICKS))

    def apply(batch: DataFrame, version: int):
        apply_volatility_batch(store, batch, version)

    apply_once(store, "volatility", new_accepted_ticks(spark, data_dir), initial, apply)
    return store.read("volatility")
