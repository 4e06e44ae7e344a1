"""Streaming jobs that keep the history reports current as ticks arrive.

Every job checkpoints its progress (and, for aggregations, Spark's state
store) under a checkpoint folder, so a restarted query resumes after the last
committed micro-batch.  Results go to a ``TickStore``; each ``foreachBatch``
sink writes versions numbered by the micro-batch id, so a micro-batch that is
re-run after a failure overwrites its own earlier output instead of adding to
it.  Late rows need no watermark: the summaries are order-free, and
volatility places a late row by its time (see ``tickstats.operators.moments``).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickstats.operators import history as H
from tickstats.operators import quotes as QT
from tickstats.operators import snapshot as SN
from tickstats.operators.alerts import crossings
from tickstats.operators.membership import classify
from tickstats.operators.timeline import active_days, feed_gaps
from tickstats.plans.merges import apply_volatility_batch, build_volatility_state
from tickstats.schema import INGESTED_TICKS, SNAPSHOT, TICK_COLUMNS, TICKS
from tickstats.sources.files import read_snapshot_csv
from tickstats.sources.quote_endpoint import POLLED
from tickstats.store import TickStore


LATEST_TICKS = T.StructType([T.StructField("position", T.IntegerType()), *TICKS.fields])


def run(query: StreamingQuery) -> None:
    """Wait for a query started with an ``availableNow`` trigger; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def _start(
    stream: DataFrame,
    checkpoint: str,
    sink: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    once: bool = True,
) -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _replace_each_batch(store: TickStore, name: str) -> Callable[[DataFrame, int], None]:
    def sink(batch: DataFrame, batch_id: int) -> None:
        store.replace(name, batch, version=batch_id + 1)

    return sink


def symbol_summary_stream(ticks: DataFrame, store: TickStore, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Per-symbol average, minimum and maximum, kept in Spark's state store;
    each micro-batch replaces the stored ``summary`` with the full result."""
    return _start(H.symbol_summary(ticks), checkpoint, _replace_each_batch(store, "summary"), "complete", once)


def category_summary_stream(
    ticks: DataFrame, store: TickStore, checkpoint: str, once: bool = True
) -> StreamingQuery:
    return _start(
        H.category_summary(ticks), checkpoint, _replace_each_batch(store, "category_summary"), "complete", once
    )


def price_range_stream(ticks: DataFrame, store: TickStore, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Per-symbol minimum and maximum in the state store; the stored ranking
    holds the symbols whose range is above zero (a symbol enters once its
    price moves and never leaves)."""
    ranges = ticks.groupBy("symbol").agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        store.replace("ranking", H.ranges_from_summary(batch), version=batch_id + 1)

    return _start(ranges, checkpoint, sink, "complete", once)


def latest_ticks_stream(
    ticks: DataFrame, store: TickStore, checkpoint: str, n: int = 50, once: bool = True
) -> StreamingQuery:
    """The newest ``n`` ticks: each micro-batch merges its rows with the stored
    top ``n`` of the previous micro-batch (a bounded state of ``n`` rows)."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        previous = store.read_version("latest_ticks", batch_id, LATEST_TICKS)
        merged = previous.select(*TICK_COLUMNS).unionByName(batch.select(*TICK_COLUMNS))
        store.replace("latest_ticks", H.latest_ticks(merged, n), version=batch_id + 1)

    return _start(ticks, checkpoint, sink, "append", once)


def volatility_stream(ticks: DataFrame, store: TickStore, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Category volatility from mergeable monthly moments: each
    micro-batch rebuilds only the months it touches, so a late tick takes its
    place by time and arrival order never changes the result."""
    if not store.exists("vol_ends"):
        build_volatility_state(store, store.spark.createDataFrame([], TICKS))

    def sink(batch: DataFrame, batch_id: int) -> None:
        apply_volatility_batch(store, batch, batch_id + 2)

    return _start(ticks, checkpoint, sink, "append", once)


def feed_gaps_stream(ticks: DataFrame, store: TickStore, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Stretches of a day or more in which a symbol sent nothing, however late its ticks arrive.

    The state holds the first and last tick of each symbol and day.  Each
    micro-batch stores them as ``active_days`` and works out ``feed_gaps`` from the stored rows.
    """
    days = active_days(ticks)

    def sink(batch: DataFrame, batch_id: int) -> None:
        store.replace("active_days", batch, version=batch_id + 1)
        stored = store.read_version("active_days", batch_id + 1, days.schema)
        store.replace("feed_gaps", feed_gaps(stored), version=batch_id + 1)

    return _start(days, checkpoint, sink, "complete", once)


def snapshot_load_stream(files: DataFrame, output: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Type landing snapshot CSV files and add them to a Parquet table.

    ``files`` streams their paths.  Each micro-batch reads its files, whatever the
    order of their columns, into a partition of its own; a repeated micro-batch
    overwrites it.
    """
    spark = files.sparkSession
    # The table can be read before the first file lands.
    spark.createDataFrame([], SNAPSHOT).write.mode("overwrite").parquet(f"{output}/batch=start")

    def sink(batch: DataFrame, batch_id: int) -> None:
        paths = [row["path"] for row in batch.collect()]
        if paths:
            typed = SN.type_snapshot(read_snapshot_csv(spark, paths))
            typed.write.mode("overwrite").parquet(f"{output}/batch={batch_id:012d}")

    return _start(files, checkpoint, sink, "append", once)


def read_snapshot_output(spark: SparkSession, output: str) -> DataFrame:
    """Rows that ``snapshot_load_stream`` has written."""
    return spark.read.schema(SNAPSHOT).parquet(output).select(*SNAPSHOT.fieldNames())


# ---------------------------------------------------------------- quote ingestion


def poll_quotes(store: TickStore, options: dict[str, str], rounds: int, checkpoint: str, every: str = "0 seconds") -> None:
    """Ask the quote endpoint for all symbols until ``rounds`` rounds are in the table ``polled_quotes``.

    ``options`` are those of the format ``quotes``.  Each round is a batch of its own.  After a
    stop, the same call goes on with the round that was not finished.
    """
    finished = store.read("polled_quotes", POLLED).agg(F.coalesce(F.max("round"), F.lit(0))).first()[0]
    quotes = store.spark.readStream.format("quotes").options(**options, rounds=rounds, finished=finished).load()

    def sink(batch: DataFrame, batch_id: int) -> None:
        store.append("polled_quotes", batch, f"{batch_id:012d}")

    query = quotes.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(processingTime=every).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()


RUNS_PER_FOLDER = 1_000  # stored responses are found by their run without reading all of them

_SEEN = T.StructType([
    T.StructField("run_id", T.LongType()), *INGESTED_TICKS.fields[:-1], T.StructField("requested_symbol", T.StringType()),
    T.StructField("bad", T.BooleanType()), T.StructField("runs", T.LongType()),
])
_CHANGES = T.StructType([
    T.StructField("run_id", T.LongType()), *INGESTED_TICKS.fields, T.StructField("added", T.IntegerType()), T.StructField("runs", T.LongType()),
])


def ingest_quotes_stream(
    responses: DataFrame, fetch_runs: DataFrame, solid: DataFrame, store: TickStore, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Turn arriving quote responses of accepted runs into classified ticks of ``history``.

    Each micro-batch decides the runs it has responses of.  A finished run is accepted once every symbol it
    requested is answered and no response is bad.  Its new ticks are appended as a batch of their own, so a
    history that is compacted or cleaned meanwhile keeps receiving them.  A bad response that
    comes later withdraws its run.  ``settle_runs`` accepts finished runs that never got all answers.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        name = f"{batch_id:012d}"
        checked = QT.check_payloads(batch).select(
            "run_id", "response_id", "symbol", "price", F.col("fetched_at").alias("timestamp"), "requested_symbol",
            F.col("reason").isNotNull().alias("bad"), F.floor(F.col("run_id") / RUNS_PER_FOLDER).alias("runs"),
        )
        store.append("seen_responses", checked, name, partition_by=("runs",))
        touched = store.read_batch("seen_responses", name, _SEEN).select("run_id", "runs").distinct()
        _decide(store, fetch_runs, solid, touched, name, settle=False)

    return _start(responses, checkpoint, sink, "append", once)


def settle_runs(store: TickStore, fetch_runs: DataFrame, solid: DataFrame) -> None:
    """Decide all runs by the responses so far; call it when no more are expected for them."""
    touched = store.read("seen_responses", _SEEN).select("run_id", "runs").distinct()
    _decide(store, fetch_runs, solid, touched, f"settled-{uuid.uuid4().hex}", settle=True)


def ingested_ticks(store: TickStore) -> DataFrame:
    """The ticks that the stream has added to the history and not withdrawn, one for each response."""
    return _ingested(store.read("ingest_changes", _CHANGES)).select(*INGESTED_TICKS.fieldNames())


def _ingested(changes: DataFrame) -> DataFrame:
    return changes.groupBy("run_id", "runs", *INGESTED_TICKS.fieldNames()).agg(F.sum("added").alias("there")).where("there > 0").drop("there")


def _decide(store: TickStore, fetch_runs: DataFrame, solid: DataFrame, touched: DataFrame, name: str, settle: bool) -> None:
    """Write what the ``touched`` runs add to the history and withdraw from it, then apply it.

    A micro-batch that is run again finds its changes written and only applies what is open.
    """
    if name not in store.batches("ingest_changes"):
        folders = [r["runs"] for r in touched.select("runs").distinct().collect()]
        of_runs = lambda table: table.where(F.col("runs").isin(folders)).join(touched.select("run_id"), "run_id", "left_semi")
        seen = of_runs(store.read("seen_responses", _SEEN)).distinct()
        before = _ingested(of_runs(store.read("ingest_changes", _CHANGES)))
        state = seen.groupBy("run_id").agg(F.max("bad").alias("rejected"), F.size(F.collect_set("requested_symbol")).alias("answered"))
        finished = fetch_runs.where(F.col("finished_at").isNotNull()).select("run_id", "requested")
        complete = F.lit(True) if settle else F.col("answered") >= F.col("requested")
        accepted = state.join(finished, "run_id").where(~F.col("rejected") & complete)
        new = seen.join(accepted, "run_id", "left_semi").join(before, "response_id", "left_anti")
        withdrawn = before.join(state.where("rejected"), "run_id", "left_semi")
        change = lambda ticks, n: ticks.withColumn("added", F.lit(n)).select(*_CHANGES.fieldNames())
        store.append("ingest_changes", change(classify(new, solid), 1).union(change(withdrawn, -1)), name, partition_by=("runs",))
    applied = set(store.batches("applied_changes"))
    for batch in store.batches("ingest_changes"):
        if batch not in applied:
            changes = store.read_batch("ingest_changes", batch, _CHANGES)
            store.append("history", changes.where("added > 0").select(*TICK_COLUMNS), f"quotes-{batch}")
            gone = changes.where("added < 0").select(*TICK_COLUMNS)
            if not gone.isEmpty():
                store.rewrite("history", lambda history, gone=gone: history.exceptAll(gone), TICKS, once=f"withdrawn-{batch}")
            store.append("applied_changes", store.spark.createDataFrame([(batch,)], "batch string"), batch)


# ---------------------------------------------------------------- price alerts

ALERTS = (
    "symbol string, timestamp timestamp_ntz, previous_price double, price double, threshold double, direction string"
)


def price_alerts_stream(
    ticks: DataFrame, thresholds: DataFrame, store: TickStore, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Alert when a symbol's price crosses its threshold as ticks arrive.

    The ticks of symbols with a threshold are kept, and each micro-batch works
    out the alerts of its symbols anew from all of them.  So alerts do not depend on
    how ticks fall into micro-batches, and a late tick corrects them.
    """
    watched = thresholds.select("symbol").distinct()

    def sink(batch: DataFrame, batch_id: int) -> None:
        store.append("watched_ticks", batch.select(*TICK_COLUMNS).join(watched, "symbol", "left_semi"), f"{batch_id:012d}")
        touched = store.read_batch("watched_ticks", f"{batch_id:012d}", TICKS).select("symbol").distinct()
        stored = store.read("watched_ticks", TICKS).join(touched, "symbol", "left_semi")
        others = store.read_version("price_alerts", batch_id, ALERTS).join(touched, "symbol", "left_anti")
        found = crossings(H.price_variation(stored), thresholds)
        store.replace("price_alerts", others.unionByName(found), version=batch_id + 1)

    return _start(ticks, checkpoint, sink, "append", once)
