"""Jobs that publish data: the CSV snapshot, the typed snapshot table, the
quarantine tables, the JSON exports the dashboard reads and the dashboard's
eight panel data sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.functions.typing import price_from_text, timestamp_from_text
from tickstats.operators import history as H
from tickstats.operators import quotes as QT
from tickstats.operators import recent as R
from tickstats.operators import snapshot as SN
from tickstats.operators.membership import solid_set
from tickstats.plans.ingest import history_store, rebuild_reports
from tickstats.plans.quote_reports import CHECKED_RESPONSES_CTE
from tickstats.plans.snapshot_reports import TYPED_SNAPSHOT_CTE
from tickstats.schema import SNAPSHOT, TICKS
from tickstats.session import fresh_folder, use_utc
from tickstats.sources.files import MICROS_FORMAT, read_snapshot_csv
from tickstats.sources.files import write_snapshot_csv as write_csv
from tickstats.sources.tables import (
    read_fetch_runs,
    read_markets,
    read_quote_responses,
    read_snapshot_rows,
    read_ticks,
)
from tickstats.store import TickStore

# ---------------------------------------------------------------- SQL statements

QUARANTINE_BAD_PAYLOADS_SQL = CHECKED_RESPONSES_CTE + """
SELECT response_id, run_id, requested_symbol, payload, reason FROM c WHERE reason IS NOT NULL
"""

SNAPSHOT_BAD_ROWS_SQL = TYPED_SNAPSHOT_CTE + """
SELECT symbol, price_text AS price, ts_text AS "timestamp",
       CASE WHEN symbol = 'symbol' AND price_text = 'price' AND ts_text = 'timestamp' THEN 'header'
            WHEN symbol IS NULL THEN 'missing_symbol'
            WHEN price_text IS NULL THEN 'missing_price'
            WHEN price IS NULL THEN 'bad_price'
            WHEN ts_text IS NULL THEN 'missing_timestamp'
            ELSE 'bad_timestamp' END AS reason
FROM typed WHERE symbol IS NULL OR price IS NULL OR "timestamp" IS NULL
"""

WRITE_SNAPSHOT_CSV_SQL = CHECKED_RESPONSES_CTE + """
, bad_runs AS (SELECT DISTINCT run_id FROM c WHERE reason IS NOT NULL),
newest AS (
  SELECT run_id FROM fetch_runs
  WHERE finished_at IS NOT NULL AND run_id NOT IN (SELECT run_id FROM bad_runs)
  ORDER BY started_at DESC, run_id DESC LIMIT 1)
SELECT symbol, price, fetched_at AS "timestamp" FROM g WHERE run_id IN (SELECT run_id FROM newest)
"""

# ---------------------------------------------------------------- CSV snapshot


def latest_accepted_run_ticks(fetch_runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Ticks (symbol, price, timestamp) of the accepted run that started last
    (ties: larger run id); empty when no run is accepted."""
    accepted = QT.accepted_runs(fetch_runs, responses).join(fetch_runs, "run_id")
    newest = accepted.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(1).select("run_id")
    # Only the published run's payloads are parsed again.
    return QT.parse_quotes(responses.join(newest, "run_id", "left_semi")).select("symbol", "price", "timestamp")


def typed_csv_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A written CSV snapshot read back and typed."""
    rows = read_snapshot_csv(spark, path)
    return rows.select(
        "symbol",
        price_from_text(F.col("price")).alias("price"),
        timestamp_from_text(F.col("timestamp")).alias("timestamp"),
    )


def publish_snapshot_csv(store: TickStore, ticks: DataFrame) -> DataFrame:
    """Write ``ticks`` as the next version of the headed CSV snapshot and read it back."""
    number = (store.current_version("snapshot_csv") or 0) + 1
    path = f"{store.root}/snapshot_csv/v{number:08d}"
    write_csv(ticks, path)
    return typed_csv_snapshot(store.spark, path)


def write_snapshot_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest accepted run's quotes as the CSV snapshot; return what was written."""
    store = TickStore(spark, fresh_folder(spark, "snapshot-csv"))
    ticks = latest_accepted_run_ticks(read_fetch_runs(spark, data_dir), read_quote_responses(spark, data_dir))
    return publish_snapshot_csv(store, ticks)


# ---------------------------------------------------------------- typed snapshot


def load_snapshot(spark: SparkSession, csv_path: str, store: TickStore) -> DataFrame:
    """Type a headed CSV snapshot, replace the stored snapshot table with it
    (even when empty) and return the stored table read back."""
    typed = SN.type_snapshot(read_snapshot_csv(spark, csv_path))
    store.replace("snapshot", typed)
    return store.read("snapshot", SNAPSHOT)


# ---------------------------------------------------------------- quarantine


def quarantine_bad_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every response that cannot become a tick to a quarantine table; return it."""
    store = TickStore(spark, fresh_folder(spark, "quarantine"))
    store.replace("bad_payloads", QT.quarantine_bad_payloads(read_quote_responses(spark, data_dir)))
    return store.read("bad_payloads")


def snapshot_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshot rows that cannot be fully typed to a quarantine table; return it."""
    store = TickStore(spark, fresh_folder(spark, "snapshot-quarantine"))
    store.replace("bad_snapshot_rows", SN.snapshot_bad_rows(read_snapshot_rows(spark, data_dir)))
    return store.read("bad_snapshot_rows")


# ---------------------------------------------------------------- JSON exports


def dashboard_datasets(ticks: DataFrame, typed_snapshot: DataFrame) -> dict[str, DataFrame]:
    """The six data sets the dashboard reads."""
    return {
        "summary": H.symbol_summary(ticks),
        "ranking": H.price_range_ranking(ticks),
        "category_summary": H.category_summary(ticks),
        "volatility": H.volatility(ticks),
        "prices": H.latest_ticks(ticks),
        "prices_from_hdfs": SN.latest_snapshot_ticks(typed_snapshot),
    }


def export_datasets(store: TickStore, datasets: dict[str, DataFrame]) -> DataFrame:
    """Write each data set as JSON Lines into its own folder (a new version that
    replaces the old one) and return ``(dataset, record)`` rows read back."""
    exported = []
    for name, df in datasets.items():
        store.replace(name, df)
        exported.append(
            store.spark.read.text(store.version_path(name)).select(
                F.lit(name).alias("dataset"), F.col("value").alias("record")
            )
        )
    result = exported[0]
    for frame in exported[1:]:
        result = result.unionByName(frame)
    return result


def export_reports_json(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TickStore(
        spark, fresh_folder(spark, "exports"), fmt="json", options={"timestampNTZFormat": MICROS_FORMAT}
    )
    typed = SN.type_snapshot(read_snapshot_rows(spark, data_dir))
    return export_datasets(store, dashboard_datasets(read_ticks(spark, data_dir), typed))


# ---------------------------------------------------------------- dashboard


def _panel(df: DataFrame, panel: str, key: str, metrics: list[str]) -> DataFrame:
    """One dashboard panel as long rows ``(panel, key, metric, value)``."""
    keyed = df.select(F.col(key).cast("string").alias("key"), *[F.col(m).cast("double").alias(m) for m in metrics])
    long = keyed.unpivot("key", metrics, "metric", "value")
    return long.select(F.lit(panel).alias("panel"), "key", "metric", "value")


def dashboard_panels(store: TickStore, markets: DataFrame, n: int = 50) -> DataFrame:
    """The data behind the eight dashboard panels, from the stored history,
    reports and typed snapshot, stacked as ``(panel, key, metric, value)``."""
    history = store.read("history", TICKS)
    solid = solid_set(markets)
    stats = R.recent_symbol_stats(history, n)
    ranking = store.read("ranking")
    summary = store.read("summary")
    ordered = R.solid_first(stats, solid)
    panels = [
        _panel(ordered, "symbol_table", "symbol", ["position", "avg_price", "min_price", "max_price"]),
        _panel(R.recent_category_mean(stats), "category_bars", "category", ["avg_price"]),
        _panel(ranking, "range_bars", "symbol", ["position", "price_range"]),
        _panel(store.read("volatility"), "volatility_bars", "category", ["volatility"]),
        _panel(store.read("category_summary"), "category_cards", "category", ["avg_price", "min_price", "max_price"]),
        _panel(
            R.split_series(R.enrich_ranking(ranking.drop("position"), summary), solid).withColumn(
                "solid", (F.col("series") == "solid").cast("double")
            ),
            "range_vs_average",
            "symbol",
            ["price_range", "avg_price", "solid"],
        ),
        _panel(R.meme_scatter(stats, solid), "meme_scatter", "symbol", ["avg_price"]),
        _panel(SN.latest_snapshot_ticks(store.read("snapshot", SNAPSHOT), n), "snapshot_table", "position",
               ["price"]),
    ]
    result = panels[0]
    for frame in panels[1:]:
        result = result.unionByName(frame)
    return result


def dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the reports and the typed snapshot in a store holding the data
    folder's history, then build every panel from the stored tables."""
    use_utc(spark)
    store = history_store(spark, data_dir, "dashboard")
    rebuild_reports(store)
    store.replace("snapshot", SN.type_snapshot(read_snapshot_rows(spark, data_dir)))
    return dashboard_panels(store, read_markets(spark, data_dir))
