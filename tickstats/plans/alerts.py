"""Alert jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstats.operators import alerts as AL
from tickstats.session import fresh_folder
from tickstats.sources.tables import read_ticks
from tickstats.store import TickStore
from tickstats.streaming import jobs as J
from tickstats.streaming.sources import stream_table


def volatility_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return AL.volatility_alerts(read_ticks(spark, data_dir))


def price_alerts_from_stream(spark: SparkSession, ticks_path: str, thresholds: DataFrame) -> DataFrame:
    """Run the price-alert stream over the tick files at ``ticks_path`` with
    user ``thresholds`` (symbol, threshold) and return the alerts raised."""
    from tickstats.schema import TICKS

    root = fresh_folder(spark, "price-alerts")
    store = TickStore(spark, root)
    J.run(J.price_alerts_stream(stream_table(spark, ticks_path, TICKS), thresholds, store, f"{root}/_checkpoint"))
    return store.read("price_alerts", J.ALERTS)
