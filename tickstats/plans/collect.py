"""Collect the current quote of every symbol in the universe, once or round after round."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.session import fresh_folder
from tickstats.sources.quote_endpoint import POLLED, RESPONSES, fetch_quotes, quote_options
from tickstats.sources.tables import read_fetch_runs, read_markets
from tickstats.store import TickStore
from tickstats.streaming.jobs import poll_quotes


def latest_url_template(fetch_runs: DataFrame) -> str:
    """The endpoint template of the most recent collector run."""
    row = fetch_runs.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).select("url_template").head()
    if row is None:
        raise ValueError("no collector run names an endpoint")
    return row[0]


def collect(store: TickStore, markets: DataFrame, url_template: str, tasks: int = 8) -> DataFrame:
    """Request every universe symbol once, write the responses as one batch of
    the ``responses`` table and return that batch as written."""
    batch = uuid.uuid4().hex
    store.append("responses", fetch_quotes(markets, url_template, tasks), batch)
    return store.read_batch("responses", batch, RESPONSES)


def collect_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TickStore(spark, fresh_folder(spark, "collect"))
    template = latest_url_template(read_fetch_runs(spark, data_dir))
    return collect(store, read_markets(spark, data_dir), template)


def poll_universe(store: TickStore, markets: DataFrame, url_template: str, rounds: int, checkpoint: str) -> DataFrame:
    """Poll the endpoint for every universe symbol until ``rounds`` rounds are stored, and return them as written."""
    poll_quotes(store, quote_options(store.spark, markets, url_template), rounds, checkpoint)
    return store.read("polled_quotes", POLLED)
