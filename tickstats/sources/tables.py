"""Readers for the stored tables of a tickstats data folder.

A data folder holds one Parquet dataset per table (``tick_history.parquet``,
``markets.parquet``, ...).  Readers select the declared columns so the scan
reads only what the schema names, and later projections prune further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstats import schema as S

TABLE_SCHEMAS = {
    "tick_history": S.TICKS,
    "markets": S.MARKETS,
    "fetch_runs": S.FETCH_RUNS,
    "quote_responses": S.QUOTE_RESPONSES,
    "snapshot_rows": S.SNAPSHOT_TEXT,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of a data folder with its declared columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    declared = TABLE_SCHEMAS.get(name)
    if declared is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


def read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tick_history")


def read_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "markets")


def read_fetch_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_runs")


def read_quote_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_responses")


def read_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_rows")
