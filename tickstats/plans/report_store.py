"""Publish the history reports to any store that Spark can write and read.

A store is a format name with options, as for ``DataFrame.write``: file folders, a
database over JDBC, a document store, or a source of one's own.  Each report has a target, the options
that name its place in the store, such as ``{"path": ...}``, ``{"dbtable": ...}`` or ``{"collection": ...}``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstats.operators import history as H
from tickstats.plans import history_reports as HR
from tickstats.session import fresh_folder
from tickstats.sources.tables import read_ticks

_PRICES = ("avg_price", "min_price", "max_price")
# Each report's name column and measures.
REPORTS = {
    "summary": ("symbol", _PRICES),
    "ranking": ("symbol", ("price_range",)),
    "category_summary": ("category", _PRICES),
    "volatility": ("category", ("volatility",)),
}
MEASURES = (*_PRICES, "price_range", "volatility")

PUBLISH_REPORTS_SQL = f"""
SELECT 'summary' AS report, symbol AS name, avg_price, min_price, max_price, NULL::DOUBLE AS price_range, NULL::DOUBLE AS volatility
FROM ({HR.SYMBOL_SUMMARY_SQL})
UNION ALL SELECT 'ranking', symbol, NULL, NULL, NULL, price_range, NULL FROM ({HR.PRICE_RANGE_SQL})
UNION ALL SELECT 'category_summary', category, avg_price, min_price, max_price, NULL, NULL FROM ({HR.CATEGORY_SUMMARY_SQL})
UNION ALL SELECT 'volatility', category, NULL, NULL, NULL, NULL, volatility FROM ({HR.VOLATILITY_SQL})
"""


@dataclass
class ReportStore:
    """Tables in a store named by ``format`` and ``options``; ``targets`` holds each table's own options."""

    spark: SparkSession
    format: str
    targets: Mapping[str, Mapping[str, str]]
    options: Mapping[str, str] = field(default_factory=dict)

    def replace(self, name: str, df: DataFrame) -> None:
        """Write ``df`` in place of the old table, also when it has no rows."""
        df.write.format(self.format).options(**self.options, **self.targets[name]).mode("overwrite").save()

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """The table with the columns of ``schema``.

        Some stores keep no column that is NULL in all rows, and some fold names to upper case, so
        columns are found by name in any case and are NULL where the store has none.
        """
        stored = self.spark.read.format(self.format).options(**self.options, **self.targets[name]).load()
        there = {c.lower(): stored[f"`{c}`"] for c in stored.columns}
        return stored.select(*[there.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])


def _schema(report: str) -> T.StructType:
    name, measures = REPORTS[report]
    return T.StructType([T.StructField(name, T.StringType()), *[T.StructField(m, T.DoubleType()) for m in measures]])


def publish(store: ReportStore, ticks: DataFrame) -> DataFrame:
    """Replace the four reports in ``store`` and return them as read back: ``report, name`` and all measures."""
    summary, comparison = H.symbol_summary(ticks), H.category_comparison(ticks)
    # One row for each symbol and category; two reports come from each.
    summary, comparison = summary.cache(), comparison.cache()
    tables = {
        "summary": summary,
        "ranking": H.ranges_from_summary(summary),
        "category_summary": comparison,
        "volatility": comparison.where("volatility IS NOT NULL"),
    }
    for report, table in tables.items():
        store.replace(report, table.select(*_schema(report).fieldNames()))
    summary.unpersist()
    comparison.unpersist()
    return read_reports(store)


def read_reports(store: ReportStore) -> DataFrame:
    """All four reports of ``store`` in one table."""
    parts = []
    for report, (name, measures) in REPORTS.items():
        values = [F.col(m) if m in measures else F.lit(None).cast("double").alias(m) for m in MEASURES]
        parts.append(store.read(report, _schema(report)).select(F.lit(report).alias("report"), F.col(name).alias("name"), *values))
    return reduce(DataFrame.unionByName, parts)


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    format: str = "parquet",
    targets: Mapping[str, Mapping[str, str]] | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish the reports of a data folder's history, by default as new Parquet folders."""
    if targets is None:
        root = fresh_folder(spark, "published")
        targets = {report: {"path": f"{root}/{report}"} for report in REPORTS}
    return publish(ReportStore(spark, format, targets, options or {}), read_ticks(spark, data_dir))
