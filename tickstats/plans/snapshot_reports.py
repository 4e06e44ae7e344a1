"""Reports over the text rows of CSV price snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstats.operators import snapshot as SN
from tickstats.sources.tables import read_snapshot_rows

# Snapshot rows typed: the price as a decimal number or NaN, the time as
# ISO-8601 converted to UTC; anything else NULL.
TYPED_SNAPSHOT_CTE = r"""
WITH parts AS (
  SELECT symbol, price AS price_text, "timestamp" AS ts_text,
         regexp_replace(price, '^\s+|\s+$', '', 'g') AS p,
         regexp_full_match("timestamp",
           '([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?') AS ts_ok,
         regexp_extract("timestamp",
           '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$', 1) AS d,
         regexp_extract("timestamp",
           '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$', 2) AS t,
         regexp_extract("timestamp",
           '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$', 4) AS z
  FROM snapshot_rows),
typed AS (
  SELECT symbol, price_text, ts_text,
         CASE WHEN p = 'NaN' THEN CAST('NaN' AS DOUBLE)
              WHEN regexp_full_match(p, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(p AS DOUBLE)
         END AS price,
         CASE WHEN coalesce(ts_ok, false) THEN
           TRY_CAST(d || ' ' || t AS TIMESTAMP)
           - to_seconds(CASE WHEN z IN ('', 'Z') THEN 0
                 ELSE (CASE WHEN z[1] = '-' THEN -1 ELSE 1 END)
                      * (CAST(z[2:3] AS INTEGER) * 3600
                         + coalesce(TRY_CAST(nullif(replace(z[4:], ':', ''), '') AS INTEGER), 0) * 60) END)
         END AS "timestamp",
         coalesce(ts_ok, false) AND z <> '' AS has_offset
  FROM parts)
"""

TYPED_SNAPSHOT_SQL = TYPED_SNAPSHOT_CTE + """
SELECT symbol, price, "timestamp" FROM typed
"""

LATEST_SNAPSHOT_TICKS_SQL = TYPED_SNAPSHOT_CTE + """
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC NULLS LAST, symbol DESC NULLS LAST,
                               price DESC NULLS LAST) AS INTEGER) AS position,
       symbol, price, "timestamp"
FROM (SELECT * FROM typed ORDER BY "timestamp" DESC NULLS LAST, symbol DESC NULLS LAST,
                                   price DESC NULLS LAST LIMIT 50)
"""

SNAPSHOT_LATEST_PER_SYMBOL_SQL = TYPED_SNAPSHOT_CTE + """
SELECT symbol,
       first(price ORDER BY "timestamp" DESC, price DESC NULLS LAST) AS price,
       max("timestamp") AS "timestamp"
FROM typed WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY symbol
"""

SNAPSHOT_QUALITY_REPORT_SQL = TYPED_SNAPSHOT_CTE + """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE symbol = 'symbol' AND price_text = 'price' AND ts_text = 'timestamp') AS header_rows,
       count(*) FILTER (WHERE symbol IS NULL) AS null_symbol,
       count(*) FILTER (WHERE price_text IS NULL) AS null_price,
       count(*) FILTER (WHERE ts_text IS NULL) AS null_timestamp,
       count(*) FILTER (WHERE price_text IS NOT NULL AND price IS NULL) AS bad_price,
       count(*) FILTER (WHERE ts_text IS NOT NULL AND "timestamp" IS NULL) AS bad_timestamp,
       count(*) FILTER (WHERE isnan(price)) AS nan_price,
       count(*) FILTER (WHERE "timestamp" IS NOT NULL AND has_offset) AS offset_timestamp
FROM typed
"""


def typed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return SN.type_snapshot(read_snapshot_rows(spark, data_dir))


def latest_snapshot_ticks(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    return SN.latest_snapshot_ticks(typed_snapshot(spark, data_dir), n)


def snapshot_latest_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return SN.snapshot_latest_per_symbol(typed_snapshot(spark, data_dir))


def snapshot_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return SN.snapshot_quality_report(read_snapshot_rows(spark, data_dir))
