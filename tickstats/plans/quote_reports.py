"""Reports over collector runs and their raw quote responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstats.operators import quotes as QT
from tickstats.sources.tables import read_fetch_runs, read_quote_responses

# Responses once per id, with the reason each bad one fails (NULL when good)
# and, for good ones, the payload's symbol and price.
CHECKED_RESPONSES_CTE = r"""
WITH r AS (SELECT * FROM quote_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1),
c AS (
  SELECT *,
    CASE WHEN payload IS NULL THEN 'null_payload'
         WHEN NOT coalesce(json_valid(payload), false) THEN 'not_json'
         WHEN json_type(payload) <> 'OBJECT' THEN 'not_json'
         WHEN json_exists(payload, '$.code') THEN 'error_object'
         WHEN coalesce(json_type(payload, '$.symbol'), '') <> 'VARCHAR' THEN 'missing_symbol'
         WHEN length(json_extract_string(payload, '$.symbol')) = 0 THEN 'missing_symbol'
         WHEN json_type(payload, '$.price') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN NULL
         WHEN json_type(payload, '$.price') = 'VARCHAR'
              AND regexp_full_match(regexp_replace(json_extract_string(payload, '$.price'), '^\s+|\s+$', '', 'g'),
                                    '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL
         ELSE 'bad_price' END AS reason
  FROM r),
g AS (
  SELECT c.*, json_extract_string(payload, '$.symbol') AS symbol,
         CAST(regexp_replace(json_extract_string(payload, '$.price'), '^\s+|\s+$', '', 'g') AS DOUBLE) AS price
  FROM c WHERE reason IS NULL)
"""

PARSE_QUOTES_SQL = CHECKED_RESPONSES_CTE + """
SELECT response_id, run_id, symbol, price, fetched_at AS "timestamp" FROM g
"""

SYMBOL_MISMATCH_RESPONSES_SQL = CHECKED_RESPONSES_CTE + """
SELECT response_id, run_id, requested_symbol, symbol, lower(symbol) = lower(requested_symbol) AS case_only
FROM g WHERE symbol <> requested_symbol
"""

RUN_INGEST_AUDIT_SQL = CHECKED_RESPONSES_CTE + """
, per_run AS (
  SELECT c.run_id, count(*) AS responses,
         count(*) FILTER (WHERE reason IS NULL) AS good,
         count(*) FILTER (WHERE reason IS NOT NULL) AS bad
  FROM c GROUP BY c.run_id),
rows_per_run AS (SELECT run_id, count(*) AS n FROM quote_responses GROUP BY run_id)
SELECT f.run_id, f.requested,
       coalesce(p.responses, 0) AS responses,
       coalesce(w.n, 0) - coalesce(p.responses, 0) AS duplicate_deliveries,
       coalesce(p.good, 0) AS good, coalesce(p.bad, 0) AS bad,
       CASE WHEN f.finished_at IS NULL THEN 'incomplete'
            WHEN coalesce(p.bad, 0) > 0 THEN 'rejected' ELSE 'accepted' END AS status
FROM fetch_runs f LEFT JOIN per_run p ON f.run_id = p.run_id LEFT JOIN rows_per_run w ON f.run_id = w.run_id
"""

INCOMPLETE_RUNS_SQL = """
WITH received AS (
  SELECT run_id, count(DISTINCT requested_symbol) AS received FROM quote_responses GROUP BY run_id)
SELECT f.run_id, f.started_at, f.requested, coalesce(r.received, 0) AS received,
       f.finished_at IS NULL AS stopped
FROM fetch_runs f LEFT JOIN received r ON f.run_id = r.run_id
WHERE f.finished_at IS NULL OR coalesce(r.received, 0) < f.requested
"""


def parse_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return QT.parse_quotes(read_quote_responses(spark, data_dir))


def symbol_mismatch_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return QT.symbol_mismatches(read_quote_responses(spark, data_dir))


def run_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return QT.run_audit(read_fetch_runs(spark, data_dir), read_quote_responses(spark, data_dir))


def incomplete_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return QT.incomplete_runs(read_fetch_runs(spark, data_dir), read_quote_responses(spark, data_dir))
