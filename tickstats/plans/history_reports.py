"""Reports over the stored tick history of a data folder.

Each function takes a session and a data folder and returns a lazy DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over tables named
like the data folder's datasets; the test suite runs them on DuckDB and
compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.operators import history as H
from tickstats.operators import quality as Q
from tickstats.operators import recent as R
from tickstats.operators.membership import solid_set
from tickstats.sources.tables import read_markets, read_ticks

# ---------------------------------------------------------------- SQL statements

PRICE_VARIATION_SQL = """
SELECT symbol, price, "timestamp", category, previous_price, price - previous_price AS variation
FROM (
  SELECT *, lag(price) OVER (PARTITION BY symbol
      ORDER BY "timestamp" NULLS FIRST, price NULLS FIRST, category NULLS FIRST) AS previous_price
  FROM tick_history)
"""

SYMBOL_SUMMARY_SQL = """
SELECT symbol, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM tick_history GROUP BY symbol
"""

CATEGORY_SUMMARY_SQL = """
SELECT category, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM tick_history GROUP BY category
"""

PRICE_RANGE_SQL = """
SELECT symbol, max(price) - min(price) AS price_range
FROM tick_history GROUP BY symbol HAVING max(price) - min(price) > 0
"""

PRICE_RANGE_RANKING_SQL = """
SELECT symbol, price_range,
       CAST(row_number() OVER (ORDER BY price_range DESC NULLS LAST, symbol ASC NULLS LAST) AS INTEGER) AS position
FROM (SELECT symbol, max(price) - min(price) AS price_range
      FROM tick_history GROUP BY symbol HAVING max(price) - min(price) > 0)
"""

VARIATIONS_CTE = """
WITH v AS (
  SELECT symbol, price, "timestamp", category,
         price - lag(price) OVER (PARTITION BY symbol
             ORDER BY "timestamp" NULLS FIRST, price NULLS FIRST, category NULLS FIRST) AS variation
  FROM tick_history)
"""

VOLATILITY_SQL = VARIATIONS_CTE + """
SELECT category, stddev_samp(variation) AS volatility
FROM v GROUP BY category HAVING count(variation) >= 2
"""

CATEGORY_RETURN_VOLATILITY_SQL = """
WITH v AS (
  SELECT category, price / nullif(lag(price) OVER (PARTITION BY symbol
             ORDER BY "timestamp" NULLS FIRST, price NULLS FIRST, category NULLS FIRST), 0) - 1 AS change
  FROM tick_history WHERE symbol IS NOT NULL)
SELECT category, stddev_samp(change) AS return_volatility
FROM v GROUP BY category HAVING count(change) >= 2
"""

SYMBOL_VOLATILITY_SQL = VARIATIONS_CTE + """
SELECT symbol, stddev_samp(variation) AS volatility, count(variation) AS variations
FROM v GROUP BY symbol HAVING count(variation) >= 2
"""

SYMBOL_REPORT_SQL = VARIATIONS_CTE + """
SELECT symbol, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
       max(price) - min(price) AS price_range, count(*) AS ticks,
       CASE WHEN count(variation) >= 2 THEN stddev_samp(variation) END AS volatility,
       last(category ORDER BY "timestamp" NULLS FIRST, price NULLS FIRST, category NULLS FIRST) AS last_category
FROM v GROUP BY symbol
"""

CATEGORY_COMPARISON_SQL = VARIATIONS_CTE + """
SELECT category, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
       CASE WHEN count(variation) >= 2 THEN stddev_samp(variation) END AS volatility,
       count(*) AS ticks
FROM v GROUP BY category
"""

LATEST_TICKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC NULLS LAST, symbol DESC NULLS LAST,
           price DESC NULLS LAST, category DESC NULLS LAST) AS INTEGER) AS position,
       symbol, price, "timestamp", category
FROM (SELECT * FROM tick_history
      ORDER BY "timestamp" DESC NULLS LAST, symbol DESC NULLS LAST,
               price DESC NULLS LAST, category DESC NULLS LAST
      LIMIT 50)
"""

LATEST_STATS_CTE = """
WITH latest AS (
  SELECT * FROM tick_history
  ORDER BY "timestamp" DESC NULLS LAST, symbol DESC NULLS LAST,
           price DESC NULLS LAST, category DESC NULLS LAST
  LIMIT 50),
stats AS (
  SELECT symbol,
         first(category ORDER BY "timestamp" DESC NULLS LAST, price DESC NULLS LAST,
                                 category DESC NULLS LAST) AS category,
         avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
         max("timestamp") AS last_timestamp
  FROM latest GROUP BY symbol),
solid AS (SELECT DISTINCT symbol FROM markets WHERE tier = 'solid')
"""

RECENT_SYMBOL_STATS_SQL = LATEST_STATS_CTE + """
SELECT symbol, category, avg_price, min_price, max_price, last_timestamp FROM stats
"""

RECENT_CATEGORY_MEAN_SQL = LATEST_STATS_CTE + """
SELECT category, avg(avg_price) AS avg_price FROM stats GROUP BY category
"""

MEME_SCATTER_SQL = LATEST_STATS_CTE + """
SELECT symbol, category, avg_price FROM stats
WHERE symbol IS NULL OR symbol NOT IN (SELECT symbol FROM solid)
"""

SOLID_FIRST_SYMBOLS_SQL = LATEST_STATS_CTE + """
SELECT s.symbol, s.category, s.avg_price, s.min_price, s.max_price, s.last_timestamp,
       CAST(row_number() OVER (ORDER BY (m.symbol IS NOT NULL) DESC, s.last_timestamp DESC NULLS LAST,
                               s.symbol DESC NULLS LAST) AS INTEGER) AS position
FROM stats s LEFT JOIN solid m ON s.symbol = m.symbol
"""

ENRICH_CTE = """
WITH summary AS (
  SELECT symbol, avg(price) AS avg_price, max(price) - min(price) AS price_range
  FROM tick_history GROUP BY symbol),
ranking AS (SELECT symbol, price_range FROM summary WHERE price_range > 0),
enriched AS (
  SELECT r.symbol, r.price_range, CASE WHEN s.matched THEN s.avg_price ELSE 0 END AS avg_price
  FROM ranking r
  LEFT JOIN (SELECT symbol, avg_price, TRUE AS matched FROM summary) s
    ON r.symbol IS NOT DISTINCT FROM s.symbol)
"""

ENRICH_RANKING_SQL = ENRICH_CTE + "SELECT symbol, price_range, avg_price FROM enriched"

RANGE_VS_AVERAGE_SCATTER_SQL = ENRICH_CTE + """
SELECT symbol, price_range, avg_price,
       CASE WHEN symbol IN (SELECT symbol FROM markets WHERE tier = 'solid') THEN 'solid' ELSE 'meme' END AS series
FROM enriched
"""

LATEST_PRICE_PER_SYMBOL_SQL = """
SELECT symbol,
       last(price ORDER BY "timestamp" NULLS FIRST, price NULLS FIRST, category NULLS FIRST) AS price,
       last("timestamp" ORDER BY "timestamp" NULLS FIRST, price NULLS FIRST, category NULLS FIRST) AS "timestamp",
       last(category ORDER BY "timestamp" NULLS FIRST, price NULLS FIRST, category NULLS FIRST) AS category
FROM tick_history WHERE price IS NOT NULL AND NOT isnan(price)
GROUP BY symbol
"""

SYMBOL_ACTIVITY_SQL = """
SELECT symbol, count(*) AS ticks,
       count(*) FILTER (WHERE price IS NOT NULL AND NOT isnan(price)) AS priced_ticks,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       count(DISTINCT CAST("timestamp" AS DATE)) AS active_days
FROM tick_history GROUP BY symbol
"""

APPROX_DISTINCT_SYMBOLS_SQL = """
SELECT CAST("timestamp" AS DATE) AS day, category, count(DISTINCT symbol) AS symbols
FROM tick_history WHERE symbol IS NOT NULL GROUP BY 1, 2
"""

DUPLICATE_TICKS_SQL = """
SELECT symbol, price, "timestamp", category, count(*) AS copies
FROM tick_history GROUP BY symbol, price, "timestamp", category HAVING count(*) >= 2
"""

CONFLICTING_TICKS_SQL = """
SELECT symbol, "timestamp", count(DISTINCT price) AS distinct_prices,
       min(price) AS min_price, max(price) AS max_price, count(*) AS rows
FROM tick_history GROUP BY symbol, "timestamp" HAVING count(DISTINCT price) >= 2
"""

HISTORY_QUALITY_REPORT_SQL = """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE t.symbol IS NULL) AS null_symbol,
       count(*) FILTER (WHERE t.symbol IS NOT NULL AND t.symbol NOT IN (SELECT symbol FROM markets)) AS unknown_symbol,
       count(*) FILTER (WHERE price IS NULL) AS null_price,
       count(*) FILTER (WHERE isnan(price)) AS nan_price,
       count(*) FILTER (WHERE price <= 0) AS nonpositive_price,
       count(*) FILTER (WHERE category IS NULL) AS null_category,
       count(*) FILTER (WHERE category IS NOT NULL AND category NOT IN ('solid', 'meme')) AS other_category,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tick_history)) AS duplicate_rows,
       (SELECT count(*) FROM (SELECT symbol, "timestamp" FROM tick_history GROUP BY 1, 2
                              HAVING count(DISTINCT price) >= 2)) AS conflicting_keys
FROM tick_history t
"""

UNKNOWN_SYMBOLS_SQL = """
SELECT t.symbol, count(*) AS ticks, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       (SELECT min(m.symbol) FROM markets m
        WHERE m.symbol = upper(regexp_replace(t.symbol, '^\\s+|\\s+$', '', 'g'))) AS close_match
FROM tick_history t
WHERE t.symbol IS NOT NULL AND t.symbol NOT IN (SELECT symbol FROM markets)
GROUP BY t.symbol
"""

CATEGORY_DRIFT_SQL = """
SELECT t.symbol, m.tier, count(*) AS mismatched_ticks,
       min(t."timestamp") AS first_mismatch, max(t."timestamp") AS last_mismatch
FROM tick_history t JOIN markets m ON t.symbol = m.symbol
WHERE t.category IS NOT NULL AND t.category <> m.tier
GROUP BY t.symbol, m.tier
"""

SYMBOL_DAILY_CANDLES_SQL = """
SELECT symbol, CAST("timestamp" AS DATE) AS day,
       first(price ORDER BY "timestamp", price, category NULLS FIRST) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY "timestamp", price, category NULLS FIRST) AS close_price,
       count(*) AS ticks
FROM tick_history WHERE price IS NOT NULL AND NOT isnan(price)
GROUP BY 1, 2
"""

CATEGORY_DAILY_VOLATILITY_SQL = VARIATIONS_CTE + """
SELECT category, CAST("timestamp" AS DATE) AS day, stddev_samp(variation) AS volatility,
       count(variation) AS variations
FROM v GROUP BY 1, 2 HAVING count(variation) >= 2
"""

# ---------------------------------------------------------------- jobs


def price_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.price_variation(read_ticks(spark, data_dir))


def symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.symbol_summary(read_ticks(spark, data_dir))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.category_summary(read_ticks(spark, data_dir))


def price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.price_range(read_ticks(spark, data_dir))


def price_range_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.price_range_ranking(read_ticks(spark, data_dir))


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.volatility(read_ticks(spark, data_dir))


def symbol_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.symbol_volatility(read_ticks(spark, data_dir))


def symbol_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.symbol_report(read_ticks(spark, data_dir))


def category_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.category_comparison(read_ticks(spark, data_dir))


def latest_ticks(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    return H.latest_ticks(read_ticks(spark, data_dir), n)


def recent_symbol_stats(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    return R.recent_symbol_stats(read_ticks(spark, data_dir), n)


def recent_category_mean(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    return R.recent_category_mean(R.recent_symbol_stats(read_ticks(spark, data_dir), n))


def meme_scatter(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    stats = R.recent_symbol_stats(read_ticks(spark, data_dir), n)
    return R.meme_scatter(stats, solid_set(read_markets(spark, data_dir)))


def solid_first_symbols(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    stats = R.recent_symbol_stats(read_ticks(spark, data_dir), n)
    return R.solid_first(stats, solid_set(read_markets(spark, data_dir)))


def enrich_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking and summary built from one history share one per-symbol
    aggregate, and every ranked symbol has its own summary row, so the join
    reduces to one pass.  ``operators.recent.enrich_ranking`` joins stored
    tables that may come from different histories."""
    summary = H.symbol_summary(read_ticks(spark, data_dir))
    price_range = F.col("max_price") - F.col("min_price")
    return summary.where(price_range > 0).select("symbol", price_range.alias("price_range"), "avg_price")


def range_vs_average_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = enrich_ranking(spark, data_dir)
    return R.split_series(enriched, solid_set(read_markets(spark, data_dir)))


def latest_price_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.latest_price_per_symbol(read_ticks(spark, data_dir))


def symbol_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.symbol_activity(read_ticks(spark, data_dir))


def approx_distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.distinct_symbols_per_day(read_ticks(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.price_quantiles(read_ticks(spark, data_dir))


def duplicate_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_ticks(read_ticks(spark, data_dir))


def conflicting_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.conflicting_ticks(read_ticks(spark, data_dir))


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.history_quality_report(read_ticks(spark, data_dir), read_markets(spark, data_dir))


def unknown_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.unknown_symbols(read_ticks(spark, data_dir), read_markets(spark, data_dir))


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.category_drift(read_ticks(spark, data_dir), read_markets(spark, data_dir))


def symbol_daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.daily_candles(read_ticks(spark, data_dir))


def category_return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.return_volatility(read_ticks(spark, data_dir))


def category_daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility of each stored category per UTC day (days with at least two
    variations): the series the volatility alerts compare against."""
    from tickstats.operators.alerts import daily_volatility

    daily = daily_volatility(H.price_variation(read_ticks(spark, data_dir)), "category", min_variations=2)
    return daily.select(F.col("key").alias("category"), "day", "volatility", "variations")
