"""Display-ready dashboard views over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstats.operators import display as DV
from tickstats.operators import history as H
from tickstats.operators import recent as R
from tickstats.operators import snapshot as SN
from tickstats.operators.membership import solid_set
from tickstats.plans.history_reports import LATEST_STATS_CTE, VARIATIONS_CTE
from tickstats.plans.snapshot_reports import TYPED_SNAPSHOT_CTE
from tickstats.session import use_utc
from tickstats.sources.tables import read_markets, read_snapshot_rows, read_ticks

# Numbers as text: rounded to 12 decimals, then half away from zero to k.
FORMAT_SYMBOL_TABLE_SQL = LATEST_STATS_CTE + """
SELECT s.symbol, s.category,
       CAST(round(TRY_CAST(s.avg_price AS DECIMAL(38,12)), 5) AS VARCHAR) AS avg_price,
       CAST(round(TRY_CAST(s.min_price AS DECIMAL(38,12)), 5) AS VARCHAR) AS min_price,
       CAST(round(TRY_CAST(s.max_price AS DECIMAL(38,12)), 5) AS VARCHAR) AS max_price,
       CAST(row_number() OVER (ORDER BY (m.symbol IS NOT NULL) DESC, s.last_timestamp DESC NULLS LAST,
                               s.symbol DESC NULLS LAST) AS INTEGER) AS position
FROM stats s LEFT JOIN solid m ON s.symbol = m.symbol
"""

FORMAT_RANKING_LABELS_SQL = """
SELECT symbol, CAST(round(TRY_CAST(price_range AS DECIMAL(38,12)), 6) AS VARCHAR) || ' $' AS label,
       CAST(row_number() OVER (ORDER BY price_range DESC NULLS LAST, symbol ASC NULLS LAST) AS INTEGER) AS position
FROM (SELECT symbol, max(price) - min(price) AS price_range
      FROM tick_history GROUP BY symbol HAVING max(price) - min(price) > 0)
"""

FORMAT_VOLATILITY_LABELS_SQL = VARIATIONS_CTE + """
SELECT category, CAST(round(TRY_CAST(stddev_samp(variation) AS DECIMAL(38,12)), 8) AS VARCHAR) AS label
FROM v GROUP BY category HAVING count(variation) >= 2
"""

FORMAT_CATEGORY_CARDS_SQL = """
SELECT upper(category) AS title,
       '$' || CAST(round(TRY_CAST(avg(price) AS DECIMAL(38,12)), 5) AS VARCHAR) AS avg_price,
       '$' || CAST(round(TRY_CAST(min(price) AS DECIMAL(38,12)), 5) AS VARCHAR) AS min_price,
       '$' || CAST(round(TRY_CAST(max(price) AS DECIMAL(38,12)), 5) AS VARCHAR) AS max_price
FROM tick_history GROUP BY category
"""

FORMAT_SNAPSHOT_TABLE_SQL = TYPED_SNAPSHOT_CTE + """
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC NULLS LAST, symbol DESC NULLS LAST,
                               price DESC NULLS LAST) AS INTEGER) AS position,
       symbol,
       '$' || CAST(round(TRY_CAST(price AS DECIMAL(38,12)), 5) AS VARCHAR) AS price,
       strftime("timestamp", '%Y-%m-%d %H:%M:%S') AS time
FROM (SELECT * FROM typed ORDER BY "timestamp" DESC NULLS LAST, symbol DESC NULLS LAST,
                                   price DESC NULLS LAST LIMIT 50)
"""


def format_symbol_table(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    stats = R.recent_symbol_stats(read_ticks(spark, data_dir), n)
    return DV.symbol_table(R.solid_first(stats, solid_set(read_markets(spark, data_dir))))


def format_ranking_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return DV.ranking_labels(H.price_range_ranking(read_ticks(spark, data_dir)))


def format_volatility_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return DV.volatility_labels(H.volatility(read_ticks(spark, data_dir)))


def format_category_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return DV.category_cards(H.category_summary(read_ticks(spark, data_dir)))


def format_snapshot_table(
    spark: SparkSession, data_dir: str, zone: str = "UTC", pattern: str = "yyyy-MM-dd HH:mm:ss", n: int = 50
) -> DataFrame:
    use_utc(spark)
    latest = SN.latest_snapshot_ticks(SN.type_snapshot(read_snapshot_rows(spark, data_dir)), n)
    return DV.snapshot_table(latest, zone, pattern)
