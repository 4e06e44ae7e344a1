"""Dashboard views: recent activity, the ranking joined with averages and the
solid/meme splits.

Everything here starts from a top-k of at most ``n`` rows or from one row per
symbol, so the single-partition windows that number the rows stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstats.operators.history import latest_ticks
from tickstats.operators.membership import filter_members, with_membership
from tickstats.schema import MEME, SOLID


def recent_symbol_stats(ticks: DataFrame, n: int = 50) -> DataFrame:
    """Per-symbol statistics over the newest ``n`` ticks.

    ``category`` is that of the symbol's newest row (NULL if that row's is);
    ``last_timestamp`` is its newest time among those rows.
    """
    latest = latest_ticks(ticks, n)
    newest = F.struct("timestamp", "price", "category")
    return latest.groupBy("symbol").agg(
        F.max_by("category", newest).alias("category"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.max("timestamp").alias("last_timestamp"),
    )


def recent_category_mean(stats: DataFrame) -> DataFrame:
    """Mean of per-symbol average prices per category: each symbol weighs the same."""
    return stats.groupBy("category").agg(F.avg("avg_price").alias("avg_price"))


def enrich_ranking(ranking: DataFrame, summary: DataFrame) -> DataFrame:
    """Attach each ranked symbol's average price to its range.

    A left join decides the rows; NULL symbols match each other.  A ranked
    symbol with no summary row gets 0.0, while a matched NULL average stays NULL.
    """
    right = summary.select(
        F.col("symbol").alias("_s"), F.col("avg_price").alias("_avg"), F.lit(True).alias("_matched")
    )
    joined = ranking.join(right, ranking["symbol"].eqNullSafe(right["_s"]), "left")
    avg_price = F.when(F.col("_matched"), F.col("_avg")).otherwise(F.lit(0.0))
    return joined.select(ranking["symbol"], ranking["price_range"], avg_price.alias("avg_price"))


def split_series(enriched: DataFrame, solid: DataFrame) -> DataFrame:
    """Label each row 'solid' or 'meme' by solid-set membership, ignoring the
    stored category; the two series partition the rows."""
    flagged = with_membership(enriched, solid, "_member")
    series = F.when(F.col("_member"), F.lit(SOLID)).otherwise(F.lit(MEME))
    return flagged.withColumn("series", series).drop("_member")


def meme_scatter(stats: DataFrame, solid: DataFrame) -> DataFrame:
    """Recent average price of every symbol outside the solid set (NULL included)."""
    return filter_members(stats, solid, keep=False).select("symbol", "category", "avg_price")


def solid_first(stats: DataFrame, solid: DataFrame) -> DataFrame:
    """Number the recent per-symbol rows: solid-set members first, then the rest;
    within each, most recently seen first, then symbol descending, NULL last."""
    flagged = with_membership(stats, solid, "_member")
    order = Window.orderBy(
        F.col("_member").desc(),
        F.col("last_timestamp").desc_nulls_last(),
        F.col("symbol").desc_nulls_last(),
    )
    return flagged.withColumn("position", F.row_number().over(order)).drop("_member")
