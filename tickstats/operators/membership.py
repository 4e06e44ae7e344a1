"""The solid set: classification of ticks and membership filters.

The solid set is the symbols of the universe whose tier is 'solid'.  Members
match on exact, case-sensitive symbol text; NULL is never a member.  The set
is small: a fraction of the universe, which does not grow with tick volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.schema import MEME, SOLID


def solid_set(markets: DataFrame) -> DataFrame:
    """The solid symbols of the universe (rows with tier 'solid')."""
    return markets.where(F.col("tier") == SOLID).select("symbol")


def _members(solid: DataFrame, *columns) -> DataFrame:
    """The distinct solid set; Spark broadcasts it by its size in bytes."""
    return solid.select(*columns).distinct()


def _flag(df: DataFrame, solid: DataFrame, flag: str) -> DataFrame:
    members = _members(solid, F.col("symbol").alias("_solid_symbol"), F.lit(True).alias(flag))
    joined = df.join(members, df["symbol"] == members["_solid_symbol"], "left").drop("_solid_symbol")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def classify(ticks: DataFrame, solid: DataFrame) -> DataFrame:
    """Set ``category`` to 'solid' for members of the solid set, else 'meme'
    (NULL, padded, lower-case and unknown symbols are 'meme')."""
    flagged = _flag(ticks.drop("category") if "category" in ticks.columns else ticks, solid, "_solid")
    category = F.when(F.col("_solid"), F.lit(SOLID)).otherwise(F.lit(MEME))
    return flagged.withColumn("category", category).drop("_solid")


def with_membership(df: DataFrame, solid: DataFrame, name: str = "is_solid") -> DataFrame:
    """Add a boolean ``name`` column: true for solid-set members."""
    return _flag(df, solid, name)


def filter_members(df: DataFrame, solid: DataFrame, keep: bool = True) -> DataFrame:
    """Rows whose symbol is (``keep=True``) or is not (``keep=False``) in the
    solid set; NULL symbols fall on the non-member side."""
    members = _members(solid, "symbol")
    return df.join(members, "symbol", "left_semi" if keep else "left_anti")
