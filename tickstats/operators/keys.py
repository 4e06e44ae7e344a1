"""Grouping keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def symbol_key(symbol: Column | str = "symbol") -> Column:
    """A never-NULL key that keeps every symbol text apart and makes NULL one group.

    Joining on it is a plain equi-join, so a frame already hash-partitioned on
    the key is not shuffled again (a null-safe ``<=>`` join key would be).
    """
    col = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.when(col.isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), col))

