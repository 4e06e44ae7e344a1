"""Labelled rows and the split between learning and testing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of all ids that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def learning_labels(labels: DataFrame, target: str) -> DataFrame:
    """``doc_id, label`` (0 or 1) of the labelled rows that models may learn from."""
    return labels.where(~held_out() & F.col(target).isNotNull()).select(
        "doc_id", (F.col(target) == 1).cast("int").alias("label")
    )
