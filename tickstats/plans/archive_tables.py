"""The stored archive of old ticks.

Every archiving run writes its part of the archive first and then takes the ticks out of the history.  A part counts
from the moment the history is without its ticks, so no reader finds a tick in both or in neither.
"""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstats.operators.archive import Archive, archived
from tickstats.operators.moments import ENDS, MOMENTS
from tickstats.schema import TICKS
from tickstats.store import TickStore

_BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("hour", T.TimestampNTZType()),
    T.StructField("ticks", T.LongType()),
    T.StructField("priced_ticks", T.LongType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("min_price", T.DoubleType()),
    T.StructField("max_price", T.DoubleType()),
])
_PARTS = {"archived_bars": _BARS, "archived_moments": MOMENTS, "archived_ends": ENDS}


def read_archive(store: TickStore) -> Archive | None:
    """All archived ticks, or None when nothing was archived yet."""
    runs = sorted(x for x in store.changes_made("history") if x.startswith("archive-"))
    if not runs:
        return None
    part = lambda name, schema: store.read(name, T.StructType([*schema.fields, T.StructField("run", T.StringType())]))
    return Archive(*[part(name, schema).where(F.col("run").isin(runs)).drop("run") for name, schema in _PARTS.items()])


def move_to_archive(store: TickStore, run: str, days: int) -> None:
    """Archive the ticks before the day that lies ``days`` before the newest tick's; ``run`` names this attempt."""

    def without_old(history):
        newest = history.agg(F.max("timestamp")).first()[0]
        cut = F.date_sub(F.to_date(F.lit(newest)), days).cast("timestamp_ntz")
        for name, rows in zip(_PARTS, archived(history.where(F.col("timestamp") < cut))):
            store.append(name, rows.withColumn("run", F.lit(f"archive-{run}")), run)
        return history.where(F.col("timestamp") >= cut)

    store.rewrite("history", without_old, TICKS, once=f"archive-{run}")
