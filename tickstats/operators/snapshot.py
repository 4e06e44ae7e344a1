"""CSV price snapshots: typing, quarantine, quality counts and latest prices.

Snapshot rows arrive as text (``symbol, price, timestamp``).  Typing keeps
every row: the symbol is unchanged, a price that is not a decimal number (or
``NaN``) becomes NULL, and a time that is not ISO-8601 becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.functions import typing as TY
from tickstats.operators.history import latest_ticks

HEADER = ("symbol", "price", "timestamp")


def type_snapshot(rows: DataFrame) -> DataFrame:
    """Typed snapshot rows, one per input row (header lines and repeats stay)."""
    return rows.select(
        F.col("symbol"),
        TY.price_from_text(F.col("price")).alias("price"),
        TY.timestamp_from_text(F.col("timestamp")).alias("timestamp"),
    )


def normalize_ticks(df: DataFrame) -> DataFrame:
    """Coerce ``price`` to DOUBLE and ``timestamp`` to a UTC TIMESTAMP_NTZ,
    whatever their input types; other columns pass through.

    Text is typed by the snapshot rules (decimal number or NaN; ISO-8601 with
    an optional offset), anything else is cast; values that do not type
    become NULL rather than failing the job.
    """
    types = dict(df.dtypes)
    price = F.col("price")
    ts = F.col("timestamp")
    typed_price = TY.price_from_text(price) if types.get("price") == "string" else price.try_cast("double")
    typed_ts = TY.timestamp_from_text(ts) if types.get("timestamp") == "string" else ts.try_cast("timestamp_ntz")
    return df.withColumns({"price": typed_price, "timestamp": typed_ts})


def _is_header() -> F.Column:
    return (
        (F.col("symbol") == HEADER[0]) & (F.col("price") == HEADER[1]) & (F.col("timestamp") == HEADER[2])
    )


def snapshot_bad_rows(rows: DataFrame) -> DataFrame:
    """Rows that cannot be fully typed, with the first reason that applies."""
    price = TY.price_from_text(F.col("price"))
    ts = TY.timestamp_from_text(F.col("timestamp"))
    reason = (
        F.when(_is_header(), F.lit("header"))
        .when(F.col("symbol").isNull(), F.lit("missing_symbol"))
        .when(F.col("price").isNull(), F.lit("missing_price"))
        .when(price.isNull(), F.lit("bad_price"))
        .when(F.col("timestamp").isNull(), F.lit("missing_timestamp"))
        .when(ts.isNull(), F.lit("bad_timestamp"))
    )
    return rows.select("symbol", "price", "timestamp", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def snapshot_quality_report(rows: DataFrame) -> DataFrame:
    """One row of counts; each row adds to every count it meets."""
    price = TY.price_from_text(F.col("price"))
    ts = TY.timestamp_from_text(F.col("timestamp"))

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1)))

    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(_is_header()).alias("header_rows"),
        count_if(F.col("symbol").isNull()).alias("null_symbol"),
        count_if(F.col("price").isNull()).alias("null_price"),
        count_if(F.col("timestamp").isNull()).alias("null_timestamp"),
        count_if(F.col("price").isNotNull() & price.isNull()).alias("bad_price"),
        count_if(F.col("timestamp").isNotNull() & ts.isNull()).alias("bad_timestamp"),
        count_if(F.isnan(price)).alias("nan_price"),
        count_if(ts.isNotNull() & TY.timestamp_has_offset(F.col("timestamp"))).alias("offset_timestamp"),
    )


def latest_snapshot_ticks(typed: DataFrame, n: int = 50) -> DataFrame:
    """The newest ``n`` typed snapshot rows, newest first, numbered from 1."""
    return latest_ticks(typed.select("symbol", "price", "timestamp"), n)


def snapshot_latest_per_symbol(typed: DataFrame) -> DataFrame:
    """Each symbol's newest snapshot row; ties by larger price (NULL lowest, NaN highest)."""
    usable = typed.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())
    newest = F.max_by(F.struct("symbol", "price", "timestamp"), F.struct("timestamp", "price"))
    return usable.groupBy("symbol").agg(newest.alias("row")).select("row.*")


def latest_observations_of(observations: DataFrame) -> DataFrame:
    """Per symbol, the newest usable row of ``(symbol, price, timestamp, source)``
    observations from one source (greatest timestamp, then larger price)."""
    usable = observations.where(
        F.col("symbol").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("price").isNotNull()
        & ~F.isnan("price")
    )
    newest = F.max_by(F.struct("symbol", "price", "timestamp", "source"), F.struct("timestamp", "price"))
    return usable.groupBy("symbol").agg(newest.alias("row")).select("row.*")
