"""Display formatting for the dashboard views.

Numbers go through DECIMAL rather than binary floating point: the value is
first rounded to 12 decimals, then rounded half away from zero to ``k`` and
written in plain notation with exactly ``k`` digits after the point.  NULL and
NaN give NULL (never the text 'null').
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed(value: Column, k: int) -> Column:
    """``value`` as text with exactly ``k`` decimals, e.g. 0.000035 -> '0.00004' for k=5."""
    as_decimal = value.try_cast("decimal(38,12)")
    return F.round(as_decimal, k).cast("string")


def dollar_prefixed(value: Column, k: int) -> Column:
    """'$' followed by ``fixed(value, k)``; NULL stays NULL."""
    return F.concat(F.lit("$"), fixed(value, k))


def dollar_suffixed(value: Column, k: int) -> Column:
    """``fixed(value, k)`` then ' $'; NULL stays NULL."""
    return F.concat(fixed(value, k), F.lit(" $"))


def local_time(ts_utc: Column, zone: str = "UTC", pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A UTC TIMESTAMP_NTZ shown as wall-clock text in ``zone`` (daylight saving
    included); fields finer than the pattern are dropped, not rounded.

    Expects the session time zone to be UTC (see ``tickstats.session.use_utc``).
    """
    return F.date_format(F.convert_timezone(F.lit("UTC"), F.lit(zone), ts_utc), pattern)
