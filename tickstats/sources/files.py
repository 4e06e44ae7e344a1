"""Headed CSV snapshots.

Times are written with all six fraction digits: Spark's CSV writer
defaults to milliseconds, which would cut microseconds off every timestamp.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

SNAPSHOT_HEADER = ("symbol", "price", "timestamp")

# CSV options shared by reader and writer: keep surrounding spaces as data, and double a
# quote inside quotes, as other programs do.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": MICROS_FORMAT,
}

# An empty cell is NULL and a quoted empty one is empty text, which Spark only tells apart
# when NULL is written otherwise.  Quoted cells can hold line breaks, so a file is read by one
# task; the writer keeps files small enough for that.
_READ_OPTIONS = {**_CSV_OPTIONS, "inferSchema": "false", "multiLine": "true", "nullValue": "\0"}
_ROWS_PER_FILE = 1_000_000


def _files_by_header(spark: SparkSession, path: str | list[str]) -> dict[str, list[str]]:
    """The files under ``path`` by their first line."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"),
        "value",
    )
    first = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "line").alias("header"))
    found: dict[str, list[str]] = {}
    for row in first.collect():
        found.setdefault(row["header"], []).append(unquote(row["file"]))
    return found


def read_snapshot_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read headed CSV snapshot files as text columns bound by header name.

    Spark applies one header, by position, to all files of a read, so files are
    read together only with those that have the same header.  Missing columns
    are NULL.
    """
    parts = []
    for _, files in sorted(_files_by_header(spark, path).items()):
        raw = spark.read.options(**_READ_OPTIONS).csv(files)
        present = set(raw.columns)
        parts.append(raw.select(*[(F.col(c) if c in present else F.lit(None).cast("string")).alias(c) for c in SNAPSHOT_HEADER]))
    if not parts:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in SNAPSHOT_HEADER))
    return reduce(DataFrame.unionByName, parts)


def write_snapshot_csv(ticks: DataFrame, path: str) -> None:
    """Replace the CSV snapshot at ``path`` with ``symbol,price,timestamp`` rows."""
    ticks.select(*SNAPSHOT_HEADER).write.mode("overwrite").options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(path)

