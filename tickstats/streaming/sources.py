"""Streaming sources: appended Parquet files of a table, and landing CSV files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _file_glob(path: str) -> str:
    """A glob that matches exactly the file or folder at ``path``.

    The file stream source lists a folder or a glob; a single dataset file is
    turned into a glob whose last character is a one-letter class.
    """
    path = path.rstrip("/")
    head, last = path[:-1], path[-1]
    return head + (f"[{last}]" if re.match(r"[A-Za-z0-9]", last) else last)


def stream_table(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Rows of Parquet files as they are added under ``path`` (a folder, or one file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_file_glob(path))


def stream_new_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The paths of files as they land in ``folder``; their content is not read."""
    reader = spark.readStream.format("binaryFile").schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select("path")
