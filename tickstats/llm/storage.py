"""Tables of a text collection and shared storage for intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstats.session import fresh_folder
from tickstats.sources.tables import table_path


def read_collection(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage (a lost executor costs no recomputation of earlier steps)
    and fixes row placement that a second evaluation could change.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
