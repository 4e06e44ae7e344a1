"""Learned views of symbol behaviour over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstats.operators import behaviour as B
from tickstats.session import fresh_folder
from tickstats.sources.tables import read_markets, read_ticks


def stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features of every symbol, written once: each step of a fit reads them again."""
    path = fresh_folder(spark, "behaviour-features")
    features = B.behaviour_features(read_ticks(spark, data_dir))
    features.write.parquet(path)
    return spark.read.schema(features.schema).parquet(path)


def learn_tier_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.tier_classifier(stored_features(spark, data_dir), read_markets(spark, data_dir))


def symbol_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.behaviour_clusters(stored_features(spark, data_dir))
