"""Per-symbol price behaviour features and the models built on them.

Features are computed by Spark aggregations over the whole history (one row
per symbol); the models then train on that small per-symbol table with
Spark ML, so nothing is collected to the driver.

* ``tier_classifier`` learns solid versus meme from the universe's tier labels
  (logistic regression, classes weighted by their frequency) and scores every
  symbol, labelled or not.
* ``behaviour_clusters`` groups symbols by k-means, refining the centres until
  they move less than ``tol`` (or ``max_iter`` rounds).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.operators import history as H
from tickstats.schema import MEME, SOLID

FEATURES = ["log_level", "log_relative_range", "log_relative_volatility", "log_ticks", "active_share"]


def behaviour_features(ticks: DataFrame) -> DataFrame:
    """One row per symbol: price level, range and volatility relative to the
    level, activity.  ``complete`` is false when a feature is missing (no
    usable price) and was set to 0."""
    report = H.symbol_report(ticks)
    activity = H.symbol_activity(ticks).select("symbol", "active_days", "first_timestamp", "last_timestamp")
    joined = report.join(activity, report["symbol"].eqNullSafe(activity["symbol"])).drop(activity["symbol"])
    level = F.abs(F.col("avg_price"))
    span_days = F.greatest(F.datediff("last_timestamp", "first_timestamp") + 1, F.lit(1))
    raw = {
        "log_level": F.log10(level),
        "log_relative_range": F.log1p(F.col("price_range") / level),
        "log_relative_volatility": F.log1p(F.coalesce(F.col("volatility"), F.lit(0.0)) / level),
        "log_ticks": F.log10(F.col("ticks").cast("double")),
        "active_share": F.col("active_days") / span_days,
    }
    usable = {name: F.when(~F.isnan(expr) & expr.isNotNull(), expr) for name, expr in raw.items()}
    complete = F.lit(True)
    for expr in usable.values():
        complete = complete & expr.isNotNull()
    return joined.select(
        "symbol",
        *[F.coalesce(expr, F.lit(0.0)).alias(name) for name, expr in usable.items()],
        complete.alias("complete"),
    )


def labelled(features: DataFrame, markets: DataFrame) -> DataFrame:
    """Attach the universe tier (exact symbol match) as ``label`` (1 = solid)."""
    tiers = markets.select(F.col("symbol").alias("_m"), "tier")
    joined = features.join(tiers, features["symbol"] == tiers["_m"], "left").drop("_m")
    return joined.withColumn("label", F.when(F.col("tier") == SOLID, 1.0).when(F.col("tier").isNotNull(), 0.0))


def _holdout(fraction: float) -> F.Column:
    """A stable per-symbol split: the same symbol is always on the same side."""
    return F.pmod(F.xxhash64(F.coalesce(F.col("symbol"), F.lit(""))), F.lit(1000)) < int(fraction * 1000)


def tier_classifier(features: DataFrame, markets: DataFrame, holdout: float = 0.25, seed: int = 7) -> DataFrame:
    """Train on labelled symbols outside the hold-out share; score every symbol.

    Output: symbol, tier (NULL when not in the universe), probability_solid,
    predicted_tier, held_out.
    """
    data = labelled(features, markets).withColumn("held_out", _holdout(holdout))
    train = data.where(F.col("label").isNotNull() & ~F.col("held_out") & F.col("complete"))
    positives = train.agg(F.avg("label")).scalar()
    weighted = train.withColumn(
        "weight",
        F.when(F.col("label") == 1.0, 0.5 / F.greatest(positives, F.lit(1e-6)))
        .otherwise(0.5 / F.greatest(1 - positives, F.lit(1e-6))),
    )
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=0.01, maxIter=100),
    ])
    model = pipeline.fit(weighted)
    scored = model.transform(data)
    probability = vector_to_array("probability")[1]
    return scored.select(
        "symbol",
        "tier",
        probability.alias("probability_solid"),
        F.when(F.col("prediction") == 1.0, F.lit(SOLID)).otherwise(F.lit(MEME)).alias("predicted_tier"),
        "held_out",
    )


def behaviour_clusters(features: DataFrame, k: int = 4, max_iter: int = 50, tol: float = 1e-6, seed: int = 7) -> DataFrame:
    """k-means clusters of standardised behaviour features: symbol, cluster and
    the distance to its cluster centre in standardised units."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, maxIter=max_iter, tol=tol, seed=seed),
    ])
    model = pipeline.fit(features)
    centres = model.stages[-1].clusterCenters()
    assigned = model.transform(features)
    centre_col = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])[F.col("cluster")]
    point = vector_to_array("features")
    distance = F.sqrt(F.aggregate(
        F.zip_with(point, centre_col, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
    ))
    return assigned.select("symbol", "cluster", distance.alias("distance"), *FEATURES)
