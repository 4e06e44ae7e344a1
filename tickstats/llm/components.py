"""Connected components of a large graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every end of an edge (``a``, ``b``); the component is its smallest id.

    Each round, every vertex moves to the neighbour (or itself) that a hash of
    the round ranks first, and the graph shrinks to the distinct edges between
    the chosen vertices.  Random ranks halve even long chains, so the number of
    rounds grows with the logarithm of the graph.  Only edges and labels are
    joined, as plain tables, so a vertex with very many edges can be split.
    """
    live = saved(edges.select("a", "b").where("a <> b").distinct(), "graph")
    labels, salt = None, 0
    while not live.isEmpty():
        ranked = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(salt)).alias("rank"), F.col(c).alias("id"))
        ends = live.select("a", "b").union(live.select("b", "a"))
        moves = saved(
            ends.groupBy("a").agg(F.min(ranked("b")).alias("other"))
            .select(F.col("a").alias("id"), F.least("other", ranked("a"))["id"].alias("to")),
            "graph-moves",
        )
        labels = (
            moves.select("id", F.col("to").alias("label"))
            if labels is None
            else labels.join(moves.withColumnRenamed("id", "label"), "label", "left")
            .select("id", F.coalesce("to", "label").alias("label"))
        )
        labels = saved(labels, "graph-labels")
        live = saved(
            live.join(moves.select(F.col("id").alias("a"), F.col("to").alias("x")), "a")
            .join(moves.select(F.col("id").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct(),
            "graph",
        )
        salt += 1
    if labels is None:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).limit(0)
    smallest = saved(labels.groupBy("label").agg(F.min("id").alias("component")), "graph-names")
    return saved(labels.join(smallest, "label").select("id", "component"), "graph-components")
