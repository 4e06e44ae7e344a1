"""Cluster vectors around centroids with an exact, progressive search in Walsh space.

Components are whole numbers.  The Walsh-Hadamard transform keeps distances (times
the dimension) and gathers what differs between smooth vectors in few coefficients.
So a search adds up squared coefficient differences from coarse to fine: the partial
sum never exceeds the distance, and a centroid whose sum is above a distance already
reached is out.  Those that stay are followed through all coefficients, so the
result is that of a full search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.llm.storage import read_collection, saved

DIMENSION = 64
SCALE = 1024
CLUSTERS, ROUNDS, SEED = 8, 10, 3
LEVELS = (4, 8, 16, 32, 64)  # coefficients compared before centroids are ruled out
LARGEST = 1 << 24  # with larger components a distance would not fit into 64 bits
CHUNK = 4096


def _by_sign_changes(n: int) -> np.ndarray:
    """The rows of a Hadamard matrix from coarse to fine, by how often their signs change."""
    rows = np.array([[(i & j).bit_count() & 1 for j in range(n)] for i in range(n)])
    return np.argsort(np.abs(np.diff(rows, axis=1)).sum(axis=1), kind="stable")


def walsh_hadamard(x: np.ndarray) -> np.ndarray:
    """The unnormalised transform of every row, coefficients from coarse to fine."""
    rows, n = x.shape
    x, half = x.astype(np.int64), 1
    while half < n:
        pairs = x.reshape(rows, n // (2 * half), 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, n)
        half *= 2
    return x[:, _by_sign_changes(n)]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (the smaller number of equals) and squared distance."""
    dimension = vectors.shape[1]
    levels = [n for n in LEVELS if n < dimension] + [dimension]
    v, c = walsh_hadamard(vectors), walsh_hadamard(centroids)
    squares = lambda rows, columns, part: np.square(v[rows, part] - c[columns, part]).sum(axis=1)
    rows, columns = np.divmod(np.arange(len(v) * len(c)), len(c))
    sums = squares(rows, columns, slice(0, levels[0]))
    # What looks best so far gives a distance to compare with.
    leading = sums.reshape(len(v), len(c)).argmin(axis=1)
    reached = np.square(v - c[leading]).sum(axis=1)
    for start, end in zip(levels, levels[1:]):
        stays = sums <= reached[rows]
        rows, columns, sums = rows[stays], columns[stays], sums[stays]
        sums = sums + squares(rows, columns, slice(start, end))
    best = np.lexsort((columns, sums, rows))
    first = best[np.unique(rows[best], return_index=True)[1]]
    return columns[first], sums[first] // dimension


def _chunks(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    for batch in batches:
        for part in (batch.slice(at, CHUNK) for at in range(0, batch.num_rows, CHUNK)):
            vectors = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
            yield part.column("vec_id"), vectors, *nearest(vectors, centroids)


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each centroid, the number, distance and componentwise sum of a task's vectors."""
    k, n = centroids.shape
    totals = np.zeros((k, n + 2), dtype=np.int64)
    for _, vectors, cluster, distance in _chunks(batches, centroids):
        np.add.at(totals, cluster, np.column_stack([np.ones_like(distance), distance, vectors]))
    numbers = [pa.array(np.arange(k))] + [pa.array(totals[:, i].copy()) for i in range(n + 2)]
    yield pa.RecordBatch.from_arrays(numbers, names=["cluster", *[f"t{i}" for i in range(n + 2)]])


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, inertia: np.ndarray) -> Iterator[pa.RecordBatch]:
    digests = np.array([sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids], dtype=object)
    for ids, _, cluster, distance in _chunks(batches, centroids):
        columns = [cluster.astype(np.int32), distance, inertia[cluster], np.full(len(cluster), inertia.sum()), digests[cluster]]
        yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names=_COLUMNS)


_COLUMNS = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def whole_vectors(table: DataFrame, dimension: int = DIMENSION, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector`` with components ``floor(scale * x)`` of the usable rows.

    Vectors of another length, with NULL, NaN or infinite components, or with components
    beyond ``LARGEST`` after scaling are left out.
    """
    x = lambda v: v.cast("double") * scale
    usable = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(x(v)) < LARGEST)
    rows = table.where((F.size("embedding") == dimension) & F.forall("embedding", usable))
    return rows.select("vec_id", F.transform("embedding", lambda v: F.floor(x(v))).alias("vector"))


def cluster_vectors(table: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every usable vector.

    The first centroids are the vectors whose ids, hashed with ``seed``, come first.  In each
    of the ``rounds``, vectors go to their nearest centroid, which then moves to the exact mean of its vectors,
    rounded down; a centroid without vectors stays.  Repeated rows each count; a NULL id
    hashes as an empty one.  With fewer vectors than ``clusters`` each starts a cluster; an empty table
    gives an empty result.  Only centroids and their sums reach the driver.
    """
    vectors = saved(whole_vectors(table), "whole-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(drawn, "vector").limit(clusters).collect()
    if not first:
        kinds = zip(_COLUMNS[1:], ["int", "long", "long", "long", "string"])
        return vectors.select("vec_id", *[F.lit(None).cast(kind).alias(c) for c, kind in kinds])
    centroids = np.array([row["vector"] for row in first], dtype=np.int64)
    columns = ["cluster", *[f"t{i}" for i in range(centroids.shape[1] + 2)]]

    def totals() -> np.ndarray:
        parts = vectors.mapInArrow(partial(_sums, centroids=centroids), ", ".join(f"{c} long" for c in columns))
        rows = parts.groupBy("cluster").agg(*[F.sum(c).alias(c) for c in columns[1:]]).collect()
        return np.array(sorted(rows), dtype=np.int64)[:, 1:]

    for _ in range(rounds):
        found = totals()
        moved = found[:, 2:] // np.maximum(found[:, :1], 1)
        centroids = np.where(found[:, :1] > 0, moved, centroids)
    inertia = totals()[:, 1]
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(
        partial(_assigned, centroids=centroids, inertia=inertia),
        f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string",
    )


def clustering_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all embeddings of 64 components."""
    return cluster_vectors(read_collection(spark, data_dir, "embeddings"))
