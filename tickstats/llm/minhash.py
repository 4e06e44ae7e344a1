"""Near-duplicate groups by b-bit MinHash.

A document is the set of its distinct shingles of ``width`` words.  One pass computes
``BANDS * ROWS`` minima for each set; bands of minima propose candidates, and
the lowest ``BITS`` bits of every minimum, packed into machine words, estimate
the similarity of a pair by counting equal fields, corrected for fields that
agree by chance.  Estimates only choose what to compare: every link is confirmed
on the full sets.

With 50 bands of 8 minima, two documents at the similarity limit of 0.8 miss
each other in every band once in ten thousand pairs.

Large groups of near copies never form all their pairs.  Each document first
tries its most similar candidates, which joins the bulk of a group; only the
documents that stay outside the largest part of their group are then compared
with all its other members, so rare links at the edge are found too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickstats.llm.components import connected_components
from tickstats.llm.storage import read_collection, saved

BANDS, ROWS, BITS = 50, 8, 2
MINIMA = BANDS * ROWS
WORDS = -(-MINIMA * BITS // 64)
SIMILARITY = 80  # percent of the union
WIDTH = 5  # words of a shingle
# Four standard deviations below the limit at 400 fields of two bits.
LEAST_ESTIMATE = 0.70
BLOCK = 512
TRIES = 4
_FIELDS = 0x5555555555555555
_SIGNATURE = [f"s{i}" for i in range(WORDS)]


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, known: _WordHashes, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles; a text of fewer than ``width`` words is one shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    h = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(width, len(h))
    n = len(h) - width + 1
    x = h[:n] * np.uint64(0x9E3779B97F4A7C15)
    for at in range(1, width):
        x ^= x >> np.uint64(31)
        x = x * np.uint64(0xC2B2AE3D27D4EB4F) + h[at : at + n]
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return np.unique(x)


def _multipliers() -> np.ndarray:
    return np.random.default_rng(20).integers(0, 2**32, MINIMA, dtype=np.uint32) | np.uint32(1)


def minima(shingles: np.ndarray, by: np.ndarray) -> np.ndarray:
    low = np.full(MINIMA, 2**32 - 1, dtype=np.uint32)
    x = (shingles >> np.uint64(16)).astype(np.uint32)
    for at in range(0, len(x), 256):
        np.minimum(low, (by[:, None] * x[None, at : at + 256]).min(axis=1), out=low)
    return low


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    by, known = _multipliers(), _WordHashes()
    for batch in batches:
        for part in (batch.slice(at, 2000) for at in range(0, batch.num_rows, 2000)):
            n = part.num_rows
            sizes, digests = np.zeros(n, dtype=np.int64), []
            low = np.zeros((n, MINIMA), dtype=np.uint32)
            for i, text in enumerate(part.column("text")):
                shingles = shingle_set(text.as_py(), known, width)
                sizes[i] = len(shingles)
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                low[i] = minima(shingles, by)
            keys = np.full((n, BANDS), 1, dtype=np.uint64) * np.arange(1, BANDS + 1, dtype=np.uint64)
            for r in range(ROWS):
                keys = (keys ^ low[:, r::ROWS]) * np.uint64(0x9E3779B97F4A7C15)
                keys ^= keys >> np.uint64(29)
            bits = np.zeros((n, WORDS * 32), dtype=np.uint64)
            # The low bits of a product depend on few bits of the shingle, so mix before keeping them.
            bits[:, :MINIMA] = ((low ^ (low >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - BITS)
            packed = (bits.reshape(n, WORDS, 32) << np.arange(0, 64, BITS, dtype=np.uint64)).sum(axis=2, dtype=np.uint64)
            bands = pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), keys.view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes), pa.array(digests, pa.binary()), bands]
                + [pa.array(packed[:, i].copy().view(np.int64)) for i in range(WORDS)],
                names=["doc_id", "n_shingles", "digest", "bands", *_SIGNATURE],
            )


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    known = _WordHashes()
    for batch in batches:
        for part in (batch.slice(at, 1000) for at in range(0, batch.num_rows, 1000)):
            sets = [shingle_set(t.as_py(), known, width).view(np.int64) for t in part.column("text")]
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(ends, np.concatenate(sets))], names=["doc_id", "shingles"]
            )


def estimate(equal_fields: np.ndarray) -> np.ndarray:
    chance = 1 / 2**BITS
    return (equal_fields / MINIMA - chance) / (1 - chance)


def _nearest(ids: np.ndarray, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For one block of a band: each document's closest candidates, and edges that hold the block's groups together."""
    differ = np.zeros((len(ids), len(ids)), dtype=np.uint16)
    for i in range(WORDS):
        x = signatures[:, i, None] ^ signatures[None, :, i]
        differ += np.bitwise_count((x | (x >> np.uint64(1))) & np.uint64(_FIELDS))
    alike = estimate(MINIMA - differ.astype(np.float32))
    near = alike >= LEAST_ESTIMATE
    label = np.arange(len(ids))
    while True:
        lower = np.where(near, label[None, :], len(ids)).min(axis=1)
        lower = np.minimum(lower, label)
        if (lower == label).all():
            break
        label = lower
    np.fill_diagonal(alike, -1)
    best = np.argsort(-alike, axis=1, kind="stable")[:, : TRIES - 1]
    rows = np.repeat(np.arange(len(ids)), best.shape[1])
    best = best.ravel()
    good = alike[rows, best] >= LEAST_ESTIMATE
    tied = np.flatnonzero(label != np.arange(len(ids)))
    a, b = np.concatenate([rows[good], tied]), np.concatenate([best[good], label[tied]])
    return ids[a], ids[b], alike[a, b]


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk rows sorted by band and compare the documents of a band in blocks that overlap by one."""
    held = None
    for batch in batches:
        rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        held = rows if held is None else np.concatenate([held, rows])
        held, found = _blocks(held, False)
        if found is not None:
            yield found
    if held is not None:
        _, found = _blocks(held, True)
        if found is not None:
            yield found


def _blocks(rows: np.ndarray, last: bool) -> tuple[np.ndarray, pa.RecordBatch | None]:
    cuts = [0, *(np.flatnonzero(np.diff(rows[:, 0])) + 1), len(rows)]
    done, out = 0, []
    for start, end in zip(cuts[:-1], cuts[1:]):
        at = start
        while end - at > 1 and (last or end < len(rows) or end - at > BLOCK):
            block = rows[at : min(at + BLOCK, end)]
            out.append(_nearest(block[:, 1], block[:, 2:].view(np.uint64)))
            at = min(at + BLOCK, end) - 1
        done = at if end == len(rows) else end
    if not out:
        return rows[done:], None
    a, b, alike = (np.concatenate(x) for x in zip(*out))
    return rows[done:], pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(alike.astype(np.float64))], names=["a", "b", "alike"])


def _linked(left: str, right: str) -> Column:
    """True when two full sets share at least ``SIMILARITY`` percent of their union."""
    return F.size(F.array_intersect(left, right)) * (100 + SIMILARITY) >= (F.size(left) + F.size(right)) * SIMILARITY


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    return pairs.join(left, "a").join(right, "b").where(_linked("of_a", "of_b")).select("a", "b")


def _unordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _alike(left: str, right: str) -> Column:
    """The similarity estimate of two packed signatures as a column."""
    fields = F.lit(_FIELDS)
    differ = []
    for s in _SIGNATURE:
        x = F.col(f"{left}.{s}").bitwiseXOR(F.col(f"{right}.{s}"))
        differ.append(F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(fields)))
    return estimate(F.lit(float(MINIMA)) - reduce(lambda a, b: a + b, differ))


def near_duplicates(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when the intersection of their sets of ``width``-word
    shingles is at least 80 % of the union; ``component_id`` is the smallest id reachable over
    links.  Letters A-Z count as lower case.  A text without words (or NULL)
    has no shingles and stays alone.  An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signature = ", ".join(f"{s} long" for s in _SIGNATURE)
    sketches = saved(
        texts.mapInArrow(partial(_sketch, width=width), f"doc_id long, n_shingles long, digest binary, bands array<long>, {signature}"), "sketches"
    )
    # Documents with the same set share one representative.
    groups = saved(
        sketches.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id")), "same-sets"
    )
    single = sketches.join(groups.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    banded = single.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    members = saved(banded.join(shared, "band", "left_semi"), "band-members")
    ranges = (
        members.join(sketches.select("doc_id", *_SIGNATURE), "doc_id")
        .select("band", "doc_id", *_SIGNATURE)
        .repartitionByRange("band", "doc_id")
        .sortWithinPartitions("band", "doc_id")
    )
    found = ranges.mapInArrow(_candidates, "a long, b long, alike double")
    found = saved(found.groupBy("a", "b").agg(F.max("alike").alias("alike")), "candidates")

    closest = Window.partitionBy("a").orderBy(F.desc("alike"), "b")
    first = saved(_unordered(found.withColumn("nth", F.row_number().over(closest)).where(F.col("nth") <= TRIES)), "first-pairs")
    clusters = connected_components(found)
    sets = saved(
        texts.join(clusters.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
        .mapInArrow(partial(_sets, width=width), "doc_id long, shingles array<long>"),
        "shingle-sets",
    )
    links = saved(_confirmed(first, sets), "links")
    parts = connected_components(links).withColumnRenamed("component", "part")
    placed = saved(
        clusters.withColumnRenamed("component", "cluster").join(parts, "id", "left")
        .select("id", "cluster", F.coalesce("part", "id").alias("part")),
        "placed",
    )
    sizes = placed.groupBy("cluster", "part").agg(F.count(F.lit(1)).alias("n"))
    bulk = sizes.groupBy("cluster").agg(F.max_by("part", F.struct("n", "part")).alias("bulk"), F.count(F.lit(1)).alias("parts"))
    bulk = saved(bulk.where("parts > 1"), "split-clusters")
    split = saved(
        placed.join(bulk, "cluster").join(sketches.select(F.col("doc_id").alias("id"), *_SIGNATURE), "id")
        .join(sets.withColumnRenamed("doc_id", "id"), "id")
        .select("id", "cluster", "part", (F.col("part") != F.col("bulk")).alias("apart"), "shingles", *_SIGNATURE),
        "split-members",
    )
    near = (F.col("l.cluster") == F.col("r.cluster")) & (F.col("l.part") != F.col("r.part"))
    near &= ~F.col("r.apart") | (F.col("l.id") < F.col("r.id"))
    # The join itself compares the sets, so only links leave it.
    near &= (_alike("l", "r") >= LEAST_ESTIMATE) & _linked("l.shingles", "r.shingles")
    late = split.where("apart").alias("l").join(split.alias("r"), near)
    links = links.union(saved(late.select(F.col("l.id").alias("a"), F.col("r.id").alias("b")), "late-links"))

    joined = connected_components(links)
    named = saved(
        groups.join(joined, groups["first_id"] == joined["id"], "left")
        .select("digest", F.coalesce("component", "first_id").alias("component_id")),
        "named-sets",
    )
    out = sketches.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group every document with its near copies, by pairs of words, and say which one stays."""
    return near_duplicates(read_collection(spark, data_dir, "documents"), width=2)
