"""Mix sources to target weights with a proportionate-fair schedule.

The documents of a source form blocks of equal size, and slots are filled with a block each.
Ideally all sources would advance at once, each at its weight; when one runs out, the
others go on faster in proportion.  A block may be placed from the slot in which it would ideally
begin (its release) to the one in which it would end (its deadline).  Filling every slot with
the released block of the earliest deadline meets all of them, so no source is ever a
block away from its ideal share, also after others have run out.
"""

from __future__ import annotations

import heapq
from bisect import bisect
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickstats.llm.storage import read_collection, saved

SLOTS = 200_000  # about as many blocks as the schedule has, so their size follows that of the collection
PRECISION = 1 << 40  # steps of a weight
TEMPER = 0.5
SPREAD = 4_000  # documents that one task numbers


def schedule(blocks: Mapping[str, int], weights: Mapping[str, float]) -> dict[str, list[int]]:
    """The slot of every block of each source: earliest deadline first among released blocks."""
    largest = max(weights[s] for s in blocks)
    whole = {s: max(1, round(weights[s] / largest * PRECISION)) for s in blocks}
    ending = sorted(blocks, key=lambda s: (Fraction(blocks[s], whole[s]), s))
    # After n sources have run out: their blocks, and the weight of those that go on.
    ends, ended, active = [blocks[s] / whole[s] for s in ending], [0], [sum(whole.values())]
    for s in ending:
        ended.append(ended[-1] + blocks[s])
        active.append(active[-1] - whole[s])

    def ideal(k: int, weight: int, up: bool) -> int:
        """The slot in which a source of this weight has ``k`` blocks behind it, rounded down or ``up``."""
        near = bisect(ends, k / weight)
        # The slots filled are the least of these lines; the bisection may be off by one.
        lines = range(max(near - 1, 0), min(near + 2, len(ended)))
        return min(ended[n] + (active[n] * k + (weight - 1 if up else 0)) // weight for n in lines)

    waiting = sorted((ideal(k, whole[s], False), ideal(k + 1, whole[s], True), s, k) for s, n in blocks.items() for k in range(n))
    slots = {s: [0] * n for s, n in blocks.items()}
    ready: list[tuple[int, str, int]] = []
    at = 0
    for slot in range(len(waiting)):
        while at < len(waiting) and waiting[at][0] <= slot:
            heapq.heappush(ready, waiting[at][1:])
            at += 1
        _, source, k = heapq.heappop(ready)
        slots[source][k] = slot
    return slots


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, block: int | None = None) -> DataFrame:
    """``doc_id, source, block, slot, place`` of every document; ``slot, place`` is the mixed order.

    ``weights`` maps sources to positive targets; sources without one get the least.  By
    default they are the square roots of the source sizes, which lifts small
    sources.  ``block`` is the number of documents of a block.  No document is dropped or
    repeated.  A NULL source counts as an empty one.  Sources
    are a catalogue: their names and sizes, not their rows, reach the driver.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"))
    # Number the rows of a source in shards, so that a hot source is spread over many tasks.
    shard = F.pmod(F.xxhash64("doc_id"), F.greatest(F.ceil(F.col("size") / SPREAD), F.lit(1)))
    sizes = saved(rows.groupBy("source").agg(F.count(F.lit(1)).alias("size")), "source-sizes")
    known = {r["source"]: r["size"] for r in sizes.collect()}
    if not known:
        return rows.select("doc_id", "source", *[F.lit(0).cast("long").alias(c) for c in ("block", "slot", "place")])
    block = block or -(-sum(known.values()) // SLOTS)
    if weights is None:
        weights = {s: n**TEMPER for s, n in known.items()}
    least = min(weights.values())
    slots = schedule({s: -(-n // block) for s, n in known.items()}, {s: weights.get(s, least) for s in known})
    plan = docs.sparkSession.createDataFrame([(s, known[s], slots[s]) for s in known], "source string, size long, slots array<int>")

    sharded = rows.join(F.broadcast(plan.select("source", "size")), "source").select("doc_id", "source", shard.alias("shard"))
    before = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    counts = sharded.groupBy("source", "shard").count()
    starts = saved(counts.select("source", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")), "shard-starts")
    nth = F.row_number().over(Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(7)), "doc_id"))
    # One row for each shard, which stands for thousands of documents.
    index = F.col("start") + F.col("nth") - 1
    numbered = sharded.withColumn("nth", nth).join(starts, ["source", "shard"]).select("doc_id", "source", index.alias("index"))
    placed = numbered.withColumn("block", F.floor(F.col("index") / block)).join(F.broadcast(plan.select("source", "slots")), "source")
    slot = F.get("slots", F.col("block").cast("int")).cast("long")
    return placed.select("doc_id", "source", "block", slot.alias("slot"), (F.col("index") % block).alias("place"))


def in_mixed_order(docs: DataFrame, weights: Mapping[str, float] | None = None, order: str | None = None) -> DataFrame:
    """The rows of ``docs``, unchanged, in the order of the mix over all partitions.

    Rows that share an id, or have none, stand together at the first place of that id.
    Files may be read in another order than they were written, so ``order`` names a
    column to add that holds each row's place in the mix.
    """
    at = F.struct("slot", "place")
    first = mix_sources(docs, weights).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.min(at).alias("at"))
    placed = docs.join(first, docs["doc_id"].eqNullSafe(first["mixed_id"]))
    by = first["at"], docs["doc_id"]
    number = [(F.shiftleft(first["at"]["slot"], 32) + first["at"]["place"]).alias(order)] if order else []
    return placed.repartitionByRange(*by).sortWithinPartitions(*by).select(*[docs[c] for c in docs.columns], *number)


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix that lifts small sources."""
    return mix_sources(read_collection(spark, data_dir, "documents"))
