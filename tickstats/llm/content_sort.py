"""Exact duplicates by sorting whole texts.

Texts are equal when they are identical after every run of ASCII white space
becomes one space.  Spark samples splitters and range-partitions the rows by
content, sorts each range externally, and one pass over each range compares
every text with its neighbour in full.

Splitters hold the first characters, the SHA-256 of the whole text and the id,
so their size does not depend on text length, and a text that fills a third of
the table still spreads over many ranges.  A group cut by a range boundary is
joined up again from one summary row for each end of a range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.llm.storage import read_collection, saved

WHITE_SPACE = r"[\x20\x09-\x0D]+"
HEAD_CHARS = 24


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows of one sorted range by runs of equal texts (holds ids and digests, not texts)."""
    ids, digests, starts, last = [], [], [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        body = batch.column("body")
        same = np.zeros(batch.num_rows, dtype=bool)
        same[0] = last is not None and body[0].as_py() == last
        same[1:] = pc.equal(body[1:], body[:-1]).to_numpy(zero_copy_only=False)
        last = body[-1].as_py()
        ids.append(batch.column("doc_id"))
        digests.append(batch.column("digest"))
        starts.append(~same)
    if not ids:
        return
    first = np.concatenate(starts)
    run = np.cumsum(first) - 1
    head = np.flatnonzero(first)
    ids, digests = pa.chunked_array(ids).combine_chunks(), pa.chunked_array(digests).combine_chunks()
    out = pa.RecordBatch.from_arrays(
        [ids, digests, ids.take(pa.array(head[run])), pa.array(np.bincount(run)[run]),
         pa.array(first), pa.array((run == 0) | (run == run[-1]))],
        names=["doc_id", "digest", "keep_id", "group_size", "leads", "at_end"],
    )
    for at in range(0, out.num_rows, 50_000):
        yield out.slice(at, 50_000)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the smallest id among equal texts.  A NULL text counts as
    empty, so NULL and empty texts form one group, while a text of white space
    alone is a single space.  A NULL id is larger than all others; of rows that
    repeat the smallest id one stays.  An empty table gives an empty result.
    """
    body = F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), WHITE_SPACE, " ")
    rows = docs.select(F.col("doc_id").cast("long"), body.alias("body"))
    rows = rows.select("*", F.unhex(F.sha2("body", 256)).alias("digest"), F.substring("body", 1, HEAD_CHARS).alias("head"))
    by_id = F.col("doc_id").asc_nulls_last()
    ranges = rows.repartitionByRange("head", "digest", by_id).sortWithinPartitions("head", "digest", "body", by_id)
    runs = saved(
        ranges.select("doc_id", "body", "digest").mapInArrow(
            _mark_runs, "doc_id long, digest binary, keep_id long, group_size long, leads boolean, at_end boolean"
        ),
        "text-runs",
    )
    # At most two runs for each range, whatever the number of rows.
    ends = runs.where("at_end AND leads").groupBy("digest").agg(
        F.min("keep_id").alias("first_id"), F.sum("group_size").alias("whole_size")
    )
    joined = runs.join(F.broadcast(ends.withColumn("at_end", F.lit(True))), ["digest", "at_end"], "left")
    return joined.select(
        "doc_id",
        F.coalesce("first_id", "keep_id").alias("keep_id"),
        F.coalesce("whole_size", "group_size").alias("group_size"),
        # Rows with one text and id share a range, so one run alone starts with the smallest id.
        (F.col("leads") & F.col("doc_id").eqNullSafe(F.coalesce("first_id", "keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group every document with its exact copies and say which one stays."""
    return exact_duplicates(read_collection(spark, data_dir, "documents"))
