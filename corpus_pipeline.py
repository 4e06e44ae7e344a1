"""Turn raw documents into packed training sequences.

Stages run in the order of ``STAGES``.  Each takes ``(spark, docs, data_dir)`` and
works on all rows that the stage before it kept; what it returns is written as
Parquet and read again before the next stage, so a lost executor or a stopped run
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.llm.content_sort import exact_duplicates
from tickstats.llm.minhash import near_duplicates
from tickstats.llm.mixing import in_mixed_order
from tickstats.llm.packing import pack_documents
from tickstats.llm.storage import read_collection, saved
from tickstats.llm.toxicity import learn_toxicity, without_toxic

# Columns that the stages add are known by this mark, whatever columns the documents have.
ADDED = "corpus_pipeline"


def _added(docs: DataFrame, what: str) -> str | None:
    """The name of the column that an earlier stage added as ``what``."""
    return next((f.name for f in docs.schema if f.metadata.get(ADDED) == what), None)


def _free_name(docs: DataFrame, name: str) -> str:
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _with_numbers(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row, as ids can be repeated or missing.

    Numbers rise with ``doc_id``, rows without one come last.
    """
    row = _free_name(docs, "row_id")
    by = F.col("doc_id").asc_nulls_last(), F.col(row)
    rows = docs.withColumn(row, F.monotonically_increasing_id()).repartitionByRange(*by).sortWithinPartitions(*by)
    return _marked(rows.withColumn(row, F.monotonically_increasing_id()), row, "row")


def _marked(docs: DataFrame, column: str, what: str) -> DataFrame:
    return docs.withColumn(column, F.col(column).alias(column, metadata={ADDED: what}))


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with numbered rows, and the name of the number's column.

    Numbers that no earlier stage gave are written, so every later reading sees the same ones.
    """
    if not _added(docs, "row"):
        docs = saved(_with_numbers(docs), "rows")
    return docs, _added(docs, "row")


def _by_row(docs: DataFrame, row: str) -> DataFrame:
    """``docs`` with row number and id in each other's place; a second call puts them back."""
    other = {"doc_id": row, row: "doc_id"}
    return docs.select(*[F.col(f"`{c}`").alias(other.get(c, c)) for c in docs.columns])


def _without(docs: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose number is not in ``dropped``, with all their columns."""
    gone = dropped.select(F.col(row).alias("gone"))
    return docs.join(gone, docs[row] == gone["gone"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that a model learned from the collection's labels rejects, and number the others.

    Rows are numbered on their way to the scoring, so the collection is not stored once more.  The numbers
    hold from the moment the result is written, which has to happen before the next stage, as in ``run``.
    """
    model = learn_toxicity(docs, read_collection(spark, data_dir, "labels"))
    numbered = _with_numbers(docs)
    return _marked(without_toxic(numbered, model), _added(numbered, "row"), "row")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, of those with equal texts."""
    docs, row = _numbered(docs)
    copies = exact_duplicates(_by_row(docs, row)).where(~F.col("kept"))
    return _without(docs, row, saved(copies.withColumnRenamed("doc_id", row), "copies"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, of each group of near copies."""
    docs, row = _numbered(docs)
    copies = near_duplicates(_by_row(docs, row)).where(~F.col("kept"))
    return _without(docs, row, saved(copies.withColumnRenamed("doc_id", row), "near-copies"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Number the documents in an order that mixes their sources to target weights."""
    docs, row = _numbered(docs)
    place = _free_name(docs, "mixed_place")
    mixed = _by_row(in_mixed_order(_by_row(docs, row), order=place), row)
    return _marked(mixed, place, "place")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences that follow the order of the mix."""
    return pack_documents(docs, order=_added(docs, "place"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``."""
    docs = read_collection(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
