"""Secret scan with an incremental ledger of scanned contents.

Every version of every file is addressed by the SHA-256 of its content.  The
ledger holds the findings of each content under each version of the rules, so
a run scans only pairs of content and rules it has not seen, once for all copies,
and joins the findings back to every path that ever held the content.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.llm.storage import read_collection, saved
from tickstats.session import fresh_folder


class SecretRule(NamedTuple):
    """A match counts when ``group`` has at least ``least`` characters.

    ``hint`` is a plain string that every match contains, to skip most texts.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    hint: str = ""


# Runs of one character class are matched with their least length at once: a run that is too short holds no match.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2, least=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", hint="AKIA"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
DEFAULT_RULES = BASE_RULES + (
    SecretRule("upper_hex", r"(?<![0-9A-Za-z])[0-9A-F]{32,}(?![0-9A-Za-z])"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", hint="PRIVATE KEY"),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", hint="eyJ"),
    SecretRule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}", hint="gh"),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}", hint="xox"),
    SecretRule("url_password", r"[a-z][a-z0-9+]{1,15}://[^/\s:@]{1,64}:[^/\s:@]{1,64}@", hint="://"),
)


def rules_version(rules: tuple[SecretRule, ...]) -> str:
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def find_secrets(rules: tuple[SecretRule, ...]) -> Callable[[str], list[tuple[int, int, str, int]]]:
    """A function from a text to its matches: start, place of the kind, kind and end, in code points."""
    compiled = [(i, r, re.compile(r.pattern, re.ASCII)) for i, r in enumerate(rules)]

    def find(text: str) -> list[tuple[int, int, str, int]]:
        spans = []
        for i, rule, pattern in compiled:
            if rule.hint in text:
                for m in pattern.finditer(text):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        spans.append((m.start(), i, rule.kind, m.end()))
        return sorted(spans)

    return find


def _scan(batches: Iterator[pa.RecordBatch], rules: tuple[SecretRule, ...]) -> Iterator[pa.RecordBatch]:
    find = find_secrets(rules)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        found = [[{"kind": k, "start": a, "end": b} for a, _, k, b in find(t.as_py() or "")] for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("blob"), pa.array(found, kind)], names=["blob", "spans"])


def _ledger(spark: SparkSession, folder: str, version: str) -> DataFrame:
    schema = "blob binary, spans array<struct<kind: string, start: bigint, end: bigint>>"
    try:
        return spark.read.schema(schema).parquet(f"{folder}/rules={version}")
    except AnalysisException as error:  # no run with these rules yet
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[SecretRule, ...] = DEFAULT_RULES, key: str = "path") -> DataFrame:
    """``key`` and ``spans`` (kind, start, end) of every row of ``versions`` (``key``, ``text``).

    ``key`` names one version of one file.  New contents are scanned and appended
    to the folder ``ledger``; a run that fails leaves it as it was.  NULL counts
    as an empty text, which has no spans.  Rows with a NULL or repeated ``key`` are
    scanned and returned like all others.
    """
    spark, version = versions.sparkSession, rules_version(rules)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = versions.select(F.col(key).alias("path"), text.alias("text")).withColumn("blob", F.unhex(F.sha2("text", 256)))
    blobs = saved(texts.select("path", "blob"), "blobs")
    unseen = blobs.groupBy("blob").agg(F.min("path").alias("path")).join(_ledger(spark, ledger, version).select("blob"), "blob", "left_anti")
    # Both columns, as a path may be NULL or stand for several contents.
    one = (F.col("t.blob") == F.col("u.blob")) & F.col("t.path").eqNullSafe(F.col("u.path"))
    new = texts.alias("t").join(unseen.alias("u"), one).select("t.blob", "t.text")
    new.mapInArrow(
        partial(_scan, rules=rules), "blob binary, spans array<struct<kind: string, start: bigint, end: bigint>>"
    ).dropDuplicates(["blob"]).write.mode("append").parquet(f"{ledger}/rules={version}")
    # Runs that overlap in time can both have scanned a blob.
    return blobs.join(_ledger(spark, ledger, version).dropDuplicates(["blob"]), "blob").select(F.col("path").alias(key), "spans")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind and all spans, by start and then order of the rules."""
    docs = read_collection(spark, data_dir, "documents")
    found = scan_versions(docs.select("doc_id", "text"), fresh_folder(spark, "secret-ledger"), key="doc_id")
    base = F.filter("spans", lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(r.kind) for r in BASE_RULES], F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )
