"""License scan by ordered signature rules.

Each license family lists its names and versions; templates of grants, notices
and mentions turn them into a few hundred regular expressions over normalised
words.  A text is searched for the keyword of a family first, and only then with
the family's expressions.  Where detections overlap, one that lies inside another
of equal or higher priority is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickstats.llm.storage import read_collection


# Priority, confidence and pattern; ``@`` stands for the license with its version, if any.
TEMPLATES = (
    (4, 0.99, "(re)?(licen[cs]ed|released|distributed|published|available) under (the )?(terms (and conditions )?of )?(the )?@"),
    (3, 0.95, "(subject to|governed by|see|read) (the )?(terms (and conditions )?of )?(the )?@"),
    (2, 0.9, "(under )?(the )?terms (and conditions )?of (the )?@"),
    (1, 0.6, "@"),
)
STATED = ((4, 0.99, "@"),)  # says by itself that the license applies


class Family(NamedTuple):
    label: str
    keyword: str  # a part of every match
    names: str  # a regular expression over lower-case words with single spaces
    versions: tuple[str, ...] = ()
    templates: tuple[tuple[int, float, str], ...] = TEMPLATES


# Identifiers as in ``SPDX-License-Identifier: Apache-2.0``.
_IDENTIFIERS = (
    ("agpl", "agpl", ("3",)), ("lgpl", "lgpl", ("3", "2 1", "2")), ("gpl", "gpl", ("3", "2", "1")), ("apache", "apache", ("2 0", "1 1", "1 0")),
    ("mit", "mit", ()), ("bsd-3-clause", "bsd 3 clause", ()), ("bsd-2-clause", "bsd 2 clause", ()), ("isc", "isc", ()), ("zlib", "zlib", ()),
    ("mpl", "mpl", ("2 0", "1 1", "1 0")), ("epl", "epl", ("2 0", "1 0")), ("bsl", "bsl", ("1 0",)), ("unlicense", "unlicense", ()),
)
# Sentences that only the license's own text has.
_SENTENCES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsl", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
)
FAMILIES = (
    *[Family(label, "spdx license identifier", f"spdx license identifier {name}", versions, STATED) for label, name, versions in _IDENTIFIERS],
    *[Family(label, sentence, sentence, (), STATED) for label, sentence in _SENTENCES],
    Family("agpl", "agpl", "(gnu )?agpl", ("3", "1")),
    Family("lgpl", "lgpl", "(gnu )?lgpl", ("3", "2 1", "2")),
    Family("bsd-3-clause", "bsd", "bsd (3|three) clause( license)?"),
    Family("bsd-2-clause", "bsd", "bsd (2|two) clause( license)?"),
    Family("cc-by-nc-sa", "alike", "creative commons attribution non ?commercial share ?alike( licen[cs]e)?", ("4 0", "3 0")),
    Family("cc-by-nc-nd", "commercial", "creative commons attribution non ?commercial no ?deriv(ative)?s( licen[cs]e)?", ("4 0", "3 0")),
    Family("cc-by-nd", "deriv", "creative commons attribution no ?deriv(ative)?s( licen[cs]e)?", ("4 0", "3 0")),
    Family("agpl", "affero", "(gnu )?affero general public license", ("3", "1")),
    Family("lgpl", "lesser general", "(gnu )?lesser general public license", ("3", "2 1", "2")),
    Family("lgpl", "library general", "(gnu )?library general public license", ("2",)),
    Family("gpl", "general public license", "(gnu )?general public license", ("3", "2", "1")),
    Family("gpl", "gpl", "(gnu )?gpl", ("3", "2", "1")),
    Family("gfdl", "free documentation", "(gnu )?free documentation license", ("1 3", "1 2", "1 1")),
    Family("apache", "apache", "apache (software )?license", ("2 0", "1 1", "1 0")),
    Family("mit", "mit license", "mit license"),
    Family("mit", "expat", "expat license"),
    Family("bsd", "bsd", "bsd( style)? license"),
    Family("bsd-3-clause", "clause bsd", "(3|three) clause bsd license"),
    Family("bsd-2-clause", "clause bsd", "(2|two) clause bsd license"),
    Family("isc", "isc license", "isc license"),
    Family("zlib", "zlib", "zlib license"),
    Family("mpl", "mozilla", "mozilla public license", ("2 0", "1 1", "1 0")),
    Family("epl", "eclipse", "eclipse public license", ("2 0", "1 0")),
    Family("eupl", "european", "european union public licen[cs]e", ("1 2", "1 1")),
    Family("cddl", "cddl", "cddl", ("1 1", "1 0")),
    Family("cddl", "development and distribution", "common development and distribution license", ("1 1", "1 0")),
    Family("artistic", "artistic", "artistic license", ("2 0", "1 0")),
    Family("bsl", "boost", "boost software license", ("1 0",)),
    Family("ofl", "open font license", "(sil )?open font license", ("1 1", "1 0")),
    Family("unlicense", "unlicense", "unlicense"),
    Family("wtfpl", "wtfpl", "wtfpl", ("2",)),
    Family("psf", "python", "python software foundation license", ("2",)),
    Family("postgresql", "postgresql", "postgresql license"),
    Family("openssl", "openssl", "openssl license"),
    Family("odbl", "database license", "open (data commons )?database license", ("1 0",)),
    Family("cc0", "cc0", "cc0", ("1 0",)),
    Family("cc-by-nc-sa", "cc by", "cc by nc sa", ("4 0", "3 0", "2 0")),
    Family("cc-by-nc-nd", "cc by", "cc by nc nd", ("4 0", "3 0", "2 0")),
    Family("cc-by-nc", "cc by", "cc by nc", ("4 0", "3 0", "2 0")),
    Family("cc-by-nd", "cc by", "cc by nd", ("4 0", "3 0", "2 0")),
    Family("cc-by-sa", "cc by", "cc by sa", ("4 0", "3 0", "2 0")),
    Family("cc-by", "cc by", "cc by", ("4 0", "3 0", "2 0")),
    Family("cc-by-sa", "alike", "creative commons attribution share ?alike( licen[cs]e)?", ("4 0", "3 0")),
    Family("cc-by-nc", "commercial", "creative commons attribution non ?commercial( licen[cs]e)?", ("4 0", "3 0")),
    Family("cc-by", "creative commons", "creative commons attribution( licen[cs]e)?", ("4 0", "3 0")),
)
PHRASES = (("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved"))
PHRASE_CONFIDENCE = 0.5

# Bytes: letters A-Z in lower case; digits, letters and everything outside ASCII kept; the rest white space.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


class Signature(NamedTuple):
    label: str
    keyword: bytes
    priority: int
    confidence: float
    pattern: re.Pattern[bytes]


def signatures(families: tuple[Family, ...] = FAMILIES) -> list[Signature]:
    """All rules, highest priority first; a version makes a rule more specific than its family's."""
    out = []
    for f in families:
        for version in (*f.versions, None):
            name, label = f.names, f.label
            if version:
                name, label = f"{f.names}( ?v| version)? ?{version}", f"{f.label}-{version.replace(' ', '.')}"
            for priority, confidence, template in f.templates:
                pattern = re.compile(f"(?<= )({template.replace('@', name)})(?= )".encode())
                out.append(Signature(label, f.keyword.encode(), 2 * priority + bool(version), confidence, pattern))
    return sorted(out, key=lambda s: -s.priority)


def detect(text: bytes, rules: list[Signature]) -> list[tuple[int, int, Signature]]:
    """Detections in normalised words, without those inside one of equal or higher priority."""
    hit = {k for k in {r.keyword for r in rules} if k in text}
    found = [(m.start(), m.end(), r) for r in rules if r.keyword in hit for m in r.pattern.finditer(text)]
    kept: list[tuple[int, int, Signature]] = []
    for _, level in groupby(sorted(found, key=lambda x: -x[2].priority), key=lambda x: x[2].priority):
        # From left to right, and a container before what it holds; a detection is new if it ends beyond all before it.
        spans = [(a, -b, False, r.label, r) for a, b, r in kept] + [(a, -b, True, r.label, r) for a, b, r in level]
        kept, reach = [], 0
        for start, end, new, _, rule in sorted(spans, key=lambda x: x[:4]):
            if not new or -end > reach:
                kept.append((start, -end, rule))
            reach = max(reach, -end)
    return kept


def _scan(batches: Iterator[pa.RecordBatch], families: tuple[Family, ...]) -> Iterator[pa.RecordBatch]:
    rules = signatures(families)
    phrases = [(label, f" {phrase} ".encode()) for label, phrase in PHRASES]
    for batch in batches:
        columns: list[list] = [[] for _ in range(7)]
        for value in batch.column("text"):
            words = (value.as_py() or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
            text = b" " + b" ".join(words) + b" "
            places, base = [], set()
            for label, phrase in phrases:
                at, word, counted = text.find(phrase), 0, 0
                while at >= 0:
                    word, counted = word + text.count(b" ", counted, at), at
                    places.append(word)
                    base.add(label)
                    at = text.find(phrase, at + 1)
            found = detect(text, rules)
            score = max([r.confidence for _, _, r in found] + [PHRASE_CONFIDENCE] * bool(base), default=0.0)
            labels = base | {r.label for _, _, r in found}
            row = (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), score)
            for column, item in zip(columns, row):
                column.append(item)
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
            names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
        )


def scan_licenses(docs: DataFrame, families: tuple[Family, ...] = FAMILIES) -> DataFrame:
    """License labels of every whole text, with the places of the common phrases.

    ``n_base``, ``first_word`` and ``last_word`` count and locate the phrases of
    ``PHRASES`` in words from 0; ``score`` is the confidence of the surest
    detection, 0 without any.  NULL and empty texts have no words and no labels.
    """
    return docs.select("doc_id", "text").mapInArrow(
        partial(_scan, families=families),
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document."""
    return scan_licenses(read_collection(spark, data_dir, "documents"))
