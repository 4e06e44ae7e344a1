"""Text-collection operators on small made-up rows, odd ones included, against plain computations.

All texts, credentials and addresses here are invented for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tickstats.llm import content_sort, license_rules, minhash, mixing, packing, quality_rules, secret_ledger, url_reputation
from tickstats.llm.noisy_text import Restorer, character_model
from tickstats.llm.quality_discriminant import classify_quality
from tickstats.llm.storage import saved
from tickstats.llm.toxicity import score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, digest string, component string"


def _texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["river", "stone", "the", "of", "and", "green", "walks", "under", "bridge", "lantern", "quiet", "harbour", "Été", "größe"]
    base = [f"{rng.choice(words)}{rng.randrange(30)}" for _ in range(150)]
    texts: list[str | None] = [None, "", " ", "\t\n", "one", "ONE", "one two", "one  two", "a\x0bb", "a b", "x" * 50_000, "word " * 20_000]
    for changes in (0, 0, 2, 4, 7, 9, 12, 20, 40):
        copy = list(base)
        for _ in range(changes):
            copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    texts += ["line one\nline one\n\nline two", "the same five words here and the same five words here"] * 3
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like the operators' own ones must not get in their way.
    rows = [(i * 7 % 101, t, None, "hot" if i % 3 else None, 0, "x", "y") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id").cache()


@pytest.fixture(scope="module")
def labels(spark, docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"), (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_duplicates(docs):
    groups: dict[str, list[int]] = {}
    for r in docs.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or ""), []).append(r["doc_id"])
    found = _by_id(content_sort.exact_duplicates(docs))
    assert len(found) == docs.count()
    for text, ids in groups.items():
        for i in ids:
            want = (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
            assert tuple(found[i])[1:] == want


def test_groups_cut_by_range_boundaries(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "copy").otherwise(F.col("id").cast("string")).alias("text"))
    found = content_sort.exact_duplicates(rows)
    assert found.where("group_size = 2000 AND keep_id = 1").count() == 2000
    assert found.where("kept").count() == 1001


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates(docs, width):
    sets = {}
    for r in docs.collect():
        words = (r["text"] or "").encode().lower().split()
        sets[r["doc_id"]] = set(zip(*(words[k:] for k in range(width)))) if len(words) >= width else {tuple(words)} - {()}
    label = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    found = _by_id(minhash.near_duplicates(docs, width))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {
        i: (len(s), label[i], label[i] == i) for i, s in sets.items()
    }


def test_quality_measures(docs):
    found = _by_id(quality_rules.quality_filter(docs))
    for r in docs.collect():
        text = r["text"] or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        windows = list(zip(words, words[1:], words[2:]))
        seen: dict[tuple, int] = {}
        for w in windows:
            seen[w] = seen.get(w, 0) + 1
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
        got = found[r["doc_id"]]
        assert (got["n_words"], got["word_chars"], got["n_dup_lines"], got["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)
        )
        assert not (got["base_failed"] and got["kept"])


def test_quality_of_other_languages_and_lengths(spark):
    # Invented sentences; the last text has no words that any language uses often.
    texts = ["Não há nada para ver aqui, mas a casa da rua é um bom lugar.", "Пока мы шли домой, начался сильный дождь и стало темно.", "zxq vbn wrt plk mnb"]
    rows = [(i, " ".join(f"{t} {i}{n}{k}" for k in range(9) for n in (t.split()[k % 5],))) for i, t in enumerate(texts)]
    long = " ".join(f"the w{i}" for i in range(600_000))
    found = _by_id(quality_rules.quality_filter(spark.createDataFrame([*rows, (3, long)], "doc_id long, text string"), (quality_rules.Rule("stop_word_share", least=0.02),)))
    assert [found[i]["failed"] for i in range(4)] == [[], [], ["stop_word_share"], []] and found[3]["kept"]


def test_secrets_and_ledger(spark, docs, tmp_path):
    key = "0123456789abcdef" * 2  # made up
    rows = [(1, f"token = '{key}'"), (2, f"é token = '{key}'"), (3, f"token = '{key}'"), (4, None), (5, "password: token = abcdefgh"), (6, "AKIA" + "Q" * 16)]
    versions = spark.createDataFrame(rows, "path long, text string")
    ledger = str(tmp_path / "ledger")
    first = {r["path"]: [tuple(s) for s in r["spans"]] for r in secret_ledger.scan_versions(versions, ledger).collect()}
    assert first[1] == first[3] == [("assign", 0, 41), ("hex", 9, 41)]
    assert first[2] == [("assign", 2, 43), ("hex", 11, 43)]
    assert first[4] == first[5] == [] and first[6] == [("access", 0, 20)]
    rules = secret_ledger.rules_version(secret_ledger.DEFAULT_RULES)
    scanned = lambda: spark.read.parquet(f"{ledger}/rules={rules}").count()
    assert scanned() == 5
    secret_ledger.scan_versions(versions.union(spark.createDataFrame([(7, "new")], versions.schema)), ledger).collect()
    assert scanned() == 6
    # What an overlapping run would leave behind: every blob twice.
    path = f"{ledger}/rules={rules}"
    spark.createDataFrame(spark.read.parquet(path).collect(), spark.read.parquet(path).schema).write.mode("append").parquet(path)
    assert scanned() == 12 and secret_ledger.scan_versions(versions, ledger).count() == len(rows)


def test_url_rules_and_reputation(spark):
    urls = ["http://WWW.Example.com/en/1?x", "https://a.example.com/en/2", "ftp://net/es/", "http://good.org/a", "http://bad.org#x", "nothing", None, "http://x.example.com"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    outcomes = spark.createDataFrame([("good.org", 190.0, 200), ("bad.org", 5.0, 200), ("other.net", 90.0, 100)], "host string, good double, total long")
    found = {r["page_id"]: r for r in url_reputation.filter_urls(pages, outcomes).collect()}
    assert [(found[i]["rule"], found[i]["verdict"]) for i in range(8)] == [
        ("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("net/es/", "block"), (None, "allow"),
        (None, "block"), (None, "allow"), (None, "allow"), (None, "allow"),
    ]
    assert (found[0]["host"], found[0]["path"], found[4]["path"], found[5]["host"], found[6]["host"]) == ("www.example.com", "/en/1", "", "", "")


def test_hosts_without_labelled_pages(spark):
    # 10,000 labelled pages under one suffix, 48 % of them good, on hosts that differ widely.
    outcomes = spark.createDataFrame([(f"h{i}.net", 96.0 * (i % 2), 100) for i in range(100)], "host string, good double, total long")
    pages = spark.createDataFrame([(0, "http://new.net/"), (1, "http://h2.net/"), (2, "http://h1.net/"), (3, "http://sub.h1.net/")], "page_id long, url string")
    found = {r["page_id"]: r["verdict"] for r in url_reputation.filter_urls(pages, outcomes).collect()}
    assert found == {0: "allow", 1: "block", 2: "allow", 3: "allow"}


def test_registered_domains(spark):
    hosts = {"a.co.uk": ("a.co.uk", "co.uk"), "x.a.co.uk:80": ("a.co.uk", "co.uk"), "co.uk": ("co.uk", "co.uk"), "xco.uk": ("xco.uk", "uk"), "www.site.com.": ("site.com", "com"),
             "com": ("com", "com"), "10.0.0.1:8080": ("10.0.0.1", "10.0.0.1"), "": ("", ""), "b.a.de": ("a.de", "de")}
    names = url_reputation.reputation_names()
    rows = spark.createDataFrame([(h,) for h in hosts], "host string").select("host", names["domain"], names["suffix"]).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == hosts


def test_pages_show_whole_texts(spark):
    # Made-up pages; documents 1 and 2 open alike, 3 and 4 are copies with different labels.
    opening = "The same first line & more.\n"
    docs = spark.createDataFrame([(1, opening + "good <end>"), (2, opening + "bad end"), (3, "copy"), (4, " copy\n"), (5, ""), (6, None), (7, "never shown")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i in (1, 3, 5, 6)), 0) for i in range(1, 8)], "doc_id long, quality int, toxic int")
    page = lambda text: f"<body><p>menu</p><article><h1>The same</h1><p><b>{text}</p></article><footer>x</footer></body>"
    shown = [("a.org", page("The same first line &amp; more.<br><p>good &lt;end&gt;</p>")), ("a.org", page("The same first line &amp; more.<br>bad end")),
             ("b.org", page("copy")), ("b.org", page("copy")), ("c.org", page("unknown")), ("d.org", page("")), ("e.org", None), ("f.org", "copy")]
    pages = spark.createDataFrame([(i, f"http://{host}/", html) for i, (host, html) in enumerate(shown)], "page_id long, url string, html string")
    found = sorted(tuple(r) for r in url_reputation.page_outcomes(pages, docs, labels).collect())
    assert found == [("a.org", 0.0, 1), ("a.org", 1.0, 1), ("b.org", 1.0, 2)]


def test_shrinkage_against_plain_arithmetic(spark):
    counts = {"a.x.org": (9, 10), "b.x.org": (2, 10), "a.y.org": (5, 8), "c.z.net": (1, 6), "d.z.net": (0, 4), "e.v.net": (3, 3)}
    outcomes = spark.createDataFrame([(h, float(g), n) for h, (g, n) in counts.items()], "host string, good double, total long")
    found = {(r["level"], r["name"]): r["share"] for r in url_reputation.host_reputation(outcomes).collect()}
    prior = {"": sum(g for g, _ in counts.values()) / sum(n for _, n in counts.values())}
    for level, labels in (("suffix", 1), ("domain", 2), ("host", 3)):
        cut = lambda host, n: ".".join(host.split(".")[3 - n :])
        groups: dict[str, list[int]] = {}
        for host, (g, n) in counts.items():
            total = groups.setdefault(cut(host, labels), [0, 0])
            total[0] += g
            total[1] += n
        mean = {name: prior[".".join(name.split(".")[1:])] for name in groups}
        spread = sum(n * (g / n - mean[name]) ** 2 for name, (g, n) in groups.items())
        noise = {name: m * (1 - m) for name, m in mean.items()}
        extra = (spread - sum(noise.values())) / sum(noise[name] * (n - 1) for name, (_, n) in groups.items())
        weight = min(max(1 / extra - 1, 1.0), 200.0) if extra > 0 else 200.0
        prior = {name: (g + mean[name] * weight) / (n + weight) for name, (g, n) in groups.items()}
        for name, share in prior.items():
            assert abs(found[level, name] - share) < 1e-9


def test_license_labels(spark):
    texts = ["Released under the MIT License.", "CC BY-NC 4.0; cc by", "mit der MIT", None, "GNU General Public License, version 3. All rights reserved"]
    found = _by_id(license_rules.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i]["labels"] for i in range(5)] == ["mit", "cc-by,cc-by-nc-4.0", "", "", "gpl,gpl-3,reserved"]
    assert tuple(found[1])[1:5] == (7, 2, 0, 5)
    assert len(license_rules.signatures()) > 200


def test_packing_round_trip(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    rows = packing.pack_documents(docs, size=64).collect()
    ids: dict[int, bytes] = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] * 4 == len(ids.get(r["doc_id"], b"")) and r["length"] * 4 == len(r["ids"])
        ids[r["doc_id"]] = ids.get(r["doc_id"], b"") + r["ids"]
    for i, text in texts.items():
        want = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert ids[i] == b"".join(n.to_bytes(4, "little") for n in want)
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64


def test_packing_fills_sequences_across_files(spark):
    # Six tokens in every text of the first partition, four in those of the second.
    rows = [(i, " a" * (5 if i < 30 else 3)) for i in range(60)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), "doc_id long, text string")
    assert packing.pack_documents(docs, size=10).select("sequence_id").distinct().count() == 30


def test_packing_in_order():
    rng = random.Random(4)
    lengths = np.array([rng.randint(1, 64) for _ in range(5000)])
    found = list(packing.pack_in_windows(lengths, 64, 500))
    pieces, sequence, offset = (np.concatenate(x) for x in zip(*found))
    assert sorted(pieces) == list(range(5000))
    assert len(set(sequence)) == max(sequence) + 1 <= 1.01 * lengths.sum() / 64
    ends: dict[int, int] = {}
    for s, at, piece in sorted(zip(sequence, offset, pieces)):
        assert ends.get(s, 0) == at
        ends[s] = at + lengths[piece]
    assert max(ends.values()) <= 64
    # A sequence of the n-th window holds nothing from later windows.
    assert all(p.max() < 500 * (n + 1) for n, (p, _, _) in enumerate(found))


def test_special_tokens_stay_whole():
    folder = os.environ["TOKENIZER_DIR"]
    known, tokenizer = packing.load_tokenizer(f"{folder}/{packing.VOCABULARY}"), Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for text in ("end <|endoftext|> start", "<|endoftext|><|endoftext|>", "a<|endoftext|>\n\n b <|endoftext", "it's  <|endoftext|>  "):
        want = [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_OF_TEXT]
        assert packing.tokens_of(text, known).tolist() == want


@pytest.mark.parametrize("seed", range(6))
def test_mix_stays_within_a_block(seed):
    rng = random.Random(seed)
    weights = {f"s{i}": rng.choice([0.33337, 0.66663, 1e-5, rng.random(), 5.0]) for i in range(rng.randint(1, 12))}
    blocks = {s: rng.choice([1, 3, 40, rng.randint(1, 4000)]) for s in weights}
    slots = mixing.schedule(blocks, weights)
    order = [s for _, s in sorted((slot, s) for s, of in slots.items() for slot in of)]
    assert len(order) == sum(blocks.values()) and all(of == sorted(of) and len(set(of)) == len(of) for of in slots.values())
    ideal, placed = dict.fromkeys(blocks, 0.0), dict.fromkeys(blocks, 0)
    for source in order:
        placed[source] += 1
        room = 1.0
        # Sources advance together by weight; what one cannot use goes to the others.
        while room > 1e-9 and (open_ := [s for s in blocks if blocks[s] - ideal[s] > 1e-9]):
            total = sum(weights[s] for s in open_)
            step = min(room / total, *((blocks[s] - ideal[s]) / weights[s] for s in open_))
            for s in open_:
                ideal[s] += step * weights[s]
            room -= step * total
        assert all(abs(placed[s] - ideal[s]) < 1 + 1e-6 for s in blocks)


def test_mix_keeps_every_row(docs):
    mixed = mixing.in_mixed_order(docs)
    assert mixed.columns == docs.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, docs.collect()))


def test_sequences_follow_the_mix(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(" a a a").alias("text"), F.when(F.col("id") % 10 > 0, "web").otherwise("books").alias("source"), F.lit(1).alias("mixed_place"), F.lit(1).alias("row_id"))
    mixed = corpus_pipeline.mix(spark, rows, "").cache()
    assert set(mixed.columns) > set(rows.columns)
    place = next(c for c in mixed.columns if c.startswith("mixed_place_"))
    packed = corpus_pipeline.pack(spark, mixed.orderBy(F.desc(place)), "")
    order = lambda df, *by: [r["doc_id"] for r in df.orderBy(*by).select("doc_id").collect()]
    assert order(packed, "sequence_id", "offset") == order(mixed, place)


def test_repeated_and_missing_ids(spark, tmp_path):
    # Invented rows: an id twice with one text, an id with two texts, and rows without id.
    rows = [(1, "a b"), (1, "a b"), (2, "secret = abcdef1"), (2, "token: zyxwvu9"), (None, "a b"), (None, "passwd=qwerty77")]
    odd = spark.createDataFrame([(i, t, None, "web", 0, "x", "y") for i, t in rows], SCHEMA).repartition(2)
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r["doc_id"], r["text"]) for r in mixing.in_mixed_order(odd).collect()), key=key) == sorted(rows, key=key)
    groups = content_sort.exact_duplicates(odd).where("group_size = 3").select("doc_id", "keep_id", "kept").collect()
    assert sorted(map(tuple, groups), key=str) == [(1, 1, False), (1, 1, True), (None, 1, False)]
    found = secret_ledger.scan_versions(odd, str(tmp_path / "ledger"), key="doc_id").collect()
    assert sorted((str(r["doc_id"]), len(r["spans"])) for r in found) == [("1", 0), ("1", 0), ("2", 1), ("2", 1), ("None", 0), ("None", 1)]
    assert minhash.near_duplicates(odd).count() == len(rows)


@pytest.mark.parametrize("text, label", [
    ("GPL3", "gpl-3"), ("GPLv3", "gpl-3"), ("the LGPL", "lgpl"), ("AGPL", "agpl"), ("BSD 3-Clause License", "bsd-3-clause"),
    ("Creative Commons Attribution-Non-Commercial", "cc-by-nc"), ("SPDX-License-Identifier: Apache-2.0", "apache-2.0"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted", "bsd"),
])
def test_license_forms(text, label):
    words = b" " + b" ".join(text.encode().translate(license_rules._WORD_BYTES).split()) + b" "
    assert {r.label for _, _, r in license_rules.detect(words, license_rules.signatures())} == {label}


def test_pipeline_drops_rows_not_ids(spark, tmp_path):
    # Invented rows; "gromblic" stands for an insult.
    texts = [(i, f"{'gromblic' if i % 3 == 0 else 'friendly'} words number {i}") for i in range(300)]
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    odd = [(3, "a clean text under the id of another"), (None, "gromblic without an id"), (1, "friendly words number 1"), (None, "friendly words number 2")]
    docs = spark.createDataFrame([(*t, 1, 1) for t in texts + odd], "doc_id long, text string, row_id int, mixed_place int").repartition(3)
    kept = saved(corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)), "clean")
    assert kept.where("text LIKE '%gromblic%'").count() == 0 and kept.count() == 203
    kept = corpus_pipeline.drop_copies(spark, kept, "").cache()
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == sorted([t for t in texts if t[0] % 3] + odd[:1])
    twice = spark.createDataFrame([(5, "one two three four five six")] * 2 + [(None, "One two three four five six")], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, twice, "").collect()] == [5]


def test_license_containment():
    rules = license_rules.signatures()
    rng = random.Random(5)
    words = "licensed under the terms of the gnu general public license v2 or mit license apache license version 2 0 affero cc by sa 4 0".split()
    for _ in range(200):
        text = f" {' '.join(rng.choice(words) if rng.random() < 0.3 else w for w in words * 2)} ".encode()
        found = [(m.start(), m.end(), r) for r in rules if r.keyword in text for m in r.pattern.finditer(text)]
        over = lambda x, y: x[0] <= y[0] and y[1] <= x[1] and (x[2].priority, x[1] - x[0]) > (y[2].priority, y[1] - y[0]) and x[2].priority >= y[2].priority
        expected = {(a, b) for a, b, r in found if not any(over(x, (a, b, r)) for x in found)}
        assert {(a, b) for a, b, _ in license_rules.detect(text, rules)} == expected


def test_disguised_words(spark):
    docs = spark.createDataFrame([("you are an idiot and a clown " * 20,)], "text string")
    words = Restorer(character_model(docs))
    for text in ("1d10t", "i d i o t", "idiooot", "i.d.i.o.t", "!diot"):
        assert "idiot" in words.words(text)
    assert words.words(None) == set()
    assert words.words("you are a i d i o t") >= {"a", "idiot"}
    assert words.words("y o u i d i o t") >= {"you", "idiot"}
    # Tokens of any length, with punctuation between words or letters.
    assert words.words("1d10t,you.clown") >= {"idiot", "you", "clown"}
    assert words.words(".".join("youareanidiotandaclown" * 20)) >= {"you", "are", "an", "idiot", "and", "clown"}
    assert words.words("c10wn" + "0123456789" * 5_000 + ",1d10t " + "1 2 3 4 " * 5_000) == {"clown", "idiot"}
    whole = " ".join("you are an idiot and a clown".replace(" ", "") * 200)
    assert {w for w in words.words(whole) if len(w) > 1} == {"you", "are", "an", "idiot", "and", "clown"}


def test_classifiers_on_odd_rows(docs, labels):
    for scored in (classify_quality(docs, labels), score_toxicity(docs, labels), classify_quality(docs, labels.limit(0)), score_toxicity(docs, labels.limit(0))):
        rows = scored.collect()
        assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows)


def test_empty_tables(spark, docs, labels):
    none = docs.limit(0)
    for result in (
        content_sort.exact_duplicates(none), minhash.near_duplicates(none), quality_rules.quality_filter(none), license_rules.scan_licenses(none),
        packing.pack_documents(none), mixing.in_mixed_order(none), classify_quality(none, labels), score_toxicity(none, labels),
    ):
        assert result.count() == 0


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    for scored, target in ((classify_quality(docs, labels), "quality"), (score_toxicity(docs, labels), "toxic")):
        tested = scored.join(labels, "doc_id").where("held_out").select(F.avg((F.col("predicted") == F.col(target)).cast("int"))).first()[0]
        assert tested > 0.93


def test_pipeline(spark, data_root):
    folder = f"{data_root}/sf0.001"
    packed = corpus_pipeline.run(spark, folder)
    ids = packed.select("doc_id").distinct()
    whole = spark.read.parquet(f"{folder}/documents.parquet")
    assert 0 < ids.count() < whole.count()
    assert ids.join(whole, "doc_id", "left_anti").count() == 0
