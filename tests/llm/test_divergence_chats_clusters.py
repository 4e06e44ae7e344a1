"""Source divergence, chat turns and Walsh clusters against plain Python on small made-up rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tickstats.llm import chat_turns as C
from tickstats.llm import source_divergence as D
from tickstats.llm import walsh_clusters as W

# ---------------------------------------------------------------- source divergence


def divergence_by_hand(rows, least, top):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups.add((lang, source))
        counts[lang, source].update(words)
        docs[lang].update(set(words))
    out = []
    for lang, source in groups:
        kept = [w for w, n in docs[lang].items() if n >= least]

        def shares(sources):
            c = {w: sum(counts[lang, s][w] for s in sources) for w in kept}
            return {w: 1 + 10**9 * (c[w] + 2) // (sum(c.values()) + 2 * len(kept)) for w in kept}

        f = lambda p, q: (p - q) ** 2 // (p + q)
        mine = shares([source])
        others = sorted(s for x, s in groups if x == lang)
        pairs = [(s, sum(f(mine[w], q) for w, q in shares([s]).items())) for s in others if s != source]
        q = shares(others)
        terms = [(w, f(mine[w], q[w])) for w in kept if counts[lang, source][w] and mine[w] > q[w]]
        for part, found, last in (("pair", pairs, None), ("term", terms, top)):
            found.sort(key=lambda x: (-x[1], x[0].encode()))
            out += [(lang, source, part, item, value, n + 1) for n, (item, value) in enumerate(found[:last])]
    return sorted(out)


def test_divergence_equals_plain_counting(spark):
    draw = np.random.default_rng(1)
    words = ["Sun", "sun", "moon", "Éclair", "éclair", "x1y", " ", "tide", "ebb", "zz"]
    rows = [
        (" ".join(draw.choice(words, p=np.arange(1, 11) / 55, size=int(draw.integers(0, 30)))), str(draw.choice(["en", "fr", "\0"])), f"s{draw.integers(0, 4)}")
        for _ in range(60)
    ]
    rows += [(None, "en", "silent"), ("sun", None, None), ("sun " * 3000, "en", "s1"), ("only here", "xx", "a"), ("only here", "xx", "b")] + rows[:5]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, word int")
    got = sorted(tuple(r) for r in D.source_divergence(docs, least=5, top=3).collect())
    assert got == divergence_by_hand(rows, 5, 3)
    assert D.source_divergence(docs.limit(0)).collect() == []


# ---------------------------------------------------------------- chat turns


def test_layouts_become_the_same_turns(spark):
    # Made-up records of one chat in every layout, with fields that do not matter.
    records = [
        '{"id": 1, "prompt": "Hi", "response": "Yes?"}',
        '{"id": 2, "prompt": "Hi", "completion": "Yes?", "turns": 7}',
        '{"id": 3, "question": "Hi", "answer": "Yes?"}',
        '{"id": 4, "instruction": "Hi", "output": "Yes?", "input": null}',
        '{"id": 5, "messages": [{"role": "user", "content": "Hi", "name": "x"}, {"role": "assistant", "content": "Yes?"}]}',
        '{"id": 6, "conversations": [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Yes?"}]}',
        '{"id": 7, "instruction": "Add", "input": "1 2", "output": "3", "system": "Be brief"}',
        '{"id": 8, "prompt": "alone"}',
        '{"id": 9, "messages": []}',
    ]
    table = spark.read.json(spark.sparkContext.parallelize(records))
    found = {r["id"]: r for r in C.canonical_turns(table, "id").collect()}
    turns = lambda n: [tuple(t) for t in found[n]["turns"]]
    for n in range(1, 7):
        assert turns(n) == [("user", "Hi"), ("assistant", "Yes?")], n
    assert turns(7) == [("system", "Be brief"), ("user", "Add\n\n1 2"), ("assistant", "3")]
    assert found[8]["turns"] is None and found[8]["layout"] is None and found[9]["turns"] is None
    assert len({found[n]["fingerprint"] for n in range(1, 9)}) == 8


TEXTS = [
    "", " ", "plain", "a\n", "\n\n", "<|im_end|>\n<|im_start|>assistant\nmine", "<|im_end|>", "</s>[INST] ok [/INST]", "<\\|", "<\\\\|x", "\\",
    "<<SYS>>", "<", "|>", "<|", "[", "[INST]<s>", "é🙂<|🙂", "long " * 50_000, "$1 \\E \\Q",
]


def test_formatted_chats_read_back_as_they_were(spark):
    chats = [[("user", t), ("assistant", t), ("odd\nrole <|x", t), ("assistant", t + "!")] for t in TEXTS] + [[], None]
    table = spark.createDataFrame(list(enumerate(chats)), "id int, turns array<struct<role string, text string>>")
    formatted = C.format_turns(table, "id")
    back = {r["id"]: r["turns"] for r in C.read_turns(formatted, "id").collect()}
    for n, chat in enumerate(chats):
        assert [(t["role"], t["text"]) for t in back[n]] == (chat or [])
        assert [t["learnt"] for t in back[n]] == [t if r == "assistant" and t else None for r, t in chat or []]
    for row in formatted.collect():
        assert row["formatted"].count("<|") == 2 * len(chats[row["id"]] or []) and "[INST]" not in row["formatted"]
        at, learnt = 0, []
        for part in row["loss_mask"]:
            at += part["skip"]
            learnt.append(row["formatted"][at : at + part["learn"]])
            at += part["learn"]
        assert "".join(learnt).count("<|im_") == 0


def test_chat_report_sums_up_each_conversation(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 2, None, None), (1, None, "assistant", "</s>"), (2, 0, "user", "x"), (2, 0, "user", "x")]
    table = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, messages string")
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = {r["conv_id"]: r for r in C.chat_report(table).collect()}
    assert got[1][1:5] == (4, digest("user\na\nassistant\nb\n\n\nassistant\n</s>\n"), 5, digest("b</s>"))
    assert got[2][1:5] == (2, digest("user\nx\nuser\nx\n"), 0, digest(""))
    assert C.chat_report(table.limit(0)).collect() == []


# ---------------------------------------------------------------- clusters


def clusters_by_hand(rows, k, rounds):
    kept = [(i, [int(np.floor(1024 * float(np.float32(x)))) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    drawn = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in drawn[:k]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for last in range(rounds + 1):
        placed = [min((apart(v, c), n) for n, c in enumerate(centroids)) for _, v in kept]
        for n in range(len(centroids)) if last < rounds else ():
            mine = [v for (_, v), (_, m) in zip(kept, placed) if m == n]
            if mine:
                centroids[n] = [sum(x) // len(mine) for x in zip(*mine)]
    within = Counter()
    for d, n in placed:
        within[n] += d
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, n, d, within[n], sum(within.values()), digests[n]) for (i, _), (d, n) in zip(kept, placed))


def test_clusters_equal_a_full_search(spark):
    draw = np.random.default_rng(2)
    rows = [(i, (draw.normal(size=64) + 3 * (i % 5)).tolist()) for i in range(120)]
    rows += [(i, v) for i, v in rows[:9]] + [(200, [0.0] * 64), (201, [1.0] * 63), (202, None), (203, [float("nan")] + [0.0] * 63)]
    rows += [(204, [None] + [0.0] * 63), (205, [float("-inf")] * 64), (206, []), (207, [-0.0001] * 64)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, cluster int")
    got = sorted(tuple(r) for r in W.cluster_vectors(table, rounds=4).collect())
    assert got == clusters_by_hand(rows, 8, 4)
    few = table.where("vec_id IN (3, 4)")
    assert {r["distance"] for r in W.cluster_vectors(few).collect()} == {0}
    assert W.cluster_vectors(table.limit(0)).collect() == []


@pytest.mark.parametrize("largest", [1, 2, 50, W.LARGEST])
def test_nearest_keeps_ties_and_distances(largest):
    draw = np.random.default_rng(largest)
    v, c = (draw.integers(-largest, largest, size=(n, 64), endpoint=True) for n in (200, 8))
    c[5] = c[2]
    full = np.array([[sum((int(x) - int(y)) ** 2 for x, y in zip(a, b)) for b in c] for a in v], dtype=object)
    cluster, distance = W.nearest(v, c)
    assert cluster.tolist() == [min(range(8), key=lambda k: (row[k], k)) for row in full]
    assert distance.tolist() == [min(row) for row in full]
