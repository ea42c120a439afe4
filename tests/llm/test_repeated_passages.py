"""Repeated passages against a count of all strings."""

from collections import Counter

import numpy as np

from tessera.llm import repeated_passages
from tessera.sources.tables import read_table


def by_hand(docs, length):
    texts = {key: (text or "").encode() for key, text in docs}
    seen = Counter(t[i:i + length] for t in texts.values() for i in range(len(t) - length + 1))
    out = {}
    for key, t in texts.items():
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out[key] = (kept, len(t), len(t) - len(kept), int((gone[1:] < gone[:-1]).sum()))
    return out


def found(docs, length):
    return {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans)
            for r in repeated_passages.remove_repeated_passages(docs, length).collect()}


def test_whole_table(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").select("doc_id", "text")
    expected = by_hand(docs.collect(), 200)
    assert sum(removed for _, _, removed, _ in expected.values()) > 0
    assert found(docs, 200) == expected


def test_odd_texts(spark, monkeypatch):
    random = np.random.default_rng(2)
    letters = lambda n: "".join(random.choice(list("abé "), n))
    passage, other = letters(150), letters(60)
    rows = [(1, None), (2, ""), (3, "a" * 300), (4, "xy" * 120), (5, letters(40) + passage + letters(30)),
            (6, passage[20:120]), (7, letters(10) + passage[:90] + letters(80) + passage[40:]), (8, other), (9, other),
            (10, letters(80) + other + other), (11, "short"), (12, other[:49]), (13, other[:50])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS low", "2 AS kept")
    assert found(docs, 50) == by_hand(rows, 50)
    monkeypatch.setattr(repeated_passages, "BATCH", 2)
    monkeypatch.setattr(repeated_passages, "STRETCH", 64)
    assert found(docs, 50) == by_hand(rows, 50)
    assert found(docs.limit(0), 50) == {}
