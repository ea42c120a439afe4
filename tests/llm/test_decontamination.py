"""Benchmark passages against a plain-Python search."""

import re

from tessera.llm import decontamination
from tessera.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_hand(docs, items, window=10):
    wanted = {}
    for name, text in items:
        words = WORD.findall(lower(text))
        n = min(window, len(words))
        for i in range(len(words) - n + 1) if n else ():
            wanted.setdefault(tuple(words[i:i + n]), set()).add(name)
    out = {}
    for key, text in docs:
        words, hit, names = WORD.findall(lower(text)), set(), set()
        for n in {len(w) for w in wanted}:
            for i in range(len(words) - n + 1):
                if (w := tuple(words[i:i + n])) in wanted:
                    hit.update(range(i, i + n))
                    names |= wanted[w]
        out[key] = (len(words), len(hit), sorted(str(x) for x in names if x is not None))
    return out


def found(docs, items):
    return {r.doc_id: (r.n_words, r.n_hit, r["items"])
            for r in decontamination.find_contamination(docs, items).collect()}


def test_whole_tables(spark, small_dir):
    docs, items = (read_table(spark, small_dir, t) for t in ("documents", "benchmark"))
    expected = by_hand(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert found(docs, items) == expected
    assert any(hit for _, hit, _ in expected.values())


def odd_tables(spark):
    ten = "one two three four five six seven eight nine ten"
    docs = [(1, f"Before, {ten.upper()}; after"), (2, None), (3, ""), (4, "short ITEM here"), (5, "!!"),
            (6, ten.replace(" ", "-") + " eleven"), (7, "nothing of the kind"), (8, f"{ten} élan {ten}")]
    items = [(1, ten), (1, ten), (2, "short item"), (3, None), (4, "?"), (None, "kind"),
             (5, ten + " eleven twelve")]
    return (spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame(items, "item_id long, text string"))


def test_odd_rows(spark):
    docs, items = odd_tables(spark)
    expected = by_hand(docs.collect(), items.collect())
    assert found(docs, items) == expected
    assert expected[6][1:] == (11, ["1", "5"])


def test_several_passes_agree(spark, monkeypatch):
    docs, items = odd_tables(spark)
    once = sorted(map(str, decontamination.find_contamination(docs, items).collect()))
    monkeypatch.setattr(decontamination, "MAX_PASS_BYTES", 40)
    assert sorted(map(str, decontamination.find_contamination(docs, items).collect())) == once


def test_removal_keeps_clean_rows_and_columns(spark):
    docs, items = odd_tables(spark)
    extra = docs.selectExpr("doc_id", "text", "'x' AS items", "1 AS n_hit")
    left = {r.doc_id: r.text for r in decontamination.remove_contamination(extra, items).collect()}
    assert left[7] == "nothing of the " and left[2] is None and left[3] == ""
    assert 1 not in left and 6 not in left
    assert decontamination.remove_contamination(extra, items).columns == extra.columns


def test_empty_tables(spark):
    docs, items = odd_tables(spark)
    assert all(v[1:] == (0, []) for v in found(docs, items.limit(0)).values())
    assert found(docs.limit(0), items) == {}
