"""Similar texts against a comparison of all pairs."""

import re

import numpy as np

from tessera.llm import jaccard_join
from tessera.llm.components import connected_components
from tessera.session import OUTPUT_CONF
from tessera.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, n):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1)))


def by_hand(docs, n, percent):
    sets = {key: shingles(text, n) for key, text in docs}
    root = {key: key for key in sets}
    keys = sorted((k for k in sets if sets[k]), key=lambda k: len(sets[k]))
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if percent * len(sets[b]) > 100 * len(sets[a]):
                break
            both = len(sets[a] & sets[b])
            if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {key: (len(s), root[key]) for key, s in sets.items()}


def found(docs, n, percent):
    return {r.doc_id: (r.n_ngrams, r.component)
            for r in jaccard_join.similar_texts(docs, words=n, percent=percent).collect()}


def test_whole_table(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").select("doc_id", "text")
    assert found(docs, 3, 90) == by_hand(docs.collect(), 3, 90)


def edited_copies(spark, seed):
    random = np.random.default_rng(seed)
    rows = []
    for family in range(12):
        base = [f"w{family}x{i}" for i in range(random.integers(1, 90))]
        for _ in range(random.integers(1, 14)):
            text = list(base)
            for _ in range(random.integers(0, 4)):
                text[random.integers(len(text))] = str(random.integers(99))
            rows.append((len(rows), " ".join(text)))
    rows += [(-1, None), (-2, ""), (-3, " \n"), (-4, "A b"), (-5, "a\tB")]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS name", "2 AS component")


def test_edited_copies(spark, monkeypatch):
    docs = edited_copies(spark, 4)
    expected = by_hand(docs.select("doc_id", "text").collect(), 3, 90)
    assert len({c for _, c in expected.values()}) < 80
    assert found(docs, 3, 90) == expected
    assert found(docs, 5, 80) == by_hand(docs.select("doc_id", "text").collect(), 5, 80)
    monkeypatch.setattr(jaccard_join, "PART_TEXTS", 3)  # families are joined in many parts
    assert found(docs, 3, 90) == expected
    kept = jaccard_join.keep_one_of_similar(docs, words=3, percent=90)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {c for _, c in expected.values()}


def test_empty_table(spark):
    assert found(spark.createDataFrame([], "doc_id long, text string"), 3, 90) == {}


def test_components_of_long_chain(spark):
    chain = spark.range(300).selectExpr("id * 7919 % 301 AS a", "(id + 1) * 7919 % 301 AS b")
    rows = connected_components(chain.union(spark.sql("SELECT 900L, 901L UNION ALL SELECT 5L, 5L"))).collect()
    assert {r.node: r.component for r in rows} == {**{i: 0 for i in range(301)}, 900: 900, 901: 900}


def test_stored_tables_are_smaller_than_the_texts(spark, tmp_path):
    # Made-up texts of random words, which hardly compress.
    draw = np.random.default_rng(4)
    rows = [(i, " ".join(f"{w:x}" for w in draw.integers(0, 1 << 40, 400))) for i in range(300)]
    before = spark.conf.get(OUTPUT_CONF)
    spark.conf.set(OUTPUT_CONF, str(tmp_path))
    try:
        found = jaccard_join.similar_texts(spark.createDataFrame(rows, "doc_id long, text string"))
        assert found.filter("component != doc_id").count() == 0
    finally:
        spark.conf.set(OUTPUT_CONF, before)
    stored = sum(f.stat().st_size for f in tmp_path.rglob("*.parquet") if f.is_file())
    assert stored < 0.1 * sum(len(text) for _, text in rows)
