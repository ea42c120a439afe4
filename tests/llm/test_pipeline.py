"""The stages of the pipeline on odd rows, and the whole pipeline on small tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from tessera.llm import decontamination, exact_dedup, jaccard_join, language_id
from tessera.sources.tables import read_table

SCHEMA = "doc_id long, text string"
LONG = " ".join(f"w{i}" for i in range(60))


def kept(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_exact_copies_go_row_by_row(spark):
    rows = [(6, "x"), (6, "only here"), (9, "x"), (7, "twice"), (7, "twice"), (None, "x"), (None, "lone"), (None, None)]
    found = kept(exact_dedup.drop_exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()))
    assert found == Counter([(6, "only here"), (9, "x"), (7, "twice"), (None, "lone"), (None, None)])


def test_similar_texts_go_row_by_row(spark):
    rows = [(5, LONG), (5, "something else entirely that stands alone here"), (8, LONG + " end"), (8, "and this text also is unlike all others"),
            (3, None), (3, None)]
    found = kept(jaccard_join.keep_one_of_similar(spark.createDataFrame(rows, SCHEMA)))
    assert found == Counter(rows) - Counter([rows[2]])


def test_contaminated_rows_stay_as_many(spark):
    item = " ".join(f"test{i}" for i in range(12))
    rows = [(1, f"{LONG} {item}"), (1, f"{LONG} {item}"), (None, f"{item} {LONG}"), (2, LONG), (4, item)]
    items = spark.createDataFrame([("a", item)], "item_id string, text string")
    found = decontamination.remove_contamination(spark.createDataFrame(rows, SCHEMA), items).collect()
    assert Counter((r.doc_id, r.text.strip()) for r in found) == Counter([(1, LONG), (1, LONG), (None, LONG), (2, LONG)])


def test_unlabelled_corpus_stays_whole_and_short_texts_are_learned(spark):
    # Made-up sentences, too short or too long for the preferred sizes.
    rows = [(i, f"the house is number {i}", "en") for i in range(20)] + \
           [(20 + i, f"la maison est au numéro {i} de cette rue " * 700, "fr") for i in range(20)]
    docs = spark.createDataFrame(rows, SCHEMA + ", lang string")
    assert language_id.learn_languages(docs).languages == ["en", "fr"]
    unlabelled = docs.withColumn("lang", docs.lang.substr(9, 1)).replace("", None, "lang")
    assert language_id.keep_identified(unlabelled, language_id.learn_languages(unlabelled)).count() == 40
