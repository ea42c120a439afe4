"""Exact duplicates against SQL over the tables and against hand-made groups."""

import os

from support import assert_same_rows

from tessera.llm import exact_dedup


def test_matches_sql_on_whole_table(spark, small_dir):
    got = exact_dedup.document_copies(spark, small_dir)
    assert assert_same_rows(got, exact_dedup.DOCUMENT_COPIES_SQL, small_dir) > 0


def test_matches_sql_on_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = exact_dedup.document_copies(spark, folder)
    assert_same_rows(got.distinct(), exact_dedup.DOCUMENT_COPIES_SQL.replace("SELECT", "SELECT DISTINCT", 1),
                     folder)


def test_null_empty_and_same_head(spark):
    head = "h" * 300
    rows = [(1, None, "a"), (2, "", "b"), (3, head + "x", "c"), (4, head + "y", "d"), (5, head + "x", "e"),
            (6, "x", "f"), (6, "x", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id string")
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert got == {(1, 2, 2, False), (2, 2, 2, True), (3, 5, 2, False), (4, 4, 1, True), (5, 5, 2, True),
                   (6, 6, 2, True)}
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 4, 5, 6]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.exact_duplicates(docs).count() == 0
