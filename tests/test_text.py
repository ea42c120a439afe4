"""Tokenisers and the vocabulary filters."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from tessera.functions.text import space_tokens, word_tokens
from tessera.plans.corpus import vocabulary


def _tokens(spark, fn, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    return [r[0] for r in df.select(fn(F.col("text"))).collect()]


def test_word_tokens(spark):
    texts = ["..Hello, World!!", "!!!", "", "café au lait", "a_b-C9\nNext"]
    assert _tokens(spark, word_tokens, texts) == [
        ["", "hello", "world"], [], [], ["caf", "au", "lait"], ["a_b", "c9", "next"]]


def test_space_tokens(spark):
    texts = ["A  b  ", "x\ny z", ""]
    assert _tokens(spark, space_tokens, texts) == [["a", "", "b"], ["x\ny", "z"], [""]]


def test_vocabulary_filters(spark):
    docs = spark.createDataFrame(
        [("g/1", "The cat and the cat sat 9lives x x"), ("g/2", "Cat dog dog a1 the")],
        "path string, text string")
    vocab = {r.token: r.n for r in vocabulary(docs).collect()}
    # 'the', 'and' are stop words, '9lives'/'a1' carry digits, 'x' is one letter, 'sat' occurs once.
    assert vocab == {"cat": 3, "dog": 2}


def test_only_spaces_at_the_very_end_are_stripped(spark):
    rows = [("foo  \n",), ("foo  ",), (" a  b ",)]
    got = [r.t for r in spark.createDataFrame(rows, "x string").select(space_tokens(F.col("x")).alias("t")).collect()]
    assert got == [["foo", "", "\n"], ["foo"], ["", "a", "", "b"]]


def test_long_runs_of_other_scripts_take_linear_time(spark):
    began = time.monotonic()
    text = F.concat(F.lit("one "), F.repeat(F.lit("漢"), 200_000), F.lit(" two"))
    assert spark.range(1).select(F.size(word_tokens(text))).first()[0] == 2
    assert time.monotonic() - began < 10
