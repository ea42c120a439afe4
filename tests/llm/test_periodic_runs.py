"""Periodic runs against a search of all periods, word by word."""

from __future__ import annotations

import random
import re

import pytest

from tessera.llm.periodic_runs import collapse_runs, describe_runs, find_runs


def plain_runs(words: list, power: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """Every maximal stretch of each period that has no smaller period."""
    found = []
    for period in range(1, len(words) // power + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, power * period):
                stretch = words[start:end]
                if not any(all(x == y for x, y in zip(stretch, stretch[p:])) for p in range(1, period)):
                    found.append((start, end - start, period))
            start = end - period + 1
    return sorted(found)


def plain_collapsed(text: str | None) -> tuple[list, str]:
    words = re.findall(r"[^ \t-\r]+", text or "")
    runs = plain_runs(words)
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.mark.parametrize("power, least", [(2, 2), (3, 5), (4, 6)])
def test_all_runs_of_random_words(power, least):
    draw = random.Random(power)
    for _ in range(400):
        words = [draw.randrange(draw.choice((1, 2, 3))) for _ in range(draw.randrange(60))]
        if words and draw.random() < 0.5:
            words += words[-draw.randrange(1, 9):] * draw.randrange(1, 7) + words[:5]
        assert find_runs(words, power, least) == plain_runs(words, power, least)


#: Made-up texts with and without repetition.
TEXTS = [None, "", " \t\n", "one", "a a a a a", "a a a a a a", " so so so so so so good\n", "x y " * 4, "x y " * 3 + "x",
         "start " + "ab cd ef " * 9 + "ab end", "a b " * 5 + "b a " * 5, ("a " * 7 + "b ") * 6, "é ü\tñ " * 8 + "日本",
         "line of text\r\n" * 2000, "the cat and the dog and the cat and the dog saw the cat"]


def test_texts_match_a_plain_search(spark):
    rows = [(i // 2 if i else None, text, 0) for i, text in enumerate(TEXTS * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int").repartition(3)
    found = sorted(((r.doc_id or -1, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect()), key=str)
    assert found == sorted(((key or -1, *plain_collapsed(text)) for key, text, _ in rows), key=str)


def test_description(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c b c b c b c"), (2, "plain"), (3, None)], "doc_id long, text string")
    first, second, third = (tuple(r) for r in describe_runs(docs).orderBy("doc_id").collect())
    assert first[:6] == (1, 2, 0, 6, 1, 6000)
    assert second[1:6] == third[1:6] == (0, None, None, None, None)
    # SHA-256 of nothing.
    assert second[6] == third[6] == third[7] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_empty_table(spark):
    assert describe_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
