"""Toxicity scores: exact search, held-out accuracy and odd rows."""

import numpy as np

from tessera.llm import toxicity


def index(vectors, toxic, clean):
    n = vectors.shape[1]
    entry, term = np.nonzero(vectors)
    return toxicity.Neighbours(np.arange(n, dtype=np.uint64), {}, np.ones(n),
                               np.searchsorted(entry, np.arange(len(vectors) + 1)), term, vectors[entry, term],
                               toxic, clean, list(range(len(vectors))), 0.1)


def search(found, query):
    """Look up one vector of unit length."""
    term = np.flatnonzero(query)
    return next(found.search(np.zeros(len(term), int), term, np.exp(query[term] - 1), 1))


def test_search_equals_full_search():
    random = np.random.default_rng(3)
    vectors = random.random((400, 13)) * (random.random((400, 13)) < 0.3)
    vectors[:, -1] = 0.2
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    toxic = random.integers(0, 2, 400).astype(float)
    full = index(vectors, toxic, 1 - toxic)
    for query in vectors[::40]:
        cosines = np.round(vectors @ query, 9)
        order = np.argsort(-cosines, kind="stable")
        near = order[:toxicity.NEIGHBOURS]
        nearness = 1 / (1.02 - cosines[near])
        score, entry, cosine = search(full, query)
        assert cosine == cosines[order[0]] and cosines[entry] == cosine
        if cosines[near[-1]] > cosines[order[toxicity.NEIGHBOURS]]:  # no tie at the border
            assert np.isclose(score, (nearness * toxic[near]).sum() / nearness.sum())


def test_places_go_to_examples_whatever_they_stand_for():
    vectors = np.array([[1, 0.01 * i, 0.2] for i in range(40)])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    toxic = (np.arange(40) % 3 == 0).astype(float)
    found = index(vectors, toxic, 1 - toxic)
    found.weights = 30.0, 60.0
    near = np.arange(toxicity.NEIGHBOURS)
    votes = np.where(toxic, 30, 60)[near] / (1.02 - np.round(vectors @ vectors[0], 9)[near])
    assert np.isclose(search(found, vectors[0])[0], (votes * toxic[near]).sum() / votes.sum())


def made_up(spark, n=400):
    """Made-up texts: those with one of two insults are toxic."""
    random = np.random.default_rng(7)
    words = [f"{a}{b}" for a in ("plain", "usual", "green", "table") for b in "abcdefgh"]
    rows = []
    for i in range(n):
        text = list(random.choice(words, 30))
        if i % 4 == 0:
            text[5] = text[20] = "Rotterish" if i % 8 else "grumblefink"
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_accuracy(spark):
    docs = made_up(spark)
    found = toxicity.learn_toxicity(docs, docs.filter("doc_id % 5 != 0"))
    rows = toxicity.score_toxicity(docs, found).join(docs, "doc_id").filter("doc_id % 5 = 0").collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in rows)
    assert all(r.terms for r in rows if r.toxic)


def test_edited_copy_of_an_example_without_insults_is_found(spark):
    # Made-up words that no other text has.
    told = [f"{a}{b}" for a in ("silver", "harbour", "lantern") for b in "abcdefgh"]
    more = [(1001, " ".join(told), 1), (1002, " ".join(told[2:] + ["plaina"]), 0)]
    docs = made_up(spark).unionByName(spark.createDataFrame(more, "doc_id long, text string, toxic int"))
    found = toxicity.learn_toxicity(docs, docs.filter("doc_id != 1002"))
    row = toxicity.score_toxicity(docs.filter("doc_id = 1002"), found).first()
    assert row.nearest == "1001" and 0.8 < row.cosine < 1


def test_odd_rows(spark):
    docs = made_up(spark).drop("toxic")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "rotterish " * 9000), (-4, "?!")],
                                docs.schema).selectExpr("*", "1 AS score", "2 AS label")
    found = toxicity.learn_toxicity(docs, made_up(spark).selectExpr("*", "1 AS label"))
    rows = {r.doc_id: r for r in toxicity.score_toxicity(odd, found).collect()}
    assert rows[-3].score > 0.5 and all(0 <= rows[k].score < 0.3 for k in (-1, -2, -4))
    empty = toxicity.learn_toxicity(docs, made_up(spark).limit(0))
    assert {r.score for r in toxicity.score_toxicity(odd, empty).collect()} == {0.0}
    assert toxicity.score_toxicity(odd.limit(0), found).count() == 0
