"""Tokenising a newsgroup corpus and building its vocabulary.

Input: ``posts`` (path "train/GROUP/NUMBER", full text).  Tokens are exploded
from each document and counted with one grouped aggregation; Spark combines
counts map-side, so frequent words ("the") never concentrate in one task.
Filters on the token itself (digits, stop words, length) run before the
shuffle; the minimum-count filter runs after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import (STOP_WORDS, has_digit, is_vocabulary_candidate, space_tokens,
                                    word_tokens)
from tessera.operators.features import hash_unit
from tessera.operators.ranking import top_k, top_n_per_group
from tessera.operators.sizing import collect_bounded
from tessera.plans.common import parent_folder
from tessera.session import new_run_dir
from tessera.sources.tables import read_table, write_table

MIN_COUNT = 2


def posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "posts")


def word_token_rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.explode(word_tokens(F.col("text"))).alias("token"))


def vocabulary(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Token counts over the corpus after the digit, stop-word, length and rarity filters."""
    tokens = word_token_rows(docs).filter(is_vocabulary_candidate(F.col("token")))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") >= min_count)


def corpus_group_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents per newsgroup (the parent folder of the path)."""
    return (posts(spark, base_dir).groupBy(parent_folder("path").alias("group"))
            .agg(F.count(F.lit(1)).alias("n")))


def corpus_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus vocabulary with counts, written as a table."""
    vocab = vocabulary(posts(spark, base_dir))
    return write_table(vocab, f"{new_run_dir(spark, 'corpus_vocabulary')}/vocabulary")


def vocabulary_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tokens after each stage: space split, word split, digit filter, final vocabulary."""
    docs = posts(spark, base_dir)
    spaced = (docs.select(F.explode(space_tokens(F.col("text"))).alias("token"))
              .agg(F.count_distinct("token").alias("n_distinct"))
              .select(F.lit("space").alias("stage"), "n_distinct"))
    word_counts = word_token_rows(docs).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    words = word_counts.agg(
        F.count(F.lit(1)).alias("words"),
        F.count_if(~has_digit(F.col("token"))).alias("no_digits"),
        F.count_if(is_vocabulary_candidate(F.col("token")) & (F.col("n") >= MIN_COUNT))
        .alias("vocabulary"))
    stages = words.select(F.expr(
        "stack(3, 'words', words, 'no_digits', no_digits, 'vocabulary', vocabulary) "
        "AS (stage, n_distinct)"))
    return spaced.unionByName(stages)


def extreme_tokens(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k most and k least frequent vocabulary tokens."""
    vocab = vocabulary(posts(spark, base_dir))
    top = top_k(vocab, [F.col("n").desc(), F.col("token")], k).withColumn("end", F.lit("top"))
    bottom = top_k(vocab, [F.col("n"), F.col("token")], k).withColumn("end", F.lit("bottom"))
    return top.unionByName(bottom).select("end", F.col("rank").cast("int"), "token", "n")


def space_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every lower-cased space-separated token."""
    return (posts(spark, base_dir).select(F.explode(space_tokens(F.col("text"))).alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("n")))


def group_top_tokens(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent vocabulary tokens of each newsgroup (counted within the group)."""
    docs = posts(spark, base_dir)
    tokens = docs.select(parent_folder("path").alias("group"),
                         F.explode(word_tokens(F.col("text"))).alias("token"))
    counts = (tokens.filter(is_vocabulary_candidate(F.col("token")))
              .groupBy("group", "token").agg(F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") >= MIN_COUNT))
    ranked = top_n_per_group(counts, ["group"], [F.col("n").desc(), F.col("token")], k)
    return ranked.select("group", F.col("rank").cast("int"), "token", "n")


def vocabulary_size_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the number of distinct word tokens (empty token included)."""
    return word_token_rows(posts(spark, base_dir)).agg(
        F.approx_count_distinct("token", rsd).alias("n_distinct_approx"))


def vocabulary_sample(spark: SparkSession, base_dir: str, fraction: float = 0.3,
                      seed: int = 42, n: int = 100) -> DataFrame:
    """A with-replacement sample of vocabulary rows, at most n of them."""
    return vocabulary(posts(spark, base_dir)).sample(True, fraction, seed).limit(n)


# ---------------------------------------------------------------- newsgroup classifier

MAX_GROUPS = 10_000


def fit_group_model(train: DataFrame, groups: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Fit multinomial naive Bayes on word counts, write it to ``folder`` and read it back.

    ``train`` has ``group, path, words``; ``groups`` names every group.  Gives
    the classes (``group, prior, unseen``: log prior and log probability of a
    vocabulary word the group has not used) and the vocabulary (``token,
    gains``: per group that uses it, what the word adds to ``unseen``).
    """
    counts = (train.select("group", F.explode("words").alias("token")).groupBy("token", "group")
              .agg(F.count(F.lit(1)).alias("n")))
    words = (counts.groupBy("token").agg(F.sum("n").alias("total"), F.collect_list(
        F.struct("group", "n", F.log(F.col("n") + 1.0).alias("gain"))).alias("gains"))
        .filter(F.col("total") >= MIN_COUNT))
    words = write_table(words.select("token", "gains"), f"{folder}/vocabulary")
    size = words.count()
    used = words.select(F.explode("gains").alias("g")).groupBy("g.group").agg(F.sum("g.n").alias("n_words"))
    posts_of = train.groupBy("group").agg(F.count(F.lit(1)).alias("n_posts"))
    smoothed = train.count() + groups.count()
    classes = groups.join(posts_of, "group", "left").join(used, "group", "left").select(
        "group", F.log((F.coalesce("n_posts", F.lit(0)) + 1.0) / smoothed).alias("prior"),
        (-F.log(F.coalesce("n_words", F.lit(0)) + F.lit(float(max(size, 1))))).alias("unseen"))
    return write_table(classes, f"{folder}/classes"), words


def predict_groups(docs: DataFrame, classes: DataFrame, words: DataFrame) -> DataFrame:
    """``path, predicted``: the most probable group of each document, ties to the first by code point."""
    tokens = docs.select("path", F.explode("words").alias("token")).groupBy("path", "token").agg(
        F.count(F.lit(1)).alias("n"))
    known = tokens.join(words, "token")
    n_known = known.groupBy("path").agg(F.sum("n").alias("n_known"))
    gains = (known.select("path", "n", F.explode("gains").alias("g")).groupBy("path", "g.group")
             .agg(F.sum(F.col("n") * F.col("g.gain")).alias("gain")))
    # The classes are part of the model and few: each document meets them as a constant.
    model = F.array(*[F.struct(F.lit(c["group"]).alias("group"), F.lit(c["prior"]).alias("prior"),
                               F.lit(c["unseen"]).alias("unseen"))
                      for c in collect_bounded(classes, MAX_GROUPS, "groups")])
    scores = (docs.select("path").join(n_known, "path", "left").select("path", "n_known", F.explode(model).alias("c"))
              .select("path", "n_known", "c.*").join(gains, ["path", "group"], "left"))
    score = F.col("prior") + F.coalesce("n_known", F.lit(0)) * F.col("unseen") + F.coalesce("gain", F.lit(0.0))
    return (scores.groupBy("path").agg(F.min(F.struct((-F.round(score, 9)).alias("cost"), "group")).alias("best"))
            .select("path", F.col("best.group").alias("predicted")))


def post_group_classifier(spark: SparkSession, base_dir: str, train_share: float = 0.8,
                          seed: int = 42) -> DataFrame:
    """Precision and recall per newsgroup of a word-count classifier on held-out posts.

    The split hashes the text, so copies of a post stay on one side.
    """
    run = new_run_dir(spark, "post_groups")
    docs = write_table(posts(spark, base_dir).select(
        "path", parent_folder("path").alias("group"), (hash_unit(F.col("text"), seed) < train_share).alias("fitted"),
        F.filter(word_tokens(F.col("text")), lambda t: is_vocabulary_candidate(t)).alias("words")), f"{run}/posts")
    groups = docs.select("group").distinct()
    held_out = docs.filter("NOT fitted")
    predicted = predict_groups(held_out, *fit_group_model(docs.filter("fitted"), groups, f"{run}/model"))
    judged = write_table(held_out.select("path", "group").join(predicted, "path"), f"{run}/predictions")
    hit = F.col("group") == F.col("predicted")
    tests = judged.groupBy("group").agg(F.count(F.lit(1)).alias("n_test"), F.count_if(hit).alias("n_correct"))
    guesses = judged.groupBy(F.col("predicted").alias("group")).agg(F.count(F.lit(1)).alias("n_predicted"))
    counts = groups.join(tests, "group", "left").join(guesses, "group", "left").na.fill(0)
    return counts.select("group", "n_test", "n_predicted", "n_correct",
                         *[F.coalesce(F.try_divide("n_correct", total), F.lit(0.0)).alias(name)
                           for name, total in (("precision", "n_predicted"), ("recall", "n_test"))])


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Plain SQL statements of the same results over the ``posts`` table, used by
# the tests as an independent check of the DataFrame plans above.

_WORD_TOKENS_SQL = """
WITH docs AS (
  SELECT path, regexp_replace(text, '[^A-Za-z0-9_]+$', '') AS t FROM posts),
tokens AS (
  SELECT path, lower(unnest(regexp_split_to_array(t, '[^A-Za-z0-9_]+'))) AS token
  FROM docs WHERE t <> '')"""

_STOP_WORDS_SQL = ", ".join(f"'{w}'" for w in STOP_WORDS)

_VOCABULARY_SQL = _WORD_TOKENS_SQL + f""",
vocab AS (
  SELECT token, count(*) AS n FROM tokens
  WHERE NOT regexp_matches(token, '[0-9]') AND token NOT IN ({_STOP_WORDS_SQL})
    AND length(token) >= 2
  GROUP BY token HAVING count(*) >= 2)"""

DOCUMENTS_PER_GROUP_SQL = """
SELECT regexp_extract(path, '([^/]*)/[^/]*$', 1) AS "group", count(*) AS n
FROM posts GROUP BY 1"""

VOCABULARY_SQL = _VOCABULARY_SQL + "\nSELECT token, n FROM vocab"

SPACE_TOKEN_COUNTS_SQL = """
SELECT token, count(*) AS n FROM (
  SELECT lower(unnest(string_split(regexp_replace(text, ' +$', ''), ' '))) AS token FROM posts)
GROUP BY token"""

VOCABULARY_FUNNEL_SQL = _VOCABULARY_SQL + """,
spaced AS (
  SELECT DISTINCT lower(unnest(string_split(regexp_replace(text, ' +$', ''), ' '))) AS token
  FROM posts),
words AS (SELECT DISTINCT token FROM tokens)
SELECT 'space' AS stage, (SELECT count(*) FROM spaced) AS n_distinct
UNION ALL SELECT 'words', (SELECT count(*) FROM words)
UNION ALL SELECT 'no_digits', (SELECT count(*) FROM words WHERE NOT regexp_matches(token, '[0-9]'))
UNION ALL SELECT 'vocabulary', (SELECT count(*) FROM vocab)"""

EXTREME_TOKENS_SQL = _VOCABULARY_SQL + """
SELECT * FROM (
  SELECT 'top' AS "end", CAST(row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS rank,
         token, n FROM vocab
  UNION ALL
  SELECT 'bottom', CAST(row_number() OVER (ORDER BY n, token) AS INTEGER), token, n FROM vocab)
WHERE rank <= 20"""

GROUP_TOP_TOKENS_SQL = _WORD_TOKENS_SQL + f""",
counts AS (
  SELECT regexp_extract(path, '([^/]*)/[^/]*$', 1) AS "group", token, count(*) AS n FROM tokens
  WHERE NOT regexp_matches(token, '[0-9]') AND token NOT IN ({_STOP_WORDS_SQL})
    AND length(token) >= 2
  GROUP BY 1, 2 HAVING count(*) >= 2),
ranked AS (
  SELECT "group", CAST(row_number() OVER (PARTITION BY "group" ORDER BY n DESC, token) AS INTEGER)
         AS rank, token, n FROM counts)
SELECT * FROM ranked WHERE rank <= 10"""

POST_GROUP_CLASSIFIER_SQL = f"""
WITH docs AS (
  SELECT path, regexp_extract(path, '([^/]*)/[^/]*$', 1) AS "group",
         CAST('0x' || substr(md5('42:' || text), 1, 8) AS BIGINT) / 4294967296.0 < 0.8 AS fitted,
         regexp_replace(text, '[^A-Za-z0-9_]+$', '') AS t
  FROM posts),
tokens AS (
  SELECT * FROM (SELECT path, "group", fitted, lower(unnest(regexp_split_to_array(t, '[^A-Za-z0-9_]+'))) AS token
                 FROM docs WHERE t <> '')
  WHERE NOT regexp_matches(token, '[0-9]') AND token NOT IN ({_STOP_WORDS_SQL}) AND length(token) >= 2),
vocab AS (SELECT token FROM tokens WHERE fitted GROUP BY token HAVING count(*) >= 2),
counts AS (
  SELECT "group", token, count(*) AS n FROM tokens SEMI JOIN vocab USING (token) WHERE fitted GROUP BY ALL),
classes AS (
  SELECT g."group", ln((count(d.path) + 1) / ((SELECT count(*) FROM docs WHERE fitted)
                                              + (SELECT count(DISTINCT "group") FROM docs))) AS prior,
         coalesce((SELECT sum(n) FROM counts c WHERE c."group" = g."group"), 0) AS total
  FROM (SELECT DISTINCT "group" FROM docs) g LEFT JOIN docs d ON d."group" = g."group" AND d.fitted
  GROUP BY g."group"),
gains AS (
  SELECT t.path, c."group", sum(ln((coalesce(w.n, 0) + 1) / (c.total + (SELECT count(*) FROM vocab)))) AS gain
  FROM (SELECT * FROM tokens SEMI JOIN vocab USING (token) WHERE NOT fitted) t CROSS JOIN classes c
  LEFT JOIN counts w ON w.token = t.token AND w."group" = c."group" GROUP BY ALL),
judged AS (
  SELECT d.path, d."group", c."group" AS predicted,
         row_number() OVER (PARTITION BY d.path ORDER BY round(c.prior + coalesce(g.gain, 0), 9) DESC, c."group") AS rn
  FROM docs d CROSS JOIN classes c LEFT JOIN gains g ON g.path = d.path AND g."group" = c."group"
  WHERE NOT d.fitted),
totals AS (
  SELECT c."group", (SELECT count(*) FROM judged j WHERE rn = 1 AND j."group" = c."group") AS n_test,
         (SELECT count(*) FROM judged j WHERE rn = 1 AND j.predicted = c."group") AS n_predicted,
         (SELECT count(*) FROM judged j WHERE rn = 1 AND j."group" = c."group" AND j.predicted = c."group") AS n_correct
  FROM classes c)
SELECT *, coalesce(n_correct / nullif(n_predicted, 0), 0.0) AS "precision",
       coalesce(n_correct / nullif(n_test, 0), 0.0) AS recall FROM totals"""
