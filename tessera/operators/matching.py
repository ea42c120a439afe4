"""Exact best matches between two sets of vectors, in blocks.

Queries and items are dealt into blocks of bounded size.  Every pair of blocks
is scored by one task with NumPy, which keeps k matches per query; the matches
of a query's blocks are then merged.  No pair of rows is ever written out
beyond those k per block, and ties go to the smaller item id throughout.

A dot product is at most the product of both lengths.  So for dot products the
longest items are scored first, and a query then meets only those of the others
that are long enough to come into its k matches.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.vectors import squared_norm
from tessera.operators.numbering import number_in_order
from tessera.operators.ranking import top_n_per_group
from tessera.session import new_run_dir, ship_package
from tessera.sources.tables import write_table

DOT, COSINE, DISTANCE = "dot", "cosine", "distance"
#: Rows of a block, and the queries and items of a block that are scored at once.
BLOCK_ROWS = 20_000
CHUNK = 256
TILE = 2048
#: Scores are rounded, so that equal vectors tie wherever they lie in a block.
DECIMALS = 12


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = pc.list_flatten(vectors.combine_chunks()).to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(vectors), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows of length 1; rows of zeros become NaN, as they have no direction."""
    norm = np.sqrt((rows * rows).sum(axis=1, keepdims=True))
    return rows / np.where(norm > 0, norm, np.nan)


def _goodness(queries: np.ndarray, items: np.ndarray, measure: str) -> np.ndarray:
    """Higher is better; -inf where the measure is undefined."""
    if measure == DISTANCE:
        # Differences, not norms and products: copies are at distance 0 exactly.
        squares = np.zeros((len(queries), len(items)))
        for a, b in zip(queries.T, items.T):
            squares += (a[:, None] - b[None, :]) ** 2
        return -np.sqrt(squares)
    scores = np.round(queries @ items.T, DECIMALS)
    if measure == COSINE:
        scores = np.clip(scores, -1.0, 1.0)
    return np.where(np.isnan(scores), -np.inf, scores)


def _in_reach(lengths, longest, least):
    """Whether items up to ``longest`` can score ``least``; numbers or columns, with room for rounding."""
    return lengths * longest * (1 + 1e-9) + 10.0 ** -DECIMALS >= least


def _first_k(query_at: np.ndarray, item_at: np.ndarray, goodness: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best of each query in order, and their places from 0."""
    order = np.lexsort((item_at, -goodness, query_at))
    query_at = query_at[order]
    place = np.arange(len(order)) - np.searchsorted(query_at, query_at)
    kept = place < k
    return query_at[kept], item_at[order][kept], goodness[order][kept], place[kept]


def _match_blocks(queries: pa.Table, items: pa.Table, k: int, measure: str) -> tuple[list, list, list]:
    """Places of queries and of items, and how good they match; ``items`` are sorted by id."""
    q, x = _matrix(queries["vec"]), _matrix(items["vec"])
    if measure == COSINE:
        q, x = _unit(q), _unit(x)
    # Undefined lengths count as endless, so that nothing is left out for them.
    q_length, x_length = (np.nan_to_num(np.linalg.norm(v, axis=1), nan=np.inf) if measure == DOT
                          else np.full(len(v), np.inf) for v in (q, x))
    order = np.argsort(-x_length, kind="stable")
    x, x_length = x[order], x_length[order]
    skips = queries["skip"].combine_chunks()
    skipped = pc.index_in(pc.list_flatten(skips), value_set=items["id"].combine_chunks())
    skip_query = pc.list_parent_indices(skips).filter(skipped.is_valid()).to_numpy()
    skip_place = np.argsort(order)[skipped.drop_null().to_numpy()]
    found = []
    for begin in range(0, len(q), CHUNK):
        least = np.full(len(q[begin:begin + CHUNK]), -np.inf)
        best = np.array([], int), np.array([], int), np.array([])
        own = slice(*np.searchsorted(skip_query, [begin, begin + CHUNK]))
        for at in range(0, len(x), TILE):
            with np.errstate(invalid="ignore"):
                reach = q_length[begin:begin + CHUNK] * x_length[at]
            open_ = np.flatnonzero(np.isnan(reach) | _in_reach(reach, 1.0, least))
            if not len(open_):
                break
            scores = np.full((len(least), len(x[at:at + TILE])), np.nan)
            scores[open_] = _goodness(q[begin + open_], x[at:at + TILE], measure)
            here = (skip_place[own] >= at) & (skip_place[own] < at + TILE)
            scores[skip_query[own][here] - begin, skip_place[own][here] - at] = np.nan
            good = scores >= least[:, None]
            many = np.flatnonzero(good.sum(axis=1) > k)
            if len(many):
                # All items that tie with the k-th stay until ids decide.
                kth = -np.partition(-scores[many], k - 1, axis=1)[:, k - 1]
                good[many] = scores[many] >= kth[:, None]
            rows, places = np.nonzero(good)
            *best, place = _first_k(np.append(best[0], rows), np.append(best[1], order[at + places]),
                                    np.append(best[2], scores[rows, places]), k)
            last = place == k - 1
            least[best[0][last]] = best[2][last]
        found.append((best[0] + begin, best[1], best[2]))
    return tuple(map(list, zip(*found)))


def best_matches(queries: DataFrame, items: DataFrame, k: int, measure: str = DOT) -> DataFrame:
    """The k best items of each query: ``id, rank, match, score``.

    ``queries`` and ``items`` have a unique ``id`` and ``vec``, an array of
    numbers of one length.  ``queries`` may have ``skip``, an array of item ids
    that it must not be given.  ``score`` is the dot product, the cosine (null
    and last if either vector is all zero) or the Euclidean distance (smallest
    first).  Ties go to the smaller item id.  A query with fewer than k items
    left gets them all; without items or queries the result is empty.
    """
    ship_package(queries.sparkSession)
    id_type, match_type = (df.schema["id"].dataType.simpleString() for df in (queries, items))
    if "skip" not in queries.columns:
        queries = queries.withColumn("skip", F.array().cast(f"array<{match_type}>"))
    n_queries, n_items = (max(1, math.ceil(df.count() / BLOCK_ROWS)) for df in (queries, items))

    def match(some_queries: pa.Table, some_items: pa.Table) -> pa.Table:
        names = ["id", "match", "goodness"]
        if not len(some_queries) or not len(some_items):
            return pa.table([some_queries["id"].slice(0, 0), some_items["id"].slice(0, 0),
                             pa.array([], pa.float64())], names)
        in_order = some_items.take(pc.sort_indices(some_items["id"]))
        query_at, item_at, goodness = map(np.concatenate, _match_blocks(some_queries, in_order, k, measure))
        return pa.table([some_queries["id"].take(pa.array(query_at)), in_order["id"].take(pa.array(item_at)),
                         pa.array(goodness)], names)

    def matched(some_queries: DataFrame, some_items: DataFrame, tasks: dict[int, int]) -> DataFrame:
        """Queries against the items of their block ``_i``, dealt to as many tasks as ``tasks`` has for it."""
        n_tasks = F.element_at(F.array(*[F.lit(tasks.get(i, 0)) for i in range(n_items)]), F.col("_i") + 1)
        left = some_queries.select("id", "vec", "skip", "_i", F.pmod(F.xxhash64("id"), n_tasks).cast("int").alias("_q"))
        right = some_items.filter(F.col("_i").isin(list(tasks))).select(
            "id", "vec", "_i", F.explode(F.sequence(F.lit(0), n_tasks - 1)).alias("_q"))
        return left.groupBy("_i", "_q").cogroup(right.groupBy("_i", "_q")).applyInArrow(
            match, f"id {id_type}, match {match_type}, goodness double")

    if measure == DOT and n_items > 1:
        length = F.sqrt(squared_norm(F.col("vec").cast("array<double>")))
        items = number_in_order(items.select("id", "vec", length.alias("_length")), F.desc("_length")).withColumn(
            "_i", F.floor(F.col("number") / BLOCK_ROWS).cast("int"))
        longest = F.array(*[F.lit(r[1]) for r in items.groupBy("_i").agg(F.max("_length")).orderBy("_i").collect()])
        found = write_table(matched(queries.withColumn("_i", F.lit(0)), items, {0: n_queries}),
                            f"{new_run_dir(queries.sparkSession, 'matching')}/longest")
        least = found.groupBy("id").agg(F.when(F.count(F.lit(1)) == k, F.min("goodness")).alias("_least"))
        others = F.filter(F.sequence(F.lit(1), F.lit(n_items - 1)), lambda i: F.col("_least").isNull() | _in_reach(
            length, F.element_at(longest, i + 1), F.col("_least")))
        queries = queries.join(least, "id", "left").withColumn("_i", F.explode(others))
        tasks = {i: math.ceil(n / BLOCK_ROWS) for i, n in queries.groupBy("_i").count().collect()}
        if tasks:
            found = found.unionByName(matched(queries, items, tasks))
    else:
        found = matched(queries.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(n_items - 1)))),
                        items.withColumn("_i", F.pmod(F.xxhash64("id"), F.lit(n_items)).cast("int")),
                        dict.fromkeys(range(n_items), n_queries))
    ranked = top_n_per_group(found, ["id"], [F.col("goodness").desc(), F.col("match")], k)
    score = -F.col("goodness") if measure == DISTANCE else F.col("goodness")
    return ranked.select("id", F.col("rank").cast("int"), "match",
                         F.when(F.col("goodness") > float("-inf"), score).alias("score"))
