"""Vector algebra on ``array<double>`` columns, as Catalyst expressions.

Two forms: array-against-array (higher-order functions, used when both sides
are columns) and array-against-constant, written as an explicit sum of
products so short weight vectors stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence
from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this width a constant vector is passed as one array literal instead of
# unrolled products, to keep generated code small.
UNROLL_LIMIT = 256


def dot(a: Column, b: Column) -> Column:
    """Dot product of two array columns of equal length."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0),
                       lambda acc, v: acc + v)


def squared_norm(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v * v)


def squared_distance(a: Column, b: Column) -> Column:
    """Sum of squared differences (no square root)."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                       lambda acc, v: acc + v)


def euclidean_distance(a: Column, b: Column) -> Column:
    return F.sqrt(squared_distance(a, b))


def cosine_similarity(a: Column, b: Column) -> Column:
    """Dot product over the product of the L2 norms; NULL when either vector is all zero."""
    denom = F.sqrt(squared_norm(a)) * F.sqrt(squared_norm(b))
    return F.when(denom > 0, dot(a, b) / denom)


def double_sql(v: float) -> str:
    """A SQL double literal that round-trips ``v`` exactly."""
    v = float(v)
    if v != v or v in (float("inf"), float("-inf")):
        raise ValueError(f"not a finite number: {v}")
    return f"({repr(v)}D)"


def array_sql(values: Sequence[float]) -> str:
    return "array(" + ", ".join(double_sql(v) for v in values) + ")"


def dot_const_sql(a: str, w: Sequence[float]) -> str:
    """SQL text of the dot product of array column ``a`` with a constant vector.

    Short vectors are unrolled into a sum of products (codegen friendly); wide
    ones use one array literal.  Building SQL text keeps expression
    construction to one JVM call however wide the vector is.
    """
    if len(w) > UNROLL_LIMIT:
        return (f"aggregate(zip_with({a}, {array_sql(w)}, (p, q) -> p * q), 0D, "
                f"(acc, v) -> acc + v)")
    terms = [f"{a}[{i}] * {double_sql(v)}" for i, v in enumerate(w) if v != 0.0]
    return " + ".join(terms) if terms else "0D"


def dot_const(a: Column | str, w: Sequence[float]) -> Column:
    """Dot product of an array column (given by name) with a constant vector."""
    return F.expr(dot_const_sql(_name(a), w))


def squared_distance_const_sql(a: str, c: Sequence[float]) -> str:
    return _sq_dist_sql(a, c, len(c) <= UNROLL_LIMIT)


def _sq_dist_sql(a: str, c: Sequence[float], unrolled: bool) -> str:
    if not unrolled:
        return (f"aggregate(zip_with({a}, {array_sql(c)}, (p, q) -> (p - q) * (p - q)), 0D, "
                f"(acc, v) -> acc + v)")
    diffs = [f"({a}[{i}] - {double_sql(v)})" for i, v in enumerate(c)]
    return " + ".join(f"{d} * {d}" for d in diffs)


def squared_distance_const(a: Column | str, c: Sequence[float]) -> Column:
    """Squared Euclidean distance of an array column to a constant point."""
    return F.expr(squared_distance_const_sql(_name(a), c))


def nearest_centre(a: Column | str, centres: Sequence[Sequence[float]]) -> Column:
    """Struct ``(sq_distance, cluster)`` of the nearest constant centre.

    The minimum of (distance, id) structs breaks distance ties towards the
    lower centre id.
    """
    name = _name(a)
    # Unrolled terms for all centres must fit one generated method; past that
    # size each centre becomes one array literal.
    unrolled = sum(len(c) for c in centres) <= UNROLL_LIMIT
    cands = [f"named_struct('sq_distance', {_sq_dist_sql(name, c, unrolled)}, "
             f"'cluster', {i})" for i, c in enumerate(centres)]
    return F.expr(cands[0] if len(cands) == 1 else "least(" + ", ".join(cands) + ")")


def _name(a: Column | str) -> str:
    if isinstance(a, str):
        return a
    raise TypeError("pass the array column by name")
