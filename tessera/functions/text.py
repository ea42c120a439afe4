"""Tokenisers and token filters as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 28 English stop words removed from the vocabulary, in alphabetical order.
STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "from", "have",
    "if", "in", "is", "it", "my", "not", "of", "on", "or", "that", "the", "they",
    "this", "to", "was", "with",
)

# Word tokens are runs of ASCII word characters; anything else separates them,
# accented letters included.
NON_WORD_RUN = "[^A-Za-z0-9_]+"


def word_tokens(text: Column) -> Column:
    """Array of lower-cased word tokens.

    Trailing separators are removed first, then the text is split on runs of
    separators: a leading run yields one empty token, and text made only of
    separators yields no token at all.
    """
    # A run is tried only from its beginning, so long runs take linear time.
    stripped = F.regexp_replace(text, f"(?<!{NON_WORD_RUN[:-1]}){NON_WORD_RUN}+\\z", "")
    tokens = F.split(stripped, NON_WORD_RUN, -1)
    return F.transform(F.when(stripped == "", F.array().cast("array<string>"))
                       .otherwise(tokens), lambda t: F.lower(t))


def space_tokens(text: Column) -> Column:
    """Array of lower-cased tokens split on every single space.

    Trailing spaces are removed first; empty tokens between repeated spaces
    are kept and newlines or punctuation stay inside tokens.
    """
    stripped = F.regexp_replace(text, r"(?<! ) ++\z", "")
    return F.transform(F.split(stripped, " ", -1), lambda t: F.lower(t))


def has_digit(token: Column) -> Column:
    return token.rlike("[0-9]")


def is_vocabulary_candidate(token: Column, min_length: int = 2) -> Column:
    """A token that may enter the vocabulary: no digit, not a stop word, long enough."""
    return (~has_digit(token)) & (~token.isin(*STOP_WORDS)) & (F.length(token) >= min_length)
