"""Parsers for raw delimited lines, each with a quarantine of rejected lines.

Every parser is a projection and a filter on the line column, so it runs in
the scan's whole-stage-codegen span and splits one input pass into a valid
and a rejected DataFrame.  Nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.sources.tables import Parsed

# Whole-string patterns (``\z`` is the true end of input; ``$`` would also
# accept a trailing newline): ASCII digits, an optionally signed integer, and a
# plain decimal number with optional sign, fraction and exponent.
DIGITS = r"^[0-9]+\z"
INTEGER = r"^-?[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Leading or trailing white space and control characters.
EDGE_SPACE = r"^[\s\p{Cntrl}]+|[\s\p{Cntrl}]+$"


def _split(line: Column, sep: str) -> Column:
    return F.split(line, sep, -1)


def _doubles(arr: Column) -> Column:
    # try_cast: validity checks run on every line, malformed ones included.
    return F.transform(arr, lambda x: x.try_cast("double"))


def _all_match(arr: Column, pattern: str) -> Column:
    return F.forall(arr, lambda x: x.rlike(pattern))


def _split_by(df: DataFrame, ok: Column, valid_cols: list[Column],
              rejected_cols: list[Column]) -> Parsed:
    flagged = df.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    return Parsed(flagged.filter("_ok").select(*valid_cols),
                  flagged.filter(~F.col("_ok")).select(*rejected_cols),
                  flagged, list(valid_cols), list(rejected_cols))


# ---------------------------------------------------------------- forest cover

COVER_FIELDS = 55


def parse_cover_lines(lines: DataFrame) -> Parsed:
    """Forest-cover lines: 55 comma-separated integers, the last the class 1-7.

    Valid rows give ``line_no, label, features``: the label is the class minus
    one; the features are fields 0-9, then the position of the first 1 in the
    wilderness block (fields 10-13) and in the soil block (fields 14-53), -1
    when a block has no 1.  Other lines go to the quarantine with a reason.
    """
    f = _split(F.col("line"), ",")
    well_formed = (F.size(f) == COVER_FIELDS) & _all_match(f, INTEGER)
    df = lines.withColumn("_f", f)
    nums = _doubles(F.col("_f"))
    label = F.try_element_at(nums, F.lit(COVER_FIELDS)) - 1.0
    ok = well_formed & label.between(0.0, 6.0)
    features = F.concat(
        F.slice(nums, 1, 10),
        F.array((F.array_position(F.slice(nums, 11, 4), 1.0) - 1).cast("double")),
        F.array((F.array_position(F.slice(nums, 15, 40), 1.0) - 1).cast("double")),
    )
    reason = F.when(~(F.size(f) == COVER_FIELDS), F.lit("field count")) \
        .when(~_all_match(f, INTEGER), F.lit("non-integer field")) \
        .otherwise(F.lit("label out of range"))
    return _split_by(
        df, ok,
        [F.col("line_no"), label.alias("label"), features.alias("features")],
        [F.col("line_no"), F.col("line"), reason.alias("reason")],
    )


# ---------------------------------------------------------------- web pages

PAGE_FIELDS = 27
PAGE_FEATURES = 22


def parse_page_lines(lines: DataFrame) -> Parsed:
    """Quoted tab-separated page lines to ``line_no, category, features, label``.

    Every double quote is removed, the line is split on tabs into 27 fields:
    field 3 is the category, fields 4-25 the 22 numeric features ('?' or text
    that is not a number gives 0.0), field 26 the 0/1 label.  Lines with
    another field count or label go to the quarantine.
    """
    f = _split(F.translate(F.col("line"), '"', ""), "\t")
    df = lines.withColumn("_f", f)
    fields = F.col("_f")
    label_txt = F.try_element_at(fields, F.lit(PAGE_FIELDS))
    ok = (F.size(fields) == PAGE_FIELDS) & label_txt.isin("0", "1")
    reason = F.when(F.size(fields) != PAGE_FIELDS, F.lit("field count")) \
        .otherwise(F.lit("label not 0 or 1"))
    return _split_by(
        df, ok,
        [F.col("line_no"), F.try_element_at(fields, F.lit(4)).alias("category"),
         _page_numbers(F.slice(fields, 5, PAGE_FEATURES)).alias("features"), label_txt.cast("double").alias("label")],
        [F.col("line_no"), F.col("line"), reason.alias("reason")],
    )


def _page_numbers(texts: Column) -> Column:
    return F.transform(texts, lambda x: F.coalesce(
        F.when(F.trim(x).rlike(DECIMAL), F.trim(x).try_cast("double")), F.lit(0.0)))


def parse_new_page_lines(lines: DataFrame) -> Parsed:
    """Lines of pages without a label: a page number and a tab come first, then fields 0 to 25 of a page line.

    Valid rows give ``line_no`` (that number), ``category`` and ``features``, cleaned as in :func:`parse_page_lines`.
    """
    df = lines.withColumn("_f", _split(F.translate(F.col("line"), '"', ""), "\t"))
    fields, number = F.col("_f"), F.try_element_at("_f", F.lit(1))
    line_no = F.when(number.rlike(DIGITS), number.try_cast("bigint"))
    ok = (F.size(fields) == PAGE_FIELDS) & line_no.isNotNull()
    reason = F.when(F.size(fields) != PAGE_FIELDS, F.lit("field count")).otherwise(F.lit("bad page number"))
    return _split_by(
        df, ok,
        [line_no.alias("line_no"), F.try_element_at(fields, F.lit(5)).alias("category"),
         _page_numbers(F.slice(fields, 6, PAGE_FEATURES)).alias("features")],
        [F.col("line"), reason.alias("reason")],
    )


# ---------------------------------------------------------------- connections

CONN_FIELDS = 42
CONN_FEATURES = 38


def parse_connection_lines(lines: DataFrame) -> Parsed:
    """Connection records: 42 comma fields to ``line_no, label, features``.

    Features are field 0 and fields 4-40 as doubles (38 numbers); fields 1-3
    (protocol, service, flag) are dropped; field 41 is the label, kept as is.
    Lines with another field count or a non-numeric feature are quarantined.
    """
    f = _split(F.col("line"), ",")
    df = lines.withColumn("_f", f)
    fields = F.col("_f")
    raw = F.concat(F.slice(fields, 1, 1), F.slice(fields, 5, 37))
    ok = (F.size(fields) == CONN_FIELDS) & _all_match(raw, DECIMAL)
    reason = F.when(F.size(fields) != CONN_FIELDS, F.lit("field count")) \
        .otherwise(F.lit("non-numeric feature"))
    return _split_by(
        df, ok,
        [F.col("line_no"), F.try_element_at(fields, F.lit(CONN_FIELDS)).alias("label"),
         _doubles(raw).alias("features")],
        [F.col("line_no"), F.col("line"), reason.alias("reason")],
    )


# ---------------------------------------------------------------- artist files

def parse_artist_names(raw: DataFrame) -> Parsed:
    """Name lines ('id TAB name') to ``line_no, artist_id, name``.

    Valid when the line has a tab and the text before the first tab is ASCII
    digits only.  The name is everything after that tab with leading and
    trailing white space and control characters removed; inner tabs stay and
    an empty name is kept.
    """
    lines = raw.filter(F.col("file") == "names")
    id_txt = F.regexp_extract(F.col("line"), r"^([^\t]*)\t", 1)
    has_tab = F.instr(F.col("line"), "\t") > 0
    artist_id = F.when(id_txt.rlike(DIGITS), F.expr("try_cast(_id AS BIGINT)"))
    df = lines.withColumn("_id", id_txt)
    name = F.regexp_replace(
        F.expr("substring(line, instr(line, '\t') + 1)"), EDGE_SPACE, "")
    ok = has_tab & artist_id.isNotNull()
    reason = F.when(~has_tab, F.lit("no tab")).otherwise(F.lit("bad id"))
    return _split_by(
        df, ok,
        [F.col("line_no"), artist_id.alias("artist_id"), name.alias("name")],
        [F.col("line_no"), F.col("line"), reason.alias("reason")],
    )


def parse_artist_aliases(raw: DataFrame) -> Parsed:
    """Alias lines ('alias TAB canonical') to ``line_no, alias_id, target_id``.

    The line is split at the first tab; both parts must be ASCII digits, so
    an empty alias field, a missing tab or a non-numeric field is rejected.
    """
    lines = raw.filter(F.col("file") == "aliases")
    df = (lines
          .withColumn("_a", F.regexp_extract(F.col("line"), r"^([^\t]*)\t", 1))
          .withColumn("_t", F.expr("substring(line, instr(line, '\t') + 1)")))
    has_tab = F.instr(F.col("line"), "\t") > 0
    alias_id = F.when(F.col("_a").rlike(DIGITS), F.expr("try_cast(_a AS BIGINT)"))
    target_id = F.when(F.col("_t").rlike(DIGITS), F.expr("try_cast(_t AS BIGINT)"))
    ok = has_tab & alias_id.isNotNull() & target_id.isNotNull()
    reason = F.when(~has_tab, F.lit("no tab")) \
        .when(F.col("_a") == "", F.lit("empty alias")) \
        .otherwise(F.lit("non-numeric field"))
    return _split_by(
        df, ok,
        [F.col("line_no"), alias_id.alias("alias_id"), target_id.alias("target_id")],
        [F.col("line_no"), F.col("line"), reason.alias("reason")],
    )


def parse_play_lines(lines: DataFrame) -> Parsed:
    """Play lines ('user artist count', single spaces) to ``user_id, artist_id, play_count``."""
    fields = _split(F.col("line"), " ")
    numbers = [F.when(F.get(fields, F.lit(i)).rlike(INTEGER), F.get(fields, F.lit(i)).try_cast("bigint")) for i in range(3)]
    whole = numbers[0].isNotNull() & numbers[1].isNotNull() & numbers[2].isNotNull()
    reason = F.when(F.size(fields) != 3, F.lit("field count")).otherwise(F.lit("non-numeric field"))
    return _split_by(lines, (F.size(fields) == 3) & whole,
                     [n.alias(name) for n, name in zip(numbers, ("user_id", "artist_id", "play_count"))],
                     [F.col("line_no"), F.col("line"), reason.alias("reason")])


# ---------------------------------------------------------------- ratings

def validate_ratings(ratings: DataFrame) -> Parsed:
    """Rating rows whose rating is a whole number from 1 to 5; the rest are quarantined."""
    r = F.col("rating")
    ok = r.isNotNull() & ~F.isnan(r) & r.isin(1.0, 2.0, 3.0, 4.0, 5.0)
    cols = [F.col("user_id"), F.col("item_id"), F.col("rating"), F.col("rated_at")]
    reason = F.when(r.isNull(), F.lit("null rating")).otherwise(F.lit("rating out of range"))
    return _split_by(ratings, ok, cols, cols + [reason.alias("reason")])


# ---------------------------------------------------------------- film files

GENRE_FLAGS = 19
FILM_FIELDS = 5 + GENRE_FLAGS


def parse_film_lines(lines: DataFrame) -> Parsed:
    """Film lines ('id|title|release|video release|url|' and 19 flags) to ``item_id, title, genre_flags``.

    A title with a '|' or a line break changes the number of fields, so such
    films are quarantined.
    """
    df = lines.select(F.col("value").alias("line"), _split(F.col("value"), r"\|").alias("_f"))
    flags = F.slice("_f", 6, GENRE_FLAGS)
    item_id = F.when(F.get("_f", F.lit(0)).rlike(INTEGER), F.get("_f", F.lit(0)).try_cast("bigint"))
    ok = (F.size("_f") == FILM_FIELDS) & item_id.isNotNull() & _all_match(flags, r"^[01]\z")
    reason = F.when(F.size("_f") != FILM_FIELDS, F.lit("field count")) \
        .when(item_id.isNull(), F.lit("bad id")).otherwise(F.lit("flag not 0 or 1"))
    return _split_by(df, ok,
                     [item_id.alias("item_id"), F.get("_f", F.lit(1)).alias("title"),
                      F.transform(flags, lambda x: x.try_cast("int")).alias("genre_flags")],
                     [F.col("line"), reason.alias("reason")])


def parse_rating_lines(lines: DataFrame) -> Parsed:
    """Rating lines (tab-separated user, film, rating and anything after) to ``user_id, item_id, rating``."""
    df = lines.select(F.col("value").alias("line"), _split(F.col("value"), "\t").alias("_f"))
    user, item = (F.when(F.get("_f", F.lit(i)).rlike(INTEGER), F.get("_f", F.lit(i)).try_cast("bigint"))
                  for i in (0, 1))
    number = F.when(F.get("_f", F.lit(2)).rlike(DECIMAL), F.get("_f", F.lit(2)).try_cast("double"))
    finite = F.abs(number) < float("inf")
    reason = F.when(user.isNull() | item.isNull(), F.lit("bad id")).otherwise(F.lit("bad rating"))
    return _split_by(df, user.isNotNull() & item.isNotNull() & finite,
                     [user.alias("user_id"), item.alias("item_id"), number.alias("rating")],
                     [F.col("line"), reason.alias("reason")])


def parse_genre_lines(lines: DataFrame) -> DataFrame:
    """Genre lines ('name|index') to ``name, idx``; lines without both are skipped."""
    f = _split(F.col("value"), r"\|")
    idx = F.when(F.get(f, F.lit(1)).rlike(DIGITS), F.get(f, F.lit(1)).try_cast("int"))
    return lines.filter((F.size(f) == 2) & idx.isNotNull()).select(F.get(f, F.lit(0)).alias("name"), idx.alias("idx"))
