"""Raw-line parsers on small made-up lines, including malformed ones."""

from __future__ import annotations

from tessera.sources.lines import (parse_artist_names, parse_connection_lines,
                                   parse_cover_lines, parse_page_lines, validate_ratings)
from tessera.streaming.regression import parse_labeled


def _lines(spark, lines, extra=None):
    rows = [(i + 1, line) + tuple(extra or ()) for i, line in enumerate(lines)]
    schema = "line_no bigint, line string" + ("".join(f", e{i} string" for i in range(len(extra or ()))))
    return spark.createDataFrame(rows, schema)


def test_cover_lines(spark):
    wild = [0, 0, 1, 0]
    soil = [0] * 40
    soil[7] = 1
    good = ",".join(map(str, list(range(10)) + wild + soil + [3]))
    no_soil = ",".join(map(str, list(range(10)) + wild + [0] * 40 + [1]))
    negative = ",".join(map(str, [1, 2, 3, 4, -5, 6, 7, 8, 9, 10] + wild + soil + [7]))
    lines = [good, no_soil, negative, good + ",1", good.replace("3", "x", 1), good[:-1] + "9", ""]
    parsed = parse_cover_lines(_lines(spark, lines))
    valid = {r.line_no: r for r in parsed.valid.collect()}
    assert sorted(valid) == [1, 2, 3]
    assert valid[1].label == 2.0
    assert valid[1].features == [float(v) for v in range(10)] + [2.0, 7.0]
    assert valid[2].features[-1] == -1.0  # empty soil block
    assert valid[3].features[4] == -5.0 and valid[3].label == 6.0
    assert sorted(r.line_no for r in parsed.rejected.collect()) == [4, 5, 6, 7]


def test_page_lines(spark):
    fields = ['"http://x.example/a"', '"1"', '"{""title"":""t""}"', '"news"'] + \
        ['"0.5"'] * 20 + ['"?"', '"-3"', '"1"']
    good = "\t".join(fields)
    lines = [good, good.replace('"1"\t', '"1"\t"extra"\t', 1), good[:-3] + '"2"',
             "\t".join(fields[:-1] + ['"0"'])]
    parsed = parse_page_lines(_lines(spark, lines))
    valid = {r.line_no: r for r in parsed.valid.collect()}
    assert sorted(valid) == [1, 4]
    assert valid[1].category == "news" and valid[1].label == 1.0
    assert valid[1].features == [0.5] * 20 + [0.0, -3.0]
    assert valid[4].label == 0.0
    assert sorted(r.line_no for r in parsed.rejected.collect()) == [2, 3]


def test_connection_lines(spark):
    nums = ["0", "tcp", "http", "SF"] + [str(i) for i in range(20)] + ["0.50"] * 17 + ["normal."]
    good = ",".join(nums)
    lines = [good, ",".join(nums[:-2] + ["normal."]), good.replace("0.50", "abc", 1)]
    parsed = parse_connection_lines(_lines(spark, lines))
    valid = parsed.valid.collect()
    assert [r.line_no for r in valid] == [1]
    assert valid[0].label == "normal." and len(valid[0].features) == 38
    assert valid[0].features[:3] == [0.0, 0.0, 1.0]
    assert sorted(r.line_no for r in parsed.rejected.collect()) == [2, 3]


def _artist_raw(spark, file, lines):
    return spark.createDataFrame([(i + 1, file, line) for i, line in enumerate(lines)],
                                 "line_no bigint, file string, line string")


def test_artist_names(spark):
    # Made-up artist names for the test.
    lines = ["12\t  Blue Finch \t", "ab\tNope", "\tNo id", "no tab at all", " 12\tSpaced id",
             "13\t", "14\tInner\tTab", "15\tCafé Noir", "99999999999999999999\tToo big"]
    parsed = parse_artist_names(_artist_raw(spark, "names", lines))
    valid = {r.line_no: (r.artist_id, r.name) for r in parsed.valid.collect()}
    assert valid == {1: (12, "Blue Finch"), 6: (13, ""), 7: (14, "Inner\tTab"), 8: (15, "Café Noir")}
    assert sorted(r.line_no for r in parsed.rejected.collect()) == [2, 3, 4, 5, 9]


def test_rating_validation(spark):
    rows = [(1, 1, 4.0, None), (1, 2, None, None), (1, 3, 6.0, None), (1, 4, 2.5, None),
            (1, 5, float("nan"), None)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, rated_at timestamp")
    parsed = validate_ratings(df)
    assert [r.item_id for r in parsed.valid.collect()] == [1]
    assert parsed.rejected.count() == 4


def test_regression_lines(spark):
    feats = ",".join(["0.5"] * 100)
    lines = ["1.25\t" + feats, "1.25\t" + ",".join(["0.5"] * 99), "?\t" + feats,
             "1\t" + feats.replace("0.5", "NaN", 1), "1\t" + feats.replace("0.5", "1e999", 1),
             "", "1\t2\t" + feats, "-3e2\t" + feats]
    feed = spark.createDataFrame([(i + 1, None, line) for i, line in enumerate(lines)],
                                 "seq bigint, received_at timestamp, line string")
    rows = {r.seq: r for r in parse_labeled(feed).collect()}
    assert sorted(s for s, r in rows.items() if r.valid) == [1, 8]
    assert rows[8].label == -300.0 and rows[1].features == [0.5] * 100


def test_written_parse_keeps_both_parts(spark, scratch):
    nums = ["0", "tcp", "http", "SF"] + [str(i) for i in range(20)] + ["0.50"] * 17 + ["normal."]
    lines = [",".join(nums), "too,short"]
    written = parse_connection_lines(_lines(spark, lines)).write(scratch, "records")
    valid = written.valid.collect()
    rejected = written.rejected.collect()
    assert [(r.line_no, r.label) for r in valid] == [(1, "normal.")]
    assert [(r.line_no, r.line, r.reason) for r in rejected] == [(2, "too,short", "field count")]
