"""Archives give back the pages, with repeated payloads stored once."""

import base64
import hashlib
import io

import pyarrow as pa

from tessera.llm import warc
from tessera.sources.tables import read_table


def expected(rows):
    first = {}
    for key, html in rows:
        if key is not None:
            first[html or ""] = min(key, first.get(html or "", key))
    out = []
    for key, html in rows:
        raw = (html or "").encode()
        refers = first.get(html or "")
        again = key is not None and refers != key
        out.append((key, len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(),
                    "revisit" if again else "response", refers if again else None))
    return sorted(out, key=str)


def test_whole_table(spark, small_dir):
    rows = [(r.page_id, r.html) for r in read_table(spark, small_dir, "pages").collect()]
    assert sorted(map(tuple, warc.page_archive_records(spark, small_dir).collect()), key=str) == expected(rows)


def test_odd_rows(spark, scratch):
    rows = [(5, "same"), (3, "same"), (None, "same"), (4, None), (2, ""), (7, "é\r\n\r\nWARC/1.1"), (3, "same"),
            (8, "long " * 400_000), (9, "long " * 400_000)]
    pages = spark.createDataFrame([(k, "http://a.example/x y\n", h) for k, h in rows],
                                  "page_id long, url string, html string").selectExpr("*", "1 AS refers_to")
    got = warc.read_archives(warc.write_archives(pages, scratch + "/a"), scratch).collect()
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got),
                  key=str) == expected(rows)
    assert {r.page_id: r.payload for r in got}[7] == rows[5][1]
    assert {r.url for r in got} == {"http://a.example/x%20y%20"}
    assert warc.read_archives(warc.write_archives(pages.limit(0), scratch + "/b"), scratch).count() == 0


def test_records_decompress_alone():
    records = [warc.make_record(i, "http://a.example", b"<p>%d words of text</p>" % i * 50, "D", None, False, "T")
               for i in range(300)]
    sink = io.BytesIO()
    warc.write_archive(sink, records)
    raw = sink.getvalue()
    assert int.from_bytes(raw[:4], "little") == warc.DICTIONARY_FRAME
    dictionary = warc.zstandard.ZstdCompressionDict(raw[8:8 + int.from_bytes(raw[4:8], "little")])
    assert len(dictionary) > 0
    one = warc.zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
    assert one.decompress(raw[8 + len(dictionary):]) == records[0]
    assert len(list(warc.read_archive(pa.BufferReader(raw)))) == 300
