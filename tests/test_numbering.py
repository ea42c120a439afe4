"""Numbers in sort order over many partitions."""

from __future__ import annotations

from tessera.operators.numbering import number_in_order


def test_numbers_follow_the_order(spark):
    rows = [(f"{(i * 7919) % 3001:04d}", i) for i in range(3001)]
    df = spark.createDataFrame(rows, "name string, i int").repartition(7)
    found = number_in_order(df, "name").orderBy("number").collect()
    assert [r.number for r in found] == list(range(3001))
    assert [r.name for r in found] == sorted(n for n, _ in rows)
    assert number_in_order(df.limit(0), "name").count() == 0
