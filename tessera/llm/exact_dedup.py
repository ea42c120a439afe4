"""Exact duplicates of whole texts, found by progressive refinement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.rows import ROW, with_row_ids, without_rows
from tessera.session import new_run_dir
from tessera.sources.tables import read_table, write_table

#: Characters of each text that the second step hashes.
HEAD_CHARS = 128

#: Bits of the table that tells which texts need their full content read: 1 MB when complete.
FILTER_BITS = 23


def exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id",
                     carry: tuple[Column, ...] = (), head_chars: int = HEAD_CHARS) -> DataFrame:
    """Group equal texts and choose the one row of each group that stays.

    The groups are refined in three steps, and each step looks only at what the
    one before it could not tell apart: byte lengths, hashes of the first
    ``head_chars`` characters, SHA-256 of the full text.  The outcome of the
    first two steps is a bit table of fixed size, which lets the scan skip the
    full hash of texts that are surely unique.

    Returns ``key``, ``keep_id`` (the largest key among equal texts),
    ``group_size`` and ``kept`` for every row, then the ``carry`` expressions
    over ``docs``.  Null texts equal empty ones.  Rows that repeat a key as well
    as the text count in ``group_size`` and are kept or dropped alike.
    """
    spark = docs.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    size = F.octet_length(content)
    head = F.xxhash64(size, F.substring(content, 1, head_chars))
    short = docs.select(size.alias("_bytes"), head.alias("_head"))

    lengths = short.groupBy("_bytes").count().filter("count > 1")
    heads = (short.groupBy("_bytes", "_head").agg(F.count(F.lit(1)).alias("same"))
             .join(lengths, "_bytes", "left_semi").filter("same > 1")
             .select(F.pmod("_head", F.lit(1 << FILTER_BITS)).alias("slot")))
    bits = (heads.groupBy(F.expr("bitmap_bucket_number(slot)").alias("_part"))
            .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("_bits")))

    slot = F.pmod(head, F.lit(1 << FILTER_BITS))
    byte = "conv(hex(substring(_bits, cast(_place div 8 as int) + 1, 1)), 16, 10)"
    unsure = F.expr(f"coalesce(getbit(cast({byte} as int), cast(_place % 8 as int)) = 1, false)")
    extra = [column.alias(f"_carry{i}") for i, column in enumerate(carry)]
    names = [docs.select(column).columns[0] for column in carry]
    hashed = (docs.select(F.col(key).alias("_id"), content.alias("_text"), slot.alias("_slot"), *extra)
              .withColumn("_part", F.expr("bitmap_bucket_number(_slot)"))
              .withColumn("_place", F.expr("bitmap_bit_position(_slot)"))
              .join(F.broadcast(bits), "_part", "left")
              .select("_id", F.when(unsure, F.unhex(F.sha2("_text", 256))).alias("_sha"),
                      *[f"_carry{i}" for i in range(len(carry))]))
    hashed = write_table(hashed, new_run_dir(spark, "exact-dedup-hashes"))

    groups = (hashed.filter("_sha is not null").groupBy("_sha")
              .agg(F.max("_id").alias("_keep"), F.count(F.lit(1)).alias("_n")).filter("_n > 1"))
    groups = write_table(groups, new_run_dir(spark, "exact-dedup-groups"))
    keep = F.coalesce("_keep", "_id")
    return (hashed.join(groups, "_sha", "left")
            .select(F.col("_id").alias(key), keep.alias("keep_id"),
                    F.coalesce("_n", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce(keep == F.col("_id"), F.lit(True)).alias("kept"),
                    *[F.col(f"_carry{i}").alias(name) for i, name in enumerate(names)]))


def drop_exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row of ``docs`` for each text: that with the largest key.

    Rows without a key give way to others.  Repeated keys do no harm, and of rows
    that are wholly equal one stays.  ``docs`` is read twice, see ``rows.with_row_ids``.
    """
    rows = with_row_ids(docs, key)
    return without_rows(rows, exact_duplicates(rows, text, ROW).filter("not kept"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for it, its group's size and the digest of its text."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    return exact_duplicates(read_table(spark, tables_dir, "documents"), carry=(digest,))


#: What :func:`document_copies` computes, in plain SQL.
DOCUMENT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
