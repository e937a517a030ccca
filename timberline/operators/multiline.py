"""Multi-line record assembly.

Within each file (``keys``), ordered by ``seq``, a line matching the head
pattern starts a record and every other line joins the open record; lines
before the first head form a record of their own. A record is keyed by the
seq of its first line.

Scale: a single window over a whole file would put that file in one task, and
one file may hold a large share of all lines. Lines are therefore cut into
blocks of ``block_size`` seq values. A window per (file, block) finds the
last head at or before each line; a small table with one row per block
carries the last head, and the running line count, across block boundaries.
Only whole records are gathered into one group. ``max_lines`` is for formats
that limit a record: a longer one is then continued in a new record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assemble(lines: DataFrame, is_head: Column, keys: tuple[str, ...] = ("host", "source"),
             order: str = "seq", value: str = "value", block_size: int = 1 << 16,
             max_lines: int | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per record: keys, ``order`` (first line's seq), ``lines``
    (array of the record's texts in order), ``line_count`` and ``head``
    (whether the first line is a head line). ``carry`` columns are taken from
    the record's first line.
    """
    keys = list(keys)
    joined = place_lines(lines.select(*keys, order, value, *carry, is_head.alias("__head")), tuple(keys), order, block_size)
    if max_lines is not None:
        joined = joined.withColumn("__piece", F.floor(F.col("__at") / F.lit(max_lines)).cast("bigint"))
    else:
        joined = joined.withColumn("__piece", F.lit(0).cast("bigint"))

    parts = F.struct(F.col(order).alias("s"), F.col(value).alias("v"), F.col("__head").alias("h"),
                     *[F.col(c).alias(c) for c in carry])
    grouped = joined.groupBy(*keys, "__rec", "__piece").agg(F.array_sort(F.collect_list(parts)).alias("__p"))
    first = F.col("__p")[0]
    return grouped.select(
        *keys,
        first["s"].alias(order),
        F.transform("__p", lambda x: x["v"]).alias("lines"),
        F.size("__p").cast("int").alias("line_count"),
        first["h"].alias("head"),
        *[first[c].alias(c) for c in carry])


def place_lines(lines: DataFrame, keys: tuple[str, ...] = ("host", "source"), order: str = "seq",
                block_size: int = 1 << 16) -> DataFrame:
    """``lines`` (head lines marked by ``__head``) with ``__rec``, the ``order`` of the first
    line of their record, and ``__at``, their position in it from 0. Nothing is gathered, so
    records may have any length.
    """
    blk = F.floor(F.col(order) / F.lit(block_size)).cast("bigint")
    staged = lines.withColumn("__head", F.coalesce("__head", F.lit(False))).withColumn("__blk", blk)
    in_block = Window.partitionBy(*keys, "__blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    staged = (staged
              .withColumn("__rn", F.row_number().over(Window.partitionBy(*keys, "__blk").orderBy(order)))
              .withColumn("__hseq", F.max(F.when(F.col("__head"), F.col(order))).over(in_block))
              .withColumn("__hrn", F.max(F.when(F.col("__head"), F.col("__rn"))).over(in_block)))

    blocks = staged.groupBy(*keys, "__blk").agg(
        F.count(F.lit(1)).alias("__n"),
        F.max(F.when(F.col("__head"), F.col(order))).alias("__bh_seq"),
        F.max(F.when(F.col("__head"), F.col("__rn"))).alias("__bh_rn"),
        F.min(order).alias("__bmin"))
    before = Window.partitionBy(*keys).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (blocks
              .withColumn("__S", F.coalesce(F.sum("__n").over(before), F.lit(0)))
              .withColumn("__carry_seq", F.max("__bh_seq").over(before))
              .withColumn("__first", F.min("__bmin").over(Window.partitionBy(*keys))))
    blocks = blocks.withColumn("__bh_g", F.col("__S") + F.col("__bh_rn"))
    blocks = blocks.withColumn("__carry_g", F.max("__bh_g").over(before))

    joined = staged.join(blocks.select(*keys, "__blk", "__S", "__carry_seq", "__carry_g", "__first"),
                         [*keys, "__blk"])
    g = F.col("__S") + F.col("__rn")
    rec_seq = F.coalesce(F.col("__hseq"), F.col("__carry_seq"), F.col("__first"))
    rec_g = F.coalesce(F.col("__S") + F.col("__hrn"), F.col("__carry_g"), F.lit(1))
    return joined.withColumn("__rec", rec_seq).withColumn("__at", g - rec_g)
