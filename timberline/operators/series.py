"""Order-dependent helpers on time series without a whole-series window.

A window over a whole series puts that series in one task, and one series may
hold a large share of all rows. Rows are therefore cut into time blocks: a
window per (series, block) gives each row its neighbours inside the block, and
a small table with one row per block (its first and last rows) supplies the
neighbours across block edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def time_block(ts: str, seconds: int = DAY) -> Column:
    return F.floor(F.unix_seconds(F.col(ts)) / F.lit(seconds)).cast("bigint")


def neighbours(df: DataFrame, keys: list[str], order: str, cols: list[str], block: Column,
               prev: bool = True, nxt: bool = False) -> DataFrame:
    """Add ``prev_<c>`` and/or ``next_<c>`` for each column in ``cols`` (and
    for ``order``): the values of the previous and next row of the same series
    in ``order``. The order must be unique within a series.
    """
    cols = [order] + [c for c in cols if c != order]
    staged = df.withColumn("__blk", block)
    w = Window.partitionBy(*keys, "__blk").orderBy(order)
    packed = F.struct(*[F.col(c).alias(c) for c in cols])
    staged = staged.withColumn("__row", packed)
    if prev:
        staged = staged.withColumn("__lag", F.lag("__row").over(w))
    if nxt:
        staged = staged.withColumn("__lead", F.lead("__row").over(w))
    edges = staged.groupBy(*keys, "__blk").agg(F.min_by("__row", F.col(order)).alias("__first"),
                                                F.max_by("__row", F.col(order)).alias("__last"))
    wb = Window.partitionBy(*keys).orderBy("__blk")
    edge_cols = [*keys, "__blk"]
    if prev:
        edges = edges.withColumn("__prev_last", F.lag("__last").over(wb))
        edge_cols.append("__prev_last")
    if nxt:
        edges = edges.withColumn("__next_first", F.lead("__first").over(wb))
        edge_cols.append("__next_first")
    joined = staged.join(edges.select(*edge_cols), [*keys, "__blk"])
    if prev:
        joined = joined.withColumn("__p", F.coalesce("__lag", "__prev_last"))
    if nxt:
        joined = joined.withColumn("__n", F.coalesce("__lead", "__next_first"))
    out = []
    if prev:
        out += [F.col("__p")[c].alias(f"prev_{c}") for c in cols]
    if nxt:
        out += [F.col("__n")[c].alias(f"next_{c}") for c in cols]
    keep = [c for c in df.columns]
    return joined.select(*keep, *out)


def running_count(df: DataFrame, keys: list[str], order: str, flag: str, block: Column, out: str) -> DataFrame:
    """``out`` = number of rows up to and including this one (in ``order``,
    within the series) where ``flag`` is true; a running sum across blocks."""
    staged = df.withColumn("__blk", block)
    w = Window.partitionBy(*keys, "__blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.withColumn("__in", F.sum(F.col(flag).cast("bigint")).over(w))
    per_block = staged.groupBy(*keys, "__blk").agg(F.sum(F.col(flag).cast("bigint")).alias("__n"))
    wb = Window.partitionBy(*keys).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.withColumn("__carry", F.coalesce(F.sum("__n").over(wb), F.lit(0)))
    joined = staged.join(per_block.select(*keys, "__blk", "__carry"), [*keys, "__blk"])
    return joined.withColumn(out, F.col("__carry") + F.col("__in")).drop("__blk", "__in", "__carry")
