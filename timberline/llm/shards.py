"""Sharding along a Hilbert curve over document metadata."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import corpus_table, ranked

BITS = 5


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells``, whose columns are
    coordinates of ``bits`` bits.

    Works from the highest bit down. Each level reads off which half of every axis
    a point lies in, and then reflects and swaps axes so that the sub-cube looks
    like the whole curve again. Gray code orders the sub-cubes.
    """
    x = cells.T.astype(np.int64).copy()
    axes = len(x)
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for axis in range(axes):
            high = (x[axis] & bit) > 0
            swap = np.where(high, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(high, below, swap)
            x[axis] ^= swap
    for axis in range(1, axes):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] & (1 << level)) > 0, (1 << level) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(axes):
            index = index << 1 | (x[axis] >> level & 1)
    return index


def length_cell(length: str, bits: int = BITS) -> Column:
    """A number on a logarithmic scale, two cells for each doubling; null in cell 0."""
    cell = F.floor(F.log2(F.greatest(F.coalesce(F.col(length), F.lit(0)), F.lit(1))) * 2)
    return F.least(cell, F.lit(2 ** bits - 1)).cast("int")


def name_cell(docs: DataFrame, name: str, bits: int = BITS) -> Column:
    """The cells of a name column, in alphabetical order and with about equally many
    different names each, so that a file's least and greatest name tell what it holds.

    Null counts as empty. At most ``2 ** bits`` names, the first of each cell, come to the
    driver. Beyond some thousand different names Spark samples them to find these, and a
    rerun may then choose others.
    """
    text = F.coalesce(F.col(f"`{name}`"), F.lit("")).alias("name")
    parts = docs.select(text).distinct().repartitionByRange(2 ** bits, "name")
    first = [row[0] for row in parts.groupBy(F.spark_partition_id()).agg(F.min("name").alias("first")).select("first").collect()]
    later = F.array(*map(F.lit, sorted(first)[1:])).cast("array<string>")
    return F.size(F.filter(later, lambda bound: bound <= text)).cast("int")


def hilbert_shards(docs: DataFrame, cells: Mapping[str, Column], shards: int = 16, bits: int = BITS) -> DataFrame:
    """Cut ``docs`` into ``shards`` runs along a Hilbert curve.

    ``cells`` names the metadata dimensions and gives each a cell from 0 to
    ``2 ** bits - 1``. Rows near each other on the curve are alike in all
    dimensions, so a shard covers a small box of the metadata and a filter on any of
    them can skip most shards. Row counts of shards differ by one at most.

    Added columns, replacing input columns of these names: ``shard`` and ``slot``,
    the row's place in its shard from 0 without gaps. Needs ``doc_id``. Rows of one
    cell are ordered by a hash of the id and the id, so reruns agree; rows that
    repeat an id are told apart only by place. ``docs`` is read twice.
    """
    @F.pandas_udf("long")
    def curve(*parts: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.stack([p.to_numpy() for p in parts], axis=1), bits))

    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], curve(*cells.values()).alias("__curve"))
    total = docs.count()
    rows = ranked(rows.withColumn("__all", F.lit(0)), ["__all"], "__curve", ["doc_id"], "__rank")
    shard = F.expr(f"__rank * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (rows.select(*[F.col(f"`{c}`") for c in kept], "__rank", shard.cast("int").alias("shard"))
            .withColumn("slot", (F.col("__rank") - first).cast("long")).drop("__rank"))


def write_shards(sharded: DataFrame, path: str, files: int) -> None:
    """Write the result of ``hilbert_shards`` as one folder per shard, in about ``files``
    files, each a run of the curve. A filter on a metadata column then skips the files
    whose least and greatest values leave it out. ``path`` must be new.
    """
    runs = sharded.repartitionByRange(files, "shard", "slot").sortWithinPartitions("shard", "slot")
    runs.write.partitionBy("shard").parquet(path)


def metadata_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal the corpus into 16 shards by source, language and length.

    The law is ``rows``: row counts differ by one at most. ``grown_shard`` is null,
    because with one more shard every run is cut anew.
    """
    docs = corpus_table(spark, data_dir)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = docs.select("doc_id", "source", "lang", "n_chars", (F.length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    cells = {"source": name_cell(docs, "source"), "lang": name_cell(docs, "lang"), "length": length_cell("n_chars")}
    return hilbert_shards(docs, cells).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
