"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import corpus_table, ranked, word_count


RESULTS = ("size", "source_size", "target", "copies")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), total_share: float = 1.5,
                   most_copies: int = 2) -> DataFrame:
    """The target of each source: ``source``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``size`` per document. Sources in code point order,
    null last, take ``weights`` in turn and share ``total_share`` of all sizes by
    weight. A target stops at ``most_copies`` times its source's size and the excess
    goes to the others by weight, until none is above.

    That is the level at which ``min(cap, level * weight)`` adds up to the total.
    With sources ordered by cap per weight, suppose that all before one are full:
    the level this gives for the others rises up to the right place and falls after
    it, so the greatest is the answer. Only the table of sources is ordered here.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
               .withColumn("cap", F.col("source_size") * F.lit(float(most_copies))))
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    total = F.sum("source_size").over(everything) * F.lit(float(total_share))
    levels = sources.withColumn("level", (total - full) / open_weight)
    return levels.select("source", "source_size", F.least(
        "cap", F.max("level").over(everything) * F.col("weight")).alias("target"))


def sample_copies(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), total_share: float = 1.5,
                  most_copies: int = 2, seed: int = 17) -> DataFrame:
    """Every document with the number of copies the mix takes of it.

    Systematic sampling: within a source each document is expected
    ``target / source_size`` times. These expectations are summed over the source's
    documents in order of size, a random offset per source is added, and a document
    is taken once for each whole number that its part of the sum crosses. Since
    neighbours have like sizes, the words taken miss the target by about one of the
    longest documents at most. The offset depends on ``seed`` and the source alone,
    so reruns agree.

    Needs ``doc_id``, ``text`` and ``source``. Added columns: ``size`` (words; a null
    text has none), ``source_size``, ``target`` and ``copies``; an input column with
    one of these names is replaced. Rows that repeat an id are separate documents.
    ``docs`` is read more than once and must give the same rows each time.
    """
    # A text key that is never null and sorts a null source last.
    source = F.when(F.col("source").isNull(), "1").otherwise(F.concat(F.lit("0"), "source"))
    rows = docs.drop(*RESULTS).select("*", source.alias("__source"), word_count("text").alias("size"))
    targets = source_targets(rows.select(F.col("__source").alias("source"), "size"), weights, total_share, most_copies)
    rows = ranked(rows, ["__source"], "size", ["doc_id"], "__rank", facts=targets.withColumnRenamed("source", "__source"))
    # 1,024 offsets, so that sums with whole expectations stay exact.
    offset = F.pmod(F.xxhash64("__source", F.lit(seed)), F.lit(1024)) / 1024
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    crossed = F.floor((F.col("__rank") + 1) * each + offset) - F.floor(F.col("__rank") * each + offset)
    copies = F.least(crossed, F.lit(most_copies)).cast("long")
    kept = [c for c in docs.columns if c not in RESULTS]
    return rows.select(*[F.col(f"`{c}`") for c in kept], "size", "source_size", "target", copies.alias("copies"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``sample_copies`` takes it,
    columns unchanged."""
    packed = docs.select("doc_id", "text", "source", F.struct(
        *[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others"))
    taken = sample_copies(packed, **options).filter("copies > 0")
    repeated = taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    docs = corpus_table(spark, data_dir).select("doc_id", "text", "source")
    return sample_copies(docs).select("doc_id", "size", "source_size", "target",
                                      (F.col("copies") * F.col("size")).alias("taken"))
