"""Reading corpus tables, writing intermediate tables, and ranking rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import prepare, work_dir
from ..sources.tables import read_table

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """One corpus table, with the session set up for whole texts.

    Python workers get batches of a few megabytes, because a batch of 10,000 long
    documents would not fit beside the executor's heap.
    """
    prepare(spark)
    small_batches(spark)
    return read_table(spark, data_dir, name)


def small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def write_through(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs no recomputation of what came
    before, and a column such as a row number keeps its values.
    """
    spark = df.sparkSession
    path = work_dir(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def word_count(text: str | Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ranked(df: DataFrame, group: Sequence[str], step: str, order: Sequence[str], name: str,
           facts: DataFrame | None = None, buckets: int = 128) -> DataFrame:
    """Add the 0-based rank of each row within ``group`` by (``step``, a hash
    bucket, ``order``), without gathering a group in one task.

    ``step`` is the coarse order and takes a limited number of values, such as a
    curve cell or a length. Rows of one step spread over hash buckets of the
    ``order`` columns, so a group with a third of all rows is numbered by many
    tasks. Only counts per step and bucket are summed across tasks. ``facts`` has one
    row per group, whose columns are added on the way. The key columns hold no
    nulls. ``df`` is read twice and must give the same rows both times.
    """
    group = list(group)
    keys = [*group, step, "__bucket"]
    df = df.withColumn("__bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    steps = counts.groupBy(*group, step).agg(F.sum("__n").alias("__n"))
    before = Window.unboundedPreceding, -1
    steps = steps.select(*group, step, F.coalesce(F.sum("__n").over(
        Window.partitionBy(*group).orderBy(step).rowsBetween(*before)), F.lit(0)).alias("__steps"))
    counts = counts.withColumn("__within", F.coalesce(F.sum("__n").over(
        Window.partitionBy(*group, step).orderBy("__bucket").rowsBetween(*before)), F.lit(0)))
    offsets = counts.join(steps, [*group, step]).select(*keys, (F.col("__within") + F.col("__steps")).alias("__offset"))
    if facts is not None:
        offsets = offsets.join(facts, group)
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return (df.join(offsets, keys).withColumn(name, (F.col("__offset") + position).cast("long"))
            .drop("__bucket", "__offset"))
