"""Log files read straight from storage as numbered lines.

``read_logs`` reads a file, a folder tree or a glob with Spark's text source
and numbers each file's lines exactly, without reading any file whole: within
a split, a line's position comes from the row id Spark assigns in read order;
a small table with one row per (file, split) turns split positions into file
line numbers. Blank lines are dropped after numbering, so numbers stay true.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import is_blank


def read_logs(spark: SparkSession, path: str, glob: str | None = None, ignore_suffixes: tuple[str, ...] = (),
              start: str = "oldest", start_time: dt.datetime | None = None,
              max_age: dt.timedelta | None = None, encoding: str | None = None,
              skip_first_line: bool = False) -> DataFrame:
    """(source, seq, value, modified_at) for every non-blank line.

    ``start='newest'`` reads only files modified after ``start_time`` (now by
    default); ``max_age`` skips files older than that. Files whose name starts
    with '.' or '_' are skipped by Spark; ``ignore_suffixes`` skips more.
    ``encoding`` decodes a legacy charset; ``skip_first_line`` drops each
    file's header line.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    cutoff = None
    if start == "newest":
        cutoff = start_time or dt.datetime.now(dt.timezone.utc)
    if max_age is not None:
        age_cut = dt.datetime.now(dt.timezone.utc) - max_age
        cutoff = max(cutoff, age_cut) if cutoff else age_cut
    if cutoff is not None:
        reader = reader.option("modifiedAfter", cutoff.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S"))
    raw = reader.text(path)
    value = F.col("value")
    if encoding:
        # The text source keeps a line's bytes as read, so casting back to
        # binary recovers them for decoding; '\n' never occurs inside a
        # multi-byte character of these charsets.
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
        spark.conf.set("spark.sql.legacy.codingErrorAction", "true")
        value = F.decode(F.col("value").cast("binary"), encoding)
    lines = raw.select(F.col("_metadata.file_path").alias("source"),
                       F.col("_metadata.file_block_start").alias("__block"),
                       F.col("_metadata.file_modification_time").alias("modified_at"),
                       value.alias("value"), F.monotonically_increasing_id().alias("__rid"))
    for suffix in ignore_suffixes:
        lines = lines.filter(~F.col("source").endswith(suffix))
    numbered = number_lines(lines)
    if skip_first_line:
        numbered = numbered.filter(F.col("seq") > 1)
    return numbered.filter(~is_blank("value")).select("source", "seq", "value", "modified_at")


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``seq``, the 1-based line number within the file, from the split
    start (``__block``) and the read-order row id (``__rid``)."""
    split = Window.partitionBy("source", "__block")
    staged = lines.withColumn("__pos", F.col("__rid") - F.min("__rid").over(split))
    sizes = staged.groupBy("source", "__block").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("source").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("__off", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    joined = staged.join(sizes.select("source", "__block", "__off"), ["source", "__block"])
    return joined.withColumn("seq", (F.col("__off") + F.col("__pos") + 1).cast("bigint")) \
                 .drop("__block", "__rid", "__pos", "__off")
