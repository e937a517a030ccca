"""Quarantine of rows that a structuring step could not parse.

Every structuring operator returns one table in which a row is either good
(``rejected`` false, ``raw`` null, parsed columns set) or rejected (``rejected``
true, ``raw`` holding the input text, parsed columns null). The helpers here
build that shape and split it into the good table and the quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_dir


def finish(df: DataFrame, keys: list[str], ok: Column, raw: Column,
           parsed: dict[str, Column], keep_raw: bool = False) -> DataFrame:
    """Project ``keys``, the parsed columns (null when not ``ok``), and the flags.

    ``parsed`` maps output names to expressions that are only evaluated for good
    rows. With ``keep_raw`` the input text is kept on good rows too.
    """
    good = F.coalesce(ok, F.lit(False))
    cols = [F.col(k) for k in keys]
    cols += [F.when(good, e).alias(name) for name, e in parsed.items()]
    cols.append((~good).alias("rejected"))
    cols.append((raw if keep_raw else F.when(~good, raw)).alias("raw"))
    return df.select(*cols)


def split_rejects(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows without the flags, rejected rows with their raw text)."""
    good = df.filter(~F.col("rejected")).drop("rejected", "raw")
    bad = df.filter(F.col("rejected"))
    return good, bad


def good_rows(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("rejected"))


def structure_raw(df: DataFrame, keys: list[str], value_col: str = "value", now: str | None = None) -> DataFrame:
    """Lines carried unparsed as ``raw``, with the ingest time ``now`` (the
    current time when not given) as ``timestamp``."""
    ts = F.to_timestamp(F.lit(now)) if now else F.current_timestamp()
    return df.select(*keys, F.col(value_col).alias("raw"), ts.alias("timestamp"))


def store_table(table: DataFrame, job: str, out_dir: str | None = None) -> DataFrame:
    """Write a job's table and read it back.

    Rejected rows are written apart: ``rejected=false`` holds the typed table and
    ``rejected=true`` the quarantine. ``out_dir`` defaults to a fresh folder below
    the shared checkpoint folder.
    """
    spark = table.sparkSession
    out_dir = out_dir or work_dir(spark, job)
    writer = table.write.mode("overwrite")
    if "rejected" in table.columns:
        writer = writer.partitionBy("rejected")
    writer.parquet(out_dir)
    return spark.read.schema(table.schema).parquet(out_dir).select(*[F.col(f"`{c}`") for c in table.columns])


def pipeline_stats(lines: DataFrame, parsed: DataFrame, by: list[str], order: str = "seq",
                   value_col: str = "value") -> DataFrame:
    """Read and parse counters per group: lines and UTF-8 bytes read (blank
    lines included), good and rejected rows of the structuring step, and the
    position of the last rejected row. Both inputs are aggregated on the map
    side before their shuffles, then joined on the (small) group keys."""
    read = lines.groupBy(*by).agg(F.count(F.lit(1)).alias("lines_read"),
                                  F.sum(F.octet_length(value_col)).cast("bigint").alias("bytes_read"))
    outcome = parsed.groupBy(*by).agg(
        F.count_if(~F.col("rejected")).alias("parse_success"),
        F.count_if(F.col("rejected")).alias("parse_errors"),
        F.max(F.when(F.col("rejected"), F.col(order))).alias("last_error_seq"))
    out = read.join(outcome, by, "left")
    return out.select(*by, "lines_read", "bytes_read",
                      F.coalesce("parse_success", F.lit(0)).cast("bigint").alias("parse_success"),
                      F.coalesce("parse_errors", F.lit(0)).cast("bigint").alias("parse_errors"),
                      "last_error_seq")
