"""Reading landed tables and selecting log files from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import is_blank, path_endswith


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed Parquet table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


LINE_COLUMNS = ("host", "source", "seq", "value")


def distinct_lines(lines: DataFrame, columns: tuple[str, ...] | None = LINE_COLUMNS) -> DataFrame:
    """One row per line position: redelivered copies share (host, source, seq).

    Redelivered rows are whole copies, so the de-duplication is a hash
    ``distinct`` over the needed columns (map-side partial aggregation drops
    local copies before the shuffle); ``columns`` None keeps every column.
    """
    if columns is not None:
        lines = lines.select(*[c for c in columns if c in lines.columns])
    return lines.distinct()


def log_files(lines: DataFrame, suffix: str | None = None, prefix: str | None = None,
              drop_blank: bool = True, columns: tuple[str, ...] = LINE_COLUMNS) -> DataFrame:
    """Lines of files whose path ends with ``suffix`` (a '.1' rotation allowed) or
    starts with ``prefix``, one row per (host, source, seq), blank lines dropped.

    The path filter and the column choice run before the de-duplication
    shuffle, so only the chosen files and columns move.
    """
    if suffix is not None:
        lines = lines.filter(path_endswith("source", suffix))
    if prefix is not None:
        lines = lines.filter(F.col("source").startswith(prefix))
    lines = distinct_lines(lines, columns=columns)
    if drop_blank:
        lines = lines.filter(~is_blank("value"))
    return lines
