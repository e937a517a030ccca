"""Incremental and sliced extraction from source tables.

Any connector's DataFrame works as the source (``spark.read.jdbc``, a catalog
table, Parquet); ranges and cursors become filters that Catalyst pushes into
the scan or the database query. Cursor state is a small JSON document written
next to the output, and it is saved only after the rows are written, so a
failed run is simply repeated.
"""

from __future__ import annotations

import datetime as dt
import json
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_range_predicates(cursor: int, batch: int, upper: int, key: str = "row_id") -> list[str]:
    """Half-open key ranges [c, c+b), [c+b, c+2b), ... up to past ``upper``,
    as SQL predicates (usable as ``spark.read.jdbc(predicates=...)``)."""
    out = []
    lo = cursor
    while lo <= upper:
        out.append(f"{key} >= {lo} AND {key} < {lo + batch}")
        lo += batch
    return out


def read_key_ranges(source: DataFrame, key: str, cursor: int, batch: int) -> tuple[DataFrame, int]:
    """Rows with ``key`` > cursor and the new cursor (the largest key read).

    The largest key comes from a pushed-down aggregate. Rows that arrive after it
    was taken have larger keys and wait for the next read. Over a DataFrame source
    the half-open ranges are one pushed filter; ``read_sql_key_ranges`` issues them as separate JDBC
    partitions instead.
    """
    upper = source.agg(F.max(key)).first()[0]
    if upper is None or upper <= cursor:
        return source.limit(0), cursor
    return source.filter((F.col(key) > cursor) & (F.col(key) <= upper)), int(upper)


def read_sql_key_ranges(spark: SparkSession, url: str, table: str, cursor: int, batch: int, upper: int,
                        properties: dict[str, str] | None = None, key: str = "row_id") -> DataFrame:
    """A JDBC read with one partition per half-open key range."""
    preds = key_range_predicates(cursor, batch, upper, key)
    rows = spark.read.jdbc(url, table, predicates=preds, properties=properties or {})
    return rows.filter((F.col(key) > cursor) & (F.col(key) <= upper))


def as_utc(time: dt.datetime) -> dt.datetime:
    """A time without a zone is meant in UTC, wherever the driver runs."""
    return time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)


def time_slices(start: dt.datetime, end: dt.datetime, step: dt.timedelta) -> list[tuple[dt.datetime, dt.datetime]]:
    """[start + k*step, start + (k+1)*step) while the slice start is before end."""
    out = []
    lo = start
    while lo < end:
        out.append((lo, lo + step))
        lo += step
    return out


def read_time_slices(source: DataFrame, ts_col: str, start: dt.datetime, end: dt.datetime,
                     step: dt.timedelta) -> DataFrame:
    """Rows whose time lies in a slice, each labelled with its slice start.

    The slice is computed arithmetically from the row's time, so a row on a
    boundary belongs to exactly one slice; the outer range is a pushed filter.
    """
    slices = time_slices(start, end, step)
    if not slices:
        return source.limit(0).withColumn("slice_start", F.lit(None).cast("timestamp"))
    lo, hi = slices[0][0], slices[-1][1]
    step_us = int(step.total_seconds() * 1_000_000)
    lo, hi = as_utc(lo), as_utc(hi)
    lo_us = int(lo.timestamp() * 1_000_000)
    rows = source.filter((F.col(ts_col) >= F.lit(lo)) & (F.col(ts_col) < F.lit(hi)))
    k = F.floor((F.unix_micros(F.col(ts_col)) - F.lit(lo_us)) / F.lit(step_us))
    return rows.withColumn("slice_start", F.timestamp_micros(F.lit(lo_us) + k * F.lit(step_us)))


def expand_date_pattern(pattern: str, day: dt.date) -> str:
    """Replace @(YYYY), @(YY), @(MM), @(DD) and @(hh) with the date's parts."""
    return (pattern.replace("@(YYYY)", f"{day.year:04d}").replace("@(YY)", f"{day.year % 100:02d}")
            .replace("@(MM)", f"{day.month:02d}").replace("@(DD)", f"{day.day:02d}"))


def dated_names(pattern: str, as_of: dt.date, history: int) -> list[str]:
    """Names for every date from as_of minus ``history`` days through as_of."""
    if history < 0:
        raise ValueError("history must be >= 0")
    return [expand_date_pattern(pattern, as_of - dt.timedelta(days=d)) for d in range(history, -1, -1)]


def rows_after(source: DataFrame, col: str, cursor, inclusive: bool) -> DataFrame:
    c = F.lit(as_utc(cursor) if isinstance(cursor, dt.datetime) else cursor)
    return source.filter(F.col(col) >= c if inclusive else F.col(col) > c)


def save_cursor(spark: SparkSession, path: str, value) -> None:
    """Write the cursor as a one-row JSON document (overwriting the last)."""
    text = json.dumps({"cursor": value if not isinstance(value, dt.datetime) else value.isoformat()})
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def load_cursor(spark: SparkSession, path: str, default=None):
    try:
        rows = spark.read.text(path).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return default
    if not rows:
        return default
    return json.loads(rows[0][0])["cursor"]


def table_pattern(pattern: str) -> tuple[str, str]:
    """A regular expression for the names of date-named tables, and the layout of its groups joined.

    ``@(YYYY)``, ``@(YY)``, ``@(MM)``, ``@(DD)`` and ``@(hh)`` stand for the parts of a date and hour, and
    ``*`` for any text.
    """
    layouts = {"@(YYYY)": "yyyy", "@(YY)": "yy", "@(MM)": "MM", "@(DD)": "dd", "@(hh)": "HH"}
    regex, layout = "", ""
    for part in re.split(r"(@\(\w+\)|\*)", pattern):
        if part in layouts:
            regex, layout = regex + rf"(\d{{{len(layouts[part])}}})", layout + layouts[part]
        else:
            regex += ".*" if part == "*" else re.escape(part)
    return rf"^{regex}\z", layout


def finished_tables(names: DataFrame, pattern: str, at: dt.datetime) -> DataFrame:
    """Of the table names in the only column those that match and whose period ended by ``at``."""
    regex, layout = table_pattern(pattern)
    name = F.col(names.columns[0])
    begins = F.try_to_timestamp(F.concat(*[F.regexp_extract(name, regex, i + 1) for i in range(regex.count("(\\d"))]), F.lit(layout))
    ends = begins + F.expr("INTERVAL 1 HOUR" if "HH" in layout else "INTERVAL 1 DAY" if "dd" in layout else
                           "INTERVAL 1 MONTH" if "MM" in layout else "INTERVAL 1 YEAR")
    return names.filter(name.rlike(regex) & (ends <= F.lit(as_utc(at))))


def catch_up(source: DataFrame, table_col: str, pattern: str, at: dt.datetime, out_dir: str, run: int) -> int:
    """Read every finished table (``finished_tables``) that no earlier run has read; returns how many.

    ``source`` has the rows of all tables with their table's name. Rows go to ``out_dir/rows``, in a folder of their
    run, and only then the names to the ledger ``out_dir/done``. A run that failed in between
    finds its tables still open and replaces its own rows. A run that is repeated adds nothing, and a finished
    run's number cannot be used for later tables.
    """
    spark = source.sparkSession
    names = finished_tables(source.select(table_col).distinct(), pattern, at)
    try:
        done = spark.read.parquet(f"{out_dir}/done")
        used = not done.filter(F.col("run") == run).isEmpty()
        names = names.join(done.select(table_col), table_col, "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        used = False
    found = names.persist()
    count = found.count()
    if count and used:
        raise ValueError(f"run {run} has read its tables; give the next run a number of its own")
    if count:
        source.join(found, table_col, "left_semi").write.mode("overwrite").parquet(f"{out_dir}/rows/run={run}")
        found.write.mode("overwrite").parquet(f"{out_dir}/done/run={run}")
    found.unpersist()
    return count


def read_dated_tables(spark: SparkSession, pattern: str, as_of: dt.date, history: int, read) -> DataFrame | None:
    """Union (by column name, missing columns null) of the tables the date
    pattern names for as_of and the ``history`` days before it. ``read`` maps
    a name to a DataFrame, or None when that table does not exist (for
    example ``spark.read.table`` behind a catalog check, or a JDBC read)."""
    frames = [f for f in (read(name) for name in dated_names(pattern, as_of, history)) if f is not None]
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
