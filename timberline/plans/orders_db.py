"""Jobs over rows of the dated order tables of a source database
(``db_rows``): field operators on order columns, SQL exports and incremental
extraction by key, time slice, date-named table and update cursor."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import strings
from ..operators.enrich import map_replace
from ..operators.ipv4 import number_to_ipv4
from ..operators.sinks import write_rendered
from ..operators.sql_sinks import insert_statement
from ..session import prepare, work_dir
from ..sources import incremental
from ..sources.tables import read_table

DB_COLUMNS = ["row_id", "table_name", "created_at", "updated_at", "account", "status", "amount_cents",
              "client_ip", "note"]

# Order status values and the labels they map to.
STATUS_LABELS = {"open": "Open", "paid": "Paid", "shipped": "Shipped", "cancelled": "Cancelled",
                 "refunded": "Refunded"}


def db_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "db_rows")


# Reference SQL (DuckDB) for the order-table jobs, from the source columns.
DICTIONARY_REPLACE_SQL = """
SELECT row_id, status,
  CASE status WHEN 'open' THEN 'Open' WHEN 'paid' THEN 'Paid' WHEN 'shipped' THEN 'Shipped'
              WHEN 'cancelled' THEN 'Cancelled' WHEN 'refunded' THEN 'Refunded' END AS status_label
FROM db_rows
"""

NUMBER_TO_IPV4_SQL = """
WITH n AS (SELECT row_id, client_ip, ((client_ip % 4294967296) + 4294967296) % 4294967296 AS v FROM db_rows)
SELECT row_id, client_ip,
  CASE WHEN client_ip IS NOT NULL THEN
    CAST((v >> 24) & 255 AS VARCHAR) || '.' || CAST((v >> 16) & 255 AS VARCHAR) || '.' ||
    CAST((v >> 8) & 255 AS VARCHAR) || '.' || CAST(v & 255 AS VARCHAR) END AS client_ip_text
FROM n
"""

CASE_CHANGE_SQL = "SELECT row_id, lower(status) AS status FROM db_rows"

CHARSET_TRIM_SQL = "SELECT row_id, rtrim(status, ' ' || chr(9)) AS status FROM db_rows"

SUBSTRING_CUT_SQL = "SELECT row_id, table_name, substring(table_name, 8, 8) AS table_date FROM db_rows"

DATED_TABLE_UNION_SQL = """
SELECT row_id, table_name, created_at, updated_at, account, status, amount_cents, client_ip, note
FROM db_rows WHERE table_name IN ('orders_20260303', 'orders_20260304', 'orders_20260305')
"""

SQL_TIME_SLICE_EXTRACT_SQL = """
SELECT row_id, table_name, created_at, updated_at, account, status, amount_cents, client_ip, note,
       date_trunc('hour', created_at) AS slice_start
FROM db_rows
WHERE created_at >= TIMESTAMPTZ '2026-02-28 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-03-09 00:00:00+00'
"""

CURSOR_INCREMENTAL_EXTRACT_SQL = """
SELECT row_id, table_name, created_at, updated_at, account, status, amount_cents, client_ip, note
FROM db_rows WHERE updated_at > TIMESTAMPTZ '2026-03-05 00:00:00+00'
"""

SQL_KEY_RANGE_EXTRACT_SQL = """
SELECT row_id, table_name, created_at, updated_at, account, status, amount_cents, client_ip, note
FROM db_rows WHERE row_id > 0
"""


def dictionary_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label order statuses through a dictionary; a value not in it gets no label."""
    rows = db_rows(spark, data_dir).select("row_id", "status")
    return map_replace(rows, "status", STATUS_LABELS, new="status_label")


def number_to_ipv4_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client addresses stored as integers, as dotted IPv4 text of their low 32 bits."""
    rows = db_rows(spark, data_dir).select("row_id", "client_ip")
    return rows.withColumn("client_ip_text", number_to_ipv4("client_ip"))


def case_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order statuses in lower case."""
    rows = db_rows(spark, data_dir)
    return rows.select("row_id", strings.change_case_col("status", "lower").alias("status"))


def charset_trim(spark: SparkSession, data_dir: str, place: str = "suffix") -> DataFrame:
    """Order statuses with trailing spaces and tabs removed."""
    rows = db_rows(spark, data_dir)
    return rows.select("row_id", strings.trim_col("status", " \t", place).alias("status"))


def substring_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date part (characters 7 to 15) of each daily table name."""
    rows = db_rows(spark, data_dir)
    return rows.select("row_id", "table_name", strings.substring_col("table_name", 7, 15).alias("table_date"))


# INSERT statements for every row, with the columns in name order; a
# DuckDB rendering of the same statements from the source columns.
SQL_DUMP_EXPORT_SQL = """
SELECT row_id,
  'INSERT INTO orders_export (account, amount_cents, client_ip, created_at, note, row_id, status, table_name, '
  || 'updated_at) VALUES ('
  || '''' || replace(account, '''', '''''') || ''', '
  || CAST(amount_cents AS VARCHAR) || ', '
  || coalesce(CAST(client_ip AS VARCHAR), 'NULL') || ', '
  || '''' || strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') || ''', '
  || coalesce('''' || replace(note, '''', '''''') || '''', 'NULL') || ', '
  || CAST(row_id AS VARCHAR) || ', '
  || '''' || replace(status, '''', '''''') || ''', '
  || '''' || replace(table_name, '''', '''''') || ''', '
  || '''' || strftime(updated_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') || ''''
  || ');' AS statement
FROM db_rows
"""


def sql_dump_export(spark: SparkSession, data_dir: str, table: str = "orders_export",
                    out_dir: str | None = None) -> DataFrame:
    """One INSERT statement per row, written to text files."""
    rows = db_rows(spark, data_dir)
    rendered = rows.select("row_id", insert_statement(rows, table).alias("statement"))
    out_dir = out_dir or work_dir(spark, "sql_dump_export")
    return write_rendered(rendered, "statement", out_dir)


def sql_key_range_extract(spark: SparkSession, data_dir: str, cursor: int = 0, batch: int = 100,
                          out_dir: str | None = None) -> DataFrame:
    """Rows past the key cursor, read in half-open key ranges; the largest key
    read becomes the new cursor, saved after the rows are written."""
    out_dir = out_dir or work_dir(spark, "sql_key_range_extract")
    rows, new_cursor = incremental.read_key_ranges(db_rows(spark, data_dir), "row_id", cursor, batch)
    rows.select(*DB_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/rows")
    incremental.save_cursor(spark, f"{out_dir}/cursor", new_cursor)
    return spark.read.parquet(f"{out_dir}/rows")


def sql_time_slice_extract(spark: SparkSession, data_dir: str,
                           start: str = "2026-02-28T00:00:00", end: str = "2026-03-09T00:00:00",
                           step_seconds: int = 3600) -> DataFrame:
    """Rows in consecutive half-open slices of created_at, with slice_start."""
    lo = dt.datetime.fromisoformat(start)
    hi = dt.datetime.fromisoformat(end)
    rows = db_rows(spark, data_dir).select(*DB_COLUMNS)
    return incremental.read_time_slices(rows, "created_at", lo, hi, dt.timedelta(seconds=step_seconds))


def dated_table_union(spark: SparkSession, data_dir: str, pattern: str = "orders_@(YYYY)@(MM)@(DD)",
                      as_of: str = "2026-03-05", history: int = 2) -> DataFrame:
    """All rows of the daily tables named by the pattern for as_of and the
    ``history`` days before it; other tables are not read."""
    names = incremental.dated_names(pattern, dt.date.fromisoformat(as_of), history)
    rows = db_rows(spark, data_dir)
    return rows.filter(F.col("table_name").isin(names)).select(*DB_COLUMNS)


def cursor_incremental_extract(spark: SparkSession, data_dir: str, cursor: str = "2026-03-05T00:00:00",
                               inclusive: bool = False, out_dir: str | None = None) -> DataFrame:
    """Rows updated after the cursor (or at it, when inclusive); the largest
    updated_at returned is saved as the new cursor after the write."""
    out_dir = out_dir or work_dir(spark, "cursor_incremental_extract")
    c = dt.datetime.fromisoformat(cursor)
    rows = incremental.rows_after(db_rows(spark, data_dir), "updated_at", c, inclusive).select(*DB_COLUMNS)
    rows.write.mode("overwrite").parquet(f"{out_dir}/rows")
    written = spark.read.parquet(f"{out_dir}/rows")
    newest = written.agg(F.max("updated_at")).first()[0]
    incremental.save_cursor(spark, f"{out_dir}/cursor", newest or c)
    return written
