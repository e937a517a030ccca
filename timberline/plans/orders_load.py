"""Loading orders: landed export files, and hourly tables of a source database."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.delimited import structure_open
from ..operators.quarantine import store_table
from ..session import prepare, work_dir
from ..sources.incremental import catch_up
from ..sources.tables import read_table
from .landed import landing_dir_ingest

EXPORT_SCHEMA = "order_id long, user string, amount float, detail jsonmap{sku string, qty long, ...}, ts date"


def landed_orders_load(spark: SparkSession, data_dir: str, now: str = "2026-03-09T00:00:00Z",
                       out_dir: str | None = None) -> DataFrame:
    """The orders of landed tab-separated files, one row per line below the header.

    Short and partly bad lines keep their row with nulls. What the columns do not hold, such as
    surplus cells and further members of the JSON cell, is in ``extra``.
    """
    lines = landing_dir_ingest(spark, data_dir).filter(F.col("path").endswith(".tsv") & (F.col("line_no") > 1))
    return store_table(structure_open(lines, ["path", "line_no"], EXPORT_SCHEMA, now=now), "landed-orders", out_dir)


HOURLY = "orders_@(YYYY)@(MM)@(DD)@(hh)*"


def hourly_table_catchup(spark: SparkSession, data_dir: str, runs: tuple[str, ...] = ("2026-03-05T00:00:00", "2026-03-09T00:00:00"),
                         out_dir: str | None = None) -> DataFrame:
    """Every finished hourly order table, read whole by the first run that finds it finished.

    The source's tables are its rows by hour and by the remainder of ``row_id`` by 4.
    """
    rows = read_table(prepare(spark), data_dir, "db_rows")
    name = F.concat(F.lit("orders_"), F.date_format("created_at", "yyyyMMddHH"), F.lit("_"), F.pmod("row_id", F.lit(4)))
    source = rows.drop("table_name").withColumn("hourly_table", name)
    out_dir = out_dir or work_dir(spark, "hourly-tables")
    for run, at in enumerate(runs, 1):
        catch_up(source, "hourly_table", HOURLY, dt.datetime.fromisoformat(at), out_dir, run)
    return spark.read.parquet(f"{out_dir}/rows").select(
        "row_id", "hourly_table", "run", "created_at", "updated_at", "account", "status", "amount_cents", "client_ip", "note")
