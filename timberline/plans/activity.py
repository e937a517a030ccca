"""What users buy and do, and when the services they reach were down."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.series import running_count, time_block
from . import events, metrics
from .pipeline import Pipeline


def sales_job_spec(data_dir: str) -> dict:
    """Purchases and refunds with their items as typed lists. A quantity that cannot be read counts as one piece."""
    return {
        "reader": {"type": "table", "dir": data_dir, "table": "kafka_messages", "topic": "app-events",
                   "dedup": ["topic", "partition", "offset"]},
        "parser": {"type": "json", "keys": ["partition", "offset"], "drop_rejected": True,
                   "fields": {"type": ["$.type", "string"], "at": ["$.at", "timestamp"], "items": ["$.items", "variant"]}},
        "transforms": [{"type": "filter", "keys": ["type"], "pattern": r"\A(?:purchase|refund)\z", "mode": "keep"},
                       {"type": "convert", "spec": "items array(map{sku string, qty long '1'})"}],
    }


def product_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold and refunded per product and day, and the purchases that hold the product."""
    job = Pipeline.from_dict(sales_job_spec(data_dir))
    rows = job.records(job.parsed(spark)).filter("at IS NOT NULL")
    listed = F.filter("items", lambda item: item["sku"].isNotNull())
    # A product that a purchase lists twice is one purchase of it: its first place counts.
    items = F.transform(listed, lambda item, i: F.struct(
        item["sku"].alias("sku"), item["qty"].alias("qty"),
        (F.array_position(F.transform(listed, lambda other: other["sku"]), item["sku"]) == i + 1).alias("first")))
    sold = F.col("type") == "purchase"
    rows = rows.select(F.to_date("at").alias("day"), sold.alias("sold"), F.inline(items))
    return rows.groupBy("day", "sku").agg(
        F.sum(F.when(F.col("sold"), F.col("qty")).otherwise(0)).alias("units_sold"),
        F.sum(F.when(F.col("sold"), 0).otherwise(F.col("qty"))).alias("units_refunded"),
        F.count_if(F.col("sold") & F.col("first")).alias("purchases"))


def user_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Visits of each user: events that follow each other within the gap.

    Events in the same stretch of time as long as the gap always belong together, so they
    are added up first, on the map side too. Only these sums, a few per user and hour, are
    then put in order, however many events a user has.
    """
    gap = gap_minutes * 60_000_000
    rows = events.event_stream_columns(events.app_event_table(events.topic_messages(spark, data_dir, "app-events")))
    rows = rows.filter("NOT rejected AND user_id IS NOT NULL AND at IS NOT NULL").withColumn(
        "place", F.struct("at", *events.RECORD))
    bought = F.col("type") == "purchase"
    parts = rows.groupBy("user_id", F.floor(F.unix_micros("at") / gap).alias("stretch")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("events"),
        F.min_by("path", "place").alias("entry"), F.max_by("path", "place").alias("exit"),
        F.count_if(bought).alias("purchases"), F.sum(F.when(bought, F.col("amount"))).alias("total"))
    user = Window.partitionBy("user_id").orderBy("stretch")
    since = F.unix_micros("first") - F.unix_micros(F.lag("last").over(user))
    parts = parts.withColumn("begins", F.coalesce(since > gap, F.lit(True)).cast("int"))
    parts = parts.withColumn("session", F.sum("begins").over(user))
    return parts.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("events").alias("events"),
        F.min_by("entry", "stretch").alias("entry_path"), F.max_by("exit", "stretch").alias("exit_path"),
        F.sum("purchases").alias("purchases"), F.coalesce(F.sum("total"), F.lit(0.0)).alias("purchase_total")).drop("session")


USER_SESSIONS_SQL = f"""
WITH e AS (SELECT * FROM ({events.APP_EVENT_ROWS_SQL}) WHERE NOT rejected AND user_id IS NOT NULL AND "at" IS NOT NULL),
b AS (SELECT *, coalesce("at" - lag("at") OVER w > INTERVAL 30 MINUTE, true) AS begins FROM e
      WINDOW w AS (PARTITION BY user_id ORDER BY "at", partition, "offset", elem)),
s AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY user_id ORDER BY "at", partition, "offset", elem) AS session FROM b),
p AS (SELECT *, row_number() OVER (PARTITION BY user_id, session ORDER BY "at", partition, "offset", elem) AS i,
             count(*) OVER (PARTITION BY user_id, session) AS n FROM s)
SELECT user_id, min("at") AS session_start, max("at") AS session_end, count(*) AS events,
       max(path) FILTER (WHERE i = 1) AS entry_path, max(path) FILTER (WHERE i = n) AS exit_path,
       count(*) FILTER (WHERE type = 'purchase') AS purchases,
       coalesce(sum(amount) FILTER (WHERE type = 'purchase'), 0.0) AS purchase_total
FROM p GROUP BY user_id, session
"""


def target_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successive failed checks of a web address, joined into outages.

    The number of checks that passed before tells the outages of an address apart, and the
    next check that passes ends one. A target's checks are counted in blocks of a day.
    """
    checks = metrics.probe_checks(spark, data_dir).select(
        "target", "started_at", "reason", F.struct("started_at", "run_id", "step").alias("place"),
        F.col("reason").isNull().alias("passed"))
    counted = running_count(checks, ["target"], "place", "passed", time_block("started_at"), "passes")
    before = F.col("passes") - F.col("passed").cast("bigint")
    series = counted.groupBy("target", before.alias("before")).agg(
        F.min("place").alias("first"), F.min_by("reason", "place").alias("reason"),
        F.max(F.when(F.col("passed"), F.col("started_at"))).alias("recovered_at"), F.count_if(~F.col("passed")).alias("failed_checks"))
    down = (F.unix_micros("recovered_at") - F.unix_micros("first.started_at")) / 1_000_000
    return series.filter("failed_checks > 0").select(
        "target", "first.run_id", "first.step", "first.started_at", "recovered_at", down.alias("down_seconds"), "failed_checks", "reason")


TARGET_OUTAGES_SQL = f"""
WITH s AS (SELECT DISTINCT run_id, step, target, started_at, CASE
        WHEN status_code IS NULL THEN 'no response'
        WHEN status_code <> expect_code THEN 'return status code is: ' || status_code || ', expect: ' || expect_code
        WHEN expect_text <> '' AND NOT coalesce(contains(body, expect_text), false) THEN 'don''t contain: ' || expect_text END AS reason
      FROM probe_results),
c AS (SELECT s.* FROM s JOIN ({metrics.PROBE_RUN_SUMMARY_SQL}) r USING (run_id) WHERE failed_step IS NULL OR step <= failed_step),
n AS (SELECT *, lag(reason) OVER w AS reason_before, lead(started_at) OVER w AS next_at FROM c
      WINDOW w AS (PARTITION BY target ORDER BY started_at, run_id, step)),
o AS (SELECT *, count(*) FILTER (WHERE reason IS NOT NULL AND reason_before IS NULL)
        OVER (PARTITION BY target ORDER BY started_at, run_id, step) AS outage FROM n),
g AS (SELECT target, outage, count(*) AS failed_checks, arg_max(coalesce(next_at, 'infinity'), (started_at, run_id, step)) AS recovered,
        min((started_at, run_id, step, reason)) AS f FROM o WHERE reason IS NOT NULL GROUP BY 1, 2)
SELECT target, f[2] AS run_id, f[3] AS step, f[1] AS started_at, nullif(recovered, 'infinity') AS recovered_at,
       epoch_us(nullif(recovered, 'infinity') - f[1]) / 1e6 AS down_seconds, failed_checks, f[4] AS reason FROM g
"""
