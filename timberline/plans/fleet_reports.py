"""Reports on the fleet's logs and agents: late lines, error messages, full disks and lost records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import is_blank, utc_floor
from ..operators.grok import compile_grok
from ..operators.quarantine import store_table
from ..sources.tables import read_table
from . import access, app_logs, metrics, runners, text_logs

LINE = ["host", "source", "seq"]


def good(rows: DataFrame) -> DataFrame:
    return rows.filter("NOT rejected")


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each record of every log format happened, by the position of its first line."""
    redis = F.try_to_timestamp(F.concat(F.year("read_at"), F.lit(" "), F.col("timestamp_redis")), F.lit("yyyy d MMM HH:mm:ss.SSS"))
    formats = [
        (access.nginx_access_table, F.col("time_local")), (access.combined_log_grok_ingest, F.col("timestamp")),
        (text_logs.service_log_ingest, text_logs.RECORD_FORMATS["service"].time({"time": F.col("time")})),
        (text_logs.java_multiline_ingest, F.col("ts")), (text_logs.syslog_ingest, F.col("timestamp")),
        (text_logs.slow_query_ingest, F.col("Timestamp")), (app_logs.json_log_table, F.col("time")),
        (text_logs.logfmt_ingest, F.col("ts").try_cast("timestamp")),
        (text_logs.kafka_rest_log_ingest, F.timestamp_millis("log_time")), (text_logs.key_sanitize, F.col("ts")),
    ]
    none = F.lit(None).cast("string").alias("timestamp_redis")
    parts = [good(rows(spark, data_dir)).select(*LINE, time.alias("event_time"), none) for rows, time in formats]
    parts.append(good(text_logs.redis_log_ingest(spark, data_dir)).select(*LINE, F.lit(None).cast("timestamp").alias("event_time"), "timestamp_redis"))
    read = read_table(spark, data_dir, "log_lines").select(*LINE, "read_at").distinct()
    rows = reduce(DataFrame.unionAll, parts).join(read, LINE)
    return rows.select(*LINE, "read_at", F.coalesce("event_time", redis).alias("event_time"))


def ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after its event a record's line was read, in percentiles per host, file and hour of reading.

    Stalled agents and late rotated files stand out. Each task sketches its rows before the
    shuffle; groups of up to 10,000 records are exact.
    """
    rows = event_times(spark, data_dir).filter("event_time IS NOT NULL")
    delay = (F.unix_micros("read_at") - F.unix_micros("event_time")) / 1_000_000
    found = rows.withColumn("delay", delay).groupBy("host", "source", utc_floor("read_at", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), F.percentile_approx("delay", [0.5, 0.95, 0.99], 10_000).alias("p"), F.max("delay").alias("delay_max"))
    return found.select("host", "source", "hour", "records", F.col("p")[0].alias("delay_p50"), F.col("p")[1].alias("delay_p95"),
                        F.col("p")[2].alias("delay_p99"), "delay_max")


def app_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The free-text messages of all application logs, with time and level."""
    def rows(name: str, table: DataFrame, time: Column, message: str) -> DataFrame:
        elem = F.col("elem") if "elem" in table.columns else F.lit(0)
        return good(table).select(F.lit(name).alias("format"), *LINE, elem.cast("int").alias("elem"), time.alias("event_time"), "level",
                                  F.substring_index(message, "\n", 1).alias("message"))

    return reduce(DataFrame.unionAll, [
        rows("service", text_logs.service_log_ingest(spark, data_dir), text_logs.RECORD_FORMATS["service"].time({"time": F.col("time")}), "log"),
        rows("java", text_logs.java_multiline_ingest(spark, data_dir), F.col("ts"), "message"),
        rows("json", app_logs.json_log_table(spark, data_dir), F.col("time"), "msg"),
        rows("logfmt", text_logs.logfmt_ingest(spark, data_dir), F.col("ts").try_cast("timestamp"), "msg")])


def error_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error messages of all application logs by pattern, with first and last appearance, to see which are new.

    In a pattern '*' stands for any word that holds a digit.
    """
    errors = app_messages(spark, data_dir).filter((F.lower("level") == "error") & ~is_blank("message"))
    words = F.filter(F.split("message", r"(?U)\s+"), lambda word: word != "")
    pattern = F.array_join(F.transform(words, lambda word: F.when(word.rlike("[0-9]"), F.lit("*")).otherwise(word)), " ")
    return errors.groupBy(pattern.alias("pattern")).agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("host").alias("hosts"),
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"))


# What the services write when something happens, by event. N is a whole number, W a word.
MESSAGE_PATTERNS = {
    "N": "[0-9]+",
    "W": r"[^ \t\n\x0B\f\r]+",
    "upstream_timeout": "timeout after %{N:duration_ms}ms talking to %{W:peer}",
    "slow_query": "slow query took %{N:duration_ms}ms",
    "payment_declined": "payment declined code=%{N:code}",
    "login": "user %{W:user_name} logged in",
}
EVENT_FIELDS = {"duration_ms": "bigint", "peer": "string", "code": "bigint", "user_name": "string"}


def message_event_table(spark: SparkSession, data_dir: str, patterns: dict[str, str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Typed events from the free text of application logs: timeouts, slow queries, declined payments and logins.

    ``patterns`` are a team's own (``operators.grok.read_patterns``), in order; the first one found in
    a message's first line names the event and fills its fields.
    """
    patterns = patterns or MESSAGE_PATTERNS
    events = {name: compile_grok(f"%{{{name}}}", patterns) for name in patterns}
    events = {name: (regex, [field for field, _ in fields]) for name, (regex, fields) in events.items() if fields}
    name = F.coalesce(*[F.when(F.col("message").rlike(regex), F.lit(event)) for event, (regex, _) in events.items()])
    rows = app_messages(spark, data_dir).withColumn("event", name).filter("event IS NOT NULL")
    columns = []
    for field, kind in EVENT_FIELDS.items():
        found = [F.when(F.col("event") == event, F.regexp_extract("message", regex, fields.index(field) + 1))
                 for event, (regex, fields) in events.items() if field in fields]
        columns.append(F.coalesce(*found, F.lit(None).cast("string")).try_cast(kind).alias(field))
    return store_table(rows.select("format", *LINE, "elem", "event_time", "event", *columns), "message-events", out_dir)


def disk_full_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each disk runs full if its use goes on along a straight line through all samples."""
    rows = metrics.disk_usage(spark, data_dir).filter("used IS NOT NULL AND free IS NOT NULL")
    days = F.unix_micros("ts") / 86_400_000_000
    line = rows.withColumn("day", days).groupBy("host", "device").agg(
        F.count(F.lit(1)).alias("samples"), F.max("ts").alias("last_ts"), F.regr_slope("used", "day").alias("growth_per_day"),
        F.avg("used").alias("used"), F.avg("day").alias("day"), F.max("day").alias("last_day"),
        F.max_by(F.col("used") + F.col("free"), "ts").alias("capacity"))
    now = F.col("used") + F.col("growth_per_day") * (F.col("last_day") - F.col("day"))
    left = F.when(F.col("growth_per_day") >= 1, F.greatest((F.col("capacity") - now) / F.col("growth_per_day"), F.lit(0.0)))
    return line.select("host", "device", "samples", "last_ts", "growth_per_day", left.alias("days_left"))


DISK_FULL_FORECAST_SQL = f"""
WITH d AS (SELECT *, epoch_us(ts) / 86400e6 AS x FROM ({metrics.DISK_USAGE_SQL}) WHERE used IS NOT NULL AND free IS NOT NULL),
l AS (SELECT host, device, count(*) AS samples, max(ts) AS last_ts, regr_slope(used, x - 20500) AS g, avg(used) AS u, avg(x) AS ax,
        max(x) AS lx, arg_max(used + free, ts) AS c FROM d GROUP BY 1, 2)
SELECT host, device, samples, last_ts, CASE WHEN samples > 1 THEN g END AS growth_per_day,
       CASE WHEN samples > 1 AND g >= 1 THEN greatest((c - u - g * (lx - ax)) / g, 0) END AS days_left FROM l
"""


def record_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records read against records delivered, for each runner and each of its senders."""
    totals = runners.runner_stage_totals(spark, data_dir)

    def of(stage: Column, total: str) -> Column:
        return F.sum(F.when(stage, F.col(total)))

    runner = totals.groupBy("agent", "runner").agg(
        of(F.col("stage") == "reader", "success_total").alias("rows_read"), of(F.col("stage") == "parser", "errors_total").alias("parse_errors"),
        F.coalesce(of(F.col("stage").startswith("transform:"), "errors_total"), F.lit(0)).alias("transform_errors"))
    senders = totals.filter(F.col("stage").startswith("sender:")).select(
        "agent", "runner", F.expr("substring(stage, 8)").alias("sender"), F.col("errors_total").alias("send_errors"),
        F.col("success_total").alias("rows_delivered"))
    missing = F.col("rows_read") - F.col("rows_delivered")
    return senders.join(runner, ["agent", "runner"]).select(
        "agent", "runner", "sender", "rows_read", "parse_errors", "transform_errors", "send_errors", "rows_delivered",
        missing.alias("rows_missing"), F.try_divide(100.0 * missing, F.col("rows_read")).alias("missing_percent"))


RECORD_LOSS_REPORT_SQL = f"""
WITH t AS ({runners.RUNNER_STAGE_TOTALS_SQL}),
r AS (SELECT agent, runner, sum(success_total) FILTER (stage = 'reader') AS rows_read, sum(errors_total) FILTER (stage = 'parser') AS parse_errors,
        coalesce(sum(errors_total) FILTER (starts_with(stage, 'transform:')), 0) AS transform_errors FROM t GROUP BY 1, 2)
SELECT t.agent, t.runner, replace(stage, 'sender:', '') AS sender, CAST(rows_read AS BIGINT) AS rows_read,
       CAST(parse_errors AS BIGINT) AS parse_errors, CAST(transform_errors AS BIGINT) AS transform_errors, errors_total AS send_errors,
       success_total AS rows_delivered, CAST(rows_read - success_total AS BIGINT) AS rows_missing,
       CASE WHEN rows_read <> 0 THEN 100.0 * (rows_read - success_total) / rows_read END AS missing_percent
FROM t JOIN r ON t.agent = r.agent AND t.runner = r.runner WHERE starts_with(stage, 'sender:')
"""
