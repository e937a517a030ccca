"""Jobs over agents' pipeline status reports (``runner_status``): read speed
trends, error histories and stage totals that stay right across restarts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.series import neighbours, running_count, time_block
from ..session import prepare
from ..sources.tables import read_table

SERIES = ["agent", "runner", "stage"]


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "runner_status").distinct()


# Reference SQL (DuckDB) for the runner jobs, with plain windows over each series.
RUNNER_THROUGHPUT_TREND_SQL = """
WITH r AS (SELECT DISTINCT agent, runner, ts, success FROM runner_status WHERE stage = 'reader'),
p AS (SELECT *, lag(success) OVER w AS ps, lag(ts) OVER w AS pts FROM r
      WINDOW w AS (PARTITION BY agent, runner ORDER BY ts)),
s AS (SELECT *, (pts IS NOT NULL AND success >= ps) AS valid,
        CASE WHEN pts IS NOT NULL AND success >= ps AND epoch_us(ts) > epoch_us(pts)
             THEN trunc((success - ps) * 1000000.0 / (epoch_us(ts) - epoch_us(pts))) END AS speed FROM p),
t AS (SELECT *, lag(speed) OVER (PARTITION BY agent, runner ORDER BY ts) AS prev_speed FROM s)
SELECT agent, runner, ts, CAST(speed AS BIGINT) AS speed,
  CASE WHEN coalesce(prev_speed, 0) <= speed - 1 THEN 'up' WHEN coalesce(prev_speed, 0) >= speed + 1 THEN 'down'
       ELSE 'stable' END AS trend
FROM t WHERE valid AND speed IS NOT NULL
"""

RUNNER_STAGE_TOTALS_SQL = """
WITH r AS (SELECT DISTINCT ON (agent, runner, stage, ts) * FROM runner_status),
p AS (SELECT *, lag(success) OVER w AS ps, lag(errors) OVER w AS pe, lead(success) OVER w AS ns,
        lead(errors) OVER w AS ne, lead(ts) OVER w AS nts
      FROM r WINDOW w AS (PARTITION BY agent, runner, stage ORDER BY ts)),
f AS (SELECT *, (nts IS NULL OR ns < success OR ne < errors) AS last_of_run,
        coalesce(success < ps OR errors < pe, false) AS restart FROM p)
SELECT agent, runner, stage,
  sum(success) FILTER (WHERE last_of_run) AS success_total,
  sum(errors) FILTER (WHERE last_of_run) AS errors_total,
  CASE WHEN stage = 'reader' THEN sum(bytes) FILTER (WHERE last_of_run) END AS bytes_total,
  arg_max_null(last_error, ts) AS last_error,
  count(*) AS reports,
  count(*) FILTER (WHERE restart) AS restarts
FROM f GROUP BY agent, runner, stage
"""


RUNNER_ERROR_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT agent, runner, stage, ts, last_error FROM runner_status WHERE last_error IS NOT NULL),
k AS (SELECT *, CASE WHEN contains(last_error, 'ErrorMessage=')
        THEN 'code:' || lower(regexp_extract(last_error, 'ErrorMessage=([^:]*)', 1))
        ELSE 'text:' || lower(last_error) END AS ek FROM r),
p AS (SELECT *, lag(last_error) OVER w AS pe, lag(ek) OVER w AS pk FROM k
      WINDOW w AS (PARTITION BY agent, runner, stage ORDER BY ts)),
f AS (SELECT *, CASE WHEN pe IS NULL THEN 1
        WHEN lower(last_error) = lower(pe) THEN 0
        WHEN contains(last_error, 'ErrorMessage=') AND contains(pe, 'ErrorMessage=') AND ek = pk THEN 0
        ELSE 1 END AS new_entry FROM p),
n AS (SELECT *, sum(new_entry) OVER (PARTITION BY agent, runner, stage ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS entry FROM f),
e AS (SELECT agent, runner, stage, entry, arg_min(last_error, ts) AS error, count(*) AS count, max(ts) AS last_ts
      FROM n GROUP BY agent, runner, stage, entry),
ranked AS (SELECT *, CAST(max(entry) OVER (PARTITION BY agent, runner, stage) - entry + 1 AS INT) AS rank FROM e)
SELECT agent, runner, stage, rank, error, count, last_ts FROM ranked WHERE rank <= 100
"""


def runner_throughput_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole rows per second between reader reports of each runner, with up,
    down or stable against the previous speed of the same run."""
    rs = reports(spark, data_dir).filter(F.col("stage") == "reader")
    keys = ["agent", "runner"]
    paired = neighbours(rs, keys, "ts", ["success"], time_block("ts"))
    secs = F.unix_micros("ts") - F.unix_micros("prev_ts")
    valid = F.col("prev_ts").isNotNull() & (F.col("success") >= F.col("prev_success"))
    speed = F.when(valid & (secs > 0),
                   ((F.col("success") - F.col("prev_success")) * F.lit(1_000_000) / secs).cast("bigint"))
    with_speed = paired.select(*keys, "ts", speed.alias("speed"), valid.alias("__valid"))
    again = neighbours(with_speed, keys, "ts", ["speed"], time_block("ts"))
    prev_speed = F.coalesce(F.col("prev_speed"), F.lit(0))
    trend = (F.when(prev_speed <= F.col("speed") - 1, F.lit("up"))
             .when(prev_speed >= F.col("speed") + 1, F.lit("down")).otherwise(F.lit("stable")))
    return again.filter(F.col("__valid") & F.col("speed").isNotNull()).select(*keys, "ts", "speed", trend.alias("trend"))


def _error_key(e: Column) -> Column:
    """Errors compare by their 'ErrorMessage=<code>' code when they carry one,
    else by their whole text, ignoring case."""
    code = F.regexp_extract(e, r"ErrorMessage=([^:]*)", 1)
    return F.when(e.contains("ErrorMessage="), F.concat(F.lit("code:"), F.lower(code))) \
            .otherwise(F.concat(F.lit("text:"), F.lower(e)))


def runner_error_history(spark: SparkSession, data_dir: str, cap: int = 100) -> DataFrame:
    """Consecutive equal errors of each runner stage merged into one entry
    with a count and last time; the newest ``cap`` entries, rank 1 newest."""
    rs = reports(spark, data_dir).filter(F.col("last_error").isNotNull()).select(*SERIES, "ts", "last_error")
    rs = rs.withColumn("__key", _error_key(F.col("last_error")))
    paired = neighbours(rs, SERIES, "ts", ["last_error", "__key"], time_block("ts"))
    prev_err = F.col("prev_last_error")
    same_text = F.lower(F.col("last_error")) == F.lower(prev_err)
    same_code = (F.col("last_error").contains("ErrorMessage=") & prev_err.contains("ErrorMessage=")
                 & (F.col("__key") == F.col("prev___key")))
    starts = prev_err.isNull() | ~(same_text | same_code)
    flagged = paired.withColumn("__new", F.coalesce(starts, F.lit(True)))
    numbered = running_count(flagged, SERIES, "ts", "__new", time_block("ts"), "__entry")
    entries = numbered.groupBy(*SERIES, "__entry").agg(
        F.min_by("last_error", "ts").alias("error"), F.count(F.lit(1)).alias("count"), F.max("ts").alias("last_ts"))
    totals = entries.groupBy(*SERIES).agg(F.max("__entry").alias("__n"))
    ranked = entries.join(totals, SERIES).withColumn("rank", (F.col("__n") - F.col("__entry") + 1).cast("int"))
    return ranked.filter(F.col("rank") <= cap).select(*SERIES, "rank", "error", "count", "last_ts")


def runner_stage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per runner stage that add the last report of every run, since
    counters restart from 0 when a runner restarts."""
    rs = reports(spark, data_dir)
    paired = neighbours(rs, SERIES, "ts", ["success", "errors"], time_block("ts"), prev=True, nxt=True)
    restart = (F.col("success") < F.col("prev_success")) | (F.col("errors") < F.col("prev_errors"))
    next_restart = (F.col("next_success") < F.col("success")) | (F.col("next_errors") < F.col("errors"))
    last_of_run = F.col("next_ts").isNull() | F.coalesce(next_restart, F.lit(False))
    staged = paired.withColumn("__last", last_of_run).withColumn("__restart", F.coalesce(restart, F.lit(False)))
    return staged.groupBy(*SERIES).agg(
        F.sum(F.when(F.col("__last"), F.col("success"))).cast("bigint").alias("success_total"),
        F.sum(F.when(F.col("__last"), F.col("errors"))).cast("bigint").alias("errors_total"),
        F.when(F.first("stage") == "reader",
               F.sum(F.when(F.col("__last"), F.col("bytes")))).cast("bigint").alias("bytes_total"),
        F.max_by("last_error", "ts").alias("last_error"),
        F.count(F.lit(1)).alias("reports"),
        F.count_if("__restart").alias("restarts"))
