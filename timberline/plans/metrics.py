"""Host metric jobs: CPU usage from cumulative counters, memory, disk and
connection summaries, their merged table, per-period statistics, SNMP
interface tables, HTTP probe summaries and line-protocol export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import utc_floor
from ..operators.series import neighbours, time_block
from ..session import prepare, work_dir
from ..sources.tables import read_table

COUNTERS = ["user", "nice", "system", "idle", "iowait", "irq", "softirq", "steal", "guest", "guest_nice"]
USAGE_COLUMNS = [f"cpu_usage_{c}" for c in ["user", "system", "idle", "nice", "iowait", "irq", "softirq", "steal",
                                           "guest", "guest_nice"]]


def cpu_usage_from(samples: DataFrame) -> DataFrame:
    """Usage percentages between consecutive distinct samples (repeats are
    whole copies) of each
    (host, cpu): 100 * delta / delta total, where the total leaves out guest
    time (already inside user and nice). A first sample, a zero or negative
    total delta (counter restart) or a null counter gives no row."""
    samples = samples.distinct()
    paired = neighbours(samples, ["host", "cpu"], "ts", COUNTERS, time_block("ts"))

    def total(prefix: str) -> Column:
        parts = ["user", "system", "nice", "iowait", "irq", "softirq", "steal", "idle"]
        out = F.col(prefix + parts[0])
        for p in parts[1:]:
            out = out + F.col(prefix + p)
        return out

    deltas = paired.select("host", "cpu", "ts", (total("") - total("prev_")).alias("__dt"),
                           *[(F.col(c) - F.col(f"prev_{c}")).alias(f"d_{c}") for c in COUNTERS])
    d = {c: F.col(f"d_{c}") for c in COUNTERS}
    usage = {
        "cpu_usage_user": (d["user"] - d["guest"]),
        "cpu_usage_system": d["system"],
        "cpu_usage_idle": d["idle"],
        "cpu_usage_nice": (d["nice"] - d["guest_nice"]),
        "cpu_usage_iowait": d["iowait"],
        "cpu_usage_irq": d["irq"],
        "cpu_usage_softirq": d["softirq"],
        "cpu_usage_steal": d["steal"],
        "cpu_usage_guest": d["guest"],
        "cpu_usage_guest_nice": d["guest_nice"],
    }
    rows = deltas.filter(F.col("__dt").isNotNull() & (F.col("__dt") > 0))
    return rows.select("host", "cpu", "ts", *[(F.lit(100.0) * e / F.col("__dt")).alias(n) for n, e in usage.items()])


# Reference SQL (DuckDB) for the metric jobs, from the landed samples.
CPU_USAGE_SQL = """
WITH s AS (SELECT DISTINCT * FROM cpu_samples),
p AS (
  SELECT *, lag("user") OVER w AS p_user, lag(nice) OVER w AS p_nice, lag(system) OVER w AS p_system,
    lag(idle) OVER w AS p_idle, lag(iowait) OVER w AS p_iowait, lag(irq) OVER w AS p_irq,
    lag(softirq) OVER w AS p_softirq, lag(steal) OVER w AS p_steal, lag(guest) OVER w AS p_guest,
    lag(guest_nice) OVER w AS p_guest_nice
  FROM s WINDOW w AS (PARTITION BY host, cpu ORDER BY ts)
), d AS (
  SELECT *, ("user" + system + nice + iowait + irq + softirq + steal + idle)
          - (p_user + p_system + p_nice + p_iowait + p_irq + p_softirq + p_steal + p_idle) AS dt FROM p
)
SELECT host, cpu, ts,
  100.0 * (("user" - p_user) - (guest - p_guest)) / dt AS cpu_usage_user,
  100.0 * (system - p_system) / dt AS cpu_usage_system,
  100.0 * (idle - p_idle) / dt AS cpu_usage_idle,
  100.0 * ((nice - p_nice) - (guest_nice - p_guest_nice)) / dt AS cpu_usage_nice,
  100.0 * (iowait - p_iowait) / dt AS cpu_usage_iowait,
  100.0 * (irq - p_irq) / dt AS cpu_usage_irq,
  100.0 * (softirq - p_softirq) / dt AS cpu_usage_softirq,
  100.0 * (steal - p_steal) / dt AS cpu_usage_steal,
  100.0 * (guest - p_guest) / dt AS cpu_usage_guest,
  100.0 * (guest_nice - p_guest_nice) / dt AS cpu_usage_guest_nice
FROM d WHERE dt > 0
"""

MEMORY_USAGE_SQL = """
WITH m AS (SELECT DISTINCT host, ts, metric, device, value FROM metric_points
           WHERE metric IN ('mem_total', 'mem_used', 'mem_available')),
g AS (SELECT host, ts, count(*) FILTER (WHERE metric = 'mem_total') AS has_total,
        max(value) FILTER (WHERE metric = 'mem_total') AS t, max(value) FILTER (WHERE metric = 'mem_used') AS u,
        max(value) FILTER (WHERE metric = 'mem_available') AS a
      FROM m GROUP BY host, ts)
SELECT host, ts, CASE WHEN t IS NOT NULL AND t <> 0 THEN 100.0 * u / t END AS mem_used_percent,
       CASE WHEN t IS NOT NULL AND t <> 0 THEN 100.0 * a / t END AS mem_available_percent
FROM g WHERE has_total > 0
"""

DISK_USAGE_SQL = """
WITH m AS (SELECT DISTINCT host, ts, metric, device, value FROM metric_points
           WHERE metric IN ('disk_total', 'disk_used', 'disk_free') AND device IS NOT NULL),
g AS (SELECT host, ts, device, max(value) FILTER (WHERE metric = 'disk_total') AS total,
        max(value) FILTER (WHERE metric = 'disk_used') AS used, max(value) FILTER (WHERE metric = 'disk_free') AS free
      FROM m GROUP BY host, ts, device)
SELECT host, ts, device, total, used, free,
  CASE WHEN used IS NULL OR free IS NULL THEN NULL WHEN used + free = 0 THEN 0.0
       ELSE 100.0 * used / (used + free) END AS disk_used_percent
FROM g WHERE total IS NOT NULL AND total <> 0
"""

METRIC_STATISTICS_SQL = """
WITH m AS (SELECT DISTINCT host, ts, metric, device, value FROM metric_points WHERE value IS NOT NULL)
SELECT metric, host, device, make_timestamp(CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) * 300000000) AS period_start,
       avg(value) AS average, max(value) AS maximum, min(value) AS minimum, sum(value) AS sum,
       count(value) AS sample_count
FROM m GROUP BY ALL
"""

WINDOWED_METRIC_STREAM_SQL = f"""
WITH s AS ({METRIC_STATISTICS_SQL})
SELECT period_start AS window_start, host, metric, device, average AS avg, maximum AS max, minimum AS min, sum,
       sample_count
FROM s
"""

SNMP_INTERFACE_TABLE_SQL = r"""
WITH w AS (SELECT agent, ts, oid, value,
             regexp_extract(oid, '^\.1\.3\.6\.1\.2\.1\.2\.2\.1\.(\d+)\.(\d+)$', 1) AS col,
             regexp_extract(oid, '^\.1\.3\.6\.1\.2\.1\.2\.2\.1\.(\d+)\.(\d+)$', 2) AS idx
           FROM snmp_walks),
n AS (SELECT agent, ts, max(value) AS sysName FROM snmp_walks WHERE oid = '.1.3.6.1.2.1.1.5.0' GROUP BY agent, ts),
i AS (SELECT agent, ts, CAST(idx AS BIGINT) AS ifIndex,
        max(value) FILTER (WHERE col = '2') AS ifDescr, max(value) FILTER (WHERE col = '3') AS ifType,
        max(value) FILTER (WHERE col = '5') AS ifSpeed, max(value) FILTER (WHERE col = '6') AS ifPhysAddress,
        max(value) FILTER (WHERE col = '8') AS ifOperStatus, max(value) FILTER (WHERE col = '10') AS ifInOctets,
        max(value) FILTER (WHERE col = '14') AS ifInErrors, max(value) FILTER (WHERE col = '16') AS ifOutOctets
      FROM w WHERE idx <> '' GROUP BY agent, ts, idx)
SELECT i.agent, i.ts, ifIndex, n.sysName, ifDescr, try_cast(ifType AS BIGINT) AS ifType,
  try_cast(ifSpeed AS BIGINT) AS ifSpeed, ifPhysAddress, try_cast(ifOperStatus AS BIGINT) AS ifOperStatus,
  try_cast(ifInOctets AS BIGINT) AS ifInOctets, try_cast(ifInErrors AS BIGINT) AS ifInErrors,
  try_cast(ifOutOctets AS BIGINT) AS ifOutOctets
FROM i LEFT JOIN n ON i.agent = n.agent AND i.ts = n.ts
"""

PROBE_RUN_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT ON (run_id, step) * FROM probe_results),
r AS (SELECT *, CASE
        WHEN status_code IS NULL THEN 'no response'
        WHEN status_code <> expect_code THEN 'return status code is: ' || status_code || ', expect: ' || expect_code
        WHEN expect_text IS NOT NULL AND expect_text <> '' AND NOT coalesce(contains(body, expect_text), false)
          THEN 'don''t contain: ' || expect_text END AS reason
      FROM s),
f AS (SELECT run_id, min(step) FILTER (WHERE reason IS NOT NULL) AS ff FROM r GROUP BY run_id)
SELECT r.run_id, CASE WHEN f.ff IS NULL THEN 1.0 ELSE 0.0 END AS http_err_state_total,
  coalesce(max(reason) FILTER (WHERE step = f.ff), '') AS http_err_msg_total, f.ff AS failed_step,
  sum(elapsed_ms) FILTER (WHERE f.ff IS NULL OR step <= f.ff) AS http_time_cost_total,
  count(*) FILTER (WHERE f.ff IS NULL OR step <= f.ff) AS steps_run
FROM r JOIN f USING (run_id) GROUP BY r.run_id, f.ff
"""


def cpu_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU usage percentages between consecutive counter samples of each host and CPU."""
    return cpu_usage_from(read_table(prepare(spark), data_dir, "cpu_samples"))


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "metric_points").distinct()


def _pick(metric: str) -> Column:
    return F.max(F.when(F.col("metric") == metric, F.col("value")))


def _has(metric: str) -> Column:
    return F.count_if(F.col("metric") == metric) > 0


def memory_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memory used and available as a percentage of total, per host sample."""
    pts = _points(spark, data_dir).filter(F.col("metric").isin("mem_total", "mem_used", "mem_available"))
    per = pts.groupBy("host", "ts").agg(_has("mem_total").alias("__has"), _pick("mem_total").alias("t"),
                                        _pick("mem_used").alias("u"), _pick("mem_available").alias("a"))
    per = per.filter("__has")
    ok = F.col("t").isNotNull() & (F.col("t") != 0)
    return per.select("host", "ts", F.when(ok, 100.0 * F.col("u") / F.col("t")).alias("mem_used_percent"),
                      F.when(ok, 100.0 * F.col("a") / F.col("t")).alias("mem_available_percent"))


def disk_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Used share of each disk per host sample, skipping disks of size zero."""
    pts = _points(spark, data_dir).filter(F.col("metric").isin("disk_total", "disk_used", "disk_free")
                                          & F.col("device").isNotNull())
    per = pts.groupBy("host", "ts", "device").agg(_pick("disk_total").alias("total"), _pick("disk_used").alias("used"),
                                                  _pick("disk_free").alias("free"))
    per = per.filter(F.col("total").isNotNull() & (F.col("total") != 0))
    s = F.col("used") + F.col("free")
    pct = F.when(F.col("used").isNull() | F.col("free").isNull(), F.lit(None)).when(s == 0, F.lit(0.0)) \
           .otherwise(100.0 * F.col("used") / s)
    return per.select("host", "ts", "device", "total", "used", "free", pct.alias("disk_used_percent"))


TCP_STATES = ["established", "syn_sent", "syn_recv", "fin_wait1", "fin_wait2", "time_wait", "close", "close_wait",
              "last_ack", "listen", "closing", "none"]
NETSTAT_METRICS = [f"netstat_tcp_{s}" for s in TCP_STATES] + ["netstat_udp_socket"]


CONNECTION_STATES_SQL = """
WITH m AS (SELECT DISTINCT host, ts, metric, device, value FROM metric_points WHERE starts_with(metric, 'netstat_'))
SELECT host, ts,
""" + ",\n".join(f"  CAST(trunc(max(value) FILTER (WHERE metric = '{m}')) AS BIGINT) AS {m}"
                  for m in [f"netstat_tcp_{s}" for s in ["established", "syn_sent", "syn_recv", "fin_wait1",
                                                         "fin_wait2", "time_wait", "close", "close_wait", "last_ack",
                                                         "listen", "closing", "none"]] + ["netstat_udp_socket"]) + """
FROM m GROUP BY host, ts
"""


def connection_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connection counts per TCP state and the UDP socket count, one row per host sample."""
    pts = _points(spark, data_dir).filter(F.col("metric").startswith("netstat_"))
    return pts.groupBy("host", "ts").agg(*[_pick(m).cast("bigint").alias(m) for m in NETSTAT_METRICS])


HOST_METRICS_MERGE_SQL = f"""
WITH c AS ({CPU_USAGE_SQL}), m AS ({MEMORY_USAGE_SQL}), d AS ({DISK_USAGE_SQL}), n AS ({CONNECTION_STATES_SQL})
SELECT 'cpu' AS collector, host, ts, cpu, CAST(NULL AS VARCHAR) AS device, 'prod' AS env,
  cpu_usage_user AS cpu__usage_user, cpu_usage_system AS cpu__usage_system, cpu_usage_idle AS cpu__usage_idle,
  cpu_usage_iowait AS cpu__usage_iowait, NULL AS mem__used_percent, NULL AS mem__available_percent,
  NULL AS disk__used_percent, NULL AS netstat__tcp_established, NULL AS netstat__tcp_time_wait,
  NULL AS netstat__tcp_close_wait, NULL AS netstat__udp_socket FROM c
UNION ALL
SELECT 'mem', host, ts, NULL, NULL, 'prod', NULL, NULL, NULL, NULL, mem_used_percent, mem_available_percent,
  NULL, NULL, NULL, NULL, NULL FROM m
UNION ALL
SELECT 'disk', host, ts, NULL, device, 'prod', NULL, NULL, NULL, NULL, NULL, NULL, disk_used_percent,
  NULL, NULL, NULL, NULL FROM d
UNION ALL
SELECT 'netstat', host, ts, NULL, NULL, 'prod', NULL, NULL, NULL, NULL, NULL, NULL, NULL,
  netstat_tcp_established, netstat_tcp_time_wait, netstat_tcp_close_wait, netstat_udp_socket FROM n
"""


CPU_KEEP = ["usage_user", "usage_system", "usage_idle", "usage_iowait"]
NETSTAT_KEEP = ["tcp_established", "tcp_time_wait", "tcp_close_wait", "udp_socket"]


def _collector(df: DataFrame, collector: str, fields: dict[str, str], cpu: Column | None = None,
               device: Column | None = None) -> DataFrame:
    """Rows of one collector with fields renamed '<collector>__<rest>'."""
    return df.select(
        F.lit(collector).alias("collector"), "host", "ts",
        (cpu if cpu is not None else F.lit(None).cast("string")).alias("cpu"),
        (device if device is not None else F.lit(None).cast("string")).alias("device"),
        *[F.col(src).alias(f"{collector}__{dst}") for src, dst in fields.items()])


def merge_metrics(frames: list[DataFrame], tags: dict[str, str]) -> DataFrame:
    """Union collector tables by name (missing fields null) and add tags."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    for k, v in tags.items():
        out = out.withColumn(k, F.lit(v))
    return out


def host_metrics_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """CPU, memory, disk and connection metrics in one table, with switched-off
    attributes removed, fields renamed '<collector>__<rest>' and env='prod'."""
    cpu = _collector(cpu_usage(spark, data_dir), "cpu", {f"cpu_{k}": k for k in CPU_KEEP}, cpu=F.col("cpu"))
    mem = _collector(memory_usage(spark, data_dir), "mem",
                     {"mem_used_percent": "used_percent", "mem_available_percent": "available_percent"})
    disk = _collector(disk_usage(spark, data_dir), "disk", {"disk_used_percent": "used_percent"},
                      device=F.col("device"))
    net = _collector(connection_states(spark, data_dir), "netstat", {f"netstat_{k}": k for k in NETSTAT_KEEP})
    merged = merge_metrics([cpu, mem, disk, net], {"env": "prod"})
    cols = ["collector", "host", "ts", "cpu", "device", "env"] + [f"cpu__{k}" for k in CPU_KEEP] + \
           ["mem__used_percent", "mem__available_percent", "disk__used_percent"] + [f"netstat__{k}" for k in NETSTAT_KEEP]
    merged = merged.select(*cols)
    out_dir = out_dir or work_dir(spark, "host_metrics_merge")
    merged.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def metric_statistics(spark: SparkSession, data_dir: str, period: int = 300) -> DataFrame:
    """Average, maximum, minimum, sum and count of each metric per host,
    device and epoch-aligned period; null values are ignored."""
    pts = _points(spark, data_dir).filter(F.col("value").isNotNull())
    return (pts.groupBy("metric", "host", "device", utc_floor("ts", period).alias("period_start"))
               .agg(F.avg("value").alias("average"), F.max("value").alias("maximum"), F.min("value").alias("minimum"),
                    F.sum("value").alias("sum"), F.count("value").alias("sample_count")))


def statistics_wide(stats: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """The per-period statistics as one row per (host, device, period) with
    columns '<metric>_<statistic>'. Passing ``metrics`` saves the pass that
    finds the metric names."""
    grouped = stats.groupBy("host", "device", "period_start")
    pivoted = grouped.pivot("metric", metrics) if metrics else grouped.pivot("metric")
    return pivoted.agg(F.first("average").alias("average"), F.first("maximum").alias("maximum"),
                       F.first("minimum").alias("minimum"), F.first("sum").alias("sum"),
                       F.first("sample_count").alias("samplecount"))


IF_TABLE = ".1.3.6.1.2.1.2.2.1."
SYS_NAME = ".1.3.6.1.2.1.1.5.0"
# Interface table columns by number, and whether the value is kept as text.
IF_COLUMNS = {2: ("ifDescr", True), 3: ("ifType", False), 5: ("ifSpeed", False), 6: ("ifPhysAddress", True),
              8: ("ifOperStatus", False), 10: ("ifInOctets", False), 14: ("ifInErrors", False),
              16: ("ifOutOctets", False)}


def snmp_interface_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (agent, walk, interface) from landed SNMP walks, with the
    device name of the same walk as a tag."""
    walks = read_table(prepare(spark), data_dir, "snmp_walks")
    walk = Window.partitionBy("agent", "ts")
    tagged = walks.withColumn("sysName", F.max(F.when(F.col("oid") == SYS_NAME, F.col("value"))).over(walk))
    rest = F.regexp_extract("oid", r"^\.1\.3\.6\.1\.2\.1\.2\.2\.1\.(\d+)\.(\d+)$", 1)
    idx = F.regexp_extract("oid", r"^\.1\.3\.6\.1\.2\.1\.2\.2\.1\.(\d+)\.(\d+)$", 2)
    rows = tagged.filter(F.col("oid").startswith(IF_TABLE)).select(
        "agent", "ts", "sysName", rest.cast("int").alias("col"), idx.cast("bigint").alias("ifIndex"), "value")
    rows = rows.filter(F.col("ifIndex").isNotNull())
    aggs = [F.first("sysName").alias("sysName")]
    for num, (name, text) in IF_COLUMNS.items():
        v = F.max(F.when(F.col("col") == num, F.col("value")))
        aggs.append((v if text else v.try_cast("bigint")).alias(name))
    return rows.groupBy("agent", "ts", "ifIndex").agg(*aggs)


def probe_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The steps of recorded HTTP checks up to each run's first failing one, with the
    ``reason`` that a step failed (null if it passed) and the run's ``failed_step``."""
    steps = read_table(prepare(spark), data_dir, "probe_results").distinct()
    wants_text = F.col("expect_text").isNotNull() & (F.col("expect_text") != "")
    reason = (F.when(F.col("status_code").isNull(), F.lit("no response"))
              .when(F.col("status_code") != F.col("expect_code"),
                    F.concat(F.lit("return status code is: "), F.col("status_code").cast("string"),
                             F.lit(", expect: "), F.col("expect_code").cast("string")))
              .when(wants_text & ~F.coalesce(F.col("body").contains(F.col("expect_text")), F.lit(False)),
                    F.concat(F.lit("don't contain: "), F.col("expect_text"))))
    failed = F.min(F.when(F.col("reason").isNotNull(), F.col("step"))).over(Window.partitionBy("run_id"))
    return steps.withColumn("reason", reason).withColumn("failed_step", failed).filter(
        "failed_step IS NULL OR step <= failed_step")


def probe_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recorded HTTP check run stops at its first failing step and
    reports state, reason, failed step and time spent."""
    return probe_checks(spark, data_dir).groupBy("run_id").agg(
        F.when(F.first("failed_step").isNull(), F.lit(1.0)).otherwise(F.lit(0.0)).alias("http_err_state_total"),
        F.coalesce(F.max("reason"), F.lit("")).alias("http_err_msg_total"),
        F.first("failed_step").cast("int").alias("failed_step"),
        F.sum("elapsed_ms").alias("http_time_cost_total"),
        F.count(F.lit(1)).cast("int").alias("steps_run"))


def _escape_tag(c: Column) -> Column:
    return F.regexp_replace(c, r"([, =])", r"\\$1")


def line_protocol_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """CPU usage rows as line-protocol points: 'cpu,cpu=..,host=.. f=v,...
    <ns>' with tags and fields sorted by key."""
    from ..operators import sinks
    from ..operators.sinks import plain_text
    usage = cpu_usage(spark, data_dir)
    usage = usage.select("host", "cpu", "ts", *[F.col(f).cast("string").alias(f) for f in USAGE_COLUMNS])
    tags = sorted(["host", "cpu"])
    fields = sorted(USAGE_COLUMNS)
    tag_txt = F.concat(*[F.when((F.col(t).isNotNull()) & (F.col(t) != ""),
                                F.concat(F.lit(","), F.lit(t), F.lit("="), _escape_tag(F.col(t))))
                         .otherwise(F.lit("")) for t in tags])
    field_parts = F.array_compact(F.array(*[F.when(F.col(f).isNotNull(),
                                                   F.concat(F.lit(f + "="), plain_text(F.col(f)))) for f in fields]))
    ns = F.unix_micros("ts") * F.lit(1000)
    line = F.concat(F.lit("cpu"), tag_txt, F.lit(" "), F.array_join(field_parts, ","), F.lit(" "), ns.cast("string"))
    rendered = usage.select("host", "cpu", "ts", F.when(F.size(field_parts) > 0, line).alias("line")) \
                    .filter(F.col("line").isNotNull())
    out_dir = out_dir or work_dir(spark, "line_protocol_export")
    return sinks.write_rendered(rendered, "line", out_dir)
