"""Jobs structuring the other text log formats in ``log_lines``.

Multi-line formats (Go service logs, Java logs with stack traces, syslog with
continuation lines, MySQL slow-query entries) are first assembled into
records with ``operators.multiline.assemble``; single-line formats (logfmt,
Kafka REST proxy, Redis, tode, tab-separated exports) are parsed line by line.
Every job returns one table with good rows and rejected rows flagged.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import path_endswith
from ..operators import keyvalue
from ..operators.convert import convert
from ..operators.delimited import structure_delimited
from ..operators.expand import k8s_tags
from ..operators.fields import sanitize_keys
from ..operators.multiline import assemble
from ..operators.quarantine import finish
from ..operators.service_logs import head_pattern, parse_head
from ..session import prepare
from ..sources.tables import log_files, read_table

KEYS = ["host", "source", "seq"]


def _lines(spark: SparkSession, data_dir: str, suffix: str | None = None, prefix: str | None = None,
           drop_blank: bool = True, columns: tuple[str, ...] = ("host", "source", "seq", "value")) -> DataFrame:
    lines = read_table(prepare(spark), data_dir, "log_lines")
    return log_files(lines, suffix=suffix, prefix=prefix, drop_blank=drop_blank, columns=columns)


def _joined(c: str = "lines", sep: str = "\n") -> Column:
    return F.array_join(F.col(c), sep)


def _continuation(sep: str = "\n") -> Column:
    """Text of every line after the first, joined (null when there is none)."""
    rest = F.slice(F.col("lines"), 2, 2_147_483_647)
    return F.when(F.size(rest) > 0, F.array_join(rest, sep))


def _with_rest(first: Column, sep: str = "\n") -> Column:
    rest = _continuation(sep)
    return F.when(rest.isNull(), first).otherwise(F.concat(first, F.lit(sep), rest))


# ---------------------------------------------------------------- Go services

SERVICE_START = r"^\d{4}/\d{2}/\d{2} "
SERVICE_LEVELS = "DEBUG|INFO|WARN|WARNING|ERROR|FATAL|PANIC|TRACE"
SERVICE_HEAD = (r"^(\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}(?:\.\d+)?) (?:\[([^\]]*)\])?\[(" + SERVICE_LEVELS
                + r")\](?:\[([^\]]*)\])? (\S+?:\d+): ?(.*)$")


def service_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Go service logs: a head line 'date time [reqid][LEVEL][module] file:line:
    message' starts a record; panic and trace lines join it."""
    recs = assemble(_lines(spark, data_dir, prefix="/data/logs/"), F.col("value").rlike(SERVICE_START))
    ok, parsed = service_fields()
    return finish(recs, KEYS, ok, _joined(), parsed)


def service_fields() -> tuple[Column, dict[str, Column]]:
    """Whether an assembled record is a service log's, and its fields."""
    first = F.col("lines")[0]
    ok = F.col("head") & first.rlike(SERVICE_HEAD)
    g = {i: F.regexp_extract(first, SERVICE_HEAD, i) for i in range(1, 7)}
    return ok, {
        "time": g[1],
        "reqid": F.nullif(g[2], F.lit("")),
        "level": g[3],
        "module": F.nullif(g[4], F.lit("")),
        "file": g[5],
        "log": _with_rest(g[6]),
    }


def service_format(headers: list[str] | None, prefix: str | None) -> tuple[str, Callable[[], tuple[Column, dict[str, Column]]]]:
    """The start of a record and its fields, for service logs with a header order of their own
    or a fixed text before the headers. See ``operators.service_logs``."""
    headers = headers or ["date", "time", "reqid", "level", "module", "file"]

    def fields() -> tuple[Column, dict[str, Column]]:
        found = parse_head(F.col("lines")[0], headers, prefix)
        parsed = {name: found[name] for name in headers}
        return F.col("head") & found["__ok"], parsed | {"log": _with_rest(F.coalesce(found["message"], F.lit("")))}

    return head_pattern(headers, prefix)[0], fields


# ---------------------------------------------------------------- Java

JAVA_START = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}"
JAVA_HEAD = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) +(\S+) +\[([^\]]*)\] +(\S+) +- ?(.*)$"


def java_multiline_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Java logs: a head 'yyyy-MM-dd HH:mm:ss,SSS LEVEL [thread] logger -
    message' starts a record and stack trace lines join it."""
    recs = assemble(_lines(spark, data_dir, suffix="/logs/app.log"), F.col("value").rlike(JAVA_START))
    ok, parsed = java_fields()
    return finish(recs, KEYS, ok, _joined(), parsed)


def java_fields() -> tuple[Column, dict[str, Column]]:
    """Whether an assembled record is a Java log's, and its fields."""
    first = F.col("lines")[0]
    ok = F.col("head") & first.rlike(JAVA_HEAD)
    g = {i: F.regexp_extract(first, JAVA_HEAD, i) for i in range(1, 6)}
    return ok, {
        "ts": F.try_to_timestamp(g[1], F.lit("yyyy-MM-dd HH:mm:ss,SSS")),
        "level": F.trim(g[2]),
        "thread": g[3],
        "logger": g[4],
        "message": _with_rest(g[5]),
        "stack_lines": (F.col("line_count") - 1).cast("int"),
    }


# ---------------------------------------------------------------- syslog

SYSLOG_FILES = ("/var/log/messages", "/var/log/messages.1")
SYSLOG_START = r"^<\d+>"
# Possessive loops need no stack, however long the data is.
SD = r'(-|(?:\[(?:[^\]"\\]++|\\.|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+\])++)'
RFC5424 = r"^<(\d{1,3})>1 (\S+) (\S+) (\S+) (\S+) (\S+) " + SD + r"(?: (.*))?$"
RFC3164 = r"^<(\d{1,3})>([A-Z][a-z]{2} +\d{1,2} \d{2}:\d{2}:\d{2}) (\S+) ([^:\[\s]+)(?:\[([^\]]*)\])?: ?(.*)$"


def _dash_null(c: Column) -> Column:
    return F.when((c != "-") & (c != ""), c)


def syslog_ingest(spark: SparkSession, data_dir: str, max_lines: int = 100) -> DataFrame:
    """RFC 3164 and RFC 5424 messages, detected per message, with continuation
    lines joined (at most ``max_lines`` lines per message)."""
    lines = _lines(spark, data_dir, suffix="/var/log/messages", columns=("host", "source", "seq", "value", "read_at"))
    lines = lines.filter(F.col("source").isin(*SYSLOG_FILES))
    recs = assemble(lines, F.col("value").rlike(SYSLOG_START), max_lines=max_lines, carry=("read_at",))
    ok, parsed = syslog_fields()
    return finish(recs, KEYS, ok, _joined(), parsed)


def syslog_fields(received: str = "read_at") -> tuple[Column, dict[str, Column]]:
    """Whether an assembled record is a syslog message, and its fields. A time without a year is of the year it was ``received``."""
    first = F.col("lines")[0]
    is5424 = first.rlike(RFC5424)
    is3164 = ~first.rlike(r"^<\d{1,3}>1 ") & first.rlike(RFC3164)
    a = {i: F.regexp_extract(first, RFC5424, i) for i in range(1, 9)}
    b = {i: F.regexp_extract(first, RFC3164, i) for i in range(1, 7)}
    pri = F.when(is5424, a[1]).otherwise(b[1]).cast("int")
    year = F.year(received)
    ts3164 = F.try_to_timestamp(F.concat(year.cast("string"), F.lit(" "), F.regexp_replace(b[2], " +", " ")),
                                F.lit("yyyy MMM d HH:mm:ss"))
    ts5424 = F.when(a[2] != "-", a[2].try_cast("timestamp"))
    ok = F.col("head") & (is5424 | is3164) & (pri <= 191)
    return ok, {
        "priority": pri,
        "facility": (pri / 8).cast("int"),
        "severity": (pri % 8).cast("int"),
        "timestamp": F.when(is5424, ts5424).otherwise(ts3164),
        "hostname": F.when(is5424, _dash_null(a[3])).otherwise(b[3]),
        "app_name": F.when(is5424, _dash_null(a[4])).otherwise(b[4]),
        "proc_id": F.when(is5424, _dash_null(a[5])).otherwise(F.nullif(b[5], F.lit(""))),
        "msg_id": F.when(is5424, _dash_null(a[6])),
        "structured_data": F.when(is5424, _dash_null(a[7])),
        "message": _with_rest(F.when(is5424, a[8]).otherwise(b[6])),
    }


# ---------------------------------------------------------------- slow log

SLOW_START = r"^# Time:"
USER_HOST = r"^# User@Host: ([^\[\s]*)\[[^\]]*\] @ ?(\S*) ?\[([^\]]*)\]"
QUERY_TIME = r"^# Query_time: ([\d.]+)\s+Lock_time: ([\d.]+)\s+Rows_sent: (\d+)\s+Rows_examined: (\d+)"


def _first_match(arr: str, pattern: str, group: int) -> Column:
    hits = F.filter(F.col(arr), lambda x: x.rlike(pattern))
    return F.when(F.size(hits) > 0, F.regexp_extract(hits[0], pattern, group))


def slow_query_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """MySQL slow-query entries, each started by a '# Time:' line, as one
    typed row; an entry without its Query_time line is rejected."""
    lines = _lines(spark, data_dir, suffix="slow.log")
    prepare(spark, case_sensitive=True)
    recs = assemble(lines, F.col("value").rlike(SLOW_START))
    ok, parsed = slow_query_fields()
    return finish(recs, KEYS, ok, _joined(), parsed)


def slow_query_fields() -> tuple[Column, dict[str, Column]]:
    """Whether an assembled record is a slow-log entry, and its fields."""
    qt = {i: _first_match("lines", QUERY_TIME, i) for i in range(1, 5)}
    statement_lines = F.filter(
        F.col("lines"),
        lambda x: ~x.startswith("#") & ~x.rlike(r"(?i)^use [^;]*;\s*$") & ~x.rlike(r"(?i)^SET timestamp=\d+;\s*$"))
    statement = F.array_join(F.filter(F.transform(statement_lines, lambda x: F.trim(x)), lambda x: x != ""), " ")
    ok = F.col("head") & qt[1].isNotNull()
    return ok, {
        "User": _first_match("lines", USER_HOST, 1),
        "Host": F.nullif(_first_match("lines", USER_HOST, 2), F.lit("")),
        "Database": _first_match("lines", r"(?i)^use ([^;]*);\s*$", 1),
        "Query_time": qt[1].try_cast("double"),
        "Lock_time": qt[2].try_cast("double"),
        "Rows_sent": qt[3].try_cast("bigint"),
        "Rows_examined": qt[4].try_cast("bigint"),
        "Timestamp": F.timestamp_seconds(_first_match("lines", r"(?i)^SET timestamp=(\d+);", 1).try_cast("bigint")),
        "Statement": F.nullif(statement, F.lit("")),
    }


# ---------------------------------------------------------------- all multi-line formats

@dataclass(frozen=True)
class RecordFormat:
    """A multi-line format: which files have it, which lines start a record, how a record is
    read, and which of its fields are an event's time, level and message."""

    files: Callable[[], Column]
    start: str
    fields: Callable[[], tuple[Column, dict[str, Column]]]
    time: Callable[[dict[str, Column]], Column]
    level: str | None
    message: str
    max_lines: int | None = None

    def event(self) -> tuple[Column, dict[str, Column]]:
        ok, parsed = self.fields()
        level = parsed[self.level].cast("string") if self.level else F.lit(None).cast("string")
        return ok, {"event_time": self.time(parsed), "level": level, "message": parsed[self.message]}


RECORD_FORMATS = {
    "service": RecordFormat(lambda: F.col("source").startswith("/data/logs/"), SERVICE_START, service_fields,
                            lambda p: F.replace(p["time"], F.lit("/"), F.lit("-")).try_cast("timestamp"), "level", "log"),
    "java": RecordFormat(lambda: path_endswith("source", "/logs/app.log"), JAVA_START, java_fields,
                         lambda p: p["ts"], "level", "message"),
    "syslog": RecordFormat(lambda: F.col("source").isin(*SYSLOG_FILES), SYSLOG_START, syslog_fields,
                           lambda p: p["timestamp"], "severity", "message", max_lines=100),
    "slow_query": RecordFormat(lambda: path_endswith("source", "slow.log"), SLOW_START, slow_query_fields,
                               lambda p: p["Timestamp"], None, "Statement"),
}


# ---------------------------------------------------------------- logfmt

def logfmt_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """logfmt lines to typed columns; a line without any pair is rejected."""
    lines = _lines(spark, data_dir, suffix=".logfmt")
    staged = lines.withColumn("__kv", keyvalue.pairs("value"))
    wanted = {"ts": "string", "level": "string", "msg": "string", "took": "double", "ok": "boolean",
              "user_id": "double"}
    parsed = {k: keyvalue.typed(keyvalue.last_value(F.col("__kv"), k), kind) for k, kind in wanted.items()}
    return finish(staged, KEYS, F.size("__kv") > 0, F.col("value"), parsed)


TYPE_SPEC = "took long, ok bool, user_id long, trace string 'none'"


def type_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast logfmt text fields by the spec 'took long, ok bool, user_id long,
    trace string default none'."""
    lines = _lines(spark, data_dir, suffix=".logfmt")
    staged = lines.withColumn("__kv", keyvalue.pairs("value", keep_empty=True)).filter(F.size("__kv") > 0)
    texts = staged.select(*KEYS, *[keyvalue.last_value(F.col("__kv"), k).alias(k)
                                   for k in ("took", "ok", "user_id", "trace")])
    return convert(texts, TYPE_SPEC).select(*KEYS, "took", "ok", "user_id", "trace", "error")


# ---------------------------------------------------------------- Kafka REST

def kafka_rest_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """REST proxy request logs: 16-token INFO lines give request rows, WARN
    and ERROR lines give a flag and the time; other lines are dropped."""
    lines = _lines(spark, data_dir, suffix="kafka-rest/rest.log")
    tok = F.split(F.col("value"), " ", -1)
    n = F.size(tok)
    level = F.get(tok, 2)
    stamp = F.regexp_replace(F.concat_ws(" ", F.get(tok, 0), F.get(tok, 1)), r"^\[|\]$", "")
    log_time = F.unix_millis(F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ss,SSS")))

    def num(i: int) -> Column:
        return F.coalesce(F.get(tok, i).try_cast("int"), F.lit(0))

    info = (level == "INFO") & (n == 16)
    abnormal = level.isin("WARN", "ERROR")
    staged = lines.filter((n < 3) | info | abnormal)
    parsed = {
        "source_ip": F.when(info, F.get(tok, 3)),
        "method": F.when(info, F.regexp_replace(F.get(tok, 8), '^"', "")),
        "topic": F.when(info, F.regexp_extract(F.get(tok, 9), "/topics/([^/]*)", 1)),
        "code": F.when(info, num(11)),
        "resp_len": F.when(info, num(12)),
        "duration": F.when(info, num(14)),
        "log_time": log_time,
        "warn": F.when(level == "WARN", F.lit(1)),
        "error": F.when(level == "ERROR", F.lit(1)),
    }
    return finish(staged, KEYS, n >= 3, F.col("value"), parsed)


# ---------------------------------------------------------------- Redis

REDIS_ROLE = r"^(\d+):([A-Za-z]) (\d{1,2} [A-Za-z]{3} \d{2}:\d{2}:\d{2}\.\d{3}) (\S)(?: (.*))?$"
REDIS_BRACKET = r"^\[(\d+)\] (\d{1,2} [A-Za-z]{3} \d{2}:\d{2}:\d{2}\.\d{3}) (\S)(?: (.*))?$"
# Redis level marks and role letters with their names.
REDIS_LEVELS = {".": "debug", "-": "verbose", "*": "notice", "#": "warning"}
REDIS_ROLES = {"X": "sentinel", "C": "RDB/AOF writing child", "S": "slave", "M": "master"}


def _lookup(c: Column, table: dict[str, str]) -> Column:
    out = None
    for k, v in table.items():
        out = F.when(c == k, F.lit(v)) if out is None else out.when(c == k, F.lit(v))
    return out.otherwise(F.lit("unknown"))


def redis_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redis server lines to pid, time text, level, role and message."""
    lines = _lines(spark, data_dir, suffix="redis-server.log")
    v = F.col("value")
    role_form = v.rlike(REDIS_ROLE)
    bracket_form = ~role_form & v.rlike(REDIS_BRACKET)
    a = {i: F.regexp_extract(v, REDIS_ROLE, i) for i in range(1, 6)}
    b = {i: F.regexp_extract(v, REDIS_BRACKET, i) for i in range(1, 5)}
    parsed = {
        "pid_redis": F.when(role_form, a[1]).otherwise(b[1]),
        "timestamp_redis": F.regexp_replace(F.when(role_form, a[3]).otherwise(b[2]), " +", " "),
        "loglevel_redis": _lookup(F.when(role_form, a[4]).otherwise(b[3]), REDIS_LEVELS),
        "role_redis": F.when(role_form, _lookup(a[2], REDIS_ROLES)),
        "message_redis": F.when(role_form, a[5]).otherwise(b[4]),
    }
    return finish(lines, KEYS, role_form | bracket_form, v, parsed)


# ---------------------------------------------------------------- tode

def tode_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """'[time]LEVEL:host:server:pid:[file:line]: message' lines as eight text
    fields; a missing file, line or message is 'unknown'."""
    lines = _lines(spark, data_dir, prefix="/home/tode/logs/")
    v = F.col("value")
    head = r"^[^\[\]]*\[([^\]]*)\](.+)$"
    time_txt = F.regexp_extract(v, head, 1)
    rest = F.regexp_extract(v, head, 2)
    parts = F.split(rest, ":", 5)
    last = F.get(parts, 4)
    bracket = r"^[^\[\]]*\[([^\]]*)\](.*)$"
    inside = F.regexp_extract(last, bracket, 1)
    after = F.regexp_extract(last, bracket, 2)
    has_pair = F.instr(inside, ":") > 0
    msg = F.trim(F.when(F.instr(after, ":") > 0, F.substring(after, F.instr(after, ":") + 1, 2_147_483_647)))
    ok = v.rlike(head) & (F.size(parts) == 5) & last.rlike(bracket)
    parsed = {
        "timestamp_tode": time_txt,
        "level_tode": F.get(parts, 0),
        "host_tode": F.get(parts, 1),
        "server_tode": F.get(parts, 2),
        "pid_tode": F.get(parts, 3),
        "source_tode": F.when(has_pair, F.substring_index(inside, ":", 1)).otherwise(F.lit("unknown")),
        "line_tode": F.when(has_pair, F.substring(inside, F.instr(inside, ":") + 1, 2_147_483_647))
                      .otherwise(F.lit("unknown")),
        "message_tode": F.coalesce(F.nullif(msg, F.lit("")), F.lit("unknown")),
    }
    return finish(lines, KEYS, ok, v, parsed)


# ---------------------------------------------------------------- containers

# Container file names split in DuckDB, from the distinct files.
K8S_PATH_TAGS_SQL = r"""
WITH f AS (SELECT DISTINCT host, source FROM log_lines WHERE starts_with(source, '/var/log/containers/')),
n AS (SELECT host, source, string_split(regexp_replace(regexp_extract(source, '[^/]*$'), '\.log(\.\d+)?$', ''), '_')
        AS parts FROM f)
SELECT host, source,
  CASE WHEN len(parts) = 3 AND contains(parts[3], '-') THEN parts[1] END AS pod,
  CASE WHEN len(parts) = 3 AND contains(parts[3], '-') THEN parts[2] END AS namespace,
  CASE WHEN len(parts) = 3 AND contains(parts[3], '-') THEN regexp_extract(parts[3], '^(.*)-[^-]*$', 1) END AS container,
  CASE WHEN len(parts) = 3 AND contains(parts[3], '-') THEN regexp_extract(parts[3], '[^-]*$') END AS container_id
FROM n
"""


def k8s_path_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pod, namespace, container and id from container log file names."""
    lines = read_table(prepare(spark), data_dir, "log_lines")
    files = (lines.filter(F.col("source").startswith("/var/log/containers/"))
                  .select("host", "source").distinct())
    tags = k8s_tags("source")
    return files.select("host", "source", *[c.alias(n) for n, c in tags.items()])


# ---------------------------------------------------------------- exports

TSV_SCHEMA = "order_id long, user string, amount float, detail jsonmap{sku string, qty long}, ts date"


def tsv_export_ingest(spark: SparkSession, data_dir: str, now: str = "2026-03-09T00:00:00Z") -> DataFrame:
    """Tab-separated order exports: cells trimmed, no quoting, the JSON cell
    spread into detail-sku and detail-qty; a wrong cell count or a bad cell
    rejects the line."""
    lines = _lines(spark, data_dir, suffix=".tsv")
    return structure_delimited(lines, KEYS, TSV_SCHEMA, sep="\t", now=now)


def key_sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tab-separated export table with every field name made safe."""
    return sanitize_keys(tsv_export_ingest(spark, data_dir))


def jdbc_target_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    good = slow_query_ingest(spark, data_dir).filter(~F.col("rejected")).drop("rejected", "raw")
    return good


def jdbc_table_write(spark: SparkSession, data_dir: str, target: str | None = None,
                     batch_size: int = 1000) -> DataFrame:
    """Insert the structured slow-query rows into the target table in batches;
    a retried batch replaces its own rows, so every row lands once."""
    from ..operators.sql_sinks import write_table_batches
    from ..session import work_dir
    target = target or work_dir(spark, "slow_queries")
    write_table_batches(jdbc_target_rows(spark, data_dir), target, KEYS, batch_size)
    return spark.read.parquet(target).drop("batch_id")


def oversize_chunking(spark: SparkSession, data_dir: str, max_size: int = 2048) -> DataFrame:
    """Cut Java log messages into pieces of at most ``max_size`` UTF-8 bytes,
    at line breaks where possible."""
    from ..operators.chunking import chunk_text
    good = java_multiline_ingest(spark, data_dir).filter(~F.col("rejected"))
    pieces = good.select(*KEYS, chunk_text(F.col("message"), max_size).alias("__pieces"))
    return pieces.select(*KEYS, F.posexplode("__pieces").alias("piece_index", "piece"),
                         F.size("__pieces").cast("int").alias("pieces")).select(
        *KEYS, F.col("piece_index").cast("int"), "pieces", "piece")


# Reference SQL (DuckDB) for the text formats, written with DuckDB's own
# regular expressions: a plain window over each file assigns lines to
# multi-line records.
_RECORDS = """
h AS (SELECT *, regexp_matches(value, '{head}') AS is_head FROM lines),
k AS (SELECT *, coalesce(max(CASE WHEN is_head THEN seq END) OVER (PARTITION BY host, source ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), min(seq) OVER (PARTITION BY host, source)) AS rec FROM h),
g AS (SELECT host, source, rec AS seq, list(value ORDER BY seq) AS ls, bool_or(is_head AND seq = rec) AS head
      FROM k GROUP BY host, source, rec),
p AS (SELECT *, ls[1] AS first,
        CASE WHEN len(ls) > 1 THEN chr(10) || array_to_string(ls[2:], chr(10)) ELSE '' END AS rest FROM g)
"""

SERVICE_LOG_INGEST_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (host, source, seq) host, source, seq, value FROM log_lines
  WHERE starts_with(source, '/data/logs/') AND NOT regexp_matches(value, '^\s*$')),
""" + _RECORDS.format(head=r"^[0-9]{4}/[0-9]{2}/[0-9]{2} ") + r""",
q AS (SELECT *, regexp_extract(first,
  '^([0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]+)?) (?:\[([^]]*)\])?\[(DEBUG|INFO|WARN|WARNING|ERROR|FATAL|PANIC|TRACE)\](?:\[([^]]*)\])? ([^ ]+?:[0-9]+): ?(.*)$',
  ['t', 'r', 'l', 'm', 'f', 'msg']) AS x FROM p),
o AS (SELECT *, head AND x.t <> '' AS ok FROM q)
SELECT host, source, seq,
  CASE WHEN ok THEN x.t END AS time, CASE WHEN ok THEN nullif(x.r, '') END AS reqid,
  CASE WHEN ok THEN x.l END AS level, CASE WHEN ok THEN nullif(x.m, '') END AS module,
  CASE WHEN ok THEN x.f END AS file, CASE WHEN ok THEN x.msg || rest END AS log,
  NOT ok AS rejected, CASE WHEN NOT ok THEN array_to_string(ls, chr(10)) END AS raw
FROM o
"""

JAVA_MULTILINE_INGEST_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (host, source, seq) host, source, seq, value FROM log_lines
  WHERE regexp_matches(source, '/logs/app[.]log([.]1)?$') AND NOT regexp_matches(value, '^\s*$')),
""" + _RECORDS.format(head=r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}") + r""",
q AS (SELECT *, regexp_extract(first,
  '^([0-9-]{10} [0-9:]{8},[0-9]{3}) +([^ ]+) +\[([^]]*)\] +([^ ]+) +- ?(.*)$', ['t', 'l', 'th', 'lg', 'm']) AS x
  FROM p),
o AS (SELECT *, head AND x.t <> '' AS ok FROM q)
SELECT host, source, seq,
  CASE WHEN ok THEN try_strptime(x.t || ' +0000', '%Y-%m-%d %H:%M:%S,%g %z') END AS ts,
  CASE WHEN ok THEN trim(x.l) END AS level, CASE WHEN ok THEN x.th END AS thread,
  CASE WHEN ok THEN x.lg END AS logger, CASE WHEN ok THEN x.m || rest END AS message,
  CASE WHEN ok THEN CAST(len(ls) - 1 AS INT) END AS stack_lines,
  NOT ok AS rejected, CASE WHEN NOT ok THEN array_to_string(ls, chr(10)) END AS raw
FROM o
"""

REDIS_LOG_INGEST_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (host, source, seq) host, source, seq, value FROM log_lines
  WHERE regexp_matches(source, 'redis-server[.]log([.]1)?$') AND NOT regexp_matches(value, '^\s*$')),
x AS (SELECT *,
  regexp_extract(value, '^([0-9]+):([A-Za-z]) ([0-9]{1,2} [A-Za-z]{3} [0-9:]{8}[.][0-9]{3}) ([^ ])(?: (.*))?$',
                 ['pid', 'role', 't', 'lv', 'msg']) AS a,
  regexp_extract(value, '^\[([0-9]+)\] ([0-9]{1,2} [A-Za-z]{3} [0-9:]{8}[.][0-9]{3}) ([^ ])(?: (.*))?$',
                 ['pid', 't', 'lv', 'msg']) AS b FROM lines),
y AS (SELECT *, a.pid <> '' AS fa, a.pid = '' AND b.pid <> '' AS fb FROM x)
SELECT host, source, seq,
  CASE WHEN fa THEN a.pid WHEN fb THEN b.pid END AS pid_redis,
  CASE WHEN fa THEN regexp_replace(a.t, ' +', ' ', 'g') WHEN fb THEN regexp_replace(b.t, ' +', ' ', 'g') END
    AS timestamp_redis,
  CASE WHEN fa OR fb THEN CASE CASE WHEN fa THEN a.lv ELSE b.lv END
    WHEN '.' THEN 'debug' WHEN '-' THEN 'verbose' WHEN '*' THEN 'notice' WHEN '#' THEN 'warning' ELSE 'unknown' END
  END AS loglevel_redis,
  CASE WHEN fa THEN CASE a.role WHEN 'X' THEN 'sentinel' WHEN 'C' THEN 'RDB/AOF writing child'
    WHEN 'S' THEN 'slave' WHEN 'M' THEN 'master' ELSE 'unknown' END END AS role_redis,
  CASE WHEN fa THEN a.msg WHEN fb THEN b.msg END AS message_redis,
  NOT (fa OR fb) AS rejected, CASE WHEN NOT (fa OR fb) THEN value END AS raw
FROM y
"""

TODE_LOG_INGEST_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (host, source, seq) host, source, seq, value FROM log_lines
  WHERE starts_with(source, '/home/tode/logs/') AND NOT regexp_matches(value, '^\s*$')),
a AS (SELECT *, regexp_extract(value, '^[^][]*\[([^]]*)\](.+)$', ['t', 'rest']) AS x FROM lines),
b AS (SELECT *, string_split(x.rest, ':') AS parts FROM a),
c AS (SELECT *, CASE WHEN len(parts) >= 5 THEN array_to_string(parts[5:], ':') END AS last FROM b),
d AS (SELECT *, regexp_extract(last, '^[^][]*\[([^]]*)\](.*)$', ['inside', 'after']) AS y,
        x.t <> '' AND len(parts) >= 5 AND regexp_matches(last, '^[^][]*\[[^]]*\]') AS ok FROM c)
SELECT host, source, seq,
  CASE WHEN ok THEN x.t END AS timestamp_tode, CASE WHEN ok THEN parts[1] END AS level_tode,
  CASE WHEN ok THEN parts[2] END AS host_tode, CASE WHEN ok THEN parts[3] END AS server_tode,
  CASE WHEN ok THEN parts[4] END AS pid_tode,
  CASE WHEN ok THEN CASE WHEN contains(y.inside, ':') THEN split_part(y.inside, ':', 1) ELSE 'unknown' END END
    AS source_tode,
  CASE WHEN ok THEN CASE WHEN contains(y.inside, ':') THEN substr(y.inside, strpos(y.inside, ':') + 1)
    ELSE 'unknown' END END AS line_tode,
  CASE WHEN ok THEN coalesce(nullif(trim(CASE WHEN contains(y.after, ':')
    THEN substr(y.after, strpos(y.after, ':') + 1) END), ''), 'unknown') END AS message_tode,
  NOT ok AS rejected, CASE WHEN NOT ok THEN value END AS raw
FROM d
"""

KAFKA_REST_LOG_INGEST_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (host, source, seq) host, source, seq, value FROM log_lines
  WHERE regexp_matches(source, 'kafka-rest/rest[.]log([.]1)?$') AND NOT regexp_matches(value, '^\s*$')),
t AS (SELECT *, string_split(value, ' ') AS tok FROM lines),
u AS (SELECT *, len(tok) AS n, tok[3] AS lvl,
        epoch_ms(try_strptime(trim(tok[1] || ' ' || tok[2], '[]') || ' +0000', '%Y-%m-%d %H:%M:%S,%g %z')) AS lt
      FROM t),
v AS (SELECT *, lvl = 'INFO' AND n = 16 AS info FROM u WHERE n < 3 OR (lvl = 'INFO' AND n = 16) OR lvl IN ('WARN', 'ERROR'))
SELECT host, source, seq,
  CASE WHEN n >= 3 AND info THEN tok[4] END AS source_ip,
  CASE WHEN n >= 3 AND info THEN ltrim(tok[9], '"') END AS method,
  CASE WHEN n >= 3 AND info THEN coalesce(string_split(tok[10], '/')[3], '') END AS topic,
  CASE WHEN n >= 3 AND info THEN coalesce(try_cast(tok[12] AS INT), 0) END AS code,
  CASE WHEN n >= 3 AND info THEN coalesce(try_cast(tok[13] AS INT), 0) END AS resp_len,
  CASE WHEN n >= 3 AND info THEN coalesce(try_cast(tok[15] AS INT), 0) END AS duration,
  CASE WHEN n >= 3 THEN lt END AS log_time,
  CASE WHEN n >= 3 AND lvl = 'WARN' THEN 1 END AS warn,
  CASE WHEN n >= 3 AND lvl = 'ERROR' THEN 1 END AS error,
  n < 3 AS rejected, CASE WHEN n < 3 THEN value END AS raw
FROM v
"""

SYSLOG_INGEST_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (host, source, seq) host, source, seq, value, read_at FROM log_lines
  WHERE source IN ('/var/log/messages', '/var/log/messages.1') AND NOT regexp_matches(value, '^\s*$')),
h AS (SELECT *, regexp_matches(value, '^<[0-9]+>') AS is_head FROM lines),
k AS (SELECT *, coalesce(max(CASE WHEN is_head THEN seq END) OVER (PARTITION BY host, source ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), min(seq) OVER (PARTITION BY host, source)) AS rec FROM h),
c AS (SELECT *, (row_number() OVER (PARTITION BY host, source, rec ORDER BY seq) - 1) // 100 AS piece FROM k),
g AS (SELECT host, source, min(seq) AS seq, list(value ORDER BY seq) AS ls, arg_min(read_at, seq) AS first_read,
        bool_or(is_head AND seq = rec) AND piece = 0 AS head FROM c GROUP BY host, source, rec, piece),
p AS (SELECT *, ls[1] AS first,
        CASE WHEN len(ls) > 1 THEN chr(10) || array_to_string(ls[2:], chr(10)) ELSE '' END AS rest FROM g),
q AS (SELECT *,
  regexp_extract(first,
    '^<([0-9]{1,3})>1 ([^ ]+) ([^ ]+) ([^ ]+) ([^ ]+) ([^ ]+) (-|(?:\[(?:[^]"\\]|\\.|"(?:[^"\\]|\\.)*")*\])+)(?: (.*))?$',
    ['pri', 'ts', 'hn', 'app', 'pid', 'mid', 'sd', 'msg']) AS a,
  regexp_extract(first,
    '^<([0-9]{1,3})>([A-Z][a-z]{2}) +([0-9]{1,2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) ([^ ]+) ([^:[ \t]+)(?:\[([^]]*)\])?: ?(.*)$',
    ['pri', 'mon', 'day', 'tm', 'hn', 'app', 'pid', 'msg']) AS b
  FROM p),
r AS (SELECT *, a.pri <> '' AS f5, a.pri = '' AND NOT regexp_matches(first, '^<[0-9]{1,3}>1 ') AND b.pri <> '' AS f3,
        try_cast(CASE WHEN a.pri <> '' THEN a.pri ELSE b.pri END AS INT) AS prio FROM q),
o AS (SELECT *, head AND (f5 OR f3) AND prio <= 191 AS ok FROM r)
SELECT host, source, seq,
  CASE WHEN ok THEN prio END AS priority, CASE WHEN ok THEN prio // 8 END AS facility,
  CASE WHEN ok THEN prio % 8 END AS severity,
  CASE WHEN ok THEN CASE WHEN f5 THEN CASE WHEN a.ts <> '-' THEN try_cast(a.ts AS TIMESTAMPTZ) END
    ELSE try_strptime(CAST(year(first_read AT TIME ZONE 'UTC') AS VARCHAR) || ' ' || b.mon || ' ' || lpad(b.day, 2, '0')
                      || ' ' || b.tm || ' +0000', '%Y %b %d %H:%M:%S %z') END END AS timestamp,
  CASE WHEN ok THEN CASE WHEN f5 THEN nullif(nullif(a.hn, '-'), '') ELSE b.hn END END AS hostname,
  CASE WHEN ok THEN CASE WHEN f5 THEN nullif(nullif(a.app, '-'), '') ELSE b.app END END AS app_name,
  CASE WHEN ok THEN CASE WHEN f5 THEN nullif(nullif(a.pid, '-'), '') ELSE nullif(b.pid, '') END END AS proc_id,
  CASE WHEN ok AND f5 THEN nullif(nullif(a.mid, '-'), '') END AS msg_id,
  CASE WHEN ok AND f5 THEN nullif(nullif(a.sd, '-'), '') END AS structured_data,
  CASE WHEN ok THEN CASE WHEN f5 THEN a.msg ELSE b.msg END || rest END AS message,
  NOT ok AS rejected, CASE WHEN NOT ok THEN array_to_string(ls, chr(10)) END AS raw
FROM o
"""

LOGFMT_INGEST_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (host, source, seq) host, source, seq, value FROM log_lines
  WHERE regexp_matches(source, '[.]logfmt([.]1)?$') AND NOT regexp_matches(value, '^\s*$')),
kv AS (SELECT *,
  regexp_extract_all(value, '([^ \t\n\r\f="]+)=("(?:[^"\\]|\\.)*"|[^ \t\n\r\f"]*)', 1) AS ks,
  regexp_extract_all(value, '([^ \t\n\r\f="]+)=("(?:[^"\\]|\\.)*"|[^ \t\n\r\f"]*)', 2) AS vs FROM lines),
pairs AS (SELECT *, list_filter(list_zip(ks, list_transform(vs, lambda v:
    CASE WHEN len(v) >= 2 AND starts_with(v, '"') AND ends_with(v, '"')
         THEN replace(replace(v[2:-2], '\"', '"'), '\\', '\') ELSE v END)), lambda p: p[2] <> '') AS kvs FROM kv),
last AS (SELECT *,
  list_filter(kvs, lambda p: p[1] = 'ts')[-1][2] AS ts_t, list_filter(kvs, lambda p: p[1] = 'level')[-1][2] AS level_t,
  list_filter(kvs, lambda p: p[1] = 'msg')[-1][2] AS msg_t, list_filter(kvs, lambda p: p[1] = 'took')[-1][2] AS took_t,
  list_filter(kvs, lambda p: p[1] = 'ok')[-1][2] AS ok_t, list_filter(kvs, lambda p: p[1] = 'user_id')[-1][2] AS uid_t
  FROM pairs),
typed AS (SELECT *,
  '^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))$' AS num_re,
  ['1', 't', 'T', 'TRUE', 'true', 'True', '0', 'f', 'F', 'FALSE', 'false', 'False'] AS bools FROM last)
SELECT host, source, seq,
  CASE WHEN len(kvs) > 0 AND NOT regexp_matches(ts_t, num_re) AND NOT list_contains(bools, ts_t) THEN ts_t END AS ts,
  CASE WHEN len(kvs) > 0 AND NOT regexp_matches(level_t, num_re) AND NOT list_contains(bools, level_t) THEN level_t END
    AS level,
  CASE WHEN len(kvs) > 0 AND NOT regexp_matches(msg_t, num_re) AND NOT list_contains(bools, msg_t) THEN msg_t END AS msg,
  CASE WHEN len(kvs) > 0 AND regexp_matches(took_t, num_re) THEN try_cast(took_t AS DOUBLE) END AS took,
  CASE WHEN len(kvs) > 0 AND NOT regexp_matches(ok_t, num_re) AND list_contains(bools, ok_t)
       THEN ok_t IN ('1', 't', 'T', 'TRUE', 'true', 'True') END AS ok,
  CASE WHEN len(kvs) > 0 AND regexp_matches(uid_t, num_re) THEN try_cast(uid_t AS DOUBLE) END AS user_id,
  len(kvs) = 0 AS rejected, CASE WHEN len(kvs) = 0 THEN value END AS raw
FROM typed
"""

SLOW_QUERY_INGEST_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (host, source, seq) host, source, seq, value FROM log_lines
  WHERE regexp_matches(source, 'slow[.]log([.]1)?$') AND NOT regexp_matches(value, '^\s*$')),
h AS (SELECT *, starts_with(value, '# Time:') AS is_head FROM lines),
k AS (SELECT *, coalesce(max(CASE WHEN is_head THEN seq END) OVER (PARTITION BY host, source ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), min(seq) OVER (PARTITION BY host, source)) AS rec FROM h),
g AS (SELECT host, source, rec AS seq, list(value ORDER BY seq) AS ls, bool_or(is_head AND seq = rec) AS head
      FROM k GROUP BY host, source, rec),
q AS (SELECT *,
  list_filter(ls, lambda x: regexp_matches(x, '^# User@Host: [^[ \t]*\[[^]]*\] @ ?[^ \t]* ?\[[^]]*\]'))[1] AS uh,
  list_filter(ls, lambda x: regexp_matches(x,
    '^# Query_time: [0-9.]+\s+Lock_time: [0-9.]+\s+Rows_sent: [0-9]+\s+Rows_examined: [0-9]+'))[1] AS qt,
  list_filter(ls, lambda x: regexp_matches(x, '(?i)^use [^;]*;\s*$'))[1] AS db,
  list_filter(ls, lambda x: regexp_matches(x, '(?i)^SET timestamp=[0-9]+;'))[1] AS st,
  nullif(array_to_string(list_filter(list_transform(list_filter(ls, lambda x: NOT starts_with(x, '#')
      AND NOT regexp_matches(x, '(?i)^use [^;]*;\s*$') AND NOT regexp_matches(x, '(?i)^SET timestamp=[0-9]+;\s*$')),
      lambda x: trim(x)), lambda x: x <> ''), ' '), '') AS stmt
  FROM g),
o AS (SELECT *, head AND qt IS NOT NULL AS ok,
  regexp_extract(qt, '^# Query_time: ([0-9.]+)\s+Lock_time: ([0-9.]+)\s+Rows_sent: ([0-9]+)\s+Rows_examined: ([0-9]+)',
                 ['q', 'l', 's', 'e']) AS n FROM q)
SELECT host, source, seq,
  CASE WHEN ok THEN regexp_extract(uh, '^# User@Host: ([^[ \t]*)\[', 1) END AS User,
  CASE WHEN ok THEN nullif(regexp_extract(uh, '\] @ ?([^ \t]*) ?\[', 1), '') END AS Host,
  CASE WHEN ok THEN regexp_extract(db, '(?i)^use ([^;]*);', 1) END AS Database,
  CASE WHEN ok THEN try_cast(n.q AS DOUBLE) END AS Query_time,
  CASE WHEN ok THEN try_cast(n.l AS DOUBLE) END AS Lock_time,
  CASE WHEN ok THEN try_cast(n.s AS BIGINT) END AS Rows_sent,
  CASE WHEN ok THEN try_cast(n.e AS BIGINT) END AS Rows_examined,
  CASE WHEN ok THEN to_timestamp(try_cast(regexp_extract(st, '=([0-9]+);', 1) AS BIGINT)) END AS Timestamp,
  CASE WHEN ok THEN stmt END AS Statement,
  NOT ok AS rejected, CASE WHEN NOT ok THEN array_to_string(ls, chr(10)) END AS raw
FROM o
"""

TSV_EXPORT_INGEST_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (host, source, seq) host, source, seq, value FROM log_lines
  WHERE regexp_matches(source, '[.]tsv([.]1)?$') AND NOT regexp_matches(value, '^\s*$')),
c AS (SELECT *, list_transform(string_split(value, chr(9)), lambda x: trim(x, ' ' || chr(9) || chr(13))) AS cells
      FROM lines),
v AS (SELECT *, len(cells) = 5 AS n_ok,
  CASE WHEN cells[1] = '' THEN 0 WHEN regexp_matches(cells[1], '^[+-]?[0-9]+$') THEN try_cast(cells[1] AS BIGINT) END
    AS order_id,
  cells[2] AS user,
  CASE WHEN cells[3] = '' THEN 0.0
       WHEN regexp_matches(cells[3], '^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))$')
       THEN try_cast(cells[3] AS DOUBLE) END AS amount,
  cells[4] AS d,
  CASE WHEN cells[4] <> '' AND json_valid(cells[4]) AND starts_with(cells[4], '{') THEN CAST(cells[4] AS JSON) END AS dj,
  CASE WHEN cells[5] = '' THEN TIMESTAMPTZ '2026-03-09 00:00:00+00' ELSE try_cast(cells[5] AS TIMESTAMPTZ) END AS ts
  FROM c),
o AS (SELECT *, n_ok AND order_id IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL
        AND (d = '' OR dj IS NOT NULL) AS ok FROM v)
SELECT host, source, seq,
  CASE WHEN ok THEN order_id END AS order_id, CASE WHEN ok THEN user END AS user,
  CASE WHEN ok THEN amount END AS amount,
  CASE WHEN ok THEN dj->>'$.sku' END AS "detail-sku",
  CASE WHEN ok THEN try_cast(dj->'$.qty' AS BIGINT) END AS "detail-qty",
  CASE WHEN ok THEN ts END AS ts,
  NOT ok AS rejected, CASE WHEN NOT ok THEN value END AS raw
FROM o
"""

KEY_SANITIZE_SQL = f"""
WITH t AS ({TSV_EXPORT_INGEST_SQL})
SELECT host, source, seq, order_id, user, amount, "detail-sku" AS detail_sku, "detail-qty" AS detail_qty, ts,
       rejected, raw
FROM t
"""

TYPE_CONVERT_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (host, source, seq) host, source, seq, value FROM log_lines
  WHERE regexp_matches(source, '[.]logfmt([.]1)?$') AND NOT regexp_matches(value, '^\s*$')),
kv AS (SELECT *,
  regexp_extract_all(value, '([^ \t\n\r\f="]+)=("(?:[^"\\]|\\.)*"|[^ \t\n\r\f"]*)', 1) AS ks,
  regexp_extract_all(value, '([^ \t\n\r\f="]+)=("(?:[^"\\]|\\.)*"|[^ \t\n\r\f"]*)', 2) AS vs FROM lines),
pairs AS (SELECT *, list_zip(ks, list_transform(vs, lambda v:
    CASE WHEN len(v) >= 2 AND starts_with(v, '"') AND ends_with(v, '"')
         THEN replace(replace(v[2:-2], '\"', '"'), '\\', '\') ELSE v END)) AS kvs FROM kv WHERE len(ks) > 0),
t AS (SELECT host, source, seq,
  list_filter(kvs, lambda p: p[1] = 'took')[-1][2] AS took_t, list_filter(kvs, lambda p: p[1] = 'ok')[-1][2] AS ok_t,
  list_filter(kvs, lambda p: p[1] = 'user_id')[-1][2] AS uid_t,
  list_filter(kvs, lambda p: p[1] = 'trace')[-1][2] AS trace_t FROM pairs),
c AS (SELECT *,
  coalesce(CASE WHEN regexp_matches(trim(took_t), '^[+-]?[0-9]+$') THEN try_cast(trim(took_t) AS BIGINT) END,
    CASE WHEN regexp_matches(trim(took_t), '^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))$')
         THEN try_cast(trunc(try_cast(trim(took_t) AS DOUBLE)) AS BIGINT) END) AS took_v,
  CASE WHEN trim(ok_t) IN ('1', 't', 'T', 'TRUE', 'true', 'True') THEN true
       WHEN trim(ok_t) IN ('0', 'f', 'F', 'FALSE', 'false', 'False') THEN false END AS ok_v,
  coalesce(CASE WHEN regexp_matches(trim(uid_t), '^[+-]?[0-9]+$') THEN try_cast(trim(uid_t) AS BIGINT) END,
    CASE WHEN regexp_matches(trim(uid_t), '^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))$')
         THEN try_cast(trunc(try_cast(trim(uid_t) AS DOUBLE)) AS BIGINT) END) AS uid_v
  FROM t)
SELECT host, source, seq,
  CASE WHEN took_t <> '' THEN took_v END AS took, CASE WHEN ok_t <> '' THEN ok_v END AS ok,
  CASE WHEN uid_t <> '' THEN uid_v END AS user_id,
  CASE WHEN trace_t IS NULL OR trace_t = '' THEN 'none' ELSE trace_t END AS trace,
  nullif(concat_ws(',', CASE WHEN took_t <> '' AND took_v IS NULL THEN 'took' END,
                        CASE WHEN ok_t <> '' AND ok_v IS NULL THEN 'ok' END,
                        CASE WHEN uid_t <> '' AND uid_v IS NULL THEN 'user_id' END), '') AS error
FROM c
"""


JDBC_TABLE_WRITE_SQL = f"""
WITH t AS ({SLOW_QUERY_INGEST_SQL})
SELECT host, source, seq, User, Host, Database, Query_time, Lock_time, Rows_sent, Rows_examined, Timestamp, Statement
FROM t WHERE NOT rejected
"""

STREAMING_MULTILINE_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (host, source, seq) host, source, seq, value FROM log_lines
  WHERE starts_with(source, '/data/logs/') AND NOT regexp_matches(value, '^\s*$')),
h AS (SELECT *, regexp_matches(value, '^[0-9]{4}/[0-9]{2}/[0-9]{2} ') AS is_head FROM lines),
k AS (SELECT *, coalesce(max(CASE WHEN is_head THEN seq END) OVER (PARTITION BY host, source ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), min(seq) OVER (PARTITION BY host, source)) AS rec FROM h)
SELECT host, source, rec AS seq, string_agg(value, chr(10) ORDER BY seq) AS record, CAST(count(*) AS INT) AS line_count
FROM k GROUP BY host, source, rec
"""
