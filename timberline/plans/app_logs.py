"""Jobs over JSON-lines application logs landed in ``log_lines``.

The typed table has one row per JSON object (an array of objects gives one row
per element) with exact 64-bit trace ids; the jobs after it label, tag,
expand, bucket, route and export those records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import path_endswith, utc_floor
from ..operators import fields, keyvalue, sinks
from ..operators.json_records import structure_json
from ..session import full_path, prepare, work_dir
from ..sources.tables import log_files, read_table

KEYS = ["host", "source", "seq"]
RECORD_KEYS = KEYS + ["elem"]

APP_LOG_FIELDS = {
    "time": ("$.time", "timestamp"),
    "level": ("$.level", "string"),
    "trace_id": ("$.trace_id", "bigint"),
    "user_id": ("$.user.id", "bigint"),
    "user_name": ("$.user.name", "string"),
    "latency_ms": ("$.latency_ms", "double"),
    "tags": ("$.tags", "array<string>"),
    "msg": ("$.msg", "string"),
    "attrs": ("$.attrs", "string"),
}


def json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(prepare(spark), data_dir, "log_lines")
    lines = lines.filter(path_endswith("source", ".json") | F.col("source").startswith("/var/log/containers/"))
    return log_files(lines)


# Reference SQL (DuckDB) for the typed JSON log table, with DuckDB's own JSON
# functions: objects and arrays of objects give records, anything else is
# rejected with its text.
JSON_LOG_INGEST_SQL = r"""
WITH lines AS (
  SELECT DISTINCT ON (host, source, seq) host, source, seq, value FROM log_lines
  WHERE (regexp_matches(source, '\.json(\.1)?$') OR starts_with(source, '/var/log/containers/'))
    AND NOT regexp_matches(value, '^\s*$')
), v AS (
  SELECT *, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j FROM lines
), r AS (
  SELECT *, CASE
      WHEN j IS NULL THEN NULL
      WHEN json_type(j) = 'OBJECT' THEN [j]
      WHEN json_type(j) = 'ARRAY' AND json_array_length(j) > 0
           AND list_bool_and(list_transform(CAST(j AS JSON[]), lambda x: json_type(x) = 'OBJECT')) THEN CAST(j AS JSON[])
    END AS recs FROM v
), good AS (
  SELECT host, source, seq, CAST(u.i - 1 AS INT) AS elem, u.rec FROM r,
    LATERAL (SELECT unnest(recs) AS rec, generate_subscripts(recs, 1) AS i) u
  WHERE recs IS NOT NULL
)
SELECT host, source, seq, elem,
  try_cast(rec->>'$.time' AS TIMESTAMPTZ) AS time,
  rec->>'$.level' AS level,
  try_cast(rec->'$.trace_id' AS BIGINT) AS trace_id,
  try_cast(rec->'$.user.id' AS BIGINT) AS user_id,
  rec->>'$.user.name' AS user_name,
  try_cast(rec->'$.latency_ms' AS DOUBLE) AS latency_ms,
  coalesce(try_cast(rec->'$.tags' AS VARCHAR[]), []) AS tags,
  rec->>'$.msg' AS msg,
  rec->>'$.attrs' AS attrs,
  false AS rejected, CAST(NULL AS VARCHAR) AS raw
FROM good
UNION ALL
SELECT host, source, seq, 0, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, true, value
FROM r WHERE recs IS NULL
"""

TIME_BUCKET_SQL = f"""
WITH t AS ({JSON_LOG_INGEST_SQL})
SELECT host, source, seq, elem, time,
  make_timestamp(CAST(floor(epoch_us(time) / 300000000) AS BIGINT) * 300000000) AS bucket_5m,
  make_timestamp(CAST(floor(epoch_us(time) / 86400000000) AS BIGINT) * 86400000000) AS bucket_day
FROM t WHERE NOT rejected
"""

CONSTANT_LABEL_SQL = f"""
WITH t AS ({JSON_LOG_INGEST_SQL})
SELECT host, source, seq, elem, coalesce(level, 'info') AS level,
  CASE WHEN level IS NOT NULL THEN 'the key level already exists' END AS label_error
FROM t WHERE NOT rejected
"""

ARRAY_TO_COLUMNS_SQL = f"""
WITH t AS ({JSON_LOG_INGEST_SQL})
SELECT host, source, seq, elem, tags, tags[1] AS tags0, tags[2] AS tags1, tags[3] AS tags2
FROM t WHERE NOT rejected
"""

ROUTED_FANOUT_SQL = f"""
WITH t AS ({JSON_LOG_INGEST_SQL})
SELECT host, source, seq, elem, level,
  CASE WHEN level = 'error' THEN 'alerts' WHEN level = 'warn' THEN 'review' ELSE 'archive' END AS output
FROM t WHERE NOT rejected
"""


KV_EXPAND_SQL = r"""
WITH t AS (""" + JSON_LOG_INGEST_SQL + r"""),
g AS (SELECT host, source, seq, elem, attrs FROM t WHERE NOT rejected),
kv AS (SELECT *,
  regexp_extract_all(attrs, '([^ \t\n\r\f="]+)=("(?:[^"\\]|\\.)*"|[^ \t\n\r\f"]*)', 1) AS ks,
  regexp_extract_all(attrs, '([^ \t\n\r\f="]+)=("(?:[^"\\]|\\.)*"|[^ \t\n\r\f"]*)', 2) AS vs FROM g),
pairs AS (SELECT *, list_filter(list_zip(ks, list_transform(vs, lambda v:
    CASE WHEN len(v) >= 2 AND starts_with(v, '"') AND ends_with(v, '"')
         THEN replace(replace(v[2:-2], '\"', '"'), '\\', '\') ELSE v END)), lambda p: p[2] <> '') AS kvs FROM kv),
l AS (SELECT *,
  list_filter(kvs, lambda p: p[1] = 'region')[-1][2] AS region_t,
  list_filter(kvs, lambda p: p[1] = 'retries')[-1][2] AS retries_t,
  list_filter(kvs, lambda p: p[1] = 'note')[-1][2] AS note_t,
  list_filter(kvs, lambda p: p[1] = 'cached')[-1][2] AS cached_t,
  '^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))$' AS num_re,
  ['1', 't', 'T', 'TRUE', 'true', 'True', '0', 'f', 'F', 'FALSE', 'false', 'False'] AS bools FROM pairs)
SELECT host, source, seq, elem,
  CASE WHEN NOT regexp_matches(region_t, num_re) AND NOT list_contains(bools, region_t) THEN region_t END AS region,
  CASE WHEN regexp_matches(retries_t, num_re) THEN try_cast(retries_t AS DOUBLE) END AS retries,
  CASE WHEN NOT regexp_matches(note_t, num_re) AND NOT list_contains(bools, note_t) THEN note_t END AS note,
  CASE WHEN NOT regexp_matches(cached_t, num_re) AND list_contains(bools, cached_t)
       THEN cached_t IN ('1', 't', 'T', 'TRUE', 'true', 'True') END AS cached
FROM l
"""


ORIGIN_TAGS_SQL = f"""
WITH t AS ({JSON_LOG_INGEST_SQL})
SELECT host, source, seq, elem, 'prod' AS env, 'shop' AS team, host AS hostname, source AS sourcefile
FROM t WHERE NOT rejected
"""

DEAD_LETTER_DELIVERY_SQL = f"""
WITH t AS ({JSON_LOG_INGEST_SQL})
SELECT host, source, seq, elem, CASE WHEN latency_ms IS NULL THEN 'dead_letter' ELSE 'delivered' END AS outcome
FROM t WHERE NOT rejected
"""


CSV_EXPORT_SQL = f"""
WITH t AS ({JSON_LOG_INGEST_SQL}),
c AS (SELECT host, source, seq, elem, [level, CAST(user_id AS VARCHAR), msg, CAST(to_json(tags) AS VARCHAR)] AS cells
      FROM t WHERE NOT rejected)
SELECT host, source, seq, elem, array_to_string(list_transform(cells, lambda x:
    CASE WHEN x IS NULL THEN ''
         WHEN contains(x, ',') OR contains(x, '"') OR contains(x, chr(10)) OR contains(x, chr(13))
         THEN '"' || replace(x, '"', '""') || '"' ELSE x END), ',') AS line
FROM c
"""


def json_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed JSON log rows with rejected lines flagged; tags is [] when absent."""
    table = structure_json(json_lines(spark, data_dir), KEYS, APP_LOG_FIELDS)
    tags = F.when(~F.col("rejected"), F.coalesce(F.col("tags"), F.array().cast("array<string>")))
    return table.withColumn("tags", tags)


def good_json_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return json_log_table(spark, data_dir).filter(~F.col("rejected")).drop("rejected", "raw")


def constant_label(spark: SparkSession, data_dir: str, override: bool = False) -> DataFrame:
    """Set level to 'info' where it is missing, noting an error where it already has a value."""
    good = good_json_rows(spark, data_dir).select(*RECORD_KEYS, "level")
    return fields.label(good, "level", "info", override=override).select(*RECORD_KEYS, "level", "label_error")


def origin_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constant tags, the host as a host fact and the origin file, added where
    the record has no field of that name."""
    good = good_json_rows(spark, data_dir)
    tagged = fields.add_tags(good, {"env": "prod", "team": "shop"},
                             {"hostname": F.col("host"), "sourcefile": F.col("source")})
    return tagged.select(*RECORD_KEYS, "env", "team", "hostname", "sourcefile")


def kv_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the attrs key=value field into typed fields beside it."""
    good = good_json_rows(spark, data_dir).select(*RECORD_KEYS, "attrs")
    kv = keyvalue.pairs("attrs")
    wanted = {"region": "string", "retries": "double", "note": "string", "cached": "boolean"}
    staged = good.withColumn("__kv", kv)
    return staged.select(*RECORD_KEYS, *[
        keyvalue.typed(keyvalue.last_value(F.col("__kv"), k), kind).alias(k) for k, kind in wanted.items()])


def array_to_columns(spark: SparkSession, data_dir: str, width: int | None = 3) -> DataFrame:
    """Spread tags into numbered columns tags0..tags<width-1>.

    ``width`` None measures the largest array first (one aggregate pass).
    """
    good = good_json_rows(spark, data_dir).select(*RECORD_KEYS, "tags")
    if width is None:
        width = int(good.agg(F.coalesce(F.max(F.size("tags")), F.lit(0))).first()[0])
    from ..operators.expand import expand_array
    return expand_array(good, "tags", width)


def time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor each record time to its 5-minute and UTC-day bucket."""
    good = good_json_rows(spark, data_dir)
    return good.select(*RECORD_KEYS, "time", utc_floor("time", 300).alias("bucket_5m"),
                       utc_floor("time", 86400).alias("bucket_day"))


ROUTES = [("error", "alerts"), ("warn", "review")]


def routed_fanout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route records by level to one output each and write every output to its
    own folder, in one pass partitioned by the output name."""
    good = good_json_rows(spark, data_dir)
    routed = fields.route(good, "level", ROUTES, "archive", match="equal", out_col="output")
    out_dir = out_dir or work_dir(spark, "routed_fanout")
    (routed.withColumn("line", sinks.json_of_fields(good))
           .select("output", "line")
           .write.mode("overwrite").partitionBy("output").text(out_dir))
    written = spark.read.text(out_dir)
    keys = F.from_json("value", "host string, source string, seq long, elem int, level string")
    return written.select(keys.alias("k"), "output").select("k.host", "k.source", "k.seq", "k.elem", "k.level", "output")


def time_partitioned_files(spark: SparkSession, data_dir: str, now: str = "2026-03-09T00:00:00Z",
                           out_dir: str | None = None) -> DataFrame:
    """Write every record, rejected ones included, as JSON lines into files
    named 'logs/%Y/%m/%d/%H.jsonl' on its time (now when null), then read the
    files back with the name each line landed in."""
    table = json_log_table(spark, data_dir)
    out_dir = out_dir or work_dir(spark, "time_partitioned_files")
    return sinks.write_time_files(table, "time", "logs/%Y/%m/%d/%H.jsonl", out_dir, now,
                                  keys_schema="host string, source string, seq long, elem int")


CSV_FIELDS = ["level", "user_id", "msg", "tags"]


def csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
               max_bytes: int = 10 * 1024 * 1024) -> DataFrame:
    """Chosen fields as comma-separated lines in files of at most
    ``max_bytes``; returns each record's line as exported."""
    good = good_json_rows(spark, data_dir)
    rendered = good.select(*RECORD_KEYS, sinks.csv_line(good, CSV_FIELDS, ",").alias("line"))
    out_dir = out_dir or work_dir(spark, "csv_export")
    return sinks.write_rendered(rendered, "line", out_dir, max_bytes=max_bytes)


def kafka_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages for the broker: topic from the level field (default
    'logs-default'), value the JSON of the record's non-null fields."""
    good = good_json_rows(spark, data_dir)
    msgs = sinks.kafka_messages(good, topic_field="level", default_topic="logs-default")
    return msgs.select(*RECORD_KEYS, "topic", "value")


def search_bulk_export(spark: SparkSession, data_dir: str, now: str = "2026-03-09T00:00:00Z",
                       out_dir: str | None = None) -> DataFrame:
    """Write bulk request files for a search engine: documents with aliased fields, a
    send time and an 'applogs-yyyy.MM.dd' index. Returns each record's document."""
    good = good_json_rows(spark, data_dir)
    docs = sinks.search_documents(good, "applogs", "time", now, rotation="daily",
                                  aliases={"user_id": "uid", "msg": "message"})
    rendered = docs.select(*RECORD_KEYS, "index", "document", sinks.bulk_entry().alias("entry"))
    return sinks.write_rendered(rendered, "entry", out_dir or work_dir(spark, "search_bulk_export")).drop("entry")


def http_batch_export(spark: SparkSession, data_dir: str, url: str, batch_size: int = 500,
                      transport=sinks.http_transport, out_dir: str | None = None) -> DataFrame:
    """Cut records, in key order, into numbered batches of ``batch_size`` and POST
    each batch to ``url`` as one gzipped JSON-lines request. Returns each record's batch and line;
    the outcome of every request is in ``out_dir/requests``."""
    good = good_json_rows(spark, data_dir)
    batched = sinks.number_batches(good, RECORD_KEYS, batch_size)
    batched = batched.withColumn("line", sinks.json_of_fields(good))
    out_dir = full_path(spark, out_dir or work_dir(spark, "http_batch_export"))
    sinks.send_all(batched, url, f"{out_dir}/requests", transport=transport)
    return batched.select(*RECORD_KEYS, "batch_no", "line")


def dead_letter_delivery(spark: SparkSession, data_dir: str, sink, tries: int = 12, batch_size: int = 64,
                         out_dir: str | None = None) -> DataFrame:
    """Deliver records as JSON to a ``sink`` (``operators.delivery``) that may refuse some of them and fail at times;
    refused records end in a dead-letter table. Returns each record's outcome."""
    from ..operators.delivery import deliver
    good = good_json_rows(spark, data_dir)
    out_dir = full_path(spark, out_dir or work_dir(spark, "dead_letter_delivery"))
    payload = good.select(*RECORD_KEYS, sinks.json_of_fields(good).alias("line"))
    return deliver(payload, RECORD_KEYS, "line", sink, out_dir, tries=tries, batch_size=batch_size)
