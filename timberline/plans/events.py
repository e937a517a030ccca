"""Jobs over broker messages landed in ``kafka_messages``.

Messages redelivered with the same (topic, partition, offset) are copies and
count once. The 'app-events' topic carries JSON events (an array value holds
several events); 'audit-trail' JSON audit entries; 'partner-orders' XML order
documents; 'metrics-json' metric samples; 'gateway-raw' raw access lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import fields, sinks
from ..operators.dates import epoch_to_micros
from ..operators.expand import expand_json
from ..operators.json_records import structure_json
from ..operators.schema import discover_schema
from ..session import prepare, work_dir
from ..sources.tables import read_table

POSITION = ["partition", "offset"]
RECORD = ["partition", "offset", "elem"]

APP_EVENT_FIELDS = {
    "event_id": ("$.event_id", "bigint"),
    "type": ("$.type", "string"),
    "user_id": ("$.user_id", "bigint"),
    "at": ("$.at", "timestamp"),
    "amount": ("$.amount", "double"),
    "ctx": ("$.ctx", "struct<ua:string,ip:string,path:string>"),
    "items": ("$.items", "array<struct<sku:string,qty:bigint>>"),
}


# Reference SQL (DuckDB) for the typed app events, with DuckDB's JSON
# functions; the streaming table and both totals follow from it.
APP_EVENT_ROWS_SQL = r"""
WITH m AS (SELECT DISTINCT topic, partition, "offset", value FROM kafka_messages WHERE topic = 'app-events'),
v AS (SELECT *, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j FROM m),
r AS (
  SELECT *, CASE
      WHEN j IS NULL THEN NULL
      WHEN json_type(j) = 'OBJECT' THEN [j]
      WHEN json_type(j) = 'ARRAY' AND json_array_length(j) > 0
           AND list_bool_and(list_transform(CAST(j AS JSON[]), lambda x: json_type(x) = 'OBJECT')) THEN CAST(j AS JSON[])
    END AS recs FROM v
), good AS (
  SELECT partition, "offset", CAST(u.i - 1 AS INT) AS elem, u.rec FROM r,
    LATERAL (SELECT unnest(recs) AS rec, generate_subscripts(recs, 1) AS i) u
  WHERE recs IS NOT NULL
)
SELECT partition, "offset", elem,
  try_cast(rec->'$.event_id' AS BIGINT) AS event_id, rec->>'$.type' AS type,
  try_cast(rec->'$.user_id' AS BIGINT) AS user_id, try_cast(rec->>'$.at' AS TIMESTAMPTZ) AS at,
  try_cast(rec->'$.amount' AS DOUBLE) AS amount, rec->>'$.ctx.ua' AS ua, rec->>'$.ctx.ip' AS ip,
  rec->>'$.ctx.path' AS path,
  CAST(CASE WHEN json_type(rec->'$.items') = 'ARRAY' THEN json_array_length(rec->'$.items') ELSE 0 END AS INT)
    AS item_count,
  false AS rejected, CAST(NULL AS VARCHAR) AS raw
FROM good
UNION ALL
SELECT partition, "offset", 0, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, true, value
FROM r WHERE recs IS NULL
"""

RUNNING_TOTALS_SQL = f"""
WITH e AS ({APP_EVENT_ROWS_SQL})
SELECT type, count(*) AS events, coalesce(sum(amount), 0.0) AS amount_total FROM e WHERE NOT rejected GROUP BY type
"""

ACCUMULATE_TOTALS_SQL = f"""
WITH e AS ({APP_EVENT_ROWS_SQL})
SELECT user_id, type, count(*) AS events, coalesce(sum(amount), 0.0) AS amount FROM e WHERE NOT rejected
GROUP BY user_id, type
"""


def topic_messages(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """One row per (partition, offset) of a topic; redelivered messages are
    whole copies, so a hash ``distinct`` removes them."""
    msgs = read_table(prepare(spark), data_dir, "kafka_messages").filter(F.col("topic") == topic)
    return msgs.select("topic", "partition", "offset", "value", "msg_ts").distinct()


def app_event_table(messages: DataFrame) -> DataFrame:
    """Typed app events (one row per JSON object) with rejected messages."""
    return structure_json(messages, POSITION, APP_EVENT_FIELDS)


def app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The good app-event records with their position columns."""
    table = app_event_table(topic_messages(spark, data_dir, "app-events"))
    return table.filter(~F.col("rejected")).drop("rejected", "raw")


def event_stream_columns(table: DataFrame) -> DataFrame:
    """The flat event columns kept by the streaming event table."""
    return table.select(
        *RECORD, "event_id", "type", "user_id", "at", "amount",
        F.col("ctx.ua").alias("ua"), F.col("ctx.ip").alias("ip"), F.col("ctx.path").alias("path"),
        F.when(~F.col("rejected"), F.coalesce(F.size("items"), F.lit(0))).cast("int").alias("item_count"),
        "rejected", "raw")


def app_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed event table over the whole topic, read as a batch."""
    return event_stream_columns(app_event_table(topic_messages(spark, data_dir, "app-events")))


def field_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep type, ctx.ip and amount (with their nesting) of each event."""
    picked = fields.pick(app_events(spark, data_dir), ["type", "ctx.ip", "amount"], keep=RECORD)
    return picked.select(*RECORD, "type", "ctx", "amount")


def field_discard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop ctx.ua, items and ctx.referrer (absent, which is fine)."""
    return fields.discard(app_events(spark, data_dir), ["ctx.ua", "items", "ctx.referrer"])


def field_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move ctx.ip to a top-level client_ip and type to event_type."""
    out = fields.rename(app_events(spark, data_dir), "ctx.ip", "client_ip")
    out = fields.rename(out, "type", "event_type")
    return out.select(*RECORD, "event_id", "event_type", "user_id", "client_ip", "ctx")


EVENT_TARGET = [
    {"name": "event_id", "type": "long", "required": True, "default": 0},
    {"name": "type", "type": "string", "required": True, "default": "unknown"},
    {"name": "user", "type": "long", "alias": "user_id"},
    {"name": "at", "type": "date"},
    {"name": "amount", "type": "float"},
]


def conform_events(events: DataFrame, now: str) -> DataFrame:
    """Events in the target schema. ``record_id_error`` reports a position that has no
    record id; the row stays."""
    fitted = fields.conform(events, EVENT_TARGET, id_cols=RECORD, send_time=now)
    return fitted.select(*RECORD, *[field["name"] for field in EVENT_TARGET], "record_id", "send_time", "record_id_error")


def schema_conform(spark: SparkSession, data_dir: str, now: str = "2026-03-09T00:00:00Z") -> DataFrame:
    """Fit events to the target schema: event_id long required (0), type
    string required ('unknown'), user from user_id, at date, amount float; add
    a stable 64-bit record id and the send time."""
    return conform_events(app_events(spark, data_dir), now).drop("record_id_error")


def schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field paths and JSON types found in the app events, with how many
    records carry each."""
    msgs = topic_messages(spark, data_dir, "app-events")
    return discover_schema(msgs, "value")


AUDIT_SCHEMA = "actor string, action string, object struct<kind string, name string>, at string"


def json_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand audit-trail JSON text in place into flat columns; blank text is
    left alone and text that is not a JSON object is flagged."""
    msgs = topic_messages(spark, data_dir, "audit-trail")
    value, error = expand_json("value", AUDIT_SCHEMA)
    staged = msgs.select(*POSITION, value.alias("v"), error.alias("error"))
    return staged.select(*POSITION, F.col("v.actor").alias("actor"), F.col("v.action").alias("action"),
                         F.col("v.object.kind").alias("object_kind"), F.col("v.object.name").alias("object_name"),
                         F.col("v.at").alias("at"), "error")


def xml_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand partner-order XML into typed fields."""
    from ..operators.xml import expand_order_xml
    msgs = topic_messages(spark, data_dir, "partner-orders")
    return expand_order_xml(msgs, POSITION, "value")


def date_normalize(spark: SparkSession, data_dir: str, offset_hours: int = 0) -> DataFrame:
    """Normalise epoch-style integer ts in metric messages to RFC 3339."""
    msgs = topic_messages(spark, data_dir, "metrics-json")
    parsed = F.try_parse_json("value")
    msgs = msgs.filter(parsed.isNotNull() & F.ltrim("value").startswith("{"))
    raw = F.try_variant_get(F.try_parse_json("value"), "$.ts", "bigint")
    staged = msgs.select(*POSITION, raw.alias("ts_raw"))
    instant = F.timestamp_micros(epoch_to_micros(F.col("ts_raw")) + F.lit(offset_hours * 3_600_000_000))
    return staged.select(*POSITION, "ts_raw", instant.alias("ts_instant"),
                         F.date_format(instant, "yyyy-MM-dd'T'HH:mm:ssXXX").alias("ts_rfc3339"))


def kafka_raw_relay(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Relay raw gateway lines unchanged into hourly folders of text files."""
    msgs = topic_messages(spark, data_dir, "gateway-raw")
    rendered = msgs.select(*POSITION, F.date_format("msg_ts", "yyyy/MM/dd/HH").alias("folder"),
                           F.col("value").alias("line"))
    out_dir = out_dir or work_dir(spark, "kafka_raw_relay")
    return sinks.write_rendered(rendered, "line", out_dir, partition_by="folder")


JSON_EXPAND_SQL = r"""
WITH m AS (SELECT DISTINCT partition, "offset", value FROM kafka_messages WHERE topic = 'audit-trail'),
j AS (SELECT *, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS doc FROM m),
v AS (SELECT *, regexp_matches(value, '^\s*$') AS blank, coalesce(json_type(doc) = 'OBJECT', false) AS obj FROM j)
SELECT partition, "offset",
  CASE WHEN obj THEN doc->>'$.actor' END AS actor,
  CASE WHEN obj THEN doc->>'$.action' END AS action,
  CASE WHEN obj THEN doc->>'$.object.kind' END AS object_kind,
  CASE WHEN obj THEN doc->>'$.object.name' END AS object_name,
  CASE WHEN obj THEN doc->>'$.at' END AS at,
  CASE WHEN NOT blank AND NOT obj THEN 'invalid json' END AS error
FROM v
"""

DATE_NORMALIZE_SQL = r"""
WITH m AS (SELECT DISTINCT partition, "offset", value FROM kafka_messages WHERE topic = 'metrics-json'),
j AS (SELECT *, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS doc FROM m),
v AS (SELECT partition, "offset", try_cast(doc->'$.ts' AS BIGINT) AS ts_raw FROM j
      WHERE coalesce(json_type(doc) = 'OBJECT', false)),
u AS (SELECT *, CAST(abs(ts_raw) AS VARCHAR) AS d FROM v),
w AS (SELECT *, CAST(CASE WHEN length(d) >= 16 THEN left(d, 16) ELSE rpad(d, 16, '0') END AS BIGINT)
        * CASE WHEN ts_raw < 0 THEN -1 ELSE 1 END AS us FROM u)
SELECT partition, "offset", ts_raw, make_timestamp(us) AS ts_instant,
  strftime(make_timestamp(us), '%Y-%m-%dT%H:%M:%SZ') AS ts_rfc3339
FROM w
"""


_RECORD_ID_SQL = "CASE " + " ".join(
    f'WHEN partition BETWEEN 0 AND {(1 << p) - 1} AND "offset" BETWEEN 0 AND {(1 << o) - 1} AND elem BETWEEN 0 AND {(1 << e) - 1} '
    f'THEN CAST({least} + CAST(partition AS HUGEINT) * {1 << (o + e)} + CAST("offset" AS HUGEINT) * {1 << e} + elem AS BIGINT)'
    for least, (p, o, e) in fields.id_layouts()) + " END"

SCHEMA_CONFORM_SQL = f"""
WITH e AS ({APP_EVENT_ROWS_SQL})
SELECT partition, "offset", elem, coalesce(event_id, 0) AS event_id, coalesce(type, 'unknown') AS type,
  user_id AS user, "at", amount,
  {_RECORD_ID_SQL} AS record_id,
  TIMESTAMPTZ '2026-03-09 00:00:00+00' AS send_time
FROM e WHERE NOT rejected
"""


KAFKA_RAW_RELAY_SQL = """
SELECT DISTINCT partition, "offset", strftime(msg_ts AT TIME ZONE 'UTC', '%Y/%m/%d/%H') AS folder, value AS line
FROM kafka_messages WHERE topic = 'gateway-raw'
"""


# Records of the app events with the ctx object kept whole, for the field
# operators below.
_EVENT_RECORDS = r"""
m AS (SELECT DISTINCT topic, partition, "offset", value FROM kafka_messages WHERE topic = 'app-events'),
v AS (SELECT *, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j FROM m),
r AS (SELECT *, CASE WHEN j IS NULL THEN NULL WHEN json_type(j) = 'OBJECT' THEN [j]
      WHEN json_type(j) = 'ARRAY' AND json_array_length(j) > 0
           AND list_bool_and(list_transform(CAST(j AS JSON[]), lambda x: json_type(x) = 'OBJECT')) THEN CAST(j AS JSON[])
      END AS recs FROM v),
e AS (SELECT partition, "offset", CAST(u.i - 1 AS INT) AS elem, u.rec FROM r,
      LATERAL (SELECT unnest(recs) AS rec, generate_subscripts(recs, 1) AS i) u WHERE recs IS NOT NULL),
f AS (SELECT partition, "offset", elem, try_cast(rec->'$.event_id' AS BIGINT) AS event_id, rec->>'$.type' AS type,
        try_cast(rec->'$.user_id' AS BIGINT) AS user_id, try_cast(rec->>'$.at' AS TIMESTAMPTZ) AS ts_at,
        try_cast(rec->'$.amount' AS DOUBLE) AS amount, coalesce(json_type(rec->'$.ctx') = 'OBJECT', false) AS has_ctx,
        rec->>'$.ctx.ua' AS ua, rec->>'$.ctx.ip' AS ip, rec->>'$.ctx.path' AS path FROM e)
"""

FIELD_PICK_SQL = "WITH " + _EVENT_RECORDS + """
SELECT partition, "offset", elem, type, CASE WHEN has_ctx THEN struct_pack(ip := ip) END AS ctx, amount
FROM f WHERE type IS NOT NULL OR ip IS NOT NULL OR amount IS NOT NULL
"""

FIELD_DISCARD_SQL = "WITH " + _EVENT_RECORDS + """
SELECT partition, "offset", elem, event_id, type, user_id, ts_at AS "at", amount,
       CASE WHEN has_ctx THEN struct_pack(ip := ip, path := path) END AS ctx
FROM f
"""

FIELD_RENAME_SQL = "WITH " + _EVENT_RECORDS + """
SELECT partition, "offset", elem, event_id, type AS event_type, user_id, ip AS client_ip,
       CASE WHEN has_ctx THEN struct_pack(ua := ua, path := path) END AS ctx
FROM f
"""
