"""One event table of everything that socket and HTTP listeners received."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import regex_groups
from ..operators.access import structure_nginx
from ..operators.grok import compile_grok, read_patterns
from ..operators.quarantine import store_table
from ..session import prepare
from ..sources.files import split_payloads
from ..sources.tables import read_table
from .text_logs import JAVA_START, RECORD_FORMATS, SYSLOG_START, syslog_fields

KEYS = ["payload_id", "record_index", "received_at"]


def payload_records(payloads: DataFrame, rule: str = "auto") -> DataFrame:
    """The records of every payload: ``lines``, whether the first one is a ``head``, and whether it
    is a ``json`` value or ``broken``.

    Of a text body each line is a record. But if it has a line that starts a Java or syslog
    message, such lines start records and the others join them.
    """
    pieces = split_payloads(payloads, rule).withColumn("head", F.col("record").rlike(f"{JAVA_START}|{SYSLOG_START}"))
    payload = Window.partitionBy("payload_id")
    so_far = payload.orderBy("record_index").rowsBetween(Window.unboundedPreceding, 0)
    json = F.first("record").over(so_far).rlike(r"^\s*\{")
    joins = F.max("head").over(payload) & ~json if rule == "auto" else F.lit(False)
    pieces = pieces.withColumns({"json": json, "number": F.when(joins, F.count_if("head").over(so_far)).otherwise(F.col("record_index"))})
    parts = F.array_sort(F.collect_list(F.struct("record_index", "record", "head")))
    records = pieces.groupBy("payload_id", "received_at", "number").agg(
        parts.alias("parts"), F.first("json").alias("json"), F.first("rejected").alias("broken"))
    return records.select(
        "payload_id", (F.row_number().over(payload.orderBy("number")) - 1).cast("int").alias("record_index"), "received_at",
        F.coalesce("json", F.lit(False)).alias("json"), "broken", F.col("parts")[0]["head"].alias("head"),
        F.flatten(F.transform("parts", lambda part: F.split(part["record"], "\n", -1))).alias("lines")).withColumn(
        "line_count", F.size("lines"))


def event_table(records: DataFrame, patterns: dict[str, str] | None = None) -> DataFrame:
    """Each record read by the first format that fits it; one that fits none is rejected."""
    columns = [*records.columns, "text"]
    text = F.when(F.col("lines")[0].isNotNull(), F.array_join("lines", "\n"))
    rows = structure_nginx(records.withColumn("text", text), columns, value_col="text").withColumn("access", ~F.col("rejected"))
    value = F.when(F.col("json") & ~F.col("broken"), F.try_parse_json("text"))
    rows = rows.select(*columns, "access", "time_local", "request", value.alias("value"))

    syslog, fields = syslog_fields("received_at")
    none = F.lit(None).cast("string")
    formats = {
        "json": (F.col("value").isNotNull(), {"event_time": none.cast("timestamp"), "level": F.try_variant_get("value", "$.lvl", "string"),
                                              "message": F.try_variant_get("value", "$.msg", "string")}),
        "java": RECORD_FORMATS["java"].event(),
        "syslog": (syslog, {"event_time": fields["timestamp"], "level": fields["severity"].cast("string"), "message": fields["message"]}),
        "access": (F.col("access"), {"event_time": F.col("time_local"), "level": none, "message": F.col("request")}),
    }
    for name in patterns or {}:
        regex, captured = compile_grok(f"%{{{name}}}", patterns)
        places = {field: i for i, (field, _) in enumerate(captured)}
        if places.keys() & {"time", "level", "message"}:
            groups = regex_groups("text", f"(?s)^.*?(?:{regex}).*$", len(captured))
            found = {field: groups[places[field]] if field in places else none for field in ("time", "level", "message")}
            formats[name] = (F.col("text").rlike(regex), {"event_time": found["time"].try_cast("timestamp"),
                                                          "level": found["level"], "message": found["message"]})

    def of_first(field: str) -> Column:
        found = F.when(F.lit(False), none.cast("timestamp") if field == "event_time" else none)
        for name, (fits, values) in formats.items():
            found = found.when((F.col("json") == (name == "json")) & fits, F.lit(name) if field == "format" else values[field])
        return found

    found = rows.withColumn("format", of_first("format"))
    event = [of_first(field).alias(field) for field in ("event_time", "level", "message")]
    return found.select(*KEYS, "format", *event, F.col("format").isNull().alias("rejected"),
                        F.when(F.col("format").isNull(), F.col("text")).alias("raw"))


def listener_event_table(spark: SparkSession, data_dir: str, pattern_file: str | None = None, rule: str = "auto",
                         out_dir: str | None = None) -> DataFrame:
    """JSON, syslog, Java and access-log records of all payloads as events, and a quarantine of the rest.

    ``pattern_file`` adds formats of the user's own: grok patterns (``read_patterns``) whose
    fields are called ``time``, ``level`` and ``message``. ``rule`` 'octets' reads framed syslog streams.
    """
    records = payload_records(read_table(prepare(spark), data_dir, "net_payloads"), rule)
    return store_table(event_table(records, read_patterns(spark, pattern_file) if pattern_file else {}), "listener-events", out_dir)
