"""Jobs that deliver app events by config alone: to several outputs, and to a store of the user's own."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import is_blank
from ..operators.quarantine import store_table
from ..operators.xml_fields import xml_fields
from ..session import work_dir
from .events import POSITION, RECORD, topic_messages
from .pipeline import Pipeline

OUTPUTS = ("sales", "alerts", "archive", "quarantine")


def event_routing_spec(reader: dict, ranges: str, out_dir: str) -> dict:
    """Purchases to a sales database as SQL, errors to an alert endpoint as text, the rest to a CSV archive."""
    def output(name: str, **spec) -> dict:
        return {"output": name, "name": name, "path": f"{out_dir}/{name}", "keys": RECORD, **spec}

    return {
        "reader": reader,
        "parser": {"type": "app_events"},
        "transforms": [
            {"type": "label", "key": "env", "value": "prod"},
            {"type": "ip", "key": "ip", "ranges": ranges},
            {"type": "rename", "key": "Country", "new": "country"},
            {"type": "default", "key": "amount", "value": 0.0},
        ],
        "router": {"key": "type", "routes": [["purchase", "sales"], ["error", "alerts"]], "default": "archive"},
        "senders": [
            output("sales", type="sql", table="sales", fields=["event_id", "user_id", "amount", "country"]),
            output("alerts", type="template", template="error {{event_id}} at {{path}}"),
            output("archive", type="csv", fields=["event_id", "type", "user_id", "env"]),
        ],
        "quarantine": output("quarantine", type="template", template="{{raw}}"),
    }


def delivered(spark: SparkSession, out_dir: str) -> DataFrame:
    """What each output of ``event_routing_spec`` received, redelivered messages once."""
    parts = [spark.read.option("recursiveFileLookup", "true").parquet(f"{out_dir}/{name}").select(*RECORD, F.lit(name).alias("output"), "payload")
             for name in OUTPUTS]
    return reduce(DataFrame.unionAll, parts).dropDuplicates(RECORD)


def declared_event_routing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deliver app events to a sales database, an alert endpoint and an archive, as declared in a config."""
    out_dir = out_dir or work_dir(spark, "event-routing")
    reader = {"type": "table", "dir": data_dir, "table": "kafka_messages", "topic": "app-events", "dedup": ["partition", "offset"]}
    Pipeline.from_dict(event_routing_spec(reader, f"{data_dir}/ip_ranges.parquet", out_dir)).run(spark)
    return delivered(spark, out_dir)


def deliver_to_store(spark: SparkSession, data_dir: str, store: str, **options: str) -> DataFrame:
    """Write the good app events to a registered store (``register_store``) in a declared job, and read them back."""
    Pipeline.from_dict({
        "reader": {"type": "table", "dir": data_dir, "table": "kafka_messages", "topic": "app-events", "dedup": ["partition", "offset"]},
        "parser": {"type": "app_events", "drop_rejected": True},
        "senders": [{"type": store, "options": options}],
    }).run(spark)
    return Pipeline.from_dict({"reader": {"type": store, "options": options}}).parsed(spark)


def partner_document_fields(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every value in the partners' XML documents, whatever their structure, and a quarantine of broken ones."""
    messages = topic_messages(spark, data_dir, "partner-orders").filter(~is_blank("value"))
    return store_table(xml_fields(messages, POSITION, "value"), "partner-fields", out_dir)
