"""A delivery stream that counts what each of its stages handles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.accumulate import accumulate, applied_batches, read_totals, unseen
from ..operators.enrich import enrich_ip
from ..plans.events import app_event_table, event_stream_columns
from .jobs import start_batches, write_batch

COUNTS = "stage string, success long, errors long, bytes long"


def deliver_counted(messages: DataFrame, ranges: DataFrame, out: str, store: str, batch_id: int) -> None:
    """Parse, locate and route one batch of app events into ``out``, and add its counts to ``store``.

    The counts are taken while the rows pass by on their way to the outputs, so nothing is
    read twice. They are stored after the outputs are written. A batch that failed before that is
    written and counted anew, and one that was counted is left alone.
    """
    spark = messages.sparkSession
    log = applied_batches(spark, store)
    if log is not None and not log.filter(F.col("batch_id") == batch_id).isEmpty():
        return
    reader, parser, transform, sender = (Observation() for _ in range(4))
    count = F.count_if
    fresh = unseen(messages, store).persist()
    events = event_stream_columns(app_event_table(fresh.observe(
        reader, F.count(F.lit(1)).alias("success"), F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).alias("bytes"))))
    events = events.observe(parser, count(~F.col("rejected") & (F.col("elem") == 0)).alias("success"), count("rejected").alias("errors"))
    located = enrich_ip(events, "ip", ranges, error_col="ip_error").observe(
        transform, count(~F.col("rejected") & F.col("ip_error").isNull()).alias("success"),
        count(~F.col("rejected") & F.col("ip_error").isNotNull()).alias("errors"))
    output = F.when(F.col("rejected"), "quarantine").when(F.col("type") == "purchase", "sales").otherwise("archive")
    routed = located.withColumn("output", output).observe(
        sender, count(F.col("output") == "sales").alias("sales"), count(F.col("output") == "archive").alias("archive"))
    write_batch(routed, out, batch_id, "output")
    read, parsed, found, sent = (stage.get for stage in (reader, parser, transform, sender))
    rows = [("reader", read["success"], 0, read["bytes"]), ("parser", parsed["success"], parsed["errors"], None),
            ("transform:IP", found["success"], found["errors"], None),
            ("sender:sales", sent["sales"], 0, None), ("sender:archive", sent["archive"], 0, None)]
    accumulate(spark.createDataFrame(rows, COUNTS), ["stage"], {name: name for name in ("success", "errors", "bytes")}, store, batch_id,
               count_col=None, messages=fresh)
    fresh.unpersist()


def counted_stream(messages: DataFrame, ranges: DataFrame, out: str, store: str, checkpoint: str, trigger: dict | None = None):
    """Deliver app events to the outputs 'sales' and 'archive' and to a quarantine, counting every stage.

    Messages of a partition must come in the order of their offsets, as from a broker.
    """
    chosen = messages.filter(F.col("topic") == "app-events")
    return start_batches(chosen, lambda batch, batch_id: deliver_counted(batch, ranges, out, store, batch_id), checkpoint, trigger)


def stage_counts(spark: SparkSession, store: str) -> DataFrame:
    """Counts of each stage since the job's first start, at any time while it runs."""
    totals = read_totals(spark, store, COUNTS)
    bytes_read = F.when(F.col("stage") == "reader", F.col("bytes"))
    return totals.select("stage", *[F.col(name).cast("long").alias(name) for name in ("success", "errors")], bytes_read.cast("long").alias("bytes"))
