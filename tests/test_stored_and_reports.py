"""Written tables, declared jobs as streams, totals and reports. The lines, orders,
walks and statements here are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from timberline.operators import sinks
from timberline.operators.fields import stable_record_id
from timberline.plans import  events


def test_failed_requests_are_reported(spark, tmp_path):
    rows = sinks.number_batches(spark.range(5).withColumn("line", F.lit("{}")), ["id"], 2)
    with pytest.raises(RuntimeError, match="1 requests failed"):
        sinks.send_all(rows, "none", str(tmp_path / "report"), transport=lambda url, n, body, headers: 403 if n == 1 else 200)


def test_record_ids_follow_one_rule(spark):
    ids = spark.createDataFrame([(1, 2, 3), (None, 2, 3)], "p int, o long, e int").select(stable_record_id("p", "o", "e"))
    assert [r[0] for r in ids.collect()] == [(1 << 52) + (2 << 12) + 3, None]


def test_every_position_keeps_its_row_and_an_own_id(spark):
    held = [(1, 2, 3), (1, 2, 4095), (1, 2, 4096), (1, 2, 5000), (2048, 2, 3), (65535, 1 << 32, 0), (60, 1 << 36, 9000),
            (2047, (1 << 40) - 1, 4095), (2047, (1 << 32) - 1, (1 << 18) - 1), (0, 0, 1 << 25), (0, 0, 0), (0, 0, 1 << 18)]
    rows = spark.createDataFrame([*held, (1 << 20, 1 << 50, 7), (-1, 0, 0)], "partition int, offset long, elem int")
    rows = rows.selectExpr("*", "1L event_id", "'a' type", "2L user_id", "timestamp '2026-01-01' at", "1.5D amount")
    found = {(r.partition, r.offset, r.elem): r for r in events.conform_events(rows, "2026-03-09T00:00:00Z").collect()}
    assert len(found) == len(held) + 2
    assert len({found[k].record_id for k in held} - {None}) == len(held)
    assert not any(found[k].record_id_error for k in held)
    lost = found[1 << 20, 1 << 50, 7]
    assert (lost.record_id, lost.record_id_error) == (None, f"no record id for position {1 << 20}/{1 << 50}/7")
    assert found[-1, 0, 0].record_id is None and found[-1, 0, 0].record_id_error
