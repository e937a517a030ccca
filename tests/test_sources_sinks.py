"""Sources and sinks on small files and rows built here (made up for the
tests): line numbering across splits, date layouts, request batches, payload
rules and schema fitting."""

import datetime as dt
import gzip
import os
import tempfile

from pyspark.sql import functions as F

from stand_ins import to_folder
from timberline.operators import fields, sinks
from timberline.sources import files
from timberline.sources.logfiles import read_logs


def test_read_logs_numbers_lines_across_splits(spark):
    root = tempfile.mkdtemp(prefix="logs-")
    texts = {"a.log": "".join(f"line {i} {'x' * (i % 50)}\n" for i in range(1, 3001)),
             "b.log": "first\n\n  \nlast without newline",
             "skip.tmp": "never\n"}
    for name, text in texts.items():
        with open(os.path.join(root, name), "w") as fh:
            fh.write(text)
    prior = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_logs(spark, root, ignore_suffixes=(".tmp",)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", prior)
    mine = {(os.path.basename(r["source"]), r["seq"]): r["value"] for r in got}
    want = {}
    for name in ("a.log", "b.log"):
        for i, line in enumerate(texts[name].split("\n"), 1):
            if line.strip():
                want[(name, i)] = line
    assert mine == want


def test_http_batches_round_trip(spark):
    rows = [(f"h{i % 4}", i, f'{{"n":{i}}}') for i in range(23)]
    df = spark.createDataFrame(rows, "h string, s long, line string")
    batched = sinks.number_batches(df, ["h", "s"], 5, partitions=3)
    root = tempfile.mkdtemp(prefix="http-")
    result = sinks.write_http(batched, "file", transport=to_folder(root)).collect()
    assert sorted(r["batch_no"] for r in result) == list(range(5)) and all(r["status"] == 200 for r in result)
    ordered = sorted(rows)
    for name in sorted(os.listdir(root)):
        k = int(name.split("-")[1].split(".")[0])
        with open(os.path.join(root, name), "rb") as fh:
            body = gzip.decompress(fh.read()).decode()
        assert body.splitlines() == [r[2] for r in ordered[5 * k:5 * k + 5]]


def test_payload_rules():
    split = files._split_payload
    assert split(b'{"a":1}{"b":2}\n{"c"', False) == [('{"a":1}', False), ('{"b":2}', False), ('{"c"', True)]
    assert split(b"x\r\n\n  \ny", False) == [("x", False), ("y", False)]
    assert split(gzip.compress(b"one\ntwo"), True) == [("one", False), ("two", False)]
    assert split(b"\x1f\x8b broken", True) == [(None, True)]
    assert split(b"", False) == []
    assert split(b"ERR a\n at b\nERR c", False, r"^ERR") == [("ERR a\n at b", False), ("ERR c", False)]


def test_payloads_pass_in_small_batches(spark, monkeypatch):
    monkeypatch.setattr(files, "BATCH_BYTES", 100_000)
    columns = "payload_id long, received_at timestamp, sender string, channel string, path string, content_encoding string, body binary"
    bodies = [(None, b"x" * 999 + b"\n" + b"y" * 999)] * 300 + [("gzip", gzip.compress(b"line\n" * 3000)), ("gzip", b"broken")]
    rows = [(i, dt.datetime(2026, 3, 2), "10.0.0.1", "http" if i % 2 else "tcp", "/logs", code, body) for i, (code, body) in enumerate(bodies)]
    payloads = spark.createDataFrame(rows, columns).coalesce(1)
    records = files.split_payloads(payloads)

    def sizes(batches):
        import pyarrow as pa
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    assert max(r.bytes for r in payloads.mapInArrow(sizes, "bytes long").collect()) < 200_000
    batch = payloads.withColumn("source", F.lit("s")).toArrow().combine_chunks().to_batches()[0]
    pieces = list(files._record_batches([batch], "auto"))
    assert len(pieces) > 10 and max(piece.nbytes for piece in pieces) < 200_000
    found = {(r.payload_id, r.record_index): (r.source, r.record, r.rejected) for r in records.collect()}
    assert len(found) == sum(piece.num_rows for piece in pieces) == 3601
    assert found[1, 1] == ("/logs", "y" * 999, False) and found[300, 2999] == ("10.0.0.1", "line", False)
    assert found[301, 0] == ("/logs", None, True)
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")


def test_conform(spark):
    df = spark.createDataFrame([(None, "x", "7", 1, 2, 0), (5, None, "n/a", 1, 3, 0)],
                               "event_id long, type string, user_id string, partition int, offset long, elem int")
    out = fields.conform(df, [{"name": "event_id", "type": "long", "required": True, "default": 0},
                              {"name": "type", "type": "string", "required": True, "default": "unknown"},
                              {"name": "user", "type": "long", "alias": "user_id"}],
                         id_cols=["partition", "offset", "elem"], send_time="2026-03-09T00:00:00Z").collect()
    assert [(r["event_id"], r["type"], r["user"]) for r in out] == [(0, "x", 7), (5, "unknown", None)]
    assert out[0]["record_id"] != out[1]["record_id"]


def test_line_protocol_rendering(spark):
    df = spark.createDataFrame([("h 1", "c,0", dt.datetime(2024, 1, 2, 3, 4, 5), 0.5, 7, "x\"y"),
                                ("h", None, dt.datetime(2024, 1, 2, 3, 4, 5), None, None, None)],
                               "host string, cpu string, ts timestamp, u double, n long, s string")
    lines = [r[0] for r in df.select(sinks.line_protocol(df, "cpu", ["host", "cpu"], ["u", "n", "s"], "ts")).collect()]
    assert lines[0] == 'cpu,cpu=c\\,0,host=h\\ 1 n=7i,s="x\\"y",u=0.5 1704164645000000000'
    assert lines[1] is None
