"""Long records and values, exact line ends, cursors and routes, on lines that the
tests make up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from timberline.operators.fields import route
from timberline.operators.json_records import record_variants
from timberline.operators.keyvalue import pairs
from timberline.operators.multiline import assemble
from timberline.plans.text_logs import RFC5424
from timberline.session import prepare
from timberline.sources.files import file_lines
from timberline.sources.incremental import read_key_ranges, read_time_slices, rows_after


def test_a_record_may_have_any_number_of_lines(spark):
    lines = spark.range(1, 100_003).select(F.lit("h").alias("host"), F.lit("f").alias("source"), F.col("id").alias("seq"),
                                           F.when(F.col("id") == 1, "HEAD").otherwise("more").alias("value"))
    found = assemble(lines, F.col("value") == "HEAD").select("line_count", "head").collect()
    assert [tuple(r) for r in found] == [(100_002, True)]


def test_long_quoted_values_parse(spark):
    long = "a b\\\" " * 40_000
    found = spark.createDataFrame([(f'k="{long}" n=1',)], "t string").select(pairs("t").alias("p")).first()["p"]
    assert [p["k"] for p in found] == ["k", "n"] and len(found[0]["v"]) == 5 * 40_000
    line = f'<14>1 2026-03-02T00:00:00Z h a 1 m [x@1 k="{long}"][y@1] text'
    row = spark.createDataFrame([(line,)], "t string").select(F.regexp_extract("t", RFC5424, 8)).first()
    assert row[0] == "text"


def test_only_the_return_before_a_newline_goes(spark):
    files = spark.createDataFrame([("f", "abc\r\r\nd\r\n\nlast\r")], "path string, text string")
    found = file_lines(files, F.col("text"), ["path"]).orderBy("line_no").collect()
    assert [(r.line_no, r.value) for r in found] == [(1, "abc\r"), (2, "d"), (4, "last\r")]


def test_repeated_json_keys_keep_the_record(spark):
    prepare(spark)
    rows = spark.createDataFrame([('{"a":1,"a":2}',)], "v string").select(record_variants("v")[0].alias("r"))
    assert rows.select(F.try_variant_get(F.col("r")[0], "$.a", "int")).first()[0] == 2


def test_cursor_reads_stop_at_the_saved_key(spark):
    source = spark.range(1, 8).withColumnRenamed("id", "k")
    rows, cursor = read_key_ranges(source, "k", 2, 100)
    assert cursor == 7 and "<= 7" in rows._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r.k for r in rows.collect()) == [3, 4, 5, 6, 7]


def test_times_are_utc_wherever_the_driver_runs(spark, monkeypatch):
    import time
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        start = dt.datetime(2026, 3, 2)
        source = spark.range(4).select(F.timestamp_seconds(F.lit(1772409600) + F.col("id") * 3600).alias("at"))
        found = read_time_slices(source, "at", start, start + dt.timedelta(hours=2), dt.timedelta(hours=1))
        assert found.count() == 2 and rows_after(source, "at", start, inclusive=False).count() == 3
    finally:
        monkeypatch.undo()
        time.tzset()


def test_prefix_routes(spark):
    rows = spark.createDataFrame([(405,), (500,), (451,)], "status int")
    found = {r.status: r.output for r in route(rows, "status", [["5", "server"]], "client", match="prefix").collect()}
    assert found == {405: "client", 500: "server", 451: "client"}
