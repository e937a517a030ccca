"""Operators on small rows built here. All rows are made up for these tests,
including the deliberately broken lines."""

import datetime as dt
import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from timberline.operators import fields, keyvalue, sinks
from timberline.operators.access import compile_log_format, structure_nginx
from timberline.operators.json_records import structure_json
from timberline.operators.multiline import assemble
from timberline.operators.series import neighbours, running_count

K = ["source", "seq"]


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "source string, seq long, value string")


# ---------------------------------------------------------------- multiline

def brute_records(rows, head):
    import re
    out = {}
    for src in sorted({r[0] for r in rows}):
        recs = []
        for _, seq, v in sorted([r for r in rows if r[0] == src], key=lambda r: r[1]):
            if re.search(head, v) or not recs:
                recs.append([seq, [v]])
            else:
                recs[-1][1].append(v)
        for seq, vs in recs:
            out[(src, seq)] = vs
    return out


def test_assemble_matches_brute_force_across_blocks(spark):
    rows = [("a", 1, "x0"), ("a", 2, "ERR a"), ("a", 3, "at x"), ("a", 4, "at y"), ("a", 9, "at z"),
            ("a", 10, "ERR b"), ("a", 17, "tail"), ("b", 5, "ERR c"), ("b", 100, "at q"), ("b", 101, "ERR d")]
    df = lines_df(spark, rows)
    for block in (1, 2, 3, 1 << 16):
        got = assemble(df, F.col("value").rlike("^ERR"), keys=("source",), block_size=block).collect()
        mine = {(r["source"], r["seq"]): list(r["lines"]) for r in got}
        assert mine == brute_records(rows, "^ERR"), block
    heads = {(r["source"], r["seq"]): r["head"] for r in assemble(df, F.col("value").rlike("^ERR"),
                                                                   keys=("source",)).collect()}
    assert heads[("a", 1)] is False and heads[("a", 2)] is True


def test_assemble_caps_lines(spark):
    rows = [("a", i, "ERR" if i == 1 else f"l{i}") for i in range(1, 8)]
    got = assemble(lines_df(spark, rows), F.col("value").rlike("^ERR"), keys=("source",), max_lines=3,
                   block_size=2).orderBy("seq").collect()
    assert [r["line_count"] for r in got] == [3, 3, 1]
    assert [r["seq"] for r in got] == [1, 4, 7]


def test_neighbours_and_running_count_match_windows(spark):
    rows = [("s", t, float(t * t % 7), t % 3 == 0) for t in [1, 2, 3, 5, 8, 13, 21, 34, 55]] + \
           [("u", t, float(t), t % 2 == 0) for t in [4, 6, 7]]
    df = spark.createDataFrame(rows, "k string, t long, v double, f boolean")
    block = F.floor(F.col("t") / 10)
    got = neighbours(df, ["k"], "t", ["v"], block, prev=True, nxt=True)
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", F.lag("v").over(w).alias("prev_v"), F.lead("v").over(w).alias("next_v"))
    assert sorted(got.select("k", "t", "prev_v", "next_v").collect()) == sorted(want.collect())
    counted = running_count(df, ["k"], "t", "f", block, "n")
    want = df.select("k", "t", F.sum(F.col("f").cast("long")).over(
        w.rowsBetween(Window.unboundedPreceding, 0)).alias("n"))
    assert sorted(counted.select("k", "t", "n").collect()) == sorted(want.collect())


# ---------------------------------------------------------------- structuring

def test_nginx_format_and_dashes(spark):
    pattern, names = compile_log_format('$remote_addr - $remote_user [$time_local] "$request" $status '
                                        '$body_bytes_sent "$http_referer" "$http_user_agent" $request_time')
    assert names[0] == "remote_addr" and names[-1] == "request_time"
    rows = [("f", 1, '10.1.2.3 - - [02/Jan/2024:03:04:05 +0100] "GET /a?b=1 HTTP/1.1" 200 - "-" "ua x" -'),
            ("f", 2, '10.1.2.3 - - [02/Jan/2024:03:04:05 +0100] "GET /cut')]
    out = {r["seq"]: r for r in structure_nginx(lines_df(spark, rows), K).collect()}
    assert out[1]["time_local"] == dt.datetime(2024, 1, 2, 2, 4, 5)
    assert out[1]["body_bytes_sent"] == 0 and out[1]["request_time"] == 0.0
    assert out[1]["remote_user"] == "-" and not out[1]["rejected"]
    assert out[2]["rejected"] and out[2]["raw"].endswith("/cut") and out[2]["status"] is None


def test_json_records(spark):
    rows = [("f", 1, '{"a":4,"b":[0.5,1.5],"id":1704164645123456789,"lat":"n/a"}'),
            ("f", 2, '[{"a":1},{"a":2}]'), ("f", 3, '{"a": 1'), ("f", 4, "null")]
    spec = {"a": ("$.a", "bigint"), "id": ("$.id", "bigint"), "b": ("$.b", "array<double>"),
            "lat": ("$.lat", "double")}
    out = {(r["seq"], r["elem"]): r for r in structure_json(lines_df(spark, rows), K, spec).collect()}
    assert out[(1, 0)]["id"] == 1704164645123456789 and out[(1, 0)]["b"] == [0.5, 1.5]
    assert out[(1, 0)]["lat"] is None and not out[(1, 0)]["rejected"]
    assert out[(2, 1)]["a"] == 2
    assert out[(3, 0)]["rejected"] and out[(4, 0)]["rejected"]


def test_logfmt_typing(spark):
    df = spark.createDataFrame([('lvl=warn msg="slow call" took=2.5 ok=true none= n=1 lvl=error',)], "v string")
    kv = df.select(keyvalue.pairs("v").alias("kv"))
    row = kv.select(*[keyvalue.typed(keyvalue.last_value(F.col("kv"), k), t).alias(k) for k, t in
                      [("lvl", "string"), ("msg", "string"), ("took", "double"), ("ok", "boolean"),
                       ("none", "string"), ("n", "double")]]).first()
    assert row["lvl"] == "error" and row["msg"] == "slow call" and row["took"] == 2.5
    assert row["ok"] is True and row["none"] is None and row["n"] == 1.0


# ---------------------------------------------------------------- fields

def test_sanitize_route_label(spark):
    assert [fields.sanitize_name(n) for n in ["req-id/v1.2", "_tmp", "404"]] == ["req_id_v1_2", "tmp", "K404"]
    df = spark.createDataFrame([("x",), ("y",), ("z",), (None,)], "kind string")
    routed = fields.route(df, "kind", [("x", "1"), ("y", "0")], "2").collect()
    assert [r["output"] for r in routed] == ["1", "0", "2", "2"]
    lab = fields.label(spark.createDataFrame([(None,), ("a",)], "level string"), "level", "info").collect()
    assert lab[0]["level"] == "info" and lab[0]["label_error"] is None
    assert lab[1]["level"] == "a" and lab[1]["label_error"] == "the key level already exists"


def test_pick_discard_rename_nested(spark):
    df = spark.createDataFrame([((("p", "q")), "c"), ((None, None), None), (None, None)],
                               "outer struct<a string, b string>, c string")
    picked = fields.pick(df, ["outer.a", "missing.path"]).collect()
    assert len(picked) == 1 and picked[0]["outer"]["a"] == "p" and "b" not in picked[0]["outer"].asDict()
    dropped = fields.discard(df, ["outer.b", "nope"]).schema
    assert [f.name for f in dropped["outer"].dataType.fields] == ["a"]
    moved = fields.rename(df, "outer.a", "top").collect()
    assert moved[0]["top"] == "p" and "a" not in moved[0]["outer"].asDict()


# ---------------------------------------------------------------- strings and values


# ---------------------------------------------------------------- lookups


# ---------------------------------------------------------------- sinks

def test_plain_numbers_and_csv(spark):
    vals = [0.1, 2.0, 1e10, 1.2345678901234567e-7, -3.5e21, 123.456, 5e-324]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    texts = [r[0] for r in df.select(sinks.plain_number(F.col("x"))).collect()]
    assert all("E" not in t and "e" not in t for t in texts)
    assert [float(t) for t in texts] == vals
    assert texts[1] == "2" and texts[2] == "10000000000"
    rows = spark.createDataFrame([("a,b", 1, ['x', 'y']), ('q"t', None, None)], "s string, n long, t array<string>")
    lines = [r[0] for r in rows.select(sinks.csv_line(rows, ["s", "n", "t"])).collect()]
    assert lines == ['"a,b",1,"[""x"",""y""]"', '"q""t",,']


def test_sanitized_names_stay_apart(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "`a-b` int, a_b int, `a b` int, `A.B` int")
    assert fields.sanitize_keys(df).columns == ["a_b", "a_b_2", "a_b_3", "A_B_4"]


def test_quoted_value_keeps_its_line_break(spark):
    df = spark.createDataFrame([('note="first\nsecond" region=eu note2="a \\"b\\"" e=""',)], "t string")
    found = df.select(keyvalue.pairs("t")).first()[0]
    assert [tuple(p) for p in found] == [("note", "first\nsecond"), ("region", "eu"), ("note2", 'a "b"')]


def test_files_get_exact_names(spark, tmp_path):
    from timberline.operators.named_files import part_name, write_named
    out = str(tmp_path / "out")
    df = spark.createDataFrame([("logs/00.jsonl", "a"), ("logs/00.jsonl", "b"), ("logs/01.jsonl", "c"), ("x y=1%", "d")],
                               "name string, text string").repartition(3)
    for _ in range(2):
        write_named(df, F.col("name"), F.col("text"), out)
    names = {str(p.relative_to(out)): p.read_text() for p in (tmp_path / "out").rglob("*") if p.is_file() and p.suffix != ".crc"}
    assert set(names) == {"logs/00.jsonl", "logs/00.part2.jsonl", "logs/01.jsonl", "logs/01.part2.jsonl", "x y=1%", "x y=1%.part2"}
    assert sorted(names["logs/00.jsonl"].split()) == ["a", "b"]
    assert part_name("a/b", 2) == "a/b.part2" and part_name("a.b/.c", 3) == "a.b/c.part3"


def test_json_of_fields_drops_nulls(spark):
    df = spark.createDataFrame([(1, None, "x")], "a long, b string, c string")
    line = df.select(sinks.json_of_fields(df).alias("j")).first()["j"]
    assert json.loads(line) == {"a": 1, "c": "x"}


def test_batch_numbers_follow_key_order(spark):
    rows = [(f"h{i % 3}", i) for i in range(57)]
    df = spark.createDataFrame(rows, "h string, s long")
    got = sinks.number_batches(df, ["h", "s"], 10, partitions=4).collect()
    ordered = sorted(rows)
    want = {r: i // 10 for i, r in enumerate(ordered)}
    assert {(r["h"], r["s"]): r["batch_no"] for r in got} == want
