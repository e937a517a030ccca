"""Jobs without a SQL statement of their result, checked against brute-force
Python versions over the collected input, round trips and laws."""

import json
import os
import re
import tempfile

from pyspark.sql import functions as F

from stand_ins import needs_latency
from timberline.plans import access, app_logs, events, runners, text_logs
from timberline.sources.tables import read_table


def test_dead_letters_are_exactly_the_rows_without_latency(spark, sf_dir):
    out = {tuple(r[:4]): r["outcome"] for r in app_logs.dead_letter_delivery(spark, sf_dir, needs_latency()).collect()}
    good = app_logs.good_json_rows(spark, sf_dir).select("host", "source", "seq", "elem", "latency_ms").collect()
    assert len(out) == len(good)
    for r in good:
        want = "dead_letter" if r["latency_ms"] is None else "delivered"
        assert out[tuple(r[:4])] == want


def test_json_exports_round_trip(spark, sf_dir):
    table = {tuple(r[:4]): r.asDict() for r in app_logs.json_log_table(spark, sf_dir).collect()}
    files = app_logs.time_partitioned_files(spark, sf_dir).collect()
    assert len(files) == len(table)
    for r in files:
        rec = table[(r["host"], r["source"], r["seq"], r["elem"])]
        doc = json.loads(r["line"])
        assert {k for k, v in rec.items() if v is not None} == set(doc)
        t = rec["time"]
        want = f"logs/{t:%Y/%m/%d/%H}.jsonl" if t is not None else "logs/2026/03/09/00.jsonl"
        assert r["file"] == want
    msgs = app_logs.kafka_publish(spark, sf_dir).collect()
    for r in msgs:
        rec = table[(r["host"], r["source"], r["seq"], r["elem"])]
        doc = json.loads(r["value"])
        assert doc["seq"] == rec["seq"] and doc.get("msg") == rec["msg"] and doc.get("trace_id") == rec["trace_id"]
        assert r["topic"] == (rec["level"] if rec["level"] else "logs-default")


def test_oversize_pieces_rebuild_messages(spark, sf_dir):
    messages = {tuple(r[:3]): r["message"] for r in text_logs.java_multiline_ingest(spark, sf_dir)
                .filter(~F.col("rejected")).select("host", "source", "seq", "message").collect()}
    pieces = {}
    for r in text_logs.oversize_chunking(spark, sf_dir, max_size=256).collect():
        pieces.setdefault(tuple(r[:3]), []).append((r["piece_index"], r["pieces"], r["piece"]))
    assert set(pieces) == set(messages)
    for key, ps in pieces.items():
        ps.sort()
        assert [p[0] for p in ps] == list(range(len(ps))) and all(p[1] == len(ps) for p in ps)
        assert "".join(p[2] for p in ps) == messages[key]
        assert all(len(p[2].encode("utf-8")) <= 256 for p in ps)


def test_csv_files_stay_under_the_bound(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="csv-")
    rows = app_logs.csv_export(spark, sf_dir, out_dir=out, max_bytes=4096).count()
    sizes = [os.path.getsize(os.path.join(out, f)) for f in os.listdir(out) if f.startswith("part-")]
    assert len(sizes) > 1 and max(sizes) <= 4096
    lines = spark.read.text(out).count()
    assert lines == rows


def _error_key(e):
    if "ErrorMessage=" in e:
        return "code:" + re.search(r"ErrorMessage=([^:]*)", e).group(1).lower()
    return "text:" + e.lower()


def test_error_history_matches_brute_force(spark, sf_dir):
    rows = read_table(spark, sf_dir, "runner_status").filter(F.col("last_error").isNotNull()) \
        .select("agent", "runner", "stage", "ts", "last_error").distinct().collect()
    series = {}
    for r in rows:
        series.setdefault((r["agent"], r["runner"], r["stage"]), []).append((r["ts"], r["last_error"]))
    want = {}
    for key, items in series.items():
        entries = []
        for ts, err in sorted(items):
            if entries:
                prev = entries[-1]["prev"]
                same = err.lower() == prev.lower() or (
                    "ErrorMessage=" in err and "ErrorMessage=" in prev and _error_key(err) == _error_key(prev))
                if same:
                    entries[-1].update(count=entries[-1]["count"] + 1, last=ts, prev=err)
                    continue
            entries.append({"error": err, "count": 1, "last": ts, "prev": err})
        for rank, e in enumerate(reversed(entries[-100:]), 1):
            want[key + (rank,)] = (e["error"], e["count"], e["last"])
    got = {tuple(r[:4]): (r["error"], r["count"], r["last_ts"])
           for r in runners.runner_error_history(spark, sf_dir).collect()}
    assert got == want


def _walk(v, path, out):
    if isinstance(v, dict):
        for k, x in v.items():
            p = k if not path else f"{path}.{k}"
            out.add((p, _kind(x)))
            _walk(x, p, out)
    elif isinstance(v, list):
        for x in v:
            out.add((path + "[]", _kind(x)))
            _walk(x, path + "[]", out)


def _kind(x):
    if isinstance(x, bool):
        return "boolean"
    if isinstance(x, int):
        return "integer"
    if isinstance(x, float):
        return "float"
    return {dict: "object", list: "array", str: "string", type(None): "null"}[type(x)]


def test_schema_discovery_matches_brute_force(spark, sf_dir):
    msgs = events.topic_messages(spark, sf_dir, "app-events").select("value").collect()
    counts = {}
    for m in msgs:
        try:
            doc = json.loads(m["value"])
        except ValueError:
            continue
        recs = [doc] if isinstance(doc, dict) else doc if (
            isinstance(doc, list) and doc and all(isinstance(x, dict) for x in doc)) else []
        for rec in recs:
            seen = set()
            _walk(rec, "", seen)
            for pt in seen:
                counts[pt] = counts.get(pt, 0) + 1
    got = {(r["path"], r["type"]): r["records"] for r in events.schema_discovery(spark, sf_dir).collect()}
    assert got == counts


def test_user_agents_match_brute_force(spark, sf_dir):
    rules = sorted(read_table(spark, sf_dir, "agent_rules").collect(), key=lambda r: (r["kind"], r["priority"]))
    table = access.user_agent_enrich(spark, sf_dir).collect()

    def parse(ua, kind):
        for r in rules:
            if r["kind"] != kind:
                continue
            m = re.search(r["regex"], ua)
            if not m:
                continue
            out = []
            for i, key in enumerate(["family_replacement", "v1_replacement", "v2_replacement", "v3_replacement"]):
                tpl = r[key]
                if tpl is None:
                    v = m.group(i + 1) if i + 1 <= m.re.groups else None
                else:
                    v = tpl
                    for g in range(min(m.re.groups, 9), 0, -1):
                        v = v.replace(f"${g}", m.group(g) or "")
                    v = v.strip()
                out.append(v or None)
            return out
        return ["Other", None, None, None]

    for row in table:
        ua = row["http_user_agent"] or ""
        a, o, d = parse(ua, "agent"), parse(ua, "os"), parse(ua, "device")
        assert (row["UA_Family"], row["UA_Major"], row["UA_Minor"], row["UA_Patch"]) == tuple(a)
        assert (row["UA_OS_Family"], row["UA_OS_Major"], row["UA_OS_Minor"], row["UA_OS_Patch"]) == tuple(o)
        assert (row["UA_Device_Family"], row["UA_Device_Brand"], row["UA_Device_Model"]) == tuple(d[:3])


def test_wide_statistics_match_long_form(spark, sf_dir):
    from timberline.plans import metrics
    stats = metrics.metric_statistics(spark, sf_dir)
    wide = metrics.statistics_wide(stats, ["mem_total", "disk_used"]).collect()
    long_rows = {(r["host"], r["device"], r["period_start"], r["metric"]): r
                 for r in stats.filter(F.col("metric").isin("mem_total", "disk_used")).collect()}
    seen = 0
    for w in wide:
        for m in ("mem_total", "disk_used"):
            r = long_rows.get((w["host"], w["device"], w["period_start"], m))
            if r is None:
                assert w[f"{m}_average"] is None
            else:
                seen += 1
                assert w[f"{m}_average"] == r["average"] and w[f"{m}_samplecount"] == r["sample_count"]
    assert seen == len(long_rows)
