"""Declared delivery jobs and XML of any structure, on messages made up for the tests."""

import datetime as dt
import json

import pytest

from timberline.operators.xml_fields import document_fields, flatten_xml, xml_fields
from timberline.plans import delivery_jobs

MESSAGES = "topic string, partition int, offset long, msg_key string, value string, msg_ts timestamp"
EVENTS = [
    {"event_id": 1, "type": "purchase", "user_id": 7, "amount": 12.5, "ctx": {"ip": "10.0.0.9", "path": "/a"}},
    {"event_id": 2, "type": "purchase", "user_id": None, "ctx": {"ip": "9.9.9.9"}},
    {"event_id": 3, "type": "error", "ctx": {}},
    {"event_id": 4, "type": "Error", "user_id": 8},
    {"event_id": 5, "type": 'a,"b'},
    {"event_id": 6},
]
WANT = {
    1: ("sales", "INSERT INTO sales (amount, country, event_id, user_id) VALUES (12.5, 'O''Land', 1, 7);"),
    2: ("sales", "INSERT INTO sales (amount, country, event_id, user_id) VALUES (0, NULL, 2, NULL);"),
    3: ("alerts", "error 3 at "), 4: ("archive", "4,Error,8,prod"), 5: ("archive", '5,"a,""b",,prod'), 6: ("archive", "6,,,prod"),
    7: ("quarantine", '{"cut'),
}


@pytest.fixture()
def landed(spark, tmp_path):
    rows = [("app-events", 0, e["event_id"], None, json.dumps(e), dt.datetime(2026, 3, 2)) for e in EVENTS]
    rows += [("app-events", 0, 7, None, '{"cut', dt.datetime(2026, 3, 2)), rows[0], ("other", 0, 1, None, "{}", dt.datetime(2026, 3, 2))]
    spark.createDataFrame(rows, MESSAGES).write.parquet(f"{tmp_path}/kafka_messages.parquet")
    spark.createDataFrame([(167772160, 167772415, "O'Land", "", "", "")], "start_ip long, end_ip long, country string, region string, "
                          "city string, isp string").write.parquet(f"{tmp_path}/ip_ranges.parquet")
    return str(tmp_path)


def outcome(table):
    return {r.offset: (r.output, r.payload) for r in table.collect()}


def test_each_event_reaches_its_output(spark, landed):
    assert outcome(delivery_jobs.declared_event_routing(spark, landed)) == WANT


XML = """<?xml version="1.0" encoding="ISO-8859-1"?><o Id="1" e=""><!-- c -->
 <i sku='a&amp;b'>one</i><i/><i> t<b>w</b>o <![CDATA[<x>]]><!-- c --> </i><n:p xmlns:n="u">-12.50</n:p><q>1e5</q></o>"""


def test_fields_of_any_document(spark):
    assert sorted(document_fields(XML)) == sorted([
        ("o[1]/@Id", "Id", "1"), ("o[1]/@e", "e", ""), ("o[1]/i[1]/@sku", "sku", "a&b"), ("o[1]/i[1]", "i", "one"),
        ("o[1]/i[3]/b[1]", "b", "w"), ("o[1]/i[3]", "i", "to <x>"), ("o[1]/n:p[1]/@xmlns:n", "xmlns:n", "u"),
        ("o[1]/n:p[1]", "n:p", "-12.50"), ("o[1]/q[1]", "q", "1e5")])
    deep = "<a>" * 5000 + "x" + "</a>" * 5000
    df = spark.createDataFrame([(1, XML), (2, "<a>"), (3, "<a>1</a><b/>"), (4, deep), (5, None)], "k int, v string")
    found = xml_fields(df, ["k"], "v").collect()
    assert {r.number for r in found if r.number is not None} == {1.0, -12.5}
    assert [(r.k, r.raw) for r in found if r.rejected] == [(2, "<a>"), (3, "<a>1</a><b/>"), (5, None)]
    assert [r.value for r in found if r.k == 4] == ["x"]
    flat = flatten_xml(df.filter("k = 1"), ["k"], "v").first()
    assert flat.fields["i"] == "to <x>" and flat.fields["Id"] == "1" and flat.numbers == {"Id": 1.0, "n:p": -12.5}
    assert flatten_xml(df, ["k"], "v", keep_strings=True).columns == ["k", "fields"]
