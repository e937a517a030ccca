"""Events of received payloads, on bodies made up for the tests."""

import datetime as dt
import gzip

from pyspark.sql import functions as F

from timberline.plans.listeners import listener_event_table

ACCESS = '10.1.2.3 - - [02/Mar/2026:10:00:00 +0000] "GET /a HTTP/1.1" 200 5 "-" "curl" 0.012'
BODIES = [
    (1, None, '{"lvl": "info", "msg": "a"}{"msg": 5}\n{"cut": '),
    (2, None, f"{ACCESS}\n\n<13>Mar  2 10:00:00 web app[7]: hello\n  more\n<13>nonsense\n"),
    (3, None, f"{ACCESS}\r\nplain\n \nshop paid 12.50"),
    (4, None, "2026-03-02 10:00:00,123 ERROR [main] a.B - boom\n\tat a.B.c(B.java:1)"),
    (5, "gzip", gzip.compress(ACCESS.encode())),
    (6, "gzip", b"\x1f\x8bcut"),
    (7, None, ""),
]
SCHEMA = "payload_id long, received_at timestamp, sender string, channel string, path string, content_encoding string, body binary"


def payloads(spark, bodies, folder):
    rows = [(i, dt.datetime(2026, 3, 2, 12), "10.0.0.1:5", "tcp", None, encoding, bytearray(body.encode() if isinstance(body, str) else body))
            for i, encoding, body in bodies]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/net_payloads.parquet")
    return str(folder)


def test_every_record_becomes_an_event(spark, tmp_path):
    patterns = tmp_path / "team.patterns"
    patterns.write_text("PAYMENT shop paid %{NUMBER:message}\n")
    found = listener_event_table(spark, payloads(spark, BODIES, tmp_path), str(patterns)).orderBy("payload_id", "record_index")
    rows = [(r.payload_id, r.record_index, r.format, r.level, r.message, r.raw) for r in found.collect()]
    assert rows == [
        (1, 0, "json", "info", "a", None), (1, 1, "json", None, "5", None), (1, 2, None, None, None, '{"cut":'),
        (2, 0, "access", None, "GET /a HTTP/1.1", None),
        (2, 1, "syslog", "5", "hello\n  more", None), (2, 2, None, None, None, "<13>nonsense"),
        (3, 0, "access", None, "GET /a HTTP/1.1", None), (3, 1, None, None, None, "plain"), (3, 2, "PAYMENT", None, "12.50", None),
        (4, 0, "java", "ERROR", "boom\n\tat a.B.c(B.java:1)", None), (5, 0, "access", None, "GET /a HTTP/1.1", None),
        (6, 0, None, None, None, None)]
    times = dict(found.filter("event_time IS NOT NULL").groupBy("format").agg(F.min(F.unix_millis("event_time"))).collect())
    assert times == {"access": 1772445600000, "syslog": 1772445600000, "java": 1772445600123}
    assert found.filter("rejected <> (format IS NULL)").count() == 0


def test_framed_syslog_messages(spark, tmp_path):
    """Each message follows its length in bytes, and may hold line breaks."""
    texts = ["<34>1 2026-03-02T10:00:00Z h app - - - é\nsecond line", "<13>Mar  2 10:00:00 web app[7]: hello"]
    body = "".join(f"{len(t.encode())} {t}" for t in texts)
    found = listener_event_table(spark, payloads(spark, [(1, None, body), (2, None, body + "99 <34>cut")], tmp_path), rule="octets")
    rows = sorted((r.payload_id, r.record_index, r.message, r.raw) for r in found.collect())
    good = [(0, "é\nsecond line", None), (1, "hello", None)]
    assert rows == [*[(1, *g) for g in good], *[(2, *g) for g in good], (2, 2, None, "99 <34>cut")]
