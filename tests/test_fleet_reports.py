"""Reports over application logs and daily traffic, on lines made up for the tests."""


import pytest

from timberline.plans import fleet_reports

JAVA, SERVICE = "/opt/a/logs/app.log", "/data/logs/pay"
LINES = [
    ("h1", JAVA, 1, "2026-03-02 10:00:00,000 ERROR [m] a.B - timeout after 31ms talking to svc-4.internal  now"),
    ("h1", JAVA, 2, "\tat x 5"),
    ("h2", JAVA, 1, "2026-03-02 11:00:00,000 error [m] a.B - timeout after 7ms talking to svc-5.internal now"),
    ("h2", JAVA, 2, "2026-03-02 11:00:00,000 INFO [m] a.B - slow query took 99999999999999999999ms"),
    ("h1", SERVICE, 1, "2026/03/02 09:00:00.5 [ERROR] a.go:1: user ann7 logged in, payment declined code=51"),
    ("h1", "/x/a.json", 1, '[{"level": "ERROR", "msg": " "}, {"level": "ERROR", "msg": "payment declined code=5", "time": "never"}]'),
    ("h1", "/x/b.logfmt", 1, 'ts=2026-03-02T11:29:00Z level=error msg="slow query took 12ms" took=3'),
    ("h1", "/var/log/redis/redis-server.log", 1, "7:M 02 Mar 11:00:00.000 * ready"),
    ("h3", "/var/log/nginx/access.log", 1, '1.2.3.4 - - [02/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 5 "-" "c" 0.1'),
    ("h3", "/var/log/nginx/access.log", 2, '1.2.3.4 - - [02/Mar/2026:10:10:00 +0000] "GET / HTTP/1.1" 204 7 "-" "c" 0.1'),
    ("h3", "/var/log/nginx/access.log", 3, '1.2.3.5 - - [03/Mar/2026:01:00:00 +0000] "GET / HTTP/1.1" 502 - "-" "c" 0.1'),
    ("h3", "/var/log/nginx/access.log", 4, '1.2.3.5 - - [when] "GET / HTTP/1.1" - - "-" "c" 0.1'),
]


@pytest.fixture()
def landed(spark, tmp_path):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = spark.createDataFrame([(s, q, v, h) for h, s, q, v in LINES + LINES[:1]], "source string, seq long, value string, host string")
    rows.selectExpr("*", "timestamp'2026-03-02 11:30:00' as read_at").write.parquet(f"{tmp_path}/log_lines.parquet")
    return str(tmp_path)


def test_error_patterns(spark, landed):
    rows = fleet_reports.error_patterns(spark, landed).selectExpr("pattern", "occurrences", "hosts", "cast(first_seen as string)", "cast(last_seen as string)")
    assert {r[0]: tuple(r)[1:] for r in rows.collect()} == {
        "timeout after * talking to * now": (2, 2, "2026-03-02 10:00:00", "2026-03-02 11:00:00"),
        "user * logged in, payment declined *": (1, 1, "2026-03-02 09:00:00.5", "2026-03-02 09:00:00.5"),
        "payment declined *": (1, 1, None, None), "slow query took *": (1, 1, "2026-03-02 11:29:00", "2026-03-02 11:29:00")}


def test_message_events(spark, landed):
    rows = fleet_reports.message_event_table(spark, landed).drop("event_time", "source").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        ("java", "h1", 1, 0, "upstream_timeout", 31, "svc-4.internal", None, None),
        ("java", "h2", 1, 0, "upstream_timeout", 7, "svc-5.internal", None, None),
        ("java", "h2", 2, 0, "slow_query", None, None, None, None), ("json", "h1", 1, 1, "payment_declined", None, None, 5, None),
        ("logfmt", "h1", 1, 0, "slow_query", 12, None, None, None), ("service", "h1", 1, 0, "payment_declined", None, None, 51, None)], key=str)


def test_ingest_delay(spark, landed):
    rows = fleet_reports.ingest_delay(spark, landed).drop("hour").collect()
    assert {(r.host, r.source): (r.records, r.delay_p50, r.delay_max) for r in rows} == {
        ("h1", JAVA): (1, 5400, 5400), ("h2", JAVA): (2, 1800, 1800), ("h1", SERVICE): (1, 8999.5, 8999.5),
        ("h1", "/x/b.logfmt"): (1, 60, 60), ("h1", "/var/log/redis/redis-server.log"): (1, 1800, 1800),
        ("h3", "/var/log/nginx/access.log"): (3, 4800, 5400)}
