"""Nested casts, product sales, visits and outages, on rows made up for the tests."""

import datetime as dt

import pytest

from sql_compare import assert_same
from timberline.plans import activity


def test_product_sales(spark, tmp_path):
    events = [
        '{"type": "purchase", "at": "2026-03-02T23:30:00-01:00", "items": [{"sku": "a", "qty": 2}, {"sku": "a", "qty": " 2.7 "}, {"sku": "A "}]}',
        '[{"type": "purchase", "at": "2026-03-03T10:00:00Z", "items": [{"sku": "a", "qty": null}, {"qty": 4}, {"sku": null}, 5, null, {"sku": 12}]}, '
        '{"type": "refund", "at": "2026-03-03T10:00:00Z", "items": [{"sku": "a", "qty": "many"}, {"sku": {"x": [1, "y"]}, "qty": ""}]}]',
        '{"type": "Purchase", "at": "2026-03-03T10:00:00Z", "items": [{"sku": "a"}]}',
        '{"type": "purchase\\n", "at": "2026-03-03T10:00:00Z", "items": [{"sku": "a"}]}',
        '{"type": "purchase", "at": "soon", "items": [{"sku": "a"}]}', '{"type": "purchase", "at": "2026-03-03T10:00:00Z", "items": {"sku": "a"}}',
        '{"type": "purchase", "at": "2026-03-03T10:00:00Z", "items": "[{\\"sku\\": \\"a\\"}]"}', '{"type": "purch']
    rows = [("app-events", 0, i, text, dt.datetime(2026, 3, 3)) for i, text in enumerate(events)]
    spark.createDataFrame(rows + rows[:2], "topic string, partition int, offset long, value string, msg_ts timestamp").write.parquet(
        f"{tmp_path}/kafka_messages.parquet")
    found = activity.product_sales_daily(spark, str(tmp_path)).collect()
    assert {(r.sku, r.units_sold, r.units_refunded, r.purchases) for r in found} == {
        ("a", 5, 1, 2), ("A ", 1, 0, 1), ("12", 1, 0, 1), ('{"x":[1,"y"]}', 0, 1, 0)}
    assert {r.day for r in found} == {dt.date(2026, 3, 3)}


def test_visits_end_after_the_gap(spark, tmp_path):
    start = dt.datetime(2026, 3, 2, 23, 50)
    events = [(1, 0, "/in", "view"), (1, 30 * 60, "/a", "purchase"), (1, 60 * 60, None, "view"), (1, 90 * 60 + 1, "/b", "view"),
              (2, 0, "/first", "view"), (2, 0, "/last", "purchase")]
    rows = [("app-events", 0, i, f'{{"user_id": {user}, "at": "{(start + dt.timedelta(seconds=s)).isoformat()}Z", "type": "{kind}", "amount": 2.5, '
             f'"ctx": {{"path": {"null" if path is None else chr(34) + path + chr(34)}}}}}', start) for i, (user, s, path, kind) in enumerate(events)]
    spark.createDataFrame(rows[::-1], "topic string, partition int, offset long, value string, msg_ts timestamp").write.parquet(
        f"{tmp_path}/kafka_messages.parquet")
    found = activity.user_sessions(spark, str(tmp_path)).selectExpr(
        "user_id", "unix_seconds(session_end) - unix_seconds(session_start)", "events", "entry_path", "exit_path", "purchases", "purchase_total")
    assert {tuple(r) for r in found.collect()} == {
        (1, 3600, 3, "/in", None, 1, 2.5), (1, 0, 1, "/b", "/b", 0, 0.0), (2, 0, 2, "/first", "/last", 1, 2.5)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [(activity.user_sessions, activity.USER_SESSIONS_SQL), (activity.target_outages, activity.TARGET_OUTAGES_SQL)])
def test_matches_reference_sql(spark, data_root, folder, query, sql):
    assert_same(query(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)
