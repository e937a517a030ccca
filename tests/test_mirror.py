"""The stored copy of a source table, on rows made up for the tests."""

import datetime as dt

import pytest

from timberline.sources import mirror

DAY = [dt.datetime(2026, 3, day) for day in range(1, 29)]


def copy(spark, store):
    return sorted(tuple(r) for r in mirror.read_copy(spark, store, ["id"]).select("id", "text", "first_run", "last_run").collect())


def test_runs_bring_new_and_changed_rows_once(spark, tmp_path):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    store = str(tmp_path / "store")

    def source(*rows):
        return spark.createDataFrame(list(rows), "id long, text string, changed timestamp")

    with pytest.raises(ValueError, match="no run"):
        mirror.read_copy(spark, store, ["id"])
    first = source((1, "a", DAY[0]), (2, "b", DAY[1]), (3, None, DAY[1] + dt.timedelta(microseconds=1)))
    assert mirror.follow(first, ["id"], "changed", DAY[1], store)
    assert copy(spark, store) == [(1, "a", 1, 1), (2, "b", 1, 1)]
    assert not mirror.follow(first, ["id"], "changed", DAY[1], store)
    # A run that wrote rows but no position, as if it had failed there, is not seen and is replaced.
    source((9, "lost", DAY[2])).selectExpr("*", "2 as first_run", "2 as last_run").write.parquet(f"{store}/rows/2")
    assert copy(spark, store) == [(1, "a", 1, 1), (2, "b", 1, 1)]
    second = source((1, None, DAY[2]), (2, "unread", DAY[1]), (3, None, DAY[1] + dt.timedelta(microseconds=1)))
    assert mirror.follow(second, ["id"], "changed", DAY[2], store)
    assert copy(spark, store) == [(1, None, 1, 2), (2, "b", 1, 1), (3, None, 2, 2)]
    assert spark.read.parquet(f"{store}/rows/2").count() == 2


def test_whole_copies_bound_what_is_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(mirror, "WHOLE_EVERY", 3)
    store = str(tmp_path)
    for i in range(5):
        rows = spark.createDataFrame([(i, str(i), DAY[i]), (7, f"at {i}", DAY[i])], "id long, text string, changed timestamp")
        assert mirror.follow(rows, ["id"], "changed", DAY[i], store)
    assert len(mirror.stored_rows(spark, store, 5).inputFiles()) < len(spark.read.parquet(f"{store}/rows/*").inputFiles())
    assert copy(spark, store) == [(i, str(i), i + 1, i + 1) for i in range(5)] + [(7, "at 4", 1, 5)]
