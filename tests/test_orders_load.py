"""Open delimited text and catching up on dated tables, on rows made up for the tests."""

import datetime as dt

import pytest
from timberline.plans import orders_load
from timberline.sources.incremental import catch_up, table_pattern

LINES = [
    '7\t ann \t12.5\t{"sku": "a", "qty": 2}\t2026-03-02T10:00:00Z',
    '8\tbob\t12,5\t{"sku": 5, "qty": "3", "gift-wrap": true, "note": "x \\"y\\"", "size": {"w": 1}, "no": null}\tnever\tmore\t\tz',
    "9",
    "\t\t\t\t",
    'x\tcy\t1e2\t{"sku": \t',
    "1\td\t2\t[1]\t2026-03-02T10:00:00+02:00",
]


def test_landed_orders(spark, tmp_path):
    text = "order_id\tuser\tamount\tdetail\tts\n" + LINES[0] + "\r\n\n" + LINES[2]
    files = [("landing/h/tsv/a.tsv", text), ("landing/h/tsv/.b.tsv", text), ("landing/h/tsv/c.log", text), ("x/d.tsv", text)]
    spark.createDataFrame([(p, dt.datetime(2026, 3, 2), len(t), bytearray(t.encode())) for p, t in files],
                          "path string, modified_at timestamp, size long, content binary").write.parquet(f"{tmp_path}/stored_files.parquet")
    found = orders_load.landed_orders_load(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r.path, r.line_no, r.order_id) for r in found] == [("landing/h/tsv/a.tsv", 2, 7), ("landing/h/tsv/a.tsv", 4, 9)]


def test_catch_up_reads_each_finished_table_once(spark, tmp_path):
    names = ["o_2026030100_0", "o_2026030100_1", "o_2026030123_0", "o_2026030200_0", "o_2026139900_0", "p_2026030100_0", "xo_2026030100_0"]
    rows = spark.createDataFrame([(i, names[i % 7]) for i in range(21)], "id long, name string")
    out, pattern = str(tmp_path / "out"), "o_@(YYYY)@(MM)@(DD)@(hh)*"
    first, second = dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 2, 1)
    assert [catch_up(rows, "name", pattern, at, out, run) for at, run in ((first, 1), (second, 2), (second, 2), (second, 3))] == [3, 1, 0, 0]
    found = {(r.id, r.name, r.run) for r in spark.read.parquet(f"{out}/rows").collect()}
    assert found == {(i, names[i % 7], 1 if i % 7 < 3 else 2) for i in range(21) if i % 7 < 4}
    late = rows.unionByName(spark.createDataFrame([(99, "o_2026030101_0")], rows.schema))
    with pytest.raises(ValueError):
        catch_up(late, "name", pattern, dt.datetime(2026, 3, 3), out, 2)
    assert catch_up(late, "name", pattern, dt.datetime(2026, 3, 3), out, 4) == 1
    assert table_pattern("a.@(YY)-@(DD)") == (r"^a\.(\d{2})\-(\d{2})\z", "yydd")
