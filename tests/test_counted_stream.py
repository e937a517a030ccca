"""Counts of a delivery stream equal those of the rows it handled. The messages are made up for the test."""

from timberline.streaming import counted

VALUES = ['{"type": "purchase", "ctx": {"ip": "10.0.0.1"}}', '[{"type": "purchase"}, {"type": "view", "ctx": {"ip": "::1"}}]', "null", "{cut",
          '{"type": "Purchase", "ctx": {"ip": "1.2.3.4"}}', '{"a": "é"}']


def test_counts_survive_repeated_batches(spark, tmp_path):
    ranges = spark.createDataFrame([(1, 2, "c", "r", "t", "i")], "start_ip long, end_ip long, country string, region string, city string, isp string")
    out, store = f"{tmp_path}/out", f"{tmp_path}/counts"
    rows = [("app-events", 0, i, v) for i, v in enumerate(VALUES)]
    for batch_id, some in enumerate([rows[:2] + rows[:1], rows[1:5], rows[4:]]):
        messages = spark.createDataFrame(some, "topic string, partition int, offset long, value string")
        for _ in range(2):  # the stream may run a batch again after a restart
            counted.deliver_counted(messages, ranges, out, store, batch_id)
    assert {tuple(r) for r in counted.stage_counts(spark, store).collect()} == {
        ("reader", 6, 0, sum(len(v.encode()) for v in VALUES)), ("parser", 4, 2, None), ("transform:IP", 2, 3, None),
        ("sender:sales", 2, 0, None), ("sender:archive", 3, 0, None)}
    assert dict(spark.read.parquet(out).groupBy("output").count().collect()) == {"sales": 2, "archive": 3, "quarantine": 2}
