from pyspark.sql import functions as F

from timberline.plans import access


def test_ingest_stats_law(spark, sf_dir):
    stats = access.ingest_stats(spark, sf_dir)
    lines = access.access_lines(spark, sf_dir, drop_blank=False)
    blank = lines.filter(F.col("value").rlike(r"(?U)^\s*\z")).groupBy("host", "source").count()
    joined = stats.join(blank, ["host", "source"], "left").fillna(0, ["count"])
    bad = joined.filter(F.col("parse_success") + F.col("parse_errors") + F.col("count") != F.col("lines_read"))
    assert bad.count() == 0


def test_stage_preview_rows_equal_full_job(spark, sf_dir):
    preview = access.stage_preview(spark, sf_dir, n=7)
    full = access.nginx_access_table(spark, sf_dir).select(*preview.columns)
    assert preview.count() == 7
    assert preview.exceptAll(full).count() == 0
