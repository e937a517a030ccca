"""Jobs over landed files and payloads: log files in a landing area, files
in a legacy charset, audit-log archives and socket/HTTP payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import prepare
from ..sources import files
from ..sources.tables import read_table

IGNORED_SUFFIXES = [".tmp", ".gz", ".core", ".swp"]


def landing_dir_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank line of the eligible files under 'landing/', with its
    1-based line number and the file's modification time."""
    stored = read_table(prepare(spark), data_dir, "stored_files")
    return files.landing_lines(stored, "landing/", IGNORED_SUFFIXES)


def legacy_charset_ingest(spark: SparkSession, data_dir: str, encoding: str = "GBK") -> DataFrame:
    """Lines of files written in a legacy charset, decoded to Unicode."""
    stored = read_table(prepare(spark), data_dir, "stored_files")
    chosen = stored.filter(F.col("path").startswith("landing/") & F.col("path").endswith(".gbk.log"))
    return files.file_lines(chosen, files.charset_text(spark, F.col("content"), encoding), ["path"])


def audit_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per audit record of the archive objects under 'archive/audit/',
    each object read once, gzip and zip expanded."""
    stored = read_table(prepare(spark), data_dir, "stored_files")
    chosen = stored.filter(F.col("path").startswith("archive/audit/"))
    return files.audit_records(files.expand_archives(chosen))


def payload_split_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of landed socket and HTTP payloads: gunzipped, cut into JSON values or lines."""
    payloads = read_table(prepare(spark), data_dir, "net_payloads")
    return files.split_payloads(payloads)
