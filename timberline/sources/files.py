"""File-shaped sources: landed log files, legacy charsets, audit archives
and network payloads.

Inputs are tables of whole files or payloads (``path``/``content`` or
``body`` as binary), as produced by Spark's ``binaryFile`` source or landed by
a collector. Lines are cut with Column expressions; decompression and JSON
value scanning, which Spark has no expression for, run in Arrow batches
(``mapInPandas``, ``mapInArrow``) one file or payload at a time.
"""

from __future__ import annotations

import gzip
import io
import json
import zipfile
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import is_blank


def read_binary_files(spark: SparkSession, path: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """Files under ``path`` as (path, modified_at, size, content) rows."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(path)
    return df.select("path", F.col("modificationTime").alias("modified_at"), F.col("length").alias("size"), "content")


def eligible(path: Column, ignore_suffixes: list[str]) -> Column:
    """A file is read unless its name starts with '.' or ends with an ignored
    suffix."""
    name = F.substring_index(path, "/", -1)
    ok = ~name.startswith(".")
    for suffix in ignore_suffixes:
        ok = ok & ~name.endswith(suffix)
    return ok


def file_lines(files: DataFrame, text: Column, keep: list[str]) -> DataFrame:
    """(keep..., line_no, value) for every non-blank line of each file; line_no
    counts all lines from 1, blank ones included."""
    staged = files.select(*keep, text.alias("__text"))
    split = F.split("__text", "\r?\n", -1)
    # After a final newline there is no line.
    pieces = F.when(F.col("__text").endswith("\n"), F.slice(split, F.lit(1), F.size(split) - 1)).when(
        F.length("__text") > 0, split).otherwise(F.array().cast("array<string>"))
    exploded = staged.select(*keep, F.posexplode(pieces).alias("__pos", "__line"))
    out = exploded.select(*keep, (F.col("__pos") + 1).cast("bigint").alias("line_no"), F.col("__line").alias("value"))
    return out.filter(~is_blank("value"))


def utf8_text(content: Column) -> Column:
    """Bytes read as UTF-8, invalid sequences becoming U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def charset_text(spark: SparkSession, content: Column, charset: str) -> Column:
    """Bytes decoded from a charset, undecodable bytes becoming U+FFFD.

    Legacy charsets such as GBK need ``spark.sql.legacy.javaCharsets``, and
    replacement of bad input needs ``spark.sql.legacy.codingErrorAction``.
    """
    if charset.upper().replace("-", "") == "UTF8":
        return utf8_text(content)
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    spark.conf.set("spark.sql.legacy.codingErrorAction", "true")
    return F.decode(content, charset)


def landing_lines(files: DataFrame, prefix: str, ignore_suffixes: list[str], charset: str = "UTF-8") -> DataFrame:
    chosen = files.filter(F.col("path").startswith(prefix) & eligible(F.col("path"), ignore_suffixes))
    text = charset_text(files.sparkSession, F.col("content"), charset)
    return file_lines(chosen, text, ["path", "modified_at"]).select("path", "line_no", "value", "modified_at")


# ---------------------------------------------------------------- archives

def _expand_archive(path: str, content: bytes) -> list[tuple[str, str | None, str | None]]:
    """(member, text, error) for each document in an archive object."""
    try:
        if content[:2] == b"\x1f\x8b":
            return [("", gzip.decompress(content).decode("utf-8", errors="replace"), None)]
        if path.endswith(".zip") or content[:4] == b"PK\x03\x04":
            out = []
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                for info in zf.infolist():
                    if info.is_dir():
                        continue
                    out.append((info.filename, zf.read(info).decode("utf-8", errors="replace"), None))
            return out
        return [("", content.decode("utf-8", errors="replace"), None)]
    except Exception as exc:
        return [("", None, f"undecodable content: {type(exc).__name__}")]


def expand_archives(files: DataFrame) -> DataFrame:
    """(path, member, text, error): gzip content (by magic bytes) is
    decompressed whatever the name, a zip is read member by member, other
    content is plain text."""

    def run(batches):
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                for member, text, error in _expand_archive(path, bytes(content)):
                    rows.append((path, member, text, error))
            yield pd.DataFrame(rows, columns=["path", "member", "text", "error"])

    return files.select("path", "content").mapInPandas(run, "path string, member string, text string, error string")


AUDIT_SCHEMA = ("Records array<struct<eventTime string, eventName string, eventSource string, awsRegion string, "
                "sourceIPAddress string, userAgent string, userIdentity struct<type string, principalId string, "
                "accountId string, userName string>, requestParameters string, errorCode string, eventID string>>")


def audit_records(docs: DataFrame) -> DataFrame:
    """One row per element of each document's Records array (record_index from
    0); a document without Records gives one row with index -1 and an error.
    requestParameters keeps its JSON text, compact and in its own key order."""
    is_doc = F.try_parse_json("text").isNotNull() & F.ltrim("text").startswith("{")
    parsed = F.from_json("text", AUDIT_SCHEMA)
    staged = docs.select("path", "member", "error", is_doc.alias("__ok"), parsed["Records"].alias("__recs"))
    exploded = staged.select("path", "member", "error", "__ok",
                             F.posexplode_outer("__recs").alias("__pos", "__rec"))
    err = (F.when(F.col("error").isNotNull(), F.col("error"))
           .when(~F.coalesce(F.col("__ok"), F.lit(False)), F.lit("undecodable content: not a JSON object"))
           .when(F.col("__rec").isNull(), F.lit("no Records")))
    r = F.col("__rec")
    return exploded.select(
        "path", "member",
        F.when(r.isNotNull(), F.col("__pos")).otherwise(F.lit(-1)).cast("int").alias("record_index"),
        r["eventTime"].try_cast("timestamp").alias("eventTime"), r["eventName"].alias("eventName"),
        r["eventSource"].alias("eventSource"), r["awsRegion"].alias("awsRegion"),
        r["sourceIPAddress"].alias("sourceIPAddress"), r["userAgent"].alias("userAgent"),
        r["userIdentity"]["type"].alias("user_type"), r["userIdentity"]["principalId"].alias("principal_id"),
        r["userIdentity"]["accountId"].alias("account_id"), r["userIdentity"]["userName"].alias("user_name"),
        r["requestParameters"].alias("requestParameters"), r["errorCode"].alias("errorCode"),
        r["eventID"].alias("eventID"), err.alias("error"))


# ---------------------------------------------------------------- payloads

BATCH_BYTES = 4 << 20
ROW_BYTES = 200  # what a record takes besides its text


def _json_values(text: str) -> tuple[list[str], str | None]:
    """Complete JSON values in a text as written, and a trailing incomplete one."""
    dec = json.JSONDecoder()
    out: list[str] = []
    i, n = 0, len(text)
    while True:
        while i < n and text[i].isspace():
            i += 1
        if i >= n:
            return out, None
        try:
            _, end = dec.raw_decode(text, i)
        except ValueError:
            return out, text[i:].rstrip()
        out.append(text[i:end])
        i = end


def _framed_messages(body: bytes) -> list[tuple[str | None, bool]]:
    """Syslog messages sent over TCP with octet counting (RFC 6587): each is preceded by its length in
    bytes and a space, and may hold line breaks. What does not follow that form is rejected."""
    out: list[tuple[str | None, bool]] = []
    at = 0
    while at < len(body):
        length, space, _ = body[at:at + 11].partition(b" ")
        start = at + len(length) + 1
        if not space or not length.isdigit() or start + int(length) > len(body):
            return [*out, (body[at:].decode("utf-8", errors="replace"), True)]
        at = start + int(length)
        out.append((body[start:at].decode("utf-8", errors="replace"), False))
    return out


def _split_payload(body: bytes, gz: bool, rule: str = "auto") -> list[tuple[str | None, bool]]:
    """(record, rejected) pairs of one payload. ``rule`` is 'auto' (JSON
    values when the body starts with '{', else lines), 'whole', 'line',
    'json', 'octets' (syslog framing), or a regular expression that starts a record at a matching line."""
    import re
    if gz:
        try:
            body = gzip.decompress(body)
        except Exception:
            return [(None, True)]
    text = body.decode("utf-8", errors="replace")
    if not text.strip():
        return []
    if rule == "whole":
        return [(text, False)]
    if rule == "octets":
        return _framed_messages(body)
    if rule not in ("auto", "line", "json"):
        head = re.compile(rule)
        recs: list[list[str]] = []
        for line in text.split("\n"):
            line = line.rstrip("\r")
            if not line.strip():
                continue
            if head.search(line) or not recs:
                recs.append([line])
            else:
                recs[-1].append(line)
        return [("\n".join(r), False) for r in recs]
    if rule == "json" or (rule == "auto" and text.lstrip()[:1] == "{"):
        values, rest = _json_values(text)
        out = [(v, False) for v in values]
        if rest:
            out.append((rest, True))
        return out
    return [(line.rstrip("\r"), False) for line in text.split("\n") if line.strip()]


def _record_batches(batches: Iterable[pa.RecordBatch], rule: str) -> Iterator[pa.RecordBatch]:
    """The records of batches of payloads, in batches of about BATCH_BYTES."""
    for batch in batches:
        rows: list[tuple[int, int, str | None, bool]] = []
        size = 0
        for at, (body, encoding) in enumerate(zip(batch["body"], batch["content_encoding"])):
            for index, (record, rejected) in enumerate(_split_payload(body.as_py(), encoding.as_py() == "gzip", rule)):
                rows.append((at, index, record, rejected))
                size += len(record or "") + ROW_BYTES
                if size >= BATCH_BYTES:
                    yield _record_batch(batch, rows)
                    rows, size = [], 0
        if rows:
            yield _record_batch(batch, rows)


def _record_batch(batch: pa.RecordBatch, rows: list[tuple[int, int, str | None, bool]]) -> pa.RecordBatch:
    """Records as (row of the payload in ``batch``, index, text, rejected), with the columns of their payloads."""
    at, index, record, rejected = zip(*rows)
    payload = batch.select(["payload_id", "source", "channel", "received_at"]).take(pa.array(at))
    return pa.RecordBatch.from_arrays(
        [payload["payload_id"], pa.array(index, pa.int32()), payload["source"], payload["channel"], payload["received_at"],
         pa.array(record, pa.string()), pa.array(rejected, pa.bool_())],
        ["payload_id", "record_index", "source", "channel", "received_at", "record", "rejected"])


def split_payloads(payloads: DataFrame, rule: str = "auto") -> DataFrame:
    """Records of landed socket and HTTP payloads: gzip bodies decompressed,
    JSON bodies cut into values, other bodies into non-blank lines. The source
    is the HTTP path, else the sender."""
    # Python workers get a few megabytes at a time and pass on as much, however many or long the bodies are.
    payloads.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    staged = payloads.select(
        "payload_id", F.when(F.col("channel") == "http", F.col("path")).otherwise(F.col("sender")).alias("source"),
        "channel", "received_at", "content_encoding", "body")
    return staged.mapInArrow(lambda batches: _record_batches(batches, rule), (
        "payload_id long, record_index int, source string, channel string, received_at timestamp, record string, rejected boolean"))
