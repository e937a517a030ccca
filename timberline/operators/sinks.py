"""Sinks: shaping payloads in Column expressions, then a distributed write.

Each ``render_*`` function returns the payload as a column so that it can be
inspected or tested; each ``write_*`` function performs the write with Spark's
data sources, from the executors.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .named_files import write_named, written_name


def write_noop(df: DataFrame) -> int:
    """Consume every row and store nothing; returns the number of rows seen."""
    obs = Observation("consumed")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    return int(obs.get["rows"])


def json_of_fields(df: DataFrame, fields: list[str] | None = None,
                   aliases: dict[str, str] | None = None, extra: dict[str, Column] | None = None) -> Column:
    """A JSON object of the record's non-null fields (nulls are left out).

    ``aliases`` renames fields in the document; ``extra`` adds computed members.
    Timestamps are written as RFC 3339 text in UTC.
    """
    aliases = aliases or {}
    names = fields if fields is not None else df.columns
    members = []
    for n in names:
        c = F.col(f"`{n}`")
        if isinstance(df.schema[n].dataType, T.TimestampType):
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        members.append(c.alias(aliases.get(n, n)))
    for n, c in (extra or {}).items():
        members.append(c.alias(n))
    return F.to_json(F.struct(*members), {"ignoreNullFields": "true"})


_STRFTIME = {"%Y": "yyyy", "%m": "MM", "%d": "dd", "%H": "HH", "%M": "mm", "%S": "ss", "%y": "yy", "%j": "DDD"}


def strftime_to_spark(pattern: str) -> str:
    """Translate a strftime path pattern ('logs/%Y/%m/%d/%H.jsonl') into a
    Spark datetime pattern with the literal parts quoted."""
    out, lit = [], []
    i = 0
    while i < len(pattern):
        tok = pattern[i:i + 2]
        if tok in _STRFTIME:
            if lit:
                out.append("'" + "".join(lit).replace("'", "''") + "'")
                lit = []
            out.append(_STRFTIME[tok])
            i += 2
        else:
            lit.append(pattern[i])
            i += 1
    if lit:
        out.append("'" + "".join(lit).replace("'", "''") + "'")
    return "".join(out)


def write_time_files(df: DataFrame, time_col: str, pattern: str, out_dir: str, now: str,
                     keys_schema: str) -> DataFrame:
    """Write each record as a JSON line into the file its event time names
    (``now`` when the time is null) and read the files back as
    (keys..., file, line).
    """
    when = F.coalesce(F.col(time_col), F.to_timestamp(F.lit(now)))
    write_named(df, F.date_format(when, strftime_to_spark(pattern)), json_of_fields(df), out_dir)
    back = df.sparkSession.read.option("recursiveFileLookup", "true").text(out_dir)
    keys = F.from_json("value", keys_schema)
    names = [part.strip().split(" ")[0] for part in keys_schema.split(",")]
    return back.select(keys.alias("__k"), written_name(pattern.count("/") + 1).alias("file"),
                       F.col("value").alias("line")).select(*[F.col("__k")[n].alias(n) for n in names],
                                                           "file", "line")


def plain_number(c: Column) -> Column:
    """A double as the shortest plain decimal that reads back exactly, without
    an exponent; integral values have no '.0'.

    Java's shortest text is plain for magnitudes in [1e-3, 1e7); other values
    have their exponent shifted into the digits.
    """
    s = c.cast("string")
    plain = F.regexp_replace(s, r"\.0$", "")
    return F.when(s.contains("E"), _shift_exponent(s)).otherwise(plain)


def plain_text(s: Column) -> Column:
    """``plain_number`` for a double already cast to text."""
    return F.when(s.contains("E"), _shift_exponent(s)).otherwise(F.regexp_replace(s, r"\.0$", ""))


def _shift_exponent(s: Column) -> Column:
    neg = s.startswith("-")
    mag = F.regexp_replace(s, "^-", "")
    mant = F.substring_index(mag, "E", 1)
    exp = F.substring_index(mag, "E", -1).cast("int")
    digits = F.replace(mant, F.lit("."), F.lit(""))
    point = F.instr(mant, ".") - 1 + exp
    nd = F.length(digits)
    shifted = (F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
               .when(point >= nd, F.concat(digits, F.repeat(F.lit("0"), point - nd)))
               .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."),
                                   F.substring(digits, point + 1, F.lit(400)))))
    trimmed = F.regexp_replace(F.regexp_replace(shifted, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), trimmed)


def cell_text(df: DataFrame, name: str) -> Column:
    """A field as text for delimited output: nested values as compact JSON,
    numbers as plain digits, times as RFC 3339."""
    dtype = df.schema[name].dataType
    c = F.col(f"`{name}`")
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return plain_number(c.cast("double"))
    if isinstance(dtype, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    return c.cast("string")


def csv_line(df: DataFrame, fields: list[str], delimiter: str = ",") -> Column:
    """One delimited line: null is an empty cell; a cell holding the delimiter,
    a quote or a line break is quoted with inner quotes doubled."""
    cells = []
    for name in fields:
        t = cell_text(df, name)
        needs = t.contains(delimiter) | t.contains('"') | t.contains("\n") | t.contains("\r")
        quoted = F.concat(F.lit('"'), F.replace(t, F.lit('"'), F.lit('""')), F.lit('"'))
        cells.append(F.coalesce(F.when(needs, quoted).otherwise(t), F.lit("")))
    return F.concat_ws(delimiter, *cells)


def template_text(df: DataFrame, template: str) -> Column:
    """The template with every ``{{field}}`` replaced by the record's field as text; null is empty."""
    parts = re.split(r"\{\{\s*([^{}]+?)\s*\}\}", template)
    return F.concat(*[F.coalesce(cell_text(df, part), F.lit("")) if i % 2 else F.lit(part) for i, part in enumerate(parts)])


def write_lines_bounded(df: DataFrame, out_dir: str, max_bytes: int, est_line_bytes: int | None = None) -> None:
    """Write a one-column text DataFrame as files of at most ``max_bytes``.

    Spark bounds files by record count, so the count is set from the largest
    line: a file of ``maxRecordsPerFile`` such lines cannot pass the limit.
    """
    col = df.columns[0]
    longest = est_line_bytes or int(df.agg(F.coalesce(F.max(F.octet_length(col)), F.lit(1))).first()[0])
    per_file = max(1, max_bytes // (longest + 1))
    df.write.mode("overwrite").option("maxRecordsPerFile", per_file).text(out_dir)


def kafka_messages(df: DataFrame, topic_field: str | None, default_topic: str,
                   raw_col: str | None = None) -> DataFrame:
    """(topic, key, value) rows for the Kafka sink: the topic is the field's
    text when it is a non-empty string, else the default; the value is the
    record's JSON (or the raw column)."""
    topic = F.lit(default_topic)
    if topic_field is not None:
        t = F.col(topic_field).cast("string")
        topic = F.when(t.isNotNull() & (t != ""), t).otherwise(F.lit(default_topic))
    value = F.col(raw_col) if raw_col else json_of_fields(df)
    return df.withColumns({"topic": topic, "key": F.lit(None).cast("string"), "value": value})


def write_kafka(messages: DataFrame, servers: str) -> None:
    """Publish (topic, key, value) rows with Spark's Kafka sink."""
    (messages.select("topic", "key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).save())


_ROTATION = {"daily": "yyyy.MM.dd", "monthly": "yyyy.MM", "yearly": "yyyy"}


def search_documents(df: DataFrame, index: str, time_col: str, now: str, rotation: str = "daily",
                     aliases: dict[str, str] | None = None) -> DataFrame:
    """Bulk documents with aliased fields and a send time, and the index name
    rotated on the record's time (now's date when the time is null)."""
    now_ts = F.to_timestamp(F.lit(now))
    when = F.coalesce(F.col(time_col), now_ts)
    name = F.concat(F.lit(index + "-"), F.date_format(when, _ROTATION[rotation]))
    doc = json_of_fields(df, aliases=aliases,
                         extra={"send_time": F.date_format(now_ts, "yyyy-MM-dd'T'HH:mm:ssXXX")})
    return df.withColumns({"index": name, "document": doc})


def bulk_entry(index: str = "index", document: str = "document") -> Column:
    """The two lines of a search engine's bulk request that store one document."""
    action = F.to_json(F.struct(F.struct(F.col(index).alias("_index")).alias("index")))
    return F.concat(action, F.lit("\n"), F.col(document))


def number_batches(df: DataFrame, order: list[str], batch_size: int, partitions: int | None = None) -> DataFrame:
    """Number rows in ``order`` and cut them into batches of ``batch_size``.

    Row numbers are global without a single-task window: rows are range
    partitioned on the order, each partition is numbered locally, and a small
    table of per-partition counts (one row per partition) gives the offsets.
    Added columns: ``row_no`` and ``batch_no``, both from 0.
    The partitioned rows are checkpointed so both passes see the same layout.
    """
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("__pid", F.spark_partition_id()))
    from ..session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    from pyspark.sql import Window
    local = ranged.withColumn("__local", F.row_number().over(Window.partitionBy("__pid").orderBy(*order)) - 1)
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__off", F.coalesce(F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
                            F.lit(0)))
    out = local.join(F.broadcast(offsets.select("__pid", "__off")), "__pid")
    out = out.withColumn("row_no", (F.col("__off") + F.col("__local")).cast("long"))
    return out.withColumn("batch_no", F.expr(f"row_no div {batch_size}").cast("int")).drop("__pid", "__local", "__off")


def render_body(lines: list[str], protocol: str = "json_lines", header: str | None = None) -> bytes:
    """A request body from rendered records: JSON lines, a JSON array, CSV
    with an optional header, or raw lines."""
    if protocol == "json_array":
        text = "[" + ",".join(lines) + "]"
    elif protocol == "csv" and header:
        text = header + "\n" + "\n".join(lines) + "\n"
    else:
        text = "\n".join(lines) + "\n"
    return text.encode("utf-8")


def http_transport(url: str, batch_no: int, body: bytes, headers: dict[str, str]) -> int:
    """POST the body to the URL; returns the status, also that of a refusal."""
    import urllib.error
    import urllib.request
    req = urllib.request.Request(url, data=body, headers=headers, method="POST")
    try:
        with urllib.request.urlopen(req, timeout=30) as resp:
            return resp.status
    except urllib.error.HTTPError as refusal:
        return refusal.code


def _post(transport, url: str, batch_no: int, body: bytes, headers: dict[str, str], tries: int) -> tuple[int | None, str | None]:
    """(status, error) of one request, tried again while the server fails."""
    status, error = None, None
    for _ in range(tries):
        try:
            status, error = int(transport(url, batch_no, body, headers)), None
            if status < 500:
                break
        except Exception as exc:
            error = str(exc)
    return status, error


def send_bodies(requests: DataFrame, url: str, transport=http_transport, tries: int = 3) -> DataFrame:
    """Send the ``body`` of each row as one request, numbered by ``batch_no``; adds ``status`` and ``error``."""
    def send(numbers: pd.Series, bodies: pd.Series) -> pd.DataFrame:
        sent = [_post(transport, url, int(number), body.encode("utf-8"), {"Content-Type": "text/plain"}, tries)
                for number, body in zip(numbers, bodies)]
        return pd.DataFrame(sent, columns=["status", "error"]).astype({"status": "Int32"})

    # Not deterministic, so that Spark asks for it once for each row.
    answer = F.pandas_udf(send, "status int, error string").asNondeterministic()
    return requests.withColumn("__sent", answer("batch_no", "body")).select(*requests.columns, "__sent.*")


def write_http(batched: DataFrame, url: str, line_col: str = "line", batch_col: str = "batch_no",
               protocol: str = "json_lines", gzip_body: bool = True, transport=http_transport,
               tries: int = 3, header: str | None = None) -> DataFrame:
    """Send one request per batch (batches bounded by ``number_batches``) and
    return (batch_no, rows, status, error). Bodies are built and sent inside the
    tasks, one group per batch, with lines in the order of ``row_no``."""
    import gzip as gz

    def send(pdf: "pd.DataFrame") -> "pd.DataFrame":
        batch_no = int(pdf[batch_col].iloc[0])
        body = render_body(pdf.sort_values("row_no")[line_col].tolist(), protocol, header)
        headers = {"Content-Type": "application/json" if protocol.startswith("json") else "text/plain"}
        if gzip_body:
            body = gz.compress(body)
            headers["Content-Encoding"] = "gzip"
        status, err = _post(transport, url, batch_no, body, headers, tries)
        return pd.DataFrame({"batch_no": [batch_no], "rows": [len(pdf)], "status": [status], "error": [err]})

    return (batched.select(batch_col, line_col, "row_no").groupBy(batch_col)
            .applyInPandas(send, "batch_no int, rows long, status int, error string"))


def send_all(batched: DataFrame, url: str, report_dir: str, **options) -> None:
    """``write_http``, with each request's outcome written to ``report_dir``. Raises
    an error if any request failed, after all have been tried."""
    write_http(batched, url, **options).write.mode("overwrite").parquet(report_dir)
    report = batched.sparkSession.read.parquet(report_dir)
    failed = report.filter("status IS NULL OR status >= 400").count()
    if failed:
        raise RuntimeError(f"{failed} requests failed; {report_dir} lists them")


def write_rendered(rendered: DataFrame, text_col: str, out_dir: str, partition_by: str | None = None,
                   max_records: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """Write rendered rows once and export their text from that copy.

    The rows (keys and rendered text) are written as a Parquet manifest beside
    the export, the text files are written from the manifest, and the manifest
    is returned, so the rendering runs once and the result shows exactly what
    was exported. ``max_bytes`` bounds file size: the record count per file is
    set from the longest line. ``partition_by`` names the folder of each row.
    """
    spark = rendered.sparkSession
    manifest = out_dir.rstrip("/") + "-rows"
    rendered.write.mode("overwrite").parquet(manifest)
    rows = spark.read.parquet(manifest)
    if partition_by:
        write_named(rows, F.col(partition_by), F.col(text_col), out_dir, folders=True)
        return rows
    if max_bytes:
        longest = int(rows.agg(F.coalesce(F.max(F.octet_length(text_col)), F.lit(1))).first()[0])
        max_records = max(1, max_bytes // (longest + 1))
    writer = rows.select(text_col).write.mode("overwrite")
    if max_records:
        writer = writer.option("maxRecordsPerFile", max_records)
    writer.text(out_dir)
    return rows


def _escape_tag(c: Column) -> Column:
    return F.regexp_replace(c, r"([, =])", r"\\$1")


def line_protocol(df: DataFrame, measurement: str, tags: list[str], fields: list[str], ts: str,
                  precision: str = "ns") -> Column:
    """A line-protocol point per row: measurement, sorted escaped tags, sorted
    fields (integers with 'i', text quoted, floats as plain decimals) and the
    time in the given precision; null when the row has no field."""
    scale = {"ns": 1000, "us": 1, "ms": None, "s": None}[precision]
    tag_txt = F.concat(*[F.when(F.col(t).isNotNull() & (F.col(t).cast("string") != ""),
                                F.concat(F.lit(","), F.lit(t), F.lit("="), _escape_tag(F.col(t).cast("string"))))
                         .otherwise(F.lit("")) for t in sorted(tags)])
    parts = []
    for f in sorted(fields):
        dtype = df.schema[f].dataType
        c = F.col(f"`{f}`")
        if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
            v = F.concat(c.cast("string"), F.lit("i"))
        elif isinstance(dtype, (T.DoubleType, T.FloatType)):
            v = plain_number(c.cast("double"))
        elif isinstance(dtype, T.BooleanType):
            v = F.when(c, F.lit("true")).otherwise(F.lit("false"))
        else:
            v = F.concat(F.lit('"'), F.regexp_replace(c.cast("string"), r'(["\\])', r"\\$1"), F.lit('"'))
        parts.append(F.when(c.isNotNull(), F.concat(F.lit(f + "="), v)))
    field_parts = F.array_compact(F.array(*parts))
    micros = F.unix_micros(F.col(ts))
    if precision == "ms":
        stamp = F.floor(micros / 1000)
    elif precision == "s":
        stamp = F.floor(micros / 1_000_000)
    else:
        stamp = micros * F.lit(scale)
    line = F.concat(F.lit(measurement), tag_txt, F.lit(" "), F.array_join(field_parts, ","), F.lit(" "),
                    stamp.cast("bigint").cast("string"))
    return F.when(F.size(field_parts) > 0, line)
