"""Jobs over nginx-style access logs landed in ``log_lines``.

The typed access table is the base of most jobs here: lines of files named
``.../access.log`` (or the rotated ``.../access.log.1``) are de-duplicated on
(host, source, seq), blank lines are dropped, and each line is matched once
against the compiled ``log_format``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import is_blank, path_endswith, utc_floor
from ..operators import strings
from ..operators.access import COMBINED_WITH_TIME, structure_nginx
from ..operators.enrich import enrich_ip, enrich_user_agent
from ..operators.fields import filter_rows
from ..operators.grok import structure_grok
from ..operators.quarantine import pipeline_stats
from ..session import prepare
from ..sources.tables import distinct_lines, log_files, read_table

KEYS = ["host", "source", "seq"]
ACCESS_SUFFIX = "/access.log"


def access_lines(spark: SparkSession, data_dir: str, drop_blank: bool = True) -> DataFrame:
    lines = read_table(prepare(spark), data_dir, "log_lines")
    return log_files(lines, suffix=ACCESS_SUFFIX, drop_blank=drop_blank)


def nginx_access_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed access table with rejected lines flagged (``rejected``, ``raw``)."""
    return structure_nginx(access_lines(spark, data_dir), KEYS, COMBINED_WITH_TIME)


def good_access_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return nginx_access_table(spark, data_dir).filter(~F.col("rejected"))


def request_path(request: str = "request"):
    """Second space-separated token of the request line, up to its first '?'."""
    target = F.get(F.split(F.col(request), " ", -1), 1)
    return F.substring_index(target, "?", 1)


# Reference SQL (DuckDB) for the typed access table, written from the log
# format's description rather than from the compiled pattern.
NGINX_ACCESS_SQL = r"""
WITH lines AS (
  SELECT DISTINCT ON (host, source, seq) host, source, seq, value
  FROM log_lines
  WHERE regexp_matches(source, '/access\.log(\.1)?$')
    AND NOT regexp_matches(value, '^\s*$')
), m AS (
  SELECT host, source, seq, value,
    regexp_matches(value, '^([^ ]*) - ([^ ]*) \[([^\]]*)\] "([^"]*)" ([^ ]*) ([^ ]*) "([^"]*)" "([^"]*)" (.*)$') AS ok,
    regexp_extract(value, '^([^ ]*) - ([^ ]*) \[([^\]]*)\] "([^"]*)" ([^ ]*) ([^ ]*) "([^"]*)" "([^"]*)" (.*)$',
      ['ra', 'ru', 'tl', 'rq', 'st', 'bb', 'rf', 'ua', 'rt']) AS g
  FROM lines
)
SELECT host, source, seq,
  CASE WHEN ok THEN g.ra END AS remote_addr,
  CASE WHEN ok THEN g.ru END AS remote_user,
  CASE WHEN ok THEN try_strptime(g.tl, '%d/%b/%Y:%H:%M:%S %z') END AS time_local,
  CASE WHEN ok THEN g.rq END AS request,
  CASE WHEN ok THEN CASE WHEN g.st = '-' THEN 0 ELSE try_cast(g.st AS BIGINT) END END AS status,
  CASE WHEN ok THEN CASE WHEN g.bb = '-' THEN 0 ELSE try_cast(g.bb AS BIGINT) END END AS body_bytes_sent,
  CASE WHEN ok THEN g.rf END AS http_referer,
  CASE WHEN ok THEN g.ua END AS http_user_agent,
  CASE WHEN ok THEN CASE WHEN g.rt = '-' THEN 0 ELSE try_cast(g.rt AS DOUBLE) END END AS request_time,
  NOT ok AS rejected,
  CASE WHEN NOT ok THEN value END AS raw
FROM m
"""

# Server errors per request path and hour, from the SQL access table above.
FAILING_PATHS_HOURLY_SQL = f"""
WITH access AS ({NGINX_ACCESS_SQL})
SELECT date_trunc('hour', time_local) AS hour,
       split_part(split_part(request, ' ', 2), '?', 1) AS path,
       count(*) AS requests,
       coalesce(sum(body_bytes_sent), 0) AS bytes
FROM access
WHERE NOT rejected AND status BETWEEN 500 AND 599
GROUP BY 1, 2
"""


# Per-file read and parse counters, from the distinct lines and the SQL
# access table.
INGEST_STATS_SQL = f"""
WITH lines AS (
  SELECT DISTINCT ON (host, source, seq) host, source, seq, value FROM log_lines
  WHERE regexp_matches(source, '/access\\.log(\\.1)?$')
), acc AS ({NGINX_ACCESS_SQL}),
r AS (SELECT host, source, count(*) AS lines_read, sum(strlen(value)) AS bytes_read FROM lines GROUP BY 1, 2),
p AS (SELECT host, source, count(*) FILTER (WHERE NOT rejected) AS parse_success,
        count(*) FILTER (WHERE rejected) AS parse_errors, max(seq) FILTER (WHERE rejected) AS last_error_seq
      FROM acc GROUP BY 1, 2)
SELECT r.host, r.source, lines_read, bytes_read, coalesce(parse_success, 0) AS parse_success,
       coalesce(parse_errors, 0) AS parse_errors, last_error_seq
FROM r LEFT JOIN p ON r.host = p.host AND r.source = p.source
"""

REGEX_REPLACE_SQL = r"""
SELECT DISTINCT ON (host, source, seq) host, source, seq,
  regexp_replace(value, '(\d{1,3})\.(\d{1,3})\.\d{1,3}\.\d{1,3}', '\1.\2.x.x', 'g') AS value
FROM log_lines WHERE regexp_matches(source, '/access\.log(\.1)?$')
"""

RAW_LINE_INGEST_SQL = r"""
SELECT DISTINCT ON (host, source, seq) host, source, seq, value AS raw,
  TIMESTAMPTZ '2026-03-09 00:00:00+00' AS timestamp
FROM log_lines WHERE NOT regexp_matches(value, '^\s*$')
"""

LINE_KEEP_DROP_SQL = """
SELECT DISTINCT ON (host, source, seq) host, source, seq, value
FROM log_lines WHERE contains(value, 'ERROR') AND NOT contains(value, 'timeout')
"""

IP_LOCATION_ENRICH_SQL = f"""
WITH acc AS ({NGINX_ACCESS_SQL}),
g AS (SELECT host, source, seq, remote_addr, trim(remote_addr) AS t FROM acc WHERE NOT rejected),
n AS (SELECT *, CASE WHEN regexp_matches(t, '^\\d{{1,3}}\\.\\d{{1,3}}\\.\\d{{1,3}}\\.\\d{{1,3}}$')
                     THEN string_split(t, '.') END AS parts FROM g),
v AS (SELECT *, CASE WHEN parts IS NOT NULL AND CAST(parts[1] AS INT) <= 255 AND CAST(parts[2] AS INT) <= 255
                      AND CAST(parts[3] AS INT) <= 255 AND CAST(parts[4] AS INT) <= 255
                     THEN CAST(parts[1] AS BIGINT) * 16777216 + CAST(parts[2] AS BIGINT) * 65536
                          + CAST(parts[3] AS BIGINT) * 256 + CAST(parts[4] AS BIGINT) END AS ipn FROM n)
SELECT v.host, v.source, v.seq, v.remote_addr,
  CASE WHEN r.country = '' THEN 'N/A' ELSE r.country END AS Country,
  CASE WHEN r.region = '' THEN 'N/A' ELSE r.region END AS Region,
  CASE WHEN r.city = '' THEN 'N/A' ELSE r.city END AS City,
  CASE WHEN r.isp = '' THEN 'N/A' ELSE r.isp END AS Isp,
  r.country_code AS CountryCode, r.latitude AS Latitude, r.longitude AS Longitude, r.district_code AS DistrictCode,
  CASE WHEN v.ipn IS NULL THEN 'invalid ip' END AS error
FROM v LEFT JOIN ip_ranges r ON v.ipn BETWEEN r.start_ip AND r.end_ip
"""


def failing_paths_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which request paths fail most, per hour.

    Server errors (status 5xx) of the typed access table are counted per
    (hour, path) with the sum of body bytes. The aggregation is partial on the
    map side, so only one small row per (task, hour, path) is shuffled.
    """
    # One reference to the parsed status: the filter is pushed below the
    # de-duplication shuffle (only server errors move), and each reference
    # there re-runs the parse, so a single comparison keeps it to one.
    good = good_access_rows(spark, data_dir).filter(F.floor(F.col("status") / 100) == 5)
    return (good
            .select(utc_floor("time_local", 3600).alias("hour"),
                    request_path().alias("path"),
                    F.col("body_bytes_sent"))
            .groupBy("hour", "path")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.coalesce(F.sum("body_bytes_sent"), F.lit(0)).cast("bigint").alias("bytes")))


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file read and parse counters of the access structuring job.

    lines_read and bytes_read count every distinct line, blank ones included;
    parse_success and parse_errors count the good and rejected rows, and
    last_error_seq is the largest seq of a rejected line.
    """
    lines = access_lines(spark, data_dir, drop_blank=False)
    parsed = structure_nginx(lines.filter(~is_blank("value")), KEYS, COMBINED_WITH_TIME)
    return pipeline_stats(lines, parsed, ["host", "source"])


def regex_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the last two parts of IPv4-looking addresses in raw access lines."""
    lines = read_table(prepare(spark), data_dir, "log_lines").filter(path_endswith("source", ACCESS_SUFFIX))
    lines = distinct_lines(lines)
    return lines.select(*KEYS, strings.replace_col(
        "value", r"(\d{1,3})\.(\d{1,3})\.\d{1,3}\.\d{1,3}", "$1.$2.x.x").alias("value"))


def stage_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Run the access structuring job on ``n`` input lines (at most 100) and
    return the rows it would produce; nothing is written.

    The limit is applied to the input, before the parse, so a preview reads only
    a few partitions.
    """
    n = max(0, min(int(n), 100))
    sample = access_lines(spark, data_dir).limit(n)
    table = structure_nginx(sample, KEYS, COMBINED_WITH_TIME)
    return table.select(*KEYS, "remote_addr", "time_local", "request", "status",
                        "body_bytes_sent", "rejected", "raw")


def field_pattern_filter(spark: SparkSession, data_dir: str, mode: str = "remove") -> DataFrame:
    """Remove access rows whose user agent or request mentions a bot."""
    good = good_access_rows(spark, data_dir)
    out = filter_rows(good, ["http_user_agent", "request"], "bot|crawler|HealthCheck", mode=mode)
    return out.select(*KEYS, "request", "http_user_agent", "status")


def literal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the request line on single spaces into a list, keeping empty pieces."""
    good = good_access_rows(spark, data_dir)
    return good.select(*KEYS, "request", strings.split_col("request", " ").alias("request_parts"))


def url_codec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the percent-encoded request line; a malformed escape keeps the input and sets error."""
    good = good_access_rows(spark, data_dir).select(*KEYS, "request")
    return strings.url_codec(good, "request", mode="decode", new="request_decoded")


URL_PARAM_KEYS = ["q", "page", "id", "ref", "utm_source"]


def url_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path, host and the q, page, id, ref and utm_source parameters of each request URL."""
    good = good_access_rows(spark, data_dir).select(*KEYS, "request")
    url = F.get(F.split(F.col("request"), " ", -1), 1)
    out = strings.url_params(good, url, "request", URL_PARAM_KEYS)
    return out.select(*KEYS, "request_url_param_path", "request_url_param_host",
                      *[f"request_{k}" for k in URL_PARAM_KEYS], "error")


def raw_line_ingest(spark: SparkSession, data_dir: str, now: str = "2026-03-09T00:00:00Z") -> DataFrame:
    """Every non-blank line unparsed, with the ingest time ``now``."""
    lines = read_table(prepare(spark), data_dir, "log_lines")
    lines = distinct_lines(lines).filter(~is_blank("value"))
    return lines.select(*KEYS, F.col("value").alias("raw"),
                        F.to_timestamp(F.lit(now)).alias("timestamp"))


def line_keep_drop(spark: SparkSession, data_dir: str, keep: str = "ERROR", drop: str = "timeout") -> DataFrame:
    """Raw-line filter before parsing: keep lines with one text, drop another."""
    lines = read_table(prepare(spark), data_dir, "log_lines")
    lines = lines.filter(F.col("value").contains(keep) & ~F.col("value").contains(drop))
    return distinct_lines(lines).select(*KEYS, "value")


def discard_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume every raw row into the no-op sink and report how many there were.

    The count is taken with an observation on the write itself, so the rows
    are read and transformed exactly once and nothing is stored.
    """
    from ..operators.sinks import write_noop
    n = write_noop(raw_line_ingest(spark, data_dir))
    return spark.createDataFrame([(n,)], "rows_consumed bigint")


def combined_log_grok_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """httpd combined access logs structured with the combined-log grok preset."""
    lines = read_table(prepare(spark), data_dir, "log_lines")
    lines = log_files(lines, suffix="/access_log")
    table = structure_grok(lines, KEYS, ["%{COMBINEDAPACHELOG}"])
    return table.select(*KEYS, "clientip", "ident", "auth", "timestamp", "verb", "request", "httpversion",
                        "rawrequest", "response", "bytes", "referrer", "agent", "rejected", "raw")


def ip_location_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client location from the IPv4 range table for every access row."""
    good = good_access_rows(spark, data_dir).select(*KEYS, "remote_addr")
    ranges = read_table(spark, data_dir, "ip_ranges")
    return enrich_ip(good, "remote_addr", ranges)


def user_agent_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browser, OS and device family and versions from the agent rule table."""
    good = good_access_rows(spark, data_dir).select(*KEYS, "http_user_agent")
    rules = read_table(spark, data_dir, "agent_rules")
    out = enrich_user_agent(good, "http_user_agent", rules)
    return out.withColumn("UA_OS_PatchMinor", F.lit(None).cast("string")).select(
        *KEYS, "http_user_agent", "UA_Family", "UA_Major", "UA_Minor", "UA_Patch", "UA_OS_Family", "UA_OS_Major",
        "UA_OS_Minor", "UA_OS_Patch", "UA_OS_PatchMinor", "UA_Device_Family", "UA_Device_Brand", "UA_Device_Model")


def enriched_access_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access rows with method, path, client location and browser and OS."""
    good = good_access_rows(spark, data_dir).select(
        *KEYS, "time_local", F.get(F.split("request", " ", -1), 0).alias("method"), request_path().alias("path"),
        "status", "body_bytes_sent", "remote_addr", "http_user_agent")
    ranges = read_table(spark, data_dir, "ip_ranges")
    located = enrich_ip(good, "remote_addr", ranges,
                        names={"country": "country", "region": "region", "city": "city", "isp": "isp"})
    rules = read_table(spark, data_dir, "agent_rules")
    parts = {"agent": ["ua_family", "ua_major"], "os": ["os_family"], "device": ["device_family"]}
    out = enrich_user_agent(located, "http_user_agent", rules, parts=parts)
    return out.select(*KEYS, "time_local", "method", "path", "status", "body_bytes_sent", "country", "region",
                      "city", "isp", "ua_family", "ua_major", "os_family", "device_family")


LITERAL_SPLIT_SQL = f"""
WITH acc AS ({NGINX_ACCESS_SQL})
SELECT host, source, seq, request, string_split(request, ' ') AS request_parts FROM acc WHERE NOT rejected
"""

FIELD_PATTERN_FILTER_SQL = f"""
WITH acc AS ({NGINX_ACCESS_SQL})
SELECT host, source, seq, request, http_user_agent, status FROM acc
WHERE NOT rejected
  AND NOT (coalesce(regexp_matches(http_user_agent, 'bot|crawler|HealthCheck'), false)
           OR coalesce(regexp_matches(request, 'bot|crawler|HealthCheck'), false))
"""

URL_CODEC_SQL = f"""
WITH acc AS ({NGINX_ACCESS_SQL}),
g AS (SELECT host, source, seq, request,
        regexp_matches(request, '%($|.$|[^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f])') AS bad FROM acc WHERE NOT rejected)
SELECT host, source, seq, request,
  CASE WHEN bad THEN request ELSE url_decode(replace(request, '+', ' ')) END AS request_decoded,
  CASE WHEN bad THEN 'invalid URL escape' END AS error
FROM g
"""


# Agent rules joined to every access row in DuckDB: the lowest-priority rule
# whose regex is found wins per kind; '$n' takes capture n, and a missing
# replacement takes capture 1 (family) or k+1 (part k).
USER_AGENT_ENRICH_SQL = f"""
WITH acc AS ({NGINX_ACCESS_SQL}),
g AS (SELECT host, source, seq, http_user_agent AS ua FROM acc WHERE NOT rejected),
m AS (SELECT g.host, g.source, g.seq, g.ua, r.kind, r.priority, r.rule_id, r.regex,
        r.family_replacement AS fr, r.v1_replacement AS r1, r.v2_replacement AS r2, r.v3_replacement AS r3
      FROM g JOIN agent_rules r ON regexp_matches(g.ua, r.regex)),
b AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY host, source, seq, kind ORDER BY priority, rule_id) = 1),
v AS (SELECT host, source, seq, kind,
  nullif(CASE WHEN fr IS NULL THEN regexp_extract(ua, regex, 1) ELSE trim(replace(replace(replace(replace(replace(replace(replace(replace(replace(fr, '$9', regexp_extract(ua, regex, 9)), '$8', regexp_extract(ua, regex, 8)), '$7', regexp_extract(ua, regex, 7)), '$6', regexp_extract(ua, regex, 6)), '$5', regexp_extract(ua, regex, 5)), '$4', regexp_extract(ua, regex, 4)), '$3', regexp_extract(ua, regex, 3)), '$2', regexp_extract(ua, regex, 2)), '$1', regexp_extract(ua, regex, 1))) END, '') AS f,
  nullif(CASE WHEN r1 IS NULL THEN regexp_extract(ua, regex, 2) ELSE trim(replace(replace(replace(replace(replace(replace(replace(replace(replace(r1, '$9', regexp_extract(ua, regex, 9)), '$8', regexp_extract(ua, regex, 8)), '$7', regexp_extract(ua, regex, 7)), '$6', regexp_extract(ua, regex, 6)), '$5', regexp_extract(ua, regex, 5)), '$4', regexp_extract(ua, regex, 4)), '$3', regexp_extract(ua, regex, 3)), '$2', regexp_extract(ua, regex, 2)), '$1', regexp_extract(ua, regex, 1))) END, '') AS p1,
  nullif(CASE WHEN r2 IS NULL THEN regexp_extract(ua, regex, 3) ELSE trim(replace(replace(replace(replace(replace(replace(replace(replace(replace(r2, '$9', regexp_extract(ua, regex, 9)), '$8', regexp_extract(ua, regex, 8)), '$7', regexp_extract(ua, regex, 7)), '$6', regexp_extract(ua, regex, 6)), '$5', regexp_extract(ua, regex, 5)), '$4', regexp_extract(ua, regex, 4)), '$3', regexp_extract(ua, regex, 3)), '$2', regexp_extract(ua, regex, 2)), '$1', regexp_extract(ua, regex, 1))) END, '') AS p2,
  nullif(CASE WHEN r3 IS NULL THEN regexp_extract(ua, regex, 4) ELSE trim(replace(replace(replace(replace(replace(replace(replace(replace(replace(r3, '$9', regexp_extract(ua, regex, 9)), '$8', regexp_extract(ua, regex, 8)), '$7', regexp_extract(ua, regex, 7)), '$6', regexp_extract(ua, regex, 6)), '$5', regexp_extract(ua, regex, 5)), '$4', regexp_extract(ua, regex, 4)), '$3', regexp_extract(ua, regex, 3)), '$2', regexp_extract(ua, regex, 2)), '$1', regexp_extract(ua, regex, 1))) END, '') AS p3
  FROM b)
SELECT g.host, g.source, g.seq, g.ua AS http_user_agent,
  CASE WHEN a.seq IS NULL THEN 'Other' ELSE a.f END AS UA_Family, a.p1 AS UA_Major, a.p2 AS UA_Minor,
  a.p3 AS UA_Patch,
  CASE WHEN o.seq IS NULL THEN 'Other' ELSE o.f END AS UA_OS_Family, o.p1 AS UA_OS_Major, o.p2 AS UA_OS_Minor,
  o.p3 AS UA_OS_Patch, CAST(NULL AS VARCHAR) AS UA_OS_PatchMinor,
  CASE WHEN d.seq IS NULL THEN 'Other' ELSE d.f END AS UA_Device_Family, d.p1 AS UA_Device_Brand,
  d.p2 AS UA_Device_Model
FROM g
LEFT JOIN v a ON a.host = g.host AND a.source = g.source AND a.seq = g.seq AND a.kind = 'agent'
LEFT JOIN v o ON o.host = g.host AND o.source = g.source AND o.seq = g.seq AND o.kind = 'os'
LEFT JOIN v d ON d.host = g.host AND d.source = g.source AND d.seq = g.seq AND d.kind = 'device'
"""

ENRICHED_ACCESS_TABLE_SQL = f"""
WITH acc AS ({NGINX_ACCESS_SQL}),
ip AS ({IP_LOCATION_ENRICH_SQL}),
ua AS ({USER_AGENT_ENRICH_SQL})
SELECT a.host, a.source, a.seq, a.time_local, split_part(a.request, ' ', 1) AS method,
  CASE WHEN len(string_split(a.request, ' ')) >= 2 THEN split_part(split_part(a.request, ' ', 2), '?', 1) END AS path,
  a.status, a.body_bytes_sent, ip.Country AS country, ip.Region AS region, ip.City AS city, ip.Isp AS isp,
  ua.UA_Family AS ua_family, ua.UA_Major AS ua_major, ua.UA_OS_Family AS os_family,
  ua.UA_Device_Family AS device_family
FROM acc a JOIN ip ON a.host = ip.host AND a.source = ip.source AND a.seq = ip.seq
JOIN ua ON a.host = ua.host AND a.source = ua.source AND a.seq = ua.seq
WHERE NOT a.rejected
"""

DISCARD_SINK_SQL = f"""
WITH r AS ({RAW_LINE_INGEST_SQL})
SELECT count(*) AS rows_consumed FROM r
"""

URL_PARAMS_SQL = f"""
WITH acc AS ({NGINX_ACCESS_SQL}),
g AS (SELECT host, source, seq,
        CASE WHEN len(string_split(request, ' ')) >= 2 THEN string_split(request, ' ')[2] END AS u
      FROM acc WHERE NOT rejected),
a AS (SELECT *, coalesce(strpos(u, '?') > 0, false) AS has_q FROM g),
b AS (SELECT *, CASE WHEN has_q THEN substr(u, 1, strpos(u, '?') - 1) ELSE u END AS before,
        CASE WHEN has_q THEN substr(u, strpos(u, '?') + 1) END AS q FROM a),
c AS (SELECT *, regexp_matches(before, '^[A-Za-z][A-Za-z0-9+.-]*://') AS auth,
        regexp_extract(before, '^[A-Za-z][A-Za-z0-9+.-]*://(.*)$', 1) AS rest,
        CASE WHEN has_q THEN list_filter(string_split(q, '&'), lambda p: p <> '') END AS pairs FROM b),
d AS (SELECT *, CASE WHEN auth THEN regexp_extract(rest, '^[^/]*(.*)$', 1) ELSE before END AS raw_path,
        coalesce(list_bool_or(list_transform(pairs,
          lambda p: regexp_matches(p, '%($|.$|[^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f])'))), false) AS bad FROM c),
e AS (SELECT *, CASE WHEN regexp_matches(raw_path, '%($|.$|[^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f])') THEN raw_path
                     ELSE url_decode(raw_path) END AS dpath,
        list_transform(pairs, lambda p: struct_pack(
          k := url_decode(replace(split_part(p, '=', 1), '+', ' ')),
          v := url_decode(replace(CASE WHEN strpos(p, '=') > 0 THEN substr(p, strpos(p, '=') + 1) ELSE '' END,
                                  '+', ' ')))) AS kv FROM d),
f AS (SELECT *,
  list_transform(list_filter(kv, lambda x: x.k = 'q'), lambda x: x.v) AS v_q,
  list_transform(list_filter(kv, lambda x: x.k = 'page'), lambda x: x.v) AS v_page,
  list_transform(list_filter(kv, lambda x: x.k = 'id'), lambda x: x.v) AS v_id,
  list_transform(list_filter(kv, lambda x: x.k = 'ref'), lambda x: x.v) AS v_ref,
  list_transform(list_filter(kv, lambda x: x.k = 'utm_source'), lambda x: x.v) AS v_utm FROM e)
SELECT host, source, seq,
  CASE WHEN dpath <> '' AND (starts_with(dpath, '/') OR NOT contains(dpath, '&')) THEN dpath END
    AS request_url_param_path,
  CASE WHEN auth THEN nullif(regexp_extract(rest, '^([^/]*)', 1), '') END AS request_url_param_host,
  CASE WHEN NOT bad THEN CASE WHEN len(v_q) = 1 THEN nullif(v_q[1], '') WHEN len(v_q) > 1
    THEN array_to_string(v_q, '&') END END AS request_q,
  CASE WHEN NOT bad THEN CASE WHEN len(v_page) = 1 THEN nullif(v_page[1], '') WHEN len(v_page) > 1
    THEN array_to_string(v_page, '&') END END AS request_page,
  CASE WHEN NOT bad THEN CASE WHEN len(v_id) = 1 THEN nullif(v_id[1], '') WHEN len(v_id) > 1
    THEN array_to_string(v_id, '&') END END AS request_id,
  CASE WHEN NOT bad THEN CASE WHEN len(v_ref) = 1 THEN nullif(v_ref[1], '') WHEN len(v_ref) > 1
    THEN array_to_string(v_ref, '&') END END AS request_ref,
  CASE WHEN NOT bad THEN CASE WHEN len(v_utm) = 1 THEN nullif(v_utm[1], '') WHEN len(v_utm) > 1
    THEN array_to_string(v_utm, '&') END END AS request_utm_source,
  CASE WHEN bad THEN 'invalid query' END AS error
FROM f
"""
