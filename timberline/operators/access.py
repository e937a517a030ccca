"""Access-log structuring from an nginx ``log_format`` directive.

The directive is compiled once, on the driver, into one anchored regular
expression: each ``$variable`` runs up to the next literal character of the
format (the last one to the end of the line). The line is matched once and the
captures are typed with ``try_cast``; a cast that fails nulls only that field.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col_of, regex_groups
from .quarantine import finish

# Default nginx "combined" format followed by the request time.
COMBINED_WITH_TIME = (
    '$remote_addr - $remote_user [$time_local] "$request" $status $body_bytes_sent '
    '"$http_referer" "$http_user_agent" $request_time'
)

# Types of the well-known nginx variables; the rest stay text.
NGINX_TYPES = {
    "status": "long",
    "body_bytes_sent": "long",
    "bytes_sent": "long",
    "request_length": "long",
    "connection": "long",
    "connection_requests": "long",
    "upstream_status": "long",
    "request_time": "double",
    "upstream_response_time": "double",
    "upstream_connect_time": "double",
    "upstream_header_time": "double",
    "time_local": "date",
    "time_iso8601": "date",
}

_VAR = re.compile(r"\$([A-Za-z0-9_]+)")


def compile_log_format(log_format: str) -> tuple[str, list[str]]:
    """(anchored regex, variable names) for an nginx ``log_format`` string.

    A directive spread over several lines (quoted pieces) is joined first.
    """
    fmt = " ".join(part.strip().strip("'") for part in log_format.strip().splitlines())
    names: list[str] = []
    out = ["^"]
    pos = 0
    matches = list(_VAR.finditer(fmt))
    for i, m in enumerate(matches):
        out.append(re.escape(fmt[pos:m.start()]))
        names.append(m.group(1))
        nxt = fmt[m.end():m.end() + 1]
        if i == len(matches) - 1 and m.end() == len(fmt):
            out.append("(.*)")
        elif nxt:
            out.append("([^" + re.escape(nxt) + "]*)")
        else:
            out.append("(.*?)")
        pos = m.end()
    out.append(re.escape(fmt[pos:]))
    out.append(r"\z")
    return "(?s)" + "".join(out), names


def _typed(text: Column, kind: str) -> Column:
    if kind == "long":
        return F.when(text == "-", F.lit(0).cast("bigint")).otherwise(text.try_cast("bigint"))
    if kind == "double":
        return F.when(text == "-", F.lit(0.0)).otherwise(text.try_cast("double"))
    if kind == "date":
        return F.coalesce(
            F.try_to_timestamp(text, F.lit("dd/MMM/yyyy:HH:mm:ss Z")),
            F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        )
    return text


def structure_nginx(df: DataFrame, keys: list[str], log_format: str = COMBINED_WITH_TIME,
                    value_col: str = "value", types: dict[str, str] | None = None,
                    keep_raw: bool = False) -> DataFrame:
    """Typed access rows plus rejected lines, in one table (see ``quarantine``).

    ``keys`` are carried through unchanged (for example host, source, seq).
    In numeric fields '-' is 0; strings keep '-' as written.
    """
    pattern, names = compile_log_format(log_format)
    kinds = dict(NGINX_TYPES)
    kinds.update(types or {})
    value = col_of(value_col)
    staged = df.select(*keys, value.alias("__line"),
                       regex_groups("__line", pattern, len(names)).alias("__g"),
                       F.col("__line").rlike(pattern).alias("__ok"))
    parsed = {name: _typed(F.col("__g")[i], kinds.get(name, "string")) for i, name in enumerate(names)}
    return finish(staged, keys, F.col("__ok"), F.col("__line"), parsed, keep_raw=keep_raw)
