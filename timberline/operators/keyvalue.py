"""key=value (logfmt) text: pairs, last-wins lookup and value typing.

Pairs are found with one ``regexp_extract_all`` pass per key and value
column; a double-quoted value keeps its spaces and loses its quotes. Pairs
with empty values are left out. Output keys are named by the caller, so the
result schema is known when the plan is built.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions.columns import col_of

# key, then '=' and either a quoted value (with backslash escapes) or a bare one.
# The loops are possessive: they need no stack, however long the value is.
PAIR = r'([^\s="]+)=("[^"\\]*+(?:\\.[^"\\]*+)*+"|[^\s"]*)'

# Text that a float parser accepts: decimal or exponent notation, inf, nan.
FLOAT_TEXT = r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity|nan))$"
# Boolean spellings accepted as true and false.
TRUE_TEXT = ["1", "t", "T", "TRUE", "true", "True"]
FALSE_TEXT = ["0", "f", "F", "FALSE", "false", "False"]


def _unquote(v: Column) -> Column:
    inner = F.substring(v, F.lit(2), F.length(v) - 2)
    inner = F.regexp_replace(F.regexp_replace(inner, r'\\"', '"'), r"\\\\", r"\\")
    return F.when(v.startswith('"') & v.endswith('"') & (F.length(v) >= 2), inner).otherwise(v)


def pairs(text: str | Column, splitter: str = "=", keep_empty: bool = False) -> Column:
    """array<struct<k string, v string>> of the pairs in the text, in order."""
    text = col_of(text)
    pattern = PAIR if splitter == "=" else PAIR.replace("=", splitter)
    keys = F.regexp_extract_all(text, F.lit(pattern), 1)
    vals = F.regexp_extract_all(text, F.lit(pattern), 2)
    zipped = F.arrays_zip(keys.alias("k"), F.transform(vals, _unquote).alias("v"))
    zipped = F.transform(zipped, lambda p: F.struct(p["k"].alias("k"), p["v"].alias("v")))
    if keep_empty:
        return zipped
    return F.filter(zipped, lambda p: p["v"] != "")


def last_value(kv: Column, key: str) -> Column:
    """The last value of ``key`` among the pairs, or null."""
    hits = F.filter(kv, lambda p: p["k"] == F.lit(key))
    return F.when(F.size(hits) > 0, F.element_at(hits, -1)["v"])


def is_number_text(v: Column) -> Column:
    return v.rlike(FLOAT_TEXT)


def is_bool_text(v: Column) -> Column:
    return v.isin(*TRUE_TEXT, *FALSE_TEXT)


def as_number(v: Column) -> Column:
    """Value read as a number, or null when it is not one."""
    return F.when(is_number_text(v), v.try_cast("double"))


def as_bool(v: Column) -> Column:
    """Value read as a boolean when it is not a number, else null."""
    return F.when(~is_number_text(v) & is_bool_text(v), v.isin(*TRUE_TEXT))


def as_text(v: Column) -> Column:
    """Value kept as text when it is neither a number nor a boolean."""
    return F.when(~is_number_text(v) & ~is_bool_text(v), v)


def typed(v: Column, kind: str) -> Column:
    if kind == "double":
        return as_number(v)
    if kind == "boolean":
        return as_bool(v)
    return as_text(v)
