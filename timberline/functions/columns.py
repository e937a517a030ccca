"""Column-expression helpers shared by the operators.

Everything here returns a ``pyspark.sql.Column`` so that the work stays inside
Catalyst and whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware "only whitespace" test for a line.
_BLANK = r"(?U)^\s*\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True when the text is empty or holds only whitespace (null stays null)."""
    return col_of(c).rlike(_BLANK)


def strip_rotation(c: str | Column) -> Column:
    """The path without a trailing '.1' rotation suffix."""
    return F.regexp_replace(col_of(c), r"\.1\z", "")


def path_endswith(c: str | Column, suffix: str) -> Column:
    """Path, minus a '.1' rotation suffix, ends with ``suffix``."""
    return col_of(c).rlike(re.escape(suffix) + r"(\.1)?\z")


def nullif_empty(c: str | Column) -> Column:
    return F.nullif(col_of(c), F.lit(""))


def utc_floor(ts: str | Column, seconds: int) -> Column:
    """Floor an instant to a multiple of ``seconds`` since the epoch.

    Pure integer arithmetic on microseconds, so the result does not depend on the
    session time zone.
    """
    step = int(seconds) * 1_000_000
    micros = F.unix_micros(col_of(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def epoch_seconds_to_ts(c: str | Column) -> Column:
    return F.timestamp_seconds(col_of(c))


def long_or_dash_zero(c: str | Column) -> Column:
    """Numeric text as a long, where '-' means 0 and other junk means null."""
    c = col_of(c)
    return F.when(c == "-", F.lit(0).cast("bigint")).otherwise(c.try_cast("bigint"))


def double_or_dash_zero(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(c == "-", F.lit(0.0)).otherwise(c.try_cast("double"))


def regex_groups(c: str | Column, pattern: str, n: int) -> Column:
    """The ``n`` capture groups of ``pattern`` as an array of strings.

    One regex pass fills every group: the match is rewritten into the group texts
    joined by a separator and then split. A line that itself holds the separator
    falls back to one extraction per group, so the result is always exact. The
    caller tests the match separately (``rlike``); unmatched optional groups are ''.
    """
    c = col_of(c)
    sep = "\u0001"
    template = sep.join(f"${i}" for i in range(1, n + 1))
    parts = F.split(F.regexp_replace(c, pattern, template), sep, -1)
    per_group = F.array(*[F.regexp_extract(c, pattern, i) for i in range(1, n + 1)])
    return F.when(c.contains(sep), per_group).otherwise(parts)
