"""Personal data: patterns propose spans, checksums confirm them, context scores them.

Everything is built from SQL functions, so texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import corpus_table


def digits_of(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """From the right, every second digit counts double, less 9 if above 9; the sum
    ends in 0."""
    def part(i: Column) -> Column:
        value = F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(value > 9, value - 9).otherwise(value)

    total = F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), part), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """With its first four characters last and letters as 10 to 35, the number leaves 1."""
    moved = F.concat(F.substring(account, 5, 1000), F.left(account, F.lit(4)))

    def add(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``hint`` is a cheap test that a text must pass to be searched at all. ``confirm``
    is the validator. A hit scores ``score``, and 0.3 more if a word of ``context``
    stands shortly before it or before the list of hits that it goes on.
    """

    name: str
    pattern: str
    hint: str
    confirm: Callable[[Column], Column]
    score: float
    context: str


# Loops are possessive, which finds the same spans, keeps the matcher's stack flat on
# very long runs and never retries them. \G lets a match begin where the last ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
LOCAL_PHONE = r"(?<![0-9+(-])\(?[0-9]{3}\)?[\x20-][0-9]{3}-[0-9]{4}(?![0-9-])"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Reported whatever their score.
BASE = (
    Kind("email", EMAIL, "@", lambda hit: F.lit(True), 0.7, "mail|write|contact"),
    Kind("ip", IP, r"[0-9]\.[0-9]", lambda hit: hit.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), 0.6, "ip|address|host|server"),
    Kind("card", CARD, r"[0-9](?:[\x20-]?[0-9]){11}",
         lambda hit: F.length(digits_of(hit)).between(12, 19) & passes_luhn(digits_of(hit)), 0.7, "card|visa|credit|pay"),
    Kind("phone", PHONE, r"\+[0-9]", lambda hit: F.length(digits_of(hit)).between(9, 15), 0.6, "phone|tel|call|mobile|fax"),
)
# Reported from ``least_score`` on, where they touch no span of the kinds above.
FURTHER = (
    Kind("iban", IBAN, "[A-Z]{2}[0-9]{2}", lambda hit: passes_mod_97(F.replace(hit, F.lit(" "), F.lit(""))), 0.7,
         "iban|account|bank|konto"),
    Kind("local_phone", LOCAL_PHONE, "[0-9]{3}-[0-9]{4}", lambda hit: F.lit(True), 0.3, "phone|tel|call|mobile|fax"),
)
SPAN = "array<struct<start:int,rank:int,end:int,kind:string,text:string,score:double>>"
CONTEXT_LENGTH = 40


def find_kind(text: Column, kind: Kind, rank: int) -> Column:
    """All confirmed hits of one kind, leftmost first and without overlap.

    A split by the same pattern gives the texts between the hits; the lengths of both
    add up to the hits' places, in code points. Context is looked for in the
    CONTEXT_LENGTH characters before a hit, earlier hits included. A hit that follows
    one with context within that length has it too, so one word serves a whole list.
    """
    hits = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.split(text, kind.pattern, -1)

    def place(state: Column, pair: Column) -> Column:
        start = state.at + F.length(pair.gap)
        end = start + F.length(pair.hit)
        before = F.right(F.concat(state.before, pair.gap), F.lit(CONTEXT_LENGTH))
        near = (state.near & (F.length(pair.gap) <= CONTEXT_LENGTH)) | F.lower(before).rlike(rf"\b(?:{kind.context})")
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"),
                        pair.hit.alias("text"), F.when(near, kind.score + 0.3).otherwise(kind.score).alias("score"))
        last = F.right(F.concat(before, pair.hit), F.lit(CONTEXT_LENGTH))
        return F.struct(end.alias("at"), last.alias("before"), near.alias("near"),
                        F.concat(state.spans, F.array(span)).alias("spans"))

    # The text after the last hit has no partner; its pair is left out.
    pairs = F.zip_with(gaps, hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    pairs = F.slice(pairs, F.lit(1), F.size(hits))
    none = F.lit(None).cast(SPAN)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.lit(False).alias("near"),
                     F.coalesce(none, F.array().cast(SPAN)).alias("spans"))
    placed = F.aggregate(pairs, start, place, lambda state: state.spans)
    return F.when(text.rlike(kind.hint), F.filter(placed, lambda span: kind.confirm(span.text))).otherwise(F.array().cast(SPAN))


def find_personal_data(docs: DataFrame, text: str = "text", least_score: float = 0.5) -> DataFrame:
    """``docs`` with ``base_spans`` and ``all_spans``, arrays of structs sorted by start.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind``, ``text``
    and ``score``. A null text has none. Input columns of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    kinds = [*BASE, *FURTHER]
    found = docs.withColumns({f"__{kind.name}": find_kind(body, kind, rank) for rank, kind in enumerate(kinds)})
    base = F.array_sort(F.concat(*[F.col(f"__{kind.name}") for kind in BASE]))
    found = found.withColumn("base_spans", base)

    def apart(span: Column) -> Column:
        return ~F.exists("base_spans", lambda other: (other.start < span.end) & (span.start < other.end))

    more = F.filter(F.concat(*[F.col(f"__{kind.name}") for kind in FURTHER]),
                    lambda span: (span.score >= least_score) & apart(span))
    return found.withColumn("all_spans", F.array_sort(F.concat("base_spans", more))).drop(*[f"__{k.name}" for k in kinds])


def listed(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def count_of(kind: str) -> Column:
    return F.size(F.filter("base_spans", lambda span: span.kind == kind)).cast("long")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document: counts per kind and all spans."""
    found = find_personal_data(corpus_table(spark, data_dir).select("doc_id", "text"))
    counts = [count_of(kind.name).alias(f"n_{kind.name}") for kind in BASE]
    return found.select("doc_id", *counts, F.sha2(listed("base_spans"), 256).alias("base_sha256"),
                        listed("all_spans").alias("spans"))
