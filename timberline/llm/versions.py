"""Document fingerprints: invertible Bloom lookup sketches that show what changed."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import corpus_table

# Longer paragraphs are cut into parts of so many characters. The first one is also cut
# here, so that short texts have parts to share.
PART, FIRST_CUTS = 64, (0, 8, 16, 32)
# Each digest goes to one cell in each of three tables; cells per table at first.
TABLES, FIRST_CELLS = 3, 4
MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def mixed(values: np.ndarray, which: int) -> np.ndarray:
    """One of several independent hashes of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * MIX[which]
    return values ^ (values >> np.uint64(29))


def paragraph_digests(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The digests of all paragraph parts of all texts, and the text of each.

    A part that a text repeats gets another digest each time, so a text is a set.
    """
    def cut(text: str) -> list[str]:
        first, *lines = text.split("\n")
        return [first[a:b] for a, b in zip(FIRST_CUTS, (*FIRST_CUTS[1:], PART)) if a < len(first)] + [
            line[i:i + PART] for i, line in [(i, first) for i in range(PART, len(first), PART)] + [
                (i, line) for line in lines for i in range(0, len(line), PART)]]

    digest = xxhash.xxh64_intdigest
    found, counts = [], []
    for text in texts:
        parts = cut(text or "")
        found += [digest(part.encode("utf-8", "surrogatepass")) for part in parts]
        counts.append(len(parts))
    digests, owner = np.array(found, "u8"), np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((digests, owner))
    digests, owner = digests[order], owner[order]
    place = np.arange(len(digests))
    fresh = np.append(True, (digests[1:] != digests[:-1]) | (owner[1:] != owner[:-1]))[:len(digests)]
    repeat = place - np.maximum.accumulate(np.where(fresh, place, 0))
    return digests + repeat.astype("u8") * MIX[3], owner


class Sketches:
    """One sketch per document: cells with a count, the XOR of the digests in them
    and the XOR of their check hashes."""

    def __init__(self, documents: int, cells: int):
        self.cells = cells
        self.count = np.zeros(documents * TABLES * cells, "i8")
        self.digest = np.zeros(documents * TABLES * cells, "u8")
        self.check = np.zeros(documents * TABLES * cells, "u8")

    def add(self, digests: np.ndarray, owner: np.ndarray, sign: np.ndarray | int) -> None:
        """Add digests to their documents' cells, or take them out with sign -1."""
        for table in range(TABLES):
            cell = (owner * TABLES + table) * self.cells + (mixed(digests, table) % np.uint64(self.cells)).astype("i8")
            np.add.at(self.count, cell, sign)
            np.bitwise_xor.at(self.digest, cell, digests)
            np.bitwise_xor.at(self.check, cell, mixed(digests, 3))

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Take out digests that are alone in a cell until none is: digests, owners, signs."""
        found = []
        while True:
            pure = np.flatnonzero((np.abs(self.count) == 1) & (self.check == mixed(self.digest, 3)))
            if not len(pure):
                break
            owner = pure // (TABLES * self.cells)
            _, once = np.unique(np.stack([owner.astype("u8"), self.digest[pure]]), axis=1, return_index=True)
            digests, owner, sign = self.digest[pure[once]], owner[once], self.count[pure[once]]
            self.add(digests, owner, -sign)
            found.append((digests, owner, sign))
        empty = np.empty(0, "i8")
        return tuple(map(np.concatenate, zip(*found))) if found else (empty.view("u8"), empty, empty)

    def undecoded(self) -> np.ndarray:
        """For each document, whether anything is left in its cells."""
        return (self.count != 0).reshape(-1, TABLES * self.cells).any(1) | (
            self.digest != 0).reshape(-1, TABLES * self.cells).any(1)

    def text(self) -> list[str]:
        """Each sketch in hexadecimal: counts, digests and check hashes."""
        rows = np.hstack([part.view("i8").reshape(-1, TABLES * self.cells) for part in (self.count, self.digest, self.check)]).astype(">i8")
        return [row.tobytes().hex() for row in rows]

    @classmethod
    def read(cls, texts: list[str]) -> Sketches:
        """Sketches from their texts, which all have the same length."""
        rows = np.frombuffer(bytes.fromhex("".join(texts)), ">i8").astype("i8").reshape(len(texts), 3, -1)
        sketches = cls(0, rows.shape[2] // TABLES)
        sketches.count, sketches.digest, sketches.check = (
            np.ascontiguousarray(rows[:, i]).ravel().view(kind) for i, kind in enumerate(("i8", "u8", "u8")))
        return sketches

    def minus(self, other: Sketches) -> Sketches:
        self.count, self.digest, self.check = self.count - other.count, self.digest ^ other.digest, self.check ^ other.check
        return self


def differences(old: tuple[np.ndarray, np.ndarray], new: tuple[np.ndarray, np.ndarray],
                documents: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The digests in which two versions of each document differ, with their document
    and a sign: 1 for those of the old version only, -1 for those of the new.

    The old sketch minus the new one holds only the difference. Documents whose
    difference does not come out whole are tried again with larger sketches.
    """
    cells, todo, found = FIRST_CELLS, np.arange(documents), []
    while len(todo):
        place = np.full(documents, -1)
        place[todo] = np.arange(len(todo))
        sketches = Sketches(len(todo), cells)
        for (digests, owner), sign in ((old, 1), (new, -1)):
            mine = place[owner] >= 0
            sketches.add(digests[mine], place[owner[mine]], sign)
        digests, owner, sign = sketches.peel()
        failed = sketches.undecoded()
        whole = ~failed[owner]
        found.append((digests[whole], todo[owner[whole]], sign[whole]))
        todo, cells = todo[failed], cells * 3 + 1
    return tuple(map(np.concatenate, zip(*found))) if found else (*old, old[1])


def fingerprint(texts: Column | str, cells: int = FIRST_CELLS) -> Column:
    """The fingerprint of a text, to be stored. More ``cells`` show larger differences:
    some ``2 * cells`` paragraph parts. A null text counts as empty."""
    @F.pandas_udf("string")
    def sketch(own: pd.Series) -> pd.Series:
        sketches = Sketches(len(own), cells)
        sketches.add(*paragraph_digests(own), 1)
        return pd.Series(sketches.text(), dtype=object)

    return sketch(texts)


def compare_fingerprints(old: Column | str, new: Column | str) -> Column:
    """A struct from two stored fingerprints alone: their ``likeness`` and the ``removed`` and ``added`` digests.

    All are null if one fingerprint is null, if their sizes differ, or if they differ in more than
    they can show. Then make larger ones of the texts and compare those.
    """
    @F.pandas_udf("likeness double, removed array<long>, added array<long>")
    def compare(old: pd.Series, new: pd.Series) -> pd.DataFrame:
        rows = []
        for a, b in zip(old, new):
            rows.append((None, None, None))
            if a is None or b is None or len(a) != len(b):
                continue
            a, b = Sketches.read([a]), Sketches.read([b])
            total = (a.count.sum() + b.count.sum()) // TABLES
            rest = a.minus(b)
            digests, _, sign = rest.peel()
            if not rest.undecoded()[0]:
                digests = digests.view("i8")
                rows[-1] = (1 - len(digests) / max(total, 1), digests[sign > 0], digests[sign < 0])
        return pd.DataFrame(rows, columns=["likeness", "removed", "added"])

    return compare(old, new)


def compare_versions(texts: Column | str, others: dict[str, Column | str]) -> Column:
    """A struct for each row: ``fingerprint`` of the text, and for each other text
    ``<name>_fingerprint``, ``<name>_likeness``, ``<name>_removed`` and
    ``<name>_added`` (digests of the paragraph parts that only one of them has).

    Likeness is the share of parts that both have, from 0 to 1; it is 1 for equal
    texts, also empty ones. It comes from the difference of the two fingerprints, or of
    larger ones where that does not come out whole. A null text counts as empty, a text may
    have any length, and names of other columns play no part.
    """
    fields = ["fingerprint string"]
    for name in others:
        fields += [f"{name}_fingerprint string", f"{name}_likeness double", f"{name}_removed array<long>",
                   f"{name}_added array<long>"]

    @F.pandas_udf(", ".join(fields))
    def compare(own: pd.Series, *rest: pd.Series) -> pd.DataFrame:
        def sketch(parts: tuple[np.ndarray, np.ndarray]) -> list[str]:
            sketches = Sketches(len(own), FIRST_CELLS)
            sketches.add(*parts, 1)
            return sketches.text()

        def each(values: np.ndarray, owner: np.ndarray) -> list[np.ndarray]:
            order = np.argsort(owner, kind="stable")
            return np.split(values[order].view("i8"), np.searchsorted(owner[order], np.arange(1, len(own))))

        mine = paragraph_digests(own)
        result = {"fingerprint": sketch(mine)}
        for name, texts in zip(others, rest):
            theirs = paragraph_digests(texts)
            digests, owner, sign = differences(mine, theirs, len(own))
            total = sum(np.bincount(parts[1], minlength=len(own)) for parts in (mine, theirs))
            result |= {f"{name}_fingerprint": sketch(theirs),
                       f"{name}_likeness": 1 - np.bincount(owner, minlength=len(own)) / np.maximum(total, 1),
                       f"{name}_removed": each(digests[sign > 0], owner[sign > 0]),
                       f"{name}_added": each(digests[sign < 0], owner[sign < 0])}
        return pd.DataFrame(result)

    return compare(texts, *others.values())


def with_next(docs: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add ``value`` of the row that follows in descending order of ``key``; the first
    row follows the last. Null keys come last; equal keys in order of a hash.

    Rows are dealt to ranges of the key, and the first row of each range is dealt to
    the range before it as well, so each range is complete in itself. The driver only
    holds the limits of the ranges, whose number follows the shuffle partitions.
    """
    ranges = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limits = docs.approxQuantile(key, [i / ranges for i in range(1, ranges)], 0.2 / ranges) if ranges > 1 else []
    known = docs.withColumn("__key", F.coalesce(F.col(key).cast("double"), F.lit(0.0)))
    ranges = Bucketizer(splits=[-np.inf, *sorted(set(limits)), np.inf], inputCol="__key", outputCol="__range").transform(
        known) if limits else known.withColumn("__range", F.lit(0))
    docs = ranges.withColumn("__range", F.when(F.col(key).isNull(), -1).otherwise(F.col("__range").cast("int"))).drop("__key")
    firsts = docs.groupBy("__range").agg(F.max(key).alias("__first")).orderBy("__range").collect()
    above = {r["__range"]: firsts[(i + 1) % len(firsts)]["__range"] for i, r in enumerate(firsts)}
    heads = docs.sparkSession.createDataFrame([(r["__range"], r["__first"], above[r["__range"]]) for r in firsts],
                                              "__range int, __first long, __above int")
    copies = F.array(F.struct(F.col("__range").alias("at"), F.lit(False).alias("guest")), F.when(
        F.col(key).eqNullSafe(F.col("__first")), F.struct(F.col("__above").alias("at"), F.lit(True).alias("guest"))))
    dealt = (docs.join(F.broadcast(heads), "__range").withColumn("__to", F.explode(copies)).filter("__to is not null")
             .withColumns({"__at": F.col("__to.at"), "__guest": F.col("__to.guest")}).drop("__to", "__range", "__first", "__above"))
    order = Window.partitionBy("__at").orderBy("__guest", F.col(key).desc_nulls_last(), F.xxhash64(value))
    return dealt.withColumn(name, F.lead(value).over(order)).filter("not __guest").drop("__at", "__guest")


def edited_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How like each document's fingerprint is to that of an edited version, whose last
    half comes from the next document, and to that of the next document."""
    docs = corpus_table(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(docs, "doc_id", "text", "next").withColumn("n_chars", F.length("text").cast("long"))
    edited = F.expr("concat(left(text, int(n_chars - n_chars div 2)), left(next, int(n_chars div 2)))")
    docs = docs.withColumn("edited", edited)
    found = docs.withColumn("found", compare_versions("text", {"edited": "edited", "next": "next"}))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "found.fingerprint",
                        "found.edited_fingerprint", F.col("found.edited_likeness").alias("near_edited"),
                        F.col("found.next_likeness").alias("near_next"))
