"""Exact duplicates by radix partitioning on successive bytes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import corpus_table, write_through

# Deleted before texts are compared: space, tab, line feed, vertical tab, form
# feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def equal_text_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", return_text: bool = True,
                      first_digit: int = 32, growth: int = 16) -> DataFrame:
    """Every row of ``docs`` with the group of equal texts it belongs to.

    Texts are equal when they are identical without white space; a null text
    counts as empty. Of each group the row with the longest original text stays,
    then the one with the smallest id (null last). Added columns: ``keep_id`` (id
    of the row that stays), ``group_size``, ``kept`` and ``text_sha256`` (of the
    text without white space; it takes no part in the comparison). An input column
    with one of these names is replaced. Rows that repeat both id and text are
    copies too: exactly one of them has ``kept``. ``return_text`` False leaves the
    text out of the result and out of the intermediate tables where it can.

    The texts are split as a radix sort splits strings, most significant digit
    first, each text led by its length. The first digit is the length and
    ``first_digit`` bytes. A row that is alone with its digits is done, and so is a
    group whose texts have ended; only the others go on to the next digit, which is
    ``growth`` times wider. No round gathers a group: digits are counted with
    partial sums and the counts joined back, so a group that holds a third of all
    rows is split like any other skewed join key. ``docs`` is read twice and must
    give the same rows both times.
    """
    body = F.translate(F.coalesce(F.col("text"), F.lit("")), WHITE_SPACE, "").cast("binary")
    carried = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = docs.select(F.struct(*carried).alias("row"), F.col(text).alias("text"), F.col(doc_id).alias("id"),
                       F.monotonically_increasing_id().alias("tie"), F.lit(0).cast("long").alias("class"))
    rows = rows.withColumn("body", body).select(
        "row", "text", "id", "tie", "class", F.length("body").alias("size"), F.sha2("body", 256).alias("sha"),
        F.coalesce(F.length("text"), F.lit(0)).alias("chars"), F.substring("body", 1, first_digit).alias("digit"))
    done, used, width = [], first_digit, first_digit
    while True:
        keys = ["class", "size", "digit"]
        shared = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("tie").alias("shared_class"))
                  .filter("n > 1").drop("n"))
        open_row = F.col("shared_class").isNotNull()
        parted = write_through(rows.join(shared, keys, "left").select(
            "row", "id", "tie", "size", "sha", "chars", F.col("shared_class").alias("class"),
            F.when(F.lit(return_text) | open_row, F.col("text")).alias("text")), "equal-texts")
        done.append(parted.filter("class is null").select(
            "row", "text", "sha", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
            F.lit(True).alias("kept")))
        ended = parted.filter(F.col("class").isNotNull() & (F.col("size") <= used))
        best = ended.groupBy("class").agg(
            F.count(F.lit(1)).alias("group_size"),
            F.min(F.struct(-F.col("chars"), F.col("id").isNull(), "id", "tie")).alias("best"))
        done.append(ended.join(best, "class").select(
            "row", "text", "sha", F.col("best.id").alias("keep_id"), "group_size",
            (F.col("tie") == F.col("best.tie")).alias("kept")))
        rows = parted.filter(F.col("class").isNotNull() & (F.col("size") > used))
        if rows.isEmpty():
            break
        width *= growth
        rows = rows.withColumn("digit", F.substring(body, used + 1, width))
        used += width
    whole = reduce(DataFrame.unionAll, done)
    inputs = {c: F.col("text") if c == text else F.col("row")[c] for c in docs.columns if c != text or return_text}
    results = {"keep_id": F.col("keep_id"), "group_size": F.col("group_size"), "kept": F.col("kept"),
               "text_sha256": F.col("sha")}
    return whole.select(*[v.alias(k) for k, v in {**inputs, **results}.items()])


def drop_equal_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, its columns unchanged,
    also those named like a result of ``equal_text_groups``."""
    packed = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("others"))
    kept = equal_text_groups(packed).filter("kept")
    return kept.select(*[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns])


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each document of the corpus, white space aside."""
    docs = corpus_table(spark, data_dir).select("doc_id", "text")
    return equal_text_groups(docs, return_text=False).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
