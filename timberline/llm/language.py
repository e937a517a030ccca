"""Language of web pages: text likelihoods fused with markup, address and host."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import corpus_table, write_through

# Three-byte grams are counted in this many hash cells.
CELLS = 1 << 14
# A page speaks with the weight of so many grams at most, since neighbours overlap.
GRAMS_HEARD = 60
# Rows that a wider group (domain, suffix, whole web) counts for in a narrower one.
PRIOR_ROWS = 5.0

MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*+>|&[a-z0-9#]{1,10};"
DECLARED = r"(?is)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})"


def gram_counts(texts: Iterable[str | None]) -> np.ndarray:
    """How often each cell's three-byte grams occur in all the texts."""
    data = np.frombuffer(" ".join(text.lower() for text in texts if text).encode("utf-8", "surrogatepass"), "u1")
    data = data.astype("u4")
    grams = data[:-2] << 16 | data[1:-1] << 8 | data[2:] if len(data) > 2 else data[:0]
    return np.bincount((grams * np.uint32(2654435761)) >> np.uint32(18), minlength=CELLS)


def learn_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``docs`` (``text``, ``lang``; rows without a ``lang`` are left
    out) and the log probability of each cell in each language.

    Every partition counts its own texts; counts are added by a grouped aggregate. The
    driver gets one row per language and cell.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                totals[lang] = totals.get(lang, 0) + gram_counts(texts)
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "cell": used, "n": counts[used]})

    counts = (docs.select("lang", "text").filter("lang is not null").mapInPandas(count, "lang string, cell int, n long")
              .groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(set(counts["lang"]))
    table = np.full((len(languages), CELLS), 0.5)
    table[np.searchsorted(languages, counts["lang"]), counts["cell"]] += counts["n"]
    return languages, np.log(table / table.sum(1, keepdims=True))


def total_by(rows: DataFrame, keys: list[str], size: int, name: str) -> DataFrame:
    """Sums of the array ``share`` by ``keys``, element by element."""
    return rows.groupBy(*keys).agg(F.array(*[F.sum(F.col("share")[i]) for i in range(size)]).alias(name))


def smoothed(own: Column, wider: Column) -> Column:
    """Shares in a group, drawn towards those of the wider group it lies in."""
    total = F.aggregate(own, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(own, wider, lambda n, p: (n + p * PRIOR_ROWS) / (total + PRIOR_ROWS))


def identify_languages(pages: DataFrame, examples: DataFrame) -> DataFrame:
    """The language of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``host``, ``declared`` (the markup's language or null),
    ``text_language`` (by the text alone), ``language`` and ``probability``. A page
    without text, address or markup is judged by what is left, in the end by the
    shares of all pages. Without ``examples`` the languages are null.

    Text likelihoods come from ``examples`` (``text``, ``lang``). They give each page
    first shares per language. Summed over pages, these show how often a language's
    pages declare each markup language, and which languages a host holds. A host's
    shares are smoothed by those of its domain, these by those of the address suffix
    and these by those of all pages; the page itself is left out of its host. The
    logarithms of the three are added. Groups are summed, never gathered.
    """
    languages, model = learn_languages(examples)
    size = len(languages)
    address = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), DECLARED, 1))
    text = F.regexp_replace(F.coalesce("html", F.lit("")), MARKUP, " ")
    rows = pages.select("page_id", address.alias("host"), declared.alias("declared"), text.alias("text"))
    if not size:
        none = F.lit(None).cast("string")
        return rows.select("page_id", "host", F.nullif("declared", F.lit("")).alias("declared"), none.alias("text_language"),
                           none.alias("language"), F.lit(None).cast("double").alias("probability"))

    @F.pandas_udf("array<double>")
    def evidence(texts: pd.Series) -> pd.Series:
        counts = [gram_counts([" ".join(text.split())]) for text in texts]
        return pd.Series([model @ n * (GRAMS_HEARD / max(n.sum(), GRAMS_HEARD)) for n in counts], dtype=object)

    top = F.array_max("heard")
    weight = F.transform("heard", lambda x: F.exp(x - top))
    rows = (rows.select("page_id", "host", "declared", evidence("text").alias("heard"))
            .withColumns({"domain": F.substring_index("host", ".", -2), "suffix": F.substring_index("host", ".", -1),
                          "share": F.transform(weight, lambda w: w / F.aggregate(weight, F.lit(0.0), lambda a, b: a + b))}))
    rows = write_through(rows, "languages")

    hosts = total_by(rows, ["suffix", "domain", "host"], size, "share")
    domains = total_by(hosts, ["suffix", "domain"], size, "share")
    suffixes = total_by(domains, ["suffix"], size, "share")
    web = total_by(suffixes, [], size, "share").select(smoothed(F.col("share"), F.array(*[F.lit(1 / size)] * size)).alias("of_web"))
    suffixes = suffixes.join(F.broadcast(web)).select("suffix", smoothed(F.col("share"), F.col("of_web")).alias("of_suffix"))
    domains = domains.join(suffixes, "suffix").select("domain", smoothed(F.col("share"), F.col("of_suffix")).alias("of_domain"))
    hosts = hosts.join(domains, "domain").select("host", F.col("share").alias("of_host"), "of_domain")

    # How often pages of each language declare what this page declares.
    markup = total_by(rows, ["declared"], size, "declares")
    every = markup.agg(F.array(*[F.sum(F.col("declares")[i]) for i in range(size)]).alias("all"), F.count(F.lit(1)).alias("kinds"))
    markup = markup.join(F.broadcast(every)).select("declared", F.zip_with(
        "declares", "all", lambda n, total: (n + 0.5) / (total + F.col("kinds") * 0.5)).alias("declares"))

    joined = rows.join(hosts, "host").join(markup, "declared")
    others = F.zip_with("of_host", "share", lambda n, own: F.greatest(n - own, F.lit(0.0)))
    logs = [F.col("heard"), F.transform(smoothed(others, F.col("of_domain")), F.ln), F.transform("declares", F.ln)]
    fused = joined.withColumn("fused", reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x + y), logs))
    names, best = F.array(*map(F.lit, languages)), F.array_max("fused")
    return fused.select(
        "page_id", "host", F.nullif("declared", F.lit("")).alias("declared"),
        F.element_at(names, F.array_position("heard", F.array_max("heard")).cast("int")).alias("text_language"),
        F.element_at(names, F.array_position("fused", best).cast("int")).alias("language"),
        (1 / F.aggregate("fused", F.lit(0.0), lambda a, x: a + F.exp(x - best))).alias("probability"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, with the corpus's labelled texts as examples."""
    return identify_languages(corpus_table(spark, data_dir, "pages"), corpus_table(spark, data_dir))
