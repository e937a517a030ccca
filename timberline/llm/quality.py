"""Quality scores: a kernel ridge classifier over document statistics, calibrated."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from .tables import corpus_table, write_through

# Random features of the kernel, the ridge penalty per row, and score bins.
FEATURES, PENALTY, BINS = 160, 1e-5, 2000

# For each byte value, the class it belongs to: lower case, upper case, digit, white
# space, sentence punctuation, other ASCII, part of a non-ASCII letter.
CLASSES = 7
BYTE_CLASS = np.array([
    0 if 97 <= b <= 122 else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57 else 3 if b <= 32 else
    4 if chr(b) in ".,;:'\"?()-" else 5 if b < 128 else 6 for b in range(256)])


def text_statistics(text: str | None) -> list[float]:
    """What the classifier knows of a text: length, shares of character classes, word
    lengths, and how much it repeats itself. All zero for a text without words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * (CLASSES + 8)
    n, lines = len(words), data.split(b"\n")
    shares = np.bincount(BYTE_CLASS, np.bincount(np.frombuffer(data, "u1"), minlength=256), CLASSES) / len(data)
    distinct = set(words)
    return [*shares.tolist(), np.log(n), (len(data) - n) / n, np.log(len(distinct) + 1) / np.log(n + 1),
            sum(map(eq, words, words[1:])) / n, len(set(lines)) / len(lines), np.log(n / len(lines)),
            max(map(len, distinct)) ** 0.5, float(data.count(b"|")) / n]


@F.pandas_udf(ArrayType(DoubleType()))
def statistics(texts: pd.Series) -> pd.Series:
    return pd.Series([text_statistics(text) for text in texts], dtype=object)


@dataclass
class QualityModel:
    """Scores from 0 to 1, higher for better texts. Without labels all are 0.5."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Cosines whose products approximate a Gaussian kernel, and a constant."""
        standard = np.clip((stats - self.mean) / self.scale, -6, 6)
        waves = np.cos(standard @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(stats), 1))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights, self.raw, self.calibrated)

    def of_text(self, text: str) -> Column:
        """The score of a text column."""
        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            stats = np.array([text_statistics(t) for t in texts]).reshape(len(texts), -1)
            return pd.Series(self.score(stats))

        return score(text)


def isotonic(hits: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The non-decreasing shares closest to ``hits / rows``: neighbours that fall are
    pooled."""
    pools: list[list[float]] = []
    for hit, n in zip(hits, rows):
        pools.append([hit, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.concatenate([np.full(int(k), hit / n) for hit, n, k in pools])


def fit_quality(docs: DataFrame, labels: DataFrame, width: float = 0.25, seed: int = 5) -> QualityModel:
    """Learn from all rows of ``labels`` (``doc_id``, ``quality`` 0 or 1) whose text is
    in ``docs``; rows with a null label are left out.

    Three in four labelled rows fit the ridge regression. Each partition sums the
    normal equations of its rows; these sums, of fixed size, are added by a grouped
    aggregate, and only the total reaches the driver. The fourth calibrates: counts
    of labels per score bin, pooled until shares rise with the score.
    """
    labels = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("double").alias("label"))
    known = write_through(docs.select("doc_id", statistics("text").alias("stats")).join(labels, "doc_id")
                          .withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(4))), "quality")
    size = CLASSES + 8
    moments = known.agg(*[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(size)]).first()
    mean, scale = np.array([x or 0.0 for x in moments]).reshape(2, size)
    random = np.random.default_rng(seed)
    model = QualityModel(mean, np.where(scale > 1e-9, scale, 1.0), random.normal(0, width, (size, FEATURES)),
                         random.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    upper = np.triu_indices(FEATURES + 2)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 2, FEATURES + 2))
        for batch in batches:
            rows = np.column_stack([model.features(np.stack(batch["stats"])), batch["label"]]) if len(batch) else total[:0]
            total += rows.T @ rows
        yield pd.DataFrame({"cell": np.arange(len(upper[0])), "value": total[upper]})

    cells = (known.filter("fold > 0").select("stats", "label").mapInPandas(sums, "cell int, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toPandas())
    if not len(cells):
        return model
    total = np.zeros((FEATURES + 2, FEATURES + 2))
    total[upper[0][cells["cell"]], upper[1][cells["cell"]]] = cells["value"]
    total = np.triu(total) + np.triu(total, 1).T
    rows = total[-2, -2]
    if rows == 0:
        return model
    model.weights = np.linalg.solve(total[:-1, :-1] + np.eye(FEATURES + 1) * PENALTY * rows, total[:-1, -1])

    @F.pandas_udf("double")
    def raw(stats: pd.Series) -> pd.Series:
        return pd.Series(model.features(np.stack(stats)) @ model.weights if len(stats) else [], dtype="float64")

    bins = (known.filter("fold = 0").select(F.round(F.least(F.greatest(raw("stats"), F.lit(-1.0)), F.lit(2.0)) * BINS)
                                            .alias("bin"), "label")
            .groupBy("bin").agg(F.sum("label").alias("hits"), F.count(F.lit(1)).alias("rows")).orderBy("bin").toPandas())
    if len(bins):
        model.raw = bins["bin"].to_numpy() / BINS
        model.calibrated = isotonic(bins["hits"].to_numpy(), bins["rows"].to_numpy())
    return model


def keep_good(docs: DataFrame, labels: DataFrame, at_least: float = 0.3) -> DataFrame:
    """``docs`` without the rows whose score is below ``at_least``, columns unchanged."""
    return docs.filter(fit_quality(docs, labels).of_text("text") >= at_least)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, by a model that never saw the held-out fifth."""
    docs = corpus_table(spark, data_dir).select("doc_id", "text")
    labels = corpus_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_quality(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), model.of_text("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
