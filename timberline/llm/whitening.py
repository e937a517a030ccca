"""Whitened embeddings: uncorrelated components of unit variance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import corpus_table, write_through

# A component with a smaller share of all variance than this has none but rounding errors.
LEAST_SHARE = 1e-13


def refined_eigenvectors(matrix: np.ndarray, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix.

    A solution in single precision is corrected by the steps of Ogita and Aishima,
    which need only matrix products, here in extended precision, and double the
    number of right digits each time. Eigenvalues closer than the present error
    cannot be told apart by such a step. The vectors of such a cluster are
    turned by the eigenvectors of their own small, shifted matrix.
    """
    scale = float(np.abs(matrix).max(initial=0)) or 1.0
    a = matrix.astype(np.longdouble) / scale
    one = np.eye(len(a), dtype=np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    size, before = np.sqrt((a * a).sum()), np.inf
    least = np.sqrt(np.finfo(np.longdouble).eps) * size
    for _ in range(rounds):
        r, s = one - x.T @ x, x.T @ a @ x
        s = (s + s.T) / 2  # else rounding errors, divided by small gaps, would tilt the vectors
        values = np.diag(s) / (1 - np.diag(r))
        rest = s - np.diag(np.diag(s))
        error = 2 * (np.sqrt((rest * rest).sum()) + size * np.sqrt((r * r).sum()))
        if error >= before / 2:
            break
        before, near = error, max(error, least)
        gaps = values - values[:, None]
        apart = np.abs(gaps) > near
        step = np.where(apart, (s + values * r) / np.where(apart, gaps, 1), r / 2)
        x = x + x @ step
        order = np.argsort(values)
        for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > near) + 1):
            if len(cluster) > 1:
                q = x[:, cluster]
                block = q.T @ (a @ q - values[cluster].mean() * q)
                x[:, cluster] = q @ np.linalg.eigh(block.astype(np.float64))[1]
    values = (x * (a @ x)).sum(0) / (x * x).sum(0)
    order = np.argsort(-values)
    return (values[order] * scale).astype(np.float64), (x / np.sqrt((x * x).sum(0)))[:, order].astype(np.float64)


def product_sums(vectors: DataFrame, size: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of the outer products of ``of(vector)``, which has ``size`` numbers, with 1 appended.

    So the last row holds plain sums and, at its end, the number of vectors. Each
    partition sums its own vectors. What is shuffled and what reaches the driver
    has one row per cell of the matrix.
    """
    upper = np.triu_indices(size + 1)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            if batch.num_rows:
                rows = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.float64)
                rows = np.column_stack([of(rows), np.ones(len(rows))])
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]), dtype="i4")), pa.array(total[upper])],
                                         ["cell", "value"])

    cells = vectors.mapInArrow(sums, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros((size + 1, size + 1))
    total[upper[0][cells["cell"]], upper[1][cells["cell"]]] = cells["value"]
    return np.triu(total) + np.triu(total, 1).T


@dataclass
class Whitening:
    """``rows`` different vectors with these ``sums``; ``components`` as columns, most
    variance first. ``centre`` is their mean, and ``rest`` what rounding left of it."""

    rows: int
    sums: np.ndarray
    centre: np.ndarray
    rest: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened vectors; a component without variance gives NaN."""
        with np.errstate(divide="ignore", invalid="ignore"):
            scale = np.where(self.explained > LEAST_SHARE, 1 / np.sqrt(self.variances), np.nan)
        return (vectors - self.centre - self.rest) @ self.components * scale

    def of_vector(self, vector: str) -> Column:
        """The whitened form of an array column whose arrays all have the fitted length."""
        @F.pandas_udf("array<double>")
        def whitened(vectors: pd.Series) -> pd.Series:
            return pd.Series(list(self.project(np.stack(vectors).astype(np.float64))) if len(vectors) else [], dtype=object)

        return whitened(vector)

    def deviation(self, vector: str) -> Column:
        """For vectors of whole numbers, the exact squared distance from the mean, times ``rows`` squared.
        Null where it is beyond a 64-bit integer."""
        sums = self.sums.astype(np.int64)

        @F.pandas_udf("long")
        def deviation(vectors: pd.Series) -> pd.Series:
            if not len(vectors):
                return pd.Series([], dtype="int64")
            away = np.stack(vectors).astype(np.int64) * self.rows - sums
            if np.abs(away).max() < 2 ** 31 / np.sqrt(len(sums)):
                return pd.Series((away * away).sum(1))
            exact = (away.astype(object) ** 2).sum(1)
            return pd.Series([x if x < 2 ** 63 else None for x in exact], dtype="Int64")

        return deviation(vector)


def fit_whitening(vectors: DataFrame, count: int = 16) -> Whitening | None:
    """Learn the ``count`` components of most variance from each different vector of the
    only column, an array of finite numbers, all of one length. None without vectors.

    Vectors are centred before they are multiplied, so a large common offset costs no digits.
    ``identity_error`` is measured on the whitened vectors themselves.
    """
    vectors = write_through(vectors.distinct(), "whitening")
    first = vectors.first()
    if first is None:
        return None
    size = len(first[0])
    total = product_sums(vectors, size, lambda rows: rows)
    rows, sums = int(total[-1, -1]), total[-1, :-1]
    centre = sums / rows
    total = product_sums(vectors, size, lambda rows: rows - centre)
    rest = total[-1, :-1] / rows
    covariance = total[:-1, :-1] / rows - np.outer(rest, rest)
    variances, components = refined_eigenvectors(covariance)
    trace = float(np.trace(covariance))
    explained = variances / trace if trace > 0 else np.zeros(size)
    model = Whitening(rows, sums, centre, rest, components[:, :count], variances[:count], explained[:count])
    varied = model.explained > LEAST_SHARE
    if varied.any():
        total = product_sums(vectors, int(varied.sum()), lambda rows: model.project(rows)[:, varied])
        mean = total[-1, :-1] / rows
        model.identity_error = float(np.abs(total[:-1, :-1] / rows - np.outer(mean, mean) - np.eye(len(mean))).max())
    return model


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding, on a grid of 64 steps per unit.

    Left out are vectors that are null or empty or hold a null, a non-finite number
    or one beyond the grid's 2^53 steps, and vectors of another length than most.
    Equal vectors count once in the fit and all get their rows. Where a component
    has no variance, ``whitened`` is null.
    """
    usable = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float(2 ** 47), F.lit(False)))
    vectors = corpus_table(spark, data_dir, "embeddings").filter(usable & (F.size("embedding") > 0)).select("vec_id", "embedding")
    lengths = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    # The test repeats here, because a filter may run after the rounding and a long can overflow.
    step = F.transform("embedding", lambda c: F.when(F.abs(c) < float(2 ** 47), F.floor(c.cast("double") * 64) + 1_000_000))
    vectors = vectors.filter(F.size("embedding") == (lengths["size"] if lengths else 0)).select("vec_id", step.alias("x"))
    model = fit_whitening(vectors.select("x"))
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    rows = vectors.select("vec_id", model.deviation("x").alias("deviation"), model.of_vector("x").alias("all"))
    explained = F.array(*[F.lit(float(share)) for share in model.explained])
    return rows.select("vec_id", "deviation", F.posexplode("all").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation",
        F.nanvl("whitened", F.lit(None).cast("double")).alias("whitened"), explained[F.col("at")].alias("explained"),
        F.lit(model.identity_error).cast("double").alias("identity_error"))
