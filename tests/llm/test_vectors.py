"""Whitening and near copies of embeddings against plain numpy, on small made-up vectors with odd rows."""

import numpy as np
import pytest

from timberline.llm import vectors, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, component string"


def odd_rows(size: int) -> list[tuple]:
    nan, inf = float("nan"), float("inf")
    return [(9001, None, 1, ""), (9002, [None] + [1.0] * (size - 1), 1, ""), (9003, [nan] * size, 2, ""),
            (9004, [inf] + [0.0] * (size - 1), 2, ""), (9005, [], 1, "")]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 24))
    groups = np.repeat(np.arange(12), [90, 40, 30, 20, 10, 5, 4, 3, 2, 2, 1, 1])
    some = centres[groups] + rng.normal(scale=0.12, size=(len(groups), 24))
    some = np.vstack([some, rng.normal(size=(120, 24)), some[:30], np.zeros((2, 24))]).astype("f4")
    labels = [int(i) for i in rng.integers(0, 3, len(some))]
    return [(i * 13 % 4999, v.tolist(), None if i % 17 == 0 else labels[i], "x") for i, v in enumerate(some)] + odd_rows(24)


def write(spark, rows, folder, name="embeddings") -> str:
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_whitened_embeddings(spark, rows, tmp_path):
    found = whitening.whitened_embeddings(spark, write(spark, rows, tmp_path)).toPandas().sort_values(["vec_id", "component"])
    good = sorted((i, v) for i, v, _, _ in rows if v and None not in v and np.isfinite(v).all())
    x = np.floor(64 * np.array([v for _, v in good])).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, turn = np.linalg.eigh(np.cov((distinct - 1_000_000).T, bias=True))
    values, turn = values[::-1], turn[:, ::-1]
    want = ((x - 1_000_000) - (sums / n - 1_000_000)) @ turn[:, :16] / np.sqrt(values[:16])
    assert found["vec_id"].tolist() == [i for i, _ in good for _ in range(16)]
    assert found["component"].tolist() == list(range(1, 17)) * len(good)
    got = found["whitened"].to_numpy().reshape(-1, 16)
    assert np.abs(got * np.sign((got * want).sum(0)) - want).max() < 1e-8
    assert (found["n"] == n).all() and found["deviation"].tolist() == [d for d in ((n * x - sums) ** 2).sum(1).tolist() for _ in range(16)]
    assert np.allclose(found["explained"].to_numpy()[:16], values[:16] / values.sum(), rtol=1e-9)
    assert found["identity_error"].max() < 1e-9


@pytest.mark.parametrize("some", [[], [(1, [1.0, 2.0], 1, "")], [(1, [0.5, 2.0], 1, "")] * 3, odd_rows(2)[:4]])
def test_whitening_without_variance(spark, some, tmp_path):
    found = whitening.whitened_embeddings(spark, write(spark, some, tmp_path)).collect()
    assert [(r.vec_id, r.component, r.whitened, r.deviation) for r in found] == [
        (i, c, None, 0) for i, v, _, _ in some if v and i < 9000 for c in (1, 2)]


def test_eigenvectors_of_clustered_eigenvalues():
    for values in (np.r_[1 + np.arange(15) * 1e-9, 0.5, 0.5, 0.2], np.ones(4), np.zeros(3), np.array([3.0])):
        turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0]
        matrix = turn * values @ turn.T
        matrix = (matrix + matrix.T) / 2
        found, columns = whitening.refined_eigenvectors(matrix)
        assert np.abs(found - np.sort(values)[::-1]).max() < 1e-15
        assert np.abs(columns.T @ columns - np.eye(len(values))).max() < 1e-15
        assert np.abs(matrix @ columns - columns * found).max() < 1e-15


@pytest.mark.parametrize("largest", [vectors.LARGEST, 16])
def test_near_embeddings(spark, rows, tmp_path, monkeypatch, largest):
    """Also with crowded keys cut into blocks."""
    monkeypatch.setattr(vectors, "LARGEST", largest)
    found = {r.vec_id: r for r in vectors.near_embeddings(spark, write(spark, rows, tmp_path)).collect()}
    good = [(i, np.array(v, "f8"), label) for i, v, label, _ in rows
            if v and None not in v and np.isfinite(v).all() and any(v) and label is not None]
    near = {i: {j for j, w, other in good if i != j and label == other and
                v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.98} for i, v, label in good}
    group = {r[0]: r[0] for r in rows}
    for _ in good:
        group |= {i: min([group[i], *(group[j] for j in near[i])]) for i in near}
    assert len(found) == len(rows) and sum(map(len, near.values())) > 1000
    assert {i: r.n_links for i, r in found.items()} == {i: len(near.get(i, ())) for i in group}
    assert {i: r.component_id for i, r in found.items()} == group
    assert all(r.kept == (i == r.component_id) for i, r in found.items())


def test_near_embeddings_of_odd_tables(spark, tmp_path):
    assert vectors.near_embeddings(spark, write(spark, [], tmp_path / "a")).collect() == []
    rows = [(5, [1.0], 1, ""), (3, [2.0], 1, ""), (3, [2.0], 1, ""), (1, [-1.0], 1, ""), (2, [1.0, 0.0], 1, ""), (4, [1.0], None, "")]
    found = vectors.near_embeddings(spark, write(spark, rows, tmp_path / "b")).collect()
    assert sorted(map(tuple, found)) == [(1, 0, 1, True), (2, 3, 2, True), (3, 3, 2, False), (3, 3, 2, False),
                                         (4, 0, 4, True), (5, 3, 2, False)]


def test_recall_at_the_least_cosine():
    """Pairs at exactly this cosine share a key as often as planned, for many rows too."""
    rng = np.random.default_rng(8)
    a, b = rng.normal(size=(2, 4000, 32))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(1)[:, None] * a
    b = 0.98 * a + np.sqrt(1 - 0.98 ** 2) * b / np.linalg.norm(b, axis=1)[:, None]
    for rows in (10 ** 4, 10 ** 9):
        bits, keys = vectors.key_plan(rows, 0.98, 1e-3)
        turns = [vectors.rotation(32, seed) for seed in range(-(-bits * keys // 32))]
        x, y = (np.hstack([v @ t > 0 for t in turns])[:, :bits * keys].reshape(-1, keys, bits) for v in (a, b))
        assert (x == y).all(2).any(1).mean() > 0.995
