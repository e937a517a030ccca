"""Near-duplicate embeddings by randomly rotated binary codes."""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components, local_components
from .tables import corpus_table, write_through

# Vectors that one task compares with each other, and those that most keys should have.
LARGEST, USUAL = 2048, 64
# Width of the confidence bound, in standard deviations of an estimated cosine.
CERTAIN = 4.0
# Numbers of the vector pairs that are recomputed at once.
RECOMPUTED = 1 << 22


def rotation(size: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same for a seed wherever it is made."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


def key_plan(rows: int, cosine: float, missed: float) -> tuple[int, int]:
    """Bits per key and number of keys for vectors that are compared with ``rows`` others.

    Two vectors at the least cosine differ in each bit with a chance of their
    angle by pi. Keys get longer as rows grow, so that a key keeps some ``USUAL``
    unrelated vectors, and there are as many keys as it takes for such a pair to
    share none with a chance of only ``missed``.
    """
    bits = min(31, max(4, round(log2(max(rows, 1) / USUAL)))) if rows > USUAL else 1
    shared = (1 - acos(min(cosine, 1.0)) / pi) ** bits
    return bits, 1 if shared == 1 else ceil(log(missed) / log(1 - shared))


def unit_rows(column: pa.Array, size: int) -> np.ndarray:
    """The vectors of a list column at length one, filled up with zeros to ``size`` numbers."""
    lengths = column.value_lengths().to_numpy()
    rows = np.zeros((len(column), size))
    rows[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def add_codes(batches: Iterator[pa.RecordBatch], size: int, bits: int, keys: int) -> Iterator[pa.RecordBatch]:
    """Give each ``vector`` its sign ``code``, the ``correction`` of inner products with it, and its ``keys``."""
    turns = [rotation(size, seed) for seed in range(ceil(bits * keys / size))]
    weights = 1 << np.arange(bits)
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = unit_rows(batch.column("vector"), size)
        turned = rows @ turns[0]
        signs = np.hstack([turned > 0, *[rows @ turn > 0 for turn in turns[1:]]])
        parts = signs[:, :bits * keys].reshape(len(rows), keys, bits) @ weights
        offsets = np.arange(0, len(rows) * keys + 1, keys, dtype="i4")
        yield pa.RecordBatch.from_arrays([
            *batch.columns, pa.array([code.tobytes() for code in np.packbits(turned > 0, axis=1)], pa.binary()),
            pa.array(np.abs(turned).sum(1) / np.sqrt(size)),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(parts.ravel().astype("i4")))],
            [*batch.schema.names, "code", "correction", "keys"])


def linked_pairs(group: pa.RecordBatch, size: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the linked pairs among rows of one key that share no earlier key.

    The sign code of one vector and the other vector itself give an unbiased
    estimate of their cosine. Only pairs whose confidence bound reaches ``cosine``
    are computed from both vectors, in double precision.
    """
    rows = unit_rows(group.column("vector"), size)
    bits = np.unpackbits(np.frombuffer(b"".join(group.column("code").to_pylist()), "u1").reshape(len(rows), -1), axis=1)
    correction = group.column("correction").to_numpy()
    decoded = ((2.0 * bits[:, :size] - 1) @ rotation(size, 0).T / np.sqrt(size)).astype("f4") / correction[:, None].astype("f4")
    bound = CERTAIN * np.sqrt(np.maximum(1 - correction ** 2, 0) / max(size - 1, 1)) / correction + 1e-5
    block, other, turn = (group.column(name).to_numpy() for name in ("block", "other", "turn"))
    possible = decoded @ rows.T.astype("f4") + bound[:, None].astype("f4") >= cosine
    if block[0] != other[0]:
        possible &= block[:, None] < block
        a, b = np.nonzero(possible)
    else:
        a, b = np.nonzero(np.triu(possible, 1))
    keys = group.column("keys").flatten().to_numpy().reshape(len(rows), -1)[:, :turn[0]]
    found = []
    pairs = max(1, RECOMPUTED // size)
    for at in range(0, len(a), pairs):
        x, y = a[at:at + pairs], b[at:at + pairs]
        new = ~(keys[x] == keys[y]).any(1)
        x, y = x[new], y[new]
        near = np.einsum("ij,ij->i", rows[x], rows[y]) >= cosine
        found.append((x[near], y[near]))
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (a, b)


def link_keys(batches: Iterator[pa.RecordBatch], size: int, cosine: float) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key: for each vector the number of rows linked to it under
    the key (``n``), and links that join what the key joins, one per vector at most."""
    def link(group: pa.RecordBatch) -> pa.RecordBatch:
        node, copies = group.column("node").to_numpy(), group.column("copies").to_numpy()
        a, b = linked_pairs(group, size, cosine)
        n = (np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))).astype("i8")
        root = local_components(len(node), a, b)
        some = np.flatnonzero(n)
        return pa.RecordBatch.from_arrays([node[some], node[root[some]], n[some]], ["a", "b", "n"])

    held = None
    for batch in batches:
        if held is not None and held.num_rows:
            batch = pa.concat_batches([held, batch])
        if not batch.num_rows:
            continue
        group, check = batch.column("group").to_numpy(), batch.column("check").to_numpy()
        ends = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]) | (check[1:] != check[:-1])])
        for start, end in zip(ends, ends[1:]):
            if end - start > 1:
                yield link(batch.slice(start, end - start))
        held = batch.slice(ends[-1])
    if held is not None and held.num_rows > 1:
        yield link(held)


def near_vectors(vectors: DataFrame, cosine: float = 0.98, missed: float = 1e-5) -> DataFrame:
    """Links between the vectors of a class: one row for each different pair of ``class`` and
    ``vector``, with ``n_links``, the number of other rows linked, and ``component``.

    ``vectors`` has the columns ``id``, ``class`` and ``vector``, an array of finite
    numbers that are not all zero; a shorter one counts as filled up with zeros. A
    link needs equal classes and this ``cosine``. Rows without a class are left out.

    Equal vectors are merged first. A vector's keys are groups of signs after random
    rotations, and vectors that share a key are compared. A key with very many
    vectors is cut into blocks that are compared two by two in tasks of their own,
    so nothing is left out, and no pairs are written: a task returns sums and a
    spanning forest. A pair at the least cosine is missed with a chance of ``missed``,
    closer ones with a smaller chance.
    """
    vectors = vectors.filter(F.col("class").isNotNull())
    facts = vectors.groupBy("class").agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("size")).agg(
        F.max("n").alias("rows"), F.max("size").alias("size")).first()
    size = facts["size"] or 1
    bits, keys = key_plan(facts["rows"] or 1, cosine, missed)
    merged = vectors.groupBy("class", "vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    merged = merged.withColumn("node", F.monotonically_increasing_id())
    kind = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in merged.schema)
    coded = write_through(merged.mapInArrow(lambda batches: add_codes(batches, size, bits, keys),
                                            f"{kind}, code binary, correction double, keys array<int>"), "vector-codes")

    key = ["class", "turn", "key"]
    crowded = write_through(coded.select("class", F.posexplode("keys").alias("turn", "key")).groupBy(*key).count()
                            .filter(F.col("count") > LARGEST)
                            .select(*key, F.ceil(F.col("count") / LARGEST).cast("int").alias("blocks")), "crowded-keys")
    spread = coded.select("*", F.posexplode("keys").alias("turn", "key"))
    blocks, pair = F.coalesce("blocks", F.lit(1)), (F.least("block", "other"), F.greatest("block", "other"))
    spread = (spread.join(crowded, key, "left").withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .withColumn("group", F.xxhash64(*key, *pair)).withColumn("check", F.xxhash64(*pair, *key))
              .select("group", "check", "turn", "block", "other", "node", "copies", "vector", "code", "correction", "keys"))
    found = write_through(spread.repartition("group").sortWithinPartitions("group", "check").mapInArrow(
        lambda batches: link_keys(batches, size, cosine), "a long, b long, n long"), "vector-links")

    joined = connected_components(found.select("a", "b")).withColumnRenamed("component", "__component")
    members = (coded.select("class", "vector", "first", "copies", "node").join(joined, "node", "left")
               .join(found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n")), "node", "left")
               .withColumn("__component", F.coalesce("__component", "node")))
    smallest = members.groupBy("__component").agg(F.min("first").alias("component"))
    links = F.col("copies") - 1 + F.coalesce("n", F.lit(0))
    return members.join(smallest, "__component").select("class", "vector", links.alias("n_links"), "component")


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many embeddings of its label each embedding is a near copy of, and the group it is in.

    Embeddings that are null, empty or all zero, hold a null or a non-finite number,
    or have no label, are linked with nothing. Of each group the smallest ``vec_id`` is kept.
    """
    rows = corpus_table(spark, data_dir, "embeddings").select("vec_id", F.col("label").alias("class"), F.col("embedding").alias("vector"))
    finite = F.forall("vector", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    usable = F.coalesce(finite & F.exists("vector", lambda c: c != 0), F.lit(False)) & F.col("class").isNotNull()
    found = near_vectors(rows.filter(usable).withColumnRenamed("vec_id", "id"))
    linked = rows.filter(usable).join(found, ["class", "vector"]).select("vec_id", "n_links", F.col("component").alias("component_id"))
    alone = rows.filter(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionAll(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
