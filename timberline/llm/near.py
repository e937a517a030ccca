"""Near duplicates by SimHash fingerprints and deletion variants of their segments."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components, local_components
from .tables import corpus_table, write_through

# Runs up to this length are compared pair by pair, longer ones by probing.
PAIRWISE = 2048
# Links held before they are reduced to one per fingerprint.
HELD_LINKS = 2_000_000


def simhash(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text as a signed integer.

    A-Z is lower-cased, words are split at ASCII white space, and every run of
    ``shingle`` words (all words, if there are fewer) is hashed with XXH64. A bit is
    set if it is set in over half of the hashes. A text without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(r, seed) for r in runs), dtype="<u8")
    ones = sum(np.unpackbits(part.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
               for part in np.array_split(hashes, len(hashes) // 65536 + 1))
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (signed) of every row."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), of("text").alias("fingerprint"))


def close_pairs(values: np.ndarray, runs: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of values at most ``bits`` apart within a run of equal keys.

    ``runs`` holds where each run begins, and the end. Short runs are compared with
    all lags at once. In a long run, each value with up to ``bits`` bits flipped is
    looked up instead, only in bits where the run differs, so the work grows with
    its length and not with its square.
    """
    lengths = np.diff(runs)
    end = np.repeat(runs[1:], lengths)
    at = np.flatnonzero(np.repeat(lengths <= PAIRWISE, lengths))
    for lag in range(1, PAIRWISE):
        at = at[at + lag < end[at]]
        if not len(at):
            break
        near = at[np.bitwise_count(values[at] ^ values[at + lag]) <= bits]
        yield near, near + lag
    for i in np.flatnonzero(lengths > PAIRWISE):
        order = runs[i] + np.argsort(values[runs[i]:runs[i + 1]])
        run = values[order]
        varied = int(np.bitwise_or.reduce(run ^ run[0]))
        free = [1 << b for b in range(64) if varied >> b & 1]
        for n in range(1, bits + 1):
            for flips in combinations(free, n):
                wanted = run ^ np.uint64(sum(flips))
                found = np.minimum(np.searchsorted(run, wanted), len(run) - 1)
                hit = run[found] == wanted
                yield order[hit], order[found[hit]]


def link_runs(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """From rows sorted by ``key``, links that join all fingerprints of a key that
    are joined by steps of at most ``bits`` bits; one link per fingerprint at most."""
    keys, values = np.empty(0, "i8"), np.empty(0, "u8")

    def link(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        runs = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
        a, b, held = [], [], 0
        for x, y in close_pairs(values, runs, bits):
            a.append(x)
            b.append(y)
            held += len(x)
            if held > HELD_LINKS:
                root = local_components(len(keys), np.concatenate(a), np.concatenate(b))
                a, b = [np.flatnonzero(root != np.arange(len(keys)))], []
                b.append(root[a[0]])
                held = len(a[0])
        root = local_components(len(keys), np.concatenate(a or [runs[:0]]), np.concatenate(b or [runs[:0]]))
        moved = np.flatnonzero(root != np.arange(len(keys)))
        return pa.RecordBatch.from_arrays([values[moved].view("i8"), values[root[moved]].view("i8")], ["a", "b"])

    for batch in batches:
        keys = np.r_[keys, batch.column("key").to_numpy()]
        values = np.r_[values, batch.column("fingerprint").to_numpy().view("u8")]
        last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last:
            yield link(keys[:last], values[:last])
            keys, values = keys[last:], values[last:]
    if len(keys):
        yield link(keys, values)


def near_groups(prints: DataFrame, bits: int = 2) -> DataFrame:
    """The group of each distinct fingerprint: ``fingerprint``, ``component``, ``component_id``.

    Two fingerprints are linked if they differ in at most ``bits`` bits, and a group
    is all that links connect. ``component_id`` is the smallest ``doc_id`` in it.

    A fingerprint is cut into ``bits // 2 + 1`` segments, so that two linked ones
    differ in at most one bit of some segment. Each segment is indexed once for each
    of its bits, with that bit left out; linked fingerprints meet under one of
    these keys and are verified there. Copies were merged before, so a key holds
    different fingerprints only, and of those it passes on a spanning forest and not
    all pairs.
    """
    first = write_through(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "fingerprints")
    count = bits // 2 + 1
    cuts = [64 * i // count for i in range(count + 1)]
    segments = []
    for low, high in zip(cuts, cuts[1:]):
        mask = (1 << (high - low)) - 1
        segment = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit(mask if mask < 1 << 63 else -1))
        segments += [F.xxhash64(F.lit(low + b), segment.bitwiseAND(F.lit(~(1 << b)))) if high - low > 32 else
                     segment.bitwiseAND(F.lit(~(1 << b))).bitwiseOR(F.lit((low + b) << 32)) for b in range(high - low)]
    variants = first.select("fingerprint", F.explode(F.array(*segments)).alias("key"))
    spread = variants.repartition("key").sortWithinPartitions("key")
    links = spread.mapInArrow(lambda batches: link_runs(batches, bits), "a long, b long")
    found = connected_components(links)
    member = first.join(found, first.fingerprint == found.node, "left").select(
        "fingerprint", "doc_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = member.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return member.join(smallest, "component").select("fingerprint", "component", "component_id")


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint`` (signed), ``component`` and
    ``component_id`` of every row. A null text has no words, and texts without words are linked like
    any others. Other columns of ``docs`` play no part."""
    prints = write_through(fingerprints(docs, shingle), "fingerprints")
    return prints.join(near_groups(prints, bits), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group, that with the smallest ``doc_id``.

    Rows that repeat both id and text stay or go together; of different texts under
    the smallest id one stays.
    """
    stay = (near_duplicates(docs, shingle, bits).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("component", F.col("component_id").alias("__id")).agg(F.min("text_hash").alias("__hash")))
    return docs.join(stay, docs.doc_id.eqNullSafe(stay["__id"]) & (F.xxhash64(docs.text) == stay["__hash"]), "left_semi")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of each document and the group of near copies it is in."""
    return near_duplicates(corpus_table(spark, data_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
