"""Repeated passages: suffix trees over groups of suffixes that share a prefix."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import corpus_table, write_through

# A prefix ends with so many words that mark it.
MARK = 12
# Words on an edge of a suffix tree.
EDGE = 10
# A prefix with more stretches of words is lengthened to the whole window.
GROUP_LIMIT = 4096


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def prefixes(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut the suffixes that start a full window into runs with a common mark.

    The mark of a suffix is the run of MARK words with the smallest hash in its
    window, so suffixes that agree for a window have the same mark at the same
    distance: their prefix up to its end. Returns the hash of each mark, the first
    suffix of its run and the number of suffixes.
    """
    if len(words) < window:
        return np.empty(0, "i8"), np.empty(0, "i4"), np.empty(0, "i4")
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), "u8", len(words))
    length = min(MARK, window)
    marks = np.zeros(len(words) - length + 1, "u8")
    for i in range(length):
        marks = marks * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(marks)]
    marks ^= marks >> np.uint64(31)
    choices = np.lib.stride_tricks.sliding_window_view(marks, window - length + 1)
    at = np.arange(len(choices)) + choices.argmin(axis=1)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return marks[at[first]].view("i8"), first.astype("i4"), np.diff(first, append=len(at)).astype("i4")


def count_stretches(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Each prefix of a document once, and how many different stretches of words it has."""
    marks, first, sizes = prefixes(words, window)
    each, which, counts = np.unique(marks, return_inverse=True, return_counts=True)
    if len(each) < len(marks):
        again = np.flatnonzero(counts[which] > 1)
        found = {(i, xxhash.xxh3_128_digest(b" ".join(words[start:start + n + window - 1])))
                 for i, start, n in zip(which[again].tolist(), first[again].tolist(), sizes[again].tolist())}
        different = np.bincount([i for i, _ in found], minlength=len(each))
        counts = np.where(counts > 1, different, counts)
    return each, counts


def repeats(stretches: list[list[bytes]], owners: list[int], window: int) -> list[list[int]]:
    """For each stretch of words, the places of windows that a stretch with a smaller
    owner has too.

    Builds the suffix tree of the stretches from the root down. A node holds the
    suffixes that share the words so far and is split by the next EDGE words. Where
    all suffixes have one owner there is no repeat, and the node stays a leaf. Inner
    nodes at ``window`` words are the repeats.
    """
    found: list[list[int]] = [[] for _ in stretches]
    nodes = [([(i, start) for i, words in enumerate(stretches) for start in range(len(words) - window + 1)], 0)]
    while nodes:
        suffixes, depth = nodes.pop()
        first = min(owners[i] for i, _ in suffixes)
        later = [(i, start) for i, start in suffixes if owners[i] > first]
        if depth == window:
            for i, start in later:
                found[i].append(start)
        elif later:
            until, children = min(depth + EDGE, window), {}
            for i, start in suffixes:
                children.setdefault(tuple(stretches[i][start + depth:start + until]), []).append((i, start))
            nodes += [(child, until) for child in children.values() if len(child) > 1]
    return found


def search_groups(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    """The repeated starts of rows that are sorted by prefix. The last prefix of a batch
    may go on in the next."""
    rest = None
    for batch in chain(batches, [None]):
        rows = batch if rest is None else rest if batch is None else pd.concat([rest, batch], ignore_index=True)
        if rows is None or not len(rows):
            continue
        prefix = rows["prefix"].to_numpy()
        done = len(rows) if batch is None else int(np.searchsorted(prefix, prefix[-1]))
        rest = rows.iloc[done:].reset_index(drop=True)
        rows = rows.iloc[:done]
        owners, starts = rows["doc_id"].tolist(), rows["starts"].tolist()
        stretches = [text.split(b" ") for text in rows["words"]]
        cuts = np.flatnonzero(np.append(True, prefix[1:done] != prefix[:max(done - 1, 0)])).tolist() if done else []
        found = []
        for a, b in zip(cuts, [*cuts[1:], done]):
            found += repeats(stretches[a:b], owners[a:b], window)
        kept = [i for i, at in enumerate(found) if at]
        yield rows[["doc_id", "text_hash"]].iloc[kept].assign(
            starts=pd.Series([np.add.outer(starts[i], found[i]).ravel() for i in kept], rows.index[kept], dtype=object))


def repeated_starts(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id``, ``text`` and ``starts`` of every row of ``docs``: the words, from 0, at
    which a window begins that also stands in a document with a smaller id. Null if
    there are none.

    1. Every document's suffixes are cut into runs by their prefix; prefixes that
       only one document has are dropped.
    2. Each run left is cut out as a stretch of words. The stretches of a prefix meet
       in one task, which builds their suffix tree.
    3. A prefix with more than GROUP_LIMIT stretches, counted as they would meet in its
       task, is lengthened to the whole window. Its suffixes are then equal, so a tree has nothing left to split: the
       smallest id is found with partial sums and joined back.

    A row without an id neither removes nor loses anything. Rows that repeat an id
    count as one document.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [count_stretches(words_of(text), window) for text in batch["text"]]
            which = np.repeat(np.arange(len(batch)), [len(marks) for marks, _ in found])
            yield batch[["doc_id", "text_hash"]].iloc[which].assign(
                prefix=np.concatenate([*(marks for marks, _ in found), np.empty(0, "i8")]),
                stretches=np.concatenate([*(counts for _, counts in found), np.empty(0, "i8")]))

    # Equal stretches of a document count once, because it sends them once.
    held = write_through(rows.filter("doc_id is not null").select("doc_id", "text_hash", "text").mapInPandas(
        cut, "doc_id long, text_hash long, prefix long, stretches long"), "passages")
    shared = (held.groupBy("prefix").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"),
                                         F.sum("stretches").alias("stretches"))
              .filter("least < most").select("prefix", (F.col("stretches") > GROUP_LIMIT).alias("wide")))
    runs = held.join(shared, "prefix").groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("prefix", "wide")).alias("runs"))
    rows = write_through(rows.join(runs, ["doc_id", "text_hash"], "left"), "passages")

    def pieces(wide: bool) -> DataFrame:
        """The stretches of each document whose prefix is shared, or for wide prefixes
        the digests of their windows, each once with all its places."""
        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = []
                for doc_id, text_hash, text, chosen in batch.itertuples(index=False):
                    words, chosen, places = words_of(text), set(chosen), {}
                    for prefix, start, n in zip(*(column.tolist() for column in prefixes(words, window))):
                        if prefix not in chosen:
                            continue
                        if wide:
                            for i in range(start, start + n):
                                piece = xxhash.xxh3_128_digest(b" ".join(words[i:i + window]))
                                places.setdefault((prefix, piece), []).append(i)
                        else:
                            piece = b" ".join(words[start:start + n + window - 1])
                            places.setdefault((prefix, piece), []).append(start)
                    found += [(doc_id, text_hash, *key, at) for key, at in places.items()]
                yield pd.DataFrame(found, columns=["doc_id", "text_hash", "prefix", "words", "starts"], dtype=object)

        chosen = F.transform(F.filter("runs", lambda run: run.wide == wide), lambda run: run.prefix)
        return (rows.select("doc_id", "text_hash", "text", chosen.alias("chosen")).filter(F.size("chosen") > 0)
                .mapInPandas(find, "doc_id long, text_hash long, prefix long, words binary, starts array<int>"))

    in_trees = pieces(wide=False).repartition("prefix").sortWithinPartitions("prefix").mapInPandas(
        lambda batches: search_groups(batches, window), "doc_id long, text_hash long, starts array<int>")
    whole = pieces(wide=True).drop("prefix")
    first = whole.groupBy("words").agg(F.min("doc_id").alias("owner"))
    in_wide = whole.join(first, "words").filter("owner < doc_id").select("doc_id", "text_hash", "starts")
    starts = in_trees.unionAll(in_wide).groupBy("doc_id", "text_hash").agg(F.flatten(F.collect_list("starts")).alias("starts"))
    found = rows.filter("runs is not null").join(starts, ["doc_id", "text_hash"], "left").select("doc_id", "text", "starts")
    return found.unionAll(rows.filter("runs is null").select("doc_id", "text", F.lit(None).cast("array<int>").alias("starts")))


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` of every row of ``docs``.

    A word goes if a window over it also stands in a document with a smaller id, so the
    first document keeps a passage. What is left is joined by single spaces. A null
    text has no words. Windows are judged on the input, not on what is left.
    """
    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text, starts in zip(batch["text"], batch["starts"]):
                words = words_of(text)
                kept = words
                if starts is not None:
                    edges = np.zeros(len(words) + 1, "i8")
                    starts = np.unique(np.asarray(starts))
                    edges[starts] += 1
                    edges[starts + window] -= 1
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                found.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(found, columns=["n_words", "n_removed", "kept_text"]).assign(doc_id=batch["doc_id"].array)[
                ["doc_id", "n_words", "n_removed", "kept_text"]]

    return repeated_starts(docs, window).mapInPandas(remove, "doc_id long, n_words long, n_removed long, kept_text string")


def first_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    found = remove_repeats(corpus_table(spark, data_dir).select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
