"""Ranked search of whole documents for the words of many queries."""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import corpus_table, write_through

# Queries answered in one pass over the documents, and postings indexed at once in a task.
QUERIES, POSTINGS = 10_000, 1 << 20
# Intervals opened together.
OPENED = 32

# Terms are runs of ASCII letters, digits and all non-ASCII characters; A-Z become a-z.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
NO_ID = -2 ** 63


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Of each document its number of terms ``n``, and which terms of the ``vocabulary`` it holds how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, held = [], []
            for text in batch.column("text"):
                words = terms(text.as_py())
                lengths.append(len(words))
                found = Counter(map(vocabulary.get, words))
                found.pop(None, None)
                held.append(found)
            ends = np.cumsum([0, *map(len, held)], dtype="i4")
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array([x for found in held for x in part(found)], pa.int32()))
                     for part in (dict.keys, dict.values)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), *lists],
                                             ["doc_id", "n", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        count, "doc_id long, n long, terms array<int>, times array<int>")


class PostingIndex:
    """Posting lists of a block of documents, laid end to end, with the impact of each posting.

    ``levels[k, i]`` is the posting of most impact among the ``2**k`` from ``i`` on, so
    two looks tell the maximum of any stretch of a list.
    """

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, docs: int, vocabulary: int) -> None:
        order = np.lexsort((doc, term))
        self.docs, self.impact = docs, impact[order]
        self.key = term[order].astype(np.int64) * docs + doc[order]
        self.starts = np.searchsorted(self.key, np.arange(vocabulary + 1, dtype=np.int64) * docs)
        longest = int(np.diff(self.starts).max(initial=1))
        self.levels = np.tile(np.arange(len(order), dtype="i4"), (max(longest, 1).bit_length(), 1))
        for k in range(1, len(self.levels)):
            half = 1 << k - 1
            a, b = self.levels[k - 1, :-half], self.levels[k - 1, half:]
            self.levels[k, :-half] = np.where(self.impact[a] >= self.impact[b], a, b)

    def bounds(self, low: np.ndarray, high: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For intervals (rows) given as stretches of the lists of some terms (columns): the sum of
        the terms' greatest impacts, and the document of the greatest of them."""
        some = high > low
        level = np.frexp(np.maximum(high - low, 1))[1] - 1
        a = self.levels[level, np.where(some, low, 0)]
        b = self.levels[level, np.where(some, high - (1 << level), 0)]
        top = np.where(self.impact[a] >= self.impact[b], a, b)
        impact = np.where(some, self.impact[top] * times, 0)
        column = impact.argmax(1)
        return impact.sum(1), self.key[top[np.arange(len(top)), column]] % self.docs

    def search(self, wanted: np.ndarray, times: np.ndarray, least: int, count: int) -> list[tuple[int, int]]:
        """The ``count`` best (score, document) with at least ``least`` points, and maybe more.

        The intervals that promise most are opened first: each is split at the
        document with the greatest single impact, which gets its score, and the rest of it
        gets new bounds. What cannot reach the best ``count`` is never opened.
        """
        low, high = self.starts[wanted], self.starts[wanted + 1]
        present = high > low
        wanted, times, low, high = wanted[present], times[present], low[present][None], high[present][None]
        if not len(wanted):
            return []
        found, opened = [], OPENED
        bound, split = self.bounds(low, high, times)
        while True:
            open_ = bound >= max(least, 1)
            low, high, bound, split = low[open_], high[open_], bound[open_], split[open_]
            if not len(bound):
                return found
            first = np.argsort(-bound)
            now, later = first[:opened], first[opened:]
            key = wanted * self.docs + split[now][:, None]
            at = np.clip(np.searchsorted(self.key, key), low[now], high[now])
            hit = (at < high[now]) & (self.key[np.minimum(at, len(self.key) - 1)] == key)
            score = np.where(hit, self.impact[np.minimum(at, len(self.key) - 1)] * times, 0).sum(1)
            found += zip(score.tolist(), split[now].tolist())
            if len(found) >= count:
                found = [x for x in found if x[0] >= (least := max(least, heapq.nlargest(count, (s for s, _ in found))[-1]))]
            lows, highs = np.vstack([low[now], at + hit]), np.vstack([at, high[now]])
            bounds, splits = self.bounds(lows, highs, times)
            low, high = np.vstack([low[later], lows]), np.vstack([high[later], highs])
            bound, split = np.r_[bound[later], bounds], np.r_[split[later], splits]
            opened *= 2


def search_blocks(batches: Iterator[pa.RecordBatch], queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray,
                  docs: int, length: int, count: int) -> Iterator[pa.RecordBatch]:
    """The best documents of one partition for every query, indexed and searched block by block."""
    best: list[list[tuple[int, int]]] = [[] for _ in queries]

    def search(block: list[pa.RecordBatch]) -> None:
        rows = pa.Table.from_batches(block).combine_chunks().to_batches()[0]
        ids = rows.column("doc_id").fill_null(NO_ID).to_numpy()
        doc = np.repeat(np.arange(len(ids)), rows.column("terms").value_lengths().to_numpy())
        term, times = (rows.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "times"))
        relative = 25 + 75 * rows.column("n").to_numpy() * docs // length
        impact = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * relative[doc]))
        index = PostingIndex(term, doc, impact, len(ids), len(weights))
        for query, (wanted, repeats) in enumerate(queries):
            held = best[query]
            least = -held[-1][0] if len(held) == count else 1
            new = [(-score, int(ids[doc])) for score, doc in index.search(wanted, repeats, least, count)]
            best[query] = heapq.nsmallest(count, held + new)

    block, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        block.append(batch)
        size += len(batch.column("terms").flatten())
        if size >= POSTINGS:
            search(block)
            block, size = [], 0
    if block:
        search(block)
    rows = [(query, doc, -score) for query, held in enumerate(best) for score, doc in held]
    yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in
                                      enumerate((pa.int32(), pa.int64(), pa.int64()))], ["query", "doc_id", "score"])


def best_documents(docs: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``count`` best documents for each row of ``queries``
    (``item_id``, ``text``).

    A term counts more the fewer documents hold it, the more often a document repeats
    it and the shorter the document is, all in whole numbers. Equal scores rank by ``doc_id``, null first.
    Documents that share no term with a query are not returned; a null text has no terms.

    Documents stay where they are: each task indexes its own, block by block, and
    returns its best ones. Only the queries travel, ``QUERIES`` at a time.
    """
    blocks = max(1, -(-queries.count() // QUERIES))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [search_queries(docs, queries.filter(block == i).select("item_id", "text").collect(), count) for i in range(blocks)]
    result = found[0]
    for more in found[1:]:
        result = result.unionAll(more)
    return result


def search_queries(docs: DataFrame, queries: list, count: int) -> DataFrame:
    """``best_documents`` for queries that fit in every task's memory."""
    spark = docs.sparkSession
    asked = [Counter(terms(query.text.encode("utf-8", "surrogatepass") if query.text else b"")) for query in queries]
    vocabulary = {term: i for i, term in enumerate(dict.fromkeys(term for query in asked for term in query))}
    index = write_through(count_terms(docs, vocabulary), "search-index")
    totals = index.filter("n > 0").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("length")).first()
    held = index.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    holding = np.zeros(len(vocabulary))
    holding[held["term"]] = held["count"]
    weights = np.floor(1000 * np.log((2 * totals["docs"] + 2) / (2 * holding + 1))).astype(np.int64)
    wanted = [(np.array([vocabulary[term] for term in query], np.int64), np.array(list(query.values()), np.int64)) for query in asked]
    all_docs, length = totals["docs"], totals["length"] or 1
    found = index.filter(F.size("terms") > 0).mapInArrow(
        lambda batches: search_blocks(batches, wanted, weights, all_docs, length, count), "query int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    items = spark.createDataFrame([(i, query.item_id) for i, query in enumerate(queries)], "query int, item_id long")
    return (found.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id"))).withColumn("rank", rank)
            .filter(F.col("rank") <= count).join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents closest in wording to each benchmark item, to find leaked test passages."""
    return best_documents(corpus_table(spark, data_dir), corpus_table(spark, data_dir, "benchmark"))
