"""Byte-level BPE: encoding whole batches of words by replaying merges, and decoding."""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import corpus_table

# How the vocabulary splits a text into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A single space between two other characters always begins a word, so texts are
# cut there first and the pieces looked up.
PIECE_BREAK = re.compile(r"(?<=\S) (?=\S)")
SPACE_RUN = re.compile(r" \s|\s ")
# A worker remembers up to about twice so many pieces from batch to batch, the ones
# used last, which bounds its memory.
REMEMBERED = 300_000
NONE = -1


class Vocabulary:
    """Encodes and decodes by the tokens of a ``.tiktoken`` file."""

    def __init__(self, ranks_file: bytes):
        pairs = [line.split() for line in ranks_file.splitlines() if line.strip()]
        self.token = {int(rank): base64.b64decode(token) for token, rank in pairs}
        self.rank = {token: rank for rank, token in self.token.items()}
        self.byte = np.array([self.rank[bytes([b])] for b in range(256)])
        merges = sorted((self.rank[token[:i]] << 32 | self.rank[token[i:]], rank)
                        for token, rank in self.rank.items() for i in range(1, len(token))
                        if token[:i] in self.rank and token[i:] in self.rank)
        self.pair, self.merge = np.array(merges or [(NONE, NONE)]).T.copy()
        self.split = regex.compile(SPLIT)
        self.known: dict[str | tuple[str], bytes] = {}
        self.older: dict[str | tuple[str], bytes] = {}

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each two neighbours merge into, which is also the rank of
        the merge; NONE if there is none."""
        pair = np.where((left < 0) | (right < 0), NONE, left << 32 | right)
        at = np.minimum(np.searchsorted(self.pair, pair), len(self.pair) - 1)
        return np.where(self.pair[at] == pair, self.merge[at], NONE)

    def replay(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as bytes, by replaying the merges over all words at once.

        The words lie in one row of symbols with a gap after each. An index leads from
        each merge to the places where its pair stands. Merges run in order of rank,
        each at all its places, and only the pairs that a merged symbol forms with its
        neighbours enter the index. ``offered`` has the merge that each place offers
        now, which shows what the index holds of the past.
        """
        raw = np.frombuffer(b"\0".join(words) + b"\0", "u1")
        ends = np.cumsum([len(word) + 1 for word in words]) - 1
        symbol = self.byte[raw]
        symbol[ends] = NONE
        word = np.repeat(np.arange(len(words)), np.diff(ends, prepend=-1))
        after, before = np.arange(1, len(raw) + 1), np.arange(-1, len(raw) - 1)
        offered = np.append(self.merge_of(symbol[:-1], symbol[1:]), NONE)
        places = defaultdict(list)
        order = np.argsort(offered, kind="stable")
        order = order[np.searchsorted(offered[order], 0):]
        cuts = np.flatnonzero(np.diff(offered[order], prepend=NONE))
        for at, group in zip(cuts, np.split(order, cuts[1:]) if len(order) else ()):
            places[int(offered[order[at]])] = group.tolist()
        queue = list(places)
        heapq.heapify(queue)
        while queue:
            rank = heapq.heappop(queue)
            here = np.array(places.pop(rank))
            here = here[offered[here] == rank]
            if len(here) > 1:
                here = np.unique(here)
                here, later = self.in_turn(here, rank, symbol, after, before, word)
                if len(later):
                    places[rank] = later.tolist()
                    heapq.heappush(queue, rank)
            gone = after[here]
            symbol[here], symbol[gone], offered[gone] = rank, NONE, NONE
            beyond = after[here] = after[gone]
            before[beyond] = here
            left = before[here]
            left = left[left >= 0]
            touched = np.concatenate([left, here])
            new = offered[touched] = self.merge_of(symbol[touched], symbol[after[touched]])
            for merge, place in zip(new.tolist(), touched.tolist()):
                if merge >= 0:
                    if merge not in places:
                        heapq.heappush(queue, merge)
                    places[merge].append(place)
        alive = symbol >= 0
        ids = symbol[alive].astype("<u4").tobytes()
        until = (np.cumsum(alive)[ends] * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *until], until)]

    def in_turn(self, here: np.ndarray, rank: int, symbol: np.ndarray, after: np.ndarray, before: np.ndarray,
                word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which places of a merge can run together, and which must wait.

        Places in different words can. Of overlapping pairs in a word, as in a
        repeated letter, every other one is merged. If a merge might make way for one
        of lower rank, that one comes first, so only the first place of each word runs.
        """
        first = np.append(True, np.diff(word[here]) > 0)
        if first.all():
            return here, here[:0]
        run = np.maximum.accumulate(np.where(np.append(True, after[here[:-1]] != here[1:]), np.arange(len(here)), 0))
        chosen = here[(np.arange(len(here)) - run) % 2 == 0]
        merged = np.full(len(chosen), rank)
        new = np.concatenate([self.merge_of(merged, symbol[after[after[chosen]]]), self.merge_of(merged, merged),
                              self.merge_of(symbol[before[chosen]], merged)])
        if not ((new >= 0) & (new < rank)).any():
            return chosen, here[:0]
        return here[first], here[~first]

    def learn(self, pieces: set[str | tuple[str]]) -> None:
        """Remember the ids of new pieces."""
        words = {piece: self.split.findall(piece[0] if isinstance(piece, tuple) else " " + piece) for piece in pieces}
        distinct = list(set().union(*words.values()))
        ids = dict(zip(distinct, self.replay([word.encode() for word in distinct]))) if distinct else {}
        for piece, parts in words.items():
            self.known[piece] = b"".join([ids[part] for part in parts])

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cut: list[list] = []
        for text in texts:
            pieces = (PIECE_BREAK.split if SPACE_RUN.search(text or "") else lambda t: t.split(" "))(text or "")
            pieces[0] = (pieces[0],)  # has no space before it, unlike the others
            cut.append(pieces)
        needed = set().union(*cut)
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        self.known.update((piece, self.older[piece]) for piece in needed - self.known.keys() if piece in self.older)
        self.learn(needed - self.known.keys())
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def vocabulary(ranks_file: bytes) -> Vocabulary:
    """One vocabulary per worker process, shared by the tasks it runs."""
    return Vocabulary(ranks_file)


def read_vocabulary(path: str | None = None) -> bytes:
    """The content of a ``.tiktoken`` file, by default the 50k one in the folder that
    TOKENIZER_DIR names. Read once, by the driver; under a megabyte."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks_file: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``: the text's ids as little-endian unsigned 32-bit
    integers. A null text counts as empty and has no ids. Strings of special tokens
    are ordinary text. An input column named ``token_ids`` is replaced.

    Each task replays the merges over the new words of a batch and looks up the
    others, so nothing is shuffled and a repeated word costs one lookup.
    """
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(vocabulary(ranks_file).encode(texts), dtype=object)

    return docs.withColumn("token_ids", encode(text))


def decode_ids(tokens: DataFrame, ranks_file: bytes) -> DataFrame:
    """``tokens`` with ``decoded``: the bytes that ``token_ids`` stand for. Null ids
    give no bytes."""
    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([vocabulary(ranks_file).decode(i or b"") for i in ids], dtype=object)

    return tokens.withColumn("decoded", decode("token_ids"))


def code_texts(docs: DataFrame, ranks_file: bytes, text: str = "text") -> DataFrame:
    """``docs`` with both ``token_ids`` and ``decoded``, of one pass over the texts."""
    @F.pandas_udf("token_ids binary, decoded binary")
    def code(texts: pd.Series) -> pd.DataFrame:
        words = vocabulary(ranks_file)
        ids = words.encode(texts)
        return pd.DataFrame({"token_ids": ids, "decoded": [words.decode(i) for i in ids]}, dtype=object)

    return docs.withColumn("__coded", code(text)).withColumns(
        {"token_ids": F.col("__coded.token_ids"), "decoded": F.col("__coded.decoded")}).drop("__coded")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of each document."""
    return digests(corpus_table(spark, data_dir).select("doc_id", "text"), read_vocabulary())


def digests(docs: DataFrame, ranks_file: bytes) -> DataFrame:
    coded = code_texts(docs, ranks_file)
    return coded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
