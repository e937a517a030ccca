"""The corpus pipeline: from raw documents to token ids of a weighted, clean mix.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which ``run``
writes as Parquet and hands to the next. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timberline.llm import bpe, exact, mixing, near, quality
from timberline.llm.tables import corpus_table, small_batches, write_through


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    small_batches(spark)
    return quality.keep_good(docs, corpus_table(spark, data_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of texts that are equal but for white space."""
    return exact.drop_equal_texts(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of near copies: 3-word shingles, 2 bits."""
    small_batches(spark)
    return near.drop_near_duplicates(docs, shingle=3, bits=2)


def weighted_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources have their target weights."""
    return mixing.mix_sources(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document of the mix, which decode to its text."""
    small_batches(spark)
    ranks = bpe.read_vocabulary()
    coded = bpe.decode_ids(bpe.encode_texts(docs.select("doc_id", "source", "text"), ranks), ranks)
    return coded.selectExpr("doc_id", "source", "token_ids", "cast(length(token_ids) / 4 as long) as n_tokens",
                            "decoded = cast(coalesce(text, '') as binary) as round_trip")


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", without_copies),
    ("simhash near-dedup", without_near_copies),
    ("source mixing", weighted_mix),
    ("byte-level bpe", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = corpus_table(spark, data_dir)
    for name, stage in STAGES:
        docs = write_through(stage(spark, docs, data_dir), "corpus-" + name.replace(" ", "-"))
    return docs
