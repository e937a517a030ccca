"""Shards along the curve: pruning of files, and odd metadata. The rows are made up for the tests."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from timberline.llm import shards

SCHEMA = "doc_id long, source string, lang string, n_chars long"


def cells(docs):
    return {"source": shards.name_cell(docs, "source"), "lang": shards.name_cell(docs, "lang"), "length": shards.length_cell("n_chars")}


def test_a_filter_skips_most_files(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, f"site-{rng.randrange(40):02}", f"l{rng.randrange(20):02}", int(2 ** rng.uniform(0, 15))) for i in range(8000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    path = str(tmp_path / "shards")
    shards.write_shards(shards.hilbert_shards(docs, cells(docs), 8), path, 64)
    assert {tuple(r) for r in spark.read.parquet(path).select("doc_id", "source", "lang", "n_chars").collect()} == set(rows)
    ranges = []
    for file in Path(path).glob("shard=*/*.parquet"):
        meta = pq.read_metadata(file)
        groups = [meta.row_group(i) for i in range(meta.num_row_groups)]
        names = [meta.schema.column(i).name for i in range(meta.num_columns)]
        ranges.append({name: (min(g.column(i).statistics.min for g in groups), max(g.column(i).statistics.max for g in groups))
                       for i, name in enumerate(names)})
    assert len(ranges) >= 64
    for name, values in {"source": ["site-05", "site-33"], "lang": ["l02", "l15"], "n_chars": [9, 9000]}.items():
        for value in values:
            assert sum(low <= value <= high for low, high in (r[name] for r in ranges)) <= len(ranges) / 2


def test_odd_metadata(spark):
    rows = [(1, None, None, None, 7, "x"), (1, None, None, None, 7, "x"), (2, "", "en", -5, 7, "x"), (3, "é", "en", 1 << 40, None, None), (None, "a", "b", 0, 1, "y")]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, shard int, slot string")
    found = shards.hilbert_shards(docs, cells(docs), 2).collect()
    assert Counter((r.doc_id, r.source) for r in found) == Counter((r[0], r[1]) for r in rows)
    assert sorted((r.shard, r.slot) for r in found) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]


@pytest.mark.parametrize("names", [[], [None], ["b", "a", None, "c", "b"], [f"n{i:03}" for i in range(100)]])
def test_names_keep_their_order_in_cells(spark, names):
    docs = spark.createDataFrame([(n,) for n in names], "source string")
    found = sorted((r[0] or "", r[1]) for r in docs.select("source", shards.name_cell(docs, "source", 3)).collect())
    assert [cell for _, cell in found] == sorted(cell for _, cell in found)
    assert all(0 <= cell < 8 for _, cell in found) and len({cell for _, cell in found}) == min(8, len({n or "" for n in names}))
