"""Connected components of a graph too large for one machine, and of a small one."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import write_through


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node``, ``component`` (smallest node).

    ``links`` has the long columns ``a`` and ``b``. Rounds alternate two steps that
    keep components as they are: each node hands its larger neighbours to its
    smallest one, then each node joins its smaller neighbours to the smallest of
    them. The graph turns into stars after a number of rounds that grows with the
    logarithm of its size, long chains included. Neighbourhoods are never
    gathered; only their minimum is. Every round is written to the shared folder.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = write_through(links, "components"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
        links = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        joined = links.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = write_through(joined.unionAll(least.select("a", F.col("m").alias("b"))).distinct(), "components")


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest reachable node of each of ``n`` nodes, links given as arrays."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
