"""Connected components of a graph whose links stay distributed.

Each partition first reduces its own links to a forest with a union-find. The remaining links
then go through rounds of two steps, each a grouped minimum and a join by node: every node
links its larger neighbours to its smallest neighbour, then its smaller ones. The rounds end
when every node links to the smallest node of its component, and nothing changes any more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.scratch import Scratch

LINKS = "node long, root long"


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union-find over links a-b: each node with the smallest node that it reaches, roots left out."""
    nodes, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = where[:len(a)], where[len(a):]
    root = np.arange(len(nodes))
    while len(x):
        low, high = np.minimum(root[x], root[y]), np.maximum(root[x], root[y])
        open_ = low != high
        x, y, low, high = x[open_], y[open_], low[open_], high[open_]
        np.minimum.at(root, high, low)
        while not np.array_equal(up := root[root], root):
            root = up
    child = root != np.arange(len(nodes))
    return nodes[child], nodes[root[child]]


def _reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
    held = []
    for batch in batches:
        held.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        if sum(len(h[0]) for h in held) > max(1 << 20, 2 * len(a)):
            a, b = forest(np.concatenate([a, *(h[0] for h in held)]), np.concatenate([b, *(h[1] for h in held)]))
            held = []
    a, b = forest(np.concatenate([a, *(h[0] for h in held)]), np.concatenate([b, *(h[1] for h in held)]))
    if len(a):
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["node", "root"])


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, root) for every node that links to a smaller one in its component; ``root`` is
    the component's smallest node. Roots themselves and single nodes are not listed.

    ``links`` has two columns of 64-bit integers without NULLs; repeated links do no harm."""
    a, b = links.columns
    now, path = scratch.put(links.select(F.col(a).cast("long").alias("node"), F.col(b).cast("long").alias("root"))
                            .mapInArrow(_reduce, LINKS))
    seen = _state(now)
    while True:
        both = now.unionByName(now.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = (both.join(least, "node").where("root > node")
                  .select(F.col("root").alias("node"), F.least("node", "least").alias("root")))
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        following, new_path = scratch.put(smaller.unionByName(least.select("node", F.col("least").alias("root"))).distinct())
        scratch.drop(path)
        now, path = following, new_path
        state = _state(now)
        if state == seen:
            return now
        seen = state


def _state(links: DataFrame) -> tuple:
    """Number and checksum of the links; they no longer change once the rounds are over."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")), F.sum(F.xxhash64("node", "root") % 1_000_003)).first())
