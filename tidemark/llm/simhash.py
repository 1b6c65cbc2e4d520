"""Near-duplicate groups by SimHash and meet-in-the-middle ball hashing.

A document's fingerprint has 64 bits; a bit is set if it is set in more than half of the hashes
of the document's word shingles. Two documents are linked if their fingerprints differ in at
most ``distance`` bits.

Each distinct fingerprint stands for all its variants within half that distance. Two
fingerprints within the whole distance share a variant, and two that share one are linked.
Variants meet by a shuffle on their leading bits. What travels is the fingerprint, once for each
value of the leading bits that one of its variants has; the receiving task writes the variants
out, bounded batch by batch. With 64 bits and distance 4 this sends a few dozen rows for each
fingerprint instead of 2,081.

Rows and odd input:

* a text without words, NULL included, has fingerprint zero and links like any other;
* fewer words than a shingle has count as one shingle;
* a NULL id counts as larger than any other, so that a group is named by it only if it has no other id;
* repeated rows and exact copies share a fingerprint; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import text_slices
from tidemark.llm.components import connected_components, forest
from tidemark.llm.scratch import Scratch

SEED = 42
# Variants that a task compares at once.
VARIANTS = 1 << 23
# For each byte, eight bytes that hold its bits, the lowest first.
_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def shingle_hashes(text: bytes, words_each: int) -> list[int]:
    """XXH64 of every shingle, repeats included."""
    words = text.lower().split()
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= words_each:
        return [digest(joined, SEED)] if words else []
    ends = list(accumulate(len(w) + 1 for w in words))
    return [digest(joined[a:b - 1], SEED) for a, b in zip([0, *ends], ends[words_each - 1:])]


def fingerprints(texts: list[bytes], words_each: int) -> np.ndarray:
    """The 64-bit fingerprint of each text."""
    hashes = [shingle_hashes(t, words_each) for t in texts]
    n = np.fromiter(map(len, hashes), np.int64, len(hashes))
    flat = np.fromiter((h for each in hashes for h in each), np.uint64, int(n.sum()))
    out = np.zeros(len(texts), np.uint64)
    some = np.flatnonzero(n)
    if not len(some):
        return out
    n = n[some]
    # Bits are counted in byte-wide lanes, so at most 255 hashes are added at a time.
    blocks = -(-n // 255)
    first = np.cumsum(blocks) - blocks
    starts = np.repeat(np.cumsum(n) - n - 255 * first, blocks) + 255 * np.arange(blocks.sum())
    lanes = np.add.reduceat(_LANES[flat.view(np.uint8).reshape(-1, 8)], starts, axis=0)
    counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 64), first, axis=0, dtype=np.int64)
    out[some] = np.packbits(2 * counts > n[:, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def _flips(bits: int, most: int) -> np.ndarray:
    """All masks of ``bits`` bits with at most ``most`` of them set, by number of set bits."""
    masks = [np.zeros(1, np.uint64)]
    for _ in range(most):
        wider = (masks[-1][:, None] | (np.uint64(1) << np.arange(bits, dtype=np.uint64))[None, :]).ravel()
        masks.append(np.setdiff1d(wider, np.concatenate(masks)))
    return np.concatenate(masks)


def _ball_size(bits: int, most: int) -> int:
    return len(_flips(bits, most))


def meeting_links(prints: np.ndarray, prefix: int, prefix_bits: int, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between fingerprints that share a variant with the given leading bits."""
    half, low_bits = distance // 2, 64 - prefix_bits
    away = np.bitwise_count((prints >> np.uint64(low_bits)) ^ np.uint64(prefix)) if prefix_bits else np.zeros(len(prints), np.uint8)
    low = prints & np.uint64((1 << low_bits) - 1)
    sizes = [_ball_size(low_bits, half - r) for r in range(half + 1)]
    if sum(int((away == r).sum()) * s for r, s in enumerate(sizes)) > VARIANTS and low_bits > 40:
        for k in range(4):
            yield from meeting_links(prints[away <= half], 4 * prefix + k, prefix_bits + 2, distance)
        return
    variants, owners = [], []
    for r in range(half + 1):
        rows = np.flatnonzero(away == r)
        variants.append((low[rows][:, None] ^ _flips(low_bits, half - r)[None, :]).ravel())
        owners.append((rows, sizes[r]))
    variants = np.concatenate(variants)
    in_order = np.sort(variants)
    shared = np.unique(in_order[1:][in_order[1:] == in_order[:-1]])
    if not len(shared):
        return
    # Few variants are shared: a small table finds most others, a search decides.
    slots = np.zeros(1 << 20, bool)
    slots[shared & np.uint64((1 << 20) - 1)] = True
    at = np.flatnonzero(slots[variants & np.uint64((1 << 20) - 1)])
    place = np.minimum(np.searchsorted(shared, variants[at]), len(shared) - 1)
    at, place = at[shared[place] == variants[at]], place[shared[place] == variants[at]]
    owner, base = np.empty(len(at), np.int64), 0
    for rows, size in owners:
        mine = (at >= base) & (at < base + len(rows) * size)
        owner[mine] = rows[(at[mine] - base) // size]
        base += len(rows) * size
    # All owners of a variant are linked; a link from each to the first one is enough.
    order = np.lexsort((prints[owner], place))
    place, owner = place[order], prints[owner[order]]
    first = owner[np.searchsorted(place, place)]
    pairs = np.unique(np.stack([first, owner], axis=1)[first != owner], axis=0)
    close = np.bitwise_count(pairs[:, 0] ^ pairs[:, 1]) <= distance
    yield pairs[close, 0], pairs[close, 1]


def fingerprint_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """(a, b): links that join all fingerprints within ``distance`` bits, directly or by others.

    ``prints`` has one column of distinct 64-bit fingerprints."""
    half = distance // 2
    if distance % 2:
        raise ValueError("the distance must be even")
    column = prints.columns[0]
    variants = prints.count() * _ball_size(64, half)
    # Leading bits: enough for a task's share of the variants to fit its memory.
    prefix_bits = max(6, int(np.ceil(np.log2(max(1, variants / VARIANTS)))))
    flips = [int(m) for m in _flips(prefix_bits, half)]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = np.array(flips, np.int64)
        for batch in batches:
            for a in range(0, batch.num_rows, 1 << 14):
                own = batch.column(0).slice(a, 1 << 14).to_numpy().view(np.uint64)
                meet = (own >> np.uint64(64 - prefix_bits)).astype(np.int64)[:, None] ^ masks
                yield pa.RecordBatch.from_arrays([pa.array(meet.ravel()), pa.array(np.repeat(own, len(masks)).view(np.int64))], names=["meet", "print"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 0), np.int64)

        def whole() -> Iterator[tuple[int, np.ndarray]]:
            meet, own = None, []
            for batch in batches:
                m, p = (c.to_numpy() for c in batch.columns)
                cuts = [0, *(np.flatnonzero(np.diff(m)) + 1).tolist(), len(m)]
                for a, b in zip(cuts, cuts[1:]):
                    if a == b:
                        continue
                    if meet is not None and m[a] != meet:
                        yield meet, np.concatenate(own)
                        own = []
                    meet = int(m[a])
                    own.append(p[a:b].copy())
            if own:
                yield meet, np.concatenate(own)

        for meet, own in whole():
            for a, b in meeting_links(own.view(np.uint64), meet, prefix_bits, distance):
                held = np.stack(forest(np.concatenate([held[0], a.view(np.int64)]), np.concatenate([held[1], b.view(np.int64)])))
        if held.shape[1]:
            yield pa.RecordBatch.from_arrays([pa.array(held[0]), pa.array(held[1])], names=["a", "b"])

    spread_out = prints.select(F.col(column)).mapInArrow(spread, "meet long, print long")
    return spread_out.repartition("meet").sortWithinPartitions("meet").mapInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words_each: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per input row.

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` the smallest id that links reach."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts = pc.fill_null(batch.column(1).cast(pa.binary()), b"").to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fingerprints(texts, words_each).view(np.int64))], names=["doc_id", "print"])

    scratch = Scratch(docs.sparkSession, "simhash")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    prints, _ = scratch.put(rows.mapInArrow(make, "doc_id long, print long"))
    named = prints.groupBy("print").agg(F.min("doc_id").alias("least"))
    roots = connected_components(fingerprint_links(named.select("print"), distance), scratch)
    grouped = named.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    of_print = grouped.join(smallest, "root").select("print", "component_id")
    return prints.join(of_print, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
