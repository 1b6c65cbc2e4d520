"""Exact deduplication by Grace hashing.

Records are partitioned by a hash of their text. A partition whose distinct texts do not fit
the memory budget is split by further hash bits into spill files, again and again, until each
bucket fits an open-addressing table. The table compares complete texts; a hash alone never decides.

Copies collapse twice: inside each input partition, then, after a shuffle of the remaining
texts, across partitions. One text that makes up a third of all rows thus reaches the shuffle
once per input partition, and the other rows find their group by a join on their local one.

Rows and odd input:

* a NULL text counts as empty, and all empty texts are copies of each other;
* of a group the row with the largest id stays; a NULL id is smaller than any other;
* rows that repeat an id are counted one by one, and all rows with the id that stays are kept;
* an empty table gives an empty result; other columns are not carried.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import text_slices
from tidemark.llm.scratch import Scratch

BUCKET_BYTES = 96 << 20
_FANOUT_BITS = 4


class ContentTable:
    """Open-addressing table from complete texts to group numbers."""

    def __init__(self, size: int = 1024):
        self.slots = [-1] * size
        self.hashes: list[int] = []
        self.texts: list[bytes] = []

    def group(self, text: bytes, digest: int) -> int:
        """The number of the group that holds ``text``; a new one if there is none."""
        mask = len(self.slots) - 1
        at = digest & mask
        while (found := self.slots[at]) >= 0:
            if self.hashes[found] == digest and self.texts[found] == text:
                return found
            at = (at + 1) & mask
        self.slots[at] = len(self.texts)
        self.hashes.append(digest)
        self.texts.append(text)
        if 2 * len(self.texts) > len(self.slots):
            self._grow()
        return len(self.texts) - 1

    def _grow(self) -> None:
        self.slots = [-1] * (4 * len(self.slots))
        mask = len(self.slots) - 1
        for k, digest in enumerate(self.hashes):
            at = digest & mask
            while self.slots[at] >= 0:
                at = (at + 1) & mask
            self.slots[at] = k


@dataclass
class Bucket:
    """Records whose distinct texts fit the memory budget."""

    table: ContentTable
    groups: np.ndarray
    rest: list[pa.RecordBatch]

    def column(self, name: str) -> pa.Array:
        return pa.concat_arrays([b.column(name) for b in self.rest])


def buckets(batches: Iterator[pa.RecordBatch], bucket_bytes: int = BUCKET_BYTES, level: int = 0) -> Iterator[Bucket]:
    """Split records (first column ``text``, second ``hash``) into buckets of ``bucket_bytes``.

    Equal texts collapse as they are read, so a text counts once however often it is repeated.
    What fits stays in memory. The rest goes to one spill file for each value of the next hash
    bits, and each file is split again if need be. Spill files live in the task's own temporary
    folder and are gone when the task ends or fails."""
    table, groups, rest, size = ContentTable(), [], [], 0
    for batch in batches:
        before = len(table.texts)
        digests = batch.column(1).to_numpy().view(np.uint64).tolist()
        groups.append(np.fromiter(map(table.group, batch.column(0).to_pylist(), digests), np.int64, batch.num_rows))
        rest.append(batch.select(batch.schema.names[1:]))
        size += sum(map(len, table.texts[before:]))
        if size > bucket_bytes and level < 64:
            break
    else:
        if rest:
            yield Bucket(table, np.concatenate(groups), rest)
        return
    with tempfile.TemporaryDirectory(prefix="grace-") as folder:
        schema = batch.schema
        paths = [os.path.join(folder, str(k)) for k in range(1 << _FANOUT_BITS)]
        options = pa.ipc.IpcWriteOptions(compression="lz4")
        files = [pa.ipc.new_stream(pa.OSFile(p, "wb"), schema, options=options) for p in paths]

        def spill(batch: pa.RecordBatch) -> None:
            bits = (batch.column(1).to_numpy().view(np.uint64) >> np.uint64(60 - level)) & np.uint64((1 << _FANOUT_BITS) - 1)
            for k in np.unique(bits).tolist():
                files[k].write_batch(batch.filter(pa.array(bits == k)))

        while rest:
            own, others = groups.pop().tolist(), rest.pop()
            spill(pa.RecordBatch.from_arrays([pa.array([table.texts[k] for k in own], pa.binary()), *others.columns], schema=schema))
        del table
        for batch in batches:
            spill(batch)
        for f in files:
            f.close()
        for path in paths:
            with pa.OSFile(path) as source:
                yield from buckets(iter(pa.ipc.open_stream(source)), bucket_bytes, level + _FANOUT_BITS)
            os.remove(path)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text as bytes (NULL: empty) and its hash before all other columns."""
    for batch in text_slices(batches, "text"):
        text = pc.fill_null(batch.column("text").cast(pa.binary()), b"")
        digests = np.fromiter(map(xxhash.xxh3_64_intdigest, text.to_pylist()), np.uint64, len(text))
        rest = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays([text, pa.array(digests.view(np.int64)), *(batch.column(n) for n in rest)], names=["text", "hash", *rest])


def _largest(ids: pa.Array, groups: np.ndarray, n: int) -> np.ndarray:
    out = np.full(n, np.iinfo(np.int64).min)
    np.maximum.at(out, groups, pc.fill_null(ids, np.iinfo(np.int64).min).to_numpy(zero_copy_only=False))
    return out


def _ids(values: np.ndarray) -> pa.Array:
    return pa.array(values, mask=values == np.iinfo(np.int64).min)


def _collapse_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row with its local group; the text stays on one row of a group only."""
    for bucket in buckets(_hashed(batches)):
        table, groups = bucket.table, bucket.groups
        ids, parts = bucket.column("doc_id"), bucket.column("part")
        n = len(table.texts)
        largest, sizes = _largest(ids, groups, n), np.bincount(groups, minlength=n)
        first = np.full(n, len(groups))
        np.minimum.at(first, groups, np.arange(len(groups)))
        names = np.array(table.hashes, np.uint64).view(np.int64)
        leader = np.zeros(len(groups), bool)
        leader[first] = True
        # Texts with equal hashes are told apart by their number within the hash.
        order = np.lexsort((np.arange(n), names))
        rank = np.zeros(n, np.int32)
        same = np.append(False, names[order][1:] == names[order][:-1])
        for k in np.flatnonzero(same):
            rank[order[k]] = rank[order[k - 1]] + 1
        for a in range(0, len(groups), 2000):
            g, lead = groups[a:a + 2000], leader[a:a + 2000]
            text = pa.array([table.texts[k] if own else None for k, own in zip(g.tolist(), lead.tolist())], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [ids.slice(a, 2000), parts.slice(a, 2000), pa.array(names[g]), pa.array(rank[g]), text,
                 _ids(np.where(lead, largest[g], np.iinfo(np.int64).min)), pa.array(np.where(lead, sizes[g], 0))],
                names=["doc_id", "part", "hash", "rank", "text", "largest", "size"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each local group: the id that stays, the size of the whole group, and its digest."""
    import hashlib

    for bucket in buckets(_hashed(batches)):
        table, groups = bucket.table, bucket.groups
        n = len(table.texts)
        largest = _largest(bucket.column("largest"), groups, n)
        sizes = np.bincount(groups, bucket.column("size").to_numpy(), minlength=n).astype(np.int64)
        digests = np.array([hashlib.sha256(t).hexdigest() for t in table.texts], object)
        yield pa.RecordBatch.from_arrays([bucket.column("part"), bucket.column("name"), bucket.column("rank"), _ids(largest[groups]),
                                          pa.array(sizes[groups]), pa.array(digests[groups], pa.string())],
                                         names=["part", "hash", "rank", "keep_id", "group_size", "text_sha256"])


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row per input row."""
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.spark_partition_id().alias("part"), F.col(text).cast("string").alias("text"))
    local, path = scratch.put(rows.mapInArrow(
        _collapse_locally, "doc_id long, part int, hash long, rank int, text string, largest long, size long"))
    leaders = local.where(F.col("text").isNotNull()).select("part", F.col("hash").alias("name"), "rank", "text", "largest", "size")
    merged = (leaders.repartition("name").mapInArrow(
        _merge, "part int, hash long, rank int, keep_id long, group_size long, text_sha256 string"))
    found, _ = scratch.put(local.select("doc_id", "part", "hash", "rank").join(merged, ["part", "hash", "rank"])
                           .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
    # The result is small; the copy of the texts can go.
    scratch.drop(path)
    return found


def drop_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    groups = duplicate_groups(docs, doc_id, text).where("kept").select(F.col("doc_id").alias("__kept_id")).distinct()
    return docs.join(groups, F.col(doc_id).eqNullSafe(F.col("__kept_id")), "left_semi")
