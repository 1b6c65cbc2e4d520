"""Fuzzy line deduplication: of all lines that are nearly equal, one stays.

Lines are compared by their shingles of eight bytes of UTF-8. A line's MinHash signature has one
minimum in each of 36 parts of the hash range; nine bands of four minima make it meet a line of
similarity 0.8 with a chance above 0.99. Lines that meet are compared by their whole shingle
sets, and links of ``similarity`` or more are joined by a distributed union-find. The component's
first line stays, by document id and line number.

Where the lines that meet exceed ``BLOCK_BYTES``, a first pass compares them block by block and
carries leading lines on from block to block. A second pass compares every line outside the
meeting's largest component with all lines of the meeting: of any two lines in different
components, one is among them, so no link is lost.

Exactly equal lines are one line from the start, told by a 64-bit hash. Lines that meet in
several bands are compared once.

Rows and odd input:

* a text is cut at line feeds; blank lines and NULL texts give no rows;
* a line shorter than a shingle is one shingle;
* a NULL document id sorts first; rows that repeat an id count as the same document;
* an empty table gives an empty result; other columns are not carried.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import text_slices
from tidemark.llm.components import connected_components, forest
from tidemark.llm.scratch import Scratch

SHINGLE, BANDS, BAND_ROWS = 8, 9, 4
_MIX, _MIX2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
# Bytes of line text that are compared at once; a larger group is compared block by block.
BLOCK_BYTES = 32 << 20
# Lines that are compared with all others by a scan, before an index pays.
SCANS = 32


def shingles(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of all lines as 64-bit integers, and where each line's begin."""
    data = np.frombuffer(b"".join(lines) + bytes(SHINGLE), np.uint8)
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    n = np.maximum(sizes - SHINGLE + 1, 1)
    packed = np.lib.stride_tricks.sliding_window_view(data, SHINGLE)
    starts = np.cumsum(sizes) - sizes
    begin = np.cumsum(n) - n
    at = np.repeat(starts - begin, n) + np.arange(n.sum())
    out = np.ascontiguousarray(packed[at]).view(np.uint64).ravel()
    short = np.flatnonzero(sizes < SHINGLE)
    # Short lines keep their own bytes only; what follows belongs to the next line.
    out[begin[short]] &= (np.uint64(1) << (8 * sizes[short]).astype(np.uint64)) - np.uint64(1)
    return out, begin


def bands(lines: list[bytes]) -> np.ndarray:
    """The band hashes of each line: one row per line, ``BANDS`` columns."""
    values, begin = shingles(lines)
    parts = BANDS * BAND_ROWS
    hashed = values * _MIX
    hashed ^= hashed >> np.uint64(32)
    hashed *= _MIX2
    part = ((hashed >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    row = np.repeat(np.arange(len(lines)), np.diff(np.append(begin, len(values))))
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    least = np.full(len(lines) * parts, empty)
    np.minimum.at(least, row * parts + part, hashed * _MIX)
    least = least.reshape(len(lines), parts)
    # A part without a shingle borrows from another one, tried in the same order for all lines.
    filled = least.copy()
    rows, columns = np.nonzero(filled == empty)
    attempt = 0
    while len(rows):
        attempt += 1
        found = least[rows, (columns * 31 + attempt * 17 + (columns * attempt) % 7) % parts]
        filled[rows, columns] = found
        rows, columns = rows[found == empty], columns[found == empty]
    grouped = filled.reshape(len(lines), BANDS, BAND_ROWS)
    out = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(lines), BANDS)) * _MIX2
    for k in range(BAND_ROWS):
        out = (out ^ grouped[:, :, k]) * _MIX
        out ^= out >> np.uint64(29)
    return out


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line with its key; its text goes with the first of equal lines in a slice."""
    for batch in text_slices(batches, "text"):
        ids = batch.column(0).to_pylist()
        texts = pc.fill_null(batch.column(1).cast(pa.binary()), b"").to_pylist()
        doc, number, lines = [], [], []
        for key, text in zip(ids, texts):
            for k, line in enumerate(text.split(b"\n")):
                if line and not line.isspace():
                    doc.append(key)
                    number.append(k)
                    lines.append(line)
        if not lines:
            continue
        keys = np.fromiter((xxhash.xxh3_64_intdigest(x) for x in lines), np.uint64, len(lines))
        own = np.zeros(len(lines), bool)
        own[np.unique(keys, return_index=True)[1]] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc, pa.int64()), pa.array(number, pa.int32()), pa.array(keys.view(np.int64)),
             pa.array([x if has else None for x, has in zip(lines, own.tolist())], pa.binary())],
            names=["doc_id", "line", "key", "text"])


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(band, key) for every band of every line."""
    for batch in text_slices(batches, "text"):
        found = bands(batch.column(1).to_pylist()).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.ravel()), pa.array(np.repeat(batch.column(0).to_numpy(), BANDS))], names=["band", "key"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Slices of equal first columns; True marks the last slice of a value."""
    held = None
    for batch in batches:
        values = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                if held is not None:
                    yield held[0], held[0] != values[a], held[1]
                held = int(values[a]), batch.slice(a, b - a)
    if held is not None:
        yield held[0], True, held[1]


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(meeting, key) of every band value that different lines share; rows come by band value.

    Equal groups of several bands get the same name, made from their keys."""
    held = np.zeros((2, 0), np.int64)

    def named(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        same = rows[0, 1:] == rows[0, :-1]
        rows = rows[:, np.append(same, False) | np.append(False, same)]
        values, keys = rows[:, np.lexsort((rows[1], rows[0]))]
        once = np.append(True, (values[1:] != values[:-1]) | (keys[1:] != keys[:-1]))[:len(keys)]
        values, keys = values[once], keys[once]
        if len(keys):
            starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
            sizes = np.diff(np.append(starts, len(keys)))
            mixed = keys.view(np.uint64) * _MIX
            names = np.bitwise_xor.reduceat(mixed ^ (mixed >> np.uint64(31)), starts) * _MIX2 + sizes.astype(np.uint64)
            shared = np.repeat(sizes > 1, sizes)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(names.view(np.int64), sizes)[shared]), pa.array(keys[shared])], names=["meeting", "key"])

    for batch in batches:
        rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        last = int(np.searchsorted(rows[0], rows[0, -1]))  # the last value may go on in the next batch
        if last:
            yield from named(rows[:, :last])
        held = rows[:, last:]
        if held.shape[1] > 2 * batch.num_rows:
            keys = np.unique(held[1])
            held = np.stack([np.full(len(keys), held[0, 0]), keys])
    if held.shape[1]:
        yield from named(held)


class _RareShingles:
    """Finds the lines that may be similar to one by their rarest shingles.

    Similar lines share at least ``similarity`` of either's shingles. With all shingles in one
    order, the rarest first, they share one among the first few of both. What both have left
    from there on must be enough for the similarity; this rules out most lines of a template,
    whose first common shingle comes late."""

    def __init__(self, values: np.ndarray, row: np.ndarray, sizes: np.ndarray, starts: np.ndarray, similarity: float):
        self.sizes, self.starts, self.similarity = sizes, starts, similarity
        _, self.names, counts = np.unique(values, return_inverse=True, return_counts=True)
        ordered = self.names[np.lexsort((self.names, counts[self.names], row))]
        # Rounding must not shorten what is looked up.
        self.few = sizes - np.ceil(similarity * sizes - 1e-6).astype(np.int64) + 1
        first = np.arange(len(row)) - starts[row] < self.few[row]
        self.rare, self.begin = ordered[first], np.cumsum(self.few) - self.few
        # The lines of each shingle, by size.
        self.lines = row[first][np.lexsort((sizes[row[first]], self.rare))]
        self.line_sizes = sizes[self.lines]
        self.ends = np.cumsum(np.bincount(self.rare, minlength=len(counts)))
        self.own, self.seen = np.zeros(len(counts), bool), np.zeros(len(sizes), bool)

    def candidates(self, k: int) -> np.ndarray:
        """The lines that may be similar to line ``k``; it may be among them."""
        t, size = self.similarity, int(self.sizes[k])
        for passed, name in enumerate(self.rare[self.begin[k]:self.begin[k] + self.few[k]].tolist()):
            first, end = self.ends[name - 1] if name else 0, self.ends[name]
            if end - first > 1:
                # Common shingles are at most those left, and at least t / (1 + t) of both sizes.
                longest = (size - passed) * (1 + t) / t - size + 1e-6
                a, b = np.searchsorted(self.line_sizes[first:end], (t * size - 1e-6, longest))
                self.seen[self.lines[first + a:first + b]] = True
        found = np.flatnonzero(self.seen)
        self.seen[found] = False
        return found

    def common(self, k: int, others: np.ndarray) -> np.ndarray:
        """How many shingles line ``k`` shares with each of ``others``."""
        if not len(others):
            return np.zeros(0, np.int64)
        own = self.names[self.starts[k]:self.starts[k] + self.sizes[k]]
        self.own[own] = True
        sizes = self.sizes[others]
        begin = np.cumsum(sizes) - sizes
        at = np.repeat(self.starts[others] - begin, sizes) + np.arange(sizes.sum())
        found = np.add.reduceat(self.own[self.names[at]], begin, dtype=np.int64)
        self.own[own] = False
        return found


def similar_links(lines: list[bytes], similarity: float, known: int = 0) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Links (a, b) between lines whose shingle sets are that similar, enough to join every
    component of them, and the lines that others had to be compared with.

    The first line is compared with all. So is each line that no earlier comparison linked.
    Where that leaves several groups, all lines outside the largest are compared with all, too:
    of any two lines in different groups, one is among them."""
    values, begin = shingles(lines)
    row = np.repeat(np.arange(len(lines)), np.diff(np.append(begin, len(values))))
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    once = np.append(True, (values[1:] != values[:-1]) | (row[1:] != row[:-1]))
    values, row = values[once], row[once]
    sizes = np.bincount(row, minlength=len(lines))
    starts = np.cumsum(sizes) - sizes
    linked = np.zeros(len(lines), bool)
    group = np.arange(len(lines))
    a, b, leaders = [], [], []
    scans, index = 0, None

    def compare(k: int) -> None:
        nonlocal scans, index
        scans += 1
        if scans > SCANS:
            index = index or _RareShingles(values, row, sizes, starts, similarity)
            others = index.candidates(k)
            others = others[group[others] != group[k]]
            common = index.common(k, others)
        else:
            own = values[starts[k]:starts[k] + sizes[k]]
            place = np.minimum(np.searchsorted(own, values), len(own) - 1)
            others = np.arange(len(lines))
            common = np.bincount(row[own[place] == values], minlength=len(lines))
        near = others[common >= similarity * (sizes[others] + sizes[k] - common)]
        near = near[near != k]
        a.extend([k] * len(near))
        b.extend(near.tolist())
        linked[near] = True

    for k in range(len(lines)):
        if k < known or not linked[k]:
            compare(k)
            leaders.append(k)
    node, root = forest(np.array(a, np.int64), np.array(b, np.int64))
    group[node] = root
    outside = group != np.bincount(group).argmax()
    outside[leaders] = False
    for k in np.flatnonzero(outside).tolist():
        compare(k)
    return np.array(a, np.int64), np.array(b, np.int64), leaders


def _block_pairs(met: DataFrame, texts: DataFrame, roots: DataFrame, scratch: Scratch) -> DataFrame:
    """(meeting, key, text): smaller meetings, in which every line outside the largest component of
    one in ``met`` meets all lines of it. Each has about half of ``BLOCK_BYTES``."""
    sized = (met.join(texts.groupBy("key").agg(F.max(F.octet_length("text")).alias("bytes")), "key")
             .join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key")))
    rows, _ = scratch.put(sized)
    blocks = lambda size: F.ceil(size * 4 / F.lit(BLOCK_BYTES)).cast("int")
    each = rows.groupBy("meeting", "root").agg(F.sum("bytes").alias("bytes"))
    plan = (each.groupBy("meeting").agg(F.max_by("root", F.struct("bytes", "root")).alias("largest"), F.sum("bytes").alias("all"), F.max("bytes").alias("most"))
            .where(F.col("all") > F.col("most"))
            .select("meeting", "largest", blocks(F.col("all")).alias("n_all"), blocks(F.col("all") - F.col("most")).alias("n_outside")))
    dealt = rows.join(plan, "meeting")
    own = lambda n: F.pmod(F.xxhash64("key"), F.col(n))
    every = dealt.select("meeting", "key", F.explode(F.sequence(F.lit(0), F.col("n_outside") - 1)).alias("i"), own("n_all").alias("j"))
    outside = (dealt.where("root <> largest")
               .select("meeting", "key", own("n_outside").alias("i"), F.explode(F.sequence(F.lit(0), F.col("n_all") - 1)).alias("j")))
    named = every.unionByName(outside).select(F.xxhash64("meeting", F.col("i").cast("long"), F.col("j").cast("long")).alias("meeting"), "key").distinct()
    return named.join(texts, "key").select("meeting", "key", "text")


def line_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """(doc_id, line, kept, keep_doc_id, keep_line): one row per line that is not blank.

    Lines are numbered from 0; the last two columns name the line that stays for it."""

    def compare(batches: Iterator[pa.RecordBatch], block_bytes: float = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
        links = lambda a, b, wide: pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array([wide] * len(a), pa.bool_())], names=["a", "b", "wide"])
        keys, lines, size, known, wide = [], [], 0, 0, False
        for meeting, last, run in _runs(batches):
            for key, line in zip(run.column(1).to_pylist(), run.column(2).to_pylist()):
                if not keys or keys[-1] != key:
                    keys.append(key)
                    lines.append(line)
                    size += len(line)
            if last or size > block_bytes:
                if len(keys) > 1:
                    a, b, leaders = similar_links(lines, similarity, known)
                    own = np.array(keys)
                    yield links(own[a], own[b], False)
                    # Leaders save the second pass work; a quarter of a block leaves room for new lines.
                    room = np.cumsum([len(lines[k]) for k in leaders]) <= block_bytes / 4
                    leaders = [k for k, fits in zip(leaders, room.tolist()) if fits]
                    keys, lines = [keys[k] for k in leaders], [lines[k] for k in leaders]
                if not last and not wide:
                    wide = True
                    yield links([meeting], [meeting], True)
                if last:
                    keys, lines, wide = [], [], False
                size, known = sum(map(len, lines)), len(lines)

    scratch = Scratch(docs.sparkSession, "fuzzy-lines")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    lines, _ = scratch.put(rows.mapInArrow(_split, "doc_id long, line int, key long, text binary"))
    texts = lines.where(F.col("text").isNotNull()).select("key", "text")
    met = (texts.mapInArrow(_banded, "band long, key long").repartition("band")
           .sortWithinPartitions("band").mapInArrow(_meetings, "meeting long, key long"))
    met, _ = scratch.put(met.distinct())
    # Slices of documents each sent their own copy of a common line; one is enough for a meeting.
    copy = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    single = texts.withColumn("copy", copy).where("copy = 1").drop("copy")
    found, _ = scratch.put(met.join(single, "key").select("meeting", "key", "text").repartition("meeting").sortWithinPartitions("meeting", "key")
                           .mapInArrow(compare, "a long, b long, wide boolean"))
    links, wide = found.where("not wide").select("a", "b"), found.where("wide").select(F.col("a").alias("meeting"))
    roots = connected_components(links, scratch)
    if not wide.isEmpty():
        pairs = _block_pairs(met.join(wide, "meeting"), single, roots, scratch)
        more = (pairs.repartition("meeting").sortWithinPartitions("meeting", "key")
                .mapInArrow(lambda batches: compare(batches, float("inf")), "a long, b long, wide boolean"))
        roots = connected_components(roots.toDF("a", "b").unionByName(more.select("a", "b")), scratch)
    named = (lines.groupBy("key").agg(F.min(F.struct("doc_id", "line")).alias("first"))
             .join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key")))
    kept = named.groupBy("root").agg(F.min("first").alias("keep"))
    return (lines.select("doc_id", "line", "key").join(named.join(kept, "root").select("key", "keep"), "key")
            .select("doc_id", "line", F.struct("doc_id", "line").eqNullSafe(F.col("keep")).alias("kept"),
                    F.col("keep.doc_id").alias("keep_doc_id"), F.col("keep.line").alias("keep_line")))


def drop_lines(docs: DataFrame, classes: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the lines taken out of their texts that ``classes`` does not keep."""
    gone = classes.where(~F.col("kept")).groupBy(F.col("doc_id").alias("__doc")).agg(F.collect_set("line").alias("__gone"))
    lines = F.split(F.col(text), "\n")
    left = F.array_join(F.filter(lines, lambda x, k: ~F.array_contains("__gone", k)), "\n")
    return (docs.join(gone, F.col(doc_id).eqNullSafe(F.col("__doc")), "left")
            .withColumn(text, F.when(F.col("__gone").isNull(), F.col(text)).otherwise(left)).select(*docs.columns))
