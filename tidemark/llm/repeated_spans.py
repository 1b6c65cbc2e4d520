"""Removal of passages that an earlier document has, by relative Lempel-Ziv parsing.

Documents are parsed against reference text: the text of all documents with smaller ids. A factor
is a longest stretch that runs along one place of the reference. Factors of at least ``window``
words are duplicate spans. Where a factor ends, the windows across its end are looked up on their
own, so a span that continues elsewhere in the reference is found as well.

The reference is indexed in blocks, and a document meets only the blocks that can hold a factor:

1. Slices of neighbouring documents are parsed against themselves. A passage that many documents
   share thus leaves a slice once, from the smallest id.
2. What is left is cut into pieces by content: a window belongs to the anchor in it that has the
   smallest hash, an anchor being a few consecutive words. Equal windows have equal anchors, so
   only anchors that occur in several slices can have a factor.
3. Pieces with such anchors are shuffled to the reference block of their anchor, and parsed
   there in ascending order of document ids. Anchors in very many windows are split: their
   windows go to blocks of their own.

What a block returns is stored by groups of documents, and each task reads what belongs to its
documents. Text is not shuffled. Windows are compared by 128 bits of hashes.

Rows and odd input:

* a NULL text counts as empty; texts shorter than a window have no spans;
* a NULL id counts as larger than any other; rows with equal ids are no duplicates of each other;
* an empty table gives an empty result; other columns are not carried.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import text_slices
from tidemark.llm.scratch import Scratch
from tidemark.sources.storage import read_partition

SLICE_BYTES = 8 << 20
ANCHOR_WORDS = 6
# An anchor in more windows than this is split by window.
HOT_WINDOWS = 100_000
_LAST = np.iinfo(np.int64).max
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_SPANS = pa.schema([(c, pa.int64()) for c in ("row", "start", "length", "source_id")])
_ANCHORS = pa.schema([("anchor", pa.int64()), ("hot", pa.bool_())])


def rolling(values: np.ndarray, size: int, multiplier: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive values."""
    n = max(0, len(values) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(multiplier) + values[k:k + n]
    for shift in (32, 29):
        out = (out ^ (out >> np.uint64(shift))) * np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def lowest(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` consecutive values."""
    n = len(values) - size + 1
    return np.minimum.reduce([values[k:k + n] for k in range(size)]) if n > 0 else values[:0]


def factors(hashes: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Parse windows against those of smaller documents: (first window, number of windows, source) of
    every factor, and which windows lie in one.

    Windows stand in ascending order of ``doc``, and in text order for each document; ``place``
    rises by one where windows follow each other. Sources are the earliest windows that are equal."""
    order = np.argsort(hashes, kind="stable")
    own = hashes[order]
    first = np.maximum.accumulate(np.where(np.append(True, own[1:] != own[:-1])[:len(own)], np.arange(len(own)), 0))
    source = np.empty(len(own), np.int64)
    source[order] = order[first]
    found = doc[source] < doc
    begins = found.copy()
    begins[1:] &= ~(found[:-1] & (source[1:] == source[:-1] + 1) & (place[1:] == place[:-1] + 1) & (place[source[1:]] == place[source[:-1]] + 1))
    starts = np.flatnonzero(begins)
    # Factors lie apart or side by side; each has all found windows up to the next one.
    lengths = np.add.reduceat(found, starts, dtype=np.int64) if len(starts) else starts
    return starts, lengths, source[starts], found


class Windows:
    """The windows of a slice of documents, after the slice was parsed against itself."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, texts: list[bytes], window: int):
        order = np.lexsort((rows, ids))
        words = [texts[k].split() for k in order.tolist()]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        hashes = np.fromiter((h for each in words for h in map(xxhash.xxh3_64_intdigest, each)), np.uint64, int(sizes.sum()))
        ends = np.cumsum(sizes)
        text = np.repeat(np.arange(len(sizes)), sizes)
        # Windows and anchors that cross into the next text do not count.
        inside = np.flatnonzero(text[window - 1:] == text[:len(text) - window + 1]) if len(text) >= window else np.zeros(0, np.int64)
        self.place = inside
        self.rows, self.ids = rows[order][text[inside]], ids[order][text[inside]]
        self.start = inside - (ends - sizes)[text[inside]]
        self.hashes, self.others = (rolling(hashes, window, m)[inside] for m in _MULTIPLIERS)
        anchor = min(ANCHOR_WORDS, window)
        self.anchors = lowest(rolling(hashes, anchor, _MULTIPLIERS[0]), window - anchor + 1)[inside]
        starts, lengths, sources, found = factors(self.hashes, self.ids, self.place)
        self.spans = self.rows[starts], self.start[starts], lengths, self.ids[sources]
        self.left = np.flatnonzero(~found)


def _slices(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple[int, Windows]]:
    """(group of rows, windows) of every slice; a slice has rows of one group only."""
    for batch in text_slices(batches, "text", SLICE_BYTES):
        rows = batch.column("row").to_numpy()
        groups = rows >> 33
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(rows)]
        for a, b in zip(cuts, cuts[1:]):
            texts = pc.fill_null(batch.column("text").slice(a, b - a).cast(pa.binary()), b"").to_pylist()
            yield int(groups[a]), Windows(rows[a:b], batch.column("doc_id").slice(a, b - a).to_numpy(), texts, window)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _whole_keys(batches: Iterator[pa.RecordBatch], rows: int, sample: int) -> Iterator[pa.RecordBatch]:
    """Sorted batches joined to at least ``rows`` rows and cut where the first column changes.

    A key with more rows comes in several batches, each beginning with its first ``sample`` rows."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            whole = pa.concat_batches(held)
            keys = whole.column(0).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            yield whole.slice(0, cut) if cut else whole
            held = [whole.slice(cut) if cut else whole.slice(0, sample)]
            size = held[0].num_rows
    if size:
        yield pa.concat_batches(held)


def _shared_anchors(docs: DataFrame, window: int) -> DataFrame:
    """(group, anchor, hot): the anchors of each group of rows that other slices have too."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, found in _slices(batches, window):
            anchors, n = np.unique(found.anchors[found.left], return_counts=True)
            yield pa.RecordBatch.from_arrays([_signed(anchors), pa.array(np.full(len(n), group, np.int32)), pa.array(n.astype(np.int32))],
                                             names=["anchor", "group", "n"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # As many slices as make an anchor hot show that it is.
        for batch in _whole_keys(batches, 4 * HOT_WINDOWS + 4, HOT_WINDOWS + 1):
            anchors, groups, n = (c.to_numpy() for c in batch.columns)
            starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
            slices = np.diff(np.append(starts, len(anchors)))
            hot = np.repeat(np.add.reduceat(n.astype(np.int64), starts) > HOT_WINDOWS, slices)
            several = np.repeat(slices > 1, slices)
            yield pa.RecordBatch.from_arrays([pa.array(c[several]) for c in (groups, anchors, hot)], names=["group", "anchor", "hot"])

    counted = docs.mapInArrow(count, "anchor long, group int, n int")
    return counted.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(shared, "group int, anchor long, hot boolean")


def _by_group(rows: DataFrame, scratch: Scratch) -> str:
    """Store rows in a folder for each group."""
    path = scratch.folder()
    rows.repartition("group").write.partitionBy("group").option("compression", "zstd").parquet(path)
    return path


def _spans(docs: DataFrame, anchors: str, window: int) -> DataFrame:
    """All factors of at least ``window`` words, as word spans of rows."""
    names = ["key", "doc_id", "row", "start", "windows", "length"]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, hot, at = None, None, None
        for group, found in _slices(batches, window):
            if group != at:
                table = read_partition(anchors, "group", group, _ANCHORS)
                known = np.sort(table["anchor"].to_numpy().view(np.uint64))
                hot = np.sort(table.filter(table["hot"])["anchor"].to_numpy().view(np.uint64))
                at = group
            rows, starts, lengths, sources = found.spans
            # Spans found inside the slice travel with the pieces, to be stored with all others.
            none = pa.nulls(len(rows), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(sources), pa.array(rows), pa.array(starts), none, pa.array(lengths + window - 1)], names=names)
            mine = found.left[_contains(known, found.anchors[found.left])]
            keys = np.where(_contains(hot, found.anchors[mine]), found.hashes[mine], found.anchors[mine])
            begins = np.append(True, (keys[1:] != keys[:-1]) | (found.place[mine][1:] != found.place[mine][:-1] + 1))[:len(mine)]
            first = np.flatnonzero(begins)
            for a in range(0, len(first), 50_000):
                lead = first[a:a + 50_000]
                ends = np.append(first, len(mine))[a:a + len(lead) + 1]
                values = _signed(found.others[mine[ends[0]:ends[-1]]])
                lists = pa.ListArray.from_arrays(pa.array((ends - ends[0]).astype(np.int32)), values)
                yield pa.RecordBatch.from_arrays([_signed(keys[lead]), pa.array(found.ids[mine[lead]]), pa.array(found.rows[mine[lead]]),
                                                  pa.array(found.start[mine[lead]]), lists, pa.nulls(len(lead), pa.int64())], names=names)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Only a split anchor has more rows: equal windows, which all have the first as their source.
        for batch in _whole_keys(batches, 2 * HOT_WINDOWS + 2, 1):
            done = pc.is_null(batch.column("windows"))
            spans = batch.filter(done)
            yield pa.RecordBatch.from_arrays([spans.column(c) for c in ("row", "start", "length", "doc_id")], schema=_SPANS)
            batch = batch.filter(pc.invert(done))
            keys, ids, rows, starts = (batch.column(c).to_numpy() for c in names[:4])
            # Ids ascend within a key; their ranks ascend in the whole batch.
            sizes = pc.list_value_length(batch.column("windows")).to_numpy()
            piece = np.repeat(np.arange(len(sizes)), sizes)
            within = np.arange(len(piece)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            hashes = batch.column("windows").flatten().to_numpy().view(np.uint64) + keys.view(np.uint64)[piece] * np.uint64(_MULTIPLIERS[1])
            rank = np.cumsum(np.append(0, (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])))[:len(keys)]
            first, lengths, sources, _ = factors(hashes, rank[piece], within + 2 * piece + np.repeat(np.cumsum(sizes) - sizes, sizes))
            yield pa.RecordBatch.from_arrays([pa.array(rows[piece[first]]), pa.array(starts[piece[first]] + within[first]),
                                              pa.array(lengths + window - 1), pa.array(ids[piece[sources]])], schema=_SPANS)

    sent = docs.mapInArrow(pieces, "key long, doc_id long, row long, start long, windows array<long>, length long")
    return sent.repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(parse, "row long, start long, length long, source_id long")


def _contains(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _parsed(docs: DataFrame, window: int, doc_id: str, text: str) -> tuple[DataFrame, str]:
    """The documents with row numbers, and the folder of their spans."""
    scratch = Scratch(docs.sparkSession, "repeated-spans")
    # The upper bits of a row's number name its group.
    rows, _ = scratch.put(docs.select(F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(doc_id).cast("long"), F.lit(_LAST)).alias("doc_id"),
                                      F.col(text).cast("string").alias("text")))
    anchors = _by_group(_shared_anchors(rows, window), scratch)
    spans = _by_group(_spans(rows, anchors, window).withColumn("group", F.shiftright("row", 33).cast("int")), scratch)
    scratch.drop(anchors)
    return rows, spans


def _with_spans(batches: Iterator[pa.RecordBatch], spans: str) -> Iterator[tuple[int, bytes, list[tuple[int, int, int]]]]:
    """(doc_id, text, spans) of every document; spans are (start, end, source id) in words."""
    at, table, rows = None, None, None
    for batch in text_slices(batches, "text"):
        texts = pc.fill_null(batch.column("text").cast(pa.binary()), b"").to_pylist()
        for row, key, text in zip(batch.column("row").to_pylist(), batch.column("doc_id").to_pylist(), texts):
            if row >> 33 != at:
                at = row >> 33
                table = read_partition(spans, "group", at, _SPANS).sort_by([("row", "ascending"), ("start", "ascending")])
                rows, starts, lengths, sources = (table[c].to_numpy() for c in table.column_names)
            a, b = np.searchsorted(rows, (row, row + 1)).tolist()
            yield key, text, list(zip(starts[a:b].tolist(), (starts[a:b] + lengths[a:b]).tolist(), sources[a:b].tolist())) if a < b else []


def repeated_spans(docs: DataFrame, window: int = 13, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, start, length, source_id): word spans that the document ``source_id`` has too.

    Spans have at least ``window`` words and may overlap."""
    rows, spans = _parsed(docs, window, doc_id, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, _, own in _with_spans(batches, spans):
            if own:
                columns = zip(*((None if key == _LAST else key, a, b - a, source) for a, b, source in own))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "length", "source_id"])

    return rows.mapInArrow(run, "doc_id long, start long, length long, source_id long")


def drop_repeated_spans(docs: DataFrame, window: int = 13, doc_id: str = "doc_id", text: str = "text", with_text: bool = True) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256[, kept_text]), one row per input row: the words that
    no repeated span covers, joined by single spaces."""
    rows, spans = _parsed(docs, window, doc_id, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()][:4 + with_text]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)],
                                              names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"][:len(kinds)])

        for key, content, own in _with_spans(batches, spans):
            words = content.split()
            kept, after = [], 0
            for a, b, _ in own:
                kept += words[after:max(after, a)]
                after = max(after, b)
            kept += words[after:]
            left = b" ".join(kept)
            held.append((None if key == _LAST else key, len(words), len(words) - len(kept), hashlib.sha256(left).hexdigest(), *[left.decode()] * with_text))
            size += 200 + len(left) * with_text
            if size > 1 << 20:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    return rows.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text)
