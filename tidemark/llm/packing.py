"""Sequence packing by minimum bin slack.

Documents become pieces of at most ``capacity`` tokens. A sequence is filled as follows: the
longest piece left goes first, and a subset-sum search over the lengths that are available
finds the combination which leaves the least room. Sums are bits of one integer, so that adding
a length to all combinations is a shift. The pieces of that combination are then removed.

Only how many pieces have each length decides what is chosen, and the same combination is taken
as often as the lengths last. So the plan needs one count for each length, at most ``capacity``
numbers for any corpus, and has at most a few thousand distinct combinations. Spark ranks the
pieces of each length and looks their places up in the plan.

Rows and odd input:

* a NULL text counts as empty and becomes a piece with the end id only;
* a document of more than ``capacity`` tokens is cut from its end into full pieces, so that
  only its first piece may be shorter; no other document is cut;
* repeated rows and ids are packed one by one; an empty table gives an empty result;
* other columns are not carried.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import text_slices
from tidemark.llm.scratch import Scratch
from tidemark.llm.tokens import TextEncoder


def fullest(counts: dict[int, int], capacity: int) -> list[int]:
    """The lengths, longest first, of the fullest combination that holds the longest one.

    ``counts`` has the number of pieces of each length."""
    longest = max(counts)
    room = capacity - longest
    mask = (1 << (room + 1)) - 1
    sums, steps = 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left = min(counts[length] - (length == longest), room // length)
        lot = 1
        while left and not sums >> room & 1:
            # Lots of 1, 2, 4, ... pieces give every number up to the count.
            take = min(lot, left)
            wider = (sums | sums << take * length) & mask
            if wider != sums:
                steps.append((length, take, sums))
                sums = wider
            left -= take
            lot *= 2
        if sums >> room & 1:
            break
    total = sums.bit_length() - 1
    chosen = [longest]
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * take
            total -= take * length
    return sorted(chosen, reverse=True)


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """(times, lengths) of every combination until no piece is left."""
    counts = {k: n for k, n in counts.items() if n}
    out = []
    while counts:
        chosen = fullest(counts, capacity)
        need = {k: chosen.count(k) for k in set(chosen)}
        times = min(counts[k] // n for k, n in need.items())
        out.append((times, chosen))
        for k, n in need.items():
            counts[k] -= n * times
            if not counts[k]:
                del counts[k]
    return out


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, doc_id: str = "doc_id", text: str = "text",
                 with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]): every document's tokens and end id, cut
    where they exceed ``capacity``. ``ids_crc32`` is the checksum of the piece's ids as
    little-endian 32-bit integers."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = TextEncoder.shared(tokenizer), end_id.to_bytes(4, "little")
        for batch in text_slices(batches, "text"):
            rows = []
            for key, raw in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                raw += end
                n = len(raw) // 4
                starts = [0, *range(n % capacity or capacity, n, capacity)]
                for k, (a, b) in enumerate(zip(starts, [*starts[1:], n])):
                    own = raw[4 * a:4 * b]
                    rows.append((key, k, a, b - a, zlib.crc32(own), np.frombuffer(own, "<i4") if with_ids else None))
            key, piece, start, length, crc, ids = zip(*rows)
            columns = [pa.array(key, pa.int64()), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(ids, pa.list_(pa.int32()))] * with_ids,
                                             names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + with_ids])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place in one of as few sequences of
    ``capacity`` tokens as the method finds. Lengths must lie between 1 and ``capacity``."""
    scratch = Scratch(pieces.sparkSession, "packing")
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset")]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rank of each piece among those of its length in this partition.
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = batch.column(length).to_numpy()
            order = np.argsort(lengths, kind="stable")
            ordered = lengths[order]
            rank = np.empty(len(lengths), np.int64)
            rank[order] = np.arange(len(lengths)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(lengths, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in own), pa.array(rank)], names=[*own, "__rank"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields if f.name in own)
    ranked, _ = scratch.put(pieces.select(*own).mapInArrow(number, f"{schema}, __rank long").withColumn("__part", F.spark_partition_id()))
    each = ranked.groupBy("__part", F.col(length).alias("__length")).agg(F.count("*").alias("__n"))
    totals = {r["__length"]: r["n"] for r in each.groupBy("__length").agg(F.sum("__n").alias("n")).collect()}

    # For each length, the first rank of every run of pieces with the same place in equal sequences.
    runs: dict[int, list[tuple[int, int, int, int, int]]] = {}
    sequence, used = 0, dict.fromkeys(totals, 0)
    for times, chosen in plan(totals, capacity):
        offset = 0
        for size in chosen:
            runs.setdefault(size, []).append((used[size], sequence, offset))
            used[size] += times
            offset += size
        sequence += times
    places = {size: np.array(own_runs, np.int64) for size, own_runs in runs.items()}
    shared = pieces.sparkSession.sparkContext.broadcast(places)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(length).to_numpy()
            ranks = batch.column("__rank").to_numpy() + batch.column("__before").to_numpy()
            out = np.empty((2, len(ranks)), np.int64)
            for size in np.unique(lengths):
                rows, table = np.flatnonzero(lengths == size), shared.value[int(size)]
                run = table[np.searchsorted(table[:, 0], ranks[rows], "right") - 1]
                out[0, rows], out[1, rows] = run[:, 1] + ranks[rows] - run[:, 0], run[:, 2]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in own), pa.array(out[0]), pa.array(out[1])],
                                             names=[*own, "sequence_id", "offset"])

    before = Window.partitionBy("__length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    each = each.withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    joined = ranked.join(each, (ranked["__part"] == each["__part"]) & (ranked[length] == each["__length"])).select(*[ranked[c] for c in own], "__rank", "__before")
    return joined.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the token ids of each sequence, from packed pieces that carry ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, doc_id: str = "doc_id", text: str = "text",
                   with_ids: bool = False) -> DataFrame:
    """Tokenise, cut and pack all documents: one row for each piece with its place."""
    return pack(token_pieces(docs, tokenizer, end_id, capacity, doc_id, text, with_ids), capacity)
