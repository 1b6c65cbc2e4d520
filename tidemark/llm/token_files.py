"""Token files: one independent zstandard frame per document, with a trailing seek table.

A file is a row of frames, each holding one document's ids and a checksum, in ascending order
of document ids. Two skippable frames follow, so that any zstandard tool can unpack the file:

* the document ids, as 64-bit integers, after one byte for the bytes of a token id;
* the seek table of the public seekable format: compressed size, size and checksum of each
  frame, the number of frames, a descriptor byte and a magic number.

A reader fetches the two tables from the end of the file, then decompresses only the documents
that it wants. A manifest lists the files of a folder in order. It names only files of tasks
that succeeded, so files left by lost executors are never read.

Rows and odd input:

* a NULL text counts as empty: it has the end id only;
* a NULL document id is stored as the smallest 64-bit integer and comes first;
* rows that repeat an id are stored one by one, ordered by text;
* an empty table gives a manifest without files; other columns are not carried.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import text_slices
from tidemark.llm.tokens import TextEncoder
from tidemark.sources.storage import open_input, open_output

# Magic numbers of the public zstandard formats: a skippable frame, and the seek table's end.
SKIPPABLE, SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_NO_ID = -(1 << 63)
_MANIFEST = "file string, part int, number int, n_docs long, n_tokens long"


class TokenFileWriter:
    """Writes one token file; ``add`` documents in ascending order of their ids."""

    def __init__(self, path: str, id_bytes: int):
        self.path, self.id_bytes = path, id_bytes
        self.out = open_output(path)
        self.packer = zstandard.ZstdCompressor(level=1, write_checksum=True, write_content_size=True)
        self.doc_ids: list[int] = []
        self.entries: list[bytes] = []
        self.size = self.tokens = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        data = ids.astype(f"<u{self.id_bytes}").tobytes()
        frame = self.packer.compress(data)
        self.out.write(frame)
        self.doc_ids.append(doc_id)
        self.entries.append(struct.pack("<III", len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.size += len(frame)
        self.tokens += len(ids)

    def close(self) -> None:
        index = bytes([self.id_bytes]) + np.array(self.doc_ids, "<i8").tobytes()
        self.out.write(struct.pack("<II", SKIPPABLE, len(index)) + index)
        table = b"".join(self.entries) + struct.pack("<IBI", len(self.entries), 0x80, SEEKABLE)
        self.out.write(struct.pack("<II", SEEK_TABLE, len(table)) + table)
        self.out.close()


class TokenFileReader:
    """Random access to the documents of one token file."""

    def __init__(self, path: str):
        self.file = open_input(path)
        end = self.file.size()
        self.file.seek(end - 9)
        n, _, magic = struct.unpack("<IBI", self.file.read(9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table, index = 12 * n + 9, 8 * n + 1
        self.file.seek(end - table - 8 - index)
        tail = self.file.read(index + 8 + 12 * n)
        self.id_bytes = tail[0]
        self.doc_ids = np.frombuffer(tail, "<i8", n, 1)
        sizes = np.frombuffer(tail, "<u4", 3 * n, index + 8).reshape(n, 3)
        self.packed = np.concatenate([[0], np.cumsum(sizes[:, 0], dtype=np.int64)])
        self.lengths = sizes[:, 1].astype(np.int64) // self.id_bytes
        self.sums = sizes[:, 2]
        self.unpacker = zstandard.ZstdDecompressor()

    def read(self, first: int, last: int) -> Iterator[np.ndarray]:
        """The ids of documents number ``first`` to ``last - 1``, one array each."""
        self.file.seek(int(self.packed[first]))
        data = memoryview(self.file.read(int(self.packed[last] - self.packed[first])))
        for k in range(first, last):
            frame = data[self.packed[k] - self.packed[first]:self.packed[k + 1] - self.packed[first]]
            raw = self.unpacker.decompress(frame)
            if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != self.sums[k]:
                raise ValueError(f"document {self.doc_ids[k]} is damaged")
            yield np.frombuffer(raw, f"<u{self.id_bytes}")

    def find(self, doc_id: int) -> np.ndarray | None:
        """The ids of one document, reading no other; None if the file does not have it."""
        at = int(np.searchsorted(self.doc_ids, doc_id))
        if at == len(self.doc_ids) or self.doc_ids[at] != doc_id:
            return None
        return next(self.read(at, at + 1))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text",
                      file_bytes: int = 256 << 20) -> DataFrame:
    """Encode all texts, append ``end_id`` to each, and write files of about ``file_bytes``.

    Returns the manifest, which is also stored in the folder."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.shared(tokenizer)
        id_bytes = 2 if max(encoder.tokenizer.get_vocab_size(), end_id) <= 0xFFFF else 4
        part, done, out = TaskContext.get().partitionId(), [], None
        for batch in text_slices(batches, "text"):
            ids = batch.column(0).fill_null(_NO_ID).to_pylist()
            for key, raw in zip(ids, encoder.encode(batch.column(1).to_pylist())):
                if out is None:
                    out = TokenFileWriter(f"{folder}/tokens-{part:06d}-{len(done):04d}-{uuid.uuid4().hex}.zst", id_bytes)
                out.add(key, np.append(np.frombuffer(raw, "<u4"), np.uint32(end_id)))
                if out.size >= file_bytes:
                    out.close()
                    done, out = [*done, out], None
        if out is not None:
            out.close()
            done.append(out)
        if done:
            yield pa.RecordBatch.from_arrays(
                [pa.array([w.path for w in done]), pa.array([part] * len(done), pa.int32()), pa.array(range(len(done)), pa.int32()),
                 pa.array([len(w.doc_ids) for w in done]), pa.array([w.tokens for w in done])],
                names=["file", "part", "number", "n_docs", "n_tokens"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, _MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(_MANIFEST).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, wanted: Iterable[int] | None = None, with_ids: bool = True) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) of all documents, or of the ``wanted`` ids.

    ``start`` is the number of ids before a document in the whole folder, ``ids_crc32`` the
    checksum of its ids as little-endian 32-bit integers. ``with_ids=False`` leaves out ids."""
    manifest = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = manifest.select("file", before.alias("start"))
    chosen = None if wanted is None else np.unique(np.array(list(wanted), np.int64))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                source = TokenFileReader(path)
                starts = start + np.concatenate([[0], np.cumsum(source.lengths)])
                if chosen is None:
                    # Groups of documents of a few megabytes, at least one each.
                    group = np.cumsum(source.lengths) >> 20
                    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(source.doc_ids)]
                    spans = list(zip(cuts, cuts[1:]))
                else:
                    spans = [(k, k + 1) for k in np.flatnonzero(np.isin(source.doc_ids, chosen)).tolist()]
                for a, b in spans:
                    ids = [x.astype("<u4") for x in source.read(a, b)]
                    keys = source.doc_ids[a:b]
                    columns = [pa.array(keys, mask=keys == _NO_ID), pa.array(starts[a:b]), pa.array([len(x) for x in ids], pa.int64()),
                               pa.array([zlib.crc32(x) for x in ids], pa.int64())]
                    if with_ids:
                        columns.append(pa.array([x.view("<i4") for x in ids], pa.list_(pa.int32())))
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:len(columns)])

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return files.repartition(max(1, manifest.count()), "file").mapInArrow(read, schema)
