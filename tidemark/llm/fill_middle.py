"""Fill-in-the-middle transformation: documents are cut in three and their parts reordered.

Assembly is a secondary sort. Each text is cut into pieces; a piece carries its document and its
position in the output. Pieces are repartitioned by document and sorted by position, so a task
reads every document's output in order and streams it into a digest or into stored text. For
restoration the output is cut at its markers, and the parts are sorted back.

A text is a sequence of units: a run of ASCII letters, or any other single character. Cuts, form
and share of transformed documents follow from a hash of the document id alone, so a rerun gives
the same output. Forms:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle;
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle;
* ``plain``: the text itself, for empty texts, for texts that hold a marker, and for the share of
  documents that stays as it is.

Rows and odd input:

* a NULL text counts as empty; a NULL id hashes as an empty id;
* rows that repeat an id are transformed one by one, with equal cuts for equal lengths;
* long texts travel in pieces of ``PIECE_BYTES``; an empty table gives an empty result;
* other columns are not carried.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import text_slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# The order of the parts in the output of each form; part 0 is the prefix, 1 the middle, 2 the suffix.
FORMS = {"plain": (), "psm": ((PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)), "spm": ((SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1))}
PIECE_BYTES = 1 << 20
_NAMES = list(FORMS)
_LETTER = np.array([chr(c).isalpha() and c < 128 for c in range(256)])
_PIECES = "row long, position int, doc_id long, form int, n long, prefix_chars long, middle_chars long, piece binary"


def unit_starts(text: bytes) -> np.ndarray:
    """Byte offsets at which the units of a UTF-8 text begin."""
    data = np.frombuffer(text, np.uint8)
    letter = _LETTER[data]
    # A new unit begins at every character but a letter that follows a letter.
    begins = (data & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(begins)


def choose(doc_id: int | None, text: bytes, seed: int, plain_percent: int, spm_percent: int) -> tuple[str, int, int, int]:
    """(form, units, end of prefix, end of middle); the ends are byte offsets."""
    starts = unit_starts(text)
    n = len(starts)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    first, second, keep, order = (int.from_bytes(digest[k:k + 4]) for k in (0, 4, 8, 12))
    if not text or PREFIX in text or SUFFIX in text or MIDDLE in text or keep % 100 >= 100 - plain_percent:
        return "plain", n, 0, 0
    ends = [*starts.tolist(), len(text)] if n < 64 else np.append(starts, len(text))
    low, high = sorted((first % (n + 1), second % (n + 1)))
    return ("spm" if order % 100 < spm_percent else "psm"), n, int(ends[low]), int(ends[high])


def restore(output: bytes, form: str) -> bytes:
    """The original text of an output: the parts between its markers, sorted back."""
    if form == "plain":
        return output
    parts, at = [], 0
    markers = FORMS[form]
    for k, (marker, part) in enumerate(markers):
        if not output.startswith(marker, at):
            raise ValueError(f"no {marker.decode()} at byte {at}")
        at += len(marker)
        end = output.index(markers[k + 1][0], at) if k + 1 < len(markers) else len(output)
        parts.append((part, output[at:end]))
        at = end
    return b"".join(text for _, text in sorted(parts, key=itemgetter(0)))


def _characters(text: bytes) -> int:
    return len(text.decode())


def _emit(docs: Iterable[tuple[int, int | None, bytes]], seed: int, plain_percent: int, spm_percent: int) -> Iterator[tuple]:
    """The pieces of each document with their place in its output; the first has its numbers."""
    for row, doc_id, text in docs:
        form, n, low, high = choose(doc_id, text, seed, plain_percent, spm_percent)
        parts = text[:low], text[low:high], text[high:]
        chars = (None, None) if form == "plain" else (_characters(parts[0]), _characters(parts[1]))
        # Short outputs are one piece for each part, long parts several.
        whole = [marker + parts[part] for marker, part in FORMS[form]] or [text]
        pieces = (part[a:a + PIECE_BYTES] for part in whole for a in range(0, max(1, len(part)), PIECE_BYTES))
        for position, piece in enumerate(pieces):
            yield (row, position, doc_id, _NAMES.index(form), n, *chars, piece) if not position else (row, position, None, None, None, None, None, piece)


def _ordered_pieces(docs: DataFrame, seed: int, plain_percent: int, spm_percent: int, doc_id: str, text: str) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        for batch in text_slices(batches, "text"):
            texts = pc.fill_null(batch.column("text").cast(pa.binary()), b"").to_pylist()
            rows = zip(*_emit(zip(batch.column("row").to_pylist(), batch.column("doc_id").to_pylist(), texts), seed, plain_percent, spm_percent))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, kinds)], names=[c.split()[0] for c in _PIECES.split(", ")])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(cut, _PIECES).repartition("row").sortWithinPartitions("row", "position")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[bytes]]]:
    """The numbers and the streamed pieces of each document."""
    rows = (r for batch in text_slices(batches, "piece") for r in zip(*(c.to_pylist() for c in batch.columns)))
    for _, pieces in groupby(rows, key=itemgetter(0)):
        first = next(pieces)

        def stream(first=first, pieces=pieces) -> Iterator[bytes]:
            yield first[-1]
            for piece in pieces:
                yield piece[-1]

        yield first[2:-1], stream()


def _run(pieces: DataFrame, columns: list[tuple[str, str, pa.DataType]], make) -> DataFrame:
    """One row for each document, with the common columns and those that ``make`` adds."""
    common = [("doc_id", "long", pa.int64()), ("n", "long", pa.int64()), ("form", "string", pa.string()),
              ("prefix_chars", "long", pa.int64()), ("middle_chars", "long", pa.int64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, _, k) in zip(zip(*held), common + columns)],
                                              names=[name for name, _, _ in common + columns])

        for (doc_id, form, n, prefix, middle), stream in _documents(batches):
            own = make(_NAMES[form], stream)
            held.append((doc_id, n, _NAMES[form], prefix, middle, *own))
            size += 200 + sum(map(len, own))
            if size > PIECE_BYTES:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    return pieces.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind, _ in common + columns))


def transform(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output), one row per input row.

    ``n`` counts units. Of all documents ``plain_percent`` stay as they are; of the others,
    ``spm_percent`` have the suffix first."""
    pieces = _ordered_pieces(docs, seed, plain_percent, spm_percent, doc_id, text)
    return _run(pieces, [("output", "string", pa.string())], lambda form, stream: (b"".join(stream).decode(),))


def digests(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """As ``transform``, with SHA-256 digests of the output and of the text restored from it."""

    def digest(form: str, stream: Iterator[bytes]) -> tuple[str, str]:
        output, kept = hashlib.sha256(), []
        for piece in stream:
            output.update(piece)
            kept.append(piece)
        return output.hexdigest(), hashlib.sha256(restore(b"".join(kept), form)).hexdigest()

    pieces = _ordered_pieces(docs, seed, plain_percent, spm_percent, doc_id, text)
    return _run(pieces, [("output_sha256", "string", pa.string()), ("restored_sha256", "string", pa.string())], digest)
