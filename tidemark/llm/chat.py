"""Chat formatting: turns of conversations become training text with a loss mask.

A turn is written as ``### role: text</turn>`` and a newline. Control strings inside roles and
texts are escaped with a backslash, so that formatting can be undone exactly.

Assembly is columnar. For each Arrow batch the lengths of all headers, contents and endings
give every segment's place in the output, and one gather fills a preallocated buffer.

A conversation is one output row, or several numbered parts once it exceeds ``part_bytes``;
the parts are streamed, so that no task holds a whole unbounded conversation.

Rows and odd input:

* turns go by number, equal numbers by role and text; NULLs come first;
* NULL roles and texts count as empty, and repeated rows are repeated turns;
* rows with a NULL conversation id form one conversation of their own;
* an empty table gives an empty result; other columns are not carried.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import text_slices, utf8_parts

HEAD, COLON, END = "### ", ": ", "</turn>\n"
PARTS_SCHEMA = "conv_id long, part int, text string, loss array<struct<start:long,length:long>>"
_TURN = re.compile(r"### ((?:[^\\:]+|\\.)*+): ((?:[^\\<]+|\\.|<(?!/turn>\n))*+)</turn>\n", re.S)
_ESCAPED = re.compile(r"\\(.)", re.S)


def _escape(column: pa.Array, role: bool) -> pa.Array:
    column = pc.replace_substring(pc.fill_null(column, ""), "\\", "\\\\")
    column = pc.replace_substring(pc.replace_substring(column, "</turn>", "\\</turn>"), "### ", "\\### ")
    return pc.replace_substring(column, ":", "\\:") if role else column


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All formatted turns in one buffer, and where each turn starts in it."""
    fixed = [np.frombuffer(x.encode(), np.uint8) for x in (HEAD, COLON, END)]
    role, role_at = utf8_parts(roles)
    text, text_at = utf8_parts(texts)
    n = len(roles)
    source = np.concatenate([*fixed, role, text])
    base = np.cumsum([0, *map(len, fixed), len(role)])
    # Five segments a turn: head, role, colon, text, end.
    lengths, starts = np.empty((n, 5), np.int64), np.empty((n, 5), np.int64)
    for k, (at, size) in enumerate(((base[0], len(HEAD)), (base[3] + role_at[:-1], np.diff(role_at)), (base[1], len(COLON)),
                                    (base[4] + text_at[:-1], np.diff(text_at)), (base[2], len(END)))):
        starts[:, k], lengths[:, k] = at, size
    ends = np.cumsum(lengths.ravel())
    places = ends - lengths.ravel()
    out = np.empty(ends[-1] if n else 0, np.uint8)
    np.take(source, np.repeat(starts.ravel() - places, lengths.ravel()) + np.arange(len(out)), out=out)
    return out, places[::5]


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                         trained_role: str = "assistant", part_bytes: int = 16 << 20) -> DataFrame:
    """(conv_id, part, text, loss): the formatted conversations.

    ``loss`` has the character spans of ``text`` that count in training: the escaped texts of
    ``trained_role``, without headers and endings."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous, part = (), 0
        for batch in _whole_conversations(batches, part_bytes):
            ids = batch.column(0).to_pylist()
            starts = [k for k in range(len(ids)) if not k or ids[k] != ids[k - 1]]
            parts = [0] * len(starts)
            if previous == (ids[0],):
                parts[0] = part + 1
            previous, part = (ids[-1],), parts[-1]
            yield _rows(batch, starts, parts, trained_role)

    rows = turns.select(F.col(conv_id).cast("long").alias("conv_id"), F.col(role).cast("string").alias("role"),
                        F.col(text).cast("string").alias("text"), F.col(turn).alias("turn"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(build, PARTS_SCHEMA)


def _whole_conversations(batches: Iterator[pa.RecordBatch], part_bytes: int) -> Iterator[pa.RecordBatch]:
    """Batches cut between conversations, or inside one that holds more than ``part_bytes``."""
    held = None
    for batch in text_slices(batches, "text"):
        if held is not None:
            batch = pa.concat_batches([held, batch])
        ids = batch.column(0).to_pylist()
        cut = len(ids) - 1
        while cut and ids[cut - 1] == ids[-1]:
            cut -= 1
        if batch.slice(cut).nbytes > part_bytes:
            cut = len(ids)
        if cut:
            yield batch.slice(0, cut)
        held = batch.slice(cut) if cut < len(ids) else None
    if held is not None:
        yield held


def _rows(batch: pa.RecordBatch, starts: list[int], parts: list[int], trained_role: str) -> pa.RecordBatch:
    """One output row for each run of turns that begins at ``starts``."""
    roles, texts = _escape(batch.column(1), True), _escape(batch.column(2), False)
    out, places = _assemble(roles, texts)
    first = np.array(starts)
    offsets = np.append(places[first], len(out)).astype(np.int64)
    formatted = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(out)).cast(pa.string())
    # Loss spans count characters from the start of their row.
    role_chars, text_chars = (pc.utf8_length(c).to_numpy().astype(np.int64) for c in (roles, texts))
    ends = np.cumsum(role_chars + text_chars + len(HEAD) + len(COLON) + len(END))
    row_of = np.searchsorted(first, np.arange(len(roles)), "right") - 1
    row_start = np.append(0, ends)[first]
    spans = ends - len(END) - text_chars - row_start[row_of]
    trained = pc.fill_null(pc.equal(batch.column(1), trained_role), False).to_numpy(zero_copy_only=False)
    loss = pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(np.bincount(row_of[trained], minlength=len(starts)))).astype(np.int32)),
        pa.StructArray.from_arrays([pa.array(spans[trained]), pa.array(text_chars[trained])], ["start", "length"]))
    return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(first)), pa.array(parts, pa.int32()), formatted, loss],
                                      names=["conv_id", "part", "text", "loss"])


def parse(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted row, unescaped."""
    turns, at = [], 0
    while at < len(text):
        found = _TURN.match(text, at)
        if not found:
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape(found[1]), unescape(found[2])))
        at = found.end()
    return turns


def conversation_digests(parts: DataFrame) -> DataFrame:
    """Read formatted conversations back: turns, characters, and SHA-256 digests of all turns
    and of the text under the loss mask. A conversation's parts are streamed in order."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, done = None, []

        def flush() -> pa.RecordBatch:
            rows = [(s[0], s[1], s[2].hexdigest(), s[3], s[4].hexdigest(), s[5]) for s in done]
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(list(c)) for c in zip(*rows)],
                                              ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

        for batch in text_slices(batches, "text"):
            for conv, text, loss in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss"))):
                if state is None or state[0] != conv:
                    if state is not None:
                        done.append(state)
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in parse(text):
                    state[1] += 1
                    state[2].update(f"{role}\n{said}\n".encode())
                for span in loss:
                    learned = unescape(text[span["start"]:span["start"] + span["length"]])
                    state[3] += len(learned)
                    state[4].update(learned.encode())
                state[5] += len(text)
            if done:
                yield flush()
        if state is not None:
            done.append(state)
            yield flush()

    return (parts.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
