"""Repair of damaged conversations by generalised LR parsing.

A sound conversation is empty, or has an optional system turn and then pairs of a user and an
assistant turn. A damaged one is parsed anyway: beside shifting a turn as it is, the parser may
delete it, give it the role that the grammar expects, or insert an empty turn, each at a price.
All ways are followed at once on a graph-structured stack. Finished pairs are reduced at once, so
a stack is its top state and a link to the stack that it grew from. Stacks with equal tops merge,
and the one with the least (cost, audit) stays; the audit is the string of edit initials. The
links of the stack that is accepted at the end tell every turn's edit.

A turn's first fault counts: it is blank, its role and text were seen earlier in the conversation,
or it is truncated, with no full stop, question or exclamation mark at its end. Blank and
duplicate turns have to be deleted; a truncated turn that stays costs 1.

Rows and odd input:

* turns go by number, equal numbers by role and text; NULL numbers come first;
* a NULL role or text counts as one space;
* rows with a NULL conversation id form one conversation of their own;
* a conversation is repaired by one task. Its texts go to the task's disk beyond ``HELD_BYTES``;
  about 100 bytes a turn stay in memory;
* an empty table gives an empty result; other columns are not carried.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import text_slices

HELD_BYTES = 64 << 20
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
WHITE_SPACE = " \t\n\x0b\x0c\r"
# Parser states: nothing read, a system turn, an open pair, finished pairs.
START, SYSTEM, OPEN, PAIRS = range(4)
SHIFT = ({"s": SYSTEM, "u": OPEN}, {"u": OPEN}, {"a": PAIRS}, {"u": OPEN})
ACCEPTED = (START, PAIRS)
# The role that turns take in each state when they are inserted or given a new role.
EXPECTED = ("user", "user", "assistant", "user")
# Tops of the stacks in ascending order of their audits: (state, cost above the cheapest).
Tops = tuple[tuple[int, int], ...]
Links = tuple[tuple[int, str], ...]


def _inserted(state: int) -> Iterator[tuple[int, int]]:
    """(turns inserted, state after them)."""
    for n in range(3):
        yield n, state
        state = SHIFT[state][EXPECTED[state][0]]


def _edits(state: int, initial: str, drop: bool, truncated: bool) -> Iterator[tuple[int, str, int]]:
    """(cost, edit initials, next state) of all ways to read one turn."""
    yield DELETE, "D", state
    if drop:
        return
    for n, at in _inserted(state):
        cost = INSERT * n + TRUNCATED * truncated
        if initial in SHIFT[at]:
            yield cost, "I" * n + "K", SHIFT[at][initial]
        yield cost + REROLE, "I" * n + "R", SHIFT[at][EXPECTED[at][0]]


@lru_cache(maxsize=100_000)
def advance(tops: Tops, initial: str, drop: bool, truncated: bool) -> tuple[int, Tops, Links]:
    """Read one turn on all stacks: what the cheapest cost, the new tops, and for each of them
    the stack below and the edits.

    Audits of stacks that have read equally many turns end with the edit of the same turn, so
    none begins with another, and the order of longer ones follows from that of shorter ones."""
    best: dict[int, tuple[int, int, str]] = {}
    for below, (state, extra) in enumerate(tops):
        for cost, edits, after in _edits(state, initial, drop, truncated):
            way = (extra + cost, below, edits)
            best[after] = min(best.get(after, way), way)
    merged = sorted((below, edits, state, cost) for state, (cost, below, edits) in best.items())
    least = min(m[3] for m in merged)
    return least, tuple((m[2], m[3] - least) for m in merged), tuple((m[0], m[1]) for m in merged)


def parse(turns: Iterator[tuple[str, bool, bool]]) -> tuple[int, list[str]]:
    """The least cost, and the edits of each turn; the last entry has the turns inserted at the end.

    Each turn has its role's initial, whether it must go, and whether it is truncated."""
    total, tops, levels = 0, ((START, 0),), []
    for initial, drop, truncated in turns:
        cost, tops, links = advance(tops, initial, drop, truncated)
        total += cost
        levels.append(links)
    cost, at, n = min((extra + INSERT * n, k, n) for k, (state, extra) in enumerate(tops) for n, after in _inserted(state) if after in ACCEPTED)
    edits = ["I" * n]
    for links in reversed(levels):
        at, own = links[at]
        edits.append(own)
    return total + cost, edits[::-1]


class Turns:
    """The roles and texts of one conversation, in memory or on the task's own disk."""

    def __init__(self):
        self.held: list[tuple[str, str]] = []
        self.size = self.stored = 0
        self.file = None

    def add(self, role: str, text: str) -> None:
        self.held.append((role, text))
        self.size += len(text) + 100
        if self.size > HELD_BYTES:
            self.file = self.file or tempfile.TemporaryFile()
            pickle.dump(self.held, self.file)
            self.held, self.size, self.stored = [], 0, self.stored + 1

    def __iter__(self) -> Iterator[tuple[str, str]]:
        if self.file:
            self.file.seek(0)
            for _ in range(self.stored):
                yield from pickle.load(self.file)
        yield from self.held


class Conversation:
    """Reads the sorted turns of a conversation, counts their faults and repairs them."""

    def __init__(self, rows: Iterator[tuple]):
        self.turns = Turns()
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.first = self.last = None
        self.numbers = 0
        self.cost, self.edits = parse(self._read(rows))

    def _read(self, rows: Iterator[tuple]) -> Iterator[tuple[str, bool, bool]]:
        seen, before = set(), None
        for _, turn, role, text, present in rows:
            if not present:
                continue
            self.turns.add(role, text)
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last = turn
                self.numbers += 1
            initial = role[:1]
            self.illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            bare = text.rstrip(WHITE_SPACE)
            said = xxhash.xxh3_128_digest(f"{len(role)}:{role}{text}".encode())
            blank, duplicate = not bare, said in seen
            seen.add(said)
            truncated = not blank and not duplicate and bare[-1] not in ".!?"
            self.blank += blank
            self.duplicate += duplicate and not blank
            self.truncated += truncated
            yield initial, blank or duplicate, truncated

    @property
    def gaps(self) -> int:
        return 0 if self.first is None else self.last - self.first + 1 - self.numbers

    def repaired(self) -> Iterator[tuple[str, str, str]]:
        """(role, text, edit) of every turn that the sound conversation has."""
        state, turns = START, iter(self.turns)
        for edits in self.edits:
            for edit in edits:
                role, text = ("", "") if edit == "I" else next(turns)
                if edit == "D":
                    continue
                role = role if edit == "K" else EXPECTED[state]
                state = SHIFT[state][role[0]]
                yield role, text, edit


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Conversation]]:
    rows = (r for batch in text_slices(batches, "text") for r in zip(*(c.to_pylist() for c in batch.columns)))
    for key, own in groupby(rows, key=itemgetter(0)):
        yield key, Conversation(own)


def _sorted_turns(turns: DataFrame, conversations: DataFrame | None, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    filled = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    rows = turns.select(F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).cast("long").alias("turn"),
                        filled(role).alias("role"), filled(text).alias("text"), F.lit(True).alias("present"))
    if conversations is not None:
        ids = conversations.select(F.col(conversations.columns[0]).cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(ids.withColumn("present", F.lit(False)), allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def repair_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, position, role, text, edit): the turns of all repaired conversations, numbered
    from 0. ``edit`` is K for a turn kept as it was, R for one with a new role, I for an inserted one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for key, found in _conversations(batches):
            for position, (own_role, own_text, edit) in enumerate(found.repaired()):
                held.append((key, position, own_role, own_text, edit))
                size += len(own_text) + 100
                if size > 1 << 20:
                    yield batch(held)
                    held, size = [], 0
        if held:
            yield batch(held)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["conv_id", "position", "role", "text", "edit"])

    return _sorted_turns(turns, None, conv_id, turn, role, text).mapInArrow(run, "conv_id long, position long, role string, text string, edit string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """One row for each conversation: missing turn numbers, turns by their first fault, neighbours
    whose roles may not follow each other, the cost and audit of the repair, and the SHA-256
    digest of the repaired turns, written ``role:text`` and joined by line feeds.

    ``conversations`` may name ids, in its first column, that are reported even without turns."""
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            kinds = [pa.int64()] * 7 + [pa.string()] * 2
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names=["conv_id", *counts, "audit", "repaired_sha256"])

        for key, found in _conversations(batches):
            digest, between = hashlib.sha256(), ""
            for own_role, own_text, _ in found.repaired():
                digest.update(f"{between}{own_role}:{own_text}".encode())
                between = "\n"
            audit = "".join(found.edits)
            held.append((key, *(getattr(found, c) for c in counts), audit, digest.hexdigest()))
            size += len(audit) + 200
            if size > 1 << 20:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    schema = "conv_id long, " + ", ".join(f"{c} long" for c in counts) + ", audit string, repaired_sha256 string"
    return _sorted_turns(turns, conversations, conv_id, turn, role, text).mapInArrow(run, schema)
