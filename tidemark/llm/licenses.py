"""Licence scans: ordered signature rules with a keyword gate.

A text is read as lower-case words. Each rule names a word that its pattern cannot do without;
only rules whose word occurs in a text are tried on it. Where detections overlap, one that lies
inside another of higher priority, or inside a longer one of the same priority, is suppressed.
Phrases that always count (``always``) are never suppressed.

Rows and odd input:

* a NULL text counts as empty; a text without words has no detections;
* letters outside ASCII keep their case and belong to words;
* repeated rows are scanned alike; an empty table gives an empty result;
* other columns pass through untouched, unless they have a result column's name.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.llm.batches import text_slices
from tidemark.llm.license_rules import RULES

# Phrases which always count, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
DETECTION = pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("priority", pa.int32()), ("always", pa.bool_())])
# Every ASCII character that is not a digit or a letter ends a word.
_TO_WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


@dataclass(frozen=True)
class Rule:
    label: str
    priority: int
    word: bytes
    pattern: re.Pattern
    always: bool = False


def _rules() -> dict[bytes, list[Rule]]:
    """All rules by the word that gates them."""
    found = [Rule(label, 5, text.split()[0].encode(), re.compile(f" {text}(?= )".encode()), True) for text, label in PHRASES.items()]
    for line in RULES.strip().splitlines():
        label, priority, word, pattern = line.split(" ", 3)
        pattern = pattern.replace("~", r"(?:[^ ]+ ){0,4}?")
        found.append(Rule(label, int(priority), word.encode(), re.compile(f" (?:{pattern})(?= )".encode())))
    gated: dict[bytes, list[Rule]] = {}
    for rule in found:
        gated.setdefault(rule.word, []).append(rule)
    return gated


class OuterSpans:
    """Spans of which none lies inside another, so that both their starts and their ends ascend."""

    def __init__(self):
        self.starts: list[int] = []
        self.ends: list[int] = []

    def add(self, first: int, last: int) -> bool:
        """Add a span unless it lies inside one that is there; those inside it leave."""
        at = bisect_right(self.starts, first)
        if at and self.ends[at - 1] >= last:
            return False
        low, high = bisect_left(self.starts, first), bisect_right(self.ends, last)
        self.starts[low:max(low, high)], self.ends[low:max(low, high)] = [first], [last]
        return True


def detect(words: list[bytes], gated: dict[bytes, list[Rule]]) -> list[dict]:
    """The detections in a text's words that no other detection suppresses, in text order."""
    present = gated.keys() & set(words) if not gated.keys().isdisjoint(words) else ()
    if not present:
        return []
    text = b" " + b" ".join(words) + b" "
    found = []
    for word in present:
        for rule in gated[word]:
            at = first = 0
            for match in rule.pattern.finditer(text):
                first += text.count(b" ", at, match.start())
                at = match.start()
                found.append((first, first + match[0].count(b" ") - 1, rule))
    found.sort(key=lambda d: (d[0], -d[1], -d[2].priority, d[2].label))
    # Highest priority first, then longest: what lies inside an earlier one goes.
    ranked = sorted(range(len(found)), key=lambda k: (-found[k][2].priority, found[k][0] - found[k][1], k))
    kept, spans = [], OuterSpans()
    for k in ranked:
        first, last, rule = found[k]
        if spans.add(first, last) or rule.always:
            kept.append(k)
    return [{"label": r.label, "first": a, "last": b, "priority": r.priority, "always": r.always} for a, b, r in (found[k] for k in sorted(kept))]


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``n_words`` and ``detections``: an array of label, first
    and last word (from 0), priority, and whether it is a phrase that always counts."""
    names = [c for c in docs.columns if c not in (text, "n_words", "detections")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gated = _rules()
        for batch in text_slices(batches, text):
            n, detections = [], []
            for raw in pc.fill_null(batch.column(text).cast(pa.binary()), b"").to_pylist():
                words = raw.lower().translate(_TO_WORDS).split()
                n.append(len(words))
                detections.append(detect(words, gated))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(n, pa.int64()), pa.array(detections, pa.list_(DETECTION))],
                                             names=[*names, "n_words", "detections"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema.fields if f.name in names)
    return docs.mapInArrow(run, schema + "n_words long, detections array<struct<label:string,first:long,last:long,priority:int,always:boolean>>")
