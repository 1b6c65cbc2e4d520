"""Conversation repair against a search through all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from tidemark.llm import turn_repair

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(rows):
    """Uniform-cost search over all edits of [(role, text, must go, truncated)]: the least (cost, audit, turns)."""
    best = None
    queue = [(0, "", 0, ())]
    done = set()
    while queue:
        cost, audit, k, made = heapq.heappop(queue)
        if best and cost > best[0]:
            break
        initials = "".join(r[:1] for r, _ in made)
        if (k, initials, audit) in done:
            continue
        done.add((k, initials, audit))
        if k == len(rows) and SOUND.fullmatch(initials):
            best = min(best or (cost, audit, made), (cost, audit, made))
        # What cannot become a sound conversation any more is not followed.
        steps = [(2, "I", 0, (role, "")) for role in ("user", "assistant")]
        if k < len(rows):
            role, text, drop, cut = rows[k]
            steps.append((3, "D", 1, None))
            if not drop:
                steps += [(cut, "K", 1, (role, text)), *((2 + cut, "R", 1, (other, text)) for other in ("user", "assistant"))]
        for more, edit, read, turn in steps:
            after = (*made, turn) if turn else made
            if re.fullmatch(r"(s?(ua)*u?)?", "".join(r[:1] or "?" for r, _ in after)):
                heapq.heappush(queue, (cost + more, audit + edit, k + read, after))
    return best


def stated(turns):
    """The report of one conversation's (turn, role, text) rows."""
    turns = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in turns), key=lambda t: (t[0] is not None, *map(lambda v: v or 0, t[:1]), t[1:]))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    rows, counts = [], [0, 0, 0]
    for k, (_, role, text) in enumerate(turns):
        bare = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults = [not bare, any(t[1:] == (role, text) for t in turns[:k]), bool(bare) and bare[-1] not in ".!?"]
        first = faults.index(True) if any(faults) else None
        if first is not None:
            counts[first] += 1
        rows.append((role, text, first in (0, 1), first == 2))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, made = cheapest(rows)
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest()


def made_up(rng, n):
    # Invented turns with faults of every kind.
    texts = ["Yes.", "No!", "cut off", "", " \t", "What?", "Well. ", " ", None, "Ünï."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None, "User"]
    return [(rng.choice([None, *range(6)]), rng.choice(roles), rng.choice(texts)) for _ in range(n)]


def test_repair_is_the_cheapest(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "HELD_BYTES", 150)
    rng = random.Random(3)
    made = {k: made_up(rng, k % 7) for k in range(400)}
    made[None] = [(0, "user", "Hello."), (1, "assistant", "Hello!")]
    rows = [(k, *t, "own") for k, turns in made.items() for t in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string").repartition(5)
    ids = spark.createDataFrame([(k,) for k in made] * 2, "conv_id long")
    found = {r[0]: tuple(r[1:]) for r in turn_repair.repair_report(turns, ids).collect()}
    assert found == {k: stated(t) for k, t in made.items()}
    empty = hashlib.sha256(b"").hexdigest()
    assert found[0] == (0, 0, 0, 0, 0, 0, "", empty)

    texts = {}
    for r in sorted(turn_repair.repair_turns(turns).collect(), key=lambda r: (str(r.conv_id), r.position)):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in texts.items()} == {k: v[-1] for k, v in found.items() if v[-1] != empty}
    assert turn_repair.repair_report(turns.limit(0)).collect() == []


def test_long_conversation():
    turns = [("ua"[k % 2], False, k % 5 == 0) for k in range(200_000)] + [("u", False, False)]
    cost, edits = turn_repair.parse(iter(turns))
    assert cost == 40_000 + 2 and "".join(edits) == "K" * 200_001 + "I"
