"""A direct, row-by-row Python statement of the type-2 load rules, for checking the Spark
jobs on small inputs."""

from __future__ import annotations

import datetime as dt

OPEN = dt.datetime(9999, 12, 31, 23, 59, 59)
SECOND = dt.timedelta(seconds=1)


def whole(ts):
    if ts is None:
        return None
    base = ts.replace(microsecond=0)
    return base + SECOND if ts.microsecond >= 500000 else base


def replay(rows, revive=False):
    """rows: (extract_at, id, val, update_dt). Returns (history rows, states)."""
    history: list[list] = []  # [id, val, from, to, flag]
    mark = dt.datetime(1900, 1, 1)
    states = []
    for t in sorted({r[0] for r in rows}):
        src = [(r[1], r[2], whole(r[3])) for r in rows if r[0] == t and r[1] is not None]
        captured = {(i, v, ts) for i, v, ts in src if ts is not None and ts > mark}
        per_key: dict = {}
        for i, v, ts in captured:
            cur = per_key.setdefault(i, {})
            if ts not in cur or (cur[ts] is None and v is not None) or \
                    (v is not None and cur[ts] is not None and v > cur[ts]):
                cur[ts] = v
        open_rows = {h[0]: h for h in history if h[3] == OPEN}
        for i, changes in per_key.items():
            for ts in sorted(changes):
                v = changes[ts]
                o = open_rows.get(i)
                if o is None:
                    new = [i, v, ts, OPEN, "N"]
                elif o[4] == "N" and ts > o[2] and v != o[1]:
                    o[3] = ts - SECOND
                    new = [i, v, ts, OPEN, "N"]
                elif o[4] == "Y" and revive and ts > o[2]:
                    o[3] = ts - SECOND
                    new = [i, v, ts, OPEN, "N"]
                else:
                    continue
                history.append(new)
                open_rows[i] = new
        present = {i for i, _, _ in src}
        for i, o in list(open_rows.items()):
            if o[4] == "N" and i not in present:
                o[3] = t - SECOND
                history.append([i, o[1], t, OPEN, "Y"])
        if captured:
            mark = max(mark, max(ts for _, _, ts in captured))
        states.append(("source_extracts", t, len(captured), mark))
    return [tuple(h) for h in history], states
