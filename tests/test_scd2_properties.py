"""Randomised extracts (made up for the test): the Spark history load equals the
row-by-row statement of the rules, and the history is always valid."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import scd2_brute
from tests.oracle import rows_of
from tidemark.plans import scd2

BASE = dt.datetime(2024, 1, 1)
VALUES = st.sampled_from([None, "a", "b", "B", "a "])


@st.composite
def extracts(draw):
    runs = draw(st.integers(min_value=1, max_value=3))
    rows = []
    for r in range(runs):
        at = BASE + dt.timedelta(days=r + 1)
        for key in draw(st.lists(st.sampled_from([1, 2, 3, None]), max_size=6)):
            offset = draw(st.integers(min_value=-3, max_value=r + 1))
            micros = draw(st.sampled_from([0, 250000, 500000]))
            ts = None if draw(st.integers(0, 9)) == 0 else BASE + dt.timedelta(days=offset, microseconds=micros)
            rows.append((at, key, draw(VALUES), ts))
    return rows


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=extracts(), revive=st.booleans())
def test_load_matches_rules(spark, tmp_path_factory, rows, revive):
    if not rows:
        return
    df = spark.createDataFrame(rows, "extract_at timestamp_ntz, id bigint, val string, update_dt timestamp_ntz")
    store = scd2.replay_extracts(spark, df, str(tmp_path_factory.mktemp("prop")), revive=revive)
    want, states = scd2_brute.replay(rows, revive)
    assert Counter(rows_of(store.history())) == Counter(want)
    bad = {r[0]: r[1] for r in scd2.history_violations(store.history()).collect()}
    assert bad["overlap"] == bad["gap"] == bad["inverted"] == bad["many_open"] == 0
