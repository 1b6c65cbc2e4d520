"""The table of sale events: each sale once, whatever the batches, their order and failures."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest

from tests.conftest import SMALL_SETS, data_dir
from tests.oracle import assert_matches, rows_of
from tidemark.streaming import messages_sql
from tidemark.streaming.event_table import sale_events_table_load


@pytest.mark.parametrize("tables", SMALL_SETS)
def test_events_match_reference(spark, duck, tables):
    folder = data_dir(tables)
    assert_matches(sale_events_table_load(spark, folder), duck(folder), messages_sql.SALE_EVENTS_TABLE_SQL)


def made_up_log():
    """Invented messages: days apart, with copies under later offsets, and some that are no sale."""
    day = 86_400
    body = lambda product, ts, **more: json.dumps({"product": product, "amount": 1.5, "timestamp": ts, **more}).encode()
    values = [(b"k1", body("A", 10)), (b"k1", body("A", 10, x=1)), (b"k2", body("A", 10)), (None, body("A", 10)), (b"", body("B", 3 * day)),
              (b"k3", body("C", 2 * day - 1)), (b"k3", body(None, 5)), (b"k4", body("D", None)), (b"k5", b"{"), (None, None), (b"k6", b"[1]")]
    copies = values + [v for v in values if v[0] is not None] * 2
    return [("sales", k % 3, k, dt.datetime(2024, 3, 4), 0, key, value) for k, (key, value) in enumerate(copies)] + [
        ("numbers", 0, 99, dt.datetime(2024, 3, 4), 0, None, b"7")]


def state(table):
    return sorted(rows_of(table.events()), key=repr), sorted(rows_of(table.rejected().select("topic", "partition", "offset", "reason")), key=repr)
