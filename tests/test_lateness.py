"""Lateness of sale messages against reference SQL, and the running maximum against a plain loop."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from tests.conftest import SMALL_SETS, data_dir
from tests.oracle import assert_matches, rows_of
from tidemark.operators.sequences import with_maximum_before
from tidemark.streaming.lateness import  sale_lateness_by_watermark
from tidemark.streaming.messages_sql import SALE_LATENESS_SQL


@pytest.mark.parametrize("tables", SMALL_SETS)
def test_report_matches_reference(spark, duck, tables):
    folder = data_dir(tables)
    assert_matches(sale_lateness_by_watermark(spark, folder), duck(folder), SALE_LATENESS_SQL)


def test_maximum_before_spans_segments(spark):
    rng = random.Random(3)
    values = [rng.choice([None, rng.randrange(1000)]) for _ in range(500)]
    rows = list(enumerate(values))
    rng.shuffle(rows)
    got = dict(rows_of(with_maximum_before(spark.createDataFrame(rows, "place int, v int"), ["place"], "v", "m", partitions=7).select("place", "m")))
    seen: list[int] = []
    for place, v in enumerate(values):
        assert got[place] == max(seen, default=None)
        seen += [v] if v is not None else []
