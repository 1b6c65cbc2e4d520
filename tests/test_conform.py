"""Table-level typing, stamping, updates and the workbook export."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of
from tidemark.operators.conform import bounded_text, conform, current_rows, stamp_load, update_from


def test_conform_strict_and_lenient(spark):
    # Made-up raw texts, one row deliberately invalid.
    raw = spark.createDataFrame([("12.7", "2024-01-31", "3.14159"), ("x", "2024-02-30", None)],
                                "a string, d string, p string")
    lenient = conform(raw, "a bigint, d date, p decimal(6,2)", strict=False)
    assert rows_of(lenient) == [(12, dt.date(2024, 1, 31), D("3.14")), (None, None, None)]
    with pytest.raises(Exception):
        conform(raw, "a bigint, d date, p decimal(6,2)", strict=True).collect()


def test_stamp_and_text(spark):
    df = spark.createDataFrame([(1, None), (None, 1)], "a int, b int")
    stamped = stamp_load(df, ["a", "b"], as_of=dt.date(2025, 1, 15), version=3)
    keys = [r["load_key"] for r in stamped.collect()]
    assert keys[0] != keys[1]
    assert {r["etl_version"] for r in stamped.collect()} == {3}
    assert spark.range(1).select(bounded_text(F.lit("abcdef"), 3)).first()[0] == "abc"


def test_update_from_and_current_rows(spark):
    target = spark.createDataFrame([(1, "a", 0), (2, "b", 0), (3, "c", 1)], "id int, v string, is_current int")
    changes = spark.createDataFrame([(2, "B"), (4, "D")], "id int, v string")
    got = update_from(target, changes, ["id"], {"v": F.col("c.v"), "is_current": F.lit(1)})
    assert sorted(rows_of(got)) == [(1, "a", 0), (2, "B", 1), (3, "c", 1)]
    assert sorted(rows_of(current_rows(got))) == [(2, "B", 1), (3, "c", 1)]
