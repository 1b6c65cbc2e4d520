"""Repaired dimensions against reference SQL, on made-up versions, and repaired again."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import SMALL_SETS, data_dir
from tests.oracle import assert_matches, rows_of
from tidemark.plans.dimension_load import DIMENSIONS
from tidemark.plans.dimension_load_sql import DIMENSION_REPAIR_SQL
from tidemark.plans.dimension_repair import dimension_history_repair, repair_dimensions
from tidemark.sources.parquet import read_tables


@pytest.mark.parametrize("tables", SMALL_SETS)
def test_repair_matches_reference(spark, duck, tables):
    folder = data_dir(tables)
    assert_matches(dimension_history_repair(spark, folder), duck(folder), DIMENSION_REPAIR_SQL)


def test_periods_meet_and_losses_are_counted(spark):
    # Made-up versions: an overlap, a gap, two rows of one start, an end before the start, a start that is no date.
    stores = spark.createDataFrame(
        [(1, "a", "x", None, "2024-03-31", 1, 1), (1, "b", "x", "2024-02-01", "2024-02-10", 1, 2), (1, "c", "x", "2024-05-01", "2024-04-01", 0, 3),
         (2, "old", "x", "2024-01-01", None, 1, 1), (2, "new", "y", "2024-01-01", "2024-06-30", 1, 2), (2, "lost", "x", "2024-02-30", None, 1, 3),
         (3, "fine", "x", "2024-01-01", "9999-12-31", 1, 1)],
        "store_id long, store_name string, city string, effective_from string, effective_to string, is_current int, version_number int")
    counts = {fault: n for _, fault, n in rows_of(repair_dimensions(spark, {"stores": stores}, "repair_test"))}
    d, end = dt.date, dt.date(9999, 12, 31)
    assert sorted(rows_of(spark.table("repair_test_stores"))) == [
        (1, "a", "x", d(1900, 1, 1), d(2024, 1, 31), 0, 1), (1, "b", "x", d(2024, 2, 1), d(2024, 4, 30), 0, 2), (1, "c", "x", d(2024, 5, 1), end, 1, 3),
        (2, "new", "y", d(2024, 1, 1), d(2024, 6, 30), 0, 2), (3, "fine", "x", d(2024, 1, 1), end, 1, 1)]
    assert counts == {"quarantined": 1, "dropped": 1, "changed": 4}
    assert [r[1] for r in rows_of(spark.table("repair_test_stores_quarantine"))] == ["lost"]


def test_a_second_repair_changes_nothing(spark):
    raw = read_tables(spark, data_dir("odd"), DIMENSIONS)
    repair_dimensions(spark, raw, "repair_once")
    counts = repair_dimensions(spark, {d: spark.table(f"repair_once_{d}") for d in raw}, "repair_twice")
    assert {n for *_, n in rows_of(counts)} == {0}
    for d, df in raw.items():
        once, twice = spark.table(f"repair_once_{d}"), spark.table(f"repair_twice_{d}")
        assert once.columns == df.columns and sorted(rows_of(once), key=repr) == sorted(rows_of(twice), key=repr)
