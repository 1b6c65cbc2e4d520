"""Daily status movements against reference SQL over the same history, and on made-up versions."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import SMALL_SETS, data_dir
from tests.oracle import assert_matches, duck_for, rows_of
from tidemark.plans import movements, scd2
from tidemark.plans.scd2_sql import STATUS_MOVEMENTS_SQL

HISTORY = "id long, val string, effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string"


@pytest.mark.parametrize("tables", SMALL_SETS)
def test_movements_match_reference(spark, tables):
    folder = data_dir(tables)
    history = scd2.scd2_incremental_load(spark, folder).toArrow()
    con = duck_for(folder)
    con.register("history", history)
    got = movements.scd2_status_movements(spark, folder)
    assert_matches(got, con, STATUS_MOVEMENTS_SQL)
    assert {r[0].day for r in rows_of(got)} == set(range(1, 11))


def test_only_midnights_count(spark):
    at = lambda d, h=0, s=0: dt.datetime(2024, 1, d, h, 0, s)
    end = dt.datetime(9999, 12, 31, 23, 59, 59)
    before = lambda t: t - dt.timedelta(seconds=1)
    # Made-up versions: key 1 leaves "a" and is back by midnight; key 2 starts at midnight sharp, then loses its status; key 3 is deleted.
    history = spark.createDataFrame([
        (1, "a", at(1, 6), before(at(2, 6)), "N"), (1, "b", at(2, 6), before(at(2, 9)), "N"), (1, "a", at(2, 9), end, "N"),
        (2, "a", at(2), before(at(3)), "N"), (2, None, at(3), end, "N"),
        (3, "a", at(1), before(at(3, 5)), "N"), (3, "a", at(3, 5), end, "Y")], HISTORY)
    d = lambda n: dt.date(2024, 1, n)
    assert sorted(rows_of(movements.status_movements(history, d(1), d(4))), key=repr) == sorted([
        (d(1), "a", 1, 2, 0, 3), (d(2), "a", 3, 0, 1, 2), (d(3), "a", 2, 0, 1, 1), (d(4), "a", 1, 0, 0, 1),
        (d(2), None, 0, 1, 0, 1), (d(3), None, 1, 0, 0, 1), (d(4), None, 1, 0, 0, 1)], key=repr)
    assert rows_of(movements.status_movements(history.where("false"), d(1), d(4))) == []
