"""The call list against reference SQL, and its independence of how the workbooks are delivered."""

from __future__ import annotations

import pytest

from tests.conftest import SMALL_SETS, data_dir
from tests.oracle import assert_matches, rows_of
from tidemark.plans.call_list import CallList, lab_call_list_by_delivery
from tidemark.plans.screening_sql import LAB_CALL_LIST_SQL


@pytest.mark.parametrize("tables", SMALL_SETS)
def test_list_matches_reference(spark, duck, tables):
    folder = data_dir(tables)
    assert_matches(lab_call_list_by_delivery(spark, folder), duck(folder), LAB_CALL_LIST_SQL)


def test_second_result_lists_a_patient_for_good(spark, tmp_path):
    people = spark.createDataFrame([(1, "001", "p"), (1, "001", "p"), (2, "002", "q")], "person_id long, phone string, name string")
    tests = spark.createDataFrame([("T", "t", "N", "1,0", "2,0")], "id string, name string, is_simple string, min_value string, max_value string")

    def results(*rows):
        return spark.createDataFrame([(*r, "T") for r in rows], "workbook string, row_no int, med_id long, an_value string, an_id string")

    calls = CallList(spark, str(tmp_path / "calls"))
    first = results(("a", 1, 1, "3"), ("a", 1, 1, "3"), ("a", 2, 2, "1,5"), ("a", 3, 9, "3"), ("a", 4, 9, "3"))
    calls.deliver(first, people, tests)
    assert rows_of(calls.patients()) == []
    # A broken-off delivery leaves a folder without a success marker.
    (tmp_path / "calls" / "delivery=2").mkdir()
    second = results(("c", 1, 1, "3"), ("b", 1, 1, "0,5"), ("b", 2, 1, "9"), ("b", 3, 2, "3"))
    for _ in range(2):
        calls.deliver(second, people, tests)
        assert rows_of(calls.patients()) == [(1, "001", "p", "b", 3)]
    calls.deliver(results(("d", 1, 2, "0"), ("d", 2, 1, "0")), people, tests)
    assert sorted(rows_of(calls.patients())) == [(1, "001", "p", "b", 3), (2, "002", "q", "d", 2)]
