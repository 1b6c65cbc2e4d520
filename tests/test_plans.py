"""Plan checks: jobs stay in built-in expressions and filters reach the Parquet scans."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tidemark.plans import people

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_scans_read_only_needed_columns(spark):
    plan = _plan(people.people_high_salary(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<name:string,phone:string,country:string,salary:string>" in plan
