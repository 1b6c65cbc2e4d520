"""A deleted key whose open version starts after the load must stop the load."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.plans import scd2


def test_deleting_a_version_from_the_future_fails_before_publishing(spark, tmp_path):
    # Made-up extracts: key 1 was last changed four days after its first load, then it is gone.
    day = dt.datetime(2024, 2, 1, 6)
    schema = "id bigint, val string, update_dt timestamp_ntz"
    first = spark.createDataFrame([(1, "gold", day + dt.timedelta(days=4)), (2, "silver", day)], schema)
    store = scd2.HistoryStore(spark, str(tmp_path / "h"), scd2.HistorySpec(),
                              "id bigint, val string, effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string")
    store.init()
    run = store.load(first, day)
    before = sorted(store.history().collect())
    with pytest.raises(Exception, match="starts later; not published"):
        store.load(first.where("id = 2"), day + dt.timedelta(days=1))
    assert store.current_run() == run and sorted(store.history().collect()) == before


def test_mark_and_history_come_from_one_read(spark, tmp_path):
    """Every read of this made-up source gives other change times."""
    import random

    from pyspark.sql import functions as F

    moment = F.udf(lambda: dt.datetime(2024, 1, 1) + dt.timedelta(seconds=random.randrange(10**6)), "timestamp_ntz")
    source = spark.range(20).select("id", F.lit("a").alias("val"), moment.asNondeterministic()().alias("update_dt"))
    spec = scd2.HistorySpec()
    store = scd2.HistoryStore(spark, str(tmp_path / "h"), spec, spec.history_schema(source))
    store.load(source, dt.datetime(2024, 2, 1))
    latest = store.history().agg(F.max("effective_from")).first()[0]
    assert store.state().first()["max_update_dt"] == latest
    assert not (tmp_path / "h" / "staging" / "run=1").exists()
