"""Operators and column helpers on small frames built here, odd rows included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from tests.oracle import rows_of
from tidemark.functions import (
    epoch_utc_date,
    exact_ratio,
    lenient_bigint,
    lenient_date,
    lenient_int,
    parse_local_number,
    whole_seconds,
)
from tidemark.operators import aggregates, joins, layout, quality


def test_lenient_typing(spark):
    # Made-up salary and number texts, junk included on purpose.
    df = spark.createDataFrame([(" 7581.3 ",), ("-12.9",), ("",), ("n/a",), (None,), ("99999999999999999999999",),
                                ("1e3",), ("\t42\n",)], "s string")
    got = [r[0] for r in df.select(lenient_bigint("s")).collect()]
    assert got == [7581, -12, None, None, None, None, None, 42]
    ints = [r[0] for r in spark.createDataFrame(
        [(" 42 ",), ("-0",), ("4.5",), ("x9",), ("",), ("1e3",), ("2147483648",), ("٣",), (None,)], "s string")
        .select(lenient_int("s")).collect()]
    assert ints == [42, 0, None, None, None, None, None, None, None]


def test_dates_and_numbers(spark):
    # Made-up dates and localised numbers, some deliberately invalid.
    df = spark.createDataFrame([("2024-02-29", "1\u00a0200,5"), ("1990-02-30", "3,3"), ("2024-1-5", "<0,1"),
                                (None, " 5.40 "), ("2024-13-01", "1 200,5")], "d string, n string")
    got = [(r[0], None if r[1] is None else round(r[1], 3)) for r in
           df.select(lenient_date("d"), parse_local_number("n")).collect()]
    assert got == [(dt.date(2024, 2, 29), 1200.5), (None, 3.3), (None, None), (None, 5.4), (None, None)]


def test_exact_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 0), (None, 3), (2, 3), (12345678901234, 7)], "n long, d long")
    got = [r[0] for r in df.select(exact_ratio("n", "d", 3, 20)).collect()]
    assert got == [D("0.125"), D("-0.125"), None, None, D("0.667"), D("1763668414462.000")]


def test_time_helpers(spark):
    df = spark.createDataFrame([(-1, dt.datetime(2024, 1, 1, 0, 0, 0, 500000)),
                                (86399, dt.datetime(2024, 1, 1, 0, 0, 0, 499999))], "e long, t timestamp_ntz")
    got = rows_of(df.select(epoch_utc_date("e"), whole_seconds("t")))
    assert got == [(dt.date(1969, 12, 31), dt.datetime(2024, 1, 1, 0, 0, 1)),
                   (dt.date(1970, 1, 1), dt.datetime(2024, 1, 1, 0, 0, 0))]


def test_null_safe_join_matches_nulls(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b")], "k long, l string")
    right = spark.createDataFrame([(1, "x"), (None, "y")], "k long, r string")
    got = sorted(rows_of(joins.null_safe_join(left, right, ["k"])), key=repr)
    assert got == sorted([(1, "a", "x"), (None, "b", "y")], key=repr)


def test_latest_per_key_keeps_ties_and_distinct_on_picks_one(spark):
    df = spark.createDataFrame([(1, "a", 5), (1, "b", 5), (1, "c", 3), (2, None, 1)], "k int, v string, t int")
    assert sorted(rows_of(aggregates.latest_per_key(df, ["k"], "t")), key=repr) == \
        sorted([(1, "a", 5), (1, "b", 5), (2, None, 1)], key=repr)
    one = rows_of(aggregates.distinct_on(df, ["k"], [F.col("t").desc(), F.col("v").asc()]))
    assert sorted(one, key=repr) == sorted([(1, "a", 5), (2, None, 1)], key=repr)


def test_flag_count_ignores_null_flags(spark):
    df = spark.createDataFrame([(1, True), (1, None), (1, True), (2, False)], "p int, f boolean")
    got = sorted(rows_of(aggregates.flag_count(df, ["p"], F.col("f"), "n")), key=repr)
    assert got == sorted([(1, True, 2), (1, None, 2), (1, True, 2), (2, False, 0)], key=repr)


def test_constraints_and_quarantine(spark):
    # Made-up rows breaking the checks on purpose.
    df = spark.createDataFrame([(1, "ok"), (1, "x" * 60), (None, "y")], "id long, v string")
    checks = {r[0]: r[1] for r in quality.check_constraints(
        df, {"null_id": F.col("id").isNull(), "long_v": F.length("v") > 50}, {"id": ["id"]}).collect()}
    assert checks == {"null_id": 1, "long_v": 1, "id": 1}
    good, bad = quality.split_violations(df, {"null_id": F.col("id").isNull(), "long_v": F.length("v") > 50})
    assert rows_of(good) == [(1, "ok")] and bad.count() == 2


def test_partition_profile_counts_every_row(spark):
    df = spark.range(1000).repartition(7)
    prof = layout.partition_profile(df)
    assert prof.agg(F.sum("rows")).first()[0] == 1000


def test_neighbors_across_segments_match_a_plain_window(spark):
    """One key holds most rows and spans many range segments; other keys are small."""
    from pyspark.sql import Window

    from tidemark.operators.sequences import with_neighbors

    hot = [(1, t, f"v{t % 7}") for t in range(2000)]
    cold = [(k, t, None if t % 3 == 0 else f"c{t}") for k in range(2, 40) for t in range(0, 30, 3)]
    df = spark.createDataFrame(hot + cold, "k long, t long, v string")
    got = with_neighbors(df, ["k"], ["t"], prev_cols=["v", "t"], next_cols=["t"], partitions=16)
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", "v", F.lag("v").over(w).alias("prev_v"), F.lag("t").over(w).alias("prev_t"),
                     F.lead("t").over(w).alias("next_t"), (F.row_number().over(w) == 1).alias("is_first"))
    cols = ["k", "t", "v", "prev_v", "prev_t", "next_t", "is_first"]
    assert sorted(rows_of(got.select(*cols)), key=repr) == sorted(rows_of(want.select(*cols)), key=repr)


def test_average_per_period_and_grid(spark):
    df = spark.createDataFrame([(1, "d1", 2), (1, "d1", 3), (1, "d2", None), (1, "d3", 4), (2, "d1", 1)],
                               "k int, day string, q int")
    avg = {r[0]: r[1] for r in aggregates.average_per_period(df, ["k"], "day", ["q"]).collect()}
    assert avg == {1: 4.5, 2: 1.0}
    cats = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a")], "k int, c string")
    regs = spark.createDataFrame([(1, None), (1, "x"), (1, "y"), (2, "x")], "k int, r string")
    grid = aggregates.dimension_grid([cats, regs], "k")
    assert grid.where("k = 1").count() == 6 and grid.where("k = 2").count() == 1


def test_unique_check_skips_rows_with_null_key_parts(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2), (1, 2), (2, 2)], "a long, b long")
    got = {r[0]: r[1] for r in quality.check_constraints(df, {}, {"ab": ["a", "b"]}).collect()}
    assert got == {"ab": 1}


def test_neighbors_with_a_composite_key(spark):
    from pyspark.sql import Window

    from tidemark.operators.sequences import with_neighbors

    rows = [(a, b, t, f"v{(a + len(b) + t) % 3}") for a in (1, 2) for b in ("x", "yy") for t in range(0, 300, 2)]
    df = spark.createDataFrame(rows, "a long, b string, t long, v string")
    got = with_neighbors(df, ["a", "b"], ["t"], prev_cols=["v"], next_cols=["t"], partitions=9)
    w = Window.partitionBy("a", "b").orderBy("t")
    want = df.select("a", "b", "t", F.lag("v").over(w).alias("prev_v"), F.lead("t").over(w).alias("next_t"))
    cols = ["a", "b", "t", "prev_v", "next_t"]
    assert sorted(rows_of(got.select(*cols)), key=repr) == sorted(rows_of(want.select(*cols)), key=repr)


def test_interval_join_of_many_bands(spark):
    import numpy as np

    from tidemark.operators.joins import band_join

    # Bands of very different lengths, some of them overlapping, inverted or without a bound.
    rng = np.random.default_rng(5)
    low = rng.integers(-(10**6), 10**6, 100_000)
    high = low + (10 ** rng.uniform(0, 3, len(low))).astype(int) - 2
    high[:3] = 10**6
    bands = spark.createDataFrame([(k, int(a), int(b)) for k, (a, b) in enumerate(zip(low, high))] + [(-1, None, 5)], "band int, low long, high long")
    values = [None, *rng.integers(-(10**6) - 50, 10**6 + 50, 300).tolist(), *[7] * 50, int(low[9]), int(high[9]), 10**9]
    df = spark.createDataFrame([(v, k) for k, v in enumerate(values)], "v long, n int")
    joined = band_join(df, bands, "v", "low", "high", broadcast=False)
    want = []
    for n, v in enumerate(values):
        hits = np.flatnonzero((low <= v) & (v <= high)).tolist() if v is not None else []
        want += [(v, n, k) for k in hits or [None]]
    assert sorted(((r.v, r.n, r.band) for r in joined.collect()), key=str) == sorted(want, key=str)
    assert joined.columns == ["v", "n", "band", "low", "high"] and "NestedLoop" not in joined._jdf.queryExecution().executedPlan().toString()
