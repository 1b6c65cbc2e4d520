"""People analytics against reference SQL, plus the file layout round trips."""

from __future__ import annotations

import pytest

from tests.conftest import SMALL_SETS, data_dir
from tests.oracle import assert_matches, rows_of
from tidemark.plans import people, people_sql

CASES = [
    (people.people_high_salary, people_sql.PEOPLE_HIGH_SALARY_SQL),
    (people.people_registered_after, people_sql.PEOPLE_REGISTERED_AFTER_SQL),
    (people.people_country_low_salary, people_sql.PEOPLE_COUNTRY_LOW_SALARY_SQL),
    (people.people_country_phone_prefix, people_sql.PEOPLE_COUNTRY_PHONE_PREFIX_SQL),
    (people.people_country_code_prefix, people_sql.PEOPLE_COUNTRY_CODE_PREFIX_SQL),
    (people.people_avg_salary_by_country, people_sql.PEOPLE_AVG_SALARY_BY_COUNTRY_SQL),
    (people.people_birthdate_range_by_job, people_sql.PEOPLE_BIRTHDATE_RANGE_BY_JOB_SQL),
    (people.people_count_by_company, people_sql.PEOPLE_COUNT_BY_COMPANY_SQL),
    (people.people_salary_min_max, people_sql.PEOPLE_SALARY_MIN_MAX_SQL),
    (people.people_avg_salary_in_region, people_sql.PEOPLE_AVG_SALARY_IN_REGION_SQL),
    (people.people_country_with_salary, people_sql.PEOPLE_COUNTRY_WITH_SALARY_SQL),
    (people.people_distinct_salaries, people_sql.PEOPLE_DISTINCT_SALARIES_SQL),
    (people.salary_band_join, people_sql.SALARY_BAND_JOIN_SQL),
    (people.salary_band_counts, people_sql.SALARY_BAND_COUNTS_SQL),
    (people.people_salary_range_export, people_sql.PEOPLE_SALARY_RANGE_EXPORT_SQL),
    (people.people_layouts_readback, people_sql.PEOPLE_LAYOUTS_READBACK_SQL),
]


@pytest.mark.parametrize("tables", SMALL_SETS)
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference(spark, duck, tables, query, sql):
    folder = data_dir(tables)
    assert_matches(query(spark, folder), duck(folder), sql)


def test_count_by_country_is_ordered(spark, duck):
    folder = data_dir("odd")
    assert_matches(people.people_count_by_country(spark, folder), duck(folder),
                   people_sql.PEOPLE_COUNT_BY_COUNTRY_SQL, ordered=True)


def test_band_join_same_with_or_without_broadcast(spark):
    folder = data_dir("odd")
    a = sorted(rows_of(people.salary_band_counts(spark, folder, broadcast=True)), key=repr)
    b = sorted(rows_of(people.salary_band_counts(spark, folder, broadcast=False)), key=repr)
    assert a == b


def test_band_and_bucket_boundaries(spark):
    from pyspark.sql import functions as F

    from tidemark.functions import bucketize
    from tidemark.operators.joins import band_join

    df = spark.createDataFrame([(None,), (-1,), (4999,), (5000,), (10000,), (10001,), (1000000,)], "salary long")
    joined = band_join(df, people.salary_bands(spark), "salary", "min_salary", "max_salary")
    got = {r["salary"]: r["level"] for r in joined.collect()}
    assert got == {None: None, -1: None, 4999: "низкая", 5000: "низкая", 10000: "средняя",
                   10001: "высокая", 1000000: None}
    buckets = {r[0]: r[1] for r in df.select("salary", bucketize(
        F.col("salary"), people.SALARY_RANGE_BOUNDS, people.SALARY_RANGE_LABELS)).collect()}
    assert buckets == {None: None, -1: "low", 4999: "low", 5000: "medium", 10000: "medium",
                       10001: "high", 1000000: "high"}


def test_text_filter_equals_column_filter(spark):
    from pyspark.sql import functions as F

    folder = data_dir("odd")
    typed = people.typed_people(spark.read.parquet(f"{folder}/people.parquet"))
    a = typed.where(people.KOREA_WITH_SALARY_SQL).count()
    b = typed.where((F.col("country") == "Korea") & F.col("salary").isNotNull()).count()
    assert a == b


def test_month_filter_prunes_partitions(spark, tmp_path):
    import datetime as dt

    from pyspark.sql import functions as F

    from tidemark.sources import files

    folder = data_dir("sf0.001")
    sel = people.korea_selection(people.typed_people(spark.read.parquet(f"{folder}/people.parquet")))
    paths = people.write_layouts(sel, str(tmp_path))
    df = files.read_partition(spark, paths["by_reg_date"], people.SELECTION_SCHEMA, sep=";",
                              where=F.col("reg_date").between(F.lit(dt.date(2023, 5, 1)), F.lit(dt.date(2023, 5, 31))))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(reg_date" in plan
    one = [p for p in (tmp_path / "one_file").iterdir() if p.name.startswith("part-")]
    assert len(one) == 1
    assert all(p.name.startswith("reg_date=") for p in (tmp_path / "by_reg_date").iterdir()
               if not p.name.startswith(("_", ".")))


def test_written_layout_profile_counts_every_row(spark):
    folder = data_dir("sf0.001")
    prof = people.written_layout_profile(spark, folder)
    total = prof.agg({"rows": "sum"}).first()[0]
    assert total == spark.read.parquet(f"{folder}/people.parquet").count()


def test_month_count_prunes_folders(spark, tmp_path):
    import datetime as dt

    rows = spark.sql("SELECT 1L salary, 'j' job, 'c' company, 'e' email, explode(sequence(DATE'2023-04-30', DATE'2023-05-02')) reg_date")
    read = people.layouts_readback(spark, people.write_layouts(rows, str(tmp_path)), dt.date(2023, 5, 1), dt.date(2023, 5, 31))
    assert {tuple(r) for r in read.collect()} == {(name, 3, 2) for name in people.LAYOUTS}
    assert "PartitionFilters: [isnotnull(reg_date" in read._jdf.queryExecution().toString()
