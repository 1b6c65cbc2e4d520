"""People analytics: lenient typing of a text extract, filters, group aggregates, a band
(range) join, a country lookup, and partitioned file layouts with read-back checks.

The people table arrives as all-text columns. ``typed_people`` types it leniently: junk
salaries and impossible dates become NULL instead of failing the job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import bucketize, lenient_bigint, lenient_date
from tidemark.operators.joins import band_join
from tidemark.operators.quality import count_during_write, store_counts
from tidemark.sources import files
from tidemark.sources.parquet import read_table
from tidemark.session import new_work_dir

# Country to world region lookup (exact, case-sensitive names), as used by the regional reports.
COUNTRY_REGIONS = [
    ("Barbados", "Caribbean"),
    ("Kazakhstan", "Asia"),
    ("Equatorial Guinea", "Africa"),
    ("Korea", "Asia"),
    ("Bhutan", "Asia"),
    ("Guernsey", "Europe"),
    ("Canada", "North America"),
    ("Christmas Island", "Oceania"),
    ("Samoa", "Oceania"),
    ("Venezuela", "South America"),
    ("Germany", "Europe"),
    ("Suriname", "South America"),
    ("Montenegro", "Europe"),
    ("Cote d'Ivoire", "Africa"),
    ("Kyrgyz Republic", "Asia"),
    ("Switzerland", "Europe"),
    ("Comoros", "Africa"),
    ("Iceland", "Europe"),
    ("Namibia", "Africa"),
    ("Tuvalu", "Oceania"),
]

# Salary bands, inclusive on both ends: low, middle, high, very high.
SALARY_BANDS = [
    (0, 5000, "низкая"),
    (5001, 10000, "средняя"),
    (10001, 20000, "высокая"),
    (20001, 999999, "очень высокая"),
]

# Salary ranges by threshold: below 5000 low, 5000 to 10000 medium, 10001 and above high.
SALARY_RANGE_BOUNDS = [5000, 10001]
SALARY_RANGE_LABELS = ["low", "medium", "high"]

PEOPLE_COLUMNS = ["person_id", "name", "phone", "email", "country", "country_code", "job", "company",
                  "salary", "birthdate", "registration_date"]


def typed_people(people: DataFrame) -> DataFrame:
    """Lenient typing: salary to bigint (decimals truncated, junk NULL), dates to ``date``."""
    return people.select(
        F.col("person_id").cast("bigint").alias("person_id"), "name", "phone", "email", "country",
        "country_code", "job", "company", lenient_bigint("salary").alias("salary"),
        lenient_date("birthdate").alias("birthdate"), lenient_date("registration_date").alias("registration_date"))


def typing_failures() -> dict[str, Column]:
    """Per typed column, whether a text is there that does not type."""
    typed = {"salary": lenient_bigint, "birthdate": lenient_date, "registration_date": lenient_date}
    return {c: F.col(c).isNotNull() & read(c).isNull() for c, read in typed.items()}


def _people(spark: SparkSession, folder: str) -> DataFrame:
    return typed_people(read_table(spark, folder, "people"))


_CONTACT = ["name", "salary", "phone", "country"]


def people_high_salary(spark: SparkSession, folder: str, threshold: int = 10000) -> DataFrame:
    return _people(spark, folder).where(F.col("salary") > threshold).select(*_CONTACT)


def people_registered_after(spark: SparkSession, folder: str,
                            day: _dt.date = _dt.date(2024, 6, 1)) -> DataFrame:
    return _people(spark, folder).where(F.col("registration_date") > F.lit(day)).select(*_CONTACT)


def people_country_low_salary(spark: SparkSession, folder: str, country: str = "Korea",
                              below: int = 5000) -> DataFrame:
    return _people(spark, folder).where((F.col("country") == country) & (F.col("salary") < below)) \
        .select(*_CONTACT)


def people_country_phone_prefix(spark: SparkSession, folder: str, country: str = "Korea",
                                prefix: str = "001") -> DataFrame:
    return _people(spark, folder).where((F.col("country") == country) & F.col("phone").startswith(prefix)) \
        .select(*_CONTACT)


def people_country_code_prefix(spark: SparkSession, folder: str, prefix: str = "H") -> DataFrame:
    return _people(spark, folder).where(F.col("country_code").startswith(prefix)).select(*_CONTACT)


def people_avg_salary_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return _people(spark, folder).groupBy("country").agg(F.avg("salary").alias("avg_salary")) \
        .select("avg_salary", "country")


def people_birthdate_range_by_job(spark: SparkSession, folder: str) -> DataFrame:
    return _people(spark, folder).groupBy("job").agg(
        F.min("birthdate").alias("min_birthdate"), F.max("birthdate").alias("max_birthdate")) \
        .select("min_birthdate", "max_birthdate", "job")


def people_count_by_company(spark: SparkSession, folder: str) -> DataFrame:
    return _people(spark, folder).groupBy("company").agg(F.count(F.lit(1)).alias("count_empl")) \
        .select("count_empl", "company")


def people_count_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per country, listed by country descending with NULL last (the order is the result)."""
    return _people(spark, folder).groupBy("country").agg(F.count(F.lit(1)).alias("total_rows")) \
        .orderBy(F.col("country").desc_nulls_last())


def people_salary_min_max(spark: SparkSession, folder: str) -> DataFrame:
    return _people(spark, folder).agg(F.max("salary").alias("max_salary"), F.min("salary").alias("min_salary"))


def country_regions(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(COUNTRY_REGIONS, "country string, region string")


def with_region(spark: SparkSession, people: DataFrame) -> DataFrame:
    """Left lookup of each person's world region (a 20-row list, broadcast)."""
    return people.join(F.broadcast(country_regions(spark)), "country", "left")


def people_avg_salary_in_region(spark: SparkSession, folder: str, region: str = "Asia") -> DataFrame:
    joined = with_region(spark, _people(spark, folder))
    return joined.where(F.col("region") == region).groupBy("country") \
        .agg(F.avg("salary").alias("avg_asia_salary"))


# The same predicate as SQL text and as Column expressions.
KOREA_WITH_SALARY_SQL = "country = 'Korea' AND salary IS NOT NULL"


def people_country_with_salary(spark: SparkSession, folder: str, predicate: str = KOREA_WITH_SALARY_SQL) -> DataFrame:
    return _people(spark, folder).where(predicate).select(
        "salary", "job", "company", F.col("name").alias("first_name"), "email",
        F.col("registration_date").alias("reg_date"))


def people_distinct_salaries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "people").select(F.col("salary").alias("raw_salary")).distinct() \
        .select("raw_salary", lenient_bigint("raw_salary").alias("salary"))


def salary_bands(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(SALARY_BANDS, "min_salary long, max_salary long, level string")


def salary_band_join(spark: SparkSession, folder: str, broadcast: bool = True) -> DataFrame:
    """Each person with the band containing the salary; NULL band outside every band."""
    people = _people(spark, folder).select("person_id", "salary")
    return band_join(people, salary_bands(spark), "salary", "min_salary", "max_salary", broadcast) \
        .select("person_id", "salary", "min_salary", "max_salary", "level")


def salary_band_counts(spark: SparkSession, folder: str, broadcast: bool = True) -> DataFrame:
    return salary_band_join(spark, folder, broadcast).groupBy("level") \
        .agg(F.count(F.lit(1)).alias("joined_rows"))


def salary_ranges(people: DataFrame) -> DataFrame:
    return people.withColumn("salary_range", bucketize("salary", SALARY_RANGE_BOUNDS, SALARY_RANGE_LABELS))


EXPORT_SCHEMA = "person_id bigint, name string, country string, salary bigint, region string, salary_range string"


def export_salary_ranges(spark: SparkSession, people: DataFrame, path: str) -> DataFrame:
    """Write people with region and salary range as comma-separated files with a header,
    one folder per salary range (parallel tasks per folder); return the rows read back."""
    rows = salary_ranges(with_region(spark, people)).select(
        "person_id", "name", "country", "salary", "region", "salary_range")
    files.write_partitioned(rows, path, ["salary_range"], files.LAYOUT_AS_IS)
    return files.read_partition(spark, path, EXPORT_SCHEMA).select(
        "person_id", "name", "country", "salary", "region", "salary_range")


def people_salary_range_export(spark: SparkSession, folder: str) -> DataFrame:
    return export_salary_ranges(spark, _people(spark, folder), new_work_dir(spark, "salary_ranges"))


SELECTION_SCHEMA = "salary bigint, job string, company string, email string, reg_date date"
LAYOUTS = ["default", "one_file", "by_reg_date", "by_reg_date_repartitioned", "by_reg_date_coalesced"]


def write_layouts(selection: DataFrame, base: str, coalesce_to: int = 4) -> dict[str, str]:
    """Write ``selection`` semicolon-delimited with a header in the five layouts."""
    paths = {name: f"{base}/{name}" for name in LAYOUTS}
    files.write_delimited(selection, paths["default"], sep=";")
    files.write_delimited(selection, paths["one_file"], sep=";", files=1)
    files.write_partitioned(selection, paths["by_reg_date"], ["reg_date"], files.LAYOUT_AS_IS, sep=";")
    files.write_partitioned(selection, paths["by_reg_date_repartitioned"], ["reg_date"],
                            files.LAYOUT_REPARTITIONED, sep=";")
    files.write_partitioned(selection, paths["by_reg_date_coalesced"], ["reg_date"],
                            files.LAYOUT_COALESCED, partitions=coalesce_to, sep=";")
    return paths


def layouts_readback(spark: SparkSession, paths: dict[str, str], month_start: _dt.date,
                     month_end: _dt.date) -> DataFrame:
    """Per layout: rows read back, and rows with ``reg_date`` in the month (a filter that
    prunes folders in the partitioned layouts)."""
    out = None
    for name, path in paths.items():
        df = files.read_partition(spark, path, SELECTION_SCHEMA, sep=";")
        month = df.where(F.col("reg_date").between(F.lit(month_start), F.lit(month_end)))
        part = df.agg(F.count(F.lit(1)).alias("total_rows")).select(
            F.lit(name).alias("layout"), "total_rows", month.agg(F.count(F.lit(1))).scalar().alias("rows_in_month"))
        out = part if out is None else out.unionByName(part)
    return out


def korea_selection(people: DataFrame) -> DataFrame:
    return people.where((F.col("country") == "Korea") & F.col("salary").isNotNull()).select(
        "salary", "job", "company", "email", F.col("registration_date").alias("reg_date"))


def people_layouts_readback(spark: SparkSession, folder: str) -> DataFrame:
    paths = write_layouts(korea_selection(_people(spark, folder)), new_work_dir(spark, "layouts"))
    return layouts_readback(spark, paths, _dt.date(2023, 5, 1), _dt.date(2023, 5, 31))


def written_layout_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per written file of the salary-range export, per range folder, with each file's
    share of its folder's rows: shows how evenly the parallel writers split each folder."""
    from pyspark.sql import Window

    path = new_work_dir(spark, "layout_profile")
    export_salary_ranges(spark, _people(spark, folder), path)
    df = files.read_partition(spark, path, EXPORT_SCHEMA)
    per_file = df.groupBy("salary_range", F.col("_metadata.file_name").alias("file_name")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    folder_total = F.sum("rows").over(Window.partitionBy("salary_range"))
    return per_file.select("salary_range", "file_name", "rows",
                           (F.col("rows") / folder_total).alias("share_of_folder"),
                           F.count(F.lit(1)).over(Window.partitionBy("salary_range")).alias("files_in_folder"))


def ingest_people_text(spark: SparkSession, path: str, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Read a comma-separated people file with a header (all strings, NULL as an empty
    field), type it leniently, write it as Parquet, and return (typed rows read back, a stored
    table with the number of values per column that failed to type, counted while writing)."""
    text_schema = ", ".join(f"{c} string" for c in PEOPLE_COLUMNS)
    raw = files.read_delimited(spark, path, sep=",", header=True, schema=text_schema)
    raw, counts = count_during_write(raw, typing_failures())
    typed_people(raw).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path), store_counts(spark, counts, f"{out_path.rstrip('/')}_failures")
