"""Screen result workbooks as they arrive, and list each patient to call once.

A patient is listed with the workbook that brought their second abnormal result. The list is a folder
with one Parquet table per delivery::

    delivery=N/    record = 'workbook'   workbooks screened by the delivery
                   record = 'waiting'    patients with their first abnormal result
                   record = 'listed'     patients with their second: the call list

A delivery is one write, so it is there as a whole or not at all; one that failed is overwritten by the
next. Workbooks screened before are skipped. Earlier results are never read again: a patient with one
abnormal result is remembered as waiting, and one who is listed needs no further count.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.screening import clean_ranges, conclusion, distinct_patients, hard_results, is_normal
from tidemark.session import new_work_dir
from tidemark.sources.parquet import read_table

COLUMNS = ["patient_id", "patient_phone", "patient_name", "workbook", "abnormal_results"]
SCHEMA = "record string, patient_id bigint, patient_phone string, patient_name string, workbook string, abnormal_results bigint"
TO_CALL = 2  # abnormal results


class CallList:
    """The call list under ``location``. One delivery at a time may be screened."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location.rstrip("/")

    def deliveries(self) -> list[int]:
        """Numbers of the finished deliveries."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        root = hadoop.Path(self.location)
        store = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        folders = [s.getPath() for s in store.listStatus(root)] if store.exists(root) else []
        return sorted(int(f.getName()[9:]) for f in folders if re.fullmatch(r"delivery=\d+", f.getName()) and store.exists(hadoop.Path(f, "_SUCCESS")))

    def _records(self, kind: str) -> DataFrame:
        paths = [f"{self.location}/delivery={n}" for n in self.deliveries()]
        rows = self.spark.read.schema(SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], SCHEMA)
        return rows.where(F.col("record") == kind)

    def patients(self) -> DataFrame:
        """One row per listed patient: the workbook that brought their second abnormal result, and
        their abnormal results up to and including it."""
        return self._records("listed").select(*COLUMNS)

    def deliver(self, results: DataFrame, people: DataFrame, tests: DataFrame) -> None:
        """Screen newly arrived workbooks, in the order of their names.

        ``results`` has a row per result with its ``workbook``; repeated rows count once. Workbooks that
        an earlier delivery screened change nothing."""
        results = results.join(self._records("workbook").select("workbook"), "workbook", "left_anti")
        ranges = clean_ranges(tests).withColumnRenamed("id", "an_id")
        abnormal = ~is_normal(conclusion(F.col("an_value"), F.col("is_simple"), F.col("min_value"), F.col("max_value")))
        # Few results are abnormal: only those are compared for copies and sent to their patients.
        found = results.join(ranges, "an_id").where(abnormal).select(*results.columns).distinct()
        per_workbook = found.groupBy(F.col("med_id").alias("patient_id"), "workbook").agg(F.count(F.lit(1)).alias("new"))

        waiting = self._records("waiting").select("patient_id", F.col("abnormal_results").alias("before"))
        in_order = Window.partitionBy("patient_id").orderBy("workbook")
        counted = (per_workbook.join(self._records("listed").select("patient_id"), "patient_id", "left_anti").join(waiting, "patient_id", "left")
                   .withColumn("abnormal_results", F.coalesce("before", F.lit(0)) + F.sum("new").over(in_order)))
        # The first workbook with enough results, or else the last one: the patient then waits for more.
        enough = F.col("abnormal_results") >= TO_CALL
        first = F.min(F.when(enough, F.struct("workbook", "abnormal_results")))
        reached = (counted.groupBy("patient_id").agg(F.coalesce(first, F.max(F.struct("workbook", "abnormal_results"))).alias("r"))
                   .select("patient_id", "r.*").join(distinct_patients(people), "patient_id")
                   .withColumn("record", F.when(enough, "listed").otherwise("waiting")))
        screened = results.select("workbook").distinct().withColumn("record", F.lit("workbook"))
        rows = reached.unionByName(screened, allowMissingColumns=True).select("record", *COLUMNS)
        number = max(self.deliveries(), default=0) + 1
        rows.write.mode("overwrite").parquet(f"{self.location}/delivery={number}")


def lab_call_list_by_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Screen all workbooks as one delivery; the resulting call list."""
    calls = CallList(spark, new_work_dir(spark, "call_list"))
    calls.deliver(hard_results(spark, folder), read_table(spark, folder, "people"), read_table(spark, folder, "lab_tests"))
    return calls.patients()
