"""Delimited files: reads with and without headers, file counts, and partitioned layouts."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import functions as F

from tests.oracle import rows_of
from tidemark.sources import files
from tidemark.sources.storage import read_partition


def test_delimited_round_trip_and_file_count(spark, tmp_path):
    # Made-up rows with padding, an empty string and a NULL.
    df = spark.createDataFrame([(1, " a ", ""), (2, None, "x;y"), (3, "ё", "z")], "id int, a string, b string")
    files.write_delimited(df.repartition(3), str(tmp_path / "many"), sep=";")
    files.write_delimited(df.repartition(3), str(tmp_path / "one"), sep=";", files=1)
    assert len([p for p in os.listdir(tmp_path / "one") if p.startswith("part-")]) == 1
    # With the default NULL marker (an empty field) an empty string reads back as NULL;
    # padding, quoted separators and Unicode survive.
    for name in ("many", "one"):
        back = files.read_delimited(spark, str(tmp_path / name), sep=";", schema="id int, a string, b string")
        assert sorted(rows_of(back), key=repr) == sorted([(1, " a ", None), (2, None, "x;y"), (3, "ё", "z")], key=repr)
    untyped = files.read_delimited(spark, str(tmp_path / "one"), sep=";")
    assert dict(untyped.dtypes) == {"id": "string", "a": "string", "b": "string"}
    inferred = files.read_delimited(spark, str(tmp_path / "one"), sep=";", infer=True)
    assert dict(inferred.dtypes)["id"] == "int"


def test_partitioned_layouts_agree(spark, tmp_path):
    df = spark.range(200).selectExpr("id", "CAST(id % 7 AS STRING) AS k", "CASE WHEN id % 10 = 0 THEN NULL ELSE 'v' END AS v")
    for layout in (files.LAYOUT_AS_IS, files.LAYOUT_REPARTITIONED, files.LAYOUT_COALESCED):
        path = str(tmp_path / layout)
        files.write_partitioned(df.repartition(4), path, ["k"], layout, partitions=16)
        back = files.read_partition(spark, path, "id bigint, v string, k string")
        assert sorted(rows_of(back.select("id", "k", "v")), key=repr) == sorted(rows_of(df.select("id", "k", "v")), key=repr)
        assert sorted(p for p in os.listdir(path) if p.startswith("k=")) == [f"k={i}" for i in range(7)]


def test_tasks_read_one_partition_of_a_table(spark, tmp_path):
    folder = str(tmp_path / "t")
    spark.range(10).withColumn("part", F.expr("int(id % 3)")).write.partitionBy("part").parquet(folder)
    schema = pa.schema([("id", pa.int64())])
    assert sorted(read_partition(folder, "part", 1, schema)["id"].to_pylist()) == [1, 4, 7]
    assert read_partition(folder, "part", 5, schema).num_rows == 0
