"""Catalog tables: text round trip, comments, drops, partition reloads."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest

from tests.conftest import data_dir
from tests.oracle import rows_of
from tidemark.plans import tables
from tidemark.sources import catalog
from tidemark.sources.parquet import materialize, temporary_tables


def test_text_table_round_trip_keeps_rows_and_drop_removes_files(spark):
    folder = data_dir("odd")
    got = tables.text_table_roundtrip(spark, folder)
    stores = spark.read.parquet(f"{folder}/stores.parquet")
    assert Counter(rows_of(got)) == Counter(rows_of(stores))
    name = [t.name for t in spark.catalog.listTables() if t.name.startswith("stores_text_")][-1]
    info = catalog.describe(spark, name)
    assert info["Provider"] == "csv" and info["Type"] == "MANAGED"
    comments = {r["col_name"]: r["comment"] for r in spark.sql(f"DESCRIBE TABLE {name}").collect()}
    assert comments["store_id"] == tables.STORE_COMMENTS["store_id"]
    location = info["Location"].replace("file:", "")
    assert os.path.isdir(location)
    catalog.drop_table(spark, name)
    assert not os.path.exists(location)


def test_empty_string_null_and_spaces_survive_text(spark, tmp_path):
    # Made-up rows: an empty string, a NULL, padding and Unicode.
    df = spark.createDataFrame([(1, "", None), (2, "  x  ", "ё"), (3, None, "")], "id int, a string, b string")
    catalog.create_table(spark, "text_probe", df.schema, fmt="text", location=str(tmp_path / "t"))
    catalog.append_table(df, "text_probe")
    assert sorted(rows_of(spark.table("text_probe"))) == sorted(rows_of(df))
    catalog.drop_table(spark, "text_probe")
    assert os.listdir(tmp_path / "t")


def test_loading_files_is_all_or_nothing(spark, tmp_path):
    # Made-up tables of single numbers, in files with given names.
    def put(folder, **files):
        for name, value in files.items():
            spark.range(value, value + 1).coalesce(1).write.parquet(str(tmp_path / "raw" / folder / name))
            (part,) = (tmp_path / "raw" / folder / name).glob("part-*")
            (tmp_path / folder).mkdir(exist_ok=True)
            part.rename(tmp_path / folder / f"{name}.parquet")

    location = tmp_path / "table"
    catalog.create_table(spark, "load_probe", spark.range(1).schema, location=str(location))
    rows = lambda: sorted(r[0] for r in spark.table("load_probe").collect())
    put("first", a=1, b=2)
    assert catalog.load_files(spark, str(tmp_path / "first"), "load_probe") == 2 and rows() == [1, 2]
    assert catalog.load_files(spark, str(tmp_path / "first"), "load_probe") == 0

    # One of the names is taken: the other file stays where it is.
    put("second", b=3, c=4)
    with pytest.raises(FileExistsError):
        catalog.load_files(spark, str(tmp_path / "second"), "load_probe")
    assert len(list((tmp_path / "second").glob("*.parquet"))) == 2 and rows() == [1, 2]

    # A load that stopped after its first file is finished by the next one.
    put("third", d=5, e=6)
    (location / "_load-broken.json").write_text(json.dumps({"path": str(tmp_path / "third"), "names": ["d.parquet", "e.parquet"]}))
    (tmp_path / "third" / "d.parquet").rename(location / "loaded-d.parquet")
    put("fourth", f=7)
    assert catalog.load_files(spark, str(tmp_path / "fourth"), "load_probe") == 1 and rows() == [1, 2, 5, 6, 7]
    catalog.drop_table(spark, "load_probe")


def test_temporary_tables_go_with_their_block(spark):
    with pytest.raises(ZeroDivisionError), temporary_tables(spark):
        kept = materialize(spark.range(3), "probe").inputFiles()[0].removeprefix("file:")
        assert os.path.exists(kept)
        1 / 0
    assert not os.path.exists(kept)
