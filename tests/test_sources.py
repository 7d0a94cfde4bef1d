"""CSV feed reading: header binding, text columns, line numbers in file order."""

from __future__ import annotations

import os
import tempfile

import pytest

from wardflow.schemas import HHS_FEED_COLUMNS
from wardflow.sources.csv_feeds import MissingColumns, read_hhs_csv


def test_lines_numbered_in_file_order_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="wardflow-csv-")
    path = os.path.join(folder, "2022-07-01-hhs-data.csv")
    # Made-up lines whose id encodes the line number, with ids that keep
    # leading zeros and one name holding a quoted comma.
    with open(path, "w") as f:
        f.write(",".join(HHS_FEED_COLUMNS) + "\n")
        for i in range(20000):
            name = f'"NAME, {i}"' if i % 997 == 0 else f"NAME {i}"
            f.write(f"{i:08d},AL,{name},ADDR,CITY,613,1069.0,POINT (1 2),2022-7-1,1,NA,1,1,1,1,1,-999999\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = read_hhs_csv(spark, path)
        assert lines.rdd.getNumPartitions() > 1
        rows = lines.select("source_file", "source_row", "hospital_pk", "hospital_name", "zip").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 20000
    assert all(r.source_row == int(r.hospital_pk) + 1 for r in rows)
    assert {r.source_file for r in rows} == {"2022-07-01-hhs-data.csv"}
    by_row = {r.source_row: r for r in rows}
    assert by_row[1].hospital_pk == "00000000" and by_row[1].zip == "613"
    assert by_row[998].hospital_name == "NAME, 997"


def test_missing_named_column_refuses_the_file(spark):
    folder = tempfile.mkdtemp(prefix="wardflow-csv-")
    path = os.path.join(folder, "2022-07-08-hhs-data.csv")
    columns = [c for c in HHS_FEED_COLUMNS if c != "fips_code"]
    with open(path, "w") as f:
        f.write(",".join(columns) + "\n")
        f.write(",".join("1" for _ in columns) + "\n")
    with pytest.raises(MissingColumns):
        read_hhs_csv(spark, path)
