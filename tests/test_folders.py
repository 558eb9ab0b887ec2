"""Partition folders written and counted on a local disk."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from marketlake.sources import folders, lake
from marketlake.sources.lake import DatasetSpec

SPEC = DatasetSpec("named", time_col="snapshot_time", key=("name", "id"), order=("id",), extra_parts=("name",))
COLS = "name string, id bigint, snapshot_time timestamp, price double, levels array<struct<price:double,amount:double>>"
#: Made up for the test: characters that a folder's name can't have as they are, others that it can, and none.
NAMES = ["BTC-1", "a/b:c=d%20", "{x}[y]^*?", "ü €", "tab\tend", None]


def quotes(spark):
    rows = [(n, i, dt.datetime(2027, 3, 9, 7 + i % 2), i / 7, [(1.5, None)] if i % 3 else None) for n in NAMES for i in range(6)]
    return spark.createDataFrame(rows, COLS)


def stored(spark, root):
    return lake.read_lake(spark, root, SPEC, StructType.fromDDL(COLS))


def test_folders_are_those_that_spark_writes_and_reads(spark, tmp_path):
    ours, sparks = str(tmp_path / "ours"), str(tmp_path / "sparks")
    lake.write_hourly_lake(quotes(spark), ours, SPEC, mode="append", tasks=3)
    lake.write_hourly_lake(quotes(spark), sparks, SPEC, mode="overwrite", tasks=3)
    names = [{os.path.relpath(os.path.dirname(f), root) for f in glob.glob(f"{root}/**/*.parquet", recursive=True)} for root in (ours, sparks)]
    assert names[0] == names[1] and len(names[0]) == 12
    assert sorted(map(str, stored(spark, ours).collect())) == sorted(map(str, stored(spark, sparks).collect()))
    assert not glob.glob(f"{ours}/**/_writing*", recursive=True)


def test_no_process_is_started_for_a_folder(spark, tmp_path):
    def started():
        with open("/proc/stat") as stat:
            return next(int(line.split()[1]) for line in stat if line.startswith("processes"))

    many = spark.range(600).select(F.col("id").cast("string").alias("name"), "id", F.lit(dt.datetime(2027, 3, 9, 7)).alias("snapshot_time"))
    lake.write_hourly_lake(many.limit(1), str(tmp_path / "first"), SPEC, mode="append", tasks=4)
    before = started()
    lake.write_hourly_lake(many, str(tmp_path / "lake"), SPEC, mode="append", tasks=4)
    assert started() - before < 600


def test_a_failed_write_leaves_no_row(spark, tmp_path):
    broken = quotes(spark).withColumn("price", F.when(F.col("id") == 5, F.raise_error(F.lit("broken for the test")).cast("double")).otherwise(F.col("price")))
    with pytest.raises(Exception, match="broken for the test"):
        lake.write_hourly_lake(broken, str(tmp_path), SPEC, mode="append", tasks=3)
    assert stored(spark, str(tmp_path)).count() == 0
    assert not glob.glob(f"{tmp_path}/**/*.parquet", recursive=True)


def test_large_folders_get_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "FILE_BYTES", 0)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        for _ in range(2):  # the second time, the folders exist
            lake.write_hourly_lake(quotes(spark), str(tmp_path), SPEC, mode="append", tasks=1)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert stored(spark, str(tmp_path)).count() == len(glob.glob(f"{tmp_path}/**/*.parquet", recursive=True)) == 72
