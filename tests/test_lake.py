"""Hourly lake writes, keyed upserts and scans."""

import datetime as dt
import glob
import os
import struct
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.plans import maintenance as M
from marketlake.sources import lake
from marketlake.sources.lake import DatasetSpec
from marketlake.sources.tables import SCHEMAS

SPEC = DatasetSpec("trades_test", time_col="snapshot_time", key=("instrument_name", "trade_id"),
                   order=("exchange_timestamp", "instrument_name", "trade_id"))
COLS = "instrument_name string, trade_id string, snapshot_time timestamp, exchange_timestamp timestamp, price double, run_id string"


def t(h, m=0):
    return dt.datetime(2026, 5, 24, h, m)


def stored(spark, root, spec=SPEC, columns=COLS):
    return lake.read_lake(spark, root, spec, StructType.fromDDL(columns))


def rows(spark, root):
    return sorted((r.instrument_name, r.trade_id, r.snapshot_time, r.price, r.run_id, r.hour) for r in stored(spark, root).collect())


def test_partition_layout(spark):
    root = tempfile.mkdtemp()
    df = spark.createDataFrame([("BTC-1", "1", t(10), t(10), 1.0, "a"), ("BTC-1", "2", dt.datetime(2026, 5, 25, 10), t(10), 1.0, "a")], COLS)
    lake.upsert_lake(spark, df, root, SPEC)
    dirs = sorted(os.path.relpath(p, root) for p in glob.glob(f"{root}/*/year=*/month=*/date=*/hour=*"))
    assert dirs == [
        "dataset_type=trades_test/year=2026/month=05/date=24/hour=10",
        "dataset_type=trades_test/year=2026/month=05/date=25/hour=10",
    ]


def test_upsert_replaces_whole_row_and_is_idempotent(spark):
    root = tempfile.mkdtemp()
    first = spark.createDataFrame([("BTC-1", "2", t(7), t(7), 1.0, "r1"), ("BTC-1", "1", t(7), t(7), 5.0, "r1")], COLS)
    lake.upsert_lake(spark, first, root, SPEC)
    second = spark.createDataFrame([("BTC-1", "2", t(7), t(7), None, "r2")], COLS)
    lake.upsert_lake(spark, second, root, SPEC)
    got = rows(spark, root)
    assert [(r[1], r[3], r[4]) for r in got] == [("1", 5.0, "r1"), ("2", None, "r2")]
    lake.upsert_lake(spark, second, root, SPEC)
    assert rows(spark, root) == got


def test_only_later_batches_replace_folders(spark, monkeypatch):
    root, modes, write = tempfile.mkdtemp(), [], lake.write_hourly_lake

    def noted(*args, mode="overwrite", **kwargs):
        modes.append(mode)
        write(*args, mode=mode, **kwargs)

    monkeypatch.setattr(lake, "write_hourly_lake", noted)
    for price in (1.0, 2.0):
        lake.upsert_lake(spark, spark.createDataFrame([("BTC-1", "1", t(7), t(7), price, "a")], COLS), root, SPEC)
    assert modes == ["append", "overwrite"]
    assert [r[3] for r in rows(spark, root)] == [2.0]


def test_damage_is_noticed_without_checksum_files(spark):
    root = tempfile.mkdtemp()
    lake.upsert_lake(spark, spark.createDataFrame([("BTC-1", "1", t(7), t(7), 123.456, "a")], COLS), root, SPEC)
    assert not glob.glob(f"{root}/**/hour=07/*.crc", recursive=True, include_hidden=True)
    (path,) = glob.glob(f"{root}/**/*.parquet", recursive=True)
    with open(path, "rb") as file:
        stored_bytes = file.read()
    with open(path, "wb") as file:  # damaged on purpose: another price
        file.write(stored_bytes.replace(struct.pack("<d", 123.456), struct.pack("<d", 123.457), 1))
    with pytest.raises(Exception, match="(?i)corrupt|checksum|crc"):
        rows(spark, root)


def test_second_batch_keeps_stored_rows_of_a_null_partition(spark):
    root = tempfile.mkdtemp()
    spec = DatasetSpec("null_parts", time_col="snapshot_time", key=("trade_id",), order=("trade_id",), extra_parts=("depth",))
    cols = "trade_id string, snapshot_time timestamp, depth bigint"
    for name in ("a", "b"):
        lake.upsert_lake(spark, spark.createDataFrame([(name, t(5), None)], cols), root, spec)
    assert sorted(r.trade_id for r in stored(spark, root, spec, cols).collect()) == ["a", "b"]


def test_repeat_across_hours_is_kept_per_hour(spark):
    root = tempfile.mkdtemp()
    df = spark.createDataFrame([("BTC-1", "9", t(7, 59), t(7, 58), 1.0, "a"), ("BTC-1", "9", t(8, 0), t(7, 58), 1.0, "b")], COLS)
    lake.upsert_lake(spark, df, root, SPEC)
    assert len(rows(spark, root)) == 2


def test_replaced_hour_holds_only_new_rows(spark):
    root = tempfile.mkdtemp()
    lake.upsert_lake(spark, spark.createDataFrame([("BTC-1", str(h), t(h), t(h), 1.0, "a") for h in (7, 8)], COLS), root, SPEC)
    again = lake.with_time_parts(spark.createDataFrame([("BTC-1", "9", t(7, 5), t(7, 5), 2.0, "b")], COLS), SPEC.time_col)
    lake.replace_hour(again, root, SPEC, t(7))
    assert sorted(r.trade_id for r in stored(spark, root).collect()) == ["8", "9"]
    lake.replace_hour(again.limit(0), root, SPEC, t(7))
    assert [r.trade_id for r in stored(spark, root).collect()] == ["8"]


def test_untouched_partitions_are_not_rewritten(spark):
    root = tempfile.mkdtemp()
    lake.upsert_lake(spark, spark.createDataFrame([("BTC-1", "1", t(7), t(7), 1.0, "a")], COLS), root, SPEC)
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{root}/**/hour=07/*.parquet", recursive=True)}
    lake.upsert_lake(spark, spark.createDataFrame([("BTC-1", "2", t(9), t(9), 1.0, "b")], COLS), root, SPEC)
    after = {p: os.path.getmtime(p) for p in glob.glob(f"{root}/**/hour=07/*.parquet", recursive=True)}
    assert before == after and len(rows(spark, root)) == 2


def test_scan_lake_prunes_partitions(spark):
    root = tempfile.mkdtemp()
    df = spark.createDataFrame([("BTC-1", str(h), t(h), t(h), 1.0, "a") for h in range(5, 10)], COLS)
    lake.upsert_lake(spark, df, root, SPEC)
    schema = StructType.fromDDL(COLS)
    scanned = lake.scan_lake(spark, root, SPEC, schema, start=t(6), end=t(8))
    assert sorted(r.trade_id for r in scanned.collect()) == ["6", "7"]
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "hour" in plan


def test_batches_in_order_equal_sequential_upserts(spark):
    tape = spark.createDataFrame(
        [
            ("BTC-1", "1", t(7), t(7), 1.0, "r1"),
            ("BTC-1", "1", t(7), t(7), 2.0, "r2"),
            ("BTC-1", "2", t(7), t(7), 3.0, "r1"),
        ],
        COLS,
    ).withColumn("ingested_at", F.when(F.col("run_id") == "r1", F.lit(t(7, 1))).otherwise(F.lit(t(7, 2))))
    root_once = tempfile.mkdtemp()
    written = M.apply_batches(tape, root_once, SPEC)
    assert {r.run_id: r.partitions_written for r in written.collect()} == {"r1": 1, "r2": 1}
    root_seq = tempfile.mkdtemp()
    for run in ["r1", "r2"]:
        M.apply_batches(tape.where(F.col("run_id") == run), root_seq, SPEC)
    assert rows(spark, root_once) == rows(spark, root_seq)
    assert [r[3] for r in rows(spark, root_once)] == [2.0, 3.0]


def test_a_dataset_without_rows_reads_as_empty(spark):
    root = tempfile.mkdtemp()
    assert rows(spark, root) == []  # never written
    nothing = spark.createDataFrame([], COLS)
    lake.write_hourly_lake(nothing, root, SPEC)
    assert rows(spark, root) == []
    lake.upsert_lake(spark, nothing, root, SPEC)
    lake.upsert_lake(spark, spark.createDataFrame([("BTC-1", "1", t(7), t(7), 1.0, "a")], COLS), root, SPEC)
    assert [r[1] for r in rows(spark, root)] == ["1"]


def test_a_migrated_lake_is_read_updated_and_migrated_again(spark):
    old, new = tempfile.mkdtemp(), tempfile.mkdtemp()
    spec = M.TRADE_HOURS
    path = lake.dataset_path(old, spec)
    schema = SCHEMAS["trade_tape"]

    def trades(*given):
        columns = ("trade_id", "snapshot_time", "ingested_at", "price")
        named = [dict(zip(columns, row), instrument_name="BTC-PERPETUAL") for row in given]
        return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in named], schema)

    def land_day(df):
        days = lake.with_time_parts(df, "snapshot_time", hourly=False).coalesce(1)
        days.write.mode("append").partitionBy("year", "month", "date").parquet(path)

    def prices():
        return {(r.hour, r.trade_id): r.price for r in lake.read_lake(spark, new, spec, schema).collect()}

    def migrate():
        return {r.hour.hour: (r.rows_from_day, r.rows_after, r.source_files) for r in M.migrate_daily_to_hourly(spark, old, new, spec, schema).collect()}

    assert migrate() == {} and prices() == {}
    land_day(trades(("1", t(3, 15), t(3, 16), 1.0), ("1", t(3, 15), t(3, 20), 1.5), ("2", t(4, 1), t(4, 2), 2.0)))
    hourly = trades(("2", t(4, 0), t(4, 9), 9.0), ("3", t(4, 5), t(4, 5), 3.0), ("4", t(6), t(6), 4.0))
    lake.with_time_parts(hourly, "snapshot_time").write.mode("append").partitionBy("year", "month", "date", "hour").parquet(path)
    files = sorted(glob.glob(f"{old}/**/*.parquet", recursive=True))
    assert migrate() == {3: (2, 1, 1), 4: (1, 2, 1)}
    before = {("03", "1"): 1.5, ("04", "2"): 2.0, ("04", "3"): 3.0, ("06", "4"): 4.0}
    assert prices() == before
    # a newer row in the migrated lake survives the next migration, which brings in another day file
    lake.upsert_lake(spark, trades(("1", t(3, 15), t(9), 7.0)), new, spec, [F.col("ingested_at").desc()])
    land_day(trades(("5", t(3, 59), t(4), 5.0)))
    assert migrate() == {3: (3, 2, 2), 4: (1, 2, 1)}
    assert prices() == before | {("03", "1"): 7.0, ("03", "5"): 5.0}
    assert set(files) < set(glob.glob(f"{old}/**/*.parquet", recursive=True))
