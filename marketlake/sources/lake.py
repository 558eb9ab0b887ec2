"""Hourly partitioned Parquet datasets: write, keyed upsert and scan.

Layout: ``<root>/<dataset>/<extra partitions>/year=YYYY/month=MM/date=DD/hour=HH``
with zero-padded UTC string partitions (``date`` is the day of month).  A
:class:`DatasetSpec` declares a dataset's partitions, hour column, natural
key and file order; every operator here is driven by it.

Upserts read only the partitions a batch touches (partition pruning on the
batch's hour range, made exact with a semi-join), merge with last-writer
wins and rewrite just those partitions with dynamic partition overwrite.
One writer per dataset is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators.dedupe import latest_by_key
from marketlake.sources.folders import append_folders, local_folder

TIME_PARTS = ["year", "month", "date", "hour"]


@dataclass(frozen=True)
class DatasetSpec:
    """How one dataset is laid out, keyed and ordered."""

    name: str
    time_col: str
    key: tuple[str, ...]
    order: tuple[str, ...]
    extra_parts: tuple[str, ...] = ()
    hourly: bool = True
    columns: tuple[str, ...] = field(default=())

    @property
    def time_parts(self) -> list[str]:
        return TIME_PARTS if self.hourly else ["year", "month", "date"]

    @property
    def parts(self) -> list[str]:
        return [*self.extra_parts, *self.time_parts]


def with_time_parts(df: DataFrame, time_col: str, hourly: bool = True) -> DataFrame:
    """Add zero-padded UTC year/month/date(/hour) string columns."""
    t = F.col(time_col)
    out = (
        df.withColumn("year", F.date_format(t, "yyyy"))
        .withColumn("month", F.date_format(t, "MM"))
        .withColumn("date", F.date_format(t, "dd"))
    )
    return out.withColumn("hour", F.date_format(t, "HH")) if hourly else out


def dataset_path(root: str, spec: DatasetSpec) -> str:
    return f"{root.rstrip('/')}/dataset_type={spec.name}"


#: Write-task sizing: folders one task creates, and rows one task writes.
FOLDERS_PER_TASK = 64
ROWS_PER_TASK = 1_000_000


#: On a local disk, Hadoop starts a process for each permission it sets, and by default sets those of a
#: checksum file beside each file too.  Parquet has checksums of its own, which :func:`read_lake` verifies.
LOCAL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def write_tasks(folders: int, rows: int) -> int:
    """Tasks for a write of ``rows`` rows into ``folders`` partition folders.

    File creation, not bytes, dominates a write into many small partitions
    (one folder per contract and hour), while a write of few wide hours is
    bound by rows; the larger need wins.
    """
    return max(1, -(-folders // FOLDERS_PER_TASK), -(-rows // ROWS_PER_TASK))


def write_hourly_lake(
    df: DataFrame, root: str, spec: DatasetSpec, mode: str = "overwrite", tasks: int | None = None
) -> None:
    """Write rows sorted within hour partitions (dynamic overwrite by default).

    Rows are range-partitioned on (partitions, file order): a hot hour is
    split across several tasks and files instead of landing in one task, and
    every file comes out sorted by the dataset's order.  ``tasks`` fixes the
    number of write tasks (see :func:`write_tasks`); without it adaptive
    execution sizes them by bytes.  What is appended to a lake on a local or
    shared disk is written by :func:`append_folders`.
    """
    if "year" not in df.columns:
        df = with_time_parts(df, spec.time_col, spec.hourly)
    parts = spec.parts
    order = [*parts, *spec.order]
    ranged = [F.col(c) for c in order]
    dealt = df.repartitionByRange(tasks, *ranged) if tasks else df.repartitionByRange(*ranged)
    rows = dealt.sortWithinPartitions(*order)
    local = local_folder(df.sparkSession, dataset_path(root, spec)) if mode == "append" else None
    if local:
        append_folders(rows, local, parts)
        return
    (
        rows.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .options(**LOCAL_FILES)
        .partitionBy(*parts)
        .parquet(dataset_path(root, spec))
    )


def replace_hour(df: DataFrame, root: str, spec: DatasetSpec, hour: datetime) -> None:
    """Let ``df`` be all that one UTC hour holds, also if it has no rows.

    For datasets partitioned by time alone.  A dynamic overwrite would leave
    an hour as it is when there is nothing to write to it.
    """
    folder = f"{dataset_path(root, spec)}/{hour.astimezone(timezone.utc):year=%Y/month=%m/date=%d/hour=%H}"
    rows = df.drop(*spec.parts).repartitionByRange(*spec.order).sortWithinPartitions(*spec.order)
    rows.write.mode("overwrite").parquet(folder)


def matches(spark: SparkSession, pattern: str) -> bool:
    """Whether any file matches ``pattern`` in the filesystem that Spark would read it from."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return found is not None and len(found) > 0


def lake_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the filesystem that Spark would read it from."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p)


def read_lake(spark: SparkSession, root: str, spec: DatasetSpec, schema: T.StructType) -> DataFrame:
    """Read a dataset under its declared types; partition columns are strings ('07' stays '07').

    ``schema`` has the dataset's columns, with or without those it is partitioned
    by.  A dataset that was never written, or written without rows, is empty.
    """
    path = dataset_path(root, spec)
    stored = [f for f in schema.fields if f.name not in spec.parts]
    full = T.StructType([*stored, *[T.StructField(c, T.StringType()) for c in spec.parts]])
    if not lake_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.option("basePath", path).option("parquet.page.verify-checksum.enabled", True).schema(full).parquet(path)


def upsert_lake(
    spark: SparkSession,
    batch: DataFrame,
    root: str,
    spec: DatasetSpec,
    rank: Sequence[Column] = (),
) -> DataFrame:
    """Merge ``batch`` into the partitions it touches; returns partitions written.

    Within an hour (a day for daily datasets) one row survives per key: the
    first under ``rank`` (for example the latest capture), and on a full tie
    the batch row, which then replaces the stored row as a whole, nulls
    included.  Other partition columns must follow from the key: a record that
    a later capture files under another partition would stay in both.  Null is
    a partition like any other.
    Untouched partitions are neither read nor rewritten, and running the
    same batch twice leaves the lake unchanged.  The first batch of a dataset is
    appended: an overwrite would replace its folders one after another, which
    takes longer than writing them when there is one per contract and hour.
    """
    if "year" not in batch.columns:
        batch = with_time_parts(batch, spec.time_col, spec.hourly)
    parts = spec.parts
    path = dataset_path(root, spec)
    key = [*spec.time_parts, *spec.key]
    order = [*rank, F.col("_input").desc()]
    batch = batch.withColumn("_input", F.lit(1))
    # One small aggregate over the batch: its hour range (to prune the stored
    # side) and its size (to size the write).
    stats = batch.agg(
        F.min(_label(spec)).alias("lo"),
        F.max(_label(spec)).alias("hi"),
        F.count_distinct(F.concat_ws("/", *[F.col(c) for c in parts])).alias("folders"),
        F.count(F.lit(1)).alias("rows"),
    ).first()
    tasks = write_tasks(stats["folders"], stats["rows"])
    stored_before = lake_exists(spark, path)
    if stored_before:
        stored = read_lake(spark, root, spec, schema=batch.drop("_input").schema)
        touched = batch.select(*parts).distinct()
        if stats["rows"] == 0:
            return touched
        if stats["lo"] is not None:
            stored = stored.where(_label(spec).between(stats["lo"], stats["hi"]) | _label(spec).isNull())
        written = touched.select(*[F.col(c).cast("string").alias(f"_to_{c}") for c in parts])
        same = [F.col(c).eqNullSafe(F.col(f"_to_{c}")) for c in parts]
        stored = stored.join(written, same, "left_semi").withColumn("_input", F.lit(0))
        union = stored.unionByName(batch.select(*stored.columns))
        merged = latest_by_key(union, key, order).drop("_input")
        # Cut lineage before replacing the partitions this plan reads from.
        merged = merged.checkpoint(eager=True)
    else:
        merged = latest_by_key(batch, key, order).drop("_input")
    write_hourly_lake(merged, root, spec, mode="overwrite" if stored_before else "append", tasks=tasks)
    return merged.select(*parts).distinct()


def _label(spec: DatasetSpec) -> Column:
    cols = TIME_PARTS if spec.hourly else ["year", "month", "date"]
    return F.concat(*[F.col(c) for c in cols])


def scan_lake(
    spark: SparkSession,
    root: str,
    spec: DatasetSpec,
    schema: T.StructType,
    start=None,
    end=None,
    where: Column | None = None,
) -> DataFrame:
    """Read a dataset over ``[start, end)`` of its hour column with partition pruning.

    Catalyst cannot derive year/month/date/hour bounds from a timestamp
    filter, so the hour-label bounds are added explicitly; they are pure
    partition predicates and prune directories before any file is opened.
    """
    df = read_lake(spark, root, spec, schema)
    t = F.col(spec.time_col)
    pattern = "yyyyMMddHH" if spec.hourly else "yyyyMMdd"
    if start is not None:
        lo = F.date_format(F.lit(start).cast("timestamp"), pattern)
        df = df.where(_label(spec) >= lo).where(t >= F.lit(start).cast("timestamp"))
    if end is not None:
        hi = F.date_format(F.lit(end).cast("timestamp"), pattern)
        df = df.where(_label(spec) <= hi).where(t < F.lit(end).cast("timestamp"))
    if where is not None:
        df = df.where(where)
    return df
