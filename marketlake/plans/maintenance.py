"""Lake maintenance: run-by-run trade upserts, batch merges, layout migrations.

All of them are keyed last-writer-wins merges.  Applying many batches in
order is computed in one pass: the final row of a key is the row of the
latest batch that carried it, so ranking rows by batch order and keeping the
first per key equals applying the batches one after another, without one
Spark job per batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.operators.dedupe import latest_by_key, merge_batches
from marketlake.session import configure, new_dir
from marketlake.sources import lake
from marketlake.sources.lake import DatasetSpec
from marketlake.sources.mixed_types import read_mixed_types
from marketlake.sources.tables import SCHEMAS, read_table

#: Hourly trade lake keyed per capture hour, as stored captures land in it.
TRADE_HOURS = DatasetSpec(
    "trade_tape_hourly",
    time_col="snapshot_time",
    key=("instrument_name", "trade_id"),
    order=("exchange_timestamp", "instrument_name", "trade_id"),
)

#: The current perpetual book dataset, keyed as stored (no alias resolution).
PERP_BOOKS = DatasetSpec(
    "perps_l2_snapshot_1m",
    time_col="event_time",
    key=("symbol", "depth", "event_time"),
    order=("event_time",),
)

#: The current perpetual book dataset as the book ingest lays it out.
CURRENT_BOOKS = DatasetSpec(
    "perps_l2_snapshot_1m",
    time_col="event_time",
    key=("symbol", "depth", "event_time"),
    order=("event_time",),
    extra_parts=("symbol", "depth"),
)

LEGACY_BOOK_DATASETS = ["l2_snapshot", "perp_l2_snapshot"]
CURRENT_BOOK_DATASET = "perps_l2_snapshot_1m"


#: Columns that settle rows tied on batch and ingest time (greatest wins, nulls lowest).
TIE_BREAK = ["snapshot_time", "exchange_timestamp", "price", "amount", "direction", "mark_price", "source"]


def batch_order(df: DataFrame, batch_col: str = "run_id", time_col: str = "ingested_at") -> DataFrame:
    """Add ``batch_started``: the earliest ``time_col`` of each row's batch.

    One row per batch is aggregated and joined back, so no batch is ever
    gathered into one task.
    """
    starts = df.groupBy(batch_col).agg(F.min(time_col).alias("batch_started"))
    return df.join(starts, batch_col)


def apply_batches(df: DataFrame, root: str, spec: DatasetSpec, batch_col: str = "run_id") -> DataFrame:
    """Upsert stored captures batch by batch (in batch start order) into ``root``.

    Returns, per batch, the number of partitions it touched.
    """
    ordered = batch_order(df, batch_col).checkpoint()
    rank = [F.col("batch_started").desc(), F.col(batch_col).desc(), F.col("ingested_at").desc()]
    # Rows of one batch that tie on all of that but differ are settled by the
    # greatest remaining values, so the same input always gives the same lake.
    rank += [F.col(c).desc_nulls_last() for c in TIE_BREAK if c in df.columns]
    lake.upsert_lake(df.sparkSession, ordered, root, spec, rank)
    parts = lake.with_time_parts(ordered, spec.time_col, spec.hourly)
    return parts.groupBy(batch_col, "batch_started").agg(
        F.count_distinct(*[F.col(c) for c in spec.parts]).alias("partitions_written")
    )


def upsert_trade_lake(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Stored trade captures applied run by run to the hourly lake at ``root`` (else a new one); the final lake.

    How many partitions each run wrote is kept beside the lake, in ``batches``.
    """
    configure(spark)
    root = root or new_dir(spark, "trade-hours")
    written = apply_batches(read_table(spark, base_dir, "trade_tape"), root, TRADE_HOURS)
    written.write.mode("overwrite").parquet(f"{root}/batches")
    stored = lake.read_lake(spark, root, TRADE_HOURS, SCHEMAS["trade_tape"])
    return stored.select(
        F.date_trunc("hour", "snapshot_time").alias("hour"),
        "instrument_name", "trade_id", "snapshot_time", "ingested_at", "run_id",
        "exchange_timestamp", "price", "amount", "direction", "mark_price", "source",
    )


def migrate_dataset_alias(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Legacy perpetual book datasets folded into the current one, de-duplicated.

    A row of the current dataset beats a legacy row with the same key, then
    the latest ingested_at wins; the merged rows are rewritten under the
    current dataset's hourly partitions at ``root`` (else a new one).
    """
    configure(spark)
    books = read_table(spark, base_dir, "perp_books")
    legacy = F.col("dataset_type").isin(*LEGACY_BOOK_DATASETS)
    ranked = books.withColumn("from_legacy", legacy).withColumn("dataset_type", F.lit(CURRENT_BOOK_DATASET))
    best = latest_by_key(
        ranked, list(PERP_BOOKS.key), [F.col("from_legacy").asc(), F.col("ingested_at").desc(), F.col("run_id").desc()]
    ).checkpoint(eager=True)
    lake.write_hourly_lake(best.drop("from_legacy"), root or new_dir(spark, "book-alias"), CURRENT_BOOKS)
    return best.select("symbol", "depth", "event_time", "ingested_at", "mark_price", "from_legacy")


def merge_book_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Merge stored book rows with correction batches; later inputs win per key.

    Key: (symbol, depth, event_time) within the UTC hour of event_time.
    Inside one input the latest ingested_at wins, then the later run_id.
    """
    hourly = [b.withColumn("_hour", F.date_trunc("hour", "event_time")) for b in batches]
    merged = merge_batches(
        hourly,
        ["_hour", "symbol", "depth", "event_time"],
        [F.col("ingested_at").desc(), F.col("run_id").desc()],
    )
    return merged.select(
        "symbol", "depth", "event_time", "ingested_at", "mark_price", "index_price",
        F.size("bids").cast("bigint").alias("bid_levels"),
        F.size("asks").cast("bigint").alias("ask_levels"),
    )


def migrate_daily_to_hourly(
    spark: SparkSession,
    old_root: str,
    new_root: str,
    spec: DatasetSpec,
    schema: StructType,
) -> DataFrame:
    """Publish a dataset that has day files as an hourly one under another root.

    Day files sit directly in ``date=DD`` folders, hourly files one level deeper.
    All rows of both go to the UTC hour of the dataset's time column: a day-file
    row beats an hourly row of the old root with the same key, and among day-file
    rows the latest ingested_at wins.  They are merged into what the new root
    already holds, where a later ingested_at stays.  So the job can be run again
    after more day files have come, or after newer rows were written to the new
    root.  The old root is only read; retiring it is up to the caller.

    Returns one row per hour that day files had rows for: rows_from_day,
    rows_after and source_files.
    """
    old = lake.dataset_path(old_root, spec)

    def stored(pattern: str) -> DataFrame:
        if not lake.matches(spark, f"{old}/{pattern}"):
            return spark.createDataFrame([], schema).withColumn("_file", F.lit(None).cast("string"))
        return spark.read.schema(schema).parquet(f"{old}/{pattern}").withColumn("_file", F.input_file_name())

    from_day = lake.with_time_parts(stored("year=*/month=*/date=*/*.parquet"), spec.time_col)
    hourly = lake.with_time_parts(stored("year=*/month=*/date=*/hour=*/*.parquet"), spec.time_col)
    hours = spec.time_parts
    moved = from_day.groupBy(*hours).agg(F.count("*").alias("rows_from_day"), F.count_distinct("_file").alias("source_files"))
    both = from_day.withColumn("_day", F.lit(1)).unionByName(hourly.withColumn("_day", F.lit(0))).drop("_file")
    merged = latest_by_key(both, [*hours, *spec.key], [F.col("_day").desc(), F.col("ingested_at").desc()]).drop("_day")
    lake.upsert_lake(spark, merged.checkpoint(), new_root, spec, [F.col("ingested_at").desc_nulls_last()])
    after = lake.read_lake(spark, new_root, spec, schema).groupBy(*hours).agg(F.count("*").alias("rows_after"))
    hour = F.to_timestamp(F.concat_ws("-", *hours), "yyyy-MM-dd-HH")
    return moved.join(after, hours).select(hour.alias("hour"), "rows_from_day", "rows_after", "source_files")


#: Perpetual books as the collector's own lake has them, one dataset for all symbols.
COLLECTED_BOOKS = DatasetSpec(
    "collected_perp_books",
    time_col="event_time",
    key=("symbol", "depth", "source", "event_time"),
    order=("event_time", "symbol", "depth", "source"),
)
COLLECTED_COLUMNS = StructType([f for f in SCHEMAS["perp_books"].fields if f.name != "dataset_type"])


def import_collector_lake(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Bring a lake of per-symbol files with types of their own into one typed, hourly partitioned dataset.

    Every row of every file below ``folder`` is kept as it is, under the declared
    types; the dataset at ``root`` is written anew.  Returns the imported rows.
    """
    rows = read_mixed_types(spark, folder, COLLECTED_COLUMNS)
    lake.write_hourly_lake(rows, root, COLLECTED_BOOKS)
    return lake.read_lake(spark, root, COLLECTED_BOOKS, COLLECTED_COLUMNS).select(*COLLECTED_COLUMNS.fieldNames())
