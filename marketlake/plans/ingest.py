"""Feed ingests: landed replies -> hourly lake datasets, quarantine and run report.

For each feed the replies are read (feed filter pushed into the scan),
parsed once, normalized and checkpointed to the shared checkpoint folder.
From that checkpoint the accepted rows are upserted into the feed's
dataset, the rejects into the quarantine dataset, and the per-run report is
aggregated, so the JSON is never parsed twice and a lost executor never
forces a re-read of the replies.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.operators.dedupe import capture_order, latest_by_key
from marketlake.operators.normalize import NORMALIZERS
from marketlake.session import checkpoint_root, configure, new_dir
from marketlake.sources import lake
from marketlake.sources.lake import DatasetSpec
from marketlake.sources.responses import spread, unwrap
from marketlake.sources.tables import SCHEMAS, read_table

#: Lake datasets written by each feed.
DATASETS: dict[str, DatasetSpec] = {
    "trades": DatasetSpec(
        "recent_trade_snapshot_1m",
        time_col="snapshot_time",
        key=("instrument_name", "trade_id"),
        order=("exchange_timestamp", "instrument_name", "trade_id"),
    ),
    "option_summary": DatasetSpec(
        "options_ticker_snapshot_1m",
        time_col="snapshot_time",
        key=("instrument_name", "snapshot_time"),
        order=("snapshot_time", "instrument_name"),
        extra_parts=("currency",),
    ),
    "option_ticker": DatasetSpec(
        "option_instrument_ticker_snapshot_1m",
        time_col="snapshot_time",
        key=("instrument_name", "snapshot_time"),
        order=("snapshot_time", "instrument_name"),
        extra_parts=("currency", "instrument_name"),
    ),
    "option_book": DatasetSpec(
        "options_l2_snapshot_1m",
        time_col="snapshot_time",
        key=("instrument_name", "depth", "exchange_timestamp"),
        order=("exchange_timestamp", "instrument_name"),
        extra_parts=("currency",),
    ),
    "futures_summary": DatasetSpec(
        "futures_summary_snapshot_1m",
        time_col="snapshot_time",
        key=("instrument_name", "snapshot_time"),
        order=("snapshot_time", "instrument_name"),
        extra_parts=("currency",),
    ),
    "perp_book": DatasetSpec(
        "perps_l2_snapshot_1m",
        time_col="event_time",
        key=("symbol", "depth", "event_time"),
        order=("event_time",),
        extra_parts=("symbol", "depth"),
    ),
    "instruments": DatasetSpec(
        "instrument_metadata_snapshot_daily",
        time_col="snapshot_date",
        key=("instrument_name", "snapshot_date"),
        order=("instrument_name",),
        hourly=False,
    ),
    "index_price": DatasetSpec(
        "index_price_snapshot_1m",
        time_col="event_time",
        key=("index_name", "event_time"),
        order=("event_time",),
        extra_parts=("index_name",),
    ),
    "vol_candles": DatasetSpec(
        "volatility_index_snapshot_1m",
        time_col="snapshot_time",
        key=("currency", "timestamp", "resolution"),
        order=("timestamp",),
        extra_parts=("currency",),
    ),
}

#: Futures reference data is kept in a dataset of its own.
FUTURE_INSTRUMENTS = DatasetSpec(
    "future_instrument_metadata_snapshot_daily",
    time_col="snapshot_date",
    key=("instrument_name", "snapshot_date"),
    order=("instrument_name",),
    hourly=False,
)

QUARANTINE = DatasetSpec(
    "quarantine",
    time_col="run_started_at",
    key=("reply_id", "position"),
    order=("reply_id", "position"),
    extra_parts=("feed",),
)

FEEDS = list(DATASETS)

#: Feeds ingested at the same time: while one commits its folders, others keep the cores busy.
FEEDS_AT_ONCE = 4

#: Columns of the normalized frame that are bookkeeping, not dataset columns.
_NOT_STORED = ["landed_at", "error", "fail_stage", "fail_reason", "outcome", "reject_reason", "feed"]


@contextmanager
def staged_by_feed(replies: DataFrame) -> Iterator[DataFrame]:
    """Replies written once to a folder for each feed, for as long as the block runs.

    Jobs over all feeds read their large input a single time this way; each
    feed then opens its own folder only.  The copy is removed at the end, so a
    job must have computed by then what it returns.
    """
    spark = replies.sparkSession
    path = f"{checkpoint_root(spark)}/replies-{uuid.uuid4().hex}"
    try:
        spread(replies).write.partitionBy("feed").parquet(path)
        yield spark.read.schema(replies.schema).parquet(path)
    finally:
        copy = spark._jvm.org.apache.hadoop.fs.Path(path)
        copy.getFileSystem(spark._jsc.hadoopConfiguration()).delete(copy, True)


def normalize_feed(replies: DataFrame, feed: str) -> DataFrame:
    """Unwrap and normalize one feed's replies (no action)."""
    return NORMALIZERS[feed](unwrap(spread(replies.where(F.col("feed") == feed))))


def rejects(normalized: DataFrame) -> DataFrame:
    """Failed replies and rejected elements as quarantine rows."""
    bad = normalized.where(F.col("outcome").isin("failed", "rejected"))
    return bad.select(
        "reply_id",
        F.when(F.col("outcome") == "rejected", F.col("pos")).alias("position"),
        "feed",
        "run_started_at",
        "requested_currency",
        "requested_symbol",
        F.when(F.col("outcome") == "rejected", F.lit("record")).otherwise(F.col("fail_stage")).alias("stage"),
        F.coalesce(F.col("reject_reason"), F.col("fail_reason"), F.lit("unreadable reply")).alias("reason"),
    ).dropDuplicates(["reply_id", "position"])


def run_report(normalized: DataFrame) -> DataFrame:
    """Per (run_started_at, feed): replies, failed, accepted, rejected, status.

    Identical landed copies share reply_id and count once: units are first
    reduced on (reply_id, pos) over a narrow projection, then counted.
    """
    units = normalized.select(
        "run_started_at", "feed", "reply_id", F.coalesce("pos", F.lit(-1)).alias("pos"), "outcome"
    ).dropDuplicates(["reply_id", "pos"])
    return (
        units.groupBy("run_started_at", "feed")
        .agg(
            F.count_distinct("reply_id").alias("replies"),
            F.count_distinct(F.when(F.col("outcome") == "failed", F.col("reply_id"))).alias("failed"),
            F.count_if(F.col("outcome") == "accepted").alias("accepted"),
            F.count_if(F.col("outcome") == "rejected").alias("rejected"),
        )
        .withColumn(
            "status",
            F.when((F.col("failed") == 0) & (F.col("rejected") == 0), F.lit("complete")).otherwise(F.lit("partial")),
        )
    )


@dataclass
class FeedRun:
    feed: str
    normalized: DataFrame
    partitions: DataFrame


def accepted_rows(normalized: DataFrame, feed: str) -> DataFrame:
    """Accepted rows with their capture order, ready for the feed's dataset."""
    acc = normalized.where(F.col("outcome") == "accepted")
    drop = [c for c in _NOT_STORED if c in acc.columns]
    return acc.drop(*drop)


def ingest_feed(
    spark: SparkSession, replies: DataFrame, feed: str, root: str, quarantine: bool = True
) -> FeedRun:
    """Normalize one feed, checkpoint it, upsert accepted rows (and rejects)."""
    normalized = normalize_feed(replies, feed).checkpoint(eager=True)
    spec = DATASETS[feed]
    rank = capture_order("pos")
    rows = accepted_rows(normalized, feed)
    if feed == "instruments":
        future = F.col("dataset") == "future"
        lake.upsert_lake(spark, rows.where(future), root, FUTURE_INSTRUMENTS, rank)
        rows = rows.where(~future)
    partitions = lake.upsert_lake(spark, rows, root, spec, rank)
    if quarantine:
        lake.upsert_lake(spark, rejects(normalized), root, QUARANTINE)
    return FeedRun(feed, normalized, partitions)


def stored_columns(spark: SparkSession, feed: str) -> StructType:
    """Columns and types that a feed's accepted rows have in the lake."""
    nothing = spark.createDataFrame([], SCHEMAS["responses"])
    return accepted_rows(NORMALIZERS[feed](unwrap(nothing)), feed).schema


def read_dataset(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Everything a lake holds of one feed; nothing if none of it was ever written."""
    columns = stored_columns(spark, feed)
    stored = lake.read_lake(spark, root, DATASETS[feed], columns)
    return stored.unionByName(lake.read_lake(spark, root, FUTURE_INSTRUMENTS, columns)) if feed == "instruments" else stored


def _ingest(spark: SparkSession, base_dir: str, feed: str, root: str | None) -> DataFrame:
    """Take one feed's replies into the lake at ``root`` (a new one if null) and read the feed's dataset."""
    configure(spark)
    root = root or new_dir(spark, "lake")
    replies = read_table(spark, base_dir, "responses").where(F.col("feed") == feed)
    ingest_feed(spark, replies, feed, root)
    return read_dataset(spark, root, feed)


# -- jobs over the stored replies -------------------------------------------
#
# ``root`` names the lake to write to; without it the job starts a new one, so
# that its result follows from the replies alone.


def ingest_trades(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Trade replies -> trade lake (one row per trade and capture hour)."""
    return _ingest(spark, base_dir, "trades", root).select(
        "instrument_name",
        "trade_id",
        "snapshot_time",
        "currency",
        "kind",
        "instrument_type",
        "trade_sequence",
        "exchange_timestamp",
        "price",
        "amount",
        "direction",
        "tick_direction",
        "mark_price",
        "index_price",
        "iv",
        "liquidation",
        "block_trade_id",
        "signed_amount",
        "notional",
    )


def ingest_option_summaries(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Option chain replies -> option summary lake."""
    return _ingest(spark, base_dir, "option_summary", root).select(
        "currency",
        "instrument_name",
        "snapshot_time",
        "exchange_creation_time",
        "bid_price",
        "ask_price",
        "mid_price",
        "mark_price",
        "mark_iv",
        "underlying_price",
        "underlying_index",
        "interest_rate",
        "open_interest",
        "volume",
        "volume_usd",
        "high",
        "low",
        "last",
        "price_change",
    )


def ingest_option_tickers(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Per-contract ticker replies -> ticker lake with flattened Greeks and stats."""
    return _ingest(spark, base_dir, "option_ticker", root).select(
        "instrument_name",
        "snapshot_time",
        "currency",
        "exchange_timestamp",
        "exchange_creation_time",
        "state",
        "bid_price",
        "ask_price",
        "best_bid_price",
        "best_ask_price",
        "best_bid_amount",
        "best_ask_amount",
        "bid_iv",
        "ask_iv",
        "mark_iv",
        "mark_price",
        "last_price",
        "underlying_price",
        "index_price",
        "open_interest",
        "volume",
        "volume_usd",
        "high",
        "low",
        "price_change",
        "delta",
        "gamma",
        "theta",
        "vega",
        "rho",
    )


def book_depth_report(normalized: DataFrame) -> DataFrame:
    """Per option-book run: accepted snapshots, total levels and slowest fetch."""
    units = normalized.select(
        "run_started_at", "reply_id", F.coalesce("pos", F.lit(-1)).alias("pos"), "outcome",
        "bid_levels", "ask_levels", F.col("fetch_duration_s").alias("fetch_s"),
    ).dropDuplicates(["reply_id", "pos"])
    return units.groupBy("run_started_at").agg(
        F.count_if(F.col("outcome") == "accepted").alias("snapshots"),
        F.coalesce(F.sum(F.when(F.col("outcome") == "accepted", F.col("bid_levels"))), F.lit(0)).cast("bigint").alias("bid_levels"),
        F.coalesce(F.sum(F.when(F.col("outcome") == "accepted", F.col("ask_levels"))), F.lit(0)).cast("bigint").alias("ask_levels"),
        F.coalesce(F.max("fetch_s"), F.lit(0.0)).alias("max_fetch_s"),
    )


def ingest_option_books(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Option book replies -> option depth lake, well-formed levels counted.

    A book that did not change is captured again, also in the next hour's
    partition; one row remains for each snapshot, from its latest capture.
    """
    captures = _ingest(spark, base_dir, "option_book", root)
    return latest_by_key(captures, DATASETS["option_book"].key, capture_order("pos")).select(
        "instrument_name",
        F.col("depth").cast("bigint").alias("depth"),
        "exchange_timestamp",
        "currency",
        "snapshot_time",
        "fetch_duration_s",
        "bids",
        "asks",
        "bid_levels",
        "ask_levels",
        "best_bid_price",
        "best_ask_price",
        "mark_price",
        "mark_iv",
        "underlying_price",
        "open_interest",
        "settlement_price",
        "min_price",
        "max_price",
        "delta",
        "vega",
    )


def ingest_futures_summaries(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Futures summary replies -> futures lake with computed mid price."""
    return _ingest(spark, base_dir, "futures_summary", root).select(
        "instrument_name",
        "snapshot_time",
        "currency",
        "requested_currency",
        "instrument_type",
        "bid_price",
        "ask_price",
        "mid_price",
        "mark_price",
        "last",
        "open_interest",
        "volume",
        "volume_usd",
        "high",
        "low",
        "price_change",
        "underlying_price",
        "estimated_delivery_price",
        "interest_rate",
    )


def ingest_perp_books(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Perpetual book replies -> perpetual book lake under canonical symbols."""
    return _ingest(spark, base_dir, "perp_book", root).select(
        "symbol",
        F.col("depth").cast("bigint").alias("depth"),
        "event_time",
        "fetch_duration_s",
        "bids",
        "asks",
        "mark_price",
        "index_price",
        "open_interest",
        "funding_8h",
        "current_funding",
    )


def ingest_instrument_metadata(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Instrument lists -> daily reference data, futures and the rest apart."""
    return _ingest(spark, base_dir, "instruments", root).select(
        "dataset",
        "instrument_name",
        "snapshot_date",
        "kind",
        "base_currency",
        "quote_currency",
        "settlement_currency",
        "instrument_type",
        "settlement_period",
        "state",
        "tick_size",
        "contract_size",
        "min_trade_amount",
        "is_active",
        "creation_timestamp",
        "expiration_timestamp",
        "option_type",
        "strike",
    )


def ingest_index_prices(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Index price replies -> one price per index per minute."""
    return _ingest(spark, base_dir, "index_price", root).select("index_name", "event_time", "snapshot_time", "price")


def ingest_vol_candles(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Volatility candle replies -> OHLC rows, later captures revising earlier ones.

    The lake keeps a candle in the hour of each capture, so that a run writes to
    its own hour only; one row remains for each candle, from its latest capture.
    """
    captures = _ingest(spark, base_dir, "vol_candles", root)
    return latest_by_key(captures, DATASETS["vol_candles"].key, capture_order("pos")).select(
        "currency",
        "timestamp",
        F.col("resolution").cast("bigint").alias("resolution"),
        "source_currency",
        "open",
        "high",
        "low",
        "close",
    )


def ingest_all_feeds(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Ingest all nine feeds, several at a time; return the per-run, per-feed outcome report.

    Each feed has datasets of its own, so feeds don't wait for each other.  The
    option tickers go first: a folder per contract and hour takes longest.
    """
    configure(spark)
    root = root or new_dir(spark, "lake")
    with staged_by_feed(read_table(spark, base_dir, "responses")) as replies, ThreadPoolExecutor(FEEDS_AT_ONCE) as pool:
        started = {
            feed: pool.submit(inheritable_thread_target(spark)(ingest_feed), spark, replies, feed, root, quarantine=False)
            for feed in sorted(FEEDS, key=lambda feed: feed != "option_ticker")
        }
        runs = [started[feed].result() for feed in FEEDS]
    reports = reduce(DataFrame.unionByName, [run_report(run.normalized) for run in runs])
    bad = reduce(DataFrame.unionByName, [rejects(run.normalized) for run in runs])
    # one quarantine upsert for all feeds (rows come from the checkpoints)
    lake.upsert_lake(spark, bad, root, QUARANTINE)
    return reports


def quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rejected unit of every feed with stage and reason; the lake stays as it is."""
    configure(spark)
    out = None
    with staged_by_feed(read_table(spark, base_dir, "responses")) as replies:
        for feed in FEEDS:
            bad = rejects(normalize_feed(replies, feed))
            out = bad if out is None else out.unionByName(bad)
        out = out.checkpoint()
    return out.select(
        "reply_id", F.col("position").cast("bigint"), "feed", "run_started_at",
        "requested_currency", "requested_symbol", "stage", "reason",
    )


def option_book_run_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per option-book run: snapshots, total bid/ask levels, slowest fetch."""
    configure(spark)
    replies = read_table(spark, base_dir, "responses")
    return book_depth_report(normalize_feed(replies, "option_book"))


def rebuild_trade_hour(spark: SparkSession, base_dir: str, hour=None, root: str | None = None) -> DataFrame:
    """Rebuild one hour of the trade lake from the replies, replacing only that hour.

    ``hour`` defaults to the hour holding the most trade replies (earliest on
    ties).  Only replies of runs started in the hour are read and parsed.  An
    hour without a trade left becomes empty.
    """
    configure(spark)
    root = root or new_dir(spark, "lake")
    replies = read_table(spark, base_dir, "responses").where(F.col("feed") == "trades")
    if hour is None:
        busiest = (
            replies.groupBy(F.date_trunc("hour", "run_started_at").alias("h"))
            .agg(F.count_distinct("reply_id").alias("n"))
            .orderBy(F.col("n").desc(), F.col("h"))
            .first()
        )
        hour = busiest["h"] if busiest else None
    if hour is None:
        return spark.createDataFrame([], "instrument_name string, trade_id string, snapshot_time timestamp, "
                                     "exchange_timestamp timestamp, price double, amount double, "
                                     "signed_amount double, notional double")
    start = F.lit(hour).cast("timestamp")
    started = F.col("run_started_at")
    in_hour = (started >= start) & (started < start + F.expr("INTERVAL 1 HOUR"))
    normalized = normalize_feed(replies.where(in_hour), "trades")
    rows = accepted_rows(normalized, "trades")
    spec = DATASETS["trades"]
    best = latest_by_key(
        lake.with_time_parts(rows, spec.time_col),
        [*spec.time_parts, *spec.key],
        capture_order("pos"),
    ).checkpoint(eager=True)
    lake.replace_hour(best, root, spec, hour)
    return best.select(
        "instrument_name", "trade_id", "snapshot_time", "exchange_timestamp",
        "price", "amount", "signed_amount", "notional",
    )
