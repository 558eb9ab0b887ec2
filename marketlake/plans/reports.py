"""Reports over landed replies: status, lineage, latency, gaps, scopes and runs.

Reply-level columns are computed per row first and projected narrow; only
then are identical landed copies collapsed on ``reply_id``, so reply bodies
never cross a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import lineage as L
from marketlake.functions import symbols as S
from marketlake.functions import values as V
from marketlake.operators.dedupe import capture_order, latest_by_key
from marketlake.operators.normalize import NORMALIZERS
from marketlake.operators.sequence import previous_by_order
from marketlake.plans.ingest import FEEDS, normalize_feed, staged_by_feed
from marketlake.session import configure
from marketlake.sources.responses import result_type, scan_responses, spread, unwrap
from marketlake.sources.tables import read_table


def replies(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "responses")


def seconds_between(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1e6


def reply_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reply labelled ok, fetch_error, invalid_json or bad_envelope, with its result type."""
    df = scan_responses(replies(spark, base_dir))
    out = df.select(
        "reply_id",
        "feed",
        "run_started_at",
        "status",
        F.when(F.col("status") == "ok", result_type(F.col("result"))).alias("result_type"),
        seconds_between(F.col("landed_at"), F.col("run_started_at")).alias("landing_delay_s"),
    )
    return out.dropDuplicates(["reply_id"])


def stamp_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run id, capture minute, capture date, ingest time and source label per reply."""
    df = replies(spark, base_dir).select("reply_id", "feed", "run_started_at")
    out = df.select("reply_id", "feed", *L.lineage_columns(F.col("run_started_at"), F.col("feed")))
    return out.dropDuplicates(["reply_id"]).select(
        "reply_id", "feed", "run_id", "snapshot_time", "snapshot_date", "ingested_at", "source", "schema_version"
    )


#: Natural-key column naming the record of each feed in the fingerprint table.
_RECORD_NAME = {
    "trades": "instrument_name",
    "option_summary": "instrument_name",
    "option_ticker": "instrument_name",
    "option_book": "instrument_name",
    "futures_summary": "instrument_name",
    "perp_book": "symbol",
    "instruments": "instrument_name",
    "index_price": "index_name",
    "vol_candles": "currency",
}


def fingerprint_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """SHA-256 of each accepted record's canonical JSON, for every feed."""
    out = None
    with staged_by_feed(replies(spark, base_dir)) as df:
        for feed in FEEDS:
            n = normalize_feed(df, feed).where(F.col("outcome") == "accepted")
            rows = n.select(
                F.lit(feed).alias("feed"),
                "reply_id",
                F.col("pos").cast("bigint").alias("position"),
                "run_id",
                F.col(_RECORD_NAME[feed]).cast("string").alias("record"),
                "raw_payload_hash",
            )
            out = rows if out is None else out.unionByName(rows)
        return out.dropDuplicates(["feed", "reply_id", "position"]).checkpoint()


def late_landing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing delay buckets per feed, with replies landing out of run order."""
    df = replies(spark, base_dir).select("reply_id", "feed", "run_started_at", "landed_at").dropDuplicates(["reply_id"])
    df = previous_by_order(df, "reply_id", ["run_started_at"])
    delay = seconds_between(F.col("landed_at"), F.col("run_started_at"))
    bucket = (
        F.when(delay < 60, F.lit("<1m"))
        .when(delay < 3600, F.lit("1m-1h"))
        .when(delay < 86400, F.lit("1h-1d"))
        .otherwise(F.lit(">=1d"))
    )
    return df.groupBy("feed", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("replies"),
        F.max(delay).alias("max_delay_s"),
        F.count_if(F.col("run_started_at") < F.col("prev_run_started_at")).alias("out_of_order"),
    )


def minute_gaps(minutes: DataFrame, of: str) -> DataFrame:
    """Stretches missing between the distinct ``minute`` values of each ``of``."""
    day = F.floor(F.unix_seconds(F.col("minute")) / 86400)
    p = previous_by_order(minutes, "minute", [], partition=[of], bucket=day)
    gap = p.where(F.col("prev_minute").isNotNull() & (F.col("minute") > F.col("prev_minute") + F.expr("INTERVAL 1 MINUTE")))
    start = F.col("prev_minute") + F.expr("INTERVAL 1 MINUTE")
    end = F.col("minute") - F.expr("INTERVAL 1 MINUTE")
    return gap.select(
        of,
        start.alias("gap_start"),
        end.alias("gap_end"),
        ((F.unix_seconds("minute") - F.unix_seconds("prev_minute")) / 60 - 1).cast("bigint").alias("missing_minutes"),
    )


def capture_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of minutes each feed missed between collection runs."""
    minutes = replies(spark, base_dir).select("feed", F.date_trunc("minute", "run_started_at").alias("minute"))
    return minute_gaps(minutes.distinct(), "feed")


def fetch_latency_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 fetch latency per feed and day (exact count and max)."""
    df = (
        replies(spark, base_dir)
        .select("reply_id", "feed", "run_started_at", "fetch_duration_s")
        .dropDuplicates(["reply_id"])
        .where(F.col("fetch_duration_s").isNotNull())
    )
    q = F.percentile_approx("fetch_duration_s", [0.5, 0.9, 0.99], accuracy)
    g = df.groupBy("feed", F.to_date("run_started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("replies"), q.alias("q"), F.max("fetch_duration_s").alias("max_s")
    )
    return g.select(
        "feed", "day", "replies",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"), "max_s",
    )


# -- trade collection runs -----------------------------------------------------


def trade_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized trade units with identical landed copies collapsed."""
    n = normalize_feed(replies(spark, base_dir), "trades")
    return n.dropDuplicates(["reply_id", "pos"])


def scope_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, endpoint currency and status for every expected trade scope of every run."""
    u = trade_units(spark, base_dir)
    per_reply = u.groupBy("reply_id", "run_started_at", "requested_currency", "kind", "request_seq").agg(
        F.count_if(F.col("outcome") == "accepted").alias("rows"),
        F.max("fail_reason").alias("fail_reason"),
        F.max(F.col("fail_stage").isNotNull()).alias("failed"),
    )
    chosen = per_reply.groupBy("run_started_at", "requested_currency", "kind").agg(
        F.max_by(F.struct("rows", "fail_reason", "failed"), F.struct("request_seq", "reply_id")).alias("r")
    )
    scopes = F.array(*[F.struct(F.lit(c).alias("c"), F.lit(k).alias("k")) for c in S.SCOPES for k in ("option", "future")])
    runs = u.select("run_started_at").distinct().select("run_started_at", F.explode(scopes).alias("s"))
    runs = runs.select("run_started_at", F.col("s.c").alias("requested_currency"), F.col("s.k").alias("kind"))
    j = runs.join(chosen, ["run_started_at", "requested_currency", "kind"], "left")
    error = F.col("r").isNull() | F.col("r.failed")
    return j.select(
        "run_started_at",
        F.concat_ws(":", "requested_currency", "kind").alias("scope"),
        S.endpoint_currency(F.col("requested_currency")).alias("endpoint_currency"),
        F.when(error, F.lit(0)).otherwise(F.col("r.rows")).cast("bigint").alias("rows"),
        F.when(error, F.lit("error")).otherwise(F.lit("ok")).alias("status"),
        F.when(error, F.coalesce(F.col("r.fail_reason"), F.lit("no reply"))).alias("message"),
    )


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trade run: replies, rows written, errors, partitions touched, status."""
    u = trade_units(spark, base_dir)
    acc = F.col("outcome") == "accepted"
    part = F.when(
        acc,
        F.concat_ws(
            "|", "instrument_type", "currency", F.date_format(F.date_trunc("hour", "snapshot_time"), "yyyyMMddHH")
        ),
    )
    g = u.groupBy("run_started_at").agg(
        F.count_distinct("reply_id").alias("replies"),
        F.count_if(acc).alias("rows_written"),
        (F.count_distinct(F.when(F.col("outcome") == "failed", F.col("reply_id"))) + F.count_if(F.col("outcome") == "rejected")).alias("errors"),
        F.count_distinct(part).alias("partitions"),
    )
    return g.withColumn("status", F.when(F.col("errors") == 0, F.lit("complete")).otherwise(F.lit("partial")))


# -- prices ----------------------------------------------------------------------


def index_minutes(spark: SparkSession, base_dir: str, by: str = "request_seq") -> DataFrame:
    """Accepted index prices, one per (index_name, minute).

    ``by='request_seq'`` keeps the greatest request sequence, ``'capture'``
    the latest capture (run start, then request sequence).
    """
    n = normalize_feed(replies(spark, base_dir), "index_price").where(F.col("outcome") == "accepted")
    rank = F.struct("request_seq", "run_started_at") if by == "request_seq" else F.struct("run_started_at", "request_seq")
    return n.groupBy("index_name", F.col("snapshot_time").alias("minute")).agg(F.max_by("price", rank).alias("price"))


def index_price_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly OHLC of each index from its per-minute captures."""
    m = index_minutes(spark, base_dir)
    return m.groupBy("index_name", F.date_trunc("hour", "minute").alias("hour")).agg(
        F.min_by("price", "minute").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "minute").alias("close"),
        F.count(F.lit(1)).alias("minutes"),
    )


def futures_basis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Basis of each dated future to its index, annualized, per collection minute."""
    fut = normalize_feed(replies(spark, base_dir), "futures_summary").where(F.col("outcome") == "accepted")
    fut = latest_by_key(fut, ["instrument_name", "snapshot_time"], capture_order("pos"))
    expiry_text = F.try_element_at(F.split("instrument_name", "-"), F.lit(2))
    expiry = S.expiry_from_text(expiry_text)
    fut = fut.where(~F.col("instrument_name").endswith("-PERPETUAL")).select(
        "instrument_name",
        F.col("snapshot_time").alias("minute"),
        "mark_price",
        S.currency_index(S.currency_of(F.col("instrument_name"))).alias("index_name"),
        (expiry.cast("timestamp") + F.expr("INTERVAL 8 HOURS")).alias("expiry_ts"),
    ).where(F.col("expiry_ts").isNotNull())
    idx = index_minutes(spark, base_dir, by="capture").withColumnRenamed("price", "index_price")
    j = fut.join(idx, ["index_name", "minute"])
    basis = F.col("mark_price") / F.col("index_price") - 1
    days = seconds_between(F.col("expiry_ts"), F.col("minute")) / 86400
    return j.select(
        "instrument_name",
        "minute",
        "mark_price",
        "index_price",
        basis.alias("basis"),
        days.alias("days_to_expiry"),
        F.when((days > 0) & F.col("mark_price").isNotNull(), basis * 365 / days).alias("annualized"),
    )


# -- option tickers ------------------------------------------------------------


def accepted_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    n = normalize_feed(replies(spark, base_dir), "option_ticker")
    return n.where(F.col("outcome") == "accepted")


def latest_option_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state: the latest accepted ticker of every option contract."""
    t = accepted_tickers(spark, base_dir)
    cols = ["snapshot_time", "mark_price", "mark_iv", "best_bid_price", "best_ask_price", "delta", "open_interest"]
    g = t.groupBy("instrument_name").agg(
        F.max_by(F.struct(*cols), F.struct("run_started_at", "request_seq")).alias("w"),
        F.count_distinct("reply_id").alias("captures"),
    )
    return g.select("instrument_name", *[F.col(f"w.{c}").alias(c) for c in cols], "captures")


def delta_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open-interest-weighted delta and call/put open interest per currency and minute."""
    t = accepted_tickers(spark, base_dir)
    t = latest_by_key(t, ["instrument_name", "snapshot_time"], capture_order())
    greeks = F.col("delta").isNotNull() & F.col("open_interest").isNotNull()
    z = lambda c: F.coalesce(c, F.lit(0.0))
    g = t.groupBy("currency", F.col("snapshot_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("tickers"),
        F.count_if(greeks).alias("with_greeks"),
        z(F.sum(F.when(greeks, F.col("delta") * F.col("open_interest")))).alias("delta_oi"),
        z(F.sum(F.when(F.col("instrument_name").endswith("-C"), F.col("open_interest")))).alias("call_oi"),
        z(F.sum(F.when(F.col("instrument_name").endswith("-P"), F.col("open_interest")))).alias("put_oi"),
    )
    return g


# -- candles -------------------------------------------------------------------


def candle_overlap_windows(spark: SparkSession, base_dir: str, lookback_s: int = 600) -> DataFrame:
    """Each accepted candle matched to every candle run whose lookback window covers it."""
    df = replies(spark, base_dir).where(F.col("feed") == "vol_candles")
    runs = df.select("run_started_at", F.col("requested_currency").alias("currency"), "resolution").distinct()
    runs = runs.withColumn("minute", F.date_trunc("minute", "run_started_at"))
    n = NORMALIZERS["vol_candles"](unwrap(spread(df))).where(F.col("outcome") == "accepted")
    candles = n.select("currency", "timestamp", "resolution").distinct()
    ts = F.col("timestamp")
    hi = F.date_trunc("minute", ts + F.make_dt_interval(secs=F.lit(lookback_s))) + F.expr("INTERVAL 1 MINUTE")
    cand = candles.withColumn("minute", F.explode(F.sequence(F.date_trunc("minute", ts), hi, F.expr("INTERVAL 1 MINUTE"))))
    j = cand.join(runs, ["currency", "resolution", "minute"])
    lo = F.col("minute") - F.make_dt_interval(secs=F.lit(lookback_s))
    return j.where((ts >= lo) & (ts <= F.col("minute"))).select(
        "run_started_at", "currency", F.col("resolution").cast("bigint").alias("resolution"), "timestamp"
    )
