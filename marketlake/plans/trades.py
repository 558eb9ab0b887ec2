"""Jobs over the stored trade tape: de-duplication, bars, volatility, quality.

The tape holds one row per trade per capture, so most jobs first reduce it
to one row per (instrument_name, trade_id).  That reduction is a hash
aggregate with ``max_by`` over a ranking struct: partial aggregation drops
repeats map-side, and the key includes the trade id, so the hot perpetual
never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions import symbols as S
from marketlake.operators.dedupe import latest_by_key
from marketlake.plans.maintenance import TRADE_HOURS
from marketlake.session import configure
from marketlake.sources import lake
from marketlake.sources.tables import SCHEMAS, read_table

TRADE_KEY = ["instrument_name", "trade_id"]


def tape(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "trade_tape")


def latest_trades(df: DataFrame, columns: Sequence[str], rank: Sequence[str] = ("ingested_at", "snapshot_time", "run_id")) -> DataFrame:
    """One row per trade: the copy with the greatest ``rank`` tuple wins."""
    keep = [c for c in columns if c not in TRADE_KEY]
    ranking = F.struct(*[F.col(c) for c in rank])
    row = F.max_by(F.struct(*[F.col(c) for c in keep]), ranking)
    return df.groupBy(*TRADE_KEY).agg(row.alias("_w")).select(*TRADE_KEY, "_w.*")


def in_scope(df: DataFrame) -> DataFrame:
    """Rows whose instrument name carries their capture currency's prefix."""
    return df.where(S.in_scope(F.col("instrument_name"), F.col("requested_currency")))


def dedupe_trades_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each trade exactly once across all captures and hours.

    The latest arrival wins (ingested_at, then snapshot_time, then run_id);
    ``copies`` counts every stored copy and ``first_seen`` the earliest capture.
    """
    df = in_scope(tape(spark, base_dir))
    cols = ["requested_currency", "exchange_timestamp", "price", "amount", "direction", "mark_price", "ingested_at"]
    # Copies tied on arrival are ordered by their values too, so the winner is deterministic.
    ranking = F.struct("ingested_at", "snapshot_time", "run_id", "exchange_timestamp", "price", "amount", "direction", "mark_price")
    return df.groupBy(*TRADE_KEY).agg(
        F.max_by(F.struct(*cols), ranking).alias("_w"),
        F.min("snapshot_time").alias("first_seen"),
        F.count(F.lit(1)).alias("copies"),
    ).select(*TRADE_KEY, *[F.col(f"_w.{c}").alias(c) for c in cols], "first_seen", "copies")


def trade_bars_1m(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute OHLCV bars per instrument from the de-duplicated tape."""
    df = latest_trades(
        tape(spark, base_dir), ["exchange_timestamp", "price", "amount", "direction"]
    ).where(F.col("price").isNotNull() & F.col("amount").isNotNull())
    return minute_bars(df, with_buy_volume=True)


def minute_bars(df: DataFrame, with_buy_volume: bool = False) -> DataFrame:
    """OHLCV per (instrument_name, UTC minute of exchange_timestamp)."""
    order = F.struct("exchange_timestamp", "trade_id")
    aggs = [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("amount").alias("volume"),
    ]
    if with_buy_volume:
        side = F.lower(S.strip_ws(F.col("direction")))
        aggs.append(F.sum(F.when(side == "buy", F.col("amount"))).alias("buy_volume"))
    aggs += [F.count(F.lit(1)).alias("trades"), F.sum(F.col("price") * F.col("amount")).alias("_pa")]
    bars = df.groupBy("instrument_name", F.date_trunc("minute", "exchange_timestamp").alias("minute")).agg(*aggs)
    vwap = F.when(F.col("volume") != 0, F.col("_pa") / F.col("volume"))
    return bars.withColumn("vwap", vwap).drop("_pa")


def realized_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily realized volatility of futures and perpetuals from minute closes."""
    trades = latest_trades(
        tape(spark, base_dir).where(F.col("kind") == "future"),
        ["exchange_timestamp", "price"],
        rank=("ingested_at", "snapshot_time", "run_id"),
    ).where(F.col("price") > 0)
    closes = trades.groupBy(
        "instrument_name", F.date_trunc("minute", "exchange_timestamp").alias("minute")
    ).agg(F.max_by("price", F.struct("exchange_timestamp", "trade_id")).alias("close"))
    closes = closes.withColumn("day", F.to_date("minute"))
    # A window per instrument-day holds at most 1,440 minute closes.
    w = Window.partitionBy("instrument_name", "day").orderBy("minute")
    ret = F.ln(F.col("close") / F.lag("close").over(w))
    with_ret = closes.withColumn("r", ret)
    return with_ret.groupBy("instrument_name", "day").agg(
        F.count("r").alias("n_returns"),
        F.when(F.count("r") > 0, F.sqrt(F.sum(F.col("r") * F.col("r")))).alias("realized_vol"),
        F.min_by("close", "minute").alias("first_close"),
        F.max_by("close", "minute").alias("last_close"),
    )


def liquidation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Liquidation and block trades per capture currency, kind and day."""
    df = latest_trades(
        in_scope(tape(spark, base_dir)),
        ["requested_currency", "kind", "exchange_timestamp", "price", "amount", "liquidation", "block_trade_id"],
        rank=("ingested_at", "snapshot_time", "run_id"),
    )
    liq = F.col("liquidation").isNotNull()
    return df.groupBy("requested_currency", "kind", F.to_date("exchange_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(liq).alias("liquidations"),
        F.sum(F.when(liq, F.col("amount"))).alias("liquidation_amount"),
        F.count_if(F.col("block_trade_id").isNotNull()).alias("block_trades"),
        F.sum(F.col("price") * F.col("amount")).alias("notional"),
    )


def duplicate_capture_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per capture hour: rows, distinct trades, repeats, cross-hour repeats, backfill rows."""
    df = tape(spark, base_dir).withColumn("hour", F.date_trunc("hour", "snapshot_time"))
    per = df.groupBy("hour", *TRADE_KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("source") == "backfill").alias("backfill")
    )
    first = Window.partitionBy(*TRADE_KEY)
    per = per.withColumn("cross", F.col("hour") > F.min("hour").over(first))
    out = per.groupBy("hour").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("trades"),
        F.count_if("cross").alias("cross_hour"),
        F.sum("backfill").alias("backfill_rows"),
    )
    return out.select(
        "hour", "rows", "trades", (F.col("rows") - F.col("trades")).alias("repeats"), "cross_hour", "backfill_rows"
    )


def trade_sequence_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing trade sequence numbers per instrument.

    Written without an ordered window: for sorted distinct values,
    ``missing = max - min + 1 - count`` and the number of gaps is the number
    of runs of consecutive values minus one, where a run starts at every
    value whose predecessor is absent (an equi-join on ``seq - 1``).  Every
    shuffle is keyed by (instrument, seq), so a busy instrument is spread
    over all tasks.
    """
    df = tape(spark, base_dir).where(F.col("trade_sequence").isNotNull())
    seqs = df.groupBy("instrument_name", F.col("trade_sequence").alias("seq")).agg(
        F.count_distinct("trade_id").alias("ids")
    )
    prev = seqs.select("instrument_name", (F.col("seq") + 1).alias("seq"), F.lit(True).alias("has_prev"))
    marked = seqs.join(prev, ["instrument_name", "seq"], "left")
    out = marked.groupBy("instrument_name").agg(
        F.count(F.lit(1)).alias("trades"),
        F.min("seq").alias("min_seq"),
        F.max("seq").alias("max_seq"),
        (F.count_if(F.col("has_prev").isNull()) - 1).alias("gaps"),
        F.count_if(F.col("ids") > 1).alias("conflicts"),
    )
    missing = F.col("max_seq") - F.col("min_seq") + 1 - F.col("trades")
    return out.select("instrument_name", "trades", "min_seq", "max_seq", "gaps", missing.alias("missing"), "conflicts")


def mark_trade_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far trade prices stray from the mark, per instrument and day."""
    df = latest_trades(tape(spark, base_dir), ["exchange_timestamp", "price", "mark_price"])
    df = df.where(F.col("price").isNotNull() & (F.col("mark_price") > 0))
    dev = F.abs((F.col("price") / F.col("mark_price") - 1) * 10000)
    return df.withColumn("d", dev).groupBy("instrument_name", F.to_date("exchange_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.avg("d").alias("avg_abs_bps"),
        F.max("d").alias("max_abs_bps"),
        F.count_if(F.col("d") > 50).alias("outliers"),
    )


#: Entries of a theta sketch, as a power of two: exact up to there, about 0.6 % off beyond.
SKETCH_SIZE = 15


def approx_distinct_trades(spark: SparkSession, base_dir: str, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Distinct trades and instruments per capture scope and day, by theta sketches.

    A sketch holds every value until it is full, so small counts are exact,
    and sketches of different tasks merge: one pass, no group in one task.
    """
    df = tape(spark, base_dir).withColumn("day", F.to_date("snapshot_time"))
    named = F.col("instrument_name").isNotNull() & F.col("trade_id").isNotNull()
    key = F.when(named, F.concat_ws("\u0000", "instrument_name", "trade_id"))
    distinct = lambda value: F.theta_sketch_estimate(F.theta_sketch_agg(value, sketch_size)).cast("bigint")
    return df.groupBy("requested_currency", "kind", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(distinct(key), F.lit(0)).alias("est_trades"),
        F.coalesce(distinct(F.col("instrument_name")), F.lit(0)).alias("est_instruments"),
    )


def instrument_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instruments seen in the tape with currency and type derived from the name."""
    df = tape(spark, base_dir)
    out = df.groupBy("instrument_name", "kind").agg(
        F.count_distinct("trade_id").alias("trades"),
        F.min("exchange_timestamp").alias("first_trade"),
        F.max("exchange_timestamp").alias("last_trade"),
    )
    return out.select(
        "instrument_name",
        "kind",
        S.currency_of(F.col("instrument_name")).alias("currency"),
        S.instrument_type(F.col("instrument_name"), F.col("kind")).alias("instrument_type"),
        "trades",
        "first_trade",
        "last_trade",
    )


def cap_trade_pages(spark: SparkSession, base_dir: str, count: int = 1000, ascending: bool = True) -> DataFrame:
    """First page of trades each capture scope would return, with full-page flags.

    ``row_number() <= count`` is planned as a window group limit, so at
    most ``count`` rows per scope and task cross the shuffle.
    """
    df = tape(spark, base_dir)
    group = ["run_id", "requested_currency", "kind"]
    # Latest copy per scope and trade; copies tied on ingest time are settled
    # by the greatest remaining values, so positions never depend on the run.
    tie = ["snapshot_time", "exchange_timestamp", "price", "amount", "direction"]
    one = latest_by_key(df, [*group, *TRADE_KEY], [F.col("ingested_at").desc(), *[F.col(c).desc_nulls_last() for c in tie]])
    direction = (lambda c: F.col(c).asc()) if ascending else (lambda c: F.col(c).desc())
    w = Window.partitionBy(*group).orderBy(direction("exchange_timestamp"), direction("trade_id"))
    page = one.withColumn("position", F.row_number().over(w)).where(F.col("position") <= count)
    full = F.max("position").over(Window.partitionBy(*group)) >= count
    return page.select(
        *group,
        F.col("position").cast("bigint").alias("position"),
        "instrument_name",
        "trade_id",
        "exchange_timestamp",
        full.alias("full_page"),
    )


def trade_overlap_windows(spark: SparkSession, base_dir: str, lookback_s: int = 90) -> DataFrame:
    """Each stored trade matched to every trade run whose lookback window holds it.

    A range join, binned: each trade is expanded to the few run minutes that
    could see it, equi-joined to runs on (currency, kind, minute) and then
    filtered exactly (run minute - lookback <= time <= run start).
    """
    configure(spark)
    runs = (
        read_table(spark, base_dir, "responses")
        .where(F.col("feed") == "trades")
        .select("run_started_at", "requested_currency", "kind")
        .distinct()
        .withColumn("minute", F.date_trunc("minute", "run_started_at"))
    )
    trades = tape(spark, base_dir).select(
        "instrument_name", "trade_id", "exchange_timestamp", "requested_currency", "kind"
    ).distinct()
    ts = F.col("exchange_timestamp")
    lo = F.date_trunc("minute", ts - F.expr("INTERVAL 1 MINUTE"))
    hi = F.date_trunc("minute", ts + F.make_dt_interval(secs=F.lit(lookback_s)))
    cand = trades.withColumn("minute", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MINUTE"))))
    window_start = F.col("minute") - F.make_dt_interval(secs=F.lit(lookback_s))
    joined = cand.join(runs, ["requested_currency", "kind", "minute"])
    return joined.where((ts >= window_start) & (ts <= F.col("run_started_at"))).select(
        "run_started_at",
        "requested_currency",
        "kind",
        "instrument_name",
        "trade_id",
        "exchange_timestamp",
        window_start.alias("window_start"),
    )


def index_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted index prices, one per (index_name, minute), greatest request_seq winning."""
    from marketlake.functions import values as V

    configure(spark)
    replies = read_table(spark, base_dir, "responses").where(
        (F.col("feed") == "index_price") & F.col("error").isNull()
    )
    price = V.field(V.field(V.parse(F.col("body")), "$.result"), "$.index_price")
    rows = replies.select(
        F.lower(S.strip_ws(F.col("requested_symbol"))).alias("index_name"),
        F.date_trunc("minute", "run_started_at").alias("minute"),
        "run_started_at",
        "request_seq",
        F.when(V.is_number(price), F.try_variant_get(price, "$", "double")).alias("price"),
    ).where(F.col("price").isNotNull())
    return rows.groupBy("index_name", "minute").agg(
        F.max_by("price", F.struct("request_seq", "run_started_at")).alias("price")
    )


def trades_with_index_asof(spark: SparkSession, base_dir: str, tolerance_minutes: int = 10) -> DataFrame:
    """Each stored trade with the latest index price captured at or before it.

    An as-of join without a range join: the small per-minute index series is
    forward-filled over the tolerance (each index minute offered to the next
    ``tolerance`` trade minutes, latest kept), after which every trade makes a
    single equi-join on (index, trade minute).
    """
    idx = index_minutes(spark, base_dir)
    offsets = F.sequence(F.lit(0), F.lit(tolerance_minutes - 1))
    filled = (
        idx.withColumn("k", F.explode(offsets))
        .withColumn("trade_minute", F.col("minute") + F.make_dt_interval(mins=F.col("k")))
        .groupBy("index_name", "trade_minute")
        .agg(F.max_by(F.struct("minute", "price"), "minute").alias("m"))
        .select("index_name", "trade_minute", F.col("m.minute").alias("asof_minute"), F.col("m.price").alias("asof_price"))
    )
    trades = latest_trades(
        tape(spark, base_dir),
        ["requested_currency", "exchange_timestamp", "price"],
        rank=("ingested_at", "snapshot_time", "exchange_timestamp", "price", "requested_currency"),
    )
    trades = trades.withColumn("index_name", S.currency_index(F.col("requested_currency"))).withColumn(
        "trade_minute", F.date_trunc("minute", "exchange_timestamp")
    )
    joined = trades.join(filled, ["index_name", "trade_minute"], "left")
    basis = (F.col("price") / F.col("asof_price") - 1) * 10000
    return joined.select(
        "instrument_name", "trade_id", "exchange_timestamp", "price", "asof_minute", "asof_price", basis.alias("basis_bps")
    )


def scan_trade_lake(
    spark: SparkSession,
    root: str,
    start=None,
    end=None,
    currencies: Sequence[str] | None = None,
    scope: str = "global",
) -> DataFrame:
    """Trades of the hourly lake at ``root`` with snapshot_time in ``[start, end)``.

    Only the range's hour folders are listed and read.  Range and currencies are
    applied before de-duplication: ``scope='hour'`` keeps one row per trade and
    capture hour, ``'global'`` one row per trade, the latest ingested.
    """
    df = lake.scan_lake(spark, root, TRADE_HOURS, SCHEMAS["trade_tape"], start, end)
    if currencies:
        df = df.where(F.col("requested_currency").isin(*currencies))
    key = [*TRADE_KEY] + ([F.date_trunc("hour", "snapshot_time").alias("_hour")] if scope == "hour" else [])
    cols = ["requested_currency", "exchange_timestamp", "snapshot_time", "ingested_at", "price", "amount", "direction", "mark_price"]
    # Latest arrival wins; the remaining columns only settle copies that tie
    # on both times but differ, so the same input always gives the same row.
    ranking = F.struct("ingested_at", "snapshot_time", *[c for c in cols if c not in ("ingested_at", "snapshot_time")])
    out = df.groupBy(*key).agg(F.max_by(F.struct(*cols), ranking).alias("_w"))
    return out.select(*TRADE_KEY, *[F.col(f"_w.{c}").alias(c) for c in cols])
