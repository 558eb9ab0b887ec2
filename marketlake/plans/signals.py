"""Research inputs: order flow, futures curves, execution costs, volatility spreads and tape revisions.

Stored snapshots and trades repeat, so each job first computes the few numbers
it needs from a row and only then keeps the latest copy: order books and other
wide columns don't cross a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions import symbols as S
from marketlake.operators.dedupe import latest_by_key
from marketlake.plans.books import BOOK_KEY, first_level
from marketlake.plans.ingest import normalize_feed
from marketlake.plans.reports import index_minutes, minute_gaps, replies, seconds_between
from marketlake.plans.trades import TRADE_KEY, latest_trades, tape, trade_bars_1m
from marketlake.session import configure
from marketlake.sources.tables import read_table


def latest_stored(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """The copy stored last of each key."""
    return latest_by_key(df, key, [F.col("ingested_at").desc_nulls_last(), F.col("run_id").desc_nulls_last()])


def trade_flow_imbalance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buy minus sell amount and notional per instrument and minute, each trade once."""
    values = ["exchange_timestamp", "price", "amount", "direction"]
    trades = latest_trades(tape(spark, base_dir), values, rank=["ingested_at", "snapshot_time", "run_id", *values])
    side = F.lower(S.strip_ws(F.col("direction")))
    total = lambda which, value: F.coalesce(F.sum(F.when(side == which, value)), F.lit(0.0))
    notional = F.col("price") * F.col("amount")
    flow = trades.groupBy("instrument_name", F.date_trunc("minute", "exchange_timestamp").alias("minute")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(~F.coalesce(side.isin("buy", "sell"), F.lit(False))).alias("unsigned"),
        total("buy", F.col("amount")).alias("buy_amount"),
        total("sell", F.col("amount")).alias("sell_amount"),
        (total("buy", notional) - total("sell", notional)).alias("net_notional"),
    )
    net, both = F.col("buy_amount") - F.col("sell_amount"), F.col("buy_amount") + F.col("sell_amount")
    return flow.select(
        "instrument_name", "minute", "trades", "unsigned", "buy_amount", "sell_amount",
        net.alias("net_amount"), "net_notional", F.when(both != 0, net / both).alias("imbalance"),
    )


def futures_term_structure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated futures of each currency and capture in order of expiry, with annualized basis."""
    configure(spark)
    futures = read_table(spark, base_dir, "futures_quotes").select(
        "instrument_name", "currency", "snapshot_time", "mark_price", "ingested_at", "run_id"
    )
    expiry = S.expiry_from_text(F.regexp_extract("instrument_name", "^[^-]*-(.*)$", 1))
    futures = (
        latest_stored(futures, ["instrument_name", "snapshot_time"])
        .withColumn("expiry", expiry.cast("timestamp") + F.expr("INTERVAL 8 HOURS"))
        .withColumn("days_to_expiry", seconds_between(F.col("expiry"), F.col("snapshot_time")) / 86400)
        .withColumn("index_name", S.currency_index(F.col("currency")))
        .where("mark_price IS NOT NULL AND days_to_expiry > 0")
    )
    prices = latest_stored(read_table(spark, base_dir, "index_prices"), ["index_name", "event_time"])
    prices = prices.where("price > 0").select("index_name", F.col("event_time").alias("snapshot_time"), "price")
    # a capture lists a few dozen futures of a currency at most
    curve = Window.partitionBy("currency", "snapshot_time").orderBy("expiry", "instrument_name")
    return (
        futures.join(prices, ["index_name", "snapshot_time"])
        .withColumn("annualized", (F.col("mark_price") / F.col("price") - 1) * 365 / F.col("days_to_expiry"))
        .withColumn("position", F.row_number().over(curve).cast("bigint"))
        .withColumn("step", F.col("annualized") - F.lag("annualized").over(curve))
        .select(
            "currency", "snapshot_time", "position", "instrument_name", "days_to_expiry", "annualized",
            "step", (F.col("step") < 0).alias("inverted"),
        )
    )


def option_book_spread_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Empty, crossed and valid option books per contract and hour, with their spreads."""
    configure(spark)
    tops = read_table(spark, base_dir, "option_books").select(
        "instrument_name", "depth", "exchange_timestamp", "ingested_at", "run_id",
        first_level("bids", "price").alias("bid"), first_level("asks", "price").alias("ask"),
    )
    tops = latest_stored(tops, ["instrument_name", "depth", "exchange_timestamp"])
    bid, ask = F.col("bid"), F.col("ask")
    spread_bps = F.when((bid < ask) & (ask + bid > 0), (ask - bid) / ((ask + bid) / 2) * 10000)
    hours = tops.groupBy("instrument_name", F.date_trunc("hour", "exchange_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_if(bid.isNull() | ask.isNull()).alias("empty"),
        F.count_if(bid >= ask).alias("crossed"),
        F.count_if(bid < ask).alias("valid"),
        F.avg(spread_bps).alias("avg_spread_bps"),
        F.max(spread_bps).alias("max_spread_bps"),
    )
    return hours


def fill(levels: str, size: float) -> Column:
    """Walk a book side in stored order: struct of the amount left open and the money exchanged."""
    start = F.struct(F.lit(float(size)).alias("open"), F.lit(0.0).alias("paid"))

    def take(state: Column, level: Column) -> Column:
        price, amount = level.getField("price"), level.getField("amount")
        taken = F.when(price.isNotNull() & (amount > 0), F.least(state.getField("open"), amount)).otherwise(F.lit(0.0))
        return F.struct(
            (state.getField("open") - taken).alias("open"),
            (state.getField("paid") + taken * F.coalesce(price, F.lit(0.0))).alias("paid"),
        )

    return F.aggregate(levels, start, take)


def execution_cost_curve(spark: SparkSession, base_dir: str, sizes: Sequence[float] = (10, 100, 1000)) -> DataFrame:
    """Cost against the mid price of market orders of given sizes, per perpetual and hour."""
    configure(spark)
    orders = [
        F.struct(F.lit(side).alias("side"), F.lit(float(size)).alias("size"), fill(levels, size).alias("fill"))
        for side, levels in (("buy", "asks"), ("sell", "bids"))
        for size in sizes
    ]
    bid, ask = first_level("bids", "price"), first_level("asks", "price")
    usable = (bid > 0) & (bid < ask)
    books = read_table(spark, base_dir, "perp_books").select(
        *BOOK_KEY, "ingested_at", "run_id", ((bid + ask) / 2).alias("mid"), F.when(usable, F.array(*orders)).alias("orders")
    )
    # explode leaves out books that can't be traded against, after the latest copy is known
    each = latest_stored(books, BOOK_KEY).select(
        S.canonical_symbol(F.col("symbol")).alias("symbol"),
        F.date_trunc("hour", "event_time").alias("hour"),
        "mid",
        F.explode("orders").alias("order"),
    )
    filled = F.col("order.fill.open") <= 0
    against_mid = F.col("order.fill.paid") / F.col("order.size") / F.col("mid") - 1
    cost = F.when(filled, F.when(F.col("order.side") == "buy", against_mid).otherwise(-against_mid) * 10000)
    return each.groupBy("symbol", "hour", F.col("order.side").alias("side"), F.col("order.size").alias("size")).agg(
        F.count(F.lit(1)).alias("books"),
        F.count_if(filled).alias("filled"),
        F.avg(cost).alias("avg_cost_bps"),
        F.max(cost).alias("max_cost_bps"),
    )


def minute_candles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted one-minute candles, the latest capture of each: currency, timestamp, close."""
    candles = normalize_feed(replies(spark, base_dir), "vol_candles")
    candles = candles.where((F.col("outcome") == "accepted") & (F.col("resolution") == 60) & F.col("currency").isNotNull())
    return candles.groupBy("currency", "timestamp").agg(
        F.max_by("close", F.struct("run_started_at", "request_seq", "pos")).alias("close")
    )


def candle_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of minutes without a candle, after all revisions, per volatility index."""
    minutes = minute_candles(spark, base_dir).select("currency", F.date_trunc("minute", "timestamp").alias("minute"))
    return minute_gaps(minutes.distinct(), "currency")


def iv_rv_spread(spark: SparkSession, base_dir: str, window_hours: int = 24) -> DataFrame:
    """Implied volatility of each index against what its price realized, hour by hour.

    Squared returns are summed by hour first; each hour then adds to the
    windows it lies in, so no window reads minutes again.
    """
    hour = F.date_trunc("hour", "timestamp")
    implied = minute_candles(spark, base_dir).groupBy("currency", hour.alias("hour")).agg(
        F.max_by("close", "timestamp").alias("implied_vol")
    )
    implied = implied.withColumn("index_name", S.currency_index(F.col("currency"))).where("index_name IS NOT NULL")
    prices = index_minutes(spark, base_dir, by="capture").where("price > 0").checkpoint()
    before = prices.select("index_name", (F.col("minute") + F.expr("INTERVAL 1 MINUTE")).alias("minute"), F.col("price").alias("previous"))
    change = F.ln(F.col("price") / F.col("previous"))
    hourly = prices.join(before, ["index_name", "minute"]).groupBy("index_name", F.date_trunc("hour", "minute").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(change * change).alias("squares")
    )
    ahead = F.explode(F.sequence(F.lit(0), F.lit(window_hours - 1))).alias("ahead")
    windows = hourly.select("*", ahead).groupBy(
        "index_name", (F.col("hour") + F.make_dt_interval(hours=F.col("ahead"))).alias("hour")
    ).agg(F.sum("n").alias("n"), F.sum("squares").alias("squares"))
    realized = 100 * F.sqrt(F.col("squares") / F.col("n") * 525600)
    return implied.join(windows, ["index_name", "hour"], "left").select(
        "currency", "hour", "implied_vol", F.coalesce("n", F.lit(0)).cast("bigint").alias("returns"),
        realized.alias("realized_vol"), (F.col("implied_vol") - realized).alias("spread"),
    )


#: What makes a stored trade another one, in alphabetical order.
REVISABLE = [
    "amount", "block_trade_id", "direction", "exchange_timestamp", "index_price", "iv", "liquidation",
    "mark_price", "price", "tick_direction", "trade_sequence",
]


def lake_changes_since(spark: SparkSession, base_dir: str, since=None) -> DataFrame:
    """Trades added or revised after ``since``, with their values then and now.

    ``since`` defaults to the middle of the tape's ingest times.  Both states
    of a trade come from one aggregation.
    """
    df = tape(spark, base_dir)
    if since is None:
        ends = df.agg(F.unix_micros(F.min("ingested_at")).alias("lo"), F.unix_micros(F.max("ingested_at")).alias("hi")).first()
        moment = F.timestamp_micros(F.lit(None if ends["lo"] is None else (ends["lo"] + ends["hi"]) // 2).cast("bigint"))
    else:
        moment = F.lit(since).cast("timestamp")
    old = F.col("ingested_at") <= moment
    row = F.struct(*REVISABLE)
    order = F.struct("ingested_at", "snapshot_time", "run_id", *REVISABLE)
    trades = df.groupBy(*TRADE_KEY).agg(
        F.max_by(row, order).alias("now"),
        F.max_by(row, F.when(old, order)).alias("before"),
        F.max("ingested_at").alias("latest"),
    )
    differs = [F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in REVISABLE]
    added = F.col("before").isNull()
    changed = F.when(added, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    return trades.where(F.col("latest") > moment).withColumn("changed_columns", changed).where(added | (F.size("changed_columns") > 0)).select(
        *TRADE_KEY,
        F.col("now.exchange_timestamp").alias("exchange_timestamp"),
        F.when(added, F.lit("added")).otherwise(F.lit("revised")).alias("change"),
        "changed_columns",
        F.col("before.price").alias("price_before"),
        F.col("now.price").alias("price_now"),
        F.col("before.mark_price").alias("mark_price_before"),
        F.col("now.mark_price").alias("mark_price_now"),
    )


def trade_shocks(spark: SparkSession, base_dir: str, volume_shock: float = 3.0, jump: float = 4.0) -> DataFrame:
    """Minutes whose volume or price change stands out against the half hour before.

    ``volume_ratio`` compares with the mean volume of the instrument's bars in
    those 30 minutes, ``jump_ratio`` with the root mean square of their returns;
    either needs ten of them.  Only earlier minutes count, so later trades never
    change a row.
    """
    configure(spark)
    by_time = Window.partitionBy("instrument_name").orderBy(F.unix_seconds("minute"))
    before, past = by_time.rangeBetween(-60, -60), by_time.rangeBetween(-1800, -60)
    last_close = F.max("close").over(before)
    moved = F.when((F.col("close") > 0) & (last_close > 0), F.log(F.col("close") / last_close))
    bars = trade_bars_1m(spark, base_dir).where("minute is not null").select("instrument_name", "minute", "close", "volume")
    bars = bars.withColumn("log_return", moved)
    usual, swing = F.avg("volume").over(past), F.sqrt(F.avg(F.col("log_return") * F.col("log_return")).over(past))
    rated = bars.select(
        "instrument_name", "minute", "volume", "log_return",
        F.when((F.count("*").over(past) >= 10) & (usual != 0), F.col("volume") / usual).alias("volume_ratio"),
        F.when((F.count("log_return").over(past) >= 10) & (swing != 0), F.abs("log_return") / swing).alias("jump_ratio"),
    )
    surged, jumped = (F.coalesce(F.col(c) >= least, F.lit(False)) for c, least in (("volume_ratio", volume_shock), ("jump_ratio", jump)))
    shock = F.when(surged & jumped, "both").when(surged, "volume").when(jumped, "jump")
    return rated.withColumn("shock", shock).where("shock is not null").select(
        "instrument_name", "minute", "shock", "volume", "volume_ratio", "log_return", "jump_ratio"
    )
