"""What was known of each currency's market at the end of every minute."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import symbols as S
from marketlake.operators.known import known_by_minute
from marketlake.plans.books import first_level
from marketlake.plans.ingest import normalize_feed
from marketlake.session import configure
from marketlake.sources.tables import read_table

CAPTURE = ["run_started_at", "request_seq", "pos"]
#: Minutes after which a price, book or candle is too old to stand for the market.
REACH = 10
#: Resolution of the candles used, in seconds.
RESOLUTION = 60

PERPETUAL = {"BTC": "BTC-PERPETUAL", "ETH": "ETH-PERPETUAL", "SOL": "SOL_USDC-PERPETUAL"}


def _currency(name: Column, names: dict[str, str]) -> Column:
    """Currency that ``names`` has this name for, else null."""
    return F.coalesce(*[F.when(name == n, F.lit(currency)) for currency, n in names.items()])


def _signed_flow(trades: DataFrame) -> DataFrame:
    """Buy minus sell amount of each perpetual in the minute before, from captures landed by the minute's end."""
    minute = F.date_trunc("minute", "exchange_timestamp") + F.expr("INTERVAL 1 MINUTE")
    counted = trades.withColumn("currency", _currency(F.col("instrument_name"), PERPETUAL)).withColumn("minute", minute)
    counted = counted.where(F.col("currency").isNotNull() & (F.col("landed_at") < F.col("minute") + F.expr("INTERVAL 1 MINUTE")))
    once = counted.groupBy("currency", "minute", "trade_id").agg(F.max_by("signed_amount", F.struct(*CAPTURE)).alias("signed_amount"))
    return once.groupBy("currency", "minute").agg(F.sum("signed_amount").alias("net_amount"))


def state_by_minute(replies: DataFrame, reach: int = REACH) -> DataFrame:
    """One row per currency and minute in which a collection run started, from replies landed by its end.

    ``index_price``, ``perp_mid`` and ``funding_8h`` (of the newest uncrossed
    book of the perpetual) and ``vol_close`` are the newest of the last ``reach``
    minutes, else null.  ``net_amount`` is the perpetual's signed trade amount of
    the minute before, 0 without trades.  Replies that land later never change a
    row, so a model tested on these rows sees nothing it could not have seen.
    """

    def accepted(feed: str) -> DataFrame:
        return normalize_feed(replies, feed).where(F.col("outcome") == "accepted")

    def known(facts: DataFrame, at: str, values: list[str]) -> DataFrame:
        return known_by_minute(facts.where("currency is not null"), ["currency"], at, "landed_at", CAPTURE, values, reach)

    prices = accepted("index_price").withColumns({"currency": _currency(F.col("index_name"), S.CURRENCY_INDEX), "index_price": F.col("price")})
    books = (
        accepted("perp_book")
        .select("landed_at", *CAPTURE, "event_time", "funding_8h", _currency(F.col("symbol"), PERPETUAL).alias("currency"),
                first_level("bids", "price").alias("bid"), first_level("asks", "price").alias("ask"))
        .where("0 < bid and bid < ask")
        .withColumn("perp_mid", (F.col("bid") + F.col("ask")) / 2)
    )
    candles = accepted("vol_candles").where(F.col("resolution") == RESOLUTION).withColumn("vol_close", F.col("close"))
    minutes = replies.select(F.date_trunc("minute", "run_started_at").alias("minute")).distinct()
    rows = minutes.select(F.explode(F.array(*[F.lit(c) for c in PERPETUAL])).alias("currency"), "minute")
    facts = [
        known(prices, "snapshot_time", ["index_price"]),
        known(books, "event_time", ["perp_mid", "funding_8h"]),
        known(candles.where(F.col("currency").isin(*PERPETUAL)), "timestamp", ["vol_close"]),
        _signed_flow(accepted("trades")),
    ]
    joined = reduce(lambda left, right: left.join(right, ["currency", "minute"], "left"), facts, rows)
    return joined.withColumn("net_amount", F.coalesce("net_amount", F.lit(0.0)))


def market_state_1m(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price, book, volatility and order flow per currency and minute as known at its end."""
    configure(spark)
    return state_by_minute(read_table(spark, base_dir, "responses"))
