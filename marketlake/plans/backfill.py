"""Which trades to request again after an outage or a page that was cut off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import values as V
from marketlake.operators.intervals import uncovered
from marketlake.session import configure
from marketlake.sources.responses import scan_responses, spread, trades_list
from marketlake.sources.tables import read_table

SCOPE = ["requested_currency", "kind"]
#: Seconds before its minute that a trade request asks for, and trades that one page holds at most.
LOOKBACK_S, PAGE = 90, 1000


def request_windows(replies: DataFrame, lookback_s: int = LOOKBACK_S, page: int = PAGE) -> DataFrame:
    """Time each trade request asked for and how far its reply covers it.

    Returns the scope, ``start_time``, ``end_time`` and ``covered_until``: the
    end for a readable reply, the last trade's time for a full page, null if the
    request failed or nothing is sure.
    """
    listed = scan_responses(replies).withColumn("trades", F.when(F.col("status") == "ok", trades_list(F.col("result"))))
    start = F.date_trunc("minute", "run_started_at") - F.expr(f"INTERVAL {lookback_s} SECOND")
    placed = listed.select(*SCOPE, "trades", start.alias("start_time"), F.col("run_started_at").alias("end_time"))
    times = F.transform("trades", lambda trade: V.as_epoch_ms(V.field(trade, "$.timestamp")))
    last = F.array_max(F.filter(times, lambda t: t.between(F.col("start_time"), F.col("end_time"))))
    until = F.when(F.size("trades") >= page, last).when(F.col("trades").isNotNull(), F.col("end_time"))
    return placed.select(*SCOPE, "start_time", "end_time", until.alias("covered_until"))


def backfill_plan(replies: DataFrame, lookback_s: int = LOOKBACK_S, page: int = PAGE) -> DataFrame:
    """Longest stretches between the first and the last trade request of a scope that no reply covers.

    ``start_timestamp_ms`` is what the exchange takes as the start of a request.
    """
    windows = request_windows(replies, lookback_s, page)
    spans = windows.groupBy(*SCOPE).agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"))
    covered = windows.where("covered_until is not null").select(*SCOPE, "start_time", F.col("covered_until").alias("end_time"))
    gaps = uncovered(spans, covered, SCOPE, "start_time", "end_time")
    return gaps.withColumn("start_timestamp_ms", F.unix_millis("start_time"))


def trade_backfill_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of time per request scope whose trades were never fetched."""
    configure(spark)
    replies = read_table(spark, base_dir, "responses").where("feed = 'trades' and requested_currency is not null and kind is not null")
    return backfill_plan(spread(replies))
