"""Universe panels: the contracts selected from a run's chains, with their replies.

Each run's universe is selected from that run's own option-chain replies
(normalized as the summary ingest does), then left-joined with the run's
per-contract ticker or book replies, so contracts without a reply stay in
the panel, flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import symbols as S
from marketlake.operators import universe as U
from marketlake.operators.dedupe import latest_by_key
from marketlake.plans.ingest import normalize_feed
from marketlake.session import configure
from marketlake.sources.tables import read_table

RUN = ["run_started_at", "currency"]


def run_universe(replies: DataFrame, cap: int = 60) -> DataFrame:
    """Universe per (run_started_at, requested currency) from option-chain replies."""
    n = normalize_feed(replies, "option_summary").where(F.col("outcome") == "accepted")
    n = latest_by_key(
        n, ["run_started_at", "currency", "instrument_name"],
        [F.col("request_seq").desc_nulls_last(), F.col("pos").desc_nulls_last()],
    )
    cands = U.liquidity(U.candidates(n, F.to_date("run_started_at")))
    return U.select_universe(cands, RUN, cap)


def _reply_key(df: DataFrame) -> DataFrame:
    return df.withColumn("instrument_name", F.upper(S.strip_ws(F.col("requested_symbol"))))


def universe_panel(spark: SparkSession, base_dir: str, cap: int = 60) -> DataFrame:
    """Each selected contract's ticker reply, fetch time and error for the same run."""
    configure(spark)
    replies = read_table(spark, base_dir, "responses")
    uni = run_universe(replies, cap)
    tick = _reply_key(replies.where(F.col("feed") == "option_ticker"))
    last = tick.groupBy("run_started_at", "instrument_name").agg(
        F.max_by(F.struct("fetch_duration_s", "error"), F.struct("request_seq", "reply_id")).alias("r")
    )
    j = uni.join(last, ["run_started_at", "instrument_name"], "left")
    return j.select(
        "run_started_at", "currency", "instrument_name", "rank",
        F.col("r").isNotNull().alias("has_reply"),
        F.col("r.fetch_duration_s").alias("fetch_duration_s"),
        F.col("r.error").alias("error"),
    )


def universe_book_panel(spark: SparkSession, base_dir: str, cap: int = 60) -> DataFrame:
    """Each selected contract's order-book reply and level counts for the same run."""
    configure(spark)
    replies = read_table(spark, base_dir, "responses")
    uni = run_universe(replies, cap)
    books = _reply_key(normalize_feed(replies, "option_book").drop("instrument_name"))
    ok = F.col("outcome") == "accepted"
    last = books.groupBy("run_started_at", "instrument_name").agg(
        F.max_by(
            F.struct(
                F.when(ok, F.col("bid_levels")).alias("bid_levels"),
                F.when(ok, F.col("ask_levels")).alias("ask_levels"),
                "fetch_duration_s",
                "error",
            ),
            F.struct("request_seq", "reply_id"),
        ).alias("r")
    )
    j = uni.join(last, ["run_started_at", "instrument_name"], "left")
    return j.select(
        "run_started_at", "instrument_name", "rank",
        F.col("r").isNotNull().alias("has_reply"),
        F.col("r.bid_levels").cast("bigint").alias("bid_levels"),
        F.col("r.ask_levels").cast("bigint").alias("ask_levels"),
        F.col("r.fetch_duration_s").alias("fetch_duration_s"),
        F.col("r.error").alias("error"),
    )
