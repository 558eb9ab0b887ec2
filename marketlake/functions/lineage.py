"""Run lineage and payload fingerprints, derived from the reply itself.

Times come from ``run_started_at`` rather than the wall clock, so replaying
the same replies always yields the same lineage values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Source label written with each feed's rows (the exchange endpoint used).
FEED_SOURCES = {
    "perp_book": "rest_order_book",
    "option_summary": "rest_get_book_summary_by_currency",
    "futures_summary": "rest_get_book_summary_by_currency",
    "option_ticker": "rest_ticker",
    "option_book": "rest_get_order_book",
    "trades": "rest_get_last_trades_by_currency",
    "instruments": "rest_get_instruments",
    "index_price": "rest_get_index_price",
    "vol_candles": "rest_get_volatility_index_data",
}

SCHEMA_VERSION = "v1"
EXCHANGE = "deribit"

#: Run id format: UTC start time to the microsecond, e.g. 20260501T071500123456Z.
RUN_ID_FORMAT = "yyyyMMdd'T'HHmmssSSSSSS'Z'"


def run_id(started: Column) -> Column:
    return F.date_format(started, RUN_ID_FORMAT)


def snapshot_minute(started: Column) -> Column:
    return F.date_trunc("minute", started)


def source_label(feed: Column) -> Column:
    expr = None
    for k, v in FEED_SOURCES.items():
        expr = F.when(feed == k, F.lit(v)) if expr is None else expr.when(feed == k, F.lit(v))
    return expr


def lineage_columns(started: Column, feed: Column) -> list[Column]:
    """run_id, snapshot_time, snapshot_date, ingested_at, source, schema_version."""
    return [
        run_id(started).alias("run_id"),
        snapshot_minute(started).alias("snapshot_time"),
        F.to_date(started).alias("snapshot_date"),
        started.alias("ingested_at"),
        source_label(feed).alias("source"),
        F.lit(SCHEMA_VERSION).alias("schema_version"),
    ]


def payload_hash(payload: Column) -> Column:
    """SHA-256 of the payload's canonical JSON text (keys sorted, compact)."""
    return F.sha2(F.to_json(payload), 256)
