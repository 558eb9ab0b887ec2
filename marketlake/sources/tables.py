"""Declared schemas of the stored tables and a reader that enforces them.

Reading with a declared schema (never inference) keeps column types stable
across files and lets Catalyst prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LEVELS = T.ArrayType(
    T.StructType([T.StructField("price", T.DoubleType()), T.StructField("amount", T.DoubleType())])
)


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
}


def flat_schema(columns: str) -> T.StructType:
    """Flat schema from "name type, name type, ..." using the scalar types above."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name]))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    # one row per landed exchange reply, with its request context
    "responses": flat_schema(
        "reply_id bigint, landed_at timestamp, feed string, run_started_at timestamp, "
        "request_seq bigint, requested_currency string, kind string, requested_symbol string, "
        "depth bigint, resolution bigint, fetch_duration_s double, body string, error string"
    ),
    # stored trade rows, one per trade per capture
    "trade_tape": flat_schema(
        "trade_id string, instrument_name string, requested_currency string, kind string, "
        "instrument_type string, trade_sequence bigint, exchange_timestamp timestamp, "
        "snapshot_time timestamp, ingested_at timestamp, run_id string, price double, "
        "amount double, direction string, tick_direction bigint, mark_price double, "
        "index_price double, iv double, liquidation string, block_trade_id string, source string"
    ),
    # option chain summaries, one row per listed option per capture
    "chain_quotes": flat_schema(
        "instrument_name string, currency string, snapshot_time timestamp, run_id string, "
        "ingested_at timestamp, base_currency string, quote_currency string, bid_price double, "
        "ask_price double, mid_price double, mark_price double, mark_iv double, "
        "underlying_price double, underlying_index string, interest_rate double, "
        "open_interest double, volume double, volume_usd double, high double, low double, "
        "last double, price_change double, exchange_creation_time timestamp"
    ),
    # stored perpetual order-book snapshots
    "perp_books": T.StructType(
        flat_schema(
            "symbol string, dataset_type string, event_time timestamp, ingested_at timestamp, "
            "run_id string, source string, depth bigint, fetch_duration_s double"
        ).fields
        + [T.StructField("bids", LEVELS), T.StructField("asks", LEVELS)]
        + flat_schema(
            "mark_price double, index_price double, open_interest double, funding_8h double, "
            "current_funding double"
        ).fields
    ),
    # stored option order-book snapshots
    "option_books": T.StructType(
        flat_schema(
            "instrument_name string, currency string, exchange_timestamp timestamp, "
            "snapshot_time timestamp, ingested_at timestamp, run_id string, source string, "
            "depth bigint, fetch_duration_s double"
        ).fields
        + [T.StructField("bids", LEVELS), T.StructField("asks", LEVELS)]
        + flat_schema("mark_price double, mark_iv double, underlying_price double, open_interest double").fields
    ),
    # futures summaries, one row per listed future per capture
    "futures_quotes": flat_schema(
        "instrument_name string, currency string, instrument_type string, snapshot_time timestamp, "
        "ingested_at timestamp, run_id string, bid_price double, ask_price double, mark_price double, "
        "open_interest double, volume double, volume_usd double"
    ),
    # index prices by minute
    "index_prices": flat_schema(
        "index_name string, event_time timestamp, ingested_at timestamp, run_id string, price double"
    ),
    # daily contract reference data
    "instrument_meta": flat_schema(
        "instrument_name string, snapshot_date date, run_id string, ingested_at timestamp, "
        "kind string, base_currency string, quote_currency string, counter_currency string, "
        "settlement_currency string, instrument_type string, settlement_period string, "
        "price_index string, state string, tick_size double, contract_size double, "
        "min_trade_amount double, is_active boolean, creation_timestamp timestamp, "
        "expiration_timestamp timestamp, option_type string, strike double"
    ),
    # user symbol lists in free text
    "watchlists": flat_schema(
        "list_id bigint, owner string, list_kind string, entries string, updated_at timestamp"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
