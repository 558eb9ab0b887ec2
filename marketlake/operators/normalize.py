"""The nine feed normalizers: unwrapped reply units -> typed rows + outcome.

Each function takes the units of one feed (see ``sources.responses.unwrap``)
and returns one row per unit with the feed's typed columns, the shared
lineage columns, ``outcome`` and ``reject_reason``:

* ``failed``   - the reply itself failed (fetch error, unreadable body, wrong shape)
* ``empty``    - a readable reply with no elements
* ``dropped``  - an element outside the request scope or of the wrong JSON type
* ``rejected`` - an element that breaks the feed's acceptance rules
* ``accepted`` - a typed row for the lake

A bad value rejects only its own row.  All work is per-row and JVM-side, so
batch and streaming jobs share these functions unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import lineage as L
from marketlake.functions import symbols as S
from marketlake.functions import values as V
from marketlake.sources.responses import CONTEXT

def _e() -> Column:
    """The element being normalized (a variant)."""
    return F.col("e")


def _reason(checks: list[tuple[Column, str]]) -> Column:
    return F.coalesce(*[F.when(F.coalesce(c, F.lit(False)), F.lit(text)) for c, text in checks])


def _numbers(r: V.FieldReader, names: list[str], prefix: str = "$.") -> tuple[dict, list]:
    cols, bads = {}, []
    for name in names:
        value, bad = r(prefix + name).double()
        cols[name] = value
        bads.append((bad, f"{prefix[2:]}{name} is not a number"))
    return cols, bads


def _finish(
    units: DataFrame,
    r: V.FieldReader,
    columns: dict[str, Column],
    reject: Column,
    in_scope: Column | None = None,
    payload: Column | None = None,
    derived: dict[str, Column] | None = None,
) -> DataFrame:
    """Final projection; ``derived`` columns and the reject reason are computed once before it."""
    staged = r.stage(units)
    if derived:
        staged = V.fence(staged.select("*", *[c.alias(n) for n, c in derived.items()]), list(derived))
    staged = V.fence(staged.select("*", reject.alias("_reject")), ["_reject"])
    reject = F.col("_reject")
    outcome = (
        F.when(F.col("fail_stage").isNotNull(), F.lit("failed"))
        .when(F.col("pos").isNull(), F.lit("empty"))
        .when(~F.col("shape_ok"), F.lit("dropped"))
    )
    if in_scope is not None:
        outcome = outcome.when(~F.coalesce(in_scope, F.lit(False)), F.lit("dropped"))
    outcome = outcome.when(reject.isNotNull(), F.lit("rejected")).otherwise(F.lit("accepted"))
    started = F.col("run_started_at")
    context = [c for c in CONTEXT if c not in columns]
    return staged.select(
        *context,
        "fail_stage",
        "fail_reason",
        "pos",
        outcome.alias("outcome"),
        F.when(outcome == "rejected", reject).alias("reject_reason"),
        *L.lineage_columns(started, F.col("feed")),
        *[c.alias(n) for n, c in columns.items()],
        F.when(F.col("e").isNotNull(), L.payload_hash(_e() if payload is None else payload)).alias("raw_payload_hash"),
    )


def _name_or_request(r: V.FieldReader) -> Column:
    """Result's instrument_name, or the trimmed, upper-cased requested symbol."""
    name = r("$.instrument_name").text()
    fallback = F.upper(S.strip_ws(F.col("requested_symbol")))
    return F.when(F.coalesce(name, F.lit("")) != "", name).otherwise(fallback)


# -- trades ----------------------------------------------------------------

TRADE_NUMBERS = ["price", "amount", "mark_price", "index_price", "iv"]


def normalize_trades(units: DataFrame) -> DataFrame:
    """Trade tape rows; prefix-scoped, signed amount and notional added."""
    r = V.FieldReader()
    name = r("$.instrument_name").text()
    trade_id = r("$.trade_id").text()
    ts = r("$.timestamp")
    nums, bads = _numbers(r, TRADE_NUMBERS)
    direction = r("$.direction").text()
    side = F.lower(S.strip_ws(direction))
    amount = nums["amount"]
    cols = {
        "requested_currency": F.col("requested_currency"),
        "source_currency": S.endpoint_currency(F.col("requested_currency")),
        "currency": S.currency_of(name),
        "instrument_name": name,
        "instrument_type": S.instrument_type(name, F.col("kind")),
        "trade_id": trade_id,
        "trade_sequence": r("$.trade_seq").long(),
        "exchange_timestamp": ts.epoch_ms(),
        "price": nums["price"],
        "amount": amount,
        "direction": direction,
        "tick_direction": r("$.tick_direction").long(),
        "mark_price": nums["mark_price"],
        "index_price": nums["index_price"],
        "iv": nums["iv"],
        "liquidation": r("$.liquidation").text(),
        "block_trade_id": r("$.block_trade_id").text(),
        "signed_amount": F.when(side == "buy", amount).when(side == "sell", -amount),
        "notional": nums["price"] * amount,
    }
    reject = _reason(
        [
            (F.coalesce(name, F.lit("")) == "", "instrument_name is missing"),
            (F.coalesce(trade_id, F.lit("")) == "", "trade_id is missing"),
            (~ts.is_epoch(), "timestamp is not a JSON number"),
            *bads,
        ]
    )
    return _finish(units, r, cols, reject, S.in_scope(name, F.col("requested_currency")))


# -- option chain summaries ------------------------------------------------

SUMMARY_NUMBERS = [
    "bid_price",
    "ask_price",
    "mid_price",
    "mark_price",
    "mark_iv",
    "underlying_price",
    "interest_rate",
    "open_interest",
    "volume",
    "volume_usd",
    "high",
    "low",
    "last",
    "price_change",
]


def normalize_option_summaries(units: DataFrame) -> DataFrame:
    """Option chain rows; currency is the requested one and mid is copied."""
    r = V.FieldReader()
    raw_name = r("$.instrument_name")
    name = raw_name.text()
    nums, bads = _numbers(r, SUMMARY_NUMBERS)
    cols = {
        "currency": F.col("requested_currency"),
        "requested_currency": F.col("requested_currency"),
        "source_currency": S.endpoint_currency(F.col("requested_currency")),
        "instrument_name": name,
        "base_currency": r("$.base_currency").text(),
        "quote_currency": r("$.quote_currency").text(),
        "instrument_type": F.lit("option"),
        "exchange_creation_time": r("$.creation_timestamp").epoch_ms(),
        **{k: nums[k] for k in SUMMARY_NUMBERS[:6]},
        "underlying_index": r("$.underlying_index").text(),
        **{k: nums[k] for k in SUMMARY_NUMBERS[6:]},
    }
    reject = _reason(
        [
            (~raw_name.is_string(), "instrument_name is not a string"),
            (~S.is_option_shaped(name), "instrument_name is not an option name"),
            *bads,
        ]
    )
    return _finish(units, r, cols, reject, S.in_scope(name, F.col("requested_currency")))


# -- per-contract option tickers and books ----------------------------------

TICKER_NUMBERS = [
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
    "interest_rate",
    "open_interest",
]
STATS = ["volume", "volume_usd", "high", "low", "price_change"]
GREEKS = ["delta", "gamma", "theta", "vega", "rho"]


def normalize_option_tickers(units: DataFrame) -> DataFrame:
    """Per-contract quotes with flattened daily stats and Greeks.

    Stats and Greeks are read by nested path, so a non-object ``stats`` or
    ``greeks`` simply yields nulls.
    """
    r = V.FieldReader()
    name = _name_or_request(r)
    nums, bads = _numbers(r, TICKER_NUMBERS)
    stats, stat_bads = _numbers(r, STATS, "$.stats.")
    greeks, greek_bads = _numbers(r, GREEKS, "$.greeks.")
    cols = {
        "currency": S.currency_of(name),
        "instrument_name": name,
        "instrument_type": F.lit("option"),
        "exchange_creation_time": r("$.creation_timestamp").epoch_ms(),
        "exchange_timestamp": r("$.timestamp").epoch_ms(),
        "state": r("$.state").text(),
        **{k: nums[k] for k in TICKER_NUMBERS[:12]},
        "underlying_index": r("$.underlying_index").text(),
        **{k: nums[k] for k in TICKER_NUMBERS[12:]},
        **stats,
        **greeks,
    }
    reject = _reason(
        [(~S.is_option_shaped(name), "instrument_name is not an option name"), *bads, *stat_bads, *greek_bads]
    )
    return _finish(units, r, cols, reject)


BOOK_NUMBERS = [
    "best_bid_price",
    "best_ask_price",
    "best_bid_amount",
    "best_ask_amount",
    "mark_price",
    "index_price",
    "underlying_price",
    "interest_rate",
    "bid_iv",
    "ask_iv",
    "mark_iv",
    "open_interest",
    "last_price",
    "settlement_price",
    "min_price",
    "max_price",
]


def _level_pair(lv: Column) -> Column:
    level, ok = V.level_struct(lv)
    return F.struct(level.alias("level"), ok.alias("ok"))


def _kept_levels(side: Column) -> Column:
    """Well-formed levels of a side, in order; malformed ones skipped, missing side empty."""
    fast, complete = V.numeric_levels(side)
    arr = F.coalesce(V.as_array(side), F.array().cast("array<variant>"))
    pairs = F.transform(arr, _level_pair)
    kept = F.filter(pairs, lambda p: p.getField("ok"))
    slow = F.transform(kept, lambda p: p.getField("level"))
    return F.when(complete, fast).otherwise(slow)


def normalize_option_books(units: DataFrame) -> DataFrame:
    """Option depth: well-formed levels kept and counted, best quotes copied."""
    r = V.FieldReader()
    name = _name_or_request(r)
    ts = r("$.timestamp")
    nums, bads = _numbers(r, BOOK_NUMBERS)
    stats, stat_bads = _numbers(r, STATS, "$.stats.")
    greeks, greek_bads = _numbers(r, GREEKS, "$.greeks.")
    sides = {"_bids": _kept_levels(r("$.bids", scalar=False).v), "_asks": _kept_levels(r("$.asks", scalar=False).v)}
    bids, asks = F.col("_bids"), F.col("_asks")
    cols = {
        "currency": S.currency_of(name),
        "instrument_name": name,
        "instrument_type": F.lit("option"),
        "exchange_timestamp": ts.epoch_ms(),
        "fetch_duration_s": F.coalesce(F.col("fetch_duration_s"), F.lit(0.0)),
        "state": r("$.state").text(),
        "bids": bids,
        "asks": asks,
        "bid_levels": F.size(bids).cast("bigint"),
        "ask_levels": F.size(asks).cast("bigint"),
        **nums,
        **stats,
        **greeks,
        "depth": F.col("depth"),
    }
    reject = _reason(
        [
            (~S.is_option_shaped(name), "instrument_name is not an option name"),
            (~ts.is_epoch(), "timestamp is not a JSON number"),
            *bads,
            *stat_bads,
            *greek_bads,
        ]
    )
    return _finish(units, r, cols, reject, derived=sides)


# -- futures summaries -----------------------------------------------------

FUTURE_NUMBERS = [
    "bid_price",
    "ask_price",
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
]


def normalize_futures_summaries(units: DataFrame) -> DataFrame:
    """Dated futures and perpetuals with a computed mid price."""
    r = V.FieldReader()
    name = r("$.instrument_name").text()
    nums, bads = _numbers(r, FUTURE_NUMBERS)
    cols = {
        "currency": S.currency_of(name),
        "requested_currency": F.col("requested_currency"),
        "source_currency": S.endpoint_currency(F.col("requested_currency")),
        "instrument_name": name,
        "instrument_type": F.when(name.endswith("-PERPETUAL"), F.lit("perp")).otherwise(F.lit("future")),
        "exchange_creation_time": r("$.creation_timestamp").epoch_ms(),
        "bid_price": nums["bid_price"],
        "ask_price": nums["ask_price"],
        "mid_price": (nums["bid_price"] + nums["ask_price"]) / 2,
        **{k: nums[k] for k in FUTURE_NUMBERS[2:]},
    }
    return _finish(units, r, cols, _reason(bads), S.in_scope(name, F.col("requested_currency")))


# -- perpetual books -------------------------------------------------------

PERP_NUMBERS = ["mark_price", "index_price", "open_interest", "funding_8h", "current_funding"]


def _strict_levels(side: Column) -> tuple[Column, Column]:
    """(levels, ok): ok only when the side is a list and every level is well formed."""
    fast, complete = V.numeric_levels(side)
    arr = V.as_array(side)
    pairs = F.transform(arr, _level_pair)
    ok = arr.isNotNull() & F.forall(pairs, lambda p: p.getField("ok"))
    slow = F.transform(pairs, lambda p: p.getField("level"))
    return (
        F.when(complete, fast).otherwise(slow),
        F.when(complete, F.lit(True)).otherwise(F.coalesce(ok, F.lit(False))),
    )


def normalize_perp_books(units: DataFrame) -> DataFrame:
    """Perpetual books; one malformed level rejects the snapshot."""
    r = V.FieldReader()
    ts = r("$.timestamp")
    bid_side, bid_side_ok = _strict_levels(r("$.bids", scalar=False).v)
    ask_side, ask_side_ok = _strict_levels(r("$.asks", scalar=False).v)
    sides = {"_bids": bid_side, "_bids_ok": bid_side_ok, "_asks": ask_side, "_asks_ok": ask_side_ok}
    bids, bids_ok, asks, asks_ok = (F.col(c) for c in sides)
    nums, bads = _numbers(r, PERP_NUMBERS)
    name = r("$.instrument_name").text()
    symbol = F.when(F.coalesce(name, F.lit("")) != "", name).otherwise(
        S.canonical_symbol(F.col("requested_symbol"))
    )
    cols = {
        "dataset_type": F.lit("perps_l2_snapshot_1m"),
        "exchange": F.lit(L.EXCHANGE),
        "symbol": symbol,
        "instrument_type": F.lit("perp"),
        "event_time": ts.epoch_ms(truncate=True),
        "depth": F.col("depth"),
        "bids": bids,
        "asks": asks,
        "bid_levels": F.size(bids).cast("bigint"),
        "ask_levels": F.size(asks).cast("bigint"),
        **nums,
    }
    reject = _reason(
        [
            (~ts.is_epoch(), "timestamp is not a JSON number"),
            (~bids_ok, "bids missing, not a list or with a malformed level"),
            (~asks_ok, "asks missing, not a list or with a malformed level"),
            (symbol.isNull(), "symbol is empty"),
            *bads,
        ]
    )
    return _finish(units, r, cols, reject, derived=sides)


# -- instrument metadata ---------------------------------------------------

INSTRUMENT_TEXT = [
    "kind",
    "base_currency",
    "quote_currency",
    "counter_currency",
    "settlement_currency",
    "instrument_type",
    "settlement_period",
    "price_index",
    "state",
]
INSTRUMENT_NUMBERS = ["tick_size", "contract_size", "min_trade_amount", "strike"]


def normalize_instruments(units: DataFrame) -> DataFrame:
    """Daily contract reference rows; kind 'future' goes to its own dataset."""
    r = V.FieldReader()
    raw_name = r("$.instrument_name")
    name = raw_name.string_only()
    nums, bads = _numbers(r, INSTRUMENT_NUMBERS)
    kind = r("$.kind").text()
    cols = {
        "dataset": F.when(kind == "future", F.lit("future")).otherwise(F.lit("default")),
        "instrument_name": name,
        **{k: r(f"$.{k}").text() for k in INSTRUMENT_TEXT},
        "tick_size": nums["tick_size"],
        "contract_size": nums["contract_size"],
        "min_trade_amount": nums["min_trade_amount"],
        "is_active": r("$.is_active").boolean(),
        "creation_timestamp": r("$.creation_timestamp").epoch_ms(),
        "expiration_timestamp": r("$.expiration_timestamp").epoch_ms(),
        "option_type": r("$.option_type").text(),
        "strike": nums["strike"],
    }
    reject = _reason([(F.coalesce(name, F.lit("")) == "", "instrument_name is not a non-empty string"), *bads])
    return _finish(units, r, cols, reject, S.in_scope(raw_name.text(), F.col("requested_currency")))


# -- index prices ----------------------------------------------------------


def normalize_index_prices(units: DataFrame) -> DataFrame:
    """One price per index per minute; the price must be a JSON number."""
    r = V.FieldReader()
    price = r("$.index_price")
    value = F.when(price.is_number(), F.try_variant_get(price.v, "$", "double"))
    minute = L.snapshot_minute(F.col("run_started_at"))
    index_name = F.lower(S.strip_ws(F.col("requested_symbol")))
    cols = {"index_name": index_name, "event_time": minute, "price": value}
    reject = _reason([(~price.is_number(), "index_price is not a JSON number")])
    payload = F.to_variant_object(
        F.struct(
            index_name.alias("index_name"),
            value.alias("price"),
            F.date_format(minute, "yyyy-MM-dd'T'HH:mm:ss'+00:00'").alias("snapshot_time"),
            F.lit(L.FEED_SOURCES["index_price"]).alias("source"),
        )
    )
    return _finish(units, r, cols, reject, payload=payload)


# -- volatility candles ----------------------------------------------------


def normalize_vol_candles(units: DataFrame) -> DataFrame:
    """[ms, open, high, low, close] arrays -> OHLC rows (extra values ignored)."""
    r = V.FieldReader()
    first = r("$[0]")
    ohlc = [r(f"$[{i}]").double() for i in range(1, 5)]
    size = F.size(V.as_array(_e()))
    cols = {
        "currency": F.col("requested_currency"),
        "source_currency": F.coalesce(S.endpoint_currency(F.col("requested_currency")), F.col("requested_currency")),
        "timestamp": first.epoch_ms(),
        "open": ohlc[0][0],
        "high": ohlc[1][0],
        "low": ohlc[2][0],
        "close": ohlc[3][0],
        "resolution": F.col("resolution"),
    }
    reject = _reason(
        [
            (size < 5, "candle has fewer than five values"),
            (~first.is_epoch(), "candle time is not a JSON number"),
            *[
                ((bad | value.isNull()), f"{k} is not a number")
                for k, (value, bad) in zip(["open", "high", "low", "close"], ohlc)
            ],
        ]
    )
    return _finish(units, r, cols, reject)


NORMALIZERS = {
    "trades": normalize_trades,
    "option_summary": normalize_option_summaries,
    "option_ticker": normalize_option_tickers,
    "option_book": normalize_option_books,
    "futures_summary": normalize_futures_summaries,
    "perp_book": normalize_perp_books,
    "instruments": normalize_instruments,
    "index_price": normalize_index_prices,
    "vol_candles": normalize_vol_candles,
}
