"""Acceptance rules of the feeds, each over all the JSON values it tells apart (all values are made up)."""

import datetime as dt
import random

import pytest

from builders import RUN, T, envelope, replies_df, reply
from marketlake.plans.ingest import FEEDS, normalize_feed
from marketlake.session import configure

OPTION = "ETH-24SEP27-2750-P"
#: Where a number may stand: what was sent, and the number it is read as (null: none; "bad": not a number).
SENT = [(7, 7.0), (0.25, 0.25), (" 12.5 ", 12.5), ("-3e2", -300.0), (None, None), ("", "bad"), ("n/a", "bad"), (True, "bad"), ([1], "bad"), ({"a": 1}, "bad")]


def run(spark, feed, rows):
    return normalize_feed(replies_df(spark, rows), feed).orderBy("reply_id", "pos").collect()


def elements(spark, feed, sent, **context):
    """Normalize one reply that lists the given elements."""
    return run(spark, feed, [reply(feed, envelope(sent), **context)])


@pytest.mark.parametrize("feed", FEEDS)
def test_an_unusable_reply_fails_alone(spark, feed):
    bodies = ["", '{"result": {', "[]", "null", "3", '"text"', '{"error": {"code": 1}}', '{"result": "text"}', '{"result": 5}']
    rows = [reply(feed, body, reply_id=i) for i, body in enumerate(bodies)] + [reply(feed, None, reply_id=99, error="refused")]
    got = run(spark, feed, rows)
    assert [(r.reply_id, r.outcome, r.fail_stage) for r in got] == [(i, "failed", "envelope") for i in range(len(bodies))] + [(99, "failed", "fetch")]
    assert got[-1].fail_reason == "refused"


@pytest.mark.parametrize("feed, field, element", [
    ("option_summary", "open_interest", {"instrument_name": OPTION}),
    ("futures_summary", "volume", {"instrument_name": "ETH-24SEP27"}),
    ("trades", "mark_price", {"instrument_name": OPTION, "trade_id": "k", "timestamp": T}),
])
def test_numbers_and_numeric_text_are_read_and_others_reject_the_record(spark, feed, field, element):
    rows = elements(spark, feed, [element | {field: value} for value, _ in SENT], currency="ETH", kind="option")
    assert [("bad" if r.outcome == "rejected" else r[field]) for r in rows] == [number for _, number in SENT]


def test_only_a_json_number_is_an_index_price(spark):
    rows = run(spark, "index_price", [reply("index_price", envelope({"index_price": v}), reply_id=i, symbol="\tSol_USDC ") for i, (v, _) in enumerate(SENT)])
    assert [r.price for r in rows if r.outcome == "accepted"] == [7.0, 0.25]
    assert {(r.index_name, r.event_time) for r in rows} == {("sol_usdc", RUN.replace(second=0, microsecond=0))}


def test_futures_mid_needs_both_sides(spark):
    sides = [None, 4, "6"]
    sent = [{"instrument_name": name, "bid_price": b, "ask_price": a, "mid_price": 99} for name in ("BTC-24SEP27", "BTC-PERPETUAL") for b in sides for a in sides]
    rows = elements(spark, "futures_summary", sent, currency="BTC")
    assert [r.mid_price for r in rows] == [None if None in (b, a) else (float(b) + float(a)) / 2 for b in sides for a in sides] * 2
    assert [r.instrument_type for r in rows] == ["future"] * 9 + ["perp"] * 9


def random_side(rng):
    """Levels as sent, and those with a price and an amount."""
    level = lambda: rng.choice([[rng.random(), 2], [1, rng.random(), "more"], ["0.5", 3], [4], [], ["x", 1], [1, None], 5, None, {"price": 1}])
    side = [level() if rng.random() < 0.4 else [rng.randrange(9), rng.random()] for _ in range(rng.randrange(6))]
    return side, [(float(v[0]), float(v[1])) for v in side if isinstance(v, list) and len(v) > 1 and v[0] != "x" and v[1] is not None]


def test_option_books_skip_malformed_levels_and_perpetual_books_are_rejected_for_them(spark):
    rng = random.Random(3)
    books = [(random_side(rng), random_side(rng)) for _ in range(120)]
    body = lambda name, bids, asks: envelope({"instrument_name": name, "timestamp": T, "bids": bids[0], "asks": asks[0]})
    options = run(spark, "option_book", [reply("option_book", body(OPTION, *b), reply_id=i, depth=5, duration=None) for i, b in enumerate(books)])
    perps = run(spark, "perp_book", [reply("perp_book", body("ETH-PERPETUAL", *b), reply_id=i, depth=5) for i, b in enumerate(books)])
    for option, perp, (bids, asks) in zip(options, perps, books):
        assert [tuple(x) for x in option.bids] == bids[1] and [tuple(x) for x in option.asks] == asks[1]
        assert (option.bid_levels, option.ask_levels, option.fetch_duration_s) == (len(bids[1]), len(asks[1]), 0.0)
        whole = len(bids[0]) == len(bids[1]) and len(asks[0]) == len(asks[1])
        assert perp.outcome == ("accepted" if whole else "rejected")
        if whole:
            assert [tuple(x) for x in perp.bids] == bids[1]


def test_a_missing_side_is_empty_in_option_books_only(spark):
    body = envelope({"instrument_name": OPTION, "timestamp": T})
    (option,) = run(spark, "option_book", [reply("option_book", body, depth=5)])
    (perp,) = run(spark, "perp_book", [reply("perp_book", body, depth=5)])
    assert option.bids == option.asks == [] and perp.outcome == "rejected"


@pytest.mark.parametrize("feed", ["option_ticker", "option_book"])
def test_option_feeds_take_the_requested_name_where_none_is_sent(spark, feed):
    given = [(OPTION, None, OPTION), (None, f" {OPTION.lower()}\n", OPTION), ("", "sol_usdc-1jan27-90-c", "SOL_USDC-1JAN27-90-C"), ("ETH-24SEP27", OPTION, None), (None, "ETH-PERPETUAL", None), (None, None, None)]
    rows = run(spark, feed, [reply(feed, envelope({"instrument_name": n, "timestamp": T}), reply_id=i, symbol=s, depth=1) for i, (n, s, _) in enumerate(given)])
    assert [r.instrument_name if r.outcome == "accepted" else None for r in rows] == [name for *_, name in given]
    assert [r.currency for r in rows[:3]] == ["ETH", "ETH", "SOL"]


def test_ticker_groups_are_flattened_and_may_be_missing(spark):
    groups = [({"low": "4"}, {"vega": 2}), ({}, None), (None, []), ("none", 1)]
    rows = run(spark, "option_ticker", [reply("option_ticker", envelope({"instrument_name": OPTION, "timestamp": T, "stats": s, "greeks": g}), reply_id=i) for i, (s, g) in enumerate(groups)])
    assert [(r.outcome, r.low, r.vega) for r in rows] == [("accepted", 4.0, 2.0)] + [("accepted", None, None)] * 3


def test_trade_amounts_are_signed_by_direction(spark):
    signs = {"buy": 1, "SELL": -1, " Buy\t": 1, "sell ": -1, "hold": None, "": None, None: None}
    sent = [{"instrument_name": OPTION, "trade_id": str(i), "timestamp": T + i, "price": 3, "amount": 5, "direction": d} for i, d in enumerate(signs)]
    rows = elements(spark, "trades", {"trades": sent}, currency="ETH", kind="option")
    assert [r.signed_amount for r in rows] == [sign and 5.0 * sign for sign in signs.values()]
    assert {(r.notional, r.direction == d) for r, d in zip(rows, signs)} == {(15.0, True)}
    assert [r.exchange_timestamp for r in rows] == [dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=T + i) for i in range(len(signs))]


@pytest.mark.parametrize("feed", ["trades", "option_summary", "futures_summary", "instruments"])
def test_lists_keep_objects_within_the_requested_scope(spark, feed):
    prefixes = {"BTC": "BTC-", "ETH": "ETH-", "SOL": "SOL_USDC-"}
    names = [f"{start}24SEP27-9-C" for start in [*prefixes.values(), "SOL-", "ETH_USDC-", "btc-"]]
    sent = [{"instrument_name": n, "trade_id": "1", "timestamp": T} for n in names] + [["BTC-24SEP27-9-C"], 8, None]
    rows = run(spark, feed, [reply(feed, envelope(sent), reply_id=i, currency=c, kind="option") for i, c in enumerate([*prefixes, "XRP"])])
    kept = [(r.reply_id, r.instrument_name) for r in rows if r.outcome == "accepted"]
    assert kept == [(i, f"{prefix}24SEP27-9-C") for i, prefix in enumerate(prefixes.values())]
    assert len(rows) == 4 * len(sent) and {r.outcome for r in rows} == {"accepted", "dropped"}


def test_instruments_are_dealt_by_kind_and_active_only_if_said_so(spark):
    sent = [{"instrument_name": f"BTC-{i}", "kind": kind, "is_active": active} for i, (kind, active) in enumerate([("future", True), ("option", False), ("future_combo", "true"), (None, 1)])]
    rows = elements(spark, "instruments", sent, currency="BTC")
    assert [(r.dataset, r.is_active) for r in rows] == [("future", True), ("default", False), ("default", None), ("default", None)]


def test_candles_need_a_time_and_four_prices(spark):
    whole = [T, 4, "5", 3.5, 4.5, "more", None]
    rows = elements(spark, "vol_candles", {"data": [whole[:n] for n in range(8)] + [[str(T), 1, 2, 3, 4], [T, 1, None, 3, 4], "text", 5]}, currency="SOL", resolution=60)
    assert [r.outcome for r in rows] == ["rejected"] * 5 + ["accepted"] * 3 + ["rejected"] * 2 + ["dropped"] * 2
    assert {(r.open, r.high, r.low, r.close, r.source_currency) for r in rows if r.outcome == "accepted"} == {(4.0, 5.0, 3.5, 4.5, "USDC")}
    assert [r.outcome for r in elements(spark, "vol_candles", {"data": []}, currency="BTC", resolution=60)] == ["empty"]


def test_numbers_that_are_no_time_reject_only_their_record(spark):
    trade = {"instrument_name": "ETH-PERPETUAL", "price": 3100, "amount": 4}
    trades = [{**trade, "trade_id": "a", "timestamp": 10**17}, {**trade, "trade_id": "b", "timestamp": 1e30}, {**trade, "trade_id": "c", "timestamp": T}]
    rows = run(spark, "trades", [reply("trades", envelope(trades), currency="ETH", kind="future")])
    assert [r.outcome for r in rows] == ["rejected", "rejected", "accepted"]
    late = envelope({"timestamp": 1e19, "bids": [], "asks": []})
    (book,) = run(spark, "perp_book", [reply("perp_book", late, symbol="BTC", depth=10)])
    assert book.outcome == "rejected"
    body = envelope({"data": [[1e25, 1, 2, 3, 4], [T, 1, 2, 3, 4]]})
    assert [r.outcome for r in run(spark, "vol_candles", [reply("vol_candles", body, currency="XRP", resolution=60)])] == ["rejected", "accepted"]


def test_repeated_json_key_is_still_json(spark):
    configure(spark)
    (r,) = run(spark, "index_price", [reply("index_price", '{"id": 1, "id": 1, "result": {"index_price": 5.5}}', symbol="sol_usdc")])
    assert r.outcome == "accepted" and r.price == 5.5


def test_candles_of_other_currencies_name_their_own_source(spark):
    body = envelope({"data": [[T, 1, 2, 3, 4]]})
    (r,) = run(spark, "vol_candles", [reply("vol_candles", body, currency="XRP", resolution=60)])
    assert r.source_currency == "XRP"
