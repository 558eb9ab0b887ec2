"""Point-in-time market state, backfill plans and time intervals, on replies made up for the tests."""

import datetime as dt
import random

from builders import envelope, replies_df, reply
from marketlake.operators.intervals import merge_intervals, uncovered
from marketlake.plans.backfill import backfill_plan
from marketlake.plans.market_state import state_by_minute
from marketlake.session import configure

START = dt.datetime(2027, 3, 9, 14, 40)


def at(minute, second=0.0):
    return START + dt.timedelta(minutes=minute, seconds=second)


def ms(minute, second=0.0):
    return round((at(minute, second) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def state(spark, rows):
    configure(spark)
    numbered = [(i, *r[1:]) for i, r in enumerate(rows)]
    return {(r.currency, r.minute): r for r in state_by_minute(replies_df(spark, numbered)).collect()}


def price(minute, value, landed=None):
    return reply("index_price", envelope({"index_price": value}), symbol="btc_usd", run=at(minute, 1), landed=landed or at(minute, 3))


def trade(number, minute, amount, direction="buy"):
    return {"instrument_name": "BTC-PERPETUAL", "trade_id": number, "timestamp": ms(minute), "price": 5, "amount": amount, "direction": direction}


def test_late_replies_and_revisions_never_change_an_earlier_minute(spark):
    candle = lambda close: envelope({"data": [[ms(0), 1, 1, 1, close]]})
    on_time = [
        price(0, 10.0), price(1, 11.0),
        reply("vol_candles", candle(50), currency="BTC", resolution=60, run=at(1, 1), landed=at(1, 2)),
        reply("trades", envelope([trade("7", 0.5, 3)]), currency="BTC", kind="future", run=at(1, 1), landed=at(1, 5)),
        *[price(m, None) for m in range(2, 13)],  # runs without a usable price
    ]
    late = [
        price(2, 99.0, landed=at(4)),  # lands as minute 3 has ended
        reply("vol_candles", candle(60), currency="BTC", resolution=60, run=at(2, 1), landed=at(5, 30)),
        reply("trades", envelope([trade("7", 0.5, 8), trade("8", 0.6, 1, "sell")]), currency="BTC", kind="future", run=at(2, 1), landed=at(2)),
    ]
    before, after = state(spark, on_time), state(spark, on_time + late)
    btc = lambda rows, column: [getattr(rows["BTC", at(m)], column) for m in range(13)]
    assert btc(before, "index_price") == [10.0] + [11.0] * 10 + [None] * 2
    assert btc(after, "index_price") == [10.0] + [11.0] * 3 + [99.0] * 8 + [None]
    assert btc(before, "vol_close") == [None] + [50.0] * 9 + [None] * 3
    assert btc(after, "vol_close") == [None] + [50.0] * 4 + [60.0] * 5 + [None] * 3
    assert btc(before, "net_amount") == btc(after, "net_amount") == [0.0, 3.0] + [0.0] * 11
    assert len(after) == 3 * 13 and after["SOL", at(3)].index_price is None


def test_only_uncrossed_books_of_the_perpetual_count(spark):
    def book(second, bid, ask, name="ETH-PERPETUAL"):
        side = lambda p: [] if p is None else [[p, 1]]
        body = {"instrument_name": name, "timestamp": ms(0, second), "bids": side(bid), "asks": side(ask), "funding_8h": second}
        return reply("perp_book", envelope(body), symbol=name, depth=10, run=at(0, second), landed=at(0, second + 1))

    got = state(spark, [book(1, 4, 6), book(2, 7, 6), book(3, 5, None), book(4, 0, 3), book(5, 1, 2, "ETH-26MAR27")])
    assert tuple(got["ETH", at(0)])[3:5] == (5.0, 1.0)
    assert got["BTC", at(0)].perp_mid is None
    assert state(spark, []) == {}


def plan(spark, rows):
    configure(spark)
    found = backfill_plan(replies_df(spark, rows), lookback_s=90, page=3)
    assert all(r.start_timestamp_ms == int((r.start_time - dt.datetime(1970, 1, 1)).total_seconds() * 1000) for r in found.collect())
    return sorted((r.start_time, r.end_time) for r in found.collect())


def request(minute, second, result, **more):
    return reply("trades", envelope(result), currency="BTC", kind="future", run=at(minute, second), **more)


def test_backfill_starts_where_cover_ends(spark):
    times = lambda *given: [{"timestamp": t} for t in given]
    failed = request(9, 0, [], error="timed out")
    assert plan(spark, [request(0, 30, []), request(1, 10, {"trades": []})]) == []  # overlapping
    assert plan(spark, [request(0, 30, []), request(2, 0, [])]) == []  # touching: the second window starts at 0:30
    assert plan(spark, [request(0, 29, []), request(2, 0, [])]) == [(at(0, 29), at(0, 30))]
    assert plan(spark, [request(0, 30, []), failed, request(12, 5, [])]) == [(at(0, 30), at(10, 30))]
    assert plan(spark, [request(0, 30, []), failed]) == [(at(0, 30), at(9))]
    assert plan(spark, [failed]) == [(at(7, 30), at(9))]
    # a full page covers up to its last trade inside the window
    full = times(ms(4, 10), ms(4, 40), ms(30), str(ms(4, 59)), None)
    assert plan(spark, [request(5, 0, full)]) == [(at(4, 40), at(5))]
    assert plan(spark, [request(5, 0, times("a", "b", ms(1)))]) == [(at(3, 30), at(5))]
    assert plan(spark, [request(5, 0, times(ms(4), ms(4)))]) == []
    assert plan(spark, []) == []


def test_intervals_equal_those_marked_minute_by_minute(spark):
    rng = random.Random(4)
    day = dt.timedelta(days=1)
    rows, expected = [], set()
    for key in range(12):
        covered, span = set(), 4 * 1440
        for _ in range(rng.randrange(25)):
            low = rng.randrange(span)
            high = min(span, low + rng.choice([0, 1, 30, 2000]))
            rows.append((key, at(low), at(high)))
            covered |= set(range(low, high))
        low = None
        for minute in range(span + 1):
            if low is None and minute < span and minute not in covered:
                low = minute
            if low is not None and (minute == span or minute in covered or (minute > low and any(k == key and a == b == at(minute) for k, a, b in rows))):
                expected.add((key, at(low), at(minute)))
                low = minute if minute < span and minute not in covered else None
    columns = "key int, start timestamp, end timestamp"
    given = spark.createDataFrame(rows, columns)
    spans = spark.createDataFrame([(key, START, START + 4 * day) for key in range(12)], columns)
    assert {tuple(r) for r in uncovered(spans, given, ["key"], "start", "end").collect()} == expected
    merged = merge_intervals(given, ["key"], "start", "end")
    assert merged.count() <= given.count()
