"""Payload digests: SHA-256 of the record's canonical JSON (keys sorted, compact)."""

import hashlib
import json

from builders import T, envelope, replies_df, reply

from marketlake.operators.normalize import NORMALIZERS
from marketlake.sources.responses import unwrap

# Made-up trades whose values are only strings and integers, so any compact
# key-sorted JSON writer produces the same text.
TRADES = [
    {"trade_id": "901", "instrument_name": "BTC-PERPETUAL", "timestamp": T, "price": 100000, "amount": 10,
     "direction": "buy", "trade_seq": 5, "tick_direction": 1, "index_price": 99990, "mark_price": 100001},
    {"trade_id": "902", "instrument_name": "BTC-PERPETUAL", "timestamp": T + 1, "price": 100010, "amount": 20,
     "direction": "sell", "trade_seq": 6, "tick_direction": 0, "index_price": 99990, "mark_price": 100001},
]


def _digest(obj):
    return hashlib.sha256(json.dumps(obj, sort_keys=True, separators=(",", ":")).encode()).hexdigest()


def test_digest_is_sha256_of_canonical_json(spark):
    df = replies_df(spark, [
        reply("trades", envelope(TRADES), reply_id=1, currency="BTC", kind="future"),
        # the same first trade again in a later reply, keys in another order
        reply("trades", envelope([dict(reversed(list(TRADES[0].items())))]), reply_id=2, seq=2,
              currency="BTC", kind="future"),
    ])
    got = {
        (r["reply_id"], r["pos"]): r["raw_payload_hash"]
        for r in NORMALIZERS["trades"](unwrap(df)).where("outcome = 'accepted'").collect()
    }
    assert got[(1, 0)] == _digest(TRADES[0])
    assert got[(1, 1)] == _digest(TRADES[1])
    assert got[(2, 0)] == got[(1, 0)]
    assert got[(1, 0)] != got[(1, 1)]
