"""Small hand-built inputs for tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from marketlake.sources.tables import SCHEMAS

RUN = dt.datetime(2027, 3, 9, 14, 41, 0, 987654)
T = 1804603085000  # 2027-03-09 14:38:05 UTC in epoch ms


def reply(feed, body, *, reply_id=1, run=RUN, seq=1, currency=None, kind=None, symbol=None,
          depth=None, resolution=None, duration=0.1, error=None, landed=None):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (reply_id, landed or run + dt.timedelta(seconds=2), feed, run, seq, currency, kind, symbol,
            depth, resolution, duration, text, error)


def replies_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["responses"])


def envelope(result):
    return {"jsonrpc": "2.0", "id": 1, "result": result}
