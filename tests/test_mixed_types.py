"""Files whose column types differ are brought to one schema without a change to their values."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketlake.plans.maintenance import COLLECTED_COLUMNS, import_collector_lake


def write(folder, name, rows):
    os.makedirs(os.path.join(folder, name))
    pq.write_table(pa.Table.from_pylist(rows), os.path.join(folder, name, "data.parquet"))


def book(hour, bids, asks, **more):
    time = dt.datetime(2026, 5, 2, hour, tzinfo=dt.timezone.utc)
    row = dict.fromkeys(COLLECTED_COLUMNS.fieldNames())
    levels = lambda side: side and [{"amount": a, "price": p} for p, a in side]
    return row | {"symbol": " btcusdt", "depth": 10, "source": "live", "event_time": time, "bids": levels(bids), "asks": levels(asks)} | more


def test_untyped_columns_and_sides_read_back_typed(spark):
    folder = tempfile.mkdtemp()
    write(folder, "year=2026/a", [book(1, [], [(2.5, 1.0), (2.0, 3.0)], mark_price=7), book(2, [], [])])
    write(folder, "year=2026/b", [book(3, [(1.5, 2.0)], [], mark_price=7.5, run_id="r")])
    write(folder, "c", [book(4, [(1, 2)], [(3.0, None)], extra="left out"), book(5, None, [(4.0, 1.0)])])
    write(folder, "d", [{k: v for k, v in book(6, None, [], funding_8h=0.5).items() if k != "asks"}])
    rows = import_collector_lake(spark, folder, tempfile.mkdtemp())
    assert rows.schema == COLLECTED_COLUMNS
    got = {r.event_time.hour: r for r in rows.collect()}
    sides = {h: ([tuple(x) for x in r.bids] if r.bids is not None else None, [tuple(x) for x in r.asks] if r.asks is not None else None) for h, r in got.items()}
    assert sides == {1: ([], [(2.5, 1.0), (2.0, 3.0)]), 2: ([], []), 3: ([(1.5, 2.0)], []), 4: ([(1.0, 2.0)], [(3.0, None)]), 5: (None, [(4.0, 1.0)]), 6: ([], [])}
    assert [got[h].mark_price for h in range(1, 7)] == [7.0, None, 7.5, None, None, None]
    assert got[6].funding_8h == 0.5 and got[3].run_id == "r" and {r.symbol for r in got.values()} == {" btcusdt"}


def test_a_value_of_another_type_stops_the_import(spark):
    folder = tempfile.mkdtemp()
    write(folder, "a", [book(1, [], [], mark_price="not a number")])
    with pytest.raises(Exception, match="not a number"):
        import_collector_lake(spark, folder, tempfile.mkdtemp()).collect()
