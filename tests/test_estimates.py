"""Jobs whose result is approximate or textual, checked by brute force or round trip."""

import datetime as dt
import json
import math
import os

import duckdb
import pyarrow.parquet as pq
from marketlake.plans import reports, trades


def _duck(base_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("trade_tape", "responses", "perp_books"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def test_distinct_trade_estimates_within_bound(spark, sf_small):
    exact = {
        (c, k, d): (rows, n_trades, n_instr)
        for c, k, d, rows, n_trades, n_instr in _duck(
            sf_small,
            "SELECT requested_currency, kind, CAST(snapshot_time AS DATE), count(*), "
            "count(DISTINCT (instrument_name, trade_id)), count(DISTINCT instrument_name) "
            "FROM trade_tape GROUP BY ALL",
        )
    }
    got = trades.approx_distinct_trades(spark, sf_small).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, n_trades, n_instr = exact[(r["requested_currency"], r["kind"], r["day"])]
        assert r["rows"] == rows
        for est, true in ((r["est_trades"], n_trades), (r["est_instruments"], n_instr)):
            if true < 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true


def test_latency_quantiles_within_rank_bound(spark, sf_small):
    durations = {}
    for feed, day, d in _duck(
        sf_small,
        "SELECT feed, CAST(run_started_at AS DATE), fetch_duration_s FROM "
        "(SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY reply_id) = 1) "
        "WHERE fetch_duration_s IS NOT NULL",
    ):
        durations.setdefault((feed, day), []).append(d)
    got = reports.fetch_latency_quantiles(spark, sf_small).collect()
    assert len(got) == len(durations)
    for r in got:
        values = sorted(durations[(r["feed"], r["day"])])
        n = len(values)
        assert r["replies"] == n
        assert r["max_s"] == values[-1]
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            want = math.ceil(q * n)
            slack = 0.01 * n + 1
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert ranks, (name, r[name])
            assert any(abs(k - want) <= slack for k in ranks), (name, r[name], want)


def _iso(t: dt.datetime) -> str:
    return t.replace(tzinfo=dt.timezone.utc).isoformat()
