"""Volatility smiles against numpy's polynomial fit."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.operators import universe
from marketlake.plans import chain


def test_smiles_equal_a_polynomial_fit(spark, data_root):
    folder = f"{data_root}/sf0.1"  # smaller chains have too few strikes
    groups = defaultdict(list)
    for r in universe.candidates(chain.chain_once(spark, folder), F.to_date("snapshot_time")).collect():
        if r.mark_iv is not None and r.mark_iv > 0:
            groups[r.currency, r.snapshot_time, r.expiry_date].append((r.strike, r.moneyness, r.mark_iv))
    want = {}
    for key, points in groups.items():
        strikes, moneyness, iv = map(np.array, zip(*points))
        if len(set(strikes)) >= 5 and moneyness.min() < 1 < moneyness.max():
            x = np.log(moneyness)
            fit = np.polyfit(x, iv, 2)
            want[key] = (len(points), *fit[::-1], np.sqrt(np.mean((np.polyval(fit, x) - iv) ** 2)))
    got = {(r.currency, r.snapshot_time, r.expiry_date): r[3:] for r in chain.fit_iv_smile(spark, folder).collect()}
    assert got.keys() == want.keys() and want
    for key, values in want.items():
        assert got[key] == pytest.approx(values, rel=1e-7, abs=1e-6)


def test_an_exact_parabola_and_one_sided_strikes(spark):
    at = lambda m: 50 - 12 * np.log(m) + 30 * np.log(m) ** 2
    sides = {"BTC": [0.7, 0.8, 0.9, 1.1, 1.3], "ETH": [1.1, 1.2, 1.3, 1.4, 1.5], "SOL": [0.9, 1.0, 1.1, 1.2]}
    rows = [(c, "2027-03-09", "2027-06-25", m * 100, m, float(at(m))) for c, ms in sides.items() for m in ms] + [("BTC", "2027-03-09", "2027-06-25", 5.0, 0.05, None)]
    quotes = spark.createDataFrame(rows, "currency string, snapshot_time string, expiry_date string, strike double, moneyness double, mark_iv double")
    assert [tuple(r)[3:] for r in chain.fit_smiles(quotes).collect()] == [(5, 50.0, -12.0, 30.0, 0.0)]
