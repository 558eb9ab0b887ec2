"""Naming rules: perpetual aliases, option names, scopes."""

from pyspark.sql import functions as F

from marketlake.functions import symbols as S


def spelled(name):
    """A name as users write it: in other case, padded, with a slash inside."""
    return [name, name.lower(), name.title(), f"  {name}\n", f"{name[:2]}/{name[2:]}"]


def canonical(spark, names):
    rows = spark.createDataFrame([(n,) for n in names], "s string")
    return [tuple(r) for r in rows.select(S.canonical_symbol(F.col("s")), S.symbol_error(F.col("s"))).collect()]


def test_one_quote_ending_gives_way_to_the_perpetual_one(spark):
    for coin in ("DOGE", "ETH"):
        for ending in ("", *S.PERPETUAL_SUFFIXES):
            assert canonical(spark, spelled(coin + ending)) == [(f"{coin}-PERPETUAL", None)] * 5
    # only one ending goes, and only at the end
    assert [c for c, _ in canonical(spark, ["DOGEUSDUSDT", "USDDOGE", "DOGEEUR"])] == ["DOGEUSD-PERPETUAL", "USDDOGE-PERPETUAL", "DOGEEUR-PERPETUAL"]


def test_every_listed_sol_spelling_is_the_usdc_perpetual(spark):
    for alias in S.SOL_ALIASES:
        assert {c for c, _ in canonical(spark, spelled(alias))} == {"SOL_USDC-PERPETUAL"}


def test_names_with_a_dash_stay_and_blanks_are_an_error(spark):
    assert canonical(spark, ["doge-24sep27", "X-USD"]) == [("DOGE-24SEP27", None), ("X-USD", None)]
    assert canonical(spark, ["", " \t", "/"])[:2] == [(None, "empty symbol")] * 2


def test_canonical_is_idempotent(spark):
    raws = ["btc", "ETHUSDT", "sol/usdc", "XRP_USDC-PERPETUAL", "adausd", "Perpetual", "SOLUSDC-PERPETUAL"]
    df = spark.createDataFrame([(r,) for r in raws], "s string").withColumn("c", S.canonical_symbol(F.col("s")))
    for r in df.withColumn("cc", S.canonical_symbol(F.col("c"))).collect():
        assert r.c == r.cc


def test_option_contract_parsing(spark):
    names = ["BTC-5JUN26-94000-C", "btc-3jul26-100-c", "SOL_USDC-30JUN26-250.5-P", "BTC-XXX-100-C", "BTC-PERPETUAL",
             "ETH-31FEB26-100-C", "ETH-1JUN26-1.2.3-C"]
    df = spark.createDataFrame([(n,) for n in names], "n string").select("n", S.option_contract(F.col("n")).alias("c"))
    got = {r.n: r.c for r in df.collect()}
    assert got["BTC-5JUN26-94000-C"].expiry_date.isoformat() == "2026-06-05"
    assert got["btc-3jul26-100-c"].instrument_name == "BTC-3JUL26-100-C"
    assert got["SOL_USDC-30JUN26-250.5-P"].underlying == "SOL_USDC"
    assert got["SOL_USDC-30JUN26-250.5-P"].option_type == "put"
    assert got["BTC-XXX-100-C"] is None and got["BTC-PERPETUAL"] is None
    assert got["ETH-31FEB26-100-C"] is None and got["ETH-1JUN26-1.2.3-C"] is None


def test_option_shape_is_case_sensitive(spark):
    df = spark.createDataFrame([("BTC-XXX-100-C",), ("btc-3jul26-100-c",)], "n string")
    got = [r.ok for r in df.select(S.is_option_shaped(F.col("n")).alias("ok")).collect()]
    assert got == [True, False]


def test_currency_and_type(spark):
    rows = [("SOL_USDC-PERPETUAL", "future"), ("XRP_USDC-PERPETUAL", "future"), ("ETH-26JUN26", "future"),
            ("BTC-5JUN26-1-C", "option")]
    df = spark.createDataFrame(rows, "n string, k string")
    out = df.select(S.currency_of(F.col("n")).alias("c"), S.instrument_type(F.col("n"), F.col("k")).alias("t")).collect()
    assert [(r.c, r.t) for r in out] == [("SOL", "perp"), ("XRP", "perp"), ("ETH", "future"), ("BTC", "option")]
