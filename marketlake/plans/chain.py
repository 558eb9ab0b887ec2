"""Option chain jobs: contract dimension, screening, selection and chain reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions import symbols as S
from marketlake.operators import universe as U
from marketlake.session import configure
from marketlake.sources.tables import read_table

CAPTURE = ["currency", "snapshot_time"]


def chain(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "chain_quotes")


def chain_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chain rows with repeated names in a capture reduced to one."""
    return U.reduce_repeats(chain(spark, base_dir), CAPTURE)


def scored_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    df = U.candidates(chain_once(spark, base_dir), F.to_date("snapshot_time"))
    return U.liquidity(df)


def option_contract_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expiry, strike and side of every distinct option name in the chain."""
    names = chain(spark, base_dir).select(F.upper("instrument_name").alias("n")).distinct()
    c = names.select(S.option_contract(F.col("n")).alias("c")).where(F.col("c").isNotNull())
    return c.select("c.instrument_name", "c.underlying", "c.expiry_date", "c.strike", "c.option_type")


def option_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chain options usable for selection, with tenor in days and moneyness."""
    df = U.candidates(chain_once(spark, base_dir), F.to_date("snapshot_time"))
    return df.select(
        *CAPTURE, "instrument_name", "expiry_date", "strike", "option_type", "tenor_days", "moneyness", "underlying_price"
    )


def score_liquidity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Liquidity score of every option in every chain capture."""
    df = U.liquidity(chain_once(spark, base_dir))
    return df.select(*CAPTURE, "instrument_name", "bonus", "penalty", "score")


def nearest_contract_per_bucket(spark: SparkSession, base_dir: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Best candidate per chain capture and grid target."""
    return U.nearest_per_bucket(scored_candidates(spark, base_dir), CAPTURE, exclude)


def select_option_universe(spark: SparkSession, base_dir: str, cap: int = 60) -> DataFrame:
    """Ordered option universe per chain capture (greedy grid passes, then liquidity)."""
    return U.select_universe(scored_candidates(spark, base_dir), CAPTURE, cap)


def most_liquid_contracts(spark: SparkSession, base_dir: str, k: int = 10, exclude: Sequence[str] = ()) -> DataFrame:
    """Top-k most liquid candidates per chain capture outside an exclusion set."""
    return U.most_liquid(scored_candidates(spark, base_dir), CAPTURE, k, exclude)


def cap_universe(spark: SparkSession, base_dir: str, n: int = 20, explicit: Sequence[str] = ()) -> DataFrame:
    """First max(1, n) selected contracts per currency, or an explicit list per capture."""
    if explicit:
        names: list[str] = []
        for raw in explicit:
            name = raw.strip().upper()
            if name and name not in names:
                names.append(name)
        times = chain(spark, base_dir).select("snapshot_time").distinct()
        listed = F.array(*[F.struct(F.lit(i + 1).cast("bigint").alias("rank"), F.lit(x).alias("name")) for i, x in enumerate(names)])
        out = times.select("snapshot_time", F.explode(listed).alias("e"))
        return out.select("snapshot_time", F.lit("explicit").alias("universe_group"), "e.rank", F.col("e.name").alias("instrument_name"))
    uni = select_option_universe(spark, base_dir, 60).where(F.col("rank") <= max(1, n))
    return uni.select("snapshot_time", F.col("currency").alias("universe_group"), "rank", "instrument_name")


def universe_coverage(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """Contracts discovered (selection size) and requested (after the cap) per capture."""
    uni = select_option_universe(spark, base_dir, 60)
    sizes = uni.groupBy(*CAPTURE).agg(F.count(F.lit(1)).alias("d"))
    present = chain(spark, base_dir).select(*CAPTURE).distinct()
    per = present.join(sizes, CAPTURE, "left").select(
        "snapshot_time",
        "currency",
        F.coalesce("d", F.lit(0)).cast("bigint").alias("discovered"),
        F.least(F.coalesce("d", F.lit(0)), F.lit(max(1, n))).cast("bigint").alias("requested"),
    )
    total = per.groupBy("snapshot_time").agg(
        F.sum("discovered").cast("bigint").alias("discovered"), F.sum("requested").cast("bigint").alias("requested")
    ).select("snapshot_time", F.lit("TOTAL").alias("currency"), "discovered", "requested")
    return per.unionByName(total)


def iv_surface_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean implied volatility per capture, side, tenor bucket and moneyness bucket."""
    df = U.candidates(chain_once(spark, base_dir), F.to_date("snapshot_time")).where(F.col("mark_iv").isNotNull())
    t = F.col("tenor_days")
    bucket = (
        F.when(t <= 7, F.lit("0-7")).when(t <= 30, F.lit("8-30")).when(t <= 90, F.lit("31-90")).otherwise(F.lit("91+"))
    )
    mb = F.round(F.floor(F.col("moneyness") / 0.05) * 0.05, 2)
    return df.groupBy(*CAPTURE, "option_type", bucket.alias("tenor_bucket"), mb.alias("moneyness_bucket")).agg(
        F.avg("mark_iv").alias("avg_iv"),
        F.min("mark_iv").alias("min_iv"),
        F.max("mark_iv").alias("max_iv"),
        F.count(F.lit(1)).alias("contracts"),
    )


def surface_vol_index(spark: SparkSession, base_dir: str, target: int = 30) -> DataFrame:
    """Implied volatility at ``target`` days from the at-the-money options around it, per chain capture.

    Total variance lies on a straight line between the last expiry up to the
    target and the first from it on; with one of them alone its volatility counts.
    """
    df = U.candidates(chain_once(spark, base_dir), F.to_date("snapshot_time")).where("mark_iv > 0")
    strikes = df.groupBy(*CAPTURE, "expiry_date", "tenor_days", "strike").agg(
        F.min(F.abs(F.col("moneyness") - 1)).alias("gap"), F.avg("mark_iv").alias("iv")
    )
    expiries = strikes.groupBy(*CAPTURE, "expiry_date", F.col("tenor_days").alias("days")).agg(F.min_by("iv", F.struct("gap", "strike")).alias("iv"))
    point = F.struct("days", "iv")
    sides = expiries.groupBy(*CAPTURE).agg(
        F.max(F.when(F.col("days") <= target, point)).alias("near"), F.min(F.when(F.col("days") >= target, point)).alias("far")
    )
    out = sides.select(*CAPTURE, *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("near", "far") for c in ("days", "iv")])
    near, far = (F.pow(f"{side}_iv", F.lit(2)) * F.col(f"{side}_days") for side in ("near", "far"))
    variance = near + (far - near) * (target - F.col("near_days")) / (F.col("far_days") - F.col("near_days"))
    between = F.col("near_days") < F.col("far_days")
    return out.withColumn("vol_index", F.when(between, F.sqrt(variance / target)).otherwise(F.coalesce("near_iv", "far_iv")))


def parsed_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    df = chain_once(spark, base_dir).withColumn("_c", S.option_contract(F.col("instrument_name")))
    return (
        df.where(F.col("_c").isNotNull())
        .withColumn("expiry_date", F.col("_c.expiry_date"))
        .withColumn("strike", F.col("_c.strike"))
        .withColumn("option_type", F.col("_c.option_type"))
        .drop("_c")
    )


def open_interest_by_expiry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open interest and volume by expiry and side, with put-call ratios, per capture."""
    df = parsed_chain(spark, base_dir)
    call, put = F.col("option_type") == "call", F.col("option_type") == "put"
    z = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    g = df.groupBy(*CAPTURE, "expiry_date").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.sum(F.when(call, z("open_interest")).otherwise(0.0)).alias("call_oi"),
        F.sum(F.when(put, z("open_interest")).otherwise(0.0)).alias("put_oi"),
        F.sum(F.when(call, z("volume")).otherwise(0.0)).alias("call_volume"),
        F.sum(F.when(put, z("volume")).otherwise(0.0)).alias("put_volume"),
    )
    ratio = lambda a, b: F.when(F.col(b) != 0, F.col(a) / F.col(b))
    return g.withColumn("put_call_oi", ratio("put_oi", "call_oi")).withColumn(
        "put_call_volume", ratio("put_volume", "call_volume")
    )


def max_pain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settlement strike minimizing total holder payout per capture and expiry.

    Payout at S is piecewise linear in S, so with strikes sorted it follows
    from running sums of open interest and open interest x strike:
    S*CallOI(<=S) - CallKOI(<=S) + PutKOI(>=S) - S*PutOI(>=S).  One window per
    expiry (bounded by its listed strikes) replaces the strikes x contracts
    product.
    """
    df = parsed_chain(spark, base_dir)
    oi = F.coalesce(F.col("open_interest"), F.lit(0.0))
    call = F.col("option_type") == "call"
    group = [*CAPTURE, "expiry_date"]
    per = df.groupBy(*group, "strike").agg(
        F.sum(F.when(call, oi).otherwise(0.0)).alias("c_oi"),
        F.sum(F.when(call, oi * F.col("strike")).otherwise(0.0)).alias("c_koi"),
        F.sum(F.when(~call, oi).otherwise(0.0)).alias("p_oi"),
        F.sum(F.when(~call, oi * F.col("strike")).otherwise(0.0)).alias("p_koi"),
    )
    upto = Window.partitionBy(*group).orderBy("strike").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy(*group).orderBy("strike").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    s = F.col("strike")
    payout = (
        s * F.sum("c_oi").over(upto) - F.sum("c_koi").over(upto)
        + F.sum("p_koi").over(after) - s * F.sum("p_oi").over(after)
    )
    with_pay = per.withColumn("payout", payout)
    best = with_pay.groupBy(*group).agg(
        F.min_by(F.struct("strike", "payout"), F.struct("payout", "strike")).alias("b"),
        F.count(F.lit(1)).alias("strikes"),
    )
    return best.select(*group, F.col("b.strike").alias("max_pain_strike"), F.col("b.payout").alias("payout"), "strikes")


def chain_quote_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per chain capture: missing and zero quotes, repeats, expired listings, bad underlying."""
    df = chain(spark, base_dir)
    expiry = S.option_expiry(F.col("instrument_name"))
    return df.groupBy(*CAPTURE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("instrument_name").alias("names"),
        F.count_if(F.col("bid_price").isNull()).alias("no_bid"),
        F.count_if(F.col("ask_price").isNull()).alias("no_ask"),
        F.count_if((F.col("bid_price") == 0) & (F.col("ask_price") == 0)).alias("zero_quote"),
        F.count_if(F.col("underlying_price").isNull() | (F.col("underlying_price") <= 0)).alias("bad_underlying"),
        F.count_if(expiry < F.to_date("snapshot_time")).alias("expired"),
    ).select(
        *CAPTURE, "rows", "names", (F.col("rows") - F.col("names")).alias("repeated"),
        "no_bid", "no_ask", "zero_quote", "bad_underlying", "expired",
    )


def listing_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Options added to or removed from each currency's chain between consecutive captures.

    Consecutive captures come from a window over the distinct capture times
    of a currency (one row per capture); the set differences are anti-joins
    keyed by (currency, capture, name).
    """
    names = chain(spark, base_dir).select(*CAPTURE, "instrument_name").distinct()
    caps = names.select(*CAPTURE).distinct()
    w = Window.partitionBy("currency").orderBy("snapshot_time")
    pairs = caps.withColumn("previous_time", F.lag("snapshot_time").over(w)).where(F.col("previous_time").isNotNull())
    cur = names.join(pairs, CAPTURE)
    prev_names = names.select("currency", F.col("snapshot_time").alias("previous_time"), "instrument_name")
    added = cur.join(prev_names, ["currency", "previous_time", "instrument_name"], "left_anti").select(
        *CAPTURE, "instrument_name", F.lit("added").alias("change"), "previous_time"
    )
    before = prev_names.join(pairs, ["currency", "previous_time"])
    removed = before.join(names, ["currency", "snapshot_time", "instrument_name"], "left_anti").select(
        *CAPTURE, "instrument_name", F.lit("removed").alias("change"), "previous_time"
    )
    return added.unionByName(removed)


# -- with daily reference data ------------------------------------------------


def meta(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "instrument_meta").dropDuplicates(["instrument_name", "snapshot_date"])


def metadata_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and currency: chain options with and without that day's reference data."""
    opts = chain(spark, base_dir).select(
        "currency", F.to_date("snapshot_time").alias("day"), "instrument_name"
    ).distinct()
    m = meta(spark, base_dir).select(
        "instrument_name", F.col("snapshot_date").alias("day"), F.lit(True).alias("covered"), "is_active"
    )
    j = opts.join(m, ["instrument_name", "day"], "left")
    return j.groupBy("currency", "day").agg(
        F.count(F.lit(1)).alias("options"),
        F.count_if(F.col("covered").isNotNull()).alias("covered"),
        F.count_if(F.col("covered").isNull()).alias("missing"),
        F.count_if(F.col("covered").isNotNull() & (F.col("is_active") == F.lit(False))).alias("inactive"),
    )


def enrich_with_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every chain row with expiry, strike, side, sizing and listing state of its day."""
    q = chain(spark, base_dir).withColumn("_day", F.to_date("snapshot_time"))
    m = meta(spark, base_dir).select(
        "instrument_name",
        F.col("snapshot_date").alias("_day"),
        F.lit(True).alias("has_metadata"),
        "expiration_timestamp",
        "strike",
        "option_type",
        "contract_size",
        F.col("instrument_type").alias("meta_instrument_type"),
        "is_active",
        "settlement_period",
    )
    j = q.join(m, ["instrument_name", "_day"], "left")
    return j.select(
        "instrument_name", "snapshot_time", "ingested_at", "mark_price",
        F.coalesce("has_metadata", F.lit(False)).alias("has_metadata"),
        "expiration_timestamp", "strike", "option_type", "contract_size", "meta_instrument_type",
        "is_active", "settlement_period",
    )


def expiring_contracts(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """Per day, options and futures expiring within a week, with last captured open interest."""
    m = meta(spark, base_dir).where(F.col("kind").isin("option", "future"))
    start = F.col("snapshot_date").cast("timestamp")
    end = F.date_add("snapshot_date", days).cast("timestamp")
    exp = m.where((F.col("expiration_timestamp") >= start) & (F.col("expiration_timestamp") < end))
    exp = exp.withColumn(
        "hours_left", (F.unix_micros("expiration_timestamp") - F.unix_micros(start)) / 3.6e9
    )
    q = chain(spark, base_dir)
    last = q.groupBy("instrument_name", F.to_date("snapshot_time").alias("snapshot_date")).agg(
        F.max_by("open_interest", F.struct("snapshot_time", "ingested_at", F.coalesce("open_interest", F.lit(float("-inf"))))).alias("oi")
    )
    j = exp.join(last, ["instrument_name", "snapshot_date"], "left")
    return j.select(
        "snapshot_date", "instrument_name", "kind", "expiration_timestamp", "hours_left",
        F.when(F.col("kind") == "option", F.col("oi")).alias("last_open_interest"),
    )


TRACKED = [
    "state",
    "is_active",
    "tick_size",
    "contract_size",
    "min_trade_amount",
    "settlement_period",
    "expiration_timestamp",
]


def metadata_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attribute versions per instrument with validity dates (a slowly changing dimension).

    A window per instrument over its daily rows (bounded by days listed)
    marks rows whose tracked attributes differ from the previous day's
    (null-safe); a running sum of those marks numbers the versions.
    """
    m = meta(spark, base_dir)
    w = Window.partitionBy("instrument_name").orderBy("snapshot_date")
    changed = F.lit(False)
    for c in TRACKED:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.row_number().over(w) == 1
    v = m.withColumn("_chg", (first | changed).cast("int")).withColumn(
        "version", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    g = v.groupBy("instrument_name", "version").agg(
        F.min("snapshot_date").alias("valid_from"),
        F.max("snapshot_date").alias("valid_to"),
        F.count(F.lit(1)).alias("days"),
        *[F.first(c).alias(c) for c in TRACKED],
    )
    cur = F.col("version") == F.max("version").over(Window.partitionBy("instrument_name"))
    return g.select("instrument_name", "valid_from", "valid_to", "days", cur.alias("is_current"), *TRACKED)


def fit_iv_smile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level, skew and curvature of implied volatility for every expiry in each chain capture."""
    return fit_smiles(U.candidates(chain_once(spark, base_dir), F.to_date("snapshot_time")))


def fit_smiles(quotes: DataFrame) -> DataFrame:
    """Least-squares parabola of ``mark_iv`` over the logarithm of moneyness, per capture and expiry.

    Expiries with fewer than five strikes, or with strikes on one side of the
    underlying only, give no row.  Values are centred before they are multiplied,
    and residuals are taken from the fitted curve, so that a close fit keeps its digits.
    """
    group = [*CAPTURE, "expiry_date"]
    smile = Window.partitionBy(*group)
    x, y = F.log("moneyness"), F.col("mark_iv").cast("double")
    points = quotes.where((F.col("mark_iv") > 0) & (F.col("moneyness") > 0)).select(*group, "strike", "moneyness", x.alias("x"), y.alias("y"))
    centred = points.withColumn("x0", F.avg("x").over(smile)).withColumn("y0", F.avg("y").over(smile)).selectExpr("*", "x - x0 u", "y - y0 v")
    mean = lambda expression: F.avg(F.expr(expression)).over(smile)
    sums = centred.select(
        "*", mean("u * u").alias("u2"), mean("u * u * u").alias("u3"), mean("u * u * u * u").alias("u4"), mean("u * v").alias("uv"), mean("u * u * v").alias("u2v"),
    )
    fitted = (
        sums.withColumn("c", F.expr("(u2v - uv * u3 / nullif(u2, 0)) / nullif(u4 - u2 * u2 - u3 * u3 / nullif(u2, 0), 0)"))
        .withColumn("b", F.expr("(uv - c * u3) / nullif(u2, 0)"))
        .withColumn("miss", F.expr("v - b * u - c * (u * u - u2)"))
    )
    value = lambda expression, name: F.round(F.first(F.expr(expression)), 8).alias(name)
    return (
        fitted.groupBy(*group)
        .agg(
            F.count("*").alias("contracts"),
            value("y0 - c * u2 - b * x0 + c * x0 * x0", "level"), value("b - 2 * c * x0", "skew"), value("c", "curvature"),
            F.round(F.sqrt(F.avg(F.col("miss") * F.col("miss"))), 8).alias("rmse"),
            F.size(F.collect_set("strike")).alias("strikes"), F.min("moneyness").alias("lowest"), F.max("moneyness").alias("highest"),
        )
        .where("strikes >= 5 and lowest < 1 and highest > 1")
        .drop("strikes", "lowest", "highest")
    )
