"""Liquid option universe: screening, scoring and greedy grid selection.

A *group* is one chain capture of one currency (for example
(currency, snapshot_time)).  Candidates are screened per row, scored per
row, and selected per group.  Groups are bounded by the exchange's listing
of one currency at one minute, never by the length of history, so the
greedy selection folds over each group's candidate array inside one task
while groups are spread across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import symbols as S

#: Selection grid: target tenors in days, target moneyness (strike/underlying), sides.
TENORS = [1, 2, 7, 14, 30, 60]
MONEYNESS = [0.90, 0.95, 1.00, 1.05, 1.10]
SIDES = ["C", "P"]


def grid_visits() -> list[tuple[int, float, str, int]]:
    """(tenor, moneyness, side, pass) in visiting order.

    Pass 1: moneyness outermost, then side, then tenor.
    Pass 2: tenor outermost, then moneyness, then side.
    """
    first = [(t, m, s, 1) for m in MONEYNESS for s in SIDES for t in TENORS]
    second = [(t, m, s, 2) for t in TENORS for m in MONEYNESS for s in SIDES]
    return first + second


def reduce_repeats(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """One row per name within a group: latest ingested_at, then larger open interest."""
    w = Window.partitionBy(*group, "instrument_name").orderBy(
        F.col("ingested_at").desc_nulls_last(), F.col("open_interest").desc_nulls_last()
    )
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def liquidity(df: DataFrame) -> DataFrame:
    """Add bonus, penalty and score (open interest + volume + volume_usd/10000 + bonus - penalty)."""
    bid, ask = F.col("bid_price"), F.col("ask_price")
    quoted = bid.isNotNull() & ask.isNotNull() & (ask > 0)
    mid = (bid + ask) / 2
    bonus = F.when(quoted, F.lit(1.0)).otherwise(F.lit(0.0))
    penalty = F.when(quoted & (mid > 0), F.greatest(F.lit(0.0), (ask - bid) / mid)).otherwise(F.lit(0.0))
    z = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    score = z("open_interest") + z("volume") + z("volume_usd") / 10000 + F.col("bonus") - F.col("penalty")
    return df.withColumn("bonus", bonus).withColumn("penalty", penalty).withColumn("score", score)


def candidates(df: DataFrame, date_col: Column) -> DataFrame:
    """Options usable for selection, with expiry, strike, side, tenor_days and moneyness.

    Keeps parsed names with tenor >= 0 days from ``date_col``, a positive
    underlying and a usable quote: (ask > 0 and (bid null or >= 0)) or mark > 0.
    """
    c = S.option_contract(F.col("instrument_name"))
    out = (
        df.withColumn("_c", c)
        .where(F.col("_c").isNotNull())
        .withColumn("expiry_date", F.col("_c.expiry_date"))
        .withColumn("strike", F.col("_c.strike"))
        .withColumn("option_type", F.col("_c.option_type"))
        .withColumn("side", F.when(F.col("option_type") == "call", F.lit("C")).otherwise(F.lit("P")))
        .withColumn("tenor_days", F.datediff(F.col("expiry_date"), date_col).cast("bigint"))
        .drop("_c")
    )
    bid, ask, mark = F.col("bid_price"), F.col("ask_price"), F.col("mark_price")
    usable = ((ask > 0) & (bid.isNull() | (bid >= 0))) | (mark > 0)
    keep = (F.col("tenor_days") >= 0) & (F.col("underlying_price") > 0) & F.coalesce(usable, F.lit(False))
    return out.where(keep).withColumn("moneyness", F.col("strike") / F.col("underlying_price"))


def nearest_per_bucket(cands: DataFrame, group: Sequence[str], exclude: Sequence[str] = ()) -> DataFrame:
    """Best candidate per group and (tenor, moneyness, side) target; targets independent.

    All targets are minima of one aggregate over the candidates, so each task
    passes on one row per group.
    """
    if exclude:
        cands = cands.where(~F.col("instrument_name").isin(*exclude))

    def nearest(tenor: int, moneyness: float, side: str) -> Column:
        rank = F.struct(
            F.abs(F.col("tenor_days") - tenor).cast("bigint").alias("tenor_gap"),
            F.abs(F.col("moneyness") - moneyness).alias("moneyness_gap"),
            (-F.col("score")).alias("lack"), "expiry_date", "strike", "instrument_name",
        )
        return F.min(F.when(F.col("side") == side, rank))

    targets = [(t, m, s) for t in TENORS for m in MONEYNESS for s in SIDES]
    best = cands.groupBy(*group).agg(*[nearest(*target).alias(f"_{i}") for i, target in enumerate(targets)])
    listed = [
        F.struct(
            F.lit(t).cast("bigint").alias("target_tenor"), F.lit(m).alias("target_moneyness"),
            F.lit("call" if s == "C" else "put").alias("option_type"), F.col(f"_{i}").alias("found"),
        )
        for i, (t, m, s) in enumerate(targets)
    ]
    return (
        best.select(*group, F.inline(F.array(*listed)))
        .where("found is not null")
        .select(*group, "target_tenor", "target_moneyness", "option_type", "found.instrument_name", "found.tenor_gap",
                "found.moneyness_gap", (-F.col("found.lack")).alias("score"))
    )


_CAND = (
    "named_struct('name', instrument_name, 'side', side, 'tenor', tenor_days, 'm', moneyness, "
    "'score', score, 'expiry', expiry_date, 'strike', strike)"
)


def _visits_literal() -> str:
    items = ", ".join(
        f"named_struct('t', {t}L, 'm', CAST({m!r} AS DOUBLE), 'side', '{s}', 'pass', {p})"
        for t, m, s, p in grid_visits()
    )
    return f"array({items})"


def _fold_sql(cap: int) -> str:
    best = (
        "array_min(transform(filter(c, x -> x.side = v.side AND NOT array_contains(acc.chosen, x.name)), "
        "x -> named_struct('dt', abs(x.tenor - v.t), 'dm', abs(x.m - v.m), 'ns', -x.score, "
        "'expiry', x.expiry, 'strike', x.strike, 'name', x.name)))"
    )
    step = (
        f"CASE WHEN size(acc.chosen) >= {cap} THEN acc ELSE element_at(transform(array({best}), b -> "
        "CASE WHEN b IS NULL THEN acc ELSE named_struct("
        "'chosen', array_append(acc.chosen, b.name), "
        "'picks', array_append(acc.picks, named_struct('name', b.name, 'pass', v.pass))) END), 1) END"
    )
    init = (
        "named_struct('chosen', CAST(array() AS array<string>), "
        "'picks', CAST(array() AS array<struct<name:string,pass:int>>))"
    )
    return f"aggregate({_visits_literal()}, {init}, (acc, v) -> {step})"


def select_universe(cands: DataFrame, group: Sequence[str], cap: int = 60) -> DataFrame:
    """Ordered greedy selection without replacement per group: rank, name, pass.

    Passes 1 and 2 visit the grid (see :func:`grid_visits`), each visit
    taking the unchosen candidate of its side with the smallest
    (tenor gap, moneyness gap, -score, expiry, strike, name); pass 3 appends
    the rest by score descending, expiry, strike, side C before P, name.
    Selection stops at ``cap``, so a smaller cap yields a prefix.
    """
    if cap <= 0:
        return cands.sparkSession.createDataFrame(
            [], ", ".join([f"{g} {dict(cands.dtypes)[g]}" for g in group]) + ", rank bigint, instrument_name string, pass bigint"
        )
    packed = cands.groupBy(*group).agg(F.collect_list(F.expr(_CAND)).alias("c"))
    folded = packed.withColumn("acc", F.expr(_fold_sql(cap)))
    rest = F.expr(
        "transform(sort_array(transform(filter(c, x -> NOT array_contains(acc.chosen, x.name)), "
        "x -> named_struct('ns', -x.score, 'expiry', x.expiry, 'strike', x.strike, 'side', x.side, 'name', x.name))), "
        "x -> named_struct('name', x.name, 'pass', 3))"
    )
    order = F.slice(F.concat(F.col("acc.picks"), rest), 1, cap)
    out = folded.select(*group, F.posexplode(order).alias("pos", "pick"))
    return out.select(
        *group,
        (F.col("pos") + 1).cast("bigint").alias("rank"),
        F.col("pick.name").alias("instrument_name"),
        F.col("pick.pass").cast("bigint").alias("pass"),
    )


def most_liquid(cands: DataFrame, group: Sequence[str], k: int = 10, exclude: Sequence[str] = ()) -> DataFrame:
    """Top-k candidates per group outside ``exclude`` by score, expiry, strike, side, name."""
    if exclude:
        cands = cands.where(~F.col("instrument_name").isin(*exclude))
    w = Window.partitionBy(*group).orderBy(
        F.col("score").desc(), "expiry_date", "strike", F.col("side"), "instrument_name"
    )
    ranked = cands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(*group, F.col("rank").cast("bigint").alias("rank"), "instrument_name", "score")
