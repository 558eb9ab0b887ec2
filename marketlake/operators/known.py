"""Joins on two clocks: when a value was true, and when it had landed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def known_by_minute(
    facts: DataFrame, key: Sequence[str], at: str, landed: str, capture: Sequence[str], values: Sequence[str], reach: int
) -> DataFrame:
    """Latest value per key and minute, as it could be known when the minute ended.

    A fact counts for a minute if both its time ``at`` and its arrival ``landed``
    lie before the minute's end, and ``at`` at most ``reach`` minutes before it.
    The newest ``at`` wins, then the greatest ``capture`` columns.  A fact that
    arrives late, or revises an earlier one, thus never changes a minute that
    had ended before.

    Facts first known in the same minute are reduced to their best one before it
    is repeated for the minutes it can serve, at most ``reach`` of them.
    """
    newest = F.struct(at, *capture)
    first = F.date_trunc("minute", F.greatest(at, landed))
    best = facts.groupBy(*key, first.alias("_first")).agg(
        F.max(newest).alias("_newest"), F.max_by(F.struct(*values), newest).alias("_values")
    )
    last = F.date_trunc("minute", F.col(f"_newest.{at}") + _minutes(reach)) - _minutes(1)
    served = best.withColumn("_last", last).where("_first <= _last").select(
        *key, F.explode(F.sequence("_first", "_last", _minutes(1))).alias("minute"), "_newest", "_values"
    )
    return served.groupBy(*key, "minute").agg(F.max_by("_values", "_newest").alias("_values")).select(*key, "minute", "_values.*")


def _minutes(n: int) -> Column:
    return F.expr(f"INTERVAL {n} MINUTE")
