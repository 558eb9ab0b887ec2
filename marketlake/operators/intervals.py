"""Unions of time intervals and what they leave open."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_touching(df: DataFrame, part: Sequence[str], start: str, end: str) -> DataFrame:
    """Merge overlapping and touching intervals within each partition."""
    order = Window.partitionBy(*part).orderBy(start, end)
    reached = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = df.select(*part, start, end, (reached.isNull() | (F.col(start) > reached)).cast("int").alias("_opens"))
    numbered = opens.withColumn("_stretch", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*part, "_stretch").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_stretch")


def merge_intervals(df: DataFrame, key: Sequence[str], start: str, end: str) -> DataFrame:
    """Longest stretches that closed intervals cover per key; intervals that touch make one.

    Intervals are merged day by day of their start first, so that a key's
    history is spread over many tasks; what is left of each day is then merged
    across days.
    """
    by_day = merge_touching(df.withColumn("_day", F.date_trunc("day", F.col(start))), [*key, "_day"], start, end)
    return merge_touching(by_day.drop("_day"), key, start, end)


def uncovered(spans: DataFrame, covered: DataFrame, key: Sequence[str], start: str, end: str) -> DataFrame:
    """Longest stretches of each key's span that none of its ``covered`` intervals reaches.

    ``spans`` has one row per key; its intervals lie within.  Bounds of a
    stretch belong to the intervals beside it, so touching ones leave none.
    """
    edges = [F.struct(F.col(c).alias(start), F.col(c).alias(end)) for c in (start, end)]
    fenced = covered.select(*key, start, end).unionByName(spans.select(*key, F.inline(F.array(*edges))))
    before = F.lag(end).over(Window.partitionBy(*key).orderBy(start))
    gaps = merge_intervals(fenced, key, start, end).select(*key, before.alias("_open"), F.col(start).alias(end))
    return gaps.where("_open is not null").select(*key, F.col("_open").alias(start), end)
