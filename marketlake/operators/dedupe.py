"""Keyed de-duplication and keyed unions (last writer wins)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def capture_order(*extra: str) -> list[Column]:
    """Latest capture first: run start, request sequence, then list position."""
    cols = ["run_started_at", "request_seq", *extra]
    return [F.col(c).desc_nulls_last() for c in cols]


def latest_by_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (``row_number() == 1``).

    Catalyst plans this as a partial ``WindowGroupLimit`` before the shuffle,
    so repeats are dropped map-side and only one row per key and task is
    exchanged; the key includes high-cardinality ids, so no task receives a
    hot group.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def merge_batches(
    inputs: Sequence[DataFrame],
    key: Sequence[str],
    within: Sequence[Column] = (),
) -> DataFrame:
    """Keyed union: a row of a later input replaces the earlier whole row.

    ``within`` orders rows that share a key inside one input (first wins).
    """
    tagged = [df.withColumn("_input", F.lit(i)) for i, df in enumerate(inputs)]
    union = tagged[0]
    for df in tagged[1:]:
        union = union.unionByName(df, allowMissingColumns=True)
    merged = latest_by_key(union, key, [F.col("_input").desc(), *within])
    return merged.drop("_input")
