"""Previous-row lookups over a global order without a single-partition window.

``lag`` over a window with no partition (or one partition holding a hot
key) runs in one task.  Here rows are cut into ranges of the order column;
each range gets its own window, and the first row of a range looks up the
last row of the nearest earlier non-empty range through a one-row-per-range
summary, which is tiny compared with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_by_order(
    df: DataFrame,
    order_col: str,
    values: Sequence[str],
    partition: Sequence[str] = (),
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``prev_<order_col>`` and ``prev_<value>`` from the preceding row.

    The order column must be unique within ``partition``.  ``bucket`` maps
    each row to a range of the order (default: ``order_col`` divided by 2^20
    for integral orders); rows of one range are ordered in one task.
    """
    if bucket is None:
        bucket = F.floor(F.col(order_col) / F.lit(1 << 20))
    part = list(partition)
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*part, "_bucket").orderBy(order_col)
    cols = [order_col, *values]
    for c in cols:
        b = b.withColumn(f"_in_{c}", F.lag(c).over(w))
    # last row of every range
    last = b.groupBy(*part, "_bucket").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order_col)).alias("_last")
    )
    wb = Window.partitionBy(*part).orderBy("_bucket")
    carry = last.select(*part, "_bucket", F.lag("_last").over(wb).alias("_carry"))
    j = b.join(carry, [*part, "_bucket"], "left")
    first_in_bucket = F.col(f"_in_{order_col}").isNull()
    for c in cols:
        j = j.withColumn(
            f"prev_{c}", F.when(first_in_bucket, F.col(f"_carry.{c}")).otherwise(F.col(f"_in_{c}"))
        )
    return j.drop("_bucket", "_carry", *[f"_in_{c}" for c in cols])
