"""Intermediate results kept where every executor can read them again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the cluster's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table of an input folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


#: Ids sent to every executor at most; longer lists are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def join_ids(docs: DataFrame, ids: DataFrame, how: str, key: str = "doc_id") -> DataFrame:
    """Join documents with a narrow table of their ids without moving texts where it is short.

    ``ids`` is counted first: up to ``BROADCAST_IDS`` rows go to every
    executor, more are joined by a shuffle.
    """
    ids = saved(ids)
    small = ids.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if small else ids, key, how)
