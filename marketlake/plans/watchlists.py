"""Free-text symbol watchlists: clean symbol rows and trade request scopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import symbols as S
from marketlake.session import configure
from marketlake.sources.tables import read_table

#: Separators between watchlist items: commas and any Unicode white space.
SEPARATORS = r"(?U)[,\s\p{Z}]+"

#: List kinds whose items are upper-cased; the others are lower-cased.
UPPER_KINDS = ["instruments", "perps", "currencies"]
LOWER_KINDS = ["indexes", "kinds"]


def items(df: DataFrame) -> DataFrame:
    """One row per non-empty item of each list, case normalized by list kind."""
    raw = df.select("list_id", "list_kind", "updated_at", F.explode(F.split(F.coalesce("entries", F.lit("")), SEPARATORS)).alias("item"))
    item = S.strip_ws(F.regexp_replace("item", r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    cased = (
        F.when(F.col("list_kind").isin(*UPPER_KINDS), F.upper(item))
        .when(F.col("list_kind").isin(*LOWER_KINDS), F.lower(item))
        .otherwise(item)
    )
    return raw.select("list_id", "list_kind", "updated_at", cased.alias("symbol")).where(F.col("symbol") != "")


def distinct_watchlist(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per list kind and symbol with the number of lists holding it."""
    configure(spark)
    it = items(read_table(spark, base_dir, "watchlists"))
    return it.groupBy("list_kind", "symbol").agg(
        F.count_distinct("list_id").alias("lists"), F.min("updated_at").alias("first_updated")
    )


def expand_scopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Currency watchlists expanded to trade request scopes (currency x option/future)."""
    configure(spark)
    wl = read_table(spark, base_dir, "watchlists").where(F.col("list_kind") == "currencies")
    cur = items(wl).select("list_id", F.col("symbol").alias("currency")).distinct()
    kinds = F.array(F.lit("option"), F.lit("future"))
    out = cur.select("list_id", "currency", F.explode(kinds).alias("kind"))
    endpoint = S.endpoint_currency(F.col("currency"))
    return out.select(
        "list_id",
        "currency",
        "kind",
        endpoint.alias("endpoint_currency"),
        S.scope_prefix(F.col("currency")).alias("prefix"),
        F.when(endpoint.isNull(), F.lit("unsupported currency")).alias("error"),
    )
