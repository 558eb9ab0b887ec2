"""Landed exchange replies: status labels and unwrapping of ``result``.

Every reply is parsed once into a variant.  A reply that failed to fetch,
is not JSON, has no ``result`` or has a result of the wrong shape fails on
its own; the others are unwrapped into one row per element (lists) or one
row per reply (objects).  Nothing here shuffles: all of it is a narrow
projection or an explode over the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import values as V

#: Shape of ``result`` each feed expects.
FEED_SHAPES = {
    "perp_book": "object",
    "option_ticker": "object",
    "option_book": "object",
    "index_price": "object",
    "option_summary": "list",
    "futures_summary": "list",
    "instruments": "list",
    "trades": "trades",
    "vol_candles": "candles",
}

#: The request columns carried beside every element.
CONTEXT = [
    "reply_id",
    "landed_at",
    "feed",
    "run_started_at",
    "request_seq",
    "requested_currency",
    "kind",
    "requested_symbol",
    "depth",
    "resolution",
    "fetch_duration_s",
    "error",
]


def result_type(result: Column) -> Column:
    """JSON type name of a result: object, array, string, number, boolean or null."""
    scalar = V.json_type(result)
    return (
        F.when(result.isNull(), F.lit(None).cast("string"))
        .when(V.as_array(result).isNotNull(), F.lit("array"))
        .when(V.is_object(result), F.lit("object"))
        .when(F.is_variant_null(result), F.lit("null"))
        .when(scalar == "STRING", F.lit("string"))
        .when(scalar == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def scan_responses(replies: DataFrame) -> DataFrame:
    """Label every reply ok, fetch_error, invalid_json or bad_envelope.

    Adds ``doc`` (parsed body), ``result`` (variant or null) and ``status``.
    A bad reply never affects another: each label is a per-row expression.
    """
    doc = V.parse(F.col("body"))
    out = replies.withColumn("doc", doc).withColumn("result", V.field(F.col("doc"), "$.result"))
    status = (
        F.when(F.col("error").isNotNull(), F.lit("fetch_error"))
        .when(F.col("doc").isNull(), F.lit("invalid_json"))
        .when(F.col("result").isNull(), F.lit("bad_envelope"))
        .otherwise(F.lit("ok"))
    )
    return out.withColumn("status", status)


def trades_list(result: Column) -> Column:
    """Trades of a reply, sent as a list or as ``{trades: list}``; else null."""
    return F.coalesce(V.as_array(result), V.as_array(V.field(result, "$.trades")))


def _elements_and_failure(df: DataFrame) -> DataFrame:
    """Attach ``elements`` (array<variant>) and reply-level ``fail_stage``/``fail_reason``.

    For object feeds ``elements`` holds the single result object.
    """
    res = F.col("result")
    shape = F.col("_shape")
    elements = (
        F.when(shape == "list", V.as_array(res))
        .when(shape == "trades", trades_list(res))
        .when(shape == "candles", V.as_array(V.field(res, "$.data")))
        .when((shape == "object") & V.is_object(res), F.array(res))
    )
    shape_reason = (
        F.when(shape == "list", F.lit("result is not a list"))
        .when(shape == "trades", F.lit("result is neither a list nor {trades: list}"))
        .when(shape == "candles", F.lit("result.data is not a list"))
        .otherwise(F.lit("result is not an object"))
    )
    st = F.col("status")
    fail_stage = (
        F.when(st == "fetch_error", F.lit("fetch"))
        .when(st != "ok", F.lit("envelope"))
        .when(F.col("elements").isNull(), F.lit("envelope"))
    )
    fail_reason = (
        F.when(st == "fetch_error", F.col("error"))
        .when(st == "invalid_json", F.lit("body is not valid JSON"))
        .when(st == "bad_envelope", F.lit("envelope is not an object with result"))
        .when(F.col("elements").isNull(), shape_reason)
    )
    return (
        df.withColumn("elements", F.when(st == "ok", elements))
        .withColumn("fail_stage", fail_stage)
        .withColumn("fail_reason", fail_reason)
    )


def unwrap(replies: DataFrame) -> DataFrame:
    """One row per unit of work, from a single parse of each reply.

    Columns: the request context, ``status``, ``fail_stage``/``fail_reason``
    (set for a failed reply, which gives exactly one row), ``pos`` (zero-based
    element position; 0 for an object result; null for a failed or empty
    reply) and ``e`` (the element variant).  ``shape_ok`` is false for list
    elements that are not objects and candle elements that are not arrays;
    those are dropped silently downstream.
    """
    shapes = F.create_map(*[x for kv in FEED_SHAPES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    labelled = _elements_and_failure(
        scan_responses(replies).withColumn("_shape", F.element_at(shapes, F.col("feed")))
    )
    units = labelled.select(
        *CONTEXT,
        "status",
        "fail_stage",
        "fail_reason",
        "_shape",
        F.posexplode_outer("elements").alias("pos", "e"),
    )
    shape_ok = (
        F.when(F.col("_shape") == "candles", V.as_array(F.col("e")).isNotNull())
        .otherwise(V.is_object(F.col("e")))
    )
    return units.withColumn("shape_ok", F.coalesce(shape_ok, F.lit(False))).drop("_shape")


def spread(replies: DataFrame) -> DataFrame:
    """Spread replies over the cluster when the scan yields too few tasks.

    Parsing bodies is the costly per-row step.  A scan splits only at file
    and row-group boundaries, so a single large file arrives as one task;
    then the replies are dealt over the cluster's cores before parsing.  A
    scan that already has enough partitions is left alone, so large inputs
    pay no extra exchange.  Replies are dealt by a hash of
    ``reply_id``: a retried task gets the same rows without the local sort a
    round-robin deal needs, and landed copies of one reply stay together.
    """
    if replies.isStreaming:
        return replies
    spark = replies.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if replies.rdd.getNumPartitions() >= cores:
        return replies
    return replies.repartition(cores, "reply_id")


def read_replies(spark, base_dir: str, feeds: list[str] | None = None) -> DataFrame:
    """The ``responses`` table restricted to some feeds (pushed into the scan)."""
    from marketlake.sources.tables import read_table

    df = read_table(spark, base_dir, "responses")
    if feeds is not None:
        df = df.where(F.col("feed").isin(*feeds))
    return df
