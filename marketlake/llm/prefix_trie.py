"""The trie of conversation beginnings, also for conversations branched off others.

A sequence of turns has a fingerprint that composes: ``value(first + second) =
value(first) + base^len(first) * value(second)`` modulo a prime.  Running sums
over stored turns thus give the fingerprint of every beginning, and that of a
branched conversation, the head of one followed by the rest of another, comes
from two stored sums and a factor.  Rebuilt texts are never written.  Beginnings
of equal length and fingerprint are one node; the stored turns they end with and
the beginnings before them must agree as well, or the job stops.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.llm.storage import saved

#: The three largest primes below 2^31 (products stay within 64 bits), and the base of the fingerprint.
PRIMES = (2147483647, 2147483629, 2147483587)
BASE = 1_000_003
#: Turns of one conversation that a task sums up at once.
BLOCK = 1 << 16
LANES = range(len(PRIMES))
VALUES = [f"value{i}" for i in LANES]
BEFORE = [f"before{i}" for i in LANES]


@F.pandas_udf(T.ArrayType(T.LongType()))
def _powers(exponents: pd.Series) -> pd.Series:
    """The base to a power (negative ones too), modulo each prime."""
    return pd.Series([[pow(BASE, e, p) for p in PRIMES] for e in exponents.tolist()])


def _mod(value: Column, lane: int) -> Column:
    return F.pmod(value, F.lit(PRIMES[lane]))


def running_sums(rows: DataFrame, key: str, order: str, block: Column, values: list[str]) -> DataFrame:
    """Turn ``values`` into their sums over the key's rows up to the row at hand.

    ``block`` cuts a key's rows into stretches in ``order``; each is summed by a
    task of its own and continues from the totals of those before it.
    """
    rows = rows.withColumn("_block", block)
    inside = Window.partitionBy(key, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(key, "_block").agg(*[F.sum(v).alias(v) for v in values])
    carried = totals.select(key, "_block", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_carried_{v}") for v in values])
    summed = rows.withColumns({v: F.sum(v).over(inside) for v in values}).join(carried, [key, "_block"])
    return summed.withColumns({v: F.col(v) + F.col(f"_carried_{v}") for v in values}).drop("_block", *carried.columns[2:])


def stored_beginnings(conversations: DataFrame) -> DataFrame:
    """Every turn with its place in the conversation and the fingerprints up to it.

    Returns ``conv_id``, ``at`` (from 0), ``words``, ``turn_a`` and ``turn_b``
    (digest of role and text), and the fingerprints with this turn (``value*``)
    and without it (``before*``).
    """
    turns = conversations.select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).where("conv_id is not null")
    digest = F.sha2(F.concat_ws("\n", F.length("role"), "role", "text"), 256)
    halves = {f"turn_{name}": F.conv(F.substring(digest, at, 15), 16, 10).cast("bigint") for name, at in (("a", 1), ("b", 16))}
    # sorted by ranges: the row number within the sorted partitions is the order, and a long conversation lies in several
    ordered = turns.repartitionByRange("conv_id", "turn", "role", "text").sortWithinPartitions("conv_id", "turn", "role", "text")
    narrow = saved(
        ordered.select(
            "conv_id", F.monotonically_increasing_id().alias("order"), F.lit(1).cast("bigint").alias("at"),
            F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"), *[c.alias(n) for n, c in halves.items()],
            *[_mod(F.xxhash64(F.lit(i), "role", "text"), i).alias(f"turn{i}") for i in LANES],
        )
    )
    placed = running_sums(narrow, "conv_id", "order", F.shiftright("order", 33), ["at"]).withColumn("at", F.col("at") - 1)
    raised = placed.withColumn("power", _powers("at"))
    terms = raised.withColumns({f"turn{i}": _mod(F.col(f"turn{i}") * F.col("power")[i], i) for i in LANES})
    summed = running_sums(terms.withColumns({v: F.col(f"turn{i}") for i, v in enumerate(VALUES)}), "conv_id", "at", F.floor(F.col("at") / BLOCK), VALUES)
    return saved(
        summed.select(
            "conv_id", "at", "words", "turn_a", "turn_b", *[_mod(F.col(v), i).alias(v) for i, v in enumerate(VALUES)],
            *[_mod(F.col(v) - F.col(f"turn{i}"), i).alias(BEFORE[i]) for i, v in enumerate(VALUES)],
        )
    )


def _recipes(stored: DataFrame, branches: DataFrame | None) -> DataFrame:
    """How each conversation is put together: ``head`` turns of ``base_id``, then its own from ``skipped`` on.

    ``factor*`` and ``shift*`` turn the fingerprint of an own beginning into that of the rebuilt one.
    """
    lengths = stored.groupBy("conv_id").agg(F.count("*").alias("own"))
    if branches is None:
        planned = lengths.select("conv_id", "own", F.lit(None).cast("bigint").alias("base_id"), F.lit(0).cast("bigint").alias("cut"))
    else:
        asked = branches.select("conv_id", F.col("base_id").cast("bigint"), F.greatest(F.col("head").cast("bigint"), F.lit(0)).alias("cut"))
        planned = lengths.join(asked, "conv_id", "left").withColumn("cut", F.coalesce("cut", F.lit(0)))
    based = planned.join(lengths.select(F.col("conv_id").alias("base_id"), F.col("own").alias("of_base")), "base_id", "left")
    sized = based.select(
        "conv_id", "own", "base_id", F.least("cut", F.coalesce("of_base", F.lit(0))).alias("head"), F.least("cut", "own").alias("skipped")
    )
    last = stored.select(F.col("conv_id").alias("_id"), (F.col("at") + 1).alias("_length"), *[F.col(v).alias(f"_{v}") for v in VALUES])
    joined = sized
    for whose, length, name in (("base_id", "head", "head"), ("conv_id", "skipped", "own")):
        joined = joined.join(last, (F.col(whose) == F.col("_id")) & (F.col(length) == F.col("_length")), "left")
        joined = joined.withColumns({f"{name}_{v}": F.coalesce(f"_{v}", F.lit(0)) for v in VALUES}).drop(*last.columns)
    raised = joined.withColumn("power", _powers(F.col("head") - F.col("skipped")))
    return saved(
        raised.select(
            "conv_id", "base_id", "head", "skipped", (F.col("head") + F.col("own") - F.col("skipped")).alias("turns"),
            *[F.col("power")[i].alias(f"factor{i}") for i in LANES],
            *[_mod(F.col(f"head_{v}") - _mod(F.col(f"own_{v}") * F.col("power")[i], i), i).alias(f"shift{i}") for i, v in enumerate(VALUES)],
        )
    )


def _rebuilt_beginnings(stored: DataFrame, recipes: DataFrame) -> DataFrame:
    """Every beginning of every rebuilt conversation: its fingerprint, the one before and the digest of its last turn."""
    own = stored.join(recipes, "conv_id").where("at >= skipped")
    rebuilt = own.select(
        "conv_id", (F.col("head") + F.col("at") - F.col("skipped") + 1).alias("depth"), "words", "turn_a", "turn_b",
        *[_mod(F.col(f"shift{i}") + _mod(F.col(f"factor{i}") * F.col(c), i), i).alias(c) for c, i in zip(VALUES + BEFORE, [*LANES, *LANES])],
    )
    heads = recipes.where("head > 0").select("conv_id", "base_id", F.explode(F.expr("sequence(0, head - 1)")).alias("at"))
    taken = heads.join(stored.withColumnRenamed("conv_id", "base_id"), ["base_id", "at"])
    zero = F.lit(0).cast("bigint")
    roots = recipes.select("conv_id", *[zero.alias(c) for c in ("depth", "words", "turn_a", "turn_b", *VALUES, *BEFORE)])
    return saved(roots.unionByName(rebuilt).unionByName(taken.withColumn("depth", F.col("at") + 1).select(*roots.columns)))


def build_trie(conversations: DataFrame, branches: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie over all conversations, and where each conversation ends.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are
    ordered by number (null first), then role and text.  Null roles and texts
    count as empty, rows without a ``conv_id`` are left out, other columns are
    ignored.  ``branches`` (``conv_id``, ``base_id``, ``head``; once for each
    conversation) has a conversation's first ``head`` turns replaced by those of
    another, as far as there are any; without a row it stays as it is.

    A node is a distinct sequence of first turns; the root is the empty one.
    The first result has one row per node: ``conv_id`` (smallest conversation
    that begins so) and ``depth``, which name it, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (below it, itself included) and
    ``saved_tokens``, the words that need no second pass in its subtree if equal
    beginnings are processed once.  The second has ``conv_id``, ``depth`` and
    ``ends``, a conversation that has no further turn.  No conversations: no rows.
    """
    stored = stored_beginnings(conversations)
    recipes = _recipes(stored, branches)
    begun = _rebuilt_beginnings(stored, recipes)
    node = ["depth", *VALUES]
    agreed = ["turn_a", "turn_b", *BEFORE]
    grouped = begun.groupBy(*node).agg(
        F.min("conv_id").alias("first_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
        *[F.min(c).alias(c) for c in agreed], *[F.max(c).alias(f"other_{c}") for c in agreed],
    )
    differ = " or ".join(f"{c} <> other_{c}" for c in agreed)
    clash = F.when(F.expr(differ), F.raise_error(F.lit("two beginnings share a fingerprint; set another BASE")).cast("bigint"))
    nodes = saved(grouped.withColumn("n_convs", F.coalesce(clash, "n_convs")).drop(*[f"other_{c}" for c in agreed]))

    above = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), *[F.col(b).alias(v) for b, v in zip(BEFORE, VALUES)])
    family = nodes.join(above.agg(F.count("*").alias("n_children")), node, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    # Each node counts on the path of its smallest conversation alone.  A subtree's total is then the sum, over the
    # conversations that begin so, of what counts on their paths from here on.
    counted = family.select(
        F.col("first_id").alias("conv_id"), "depth", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    totals = ["n_leaves", "saved_tokens"]
    paths = begun.select("conv_id", *node).join(counted, ["conv_id", "depth"], "left").na.fill(0, totals).withColumn("up", -F.col("depth"))
    below = running_sums(paths, "conv_id", "up", F.floor(F.col("up") / BLOCK), totals).groupBy(*node).agg(*[F.sum(t).alias(t) for t in totals])

    parents = nodes.select((F.col("depth") + 1).alias("depth"), *[F.col(v).alias(b) for b, v in zip(BEFORE, VALUES)], F.col("first_id").alias("parent_conv_id"))
    result = family.join(below, node).join(parents, ["depth", *BEFORE], "left").select(
        F.col("first_id").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", *totals
    )
    last = begun.join(recipes.select("conv_id", F.col("turns").alias("depth")), ["conv_id", "depth"], "left_semi")
    ends = last.select(*node, F.col("conv_id").alias("ends")).join(nodes.select(*node, F.col("first_id").alias("conv_id")), node)
    return result, ends.select("conv_id", "depth", "ends")


def with_end_digests(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """Add ``ends_sha256`` to each node: the ascending numbers of conversations that end there, joined by commas.

    The numbers are read in order and hashed as they come, so a node where a
    large part of all conversations ends takes no more memory than others.
    """

    def run(batches):
        node, state = None, None
        for batch in batches:
            done = []
            for conv_id, depth, end in zip(batch["conv_id"].tolist(), batch["depth"].tolist(), batch["ends"].tolist()):
                if (conv_id, depth) != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (conv_id, depth), hashlib.sha256(str(end).encode())
                else:
                    state.update(f",{end}".encode())
            yield pd.DataFrame(done, columns=["conv_id", "depth", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["conv_id", "depth", "ends_sha256"])

    ordered = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "ends")
    digests = ordered.mapInPandas(run, "conv_id bigint, depth bigint, ends_sha256 string")
    return nodes.join(digests, ["conv_id", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
