"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors again and again by random directions until a leaf
should hold few of them.  Splits are chosen on a bounded sample: even ones, but
around groups of near vectors and not through them.  A group that no split
spares stays in one leaf, however large.  A vector close to a split also goes
to the leaf on the other side of its nearest split.  Vectors that share a leaf
in any tree are compared by exact cosine.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.storage import saved, table

#: Vectors that fit the splits of the trees, at most.
FIT_ROWS = 50_000
TREES = 8
#: Vectors a leaf should hold.
LEAF_ROWS = 800
#: A larger leaf is compared block by block.
BLOCK_ROWS = 2_000
#: A vector spills over a split closer than this share of the projections' spread.
SPILL = 0.35
#: Directions of a tree, and how many of them a node tries.
DIRECTIONS, TRIED = 32, 4
#: Sampled vectors of a node on which splits are tried, and the shares of them below the thresholds tried.
PROBE, CUTS = 256, np.linspace(0.05, 0.95, 19)
#: Cost of parting all links of a node; comparing the node whole costs 1.
PARTED = 4.0
#: A node is kept whole only if at least this share of its pairs are links, so that comparing it is worth while.
CROWDED = 0.01


class Forest:
    """Trees whose nodes each split by one direction of their tree at a threshold; leaves are named by their node."""

    def __init__(self, sample: np.ndarray, total: int, trees: int, leaf_rows: int, minimum: float, seed: int = 7):
        rng = np.random.default_rng(seed)
        fit = max(8, int(leaf_rows * len(sample) / max(total, 1)))
        self.directions = rng.standard_normal((trees, DIRECTIONS, sample.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        self.nodes = []  # per tree: direction (-1: a leaf), threshold and lower child of each node; the upper child follows
        spread = []
        for directions in self.directions:
            heights = sample @ directions.T
            spread.append(np.std(heights))
            nodes, waiting = [(-1, 0.0, -1)], [(0, np.arange(len(sample)))]
            while waiting:
                node, rows = waiting.pop()
                split = _split(sample, heights, rows, minimum, rng) if len(rows) > fit else None
                if split is None:
                    continue
                above = heights[rows, split[0]] > split[1]
                if above.all() or not above.any():
                    continue
                nodes[node] = (*split, len(nodes))
                waiting += [(len(nodes), rows[~above]), (len(nodes) + 1, rows[above])]
                nodes += [(-1, 0.0, -1)] * 2
            self.nodes.append(tuple(np.array(x) for x in zip(*nodes)))
        self.margin = SPILL * float(np.mean(spread))

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Home leaf and spill leaf (-1: none) of every vector in every tree: rows x trees x 2."""
        out = np.full((len(vectors), len(self.nodes), 2), -1, dtype=np.int64)
        rows = np.arange(len(vectors))
        for tree, (direction, threshold, lower) in enumerate(self.nodes):
            heights = vectors @ self.directions[tree].T

            def descend(turned):
                node = np.zeros(len(vectors), dtype=np.int64)
                nearest, at = np.full(len(vectors), np.inf), np.full(len(vectors), -1)
                while (inner := direction[node] >= 0).any():
                    above = heights[rows, direction[node]] - threshold[node]
                    closer = inner & (np.abs(above) < nearest)
                    nearest, at = np.where(closer, np.abs(above), nearest), np.where(closer, node, at)
                    node = np.where(inner, lower[node] + ((above > 0) ^ (turned == node)), node)
                return node, nearest, at

            home, nearest, at = descend(np.full(len(vectors), -1))
            other, _, _ = descend(at)
            out[:, tree, 0] = home
            out[:, tree, 1] = np.where(nearest < self.margin, other, -1)
        return out


def _split(sample: np.ndarray, heights: np.ndarray, rows: np.ndarray, minimum: float, rng) -> tuple[int, float] | None:
    """Direction and threshold that part a node evenly but few of its links; none if it is best compared whole."""
    probe = rows if len(rows) <= PROBE else rng.choice(rows, PROBE, replace=False)
    i, j = np.nonzero(np.triu(sample[probe] @ sample[probe].T >= minimum, 1))
    best = (math.inf, 0, 0.0)
    for direction in rng.choice(heights.shape[1], TRIED, replace=False):
        height = heights[probe, direction]
        cuts = np.quantile(height, CUTS)
        above = height[:, None] > cuts
        share = above.mean(axis=0)
        cost = share**2 + (1 - share) ** 2
        if len(i):
            cost += PARTED * (above[i] != above[j]).mean(axis=0)
        least = int(np.argmin(cost))
        best = min(best, (float(cost[least]), int(direction), float(cuts[least])))
    crowded = len(i) >= CROWDED * len(probe) * (len(probe) - 1) / 2
    return None if crowded and best[0] >= 1 else best[1:]


def _unit(rows: pd.Series) -> np.ndarray:
    """Vectors in double precision and of length one."""
    vectors = np.array(rows.tolist(), dtype=np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _usable(vector: str):
    """Condition that a vector has a direction: finite components, not all zero."""
    return F.expr(
        f"size({vector}) > 0 and forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
        f" and exists({vector}, x -> x <> 0)"
    )


def _first_meeting(left: np.ndarray, right: np.ndarray, tree: int, leaf: int) -> np.ndarray:
    """Whether pairs of rows (their leaves by tree) share no leaf before this one, so that it owns the pair."""
    met = np.zeros(len(left), dtype=bool)
    for before in range(tree):
        for i in (0, 1):
            for j in (0, 1):
                met |= (left[:, before, i] == right[:, before, j]) & (left[:, before, i] >= 0)
    for i in (0, 1):  # of two leaves shared in one tree, the smaller owns the pair
        shared = left[:, tree, i]
        met |= (shared >= 0) & (shared < leaf) & ((shared == right[:, tree, 0]) | (shared == right[:, tree, 1]))
    return ~met


def _compare(minimum: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """Links found in one leaf, or between two blocks of it: counts for each class and a spanning forest."""
        tree, leaf, low, high = (int(rows[c].iat[0]) for c in ("tree", "leaf", "low", "high"))
        ids, copies = rows["class_id"].to_numpy(), rows["copies"].to_numpy()
        vectors = _unit(rows["vector"])
        leaves = np.array(rows["leaves"].tolist(), dtype=np.int64).reshape(len(rows), -1, 2)
        block = rows["block"].to_numpy()
        counts, pairs = np.zeros(len(rows), dtype=np.int64), []
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        for start in range(0, len(left), 256):
            i, j = np.nonzero(vectors[left[start : start + 256]] @ vectors[right].T >= minimum)
            i, j = left[start + i], right[j]
            if low == high:
                i, j = i[i < j], j[i < j]
            own = _first_meeting(leaves[i, : tree + 1], leaves[j, : tree + 1], tree, leaf)
            i, j = i[own], j[own]
            np.add.at(counts, i, copies[j])
            np.add.at(counts, j, copies[i])
            pairs.append((i, j))
        i, j = (np.concatenate(x) for x in zip((left[:0], left[:0]), *pairs))
        tops, before = np.arange(len(rows)), None
        while before is None or (tops != before).any():
            before = tops.copy()
            least = np.minimum(tops[i], tops[j])
            np.minimum.at(tops, i, least)
            np.minimum.at(tops, j, least)
            tops = tops[tops]
        hit = counts > 0
        return pd.DataFrame({"class_id": ids[hit], "links": counts[hit], "near": ids[tops[hit]]})

    return run


def vector_links(
    vectors: DataFrame,
    minimum: float = 0.95,
    trees: int = TREES,
    leaf_rows: int = LEAF_ROWS,
    fit_rows: int = FIT_ROWS,
) -> DataFrame:
    """Link vectors with a cosine of ``minimum`` or more and group them.

    ``vectors`` has ``vec_id`` and ``embedding`` (an array of numbers, all of
    one length); other columns are ignored.  Returns ``vec_id``, ``n_links``
    (other vectors linked directly), ``component_id`` (smallest id reachable)
    and ``kept`` (the first of its component).  Equal vectors are compared once
    and counted as often as they come.  Vectors that are null, empty, zero or
    hold a null or a non-finite component link with nothing.  At most
    ``fit_rows`` vectors fit the trees; every vector is indexed and compared.

    A pair is counted only in the first leaf its vectors share, so no pair is
    written out: a leaf returns a count and one link for each vector.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("vector"))
    fit = rows.where(_usable("vector") & F.col("vec_id").isNotNull())
    classes = saved(fit.groupBy("vector").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies")))
    total = classes.count()
    if total == 0:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    share = min(1.0, fit_rows / total)
    sample = classes.where(F.pmod(F.xxhash64("class_id"), F.lit(1_000_000)) < int(share * 1_000_000)).limit(fit_rows).select("vector").toPandas()
    sample = sample if len(sample) else classes.select("vector").limit(fit_rows).toPandas()
    forest = spark.sparkContext.broadcast(Forest(_unit(sample["vector"]), total, trees, leaf_rows, minimum))

    def place(batches):
        for batch in batches:
            yield batch.assign(leaves=list(forest.value.leaves(_unit(batch["vector"])).reshape(len(batch), -1)))

    placed = saved(classes.mapInPandas(place, "vector array<double>, class_id bigint, copies bigint, leaves array<bigint>"))
    spots = placed.select("*", F.posexplode("leaves").alias("spot", "leaf")).where("leaf >= 0").withColumn("tree", F.expr("spot div 2")).drop("spot")
    # a leaf of several blocks is compared as pairs of blocks, each pair in a group of its own; rows that
    # shared a leaf of the first tree have been compared there, so the most of these need only meet the others
    spots = spots.withColumn("first", F.expr("if(tree > 0, leaves[0], null)"))
    sizes = (
        spots.groupBy("tree", "leaf", "first").agg(F.count("*").alias("n")).groupBy("tree", "leaf")
        .agg(F.sum("n").alias("size"), F.max("n").alias("most"), F.max_by("first", F.struct("n", "first")).alias("met"))
        .withColumn("most", F.expr(f"if(tree > 0 and size > {BLOCK_ROWS}, most, 0)"))
        .where("size > 1 and size > most")
        .select("tree", "leaf", "met", F.ceil(F.col("most") / BLOCK_ROWS).cast("int").alias("old"), F.ceil((F.col("size") - F.col("most")) / BLOCK_ROWS).cast("int").alias("new"))
    )
    cut = spots.join(sizes, ["tree", "leaf"]).withColumn("done", F.expr("old > 0 and first = met"))
    cut = cut.withColumn("block", F.expr("cast(if(done, pmod(xxhash64(class_id), old), old + pmod(xxhash64(class_id), new)) as int)"))
    paired = cut.select(
        "tree", "leaf", "block", "class_id", "copies", "vector", "leaves",
        F.explode(F.expr("sequence(if(done, old, 0), old + new - 1)")).alias("other"),
    ).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    found = saved(
        paired.drop("other").groupBy("tree", "leaf", "low", "high").applyInPandas(_compare(minimum), "class_id bigint, links bigint, near bigint")
    )
    counts = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("class_id", "near"))
    result = (
        classes.join(counts, "class_id", "left")
        .join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "class_id").alias("component_id"),
        )
    )
    linked = fit.join(result, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(_usable("vector") & F.col("vec_id").isNotNull(), F.lit(False))).select(
        "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return linked.unionAll(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the stored embeddings at a cosine of 0.95."""
    return vector_links(table(spark, folder, "embeddings"), minimum=0.95)
