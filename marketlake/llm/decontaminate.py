"""Benchmark decontamination: size-partitioned MinHash containment search.

Whole-document sketches forget a short test item inside a long document.  The
sketch is therefore taken of the items alone: of ``n`` shingles those with the
smallest hashes, as many as a contained item cannot lose altogether.  With a
containment of ``t`` at least, fewer than ``(1 - t) n + 1`` shingles are
missing, so one of that many sketched shingles is in the document.  Items are
partitioned by size, each size with its own sketch length.  Candidates are
verified by exact shingle containment.  Everything is built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.storage import BROADCAST_IDS, join_ids, saved, table

WORDS = 5
CONTAINMENT = 0.8


#: Letters of scripts written without spaces between words: Thai, Lao, Burmese, Khmer, kana and Han.  Each counts as a word.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{323AF}"


def _words(text: str) -> Column:
    """Lower-case words of letters and digits."""
    parted = F.regexp_replace(F.lower(text), f"([{UNSPACED}])", " $1 ")
    return F.filter(F.split(parted, r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _shingles(rows: DataFrame, keep: list[str], words: int, shorter: Sequence[int] = ()) -> DataFrame:
    """One row per word shingle (a 64-bit hash); a shorter text is one shingle, an empty one none.

    ``shorter`` names further lengths to cut shingles of.
    """
    cut = rows.select(*keep, _words("text").alias("words")).where("size(words) > 0")

    def of_length(texts: DataFrame, length: int) -> DataFrame:
        placed = texts.select(*keep, "words", F.explode(F.expr(f"sequence(0, greatest(size(words) - {length}, 0))")).alias("at"))
        return placed.select(*keep, F.xxhash64(*[F.expr(f"get(words, at + {i})") for i in range(length)]).alias("shingle"))

    found = of_length(cut, words)
    for length in shorter:
        found = found.unionAll(of_length(cut.where(F.size("words") > length), length))
    return found


def _bounded(rows: DataFrame) -> DataFrame:
    """``rows`` (saved before) for a join: sent to every executor if their number allows it."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_IDS else rows


def contained_items(docs: DataFrame, items: DataFrame, words: int = WORDS, containment: float = CONTAINMENT) -> DataFrame:
    """Find test items of which a document holds a share of ``containment`` or more.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored.  Returns ``doc_id``, ``item_id``,
    ``shared`` and ``item_shingles`` (distinct shingles) and ``containment``.
    An item of fewer than ``words`` words is found wherever they stand together.
    Null or empty texts and rows without an id match nothing.  Rows that repeat
    an id count as one text of all their shingles.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where("doc_id is not null")
    items = items.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).where("item_id is not null")
    listed = _shingles(items, ["item_id"], words).distinct()
    # an item of fewer words is one shingle of its own length, so documents are cut into such shingles too
    lengths = items.select(F.size(_words("text")).alias("n")).where(f"n between 1 and {words - 1}").distinct().collect()
    shorter = sorted(row["n"] for row in lengths)
    sizes = listed.groupBy("item_id").agg(F.count("*").alias("item_shingles"))
    listed = saved(listed.join(sizes, "item_id"))
    # the sketch of a size partition: the fewest minima that a match cannot miss
    order = Window.partitionBy("item_id").orderBy(F.xxhash64("shingle", F.lit(1)), "shingle")
    sketch = saved(
        listed.withColumn("minimum", F.row_number().over(order))
        .where(F.col("minimum") <= F.floor((1 - containment) * F.col("item_shingles") + 1e-9) + 1)
        .select("shingle", "item_id")
    )
    candidates = saved(_shingles(docs, ["doc_id"], words, shorter).join(_bounded(sketch), "shingle").select("doc_id", "item_id").distinct())
    suspects = join_ids(docs, candidates.select("doc_id").distinct(), "left_semi")
    shared = (
        _shingles(suspects, ["doc_id"], words, shorter)
        .join(_bounded(listed), "shingle")
        .groupBy("doc_id", "item_id", "item_shingles")
        .agg(F.count_distinct("shingle").alias("shared"))
    )
    return (
        shared.join(candidates, ["doc_id", "item_id"], "left_semi")
        .withColumn("containment", F.col("shared") / F.col("item_shingles"))
        .where(F.col("containment") >= containment - 1e-9)
        .select("doc_id", "item_id", "shared", "item_shingles", "containment")
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stored documents that hold items of the stored benchmark."""
    return contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
