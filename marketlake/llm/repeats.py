"""Removal of byte strings that occur more than once, by suffix arrays.

A string of ``length`` bytes is a window.  Each window is keyed by its anchor,
the short gram with the smallest hash in it, so equal windows have equal
anchors wherever they lie.  Neighbouring windows with one anchor form a run.
Runs are brought together by anchor; runs of equal bytes are merged and the
suffix array of what remains shows which windows repeat.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.storage import saved, table
from marketlake.llm.suffix_array import suffix_array
from marketlake.operators.intervals import merge_touching

LENGTH = 200
GRAM = 64
#: Pieces sorted together by one task.
SORTED_PIECES = 5_000
#: Array entries sent to every executor at most; more are joined by a shuffle.
BROADCAST_ENTRIES = 1_000_000
#: Windows hashed at once; longer texts are taken in slabs.
SLAB = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1
_WRAP = (1 << 64) - 1


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64."""
    up = np.full(n, BASE, dtype=np.uint64)
    down = np.full(n, pow(BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


_held: list[tuple[np.ndarray, np.ndarray]] = []


def powers() -> tuple[np.ndarray, np.ndarray]:
    if not _held:
        _held.append(_powers(SLAB + 2 * LENGTH + 8))
    return _held[0]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


def runs(data: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor in at most ``SLAB`` + ``length`` bytes.

    Returns the first window's start, the number of windows, the anchor's
    offset from that start, the anchor's hash and the hash of all bytes covered.
    """
    up, down = powers()
    n = len(data)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
    hashes = _mixed((sums[gram:] - sums[:-gram]) * down[: n - gram + 1])
    keys = hashes & np.uint64(_WRAP ^ 0x3FFFFF) | np.arange(len(hashes), dtype=np.uint64)
    width = length - gram + 1
    rows = -(-len(keys) // width)
    padded = np.full(rows * width, _WRAP, dtype=np.uint64)
    padded[: len(keys)] = keys
    grid = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = n - length + 1
    anchors = (np.minimum(behind[:windows], ahead[width - 1 : width - 1 + windows]) & np.uint64(0x3FFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    count = np.diff(np.append(first, windows))
    ends = first + count - 1 + length
    whole = _mixed((sums[ends] - sums[first]) * down[first]) + count.astype(np.uint64)
    at = anchors[first]
    return first, count, at - first, hashes[at], whole


def _key() -> Column:
    """Documents with equal ids and texts are treated alike."""
    return F.xxhash64("doc_id", "text")


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def document_runs(docs: DataFrame, length: int) -> DataFrame:
    """Runs of every document: ``anchor``, ``whole`` (hash of all bytes), ``doc``, ``start``, ``windows``, ``lead``."""
    gram = max(1, min(GRAM, length // 2))

    def run(batches):
        for batch in batches:
            found = []
            for doc, text in zip(batch["doc"], batch["text"]):
                data = _bytes(text)
                for slab in range(0, len(data) - length + 1, SLAB):
                    start, count, lead, anchor, whole = runs(data[slab : slab + SLAB + length - 1], length, gram)
                    found.append((anchor.view(np.int64), whole.view(np.int64), np.full(len(start), doc), start + slab, count, lead))
            if found:
                yield pd.DataFrame(dict(zip(("anchor", "whole", "doc", "start", "windows", "lead"), map(np.concatenate, zip(*found)))))

    return docs.select(_key().alias("doc"), "text").where(F.octet_length("text") >= length).mapInPandas(
        run, "anchor bigint, whole bigint, doc bigint, start bigint, windows int, lead int"
    )


def repeated_windows(pieces: list[bytes], leads: list[int], windows: list[int], length: int) -> list[np.ndarray]:
    """For distinct pieces of text, which of their windows occur in another place of them.

    Pieces are cut into blocks aligned at their anchors, where equal windows
    have equal blocks, and the suffix array of the blocks brings together all
    places followed by the same blocks.  Windows there are compared byte by byte.
    """
    block = max(1, length // 8)
    inside = (length - block + 1) // block  # whole blocks in any window from its first boundary on
    cuts = [range(lead % block, len(piece) - block + 1, block) for piece, lead in zip(pieces, leads)]
    names: dict[bytes, int] = {}
    symbols, owner, offset = [], [], []
    for number, (piece, cut) in enumerate(zip(pieces, cuts)):
        symbols.extend(names.setdefault(piece[at : at + block], len(names)) for at in cut)
        symbols.append(-1 - number)  # ends differ, so no match runs on into the next piece
        owner.extend([number] * (len(cut) + 1))
        offset.extend(cut)
        offset.append(-1)
    order = np.array(suffix_array(symbols), dtype=np.int64)
    padded = np.concatenate([np.array(symbols, dtype=np.int64), -len(pieces) - 1 - np.arange(inside)])
    same = np.ones(len(order) - 1, dtype=bool)
    for i in range(inside):
        left = padded[order[:-1] + i]
        same &= (left == padded[order[1:] + i]) & (left >= 0)
    repeated = [np.zeros(n, dtype=bool) for n in windows]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]).astype(np.int8)))
    for low, high in zip(edges[::2], edges[1::2]):
        seen: dict[tuple[int, bytes], tuple[int, int]] = {}
        for place in order[low : high + 1].tolist():
            number, at = owner[place], offset[place]
            piece, marks = pieces[number], repeated[number]
            for start in range(max(0, at - block + 1), min(at + 1, len(marks))):
                other = seen.setdefault((at - start, piece[start : start + length]), (number, start))
                if other != (number, start):
                    marks[start] = True
                    repeated[other[0]][other[1]] = True
    return repeated


def _marked(marks: np.ndarray) -> list[tuple[int, int]]:
    """First and last place of each stretch of true marks."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marks, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), (edges[1::2] - 1).tolist()))


def _resolve(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated windows of distinct pieces that share anchors: ``anchor``, ``whole``, ``first``, ``last``."""
    columns = "anchor bigint, whole bigint, first int, last int"
    groups = max(1, math.ceil(pieces.count() / SORTED_PIECES))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        windows = rows["windows"].tolist()
        marks = repeated_windows(rows["piece"].tolist(), rows["lead"].tolist(), windows, length)
        out = []
        for anchor, whole, copies, count, mark in zip(rows["anchor"], rows["whole"], rows["copies"], windows, marks):
            out += [(anchor, whole, a, b) for a, b in ([(0, count - 1)] if copies > 1 else _marked(mark))]
        return pd.DataFrame(out, columns=["anchor", "whole", "first", "last"])

    crowds = saved(pieces.groupBy("anchor").agg(F.count("*").alias("size")).where(F.col("size") > SORTED_PIECES))
    usual = pieces.join(crowds, "anchor", "left_anti")
    sorted_ones = usual.withColumn("part", F.pmod(F.xxhash64("anchor"), F.lit(groups))).groupBy("part").applyInPandas(compare, columns)
    # an anchor of too many pieces for one task: every window is a row, and equal ones are counted
    single = (
        pieces.join(crowds, "anchor", "left_semi")
        .select("anchor", "whole", "copies", "piece", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)).alias("first"))
        .select("anchor", "whole", "copies", "first", F.sha2(F.substring("piece", F.col("first") + 1, F.lit(length)), 256).alias("window"))
    )
    often = single.groupBy("anchor", "window").agg(F.sum("copies").alias("times")).where("times > 1")
    return sorted_ones.unionAll(single.join(often, ["anchor", "window"]).select("anchor", "whole", "first", F.col("first").alias("last")))


def _join_lists(docs: DataFrame, lists: DataFrame, column: str, how: str, key: str = "doc") -> DataFrame:
    """Join documents with an array each by ``key``; arrays of a bounded total length go to every executor."""
    lists = saved(lists)
    total = lists.agg(F.sum(F.size(column))).first()[0] or 0
    return docs.join(F.broadcast(lists) if total <= BROADCAST_ENTRIES else lists, key, how)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Bytes covered by strings of ``length`` bytes that also start elsewhere: ``doc`` and ``spans``, merged."""
    found = document_runs(docs, length)
    counts = found.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("mixed"))
    met = saved(counts.where("n > 1").drop("n"))  # apart from the join, so that Spark can split a frequent anchor there
    shared = saved(found.join(met, "anchor"))
    mixed = shared.where("mixed")
    kinds = saved(mixed.groupBy("anchor", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "start", "windows", "lead")).alias("one")))
    wanted = kinds.groupBy(F.col("one.doc").alias("doc")).agg(
        F.collect_list(F.struct("anchor", "whole", "copies", "one.start", "one.windows", "one.lead")).alias("wanted")
    )

    def cut(batches):
        for batch in batches:
            out = []
            for text, wanted in zip(batch["text"], batch["wanted"]):
                data = _bytes(text).tobytes()
                for w in wanted:
                    out.append((w["anchor"], w["whole"], w["copies"], w["windows"], w["lead"], data[w["start"] : w["start"] + w["windows"] - 1 + length]))
            yield pd.DataFrame(out, columns=["anchor", "whole", "copies", "windows", "lead", "piece"])

    keyed = docs.select(_key().alias("doc"), "text")
    pieces = _join_lists(keyed, wanted, "wanted", "inner").select("text", "wanted").mapInPandas(
        cut, "anchor bigint, whole bigint, copies bigint, windows int, lead int, piece binary"
    )
    resolved = _resolve(saved(pieces.dropDuplicates(["anchor", "whole"])), length)
    removed = shared.where("not mixed").select("doc", "start", (F.col("start") + F.col("windows") - 1 + length).alias("end")).unionAll(
        mixed.join(resolved, ["anchor", "whole"]).select(
            "doc", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + length).alias("end")
        )
    )

    spans = merge_touching(removed, ["doc"], "start", "end")
    return spans.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def kept_bytes(text: str | None, spans) -> bytes:
    """A text's bytes without the given spans."""
    data, at, out = _bytes(text).tobytes(), 0, []
    for span in spans if spans is not None else ():
        out.append(data[at : span["start"]])
        at = span["end"]
    return b"".join([*out, data[at:]])


def mark_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add ``repeated_spans``: the maximal runs of bytes to remove from each document (null: none).

    A byte goes if a string of ``length`` bytes that covers it also starts
    anywhere else in the table, the same document included.  Texts are judged as
    UTF-8; null and short texts have no spans, and all rows of a repeated
    document lose what they share.  Columns of ``docs`` are kept as they are,
    but for one of the new column's name, which is replaced.
    """
    plain = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    key = F.xxhash64(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    named = docs.drop("repeated_spans").withColumn("_repeats_of", key)
    spans = repeated_spans(plain, length).select(F.col("doc").alias("_repeats_of"), F.col("spans").alias("repeated_spans"))
    return _join_lists(named, spans, "repeated_spans", "left", "_repeats_of").drop("_repeats_of")


def drop_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Documents without their repeated strings, ``n_chars`` brought up to date.

    A character that loses some of its bytes goes whole.  A document stays even
    if nothing is left of its text.
    """

    @F.pandas_udf("string")
    def kept(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else kept_bytes(t, s).decode("utf-8", "ignore") for t, s in zip(text, spans)])

    marked = mark_repeats(docs, length)
    return marked.select(
        *(
            F.when(F.col("repeated_spans").isNull(), F.col("text")).otherwise(kept("text", "repeated_spans")).alias("text") if c == "text" else c
            for c in docs.columns
            if c != "n_chars"
        )
    ).withColumn("n_chars", F.length("text").cast("bigint")).select(*(dict.fromkeys([*docs.columns, "n_chars"])))


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each stored document without strings of 200 bytes that occur twice."""

    def run(batches):
        for batch in batches:
            kept = [kept_bytes(t, s) for t, s in zip(batch["text"], batch["repeated_spans"])]
            sizes = [len(_bytes(t)) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": sizes,
                    "n_removed": [n - len(k) for n, k in zip(sizes, kept)],
                    "n_spans": [0 if s is None else len(s) for s in batch["repeated_spans"]],
                    "kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept],
                }
            )

    marked = mark_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return marked.mapInPandas(run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
