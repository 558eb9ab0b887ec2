"""Runs of words that repeat with a period, found at several scales.

A run is a stretch of words that goes through one period at least four times.
Periods of a few words are found by comparing the text with itself at each lag.
For longer ones every scale covers the periods from its window's width up to
twice that.  Inside a run the hashes of word groups come back after one period,
and so do the smallest hashes of the windows: two neighbouring minima of equal
hash tell the period and where to look, and the run is extended from there by
comparing the words themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Periods a run goes through at least; the windows are laid out for this number.
REPEATS = 4
#: Words of the shortest run.
SHORTEST = 6
#: Width of the smallest scale's windows; shorter periods are found lag by lag.
FIRST_WIDTH = 8
#: Words searched at once; a longer text is searched alone.
WORDS_AT_ONCE = 1 << 20

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def _of_windows(pick, keys: np.ndarray, width: int) -> np.ndarray:
    """Smallest or largest of every ``width`` neighbouring keys; ``width`` is a power of two."""
    reach = 1
    while reach < width:
        keys = pick(keys[:-reach], keys[reach:])
        reach *= 2
    return keys


def _equal_ahead(left: np.ndarray, right: np.ndarray) -> int:
    """Number of equal values at the beginning of both."""
    at, size, n = 0, 64, min(len(left), len(right))
    while at < n:
        stop = min(at + size, n)
        differ = left[at:stop] != right[at:stop]
        first = int(differ.argmax())
        if differ[first]:
            return at + first
        at, size = stop, size * 2
    return n


def _repeats_sooner(words: np.ndarray, start: int, period: int) -> bool:
    """Whether the run at ``start`` also has a shorter period; only a divisor can be one."""
    own = words[start : start + period]
    return any(
        period % part == 0 and np.array_equal(own, words[start + part : start + part + period]) for part in range(1, period // 2 + 1)
    )


def _pairs_of_minima(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of neighbouring window minima of equal hash, for distances from ``width`` to twice that."""
    least = _of_windows(np.minimum, hashes, width)
    edge = np.zeros(width - 1, dtype=np.uint64)
    minima = np.flatnonzero(_of_windows(np.maximum, np.concatenate([edge, least, edge]), width) == hashes)
    order = np.argsort(hashes[minima], kind="stable")
    place, key = minima[order], hashes[minima][order]
    distance = place[1:] - place[:-1]
    paired = (key[1:] == key[:-1]) & (distance >= width) & (distance < 2 * width)
    return place[:-1][paired], distance[paired]


def periodic_runs(words: np.ndarray, texts: list[int]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of all runs in texts laid end to end.

    ``words`` holds a number for each word and one that occurs nowhere else after
    each text.  ``texts`` has the number of words of each text, longest first.
    """
    found = []

    def keep(low: int, high: int, period: int) -> None:
        # words equal the one a period later from low to high
        length = high - low + period
        if length >= max(SHORTEST, REPEATS * period) and not _repeats_sooner(words, low, period):
            found.append((low, length, period))

    for lag in range(1, min(FIRST_WIDTH, len(words))):
        same = np.concatenate([[False], words[lag:] == words[:-lag], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        long = np.flatnonzero(edges[1::2] - edges[::2] >= max(SHORTEST - lag, (REPEATS - 1) * lag))
        for low, high in zip(edges[::2][long].tolist(), edges[1::2][long].tolist()):
            keep(low, high, lag)

    ends = np.cumsum(np.array(texts, dtype=np.int64) + 1)
    sizes = -np.array(texts, dtype=np.int64)
    width, group, hashes = FIRST_WIDTH, 1, _mixed(words.astype(np.uint64))
    while True:
        roomy = int(np.searchsorted(sizes, -REPEATS * width, side="right"))  # texts with room for such a run come first
        if not roomy:
            return found
        hashes = hashes[: ends[roomy - 1]]
        while group < 2 * width:
            hashes = _mixed(hashes[:-group] * np.uint64(0x9E3779B97F4A7C15) + hashes[group:])
            group *= 2
        places, distances = _pairs_of_minima(hashes, width)
        order = np.lexsort((places, distances))
        last, covered = 0, 0
        for at, lag in zip(places[order].tolist(), distances[order].tolist()):
            if lag == last and at < covered:
                continue
            last, covered = lag, at + _equal_ahead(words[at:], words[at + lag :])
            keep(at - _equal_ahead(words[:at][::-1], words[: at + lag][::-1]), covered, lag)
        width *= 2


def _search(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Runs of each text, by start and period."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    names: dict[bytes, int] = {}
    numbers: list[int] = []
    for rank, i in enumerate(order):
        numbers.extend([names.setdefault(word, len(names)) for word in texts[i]])
        numbers.append(-1 - rank)
    sizes = [len(texts[i]) for i in order]
    starts = np.concatenate([[0], np.cumsum(np.array(sizes, dtype=np.int64) + 1)])
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in periodic_runs(np.array(numbers, dtype=np.int64), sizes):
        rank = int(np.searchsorted(starts, start, side="right")) - 1
        runs[order[rank]].append((start - int(starts[rank]), length, period))
    return [sorted(r, key=lambda run: (run[0], run[2])) for r in runs]


def _once(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """Words joined by a space, of each run its first period only."""
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words).decode("utf-8", "surrogatepass")


def _portions(texts: list[list[bytes]]):
    """Neighbouring texts of about ``WORDS_AT_ONCE`` words in all."""
    held, size = [], 0
    for words in texts:
        if held and size + len(words) > WORDS_AT_ONCE:
            yield held
            held, size = [], 0
        held.append(words)
        size += len(words)
    if held:
        yield held


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """Find repeated stretches in every document's whole text.

    Words are what stands between ASCII white space.  Returns ``doc_id``,
    ``n_words``, ``runs`` (``start`` and ``length`` in words, smallest
    ``period``; by start and period) and ``collapsed``, the words joined by one
    space without the repetitions: a word goes if a run holds it after the run's
    first period.  Null and empty texts have no words, no runs and an empty
    ``collapsed``.  Repeated rows each get their row; other columns are ignored.
    """

    def run(batches):
        for batch in batches:
            texts = [(t or "").encode("utf-8", "surrogatepass").split() for t in batch["text"]]
            runs = [r for portion in _portions(texts) for r in _search(portion)]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": [len(t) for t in texts],
                    "runs": [[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs],
                    "collapsed": [_once(t, r) for t, r in zip(texts, runs)],
                }
            )

    plain = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return plain.mapInPandas(run, f"doc_id bigint, n_words bigint, runs {RUNS}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One row per document with its strongest run and digests of all runs and of the collapsed text.

    The strongest run goes through its period most often (then: smallest start,
    smallest period); without a run its columns are null.
    """
    strongest = F.expr(
        "array_max(transform(runs, r -> named_struct('times', r.length / r.period, 'start', -r.start, 'period', -r.period, 'length', r.length)))"
    )
    listed = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')")
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), strongest.alias("best"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
