"""Toxicity by the nearest labelled examples.

Examples lie in an inverted index of TF-IDF weights.  A text's cosines with all
of them are summed over the lists of its terms, so the neighbours found are exact.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.storage import join_ids, table

#: Labelled examples of each class in the index, about.
EXAMPLES = 1_500
NEIGHBOURS = 15
#: A term in more than one of so many examples is stored as a full row of weights, not as a list.
FREQUENT = 16
#: Words whose terms a worker remembers.
REMEMBERED = 500_000
#: Words are also indexed by their beginning, so that other endings are recognized.
STEMS = (4, 5)
#: Chi-square from which a term's uneven spread over the classes is hardly chance.
CHANCE = 30.0
#: Weight of the base rate among the votes.
PRIOR_VOTES = 0.5

#: Words are what lies between white space and ASCII punctuation.
_WORD = re.compile(r"[^\s!-/:-@\[-`{-~]+")


def words(text: str | None) -> dict[str, int]:
    """Words of a text in lower case and how often they occur."""
    return Counter(_WORD.findall((text or "").lower()))


def terms_of(word: str) -> list[str]:
    """What a word is indexed by: itself, and its beginnings marked by a star."""
    return [word, *[word[:stem] + "*" for stem in STEMS if len(word) > stem]]


def term_counts(text: str | None) -> dict[str, int]:
    """Terms of a text and how often they occur."""
    counts: dict[str, int] = {}
    for word, n in words(text).items():
        for term in terms_of(word):
            counts[term] = counts.get(term, 0) + n
    return counts


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class ExampleIndex:
    """Inverted index of labelled examples with all of their terms.

    A term weighs by its frequency in the text, by its rarity and by how unevenly
    it is spread over the classes; no term is left out.  For each term the index
    lists the examples that have it with its weight there.
    """

    def __init__(self, texts: list[str], toxic: np.ndarray, base_rate: float):
        order = np.argsort(-toxic, kind="stable")
        self.order, self.toxic = order, toxic[order].astype(np.float64)
        self.terms: dict[str, int] = {}
        term, example, count = [], [], []
        for number, i in enumerate(order.tolist()):
            bag = term_counts(texts[i])
            term += [self.terms.setdefault(t, len(self.terms)) for t in bag]
            example += [number] * len(bag)
            count += bag.values()
        term, example, count = (np.array(x, dtype=np.int64) for x in (term, example, count))
        size, total = len(self.terms), len(texts)
        seen = np.bincount(term, minlength=size)
        with_label = np.bincount(term, self.toxic[example], minlength=size)
        self.weight = (np.log((1 + total) / (1 + seen)) + 1) * self._spread(with_label, seen - with_label, self.toxic.sum(), total)
        values = (1 + np.log(np.maximum(count, 1))) * self.weight[term]
        lengths = np.sqrt(np.bincount(example, values**2, minlength=total))
        values = values / np.maximum(lengths, 1e-12)[example]
        frequent = np.flatnonzero(seen * FREQUENT > total)
        self.full_row = np.full(size, -1)
        self.full_row[frequent] = np.arange(len(frequent))
        self.full = np.zeros((len(frequent), total), dtype=np.float32)
        listed = self.full_row[term] < 0
        self.full[self.full_row[term[~listed]], example[~listed]] = values[~listed]
        term, example, values = term[listed], example[listed], values[listed]
        place = np.lexsort((example, term))
        self.example, self.value = example[place].astype(np.int32), values[place].astype(np.float32)
        self.term_size = np.bincount(term, minlength=size)
        self.term_start = np.cumsum(self.term_size) - self.term_size
        self.met: dict[str, list[int]] = {}
        self.base_rate = base_rate
        share = self.toxic.mean() if total else 0.5
        # examples stand for as many documents as were labelled, whatever their share in the index
        self.stands_for = np.where(self.toxic == 1, base_rate / max(share, 1e-9), (1 - base_rate) / max(1 - share, 1e-9))

    @staticmethod
    def _spread(a: np.ndarray, b: np.ndarray, toxic: float, total: int) -> np.ndarray:
        """Weight of a term in ``a`` toxic and ``b`` other examples: chi-square, damped where chance explains it.

        With a single class no term can tell them apart and all weigh the same.
        """
        other = total - toxic
        if not toxic or not other:
            return np.ones(len(a))
        chi = total * (a * (other - b) - b * (toxic - a)) ** 2 / (toxic * other * (a + b) * np.maximum(total - a - b, 1))
        return (chi + 1e-3) ** 2 / (chi + CHANCE)

    def _rows(self, word: str) -> list[int]:
        """Numbers of the indexed terms of a word."""
        if word not in self.met:
            if len(self.met) >= REMEMBERED:
                self.met.clear()
            self.met[word] = [self.terms[t] for t in terms_of(word) if t in self.terms]
        return self.met[word]

    def weigh(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Indexed terms of a text and their weights, of length one."""
        bag = words(text)
        found = [self._rows(word) for word in bag]
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        rows, first, place = np.unique(np.fromiter(chain.from_iterable(found), dtype=np.int64), return_index=True, return_inverse=True)
        counts = np.bincount(place, np.repeat(np.fromiter(bag.values(), dtype=np.int64, count=len(bag)), sizes), minlength=len(rows))
        as_met = np.argsort(first)
        rows, counts = rows[as_met], counts[as_met]
        values = (1 + np.log(counts)) * self.weight[rows]
        return rows, values / max(np.linalg.norm(values), 1e-12)

    def nearest(self, rows: np.ndarray, values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of highest cosine (ties: first in the index), without those at zero."""
        full = self.full_row[rows]
        whole, of_whole = full[full >= 0], values[full >= 0].astype(np.float32)
        rows, values = rows[full < 0], values[full < 0]
        sizes = self.term_size[rows]
        postings = _ranges(self.term_start[rows], sizes)
        cosines = np.bincount(self.example[postings], np.repeat(values, sizes) * self.value[postings], minlength=len(self.toxic))
        cosines = cosines + of_whole @ self.full[whole]
        least = np.partition(cosines, -k)[-k] if len(cosines) > k else 0.0
        near = np.flatnonzero((cosines >= least) & (cosines > 0))
        best = near[np.argsort(-cosines[near], kind="stable")[:k]]
        return best, cosines[best]

    def score(self, text: str | None) -> tuple[float, list[int], list[float]]:
        """Probability of label 1, the examples that voted and their cosines."""
        ids, cosines = self.nearest(*self.weigh(text), NEIGHBOURS)
        votes = self.stands_for[ids] * cosines / (1.05 - np.minimum(cosines, 1))
        prior = PRIOR_VOTES * self.base_rate
        score = (float(votes @ self.toxic[ids]) + prior) / (float(votes.sum()) + PRIOR_VOTES)
        return score, self.order[ids].tolist(), cosines.tolist()


def learn_examples(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> tuple[ExampleIndex, list[int]]:
    """Index about ``examples`` labelled documents of each class; returns it with their ids.

    Labels that are null or contradict each other are left out.
    """
    agreed = (
        labels.where("toxic in (0, 1) and doc_id is not null")
        .groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
        .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
        .where("toxic = most")
        .drop("most")
    )
    sizes = {row["toxic"]: row["count"] for row in agreed.groupBy("toxic").count().collect()}
    total = max(sum(sizes.values()), 1)
    share = F.when(F.col("toxic") == 1, min(1.0, examples / max(sizes.get(1, 0), 1))).otherwise(min(1.0, examples / max(sizes.get(0, 0), 1)))
    picked = agreed.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where("text is not null")
    rows = join_ids(texts, picked, "inner").orderBy("doc_id", "text").toPandas()
    index = ExampleIndex(rows["text"].tolist(), rows["toxic"].to_numpy(), sizes.get(1, 0) / total)
    return index, rows["doc_id"].tolist()


def score_toxicity(docs: DataFrame, index: ExampleIndex, example_ids: list[int]) -> DataFrame:
    """Score every document's whole text.

    Returns ``doc_id``, ``score``, ``predicted`` (1 from a score of 0.5)
    and ``evidence`` (nearest examples with cosine).  A null or empty text, or
    one without a term of any example, gets the base rate; so do all texts if
    nothing is labelled (then 0), and with a single class that class is the only
    answer.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((index, example_ids))

    def run(batches):
        for batch in batches:
            index, names = shared.value
            scores = {t: index.score(t) for t in batch["text"].unique()}  # copies of a text are scored once
            found = [scores[t] for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "score": [f[0] for f in found],
                    "predicted": [int(f[0] >= 0.5) for f in found],
                    "evidence": [[{"doc_id": names[i], "cosine": c} for i, c in zip(f[1], f[2])] for f in found],
                }
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInPandas(
        run, "doc_id bigint, score double, predicted int, evidence array<struct<doc_id: bigint, cosine: double>>"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every stored document; a fifth of the labels is held out from learning."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    index, ids = learn_examples(docs, labels.where(~held_out))
    scored = score_toxicity(docs, index, ids)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "evidence")
