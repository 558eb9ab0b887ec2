"""Language identification with language-bitmask n-gram filters.

A bit-sliced Bloom filter keeps one mask of languages in each cell.  Looking up
an n-gram in a few cells and intersecting the masks returns all languages that
contain it at once.  Each language's hits over a text, corrected for the false
positives its filter must give, decide.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.storage import saved, table

UNKNOWN = "und"
GRAM = 4
CELLS = 1 << 19
PROBES = 3
#: Documents of each language that teach the filters, about.
TAUGHT = 3_000
#: An n-gram belongs to a language with this share of its highest rate anywhere.
PRESENT = 0.2
LEAST_COUNT = 3
#: Languages in one mask; more have further masks.
MASKED = 63

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
_SPACE = 32


def letter_table() -> np.ndarray:
    """Lower-case code point of each letter, a space for everything else (basic plane)."""
    points = np.full(0x10000, _SPACE, dtype=np.uint32)
    for point in range(0x10000):
        if chr(point).isalpha():
            low = chr(point).lower()
            points[point] = ord(low) if len(low) == 1 else point
    return points


def text_grams(text: str | None, letters: np.ndarray) -> np.ndarray:
    """Packed n-grams of a text's letters, with one space between words; none without letters."""
    if not text:
        return np.zeros(0, dtype=np.uint64)
    points = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")
    plain = letters[np.minimum(points, 0xFFFF)]
    if points.max() > 0xFFFF:
        high = np.array([chr(p).isalpha() for p in points[points > 0xFFFF]])
        plain[points > 0xFFFF] = np.where(high, points[points > 0xFFFF], _SPACE)
    blank = plain == _SPACE
    if blank.all():
        return np.zeros(0, dtype=np.uint64)
    keep = np.ones(len(plain), dtype=bool)
    keep[1:] = ~(blank[1:] & blank[:-1])
    plain = plain[keep].astype(np.uint64) & np.uint64(0xFFFF)
    if len(plain) < GRAM:
        plain = np.append(plain, np.full(GRAM - len(plain), _SPACE, dtype=np.uint64))
    packed = plain[: len(plain) - GRAM + 1].copy()
    for i in range(1, GRAM):
        packed = packed << np.uint64(16) | plain[i : len(plain) - GRAM + 1 + i]
    return packed


def _cells(grams: np.ndarray) -> list[np.ndarray]:
    shift = np.uint64(64 - CELLS.bit_length() + 1)
    return [(grams ^ grams >> np.uint64(29)) * m >> shift for m in _MULTIPLIERS[:PROBES]]


class LanguageFilters:
    """Bloom filters of all languages, sliced by bit."""

    def __init__(self, languages: list[str], known: pd.DataFrame):
        self.languages = languages
        self.masks = np.zeros((-(-len(languages) // MASKED), CELLS), dtype=np.uint64)
        self.places = [(i // MASKED, np.uint64(1 << i % MASKED)) for i in range(len(languages))]
        known = dict(tuple(known.groupby("lang")["gram"]))
        for language, (mask, bit) in zip(languages, self.places):
            if language in known:
                for cell in _cells(known[language].to_numpy().view(np.uint64)):
                    self.masks[mask, cell] |= bit
        self.false_rate = np.array([(np.count_nonzero(self.masks[mask] & bit) / CELLS) ** PROBES for mask, bit in self.places])

    def containing(self, grams: np.ndarray) -> np.ndarray:
        """Masks of all languages that contain each n-gram: masks x n-grams."""
        first, *others = _cells(grams)
        found = self.masks[:, first]
        for cell in others:
            found &= self.masks[:, cell]
        return found

    def decide(self, grams: np.ndarray) -> tuple[str, float]:
        """Language with most corrected hits, and its hits against the next one's as a score."""
        if not len(grams):
            return UNKNOWN, 0.0
        found = self.containing(grams)
        hits = np.array([np.count_nonzero(found[mask] & bit) for mask, bit in self.places], dtype=np.float64)
        true = np.maximum((hits - len(grams) * self.false_rate) / (1 - self.false_rate), 0)
        best = int(np.argmax(true))
        rest = float(np.delete(true, best).max(initial=0))
        return self.languages[best], float((true[best] + 0.5) / (true[best] + rest + 1))


_letters: list[np.ndarray] = []


def letters() -> np.ndarray:
    if not _letters:
        _letters.append(letter_table())
    return _letters[0]


def learn_filters(examples: DataFrame, taught: int = TAUGHT) -> LanguageFilters | None:
    """Fit the filters to ``lang`` and ``text`` of about ``taught`` documents a language, picked by a hash of the text."""
    examples = examples.where("lang is not null and length(text) > 0").select("lang", "text")
    sizes = {row["lang"]: row["count"] for row in examples.groupBy("lang").count().collect()}
    languages = sorted(sizes, key=lambda x: (-sizes[x], x))
    if not languages:
        return None
    share = F.create_map(*(F.lit(v) for language in languages for v in (language, int(1_000_000 * min(1.0, taught / sizes[language])))))
    picked = examples.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")])

    def count(batches):
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                grams, n = np.unique(np.concatenate([text_grams(t, letters()) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": language, "gram": grams.view(np.int64), "n": n})

    counts = saved(picked.mapInPandas(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rated = counts.join(F.broadcast(totals), "lang").withColumn("rate", F.col("n") / F.col("total"))
    highest = rated.groupBy("gram").agg(F.max("rate").alias("highest"))
    known = rated.join(highest, "gram").where((F.col("rate") >= PRESENT * F.col("highest")) & (F.col("n") >= LEAST_COUNT))
    return LanguageFilters(languages, known.select("lang", "gram").toPandas())


def identify_languages(docs: DataFrame, filters: LanguageFilters | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every document, from its whole text.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if no filters could be learned.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches):
        for batch in batches:
            known = shared.value
            found = [known.decide(text_grams(t, letters())) if known else (UNKNOWN, 0.0) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInPandas(run, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every stored document; a quarter of them is held out from learning."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify_languages(docs, learn_filters(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
