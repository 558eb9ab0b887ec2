"""Quality filter: perplexity under an interpolated modified Kneser-Ney model.

The model predicts each character from the four before it and is trained on
all trusted text.  Its counts are a table dealt out by the two characters
before the last: a shard holds all that the estimates of its n-grams need but
for the pairs and single characters, which every executor gets.  Documents are
read in chunks; the distinct n-grams of a chunk are joined with the table.
Trusted texts are judged by a model that has not seen them.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.storage import join_ids, saved, table

ORDER = 5
#: Trusted texts are dealt into so many folds; each is scored by a model of the others.
FOLDS = 5
#: Share of a language's trusted texts that stays below its threshold, before the tolerance.
QUANTILE = 0.995
#: Room above the quantile.
TOLERANCE = 1.05
#: Trusted texts of a language that weigh as much as what is usual in all languages.
ENOUGH = 30
#: Shards of the table of counts: so many, or more if one would hold over so many n-grams.
SHARDS, SHARD_GRAMS = 64, 200_000
#: Characters of a chunk, about, and of a piece that is cut into n-grams at once.
CHUNK, PIECE = 24_000_000, 1_000_000

_BITS = np.uint64(21)
_LAST = np.uint64((1 << 21) - 1)


def _key(front: np.ndarray, back: np.ndarray) -> np.ndarray:
    """64-bit hash of n-grams."""
    key = front * np.uint64(0x9E3779B97F4A7C15)
    key ^= key >> np.uint64(32)
    key += back
    key *= np.uint64(0xD6E8FEB86659FD93)
    return key ^ (key >> np.uint64(32))


def grams(texts: list[str | None]):
    """Cut texts into n-grams, piece by piece: number of the text, first three and last two characters of each.

    Every character ends one n-gram; the first ones follow spaces.
    """
    start = 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and size < PIECE:
            size += len(texts[end] or "")
            end += 1
        part = [t or "" for t in texts[start:end]]
        pad = " " * (ORDER - 1)
        points = np.frombuffer((pad + pad.join(part)).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
        number = np.repeat(np.arange(len(part)), [len(t) for t in part])
        at = np.arange(len(number)) + (ORDER - 1) * number
        pairs = (points[:-1] << _BITS) | points[1:]
        yield number + start, ((pairs[:-3] << _BITS) | points[2:-2])[at], pairs[3:][at]
        start = end


def _pack(front: np.ndarray, back: np.ndarray) -> bytes:
    """N-grams as bytes, those of equal place together, so that they compress well."""
    points = np.stack([front >> _BITS * np.uint64(2), front >> _BITS, front, back >> _BITS, back]) & _LAST
    return zlib.compress(np.ascontiguousarray(points.astype("<u4").view(np.uint8).reshape(ORDER, -1, 4).transpose(0, 2, 1)).tobytes(), 1)


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(zlib.decompress(packed), dtype=np.uint8).reshape(ORDER, 4, -1)
    a, b, c, d, e = np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u4")[..., 0].astype(np.uint64)
    return (((a << _BITS) | b) << _BITS) | c, (d << _BITS) | e


def distinct_grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys in ascending order, both parts and counts of the n-grams of some texts."""
    found = []
    for _, front, back in grams(texts):
        codes, keys = pd.factorize(_key(front, back))
        first = np.zeros(len(keys), dtype=np.int64)
        first[codes[::-1]] = np.arange(len(codes))[::-1]
        found.append((keys, front[first], back[first], np.bincount(codes, minlength=len(keys))))
    if not found:
        return (np.zeros(0, dtype=np.uint64),) * 3 + (np.zeros(0, dtype=np.int64),)
    keys, front, back, n = (np.concatenate(x) for x in zip(*found))
    keys, first, at = np.unique(keys, return_index=True, return_inverse=True)
    return keys, front[first], back[first], np.bincount(at, n, minlength=len(keys)).astype(np.int64)


def _shard(front: np.ndarray, back: np.ndarray, shards: int) -> np.ndarray:
    return (_key(front & _LAST, back >> _BITS) % np.uint64(shards)).astype(np.int64)


def count_grams(texts: DataFrame) -> DataFrame:
    """``front``, ``back``, ``fold`` and ``n`` of the n-grams of all texts.

    Each task sums its own before the shuffle; the folds' counts of an n-gram travel in one row.
    """
    folds = [f"n{fold}" for fold in range(FOLDS)]

    def run(batches):
        for batch in batches:
            found = [distinct_grams(batch.loc[batch["fold"] == fold, "text"].tolist()) for fold in range(FOLDS)]
            keys, front, back, n = (np.concatenate(x) for x in zip(*found))
            keys, first, at = np.unique(keys, return_index=True, return_inverse=True)
            counts = np.zeros((FOLDS, len(keys)), dtype=np.int64)
            counts[np.repeat(np.arange(FOLDS), [len(f[0]) for f in found]), at] = n
            yield pd.DataFrame({"front": front[first].astype(np.int64), "back": back[first].astype(np.int64), **dict(zip(folds, counts))})

    columns = ", ".join(f"{c} bigint" for c in ("front", "back", *folds))
    summed = saved(texts.select("fold", "text").mapInPandas(run, columns).groupBy("front", "back").agg(*[F.sum(c).alias(c) for c in folds]))
    each = F.array(*[F.struct(F.lit(fold).alias("fold"), F.col(c).alias("n")) for fold, c in enumerate(folds)])
    return summed.select("front", "back", F.inline(each)).where("n > 0")


def deal(counts: DataFrame) -> tuple[DataFrame, int]:
    """Add each n-gram's ``shard``; returns the number of shards too, which grows with the table."""
    shards = max(SHARDS, -(-counts.count() // SHARD_GRAMS))

    @F.pandas_udf("int")
    def shard(front: pd.Series, back: pd.Series) -> pd.Series:
        return pd.Series(_shard(front.to_numpy().astype(np.uint64), back.to_numpy().astype(np.uint64), shards))

    return counts.withColumn("shard", shard("front", "back")), shards


def _taught(rows: pd.DataFrame, model: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-grams and counts of one model: all folds but its own (``FOLDS``: all)."""
    rows = rows[rows["fold"] != model]
    front, back = rows["front"].to_numpy().astype(np.uint64), rows["back"].to_numpy().astype(np.uint64)
    _, first, at = np.unique(_key(front, back), return_index=True, return_inverse=True)
    return front[first], back[first], np.bincount(at, rows["n"], minlength=len(first)).astype(np.int64)


def _shorter(front: np.ndarray, back: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-grams of ``order`` that end the given ones, of one more; each counts as often as different characters come before it."""
    front = front & np.uint64((1 << 21 * max(order - 2, 0)) - 1)
    back = back if order > 1 else back & _LAST
    _, first, n = np.unique(_key(front, back), return_index=True, return_counts=True)
    return front[first], back[first], n


def discounts(of: np.ndarray) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and more, by how many n-grams are counted once to four times."""
    base = of[0] / max(of[0] + 2 * of[1], 1)
    return np.array([0.0] + [min(max(k - (k + 1) * base * of[k] / max(of[k - 1], 1), 0.05), k - 0.05) for k in (1, 2, 3)])


def _times(n: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(n, 5), minlength=6)[1:5]


class Level:
    """Estimates of one order: discounted shares of the n-grams seen, and what their contexts leave to the lower order."""

    def __init__(self, front: np.ndarray, back: np.ndarray, n: np.ndarray, cuts: np.ndarray):
        cut = cuts[np.minimum(n, 3)]
        contexts, at = np.unique(_key(front, back >> _BITS), return_inverse=True)
        totals = np.bincount(at, n)
        keys = _key(front, back)
        order = np.argsort(keys)
        self.shares = keys[order], ((n - cut) / totals[at])[order]
        self.rests = contexts, np.bincount(at, cut) / totals

    def add(self, front: np.ndarray, back: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Probabilities of n-grams' last characters from those of the lower order."""
        return _find(*self.rests, _key(front, back >> _BITS), 1.0) * lower + _find(*self.shares, _key(front, back), 0.0)


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, other: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), other)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], other)


class Base:
    """What all shards of a model share: the discounts of its longer n-grams, its pairs and its single characters."""

    def __init__(self, times: dict[int, np.ndarray], pairs: np.ndarray, n: np.ndarray):
        self.cuts = {order: discounts(of) for order, of in times.items()}
        none = np.zeros(len(pairs), dtype=np.uint64)
        front, single, before = _shorter(none, pairs, 1)
        self.even = 1 / (len(single) + 1)
        self.levels = [Level(front, single, before, discounts(_times(before))), Level(none, pairs, n, discounts(_times(n)))]

    def lower(self, back: np.ndarray) -> np.ndarray:
        """Probability of the last of two characters."""
        none = np.zeros(len(back), dtype=np.uint64)
        single = self.levels[0].add(none, back & _LAST, np.full(len(back), self.even))
        return self.levels[1].add(none, back, single)


def learn_bases(counts: DataFrame) -> list[Base]:
    """The shared part of each model, from the table of counts."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for model in range(FOLDS + 1):
            front, back, n = _taught(rows, model)
            for order in range(ORDER, 2, -1):
                out.append(pd.DataFrame({"model": model, "size": order, "value": np.arange(4), "n": _times(n)}))
                front, back, n = _shorter(front, back, order - 1)
            # a pair has lost what tells the shards apart, and different characters come before it in each
            out.append(pd.DataFrame({"model": model, "size": 2, "value": back.astype(np.int64), "n": n}))
        return pd.concat(out)

    found = counts.groupBy("shard").applyInPandas(run, "model int, size int, value bigint, n bigint")
    rows = found.groupBy("model", "size", "value").agg(F.sum("n").alias("n")).orderBy("model", "size", "value").toPandas()
    bases = []
    for model in range(FOLDS + 1):
        own = rows[rows["model"] == model]
        times = {order: own.loc[own["size"] == order, "n"].to_numpy() for order in range(3, ORDER + 1)}
        pairs = own[own["size"] == 2]
        bases.append(Base(times, pairs["value"].to_numpy().astype(np.uint64), pairs["n"].to_numpy()))
    return bases


def perplexities(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``trusted`` and ``perplexity`` (null without text) of every document.

    ``docs`` also has ``fold``: the one a trusted text belongs to, or ``FOLDS``.
    """
    counts, shards = deal(counts)
    bases = docs.sparkSession.sparkContext.broadcast(learn_bases(counts))
    sizes = {r["fold"]: r["size"] or 0 for r in docs.groupBy("fold").agg(F.sum(F.length("text")).alias("size")).collect()}
    # chunks of one fold each; some more than the size asks for, to occupy all cores
    chunks = [sizes.get(fold, 0) // CHUNK + (16 if fold == FOLDS else 4) for fold in range(FOLDS + 1)]
    many = F.element_at(F.array(*map(F.lit, chunks)), F.col("fold") + 1)
    first = F.element_at(F.array(*(F.lit(sum(chunks[:fold])) for fold in range(FOLDS + 1))), F.col("fold") + 1)
    dealt = docs.withColumn("chunk", (first + F.pmod(F.xxhash64("doc_id", "text"), many)).cast("int")).repartition(sum(chunks), "chunk")

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        _, front, back, _ = distinct_grams(rows["text"].tolist())
        shard = _shard(front, back, shards)
        out = [(s, rows["chunk"].iat[0], rows["fold"].iat[0], _pack(front[shard == s], back[shard == s])) for s in np.unique(shard)]
        return pd.DataFrame(out, columns=["shard", "chunk", "fold", "grams"])

    def answer(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for model, questions in asked.groupby("fold"):
            base, levels = bases.value[model], []
            front, back, n = _taught(rows, model)
            for order in range(ORDER, 2, -1):
                levels.insert(0, Level(front, back, n, base.cuts[order]))
                front, back, n = _shorter(front, back, order - 1)
            for question in questions.itertuples():
                front, back = _unpack(question.grams)
                chance = base.lower(back)
                for order, level in enumerate(levels, 3):
                    chance = level.add(front & np.uint64((1 << 21 * (order - 2)) - 1), back, chance)
                out.append((question.chunk, question.shard, (-np.log(chance)).astype(np.float32).tobytes()))
        return pd.DataFrame(out, columns=["chunk", "shard", "surprise"])

    def judge(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        texts = rows["text"].tolist()
        keys, front, back, _ = distinct_grams(texts)
        shard, surprise = _shard(front, back, shards), np.zeros(len(keys))
        for own in answers.itertuples():
            surprise[shard == own.shard] = np.frombuffer(own.surprise, dtype=np.float32)
        index, sums = pd.Index(keys), np.zeros(len(texts))
        for number, front, back in grams(texts):
            if len(number):
                sums += np.bincount(number, surprise[index.get_indexer(_key(front, back))], minlength=len(texts))
        lengths = np.array([len(t or "") for t in texts])
        means = np.where(lengths > 0, sums / np.maximum(lengths, 1), np.nan)
        return pd.DataFrame({"doc_id": rows["doc_id"], "lang": rows["lang"], "trusted": rows["fold"] < FOLDS, "perplexity": np.exp(means)})

    asked = dealt.groupBy("chunk").applyInPandas(ask, "shard int, chunk int, fold int, grams binary")
    answers = asked.groupBy("shard").cogroup(counts.groupBy("shard")).applyInPandas(answer, "chunk int, shard int, surprise binary")
    scored = dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(judge, "doc_id bigint, lang string, trusted boolean, perplexity double")
    return scored.withColumn("perplexity", F.nanvl("perplexity", F.lit(None).cast("double")))


def judge_quality(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE, tolerance: float = TOLERANCE) -> DataFrame:
    """Decide for each document whether it reads like trusted text of its language.

    ``labels`` marks trusted documents with ``quality`` 1.  Their text trains
    the model; a model finds what it has seen too easy, so each of them is
    scored by one trained without its fold.  Returns ``doc_id``, ``lang``,
    ``perplexity``, ``threshold`` (the quantile of the language's trusted
    documents, raised towards what is usual in all languages where they are few,
    times ``tolerance``; the quantile of all of them where the language is
    unknown or has none) and ``accepted``.  Null and empty texts have no
    perplexity and are not accepted; without trusted text every other document
    is.  Repeated rows are judged each; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("lang").cast("string"), F.col("text").cast("string"))
    trusted_ids = saved(
        labels.where("quality = 1 and doc_id is not null").select(F.col("doc_id").cast("bigint")).distinct()
        .withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int"))
    )
    counts = count_grams(join_ids(docs, trusted_ids, "inner"))
    if not counts.take(1):
        return docs.select("doc_id", "lang", F.lit(None).cast("double").alias("perplexity"), F.lit(None).cast("double").alias("threshold"), F.coalesce(F.length("text") > 0, F.lit(False)).alias("accepted"))
    folded = join_ids(docs, trusted_ids, "left").withColumn("fold", F.coalesce("fold", F.lit(FOLDS)))
    scored = saved(perplexities(folded, counts))
    known = scored.where("trusted and perplexity is not null")
    cut = lambda value: F.percentile_approx(value, F.lit(quantile), F.lit(10_000))
    by_language = saved(
        known.where("lang is not null").groupBy("lang")
        .agg(cut("perplexity").alias("own"), F.percentile_approx("perplexity", 0.5).alias("middle"), F.count("*").alias("n"))
    )
    # few texts don't show how far a language's perplexities reach above their middle; all languages together do
    reach = known.join(F.broadcast(by_language), "lang").agg(cut(F.col("perplexity") / F.col("middle"))).first()[0]
    usual = F.col("middle") * F.lit(reach).cast("double")
    own = F.greatest("own", (F.col("n") * F.col("own") + ENOUGH * usual) / (F.col("n") + ENOUGH))
    threshold = F.coalesce(own, F.lit(known.agg(cut("perplexity")).first()[0]).cast("double")) * tolerance
    return scored.join(F.broadcast(by_language), "lang", "left").select(
        "doc_id", "lang", "perplexity", threshold.alias("threshold"), F.coalesce(F.col("perplexity") <= threshold, F.lit(False)).alias("accepted")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity and decision for every stored document."""
    return judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
