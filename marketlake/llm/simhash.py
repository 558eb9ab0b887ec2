"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy hashing.

The binary Golay code (23, 12) is perfect: every 23-bit word lies within three
bits of exactly one codeword.  Decoding a word and its one-bit neighbours gives
up to six codeword indices, and two words that differ in at most two bits share
at least one of them.  A 64-bit fingerprint is cut into three segments.  Of two
differing bits at most, one segment at least has none, and the segment after it
has two at most; so the pair (segment as it is, codeword index of the next)
brings together all fingerprints within two bits of each other.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.storage import join_ids, saved, table

SEED = 42
#: Widths of the fingerprint's segments, lowest bits first.
SEGMENTS = (22, 21, 21)
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the Golay code.
GENERATOR = 0b101011100011
#: The code corrects three bits; keys of neighbours meet for words two bits apart.
REACH = 2
#: Fingerprints of larger buckets are linked through the words between them.
PAIRED_BUCKET = 64

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACE = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; 0 without words."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8")
    places = (hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACE).ravel()
    ones = np.einsum("pb,bk->pk", np.bincount(places, minlength=2048).reshape(8, 256), _BYTE_BITS).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``simhash`` (bigint) of every document."""

    def run(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "simhash": [fingerprint(t, shingle) for t in batch["text"]]})

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInPandas(run, "doc_id bigint, simhash bigint")


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words, as polynomials, on division by the generator."""
    left = words.copy()
    for bit in range(22, 10, -1):
        left ^= np.where(left >> bit & 1, GENERATOR << (bit - 11), 0)
    return left


def _corrections() -> np.ndarray:
    """The error pattern of up to three bits for each remainder."""
    bits = [0, *(1 << i for i in range(23))]
    errors = np.unique([a | b | c for a in bits for b in bits for c in bits])
    table_of = np.zeros(2048, dtype=np.int64)
    table_of[_remainders(errors)] = errors
    return table_of


_CORRECTIONS = _corrections()
_BALL = np.array([0, *(1 << i for i in range(23))], dtype=np.int64)


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """Indices of the codewords nearest to each word and its one-bit neighbours (24 columns, with repeats)."""
    around = words[:, None] ^ _BALL
    return (around ^ _CORRECTIONS[_remainders(around)]) >> 11


def _keys(batches):
    for batch in batches:
        prints = batch["simhash"].to_numpy(dtype=np.int64)
        shifts = np.cumsum((0, *SEGMENTS))
        parts = [(prints >> int(s)) & ((1 << w) - 1) for s, w in zip(shifts, SEGMENTS)]
        for i, exact in enumerate(parts):
            indices = np.sort(codeword_indices(parts[(i + 1) % 3]), axis=1)
            fresh = np.ones(indices.shape, dtype=bool)
            fresh[:, 1:] = indices[:, 1:] != indices[:, :-1]
            row, col = np.nonzero(fresh)
            yield pd.DataFrame({"bucket": i << 40 | exact[row] << 12 | indices[row, col], "simhash": prints[row]})


def close_fingerprints(prints: DataFrame, max_distance: int = REACH) -> DataFrame:
    """Links (a, b) that join all distinct ``simhash`` values within ``max_distance`` bits.

    Buckets with up to ``PAIRED_BUCKET`` values compare their pairs.  In a
    larger one every value is sent to the words one step away: two values are
    close if and only if they meet at such a word, so linking each to the least
    value there keeps the same components with a number of rows in proportion
    to the bucket.
    """
    if max_distance not in (1, REACH):
        raise ValueError(f"max_distance must be 1 or {REACH}")
    keyed = saved(prints.select("simhash").distinct().mapInPandas(_keys, "bucket bigint, simhash bigint"))
    sizes = keyed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    met = saved(keyed.join(sizes, "bucket"))
    paired = (
        met.where(F.col("size") <= PAIRED_BUCKET)
        .groupBy("bucket")
        .agg(F.collect_list("simhash").alias("others"))
        .select(F.explode("others").alias("a"), "others")
        .select("a", F.explode("others").alias("b"))
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
    )
    # one bit apart: alike once that bit is cleared; two bits apart: alike after one step each
    step = (
        "i -> named_struct('word', simhash ^ shiftleft(1L, i), 'bit', -1)"
        if max_distance == 2
        else "i -> named_struct('word', simhash & ~shiftleft(1L, i), 'bit', i)"
    )
    words = F.expr(f"concat(array(named_struct('word', simhash, 'bit', -1)), transform(sequence(0, 63), {step}))")
    crowded = met.where(F.col("size") > PAIRED_BUCKET).select("simhash").distinct().select("simhash", F.explode(words).alias("word"))
    hubs = crowded.groupBy("word").agg(F.min("simhash").alias("hub"))
    linked = crowded.join(hubs, "word").where("simhash <> hub").select(F.col("hub").alias("a"), F.col("simhash").alias("b"))
    return paired.unionAll(linked).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_distance: int = REACH) -> DataFrame:
    """Group documents whose fingerprints link at ``max_distance`` bits or fewer.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest ``doc_id`` reachable by links.  Null and
    empty texts have fingerprint zero and are linked like any other.  A
    document without an id links with nothing and has a null ``component_id``;
    repeated rows are returned as often as they come.  Other columns of
    ``docs`` are ignored.
    """
    prints = saved(fingerprints(docs, shingle))
    firsts = prints.where("doc_id is not null").groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    firsts = saved(firsts)
    links = close_fingerprints(firsts, max_distance)
    by_id = links.join(firsts.select(F.col("simhash").alias("a"), F.col("first_id").alias("id_a")), "a").join(
        firsts.select(F.col("simhash").alias("b"), F.col("first_id").alias("id_b")), "b"
    )
    groups = connected_components(by_id.select("id_a", "id_b"))
    classes = firsts.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "simhash", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(classes, "simhash", "left").select(
        "doc_id",
        F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = REACH) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each near-duplicate group, once.

    Documents without an id can't be told apart and stay.
    """
    groups = near_duplicate_groups(docs, shingle, max_distance).where("doc_id is not null")
    ids = saved(groups.groupBy("doc_id").agg(F.count("*").alias("n"), F.min("component_id").alias("component_id")))
    kept = join_ids(docs, ids.where("doc_id <> component_id").select("doc_id"), "left_anti")
    again = ids.where("n > 1").select("doc_id")
    if not again.take(1):
        return kept
    return join_ids(kept, again, "left_anti").unionByName(join_ids(kept, again, "left_semi").dropDuplicates(["doc_id"]))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the stored documents: 3-word shingles, two bits."""
    return near_duplicate_groups(table(spark, folder, "documents"), shingle=3, max_distance=2)
