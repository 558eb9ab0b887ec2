"""Best-fit packing of tokenized documents into training sequences.

A sequence has several capacities: tokens, documents and attention cost (the
sum of squared lengths, as each document attends only to itself).  Every piece
goes to the open sequence that has room in all of them and suits it best.
"""

from __future__ import annotations

import math
import os
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.encoding import encoder, share_file
from marketlake.llm.storage import saved, table

END_ID = 1
SEQUENCE_TOKENS = 4096
#: Pieces packed together; each group leaves at most a few sequences half full.
GROUP_PIECES = 20_000

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Tokenize whole texts, add ``end_id`` and cut what is longer than a sequence."""
    name = share_file(docs.sparkSession, tokenizer_file)
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches):
        encode = encoder(name).encode
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * sequence_tokens)):
                    part = ids[at : at + 4 * sequence_tokens]
                    out.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInPandas(run, PIECES)


def best_fit(lengths: np.ndarray, capacity: tuple[float, float, float], weights: tuple[float, float, float], rule: str = "norm"):
    """Sequence number and offset of each piece, longest pieces first.

    Demands and residual capacities are vectors (tokens, documents, attention
    cost) in shares of the capacity.  Rule ``norm`` takes the sequence whose
    weighted residual is smallest after the piece is in; ``dot`` the one with
    the largest weighted dot product of residual and demand.  A piece that fits
    nowhere opens a sequence.
    """
    demand = np.column_stack([lengths, np.ones(len(lengths)), lengths.astype(np.float64) ** 2]) / capacity
    if len(demand) and demand.max() > 1 + 1e-12:
        raise ValueError("a piece is larger than a sequence's capacity")
    weights = np.asarray(weights, dtype=np.float64)
    left = np.empty((len(lengths), 3))
    used = np.zeros(len(lengths), dtype=np.int64)
    owner, numbers, offsets = np.empty(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    open_count = opened = 0
    least = demand.min(axis=0) if len(demand) else None
    for item in np.argsort(-lengths, kind="stable"):
        need = demand[item]
        room = left[:open_count]
        fits = np.flatnonzero((room >= need - 1e-12).all(axis=1))
        if len(fits):
            if rule == "norm":
                score = -(((room[fits] - need) ** 2) @ weights)
            else:
                score = room[fits] @ (weights * need)
            at = fits[np.argmax(score)]
        else:
            at, open_count = open_count, open_count + 1
            left[at], used[at], owner[at] = 1.0, 0, opened
            opened += 1
        numbers[item], offsets[item] = owner[at], used[at]
        left[at] -= need
        used[at] += lengths[item]
        if (left[at] < least - 1e-12).any():  # nothing fits any more: close it
            open_count -= 1
            left[at], used[at], owner[at] = left[open_count], used[open_count], owner[open_count]
    return numbers, offsets


def pack(
    pieces: DataFrame,
    sequence_tokens: int = SEQUENCE_TOKENS,
    max_documents: int = SEQUENCE_TOKENS,
    max_attention: float | None = None,
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001),
    rule: str = "norm",
) -> DataFrame:
    """Place every piece in a sequence: adds ``sequence_id`` and ``offset``.

    Full pieces have a sequence to themselves.  The others are dealt at random
    into groups of about ``GROUP_PIECES``, packed side by side.  By default only
    the token capacity binds, so that sequences are as few as possible.
    """
    pieces = saved(pieces)
    full = F.col("length") >= sequence_tokens
    groups = max(1, math.ceil(pieces.where(~full).count() / GROUP_PIECES))
    capacity = (float(sequence_tokens), float(max_documents), float(max_attention or sequence_tokens**2))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=[False, True, True, True], ignore_index=True)
        numbers, offsets = best_fit(rows["length"].to_numpy(), capacity, weights, rule)
        return rows.assign(sequence_id=numbers * groups + rows["part"], offset=offsets).drop(columns="part")

    placed = PIECES + ", sequence_id bigint, offset bigint"
    dealt = pieces.where(~full).withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    packed = dealt.groupBy("part").applyInPandas(run, placed)
    alone = pieces.where(full).select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    return packed.unionAll(alone)


def pack_documents(docs: DataFrame, tokenizer_file: str, **limits) -> DataFrame:
    """Tokenize documents and pack them; one row per piece.

    A null text counts as empty and so has only the end id.  Repeated rows are
    packed as often as they come; a null ``doc_id`` stays null.  An empty table
    gives no rows.
    """
    return pack(token_pieces(docs, tokenizer_file), **limits)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents in sequences of at most 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
