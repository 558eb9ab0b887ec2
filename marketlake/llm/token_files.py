"""Token-id files with Elias-Fano encoded document boundaries.

A block holds the concatenated ids of consecutive documents and where each
document ends.  The ends rise, so they are split into low bits, stored as they
are, and high bits in unary: about two bits a document more than the low bits.
A count of ones for each byte finds any document's offset without decoding the
others.  Blocks are rows of a Parquet dataset, which commits them together,
survives repeated tasks and can lie in any store that Spark writes to.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.encoding import encoder, share_file
from marketlake.llm.storage import table
from marketlake.session import checkpoint_root

END_ID = 0
MAGIC = b"EFT1"
#: Magic, bytes of an id, low bits, documents, documents without an id, ids, bytes of high bits.
HEADER = struct.Struct("<4sBBxxQQQQ")
#: Ids in a block, about; a longer document has a block to itself.
BLOCK_IDS = 1_000_000
BLOCKS = "part int, block int, documents bigint, ids_before bigint, ids bigint, payload binary"

_ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
#: Place of the k-th one in each byte.
_PLACE = np.argsort(1 - _ONES, axis=1, kind="stable").astype(np.int64)
_COUNT = _ONES.sum(axis=1).astype(np.int64)


class EliasFano:
    """A rising sequence of numbers from 0 on, in about 2 + log2(largest / length) bits each."""

    def __init__(self, low_bits: int, low: np.ndarray, high: np.ndarray, length: int):
        self.low_bits, self.low, self.high, self.length = low_bits, low, high, length
        self.before = np.concatenate([[0], np.cumsum(_COUNT[high])])

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        low = np.packbits((values[:, None] >> np.arange(low_bits) & 1).astype(np.uint8), bitorder="little")
        ones = (values >> low_bits) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
        bits[ones] = 1
        return cls(low_bits, low, np.packbits(bits, bitorder="little"), n)

    def select(self, index: np.ndarray) -> np.ndarray:
        """Numbers at the given places."""
        byte = np.searchsorted(self.before, index, side="right") - 1
        one = byte * 8 + _PLACE[self.high[byte], index - self.before[byte]]
        out = (one - index) << self.low_bits
        for bit in range(self.low_bits):
            at = index * self.low_bits + bit
            out |= (self.low[at >> 3] >> (at & 7) & 1).astype(np.int64) << bit
        return out


def encode_block(doc_ids: list[int | None], encoded: list[bytes], width: int) -> bytes:
    """One block; ``encoded`` has each document's ids as little-endian unsigned 32-bit integers."""
    ends = EliasFano.encode(np.cumsum([len(e) // 4 for e in encoded], dtype=np.int64))
    ids = np.frombuffer(b"".join(encoded), dtype="<u4")
    named = [d for d in doc_ids if d is not None]
    head = HEADER.pack(MAGIC, width, ends.low_bits, len(doc_ids), len(doc_ids) - len(named), len(ids), len(ends.high))
    return b"".join([head, np.array(named, dtype="<i8").tobytes(), ends.low.tobytes(), ends.high.tobytes(), ids.astype(f"<u{width}").tobytes()])


def decode_block(payload: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Document ids (those without one first), ends of the documents, and the concatenated ids."""
    magic, width, low_bits, documents, nameless, ids, high = HEADER.unpack_from(payload)
    if magic != MAGIC:
        raise ValueError("not a token block")
    at = HEADER.size
    names = np.frombuffer(payload, "<i8", documents - nameless, at)
    at += names.nbytes
    low = np.frombuffer(payload, np.uint8, -(-documents * low_bits // 8), at)
    at += low.nbytes
    unary = np.frombuffer(payload, np.uint8, high, at)
    ends = EliasFano(low_bits, low, unary, documents).select(np.arange(documents))
    return [None] * nameless + names.tolist(), ends, np.frombuffer(payload, f"<u{width}", ids, at + high)


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID) -> None:
    """Tokenize whole texts and write them to ``path`` in ascending order of ``doc_id``.

    Each document ends with ``end_id``, so a null or empty text has just that.
    Documents without an id come first; rows with equal ids follow each other
    in the order of their texts.  Other columns are ignored.
    """
    name = share_file(docs.sparkSession, tokenizer_file)
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches):
        encode, part = encoder(name).encode, TaskContext.get().partitionId()
        width = 2 if max(encoder(name).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        names, held, size, before, block = [], [], 0, 0, 0

        def flush():
            return pd.DataFrame([(part, block, len(names), before, size, encode_block(names, held, width))], columns=["part", "block", "documents", "ids_before", "ids", "payload"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                names.append(None if doc_id is pd.NA else int(doc_id))
                held.append(encode(text) + end)
                size += len(held[-1]) // 4
                if size >= BLOCK_IDS:
                    yield flush()
                    names, held, size, before, block = [], [], 0, before + size, block + 1
        if names:
            yield flush()

    ordered = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(run, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # one row for each task that wrote
    totals = blocks.groupBy("part").agg(F.sum("ids").alias("ids")).orderBy("part").collect()
    firsts = dict(zip((row["part"] for row in totals), np.cumsum([0, *(row["ids"] for row in totals)]).tolist()))

    def run(batches):
        for batch in batches:
            for part, before, payload in zip(batch["part"], batch["ids_before"], batch["payload"]):
                names, ends, ids = decode_block(payload)
                starts = np.concatenate([[0], ends[:-1]])
                digests = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends)]
                yield pd.DataFrame({"doc_id": pd.array(names, dtype="Int64"), "start": starts + firsts[part] + before, "n_tokens": ends - starts, "ids_crc32": digests})

    return blocks.select("part", "ids_before", "payload").mapInPandas(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored documents as token files and read them back."""
    path = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return read_token_files(spark, path)
