"""Whole-text tokenization that pays for each distinct word once.

A subword tokenizer splits text into words and merges pieces inside each word
only, so the ids of a text are the ids of its words in order.  Texts are cut
where a word is followed by white space, a place no token crosses, and every
distinct stretch goes through the tokenizers library once per Python worker.
"""

from __future__ import annotations

import re
import struct

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

#: White space in front of a word stays with it; letters end before a comma or a full stop.
STRETCH = re.compile(r"[ \n\t\r]*+(?:[^\W\d_]++(?=[,.])|[^ \n\t\r]++)|[ \n\t\r]+")
#: Other white space could join a run across a cut; such texts are encoded in one call.
OTHER_SPACE = re.compile("[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Special tokens may swallow white space around them.
SPECIAL = "<|"
#: Stretches remembered by a worker; the memory is emptied when it is full.
REMEMBERED = 700_000
LONGEST = 64


def share_file(spark: SparkSession, path: str) -> str:
    """Send a tokenizer file to every executor; returns the name to open it by."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


class WordEncoder(dict):
    """Maps a stretch of text to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.normalizer = self.tokenizer.normalizer
        self.pieces_of = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge = self.tokenizer.model.tokenize

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, stretch: str) -> bytes:
        plain = self.normalizer.normalize_str(stretch) if self.normalizer else stretch
        ids = [token.id for piece, _ in self.pieces_of(plain) for token in self.merge(piece)]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(stretch) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[stretch] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text, packed; empty for null or empty text."""
        if not text:
            return b""
        if SPECIAL in text or OTHER_SPACE.search(text):
            return self.whole(text)
        return b"".join(map(self.__getitem__, STRETCH.findall(text)))


_encoders: dict[str, WordEncoder] = {}


def encoder(shared_name: str) -> WordEncoder:
    """The worker's encoder for a file sent by :func:`share_file`."""
    if shared_name not in _encoders:
        _encoders[shared_name] = WordEncoder(SparkFiles.get(shared_name))
    return _encoders[shared_name]
