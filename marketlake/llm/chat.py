"""Chat formatting with one training example for each assistant turn.

An example is a conversation up to one assistant turn: all turns before are its
context, and only that reply is trainable.  Control strings inside texts are
escaped, so that the turns can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ASSISTANT = "assistant"
OPEN, CLOSE = "### ", "</turn>"
_CONTROL = re.compile(r"(\\*)(###|</turn>)")
_ESCAPED = re.compile(r"(\\+)(###|</turn>)")

EXAMPLES = "conv_id bigint, example bigint, text string, loss_start bigint, loss_end bigint, complete boolean"
DIGESTS = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

#: Turns whose examples one task writes: a longer conversation is shared out over several.
TURNS_PER_BLOCK = 256
#: Characters of finished examples that a task holds before it hands them on.
BATCH_CHARS = 8_000_000


def escape(text: str) -> str:
    """Put a backslash before control strings, and double those already there."""
    return _CONTROL.sub(r"\1\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text)


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn as formatted text, and where the escaped text lies in it."""
    head = OPEN + role.replace("\\", "\\\\").replace("\n", "\\n") + "\n"
    body = escape(text)
    return f"{head}{body}\n{CLOSE}\n", len(head), len(head) + len(body)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of formatted turns."""
    turns, at = [], 0
    while at < len(text):
        line = text.index("\n", at)
        end = text.index(f"\n{CLOSE}\n", line)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text[at + len(OPEN) : line])
        turns.append((role, unescape(text[line + 1 : end])))
        at = end + len(CLOSE) + 2
    return turns


def training_examples(conversations: DataFrame) -> DataFrame:
    """Expand conversations (``conv_id``, ``turn``, ``role``, ``text``) into one example for each assistant turn.

    ``text`` has all turns up to the reply, ``loss_start`` and ``loss_end`` are
    where the reply lies in it.  ``complete`` marks the example that holds the
    whole conversation; if the last turn isn't a reply, that is one more example
    without a trainable part.  Null texts and roles count as empty; turns of
    equal number are ordered by role and text; rows without a ``conv_id`` are one
    conversation.

    The output grows with the square of a conversation's turns.  Its examples are
    written by blocks of turns, each block with the turns before it, so that a very
    long conversation is the work of many tasks.
    """
    conversation = Window.partitionBy("conv_id")
    rows = conversations.select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    placed = rows.select(
        "conv_id", "role", "text",
        (F.row_number().over(conversation.orderBy("turn", "role", "text")) - 1).alias("place"), F.count("*").over(conversation).alias("turns"),
    )
    blocks = placed.selectExpr("*", f"explode(sequence(place div {TURNS_PER_BLOCK}, (turns - 1) div {TURNS_PER_BLOCK})) block")

    def expand(batches):
        key, written, replies, out, chars = None, "", 0, [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if key != (row["conv_id"], row["block"]):
                    key, written, replies = (row["conv_id"], row["block"]), "", 0
                turn, start, end = render_turn(row["role"], row["text"])
                before, written = len(written), written + turn
                reply, last = row["role"] == ASSISTANT, row["place"] == row["turns"] - 1
                if (reply or last) and row["place"] >= row["block"] * TURNS_PER_BLOCK:
                    out.append({
                        "conv_id": row["conv_id"], "example": replies, "text": written, "complete": last,
                        "loss_start": before + start if reply else None, "loss_end": before + end if reply else None,
                    })
                    chars += len(written)
                replies += reply
                if chars >= BATCH_CHARS:
                    yield _batch(out, EXAMPLES)
                    out, chars = [], 0
        yield _batch(out, EXAMPLES)

    return blocks.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "place").mapInArrow(expand, EXAMPLES)


def _batch(rows: list[dict], columns: str) -> pa.RecordBatch:
    types = {"bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    return pa.RecordBatch.from_pylist(rows, pa.schema([(name, types[kind]) for name, kind in (c.split() for c in columns.split(", "))]))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read training examples back: turns, trainable text and lengths, one row per conversation.

    The turns come from the complete example, the trainable text from every
    example's reply in order; ``formatted_chars`` counts the text of all examples.
    Only replies and complete examples are moved for it.
    """
    parts = examples.select(
        "conv_id", "example", F.length("text").cast("bigint").alias("chars"), F.when(F.col("complete"), F.col("text")).alias("whole"),
        F.expr("substring(text, int(loss_start + 1), int(loss_end - loss_start))").alias("reply"),
    )

    def digest(batches):
        conv, sums, begun = None, None, False
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if not begun or row["conv_id"] != conv:
                    if begun:
                        out.append(_digest(conv, *sums))
                    conv, sums, begun = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0], True
                if row["whole"] is not None:
                    for role, said in read_turns(row["whole"]):
                        sums[0] += 1
                        sums[1].update(f"{role}\n{said}\n".encode())
                if row["reply"] is not None:
                    reply = unescape(row["reply"])
                    sums[2] += len(reply)
                    sums[3].update(reply.encode())
                sums[4] += row["chars"]
            yield _batch(out, DIGESTS)
        if begun:
            yield _batch([_digest(conv, *sums)], DIGESTS)

    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "example").mapInArrow(digest, DIGESTS)


def _digest(conv_id, turns, turns_hash, loss, loss_hash, chars) -> dict:
    return {
        "conv_id": conv_id, "n_turns": turns, "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss, "loss_sha256": loss_hash.hexdigest(), "formatted_chars": chars,
    }
