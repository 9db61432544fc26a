"""Chat conversations as token sequences with a loss mask.

Every turn becomes ``<|im_start|> role <|im_sep|> text <|im_end|>``.  The control tokens are
reserved ids spliced between separately encoded segments, so no text can produce
them.  Control strings inside a text are also escaped, which keeps the printed form
readable back: ``<``, any backslashes and ``|`` get one more backslash.

The mask covers the tokens of assistant texts.  It is the prefix sum of +1 where such a text
begins and -1 where it ends; a turn's place in its conversation is the prefix sum of the lengths before it.
A conversation is stored turn by turn and read back as a stream, so its length is not bounded by memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tessera.llm.byte_tokens import load

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
CONTROLS = (START, SEPARATOR, END)
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """Make sure that a text holds no control string; ``unescape`` gives it back."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(turns: DataFrame, ranks: bytes) -> DataFrame:
    """Per turn: ``conv_id, turn_no, start, ids, mask``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text counts as empty.
    Turns are numbered from 1 by ``turn``, nulls first, and equal ones by role and text.  ``start`` is
    the token position in the conversation, ``mask`` is 1 for tokens that count towards the loss.
    Rows without ``conv_id`` form one conversation.
    """

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = load(ranks)
        start, separator, end = range(tokens.size, tokens.size + len(CONTROLS))
        for batch in batches:
            roles = batch.column("role").to_pylist()
            heads = tokens.encode([escape(r) for r in roles])
            texts = tokens.encode([escape(t) for t in batch.column("text").to_pylist()])
            ids = [[start, *h, separator, *t, end] for h, t in zip(heads, texts, strict=True)]
            ends = np.cumsum([len(i) for i in ids], dtype=np.int64)
            steps = np.zeros(int(ends[-1]) + 1 if len(ends) else 1, np.int8)
            learned = np.array([r == LEARNED_ROLE for r in roles], bool)
            sizes = np.array([len(t) for t in texts], np.int64)
            np.add.at(steps, (ends - 1 - sizes)[learned], 1)
            np.add.at(steps, (ends - 1)[learned], -1)
            offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
            flat = np.fromiter((i for turn in ids for i in turn), np.int32, int(ends[-1]) if len(ends) else 0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(flat)),
                 pa.ListArray.from_arrays(offsets, pa.array(np.cumsum(steps, dtype=np.int8)[:-1]))],
                names=["conv_id", "turn", "role", "text", "ids", "mask"])

    rows = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    assembled = rows.mapInArrow(
        assemble, "conv_id bigint, turn bigint, role string, text string, ids array<int>, mask array<tinyint>")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return assembled.select("conv_id", F.row_number().over(order).cast("bigint").alias("turn_no"),
                            (F.sum(F.size("ids")).over(so_far) - F.size("ids")).alias("start"), "ids", "mask")


class Conversation:
    """What reading a conversation back has found so far; texts are hashed and let go."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.learned, self.printed = conv_id, 0, 0, 0
        self.all_texts, self.learned_texts = hashlib.sha256(), hashlib.sha256()

    def add(self, role: str, text: str, learned: str, printed: int) -> None:
        self.turns += 1
        self.printed += printed
        self.learned += len(learned)
        self.all_texts.update(f"{role}\n{text}\n".encode())
        self.learned_texts.update(learned.encode())

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "n_turns": self.turns, "turns_sha256": self.all_texts.hexdigest(),
                "loss_chars": self.learned, "loss_sha256": self.learned_texts.hexdigest(),
                "formatted_chars": self.printed}


DIGEST = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                    ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def read_back(formatted: DataFrame, ranks: bytes) -> DataFrame:
    """Decode formatted turns and sum up each conversation, to compare it with its source.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text, line feed of each turn),
    ``loss_chars`` and ``loss_sha256`` (of all text under the mask) and ``formatted_chars``, the
    length of the conversation as printed.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = load(ranks)
        separator = tokens.size + CONTROLS.index(SEPARATOR)
        current, done = None, []
        for batch in batches:
            for conv_id, ids, mask in zip(batch.column("conv_id").to_pylist(), batch.column("ids"),
                                          batch.column("mask"), strict=True):
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = Conversation(conv_id)
                ids, under = ids.values.to_numpy(), mask.values.to_numpy().astype(bool)
                middle = int(np.flatnonzero(ids == separator)[0])
                role, text = tokens.decode(ids[1:middle].tolist()), tokens.decode(ids[middle + 1:-1].tolist())
                current.add(unescape(role), unescape(text), unescape(tokens.decode(ids[under].tolist())),
                            sum(map(len, CONTROLS)) + len(role) + len(text))
            yield pa.RecordBatch.from_pylist(done, DIGEST)
            done = []
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], DIGEST)

    in_order = formatted.select("conv_id", "turn_no", "ids", "mask").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn_no")
    return in_order.mapInArrow(read, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                     "loss_sha256 string, formatted_chars bigint")
