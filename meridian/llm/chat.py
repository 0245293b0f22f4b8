"""Conversations with typed content, written as one training text per turn and read back.

A message is a list of parts: text, images, audio and documents. A writer visits the parts in order. Text
is written as it is, apart from control strings, which are escaped; every other part leaves a placeholder
and an attachment record that says what stands there and how many tokens it takes in the model's input.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.shared import small_batches

PARTS = "array<struct<kind:string,text:string,reference:string,width:int,height:int,seconds:double,pages:int>>"
ATTACHMENTS = "array<struct<kind:string,reference:string,start:int,tokens:long>>"
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
PLACEHOLDER = re.compile(r"<\|[a-z]+\|>")


class TokenRates(NamedTuple):
    """Tokens that attachments take: one for each square of an image, and so many per second and page."""

    image_square: int = 28
    per_second: float = 25.0
    per_page: int = 512


def escaped(text: str) -> str:
    """``text`` without control strings: every ``<|`` gets a backslash inside, and so does every escaped one."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class TurnWriter:
    """Writes one turn by visiting its parts."""

    def __init__(self, role: str, rates: TokenRates) -> None:
        name = role.replace("\\", "\\\\").replace("\n", "\\n")
        self.learned, self.rates = role == "assistant", rates
        self.written, self.pending = [f"<|im_start|>{escaped(name)}\n"], []
        self.length = len(self.written[0])
        self.attachments: list[dict] = []
        self.loss: list[dict] = []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind']}", self.visit_other)(part)

    def visit_text(self, part: dict) -> None:
        self.pending.append(part["text"] or "")  # neighbouring texts are escaped together, as they may join to a control string

    def visit_image(self, part: dict) -> None:
        squares = [math.ceil(max(side or 0, 1) / self.rates.image_square) for side in (part["width"], part["height"])]
        self._attach("image", part, squares[0] * squares[1])

    def visit_audio(self, part: dict) -> None:
        self._attach("audio", part, math.ceil(max(part["seconds"] or 0, 0) * self.rates.per_second))

    def visit_document(self, part: dict) -> None:
        self._attach("document", part, max(part["pages"] or 0, 0) * self.rates.per_page)

    def visit_other(self, part: dict) -> None:
        self._attach("attachment", part, 0)

    def _attach(self, kind: str, part: dict, tokens: int) -> None:
        self._flush()
        self.attachments.append({"kind": kind, "reference": part["reference"], "start": self.length, "tokens": tokens})
        self._write(f"<|{kind}|>")

    def _write(self, text: str) -> None:
        self.written.append(text)
        self.length += len(text)

    def _flush(self) -> None:
        text = escaped("".join(self.pending))
        self.pending = []
        if text and self.learned:
            self.loss.append({"start": self.length, "finish": self.length + len(text)})
        self._write(text)

    def finish(self) -> str:
        self._flush()
        self._write("<|im_end|>\n")
        return "".join(self.written)


def _writes(rates: TokenRates):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, number = pa.string(), pa.int32()
        attachment = pa.struct([("kind", text), ("reference", text), ("start", number), ("tokens", pa.int64())])
        span = pa.struct([("start", number), ("finish", number)])
        for batch in batches:
            formatted, attachments, loss = [], [], []
            for role, parts in zip(batch["role"].to_pylist(), batch["parts"].to_pylist(), strict=True):
                writer = TurnWriter(role or "", rates)
                for part in parts or ():
                    if part is not None:
                        writer.visit(part)
                formatted.append(writer.finish())
                attachments.append(writer.attachments)
                loss.append(writer.loss)
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["turn"], pa.array(formatted, text), pa.array(attachments, pa.list_(attachment)), pa.array(loss, pa.list_(span))],
                ["conv_id", "turn", "formatted", "attachments", "loss"],
            )

    return run


def text_messages(turns: DataFrame) -> DataFrame:
    """Messages with a single text part each, from rows of ``conv_id``, ``turn``, ``role`` and ``text``."""
    blank = {"text": F.coalesce(F.col("text").cast("string"), F.lit("")), "kind": F.lit("text")}
    names = ("kind", "text", "reference", "width", "height", "seconds", "pages")
    part = F.struct(*[blank.get(n, F.lit(None)).alias(n) for n in names])
    return turns.select("conv_id", "turn", "role", F.array(part).cast(PARTS).alias("parts"))


def format_turns(messages: DataFrame, rates: TokenRates = TokenRates()) -> DataFrame:
    """Each message as text: ``conv_id``, ``turn``, ``formatted``, ``attachments``, ``loss``.

    ``messages`` needs ``conv_id``, ``turn``, ``role`` and ``parts`` (see ``PARTS``); other columns are
    ignored. A conversation's training text is its turns' ``formatted`` in order, each complete in itself.
    ``attachments`` list what each placeholder stands for, where it starts and the tokens it expands to.
    ``loss`` marks what a model learns to write: the text of assistants, without marks and placeholders.
    Positions count code points from the start of the turn's text.

    Null roles and texts count as empty, null parts are skipped, and a message without parts is an empty
    turn. Missing sizes count as the smallest possible. Parts of another kind become ``attachment`` with
    no tokens. Repeated rows are turns of their own; an empty table gives an empty result.
    """
    small_batches(messages.sparkSession)
    rows = messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("parts").cast(PARTS))
    return rows.mapInArrow(_writes(rates), f"conv_id long, turn long, formatted string, attachments {ATTACHMENTS}, loss array<struct<start:int,finish:int>>")


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn in a formatted text; placeholders are left out."""
    for turn in TURN.finditer(formatted):
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(turn[1]))
        yield role, "".join(map(unescaped, PLACEHOLDER.split(turn[2])))


class _Reading:
    """What has been read of one conversation: digests and counts, never its text."""

    def __init__(self) -> None:
        self.turns, self.learned = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def add(self, formatted: str, loss: Iterable[dict]) -> None:
        self.chars += len(formatted)
        for role, text in read_turns(formatted):
            self.n_turns += 1
            self.turns.update(f"{role}\n{text}\n".encode())
        for span in loss:
            text = unescaped(formatted[span["start"] : span["finish"]])
            self.loss_chars += len(text)
            self.learned.update(text.encode())

    def row(self, conv_id: int | None) -> tuple:
        return conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.learned.hexdigest(), self.chars


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], list(kinds))

    current, reading = None, None
    for batch in batches:
        done = []
        for conv_id, formatted, loss in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss")), strict=True):
            if reading is None or conv_id != current:
                if reading is not None:
                    done.append(reading.row(current))
                current, reading = conv_id, _Reading()
            reading.add(formatted, loss)
        yield table(done)
    if reading is not None:
        yield table([reading.row(current)])


def conversation_checks(formatted: DataFrame) -> DataFrame:
    """Digests of each conversation as read back from :func:`format_turns`, to hold against its source.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn, ``loss_sha256`` all text under
    the loss marks, of ``loss_chars`` characters; ``formatted_chars`` counts the whole training text. Turns
    are read in order (ties by text, nulls first) as a stream, so a conversation of any length needs no more
    memory than a batch of its turns.
    """
    order = ["conv_id", "turn", "formatted"]
    rows = formatted.select(*order, "loss").repartition("conv_id").sortWithinPartitions(*order)
    return rows.mapInArrow(_read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
