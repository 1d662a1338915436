"""Chat formatting with any template, and where each turn lies in the text.

A template is a black box that turns a list of turns into one string. It is
rendered for one turn, then for two, and so on: what each rendering adds to the
one before is that turn's span. A template that changes what it wrote for
earlier turns has no such spans; its conversations are marked instead. Two
renderings that differ only in one letter of a turn show where, within its span,
the turn's own words begin and end, which gives the loss mask.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Turn = tuple[str, str]  # role and text

# Strings that common chat templates and tokenizers give a meaning of their own.
MARKS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
# A prefix is rendered for every turn, so long conversations become several samples.
MAX_TURNS = 64

_OPEN, _SAID, _CLOSE = MARKS[:3]
_PLAIN = re.compile("|".join(re.escape(m[0]) + r"\\*" + re.escape(m[1:]) for m in MARKS))
_ESCAPED = re.compile("|".join(re.escape(m[0]) + r"\\+" + re.escape(m[1:]) for m in MARKS))
_TURN = re.compile("(.*?)".join(map(re.escape, (_OPEN, _SAID, _CLOSE))), re.DOTALL)
_SPANS = "array<struct<start: int, end: int>>"


def escape(text: str) -> str:
    """Put a backslash after the first character of every mark in ``text``.
    Marks that have backslashes there already get one more, so nothing is lost."""
    return _PLAIN.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: each turn between marks, marks in texts escaped."""
    return "".join(f"{_OPEN}{escape(role)}{_SAID}{escape(text)}{_CLOSE}\n" for role, text in turns)


def read_turns(text: str) -> list[Turn]:
    """The turns that ``marked_turns`` wrote."""
    return [(unescape(role), unescape(said)) for role, said in _TURN.findall(text)]


class Sample(NamedTuple):
    """A rendered conversation. ``rewritten_by`` is the first turn that changed
    earlier output; spans and loss are then unknown (None)."""

    text: str
    spans: list[tuple[int, int]] | None
    loss: list[tuple[int, int]] | None
    rewritten_by: int | None = None


def render(turns: list[Turn], template: Callable[[list[Turn]], str], learned: Iterable[str] = ("assistant",)) -> Sample:
    """Render ``turns`` and locate each of them, and the texts whose role is in
    ``learned``, by character positions in the result."""
    text, spans, loss = "", [], []
    for i, (role, _) in enumerate(turns):
        longer = template(turns[: i + 1])
        if not longer.startswith(text):
            return Sample(template(turns), None, None, i)
        if role in learned:
            x, y = (template([*turns[:i], (role, letter)])[len(text):] for letter in "xy")
            before, after = len(os.path.commonprefix([x, y])), len(os.path.commonprefix([x[::-1], y[::-1]]))
            loss.append((len(text) + before, len(longer) - after))
        spans.append((len(text), len(longer)))
        text = longer
    return Sample(text, spans, loss)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: StructType, size: int) -> Iterator[pa.RecordBatch]:
    arrow = to_arrow_schema(schema)
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, row)) for row in some], arrow)


def format_conversations(conversations: DataFrame, template: Callable[[list[Turn]], str] = marked_turns,
                         learned: Iterable[str] = ("assistant",), max_turns: int = MAX_TURNS) -> DataFrame:
    """Render every conversation as training text.

    ``conversations`` needs ``conv_id, turn, role, text``. Turns are ordered by
    ``turn`` (nulls first), then role and text; repeated rows are repeated
    turns. Null roles and texts read as empty. Returns ``conv_id, part, text,
    spans, loss, rewritten_by`` (see ``Sample``), one row for every
    ``max_turns`` turns. The parts of a conversation follow each other in one
    partition. No task holds more than one part, however long a conversation is.
    """
    learned = frozenset(learned)
    schema = StructType([conversations.select("conv_id").schema[0], *StructType.fromDDL(
        f"part int, text string, spans {_SPANS}, loss {_SPANS}, rewritten_by int")])

    def samples(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, turns in groupby(rows, key=lambda row: row[0]):
            part = 0
            while some := [(role or "", text or "") for _, role, text in islice(turns, max_turns)]:
                sample = render(some, template, learned)
                places = ([{"start": a, "end": b} for a, b in s] if s is not None else None for s in sample[1:3])
                yield conv_id, part, sample.text, *places, sample.rewritten_by
                part += 1

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(samples(_rows(batches)), schema, 256)

    return (conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
            .mapInArrow(write, schema))


def read_back(samples: DataFrame) -> DataFrame:
    """Fingerprints of what each conversation says, read from its samples alone.

    ``samples`` comes straight from ``format_conversations`` with its default
    template. Returns ``conv_id, n_turns, turns_sha256`` (over role, line
    break, text, line break of every turn), ``loss_chars, loss_sha256`` (the
    unescaped text under the loss mask) and ``formatted_chars``.
    """
    schema = StructType([samples.schema["conv_id"], *StructType.fromDDL(
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")])

    def conversations(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, key=lambda row: row[0]):
            said, learned = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = 0
            for _, text, loss in parts:
                for role, words in read_turns(text):
                    said.update(f"{role}\n{words}\n".encode())
                    n_turns += 1
                for span in loss:
                    words = unescape(text[span["start"]: span["end"]])
                    learned.update(words.encode())
                    loss_chars += len(words)
                chars += len(text)
            yield conv_id, n_turns, said.hexdigest(), loss_chars, learned.hexdigest(), chars

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(conversations(_rows(batches)), schema, 4096)

    return samples.select("conv_id", "text", "loss").mapInArrow(read, schema)
