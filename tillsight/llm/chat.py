"""Chat formatting that can be read back exactly.

A turn becomes ``<|start|>role<|text|>text<|end|>`` and a new line. Control strings begin with ``<|``, and the grammar
allows that nowhere else. A turn is first written as it is and parsed; only if the parser does not return the
same role and text are they escaped, by one more backslash inside each ``<|``, ``<\\|``, ``<\\\\|`` and so on. The parser
takes one backslash out of each such run.

Each turn carries its loss mask: the part of its formatted text that a model learns to write, the text of an assistant.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame

from tillsight.llm.tables import fold_groups, map_slices

PLAIN = r"((?:[^<]|<(?!\|))*+)"
TURN = re.compile(rf"<\|start\|>{PLAIN}<\|text\|>{PLAIN}<\|end\|>\n")
ASSISTANT = "assistant"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def parse(formatted: str) -> list[tuple[str, str]] | None:
    """The (role, text) turns of a formatted conversation; None if it breaks the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        found = TURN.match(formatted, at)
        if not found:
            return None
        turns.append((unescape(found[1]), unescape(found[2])))
        at = found.end()
    return turns


def format_turn(role: str, text: str) -> str:
    plain = f"<|start|>{role}<|text|>{text}<|end|>\n"
    if parse(plain) == [(role, text)]:
        return plain
    escaped = f"<|start|>{escape(role)}<|text|>{escape(text)}<|end|>\n"
    if parse(escaped) != [(role, text)]:
        raise ValueError("a turn cannot be read back from its formatted text")
    return escaped


def loss_mask(role: str, formatted: str) -> tuple[int | None, int | None]:
    """(start, end) of the text in an assistant's formatted turn, in characters; None for other roles."""
    if role != ASSISTANT:
        return None, None
    return TURN.fullmatch(formatted).span(2)


def format_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, formatted, loss_start, loss_end) for every row of ``turns`` (conv_id, turn, role, text).

    A conversation's training text is its rows' ``formatted`` in order of ``turn``. Turns stay
    apart, so a very long conversation never has to fit one row. The loss mask is the characters from
    ``loss_start`` to before ``loss_end``, null where a turn has none. Null roles and texts are empty.
    """
    source = turns.select("conv_id", "turn", "role", "text")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [(role or "", text or "") for role, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
        made = [format_turn(role, text) for role, text in rows]
        masks = [loss_mask(role, formatted) for (role, _), formatted in zip(rows, made)]
        starts, ends = ([mask[i] for mask in masks] for i in (0, 1))
        columns = [*batch.columns[:2], pa.array(made, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())]
        return pa.record_batch(columns, ["conv_id", "turn", "formatted", "loss_start", "loss_end"])

    types = {f.name: f.dataType.simpleString() for f in source.schema}
    schema = f"conv_id {types['conv_id']}, turn {types['turn']}, formatted string, loss_start int, loss_end int"
    return map_slices(source, run, schema)


class _Digest:
    """What one conversation's formatted text says when read back."""

    def __init__(self):
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, formatted: str, loss_start: int | None, loss_end: int | None) -> None:
        self.formatted_chars += len(formatted)
        for role, text in parse(formatted):
            self.n_turns += 1
            self.turns.update(f"{role}\n{text}\n".encode())
        learned = unescape(formatted[loss_start:loss_end]) if loss_end else ""
        self.loss_chars += len(learned)
        self.loss.update(learned.encode())

    def result(self) -> tuple:
        return (
            self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars,
        )


def read_back(formatted: DataFrame) -> DataFrame:
    """One row per conversation with counts and digests of what its formatted text says: all
    turns, and the text under the loss mask.

    Conversations are read in order of turn (rows that repeat a turn: in order of their text). Rows with a
    null ``conv_id`` are one conversation.
    """
    made = {"n_turns": "long", "turns_sha256": "string", "loss_chars": "long", "loss_sha256": "string", "formatted_chars": "long"}
    return fold_groups(formatted, "conv_id", ["turn", "formatted"], ["formatted", "loss_start", "loss_end"], _Digest, made)
