"""Packing of tokenized documents into fixed-length training sequences.

Sum-of-squares online packing: a document goes to the fill level that makes the sum of squared
counts of partially filled windows smallest, which keeps a stock of windows of all levels and so
a good place for whatever comes next. A level array holds how many windows are open at each level.

Each task packs its own documents, so nothing is shuffled. When its documents end, the windows
still open are poured together, cutting documents at window ends, and the last remainder is cut
into sequences whose lengths are powers of two: no sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillsight.llm.tables import ROWS_PER_SLICE
from tillsight.llm.tokens import piece_encoder

WINDOW = 2048
END_OF_DOCUMENT = 1
PIECES_PER_BATCH = 2000
TASK_BITS = 36

# A piece: document id, start in the document, packed ids, length of the whole document.
Piece = tuple[int | None, int, bytes, int]


class WindowPacker:
    """Open windows by fill level; closed ones are handed out as lists of pieces."""

    def __init__(self, size: int = WINDOW):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = {}

    def level_for(self, length: int) -> int:
        """The level (0: a new window) whose use leaves the smallest sum of squares."""
        before = self.counts[: self.size - length + 1]
        after = 2 * self.counts[length:] + 1
        after[-1] = 0  # a full window is no longer open
        change = after - 2 * before + 1
        change[0] = after[0]
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        return int(change.argmin())

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece; yields the sequences that are full now."""
        doc, start, ids, total = piece
        step = 4 * self.size
        whole = len(ids) // step * step
        for at in range(0, whole, step):
            yield [(doc, start + at // 4, ids[at : at + step], total)]
        rest = ids[whole:]
        if not rest:
            return
        length = len(rest) // 4
        level = self.level_for(length)
        window = []
        if level:
            window = self.open[level].pop()
            self.counts[level] -= 1
        window.append((doc, start + whole // 4, rest, total))
        if level + length == self.size:
            yield window
        else:
            self.open.setdefault(level + length, []).append(window)
            self.counts[level + length] += 1

    def close(self) -> Iterator[list[Piece]]:
        """Pour the open windows together, fullest first, into full sequences and, at the end,
        sequences of power-of-two lengths."""
        levels = sorted(self.open, reverse=True)
        left = sum(level * len(self.open[level]) for level in levels)
        room = self._next_length(left)
        sequence: list[Piece] = []
        for level in levels:
            for window in self.open[level]:
                for doc, start, ids, total in window:
                    while ids:
                        part, ids = ids[: 4 * room], ids[4 * room :]
                        sequence.append((doc, start, part, total))
                        taken = len(part) // 4
                        start, room, left = start + taken, room - taken, left - taken
                        if room == 0:
                            yield sequence
                            sequence, room = [], self._next_length(left)
        self.open, self.counts[:] = {}, 0

    def _next_length(self, left: int) -> int:
        return self.size if left >= self.size else 1 << max(0, left.bit_length() - 1)


def pack(
    docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text: str = "text", window: int = WINDOW
) -> DataFrame:
    """Pack every whole text of ``docs`` into sequences of at most ``window`` tokens.

    Each document is its token ids followed by the end-of-document id. Returns one row per piece:
    the id column, ``start`` (tokens of the document before it), ``length``, ``ids`` (packed
    little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` (tokens before it in
    the sequence). A null or empty text is a document of one token. ``window`` is a power of two.
    """
    source = docs.select(id_column, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = piece_encoder(tokenizer, False), WindowPacker(window)
        end = np.array([END_OF_DOCUMENT], "<i4").tobytes()
        sequence_id = TaskContext.get().partitionId() << TASK_BITS
        rows: list[tuple] = []

        def number(sequences: Iterator[list[Piece]]) -> None:
            nonlocal sequence_id
            for sequence in sequences:
                offset = 0
                for doc, start, ids, total in sequence:
                    length = len(ids) // 4
                    rows.append((doc, start, length, ids, total, sequence_id, offset))
                    offset += length
                sequence_id += 1

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            rows.clear()
            return pa.record_batch(columns, names)

        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_SLICE):
                part = batch.slice(at, ROWS_PER_SLICE)
                for doc, value in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = encoder.encode(value or "") + end
                    number(packer.add((doc, 0, ids, len(ids) // 4)))
                    if len(rows) >= PIECES_PER_BATCH:
                        yield flush()
        number(packer.close())
        if rows:
            yield flush()

    names = [id_column, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    id_type = source.schema[0].dataType.simpleString()
    long = pa.int64()
    types = [None, long, long, pa.binary(), long, long, long]
    schema = (
        f"`{id_column}` {id_type}, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long"
    )
    return source.mapInArrow(run, schema)
