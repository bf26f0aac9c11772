"""Byte-level BPE encoding and decoding, and the piece-wise use of a tokenizer.

Tokenizers cut a text into pieces before merging, and never merge across white space that
follows other characters. A task therefore encodes each distinct piece once with the
``tokenizers`` library and joins the stored ids for every text.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillsight.llm.tables import extended, map_slices

# Characters with Unicode's White_Space property.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# After a run of these letters, white space or this punctuation always starts a new token.
LETTERS = "[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+"
WORD = f"{LETTERS}(?![^{SPACE}.,:;!?|%#&*$])"
# A word, or a run of characters that are no white space, with the white space before it.
SPACED_PIECES = re.compile(f"[{SPACE}]*(?:{WORD}|[^{SPACE}]+)|[{SPACE}]+")
BARE_PIECES = re.compile(f"{WORD}|[^{SPACE}]+")
STORED_CHARS = 4_000_000


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters stand for themselves, the other bytes for characters from 256 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


TO_ALPHABET = {byte: char for char, byte in byte_alphabet().items()}


class PieceEncoder:
    """Encodes texts with a tokenizer file; ids come packed as little-endian 32-bit integers.

    ``spaced``: the vocabulary keeps white space, one space going with the word after it. Otherwise
    it drops white space and case.
    """

    def __init__(self, path: str, spaced: bool):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.spaced = spaced
        self.pieces = SPACED_PIECES if spaced else BARE_PIECES
        # Such a piece is a single unit for the merges and can skip normalizing and splitting.
        self.unit = re.compile(f" ?{LETTERS}" if spaced else LETTERS)
        self.known: dict[str, bytes] = {}
        self.chars = 0

    def encode(self, text: str) -> bytes:
        pieces = self.pieces.findall(text)
        try:
            return b"".join(map(self.known.__getitem__, pieces))
        except KeyError:
            if self.chars > STORED_CHARS:
                self.known, self.chars = {}, 0
            for piece in set(pieces):
                if piece not in self.known:
                    self.known[piece] = np.array(self._ids(piece), "<i4").tobytes()
                    self.chars += len(piece)
            return b"".join(map(self.known.__getitem__, pieces))

    def _ids(self, piece: str) -> list[int]:
        if not self.unit.fullmatch(piece):
            return self.tokenizer.encode(piece, add_special_tokens=False).ids
        piece = piece if self.spaced else piece.lower()
        merged = self.tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(TO_ALPHABET))
        return [token.id for token in merged]


@lru_cache(maxsize=4)
def piece_encoder(path: str, spaced: bool) -> PieceEncoder:
    """The task's encoder for a tokenizer file, kept while the Python worker lives."""
    return PieceEncoder(path, spaced)


@lru_cache(maxsize=4)
def token_bytes(path: str) -> list[bytes]:
    """The bytes that each id of a byte-level tokenizer file stands for."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    bytes_of = byte_alphabet()
    table = {i: bytes(bytes_of[c] for c in token) for token, i in spec["model"]["vocab"].items()}
    table |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return [table.get(i, b"") for i in range(max(table) + 1)]


@lru_cache(maxsize=4)
def token_table(path: str) -> pa.BinaryArray:
    return pa.array(token_bytes(path), pa.binary())


def _packed(parts: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(p) // 4 for p in parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), "<i4")))


def character_starts(text: str, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """For each token the index of the character that its first byte belongs to, and how many
    tokens start inside a character (which was then split between tokens)."""
    raw = np.frombuffer(text.encode(), np.uint8)
    begins = (raw & 0xC0) != 0x80
    sizes = lengths[ids]
    at = np.cumsum(sizes) - sizes
    return (np.cumsum(begins, dtype=np.int32) - 1)[at], int(len(ids) - np.count_nonzero(begins[at]))


def encode(
    docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text: str = "text", offsets: bool = False
) -> DataFrame:
    """(id column, ids array<int>, split_tokens long) of every whole text; a null text is empty.

    ``tokenizer`` is the path of a byte-level tokenizer file, the same on every executor.
    ``split_tokens`` counts the tokens that start inside a character. With ``offsets`` a column
    ``starts`` (array<int>) gives the character that each token starts in.
    """
    source = docs.select(id_column, text)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = piece_encoder(tokenizer, True)
        lengths = np.array([len(b) for b in token_bytes(tokenizer)], np.int32)
        parts, starts, split = [], [], []
        for value in batch.column(1).to_pylist():
            packed = encoder.encode(value or "")
            first, inside = character_starts(value or "", np.frombuffer(packed, "<i4"), lengths)
            parts.append(packed)
            split.append(inside)
            if offsets:
                starts.append(first.astype("<i4").tobytes())
        columns = [batch.column(0), _packed(parts), pa.array(split, pa.int64())]
        names = [id_column, "ids", "split_tokens"]
        if offsets:
            columns, names = [*columns, _packed(starts)], [*names, "starts"]
        return pa.record_batch(columns, names)

    schema = f"`{id_column}` {source.schema[0].dataType.simpleString()}, ids array<int>, split_tokens long"
    return map_slices(source, run, schema + (", starts array<int>" if offsets else ""))


def decode(encoded: DataFrame, tokenizer: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with the column ``decoded``, the bytes that ``ids`` stand for. Bytes are joined
    before anything reads them as characters, so split characters come back whole."""
    at, names = encoded.columns.index(ids), [*encoded.columns, "decoded"]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        column = batch.column(at)
        tokens = token_table(tokenizer).take(column.flatten())
        # The taken tokens lie end to end in one buffer: a row is the stretch that its tokens fill.
        token_ends = np.cumsum(np.concatenate(([0], pc.binary_length(tokens))), dtype=np.int32)
        row_ends = np.cumsum(np.concatenate(([0], pc.fill_null(pc.list_value_length(column), 0))), dtype=np.int64)
        buffers = [None, pa.py_buffer(token_ends[row_ends]), tokens.buffers()[2] or pa.py_buffer(b"")]
        return pa.record_batch([*batch.columns, pa.Array.from_buffers(pa.binary(), len(column), buffers)], names)

    return map_slices(encoded, run, extended(encoded.schema, "decoded binary"))
