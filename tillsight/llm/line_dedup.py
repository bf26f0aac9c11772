"""Removal of lines that repeat across documents, kept reversible.

The state is an exact reference-count table, ``counts`` (line key, documents that hold it), and
one cuckoo filter per shard of keys, ``filters``, over the keys held by at least ``min_docs``
documents. New documents add to the counts and may insert keys into the filters; deleted
documents subtract and may delete keys. A batch of documents asks the filters first; only keys
they report are looked up in the exact table, which has the last word.

A line's key is the 128-bit hash of the line without surrounding ASCII white space and with A-Z
in lower case. Blank lines have no key and always stay.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.tables import extended, free_names, keep, map_slices

BLANKS = b" \t\n\x0b\x0c\r"
KEYS_PER_SHARD = 1_000_000
SLOTS = 4
MAX_KICKS = 500


class CuckooFilter:
    """A set of 16-byte keys with no false negatives that supports deletion.

    Each key has a 16-bit fingerprint and two possible buckets of four slots.
    """

    def __init__(self, buckets: np.ndarray):
        self.buckets = buckets
        self.mask = np.uint64(len(buckets) - 1)

    @classmethod
    def build(cls, keys: list[bytes]) -> "CuckooFilter":
        """A filter of ``keys`` at no more than three quarters of its capacity; it doubles in
        size should an insertion still fail."""
        size = 1 << max(2, math.ceil(math.log2(max(1, len(keys)) / (SLOTS * 0.75))))
        while True:
            made = cls(np.zeros((size, SLOTS), np.uint16))
            if all(made.insert(key) for key in keys):
                return made
            size *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.buckets.tobytes()

    def _places(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
        marks = (words[:, 1] >> np.uint64(48)) | np.uint64(1)
        first = words[:, 0] & self.mask
        return marks.astype(np.uint16), first, self._other(first, marks)

    def _other(self, place, mark):
        return place ^ ((mark * np.uint64(0x5BD1E995)) & self.mask)

    def insert(self, key: bytes) -> bool:
        """Add ``key``; False when the filter is full (it has then lost one entry)."""
        marks, first, second = self._places([key])
        mark, place = marks[0], first[0]
        for place in (first[0], second[0]):
            free = np.flatnonzero(self.buckets[place] == 0)
            if free.size:
                self.buckets[place, free[0]] = mark
                return True
        for kick in range(MAX_KICKS):
            slot = kick % SLOTS
            mark, self.buckets[place, slot] = self.buckets[place, slot], mark
            place = self._other(place, np.uint64(mark))
            free = np.flatnonzero(self.buckets[place] == 0)
            if free.size:
                self.buckets[place, free[0]] = mark
                return True
        return False

    def delete(self, key: bytes) -> None:
        """Remove one entry of ``key``, which must have been inserted."""
        marks, first, second = self._places([key])
        for place in (first[0], second[0]):
            held = np.flatnonzero(self.buckets[place] == marks[0])
            if held.size:
                self.buckets[place, held[0]] = 0
                return

    def contains(self, keys: list[bytes]) -> np.ndarray:
        """Which of ``keys`` may be in the set."""
        if not keys:
            return np.zeros(0, bool)
        marks, first, second = self._places(keys)
        held = (self.buckets[first] == marks[:, None]) | (self.buckets[second] == marks[:, None])
        return held.any(axis=1)


@dataclass(frozen=True)
class LineIndex:
    """``counts`` (shard int, key binary, n_docs long) and ``filters`` (shard int, filter binary)."""

    counts: DataFrame
    filters: DataFrame
    shards: int
    min_docs: int


def line_key(line: bytes) -> bytes | None:
    line = line.strip(BLANKS).lower()
    return xxhash.xxh3_128_digest(line) if line else None


def document_keys(docs: DataFrame) -> DataFrame:
    """(row_key, key): each distinct line key of each row of ``docs`` (row_key, text)."""

    def keys(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, found = [], []
        for row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            own = set(map(line_key, (text or "").encode().split(b"\n"))) - {None}
            found.extend(own)
            rows.extend([row] * len(own))
        return pa.record_batch([pa.array(rows, pa.int64()), pa.array(found, pa.binary())], ["row_key", "key"])

    return map_slices(docs, keys, "row_key long, key binary")


def _with_row_key(docs: DataFrame, text: str) -> DataFrame:
    """Rows of ``docs`` as (row_key, text). Rows with equal content share their key, which is
    harmless: they also share their lines."""
    return docs.select(F.xxhash64(*docs.columns).alias("row_key"), F.col(text).alias("text"))


def count_keys(docs: DataFrame, text: str = "text") -> DataFrame:
    """(key, n_docs): in how many rows of ``docs`` each line key occurs. Very common lines
    collapse in the partial aggregation, before the shuffle."""
    return document_keys(_with_row_key(docs, text)).groupBy("key").agg(F.count("*").alias("n_docs"))


def _shard(shards: int):
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard")


def _filters_of(repeated: DataFrame) -> DataFrame:
    def build(table: pa.Table) -> pa.Table:
        made = CuckooFilter.build(table["key"].to_pylist())
        return pa.table({"shard": table["shard"][:1], "filter": pa.array([made.to_bytes()], pa.binary())})

    return repeated.select("shard", "key").groupBy("shard").applyInArrow(build, "shard int, filter binary")


def _sharded(counted: DataFrame, total: int, min_docs: int) -> LineIndex:
    """The index of ``counted`` (key, n_docs), which has ``total`` rows."""
    shards = max(1, math.ceil(total / KEYS_PER_SHARD))
    counts = counted.select(_shard(shards), "key", "n_docs")
    return LineIndex(counts, keep(_filters_of(counts.where(F.col("n_docs") >= min_docs))), shards, min_docs)


def build_index(docs: DataFrame, text: str = "text", min_docs: int = 10) -> LineIndex:
    """The index of a corpus. The number of shards grows with the number of distinct lines, so
    a shard always fits one task."""
    counted = keep(count_keys(docs, text))
    return _sharded(counted, counted.count(), min_docs)


def change_index(index: LineIndex, docs: DataFrame, text: str = "text", delete: bool = False) -> LineIndex:
    """The index after ``docs`` were added to the corpus, or deleted from it.

    Filters change by single insertions and deletions: only keys whose count crosses
    ``min_docs`` are touched. Deleting documents that were added before restores the index. Once shards hold twice
    the lines they should, the index is divided into more of them.
    """
    sign = -1 if delete else 1
    change = count_keys(docs, text).select(_shard(index.shards), "key", (sign * F.col("n_docs")).alias("change"))
    merged = keep(
        index.counts.withColumn("change", F.lit(0).cast("long"))
        .unionByName(change.withColumn("n_docs", F.lit(0).cast("long")))
        .groupBy("shard", "key")
        .agg(F.sum("n_docs").alias("before"), F.sum(F.col("n_docs") + F.col("change")).alias("n_docs"))
    )
    counts = merged.where("n_docs > 0").select("shard", "key", "n_docs")
    total = counts.count()
    if total > 2 * KEYS_PER_SHARD * index.shards:
        return _sharded(counts, total, index.min_docs)
    was, now = F.col("before") >= index.min_docs, F.col("n_docs") >= index.min_docs
    crossed = merged.where(was != now).select("shard", "key", now.alias("enters"))

    def update(filters: pa.Table, keys: pa.Table) -> pa.Table:
        held = CuckooFilter.from_bytes(filters["filter"][0].as_py()) if filters.num_rows else CuckooFilter.build([])
        rows = list(zip(keys["key"].to_pylist(), keys["enters"].to_pylist()))
        for key, enters in rows:
            if not enters:
                held.delete(key)
        full = not all(held.insert(key) for key, enters in rows if enters)
        shard = (filters if filters.num_rows else keys)["shard"][:1]
        return pa.table({"shard": shard, "filter": pa.array([b"" if full else held.to_bytes()], pa.binary())})

    filters = keep(
        index.filters.groupBy("shard")
        .cogroup(crossed.groupBy("shard"))
        .applyInArrow(update, "shard int, filter binary")
    )
    # A filter that ran full is rebuilt, larger, from the exact table.
    full = filters.where(F.length("filter") == 0).select("shard")
    rebuilt = _filters_of(counts.where(F.col("n_docs") >= index.min_docs).join(full, "shard"))
    filters = keep(filters.where(F.length("filter") > 0).unionByName(rebuilt))
    return LineIndex(counts, filters, index.shards, index.min_docs)


def repeated_keys(keys: DataFrame, index: LineIndex) -> DataFrame:
    """Those of the distinct ``keys`` (key) that at least ``min_docs`` documents hold: the
    shard's filter proposes, the exact count decides."""

    def probe(filters: pa.Table, asked: pa.Table) -> pa.Table:
        if not filters.num_rows or not asked.num_rows:
            return asked.slice(0, 0)
        held = CuckooFilter.from_bytes(filters["filter"][0].as_py()).contains(asked["key"].to_pylist())
        return asked.filter(pa.array(held))

    proposed = (
        index.filters.groupBy("shard")
        .cogroup(keys.select(_shard(index.shards), "key").groupBy("shard"))
        .applyInArrow(probe, "shard int, key binary")
    )
    exact = index.counts.where(F.col("n_docs") >= index.min_docs)
    return proposed.join(exact, ["shard", "key"], "left_semi").select("key")


def drop_repeated_lines(
    docs: DataFrame, index: LineIndex, text: str = "text", keys: DataFrame | None = None
) -> DataFrame:
    """``docs`` with the lines that the index calls repeated taken out of ``text``, and the
    columns ``n_lines`` (before) and ``n_dropped`` added; earlier columns of these names are
    replaced. A null text counts as one empty line and becomes an empty text.

    ``keys``: the distinct line keys of ``docs``, where already known.
    """
    docs = docs.drop("n_lines", "n_dropped")
    row_key = F.xxhash64(*docs.columns)
    keyed = _with_row_key(docs, text)
    if keys is None:
        keys = document_keys(keyed).select("key").distinct()
    repeated = keep(repeated_keys(keys, index))
    row, drop, drop_row = free_names(docs, "_row", "_drop", "_drop_row")
    drops = document_keys(keyed).join(repeated, "key").groupBy("row_key").agg(F.collect_set("key").alias(drop))
    drops = drops.withColumnRenamed("row_key", drop_row)
    joined = docs.withColumn(row, row_key).join(drops, F.col(row) == F.col(drop_row), "left")
    joined = joined.drop(row, drop_row)
    at, last, names = docs.columns.index(text), len(docs.columns), [*docs.columns, "n_lines", "n_dropped"]

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, n_lines, n_dropped = [], [], []
        for value, drop in zip(batch.column(at).to_pylist(), batch.column(last).to_pylist()):
            lines = (value or "").encode().split(b"\n")
            kept = lines
            if drop:
                gone = set(drop)
                kept = [line for line in lines if line_key(line) not in gone]
            texts.append(b"\n".join(kept).decode())
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(kept))
        columns = [*batch.columns[:last], pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
        columns[at] = pa.array(texts, pa.string())
        return pa.record_batch(columns, names)

    return map_slices(joined, cut, extended(docs.schema, "n_lines long, n_dropped long"))


def dedup_lines(docs: DataFrame, text: str = "text", min_docs: int = 10) -> DataFrame:
    """Index ``docs`` and drop their own repeated lines."""
    index = build_index(docs, text, min_docs)
    return drop_repeated_lines(docs, index, text, index.counts.select("key"))
