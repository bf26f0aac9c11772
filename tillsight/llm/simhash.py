"""Near-duplicate documents by SimHash fingerprints within a small bit distance.

Candidates come from pigeonring filtering. The 64 bits form a ring of five segments. If two
fingerprints differ in at most d bits, some segment starts a chain in which the first k segments
together differ in at most k*d/5 bits, for every k. With d = 4 the first segment is equal, the second
differs in at most one bit and the second and third together in at most two. So of their four halves two
are equal as well: fingerprints are bucketed by a segment and two halves of the next ones, about 26 bits,
and pairs in a bucket must pass the chain's budgets before their full distance is counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.components import connected_components
from tillsight.llm.tables import free_names, keep, map_slices

SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Segments of the ring: (lowest bit, bits).
SEGMENTS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
# Halves of the two segments after a chain's first. One of these pairs is equal whenever at most one bit differs in the
# halves 0 and 1, and at most two in all four.
EQUAL_HALVES = ((0, 1), (0, 2), (0, 3), (1, 2), (1, 3))
KIND_SHIFT = 40
PAIRWISE_BUCKET = 8


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """XXH64 of every run of ``words`` words of the text, A-Z in lower case, as unsigned integers;
    of the whole sequence where there are fewer words, and none without words."""
    raw = text.encode().lower().split()  # bytes: only ASCII letters and white space count
    if not raw:
        return np.zeros(0, np.uint64)
    joined = b" ".join(raw)
    ends = np.cumsum([len(w) + 1 for w in raw]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(raw) > words:
        starts, ends = starts[: len(raw) - words + 1], ends[words - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[s:e], SEED) for s, e in zip(starts.tolist(), ends.tolist())]
    return np.array(hashes, np.uint64)


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """Each bit is 1 where more than half of the shingles' hashes have it set."""
    hashes = shingle_hashes(text, words)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[at : at + 65536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """(id column, fingerprint long) of every whole text; null and blank texts have 0."""
    source = docs.select(id_column, text)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = [fingerprint(value or "", words) for value in batch.column(1).to_pylist()]
        return pa.record_batch([batch.column(0), pa.array(made, pa.int64())], [id_column, "fingerprint"])

    schema = f"`{id_column}` {source.schema[0].dataType.simpleString()}, fingerprint long"
    return map_slices(source, run, schema)


def _bits(fingerprint: Column, low: int, size: int) -> Column:
    return F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << size) - 1))


def _bucket_keys(fingerprint: Column) -> Column:
    """The 25 bucket keys of a fingerprint: start segment, which halves of the next two, and all their bits."""
    keys = []
    for i, segment in enumerate(SEGMENTS):
        halves = []
        for low, size in (SEGMENTS[(i + k) % len(SEGMENTS)] for k in (1, 2)):
            cut = size // 2
            halves += [_bits(fingerprint, low, cut), _bits(fingerprint, low + cut, size - cut)]
        for number, (one, other) in enumerate(EQUAL_HALVES):
            kind = F.lit((len(EQUAL_HALVES) * i + number) << KIND_SHIFT)
            keys.append(kind + F.shiftleft(_bits(fingerprint, *segment), 20) + F.shiftleft(halves[one], 10) + halves[other])
    return F.array(*keys)


def _ring_start(keys: np.ndarray) -> np.ndarray:
    """The start segment that bucket keys tell."""
    return (keys >> KIND_SHIFT) // len(EQUAL_HALVES)


def near(ring_start: np.ndarray, a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    """Which pairs pass the chain that starts at segment ``ring_start`` and differ in at most
    ``distance`` bits; the last budget of the chain is the full distance."""
    differ = a ^ b
    passed = np.ones(len(differ), bool)
    total = np.zeros(len(differ), np.int64)
    lows = np.array([s[0] for s in SEGMENTS], np.uint64)
    masks = np.array([(1 << s[1]) - 1 for s in SEGMENTS], np.uint64)
    for k in range(len(SEGMENTS)):
        segment = (ring_start + k) % len(SEGMENTS)
        total += np.bitwise_count((differ >> lows[segment]) & masks[segment])
        passed &= total * len(SEGMENTS) <= (k + 1) * distance
    return passed


def bucket_links(ring_start: int, members: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect a bucket's members exactly as all its near pairs would. A member once
    reached is not compared again, so a dense group of near copies costs little more than its size."""
    links, left = [], members
    while left.size:
        waiting, left = [left[0]], left[1:]
        while waiting and left.size:
            one = waiting.pop()
            hit = near(np.full(left.size, ring_start), left, np.full(left.size, one), distance)
            links.extend((int(one), int(other)) for other in left[hit])
            waiting.extend(left[hit])
            left = left[~hit]
    return links


def _links_of_sorted(keys: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """Links within runs of equal keys."""
    edges = np.flatnonzero(np.diff(keys)) + 1
    sizes = np.diff(np.concatenate(([0], edges, [len(keys)])))
    small = np.repeat(sizes <= PAIRWISE_BUCKET, sizes)
    found = []
    small_keys, small_prints = keys[small], prints[small]
    for shift in range(1, PAIRWISE_BUCKET):
        at = np.flatnonzero(small_keys[shift:] == small_keys[:-shift])
        if not at.size:
            break
        a, b = small_prints[at], small_prints[at + shift]
        hit = near(_ring_start(small_keys[at]), a, b, distance)
        found.append(np.stack((a[hit], b[hit]), axis=1))
    starts = np.concatenate(([0], edges))
    for start, size in zip(starts[sizes > PAIRWISE_BUCKET], sizes[sizes > PAIRWISE_BUCKET]):
        links = bucket_links(int(_ring_start(keys[start])), prints[start : start + size], distance)
        found.append(np.array(links, np.uint64).reshape(-1, 2))
    return np.concatenate(found) if found else np.zeros((0, 2), np.uint64)


def links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """(a, b): links that connect the distinct fingerprints of ``prints`` (fingerprint) exactly as
    all pairs within ``distance`` bits would. ``distance`` may be at most 4: beyond it a chain need
    not start with equal bits."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must lie between 0 and {MAX_DISTANCE}")
    buckets = prints.select(F.explode(_bucket_keys(F.col("fingerprint"))).alias("key"), "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, members = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def found(keys: np.ndarray, members: np.ndarray) -> pa.RecordBatch:
            pairs = _links_of_sorted(keys, members, distance).view(np.int64)
            return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            keys = np.concatenate((keys, batch.column(0).to_numpy()))
            members = np.concatenate((members, batch.column(1).to_numpy().view(np.uint64)))
            whole = int(np.searchsorted(keys, keys[-1])) if keys.size else 0
            if whole:
                yield found(keys[:whole], members[:whole])
                keys, members = keys[whole:], members[whole:]
        if keys.size:
            yield found(keys, members)

    return buckets.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text",
    words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
) -> DataFrame:
    """(id column, fingerprint long, component_id): each document's group of near duplicates, named
    by the smallest document id reachable over links of at most ``distance`` bits.

    Documents with equal fingerprints collapse before the search. Rows that repeat an id keep
    their own fingerprints; a null id never names a group unless all its ids are null.
    """
    made = keep(fingerprints(docs, id_column, text, words))
    classes = keep(made.groupBy("fingerprint").agg(F.min(id_column).alias("least")))
    found = connected_components(links(classes.select("fingerprint"), distance))
    grouped = keep(
        classes.join(found, F.col("fingerprint") == F.col("node"), "left")
        .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    )
    names = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = keep(grouped.join(names, "component").select("fingerprint", "component_id"))
    return made.join(named, "fingerprint").select(id_column, "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one whose content hash is the
    smallest. Of rows that are equal in every column one stays."""
    row, copy, chosen = free_names(docs, "_row", "_copy", "_chosen")
    content = F.xxhash64(*docs.columns)
    grouped = near_duplicates(docs.select(content.alias(row), text), row, text, **options)
    named = grouped.select(F.col("component_id").alias(chosen)).distinct()
    kept = docs.withColumn(row, content).join(named, F.col(row) == F.col(chosen), "left_semi")
    same = Window.partitionBy(row).orderBy(row)
    return kept.withColumn(copy, F.row_number().over(same)).where(F.col(copy) == 1).select(*docs.columns)
