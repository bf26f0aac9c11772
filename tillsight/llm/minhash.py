"""Compact document fingerprints by one-permutation MinHash.

Every five-word shingle is hashed once; the hash's top bits choose a bin and each bin keeps its
smallest hash. Empty bins are filled by optimal densification: each walks its own fixed random
sequence of bins, which ends with all of them, and borrows from the first filled one. Only a few bits of each bin are
stored, and the likeness of two fingerprints is corrected for the bits that agree by chance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, DoubleType

from tillsight.llm.simhash import shingle_hashes

WORDS = 5
BINS = 256
STORED_BITS = 4
BIN_BITS = 8
WALK = 64
# Each bin's random sequence of bins to borrow from, the same everywhere.
BORROW = np.random.default_rng(7).integers(0, BINS, (BINS, WALK))
# How the sequence ends: every bin once, so that each walk meets a filled one.
REST = np.random.default_rng(13).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)
SALTS = np.random.default_rng(11).integers(0, 2**63, BINS).astype(np.uint64)
MIX = np.uint64(0x9E3779B97F4A7C15)
EMPTY = np.uint64(np.iinfo(np.uint64).max)


def signature(text: str) -> bytes:
    """The packed fingerprint (128 bytes); all zero for a text without words."""
    hashes = shingle_hashes(text, WORDS)
    if not hashes.size:
        return bytes(BINS * STORED_BITS // 8)
    bins = np.full(BINS, EMPTY)
    np.minimum.at(bins, hashes >> np.uint64(64 - BIN_BITS), hashes)
    filled = bins != EMPTY
    made = bins.copy()
    empty = np.flatnonzero(~filled)
    for step in range(WALK):
        if not empty.size:
            break
        lender = BORROW[empty, step]
        found = filled[lender]
        made[empty[found]] = bins[lender[found]]
        empty = empty[~found]
    if empty.size:
        made[empty] = bins[REST[empty, filled[REST[empty]].argmax(axis=1)]]
    # Mixed with the bin's own number first, so that unequal hashes agree by chance independently.
    low = ((made ^ SALTS) * MIX >> np.uint64(64 - STORED_BITS)).astype(np.uint8)
    return (low[::2] << 4 | low[1::2]).tobytes()


@pandas_udf(BinaryType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprint of each whole text; a null text is empty."""
    return pd.Series([signature(text or "") for text in texts], dtype=object)


@pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Estimated Jaccard similarity (0 to 1) of the shingle sets behind two fingerprints; null
    where either is null."""
    known = a.notna() & b.notna()
    made = pd.Series(np.nan, index=a.index)
    if known.any():
        one, other = (np.frombuffer(b"".join(s[known]), np.uint8).reshape(int(known.sum()), -1) for s in (a, b))
        differ = one ^ other
        agree = ((differ & 15) == 0).sum(axis=1) + ((differ >> 4) == 0).sum(axis=1)
        chance = 2.0**-STORED_BITS
        made[known] = np.clip((agree / BINS - chance) / (1 - chance), 0, 1)
    return made.astype(object).where(known, None)
