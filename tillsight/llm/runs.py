"""Periodic runs of words: stretches in which the same few words come again and again.

A run has period ``q`` if words ``q`` apart are identical; it is reported with its smallest period and as far
as it extends. Candidates lie on a harmonic grid: a run of period ``q`` is at least four periods long, so it
holds one of the places ``0, 3q, 6q, ...`` and the word ``q`` after it. All periods together have about
``n log n / 3`` such places in ``n`` words.

How far the words at two places agree, forwards and backwards, comes from a difference cover: of every seven
places three are samples, such that any two places become samples together within six words. Only the suffixes
at samples are sorted. Two places are compared word by word up to the next common samples; from there on a
range minimum over the sorted suffixes tells how many blocks of seven words agree, and the block that
differs is compared by words again.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tillsight.llm.tables import map_slices

MIN_WORDS = 6
MIN_PERIODS = 4
# Every difference of two numbers modulo 7 is one of two members of the cover.
BLOCK = 7
COVER = (0, 1, 3)
# Steps from places with the remainders (row, column) to the next places that are both samples.
STEPS = np.array(
    [[min(d for d in range(BLOCK) if {(a + d) % BLOCK, (b + d) % BLOCK} <= set(COVER)) for b in range(BLOCK)]
     for a in range(BLOCK)]
)


class CommonPrefixes:
    """How many words two suffixes of a word sequence share from their beginnings.

    ``words`` are numbers below 2**31. The last one occurs once, so no suffix begins another one."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        # Behind the end every place differs from all words.
        self.words = np.concatenate((words, np.full(BLOCK, -1, np.int64)))

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of common words of the suffixes at ``a`` and at ``b``, pair by pair; ``a`` differs from ``b``."""
        steps = STEPS[a % BLOCK, b % BLOCK]
        length = self._equal_words(a, b, steps)
        further = np.flatnonzero(length == steps)
        if further.size:
            at, other = a[further] + steps[further], b[further] + steps[further]
            same = BLOCK * self._equal_blocks(at, other)
            length[further] += same + self._equal_words(at + same, other + same, np.full(len(at), BLOCK - 1))
        return length

    def _equal_words(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        length, left = np.zeros(len(a), np.int64), np.arange(len(a))
        for k in range(int(most.max(initial=0))):
            left = left[most[left] > k]
            left = left[self.words[a[left] + k] == self.words[b[left] + k]]
            length[left] += 1
        return length

    def _equal_blocks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal blocks of samples: the least of the counts between neighbours from one to the other in order."""
        order, tables = self._sorted_samples
        low, high = np.sort((order[a], order[b]), axis=0)
        level = np.log2(high - low).astype(np.int64)
        least = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            least[at] = np.minimum(tables[k][low[at]], tables[k][high[at] - (1 << k)])
        return least

    @cached_property
    def _sorted_samples(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """(place in the sorted order of each sampled suffix, range minimum tables of the blocks that neighbours
        in that order share)."""
        places = np.arange(self.size)
        places = places[np.isin(places % BLOCK, COVER)]
        blocks = self.words[places]
        for k in range(1, BLOCK):
            blocks = pd.factorize(blocks * (1 << 32) + self.words[places + k] + 1)[0]
        # ranks[k] orders samples by their first 2**k blocks; behind the end lies -1.
        ranks = []
        while True:
            ranks.append(np.full(self.size + 1, -1, np.int64))
            ranks[-1][places] = blocks
            if blocks.max() == len(places) - 1:
                break
            after = np.minimum(places + (BLOCK << (len(ranks) - 1)), self.size)
            blocks = np.unique(blocks * (1 << 32) + ranks[-1][after] + 1, return_inverse=True)[1]
        order = places[np.argsort(blocks)]
        one, other, shared = order[:-1].copy(), order[1:].copy(), np.zeros(len(order) - 1, np.int64)
        for k in reversed(range(len(ranks) - 1)):
            same = ranks[k][one] == ranks[k][other]
            shared[same] += 1 << k
            one[same] += BLOCK << k
            other[same] += BLOCK << k
        tables = [shared]
        while len(tables[-1]) > 1 << (len(tables) - 1):
            half = 1 << (len(tables) - 1)
            tables.append(np.minimum(tables[-1][:-half], tables[-1][half:]))
        return ranks[-1], tables


def find_runs(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, smallest period) of every run in ``words``, by start and end.

    The first and the last word occur once. No run is longer than ``longest`` words."""
    places, periods = [], []
    for q in range(1, longest // MIN_PERIODS + 1):
        step = (MIN_PERIODS - 1) * q
        hit = np.flatnonzero(words[:-q:step] == words[q::step]) * step
        if hit.size:
            places.append(hit)
            periods.append(np.full(hit.size, q))
    if not places:
        return (np.zeros(0, np.int64),) * 3
    place, period = np.concatenate(places), np.concatenate(periods)
    end = place + period + CommonPrefixes(words).lengths(place, place + period)
    before = len(words) - place  # the word before ``place``, counted from the last word
    start = place - CommonPrefixes(words[::-1]).lengths(before, before - period)
    long_enough = end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    start, end, period = start[long_enough], end[long_enough], period[long_enough]
    # A stretch found for several periods has the smallest; periods are in ascending order here.
    first = np.unique(start * (len(words) + 1) + end, return_index=True)[1]
    return start[first], end[first], period[first]


def _runs_of_texts(texts: list[str | None]) -> tuple[pa.Array, pa.Array, pa.Array]:
    """(number of words, runs, text without repetitions) of each text."""
    split = [(text or "").encode().split() for text in texts]  # bytes: only ASCII white space counts
    sizes = np.array([len(words) for words in split], np.int64)
    # All texts in a row, with a word between them that occurs once.
    firsts = np.cumsum(sizes + 1) - sizes
    place = np.ones(int(sizes.sum()) + len(texts) + 1, bool)
    place[np.concatenate(([0], firsts + sizes))] = False
    codes = np.empty(len(place), np.int64)
    codes[place] = pd.factorize(np.array([word for words in split for word in words], object))[0]
    codes[~place] = codes[place].max(initial=-1) + 1 + np.arange(len(texts) + 1)
    start, end, period = find_runs(codes, int(sizes.max(initial=0)))

    text_of = np.searchsorted(firsts, start, side="right") - 1
    fields = [start - firsts[text_of], end - start, period]
    order = np.lexsort((fields[2], fields[0], text_of))
    runs = pa.StructArray.from_arrays([pa.array(f[order]) for f in fields], ["start", "length", "period"])
    ends = np.concatenate(([0], np.cumsum(np.bincount(text_of, minlength=len(texts)))))
    repeated = np.zeros(len(codes) + 1, np.int64)
    np.add.at(repeated, start + period, 1)
    np.add.at(repeated, end, -1)
    kept, has_runs = np.cumsum(repeated) == 0, np.diff(ends) > 0
    collapsed = []
    for words, first, cut in zip(split, firsts.tolist(), has_runs.tolist()):
        if cut:
            words = [words[i] for i in np.flatnonzero(kept[first : first + len(words)]).tolist()]
        collapsed.append(b" ".join(words))
    return pa.array(sizes), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs), pa.array(collapsed, pa.binary()).cast(pa.string())


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id column, n_words, runs, collapsed) of every whole text of ``docs``.

    Words lie between white space; ``runs`` holds the (start, length, period) of each run in words, by
    start and period. ``collapsed`` is the text without what a run says after its first period, one space between
    words. A null, empty or blank text has no words and no runs. A task holds one slice of texts at a time.
    """
    source = docs.select(id_column, text)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = _runs_of_texts(batch.column(1).to_pylist())
        return pa.record_batch([batch.column(0), *made], [id_column, "n_words", "runs", "collapsed"])

    id_type = source.schema[0].dataType.simpleString()
    runs = "array<struct<start: long, length: long, period: long>>"
    return map_slices(source, run, f"`{id_column}` {id_type}, n_words long, runs {runs}, collapsed string")
