"""Periodic runs against a direct search over all stretches of small texts."""

import random

import numpy as np

from tillsight.llm import runs


def smallest_period(words):
    return next(q for q in range(1, len(words) + 1) if words[q:] == words[: len(words) - q])


def direct_runs(words):
    """Every stretch with its smallest period that cannot grow and is long enough."""
    found = set()
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(6, 4 * q) and smallest_period(words[start:end]) == q:
                found.add((start, end - start, q))
            start = max(start + 1, end - q + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, found):
    cut = {i for start, length, q in found for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in cut)


def made_up_texts():
    """Random words of small alphabets with planted repetitions, and odd texts."""
    rng = random.Random(5)
    for size in (1, 5, 6, 7, 40, 200, 900):
        for letters in (1, 2, 3, 30):
            words = [f"w{rng.randrange(letters)}" for _ in range(size)]
            at, period = rng.randrange(size), rng.randrange(1, 2 + size // 5)
            yield words[:at] + [words[at + (i - at) % min(period, size - at)] for i in range(at, size)]
            yield words


def test_runs_match_a_direct_search(spark):
    texts = [(i, " ".join(words)) for i, words in enumerate(made_up_texts())]
    odd = [(900, None), (901, ""), (902, " \n\t "), (903, "  " * 9), (904, "Ab ab\x0bAb ab \nAb ab Ab ab"), (904, "x")]
    found = runs.periodic_runs(spark.createDataFrame(texts + odd, "doc_id int, text string").repartition(3))
    rows = {(r.doc_id, r.collapsed): r for r in found.collect()}
    assert len(rows) == len(texts + odd)
    for doc, text in texts + odd:
        words = [w for w in (text or "").translate({i: " " for i in range(9, 14)}).split(" ") if w]
        expected = direct_runs(words)
        row = rows[doc, collapsed(words, expected)]
        assert row.n_words == len(words)
        assert [tuple(r) for r in row.runs] == expected


def test_no_documents_give_no_rows(spark):
    assert runs.periodic_runs(spark.createDataFrame([], "doc_id long, text string, runs int")).count() == 0


def test_common_prefixes_of_long_repetitions():
    rng = np.random.default_rng(1)
    words = np.concatenate((np.tile(np.arange(11), 300), rng.integers(0, 3, 2000), np.tile(np.arange(11), 90), [99]))
    prefixes = runs.CommonPrefixes(words)
    a, b = rng.integers(0, len(words), (2, 3000))
    a, b = a[a != b], b[a != b]
    for i, j, length in zip(a, b, prefixes.lengths(a, b)):
        room = len(words) - max(i, j)
        differ = np.flatnonzero(words[i : i + room] != words[j : j + room])
        assert length == (differ[0] if differ.size else room)
