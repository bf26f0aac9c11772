"""Each corpus query against a direct computation over the same tables."""

import base64
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from tillsight.llm import queries

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLANKS = " \t\n\x0b\x0c\r"
LOWER = {c: c + 32 for c in range(65, 91)}


def sha(value):
    return hashlib.sha256(value if isinstance(value, bytes) else value.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def documents(spark, folder):
    rows = queries.table(spark, folder, "documents").select("doc_id", "text").collect()
    return [(r.doc_id, r.text or "") for r in rows]


def same_rows(found, expected):
    order = lambda row: tuple((v is None, v) for v in row)
    assert sorted(map(tuple, found), key=order) == sorted(expected, key=order)


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def strict_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    }
    return {k: [m.span() for m in re.finditer(rx, text) if good(m[0])] for k, (rx, good) in rules.items()}


def test_personal_data(spark, folder, documents):
    expected = []
    for doc, text in documents:
        spans = strict_spans(text)
        joined = ",".join(f"{k}:{s}:{e}" for k, found in spans.items() for s, e in found)
        expected.append((doc, *map(len, spans.values()), sha(joined)))
    found = queries.personal_data(spark, folder).collect()
    same_rows([r[:6] for r in found], expected)
    # Clean texts get no further spans.
    assert sum(bool(r.spans) for r in found) == sum(any(r[1:5]) for r in found)


def test_repeated_lines(spark, folder, documents):
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    held = {}
    for _, text in documents:
        for one in {key(line) for line in text.split("\n")}:
            held[one] = held.get(one, 0) + 1
    expected = []
    for doc, text in documents:
        lines = text.split("\n")
        kept = [line for line in lines if not key(line) or held[key(line)] < 10]
        expected.append((doc, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    assert any(row[2] for row in expected)
    same_rows(queries.repeated_lines(spark, folder).collect(), expected)


@pytest.fixture(scope="module")
def byte_level():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_byte_level_tokens(spark, folder, documents, byte_level):
    expected = []
    for doc, text in documents:
        ids = byte_level.encode_ordinary(text)
        expected.append((doc, len(ids), sha(" ".join(map(str, ids))), sha(text)))
    same_rows([r[:4] for r in queries.byte_level_tokens(spark, folder).collect()], expected)


def test_nearest_vectors(spark, folder):
    rows = queries.table(spark, folder, "embeddings").select("vec_id", "embedding").collect()
    good = [
        (r.vec_id, r.embedding) for r in rows
        if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)
    ]
    ids, matrix = np.array([g[0] for g in good]), np.array([g[1] for g in good], np.float64)
    hits = wanted = 0
    found = {}
    for row in queries.nearest_vectors(spark, folder).collect():
        found.setdefault(row.query_id, []).append(row)
    for query in {i for i in ids.tolist() if i % 100 == 0}:
        distance = np.sqrt(((matrix - matrix[ids == query][0]) ** 2).sum(axis=1))
        best = sorted((d, i) for d, i in zip(distance.tolist(), ids.tolist()) if i != query)[:10]
        mine = sorted(found[query], key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11))
        assert [(r.score, r.vec_id) for r in mine] == sorted((r.score, r.vec_id) for r in mine)
        hits += len({i for _, i in best} & {r.vec_id for r in mine})
        wanted += len({i for _, i in best})
    assert hits >= 0.9 * wanted


def test_similar_documents(spark, folder, documents):
    prints = []
    for _, text in documents:
        words = re.findall(f"[^{BLANKS}]+", text.translate(LOWER))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    distinct = np.array(sorted(set(prints)), np.uint64)
    group = {int(p): int(p) for p in distinct}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for i, one in enumerate(distinct):
        for other in distinct[i + 1 :][np.bitwise_count(distinct[i + 1 :] ^ one) <= 4]:
            a, b = sorted((root(int(one)), root(int(other))))
            group[b] = a
    least = {}
    for (doc, _), p in zip(documents, prints):
        if doc is not None:
            least[root(p)] = min(doc, least.get(root(p), doc))
    expected = [(doc, f"{p:016x}", least.get(root(p))) for (doc, _), p in zip(documents, prints)]
    same_rows(queries.similar_documents(spark, folder).collect(), expected)


def test_judged_urls(spark, folder):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    pages = {}
    for row in queries.table(spark, folder, "pages").collect():
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", row.url or "")
        host, path = (parts[1].translate(LOWER), parts[2]) if parts else ("", "")
        fits = [
            r for r in rules
            if ("." + host).endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])
        ]
        pages.setdefault((row.page_id, host, path, max(fits, key=len, default=None)), 0)
    found = queries.judged_urls(spark, folder).collect()
    assert {r[:4] for r in found} == set(pages)
    assert all(r.verdict == rules[r.rule] if r.rule else r.verdict in ("allow", "block") for r in found)


def test_packed_sequences(spark, folder, documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    wanted = {}
    for doc, text in documents:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        wanted.setdefault(doc, []).append(ids)
    pieces, sequences = {}, {}
    for row in queries.packed_sequences(spark, folder).collect():
        pieces.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append(row)
    for doc, texts in wanted.items():
        assert sum(p.length for p in pieces[doc]) == sum(map(len, texts))
        for p in pieces[doc]:
            crcs = [zlib.crc32(np.array(t[p.start : p.start + p.length], "<u4").tobytes()) for t in texts]
            assert p.ids_crc32 in crcs and p.doc_tokens in map(len, texts)
        if len(texts) == 1:
            ends = sorted((p.start, p.start + p.length) for p in pieces[doc])
            assert [s for s, _ in ends] == [0, *(e for _, e in ends[:-1])]
    for rows in sequences.values():
        at = 0
        for row in sorted(rows, key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at <= 2048 and at & (at - 1) == 0


def test_quality_scores(spark, folder):
    labels = {r.doc_id: r.quality for r in queries.table(spark, folder, "labels").collect()}
    right = seen = 0
    for row in queries.quality_scores(spark, folder).collect():
        held = row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 3 == 1
        assert row.held_out == held and 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        if held and labels.get(row.doc_id) is not None:
            seen += 1
            right += row.predicted == labels[row.doc_id]
    assert right >= 0.9 * seen
