"""Token counts against the tokenizer libraries, and what the cache saves. All texts are made up."""

import os
import tempfile

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillsight.llm import token_counts

TEXTS = [
    None, "", " ", "Hello  world", "Hello  world", "end<|endoftext|>start <|endoftext|>", "<|ENDOFTEXT|>", "naïve ½ \U0001f600\n\n",
    "12345 it's\t\tfine", "word " * 5000, "<s> </s>", "é<|endoftext|≯",
]


def direct_count(path, text):
    if path.endswith(".model"):
        return len(SentencePieceProcessor(model_file=path).encode(text))
    return len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_match_the_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string").selectExpr("*", "1 as digest", "2 as id")
    cache = os.path.join(tempfile.mkdtemp(prefix="tillsight-test-"), "cache")
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path, cache).collect()}
    assert found == {i: (len((t or "").encode()), direct_count(path, t or "")) for i, t in enumerate(TEXTS)}


def test_only_texts_without_a_stored_count_are_encoded(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    cache = os.path.join(tempfile.mkdtemp(prefix="tillsight-test-"), "cache")
    encoded, encode = [], token_counts.encoded_counts

    def watched(texts, tokenizer):
        encoded.append(texts.count())
        return encode(texts, tokenizer)

    monkeypatch.setattr(token_counts, "encoded_counts", watched)

    def counted(texts):
        docs = spark.createDataFrame([(i % 2, t) for i, t in enumerate(texts)], "doc_id int, text string")
        return sorted(map(tuple, token_counts.count_tokens(docs, path, cache).collect()))

    first = counted(["a b", "a b", None, ""])
    assert first == [(0, 0, 0), (0, 3, 2), (1, 0, 0), (1, 3, 2)] and encoded == [2]
    assert counted(["a b", "c"]) == [(0, 3, 2), (1, 1, 1)] and encoded == [2, 1]
    assert counted(["c"]) == [(0, 1, 1)] and encoded == [2, 1]
    assert counted([]) == []


def test_another_tokenizer_file_has_its_own_version(tmp_path):
    one, other = tmp_path / "a.json", tmp_path / "b.json"
    one.write_text("{}")
    other.write_text("{ }")
    assert token_counts.tokenizer_version(str(one)) != token_counts.tokenizer_version(str(other))
