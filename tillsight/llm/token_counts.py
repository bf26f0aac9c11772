"""Token counts of texts, with a cache that lasts from run to run.

Counting means encoding, and most texts of a growing corpus were counted before, here or in an earlier
version of it. So every text gets a digest, digests are joined to the counts stored for the same
tokenizer, and only texts without a stored count are encoded, each distinct one once. Their counts are
added to the cache.

The cache is a Parquet folder with one subfolder for each version of a tokenizer. Two runs may add the
same text at the same time; its count is then stored twice and read once.
"""

from __future__ import annotations

import hashlib
import json
import re
from functools import lru_cache
from importlib import metadata

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.tables import keep, map_slices
from tillsight.llm.tokens import piece_encoder

COUNTS = "digest binary, n_tokens long"


def content(text: Column) -> Column:
    """The text in the one form that is digested and encoded: null is empty, and bytes that are no
    UTF-8 are replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


@lru_cache(maxsize=4)
def tokenizer_version(path: str) -> str:
    """A digest of everything a count depends on but the text: the tokenizer file and its library."""
    library = "sentencepiece" if path.endswith(".model") else "tokenizers"
    with open(path, "rb") as file:
        return hashlib.sha256(f"{library} {metadata.version(library)} ".encode() + file.read()).hexdigest()


class TokenCounter:
    """Counts tokens as the library of a tokenizer file does: without added begin or end, nothing cut off
    or padded, and special strings inside a text as the library reads them by default."""

    def __init__(self, path: str):
        if path.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            self.encode = SentencePieceProcessor(model_file=path).encode
            self.count = lambda text: len(self.encode(text))
            return
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        added = spec.get("added_tokens") or []
        split = spec.get("pre_tokenizer") or {}
        plain = not spec.get("normalizer") and split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
        if plain and not any(token[rule] for token in added for rule in ("lstrip", "rstrip", "single_word")):
            # Between special strings such a file encodes pieces of the text one by one.
            self.encoder = piece_encoder(path, True)
            longest_first = sorted((token["content"] for token in added), key=len, reverse=True)
            self.special = re.compile("|".join(map(re.escape, longest_first)) or r"(?!)")
            self.count = self._count_pieces
            return
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)

    def _count_pieces(self, text: str) -> int:
        parts = self.special.split(text)
        return len(parts) - 1 + sum(len(self.encoder.encode(part)) // 4 for part in parts)


@lru_cache(maxsize=4)
def token_counter(path: str) -> TokenCounter:
    """The task's counter for a tokenizer file, kept while the Python worker lives."""
    return TokenCounter(path)


def stored_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(digest, n_tokens) of the cache folder, each digest once; empty if there is no such folder yet."""
    try:
        stored = spark.read.schema(COUNTS).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COUNTS)
    return stored.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def encoded_counts(texts: DataFrame, tokenizer: str) -> DataFrame:
    """(digest, n_tokens) of ``texts`` (digest, text), by encoding each of them."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = [token_counter(tokenizer).count(text) for text in batch.column(1).to_pylist()]
        return pa.record_batch([batch.column(0), pa.array(made, pa.int64())], ["digest", "n_tokens"])

    return map_slices(texts, run, COUNTS)


def count_tokens(
    docs: DataFrame, tokenizer: str, cache: str, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(id column, n_bytes, n_tokens) of every whole text of ``docs``.

    ``tokenizer`` is the path of a tokenizer file, the same on every executor: ``.json`` for the
    tokenizers library, ``.model`` for sentencepiece. ``cache`` is a folder that all executors share; it is
    made if it does not exist. A null text is empty. Rows that repeat an id are all counted.

    Small rows of ids and digests decide what is missing. If little is, those digests go to all tasks
    and only the missing texts move; else each distinct text moves once, copies being dropped before.
    """
    spark = docs.sparkSession
    folder = f"{cache.rstrip('/')}/{tokenizer_version(tokenizer)}"
    made = docs.select(F.col(id_column).alias("id"), content(F.col(text)).alias("text"))
    made = made.withColumn("digest", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))
    seen = keep(made.select("id", "digest", F.octet_length("text").cast("long").alias("n_bytes")))
    wanted = keep(seen.select("digest").distinct().join(stored_counts(spark, folder), "digest", "left"))
    counts, missing = wanted.where("n_tokens is not null"), wanted.where("n_tokens is null").select("digest")
    if not missing.isEmpty():
        texts = made.groupBy("digest").agg(F.first("text").alias("text")).join(missing, "digest", "left_semi")
        counted = keep(encoded_counts(texts, tokenizer))
        counted.hint("rebalance").write.mode("append").parquet(folder)
        counts = counts.unionByName(counted)
    return seen.join(counts, "digest").select(F.col("id").alias(id_column), "n_bytes", "n_tokens")
