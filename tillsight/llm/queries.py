"""Named queries over a folder of corpus tables: each applies one operator to its whole table and
returns results with digests that can be compared with an independent computation."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import line_dedup, packing, pii, quality, simhash, token_counts, tokens, urls, vectors
from tillsight.sources.store import shared_folder

MIN_DOCS = 10
QUERY_STEP = 100
CONTEXT_TOKENS = 1024


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder, which the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts of the strict formats, a digest of their spans,
    and all spans."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs, pii.fit(spark))
    strict = F.col("strict_spans")
    counts = [F.size(pii.of_kind(strict, kind)).cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    digest = sha256(pii.spans_text("strict_spans")).alias("base_sha256")
    return found.select("doc_id", *counts, digest, pii.spans_text("spans").alias("spans"))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that at least ten documents share."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    kept = line_dedup.dedup_lines(docs, min_docs=MIN_DOCS)
    return kept.select("doc_id", "n_lines", "n_dropped", sha256(F.col("text")).alias("kept_sha256"))


def byte_level_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded with a byte-level vocabulary and decoded again."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    path = tokenizer_file("byte_bpe_50k.json")
    made = tokens.decode(tokens.encode(docs, path), path)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return made.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), sha256(ids).alias("ids_sha256"),
        sha256(F.col("decoded")).alias("decoded_sha256"), "split_tokens",
    )


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    rows = table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    return vectors.search(rows, rows.where(F.col("vec_id") % QUERY_STEP == 0))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by SimHash fingerprints."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    grouped = simhash.near_duplicates(docs)
    printed = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return grouped.select("doc_id", printed.alias("fingerprint"), "component_id")


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and the rule that says so, if any."""
    return urls.judge_urls(table(spark, source_dir, "pages").select("page_id", "url", "html"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as pieces of token sequences of full length."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    pieces = packing.pack(docs, tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept from training, to measure the classifier: about a third."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document, by a classifier that never saw the held-out third."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    labels = table(spark, source_dir, "labels").where(~held_out())
    scored = quality.score(docs, quality.fit(docs, labels))
    return scored.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """The token count of every document, and whether it exceeds a context of 1024 tokens."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    cache = f"{shared_folder(spark)}/tillsight/token_counts"
    counted = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), cache)
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
