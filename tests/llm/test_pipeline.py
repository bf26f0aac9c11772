"""The corpus pipeline from invented documents to packed sequences."""

import os
import tempfile

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
GOOD = "The river village number {0} keeps old boats, and people {0} tell long stories about storm {0} every winter."
PIECE = {"doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"}


def folder_of(spark, documents, labels):
    folder = tempfile.mkdtemp(prefix="tillsight-test-")
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    return folder


def test_good_documents_are_packed_once(spark):
    texts = {i: GOOD.format(i) for i in range(30)}
    texts |= {i: f"buy {i} $$$ click {i} $$$ win {i} $$$ !!! {i}" for i in range(30, 60)}
    texts |= {60: texts[3], 61: texts[3]}
    folder = folder_of(spark, [(i, t, "en", None, None) for i, t in texts.items()], [(i, int(i < 30), 0) for i in range(60)])
    made = corpus_pipeline.run(spark, folder)
    assert PIECE < set(made.columns)
    kept = {r.doc_id for r in made.collect()}
    assert set(range(30)) - {3} <= kept and not kept & set(range(30, 60))
    assert len(kept & {3, 60, 61}) == 1


def test_no_documents_give_no_sequences(spark):
    assert corpus_pipeline.run(spark, folder_of(spark, [], [])).count() == 0
