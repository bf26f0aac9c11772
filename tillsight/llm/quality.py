"""Text quality by voting of the nearest labelled documents.

A text's features are the frequencies of its byte trigrams, hashed into a fixed number of
columns. A singular value decomposition of the labelled texts' features gives the latent-semantic
space. The labelled vectors are few and go to every task; each document is compared with all of
them, and the nearest ones vote, weighted by cosine similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.tables import extended, map_slices

COLUMNS = 1024
DIMENSIONS = 48
NEIGHBOURS = 15
# The most labelled documents of each class that the classifier keeps.
LABELLED_PER_CLASS = 2000


def features(text: str) -> np.ndarray:
    """Square roots of the text's trigram frequencies, a unit vector; zero for a text of under
    three bytes."""
    raw = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    if len(raw) < 3:
        return np.zeros(COLUMNS, np.float32)
    codes = raw[:-2] * np.uint32(0x9E3779B1) + raw[1:-1] * np.uint32(0x85EBCA77) + raw[2:] * np.uint32(0xC2B2AE3D)
    codes = (codes ^ codes >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(22)
    return np.sqrt(np.bincount(codes, minlength=COLUMNS) / len(codes)).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Labelled vectors in the latent-semantic space, and how to get there."""

    mean: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, rows: np.ndarray) -> np.ndarray:
        made = (rows - self.mean) @ self.axes
        return made / np.maximum(np.linalg.norm(made, axis=1, keepdims=True), 1e-9)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The nearest neighbours' share of label 1, weighted by similarity, for each row."""
        if not len(self.labels):
            return np.full(len(rows), 0.5)
        near = self.project(rows) @ self.vectors.T
        count = min(NEIGHBOURS, len(self.labels))
        at = np.argpartition(-near, count - 1, axis=1)[:, :count]
        weight = np.maximum(np.take_along_axis(near, at, axis=1), 1e-6).astype(np.float64) ** 4
        return np.clip((weight * self.labels[at]).sum(axis=1) / weight.sum(axis=1), 0, 1)


def fit(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", label: str = "quality",
    text: str = "text", per_class: int = LABELLED_PER_CLASS,
) -> QualityModel:
    """Learn from at most ``per_class`` labelled documents of each class, chosen by the hash of
    their id. Rows with a null id or label teach nothing; without any, every score is 0.5."""
    known = labels.select(id_column, F.col(label).cast("int").alias("label"))
    known = known.where(f"label in (0, 1) and `{id_column}` is not null")
    order = F.xxhash64(id_column)
    chosen = [known.where(f"label = {c}").distinct().orderBy(order, id_column).limit(per_class) for c in (0, 1)]
    taught = docs.select(id_column, text).join(F.broadcast(chosen[0].unionByName(chosen[1])), id_column)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = [features(value or "").astype(np.float16).tobytes() for value in batch.column(1).to_pylist()]
        return pa.record_batch([batch.column(0), pa.array(made, pa.binary())], ["label", "features"])

    rows = map_slices(taught.select("label", text), run, "label int, features binary").toPandas()
    rows = rows.sort_values(["label", "features"])
    matrix = np.frombuffer(b"".join(rows["features"]), np.float16).astype(np.float32).reshape(-1, COLUMNS)
    mean = matrix.mean(axis=0) if len(matrix) else np.zeros(COLUMNS, np.float32)
    spread = (matrix - mean).T @ (matrix - mean)
    axes = np.linalg.eigh(spread)[1][:, ::-1][:, :DIMENSIONS].astype(np.float32)
    model = QualityModel(mean, axes, np.zeros((0, DIMENSIONS), np.float32), rows["label"].to_numpy(np.float64))
    return QualityModel(mean, axes, model.project(matrix), model.labels)


def score(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with the column ``score`` (0 to 1; higher: label 1 is likelier) for each whole text; an
    earlier column of that name is replaced. A null text is empty."""
    docs = docs.drop("score")
    at, names = docs.columns.index(text), [*docs.columns, "score"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [features(value or "") for value in batch.column(at).to_pylist()]
        made = shared.value.score(np.stack(rows)) if rows else np.zeros(0)
        return pa.record_batch([*batch.columns, pa.array(made, pa.float64())], names)

    return map_slices(docs, run, extended(docs.schema, "score double"))
