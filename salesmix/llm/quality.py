"""Text quality by the vote of the most similar labelled documents.

A document becomes a vector of its byte trigrams (hashed, damped and weighted by rarity), which latent semantic
analysis of the labelled documents shortens; how much the text repeats itself is added.  The labelled vectors are few by a set bound, so every task gets them
all and computes the cosine with each, block by block.  The nearest ones vote, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from salesmix.llm.tokens import steps

#: Slots of the hashed trigrams.
SLOTS = 2048

#: Shares of like trigrams in ordinary text and in text that repeats itself all the time.
REPETITION = 0.008, 0.08

#: Documents whose vectors are compared at once.
BLOCK = 512


def trigrams(texts: pa.Array) -> np.ndarray:
    """A row per text: the damped count of its byte trigrams in each slot, and the share of pairs of trigrams that are
    alike.  All are zero for less than three bytes."""
    out = np.zeros((len(texts), SLOTS + 1), dtype=np.float32)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        data = np.frombuffer(text or b"", dtype=np.uint8)
        for at in range(0, max(0, len(data) - 2), 1 << 20):
            x = data[at:at + (1 << 20) + 2].astype(np.uint32)
            slot = (x[:-2] * 0x9E3779B1 + x[1:-1] * 0x85EBCA77 + x[2:] * 0xC2B2AE3D) >> np.uint32(21)
            out[row, :-1] += np.bincount(slot, minlength=SLOTS)
    counts = out[:, :-1].astype(float)
    n = counts.sum(axis=1)
    out[:, -1] = ((counts**2).sum(axis=1) - n) / np.maximum(1, n * (n - 1))
    out[:, :-1] = np.log1p(counts)
    return out


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; zeros stay."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def vectors(rows: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Vectors of length 1 whose product is the mean of two cosines: of meaning and of repetition (an angle from 0 for
    ordinary text to a right angle where the same few letters always come again)."""
    angle = np.interp(np.log(np.maximum(rows[:, -1:], 1e-6)), np.log(REPETITION), [0, np.pi / 2])
    both = np.concatenate([unit(rows[:, :-1] @ projection), np.cos(angle), np.sin(angle)], axis=1)
    both[~rows.any(axis=1)] = 0
    return (both / np.sqrt(2)).astype(np.float32)


@dataclass
class QualityModel:
    """What tasks need to score texts."""

    projection: np.ndarray  # slots x dimensions, with the weights of rare trigrams
    vectors: np.ndarray  # labelled documents x dimensions
    labels: np.ndarray
    neighbours: int

    def score(self, texts: pa.Array) -> np.ndarray:
        """Between 0 and 1 for each text; one without trigrams gets the share of label 1 among all labelled texts."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        prior, k = self.labels.mean(), min(self.neighbours, len(self.labels))
        scores = []
        for at in range(0, len(texts), BLOCK):
            cosine = vectors(trigrams(texts.slice(at, BLOCK)), self.projection) @ self.vectors.T
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(cosine, near, 1), 0).astype(float) ** 4
            total = weight.sum(axis=1)
            scores.append(np.where(total > 0, (weight * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-12), prior))
        return np.clip(np.concatenate(scores), 0, 1) if scores else np.zeros(0)


def learn(
    labelled: DataFrame, text_column: str = "text", label_column: str = "label", id_column: str = "doc_id",
    most: int = 4000, dimensions: int = 64, neighbours: int = 15,
) -> QualityModel:
    """Learn from labelled texts (labels 0 and 1; rows with another or no label are left out).

    At most ``most`` rows are used, chosen by a hash of their ids, which bounds what is broadcast.
    """
    rows = labelled.where(F.col(label_column).isin(0, 1)).select(id_column, text_column, F.col(label_column).cast("int").alias("label"))
    sample = rows.orderBy(F.xxhash64(id_column), id_column).limit(most).select(text_column, "label")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, text_column):
                found = [row.tobytes() for row in trigrams(part.column(text_column)).astype(np.float16)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), part.column("label")], ["counts", "label"])

    table = sample.mapInArrow(run, "counts binary, label int").toArrow()
    labels = table.column("label").to_numpy().astype(float)
    counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), dtype=np.float16).reshape(-1, SLOTS + 1).astype(np.float32)
    rarity = np.log((1 + len(counts)) / (1 + (counts[:, :-1] > 0).sum(axis=0))) + 0.1
    weighted = unit(counts[:, :-1] * rarity)
    _, axes = np.linalg.eigh(weighted.T @ weighted)
    projection = (rarity[:, None] * axes[:, ::-1][:, :dimensions]).astype(np.float32)
    return QualityModel(projection, vectors(counts, projection), labels, neighbours)


def score(documents: DataFrame, model: QualityModel, text_column: str = "text", name: str = "score") -> DataFrame:
    """``documents`` with the score of every whole text in a last column ``name`` (replacing one of that name).

    Near 1, label 1 is likelier.  Missing and very short texts get the share of label 1 among the labelled ones.
    """
    kept = documents.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, text_column):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.score(part.column(text_column)), pa.float64())], [*part.schema.names, name])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField(name, DoubleType())]))
