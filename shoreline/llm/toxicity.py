"""Toxicity scores by logistic regression over hashed words, word pairs and skip-grams.

The model learns online by FTRL-Proximal: every coordinate has its own learning rate,
and the L1 term holds coordinates at zero until they have earned a weight. What remains
is a short list of coordinates and weights, small enough to send to every worker.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.llm.arrow import mapped, with_arrow_columns
from shoreline.llm.hashing import ALPHANUMERIC, BASE, mix, slices, text_buffer, words

#: Coordinates of the hashed feature space: 2 to this power.
SPACE_BITS = 21
#: Labelled texts that the model learns from at most: those of the smallest hashed ids.
TRAINING_ROWS = 16_000
#: Bytes of text hashed at a time.
SLICE_BYTES = 2_000_000


@dataclass(frozen=True)
class Weights:
    """A trained model: its non-zero coordinates in order, their weights, and the intercept."""

    index: np.ndarray
    weight: np.ndarray
    intercept: float


def features(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates of all texts' words, pairs of neighbours and pairs around one word, and the text of each.

    ``first`` holds each text's first word number, with the number of all words at its end.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    out, owner = [hashes], [text]
    for gap, salt in ((1, 3), (2, 5)):
        same = text[gap:] == text[:-gap]
        out.append((hashes[:-gap] * np.uint64(BASE) + hashes[gap:] * np.uint64(salt))[same])
        owner.append(text[gap:][same])
    return (mix(np.concatenate(out)) >> np.uint64(64 - SPACE_BITS)).astype(np.int64), np.concatenate(owner)


def _distinct(coordinates: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's coordinates once, in order of texts."""
    both = np.unique(owner << SPACE_BITS | coordinates)
    return both & ((1 << SPACE_BITS) - 1), both >> SPACE_BITS


def train(examples: list[np.ndarray], labels: np.ndarray, passes: int = 3, alpha: float = 0.5, beta: float = 1.0, l1: float = 20.0, l2: float = 0.1) -> Weights:
    """FTRL-Proximal over texts given by their coordinates, in a fixed shuffled order.

    Both labels weigh the same in all, however rare one of them is.
    """
    weigh = len(labels) / 2 / np.maximum(np.bincount(labels, minlength=2), 1)
    size = 1 << SPACE_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weight(i: np.ndarray) -> np.ndarray:
        zi = z[i]
        shrunk = np.sign(zi) * np.maximum(np.abs(zi) - np.where(i == size, 0.0, l1), 0.0)
        return -shrunk / ((beta + np.sqrt(n[i])) / alpha + l2)

    order = np.random.Generator(np.random.PCG64(7))
    for _ in range(passes):
        for k in order.permutation(len(examples)):
            i = np.append(examples[k], size)
            w = weight(i)
            g = (1.0 / (1.0 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[k]) * weigh[labels[k]]
            ni = n[i]
            z[i] += g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
            n[i] = ni + g * g
    used = np.flatnonzero(np.abs(z[:size]) > l1)
    return Weights(used, weight(used), float(weight(np.array([size]))[0]))


def fit(labelled: DataFrame, text: str = "text", label: str = "label", key: str = "doc_id", rows: int = TRAINING_ROWS) -> Weights:
    """Learn from labelled texts (label 1: toxic).

    At most ``rows`` of them are used, chosen by a hash of ``key``; rows without a label are
    left out. Without any labelled row the model scores every text 0.5.
    """
    chosen = labelled.where(F.col(label).isNotNull()).select(text, F.col(label).cast("int"), F.xxhash64(key).alias("at")).orderBy("at", text).limit(rows)

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, labels = [], []
        for batch in batches:
            data, offsets = text_buffer(batch.column(0))
            labels.append(batch.column(1).to_numpy(zero_copy_only=False))
            for a, b in slices(offsets, SLICE_BYTES):
                part = offsets[a : b + 1] - offsets[a]
                _, _, hashes, first = words(data[offsets[a] : offsets[b]], part, ALPHANUMERIC)
                coordinates, owner = _distinct(*features(hashes, first))
                examples += np.split(coordinates.astype(np.int32), np.searchsorted(owner, np.arange(1, b - a)))
        model = train(examples, np.concatenate(labels)) if examples else Weights(np.zeros(0, int), np.zeros(0), 0.0)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(model.index, -1)), pa.array(np.append(model.weight, model.intercept))], names=["i", "w"])

    found = mapped(chosen.repartition(1), learn, "i long, w double").toPandas()
    known = found[found["i"] >= 0].sort_values("i")
    return Weights(known["i"].to_numpy(np.int64), known["w"].to_numpy(), float(found.loc[found["i"] < 0, "w"].sum()))


def score_texts(docs: DataFrame, model: Weights, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: toxic likelier) and ``predicted`` (1 from 0.5 on).

    The whole of each text counts, each coordinate once. Null, empty and wordless texts get
    the score of the intercept. Existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        m = shared.value
        table = np.zeros(1 << SPACE_BITS, dtype=bool)
        table[m.index] = True
        data, offsets = text_buffer(batch.column(batch.schema.get_field_index(text)))
        sums = []
        for a, b in slices(offsets, SLICE_BYTES):
            _, _, hashes, first = words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], ALPHANUMERIC)
            coordinates, owner = features(hashes, first)
            weighted = table[coordinates]
            coordinates, owner = _distinct(coordinates[weighted], owner[weighted])
            sums.append(np.bincount(owner, m.weight[np.searchsorted(m.index, coordinates)], b - a))
        s = 1.0 / (1.0 + np.exp(-np.clip(np.concatenate([*sums, []]) + m.intercept, -35, 35)))
        return {"score": pa.array(s), "predicted": pa.array((s >= 0.5).astype(np.int32))}

    return with_arrow_columns(docs, "score double, predicted int", score)


def held_out(key: str = "doc_id"):
    """Whether a row is kept from training: a fifth of all rows, by a checksum of the key."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def fit_documents(spark: SparkSession, sf_dir: str) -> Weights:
    """The model of the labelled documents that are not held out."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    # Choosing by id first keeps the join to the bounded sample.
    labels = labels.where("label IS NOT NULL").orderBy(F.xxhash64("doc_id"), "label").limit(TRAINING_ROWS)
    return fit(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").join(F.broadcast(labels), "doc_id"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity score of every document, by a model that never saw the held-out fifth."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", held_out().alias("held_out"))
    return score_texts(docs, fit_documents(spark, sf_dir)).select("doc_id", "held_out", "score", "predicted")
