"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term the model has a short vector for each, and adds the products of the vectors of
terms that occur together: an insult beside the mention of a group can count for more than both alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.llm import arrays

SLOT_BITS = 18
START = 12.0  # squared deviations from chance at which a term's weight starts from half of its own log odds


@dataclass(frozen=True)
class Training:
    """`rows` bounds the labelled documents that are fitted; all settings are independent of the table's size."""

    rows: int = 20_000
    factors: int = 4
    epochs: int = 60
    rate: float = 0.2
    decay: float = 1e-5
    balance: float = 1.0  # how far the rarer label's documents make up for their number, 0 to 1
    min_docs: int = 3  # terms in fewer documents are left out
    seed: int = 3


@dataclass
class Model:
    intercept: float
    weights: np.ndarray  # one per slot
    factors: np.ndarray  # slots x factors

    def scores(self, rows: np.ndarray, slots: np.ndarray, n_rows: int) -> np.ndarray:
        """Probability per row, from its distinct slots."""
        known = self.weights[slots] != 0
        rows, slots = rows[known], slots[known]
        total = self.intercept + np.bincount(rows, self.weights[slots], n_rows)
        for v in self.factors.T:
            x = v[slots]
            total += 0.5 * (np.bincount(rows, x, n_rows) ** 2 - np.bincount(rows, x * x, n_rows))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows and slots of the distinct terms of each text."""
    w = arrays.words(column, lower=True, marks=False)
    both = np.unique((w.rows.astype(np.int64) << SLOT_BITS) | (w.hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64))
    return both >> SLOT_BITS, both & ((1 << SLOT_BITS) - 1)


def fit(rows: np.ndarray, slots: np.ndarray, labels: np.ndarray, t: Training = Training()) -> Model:
    """Fit by gradient steps of a size that adapts to each parameter, over batches of shuffled documents."""
    size = 1 << SLOT_BITS
    mean = min(max(float(labels.mean()) if len(labels) else 0.0, 1e-3), 1 - 1e-3)
    docs = np.bincount(slots, minlength=size)
    labelled = np.bincount(slots, labels[rows], size)
    used = np.flatnonzero(docs >= t.min_docs)
    number = np.full(size, -1)
    number[used] = np.arange(len(used))
    kept = number[slots] >= 0
    rows, slots = rows[kept], number[slots[kept]]
    first = np.searchsorted(rows, np.arange(len(labels) + 1))
    rng = np.random.Generator(np.random.PCG64(t.seed))
    w, v = np.zeros(len(used) + 1), rng.normal(0, 0.01, (len(used), t.factors))
    w[-1] = np.log(mean / (1 - mean))
    # start from what each term says on its own, the less the closer to chance, so that rare telling ones count at once
    signal = (labelled - docs * mean) ** 2 / (docs * mean * (1 - mean) + 1e-9)
    odds = np.log((labelled + mean) / (docs - labelled + 1 - mean)) - w[-1]
    w[:-1] = (odds * signal**2 / (signal**2 + START**2))[used]
    weight = np.where(labels > 0.5, 0.5 / mean, 0.5 / (1 - mean)) ** t.balance
    # large enough that a weak term's few documents move it little
    seen_w, seen_v = np.full_like(w, 0.1), np.full_like(v, 1e-3)
    for _ in range(t.epochs):
        order = rng.permutation(len(labels))
        for batch in np.array_split(order, max(1, len(order) // 500)):
            length = first[batch + 1] - first[batch]
            row = np.repeat(np.arange(len(batch)), length)
            at = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length) + np.repeat(first[batch], length)
            slot = slots[at]
            x = v[slot]
            sums = np.stack([np.bincount(row, x[:, k], len(batch)) for k in range(t.factors)], axis=1)
            squares = np.bincount(row, (x * x).sum(axis=1), len(batch))
            z = w[-1] + np.bincount(row, w[slot], len(batch)) + 0.5 * ((sums**2).sum(axis=1) - squares)
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[batch]) * weight[batch] / max(1, len(batch))
            step = np.append(np.bincount(slot, error[row], len(used)), error.sum()) + t.decay * w * (np.arange(len(w)) < len(used))
            seen_w += step**2
            w -= t.rate * step / np.sqrt(seen_w)
            pull = error[row][:, None] * (sums[row] - x)
            step = np.stack([np.bincount(slot, pull[:, k], len(used)) for k in range(t.factors)], axis=1) + t.decay * v
            seen_v += step**2
            v -= 0.2 * t.rate * step / np.sqrt(seen_v)
    weights, factors = np.zeros(size), np.zeros((size, t.factors))
    weights[used], factors[used] = np.where(w[:-1] == 0, 1e-12, w[:-1]), v
    return Model(float(w[-1]), weights, factors)


def train(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
          label: str = "toxic", training: Training = Training()) -> Model:
    """A model for the documents' 0/1 labels, from at most `training.rows` labelled documents.

    Only term slots reach the driver. Of several labels of a document the largest counts; documents
    without a label or text are not used. Without any rows the model scores everything alike.
    """
    chosen = (labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull()).groupBy(doc_id)
              .agg(F.max(label).cast("double").alias("label"))
              .orderBy(F.xxhash64(F.col(doc_id), F.lit(training.seed)), doc_id).limit(training.rows))
    rows = docs.where(F.col(text).isNotNull()).select(doc_id, F.col(text).alias("text")).join(chosen, doc_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunks(batches, "text"):
            row, slot = terms(chunk.column(0))
            ends = np.searchsorted(row, np.arange(chunk.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [chunk.column(1), chunk.column(2),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(slot, pa.int32()))],
                names=["key", "label", "slots"])

    table = (rows.select("text", F.xxhash64(doc_id, "text").alias("key"), "label")
             .mapInArrow(run, "key long, label double, slots array<int>").toArrow().sort_by("key").combine_chunks())
    slots = table["slots"].combine_chunks()
    slots = slots if isinstance(slots, pa.Array) else pa.array([], pa.list_(pa.int32()))
    count = slots.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    return fit(np.repeat(np.arange(len(count)), count), slots.flatten().to_numpy(zero_copy_only=False).astype(np.int64),
               table["label"].to_numpy(), training)


def score(docs: DataFrame, model: Model, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and score (0 to 1) of each document; only its text counts. Null and empty texts get the base rate."""
    known = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunks(batches, "text"):
            scores = known.value.scores(*terms(chunk.column(1)), chunk.num_rows)
            yield pa.RecordBatch.from_arrays([chunk.column(0), pa.array(scores)], names=["doc_id", "score"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
