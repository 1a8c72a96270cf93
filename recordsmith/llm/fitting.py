"""Bounded labelled samples and gradient descent for the classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.llm import features


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int,
                    learn: Column | None = None) -> DataFrame:
    """Whole texts of at most `rows` labelled documents as (doc_id, text, label).

    The rows are chosen by a hash of their id, so the same tables give the same
    sample. Rows without id or label are not used; where an id has several labels
    the greatest counts, where it has several texts the least. `learn` restricts the ids.
    """
    chosen = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if learn is not None:
        chosen = chosen.where(learn)
    chosen = (chosen.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    # At most `rows` pairs of numbers are broadcast.
    found = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return found.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def _vectorized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = features.vectors(batch.column("text")).astype(np.float16)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("label"), pa.array([r.tobytes() for r in rows], pa.binary())],
            names=["doc_id", "label", "vector"])


def sample_vectors(sample: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sample's n-gram vectors, labels and ids, in the order of the ids."""
    found = (sample.select(F.col("doc_id").cast("long"), "text", F.col("label").cast("int"))
             .mapInArrow(_vectorized, "doc_id long, label int, vector binary").toArrow().sort_by("doc_id"))
    x = np.empty((len(found), features.WIDTH), np.float32)
    for row, vector in zip(x, found["vector"], strict=True):
        row[:] = np.frombuffer(vector.as_py(), np.float16)
    return x, found["label"].to_numpy(), found["doc_id"].to_numpy()


class Scale:
    """Centres and scales vectors for fitting and carries fitted weights back to plain vectors.

    `floor` is added to the deviation, which keeps n-grams seen in few texts small.
    """

    def __init__(self, x: np.ndarray, floor: float = 1e-3) -> None:
        self.mean = x.mean(0) if len(x) else np.zeros(x.shape[1], np.float32)
        self.spread = (x.std(0) if len(x) else np.zeros(x.shape[1], np.float32)) + np.float32(floor)

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Scale `x` in place, which saves the driver a copy."""
        x -= self.mean
        x /= self.spread
        return x

    def plain(self, weights: np.ndarray, bias: float) -> tuple[np.ndarray, float]:
        weights = weights / self.spread
        return weights.astype(np.float32), float(bias - weights @ self.mean)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def descend(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int,
            rate: float = 0.02) -> np.ndarray:
    """Adam: `gradient` takes the parameters and returns the slope of the whole loss."""
    at, m, v = start.astype(np.float64), np.zeros(len(start)), np.zeros(len(start))
    for step in range(1, steps + 1):
        slope = gradient(at)
        m = 0.9 * m + 0.1 * slope
        v = 0.999 * v + 0.001 * slope ** 2
        at = at - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return at


def calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn held-out scores into log-odds (Platt's method with his smoothed targets).

    Without both labels there is nothing to fit and scores stay as they are.
    """
    ones, zeros = int((labels == 1).sum()), int((labels == 0).sum())
    if not ones or not zeros:
        return 1.0, 0.0
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    size = float(np.abs(scores).mean()) + 1e-9
    z = np.stack([scores / size, np.ones(len(scores))], 1)
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = sigmoid(z @ at)
        curve = (z * (p * (1 - p))[:, None]).T @ z + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, z.T @ (p - target))
        at = at - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return (float(at[0] / size), float(at[1])) if at[0] > 0 else (1.0, 0.0)
