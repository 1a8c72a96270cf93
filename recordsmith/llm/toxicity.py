"""Toxicity: a factorization machine over the hashed terms that a text contains.

Beside a weight per term the model has a short vector per term; the product of
two terms' vectors is the weight of meeting both. An insult next to the name of
a group can so weigh more than the two do apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.llm import features, fitting
from recordsmith.llm.text import blocks

SAMPLE_ROWS = 12000
TOXIC_FROM = 0.3
SLOTS = 1 << 18  # half for whole words, half for word beginnings
STEM = 5  # bytes of a word's beginning
FACTORS = 8
LEAST_TEXTS = 3  # of a sample in which a term must occur
LEAST_ERRORS = 3  # standard errors by which its share of toxic texts must stand out

# Terms are divided by everything in ASCII but letters and digits, and A-Z is lower-cased.
_SEPARATOR = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class ToxicityModel(NamedTuple):
    """`terms` maps a slot to its place in `weights` and `factors`, or to -1."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float


def _slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slots of all terms of a block of texts, and the text that each is in."""
    data = _LOWER[data]
    words, bounds = features.word_codes(data, offsets, _SEPARATOR)
    stems, _ = features.word_codes(data, offsets, _SEPARATOR, prefix=STEM)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    half = SLOTS // 2
    return (np.concatenate([features.mixed(words, half), features.mixed(stems, half) + np.uint32(half)]),
            np.concatenate([text, text]))


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for data, offsets in blocks(batch.column("text")):
            slots, text = _slots(data, offsets)
            order = np.argsort(text, kind="stable")
            ends = np.searchsorted(text[order], np.arange(len(offsets)))
            found += [np.unique(slots[order[a:b]]).astype(np.uint32).tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(found, pa.binary())],
                                         names=["doc_id", "label", "slots"])


def _telling(slots: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """All terms whose share of toxic texts is clearly not that of all texts."""
    every = np.bincount(np.concatenate(slots), minlength=SLOTS)
    bad = np.bincount(np.concatenate([s for s, t in zip(slots, toxic, strict=True) if t]), minlength=SLOTS)
    share = toxic.mean()
    away = np.abs(bad - share * every) / np.sqrt(np.maximum(every, 1) * share * (1 - share))
    away[every < LEAST_TEXTS] = 0
    return np.flatnonzero(away > LEAST_ERRORS)


def fit(documents: DataFrame, labels: DataFrame, learn: Column | None = None,
        sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn `labels.toxic` from at most `sample_rows` labelled documents, chosen by a hash of their id.

    Without examples of both kinds every text scores the share of toxic ones in the sample.
    """
    found = (fitting.labelled_sample(documents, labels, "toxic", sample_rows, learn)
             .select(F.col("doc_id").cast("long"), "text", F.col("label").cast("int"))
             .mapInArrow(_listed, "doc_id long, label int, slots binary").toArrow().sort_by("doc_id"))
    toxic = found["label"].to_numpy() == 1
    slots = [np.frombuffer(s.as_py(), np.uint32) for s in found["slots"]]
    terms = np.full(SLOTS, -1, np.int32)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    chosen = _telling(slots, toxic) if 0 < toxic.sum() < len(toxic) else np.zeros(0, np.int64)
    terms[chosen] = np.arange(len(chosen))
    n, k = len(chosen), FACTORS
    if not n:
        return ToxicityModel(terms, np.zeros(0), np.zeros((0, k)), float(np.log(share / (1 - share))))
    # Of each text only the terms that it has are kept, as pairs of text and term.
    text = np.repeat(np.arange(len(slots)), [len(own) for own in slots])
    term = terms[np.concatenate(slots)]
    text, term = text[term >= 0], term[term >= 0]

    def by_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text, values[term], len(slots))

    def by_term(values: np.ndarray) -> np.ndarray:
        return np.bincount(term, values[text], n)

    def slope(at: np.ndarray) -> np.ndarray:
        w, v, b = at[:n], at[n:-1].reshape(n, k), at[-1]
        sums = np.stack([by_text(factor) for factor in v.T], 1)
        margin = by_text(w - 0.5 * (v ** 2).sum(1)) + 0.5 * (sums ** 2).sum(1) + b
        error = (fitting.sigmoid(margin) - toxic) / len(slots)
        single = by_term(error)
        pairs = np.stack([by_term(error * factor) for factor in sums.T], 1) - v * single[:, None]
        return np.concatenate([single + 1e-4 * w, (pairs + 1e-4 * v).ravel(), [error.sum()]])

    start = np.concatenate([np.zeros(n), np.random.default_rng(0).normal(0, 0.01, n * k), [np.log(share / (1 - share))]])
    at = fitting.descend(slope, start, steps=150, rate=0.03)
    return ToxicityModel(terms, at[:n], at[n:-1].reshape(n, k), float(at[-1]))


def scores(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The probability of each text being toxic."""
    out = []
    n = max(len(model.weights), 1)
    for data, offsets in blocks(texts):
        slots, text = _slots(data, offsets)
        term = model.terms[slots]
        text, term = np.divmod(np.unique(text[term >= 0] * n + term[term >= 0]), n)
        size = len(offsets) - 1
        margin = model.bias + np.bincount(text, model.weights[term], size)
        for factor in model.factors[term].T:
            margin += 0.5 * (np.bincount(text, factor, size) ** 2 - np.bincount(text, factor ** 2, size))
        out.append(fitting.sigmoid(margin))
    return np.concatenate(out) if out else np.zeros(0)


def toxic_probability(text: Column, model: ToxicityModel) -> Column:
    """The probability that a whole text is toxic; null and empty texts have no terms and get the model's base rate."""
    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(scores(texts, model))
    return scored.asNondeterministic()(text)
