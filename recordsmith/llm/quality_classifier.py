"""Quality classifier learnt from trusted good texts and unlabelled ones, without a bad example."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.llm import features, fitting

SAMPLE_ROWS = 4000  # trusted texts, and as many unlabelled ones
KEEP_FROM = 0.7


class PositiveModel(NamedTuple):
    """Weights of hashed n-grams whose sum is the log-odds of good quality, and the share of good texts."""

    weights: np.ndarray
    bias: float
    prior: float


def class_prior(trusted: np.ndarray, passed: np.ndarray) -> float:
    """The share of good texts among the unlabelled, from scores that tell them from trusted ones.

    `passed` counts the unlabelled texts by how many different scores of trusted
    texts their own score reaches.

    Above any threshold the unlabelled texts' share is at least the prior times
    the trusted texts' share; the threshold with the smallest ratio, allowing for
    sampling error, gives the estimate.
    """
    if not len(trusted) or not passed.sum():
        return 0.5
    at = np.unique(trusted)
    p = 1 - np.searchsorted(np.sort(trusted), at) / len(trusted)
    u = 1 - np.cumsum(passed)[:len(at)] / passed.sum()
    error = np.sqrt(np.log(10) / 2) * (len(trusted) ** -0.5 + passed.sum() ** -0.5)
    best = np.argmin((u + error) / p)
    return float(np.clip(u[best] / p[best], 0.02, 0.98))


def _fit_against(trusted: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    """Plain logistic regression of trusted against unlabelled texts."""
    def slope(at: np.ndarray) -> np.ndarray:
        w, b = at[:-1].astype(np.float32), at[-1]
        p = (fitting.sigmoid(trusted @ w + b) - 1).astype(np.float32) / len(trusted)
        u = fitting.sigmoid(unlabelled @ w + b).astype(np.float32) / len(unlabelled)
        return np.append(p @ trusted + u @ unlabelled + 1e-2 * at[:-1], p.sum() + u.sum())
    return fitting.descend(slope, np.zeros(features.WIDTH + 1), steps=60)


def _fit_risk(trusted: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Minimise the non-negative unbiased risk with logistic loss.

    The risk of bad texts is that of unlabelled texts called good, less the good
    texts' part in it. Where that estimate falls below zero it has begun to
    learn the sample by heart, and the step goes the other way.
    """
    def slope(at: np.ndarray) -> np.ndarray:
        w, b = at[:-1].astype(np.float32), at[-1]
        zp, zu = trusted @ w + b, unlabelled @ w + b
        sp, su = fitting.sigmoid(zp), fitting.sigmoid(zu)
        bad = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        good_p = prior * (sp - 1) / len(trusted)
        bad_p, bad_u = -prior * sp / len(trusted), su / len(unlabelled)
        p, u = (good_p + bad_p, bad_u) if bad >= 0 else (-bad_p, -bad_u)
        p, u = p.astype(np.float32), u.astype(np.float32)
        return np.append(p @ trusted + u @ unlabelled + 4 / len(trusted) * at[:-1], p.sum() + u.sum())
    return fitting.descend(slope, np.zeros(features.WIDTH + 1), steps=200)


def fit(documents: DataFrame, labels: DataFrame, learn: Column | None = None,
        sample_rows: int = SAMPLE_ROWS) -> PositiveModel:
    """Learn from documents labelled good and from documents whatever their label.

    Weights are fitted to at most `sample_rows` documents of either kind, chosen by
    a hash of their id. The share of good texts is estimated from all documents.
    `learn` restricts the ids of both. Without documents in either sample every
    text scores one half.
    """
    trusted, _, trusted_ids = fitting.sample_vectors(fitting.labelled_sample(
        documents, labels.where(F.col("quality") == 1), "quality", sample_rows, learn))
    any_label = documents.select("doc_id", F.lit(0).alias("any"))
    unlabelled, _, ids = fitting.sample_vectors(fitting.labelled_sample(documents, any_label, "any", sample_rows, learn))
    if not len(trusted) or not len(unlabelled):
        return PositiveModel(np.zeros(features.WIDTH, np.float32), 0.0, 0.5)
    scale = fitting.Scale(unlabelled, floor=1e-2)
    p, u = scale.apply(trusted), scale.apply(unlabelled)
    # All documents that these weights haven't seen estimate the prior.
    split, seen = _fit_against(p[::2], u[::2]), pa.array(np.concatenate([trusted_ids[::2], ids[::2]]))
    trusted_scores = p[1::2] @ split[:-1].astype(np.float32)
    weights, bias = scale.plain(split[:-1], 0.0)
    prior = class_prior(trusted_scores, _passed(documents if learn is None else documents.where(learn), weights, bias,
                                                np.unique(trusted_scores), seen))
    at = _fit_risk(p, u, prior)
    return PositiveModel(*scale.plain(at[:-1], at[-1]), prior)


def _passed(documents: DataFrame, weights: np.ndarray, bias: float, at: np.ndarray, seen: pa.Array) -> np.ndarray:
    """How many texts, but for the ids in `seen`, reach 0, 1, ... of the ascending scores `at`."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(at) + 1, np.int64)
        for batch in batches:
            batch = batch.filter(pc.invert(pc.is_in(batch.column("doc_id"), value_set=seen)))
            found = np.searchsorted(at, features.linear_scores(batch.column("text"), weights, bias), side="right")
            total += np.bincount(found, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["reached", "n"])

    rows = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(counted, "reached long, n long").groupBy("reached").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(len(at) + 1, np.int64)
    found[rows["reached"].to_numpy()] = rows["n"].to_numpy()
    return found


def good_probability(text: Column, model: PositiveModel) -> Column:
    """The probability that a whole text is good; null and empty texts get that of a text without n-grams."""
    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(fitting.sigmoid(features.linear_scores(texts, model.weights, model.bias)))
    return scored.asNondeterministic()(text)
