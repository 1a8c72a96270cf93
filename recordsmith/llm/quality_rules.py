"""Quality rules: counts over the whole text, and a calibrated n-gram classifier against a fixed threshold."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.llm import features, fitting
from recordsmith.llm.text import blocks

SAMPLE_ROWS = 6000
KEEP_FROM = 0.5  # probability of good quality
WINDOW = 5  # words

_CHARACTER = np.ones(256, np.int64)  # bytes that begin a character of a word
_CHARACTER[0x80:0xC0] = 0
_CHARACTER[[0x20, *range(0x09, 0x0E)]] = 0
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_RESULT = pa.struct([*((name, pa.int64()) for name in COUNTS), ("probability", pa.float64())])


class QualityModel(NamedTuple):
    """Weights of hashed n-grams whose sum is the log-odds of good quality."""

    weights: np.ndarray
    bias: float


def fit(documents: DataFrame, labels: DataFrame, learn: Column | None = None,
        sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Logistic regression on `labels.quality`, calibrated on every fourth row, which the weights don't see.

    At most `sample_rows` labelled documents are used, chosen by a hash of
    their id. Without any labelled document every text is as likely good as bad.
    """
    x, y, _ = fitting.sample_vectors(fitting.labelled_sample(documents, labels, "quality", sample_rows, learn))
    aside = np.arange(len(y)) % 4 == 3
    scale = fitting.Scale(x[~aside])
    z, target, others = scale.apply(x[~aside]), y[~aside], x[aside]
    del x
    if not len(z):
        return QualityModel(np.zeros(features.WIDTH, np.float32), 0.0)

    def slope(at: np.ndarray) -> np.ndarray:
        error = (fitting.sigmoid(z @ at[:-1].astype(np.float32) + at[-1]) - target).astype(np.float32)
        return np.append(error @ z / len(z) + 6 / len(z) * at[:-1], error.mean())

    at = fitting.descend(slope, np.zeros(features.WIDTH + 1), steps=150)
    weights, bias = scale.plain(at[:-1], at[-1])
    a, b = fitting.calibration(others @ weights + bias, y[aside])
    return QualityModel((a * weights).astype(np.float32), a * bias + b)


def repeated_lines(raw: bytes) -> int:
    """Lines with a word that equal an earlier line of the text."""
    seen, repeats = set(), 0
    for line in raw.split(b"\n"):
        if line and not line.isspace():
            repeats += line in seen
            seen.add(line)
    return repeats


def repeated_words(raw: bytes) -> int:
    """Words that lie in a window of five words found twice or more in the text."""
    words = raw.split()
    windows = list(zip(*(words[i:] for i in range(WINDOW)), strict=False))
    found = Counter(windows)
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if found[window] > 1:
            covered += i + WINDOW - max(i, end)
            end = i + WINDOW
    return covered


def _totals(amounts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(amounts)])[offsets])


def _measured(texts: pa.Array) -> dict[str, np.ndarray]:
    """The five counts of each text."""
    out = {name: [] for name in COUNTS}
    for data, offsets in blocks(texts):
        codes, bounds = features.word_codes(data, offsets, _SPACE)
        windows = np.zeros(max(len(codes) - WINDOW + 1, 0), np.uint64)
        for i in range(WINDOW):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + len(windows)]
        lines, repeats = [], []
        for i in range(len(offsets) - 1):
            raw = data[offsets[i]:offsets[i + 1]].tobytes()
            lines.append(repeated_lines(raw))
            own = np.sort(windows[bounds[i]:max(bounds[i + 1] - WINDOW + 1, bounds[i])])
            # Equal windows have equal codes; texts with equal codes are counted word by word.
            repeats.append(repeated_words(raw) if (own[1:] == own[:-1]).any() else 0)
        for name, values in zip(COUNTS, [np.diff(bounds), _totals(_CHARACTER[data], offsets),
                                         _totals(_SYMBOL[data], offsets), lines, repeats], strict=True):
            out[name].append(np.asarray(values, np.int64))
    return {name: np.concatenate(values) if values else np.zeros(0, np.int64) for name, values in out.items()}


def measures(text: Column, model: QualityModel) -> Column:
    """The counts of a whole text and its probability of good quality, as one struct."""
    @F.arrow_udf(_to_spark(_RESULT))
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts = _measured(texts)
            probability = fitting.sigmoid(features.linear_scores(texts, model.weights, model.bias))
            yield pa.StructArray.from_arrays([*(pa.array(counts[n]) for n in COUNTS), pa.array(probability)],
                                             names=[*COUNTS, "probability"])
    return measured.asNondeterministic()(text)  # so that a filter on the result doesn't run it twice


def _to_spark(kind: pa.StructType) -> str:
    return ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'double'}" for f in kind)


def passed(documents: DataFrame, model: QualityModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents that `judged` keeps, with their own columns whatever their names."""
    packed = documents.select(F.struct("*").alias("document"), "text")
    return judged(packed, model, keep_from).where("quality.kept").select("document.*")


def judged(documents: DataFrame, model: QualityModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """Documents with a struct `quality`: the counts, `probability`, `base_failed` and `kept`.

    A text fails the base rules with under ten words or with over a fifth of its
    words in repeated windows; it is kept if it passes them and its probability
    reaches `keep_from`. Null and empty texts have no words and fail. An existing
    column `quality` is replaced.
    """
    found = documents.withColumn("quality", measures(F.col("text"), model))
    failed = ((F.col("quality.n_words") < 10)
              | (100 * F.col("quality.n_repeat_words") > 20 * F.col("quality.n_words")))
    return found.withColumn("quality", F.col("quality").withField("base_failed", failed).withField(
        "kept", ~failed & (F.col("quality.probability") >= keep_from)))
