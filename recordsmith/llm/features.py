"""Hashed word and character n-grams of whole texts, computed for a block of texts at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from recordsmith.llm.text import blocks

SLOTS = 1024  # per group of n-grams
GROUPS = 4  # words, pairs of words, pairs of bytes, triples of bytes
WIDTH = SLOTS * GROUPS

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_POWERS = np.cumprod(np.full(64, 0x9E3779B1, np.uint32), dtype=np.uint32)


class Grams(NamedTuple):
    """Slots of all n-grams of a block, and the range that belongs to each text."""

    slots: np.ndarray
    first: np.ndarray
    last: np.ndarray


def mixed(code: np.ndarray, slots: int) -> np.ndarray:
    """Spread 32-bit codes over a power-of-two number of slots."""
    code = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    return (code ^ (code >> np.uint32(13))) & np.uint32(slots - 1)


def word_codes(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray,
               prefix: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A 32-bit code for every word, and the index of each text's first word (one more than there are texts).

    `prefix` takes only so many leading bytes of a word into its code.
    """
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]  # a word never runs on from one text into the next
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint32), bounds
    at = np.arange(len(data), dtype=np.int64)
    at -= np.maximum.accumulate(np.where(begins, at, 0))  # place within the word
    part = (data.astype(np.uint32) + np.uint32(1)) * _POWERS[at & 63]
    part[~inside if prefix is None else ~inside | (at >= prefix)] = 0
    return np.add.reduceat(part, starts, dtype=np.uint32), bounds


def grams(data: np.ndarray, offsets: np.ndarray) -> list[Grams]:
    """The four groups of n-grams of a block of texts, each with slots of its own."""
    words, bounds = word_codes(data, offsets, _SPACE)
    found = [Grams(mixed(words, SLOTS), bounds[:-1], bounds[1:])]
    pairs = words[:-1] * np.uint32(31) + words[1:]
    found.append(Grams(mixed(pairs, SLOTS), bounds[:-1], np.maximum(bounds[1:] - 1, bounds[:-1])))
    code = data.astype(np.uint32)
    for n in (2, 3):
        code = code[:-1] * np.uint32(257) + data[n - 1:] if len(code) else code
        found.append(Grams(mixed(code, SLOTS), offsets[:-1], np.maximum(offsets[1:] - (n - 1), offsets[:-1])))
    return found


def vectors(texts: pa.Array) -> np.ndarray:
    """One row of n-gram shares per text; the shares of a group add up to 1 unless the text has none."""
    rows = []
    for data, offsets in blocks(texts):
        out = np.zeros((len(offsets) - 1, WIDTH), np.float32)
        for g, (slots, first, last) in enumerate(grams(data, offsets)):
            for i in range(len(out)):
                if last[i] > first[i]:
                    out[i, g * SLOTS:(g + 1) * SLOTS] = np.bincount(slots[first[i]:last[i]], minlength=SLOTS) / (last[i] - first[i])
        rows.append(out)
    return np.concatenate(rows) if rows else np.zeros((0, WIDTH), np.float32)


def linear_scores(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    """`vectors(texts) @ weights + bias` without building the vectors."""
    scores = []
    for data, offsets in blocks(texts):
        total = np.full(len(offsets) - 1, bias, np.float64)
        for g, (slots, first, last) in enumerate(grams(data, offsets)):
            sums = np.concatenate([[0.0], np.cumsum(weights[g * SLOTS:(g + 1) * SLOTS][slots], dtype=np.float64)])
            first, last = np.minimum(first, len(slots)), np.minimum(last, len(slots))
            total += (sums[last] - sums[first]) / np.maximum(last - first, 1)
        scores.append(total)
    return np.concatenate(scores) if scores else np.zeros(0)
