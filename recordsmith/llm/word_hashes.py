"""Words of many texts as 64-bit hashes, and a bitmap of fixed size over hashed values."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 28  # bits of a bitmap, 32 MB
_BUCKET = 8 * 4096  # bits that Spark keeps in one row

_BASE = np.uint64(0xD6E8FEB86659FD93)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(code: np.ndarray) -> np.ndarray:
    """Spread every bit of a code over all 64."""
    code = (code ^ (code >> np.uint64(31))) * _MIX
    return code ^ (code >> np.uint64(29))


class Words(NamedTuple):
    """Words of a block of texts."""

    hashes: np.ndarray
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray
    bounds: np.ndarray  # each text's first word, and the number of words


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """The words of texts that lie one after the other in `data`; `inside` tells bytes of words from others."""
    within = inside[data]
    begins = within.copy()
    begins[1:] &= ~within[:-1]
    stops = within.copy()
    stops[:-1] &= ~within[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[edges] = within[edges]  # a word never runs on from one text into the next
    stops[edges - 1] = within[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, ends, bounds)
    sizes = ends - starts
    at = np.arange(len(data), dtype=np.int64)
    at -= np.maximum.accumulate(np.where(begins, at, 0))  # place within the word
    at[~within] = 0
    powers = np.cumprod(np.full(int(sizes.max()), _BASE, np.uint64), dtype=np.uint64)
    part = (data.astype(np.uint64) + np.uint64(1)) * powers[at]
    part[~within] = 0
    return Words(mixed(np.add.reduceat(part, starts, dtype=np.uint64) ^ sizes.astype(np.uint64)), starts, ends, bounds)


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The hash of two sequences, one after the other."""
    return mixed(a * _BASE + b)


def sequences(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of the `n` words that start at each word, where so many are left."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    found, covered, power, size = None, 0, hashes, 1
    while True:
        if n & size:
            found = power if found is None else joined(found[:len(power) - covered], power[covered:])
            covered += size
        if covered == n:
            return found[:len(hashes) - n + 1]
        power, size = joined(power[:-size], power[size:]), size * 2


def slot(hashes: np.ndarray) -> np.ndarray:
    """The bit of a bitmap that stands for a hash."""
    return (hashes >> np.uint64(36)).astype(np.int64)


def bitmap(slots: DataFrame) -> np.ndarray:
    """32 MB with a bit for every value of column `slot`, however many there are; see `marked`."""
    at: Column = F.col("slot") + 1  # Spark counts from 1
    rows = (slots.groupBy(F.bitmap_bucket_number(at).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).toArrow())
    bits = np.zeros((SLOTS // _BUCKET, _BUCKET // 8), np.uint8)
    for bucket, found in zip(rows["bucket"].to_pylist(), rows["bits"], strict=True):
        bits[bucket - 1] = np.frombuffer(found.as_py(), np.uint8)
    return bits.ravel()


def marked(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether the bit of each slot is set."""
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1
