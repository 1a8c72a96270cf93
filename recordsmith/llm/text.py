"""What the training-data operators share: words, hold-out folds and blocks of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are runs of anything but these six ASCII white-space characters.
# bytes.split() divides at the same six, bytes.lower() changes A-Z alone.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Texts are worked on in blocks of about this many bytes, so that a task's memory
# depends on the longest single text and not on how many rows a batch holds.
BLOCK_BYTES = 2_000_000


def fold(doc_id: Column, folds: int) -> Column:
    """The hold-out fold of a document: CRC-32 of its id as text, modulo `folds` (a null id counts as empty text)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def raw_texts(texts: pa.Array) -> Iterator[bytes]:
    """Each text as UTF-8 bytes, one at a time; null is empty."""
    for value in texts.cast(pa.large_binary()):
        yield value.as_py() or b""


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Consecutive texts as (bytes of all of them, offsets of each), without copying.

    A block ends once it holds `max_bytes`; a longer text makes up a block alone.
    Null texts are empty.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1)
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """A Parquet table of the tables folder."""
    return spark.read.parquet(f"{tables}/{name}.parquet")
