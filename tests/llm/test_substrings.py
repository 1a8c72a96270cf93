"""Repeated passages against a plain search of all windows, on made-up texts."""

import random
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from recordsmith.llm import substrings
from recordsmith.llm.substrings import parsed

SCHEMA = "doc_id long, text string, kept string"


def plain(rows, window):
    """(doc_id, n_words, n_removed, kept) by looking every window up in a dictionary; ids are unique."""
    texts = {doc_id: (text or "").encode().split() for doc_id, text, *_ in rows}
    seen, out = set(), []
    for doc_id in sorted(texts):
        words, keep = texts[doc_id], [True] * len(texts[doc_id])
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if key in seen:
                keep[i:i + window] = [False] * window
            seen.add(key)
        kept = [w for w, k in zip(words, keep) if k]
        out.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode()))
    return out


def found(rows):
    return sorted(tuple(r)[:4] for r in rows.collect())


@pytest.mark.parametrize("block_words, often", [(50, 2), (50, 10_000), (3_000_000, 10_000)])
def test_equals_a_plain_search(spark, monkeypatch, block_words, often):
    monkeypatch.setattr(substrings, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(substrings, "BUCKET_WINDOWS", 100 * often)
    monkeypatch.setattr(substrings, "OFTEN", often)
    draw = random.Random(3)
    passage = " ".join(f"p{i}" for i in range(30))
    rows = [(-5, None, ""), (0, "", ""), (1, " \t\n", ""), (2, "one", ""), (3, "x " * 70, ""), (4, passage, ""), (5, "é " + passage, "")]
    for i in range(10, 90):
        words = [draw.choice("abc") for _ in range(draw.randrange(60))]
        if i % 3 == 0:  # a third of all documents holds the passage, between other words
            words[draw.randrange(len(words) + 1):0] = passage.split()[draw.randrange(9):]
        rows.append((i, draw.choice([" ", "\n", "\x0b "]).join(words), ""))
    rows.append((95, rows[30][1], ""))
    documents = spark.createDataFrame(rows, SCHEMA).repartition(7)
    for window, anchor in ((20, 8), (7, 3), (5, 5)):
        assert found(parsed(documents, window, anchor)) == plain(rows, window)


def test_factors_tell_the_source(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(words[:30]), ""), (2, " ".join(words[30:]), ""), (3, "new " + " ".join(words[5:55]), "")]
    got = {r.doc_id: r for r in parsed(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [tuple(f) for f in got[3].factors] == [(1, 25, 1, 5), (26, 25, 2, 0)]
    assert (got[3].n_removed, got[3].kept, got[1].factors) == (50, "new", [])


def test_rows_that_share_an_id_or_have_none(spark):
    text = " ".join(f"w{i}" for i in range(25))
    rows = [(1, text, ""), (1, text, ""), (None, text, ""), (None, text + " end", "")]
    assert sorted(r.n_removed for r in parsed(spark.createDataFrame(rows, SCHEMA)).collect()) == [0, 0, 25, 25]
    assert parsed(spark.createDataFrame([], SCHEMA)).count() == 0


def test_indexing_holds_little_memory(monkeypatch):
    """A task that reads 3.2 million words, half of them repeated, holds a part of them at a time."""
    monkeypatch.setattr(substrings, "marked", lambda every, slots: np.full(len(slots), every))
    rng = random.Random(1)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(1000)) for _ in range(1600)] * 2
    batches = pa.table({"doc": range(3200), "copy": pa.array([0] * 3200, pa.int32()), "text": texts}).to_batches(100)
    index = substrings._indexed(SimpleNamespace(value=True), SimpleNamespace(value=False), 7, 20, 8)
    tracemalloc.start()
    try:
        assert sum(1 for _ in index(iter(batches))) > 1
        assert tracemalloc.get_traced_memory()[1] < 200e6
    finally:
        tracemalloc.stop()
