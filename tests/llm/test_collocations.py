"""Phrases against a plain count of everything, on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from recordsmith.llm import collocations
from recordsmith.llm.word_hashes import SLOTS

SCHEMA = "doc_id long, text string, lang string, phrase string, n string"


def plain(rows, support, top):
    """The rows of `collocations` from a dictionary of all phrases."""
    counts, words = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts.update((lang, *found[i:i + n]) for n in range(1, 6) for i in range(len(found) - n + 1))
    frequent = {p for p, n in counts.items() if n >= support}
    inner = {(p[0], *p[1 + i:1 + j]) for p in frequent for i in range(len(p)) for j in range(i + 1, len(p))
             if (i, j) != (0, len(p) - 1) and counts[p] >= counts[(p[0], *p[1 + i:1 + j])]}
    out = []
    for lang, *phrase in frequent - inner:
        if len(phrase) > 1:
            a, n = counts[(lang, *phrase)], words[lang]
            cuts = [(counts[(lang, *phrase[:k])], counts[(lang, *phrase[k:])]) for k in range(1, len(phrase))]
            score, _, left, right = min((1000 * a * n // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            out.append((lang, -score, -a, " ".join(phrase).encode(), left, right, n))
    result, rank = [], Counter()
    for lang, score, a, phrase, left, right, n in sorted(out):
        rank[lang] += 1
        if rank[lang] <= top:
            result.append((lang, rank[lang], phrase.decode(), -a, left, right, n, -score))
    return result


@pytest.mark.parametrize("shard_bytes", [300, 24_000_000])
def test_equals_a_plain_count(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(collocations, "SHARD_BYTES", shard_bytes)
    draw = random.Random(5)
    rows = [(1, None, "en", "", ""), (2, "", None, "", ""), (3, " ,. \n", "fr", "", ""), (4, "z " * 90, "en", "", "")]
    for i in range(150):
        words = [draw.choice(["a", "B", "c", "New York", "new\tyork City", "É", "é", "x\x1cy"]) + draw.choice(["", "", "", ",", "\n"])
                 for _ in range(draw.randrange(25))]
        rows.append((i, " ".join(words), draw.choice(["en", "en", "de", None, "und"]), "", ""))
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for support, top in ((2, 1000), (9, 7)):
        found = sorted(tuple(r) for r in collocations.collocations(documents, support=support, top=top).collect())
        assert found == plain(rows, support, top)


@pytest.mark.parametrize("tallied", [30, 1_000_000])
def test_a_task_adds_up_its_shards(monkeypatch, tallied):
    monkeypatch.setattr(collocations, "COUNTED_BYTES", 200)
    monkeypatch.setattr(collocations, "TALLIED", tallied)
    draw = random.Random(6)
    rows = [(draw.choice(["en", "de"]), " ".join(draw.choices("abcdé", k=draw.randrange(30)))) for _ in range(80)]
    want = Counter()
    for lang, text in rows:
        found = text.split()
        want[(lang, "")] += len(found)
        want.update((lang, " ".join(found[i:i + n])) for n in (1, 2, 3) for i in range(len(found) - n + 1))
    batches = [pa.RecordBatch.from_pylist([dict(zip(("lang", "text"), row)) for row in rows[i:i + 10]]) for i in range(0, 80, 10)]

    class Everything:
        value = np.full(SLOTS // 8, 255, np.uint8)

    got, parts = Counter(), Counter()
    for batch in collocations._counted(Everything, 3)(iter(batches)):
        for row in batch.to_pylist():
            got[(row["lang"], row["phrase"])] += row["n"]
            parts[(row["lang"], row["phrase"])] += row["phrase"] != ""
    assert got == want
    assert (max(parts.values()) == 1) == (tallied > 30)


def test_large_counts_stay_exact(spark, monkeypatch):
    counts = [("en", "", 4_000_000_000_000), ("en", "a", 3_000_000_000_001), ("en", "b", 7_000_000_003), ("en", "a b", 6_999_999_999)]
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: spark.createDataFrame(counts, "lang string, phrase string, n long"))
    row = collocations.collocations(spark.createDataFrame([], SCHEMA)).first()
    assert row.score == 1000 * counts[3][2] * counts[0][2] // (counts[1][2] * counts[2][2])


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
