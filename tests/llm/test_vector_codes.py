"""Vector codes against plain nearest-entry search, on made-up vectors."""

import math
import random

import pytest

from recordsmith.llm.queries import vector_code_digest
from recordsmith.llm.vector_codes import compressed


def plain(rows):
    """(vec_id, code, error) and the codebooks, by comparing every part with every entry."""
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v, *_ in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // 4
    parts = [[v[p * size:(p + 1) * size] for _, v in kept] for p in range(4)]
    books = [[list(v) for v in part[:256]] for part in parts]

    def nearest(book, point):
        return min((sum((a - b) ** 2 for a, b in zip(entry, point)), i) for i, entry in enumerate(book))

    for _ in range(4):
        for book, part in zip(books, parts):
            groups = {}
            for point in part:
                groups.setdefault(nearest(book, point)[1], []).append(point)
            for i, points in groups.items():
                book[i] = [sum(c) // len(points) for c in zip(*points)]
    found = [[nearest(book, point) for point in part] for book, part in zip(books, parts)]
    return {i: ([f[n][1] for f in found], sum(f[n][0] for f in found)) for n, (i, _) in enumerate(kept)}, books


@pytest.mark.parametrize("size, scale", [(4, 1.0), (8, 0.1), (24, 1.0), (8, 60000.0)])
def test_equals_plain_search(spark, size, scale):
    draw = random.Random(size)
    rows = [(i, [draw.choice([-1, 0, 0.5, 2]) * scale + draw.gauss(0, 0.05) * scale for _ in range(size)], i % 3 or None, "x")
            for i in range(400)]
    rows += [(500 + i, rows[7][1], 1, "x") for i in range(200)]  # a third of all rows is the same vector
    rows += [(-1, None, 1, "x"), (-2, [None] + [0.0] * (size - 1), 1, "x"), (-3, [math.nan] * size, 1, "x"), (-4, [-math.inf] * size, 1, "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>, label int, code string").repartition(5)
    codes, books = compressed(vectors)
    want, want_books = plain(rows)
    assert books.tolist() == want_books
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == want


def test_errors_are_summed_by_label(spark):
    rows = [(1, [0.5, 1.0, 2.0, 3.0], None), (2, [0.5, 1.0, 2.0, 3.0], None), (3, [9.0, 9.0, 9.0, 9.0], 1)]
    found = sorted(vector_code_digest(spark.createDataFrame(rows, "vec_id long, vector array<float>, label int")).collect())
    assert [(r.code, r.error, r.label_error) for r in found] == [("00000000", 0, 0)] * 2 + [("02020202", 0, 0)]
    assert vector_code_digest(spark.createDataFrame([], "vec_id long, vector array<float>, label int")).count() == 0
