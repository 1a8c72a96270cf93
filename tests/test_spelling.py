"""Probable misspellings against a comparison of all words; all words are made up for the test."""

import random

from recordsmith.operators.spelling import misspellings

LETTERS = "abcdeéß中𝒜"


def edits(word):
    found = set()
    for i in range(len(word) + 1):
        found |= {word[:i] + c + word[i:] for c in LETTERS} | {word[:i] + c + word[i + 1:] for c in LETTERS if i < len(word)}
        found |= {word[:i] + word[i + 1:], word[:i] + word[i + 1:i + 2] + word[i:i + 1] + word[i + 2:]}
    return found - {word}


def test_same_as_comparing_all_words(spark):
    draw = random.Random(5)
    counts = {}
    for _ in range(30):
        word = "".join(draw.choice(LETTERS) for _ in range(draw.randrange(4, 9)))
        counts[word] = draw.choice([100, 200, 20_000])
        for _ in range(12):
            near = draw.choice(sorted(edits(word)))
            counts.setdefault(near, draw.choice([1, 2, 3, 200]))
            counts.setdefault(draw.choice(sorted(edits(near))), 1)
    counts |= {"abcd1": 1, "ab-cde": 1, "abcde": 90, "aaaaa": 500, "aaaaaa": 5, "aaaaaaa": 5, "e" * 3000: 1, "e" * 3001: 100}

    def takes_part(word):
        return len(word) >= 5 and word.isalpha()

    want = set()
    for word, n in counts.items():
        near = [(-counts[w], w) for w in edits(word) | {"e" * 3001} & {word + "e"} if counts.get(w, 0) >= 100 * n and takes_part(w)] if takes_part(word) else []
        if near:
            most, correction = min(near)
            want.add((word, n, correction, -most))
    found = misspellings(spark.createDataFrame(list(counts.items()), "word string, count long").repartition(4)).collect()
    assert len(want) > 50 and len(found) == len(want)
    assert {tuple(r) for r in found} == want
