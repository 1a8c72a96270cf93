"""Owners of similar names against a comparison of all pairs, on invented names."""

import math
import random
from collections import Counter

from recordsmith.operators.names import owner_groups


def plain(rows):
    sets = {key: frozenset((name or "").lower().replace(",", " ").replace(".", " ").split()) for key, name in rows}
    named = {key for key, words in sets.items() if words}
    held = Counter(word for key in named for word in sets[key])
    weight = {word: math.log(len(named) / n) for word, n in held.items()}
    owner = {key: key for key in sets}

    def root(key):
        while owner[key] != key:
            key = owner[key]
        return key

    for a in named:
        for b in named:
            if a < b:
                common, every = (sum(weight[w] for w in words) for words in (sets[a] & sets[b], sets[a] | sets[b]))
                if sets[a] == sets[b] or round(common / every, 6) >= 0.5:
                    low, high = sorted((root(a), root(b)))
                    owner[high] = low
    sizes = Counter(root(key) for key in sets)
    return {(key, root(key), sizes[root(key)]) for key in sets}


def test_equals_comparing_all_pairs(spark):
    draw = random.Random(8)
    rare = [f"{a}{b}" for a in ("Tern", "Kolb", "Vasq", "Quil", "Brix") for b in ("ex", "on", "ia", "um", "ard")]
    common = ["Systems", "Global", "Tools", "Optics"]
    rows = [(0, None), (1, "., "), (2, "Inc")]
    for key in range(3, 300):
        words = draw.sample(rare, draw.choice([0, 1, 1, 2])) + draw.sample(common, draw.choice([0, 1, 2]))
        draw.shuffle(words)
        rows.append((key, " ".join(words) + draw.choice(["", ", Inc.", " INC", " Inc inc"])))
    rows += [(key, "Kolbon Tools, Inc.") for key in range(300, 450)]  # a third of all keys has the same name
    found = owner_groups(spark.createDataFrame(rows, "id long, name string"), "id", "name").collect()
    assert {(r.id, r.owner_id, r.owner_size) for r in found} == plain(rows) and len(found) == len(rows)
