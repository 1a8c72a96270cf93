"""Operators on documents against brute force, over small rows made up for the tests."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from recordsmith.llm import (
    class_lm,
    decontaminate,
    features,
    mixing,
    quality_classifier,
    quality_rules,
    simhash,
    token_counts,
    toxicity,
)
from recordsmith.operators import graph

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()
SCHEMA = "doc_id long, text string, source string, size string, quality string, leak string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", ",", ".", "s"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Texts with odd ones among them; columns named like those that operators add."""
    texts = [prose(i, 20 + 7 * i) for i in range(24)]
    texts += [None, "", "  \t\n ", "One", "ÉTÉ été Σ 漢字 x", texts[3], texts[3] + " more", "a b\na b\n\na b\n" * 4,
              prose(99, 30000), prose(5, 60).upper()]
    return [(i, t, [None, "b", "a"][i % 3], "x", "y", "z") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([*rows, rows[4], (None, "alpha beta", "a", "", "", "")], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark, rows):
    return spark.createDataFrame([(r[0], r[0] % 2, int(r[0] % 5 == 0)) for r in rows] + [(None, 1, 1), (3, None, None)],
                                 "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_equal_greedy_matching():
    pieces = [b"a", b"b", b"c", b" ", b"ab", b"abc", b"abcab", b"bca", b" a", b" abca", b"cc"]
    machine = token_counts.automaton(pieces)

    def greedy(word):
        n = 0
        while word:
            fits = [len(p) for p in pieces if word.startswith(p)]
            if not fits:
                return 1
            word, n = word[max(fits):], n + 1
        return n
    rng = random.Random(1)
    for _ in range(3000):
        word = b" " + bytes(rng.choice(b"abcd" if rng.random() < 0.1 else b"abc") for _ in range(rng.randrange(1, 14)))
        assert token_counts.piece_count(word, machine) == greedy(word), word


def test_token_counts_of_odd_texts(documents, nothing):
    pieces = [bytes([b]) for b in range(256)]
    found = documents.select("text", token_counts.token_counts(F.col("text"), pieces, documents).alias("n")).collect()
    for text, n in found:
        words = (text or "").encode().split()
        assert tuple(n) == (len(words), sum(len(w) + 1 for w in words))
    assert nothing.select(token_counts.token_counts(F.col("text"), pieces, nothing)).collect() == []


def test_hashed_scores_equal_vectors(rows):
    texts = pa.array([r[1] for r in rows])
    weights = np.random.default_rng(0).normal(size=features.WIDTH).astype(np.float32)
    assert np.allclose(features.vectors(texts) @ weights + 2, features.linear_scores(texts, weights, 2), atol=1e-4)
    assert len(features.vectors(texts[:0])) == len(features.linear_scores(texts[:0], weights, 2)) == 0


def test_quality_counts(documents, labels):
    model = quality_rules.fit(documents, labels)
    found = quality_rules.judged(documents, model).select("text", "quality.*", "size").collect()
    assert len(found) == documents.count()
    for r in found:
        text = r.text or ""
        words = text.encode().split()
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert r.kept == (not r.base_failed and r.probability >= quality_rules.KEEP_FROM)


def shouted(spark, n):
    """Good prose, and texts full of signs; a few insults, made up for the test, mark toxic ones."""
    rng = random.Random(7)
    good = [(i, prose(i, 80)) for i in range(n)]
    bad = [(n + i, " ".join(w.upper() + "!!$" for w in prose(n + i, 80).split())) for i in range(n // 4)]
    texts = [(i, t + (" you nitwit" if i % 5 == 0 else ""), int(i < n), int(i % 5 == 0)) for i, t in good + bad]
    rng.shuffle(texts)
    df = spark.createDataFrame(texts, "doc_id long, text string, quality int, toxic int")
    return df.select("doc_id", "text"), df.select("doc_id", "quality", "toxic")


def test_classifiers_on_held_out_rows(spark):
    documents, labels = shouted(spark, 400)
    learn = F.col("doc_id") % 4 != 2
    rules, positives = quality_rules.fit(documents, labels, learn), quality_classifier.fit(documents, labels, learn)
    toxic = toxicity.fit(documents, labels, learn)
    found = documents.where(~learn).join(labels, "doc_id").select(
        "quality", "toxic", quality_rules.measures(F.col("text"), rules)["probability"].alias("a"),
        quality_classifier.good_probability(F.col("text"), positives).alias("b"),
        toxicity.toxic_probability(F.col("text"), toxic).alias("c")).collect()
    right = np.array([[(r.a >= 0.5) == r.quality, (r.b >= 0.7) == r.quality, (r.c >= 0.3) == r.toxic] for r in found])
    assert (right.mean(0) >= [0.97, 0.9, 0.97]).all(), right.mean(0)


def test_classifiers_without_rows(documents, labels, nothing):
    for where in (documents, nothing):
        for labelled in (labels, labels.where("false")):
            a, b = quality_classifier.fit(where, labelled), toxicity.fit(where, labelled)
            found = documents.select(quality_classifier.good_probability(F.col("text"), a).alias("a"),
                                     toxicity.toxic_probability(F.col("text"), b).alias("b")).collect()
            assert all(0 <= r.a <= 1 and 0 <= r.b <= 1 for r in found)
            assert quality_rules.judged(nothing, quality_rules.fit(where, labelled)).collect() == []


def test_fingerprints(rows):
    for _, text, *_ in rows[:30]:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashed = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashed) > len(hashed))
        assert simhash.fingerprint((text or "").encode()) == want


def groups(pairs):
    out = {}
    for a, b in pairs:
        out.setdefault(b, {b}).add(a)
    return {frozenset(g) for g in out.values() if len(g) > 1}


def test_links_join_all_close_fingerprints(spark):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(150)]
    for near in prints[:40]:
        for _ in range(rng.randrange(20)):
            near ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5)))
            prints.append(near)
    prints += [prints[60] ^ (x << 20) for x in range(64)]  # all within six bits
    prints = list(dict.fromkeys(prints))
    root = {p: p for p in prints}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p
    for i, a in enumerate(prints):
        for b in prints[:i]:
            if (a ^ b).bit_count() <= 3:
                root[top(a)] = top(b)
    signed = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "print long")
    found = graph.components(simhash.links(signed)).collect()
    assert groups((a % 2 ** 64, b % 2 ** 64) for a, b in found) == groups((p, top(p)) for p in prints)


def test_near_duplicates_of_odd_rows(documents, nothing):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(documents).collect()}
    assert found[29] == 3 and found[25] == found[26] == found[24] == 24  # a copy; texts without words
    assert found[5] == 5
    kept = simhash.one_of_each(documents)
    assert kept.columns[0] == "doc_id" and {29, 25, 26}.isdisjoint(r.doc_id for r in kept.collect())
    assert simhash.near_duplicates(nothing).collect() == []


def test_one_row_of_each_group_stays(spark):
    texts = [(7, prose(1, 80)), (7, prose(1, 80)), (9, prose(1, 80)), (None, prose(1, 80)), (None, prose(2, 80)),
             (None, prose(2, 80)), (4, prose(3, 80)), (4, prose(4, 80)), (4, prose(4, 80))]
    documents = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    assert Counter(tuple(r) for r in simhash.one_of_each(documents).collect()) == Counter(
        [(7, prose(1, 80)), (None, prose(2, 80)), (4, prose(3, 80)), (4, prose(4, 80))])


def test_leaks_equal_brute_force(spark, documents, rows, nothing):
    items = [(1, " ".join(rows[20][1].split()[5:25])), (2, "ONE"), (3, None), (4, ""), (None, rows[6][1]), (5, rows[20][1][:90]),
             (1, "never seen before")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    listed = [(i, decontaminate.normalized((t or "").encode())) for i, t in items]
    for part_bytes in (10 ** 6, 150):  # all at once, and part by part
        found = decontaminate.matched(documents, benchmark, part_bytes=part_bytes).collect()
        assert len(found) == documents.count()
        for r in found:
            words = decontaminate.normalized((r.text or "").encode())
            hit, names = set(), set()
            for item, test in listed:
                n = min(10, len(test))
                windows = {tuple(test[i:i + n]) for i in range(len(test) - n + 1)} if n else set()
                for i in range(len(words) - n + 1):
                    if tuple(words[i:i + n]) in windows:
                        hit |= set(range(i, i + n))
                        names |= {str(item)} - {"None"}
            assert r.leak.n_words == len(words) and r.leak["items"] == sorted(names)
            assert {i for s in r.leak.spans for i in range(s.first, s.last)} == hit
    assert decontaminate.clean(nothing, benchmark).collect() == []
    assert decontaminate.clean(documents, benchmark.where("false")).count() == documents.count()


def test_mix_meets_targets(documents, nothing):
    targets = mixing.by_turns((5, 2, 1), 1.5, 2.0)
    mixed = mixing.mixed(documents, F.array("source"), targets)
    found = mixed.collect()
    words, taken = Counter(), Counter()
    for r in found:
        assert 0 <= r.taken <= 2 * r["size"]
        words[r.sources[0]] += r["size"]
        taken[r.sources[0]] += r.taken
    want = targets(dict(words))
    assert sum(want.values()) == pytest.approx(1.5 * sum(words.values()))
    assert all(abs(taken[s] - want[s]) <= 1 for s in words)
    again = mixing.mixed(documents.repartition(5), F.array("source"), targets).collect()
    assert Counter((r.doc_id, r.taken) for r in again) == Counter((r.doc_id, r.taken) for r in found)
    used = mixing.selected(documents, F.array("source"), targets)
    assert Counter((r.doc_id, r["size"], r.taken) for r in used.collect()) == Counter(
        (r.doc_id, r["size"], r.taken) for r in found if r.taken)
    assert mixing.selected(nothing, F.array("source"), targets).collect() == []


def test_mix_keeps_rows_that_share_an_id_apart(spark):
    rows = [(i % 3 or None, prose(i, 10 + i), "a") for i in range(30)] * 2
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    all_of_it = mixing.selected(documents, F.array("source"), lambda words: words)
    assert Counter((r.doc_id, r.text) for r in all_of_it.collect()) == Counter((i, t) for i, t, _ in rows)
    half = mixing.selected(documents, F.array("source"), lambda words: {"a": words["a"] / 2}).collect()
    assert abs(sum(r.taken for r in half) - sum(10 + i for i in range(30))) <= 1


def test_flow_uses_overlap_before_repeating():
    taken = mixing.cheapest_flow({"ab": 100, "a": 50, "b": 80}, {"ab": ["a", "b"], "a": ["a"], "b": ["b"]}, {"a": 150, "b": 80})
    assert taken == {"ab": 100, "a": 50, "b": 80}
    shares = mixing.capped_shares(100, {"a": 8, "b": 1, "c": 1}, {"a": 20, "b": 30, "c": 90})
    assert shares == {"a": 20, "b": 30, "c": 50}


def test_text_likelihood(spark, rows, nothing):
    documents = spark.createDataFrame(rows, SCHEMA)
    learn = F.col("doc_id") % 3 != 1
    found = {r.doc_id: r for r in class_lm.scores(documents, learn).collect()}

    def tokens(text):
        return [*(text or "").encode().lower().split(), b""]

    counts = Counter(w for r in rows if r[0] % 3 != 1 for w in tokens(r[1]))
    n, kinds = sum(counts.values()), len(counts)
    for doc_id, text, *_ in rows:
        words, r = tokens(text), found[doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (n + kinds + 1)) for w in words))
        assert r.score < 0
    assert sum(r.score for r in found.values()) > sum(r.base_score for r in found.values())
    assert class_lm.scores(nothing, learn).collect() == []
    assert all(np.isfinite(r.score) for r in class_lm.scores(documents, F.lit(False)).collect())


def test_exchange_finds_two_languages():
    rng = np.random.default_rng(0)
    pairs = np.zeros((40, 40))
    for _ in range(4000):
        a = rng.integers(40)
        pairs[a, (a // 20) * 20 + rng.integers(20)] += 1
    classes = class_lm.exchange(pairs, classes=2)
    assert len(set(classes[:20])) == len(set(classes[20:])) == 1 and classes[0] != classes[39]


def test_all_words_are_placed_by_their_neighbours(spark, monkeypatch):
    """Two languages whose words end alike; most words are not placed one by one."""
    monkeypatch.setattr(class_lm, "FIRST_PLACED", 600)
    monkeypatch.setattr(class_lm, "BLOCK_TOKENS", 1000)
    rng = random.Random(5)
    texts = [" ".join(f"{'xy'[i % 2]}{int(1500 * rng.random() ** 2)}end" for _ in range(200)) for i in range(400)]
    placed, table = class_lm.place_words(spark.createDataFrame([(t,) for t in texts], "text string"))
    words = {r.word: r for r in placed.collect()}
    counts = Counter(w for t in texts for w in t.split())
    found = Counter()
    for word, n in counts.items():
        code = int(next(class_lm.tokens(pa.array([word]))).hashes[:1].view(np.int64)[0])
        assert words[code].n == n
        found[words[code]["class"], word[0]] += n
    assert len(words) == len(counts) + 1 and table.sum() <= sum(counts.values()) + len(texts)
    mixed = sum(min(found[c, "x"], found[c, "y"]) for c in range(class_lm.CLASSES))
    assert mixed < 0.02 * sum(found.values())


@pytest.mark.parametrize("first, frequent", [(3072, 1_000_000), (5, 1), (5, 9)])
def test_all_neighbours_count_in_the_class_table(spark, rows, monkeypatch, first, frequent):
    """Also those of which neither is among the words placed one by one, or held by every task."""
    monkeypatch.setattr(class_lm, "FIRST_PLACED", first)
    monkeypatch.setattr(class_lm, "FREQUENT", frequent)
    placed, table = class_lm.place_words(spark.createDataFrame(rows, SCHEMA))
    of = {r.word: r["class"] for r in placed.collect()}
    want = np.zeros_like(table)
    for _, text, *_ in rows:
        (block,) = class_lm.tokens(pa.array([text], pa.string()))
        classes = [of[word] for word in block.hashes.view(np.int64).tolist()]
        for before, after in zip([of[int(class_lm.END)], *classes], classes, strict=False):
            want[before, after] += 1
    assert table.tolist() == want.tolist()


@pytest.mark.parametrize("first, frequent", [(3072, 1_000_000), (20, 15)])
def test_likelihood_equals_a_plain_sum(spark, rows, monkeypatch, first, frequent):
    """Every token's class after the one before, and the word within its class; also where most words are joined."""
    monkeypatch.setattr(class_lm, "FIRST_PLACED", first)
    monkeypatch.setattr(class_lm, "FREQUENT", frequent)
    documents, learn = spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 3 != 1
    model, placed = class_lm.fit(documents.where(learn))
    known = {r.word: (r.n, r["class"]) for r in placed.collect()}
    found = {r.doc_id: r.score for r in class_lm.scores(documents, learn).collect()}
    for doc_id, text, *_ in rows:
        (block,) = class_lm.tokens(pa.array([text], pa.string()))
        total, before = 0.0, known[int(class_lm.END)][1]
        for word, ending in zip(block.hashes.view(np.int64).tolist(), block.endings):
            n, of = known.get(word, (0, model.endings[ending]))
            total += model.follows[before, of] - model.size[of] + (np.log10(max(n - model.discount, 0.1)) if n else model.unseen[of])
            before = of
        assert found[doc_id] == pytest.approx(total), doc_id


def test_rows_that_share_an_id_are_scored_one_by_one(spark):
    rows = [(1, "alpha beta"), (1, "alpha beta"), (1, "gamma"), (None, "beta"), (None, "")]
    found = class_lm.scores(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(True)).collect()
    assert Counter((r.doc_id, r.n_tokens) for r in found) == Counter({(1, 3): 2, (1, 2): 1, (None, 2): 1, (None, 1): 1})


def test_fold_is_crc_of_the_id(spark):
    from recordsmith.llm.text import fold
    df = spark.createDataFrame([(5,), (123456,), (None,)], "doc_id long").select("doc_id", fold(F.col("doc_id"), 7).alias("f"))
    assert all(r.f == zlib.crc32(b"" if r.doc_id is None else str(r.doc_id).encode()) % 7 for r in df.collect())
