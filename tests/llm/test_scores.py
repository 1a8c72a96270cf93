"""Scores and samples of the classifiers, and the flow of the mix, against plain loops over made-up rows."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

from recordsmith.llm import features, fitting, mixing, toxicity
from recordsmith.llm.quality_classifier import class_prior


def test_linear_scores_are_sums_over_grams():
    texts = pa.array(["alpha beta alpha", None, "", "É x", "alpha"])
    weights = np.random.default_rng(1).normal(size=features.WIDTH).astype(np.float32)
    want = [sum(float(x) * float(w) for x, w in zip(row, weights)) + 0.5 for row in features.vectors(texts)]
    assert features.linear_scores(texts, weights, 0.5) == pytest.approx(want, abs=1e-5)


def test_toxicity_is_a_sum_over_terms_and_pairs_of_terms():
    draw = np.random.default_rng(2)
    texts = pa.array(["you are bad, Bad!", None, "good people are good"])
    slots = [{int(s) for s in toxicity._slots(*block)[0]} for t in texts for block in toxicity.blocks(pa.array([t], pa.string()))]
    every = sorted(set().union(*slots))[1:]
    terms = np.full(toxicity.SLOTS, -1, np.int32)
    terms[every] = np.arange(len(every))
    model = toxicity.ToxicityModel(terms, draw.normal(size=len(every)), draw.normal(size=(len(every), 3)), -0.2)
    for own, score in zip(slots, toxicity.scores(texts, model)):
        places = [terms[s] for s in own if terms[s] >= 0]
        margin = model.bias + sum(model.weights[p] for p in places) + sum(
            model.factors[a] @ model.factors[b] for a, b in itertools.combinations(places, 2))
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_prior_counts_all_unlabelled_texts():
    trusted, unlabelled = np.arange(4000) / 4000 + 1, np.concatenate([np.arange(3000) / 3000 + 1, np.zeros(7000)])
    passed = np.bincount(np.searchsorted(np.unique(trusted), unlabelled, side="right"), minlength=4001)
    assert class_prior(trusted, passed) == pytest.approx(0.3, abs=0.05)


def test_a_repeated_id_does_not_enlarge_the_sample(spark):
    documents = spark.createDataFrame([(i % 20 if i < 100 else 7, f"text {i}") for i in range(1000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int")
    rows = fitting.labelled_sample(documents, labels, "quality", 10).collect()
    assert len(rows) == len({r.doc_id for r in rows}) == 10


def test_flow_repeats_as_little_as_possible():
    capacity, members = {"a": 3, "b": 2, "ab": 2}, {"a": ["A"], "b": ["B"], "ab": ["A", "B"]}
    for quota in ({"A": 4, "B": 3}, {"A": 9, "B": 1}, {"A": 0, "B": 8}):
        taken = mixing.cheapest_flow(capacity, members, quota, 3)

        def cost(words):
            return sum(sum(use * min(max(n - use * capacity[g], 0), capacity[g]) for use in range(3)) for g, n in words.items())

        def reached(words):
            return max(min(words["a"] + x, quota["A"]) + min(words["b"] + words["ab"] - x, quota["B"]) for x in range(words["ab"] + 1))

        options = [dict(zip(capacity, n)) for n in itertools.product(*(range(3 * c + 1) for c in capacity.values()))]
        exact = [o for o in options if reached(o) == sum(o.values())]
        most = max(sum(o.values()) for o in exact)
        assert reached(taken) == sum(taken.values()) == most
        assert cost(taken) == min(cost(o) for o in exact if sum(o.values()) == most)
