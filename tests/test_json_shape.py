"""Keys and types of JSON texts against Python's parser, on made-up texts, some of them broken on purpose."""

import json
from collections import Counter

from recordsmith.operators.json_shape import json_shape

TEXTS = [None, "", " ", "null", "true", "-0.5e3", '"x"', "[]", "{}", ' {"k": 7} ', '{"k": 7}', '{"k": 7}', '{"k": "7"}', '{"k": null}',
         '{"a": [1, "x", {"b": [null, 2, 3]}], "": {"é\\u0062": false}}', '[[1], [[2]], {"a": 1}, {"a": "1"}, {"b": {}}]',
         '{"a": 1, "a": 2}', '{"a": {"x": 1, "x": 1}}', "1 2", "1, 2", '{"k": 1}x', "1],[2", '1,"w":2', "{} {}", "1}", "NaN", "01", "{'a': 1}", "[1,]"]


def plain(texts):
    def unique(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError
        return dict(pairs)

    def walk(value, path):
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
        inner = [(path + (k,), v) for k, v in value.items()] if kind == "object" else [
            (path + ("[]",), v) for v in value] if kind == "array" else []
        return {(path, kind)}.union(*(walk(v, p) for p, v in inner))

    def refuse(_):
        raise ValueError

    counts = Counter()
    for text in texts:
        try:
            counts.update(walk(json.loads(text, object_pairs_hook=unique, parse_constant=refuse), ()) if text is not None else [((), "missing")])
        except ValueError:
            counts[((), "invalid")] += 1
    return counts


def test_equals_a_plain_walk(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS] + [("{}",)] * 15, "props string")  # a third of all rows is the same
    found = json_shape(rows, "props").collect()
    assert {(tuple(r.path), r.value_type): r.rows for r in found} == plain(TEXTS + ["{}"] * 15)


def test_no_rows(spark):
    assert json_shape(spark.createDataFrame([], "props string"), "props").count() == 0
