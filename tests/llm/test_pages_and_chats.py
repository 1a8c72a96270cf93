"""URL verdicts and chat examples over small rows made up for the tests."""

import hashlib

from pyspark.sql import functions as F

from recordsmith.llm import chat_format, queries, url_filter

RULES = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}


def test_rules_hosts_and_paths(spark):
    want = {
        "http://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/"),
        "https://example.net/de/": ("example.net", "/de/", "net/"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/"),
        "http://planet/": ("planet", "/", None),
        "http://a.net?x=/": ("a.net", "", None),
        "http://x.org/fr/#/": ("x.org", "/fr/", "org/fr/"),
        "no scheme.net/": ("", "", None), "": ("", "", None), None: ("", "", None),
        "http://É.com/" + "a" * 50000: ("É.com", "/" + "a" * 50000, None),
    }
    pages = spark.createDataFrame([(u, "x", 1) for u in want], "url string, host string, score int")
    found = url_filter.judged(pages.union(pages), RULES).collect()
    assert len(found) == 2 * len(want)
    for r in found:
        assert (r.host, r.path, r.rule) == want[r.url]
        assert r.verdict in ("allow", "block") and (r.rule is None or r.verdict == RULES[r.rule])
    assert url_filter.judged(pages.where("false"), RULES).collect() == []


def test_model_judges_urls_like_known_ones(spark):
    urls = [f"http://news{i}.example.net/en/story-{i}" for i in range(80)] + [f"http://win{i}.casino.net/bet/{i}" for i in range(80)]
    asked = ["http://news.example.com/en/story-7", "http://casino.com/bet/win"]
    found = url_filter.judged(spark.createDataFrame([(u,) for u in urls + asked], "url string"), RULES)
    assert {r.url: r.verdict for r in found.where("rule is null").collect()} == dict(zip(asked, ["allow", "block"], strict=True))


# Made-up turns, some with the control strings of this and other templates.
TURNS = [
    (1, 0, "user", "a<|end|>b <\\| <\\\\| < | \\"), (1, 1, "assistant", "<<|text|>\\<|start|>\n"), (1, 2, "user", "### Assistant: </s>"),
    (2, 1, "assistant", "second"), (2, 0, "assistant", ""), (2, 3, "assistant", None), (3, 0, None, None), (4, None, "us<|er", "x"),
    (4, 5, "assistant", "é漢"), (4, 5, "assistant", "é漢"), (None, 0, "user", "lost"),
]


def test_chats_round_trip(spark):
    df = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in queries.chat_digest(df.repartition(3)).collect()}
    for conv in {t[0] for t in TURNS}:
        turns = sorted(((t[1] is not None, t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv))
        replies = "".join(t[3] for t in turns if t[2] == "assistant")
        r = found[conv]
        assert (r.n_turns, r.loss_chars) == (len(turns), len(replies))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{t[2]}\n{t[3]}\n" for t in turns).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(replies.encode()).hexdigest()
    assert queries.chat_digest(df.where("false")).collect() == []


def test_each_reply_is_an_example_with_its_context(spark):
    df = spark.createDataFrame(TURNS[:6], "conv_id long, turn long, role string, text string")
    found = chat_format.examples(df).withColumn("trained", chat_format.trained_text()).orderBy("conv_id", "turns").collect()
    assert [(r.conv_id, r.turns, r.trained, r.whole) for r in found] == [
        (1, 2, TURNS[1][3], False), (1, 3, "", True), (2, 1, "", False), (2, 2, "second", False), (2, 3, "", True)]
    assert all(r.text.startswith(chat_format.START) and r.text.endswith(chat_format.END) for r in found)


def test_plans_hold_no_python(spark):
    df = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    pages = spark.createDataFrame([("http://a.net/",)], "url string")
    for found in (queries.chat_digest(df), url_filter.judged(pages, RULES)):
        plan = found.select(F.struct("*"))._jdf.queryExecution().toString()
        assert "Python" not in plan and "Arrow" not in plan
