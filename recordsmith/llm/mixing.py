"""Mix document sources to target weights, repeating documents no more than needed.

Documents are grouped by the set of sources they belong to. A minimum-cost flow
sends the words of each group to the sources' quotas: the first use of a
document is free, every repetition costs more than the one before, so overlap
between sources is used before anything is repeated. The flow has one node per
group and source, whatever the number of documents. Documents are then taken in
a seeded order.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordsmith.llm.staging import staged
from recordsmith.llm.text import WORD_PATTERN

REPEATS = 2  # most times that a document is used
SEED = 42
BUCKETS = 4096  # steps of the seeded order; only one of them is sorted


def words_in(text: Column) -> Column:
    """Number of words of a whole text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def capped_shares(total: float, weights: Mapping, most: Mapping) -> dict:
    """Split `total` by weight, no share above its key's `most`; the excess goes to the others by weight."""
    shares, free = {}, dict(weights)
    while free:
        whole = sum(free.values())
        full = [k for k, w in free.items() if whole <= 0 or total * w / whole >= most[k]]
        if not full:
            return shares | {k: total * w / whole for k, w in free.items()}
        for k in full:
            shares[k] = float(most[k])
            total -= shares[k]
            del free[k]
    return shares


def cheapest_flow(capacity: Mapping[str, int], members: Mapping[str, list], quota: Mapping,
                  repeats: int = REPEATS) -> dict[str, int]:
    """Words taken from each group so that quotas are met as far as possible at the least repetition.

    Successive cheapest paths: each carries words from a group's next unused
    repetition to a source with quota left, moving earlier words aside if that
    is cheaper.
    """
    arcs: list[list] = []  # [to, room, cost]; arc i ^ 1 is the way back
    out: dict = {}

    def arc(a: object, b: object, room: int, cost: int) -> None:
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            out.setdefault(x, []).append(len(arcs))
            arcs.append([y, r, c])

    for group, words in capacity.items():
        for use in range(repeats):
            arc("from", ("group", group), words, use)
        for source in members[group]:
            arc(("group", group), ("source", source), words * repeats, 0)
    for source, words in quota.items():
        arc(("source", source), "to", words, 0)
    while True:
        cost, way, queue = {"from": 0}, {}, deque(["from"])
        while queue:
            node = queue.popleft()
            for i in out.get(node, ()):
                to, room, price = arcs[i]
                if room > 0 and cost[node] + price < cost.get(to, float("inf")):
                    cost[to], way[to] = cost[node] + price, i
                    queue.append(to)
        if "to" not in way:
            break
        path, node = [], "to"
        while node != "from":
            path.append(way[node])
            node = arcs[way[node] ^ 1][0]
        words = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= words
            arcs[i ^ 1][1] += words
    taken = dict.fromkeys(capacity, 0)
    for i in out.get("from", ()):
        taken[arcs[i][0][1]] += arcs[i ^ 1][1]
    return taken


def _sized(documents: DataFrame, sources: Column, seed: int) -> DataFrame:
    """`documents` with `size`, their set of sources as `_pattern` and their place in the seeded order as `_order`."""
    pattern = F.coalesce(F.to_json(F.array_sort(F.array_distinct(sources))), F.lit("[]"))
    return (documents.withColumn("_pattern", pattern).withColumn("size", words_in(F.col("text")))
            .withColumn("_order", F.xxhash64("doc_id", "size", F.lit(seed))))


def _bucket() -> Column:
    return F.pmod("_order", F.lit(BUCKETS))


def _crossing(steps: DataFrame, by: str) -> DataFrame:
    """Of each set of sources the step where `words`, added up in order of `by`, reach `rest`; `rest` is then what it still needs."""
    before = F.sum("words").over(Window.partitionBy("_pattern").orderBy(by)) - F.col("words")
    return (steps.withColumn("rest", F.col("rest") - before)
            .where((F.col("rest") > 0) & (F.col("rest") <= F.col("words"))))


def _plan(sized: DataFrame, targets: Callable[[dict], dict], repeats: int) -> DataFrame:
    """(_pattern, _plan): whole copies taken of each document, and where in the order one more copy ends."""
    steps = staged(sized.groupBy("_pattern", _bucket().alias("bucket")).agg(F.sum("size").alias("words")))
    capacity = {r["_pattern"]: r["words"] for r in steps.groupBy("_pattern").agg(F.sum("words").alias("words")).collect()}
    members = {p: json.loads(p) for p in capacity}
    words: dict = {}
    for p, n in capacity.items():
        for source in members[p]:
            words[source] = words.get(source, 0) + n
    flow = cheapest_flow(capacity, members, {s: round(t) for s, t in targets(words).items()}, repeats)
    copies = sized.sparkSession.createDataFrame(
        [(p, n // max(capacity[p], 1), n % max(capacity[p], 1)) for p, n in flow.items()],
        "_pattern string, copies long, rest long")

    last = _crossing(steps.join(F.broadcast(copies), "_pattern"), "bucket").select("_pattern", "bucket", "rest")
    places = (sized.where("size > 0").withColumn("bucket", _bucket()).join(F.broadcast(last), ["_pattern", "bucket"])
              .groupBy("_pattern", "bucket", "rest", "_order").agg(F.sum("size").alias("words"), F.count("*").alias("rows")))
    end = _crossing(places, "_order").select(
        "_pattern", "bucket", F.col("_order").alias("order"), F.floor(F.col("rest") / F.col("rows")).alias("part"))
    return staged(copies.join(end, "_pattern", "left").select(
        "_pattern", F.struct("copies", "bucket", "order", "part").alias("_plan")))


def _taken(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """`sized` with the words `taken` of every row, which follow from the row and its plan alone."""
    size, order, end = F.col("size"), F.col("_order"), F.col("_plan")
    once_more = (F.when(_bucket() < end["bucket"], size)
                 .when((_bucket() == end["bucket"]) & (order < end["order"]), size)
                 .when(order == end["order"], F.least(size, end["part"])).otherwise(0))
    # The plan has one row per set of sources, as many as the flow was worked out for.
    return sized.join(F.broadcast(plan), "_pattern").withColumn("taken", (end["copies"] * size + once_more).cast("long"))


def mixed(documents: DataFrame, sources: Column, targets: Callable[[dict], dict],
          repeats: int = REPEATS, seed: int = SEED) -> DataFrame:
    """(doc_id, sources, size, taken): how many words the mix takes from every document row.

    `sources` is the array of sources that a document belongs to; null counts as
    a source. `targets` gets the words of each source and returns those that the
    mix should have from it, repetitions included; a source not named gets none.
    `taken` counts whole copies, except that one document per set of sources is
    cut to meet the target to the word; if its row is repeated, all
    are cut alike and the target is missed by less than a word each. It never exceeds `repeats` times `size`.
    Null and empty texts have size 0. The order is drawn from `seed` and the ids,
    so a rerun takes the same documents.
    """
    texts = documents.select("doc_id", "text", sources.alias("sources"))
    sized = staged(_sized(texts, F.col("sources"), seed).select("doc_id", "size", "_pattern", "_order"))
    return _taken(sized, _plan(sized, targets, repeats)).select(
        "doc_id", F.from_json("_pattern", "array<string>").alias("sources"), "size", "taken")


def by_turns(weights: tuple[float, ...], share: float, most: float) -> Callable[[dict], dict]:
    """Targets for `mixed`: sources in code point order, null last, take the weights in turns.

    Together they get `share` times all words, and none more than `most` times its own.
    """
    def targets(words: dict) -> dict:
        ordered = sorted(words, key=lambda s: (s is None, s or ""))
        weight = {s: weights[i % len(weights)] for i, s in enumerate(ordered)}
        return capped_shares(share * sum(words.values()), weight, {s: most * n for s, n in words.items()})
    return targets


def selected(documents: DataFrame, sources: Column, targets: Callable[[dict], dict],
             repeats: int = REPEATS, seed: int = SEED) -> DataFrame:
    """The documents that the mix uses, with their own columns, `size` and `taken`; see `mixed`.

    Every row is judged by itself, so rows that share an id, or have none, are
    neither joined with each other nor lost. Existing columns `size` and `taken`
    are replaced.
    """
    own = [name for name in documents.columns if name not in ("size", "taken")]
    packed = documents.select(F.struct(*own).alias("document"), "doc_id", "text", sources.alias("sources"))
    sized = _sized(packed, F.col("sources"), seed)
    plan = _plan(staged(sized.select("size", "_pattern", "_order")), targets, repeats)
    return _taken(sized, plan).where("taken > 0").select("document.*", "size", "taken")
