"""URL filter: host and path rules, and for all other URLs a character model of accepted and rejected ones.

Two Markov models, one of accepted and one of rejected URLs, give each character
a probability after the two before it; a context seldom seen leans on the next
shorter one. An URL is judged by the mean difference of both log-likelihoods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALPHABET = "abcdefghijklmnopqrstuvwxyz0-./:?=&#_%"  # digits count as 0, what is missing here as one more sign
SIGNS = len(ALPHABET) + 1
PRIOR = 2.0  # occurrences that a shorter context counts for
STEP = 0.01  # between thresholds that are tried

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?`, `#` or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.

    A rule is a host and the beginning of a path, such as `example.com/news/`. It
    fits the host and its subdomains.
    """
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _triples(url: Column) -> Column:
    """Every character with the two before it as one number below SIGNS cubed."""
    text = F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)://(.*)", 1),
                       _UPPER + "123456789", _LOWER + "0" * 9)
    before = F.array(F.lit(""))
    signs = F.split(text, "")
    triples = F.arrays_zip(F.concat(before, before, signs).alias("a"), F.concat(before, signs).alias("b"), signs.alias("c"))
    number = F.transform(F.slice(triples, 1, F.length(text)), lambda t: (
        _sign(t["a"]) * SIGNS + _sign(t["b"])) * SIGNS + _sign(t["c"]))
    return F.when(text == "", F.array().cast("array<int>")).otherwise(number)


def _sign(character: Column) -> Column:
    """Place in the alphabet; 0 for other characters and before the beginning."""
    return F.when(character == "", 0).otherwise(F.instr(F.lit(ALPHABET), character))


def log_ratios(urls: DataFrame) -> DataFrame:
    """One row with an array: for each triple the log of its probability as accepted over that as rejected.

    `urls` has columns `url` and `accepted`. The table has SIGNS cubed entries for
    any number of URLs. Without URLs of a kind its characters are equally likely.
    """
    seen = (urls.select("accepted", F.explode(_triples(F.col("url"))).alias("triple")).groupBy("triple")
            .agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")))
    every = urls.sparkSession.range(SIGNS ** 3).select(F.col("id").cast("int").alias("triple"))
    table = every.join(seen, "triple", "left").select(
        "triple", F.floor(F.col("triple") / SIGNS ** 2).alias("a"), F.floor(F.col("triple") / SIGNS).alias("ab"),
        (F.col("triple") % SIGNS ** 2).alias("bc"), (F.col("triple") % SIGNS).alias("c"),
        F.coalesce("yes", F.lit(0)).alias("yes"), F.coalesce("no", F.lit(0)).alias("no"))
    table = table.withColumn("b", F.col("ab") % SIGNS)
    for kind in ("yes", "no"):
        table = table.withColumn(kind, _smoothed(kind))
    ordered = F.array_sort(F.collect_list(F.struct("triple", (F.log("yes") - F.log("no")).alias("ratio"))))
    return table.agg(ordered["ratio"].alias("ratios"))


def _smoothed(kind: str) -> Column:
    """Probability of `c` after `ab`, leaning on `c` after `b`, on `c` alone and on all signs alike."""
    def times(*by: str) -> Column:
        return F.sum(kind).over(Window.partitionBy(*by))
    alone = (times("c") + PRIOR / SIGNS) / (times(F.lit(0)) + PRIOR)
    after_one = (times("bc") + PRIOR * alone) / (times("b") + PRIOR)
    return (F.col(kind) + PRIOR * after_one) / (times("ab") + PRIOR)


def mean_ratio(url: Column, ratios: Column) -> Column:
    """Mean log-likelihood difference per character; 0 for an URL without any."""
    triples = _triples(url)
    total = F.aggregate(triples, F.lit(0.0), lambda sum_, t: sum_ + F.get(ratios, t))
    return total / F.greatest(F.size(triples), F.lit(1))


def threshold(scored: DataFrame) -> float:
    """The score that best divides rows with (score, accepted): most accepted above it, most rejected below.

    0 without rows of both kinds.
    """
    steps = (scored.groupBy(F.round(F.col("score") / STEP).alias("step"))
             .agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")))
    up, all_ = Window.orderBy("step"), Window.partitionBy(F.lit(0))
    gain = F.sum("no").over(up) / F.sum("no").over(all_) - F.sum("yes").over(up) / F.sum("yes").over(all_)
    best = (steps.withColumn("both", (F.sum("yes").over(all_) > 0) & (F.sum("no").over(all_) > 0)).where("both")
            .select("step", F.lead("step", 1).over(up).alias("next"), gain.alias("gain"))
            .where("next is not null").orderBy(F.desc("gain"), "step").first())
    return (best["step"] + best["next"]) / 2 * STEP if best else 0.0  # halfway to the next score seen


def judged(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """`pages` with the columns host, path, rule, score and verdict (`allow` or `block`).

    `rules` maps rules to verdicts. URLs that a rule decides also teach the model,
    a fifth of them only the threshold, which decides all others. Null URLs and
    those without `://` have an empty host and path and score 0. Columns of these
    names are replaced.
    """
    url = F.col("url")
    found = pages.withColumn("host", host(url)).withColumn("path", path(url))
    found = found.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce(*(F.when(F.col("rule") == r, v) for r, v in rules.items()), F.lit(None).cast("string"))
    known = found.where("rule is not null").select("url", (verdict == "allow").alias("accepted"))
    aside = F.crc32(url.cast("binary")) % 5 == 0
    # The table goes into the plan as a constant of SIGNS cubed numbers.
    ratios = F.from_json(F.lit(log_ratios(known.where(~aside)).select(F.to_json("ratios")).first()[0]), "array<double>")
    least = threshold(known.where(aside).select("accepted", mean_ratio(url, ratios).alias("score")))
    return found.withColumn("score", mean_ratio(url, ratios)).withColumn(
        "verdict", F.coalesce(verdict, F.when(F.col("score") >= least, "allow").otherwise("block")))
