"""Names that probably mean the same."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.functions.text import normalized_token_array
from recordsmith.operators.graph import components
from recordsmith.session import staged

ALIKE = 0.5


def _total(words: Column) -> Column:
    return F.aggregate(words, F.lit(0.0), lambda total, w: total + w["weight"])


def word_sets(names: DataFrame, key: str, name: str) -> DataFrame:
    """(id, words, keys, rarest) of each distinct set of words among the names; `id` is the smallest of its `keys`.

    A word's weight is the logarithm of how many times fewer names hold it than there
    are names. `words` are struct<weight, word>, the heaviest first.
    """
    words = F.array_sort(F.array_distinct(normalized_token_array(name)))
    sets = names.select(F.col(key).alias("id"), words.alias("names")).where(F.size("names") > 0)
    sets = staged(sets.groupBy("names").agg(F.min("id").alias("id"), F.count("*").alias("keys")))
    every = sets.agg(F.sum("keys")).scalar()
    weights = sets.select("keys", F.explode("names").alias("word")).groupBy("word").agg(F.ln(every / F.sum("keys")).alias("weight"))
    weighted = sets.select("id", F.explode("names").alias("word")).join(weights, "word").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("weight", "word")), asc=False).alias("words"))
    return weighted.withColumn("total", _total(F.col("words")))


def similar_names(sets: DataFrame, least: float = ALIKE) -> DataFrame:
    """(a, b, similarity) of all pairs of `word_sets` that are alike: common weight / weight of all words in either.

    The similarity is rounded to six decimals. Two sets can only reach `least` if the
    rarest word that they share is among the first words of both, those from which on at
    least that share of the weight is left. Sets are therefore brought together by these
    words only, which are rare, and compared exactly; common words bring nothing together.
    """
    enough = F.col("total") * (least - 1e-6)
    left = F.transform("words", lambda _, i: _total(F.slice("words", i + 1, F.size("words"))))
    first = F.filter(F.arrays_zip(F.col("words.word").alias("word"), left.alias("left")), lambda w: w["left"] >= enough)
    found = sets.select("id", "words", "total", F.explode(first["word"]).alias("shared"))
    a, b = (found.select("shared", *(F.col(c).alias(f"{c}_{side}") for c in ("id", "words", "total"))) for side in "ab")
    common = F.array_intersect("words_a", "words_b")
    pairs = a.join(b, "shared").where(
        (F.col("id_a") < F.col("id_b")) & (F.least("total_a", "total_b") >= F.greatest("total_a", "total_b") * (least - 1e-6)))
    similarity = F.round(F.col("common") / (F.col("total_a") + F.col("total_b") - F.col("common")), 6)
    # A pair that shares several first words is taken at the rarest.
    return (pairs.where(common[0]["word"] == F.col("shared")).withColumn("common", _total(common))
            .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), similarity.alias("similarity"))
            .where(F.col("similarity") >= least))


def owner_groups(names: DataFrame, key: str, name: str, least: float = ALIKE) -> DataFrame:
    """(key, name, owner_id, owner_size): keys whose names are alike, directly or through others, have one owner.

    `names` has one row per key. The owner is known by its smallest key. Case, order,
    repetition and punctuation don't count in names; those without a word stand alone.
    """
    words = F.array_sort(F.array_distinct(normalized_token_array(name)))
    named = names.select(key, name, words.alias("names"))
    firsts = named.where(F.size("names") > 0).groupBy("names").agg(F.min(key).alias("first"))
    linked = components(similar_names(word_sets(names, key, name), least))
    owners = firsts.join(linked, F.col("first") == F.col("a"), "left").select("names", F.coalesce("b", "first").alias("owner"))
    found = staged(named.join(owners, "names", "left").select(key, name, F.coalesce("owner", key).alias("owner_id")))
    sizes = found.groupBy("owner_id").agg(F.count("*").alias("owner_size"))
    return found.join(sizes, "owner_id").select(key, name, "owner_id", "owner_size")
