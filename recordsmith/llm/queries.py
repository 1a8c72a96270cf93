"""The operators applied to whole tables of a tables folder, with the settings used in production."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.llm import (
    chat_format,
    class_lm,
    collocations,
    decontaminate,
    mixing,
    quality_classifier,
    quality_rules,
    simhash,
    substrings,
    token_counts,
    toxicity,
    url_filter,
    vector_codes,
)
from recordsmith.llm.staging import staged
from recordsmith.llm.text import fold, table

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
SOURCE_TARGETS = mixing.by_turns(weights=(5, 2, 1), share=1.5, most=2.0)


def _held_out(folds: int) -> Column:
    """Documents that no model learns from."""
    return fold(F.col("doc_id"), folds) == 2


def token_lengths(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Words and tokens of every document.

    `vocabulary` is a rank file; by default that of byte pairs in the folder TOKENIZER_DIR.
    """
    documents = table(spark, tables, "documents")
    pieces = token_counts.read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return documents.withColumn("n", token_counts.token_counts(F.col("text"), pieces, documents)).select(
        "doc_id", "n.n_words", "n.n_tokens")


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Words that the training mix takes from every document, with its source's size and target."""
    documents = table(spark, tables, "documents")
    taken = mixing.mixed(documents, F.array("source"), SOURCE_TARGETS).withColumn("source", F.get("sources", F.lit(0)))
    words = {r["source"]: r["words"] for r in taken.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    targets = SOURCE_TARGETS(words)
    sources = spark.createDataFrame([(s, n, float(targets[s])) for s, n in words.items()],
                                    "source string, source_size long, target double")
    return (taken.join(F.broadcast(sources), taken["source"].eqNullSafe(sources["source"]))
            .select("doc_id", taken["source"], "size", "source_size", "target", "taken"))


def text_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of every document by the class-based model and by word frequencies."""
    held_out = _held_out(7)
    return class_lm.scores(table(spark, tables, "documents"), learn=~held_out).withColumn("held_out", held_out)


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    documents = table(spark, tables, "documents")
    model = quality_rules.fit(documents, table(spark, tables, "labels"))
    return quality_rules.judged(documents, model).select("doc_id", "quality.*")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document and the smallest id of its group of near-duplicates."""
    found = simhash.near_duplicates(table(spark, tables, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Probability of good quality for every document."""
    documents, held_out = table(spark, tables, "documents"), _held_out(4)
    model = quality_classifier.fit(documents, table(spark, tables, "labels"), learn=~held_out)
    return _predicted(documents, quality_classifier.good_probability(F.col("text"), model), quality_classifier.KEEP_FROM)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Probability of toxic content for every document."""
    documents, held_out = table(spark, tables, "documents"), _held_out(4)
    model = toxicity.fit(documents, table(spark, tables, "labels"), learn=~held_out)
    return _predicted(documents, toxicity.toxic_probability(F.col("text"), model), toxicity.TOXIC_FROM)


def _predicted(documents: DataFrame, score: Column, least: float) -> DataFrame:
    return documents.select("doc_id", _held_out(4).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= least).cast("int"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, fitting rule and verdict for the URL of every page."""
    pages = table(spark, tables, "pages").select("page_id", "url")
    return url_filter.judged(pages, URL_RULES).select("page_id", "host", "path", "rule", "score", "verdict")


def chat_digest(conversations: DataFrame) -> DataFrame:
    """What the training examples of each conversation hold, read back from their text.

    The digests cover all turns (role and text, each ending with a line break) and
    the text under the loss mask, so they show any turn lost, changed or trained on twice.
    """
    found = chat_format.examples(conversations)
    turns = F.when(F.col("whole"), chat_format.read_turns(F.col("text")))
    found = found.select("conv_id", F.col("turns").alias("nth"), F.length("text").alias("chars"),
                         chat_format.trained_text().alias("trained"), turns.alias("turns"))
    by_example = F.sort_array(F.collect_list(F.struct("nth", "trained")))["trained"]
    joined = found.groupBy("conv_id").agg(
        F.max_by("turns", "nth").alias("turns"), F.array_join(by_example, "").alias("trained"),
        F.sum("chars").alias("formatted_chars"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return joined.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and the items found."""
    found = decontaminate.matched(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
    n_hit = decontaminate.n_hit(F.col("leak"))
    return found.select(
        "doc_id", "leak.n_words", n_hit.alias("n_hit"), F.size("leak.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leak.items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document, how many stand in passages seen before, and a digest of the text without these."""
    return substrings.parsed(table(spark, tables, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def vector_code_digest(vectors: DataFrame) -> DataFrame:
    """Code and error of every vector, with the errors summed by label and a digest of the codebooks."""
    codes, codebooks = vector_codes.compressed(vectors)
    codes = staged(codes)
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("code", lambda i: F.lower(F.lpad(F.hex(i), 2, "0"))), "")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Codes of all embeddings."""
    return vector_code_digest(table(spark, tables, "embeddings").withColumnRenamed("embedding", "vector"))


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest phrases of every language."""
    return collocations.collocations(table(spark, tables, "documents"))
