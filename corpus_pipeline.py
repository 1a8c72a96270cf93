"""Turn raw documents into a training corpus, stage by stage.

Each stage reads what the one before it wrote, so a lost run starts again from
the last finished stage. All stages but the last return the columns of the
documents; the last adds how much of each document the training mix takes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.llm import decontaminate, mixing, quality_classifier, quality_rules, simhash
from recordsmith.llm.queries import SOURCE_TARGETS
from recordsmith.llm.staging import checkpoint_root
from recordsmith.llm.text import table


def follow_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules."""
    model = quality_rules.fit(docs, table(spark, sf_dir, "labels"))
    return quality_rules.passed(docs, model)


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier finds good.

    It learns from the raw documents: among those that the rules have kept there
    are hardly any bad ones left to tell good ones from.
    """
    model = quality_classifier.fit(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return docs.where(quality_classifier.good_probability(F.col("text"), model) >= quality_classifier.KEEP_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without a passage of a benchmark item."""
    return decontaminate.clean(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the mix uses, with `size` and `taken`, their words and those that it takes."""
    return mixing.selected(docs, F.array("source"), SOURCE_TARGETS)


STAGES = [
    ("quality rules", follow_quality_rules),
    ("quality classifier", classify_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder; each stage's result is a Parquet table in the shared folder."""
    folder = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
