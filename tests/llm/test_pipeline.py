"""The corpus pipeline over the small and the odd tables."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_drop_what_they_reject(spark, sf0001):
    documents = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == documents.columns, name
        kept = spark.createDataFrame(kept.toArrow())
        assert 0 < kept.count() <= docs.count(), name
        assert kept.exceptAll(docs).count() == 0, name
        docs = kept
    assert docs.count() < documents.count()


def test_run_survives_odd_and_empty_tables(spark, odd_tables, scratch):
    assert corpus_pipeline.run(spark, odd_tables).columns[-2:] == ["size", "taken"]
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(os.path.join(odd_tables, f"{name}.parquet")).where("false").write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_columns_named_like_those_of_operators_come_through(spark, odd_tables):
    documents = spark.read.parquet(os.path.join(odd_tables, "documents.parquet"))
    names = ["quality", "leak", "_pattern", "_order", "print", "row", "document"]
    docs = documents.withColumns({name: F.concat(F.lit(name), "doc_id") for name in names})
    for _, stage in corpus_pipeline.STAGES:
        docs = spark.createDataFrame(stage(spark, docs, odd_tables).toArrow())
        assert docs.columns[:len(documents.columns) + len(names)] == [*documents.columns, *names]
    assert docs.count() > 0
    assert docs.where(" or ".join(f"{name} <> concat('{name}', doc_id)" for name in names)).count() == 0
