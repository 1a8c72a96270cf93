"""Counts over typed patent rows (see operators.validate.typed_patents)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsmith.operators.sketches import distinct_estimate


def patents_per_year(patents: DataFrame) -> DataFrame:
    """(gyear, patent_count) over rows with a grant year."""
    return (patents.where(F.col("gyear").isNotNull())
            .groupBy("gyear").agg(F.count(F.lit(1)).alias("patent_count")))


def patents_per_year_country(patents: DataFrame) -> DataFrame:
    """(gyear, country, patent_count); NULL and empty country are one group, reported as ""."""
    return (patents.where(F.col("gyear").isNotNull())
            .groupBy("gyear", F.coalesce("country", F.lit("")).alias("country"))
            .agg(F.count(F.lit(1)).alias("patent_count")))


def approx_distinct_assignees(patents: DataFrame) -> DataFrame:
    """(gyear, distinct_assignees): HyperLogLog estimate of distinct assignee ids per year.

    Sketches merge map-side, so a year's rows never meet in one task.
    """
    return (patents.where(F.col("gyear").isNotNull() & F.col("assignee").isNotNull())
            .groupBy("gyear").agg(distinct_estimate("assignee").alias("distinct_assignees")))


def citation_impact(patents: DataFrame) -> DataFrame:
    """(assignee, patent_count, impact): citations of an assignee's patents against those of the same year and category.

    An impact of 1 is average. All patents of a year and category set its mean,
    those without an assignee too; where nothing was cited there is nothing to
    compare. Patents are summed per assignee, year and category before any join.
    """
    counted = (patents.where("gyear is not null and cat is not null and creceive is not null")
               .groupBy("gyear", "cat", "assignee").agg(F.count("*").alias("rows"), F.sum("creceive").alias("cited")))
    usual = (counted.groupBy("gyear", "cat").agg((F.sum("cited") / F.sum("rows")).alias("mean")).where("mean <> 0"))
    return (counted.where("assignee is not null").join(usual, ["gyear", "cat"]).groupBy("assignee")
            .agg(F.sum("rows").alias("patent_count"),
                 (F.sum(F.col("cited") / F.col("mean")) / F.sum("rows")).alias("impact")))
