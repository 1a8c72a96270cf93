"""Text reports on stocks, patents and employees, written in one run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.plans import jobs
from recordsmith.session import fresh_state_folder


def text_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Write five reports to a new folder and return their lines as (report, line).

    Ids missing from the lookups don't stop them: such patents have no class name,
    such employees are left out.
    """
    folder = fresh_state_folder(spark, "text_reports")
    jobs.run_monthly_max_open_cents(spark, tables, f"{folder}/max_open")
    jobs.run_volume_rollup(spark, tables, f"{folder}/volume")
    jobs.run_patent_class_pairs(spark, tables, f"{folder}/patent_class")
    jobs.run_patent_class_names(spark, tables, f"{folder}/class_name", on_missing="null")
    jobs.run_employee_departments(spark, tables, f"{folder}/employee", on_missing="drop")
    return reduce(DataFrame.union, (
        spark.read.text(f"{folder}/{name}", lineSep="\n").select(F.lit(name).alias("report"), F.col("value").alias("line"))
        for name in ("max_open", "volume", "patent_class", "class_name", "employee")))
