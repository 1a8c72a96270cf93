"""Joins between the record files: employees and departments, patents and
their classes or assignees, customers and orders.

Aggregations happen before joins wherever the result allows it, so the join
sees one row per key instead of every fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordsmith.functions.parse import AMOUNT_PATTERN, parse_decimal
from recordsmith.operators.lookups import lookup_join

EMPLOYEE_COLUMNS = ["emp_id", "emp_name", "dept_id"]


def employee_departments(employees: DataFrame, departments: DataFrame, on_missing: str = "error") -> DataFrame:
    """Every employee row with its department name: (dept_name, emp_id, emp_name, dept_id).

    `departments` is a department lookup (one row per exact-text id); an
    empty lookup fails the job whatever the miss policy.
    """
    joined = lookup_join(employees.select(*EMPLOYEE_COLUMNS), departments, "dept_id", "dept_id",
                         on_missing=on_missing, what="department", required=True)
    return joined.select("dept_name", *EMPLOYEE_COLUMNS)


def department_headcount(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employee rows per lookup department, 0 for departments without any.

    Employees are counted per id first (a partial aggregate), and only those
    counts meet the lookup.
    """
    counts = employees.groupBy("dept_id").agg(F.count(F.lit(1)).alias("headcount"))
    return (departments.join(counts, "dept_id", "left")
            .select("dept_id", "dept_name", F.coalesce("headcount", F.lit(0)).cast("bigint").alias("headcount")))


def patent_class_pairs(patents: DataFrame) -> DataFrame:
    """(patent, nclass) for typed patent rows with a class id."""
    return patents.where(F.col("nclass").isNotNull()).select("patent", "nclass")


def patent_class_names(pairs: DataFrame, classes: DataFrame, on_missing: str = "error",
                       required: bool = False) -> DataFrame:
    """(patent, nclass, class_name) for each pair; `classes` is a class lookup."""
    return lookup_join(pairs, classes, "nclass", "class_id", on_missing=on_missing, what="patent class",
                       required=required)


def assignee_patents(patents: DataFrame, assignees: DataFrame, key: str = "assignee") -> DataFrame:
    """(patent, <key>, assignee_name) for every typed patent row.

    `key` is the patent column holding the assignee id; rows whose id is
    NULL or absent from the lookup keep a NULL name, never another row's.
    """
    facts = patents.select("patent", key)
    return lookup_join(facts, assignees, key, "assignee", on_missing="null", what="assignee")


def patents_per_assignee(patents: DataFrame, assignees: DataFrame) -> DataFrame:
    """Patent rows per assignee id with its name; lookup-only ids have no row."""
    counts = (patents.where(F.col("assignee").isNotNull())
              .groupBy("assignee").agg(F.count(F.lit(1)).alias("patent_count")))
    named = lookup_join(counts, assignees, "assignee", "assignee", on_missing="null", what="assignee")
    return named.select("assignee", "assignee_name", "patent_count")


def patents_per_class_year(patents: DataFrame, classes: DataFrame) -> DataFrame:
    """Patent rows per grant year and class id, with the class name (NULL if unknown)."""
    counts = (patents.where(F.col("gyear").isNotNull() & F.col("nclass").isNotNull())
              .groupBy("gyear", "nclass").agg(F.count(F.lit(1)).alias("patent_count")))
    named = lookup_join(counts, classes, "nclass", "class_id", on_missing="null", what="patent class")
    return named.select("gyear", F.col("nclass").alias("class_id"), "class_name", "patent_count")


def order_amounts(orders: DataFrame) -> DataFrame:
    """(cust_id, amount) for orders with a plain decimal amount, exact to 18 decimals; a NULL id reads as ""."""
    amount = parse_decimal("amount", 38, 18, pattern=AMOUNT_PATTERN)
    return (orders.select(F.coalesce("cust_id", F.lit("")).alias("cust_id"), amount.alias("amount"))
            .where(F.col("amount").isNotNull()))


def customer_names(customers: DataFrame) -> DataFrame:
    """One name per customer id: the greatest non-NULL name; a NULL id reads as ""."""
    return (customers.select(F.coalesce("cust_id", F.lit("")).alias("cust_id"), "name")
            .groupBy("cust_id").agg(F.max("name").alias("name")))


def customer_order_totals(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """(cust_id, name, order_count, total) for every id found on either side.

    Orders are aggregated per id before the full outer join (a heavy buyer is
    combined map-side), so both join inputs hold one row per id.
    """
    totals = order_amounts(orders).groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("amount").alias("total"))
    joined = customer_names(customers).join(totals, "cust_id", "full")
    return joined.select(
        "cust_id",
        F.coalesce("name", F.lit("")).alias("name"),
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("total", F.lit(0)).cast("decimal(28,6)").alias("total"))


def tagged_union(inputs: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Rows of differently shaped inputs as (key, source, value), tagged by origin.

    Nothing is parsed, dropped or de-duplicated; the union is a concatenation
    of the inputs' partitions, with no shuffle.
    """
    parts = [df.select(F.col(k).cast("string").alias("key"), F.lit(tag).alias("source"),
                       F.col(v).cast("string").alias("value"))
             for tag, (df, k, v) in inputs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def revenue_classes(totals: DataFrame, folder: str) -> DataFrame:
    """Customer totals with `running_revenue`, from the best customer down, and `abc_class`.

    A customers bring the first 80% of revenue, B the next 15%, C the rest; the one
    who crosses a limit belongs to the better class. Totals below 0 count as no
    revenue. The customers are written to `folder` in range partitions, so running
    sums are taken within partitions, and only the partitions' sums in one task.
    """
    spark = totals.sparkSession
    (totals.withColumn("revenue", F.greatest("total", F.lit(0)).cast("decimal(28,6)"))
     .repartitionByRange(F.desc("total"), F.asc("cust_id")).withColumn("part", F.spark_partition_id()).write.parquet(folder))
    ordered = spark.read.parquet(folder)
    parts = ordered.groupBy("part").agg(F.sum("revenue").alias("in_part"))
    parts = parts.select("part", (F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")).alias("earlier"),
                         F.sum("in_part").over(Window.partitionBy()).alias("every"))
    within = F.sum("revenue").over(Window.partitionBy("part").orderBy(F.desc("total"), "cust_id"))
    placed = ordered.withColumn("within", within).join(parts, "part").withColumn(
        "running_revenue", (F.col("earlier") + F.col("within")).cast("decimal(38,6)"))
    before = F.col("running_revenue") - F.col("revenue")
    abc = F.when(before * 5 < F.col("every") * 4, "A").when(before * 20 < F.col("every") * 19, "B").otherwise("C")
    return placed.select("cust_id", "name", "total", "running_revenue", abc.alias("abc_class"))
