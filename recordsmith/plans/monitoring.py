"""Checks to run before and beside the jobs: ids that lookups lack, and the state of the sensors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.operators import sensors
from recordsmith.operators.profile import leaves, profile, value_counts
from recordsmith.plans import patents, records
from recordsmith.sources.tables import LANDING_SCHEMAS, read_table


def _missing(check: str, ids: DataFrame, known: DataFrame) -> DataFrame:
    """Ids (one column `id`) without an entry in `known`; counted first, so the join sees each id once."""
    counts = ids.groupBy("id").agg(F.count("*").alias("affected_rows"))
    return counts.join(known.distinct(), "id", "left_anti").select(
        F.lit(check).alias("lookup"), F.col("id").cast("string").alias("missing_id"), "affected_rows")


def lookup_miss_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Every id that a lookup join would miss, with the number of rows affected.

    A strict join stops at the first such id; this lists all of them beforehand.
    """
    def column(table: DataFrame, name: str) -> DataFrame:
        return table.select(F.col(name).alias("id"))

    def customer(name: str) -> DataFrame:
        return read_table(spark, tables, name).select(F.coalesce("cust_id", F.lit("")).alias("id"))

    typed = patents.patents(spark, tables)
    return (_missing("departments", column(read_table(spark, tables, "employees"), "dept_id"),
                     column(records.departments(spark, tables), "dept_id"))
            .union(_missing("patent_classes", column(typed, "nclass"), column(patents.class_lookup(spark, tables), "class_id")))
            .union(_missing("assignees", column(typed, "assignee"), column(patents.assignee_lookup_table(spark, tables), "assignee")))
            .union(_missing("customers", customer("order_records"), customer("cust_records"))))


def sensor_hourly_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Readings, faults and value statistics per sensor type and hour; late records count in their own hour."""
    return sensors.hourly(sensors.readings(read_table(spark, tables, "sensor_readings")))


def sensor_fault_context(spark: SparkSession, tables: str) -> DataFrame:
    """Every sensor fault with the latest earlier reading of the same type, to show what preceded it."""
    return sensors.fault_context(sensors.readings(read_table(spark, tables, "sensor_readings")))


def landing_table_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, NULLs, blanks, different values and the most frequent value of every column of all landing tables."""
    counts = [value_counts(read_table(spark, tables, name)).withColumn("table_name", F.lit(name)) for name in LANDING_SCHEMAS]
    return profile(reduce(DataFrame.unionByName, counts), "table_name")


# ---------------------------------------------------------------- SQL statements of the same results

_MISSING_SQL = """
SELECT '{check}' AS lookup, CAST(id AS VARCHAR) AS missing_id, count(*) AS affected_rows
FROM ({ids}) i WHERE NOT EXISTS (SELECT 1 FROM ({known}) k WHERE k.id = i.id) GROUP BY id
"""

LOOKUP_MISS_AUDIT_SQL = " UNION ALL ".join(_MISSING_SQL.format(check=check, ids=ids, known=known) for check, ids, known in [
    ("departments", "SELECT dept_id AS id FROM employees", "SELECT dept_id AS id FROM departments"),
    ("patent_classes", f"SELECT nclass AS id FROM ({patents.PATENT_LOAD_VALIDATED_SQL}) p",
     f"SELECT class_id AS id FROM ({patents.PATENT_CLASS_LOOKUP_SQL}) c"),
    ("assignees", f"SELECT assignee AS id FROM ({patents.PATENT_LOAD_VALIDATED_SQL}) p",
     f"SELECT assignee AS id FROM ({patents.ASSIGNEE_LOOKUP_SQL}) a"),
    ("customers", "SELECT coalesce(cust_id, '') AS id FROM order_records", "SELECT coalesce(cust_id, '') AS id FROM cust_records"),
])

SENSOR_HOURLY_SUMMARY_SQL = """
SELECT lower(key.sensor_type) AS sensor_type, ts - ts % 3600 AS hour_start, count(*) AS readings,
       count(*) FILTER (lower(key.status) = 'fault') AS faults,
       avg(v1) AS mean_value1, min(v1) AS min_value1, max(v1) AS max_value1, avg(v2) AS mean_value2
FROM (SELECT key,
        CASE WHEN regexp_full_match(key.ts, '[0-9]+') THEN TRY_CAST(key.ts AS BIGINT) END AS ts,
        CASE WHEN regexp_full_match(value.value1, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(value.value1 AS DOUBLE) END AS v1,
        CASE WHEN regexp_full_match(value.value2, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(value.value2 AS DOUBLE) END AS v2
      FROM sensor_readings) s
WHERE key.sensor_type IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2
"""

_READINGS_SQL = """
SELECT lower(key.sensor_type) AS sensor_type, TRY_CAST(key.ts AS BIGINT) AS ts, key.status AS status,
       value.value1 AS value1, value.value2 AS value2
FROM sensor_readings
WHERE key.sensor_type IS NOT NULL AND regexp_full_match(key.ts, '[0-9]+') AND TRY_CAST(key.ts AS BIGINT) IS NOT NULL
"""

SENSOR_FAULT_CONTEXT_SQL = f"""
WITH r AS ({_READINGS_SQL}), times AS (
  SELECT * FROM r QUALIFY row_number() OVER (
    PARTITION BY sensor_type, ts ORDER BY value1 DESC NULLS LAST, value2 DESC NULLS LAST, status DESC NULLS LAST) = 1
)
SELECT f.sensor_type, f.ts AS fault_ts, f.value1, f.value2, p.ts AS previous_ts, p.status AS previous_status,
       p.value1 AS previous_value1, p.value2 AS previous_value2
FROM r f ASOF LEFT JOIN times p ON f.sensor_type = p.sensor_type AND f.ts > p.ts
WHERE lower(f.status) = 'fault'
"""

_COLUMN_PROFILE_SQL = """
SELECT '{table}' AS table_name, '{column}' AS column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (regexp_full_match(v, '[ \\t\\n\\r\\f]*')), 0)::BIGINT AS blank_count, count(v) AS distinct_count,
       first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value, coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
FROM (SELECT CAST({column} AS VARCHAR) AS v, count(*) AS n FROM {table} GROUP BY 1)
"""

LANDING_TABLE_PROFILE_SQL = " UNION ALL ".join(
    _COLUMN_PROFILE_SQL.format(table=table, column=column) for table, schema in LANDING_SCHEMAS.items() for column in leaves(schema))
