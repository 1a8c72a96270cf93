"""Patent queries over `patents` (23 text columns), `patent_classes` and `assignees`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordsmith.functions.parse import DOUBLE_PATTERN, INTEGER_PATTERN
from recordsmith.operators import joins
from recordsmith.operators import lookups
from recordsmith.operators import patents as ops
from recordsmith.operators import validate
from recordsmith.operators.names import owner_groups
from recordsmith.sources.tables import PATENT_COLUMNS, read_table


def patents(spark: SparkSession, tables: str) -> DataFrame:
    return validate.typed_patents(read_table(spark, tables, "patents"))


def class_lookup(spark: SparkSession, tables: str) -> DataFrame:
    return lookups.class_lookup(read_table(spark, tables, "patent_classes"))


def assignee_lookup_table(spark: SparkSession, tables: str) -> DataFrame:
    return lookups.assignee_lookup(read_table(spark, tables, "assignees"))


def patent_load_validated(spark: SparkSession, tables: str) -> DataFrame:
    """Typed patent rows; short rows go to validate.patent_quarantine."""
    return patents(spark, tables)


def patent_load_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Short patent rows (every field from gdate on NULL), in their original text."""
    return validate.patent_quarantine(read_table(spark, tables, "patents"))


def patents_per_year(spark: SparkSession, tables: str) -> DataFrame:
    return ops.patents_per_year(patents(spark, tables))


def patents_per_year_country(spark: SparkSession, tables: str) -> DataFrame:
    return ops.patents_per_year_country(patents(spark, tables))


def patent_class_pairs(spark: SparkSession, tables: str) -> DataFrame:
    return joins.patent_class_pairs(patents(spark, tables))


def patent_class_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Integer class id to name, last line winning; fails when no row remains."""
    return lookups.require_rows(class_lookup(spark, tables), "patent class")


def patent_class_names(spark: SparkSession, tables: str, on_missing: str = "error") -> DataFrame:
    """(patent, class_name); by default the job fails naming a class id missing from the lookup."""
    named = joins.patent_class_names(patent_class_pairs(spark, tables), class_lookup(spark, tables),
                                     on_missing=on_missing, required=on_missing == "error")
    return named.select("patent", "class_name")


def patent_class_names_or_null(spark: SparkSession, tables: str) -> DataFrame:
    named = joins.patent_class_names(patent_class_pairs(spark, tables), class_lookup(spark, tables),
                                     on_missing="null")
    return named.select("patent", "nclass", "class_name")


def assignee_lookup(spark: SparkSession, tables: str) -> DataFrame:
    return assignee_lookup_table(spark, tables)


def assignee_patents(spark: SparkSession, tables: str) -> DataFrame:
    return joins.assignee_patents(patents(spark, tables), assignee_lookup_table(spark, tables))


def assignee_patents_by_cat(spark: SparkSession, tables: str) -> DataFrame:
    """Patents joined to assignee names on the category field (cat) taken as the assignee id.

    Kept for outputs produced that way; `assignee_patents` is the join on the assignee field.
    """
    return joins.assignee_patents(patents(spark, tables), assignee_lookup_table(spark, tables), key="cat")


def patents_per_class_year(spark: SparkSession, tables: str) -> DataFrame:
    return joins.patents_per_class_year(patents(spark, tables), class_lookup(spark, tables))


def patents_per_assignee(spark: SparkSession, tables: str) -> DataFrame:
    return joins.patents_per_assignee(patents(spark, tables), assignee_lookup_table(spark, tables))


def approx_distinct_assignees(spark: SparkSession, tables: str) -> DataFrame:
    return ops.approx_distinct_assignees(patents(spark, tables))


def assignee_citation_impact(spark: SparkSession, tables: str) -> DataFrame:
    """How often each owner's patents are cited compared with all patents of the same year and field."""
    named = lookups.lookup_join(ops.citation_impact(patents(spark, tables)), assignee_lookup_table(spark, tables),
                                "assignee", "assignee", on_missing="null", what="assignee")
    return named.select("assignee", "assignee_name", "patent_count", "impact")


def assignee_owner_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Assignee ids grouped by owners, whose names are alike, so that patents can be counted per real owner."""
    return owner_groups(assignee_lookup_table(spark, tables), "assignee", "assignee_name")


# ---------------------------------------------------------------- SQL statements of the same results

_INTEGER_RE = INTEGER_PATTERN.strip("^$")
_DOUBLE_RE = DOUBLE_PATTERN.replace("(?i)", "").strip("^$")
_LONG_COLUMNS = ("patent", "assignee")
_INT_COLUMNS = ("gyear", "gdate", "appyear", "asscode", "claims", "nclass", "cat", "subcat", "cmade", "creceive")
_DOUBLE_COLUMNS = ("ratiocit", "general", "original", "fwdaplag", "bckgtlag", "selfctub", "selfctlb",
                   "secdupbd", "secdlwbd")


def _typed(column: str) -> str:
    if column in _LONG_COLUMNS or column in _INT_COLUMNS:
        cast = "BIGINT" if column in _LONG_COLUMNS else "INTEGER"
        return f"CASE WHEN regexp_full_match({column}, '{_INTEGER_RE}') THEN TRY_CAST({column} AS {cast}) END AS {column}"
    if column in _DOUBLE_COLUMNS:
        return (f"CASE WHEN regexp_full_match(lower({column}), '{_DOUBLE_RE}') "
                f"THEN TRY_CAST({column} AS DOUBLE) END AS {column}")
    return column


# Typed patent rows: header rows and short rows (all fields from gdate on NULL) removed.
PATENT_LOAD_VALIDATED_SQL = (
    "SELECT " + ", ".join(_typed(c) for c in PATENT_COLUMNS) + "\nFROM patents\n"
    "WHERE patent IS DISTINCT FROM 'PATENT' AND NOT ("
    + " AND ".join(f"{c} IS NULL" for c in PATENT_COLUMNS[PATENT_COLUMNS.index("gdate"):]) + ")")

_P = f"({PATENT_LOAD_VALIDATED_SQL}) p"

PATENT_LOAD_QUARANTINE_SQL = (
    "SELECT * FROM patents WHERE patent IS DISTINCT FROM 'PATENT' AND "
    + " AND ".join(f"{c} IS NULL" for c in PATENT_COLUMNS[PATENT_COLUMNS.index("gdate"):]))

# Class lookup: integer ids only, the greatest line_no per id wins.
PATENT_CLASS_LOOKUP_SQL = f"""
SELECT CAST(class_id AS INTEGER) AS class_id, arg_max(class_name, line_no) AS class_name
FROM (SELECT TRY_CAST(class_id AS INTEGER) AS class_id, class_name, line_no FROM patent_classes
      WHERE regexp_full_match(class_id, '{_INTEGER_RE}')) c
WHERE class_id IS NOT NULL
GROUP BY 1
"""

ASSIGNEE_LOOKUP_SQL = f"""
SELECT assignee, max(assignee_name) AS assignee_name
FROM (SELECT TRY_CAST(assignee AS BIGINT) AS assignee, assignee_name FROM assignees
      WHERE regexp_full_match(assignee, '{_INTEGER_RE}')) a
WHERE assignee IS NOT NULL
GROUP BY 1
"""

PATENTS_PER_YEAR_SQL = f"""
SELECT gyear, CAST(count(*) AS BIGINT) AS patent_count FROM {_P} WHERE gyear IS NOT NULL GROUP BY gyear
"""

PATENTS_PER_YEAR_COUNTRY_SQL = f"""
SELECT gyear, coalesce(country, '') AS country, CAST(count(*) AS BIGINT) AS patent_count
FROM {_P} WHERE gyear IS NOT NULL GROUP BY 1, 2
"""

PATENT_CLASS_PAIRS_SQL = f"SELECT patent, nclass FROM {_P} WHERE nclass IS NOT NULL"

PATENT_CLASS_NAMES_OR_NULL_SQL = f"""
SELECT p.patent, p.nclass, l.class_name
FROM ({PATENT_CLASS_PAIRS_SQL}) p LEFT JOIN ({PATENT_CLASS_LOOKUP_SQL}) l ON p.nclass = l.class_id
"""

ASSIGNEE_PATENTS_SQL = f"""
SELECT p.patent, p.assignee, l.assignee_name
FROM {_P} LEFT JOIN ({ASSIGNEE_LOOKUP_SQL}) l ON p.assignee = l.assignee
"""

ASSIGNEE_PATENTS_BY_CAT_SQL = f"""
SELECT p.patent, p.cat, l.assignee_name
FROM {_P} LEFT JOIN ({ASSIGNEE_LOOKUP_SQL}) l ON p.cat = l.assignee
"""

PATENTS_PER_CLASS_YEAR_SQL = f"""
SELECT p.gyear, p.nclass AS class_id, l.class_name, CAST(count(*) AS BIGINT) AS patent_count
FROM {_P} LEFT JOIN ({PATENT_CLASS_LOOKUP_SQL}) l ON p.nclass = l.class_id
WHERE p.gyear IS NOT NULL AND p.nclass IS NOT NULL
GROUP BY 1, 2, 3
"""

PATENTS_PER_ASSIGNEE_SQL = f"""
SELECT p.assignee, l.assignee_name, CAST(count(*) AS BIGINT) AS patent_count
FROM {_P} LEFT JOIN ({ASSIGNEE_LOOKUP_SQL}) l ON p.assignee = l.assignee
WHERE p.assignee IS NOT NULL
GROUP BY 1, 2
"""

ASSIGNEE_CITATION_IMPACT_SQL = f"""
WITH compared AS (
  SELECT assignee, creceive, avg(creceive) OVER (PARTITION BY gyear, cat) AS usual
  FROM {_P} WHERE gyear IS NOT NULL AND cat IS NOT NULL AND creceive IS NOT NULL
)
SELECT c.assignee, l.assignee_name, count(*) AS patent_count, avg(c.creceive / c.usual) AS impact
FROM compared c LEFT JOIN ({ASSIGNEE_LOOKUP_SQL}) l ON c.assignee = l.assignee
WHERE c.assignee IS NOT NULL AND c.usual <> 0
GROUP BY 1, 2
"""
