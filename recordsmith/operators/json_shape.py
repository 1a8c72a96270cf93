"""Which keys and types of values occur in a column of JSON texts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.session import staged

_NODE = "struct<path: array<string>, value: variant>"


def parsed(text: Column) -> Column:
    """The text as a variant, NULL unless it is one JSON value and nothing else.

    Spark's parser stops after the first value. What follows it can't complete both a
    list and an object around it, so anything but white space is noticed.
    """
    within = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(alone.isNotNull(), F.try_variant_get(within, "$.v", "variant"))


def _type(value: Column) -> Column:
    name = F.coalesce(F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0), F.lit("VOID"))
    kind = F.when(name == "VOID", "null").when(name.isin("OBJECT", "ARRAY", "STRING", "BOOLEAN"), F.lower(name))
    return kind.otherwise("number")


def _children(node: Column) -> Column:
    kind = _type(node["value"])
    members = F.transform(F.map_entries(node["value"].cast("map<string, variant>")), lambda m: F.struct(
        F.array_append(node["path"], m["key"]).alias("path"), m["value"].alias("value")))
    elements = F.transform(node["value"].cast("array<variant>"), lambda v: F.struct(
        F.array_append(node["path"], F.lit("[]")).alias("path"), v.alias("value")))
    return F.when(kind == "object", members).when(kind == "array", elements).otherwise(F.array().cast(f"array<{_NODE}>"))


def json_shape(rows: DataFrame, column: str) -> DataFrame:
    """(path, value_type, rows): in how many rows a type of value occurs at a path.

    A path holds the names of the members on the way, and `[]` for the elements of an
    array; the whole value has the empty path. Types are object, array, string, number,
    boolean and null. At the empty path, `missing` counts NULLs and `invalid` texts that
    aren't JSON or repeat a name within an object. Equal texts are parsed once. Values are
    opened level by level, and only those with further values inside are kept.
    """
    texts = rows.groupBy(F.col(column).alias("text")).agg(F.count("*").alias("n")).withColumn("value", parsed(F.col("text")))
    empty = F.array().cast("array<string>")
    # JSON null is a value, which a variant tells from SQL's NULL.
    state = F.when(F.col("text").isNull(), "missing").when(F.col("value").isNull(), "invalid")
    texts = staged(texts.select("n", state.alias("state"), F.array(F.struct(empty.alias("path"), "value")).alias("nodes")))
    found = [texts.where("state is not null").select(empty.alias("path"), F.col("state").alias("value_type"), "n")]
    level = texts.where("state is null").select("n", "nodes")
    while not level.isEmpty():
        types = F.array_distinct(F.transform("nodes", lambda node: F.struct(node["path"].alias("path"), _type(node["value"]).alias("value_type"))))
        found.append(level.select("n", F.inline(types)).select("path", "value_type", "n"))
        level = staged(level.select("n", F.flatten(F.transform("nodes", _children)).alias("nodes")).where(F.size("nodes") > 0))
    return reduce(DataFrame.unionByName, found).groupBy("path", "value_type").agg(F.sum("n").alias("rows"))
