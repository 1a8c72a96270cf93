"""Landing tables and raw files.

Landing tables are Parquet: one folder (or file) per table under a tables
folder, columns kept as text the way an all-string reader of the original
file produced them. The raw-file readers turn the original delimited and
plain-text files into the same shapes, so every operator works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column layouts of the landing tables, in file order.
PRICE_COLUMNS = ["exchange", "stock_symbol", "date", "stock_price_open", "stock_price_high",
                 "stock_price_low", "stock_price_close", "stock_volume", "stock_price_adj_close"]
PATENT_COLUMNS = ["patent", "gyear", "gdate", "appyear", "country", "postate", "assignee",
                  "asscode", "claims", "nclass", "cat", "subcat", "cmade", "creceive", "ratiocit",
                  "general", "original", "fwdaplag", "bckgtlag", "selfctub", "selfctlb",
                  "secdupbd", "secdlwbd"]
SENSOR_KEY = T.StructType([T.StructField("sensor_type", T.StringType()),
                           T.StructField("ts", T.StringType()),
                           T.StructField("status", T.StringType())])
SENSOR_VALUE = T.StructType([T.StructField("value1", T.StringType()),
                             T.StructField("value2", T.StringType())])


def all_string_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def _lookup_file_schema(key: str, name: str) -> T.StructType:
    return T.StructType([T.StructField(key, T.StringType()), T.StructField(name, T.StringType()),
                         T.StructField("line_no", T.LongType())])


# Schemas of the landing tables. Declaring them spares every read the footer
# scan that schema inference needs, and lets streams start on empty folders.
LANDING_SCHEMAS = {
    "text_lines": T.StructType([T.StructField("file_id", T.LongType()), T.StructField("path", T.StringType()),
                                T.StructField("line_no", T.LongType()), T.StructField("value", T.StringType())]),
    "daily_prices": all_string_schema(PRICE_COLUMNS),
    "patents": all_string_schema(PATENT_COLUMNS),
    "patent_classes": _lookup_file_schema("class_id", "class_name"),
    "assignees": _lookup_file_schema("assignee", "assignee_name"),
    "departments": _lookup_file_schema("dept_id", "dept_name"),
    "employees": all_string_schema(["emp_id", "emp_name", "dept_id"]),
    "cust_records": all_string_schema(["cust_id", "name"]),
    "order_records": all_string_schema(["cust_id", "order_ref", "amount"]),
    "sensor_readings": T.StructType([T.StructField("key", SENSOR_KEY), T.StructField("value", SENSOR_VALUE)]),
    "partial_counts": all_string_schema(["value"]),
}


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """One landing table from a tables folder, read with its declared schema when it has one."""
    schema = LANDING_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(tables, name))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain-text files (a file, folder or glob) as rows of `value`, one per line."""
    return spark.read.text(path)


def read_delimited(spark: SparkSession, path: str, columns: list[str], sep: str = ",",
                   quoted: bool = True) -> DataFrame:
    """Positional delimited records as all-string columns.

    Quotes are honoured in comma-separated files, so a quoted comma stays in
    its field and a doubled quote inside quotes is one quote character
    (RFC 4180); an empty field reads as NULL and a quoted empty field as "".
    Spaces around fields are kept: they are part of the value.
    Headers are left in as ordinary rows: header lines can sit anywhere in a
    concatenated file, so callers drop them by value (see operators.validate).
    Short rows read NULLs in their missing fields; extra fields are ignored.
    Without quotes a line is cut at every separator, and lines without any text count too.
    """
    if not quoted:
        fields = [F.nullif(F.split_part("value", F.lit(sep), F.lit(i)), F.lit("")).alias(c) for i, c in enumerate(columns, 1)]
        return spark.read.text(path).select(*fields)
    reader = (spark.read.schema(all_string_schema(columns))
              .option("sep", sep).option("header", "false").option("mode", "PERMISSIVE")
              .option("emptyValue", "").option("nullValue", None)
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    return reader.option("quote", '"').option("escape", '"').csv(path)


def read_prices(spark: SparkSession, path: str) -> DataFrame:
    """Daily price CSV files in the landing layout."""
    return read_delimited(spark, path, PRICE_COLUMNS)


def read_patents(spark: SparkSession, path: str) -> DataFrame:
    """Patent CSV files in the landing layout."""
    return read_delimited(spark, path, PATENT_COLUMNS)


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Add `line_no`, a value that grows with the position of the row in its files.

    Used where the last line of a lookup file wins. The position is the file
    path, the block start and an id increasing within each split, compared in
    that order; it is exact for one file and consistent across many.
    """
    return df.withColumn("line_no", F.struct(F.col("_metadata.file_path"),
                                             F.col("_metadata.file_block_start"),
                                             F.monotonically_increasing_id()))


def read_lookup_file(spark: SparkSession, path: str, key: str, name: str, sep: str = ",") -> DataFrame:
    """A two-column lookup file as (key, name, line_no), header lines kept."""
    raw = read_delimited(spark, path, [key, name], sep=sep, quoted=(sep == ","))
    return with_line_numbers(raw)


def read_sensors(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated sensor logs as a (key, value) pair of structs.

    Five fields: type, timestamp, status, value1, value2. Extra fields are
    ignored; a short record reads NULL in the fields it lacks.
    """
    flat = read_delimited(spark, path, ["sensor_type", "ts", "status", "value1", "value2"],
                          sep="\t", quoted=False)
    return flat.select(F.struct("sensor_type", "ts", "status").alias("key"),
                       F.struct("value1", "value2").alias("value"))
