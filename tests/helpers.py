import glob
import math
import os
from decimal import Decimal

import duckdb


def normalize(value):
    if value is None:
        return None
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if hasattr(value, "isoformat"):
        return value.isoformat()[:10]
    return value


def rows_of(df):
    return [tuple(normalize(v) for v in r) for r in df.collect()]


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def as_multiset(rows):
    return sorted(rows, key=_sort_key)


def duckdb_over(tables: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def sql_rows(con, sql):
    return [tuple(normalize(v) for v in r) for r in con.execute(sql).fetchall()]
