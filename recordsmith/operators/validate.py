"""Header removal, short-row detection and typing of the landing tables.

Landing columns are text. These operators drop header rows by value (a header
can sit anywhere once files are concatenated), type every field with the
strict parsers, and route rows that cannot be read to a quarantine output
that keeps their original text. All of it is row-local: no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.functions.parse import parse_date, parse_double, parse_integer, parse_long, unparsed
from recordsmith.sources.tables import PATENT_COLUMNS

PRICE_TYPED_COLUMNS = ["exchange", "symbol", "trade_date", "price_open", "price_high", "price_low",
                       "price_close", "volume", "price_adj_close"]
_PRICE_FIELDS = {  # landing column -> (typed column, parser)
    "date": ("trade_date", parse_date),
    "stock_price_open": ("price_open", parse_double),
    "stock_price_high": ("price_high", parse_double),
    "stock_price_low": ("price_low", parse_double),
    "stock_price_close": ("price_close", parse_double),
    "stock_volume": ("volume", parse_long),
    "stock_price_adj_close": ("price_adj_close", parse_double),
}

PATENT_LONG_COLUMNS = ["patent", "assignee"]
PATENT_INT_COLUMNS = ["gyear", "gdate", "appyear", "asscode", "claims", "nclass", "cat", "subcat",
                      "cmade", "creceive"]
PATENT_TEXT_COLUMNS = ["country", "postate"]
PATENT_DOUBLE_COLUMNS = ["ratiocit", "general", "original", "fwdaplag", "bckgtlag", "selfctub",
                         "selfctlb", "secdupbd", "secdlwbd"]
PATENT_HEADER_VALUE = "PATENT"


def drop_headers(df: DataFrame, checks: dict[str, str]) -> DataFrame:
    """Remove rows where any listed column holds exactly its header label (NULL never matches)."""
    is_header = reduce(lambda a, b: a | b, [F.col(c).eqNullSafe(label) for c, label in checks.items()])
    return df.where(~is_header)


def drop_malformed(df: DataFrame, required: list[str], strict: bool = False) -> DataFrame:
    """Remove rows lacking any `required` (typed) field; with `strict`, fail on the first one instead."""
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required])
    if strict:
        guard = F.assert_true(complete, F.lit(f"row lacks one of the required fields {required}"))
        return df.where(guard.isNull())
    return df.where(complete)


# ---------------------------------------------------------------- daily prices

def drop_price_headers(raw: DataFrame) -> DataFrame:
    return drop_headers(raw, {"exchange": "exchange", "stock_volume": "stock_volume"})


def _price_expr(landing: str) -> Column:
    typed, parser = _PRICE_FIELDS[landing]
    return parser(landing).alias(typed)


def typed_prices(raw: DataFrame) -> DataFrame:
    """Daily price rows, headers removed, every field typed; bad values are NULL."""
    return drop_price_headers(raw).select(
        F.col("exchange"), F.col("stock_symbol").alias("symbol"),
        *[_price_expr(c) for c in _PRICE_FIELDS])


def price_quarantine(raw: DataFrame) -> DataFrame:
    """Non-header rows with a non-empty field that did not parse, in their original text."""
    bad = reduce(lambda a, b: a | b, [unparsed(c, _PRICE_FIELDS[c][1](c)) for c in _PRICE_FIELDS])
    return drop_price_headers(raw).where(bad)


# ---------------------------------------------------------------- patents

def drop_patent_headers(raw: DataFrame) -> DataFrame:
    return drop_headers(raw, {"patent": PATENT_HEADER_VALUE})


def is_short_patent(df: DataFrame | None = None) -> Column:
    """True when every field from gdate on is NULL (a truncated record)."""
    tail = PATENT_COLUMNS[PATENT_COLUMNS.index("gdate"):]
    return reduce(lambda a, b: a & b, [F.col(c).isNull() for c in tail])


def typed_patents(raw: DataFrame) -> DataFrame:
    """Patent rows without headers and short rows, every field typed; bad values are NULL."""
    kept = drop_patent_headers(raw).where(~is_short_patent())
    exprs = []
    for c in PATENT_COLUMNS:
        if c in PATENT_LONG_COLUMNS:
            exprs.append(parse_long(c).alias(c))
        elif c in PATENT_INT_COLUMNS:
            exprs.append(parse_integer(c).alias(c))
        elif c in PATENT_DOUBLE_COLUMNS:
            exprs.append(parse_double(c).alias(c))
        else:
            exprs.append(F.col(c))
    return kept.select(*exprs)


def patent_quarantine(raw: DataFrame) -> DataFrame:
    """Short patent rows (not headers), with their original text."""
    return drop_patent_headers(raw).where(is_short_patent())
