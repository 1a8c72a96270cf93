"""Daily stock price queries over `daily_prices` (all-text landing columns)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.functions.parse import (DECIMAL_PATTERN, DOUBLE_PATTERN, INTEGER_PATTERN,
                                         parse_date, parse_long)
from recordsmith.operators import stocks as ops
from recordsmith.operators import validate
from recordsmith.sources.tables import read_table

# Rank error of the quantile sketch is at most n / accuracy: 0.01% of a symbol's days.
QUANTILE_ACCURACY = 10000


def raw_prices(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "daily_prices")


def prices(spark: SparkSession, tables: str) -> DataFrame:
    return validate.typed_prices(raw_prices(spark, tables))


def stock_load_validated(spark: SparkSession, tables: str) -> DataFrame:
    """Typed daily price rows, headers removed; quarantine via validate.price_quarantine."""
    return prices(spark, tables)


def stock_load_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Daily price rows holding a non-empty value that did not parse, in their original text."""
    return validate.price_quarantine(raw_prices(spark, tables))


def volume_by_symbol(spark: SparkSession, tables: str) -> DataFrame:
    return ops.volume_by_symbol(prices(spark, tables))


def heavy_volume_days(spark: SparkSession, tables: str) -> DataFrame:
    return ops.heavy_volume_days(prices(spark, tables))


def monthly_high(spark: SparkSession, tables: str) -> DataFrame:
    return ops.monthly_high(prices(spark, tables))


def monthly_max_open_cents(spark: SparkSession, tables: str) -> DataFrame:
    rows = validate.drop_price_headers(raw_prices(spark, tables)).select(
        F.col("stock_symbol").alias("symbol"), parse_date("date").alias("trade_date"),
        parse_long("stock_volume").alias("volume"), "stock_price_open")
    return ops.monthly_max_open_cents(ops.heavy_volume_days(rows))


def heavy_day_counts(spark: SparkSession, tables: str) -> DataFrame:
    return ops.heavy_day_counts(prices(spark, tables))


def volume_rollup(spark: SparkSession, tables: str) -> DataFrame:
    return ops.volume_rollup(prices(spark, tables))


def volume_subtotal_report(spark: SparkSession, tables: str) -> DataFrame:
    return ops.volume_subtotal_report(ops.volume_rollup(prices(spark, tables)))


def approx_volume_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return ops.volume_quantiles(prices(spark, tables), QUANTILE_ACCURACY)


def symbol_risk_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return, volatility, deepest fall and market sensitivity of each stock over its whole price history."""
    return ops.risk_profile(prices(spark, tables))


def rolling_volatility(spark: SparkSession, tables: str) -> DataFrame:
    """Volatility of each stock over the past 90 days, for every trading day."""
    return ops.rolling_volatility(prices(spark, tables))


def momentum_portfolio(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly return of a portfolio that always holds the tenth of all stocks that rose most over the past year."""
    return ops.momentum_portfolio(prices(spark, tables))


# ---------------------------------------------------------------- SQL statements of the same results

# Patterns of the strict parsers, without anchors (full-match functions anchor them).
_INTEGER_RE = INTEGER_PATTERN.strip("^$")
_DECIMAL_RE = DECIMAL_PATTERN.strip("^$")
_DOUBLE_RE = DOUBLE_PATTERN.replace("(?i)", "").strip("^$")


def _double(column: str) -> str:
    return f"CASE WHEN regexp_full_match(lower({column}), '{_DOUBLE_RE}') THEN TRY_CAST({column} AS DOUBLE) END"


# Typed price rows: headers dropped by value, strict parsing, bad values NULL.
PRICES_SQL = f"""
SELECT exchange, stock_symbol AS symbol,
       CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
            THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS trade_date,
       {_double('stock_price_open')} AS price_open,
       {_double('stock_price_high')} AS price_high,
       {_double('stock_price_low')} AS price_low,
       {_double('stock_price_close')} AS price_close,
       CASE WHEN regexp_full_match(stock_volume, '{_INTEGER_RE}') THEN TRY_CAST(stock_volume AS BIGINT) END AS volume,
       {_double('stock_price_adj_close')} AS price_adj_close,
       stock_price_open AS open_text
FROM daily_prices
WHERE exchange IS DISTINCT FROM 'exchange' AND stock_volume IS DISTINCT FROM 'stock_volume'
"""

_TYPED_COLUMNS = ("exchange, symbol, trade_date, price_open, price_high, price_low, price_close, "
                  "volume, price_adj_close")

STOCK_LOAD_VALIDATED_SQL = f"SELECT {_TYPED_COLUMNS} FROM ({PRICES_SQL}) p"


def _unreadable(column: str, typed: str) -> str:
    return f"(coalesce({column}, '') <> '' AND {typed} IS NULL)"


# Non-header rows with a non-empty field that did not parse, as stored.
STOCK_LOAD_QUARANTINE_SQL = f"""
SELECT * FROM daily_prices
WHERE exchange IS DISTINCT FROM 'exchange' AND stock_volume IS DISTINCT FROM 'stock_volume'
  AND ({' OR '.join([
      _unreadable('date', "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(date, '%Y-%m-%d') END"),
      _unreadable('stock_volume', f"CASE WHEN regexp_full_match(stock_volume, '{_INTEGER_RE}') THEN TRY_CAST(stock_volume AS BIGINT) END"),
      *[_unreadable(c, _double(c)) for c in ('stock_price_open', 'stock_price_high', 'stock_price_low',
                                             'stock_price_close', 'stock_price_adj_close')]])})
"""

HEAVY_VOLUME_DAYS_SQL = f"SELECT {_TYPED_COLUMNS} FROM ({PRICES_SQL}) p WHERE volume > 300000"

VOLUME_BY_SYMBOL_SQL = f"""
SELECT symbol, CAST(sum(volume) AS BIGINT) AS total_volume
FROM ({PRICES_SQL}) p WHERE volume IS NOT NULL GROUP BY symbol
"""

MONTHLY_HIGH_SQL = f"""
SELECT symbol, strftime(trade_date, '%Y-%m') AS month, max(price_high) AS max_high
FROM ({PRICES_SQL}) p
WHERE volume > 300000 AND trade_date IS NOT NULL AND price_high IS NOT NULL AND NOT isnan(price_high)
GROUP BY 1, 2
"""

MONTHLY_MAX_OPEN_CENTS_SQL = f"""
SELECT symbol, strftime(trade_date, '%Y-%m') AS month,
       max(CAST(trunc(CAST(open_text AS DECIMAL(38, 10)) * 100) AS BIGINT)) AS max_open_cents
FROM ({PRICES_SQL}) p
WHERE volume > 300000 AND trade_date IS NOT NULL
  AND regexp_full_match(open_text, '{_DECIMAL_RE}')
GROUP BY 1, 2
"""

HEAVY_DAY_COUNTS_SQL = f"""
SELECT symbol, strftime(trade_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS heavy_days
FROM ({PRICES_SQL}) p WHERE volume > 300000 AND trade_date IS NOT NULL
GROUP BY 1, 2
"""

VOLUME_ROLLUP_SQL = f"""
SELECT symbol, strftime(trade_date, '%Y-%m') AS month, CAST(sum(volume) AS BIGINT) AS total_volume,
       grouping(strftime(trade_date, '%Y-%m')) = 1 AS is_total
FROM ({PRICES_SQL}) p WHERE trade_date IS NOT NULL AND volume IS NOT NULL
GROUP BY GROUPING SETS ((symbol, strftime(trade_date, '%Y-%m')), (symbol))
"""

VOLUME_SUBTOTAL_REPORT_SQL = f"""
SELECT symbol, month, total_volume, is_total,
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY is_total, month) AS INTEGER) AS line_no
FROM ({VOLUME_ROLLUP_SQL}) r
ORDER BY symbol, line_no
"""

SYMBOL_RISK_PROFILE_SQL = f"""
WITH daily AS (
  SELECT symbol, trade_date, max(price_adj_close) AS price FROM ({PRICES_SQL}) p
  WHERE trade_date IS NOT NULL AND price_adj_close > 0 AND isfinite(price_adj_close) GROUP BY 1, 2
), returns AS (
  SELECT *, price / lag(price) OVER w - 1 AS gain, 1 - price / max(price) OVER w AS fall
  FROM daily WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), market AS (
  SELECT trade_date, avg(gain) AS market FROM returns WHERE gain IS NOT NULL GROUP BY 1
), own AS (
  SELECT r.*, CASE WHEN gain IS NOT NULL THEN market END AS market FROM returns r LEFT JOIN market m USING (trade_date)
)
SELECT symbol, count(gain) AS return_days, arg_max(price, trade_date) / arg_min(price, trade_date) - 1 AS total_return,
       stddev_samp(gain) AS volatility, max(fall) AS max_drawdown,
       CASE WHEN min(market) < max(market) THEN covar_pop(gain, market) / var_pop(market) END AS beta
FROM own GROUP BY symbol HAVING count(gain) >= 2
"""

_RETURNS_SQL = f"""
SELECT *, price / lag(price) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS gain
FROM (SELECT symbol, trade_date, max(price_adj_close) AS price FROM ({PRICES_SQL}) p
      WHERE trade_date IS NOT NULL AND price_adj_close > 0 AND isfinite(price_adj_close) GROUP BY 1, 2) d
"""

ROLLING_VOLATILITY_SQL = f"""
SELECT symbol, trade_date, count(*) OVER w AS return_days, round(stddev_samp(gain) OVER w, 9) AS volatility
FROM ({_RETURNS_SQL}) r WHERE gain IS NOT NULL
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date RANGE BETWEEN INTERVAL 89 DAY PRECEDING AND CURRENT ROW)
"""

MOMENTUM_PORTFOLIO_SQL = f"""
WITH monthly AS (
  SELECT symbol, year(trade_date) * 12 + month(trade_date) - 1 AS m, arg_max(price, trade_date) AS price FROM ({_RETURNS_SQL}) r GROUP BY 1, 2
), candidates AS (
  SELECT a.symbol, a.m + 1 AS m, round(a.price / b.price - 1, 9) AS momentum, coalesce(c.price / a.price - 1, 0) AS gain
  FROM monthly a JOIN monthly b ON a.symbol = b.symbol AND b.m = a.m - 12
  LEFT JOIN monthly c ON a.symbol = c.symbol AND c.m = a.m + 1
  WHERE a.m < (SELECT max(m) FROM monthly)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY m ORDER BY momentum DESC, symbol) <= ceil(count(*) OVER (PARTITION BY m) / 10) AS is_held
  FROM candidates
), months AS (
  SELECT m, count(*) AS candidates, count(*) FILTER (is_held) AS held,
         round(avg(gain) FILTER (is_held), 9) AS portfolio_return, round(avg(gain), 9) AS market_return
  FROM ranked GROUP BY m
)
SELECT printf('%04d-%02d', m // 12, m % 12 + 1) AS month, candidates, held, portfolio_return, market_return,
       product(1 + portfolio_return) OVER (ORDER BY m) AS portfolio_value
FROM months
"""
