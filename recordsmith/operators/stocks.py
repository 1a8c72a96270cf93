"""Summaries of typed daily price rows (see operators.validate.typed_prices).

Every aggregate here is decomposable (sum, max, count, quantile sketch), so
Spark combines map-side and a symbol holding a large share of all rows costs
one partial row per map task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordsmith.functions.parse import DECIMAL_PATTERN, month_key, parse_decimal

HEAVY_VOLUME = 300000


def month_start() -> Column:
    """First day of the trading day's month, as `month`: rows are grouped by it, and only results are formatted."""
    return F.trunc("trade_date", "month").alias("month")


def heavy_volume_days(prices: DataFrame, threshold: int = HEAVY_VOLUME) -> DataFrame:
    """Rows whose volume is strictly above the threshold (NULL volume never is)."""
    return prices.where(F.col("volume") > F.lit(threshold))


def volume_by_symbol(prices: DataFrame) -> DataFrame:
    """Exact 64-bit total volume per symbol over rows with a volume; dates are not read."""
    return (prices.where(F.col("volume").isNotNull())
            .groupBy("symbol").agg(F.sum("volume").cast("bigint").alias("total_volume")))


def monthly_high(prices: DataFrame, threshold: int = HEAVY_VOLUME) -> DataFrame:
    """Greatest high price per symbol and month over heavy-volume days.

    NaN highs are removed first: Spark orders NaN above every number, so one
    NaN would otherwise become the month's maximum.
    """
    kept = heavy_volume_days(prices, threshold).where(
        F.col("trade_date").isNotNull() & F.col("price_high").isNotNull() & ~F.isnan("price_high"))
    return (kept.groupBy("symbol", month_start())
            .agg(F.max("price_high").alias("max_high")).withColumn("month", month_key("month")))


def open_cents(open_text) -> Column:
    """Open price text in whole cents: what follows the second decimal is cut off, however long."""
    text = F.col(open_text) if isinstance(open_text, str) else open_text
    cut = F.regexp_extract(text, r"^[+-]?[0-9]*\.?[0-9]{0,2}", 0)
    return F.when(text.rlike(DECIMAL_PATTERN), (parse_decimal(cut, 38, 2) * F.lit(100)).cast("bigint"))


def monthly_max_open_cents(heavy_rows: DataFrame, open_text_col: str = "stock_price_open") -> DataFrame:
    """Greatest open price in whole cents per symbol and month.

    `heavy_rows` are heavy-volume rows carrying both the typed date and the
    original open-price text, so cents come from the exact decimal text and
    never pass through a binary double (4.20 gives 420, not 419).
    """
    kept = (heavy_rows.select("symbol", "trade_date", open_cents(open_text_col).alias("cents"))
            .where(F.col("trade_date").isNotNull() & F.col("cents").isNotNull()))
    return (kept.groupBy("symbol", month_start())
            .agg(F.max("cents").alias("max_open_cents")).withColumn("month", month_key("month")))


def heavy_day_counts(prices: DataFrame, threshold: int = HEAVY_VOLUME) -> DataFrame:
    """Number of heavy-volume rows per symbol and month (rows with a date)."""
    kept = heavy_volume_days(prices, threshold).where(F.col("trade_date").isNotNull())
    return (kept.groupBy("symbol", month_start())
            .agg(F.count(F.lit(1)).alias("heavy_days")).withColumn("month", month_key("month")))


def volume_rollup(prices: DataFrame) -> DataFrame:
    """Volume per symbol and month plus one total per symbol; no grand total.

    One scan and one shuffle: grouping sets expand each row into its month
    level and its symbol level before the partial aggregate. Rows without a
    date or volume leave both levels, so a symbol's total is always the sum
    of its months.
    """
    kept = (prices.where(F.col("trade_date").isNotNull() & F.col("volume").isNotNull())
            .select("symbol", month_start(), "volume"))
    return (kept.groupingSets([["symbol", "month"], ["symbol"]], "symbol", "month")
            .agg(F.sum("volume").cast("bigint").alias("total_volume"),
                 F.grouping("month").alias("_level"))
            .select("symbol", month_key("month").alias("month"), "total_volume", (F.col("_level") == 1).alias("is_total")))


def volume_subtotal_report(rollup: DataFrame) -> DataFrame:
    """Ordered report: each symbol's months ascending, then its total line.

    Range-partitioning by symbol lets the numbering window and the final
    ordering share one exchange: the window needs all of a symbol's rows in
    one partition, and partitions already come in symbol order.
    """
    by_symbol = rollup.repartitionByRange("symbol")
    numbered = by_symbol.withColumn(
        "line_no", F.row_number().over(
            Window.partitionBy("symbol").orderBy(F.col("is_total").asc(), F.col("month").asc())).cast("int"))
    return numbered.orderBy("symbol", "line_no").select(
        "symbol", "month", "total_volume", "is_total", "line_no")


# Steps of rank that the quantile sketch is asked for.
_RANK_GRID = 256


def _nearest_rank_value(qs, n, q: float):
    """Value of `qs`, the sketch's answers at i/256, at the step just below the rank nearest q*n."""
    r = F.least(F.greatest(F.round(F.lit(q) * n), F.lit(1)), n)
    return F.element_at(qs, F.floor(r * F.lit(_RANK_GRID) / n).cast("int") + 1)


def volume_quantiles(prices: DataFrame, accuracy: int = 10000, quantiles=(0.5, 0.9),
                     names=("p50_volume", "p90_volume")) -> DataFrame:
    """Approximate quantiles of daily volume per symbol, each one of the symbol's volumes.

    One mergeable quantile sketch per symbol (percentile_approx), combined
    map-side, so a symbol with a large share of the rows is never gathered
    in one task. The sketch is queried on a grid of ranks, because its own
    answer at a quantile rounds up, which is a large share of a small group.
    """
    grid = [i / _RANK_GRID for i in range(_RANK_GRID + 1)]
    sketch = F.percentile_approx("volume", grid, accuracy)
    per_symbol = (prices.where(F.col("volume").isNotNull()).groupBy("symbol")
                  .agg(F.count(F.lit(1)).alias("_n"), sketch.alias("_q")))
    values = [_nearest_rank_value(F.col("_q"), F.col("_n"), q).alias(name)
              for q, name in zip(quantiles, names)]
    return per_symbol.select("symbol", *values)


def daily_returns(prices: DataFrame) -> DataFrame:
    """(symbol, trade_date, price, gain): the price of every symbol and day, and its change since the day before it.

    The price is the greatest finite adjusted close above 0, so repeated rows change
    nothing. `gain` is NULL on a symbol's first day.
    """
    price = F.col("price_adj_close")
    daily = (prices.where(F.col("trade_date").isNotNull() & (price > 0) & (price < float("inf")))  # NaN is above infinity
             .groupBy("symbol", "trade_date").agg(F.max(price).alias("price")))
    before = F.lag("price").over(Window.partitionBy("symbol").orderBy("trade_date"))
    return daily.select("symbol", "trade_date", "price", (F.col("price") / before - 1).alias("gain"))


def risk_profile(prices: DataFrame) -> DataFrame:
    """Return, volatility, deepest fall and market sensitivity of every symbol with two daily returns or more.

    The market's return on a day is the plain mean over all symbols; `beta` is NULL
    where it never changes. Windows run over one row per symbol and day, however many
    price rows there are.
    """
    days = Window.partitionBy("symbol").orderBy("trade_date")
    returns = daily_returns(prices).withColumn("fall", 1 - F.col("price") / F.max("price").over(days))
    market = returns.where("gain is not null").groupBy("trade_date").agg(F.avg("gain").alias("all"))
    own = returns.join(market, "trade_date", "left").withColumn("market", F.when(F.col("gain").isNotNull(), F.col("all")))
    beta = F.try_divide(F.covar_pop("gain", "market"), F.var_pop("market"))
    return own.groupBy("symbol").agg(
        F.count("gain").alias("return_days"),
        (F.max_by("price", "trade_date") / F.min_by("price", "trade_date") - 1).alias("total_return"),
        F.stddev_samp("gain").alias("volatility"), F.max("fall").alias("max_drawdown"),
        F.when(F.min("market") < F.max("market"), beta).alias("beta")).where("return_days >= 2")


def rolling_volatility(prices: DataFrame, days: int = 90) -> DataFrame:
    """(symbol, trade_date, return_days, volatility) over the returns of the last `days` calendar days, the day itself included.

    A frame holds at most one row per calendar day, so it stays small however many rows there are.
    """
    day = F.unix_date("trade_date")
    past = Window.partitionBy("symbol").orderBy(day).rangeBetween(1 - days, 0)
    return daily_returns(prices).where("gain is not null").select(
        "symbol", "trade_date", F.count("gain").over(past).alias("return_days"),
        F.round(F.stddev_samp("gain").over(past), 9).alias("volatility"))


def momentum_portfolio(prices: DataFrame) -> DataFrame:
    """Monthly return of the tenth of all symbols that rose most in the twelve months before, and of all symbols.

    A month's price is that of the last day. In a month, candidates are symbols with a
    price in the month before and a year before that one; without a price in the month
    itself they earn nothing. Equal risers go by symbol. `portfolio_value` is what 1 has become.
    """
    month = F.year("trade_date") * 12 + F.month("trade_date") - 1
    monthly = daily_returns(prices).groupBy("symbol", month.alias("m")).agg(F.max_by("price", "trade_date").alias("price"))
    last = monthly.agg(F.max("m")).scalar()

    def later(months: int, name: str) -> DataFrame:
        return monthly.select("symbol", (F.col("m") + months).alias("m"), F.col("price").alias(name))

    candidates = later(1, "recent").join(later(13, "old"), ["symbol", "m"]).where(F.col("m") <= last).join(
        later(0, "now"), ["symbol", "m"], "left")
    candidates = candidates.select("symbol", "m", F.round(F.col("recent") / F.col("old") - 1, 9).alias("momentum"),
                                   F.coalesce(F.col("now") / F.col("recent") - 1, F.lit(0.0)).alias("gain"))
    place = F.row_number().over(Window.partitionBy("m").orderBy(F.desc("momentum"), "symbol"))
    ranked = candidates.select("m", "gain", (place * 10 < F.count("*").over(Window.partitionBy("m")) + 10).alias("held"))
    months = ranked.groupBy("m").agg(
        F.count("*").alias("candidates"), F.count_if("held").alias("held"),
        F.round(F.avg(F.when(F.col("held"), F.col("gain"))), 9).alias("portfolio_return"), F.round(F.avg("gain"), 9).alias("market_return"))
    # One row per month is left, so a single task can carry the value on.
    value = F.product(1 + F.col("portfolio_return")).over(Window.orderBy("m").rowsBetween(Window.unboundedPreceding, 0))
    name = F.format_string("%04d-%02d", F.floor(F.col("m") / 12), F.col("m") % 12 + 1)
    return months.select(name.alias("month"), "candidates", "held", "portfolio_return", "market_return", value.alias("portfolio_value"))
