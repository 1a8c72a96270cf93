"""Exact quantiles of a column, without sorting it."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGES = 1024
SORTED = 10_000  # values that are looked through one by one


def exact_quantiles(rows: DataFrame, column: str, percents: list[int], scale: int = 6) -> tuple[int, list[Decimal | None]]:
    """The number of non-NULL values, and for each percentage the smallest value that so many of them don't exceed.

    `column` is a decimal with `scale` places. Values are counted in RANGES equal ranges,
    and the range that holds the wanted rank is divided again, until few rows are left in
    it or it is one value wide. Counts are combined before the shuffle, so neither a value
    that fills most rows nor an outlier far away needs more than another count.
    """
    unit = F.col(column).cast(f"decimal({38 - scale},{scale})") * F.lit(10 ** scale)
    units = rows.where(F.col(column).isNotNull()).select(unit.cast("decimal(38,0)").alias("u"))
    count, least, most = units.agg(F.count("*"), F.min("u"), F.max("u")).first()
    found = [_value(units, int(least), int(most), -(-count * percent // 100)) if count else None for percent in percents]
    return count, [None if u is None else Decimal(u).scaleb(-scale) for u in found]


def _value(units: DataFrame, low: int, high: int, rank: int) -> int:
    """The value at a rank, counted from 1, among those from `low` to `high`."""
    rank = max(rank, 1)
    while low < high:
        width = -(-(high - low + 1) // RANGES)
        start, within = F.lit(Decimal(low)).cast("decimal(38,0)"), F.col("u").between(Decimal(low), Decimal(high))
        place = F.call_function("div", F.col("u") - start, F.lit(Decimal(width)).cast("decimal(38,0)"))
        rows = 0
        for place, rows in sorted(tuple(r) for r in units.where(within).groupBy(place.alias("place")).count().collect()):
            if rank <= rows:
                break
            rank -= rows
        low, high = low + place * width, min(high, low + (place + 1) * width - 1)
        if rows <= SORTED:
            values = units.where(F.col("u").between(Decimal(low), Decimal(high))).toArrow()["u"].to_pylist()
            return int(sorted(values)[rank - 1])
    return low
