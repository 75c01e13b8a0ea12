"""The eight daily indicators, as trailing row windows over each ticker's series.

Windows count rows, not calendar days, and gaps are never filled.  A measure
over ``n`` rows is only defined once all ``n`` inputs are present, so every
frame aggregate is guarded by a count of its non-NULL inputs (Spark would
otherwise aggregate a partial frame).

All indicators share one window specification, so the plan has a single
shuffle on ``ticker`` and a single sort; the rows of one ticker are bounded by
the number of trading days in its history (one row per day), whatever the size
of the universe.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.schemas import METRIC_COLUMNS

RSI_PERIOD = 14


def series_window(partition: str | list[str] = "ticker", order: str = "date"):
    parts = [partition] if isinstance(partition, str) else partition
    return Window.partitionBy(*parts).orderBy(order)


def trailing(x: Column, n: int, agg, w) -> Column:
    """``agg(x)`` over the last ``n`` rows, NULL unless all ``n`` values are present."""
    frame = w.rowsBetween(-(n - 1), 0)
    return F.when(F.count(x).over(frame) == n, agg(x).over(frame))


def with_trailing_means(rows: DataFrame, column: str, lengths: Iterable[int], w) -> DataFrame:
    """``rows`` with ``mean_n`` for each length: the mean of the last ``n`` values, NULL unless all are present.

    Sums of 2, 4, 8... values are each made from two of half the length, and any other length from those, so that
    a bar costs a few additions however long the averages are.
    """
    sums, length = {1: F.col(column)}, 1
    names = rows.columns
    while 2 * length <= max(lengths):
        rows = rows.withColumn(f"_sum_{2 * length}", sums[length] + F.lag(sums[length], length).over(w))
        length *= 2
        sums[length] = F.col(f"_sum_{length}")

    def mean(n: int) -> Column:
        total, done = None, 0
        for size in sorted(sums, reverse=True):
            if n & size:
                part = F.lag(sums[size], done).over(w) if done else sums[size]
                total, done = part if total is None else total + part, done + size
        return (total / n).alias(f"mean_{n}")

    return rows.select(*names, *[mean(n) for n in lengths])


def compute_metrics(
    prices: DataFrame,
    price_col: str = "close",
    partition: str | list[str] = "ticker",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Key plus the eight indicators, one row per input bar, with the bar's columns ``keep`` beside them.

    ``daily_return`` is ``price / previous price - 1`` (NULL on the first row or
    after a zero price); the volatilities are sample standard deviations of 7
    and 30 returns; ``sma_*`` average the price; ``rsi_14`` is the simple-mean
    RSI (NULL when there is no loss); ``volume_avg_10`` averages volume, the
    current bar included.
    """
    keys = [partition] if isinstance(partition, str) else list(partition)
    w = series_window(keys)
    price = F.col(price_col)
    prev = F.lag(price).over(w)
    base = prices.select(
        *keys,
        "date",
        *keep,
        price.alias("_p"),
        F.col("volume").cast("double").alias("_v"),
        (F.try_divide(price, prev) - 1).alias("daily_return"),
        (price - prev).alias("_d"),
    )
    d = F.col("_d")
    gain = F.when(d > 0, d).when(d <= 0, F.lit(0.0))
    loss = F.when(d < 0, -d).when(d >= 0, F.lit(0.0))
    avg_gain = trailing(gain, RSI_PERIOD, F.avg, w)
    avg_loss = trailing(loss, RSI_PERIOD, F.avg, w)
    rsi = F.when(avg_loss != 0, 100 - 100 / (1 + avg_gain / avg_loss))
    ret = F.col("daily_return")
    p = F.col("_p")
    out = base.select(
        *keys,
        "date",
        *keep,
        "daily_return",
        trailing(ret, 7, F.stddev_samp, w).alias("volatility_7d"),
        trailing(ret, 30, F.stddev_samp, w).alias("volatility_30d"),
        trailing(p, 10, F.avg, w).alias("sma_10"),
        trailing(p, 50, F.avg, w).alias("sma_50"),
        trailing(p, 200, F.avg, w).alias("sma_200"),
        rsi.alias("rsi_14"),
        trailing(F.col("_v"), 10, F.avg, w).alias("volume_avg_10"),
    )
    return out.select(*keys, "date", *keep, *METRIC_COLUMNS)
