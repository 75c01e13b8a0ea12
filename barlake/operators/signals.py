"""Moving-average crossover signals, their counts, the latest one, and a backtest.

All signal logic is a per-ticker ordered window, so it shuffles once on
``ticker``; the backtest pairs each BUY with the next signal using ``lead``
rather than any self-join, and the backtest aggregates the per-trade log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_above(fast: str, slow: str, places: int = 8) -> Column:
    """Whether the fast average lies above the slow one, NULL if either is missing."""
    return F.round(fast, places) > F.round(slow, places)


def crossover_signals(joined: DataFrame, fast: str = "sma_10", slow: str = "sma_50", places: int = 8, keys: tuple[str, ...] = ("ticker",)) -> DataFrame:
    """BUY when the fast average moves above the slow one, SELL when it moves back.

    Rows missing either average are dropped first; the averages are compared
    rounded to ``places`` decimals so summation noise cannot break a tie.  A
    ticker's first remaining row never signals. ``keys`` tell apart series of one ticker.
    """
    rows = joined.filter(F.col(fast).isNotNull() & F.col(slow).isNotNull())
    above = is_above(fast, slow, places)
    w = Window.partitionBy(*keys).orderBy("date")
    with_above = rows.select(*keys, "date", "close", fast, slow, above.alias("above"))
    prev = F.lag("above").over(w)
    signal = (
        F.when(F.col("above") & ~prev, F.lit("BUY"))
        .when(~F.col("above") & prev, F.lit("SELL"))
    )
    return with_above.select("*", signal.alias("signal"), (F.col("above") != prev).alias("crossed"))


def crossing_flags(signals: DataFrame) -> DataFrame:
    """Whether the averages' order changed from the previous row, in either direction."""
    return signals.select("ticker", "date", "above", "crossed")


def signal_counts(prices: DataFrame, signals: DataFrame) -> DataFrame:
    counts = signals.groupBy("ticker").agg(
        F.count_if(F.col("signal") == "BUY").alias("n_buy"),
        F.count_if(F.col("signal") == "SELL").alias("n_sell"),
    )
    zero = F.lit(0).cast("long")
    return prices.select("ticker").distinct().join(counts, "ticker", "left").select(
        "ticker", F.coalesce("n_buy", zero).alias("n_buy"), F.coalesce("n_sell", zero).alias("n_sell")
    )


def active_signals(signals: DataFrame) -> DataFrame:
    """Each ticker's most recent signal and its date."""
    s = signals.filter(F.col("signal").isNotNull())
    latest = s.groupBy("ticker").agg(F.max_by(F.struct("date", "signal"), "date").alias("s"))
    return latest.select("ticker", "s.date", "s.signal")


def trade_log(signals: DataFrame, keys: tuple[str, ...] = ("ticker",)) -> DataFrame:
    """One row per trade: held from a BUY to the next SELL.

    A trade still open at the end is valued at the ticker's last signal row
    (``closed`` is false and ``exit_date`` is that row's date).  SELLs without
    an open trade are ignored.  Signals alternate, so the signal after a BUY
    is a SELL or nothing; each BUY is paired with it by ``lead`` over the
    signal rows of its ticker, never by a self-join.
    """
    # the whole series: a frame that starts at each row would be read anew for every row
    series = Window.partitionBy(*keys).orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ordered = Window.partitionBy(*keys).orderBy("date")
    marked = signals.select(
        *keys, "date", "close", "signal",
        F.last("date").over(series).alias("last_date"),
        F.last("close").over(series).alias("last_close"),
    ).filter(F.col("signal").isNotNull())
    buys = marked.select(
        "*",
        F.lead("signal").over(ordered).alias("next_signal"),
        F.lead("date").over(ordered).alias("next_date"),
        F.lead("close").over(ordered).alias("next_close"),
    ).filter(F.col("signal") == "BUY")
    closed = F.coalesce(F.col("next_signal") == "SELL", F.lit(False))
    trades = buys.select(
        *keys,
        F.col("date").alias("entry_date"),
        F.col("close").alias("entry_close"),
        F.when(closed, F.col("next_date")).otherwise(F.col("last_date")).alias("exit_date"),
        F.when(closed, F.col("next_close")).otherwise(F.col("last_close")).alias("exit_close"),
        closed.alias("closed"),
    )
    return trades.withColumn(
        "trade_return", F.try_divide(F.col("exit_close"), F.col("entry_close")) - 1
    )


def crossover_backtest(signals: DataFrame, keys: tuple[str, ...] = ("ticker",)) -> DataFrame:
    """The trades of ``trade_log`` compounded per ticker.

    ``n_open`` is 1 when the latest trade is still open; ``total_return`` is
    0 for a ticker without a valued trade.
    """
    agg = trade_log(signals, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.max_by(F.col("closed"), F.col("entry_date")).alias("_last_closed"),
        F.product(1 + F.col("trade_return")).alias("_growth"),
        F.count("trade_return").alias("_n_ret"),
        F.avg(
            F.when(F.col("trade_return").isNotNull(), (F.col("trade_return") > 0).cast("double"))
        ).alias("win_rate"),
        F.max("entry_date").alias("last_entry_date"),
    )
    return agg.select(
        *keys,
        "n_trades",
        F.when(F.col("_last_closed"), 0).otherwise(1).cast("int").alias("n_open"),
        F.when(F.col("_n_ret") > 0, F.col("_growth") - 1).otherwise(F.lit(0.0)).alias("total_return"),
        "win_rate",
        "last_entry_date",
    )
