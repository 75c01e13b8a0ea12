"""Watchlists: current normalised members and reports restricted to them.

Member tickers are typed by users, so they are trimmed and upper-cased before
they are matched; price tickers are matched exactly as stored.  The member
table is one row per (list, ticker) and is joined to bar-sized tables by
ticker, a join that adaptive execution broadcasts while the lists stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.columns import stripped
from barlake.operators.correlation import return_correlation


def watchlist_members(watchlists: DataFrame) -> DataFrame:
    """Current members, one row per (list_id, normalised ticker), earliest ``added_at``."""
    current = watchlists.filter(F.col("removed_at").isNull()).select(
        "list_id",
        stripped("list_name").alias("list_name"),
        F.upper(stripped("ticker")).alias("ticker"),
        "added_at",
    )
    return current.groupBy("list_id", "ticker").agg(
        F.min("list_name").alias("list_name"), F.min("added_at").alias("added_at")
    ).select("list_id", "list_name", "ticker", "added_at")


def universe_bars(prices: DataFrame, members: DataFrame) -> DataFrame:
    """Bars of tickers on any current watchlist, each bar once."""
    return prices.join(members.select("ticker"), "ticker", "left_semi")


def watchlist_snapshot(members: DataFrame, snapshot: DataFrame) -> DataFrame:
    return members.select("list_id", "list_name", "ticker").join(snapshot, "ticker", "inner").select(
        "list_id", "list_name", "ticker", "date", "close", "daily_ret_pct", "sma_10", "sma_50",
        "rsi_14", "vol_30d_pct", "rsi_zone", "direction",
    )


def watchlist_gainers(members: DataFrame, board: DataFrame) -> DataFrame:
    """Latest-day leaderboard within each list (``board`` keeps the unrounded return)."""
    j = members.select("list_id", "ticker").join(board, "ticker", "inner")
    w = Window.partitionBy("list_id").orderBy(F.desc("daily_return"), F.asc("ticker"))
    return j.select(
        "list_id", "ticker", "close", "change_pct", "rsi", "direction",
        F.row_number().over(w).alias("rank_in_list"),
    )


def watchlist_correlation(members: DataFrame, returns: DataFrame) -> DataFrame:
    """Correlation of every pair of members within each list; no other pairs are computed."""
    in_list = returns.join(members.select("list_id", "ticker").distinct(), "ticker")
    return return_correlation(in_list, n_blocks=1, within="list_id").select(
        "list_id", "ticker_a", "ticker_b", "n_dates", "corr"
    )


def watchlist_performance(members: DataFrame, returns: DataFrame) -> DataFrame:
    """Equal-weighted daily return of each list's members and its cumulative growth.

    Returns are first joined to the (small) member table and reduced to one row
    per (list, date); the running product then runs per list over dates.
    """
    m = members.select("list_id", "ticker").distinct()
    daily = returns.join(m, "ticker").groupBy("list_id", "date").agg(
        F.count(F.lit(1)).alias("n_members"), F.avg("ret").alias("list_return")
    )
    w = Window.partitionBy("list_id").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "list_id", "date", "n_members", "list_return",
        F.product(1 + F.col("list_return")).over(w).alias("growth"),
    )
