"""Reports over the price and indicator tables.

Each report is one lazy plan.  Per-ticker results group on ``ticker`` (partial
aggregation before the shuffle); "latest row" and "last n rows" use a ranked
window whose limit Spark applies before the shuffle; global rankings run only
over per-ticker results, never over bars.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.columns import direction, exchange, round_half_up, rsi_zone
from barlake.schemas import KEY

TRADING_DAYS = 252
PRICE_WITH_METRICS = (
    "ticker", "date", "open", "high", "low", "close", "volume",
    "daily_return", "sma_10", "sma_50", "sma_200",
    "volatility_7d", "volatility_30d", "rsi_14",
)


def _rank(order, out: str = "rank"):
    """A dense 1-based position over a per-ticker (or smaller) result."""
    return F.row_number().over(Window.orderBy(*order)).alias(out)


def last_rows(df: DataFrame, n: int, key: str = "ticker", order: str = "date") -> DataFrame:
    """Each key's rows with the ``n`` greatest ``order`` values."""
    w = Window.partitionBy(key).orderBy(F.desc(order))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def in_series_order(df: DataFrame) -> DataFrame:
    """Final output sorted by ticker, then date, for display; never sort before that."""
    cols = [c for c in ("ticker", "date") if c in df.columns]
    return df.orderBy(*cols)


def row_count(prices: DataFrame) -> DataFrame:
    return prices.agg(F.count(F.lit(1)).alias("n"))


def last_dates(prices: DataFrame) -> DataFrame:
    return prices.groupBy("ticker").agg(F.max("date").alias("max_date"))


def latest_prices(prices: DataFrame) -> DataFrame:
    """The whole bar at each ticker's own latest date."""
    return last_rows(prices, 1)


def price_with_metrics(prices: DataFrame, metrics: DataFrame) -> DataFrame:
    """Bars left-joined to their indicators (the combined view)."""
    return prices.join(metrics, KEY, "left").select(*PRICE_WITH_METRICS)


def for_tickers(df: DataFrame, tickers) -> DataFrame:
    """Restrict to a universe: a list of tickers, or a one-column DataFrame of them."""
    if isinstance(tickers, DataFrame):
        return df.join(tickers.select(F.col(tickers.columns[0]).alias("ticker")), "ticker", "left_semi")
    return df.filter(F.col("ticker").isin(list(tickers)))


def read_bars(prices: DataFrame, as_of: str, lookback_days: int = 90, tickers=None) -> DataFrame:
    """Bars in ``as_of - lookback_days <= date < as_of`` (the end is exclusive).

    The date range is a plain filter, so it reaches the Parquet scan.
    """
    end = F.to_date(F.lit(as_of))
    window = (F.col("date") >= F.date_sub(end, lookback_days)) & (F.col("date") < end)
    rows = prices.filter(window)
    if tickers is not None:
        rows = for_tickers(rows, tickers)
    return rows.select("ticker", "date", "open", "high", "low", "close", "adj_close", "volume")


def latest_snapshot(prices: DataFrame, metrics: DataFrame) -> DataFrame:
    """Where each ticker stands on its latest day: rounded values, RSI zone, direction."""
    return snapshot_rows(latest_prices(prices).join(metrics, KEY, "left"))


def snapshot_rows(latest: DataFrame, *more: str) -> DataFrame:
    """The snapshot of bars that have their indicators beside them, after the columns ``more``."""
    ret_pct = round_half_up(F.col("daily_return") * 100, 2)
    rsi = round_half_up("rsi_14", 1)
    return latest.select(
        *more,
        "ticker",
        "date",
        round_half_up("close", 2).alias("close"),
        ret_pct.alias("daily_ret_pct"),
        round_half_up("sma_10", 2).alias("sma_10"),
        round_half_up("sma_50", 2).alias("sma_50"),
        rsi.alias("rsi_14"),
        round_half_up(F.col("volatility_30d") * 100, 2).alias("vol_30d_pct"),
        rsi_zone(rsi).alias("rsi_zone"),
        direction(ret_pct).alias("direction"),
    )


def rsi_zone_counts(snapshot: DataFrame) -> DataFrame:
    zones = snapshot.sparkSession.createDataFrame(
        [("OVERBOUGHT",), ("OVERSOLD",), ("NONE",)], "rsi_zone string"
    )
    counts = snapshot.groupBy("rsi_zone").agg(F.count(F.lit(1)).alias("n"))
    return zones.join(counts, "rsi_zone", "left").select(
        "rsi_zone", F.coalesce("n", F.lit(0).cast("long")).alias("n")
    )


def volume_spikes(prices: DataFrame, metrics: DataFrame, factor: float = 2.0) -> DataFrame:
    """Bars with a ten-day average volume, flagged when volume exceeds ``factor`` times it."""
    return spike_rows(prices.join(metrics, KEY, "inner"), factor)


def spike_rows(bars: DataFrame, factor: float = 2.0) -> DataFrame:
    """``volume_spikes`` of bars that have their indicators beside them."""
    return bars.filter(F.col("volume_avg_10").isNotNull()).select(
        "ticker", "date", "close", "volume", "volume_avg_10",
        (F.col("volume") > factor * F.col("volume_avg_10")).alias("is_spike"),
    )


def spike_counts(prices: DataFrame, spikes: DataFrame) -> DataFrame:
    counts = spikes.groupBy("ticker").agg(F.count_if("is_spike").alias("n_spikes"))
    tickers = prices.select("ticker").distinct()
    return tickers.join(counts, "ticker", "left").select(
        "ticker", F.coalesce("n_spikes", F.lit(0).cast("long")).alias("n_spikes")
    )


def recent_spikes(spikes: DataFrame, n: int = 5) -> DataFrame:
    w = Window.partitionBy("ticker").orderBy(F.desc("date"))
    return (
        spikes.filter("is_spike")
        .select("ticker", "date", "close", "volume", F.row_number().over(w).alias("rank"))
        .filter(F.col("rank") <= n)
    )


def moving_averages(joined: DataFrame) -> DataFrame:
    return joined.select("ticker", "date", "close", "sma_10", "sma_50", "sma_200")


def rebase(prices: DataFrame, base: float = 100.0) -> DataFrame:
    """Close rebased to ``base`` at each ticker's first bar (NULL when that close is 0)."""
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    first = F.first("close").over(w)
    return prices.select(
        "ticker", "date", "close", (F.try_divide(F.col("close"), first) * base).alias("rebased")
    )


def candles(prices: DataFrame, n: int = 60) -> DataFrame:
    """Candlestick values of each ticker's last ``n`` bars."""
    o, c = F.col("open"), F.col("close")
    return last_rows(prices, n).select(
        "ticker", "date", "open", "high", "low", "close",
        F.when(o.isNotNull(), c >= o).alias("bullish"),
        F.abs(c - o).alias("body_height"),
        F.when(o.isNotNull(), F.least(o, c)).alias("body_bottom"),
        F.col("low").alias("wick_low"),
        F.col("high").alias("wick_high"),
    )


def stale_tickers(dates: DataFrame) -> DataFrame:
    """Tickers whose latest bar is older than the newest bar of any ticker."""
    # one row per ticker, so the overall maximum is taken over a small table
    newest = F.max("max_date").over(Window.partitionBy())
    return dates.withColumn("newest", newest).filter(F.col("max_date") < F.col("newest")).select(
        "ticker", "max_date", F.datediff("newest", "max_date").alias("days_behind")
    )


def annualised_volatility(metrics: DataFrame, periods: int = TRADING_DAYS) -> DataFrame:
    agg = metrics.filter(F.col("volatility_30d").isNotNull()).groupBy("ticker").agg(
        F.avg("volatility_30d").alias("avg_vol")
    )
    return agg.select(
        "ticker",
        "avg_vol",
        (F.col("avg_vol") * math.sqrt(periods) * 100).alias("ann_vol"),
        _rank([F.desc("avg_vol"), F.asc("ticker")]),
    )


def period_summary(joined: DataFrame, periods: int = TRADING_DAYS) -> DataFrame:
    """Per ticker: mean return annualised (not compounded), mean RSI, close range, bar count."""
    agg = joined.filter(F.col("close").isNotNull()).groupBy("ticker").agg(
        round_half_up(F.avg("daily_return") * periods * 100, 2).alias("annualised_return_pct"),
        round_half_up(F.avg("rsi_14"), 1).alias("avg_rsi"),
        round_half_up(F.min("close"), 2).alias("period_low"),
        round_half_up(F.max("close"), 2).alias("period_high"),
        F.count(F.lit(1)).alias("trading_days"),
    )
    return agg.select(
        "*", _rank([F.desc_nulls_first("annualised_return_pct"), F.asc("ticker")])
    )


def _best_and_worst(df: DataFrame, value: str) -> DataFrame:
    """Two rows: the greatest and the least ``value`` (ties to the smallest ticker)."""
    row = F.struct("ticker", value)
    ends = df.filter(F.col(value).isNotNull()).agg(
        F.min_by(row, F.struct(-F.col(value), F.col("ticker"))).alias("BEST"),
        F.min_by(row, F.struct(F.col(value), F.col("ticker"))).alias("WORST"),
    )
    return _one_row_each(ends, ["BEST", "WORST"])


def _one_row_each(ends: DataFrame, names: list[str]) -> DataFrame:
    """The structs of a single row as rows of their own, named in ``which``; none where they are NULL."""
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("which"), F.col(n).alias("row")) for n in names]))
    return ends.select(rows.alias("r")).filter("r.row is not null").select("r.which", "r.row.*")


def best_worst_performers(summary: DataFrame) -> DataFrame:
    return _best_and_worst(summary, "annualised_return_pct")


def gainers_losers(prices: DataFrame, metrics: DataFrame) -> DataFrame:
    """Latest-day leaderboard by daily return, with rounded labels."""
    return leader_rows(latest_prices(prices).join(metrics, KEY, "inner"))


def leader_rows(latest: DataFrame) -> DataFrame:
    """The leaderboard's rows from latest bars that have their indicators beside them."""
    change = round_half_up(F.col("daily_return") * 100, 2)
    return latest.filter(F.col("daily_return").isNotNull()).select(
        "ticker",
        round_half_up("close", 2).alias("close"),
        change.alias("change_pct"),
        round_half_up("rsi_14", 1).alias("rsi"),
        direction(change).alias("direction"),
        "daily_return",
    )


def leaderboard(board: DataFrame) -> DataFrame:
    """``gainers_losers`` ranked by unrounded return, ties by ticker."""
    return board.select(
        "ticker", "close", "change_pct", "rsi", "direction",
        _rank([F.desc("daily_return"), F.asc("ticker")]),
    )


def top_movers(ranked: DataFrame) -> DataFrame:
    """First and last rows of the leaderboard, whatever their sign."""
    row = F.struct("ticker", "change_pct")
    ends = ranked.agg(F.min_by(row, "rank").alias("TOP"), F.max_by(row, "rank").alias("BOTTOM"))
    return _one_row_each(ends, ["TOP", "BOTTOM"])


def rsi_grid(metrics: DataFrame, n_dates: int = 60) -> DataFrame:
    """RSI on the last ``n_dates`` dates on which any ticker has one.

    The grid dates come from a distinct-then-top-n over dates, which is tiny;
    a ticker with RSI values but none on a grid date keeps one empty row.
    """
    with_rsi = metrics.filter(F.col("rsi_14").isNotNull()).select("ticker", "date", "rsi_14")
    grid = with_rsi.select("date").distinct().orderBy(F.desc("date")).limit(n_dates)
    marked = with_rsi.join(grid.withColumn("on_grid", F.lit(True)), "date", "left")
    cells = F.collect_list(F.when(F.col("on_grid"), F.struct("date", "rsi_14")))  # n_dates at most
    rows = marked.groupBy("ticker").agg(cells.alias("cells"))
    return rows.select("ticker", F.explode_outer("cells").alias("cell")).select("ticker", "cell.date", "cell.rsi_14")


def _breadth(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Tickers up, down, flat, and the share above their 50-bar average, per ``keys``."""
    r = F.col("daily_return")
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_tickers"),
        F.count_if(r > 0).alias("n_up"),
        F.count_if(r < 0).alias("n_down"),
        F.count_if(r == 0).alias("n_flat"),
        F.count("sma_50").alias("n_with_sma50"),
        F.count_if(F.col("sma_50").isNotNull() & (F.col("close") > F.col("sma_50"))).alias(
            "n_above_sma50"
        ),
    )
    return agg.withColumn(
        "pct_above_sma50",
        F.try_divide(100 * F.col("n_above_sma50"), F.col("n_with_sma50").cast("double")),
    )


def daily_breadth(joined: DataFrame, exclude: str = "^TMX") -> DataFrame:
    """Per date: tickers up, down, flat, and the share above their 50-bar average."""
    return _breadth(joined.filter(F.col("ticker") != exclude), ["date"])


def exchange_breadth(joined: DataFrame) -> DataFrame:
    """Breadth per date and listing (US, NSE), index symbols left out.

    The two listings keep different holiday calendars, so a market-wide count
    on a date when only one of them traded mixes a full market with an empty
    one; splitting by listing keeps each day's breadth about one market.
    """
    listed = joined.select("*", exchange("ticker").alias("exchange"))
    return _breadth(listed.filter(F.col("exchange") != "INDEX"), ["date", "exchange"])


def history_gaps(prices: DataFrame, max_days: int = 5) -> DataFrame:
    """Consecutive bars of a ticker more than ``max_days`` calendar days apart."""
    w = Window.partitionBy("ticker").orderBy("date")
    prev = prices.select("ticker", F.lag("date").over(w).alias("prev_date"), "date")
    gap = F.datediff("date", "prev_date")
    return prev.filter(F.col("prev_date").isNotNull() & (gap > max_days)).select(
        "ticker", "prev_date", "date", gap.alias("days_apart")
    )


def monthly_returns(prices: DataFrame) -> DataFrame:
    """Return per ticker and calendar month, from month-end closes.

    Bars are first reduced to one row per (ticker, month) with a partial
    aggregate; the month-over-month step then runs on that much smaller table.
    """
    months = prices.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.max_by("close", "date").alias("last_close"),
    )
    w = Window.partitionBy("ticker").orderBy("month")
    return months.select(
        "ticker", "month", "n_bars", "last_close",
        (F.try_divide(F.col("last_close"), F.lag("last_close").over(w)) - 1).alias("month_return"),
    )


def drawdown_series(prices: DataFrame) -> DataFrame:
    """Per bar: the running peak close so far and the fall from it.

    ``drawdown`` is ``1 - close / peak_close`` (0 at a new high), NULL when the
    peak is not positive.  One running-max window per ticker; the deepest row
    of each ticker is what ``max_drawdown`` reports.
    """
    run = Window.partitionBy("ticker").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rows = prices.select("ticker", "date", "close", F.max("close").over(run).alias("peak_close"))
    return rows.withColumn(
        "drawdown",
        F.when(F.col("peak_close") > 0, 1 - F.col("close") / F.col("peak_close")),
    )


def max_drawdown(prices: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall in close over each ticker's history.

    One ordered pass per ticker carries the running peak together with the
    earliest date it was reached; a per-ticker aggregate then picks the deepest
    (earliest) trough, so the plan has a single shuffle on ``ticker``.
    """
    run = Window.partitionBy("ticker").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # max over (close, -day number) keeps the earliest date among equal peaks
    day_no = F.datediff("date", F.lit("1970-01-01").cast("date"))
    peak = F.max(F.struct(F.col("close").alias("close"), (-day_no).alias("neg_day"))).over(run)
    rows = prices.select("ticker", "date", "close", peak.alias("peak"))
    dd = rows.withColumn(
        "drawdown", F.when(F.col("peak.close") > 0, 1 - F.col("close") / F.col("peak.close"))
    ).filter(F.col("drawdown").isNotNull())
    agg = dd.groupBy("ticker").agg(
        F.max("drawdown").alias("max_drawdown"),
        F.min_by(
            F.struct("date", "close", "peak"), F.struct(-F.col("drawdown"), F.col("date"))
        ).alias("t"),
    )
    return agg.select(
        "ticker",
        "max_drawdown",
        F.date_add(F.lit("1970-01-01").cast("date"), -F.col("t.peak.neg_day")).alias("peak_date"),
        F.col("t.peak.close").alias("peak_close"),
        F.col("t.date").alias("trough_date"),
        F.col("t.close").alias("trough_close"),
    )


def report_labels(snapshot: DataFrame, summary: DataFrame) -> DataFrame:
    """The snapshot and period summary as text: currency, percent with or without a sign, plain numbers.

    The format doesn't depend on the locale; zero has a plus sign and a missing value has no label.
    """

    def label(column: str, pattern: str, name: str):
        value = F.col(column) + F.lit(0.0)  # makes -0.0 a plain zero
        return F.when(value.isNotNull(), F.format_string(pattern, value)).alias(name)

    return snapshot.join(summary.select("ticker", "annualised_return_pct", "avg_rsi"), "ticker").select(
        "ticker", "date",
        label("close", "$%.2f", "close_label"),
        label("daily_ret_pct", "%+.2f%%", "return_label"),
        label("vol_30d_pct", "%.2f%%", "vol_label"),
        label("rsi_14", "%.1f", "rsi_label"),
        label("annualised_return_pct", "%+.2f%%", "annualised_label"),
        label("avg_rsi", "%.1f", "avg_rsi_label"),
    )
