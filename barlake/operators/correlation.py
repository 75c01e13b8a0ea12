"""Return correlations: all pairs, against a benchmark, rolling, and matrix layouts.

All-pairs correlation over pairwise-shared dates
------------------------------------------------
Every pair of tickers is correlated over the dates *that pair* shares, so
calendars may differ (two exchanges, late listings).  Joining the returns to
themselves on ``date`` would emit every pair of rows of a date - quadratic in
the universe per date, in rows.  Instead each ticker's returns become one row,
and the universe is cut into blocks of about ``BLOCK_TICKERS`` tickers.  A pair
of blocks is one group (``applyInArrow``), which multiplies dense date x ticker
matrices in numpy and emits each of its pairs once, with its correlation.

A group holds two blocks of returns however large the universe is, and emits
its pairs in strips.  Each ticker is sent to one group per block; pairs are
never shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.session import work_dir

try:
    from pyspark import cloudpickle

    # Ship the grouped-map function with its code, so Python workers need not
    # have this package on their path.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass

BENCHMARK = "^TMX"

# Relative size below which a variance counts as zero (a constant series),
# so rounding noise in the moment sums never yields a spurious correlation.
ZERO_VARIANCE = 1e-12

# Tickers of one block, and how many of them are multiplied with another block at once.
BLOCK_TICKERS = 1000
STRIP_TICKERS = 128

_PAIRS_SCHEMA = "grp long, ticker_a string, ticker_b string, n_dates long, corr double"


def _pearson(n: np.ndarray, sx, sy, sxx, syy, sxy) -> np.ndarray:
    """Sample Pearson r from moment sums; NaN for n < 2 or a zero variance."""
    vx, vy = n * sxx - sx * sx, n * syy - sy * sy
    defined = (n >= 2) & (vx > ZERO_VARIANCE * n * sxx) & (vy > ZERO_VARIANCE * n * syy)
    r = (n * sxy - sx * sy) / np.sqrt(np.where(defined, vx * vy, 1.0))
    # clamp the last-bit overshoot of a perfect correlation
    return np.where(defined, np.clip(r, -1.0, 1.0), np.nan)


def _dense(series: pa.Table, rows: np.ndarray, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The returns of some tickers by day, 0 where there is none, and a matrix with 1 where there is one."""
    x, there = np.zeros((len(rows), len(days))), np.zeros((len(rows), len(days)))
    for k, row in enumerate(rows.tolist()):  # ticker by ticker, so that nothing but the matrices has the group's size
        at = np.searchsorted(days, series["dates"][row].values.cast(pa.int32()).to_numpy())
        ret = series["rets"][row].values.to_numpy()
        filled = ~np.isnan(ret)
        x[k, at], there[k, at] = np.where(filled, ret, 0.0), filled
    return x, there


def _correlate_blocks(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The correlations of all pairs between two blocks of tickers, or within one."""
    grp, lo, hi = (k.as_py() for k in key)
    series = pa.Table.from_batches(batches)
    tickers = series["ticker"].combine_chunks()
    order = pc.sort_indices(tickers).to_numpy()
    blk = series["blk"].to_numpy()[order]
    place = np.argsort(order)  # of each row, by ticker
    days = np.unique(pc.unique(pc.list_flatten(series["dates"])).cast(pa.int32()).to_numpy())
    a, b = order[blk == lo], order[blk == hi]
    x, there = _dense(series, a, days)
    xb, mb = (m.T for m in ((x, there) if lo == hi else _dense(series, b, days)))
    del series
    xxb = xb * xb
    for first in range(0, len(a), STRIP_TICKERS):
        strip = a[first : first + STRIP_TICKERS]
        xa, ma = x[first : first + STRIP_TICKERS], there[first : first + STRIP_TICKERS]
        n = ma @ mb
        r = _pearson(n, xa @ mb, ma @ xb, (xa * xa) @ mb, ma @ xxb, xa @ xb)
        later = place[strip][:, None] < place[b]
        i, j = np.nonzero((n > 0) & (later if lo == hi else True))
        corr, forward = r[i, j], later[i, j]
        columns = [
            pa.array(np.full(len(i), grp, np.int64)),
            tickers.take(pa.array(np.where(forward, strip[i], b[j]))),
            tickers.take(pa.array(np.where(forward, b[j], strip[i]))),
            pa.array(n[i, j].astype("int64")),
            pa.array(corr, mask=np.isnan(corr)),
        ]
        yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _PAIRS_SCHEMA.split(", ")])


def return_correlation(returns: DataFrame, n_blocks: int | None = None, within: str | None = None) -> DataFrame:
    """Pearson r of daily returns for every pair of tickers over their shared dates.

    ``returns`` has ``ticker, date, ret`` with non-NULL ``ret``.  One row per
    unordered pair ``ticker_a < ticker_b`` sharing at least one date.  ``n_blocks``
    sets how finely the work is cut; by default it follows from the number of tickers.
    ``within`` names a whole-number column of groups: only tickers of one group
    are paired, and the result has that column too.
    """
    spark = returns.sparkSession
    group = F.lit(0) if within is None else F.col(within)
    series = returns.groupBy(group.cast("long").alias("grp"), "ticker").agg(F.collect_list(F.struct("date", "ret")).alias("bars"))
    series = series.select("grp", "ticker", F.col("bars.date").alias("dates"), F.col("bars.ret").alias("rets"))
    if n_blocks is None:
        path = work_dir(spark, "return-series")
        series.write.parquet(path)
        series = spark.read.parquet(path)
        largest = series.groupBy("grp").count().agg(F.max("count")).first()[0] or 0
        n_blocks = largest // BLOCK_TICKERS + 1
    blk = F.pmod(F.xxhash64("ticker"), F.lit(n_blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("other")
    fanned = series.select("*", blk.alias("blk"), other).select(
        "grp", "ticker", "dates", "rets", "blk", F.least("blk", "other").alias("lo"), F.greatest("blk", "other").alias("hi")
    )
    pairs = fanned.groupBy("grp", "lo", "hi").applyInArrow(_correlate_blocks, _PAIRS_SCHEMA)
    groups = [] if within is None else [F.col("grp").alias(within)]
    return pairs.select(*groups, "ticker_a", "ticker_b", "n_dates", "corr")


def _safe_corr(x: Column, y: Column, over=None) -> Column:
    """Sample Pearson r that is NULL (never an error) for a zero variance."""
    cov, sx, sy = F.covar_samp(x, y), F.stddev_samp(x), F.stddev_samp(y)
    if over is not None:
        cov, sx, sy = cov.over(over), sx.over(over), sy.over(over)
    return F.when((sx != 0) & (sy != 0), cov / (sx * sy))


def excess_returns(returns: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Each ticker's daily return minus the benchmark's on the same date.

    The benchmark side is one series (one row per trading day), so it stays
    small however large the universe grows.
    """
    bench = returns.filter(F.col("ticker") == benchmark).select(
        "date", F.col("ret").alias("benchmark_return")
    )
    rows = returns.filter(F.col("ticker") != benchmark).join(bench, "date")
    return rows.select(
        "ticker",
        "date",
        F.col("ret").alias("daily_return"),
        "benchmark_return",
        (F.col("ret") - F.col("benchmark_return")).alias("excess_return"),
    )


def benchmark_beta(excess: DataFrame) -> DataFrame:
    """Beta and correlation of each ticker to the benchmark over shared dates."""
    x, y = F.col("daily_return"), F.col("benchmark_return")
    agg = excess.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_dates"),
        F.covar_samp(x, y).alias("_cov"),
        F.var_samp(y).alias("_vy"),
        F.stddev_samp(x).alias("_sx"),
        F.stddev_samp(y).alias("_sy"),
    )
    ok = F.col("n_dates") >= 2
    return agg.select(
        "ticker",
        "n_dates",
        F.when(ok & (F.col("_vy") != 0), F.col("_cov") / F.col("_vy")).alias("beta"),
        F.when(ok & (F.col("_sx") != 0) & (F.col("_sy") != 0), F.col("_cov") / (F.col("_sx") * F.col("_sy"))).alias("corr"),
    )


def rolling_benchmark_correlation(excess: DataFrame, n: int = 30) -> DataFrame:
    """Correlation with the benchmark over each ticker's last ``n`` shared dates."""
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(-(n - 1), 0)
    x, y = F.col("daily_return"), F.col("benchmark_return")
    corr = F.when(F.count(F.lit(1)).over(w) == n, _safe_corr(x, y, w))
    return excess.select("ticker", "date", corr.alias("corr_30"))


def top_correlated_pairs(pairs: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` pairs with the greatest correlation, ties to the smallest pair."""
    ranked = pairs.filter(F.col("corr").isNotNull()).orderBy(
        F.desc("corr"), "ticker_a", "ticker_b"
    ).limit(k)
    w = Window.orderBy(F.desc("corr"), "ticker_a", "ticker_b")
    return ranked.select("ticker_a", "ticker_b", "corr", F.row_number().over(w).alias("rank"))


def mirrored(pairs: DataFrame) -> DataFrame:
    """Each pair row once for each of its tickers: ``ticker, peer, n_dates, corr``."""
    a = F.struct(F.col("ticker_a").alias("ticker"), F.col("ticker_b").alias("peer"))
    b = F.struct(F.col("ticker_b").alias("ticker"), F.col("ticker_a").alias("peer"))
    both = pairs.select(F.explode(F.array(a, b)).alias("t"), "n_dates", "corr")  # finds the pairs once, unlike a union
    return both.select("t.*", "n_dates", "corr")


def diversifiers(pairs: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Rank tickers by the share of peers they correlate with below ``threshold``."""
    both = mirrored(pairs.filter(F.col("corr").isNotNull()))
    agg = both.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_peers"),
        F.avg((F.col("corr") < threshold).cast("double")).alias("share_below"),
        F.avg("corr").alias("mean_corr"),
    )
    w = Window.orderBy(F.desc("share_below"), F.asc("mean_corr"), F.asc("ticker"))
    return agg.select("*", F.row_number().over(w).alias("rank"))


def correlation_matrix(pairs: DataFrame, returns: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Square lower-triangle matrix for a fixed, small set of tickers.

    ``columns`` maps each ticker to its output column; rows and columns are
    ordered by ticker.  The diagonal is a ticker's correlation with itself: 1
    unless it has under two returns or a zero variance.
    """
    order = sorted(columns)
    pos = {t: i + 1 for i, t in enumerate(order)}
    pos_map = F.create_map(*[x for t in order for x in (F.lit(t), F.lit(pos[t]))])
    diag = returns.filter(F.col("ticker").isin(order)).groupBy("ticker").agg(
        F.when(
            (F.count(F.lit(1)) >= 2) & (F.stddev_samp("ret") != 0), F.lit(1.0)
        ).alias("corr")
    ).select(F.col("ticker").alias("row_t"), F.col("ticker").alias("col_t"), "corr")
    cells = mirrored(pairs.filter(F.col("ticker_a").isin(order) & F.col("ticker_b").isin(order)))
    cells = cells.select(F.col("ticker").alias("row_t"), F.col("peer").alias("col_t"), "corr")
    lower = cells.unionByName(diag).filter(pos_map[F.col("col_t")] <= pos_map[F.col("row_t")])
    wide = lower.groupBy("row_t").pivot("col_t", order).agg(F.first("corr"))
    rows = returns.sparkSession.createDataFrame([(t, pos[t]) for t in order], "ticker string, row_no int")
    out = rows.join(wide, rows.ticker == wide.row_t, "left")
    return out.select("ticker", "row_no", *[F.col(f"`{t}`").alias(columns[t]) for t in order])


def returns_wide(returns: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Date x ticker matrix of returns for a fixed, small set of tickers."""
    tickers = list(columns)
    wide = returns.filter(F.col("ticker").isin(tickers)).groupBy("date").pivot("ticker", tickers).agg(
        F.first("ret")
    )
    return wide.select("date", *[F.col(f"`{t}`").alias(columns[t]) for t in tickers])
