"""Runnable jobs: each takes a SparkSession and a data folder and returns a DataFrame.

Every job reads the landed feed, its manifest and the stored tables of the
folder (or what Spark derives from them) and returns one lazy result; the
caller decides whether to write, show or collect it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import analytics, correlation, feed, history, reports, runs, signals, studies, upsert, watchlists
from barlake.operators import wide as wide_ops
from barlake.operators.indicators import compute_metrics as metrics_of
from barlake.plans.market import Market
from barlake.plans.pipeline import PriceStore, apply_feed, run_ingest, run_wide_ingest, seed_store
from barlake.plans.store import exists
from barlake.session import spread, work_dir

AS_OF = "2026-01-01"
LOOKBACK_DAYS = 90


# cleaning and ingest
def clean_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, cleaned bars, one per batch, ticker and day."""
    return Market(spark, folder).clean


def quarantine_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows rejected by cleaning, with the reason and copy count."""
    return Market(spark, folder).quarantine


def ticker_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch and requested ticker: delivered usable rows and status."""
    return Market(spark, folder).status


def feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers requested but never delivered a usable bar."""
    m = Market(spark, folder)
    return feed.feed_coverage(m.status, m.batches)


def final_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The price table after every landed batch is applied to the stored one."""
    return Market(spark, folder).prices


def upsert_prices(spark: SparkSession, folder: str) -> DataFrame:
    """INSERT / UPDATE / UNCHANGED for every delivered key."""
    m = Market(spark, folder)
    return upsert.classify_upserts(m.stored, m.winners)


def late_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bars restated by later deliveries, old and new values."""
    m = Market(spark, folder)
    return upsert.late_corrections(m.stored, m.winners)


def restated_bar_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: new, restated and unchanged delivered bars."""
    m = Market(spark, folder)
    return upsert.restated_bar_counts(m.stored, m.delivered, m.batches)


def batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One audit row per requested batch."""
    m = Market(spark, folder)
    return runs.batch_audit(m.clean, m.status, m.batches)


def late_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batches overtaken by the file of a later request."""
    return runs.late_batches(Market(spark, folder).batches)


# indicators
def compute_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The eight indicators over each ticker's whole final history."""
    return Market(spark, folder).metrics


def adjusted_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The eight indicators computed on the adjusted close."""
    return metrics_of(Market(spark, folder).prices, price_col="adj_close")


def lookback_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Indicators over the default 90-day look-back window only."""
    return metrics_of(reports.read_bars(Market(spark, folder).prices, AS_OF, LOOKBACK_DAYS))


def batch_window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Each batch's indicators from its own bars, later batches overwriting earlier ones."""
    m = Market(spark, folder)
    landed = m.feed.count()
    clean = feed.clean_bars(spread(m.feed, landed, "batch_id", "ticker"))
    per_batch = metrics_of(clean, partition=["batch_id", "ticker"])
    tagged = per_batch.join(m.batches.select("batch_id", "requested_at"), "batch_id")
    latest = upsert.latest_deliveries(spread(tagged, landed, *schemas.KEY))
    return latest.select("ticker", "date", "batch_id", *[c for c in per_batch.columns if c not in ("ticker", "date", "batch_id")])


def wide_to_long(spark: SparkSession, folder: str) -> DataFrame:
    """The wide multi-ticker download as one cleaned bar per ticker and day."""
    return wide_ops.wide_to_long(Market(spark, folder).wide)


def wide_download_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Indicators computed from the wide download window alone."""
    return metrics_of(wide_ops.wide_to_long(Market(spark, folder).wide))


def union_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned bars of both vendor layouts, every row kept."""
    m = Market(spark, folder)
    return wide_ops.union_feeds(m.clean, wide_ops.wide_to_long(m.wide))


def read_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Final bars in the 90-day look-back window ending at the as-of day."""
    return reports.read_bars(Market(spark, folder).prices, AS_OF, LOOKBACK_DAYS)


# views and reports
def row_count(spark: SparkSession, folder: str) -> DataFrame:
    return reports.row_count(Market(spark, folder).prices)


def last_dates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.last_dates(Market(spark, folder).prices)


def latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_prices(Market(spark, folder).prices)


def price_with_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return Market(spark, folder).joined


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return Market(spark, folder).snapshot


def rsi_zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rsi_zone_counts(Market(spark, folder).snapshot)


def volume_spikes(spark: SparkSession, folder: str) -> DataFrame:
    return Market(spark, folder).spikes


def spike_counts(spark: SparkSession, folder: str) -> DataFrame:
    m = Market(spark, folder)
    return reports.spike_counts(m.prices, m.spikes)


def recent_spikes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.recent_spikes(Market(spark, folder).spikes)


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    return reports.moving_averages(Market(spark, folder).joined)


def rebase(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rebase(Market(spark, folder).prices)


def candles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.candles(Market(spark, folder).prices)


def stale_tickers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stale_tickers(reports.last_dates(Market(spark, folder).prices))


def annualised_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return reports.annualised_volatility(Market(spark, folder).metrics)


def period_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.period_summary(Market(spark, folder).joined)


def best_worst_performers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.best_worst_performers(reports.period_summary(Market(spark, folder).joined))


def gainers_losers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.leaderboard(Market(spark, folder).leaders)


def top_movers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_movers(gainers_losers(spark, folder))


def rsi_grid(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rsi_grid(Market(spark, folder).metrics)


def daily_breadth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_breadth(Market(spark, folder).joined)


def exchange_breadth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.exchange_breadth(Market(spark, folder).joined)


def history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return reports.history_gaps(Market(spark, folder).prices)


def monthly_returns(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_returns(Market(spark, folder).prices)


def drawdown_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.drawdown_series(Market(spark, folder).prices)


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    return reports.max_drawdown(Market(spark, folder).prices)


# signals
def _signals(m: Market) -> DataFrame:
    return signals.crossover_signals(m.joined)


def crossover_signals(spark: SparkSession, folder: str) -> DataFrame:
    return _signals(Market(spark, folder)).drop("crossed")


def crossing_flags(spark: SparkSession, folder: str) -> DataFrame:
    return signals.crossing_flags(_signals(Market(spark, folder)))


def signal_counts(spark: SparkSession, folder: str) -> DataFrame:
    m = Market(spark, folder)
    return signals.signal_counts(m.prices, _signals(m))


def active_signals(spark: SparkSession, folder: str) -> DataFrame:
    return signals.active_signals(_signals(Market(spark, folder)))


def trade_log(spark: SparkSession, folder: str) -> DataFrame:
    return signals.trade_log(_signals(Market(spark, folder)))


def crossover_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return signals.crossover_backtest(_signals(Market(spark, folder)))


# correlation and risk
def return_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return correlation.return_correlation(Market(spark, folder).returns)


def top_correlated_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return correlation.top_correlated_pairs(return_correlation(spark, folder))


def diversifiers(spark: SparkSession, folder: str) -> DataFrame:
    return correlation.diversifiers(return_correlation(spark, folder))


def correlation_clusters(spark: SparkSession, folder: str) -> DataFrame:
    m = Market(spark, folder)
    return analytics.correlation_clusters(m.returns, correlation.return_correlation(m.returns))


def excess_returns(spark: SparkSession, folder: str) -> DataFrame:
    return correlation.excess_returns(Market(spark, folder).returns)


def benchmark_beta(spark: SparkSession, folder: str) -> DataFrame:
    return correlation.benchmark_beta(excess_returns(spark, folder))


def rolling_benchmark_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return correlation.rolling_benchmark_correlation(excess_returns(spark, folder))


def return_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.return_quantiles_approx(Market(spark, folder).returns)


def _wide_returns(m: Market) -> tuple[DataFrame, dict[str, str]]:
    metrics = metrics_of(wide_ops.wide_to_long(m.wide))
    rets = metrics.filter(F.col("daily_return").isNotNull()).select(
        "ticker", "date", F.col("daily_return").alias("ret")
    )
    return rets, wide_ops.wide_columns(m.wide)


def returns_wide(spark: SparkSession, folder: str) -> DataFrame:
    rets, cols = _wide_returns(Market(spark, folder))
    return correlation.returns_wide(rets, cols)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    rets, cols = _wide_returns(Market(spark, folder))
    pairs = correlation.return_correlation(rets)
    return correlation.correlation_matrix(pairs, rets, cols)


# watchlists
def watchlist_members(spark: SparkSession, folder: str) -> DataFrame:
    return watchlists.watchlist_members(Market(spark, folder).watchlists)


def universe_bars(spark: SparkSession, folder: str) -> DataFrame:
    m = Market(spark, folder)
    return watchlists.universe_bars(m.prices, watchlists.watchlist_members(m.watchlists))


def watchlist_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    m = Market(spark, folder)
    return watchlists.watchlist_snapshot(watchlists.watchlist_members(m.watchlists), m.snapshot)


def watchlist_gainers(spark: SparkSession, folder: str) -> DataFrame:
    m = Market(spark, folder)
    return watchlists.watchlist_gainers(watchlists.watchlist_members(m.watchlists), m.leaders)


def watchlist_correlation(spark: SparkSession, folder: str) -> DataFrame:
    m = Market(spark, folder)
    return watchlists.watchlist_correlation(watchlists.watchlist_members(m.watchlists), m.returns)


def watchlist_performance(spark: SparkSession, folder: str) -> DataFrame:
    m = Market(spark, folder)
    return watchlists.watchlist_performance(watchlists.watchlist_members(m.watchlists), m.returns)


# audit log
def recent_runs(spark: SparkSession, folder: str) -> DataFrame:
    return runs.recent_runs(Market(spark, folder).run_log)


def run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_outcomes(Market(spark, folder).run_log)


def run_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_summaries(Market(spark, folder).run_log)


# jobs that write tables
def ingest_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch ingest into a fresh store and return the resulting price table."""
    price_store = run_ingest(spark, folder, work_dir(spark, "ingest"))
    return price_store.read_prices(spark)


def refresh_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Indicators recomputed where the feed changed prices, merged into the metrics table.

    The stored prices seed a fresh store; applying the feed refreshes the
    metrics of each changed ticker from its earliest changed date onward
    (earlier bars serve as context).  Returns those refreshed rows, read back
    from the metrics table.
    """
    m = Market(spark, folder)
    price_store = PriceStore(work_dir(spark, "refresh"))
    seed_store(spark, price_store, m.stored)
    apply_feed(spark, price_store, m.feed, m.batches)
    return price_store.read_refreshed(spark).select(*schemas.METRICS.fieldNames())


# history and studies
def bar_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each bar and when it was current."""
    m = Market(spark, folder)
    return history.bar_versions(m.stored, m.delivered)


def snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    """The latest snapshot as it stood at the end of every run day."""
    m = Market(spark, folder)
    return history.snapshot_history(m.stored, m.clean, m.batches)


def missing_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Trading days that tickers lack, as ranges to request again."""
    return history.missing_bars(Market(spark, folder).prices)


def stored_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The indicators of each bar and when a run last computed them."""
    return history.stamped_metrics(Market(spark, folder).prices)


def report_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The latest snapshot and the period summary as printed text."""
    m = Market(spark, folder)
    return reports.report_labels(m.snapshot, reports.period_summary(m.joined))


def crossover_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """The crossover strategy with 13 pairs of average lengths."""
    return studies.crossover_sweep(Market(spark, folder).prices)


def event_study(spark: SparkSession, folder: str) -> DataFrame:
    """What prices did after signals and volume spikes."""
    m = Market(spark, folder)
    return studies.event_study(m.prices, _signals(m), m.spikes)


def volatility_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's volatility over its next 30 bars, from 2025 on."""
    return studies.volatility_forecast(Market(spark, folder).metrics, "2025-01-01", work_dir(spark, "volatility-model"))


# whole runs
def first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build all tables from the landed feed alone, and return each bar with its indicators."""
    price_store = PriceStore(work_dir(spark, "first-load"))
    seed_store(spark, price_store, spark.createDataFrame([], schemas.PRICES), measure=False)
    m = Market(spark, folder)
    apply_feed(spark, price_store, m.feed, m.batches)
    return price_store.read_prices(spark).join(price_store.read_metrics(spark), schemas.KEY)


def interrupted_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Rehearse a failure: stop an ingest run once its prices are written, run it again, and compare the two."""
    root = work_dir(spark, "interrupted-ingest")

    def stop(step: str, rows: int | None = None) -> None:
        if step == "prices":
            raise RuntimeError("stopped before the metrics were written")

    counts = []
    for on_step in (stop, lambda step, rows=None: None):
        try:
            run_ingest(spark, folder, root, on_step)
        except RuntimeError:
            if on_step is not stop:
                raise
        price_store = PriceStore(root)
        measured = price_store.read_metrics(spark).count() if exists(spark, price_store.metrics) else 0
        counts.append((len(counts) + 1, price_store.read_prices(spark).count(), measured))
    found = spark.createDataFrame(counts, "attempt int, n_prices long, n_metrics long")
    attempt = F.row_number().over(Window.orderBy("run_at")).alias("attempt")  # two rows
    runs_made = spark.read.parquet(price_store.runs).select(attempt, "status", "rows_fetched", "rows_inserted", "error_msg")
    return runs_made.join(found, "attempt")


def wide_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the wide download into the stored prices as one daily run, and return the price table."""
    m = Market(spark, folder)
    return run_wide_ingest(spark, m.wide, m.stored, work_dir(spark, "wide-ingest"), "2026-01-01 12:30:00").read_prices(spark)


def weekly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Daily bars rolled up into one bar per ticker and week."""
    return history.weekly_bars(Market(spark, folder).prices)


def suspect_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Bars whose values cannot be right, with the rule that each breaks."""
    return history.suspect_bars(Market(spark, folder).prices)
