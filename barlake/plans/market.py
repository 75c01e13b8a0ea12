"""The market data model as lazy DataFrames derived from one data folder.

``Market(spark, folder)`` reads the landed feed, its manifest and the stored
price table, and exposes every derived table as a property.  Nothing is
computed until a result is written or collected; each property is one
Catalyst plan, so filters and column selections of a report reach the scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import feed as feed_ops
from barlake.operators import reports, upsert
from barlake.operators.indicators import compute_metrics
from barlake.sources import tables


class Market:
    """Tables of one data folder and everything derived from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    # landed and stored inputs
    @cached_property
    def feed(self) -> DataFrame:
        return tables.read_bar_feed(self.spark, self.folder)

    @cached_property
    def batches(self) -> DataFrame:
        return tables.read_feed_batches(self.spark, self.folder)

    @cached_property
    def stored(self) -> DataFrame:
        return tables.read_stored_prices(self.spark, self.folder)

    @cached_property
    def run_log(self) -> DataFrame:
        return tables.read_run_log(self.spark, self.folder)

    @cached_property
    def watchlists(self) -> DataFrame:
        return tables.read_watchlists(self.spark, self.folder)

    @cached_property
    def wide(self) -> DataFrame:
        return tables.read_wide_download(self.spark, self.folder)

    # cleaning and upsert
    @cached_property
    def clean(self) -> DataFrame:
        return feed_ops.clean_bars(self.feed)

    @cached_property
    def quarantine(self) -> DataFrame:
        return feed_ops.quarantine_bars(self.feed)

    @cached_property
    def status(self) -> DataFrame:
        return feed_ops.ticker_status(self.feed, self.batches)

    @cached_property
    def delivered(self) -> DataFrame:
        return upsert.with_request_order(self.clean, self.batches)

    @cached_property
    def candidates(self) -> DataFrame:
        """Accepted deliveries with their request time, exact repeats not yet removed.

        Ranking per (ticker, date) picks one of identical repeats anyway, so
        the price path skips the de-duplication shuffle.
        """
        return upsert.with_request_order(feed_ops.clean_bars(self.feed, dedupe=False), self.batches)

    @cached_property
    def winners(self) -> DataFrame:
        return upsert.latest_deliveries(self.candidates)

    @cached_property
    def prices(self) -> DataFrame:
        """The final price table after every landed batch is applied."""
        return upsert.apply_deliveries(self.stored, self.candidates)

    # indicators and views
    @cached_property
    def metrics(self) -> DataFrame:
        return compute_metrics(self.prices)

    @cached_property
    def bars_with_metrics(self) -> DataFrame:
        """Bars and their indicators from one pass over the prices, without a join."""
        return compute_metrics(self.prices, keep=("open", "high", "low", "close", "volume"))

    @cached_property
    def joined(self) -> DataFrame:
        return self.bars_with_metrics.select(*reports.PRICE_WITH_METRICS)

    @cached_property
    def snapshot(self) -> DataFrame:
        return reports.snapshot_rows(reports.last_rows(self.bars_with_metrics, 1))

    @cached_property
    def leaders(self) -> DataFrame:
        """Every ticker's latest day with its return, not yet ranked."""
        return reports.leader_rows(reports.last_rows(self.bars_with_metrics, 1))

    @cached_property
    def spikes(self) -> DataFrame:
        return reports.spike_rows(self.bars_with_metrics)

    @cached_property
    def returns(self) -> DataFrame:
        """Non-NULL daily returns, ``(ticker, date, ret)``."""
        m = self.metrics
        return m.filter(m.daily_return.isNotNull()).select(
            "ticker", "date", m.daily_return.alias("ret")
        )
