"""Properties that must hold on any data: bounds, alternation, independence and idempotence."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from barlake import jobs
from barlake.operators import feed, upsert
from barlake.operators.indicators import compute_metrics
from barlake.plans.market import Market
from tests.conftest import data_dir


def test_rsi_stays_between_0_and_100(spark):
    m = jobs.compute_metrics(spark, data_dir("sf0.01"))
    assert m.filter((F.col("rsi_14") < 0) | (F.col("rsi_14") > 100)).count() == 0


def test_signals_alternate_per_ticker(spark):
    s = jobs.crossover_signals(spark, data_dir("sf0.01")).filter(F.col("signal").isNotNull())
    prev = F.lag("signal").over(Window.partitionBy("ticker").orderBy("date"))
    assert s.withColumn("prev", prev).filter(F.col("prev") == F.col("signal")).count() == 0


def test_tickers_do_not_affect_each_other(spark):
    m = Market(spark, data_dir("sf0.01"))
    one = m.prices.select("ticker").distinct().orderBy("ticker").first().ticker
    alone = compute_metrics(m.prices.filter(F.col("ticker") == one))
    within = m.metrics.filter(F.col("ticker") == one)
    assert alone.exceptAll(within).count() == 0 and within.exceptAll(alone).count() == 0


def test_applying_the_winners_again_changes_nothing(spark):
    m = Market(spark, data_dir("sf0.01"))
    again = upsert.apply_deliveries(m.prices, m.candidates)
    assert again.exceptAll(m.prices).count() == 0 and m.prices.exceptAll(again).count() == 0


def test_row_order_of_the_feed_is_irrelevant(spark):
    m = Market(spark, data_dir("sf0.01"))
    shuffled = m.feed.orderBy(F.rand(11))
    candidates = upsert.with_request_order(feed.clean_bars(shuffled, dedupe=False), m.batches)
    again = upsert.apply_deliveries(m.stored, candidates)
    assert again.exceptAll(m.prices).count() == 0


def test_one_price_row_per_key(spark):
    p = jobs.final_prices(spark, data_dir("odd"))
    assert p.groupBy("ticker", "date").count().filter("count > 1").count() == 0
