"""Strategy settings, event returns and volatility forecasts on small made-up series and on sample data."""

from __future__ import annotations

import math
from statistics import mean, stdev

import pytest
from pyspark.sql import functions as F

from barlake import jobs
from barlake.operators import studies
from barlake.operators.indicators import compute_metrics, series_window, with_trailing_means
from barlake.operators.signals import crossover_signals
from barlake.session import work_dir
from tests.conftest import data_dir
from tests.test_definitions import bars, day


def test_the_usual_lengths_give_the_usual_backtest(spark):
    folder = data_dir("sf0.001")
    swept = jobs.crossover_sweep(spark, folder).persist()
    usual = {r.ticker: (r.n_trades, r.total_return, r.win_rate) for r in jobs.crossover_backtest(spark, folder).collect()}
    found = {r.ticker: (r.n_trades, r.total_return, r.win_rate) for r in swept.filter("fast = 10 and slow = 50").collect()}
    assert found.keys() == usual.keys() and all(found[t] == pytest.approx(usual[t]) for t in usual)
    for rows in swept.groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct("rank", "total_return", "fast", "slow"))).alias("r")).collect():
        assert [r["rank"] for r in rows.r] == list(range(1, len(rows.r) + 1))
        assert rows.r == sorted(rows.r, key=lambda r: (-round(r.total_return, 8), r.fast, r.slow))


def test_sweep_by_hand(spark):
    """Means of 1 and 2 bars: a buy on the first rise after a fall, a sale on the next fall."""
    found = studies.crossover_sweep(bars(spark, [4, 3, 2, 4, 5, 4, 8]), (1, 2), (2, 3)).collect()
    by = {(r.fast, r.slow): r for r in found}
    assert by[1, 2].n_trades == 2 and by[1, 2].total_return == pytest.approx(4 / 4 * 8 / 8 - 1) and set(by) == {(1, 2), (1, 3), (2, 3)}


def test_long_averages_from_short_sums(spark):
    closes = [float(i * i % 17) for i in range(40)]
    rows = bars(spark, closes).withColumn("close", F.when(F.col("date") != day(12), F.col("close")))
    found = with_trailing_means(rows.select("ticker", "date", "close"), "close", (1, 3, 7, 16), series_window()).orderBy("date").collect()
    closes[12] = None
    for i, r in enumerate(found):
        for n in (1, 3, 7, 16):
            last = closes[max(0, i + 1 - n) : i + 1]
            assert r[f"mean_{n}"] == (pytest.approx(mean(last)) if len(last) == n and None not in last else None)


def test_a_sweep_hands_on_few_bars_and_reads_each_series_once(spark, monkeypatch):
    handed = []
    monkeypatch.setattr(studies, "crossover_signals", lambda rows, *a, **k: handed.append(rows) or crossover_signals(rows, *a, **k))
    found = studies.crossover_sweep(bars(spark, [10 + (i // 40) % 2 * 5 for i in range(200)]), (1,), (2,))
    assert [r.n_trades for r in found.collect()] == [2] and handed[0].count() < 15
    assert "currentrow$(), unboundedfollowing$()" not in found._jdf.queryExecution().executedPlan().toString()


def test_event_returns(spark):
    prices = bars(spark, [10, 11, 12, 9]).unionByName(bars(spark, [100, 110, 110, 99], "^TMX")).unionByName(bars(spark, [5, 4, 3, 6], "BBB"))
    events = [("AAA", day(0), "BUY"), ("BBB", day(1), "BUY"), ("AAA", day(1), None), ("^TMX", day(0), "SELL"), ("BBB", day(2), "SELL")]
    signals = spark.createDataFrame(events, "ticker string, date date, signal string")
    spikes = spark.createDataFrame([("AAA", day(3), True), ("AAA", day(0), False)], "ticker string, date date, is_spike boolean")
    found = {(r.event, r.horizon): r for r in studies.event_study(prices, signals, spikes, horizons=(1, 2)).collect()}
    gained, excess = [0.1, -0.25], [0.0, -0.25]
    buy = found["BUY", 1]
    assert (buy.n_events, buy.hit_rate) == (2, 0.0) and buy.mean_return == pytest.approx(mean(gained))
    assert buy.t_stat == pytest.approx(mean(excess) / (stdev(excess) / math.sqrt(2)))
    assert tuple(found["SELL", 1])[2:] == (1, 1.0, pytest.approx(1.1), 1.0, None)
    assert tuple(found["SPIKE", 2])[2:] == (0, None, None, None, None) and len(found) == 6


def test_forecasts_beat_the_mean_and_know_nothing_of_later_days(spark):
    metrics = jobs.compute_metrics(spark, data_dir("sf0.01")).persist()
    path = work_dir(spark, "model")
    scored = studies.volatility_forecast(metrics, "2025-01-01", path).persist()
    known = studies.volatility_inputs(metrics)
    usual = known.filter("known_on < '2025-01-01'").agg(F.avg("future_vol")).first()[0]
    errors = scored.filter("future_vol is not null").agg(F.avg(F.pow(F.col("predicted_vol") - F.col("future_vol"), 2)), F.avg(F.pow(F.col("future_vol") - usual, 2))).first()
    assert errors[0] < errors[1]
    assert scored.filter("predicted_vol is null or predicted_vol < 0").isEmpty()
    assert scored.count() == metrics.filter("date >= '2025-01-01' and volatility_30d is not null").count()
    early = studies.volatility_inputs(metrics.filter("date <= '2025-03-31'")).filter("date >= '2025-01-01'")
    again = studies.forecast(early, path).select("ticker", "date", F.round("predicted_vol", 12))
    assert again.exceptAll(scored.select("ticker", "date", F.round("predicted_vol", 12))).isEmpty()


def test_future_volatility_is_that_of_thirty_bars_later(spark):
    metrics = compute_metrics(bars(spark, [100 + i % 5 for i in range(70)]))
    known = {r.date: r for r in studies.volatility_inputs(metrics).collect()}
    assert len(known) == 40 and known[day(30)].future_vol == known[day(60)].volatility_30d and known[day(40)].future_vol is None
