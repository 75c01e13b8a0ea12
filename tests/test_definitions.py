"""Hand-computed cases for the definitions of indicators, signals and reports.

All inputs are small series made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barlake.operators import correlation, feed, reports, signals, wide
from barlake.operators.indicators import compute_metrics
from barlake.schemas import BAR_FEED, PRICES

DAY0 = dt.date(2024, 1, 1)


def day(i):
    """The ``i``-th consecutive day from DAY0."""
    return DAY0 + dt.timedelta(days=i)


def bars(spark, closes, ticker="AAA", volumes=None, opens=None):
    """A price table with one row per close on consecutive days."""
    rows = []
    for i, c in enumerate(closes):
        c = float(c)
        v = volumes[i] if volumes else 1000
        o = float(opens[i]) if opens else c
        rows.append((ticker, DAY0 + dt.timedelta(days=i), o, c, c, c, c, v, dt.datetime(2024, 6, 1)))
    return spark.createDataFrame(rows, PRICES)


def metric_rows(df):
    return {r.date: r for r in compute_metrics(df).collect()}


def test_warm_up_rows_are_null_until_the_window_is_full(spark):
    closes = [100 + (i % 7) - (i % 3) for i in range(60)]
    m = sorted(compute_metrics(bars(spark, closes)).collect(), key=lambda r: r.date)
    assert m[0].daily_return is None
    assert m[1].daily_return is not None
    assert all(r.sma_10 is None for r in m[:9]) and m[9].sma_10 == pytest.approx(sum(closes[:10]) / 10)
    assert all(r.sma_50 is None for r in m[:49]) and m[49].sma_50 is not None
    assert all(r.sma_200 is None for r in m)
    assert all(r.volatility_7d is None for r in m[:7]) and m[7].volatility_7d is not None
    assert all(r.volatility_30d is None for r in m[:30]) and m[30].volatility_30d is not None
    assert all(r.rsi_14 is None for r in m[:14])
    assert m[9].volume_avg_10 == 1000.0


def test_rsi_is_null_without_losses_and_zero_with_only_losses(spark):
    up = sorted(compute_metrics(bars(spark, list(range(100, 120)))).collect(), key=lambda r: r.date)
    assert all(r.rsi_14 is None for r in up)
    down = sorted(compute_metrics(bars(spark, list(range(120, 100, -1)))).collect(), key=lambda r: r.date)
    assert down[14].rsi_14 == 0.0


def test_rsi_matches_the_simple_mean_formula(spark):
    closes = [44, 44.3, 44.1, 44.6, 44.9, 44.5, 44.7, 45.1, 45.4, 45.2, 45.9, 46.3, 46.1, 46.5, 46.2, 46.8]
    m = sorted(compute_metrics(bars(spark, closes)).collect(), key=lambda r: r.date)
    diffs = [b - a for a, b in zip(closes, closes[1:])]
    last = diffs[-14:]
    gain = sum(d for d in last if d > 0) / 14
    loss = sum(-d for d in last if d < 0) / 14
    assert m[-1].rsi_14 == pytest.approx(100 - 100 / (1 + gain / loss))


def test_zero_close_makes_the_next_return_null(spark):
    m = sorted(compute_metrics(bars(spark, [10.0, 0.0, 5.0])).collect(), key=lambda r: r.date)
    assert m[1].daily_return == -1.0
    assert m[2].daily_return is None


def test_volume_spike_threshold_includes_the_day_itself(spark):
    for last, spike in ((225, False), (226, True)):
        p = bars(spark, [10.0] * 10, volumes=[100] * 9 + [last])
        rows = reports.volume_spikes(p, compute_metrics(p)).collect()
        assert len(rows) == 1 and rows[0].is_spike is spike


def test_crossing_flags_count_both_directions(spark):
    closes = [100.0] * 50 + [110.0] * 10 + [90.0] * 20
    p = bars(spark, closes)
    joined = reports.price_with_metrics(p, compute_metrics(p))
    rows = signals.crossover_signals(joined).collect()
    crossed = [r.crossed for r in rows if r.crossed is not None]
    assert crossed.count(True) == 2 and crossed.count(False) == 28
    assert sorted(r.signal for r in rows if r.signal) == ["BUY", "SELL"]


def test_period_summary_example(spark):
    p = bars(spark, [100.0, 110.0, 121.0])
    r = reports.period_summary(reports.price_with_metrics(p, compute_metrics(p))).collect()[0]
    assert (r.annualised_return_pct, r.avg_rsi, r.period_low, r.period_high, r.trading_days) == (
        2520.0, None, 100.0, 121.0, 3,
    )


def test_rebase_example(spark):
    rows = sorted(reports.rebase(bars(spark, [50.0, 55.0, 45.0])).collect(), key=lambda r: r.date)
    assert [r.rebased for r in rows] == pytest.approx([100.0, 110.0, 90.0])


def test_max_drawdown_takes_the_peak_before_the_trough(spark):
    r = reports.max_drawdown(bars(spark, [10.0, 12.0, 9.0, 12.0, 6.0, 8.0])).collect()[0]
    assert r.max_drawdown == pytest.approx(0.5)
    assert (r.peak_date, r.peak_close, r.trough_date, r.trough_close) == (
        DAY0 + dt.timedelta(days=1), 12.0, DAY0 + dt.timedelta(days=4), 6.0,
    )


def test_monthly_returns_compare_with_the_last_earlier_bar(spark):
    rows = [("AAA", dt.date(2024, 1, 5), 10.0), ("AAA", dt.date(2024, 1, 31), 11.0),
            ("AAA", dt.date(2024, 3, 4), 22.0)]
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    out = sorted(reports.monthly_returns(df).collect(), key=lambda r: r.month)
    assert [(r.n_bars, r.last_close) for r in out] == [(2, 11.0), (1, 22.0)]
    assert out[0].month_return is None and out[1].month_return == pytest.approx(1.0)


def test_correlation_example_and_flat_series(spark):
    rows = []
    for i, (a, b, c) in enumerate([(0.01, 0.02, 0.5), (0.02, 0.04, 0.5), (0.03, 0.06, 0.5)]):
        d = DAY0 + dt.timedelta(days=i)
        rows += [("A", d, a), ("B", d, b), ("C", d, c)]
    rets = spark.createDataFrame(rows, "ticker string, date date, ret double")
    out = {(r.ticker_a, r.ticker_b): r for r in correlation.return_correlation(rets).collect()}
    assert out[("A", "B")].corr == pytest.approx(1.0) and out[("A", "B")].n_dates == 3
    assert out[("A", "C")].corr is None and out[("B", "C")].corr is None


def test_correlation_of_two_blocks_takes_little_more_memory_than_their_returns():
    tickers, days = 600, 1000
    starts = pa.array(np.arange(tickers + 1) * days, pa.int32())
    dates = pa.array(np.tile(np.arange(days), tickers), pa.int32()).cast(pa.date32())
    rets = pa.array(np.random.default_rng(1).normal(size=tickers * days))
    series = pa.record_batch({
        "ticker": [f"T{k}" for k in range(tickers)],
        "dates": pa.ListArray.from_arrays(starts, dates),
        "rets": pa.ListArray.from_arrays(starts, rets),
        "blk": pa.array(np.arange(tickers) % 2, pa.int32()),
    })
    tracemalloc.start()
    try:
        pairs = sum(b.num_rows for b in correlation._correlate_blocks((pa.scalar(0), pa.scalar(0), pa.scalar(1)), iter([series])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert pairs == (tickers // 2) ** 2
    assert peak < 5 * rets.nbytes


def test_correlation_cuts_a_large_universe_into_blocks_and_finishes_pairs_there(spark, monkeypatch):
    monkeypatch.setattr(correlation, "BLOCK_TICKERS", 4)
    monkeypatch.setattr(correlation, "STRIP_TICKERS", 2)
    rows = [(f"T{t:02d}", DAY0 + dt.timedelta(days=97 * d), math.sin(t * d + t)) for t in range(15) for d in range(t % 3, 12)]
    rets = spark.createDataFrame(rows, "ticker string, date date, ret double")
    pairs = correlation.return_correlation(rets)
    assert "HashAggregate" not in pairs._jdf.queryExecution().executedPlan().toString()  # pairs are not shuffled again
    got = {(r.ticker_a, r.ticker_b): (r.n_dates, r.corr) for r in pairs.collect()}
    whole = {(r.ticker_a, r.ticker_b): (r.n_dates, r.corr) for r in correlation.return_correlation(rets, n_blocks=1).collect()}
    assert len(got) == 15 * 14 // 2 and got.keys() == whole.keys()
    assert all(got[k] == (n, pytest.approx(r)) for k, (n, r) in whole.items())


def test_each_pair_counts_for_both_tickers_and_is_found_once(spark):
    pairs = spark.createDataFrame([("A", "B", 9, 0.05), ("A", "C", 9, 0.5)], "ticker_a string, ticker_b string, n_dates long, corr double")
    both = correlation.mirrored(pairs.mapInArrow(lambda batches: batches, pairs.schema))
    assert both._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert sorted((r.ticker, r.peer) for r in both.collect()) == [("A", "B"), ("A", "C"), ("B", "A"), ("C", "A")]


def test_correlation_matches_brute_force_over_uneven_calendars(spark):
    import random

    rng = random.Random(7)
    rows = []
    for t in range(12):
        for d in range(200):
            if rng.random() < 0.8:
                rows.append((f"T{t:02d}", DAY0 + dt.timedelta(days=d), rng.gauss(0, 0.02)))
    rets = spark.createDataFrame(rows, "ticker string, date date, ret double")
    got = {(r.ticker_a, r.ticker_b): r for r in correlation.return_correlation(rets, n_blocks=3).collect()}
    series = {}
    for t, d, r in rows:
        series.setdefault(t, {})[d] = r
    names = sorted(series)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            shared = sorted(set(series[a]) & set(series[b]))
            x = [series[a][d] for d in shared]
            y = [series[b][d] for d in shared]
            mx, my = sum(x) / len(x), sum(y) / len(y)
            cov = sum((p - mx) * (q - my) for p, q in zip(x, y))
            sx = math.sqrt(sum((p - mx) ** 2 for p in x))
            sy = math.sqrt(sum((q - my) ** 2 for q in y))
            assert got[(a, b)].n_dates == len(shared)
            assert got[(a, b)].corr == pytest.approx(cov / (sx * sy), rel=1e-9, abs=1e-12)


def test_beta_of_a_doubled_benchmark(spark):
    rows = []
    for i, r in enumerate([0.01, -0.02, 0.015, 0.003]):
        d = DAY0 + dt.timedelta(days=i)
        rows += [("^TMX", d, r), ("XX", d, 2 * r)]
    rets = spark.createDataFrame(rows, "ticker string, date date, ret double")
    out = correlation.benchmark_beta(correlation.excess_returns(rets)).collect()
    assert len(out) == 1 and out[0].beta == pytest.approx(2.0) and out[0].corr == pytest.approx(1.0)


def test_clean_bars_rejects_a_ticker_with_an_unreadable_date(spark):
    nan = float("nan")
    landed = dt.datetime(2025, 1, 1)
    rows = [
        (1, "AAA", "2025-01-02", 1.0, 2.0, 0.5, 1.5, 1.4, 100.7, landed),
        (1, "AAA", "2025-01-02", 1.0, 2.0, 0.5, 1.5, 1.4, 100.7, landed),
        (1, "AAA", "2025-01-03 00:00:00", nan, 2.0, 0.5, 1.6, nan, nan, landed),
        (1, "AAA", "2025-01-06", 1.0, 2.0, 0.5, nan, 1.4, 10.0, landed),
        (1, "BBB", "2025-01-02", 1.0, 2.0, 0.5, 1.5, 1.4, 5.0, landed),
        (1, "BBB", "03/01/2025", 1.0, 2.0, 0.5, 1.5, 1.4, 5.0, landed),
    ]
    f = spark.createDataFrame(rows, BAR_FEED)
    clean = sorted(feed.clean_bars(f).collect(), key=lambda r: r.date)
    assert [(r.ticker, r.date) for r in clean] == [("AAA", dt.date(2025, 1, 2)), ("AAA", dt.date(2025, 1, 3))]
    assert clean[0].volume == 100 and clean[1].volume == 0 and clean[1].open is None
    q = {(r.ticker, r.date_text): r for r in feed.quarantine_bars(f).collect()}
    assert q[("AAA", "2025-01-06")].reason == "NO_CLOSE"
    assert q[("BBB", "2025-01-02")].reason == "PARSE_ERROR" and len(q) == 3


def test_wide_column_names_become_tickers():
    assert wide.ticker_from_column("idx_tmx") == "^TMX"
    assert wide.ticker_from_column("xlpa_ns") == "XLPA.NS"
    assert wide.ticker_from_column("htzw") == "HTZW"


def test_backtest_pairs_each_buy_with_the_next_sell(spark):
    rows = [
        ("AAA", DAY0 + dt.timedelta(days=i), c, s)
        for i, (c, s) in enumerate(
            [(10.0, "SELL"), (10.0, "BUY"), (12.0, None), (11.0, "SELL"), (20.0, "BUY"), (25.0, None)]
        )
    ]
    df = spark.createDataFrame(rows, "ticker string, date date, close double, signal string")
    r = signals.crossover_backtest(df).collect()[0]
    assert r.n_trades == 2 and r.n_open == 1
    assert r.total_return == pytest.approx(1.1 * 1.25 - 1)
    assert r.win_rate == 1.0 and r.last_entry_date == DAY0 + dt.timedelta(days=4)


def test_trade_log_lists_each_trade(spark):
    rows = [
        ("AAA", DAY0 + dt.timedelta(days=i), c, s)
        for i, (c, s) in enumerate(
            [(10.0, "SELL"), (10.0, "BUY"), (12.0, None), (11.0, "SELL"), (20.0, "BUY"), (25.0, None)]
        )
    ]
    # a ticker whose only BUY is at a zero close: the trade is listed, its return unknown
    rows += [("BBB", DAY0, 0.0, "BUY"), ("BBB", DAY0 + dt.timedelta(days=1), 3.0, "SELL")]
    df = spark.createDataFrame(rows, "ticker string, date date, close double, signal string")
    got = sorted(signals.trade_log(df).collect(), key=lambda r: (r.ticker, r.entry_date))
    assert [(r.ticker, r.entry_date, r.entry_close, r.exit_date, r.exit_close, r.closed) for r in got] == [
        ("AAA", day(1), 10.0, day(3), 11.0, True),
        ("AAA", day(4), 20.0, day(5), 25.0, False),
        ("BBB", day(0), 0.0, day(1), 3.0, True),
    ]
    assert [r.trade_return for r in got[:2]] == pytest.approx([0.1, 0.25]) and got[2].trade_return is None


def test_drawdown_series_tracks_the_running_peak(spark):
    out = sorted(reports.drawdown_series(bars(spark, [10.0, 12.0, 9.0, 12.0, 6.0, 8.0])).collect(),
                 key=lambda r: r.date)
    assert [r.peak_close for r in out] == [10.0, 12.0, 12.0, 12.0, 12.0, 12.0]
    assert [r.drawdown for r in out] == pytest.approx([0.0, 0.0, 0.25, 0.0, 0.5, 1 / 3])


def test_drawdown_series_deepest_row_is_max_drawdown(spark):
    import random

    rng = random.Random(11)
    frames = []
    for t in ("AAA", "BBB", "CCC"):
        closes = [max(0.5, 50 + rng.gauss(0, 8)) for _ in range(40)]
        frames.append(bars(spark, closes, ticker=t))
    p = frames[0].unionByName(frames[1]).unionByName(frames[2])
    deepest = {r.ticker: r.d for r in reports.drawdown_series(p).groupBy("ticker").agg(
        F.max("drawdown").alias("d")).collect()}
    summary = {r.ticker: r.max_drawdown for r in reports.max_drawdown(p).collect()}
    assert deepest.keys() == summary.keys()
    for t in deepest:
        assert deepest[t] == pytest.approx(summary[t])


def test_exchange_from_symbol(spark):
    from barlake.functions.columns import exchange

    df = spark.createDataFrame([("^TMX",), ("ABCD",), ("WXYZ.NS",), ("NS",)], "ticker string")
    got = {r.ticker: r.x for r in df.select("ticker", exchange("ticker").alias("x")).collect()}
    assert got == {"^TMX": "INDEX", "ABCD": "US", "WXYZ.NS": "NSE", "NS": "US"}


def test_exchange_breadth_splits_listings_and_drops_the_index(spark):
    p = (bars(spark, [10.0, 11.0, 10.0], ticker="AAA")
         .unionByName(bars(spark, [5.0, 4.0, 4.0], ticker="BBB.NS"))
         .unionByName(bars(spark, [100.0, 101.0, 99.0], ticker="^TMX")))
    joined = reports.price_with_metrics(p, compute_metrics(p))
    out = {(r.date, r.exchange): (r.n_tickers, r.n_up, r.n_down, r.n_flat)
           for r in reports.exchange_breadth(joined).collect()}
    assert out == {
        (day(0), "US"): (1, 0, 0, 0), (day(1), "US"): (1, 1, 0, 0), (day(2), "US"): (1, 0, 1, 0),
        (day(0), "NSE"): (1, 0, 0, 0), (day(1), "NSE"): (1, 0, 1, 0), (day(2), "NSE"): (1, 0, 0, 1),
    }


def test_signal_and_spike_counts_include_zero(spark):
    p = bars(spark, [10.0] * 3)
    counts = reports.spike_counts(p, reports.volume_spikes(p, compute_metrics(p))).collect()
    assert [(r.ticker, r.n_spikes) for r in counts] == [("AAA", 0)]
    joined = reports.price_with_metrics(p, compute_metrics(p))
    sc = signals.signal_counts(p, signals.crossover_signals(joined)).collect()
    assert [(r.ticker, r.n_buy, r.n_sell) for r in sc] == [("AAA", 0, 0)]


def test_rsi_grid_keeps_an_empty_row_for_old_rsi(spark):
    m = spark.createDataFrame(
        [("OLD", DAY0, 50.0)] + [("NEW", DAY0 + dt.timedelta(days=i + 10), 40.0) for i in range(70)],
        "ticker string, date date, rsi_14 double",
    )
    out = reports.rsi_grid(m).collect()
    assert sum(1 for r in out if r.ticker == "NEW") == 60
    assert [(r.date, r.rsi_14) for r in out if r.ticker == "OLD"] == [(None, None)]


def test_latest_snapshot_zones_use_rounded_rsi(spark):
    assert F is not None
    p = bars(spark, [10.0])
    r = reports.latest_snapshot(p, compute_metrics(p)).collect()[0]
    assert r.rsi_zone == "NONE" and r.direction == "DOWN" and r.daily_ret_pct is None


def test_read_bars_window_end_is_exclusive_and_tickers_filter(spark):
    p = bars(spark, [1.0] * 10).unionByName(bars(spark, [2.0] * 10, ticker="BBB"))
    as_of = (DAY0 + dt.timedelta(days=9)).isoformat()
    rows = reports.read_bars(p, as_of, lookback_days=3, tickers=["BBB"]).collect()
    assert sorted(r.date for r in rows) == [DAY0 + dt.timedelta(days=d) for d in (6, 7, 8)]
    assert {r.ticker for r in rows} == {"BBB"}


def test_landed_csv_and_json_read_like_parquet(spark, tmp_path):
    from barlake.sources import tables
    from tests.conftest import data_dir

    feed = tables.read_bar_feed(spark, data_dir("sf0.001"))
    feed.write.option("header", "true").csv(str(tmp_path / "csv"))
    feed.write.json(str(tmp_path / "json"))
    for fmt in ("csv", "json"):
        back = tables.read_landed_bars(spark, str(tmp_path / fmt), fmt)
        assert feed.exceptAll(back).count() == 0 and back.exceptAll(feed).count() == 0


def test_series_order(spark):
    p = bars(spark, [1.0, 2.0]).unionByName(bars(spark, [3.0], ticker="AAB"))
    rows = reports.in_series_order(p).collect()
    assert [(r.ticker, r.date) for r in rows] == [
        ("AAA", DAY0), ("AAA", DAY0 + dt.timedelta(days=1)), ("AAB", DAY0)]
