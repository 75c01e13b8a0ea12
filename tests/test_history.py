"""Versions, past snapshots, missing days and stamps: hand-computed cases, and full recomputation for comparison.

The small price series and feeds are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from barlake import jobs
from barlake.operators import history, reports, upsert
from barlake.plans.market import Market
from barlake.schemas import FEED_BATCHES, PRICES
from tests.conftest import data_dir
from tests.test_definitions import DAY0, bars, day

CLEAN = "batch_id long, ticker string, date date, open double, high double, low double, close double, adj_close double, volume long"


def at(n: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, 6, 1, hour) + dt.timedelta(days=n)


def bar(batch: int, close: float, ticker: str = "AAA", on: dt.date = DAY0, volume: int | None = 5) -> tuple:
    return (batch, ticker, on, close, close, close, close, close, volume)


def batches(spark, landed: dict[int, int]):
    """Batch n is requested on day n and lands on the given day."""
    rows = [(n, at(n).date(), 7, ["AAA"], at(n), at(late, 23), "f") for n, late in landed.items()]
    return spark.createDataFrame(rows, FEED_BATCHES)


def test_versions_are_runs_of_equal_values(spark):
    stored = spark.createDataFrame([("AAA", DAY0, *[10.0] * 5, 5, at(30))], PRICES)
    clean = spark.createDataFrame([bar(1, 10.0), bar(2, 11.0), bar(3, 11.0), bar(4, 11.0, volume=None), bar(5, 10.0), bar(3, 7.0, "BBB")], CLEAN)
    delivered = upsert.with_request_order(clean, batches(spark, {n: 9 - n for n in range(1, 6)}))
    found = history.bar_versions(stored, delivered).collect()
    rows = sorted((r.ticker, r.version, r.batch_id, r.close, r.volume, r.valid_from, r.valid_to) for r in found)
    assert rows == [
        ("AAA", 1, None, 10.0, 5, at(30), at(2)), ("AAA", 2, 2, 11.0, 5, at(2), at(4)), ("AAA", 3, 4, 11.0, None, at(4), at(5)),
        ("AAA", 4, 5, 10.0, 5, at(5), None), ("BBB", 1, 3, 7.0, 5, at(3), None),
    ]


def test_last_versions_are_the_price_table(spark):
    folder = data_dir("odd")
    last = jobs.bar_versions(spark, folder).filter("valid_to is null").select("ticker", "date", "open", "close", "volume")
    prices = jobs.final_prices(spark, folder).select("ticker", "date", "open", "close", "volume")
    assert last.exceptAll(prices).count() == prices.exceptAll(last).count() == 0


def test_a_late_file_changes_later_snapshots_only(spark):
    """Batch 2 lands on day 4, after batch 3, which was requested later and keeps its value."""
    known = batches(spark, {1: 1, 2: 4, 3: 3, 5: 5})
    clean = spark.createDataFrame([bar(1, 10.0), bar(2, 20.0), bar(2, 22.0, on=day(1)), bar(3, 30.0)], CLEAN)
    found = history.snapshot_history(spark.createDataFrame([], PRICES), clean, known).collect()
    assert sorted((r.as_of, r.date, r.close, r.daily_ret_pct) for r in found) == [
        (at(1).date(), DAY0, 10.0, None), (at(2).date(), DAY0, 10.0, None), (at(3).date(), DAY0, 30.0, None), (at(5).date(), day(1), 22.0, -26.67),
    ]


def test_past_snapshots_equal_those_of_the_price_table_of_the_day(spark):
    market = Market(spark, data_dir("sf0.001"))
    found = jobs.snapshot_history(spark, market.folder).persist()
    days = [r.as_of for r in market.batches.select("as_of").distinct().orderBy("as_of").collect()]
    for as_of in (days[0], days[len(days) // 3], days[-1]):
        then = Market(spark, market.folder)
        then.batches = market.batches.filter(F.to_date("landed_at") <= F.lit(as_of))
        want = sorted(map(tuple, reports.latest_snapshot(then.prices, then.metrics).collect()))
        assert sorted(tuple(r)[1:] for r in found.filter(F.col("as_of") == F.lit(as_of)).collect()) == want
    assert found.select("as_of").distinct().count() == len(days)


def test_missing_days_are_ranges_of_the_exchange_calendar(spark):
    def series(ticker, days):
        return [(ticker, day(i), *[1.0] * 5, 1, at(0)) for i in days]

    rows = series("AAA", [0, 1, 4, 5, 8, 9]) + series("BBB", [0, 5, 9]) + series("CCC", [4, 5]) + series("X.NS", [0, 2, 9]) + series("^TMX", range(10))
    found = history.missing_bars(spark.createDataFrame(rows, PRICES)).collect()
    assert sorted(map(tuple, found)) == [("BBB", "US", day(1), day(4), 2), ("BBB", "US", day(8), day(8), 1)]


def test_metrics_are_as_new_as_the_newest_bar_before_them(spark):
    stamps = [3, 1, 5, 2]
    prices = bars(spark, [1, 2, 3, 4]).drop("fetched_at")
    stamp = F.element_at(F.array(*[F.lit(at(n)) for n in stamps]), F.date_diff("date", F.lit(DAY0)) + 1)
    found = history.stamped_metrics(prices.withColumn("fetched_at", stamp)).orderBy("date").collect()
    assert [r.computed_at for r in found] == [at(3), at(3), at(5), at(5)]
    assert found[1].daily_return == 1.0


def test_labels(spark):
    snapshot = spark.createDataFrame(
        [("A", DAY0, 1234.5, 0.5, None, 70.0), ("B", DAY0, 0.07, -0.0, 1.2, None), ("C", DAY0, 1e7, -12.0, 0.0, 5.25)],
        "ticker string, date date, close double, daily_ret_pct double, vol_30d_pct double, rsi_14 double",
    )
    summary = spark.createDataFrame([("A", 1500.0, 50.0), ("B", None, None), ("C", -3.456, 49.96)], "ticker string, annualised_return_pct double, avg_rsi double")
    found = reports.report_labels(snapshot, summary).orderBy("ticker").collect()
    assert [tuple(r)[2:] for r in found] == [
        ("$1234.50", "+0.50%", None, "70.0", "+1500.00%", "50.0"), ("$0.07", "+0.00%", "1.20%", None, None, None),
        ("$10000000.00", "-12.00%", "0.00%", "5.3", "-3.46%", "50.0"),
    ]


def test_weeks_run_from_monday_to_sunday(spark):
    days = [dt.date(2024, 12, 29), dt.date(2024, 12, 30), dt.date(2025, 1, 2), dt.date(2025, 1, 5)]  # Sunday, Monday, Thursday, Sunday
    values = [(1.0, 2.0, 0.5, 1.5), (None, 3.0, 2.0, 2.5), (9.0, None, None, 4.0), (5.0, 6.0, 1.0, 5.5)]
    rows = [("AAA", d, *v, v[3], 10, at(0)) for d, v in zip(days, values)]
    found = sorted(tuple(r) for r in history.weekly_bars(spark.createDataFrame(rows, PRICES)).collect())
    assert found == [
        ("AAA", dt.date(2024, 12, 23), 1.0, 2.0, 0.5, 1.5, 1.5, 10, 1),
        ("AAA", dt.date(2024, 12, 30), None, 6.0, 1.0, 5.5, 5.5, 30, 3),
    ]


def test_suspect_bars_break_each_rule(spark):
    values = [(10.0, 10.0, 10.0, 10.0), (21.0, 21.0, 21.0, 21.0), (10.0, 10.0, 10.0, 10.0), (20.0, 20.0, 20.0, 20.0), (10.0, 9.0, 11.0, 10.0), (None, None, 12.0, 10.0), (0.0, 10.0, 0.0, 4.0), (None, 10.0, None, 10.0), (99.0, 99.0, 99.0, 99.0)]
    rows = [("AAA", day(n), *v, v[3], 10, at(0)) for n, v in enumerate(values)]
    found = history.suspect_bars(spark.createDataFrame(rows, PRICES)).collect()
    assert sorted((r.date, r.rule) for r in found) == [
        (day(1), "LONE_JUMP"), (day(4), "OUT_OF_RANGE"), (day(5), "OUT_OF_RANGE"), (day(6), "LONE_JUMP"), (day(6), "NOT_POSITIVE"),
    ]
