"""The batch ingest job writes the same tables as the pure plans, and reruns change nothing."""

from __future__ import annotations

import datetime as dt

import pytest

from barlake import jobs, schemas, session
from barlake.operators import history
from barlake.operators.indicators import compute_metrics
from barlake.plans import pipeline
from barlake.plans.market import Market
from barlake.plans.pipeline import run_ingest
from barlake.sources import tables
from tests.conftest import data_dir


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_writes_final_tables_and_is_idempotent(spark, tmp_path):
    folder = data_dir("sf0.001")
    root = str(tmp_path / "store")
    store = run_ingest(spark, folder, root)
    _same(store.read_prices(spark), jobs.final_prices(spark, folder))
    _same(store.read_metrics(spark), jobs.compute_metrics(spark, folder))
    _same(spark.read.parquet(store.audit), jobs.batch_audit(spark, folder))
    _same(spark.read.parquet(store.quarantine), jobs.quarantine_bars(spark, folder))
    before = store.read_prices(spark).collect()
    run_ingest(spark, folder, root)
    _same(store.read_prices(spark), spark.createDataFrame(before, store.read_prices(spark).schema))
    _same(store.read_metrics(spark), jobs.compute_metrics(spark, folder))
    assert spark.read.parquet(store.audit).count() == jobs.batch_audit(spark, folder).count()


@pytest.mark.parametrize("step", ["record_changes", "open_changes", "refresh_metrics"])
def test_a_rerun_completes_what_a_failed_run_left(spark, tmp_path, monkeypatch, step):
    folder, root = data_dir("sf0.001"), str(tmp_path / "store")

    def fail(*_):
        raise RuntimeError("stopped here")

    with monkeypatch.context() as patch:
        patch.setattr(pipeline, step, fail)
        with pytest.raises(RuntimeError):
            run_ingest(spark, folder, root)
    noted = spark.read.parquet(pipeline.PriceStore(root).runs).collect()
    assert [(r.status, r.error_msg) for r in noted] == [("FAILED", "RuntimeError: stopped here")]
    store = run_ingest(spark, folder, root)
    _same(store.read_prices(spark), jobs.final_prices(spark, folder))
    _same(store.read_metrics(spark), jobs.compute_metrics(spark, folder))


def test_a_first_run_without_stored_prices(spark, tmp_path):
    folder, store = data_dir("sf0.001"), pipeline.PriceStore(str(tmp_path / "store"))
    pipeline.seed_store(spark, store, spark.createDataFrame([], schemas.PRICES))
    pipeline.apply_feed(spark, store, tables.read_bar_feed(spark, folder), tables.read_feed_batches(spark, folder))
    assert store.read_prices(spark).count() == store.read_metrics(spark).count() > 0


def test_refresh_metrics_rows_equal_full_recomputation(spark):
    folder = data_dir("sf0.001")
    got = jobs.refresh_metrics(spark, folder)
    full = jobs.compute_metrics(spark, folder)
    assert got.count() > 0
    assert got.exceptAll(full).count() == 0


def test_a_failed_run_is_logged_and_completed_by_the_next(spark):
    folder = data_dir("sf0.001")
    first, second = jobs.interrupted_ingest(spark, folder).orderBy("attempt").collect()
    fetched, n = jobs.clean_bars(spark, folder).count(), jobs.final_prices(spark, folder).count()
    assert (first.status, first.rows_fetched, first.rows_inserted, first.n_prices, first.n_metrics) == ("FAILED", fetched, fetched, n, 0)
    assert "stopped before" in first.error_msg
    assert tuple(second)[1:] == ("SUCCESS", fetched, fetched, None, n, n)


def test_first_load_equals_a_feed_on_an_empty_table(spark):
    market = Market(spark, data_dir("sf0.001"))
    market.stored = spark.createDataFrame([], schemas.PRICES)
    found = jobs.first_load(spark, market.folder).persist()
    _same(found.select(*market.prices.columns), market.prices)
    _same(found.select(*market.metrics.columns), market.metrics)


def test_a_wide_download_is_merged_once(spark, tmp_path):
    nan, root = float("nan"), str(tmp_path / "store")
    bar = "struct<open: double, high: double, low: double, close: double, adj_close: double, volume: double>"
    days = [dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)]
    wide = spark.createDataFrame(
        [(days[0], (nan, 3.0, 1.0, 2.0, 2.0, 7.0), (nan,) * 6), (days[1], (1.0, 4.0, 1.0, 4.0, 4.0, nan), None)], f"date timestamp_ntz, aaa {bar}, x_ns {bar}"
    )
    then = dt.datetime(2024, 1, 5)
    old = [("AAA", days[k].date() - dt.timedelta(days=1), *[1.0] * 5, 9, then) for k in (0, 1)] + [("BBB", days[0].date(), *[5.0] * 5, 9, then)]
    stored = spark.createDataFrame(old, schemas.PRICES)
    for _ in range(2):
        store = pipeline.run_wide_ingest(spark, wide, stored, root, "2024-01-06 12:30:00")
        prices = {(r.ticker, r.date.day): (r.open, r.close, r.volume, r.fetched_at.day) for r in store.read_prices(spark).collect()}
        assert prices == {("AAA", 1): (1.0, 1.0, 9, 5), ("AAA", 2): (None, 2.0, 7, 6), ("AAA", 3): (1.0, 4.0, 0, 6), ("BBB", 2): (5.0, 5.0, 9, 5)}
        assert {(r.ticker, r.date.day): r.daily_return for r in store.read_metrics(spark).collect()} == {("AAA", 1): None, ("AAA", 2): 1.0, ("AAA", 3): 1.0, ("BBB", 2): None}
        audit = spark.read.parquet(store.audit).collect()
        assert [(r.status, r.rows_inserted, r.tickers) for r in audit] == [("SUCCESS", 2, "AAA,X.NS")]
        assert "SUCCESS" in spark.read.parquet(store.messages).first().subject
    before = store.read_prices(spark).collect()
    pipeline.run_wide_ingest(spark, wide.select("date", "x_ns"), stored, root, "2024-01-07 12:30:00")
    assert sorted(store.read_prices(spark).collect()) == sorted(before)
    assert spark.read.parquet(store.audit).filter("status = 'FAILED'").first().tickers == "X.NS"


def test_a_repeated_run_writes_no_bars_again(spark, tmp_path):
    folder, root = data_dir("sf0.001"), str(tmp_path / "store")
    for _ in range(2):
        store = run_ingest(spark, folder, root)
    runs = {r.run: r["count"] for r in spark.read.parquet(store.prices).groupBy("run").count().collect()}
    assert set(runs) == {0, 1}  # the stored bars and those of the first run


def test_refreshed_metrics_need_only_the_bars_they_look_back_on(spark):
    first = dt.date(2020, 1, 1)
    rows = [("AAA", first + dt.timedelta(days=k), *[float(k % 17 + 1)] * 5, k, None, None, True, 0) for k in range(700)]
    bars = spark.createDataFrame(rows, pipeline.STORED_PRICES)
    changed = bars.filter("date >= '2021-11-01'").select("ticker", "date")
    found = pipeline.refresh_metrics(bars, changed)
    _same(found.select(*schemas.METRICS.fieldNames()), compute_metrics(bars).filter("date >= '2021-11-01'"))
    assert found.filter("sma_200 is null").count() == 0 < found.count()


def test_bars_are_written_once(spark, tmp_path):
    folder, store = data_dir("sf0.001"), run_ingest(spark, data_dir("sf0.001"), str(tmp_path / "store"))
    staged = sum(spark.read.parquet(str(p)).count() for p in (tmp_path / "store" / "_staging").iterdir())
    assert staged < jobs.final_prices(spark, folder).count() / 2


def test_rows_are_dealt_over_as_many_tasks_as_their_number_asks_for(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    assert session.spread(spark.range(10), 5000, "id").rdd.getNumPartitions() == 51
    plan = jobs.batch_window_metrics(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    tasks = tables.read_bar_feed(spark, data_dir("sf0.001")).count() // 100 + 1
    assert plan.count(f", {tasks}), REPARTITION_BY_NUM") >= 2


def test_past_snapshots_are_dealt_over_tasks_by_the_number_of_bars(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    market = Market(spark, data_dir("sf0.001"))
    closes = history.known_closes(market.stored, market.clean, market.batches, 5000)
    assert ", 51), REPARTITION_BY_NUM" in closes._jdf.queryExecution().executedPlan().toString()


def _tasks(spark, store) -> int:
    """How many tasks of at most 100 rows the bars of the price table take."""
    return spark.read.parquet(store.prices).count() // 100 + 1


def test_refreshed_metrics_are_sorted_in_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    store = run_ingest(spark, data_dir("sf0.001"), str(tmp_path / "store"))
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    bars = spark.read.schema(pipeline.STORED_PRICES).parquet(store.prices)
    refreshed = pipeline.refresh_metrics(bars, bars.filter("changed"))
    plan = refreshed._jdf.queryExecution().executedPlan().toString()
    assert plan.count(f", {_tasks(spark, store)}), REPARTITION_BY_NUM") == 2
    _same(refreshed.select(*schemas.METRICS.fieldNames()), jobs.compute_metrics(spark, data_dir("sf0.001")))


def test_deliveries_are_merged_in_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    folder = data_dir("sf0.001")
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    store = run_ingest(spark, folder, str(tmp_path / "store"))
    plan = store.read_prices(spark)._jdf.queryExecution().executedPlan().toString()
    assert f", {_tasks(spark, store)}), REPARTITION_BY_NUM" in plan
    _same(store.read_prices(spark), jobs.final_prices(spark, folder))


def test_prices_and_metrics_join_as_they_are_read(spark, tmp_path, monkeypatch):
    store = run_ingest(spark, data_dir("sf0.001"), str(tmp_path / "store"))
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    both = store.read_prices(spark).join(store.read_metrics(spark), schemas.KEY)
    plan = both._jdf.queryExecution().executedPlan().toString()
    assert (plan.count(f", {_tasks(spark, store)}), REPARTITION_BY_NUM"), plan.count("ENSURE_REQUIREMENTS")) == (2, 0)
    assert both.count() == jobs.final_prices(spark, data_dir("sf0.001")).count()
