"""Rounding, white space, UTC text, odd volumes, and downloads with any tickers, worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barlake.functions.columns import round_half_up, stripped, utc_text, volume_to_long
from barlake.operators.wide import wide_to_long
from barlake.sources import tables


def test_a_mean_that_is_exactly_a_half_rounds_up(spark):
    closes = [(100.01,), (100.02,), (100.03,), (100.04,), (100.05,), (100.06,), (100.07,), (100.08,), (100.09,), (100.10,)]
    mean = spark.createDataFrame(closes, "close double").agg(round_half_up(F.avg("close"), 2)).first()[0]
    assert mean == 100.06  # the mean is 100.055
    values = spark.createDataFrame([(0.12499999999999999,), (-1.005,), (None,)], "x double")
    assert [r[0] for r in values.select(round_half_up("x", 2)).collect()] == [0.13, -1.01, None]


def test_white_space_of_any_kind_is_stripped(spark):
    rows = spark.createDataFrame([("\tabc \u00a0\n",), ("a b",), (None,)], "t string")
    assert [r[0] for r in rows.select(stripped("t")).collect()] == ["abc", "a b", None]


def test_utc_text_when_clocks_change(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.sql("SELECT timestamp'2025-11-02T06:30:00Z' AS t UNION ALL SELECT timestamp'2025-03-09T02:30:00Z'")
        found = {tuple(r) for r in rows.select(utc_text("t"), utc_text("t", 10)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == {("2025-11-02 06:30:00", "2025-11-02"), ("2025-03-09 02:30:00", "2025-03-09")}


def test_odd_volumes(spark):
    rows = spark.createDataFrame([(float("inf"),), (float("nan"),), (None,), (7.9,)], "v double")
    assert [r[0] for r in rows.select(volume_to_long("v")).collect()] == [0, 0, 0, 7]


def test_a_download_may_hold_any_tickers(spark, tmp_path):
    bar = "named_struct('open', 1D, 'high', 2D, 'low', 1D, 'close', 2D, 'adj_close', 2D, 'volume', 5D)"
    columns = ", ".join(f"{bar} AS t{k}" for k in range(12))
    spark.sql(f"SELECT timestamp_ntz'2025-01-02' AS date, {columns}").write.parquet(str(tmp_path / "wide_download.parquet"))
    long = wide_to_long(tables.read_wide_download(spark, str(tmp_path)))
    assert {r.ticker for r in long.collect()} == {f"T{k}" for k in range(12)}


def test_a_column_without_bars_is_an_error(spark, tmp_path):
    spark.sql("SELECT timestamp_ntz'2025-01-02' AS date, 1 AS abc").write.parquet(str(tmp_path / "wide_download.parquet"))
    with pytest.raises(TypeError):
        tables.read_wide_download(spark, str(tmp_path))
