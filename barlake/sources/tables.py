"""Readers for the tables of a data folder, each with its declared schema.

A data folder holds one Parquet dataset per table (``bar_feed.parquet``,
``feed_batches.parquet`` ...).  Every reader takes the folder as an argument;
the library names no folder of its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from barlake import schemas


def path_of(folder: str, name: str) -> str:
    """Where a data folder keeps the table."""
    return os.path.join(folder, f"{name}.parquet")


def read_bar_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Landed vendor bars, one row per delivered (batch, ticker, day)."""
    return spark.read.schema(schemas.BAR_FEED).parquet(path_of(folder, "bar_feed"))


def read_feed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of requested downloads, one row per batch."""
    return spark.read.schema(schemas.FEED_BATCHES).parquet(path_of(folder, "feed_batches"))


def read_stored_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The price table as stored before the feed is applied."""
    return spark.read.schema(schemas.PRICES).parquet(path_of(folder, "stored_prices"))


def read_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows of earlier ingest runs."""
    return spark.read.schema(schemas.RUN_LOG).parquet(path_of(folder, "run_log"))


def read_watchlists(spark: SparkSession, folder: str) -> DataFrame:
    """User-maintained ticker lists, one row per membership entry."""
    return spark.read.schema(schemas.WATCHLISTS).parquet(path_of(folder, "watchlists"))


def read_wide_download(spark: SparkSession, folder: str) -> DataFrame:
    """One multi-ticker download in the vendor's wide layout: every column but ``date`` is a ticker's bars."""
    wide = spark.read.parquet(path_of(folder, "wide_download"))
    odd = [f.name for f in wide.schema if f.name != "date" and f.dataType != schemas.WIDE_BAR]
    if odd:
        raise TypeError(f"columns of the wide download that hold no bars: {odd}")
    return wide


def read_landed_bars(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed vendor bars in Parquet, CSV (with a header row) or JSON lines, with the declared schema.

    Date texts stay text, so cleaning can reject unreadable ones per batch.
    """
    reader = spark.read.schema(schemas.BAR_FEED)
    if fmt == "csv":
        return reader.option("header", "true").option("nanValue", "NaN").csv(path)
    if fmt == "json":
        return reader.json(path)
    return reader.parquet(path)
