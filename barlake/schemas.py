"""Declared schemas of every table the library reads or writes.

Sources are always read with these schemas so that a landed file with a
drifting layout fails loudly instead of being silently re-typed.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE_VALUES = ["open", "high", "low", "close", "adj_close"]
BAR_VALUES = PRICE_VALUES + ["volume"]
KEY = ["ticker", "date"]

METRIC_COLUMNS = [
    "daily_return",
    "volatility_7d",
    "volatility_30d",
    "sma_10",
    "sma_50",
    "sma_200",
    "rsi_14",
    "volume_avg_10",
]

BAR_FEED = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("ticker", StringType()),
        StructField("date", StringType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("adj_close", DoubleType()),
        StructField("volume", DoubleType()),
        StructField("landed_at", TimestampType()),
    ]
)

FEED_BATCHES = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("as_of", DateType()),
        StructField("lookback_days", IntegerType()),
        StructField("requested", ArrayType(StringType())),
        StructField("requested_at", TimestampType()),
        StructField("landed_at", TimestampType()),
        StructField("source_path", StringType()),
    ]
)

PRICES = StructType(
    [
        StructField("ticker", StringType()),
        StructField("date", DateType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("adj_close", DoubleType()),
        StructField("volume", LongType()),
        StructField("fetched_at", TimestampType()),
    ]
)

RUN_LOG = StructType(
    [
        StructField("run_id", StringType()),
        StructField("run_at", TimestampType()),
        StructField("tickers", StringType()),
        StructField("rows_fetched", LongType()),
        StructField("rows_inserted", LongType()),
        StructField("status", StringType()),
        StructField("error_msg", StringType()),
    ]
)

WATCHLISTS = StructType(
    [
        StructField("entry_id", LongType()),
        StructField("list_id", LongType()),
        StructField("list_name", StringType()),
        StructField("ticker", StringType()),
        StructField("added_at", TimestampType()),
        StructField("removed_at", TimestampType()),
    ]
)

# Type of each ticker's column in the vendor's wide multi-ticker download.
WIDE_BAR = StructType([StructField(c, DoubleType()) for c in BAR_VALUES])

METRICS = StructType(
    [StructField("ticker", StringType()), StructField("date", DateType())]
    + [StructField(c, DoubleType()) for c in METRIC_COLUMNS]
)

AUDIT = StructType(
    [
        StructField("run_id", LongType()),
        StructField("run_at", TimestampType()),
        StructField("tickers", StringType()),
        StructField("rows_fetched", LongType()),
        StructField("rows_inserted", LongType()),
        StructField("status", StringType()),
        StructField("error_msg", StringType()),
        StructField("run_ok", BooleanType()),
    ]
)
