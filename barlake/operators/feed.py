"""Cleaning of landed vendor rows: typed bars, rejected rows and per-ticker delivery status.

A vendor file holds one batch.  Inside a batch a ticker is accepted or
rejected whole: if any of its date texts cannot be read, none of its rows is
trusted (the vendor mixed up the layout for that ticker).  Rows of accepted
tickers lose NaN values, rows without a close are dropped, and exact repeats
count once.

The validity check aggregates only the unreadable rows, which are rare, and
joins that small set back; the feed is shuffled once, for de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.columns import nan_to_null, parse_day, volume_to_long
from barlake.schemas import PRICE_VALUES

_GROUP = ["batch_id", "ticker"]


def unreadable_groups(feed: DataFrame) -> DataFrame:
    """(batch_id, ticker) groups with at least one unreadable date text.

    Only the rare bad rows are aggregated, so the result is tiny.  Jobs that
    write it down first and pass it on as ``bad`` do not shuffle the feed to
    validate it, as Spark then knows its size.
    """
    return feed.filter(parse_day("date").isNull()).select(*_GROUP).distinct()


def clean_bars(feed: DataFrame, dedupe: bool = True, bad: DataFrame | None = None) -> DataFrame:
    """Typed, cleaned bars: one row per (batch_id, ticker, date) of the accepted rows.

    With ``dedupe=False`` exact repeats are kept; callers that rank deliveries
    per (ticker, date) anyway use it to skip one shuffle.
    """
    accepted = feed.join(unreadable_groups(feed) if bad is None else bad, _GROUP, "left_anti")
    cleaned = accepted.select(
        "batch_id",
        "ticker",
        parse_day("date").alias("date"),
        *[nan_to_null(c).alias(c) for c in PRICE_VALUES],
        volume_to_long("volume").alias("volume"),
        "landed_at",
    ).filter(F.col("close").isNotNull())
    return cleaned.dropDuplicates(["batch_id", "ticker", "date"]) if dedupe else cleaned


def quarantine_bars(feed: DataFrame, bad: DataFrame | None = None) -> DataFrame:
    """Landed rows that cleaning rejects, with the reason and how often each landed.

    ``PARSE_ERROR`` rejects every row of a (batch, ticker) with an unreadable
    date; ``NO_CLOSE`` rejects the remaining rows without a close.
    """
    bad = (unreadable_groups(feed) if bad is None else bad).withColumn("group_invalid", F.lit(True))
    flagged = feed.join(bad, _GROUP, "left").select(
        "batch_id",
        "ticker",
        F.col("date").alias("date_text"),
        *[nan_to_null(c).alias(c) for c in PRICE_VALUES],
        nan_to_null("volume").alias("volume"),
        F.when(F.col("group_invalid"), F.lit("PARSE_ERROR"))
        .when(nan_to_null("close").isNull(), F.lit("NO_CLOSE"))
        .alias("reason"),
    )
    rejected = flagged.filter(F.col("reason").isNotNull())
    cols = ["batch_id", "ticker", "date_text", *PRICE_VALUES, "volume", "reason"]
    return rejected.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies"))


def ticker_status(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch and requested ticker: usable row count and OK / NO_DATA / PARSE_ERROR.

    Delivered rows of tickers that were not requested are ignored, and a batch
    that delivered nothing reports NO_DATA for each requested ticker.
    """
    delivered = feed.groupBy(*_GROUP).agg(
        F.count_distinct(F.when(nan_to_null("close").isNotNull(), F.col("date"))).alias("n_rows"),
        F.max(parse_day("date").isNull()).alias("has_invalid"),
    )
    requested = batches.select(
        "batch_id", F.explode(F.array_distinct("requested")).alias("ticker")
    )
    joined = requested.join(delivered, _GROUP, "left")
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("has_invalid"), F.lit("PARSE_ERROR"))
        .when(n_rows == 0, F.lit("NO_DATA"))
        .otherwise(F.lit("OK"))
    )
    return joined.select("batch_id", "ticker", n_rows.alias("n_rows"), status.alias("status"))


def feed_coverage(status: DataFrame, batches: DataFrame) -> DataFrame:
    """Tickers requested at least once that never delivered a usable bar in any batch."""
    per = status.join(batches.select("batch_id", "requested_at"), "batch_id")
    agg = per.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("status") == "PARSE_ERROR").alias("n_parse_errors"),
        F.max("requested_at").alias("last_requested"),
        F.count_if(F.col("status") == "OK").alias("n_ok"),
    )
    return agg.filter(F.col("n_ok") == 0).drop("n_ok")
