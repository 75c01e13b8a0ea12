"""Keyed upserts of delivered bars into the price table.

Deliveries overlap: the same (ticker, date) arrives in many batches, sometimes
restated.  The bar of the latest *request* wins (``requested_at``, ties to the
larger ``batch_id``); the order in which files land never matters, so the
result is the same for any arrival order or replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.columns import any_differs
from barlake.schemas import BAR_VALUES, KEY

PRICE_COLUMNS = ["ticker", "date", *BAR_VALUES, "fetched_at"]


def with_request_order(clean: DataFrame, batches: DataFrame) -> DataFrame:
    """Cleaned bars tagged with their batch's ``requested_at``.

    The manifest has one row per request, so it is far smaller than the bars;
    adaptive execution turns this into a broadcast join when its measured size
    is under the broadcast threshold and keeps a shuffle join otherwise.
    """
    return clean.join(batches.select("batch_id", "requested_at"), "batch_id")


def latest_deliveries(delivered: DataFrame) -> DataFrame:
    """The winning delivery per (ticker, date): latest request, ties to the larger batch."""
    w = Window.partitionBy(*KEY).orderBy(F.desc("requested_at"), F.desc("batch_id"))
    return (
        delivered.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def apply_deliveries(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Final price table: the latest delivery of each key replaces the stored row entirely.

    Stored rows and every delivery go through one ranking per (ticker, date):
    deliveries by request order, the stored row last.  The landed feed is
    scanned and shuffled once, and nothing is deleted.
    """
    candidates = delivered.select(
        *KEY, *BAR_VALUES, F.col("requested_at").alias("fetched_at"),
        F.col("requested_at").alias("_o1"), F.col("batch_id").alias("_o2"),
    ).unionByName(
        stored.select(
            *KEY, *BAR_VALUES, "fetched_at",
            F.lit(None).cast("timestamp").alias("_o1"), F.lit(None).cast("long").alias("_o2"),
        )
    )
    w = Window.partitionBy(*KEY).orderBy(F.desc_nulls_last("_o1"), F.desc_nulls_last("_o2"))
    ranked = candidates.withColumn("_rn", F.row_number().over(w))
    return ranked.filter(F.col("_rn") == 1).select(*PRICE_COLUMNS)


def classify_upserts(stored: DataFrame, winners: DataFrame) -> DataFrame:
    """INSERT, UPDATE or UNCHANGED for every delivered key against the stored row."""
    present = stored.select(*KEY, *BAR_VALUES, F.lit(True).alias("_present"))
    j = winners.alias("n").join(present.alias("s"), KEY, "left")
    action = (
        F.when(F.col("s._present").isNull(), F.lit("INSERT"))
        .when(any_differs("n", "s", BAR_VALUES), F.lit("UPDATE"))
        .otherwise(F.lit("UNCHANGED"))
    )
    return j.select("ticker", "date", F.col("n.batch_id").alias("batch_id"), action.alias("action"))


def late_corrections(stored: DataFrame, winners: DataFrame) -> DataFrame:
    """Stored bars whose final version differs, with the old and new values."""
    j = stored.alias("s").join(winners.alias("n"), KEY, "inner")
    changed = j.filter(any_differs("s", "n", BAR_VALUES))
    return changed.select(
        "ticker",
        "date",
        F.col("n.batch_id").alias("batch_id"),
        *[
            F.col(f"{side}.{c}").alias(f"{prefix}_{c}")
            for c in ["open", "close", "adj_close", "volume"]
            for side, prefix in (("s", "old"), ("n", "new"))
        ],
    )


def restated_bar_counts(stored: DataFrame, delivered: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch: delivered keys that were new, restated, or the same as the known bar.

    Versions of one key are ordered stored-first, then by request; each delivery
    is compared with the version just before it.  The window is partitioned by
    the key, so its size is the number of deliveries of one bar.
    """
    order = ["_o1", "_o2"]
    versions = delivered.select(
        "ticker", "date", "batch_id", *BAR_VALUES,
        F.col("requested_at").alias("_o1"), F.col("batch_id").alias("_o2"),
    ).unionByName(
        stored.select(
            "ticker", "date", F.lit(None).cast("long").alias("batch_id"), *BAR_VALUES,
            F.lit(None).cast("timestamp").alias("_o1"), F.lit(None).cast("long").alias("_o2"),
        )
    )
    w = Window.partitionBy(*KEY).orderBy(*[F.asc_nulls_first(c) for c in order])
    prev = versions.select(
        "batch_id",
        F.lag(F.struct(*BAR_VALUES)).over(w).alias("prev"),
        F.struct(*BAR_VALUES).alias("cur"),
        F.lag(F.lit(1)).over(w).alias("has_prev"),
    ).filter(F.col("batch_id").isNotNull())
    differs = any_differs("prev", "cur", BAR_VALUES)
    counts = prev.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_delivered"),
        F.count_if(F.col("has_prev").isNull()).alias("n_new"),
        F.count_if(F.col("has_prev").isNotNull() & differs).alias("n_restated"),
        F.count_if(F.col("has_prev").isNotNull() & ~differs).alias("n_same"),
    )
    zero = F.lit(0).cast("long")
    return batches.select("batch_id").join(counts, "batch_id", "left").select(
        "batch_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ["n_delivered", "n_new", "n_restated", "n_same"]],
    )
