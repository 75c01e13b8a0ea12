"""The batch ingest job: landed files in, price / metrics / quarantine / audit tables out.

``run_ingest`` applies every landed batch of a feed to the price store:

* reads the landed files and their manifest with declared schemas;
* validates dates per (batch, ticker) and writes rejected rows to ``quarantine``;
* upserts the winning bar per (ticker, date) into ``prices`` (latest request wins);
* refreshes ``metrics`` from each changed ticker's earliest changed date onward,
  with the stored history as context;
* appends one audit row per batch to ``audit``, and one row for each run, failed ones included, to ``runs``.

``run_wide_ingest`` does the same for one wide download without a manifest.

Every step is keyed and idempotent, so running the job again on the same input
leaves all tables unchanged and a failed run is recovered by rerunning it.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StructField, StructType

from barlake import schemas
from barlake.functions.columns import any_differs
from barlake.operators import feed as feed_ops
from barlake.operators import runs, upsert
from barlake.operators.indicators import compute_metrics, series_window
from barlake.operators.wide import wide_columns, wide_to_long
from barlake.plans import store
from barlake.schemas import KEY
from barlake.session import spread_if_large
from barlake.sources import tables


# The stored price table also remembers which batch wrote each row (NULL for
# rows that predate the feed), so a late file can never overwrite a bar from a
# later request, whatever order files are processed in. ``changed`` marks rows
# that inserted a key or changed its values: the other tables must follow them.
STORED_PRICES = StructType(
    [*schemas.PRICES.fields, StructField("batch_id", LongType()), StructField("changed", BooleanType()), StructField("run", IntegerType())]
)
# Indicators are stored with the close and volume of their bar, which reports on them need.
STORED_METRICS = StructType(
    [*schemas.METRICS.fields, StructField("close", DoubleType()), StructField("volume", LongType()), StructField("run", IntegerType())]
)
#: Earlier bars that the indicators of a bar look back on.
CONTEXT_BARS = 200


@dataclass(frozen=True)
class PriceStore:
    """Folder layout of the tables kept by the ingest jobs."""

    root: str

    @property
    def prices(self) -> str:
        return os.path.join(self.root, "prices")

    @property
    def metrics(self) -> str:
        return os.path.join(self.root, "metrics")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine")

    @property
    def audit(self) -> str:
        return os.path.join(self.root, "audit")

    @property
    def messages(self) -> str:
        return os.path.join(self.root, "messages")

    @property
    def runs(self) -> str:
        return os.path.join(self.root, "runs")

    @property
    def applied(self) -> str:
        return os.path.join(self.root, "_applied")

    @property
    def seeded(self) -> str:
        return os.path.join(self.root, "_seeded")

    @property
    def staging(self) -> str:
        return os.path.join(self.root, "_staging")

    def read_prices(self, spark: SparkSession) -> DataFrame:
        return self.read_bars(spark).select(*schemas.PRICES.fieldNames())

    def count_bars(self, spark: SparkSession) -> int:
        """The rows of the price table, replaced ones included; its jobs deal their rows over tasks by this number."""
        return spark.read.schema(STORED_PRICES).parquet(self.prices).count()

    def read_bars(self, spark: SparkSession, low: dt.date | None = None, count: int | None = None) -> DataFrame:
        """The price table with all its columns, from the day ``low`` on if given.

        ``count`` is the number of rows by which the tasks are sized; tables read with the same one join without a shuffle.
        """
        rows = spark.read.schema(STORED_PRICES).parquet(self.prices)
        rows = rows if low is None else rows.filter(F.col("date") >= F.lit(low))
        return store.latest(spread_if_large(rows, self.count_bars(spark) if count is None else count, *KEY), KEY)

    def read_metrics(self, spark: SparkSession) -> DataFrame:
        rows = spark.read.schema(STORED_METRICS).parquet(self.metrics)
        return store.latest(spread_if_large(rows, self.count_bars(spark), *KEY), KEY).select(*schemas.METRICS.fieldNames())

    def read_refreshed(self, spark: SparkSession) -> DataFrame:
        """What the latest run wrote to the metrics table, with the close and volume of each bar."""
        rows = spark.read.schema(STORED_METRICS).parquet(self.metrics)
        return rows.filter(F.col("run") == store.last_run(spark, self.metrics)).drop("run")


def seed_store(spark: SparkSession, price_store: PriceStore, stored: DataFrame, measure: bool = True) -> None:
    """Create the price and metrics tables from an existing price table, once.

    A seeding that was cut short starts again; nothing has been merged into the tables by then. Without
    ``measure`` the metrics are left to the next run, as if all tickers had changed.
    """
    if store.exists(spark, price_store.seeded):
        return
    run = store.last_run(spark, price_store.prices) + 1
    rows = stored.select(*schemas.PRICES.fieldNames(), F.lit(None).cast("long").alias("batch_id"), F.lit(True).alias("changed"))
    record_changes(rows, price_store, run)
    if measure:
        bring_up_to_date(spark, price_store, run)
        mark_applied(spark, price_store, run)
    spark.range(1).write.mode("overwrite").parquet(price_store.seeded)


def compare_with_stored(bars: DataFrame, current: DataFrame) -> DataFrame:
    """``bars`` with ``changed``, and with ``is_later``: whether they may replace the stored bar of their key.

    Rows that predate the feed lose to any delivery; a replayed or late batch
    loses to the bar already written by a later request.
    """
    known = current.select(*KEY, F.struct("fetched_at", "batch_id").alias("_written"), F.struct(*schemas.BAR_VALUES).alias("_old"))
    rows = bars.withColumn("_new", F.struct(*schemas.BAR_VALUES)).join(known, KEY, "left")
    later = F.col("_written.batch_id").isNull() | (F.struct("fetched_at", "batch_id") > F.col("_written"))
    changed = F.col("_written").isNull() | any_differs("_new", "_old", schemas.BAR_VALUES)
    return rows.select(*bars.columns, changed.alias("changed"), later.alias("is_later"))


def refresh_metrics(bars: DataFrame, changed: DataFrame) -> DataFrame:
    """Indicators of each changed ticker from its earliest changed date onward, with close and volume.

    ``bars`` are the rows of the stored price table. Bars before the change serve as context, as many as the
    longest average needs. All steps go by ticker, so the bars are shuffled once, to tasks that sort them in memory.
    """
    count = bars.count()
    start = spread_if_large(changed.groupBy("ticker").agg(F.min("date").alias("_from")), count, "ticker")
    history = store.latest(spread_if_large(bars, count, "ticker").join(start.hint("merge"), "ticker"), KEY)
    ahead = F.lead("date", CONTEXT_BARS).over(series_window())
    history = history.withColumn("_ahead", ahead).filter(F.col("_ahead").isNull() | (F.col("_ahead") >= F.col("_from")))
    metrics = compute_metrics(history, keep=("close", "volume", "_from"))
    return metrics.filter(F.col("date") >= F.col("_from")).select(*schemas.METRICS.fieldNames(), "close", "volume")


def record_changes(bars: DataFrame, price_store: PriceStore, run: int) -> None:
    """Write a run's bars to the price table, marked where they change it, so that a failed run can be caught up with."""
    store.write_run(bars.select(*[c for c in STORED_PRICES.fieldNames() if c != "run"]), price_store.prices, run)


def open_changes(spark: SparkSession, price_store: PriceStore) -> DataFrame:
    """Changed keys that the other tables may not reflect yet, those of failed runs included."""
    done = spark.read.parquet(price_store.applied).agg(F.max("applied")).first()[0] if store.exists(spark, price_store.applied) else -1
    bars = spark.read.schema(STORED_PRICES).parquet(price_store.prices)
    return bars.filter((F.col("run") > done) & F.col("changed")).select(*KEY)


def mark_applied(spark: SparkSession, price_store: PriceStore, run: int) -> None:
    """Note that all tables reflect the changes of this run and those before it."""
    spark.range(run, run + 1).select(F.col("id").alias("applied")).coalesce(1).write.mode("append").parquet(price_store.applied)


def _no_step(step: str, rows: int | None = None) -> None:
    """Called after each step of a run; a caller may follow the run, or stop it, with its own function."""


def bring_up_to_date(spark: SparkSession, price_store: PriceStore, run: int) -> DataFrame:
    """Refresh the metrics where prices changed, also by earlier runs that failed before that; returns the changed keys."""
    changed = open_changes(spark, price_store)
    bars = spark.read.schema(STORED_PRICES).parquet(price_store.prices)
    store.write_run(refresh_metrics(bars, changed), price_store.metrics, run)
    return changed


def apply_feed(
    spark: SparkSession, price_store: PriceStore, feed: DataFrame, batches: DataFrame,
    derive: Callable[[int], None] | None = None, on_step: Callable = _no_step,
) -> DataFrame:
    """Apply landed rows (with their manifest) to the store.

    Returns the keys whose bar was inserted or changed, by this run or by one
    that failed before its other tables were written.  ``derive`` gets the number of
    the run to bring further tables up to date; only then do the changes count as applied.
    """
    bad = store.materialise(spark, feed_ops.unreadable_groups(feed), price_store.staging)
    clean = feed_ops.clean_bars(feed, bad=bad)
    fetched = store.materialise(
        spark, clean.groupBy("batch_id").agg(F.count("*").alias("n"), F.min("date").alias("low")), price_store.staging
    )  # a row for each batch
    store.append_new(
        spark, price_store.quarantine, feed_ops.quarantine_bars(feed, bad),
        ["batch_id", "ticker", "date_text"], price_store.staging,
    )
    total = fetched.agg(F.sum("n").alias("n"), F.min("low").alias("low")).first()
    on_step("clean", total.n or 0)

    run = store.last_run(spark, price_store.prices) + 1
    delivered = upsert.with_request_order(feed_ops.clean_bars(feed, dedupe=False, bad=bad), batches)
    count = (total.n or 0) + price_store.count_bars(spark)
    latest = upsert.latest_deliveries(spread_if_large(delivered, count, *KEY))
    bars = latest.select(*KEY, *schemas.BAR_VALUES, F.col("requested_at").alias("fetched_at"), "batch_id")
    compared = compare_with_stored(bars, price_store.read_bars(spark, total.low, count))
    record_changes(compared.filter("is_later"), price_store, run)
    on_step("prices")
    changed = bring_up_to_date(spark, price_store, run)
    on_step("metrics")

    audit = runs.audit_rows(fetched.select("batch_id", "n"), feed_ops.ticker_status(feed, batches), batches)
    store.append_new(spark, price_store.audit, audit, ["run_id"], price_store.staging)
    if derive:
        derive(run)
    mark_applied(spark, price_store, run)
    return changed


class RunLog:
    """Follows one run and writes its row to ``runs``, whether it ends or fails."""

    def __init__(self, spark: SparkSession, price_store: PriceStore, on_step: Callable = _no_step):
        self.spark, self.price_store, self.forward = spark, price_store, on_step
        self.fetched, self.inserted = 0, 0

    def on_step(self, step: str, rows: int | None = None) -> None:
        if step == "clean":
            self.fetched = rows
        if step == "prices":
            self.inserted = self.fetched
        self.forward(step, rows)

    def __enter__(self) -> RunLog:
        return self

    def __exit__(self, kind, error, trace) -> None:
        text = None if error is None else f"{kind.__name__}: {error}"
        row = [("SUCCESS" if error is None else "FAILED", self.fetched, self.inserted, text)]
        noted = self.spark.createDataFrame(row, "status string, rows_fetched long, rows_inserted long, error_msg string")
        noted.select(F.current_timestamp().alias("run_at"), "*").coalesce(1).write.mode("append").parquet(self.price_store.runs)


def run_ingest(spark: SparkSession, folder: str, root: str, on_step: Callable = _no_step) -> PriceStore:
    """Apply every landed batch of the data folder to the store at ``root``.

    The folder's ``stored_prices`` seed a new store; without such a table it starts empty.
    """
    price_store = PriceStore(root)
    with RunLog(spark, price_store, on_step) as log:
        path = tables.path_of(folder, "stored_prices")
        stored = tables.read_stored_prices(spark, folder) if store.exists(spark, path) else spark.createDataFrame([], schemas.PRICES)
        seed_store(spark, price_store, stored, measure=False)
        apply_feed(spark, price_store, tables.read_bar_feed(spark, folder), tables.read_feed_batches(spark, folder), on_step=log.on_step)
    return price_store


def run_wide_ingest(spark: SparkSession, wide: DataFrame, stored: DataFrame, root: str, run_at: str, on_step: Callable = _no_step) -> PriceStore:
    """Merge one wide download of any tickers into the store at ``root``, which ``stored`` seeds if it is new.

    Each downloaded bar replaces the stored one whole and is stamped with ``run_at`` (UTC). The audit gets one row
    for the run; running it again with the same time and file changes nothing. Without any usable close the
    run is audited as failed, and the prices stay as they were.
    """
    price_store = PriceStore(root)
    stamp = F.to_timestamp(F.lit(f"{run_at}+00:00"))
    with RunLog(spark, price_store, on_step) as log:
        seed_store(spark, price_store, stored, measure=False)
        bars = wide_to_long(wide).withColumns({"fetched_at": stamp, "batch_id": F.lit(None).cast("long")})
        bars = store.materialise(spark, bars.dropDuplicates(KEY), price_store.staging)
        n = bars.count()
        log.on_step("clean", n)
        run = store.last_run(spark, price_store.prices) + 1
        record_changes(compare_with_stored(bars, price_store.read_bars(spark)), price_store, run)
        log.on_step("prices")
        bring_up_to_date(spark, price_store, run)
        log.on_step("metrics")
        audit = spark.range(1).select(
            F.lit(f"wide {run_at}").alias("run_id"), stamp.alias("run_at"), F.lit(",".join(wide_columns(wide))).alias("tickers"),
            F.lit(n).cast("long").alias("rows_fetched"), F.lit(n).cast("long").alias("rows_inserted"),
            F.lit("SUCCESS" if n else "FAILED").alias("status"), F.lit(None if n else runs.NO_ROWS_MESSAGE).cast("string").alias("error_msg"),
        )
        store.append_new(spark, price_store.audit, audit, ["run_id"], price_store.staging)
        store.append_new(spark, price_store.messages, runs.run_summaries(audit), ["run_id"], price_store.staging)
        mark_applied(spark, price_store, run)
    return price_store
