"""How the price table came to be: versions of each bar, past snapshots, missing days, weeks and suspect values.

Each bar's deliveries are compared within its own (ticker, date), so groups hold as many rows as one bar
has deliveries. Past snapshots are worked out only for days on which something landed for a ticker, from
its last bars as they were known then; on all other days the snapshot before still stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.columns import any_differs, exchange, utc_text
from barlake.operators.indicators import compute_metrics
from barlake.operators.reports import snapshot_rows
from barlake.schemas import BAR_VALUES, KEY
from barlake.session import spread

#: Bars that the indicators of a snapshot look back on, the latest included.
SNAPSHOT_BARS = 50


def bar_versions(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Every version of each bar, with the times from and until when it was current.

    The stored row comes first, then the deliveries in the order of their requests. A delivery with the
    same values as the one before it starts no version. The last version has no ``valid_to``.
    """
    columns = [*KEY, "batch_id", *BAR_VALUES]
    rows = stored.withColumn("batch_id", F.lit(None).cast("long")).select(*columns, F.col("fetched_at").alias("valid_from"))
    rows = rows.unionByName(delivered.select(*columns, F.col("requested_at").alias("valid_from")))
    requested = F.when(F.col("batch_id").isNotNull(), F.col("valid_from"))
    w = Window.partitionBy(*KEY).orderBy(requested.asc_nulls_first(), F.asc_nulls_first("batch_id"))
    before = F.lag(F.struct(*BAR_VALUES)).over(w)
    rows = rows.select(*columns, "valid_from", F.struct(*BAR_VALUES).alias("own"), before.alias("before"), F.row_number().over(w).alias("place"))
    changed = rows.filter((F.col("place") == 1) | any_differs("own", "before", BAR_VALUES))
    w = Window.partitionBy(*KEY).orderBy("place")
    version, until = F.row_number().over(w).alias("version"), F.lead("valid_from").over(w).alias("valid_to")
    return changed.select(*KEY, version, "batch_id", *BAR_VALUES, "valid_from", until)


def known_closes(stored: DataFrame, clean: DataFrame, batches: DataFrame, count: int) -> DataFrame:
    """``ticker, date, close, since, until``: which close of each bar was known from one run day to before another.

    Files count from the UTC day they landed on, and from the first run day at the earliest, as stored rows do.
    Of what had landed the latest request wins. ``count`` is about the number of bars.
    """
    first_day = F.lit(batches.agg(F.min("as_of")).first()[0]).cast("date")
    landed = batches.select("batch_id", "requested_at", utc_text("landed_at", 10).cast("date").alias("since"))
    order = F.struct("requested_at", "batch_id")
    rows = clean.select("batch_id", *KEY, "close").join(landed, "batch_id").select(*KEY, "since", order.alias("order"), "close")
    none = F.lit(None).cast(rows.schema["order"].dataType)
    rows = rows.unionByName(stored.select(*KEY, F.lit(None).cast("date").alias("since"), none.alias("order"), "close"))
    rows = spread(rows.withColumn("since", F.greatest("since", first_day)), count, *KEY)
    best = rows.groupBy(*KEY, "since").agg(F.max(F.struct("order", "close")).alias("best"))
    w = Window.partitionBy(*KEY).orderBy("since")
    best = best.select(*KEY, "since", F.max("best").over(w).alias("best"))
    news = best.withColumn("before", F.lag("best").over(w)).filter(~F.col("best").eqNullSafe(F.col("before")))
    return news.select(*KEY, F.col("best.close").alias("close"), "since", F.lead("since").over(w).alias("until"))


def snapshot_history(stored: DataFrame, clean: DataFrame, batches: DataFrame) -> DataFrame:
    """The latest snapshot as it stood at the end of each run day, from the files landed by then.

    For each ticker and day with news its last bars known on that day are taken from one array of all its
    closes, which has as many entries as the ticker has bars and restatements.
    """
    count = stored.count() + clean.count()
    closes = spread(known_closes(stored, clean, batches, count), count, "ticker")
    bar = F.struct("date", "close", "since", "until")
    tickers = closes.groupBy("ticker").agg(F.sort_array(F.collect_list(bar), False).alias("bars"), F.collect_set("since").alias("days"))
    days = tickers.select("ticker", "bars", F.explode("days").alias("day"), F.array_sort("days").alias("days"))
    known = F.filter("bars", lambda b: (b["since"] <= F.col("day")) & (b["until"].isNull() | (b["until"] > F.col("day"))))
    until = F.get("days", F.array_position("days", F.col("day")).cast("int"))
    bars = days.select("ticker", "day", until.alias("next_day"), F.posexplode(F.slice(known, 1, SNAPSHOT_BARS)).alias("back", "bar"))
    bars = bars.select("ticker", "day", "next_day", "back", "bar.date", "bar.close", F.lit(None).cast("long").alias("volume"))
    measured = compute_metrics(bars, partition=["ticker", "day"], keep=("next_day", "back", "close"))
    last = snapshot_rows(measured.filter("back = 0"), "day", "next_day")

    run_days = batches.select("as_of").distinct()
    last_day = F.lit(batches.agg(F.max("as_of")).first()[0]).cast("date")
    stands = F.sequence("day", F.greatest("day", F.coalesce(F.date_sub("next_day", 1), last_day)))
    return last.filter(F.col("day") <= last_day).withColumn("as_of", F.explode(stands)).join(run_days, "as_of").select("as_of", *[c for c in last.columns if c not in ("day", "next_day")])


def missing_bars(prices: DataFrame) -> DataFrame:
    """Trading days of its exchange on which a ticker has no bar between its first and last one, as ranges.

    An exchange trades on the days on which any of its tickers has a bar. Days are numbered for each exchange,
    so a range is a gap in the numbers of a ticker's bars, and complete tickers cost nothing more.
    """
    bars = prices.filter(~F.col("ticker").startswith("^")).select("ticker", exchange("ticker").alias("exchange"), "date")
    w = Window.partitionBy("exchange").orderBy("date")
    days = bars.select("exchange", "date").distinct()
    days = days.select("exchange", "date", F.row_number().over(w).alias("n"), F.lag("date").over(w).alias("before"), F.lead("date").over(w).alias("after"))
    w = Window.partitionBy("ticker").orderBy("date")
    placed = bars.join(days, ["exchange", "date"]).withColumn("last", F.lag(F.struct("n", "after")).over(w))
    n_days = (F.col("n") - F.col("last.n") - 1).cast("long")
    gaps = placed.filter(n_days > 0)
    return gaps.select("ticker", "exchange", F.col("last.after").alias("from_date"), F.col("before").alias("to_date"), n_days.alias("n_days"))


def stamped_metrics(prices: DataFrame) -> DataFrame:
    """The indicators of each bar with ``computed_at``, the time of the last run that computed them.

    A run computes a ticker's indicators anew from the earliest date it delivers, so a row is as new as the
    newest bar up to its date.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    measured = compute_metrics(prices, keep=("fetched_at",))
    return measured.withColumn("computed_at", F.max("fetched_at").over(w)).drop("fetched_at")


def weekly_bars(prices: DataFrame) -> DataFrame:
    """One bar per ticker and week from Monday to Sunday, with the number of daily bars in it.

    Open is that of the first day and the closes are those of the last, null where these are null.
    """
    first = F.min(F.struct("date", "open"))
    last = F.max(F.struct("date", "close", "adj_close"))
    return prices.groupBy("ticker", F.trunc("date", "week").alias("week")).agg(
        first["open"].alias("open"), F.max("high").alias("high"), F.min("low").alias("low"), last["close"].alias("close"),
        last["adj_close"].alias("adj_close"), F.sum("volume").alias("volume"), F.count("*").alias("n_bars"),
    )


def suspect_bars(prices: DataFrame) -> DataFrame:
    """Bars with values that cannot be right, once for each rule that they break.

    NOT_POSITIVE: a price of zero or less. OUT_OF_RANGE: high below low, or open or close outside them.
    LONE_JUMP: a close more than twice, or less than half, both that of the bar before and that of the next.
    A comparison with a null breaks no rule.
    """
    values = ["open", "high", "low", "close", "adj_close"]
    w = Window.partitionBy("ticker").orderBy("date")
    bars = prices.select(*KEY, *values, F.lag("close").over(w).alias("before"), F.lead("close").over(w).alias("after"))
    opened, high, low, close, _, before, after = (F.col(c) for c in [*values, "before", "after"])
    not_positive = F.least(*values) <= 0
    out_of_range = (high < low) | (opened < low) | (opened > high) | (close < low) | (close > high)
    jump = ((close > 2 * before) & (close > 2 * after)) | ((2 * close < before) & (2 * close < after))
    rules = {"NOT_POSITIVE": not_positive, "OUT_OF_RANGE": out_of_range, "LONE_JUMP": jump}
    broken = F.array_compact(F.array(*[F.when(found, F.lit(rule)) for rule, found in rules.items()]))
    return bars.select(*KEY, F.explode(broken).alias("rule"), *values)
