"""The vendor's wide multi-ticker layout: one struct column per ticker.

``wide_to_long`` unpivots all ticker columns with one ``explode`` over an
array of (ticker, bar) structs (no per-ticker loop of unions), so a download
with thousands of tickers is still one scan and one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.columns import nan_to_null, volume_to_long
from barlake.schemas import PRICE_VALUES


def ticker_from_column(name: str) -> str:
    """Column name to ticker: upper case, leading ``idx_`` as ``^``, trailing ``_ns`` as ``.NS``."""
    t = name.upper()
    if t.startswith("IDX_"):
        t = "^" + t[4:]
    if t.endswith("_NS"):
        t = t[:-3] + ".NS"
    return t


def wide_to_long(wide: DataFrame, date_col: str = "date") -> DataFrame:
    """One cleaned bar per (row, ticker column) with a close."""
    cols = [c for c in wide.columns if c != date_col]
    long = wide.select(
        date_col,
        F.explode(
            F.array(*[F.struct(F.lit(ticker_from_column(c)).alias("ticker"), F.col(c).alias("bar")) for c in cols])
        ).alias("x"),
    )
    bar = long.select(
        F.col("x.ticker").alias("ticker"), F.to_date(date_col).alias("date"), F.col("x.bar").alias("bar")
    ).filter(F.col("bar").isNotNull())
    out = bar.select(
        "ticker",
        "date",
        *[nan_to_null(F.col(f"bar.{c}")).alias(c) for c in PRICE_VALUES],
        volume_to_long(F.col("bar.volume")).alias("volume"),
    )
    return out.filter(F.col("close").isNotNull())


def union_feeds(clean: DataFrame, wide_long: DataFrame) -> DataFrame:
    """Cleaned bars of both layouts, tagged by source, every row kept."""
    cols = ["ticker", "date", *PRICE_VALUES, "volume"]
    return clean.select(F.lit("feed").alias("source"), *cols).unionByName(
        wide_long.select(F.lit("wide").alias("source"), *cols)
    )


def wide_columns(wide: DataFrame, date_col: str = "date") -> dict[str, str]:
    """Ticker -> column name for the ticker columns of a wide download, in column order."""
    return {ticker_from_column(c): c for c in wide.columns if c != date_col}
