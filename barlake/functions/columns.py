"""Scalar column expressions: missing values, rounding, labels and dates.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none evaluates Python per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A landed date text is valid when it starts with an ISO day, alone or
# followed by a space and a time of day.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, infinity included, passes through."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def volume_to_long(c: str | Column) -> Column:
    """Landed volume as shares: NaN, NULL and infinity become 0, fractions truncate toward zero."""
    return F.coalesce(nan_to_null(c).try_cast("long"), F.lit(0).cast("long"))


def parse_day(text: str | Column) -> Column:
    """The calendar day at the start of a landed date text, NULL when the text is not valid."""
    text = col(text)
    return F.when(
        text.rlike(ISO_DAY_PATTERN),
        F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"),
    )


def is_valid_day(text: str | Column) -> Column:
    return parse_day(text).isNotNull()


def round_half_up(c: str | Column, places: int) -> Column:
    """Decimal rounding with halves away from zero.

    The value is taken to ten decimals first, so that a mean stored just below a half still counts as one.
    """
    return F.round(col(c).try_cast("decimal(38,10)"), places).cast("double")


def rsi_zone(rsi: str | Column, high: float = 70.0, low: float = 30.0) -> Column:
    """OVERBOUGHT at or above ``high``, OVERSOLD at or below ``low``, otherwise NONE."""
    rsi = col(rsi)
    return (
        F.when(rsi >= high, F.lit("OVERBOUGHT"))
        .when(rsi <= low, F.lit("OVERSOLD"))
        .otherwise(F.lit("NONE"))
    )


def direction(pct: str | Column) -> Column:
    """UP when the value is zero or more, DOWN otherwise (a missing value included)."""
    return F.when(col(pct) >= 0, F.lit("UP")).otherwise(F.lit("DOWN"))


def exchange(ticker: str | Column) -> Column:
    """The listing a ticker belongs to, read from its symbol.

    Index symbols start with ``^`` (INDEX); Indian listings end in ``.NS``
    (NSE); plain symbols are US listings (US).
    """
    t = col(ticker)
    return (
        F.when(t.startswith("^"), F.lit("INDEX"))
        .when(t.endswith(".NS"), F.lit("NSE"))
        .otherwise(F.lit("US"))
    )


def any_differs(left: str, right: str, columns: list[str]) -> Column:
    """True when any column differs between two aliases, a NULL equalling only a NULL."""
    return reduce(
        lambda a, b: a | b,
        [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns],
    )


def utc_text(ts: str | Column, length: int = 19) -> Column:
    """The first ``length`` characters of ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session time zone.

    It counts from 1970 without a time zone, as local times repeat or are skipped when clocks change.
    """
    since = F.make_dt_interval(secs=F.floor(F.unix_micros(col(ts)) / 1_000_000))
    return F.substring((F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since).cast("string"), 1, length)


def stripped(c: str | Column) -> Column:
    """Text without white space of any kind around it."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")
