"""Ad-hoc SQL over the price, metrics and audit tables and the two reporting views.

``register_tables`` makes the tables queryable by name (safe to repeat) and
``query`` runs Spark SQL with ``:name`` parameters, which may also appear in
``LIMIT``.  Parameters are bound by Spark, never pasted into the text.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import reports
from barlake.plans.market import Market


def register_tables(spark: SparkSession, folder: str) -> None:
    """Register ``stock_prices``, ``stock_metrics``, ``pipeline_runs`` and the views."""
    m = Market(spark, folder)
    m.prices.createOrReplaceTempView("stock_prices")
    m.metrics.createOrReplaceTempView("stock_metrics")
    m.run_log.createOrReplaceTempView("pipeline_runs")
    reports.latest_prices(m.prices).createOrReplaceTempView("latest_prices")
    m.joined.createOrReplaceTempView("price_with_metrics")


def query(spark: SparkSession, sql: str, params: dict[str, Any] | None = None) -> DataFrame:
    """Run Spark SQL with named ``:name`` parameters."""
    return spark.sql(sql, args=params or {})


# A parameterised report over every ticker: bar count, last date, mean RSI and
# how many days closed in each RSI zone.
RSI_ZONE_DAYS_SQL = """
SELECT p.ticker, count(*) AS n_bars, max(p.date) AS last_date, avg(m.rsi_14) AS avg_rsi,
       count_if(m.rsi_14 >= :high) AS n_overbought, count_if(m.rsi_14 <= :low) AS n_oversold
FROM stock_prices p LEFT JOIN stock_metrics m ON p.ticker = m.ticker AND p.date = m.date
GROUP BY p.ticker
"""


def sql_query(spark: SparkSession, folder: str) -> DataFrame:
    """Register the tables and run the RSI zone report with thresholds 70 and 30 as parameters."""
    register_tables(spark, folder)
    return query(spark, RSI_ZONE_DAYS_SQL, {"high": 70.0, "low": 30.0})
