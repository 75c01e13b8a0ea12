"""Independent DuckDB statements for the jobs in ``barlake.jobs``, used as test oracles.

Each constant is a complete statement over the source tables registered as
views under their own names (``bar_feed``, ``feed_batches``, ``stored_prices``,
``run_log``, ``watchlists``).  They restate the job definitions in plain SQL so
that the Spark plans can be checked against a second engine.
"""

from __future__ import annotations

# DuckDB may evaluate NaN tests wrongly when they are pushed into a Parquet
# scan, so NaN is recognised by its text form instead of with ``isnan``.
#
# Shared common table expressions: cleaned bars, winning deliveries, the final
# price table and its eight indicators.
_BASE = r"""
WITH feed AS (
  SELECT *,
    CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$')
         THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END AS day
  FROM bar_feed
),
bad AS (SELECT batch_id, ticker FROM feed GROUP BY batch_id, ticker HAVING bool_or(day IS NULL)),
clean_bars AS (
  SELECT DISTINCT ON (batch_id, ticker, day)
    batch_id, ticker, day AS date,
    CASE WHEN (lower(open::VARCHAR) LIKE '%nan') THEN NULL ELSE open END AS open,
    CASE WHEN (lower(high::VARCHAR) LIKE '%nan') THEN NULL ELSE high END AS high,
    CASE WHEN (lower(low::VARCHAR) LIKE '%nan') THEN NULL ELSE low END AS low,
    close,
    CASE WHEN (lower(adj_close::VARCHAR) LIKE '%nan') THEN NULL ELSE adj_close END AS adj_close,
    COALESCE(CAST(trunc(CASE WHEN (lower(volume::VARCHAR) LIKE '%nan') THEN NULL ELSE volume END) AS BIGINT), 0) AS volume,
    landed_at
  FROM feed f
  WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.batch_id = f.batch_id AND b.ticker = f.ticker)
    AND close IS NOT NULL AND NOT (lower(close::VARCHAR) LIKE '%nan')
),
delivered AS (
  SELECT c.*, b.requested_at FROM clean_bars c JOIN feed_batches b USING (batch_id)
),
winners AS (
  SELECT * FROM delivered
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY requested_at DESC, batch_id DESC) = 1
),
prices AS (
  SELECT ticker, date, open, high, low, close, adj_close, volume, fetched_at FROM stored_prices s
  WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.ticker = s.ticker AND w.date = s.date)
  UNION ALL
  SELECT ticker, date, open, high, low, close, adj_close, volume, requested_at AS fetched_at FROM winners
),
m0 AS (
  SELECT ticker, date, close, volume,
    close / NULLIF(lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS daily_return,
    close - lag(close) OVER (PARTITION BY ticker ORDER BY date) AS d
  FROM prices
),
m1 AS (
  SELECT *, CASE WHEN d > 0 THEN d WHEN d <= 0 THEN 0.0 END AS gain,
            CASE WHEN d < 0 THEN -d WHEN d >= 0 THEN 0.0 END AS loss
  FROM m0
),
m2 AS (
  SELECT ticker, date, daily_return,
    CASE WHEN count(daily_return) OVER w7 = 7 THEN list_stddev_samp(list(daily_return) OVER w7) END AS volatility_7d,
    CASE WHEN count(daily_return) OVER w30 = 30 THEN list_stddev_samp(list(daily_return) OVER w30) END AS volatility_30d,
    CASE WHEN count(close) OVER w10 = 10 THEN avg(close) OVER w10 END AS sma_10,
    CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma_50,
    CASE WHEN count(close) OVER w200 = 200 THEN avg(close) OVER w200 END AS sma_200,
    CASE WHEN count(gain) OVER w14 = 14 THEN avg(gain) OVER w14 END AS g,
    CASE WHEN count(loss) OVER w14 = 14 THEN avg(loss) OVER w14 END AS l,
    CASE WHEN count(volume) OVER w10 = 10 THEN avg(volume) OVER w10 END AS volume_avg_10
  FROM m1
  WINDOW w7 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w10 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w30 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         w200 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
),
metrics AS (
  SELECT ticker, date, daily_return, volatility_7d, volatility_30d, sma_10, sma_50, sma_200,
    CASE WHEN l <> 0 THEN 100 - 100 / (1 + g / l) END AS rsi_14, volume_avg_10
  FROM m2
),
joined AS (
  SELECT p.ticker, p.date, p.open, p.high, p.low, p.close, p.volume, m.daily_return, m.sma_10,
    m.sma_50, m.sma_200, m.volatility_7d, m.volatility_30d, m.rsi_14
  FROM prices p LEFT JOIN metrics m USING (ticker, date)
),
latest AS (
  SELECT * FROM prices QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1
)
"""

CLEAN_BARS_SQL = _BASE + "SELECT batch_id, ticker, date, open, high, low, close, adj_close, volume, landed_at FROM clean_bars"

FINAL_PRICES_SQL = _BASE + "SELECT * FROM prices"

COMPUTE_METRICS_SQL = _BASE + "SELECT * FROM metrics"

PRICE_WITH_METRICS_SQL = _BASE + "SELECT * FROM joined"

ROW_COUNT_SQL = _BASE + "SELECT count(*) AS n FROM prices"

LAST_DATES_SQL = _BASE + "SELECT ticker, max(date) AS max_date FROM prices GROUP BY ticker"

LATEST_PRICES_SQL = _BASE + "SELECT * FROM latest"

LATEST_SNAPSHOT_SQL = _BASE + """
SELECT ticker, date, round(close, 2) AS close, round(daily_return * 100, 2) AS daily_ret_pct,
  round(sma_10, 2) AS sma_10, round(sma_50, 2) AS sma_50, round(rsi_14, 1) AS rsi_14,
  round(volatility_30d * 100, 2) AS vol_30d_pct,
  CASE WHEN round(rsi_14, 1) >= 70 THEN 'OVERBOUGHT' WHEN round(rsi_14, 1) <= 30 THEN 'OVERSOLD' ELSE 'NONE' END AS rsi_zone,
  CASE WHEN round(daily_return * 100, 2) >= 0 THEN 'UP' ELSE 'DOWN' END AS direction
FROM latest LEFT JOIN metrics USING (ticker, date)
"""

VOLUME_SPIKES_SQL = _BASE + """
SELECT ticker, date, close, volume, volume_avg_10, volume > 2 * volume_avg_10 AS is_spike
FROM prices JOIN metrics USING (ticker, date) WHERE volume_avg_10 IS NOT NULL
"""

SPIKE_COUNTS_SQL = _BASE + """
SELECT t.ticker, COALESCE(s.n, 0)::BIGINT AS n_spikes
FROM (SELECT DISTINCT ticker FROM prices) t
LEFT JOIN (SELECT ticker, count(*) AS n FROM prices JOIN metrics USING (ticker, date)
           WHERE volume_avg_10 IS NOT NULL AND volume > 2 * volume_avg_10 GROUP BY ticker) s USING (ticker)
"""

REBASE_SQL = _BASE + """
SELECT ticker, date, close,
  close / NULLIF(first(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) * 100 AS rebased
FROM prices
"""

ANNUALISED_VOLATILITY_SQL = _BASE + """
SELECT ticker, avg_vol, avg_vol * sqrt(252) * 100 AS ann_vol,
  CAST(row_number() OVER (ORDER BY avg_vol DESC, ticker) AS INTEGER) AS rank
FROM (SELECT ticker, avg(volatility_30d) AS avg_vol FROM metrics WHERE volatility_30d IS NOT NULL GROUP BY ticker)
"""

EXCESS_RETURNS_SQL = _BASE + """
SELECT m.ticker, m.date, m.daily_return, b.daily_return AS benchmark_return,
  m.daily_return - b.daily_return AS excess_return
FROM metrics m JOIN metrics b ON b.ticker = '^TMX' AND b.date = m.date
WHERE m.ticker <> '^TMX' AND m.daily_return IS NOT NULL AND b.daily_return IS NOT NULL
"""

RETURN_CORRELATION_SQL = _BASE + """
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_dates,
  CASE WHEN count(*) >= 2 AND stddev_samp(a.daily_return) > 0 AND stddev_samp(b.daily_return) > 0
       THEN corr(a.daily_return, b.daily_return) END AS corr
FROM metrics a JOIN metrics b ON a.date = b.date AND a.ticker < b.ticker
WHERE a.daily_return IS NOT NULL AND b.daily_return IS NOT NULL
GROUP BY a.ticker, b.ticker
"""

MONTHLY_RETURNS_SQL = _BASE + """
SELECT ticker, month, n_bars, last_close,
  last_close / NULLIF(lag(last_close) OVER (PARTITION BY ticker ORDER BY month), 0) - 1 AS month_return
FROM (SELECT ticker, date_trunc('month', date)::DATE AS month, count(*) AS n_bars,
             arg_max(close, date) AS last_close FROM prices GROUP BY ALL)
"""

HISTORY_GAPS_SQL = _BASE + """
SELECT ticker, prev_date, date, CAST(date - prev_date AS INTEGER) AS days_apart FROM (
  SELECT ticker, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS prev_date, date FROM prices)
WHERE prev_date IS NOT NULL AND date - prev_date > 5
"""

DAILY_BREADTH_SQL = _BASE + """
SELECT date, count(*) AS n_tickers, count(*) FILTER (daily_return > 0) AS n_up,
  count(*) FILTER (daily_return < 0) AS n_down, count(*) FILTER (daily_return = 0) AS n_flat,
  count(sma_50) AS n_with_sma50, count(*) FILTER (sma_50 IS NOT NULL AND close > sma_50) AS n_above_sma50,
  100.0 * count(*) FILTER (sma_50 IS NOT NULL AND close > sma_50) / NULLIF(count(sma_50), 0) AS pct_above_sma50
FROM joined WHERE ticker <> '^TMX' GROUP BY date
"""

EXCHANGE_BREADTH_SQL = _BASE + """,
listed AS (
  SELECT *, CASE WHEN ticker LIKE '^%' THEN 'INDEX' WHEN ticker LIKE '%.NS' THEN 'NSE' ELSE 'US' END AS exchange
  FROM joined
)
SELECT date, exchange, count(*) AS n_tickers, count(*) FILTER (daily_return > 0) AS n_up,
  count(*) FILTER (daily_return < 0) AS n_down, count(*) FILTER (daily_return = 0) AS n_flat,
  count(sma_50) AS n_with_sma50, count(*) FILTER (sma_50 IS NOT NULL AND close > sma_50) AS n_above_sma50,
  100.0 * count(*) FILTER (sma_50 IS NOT NULL AND close > sma_50) / NULLIF(count(sma_50), 0) AS pct_above_sma50
FROM listed WHERE exchange <> 'INDEX' GROUP BY date, exchange
"""

UPSERT_PRICES_SQL = _BASE + """
SELECT w.ticker, w.date, w.batch_id,
  CASE WHEN s.ticker IS NULL THEN 'INSERT'
       WHEN w.open IS DISTINCT FROM s.open OR w.high IS DISTINCT FROM s.high OR w.low IS DISTINCT FROM s.low
         OR w.close IS DISTINCT FROM s.close OR w.adj_close IS DISTINCT FROM s.adj_close
         OR w.volume IS DISTINCT FROM s.volume THEN 'UPDATE'
       ELSE 'UNCHANGED' END AS action
FROM winners w LEFT JOIN stored_prices s USING (ticker, date)
"""

QUARANTINE_BARS_SQL = _BASE + """
SELECT batch_id, ticker, date AS date_text,
  CASE WHEN (lower(open::VARCHAR) LIKE '%nan') THEN NULL ELSE open END AS open,
  CASE WHEN (lower(high::VARCHAR) LIKE '%nan') THEN NULL ELSE high END AS high,
  CASE WHEN (lower(low::VARCHAR) LIKE '%nan') THEN NULL ELSE low END AS low,
  CASE WHEN (lower(close::VARCHAR) LIKE '%nan') THEN NULL ELSE close END AS close,
  CASE WHEN (lower(adj_close::VARCHAR) LIKE '%nan') THEN NULL ELSE adj_close END AS adj_close,
  CASE WHEN (lower(volume::VARCHAR) LIKE '%nan') THEN NULL ELSE volume END AS volume,
  CASE WHEN b.batch_id IS NOT NULL THEN 'PARSE_ERROR' ELSE 'NO_CLOSE' END AS reason,
  count(*) AS n_copies
FROM feed f LEFT JOIN bad b USING (batch_id, ticker)
WHERE b.batch_id IS NOT NULL OR f.close IS NULL OR (lower(f.close::VARCHAR) LIKE '%nan')
GROUP BY ALL
"""

TICKER_STATUS_SQL = _BASE + """
SELECT r.batch_id, r.ticker, COALESCE(s.n_rows, 0) AS n_rows,
  CASE WHEN s.invalid THEN 'PARSE_ERROR' WHEN COALESCE(s.n_rows, 0) = 0 THEN 'NO_DATA' ELSE 'OK' END AS status
FROM (SELECT DISTINCT batch_id, unnest(requested) AS ticker FROM feed_batches) r
LEFT JOIN (SELECT batch_id, ticker,
             count(DISTINCT date) FILTER (close IS NOT NULL AND NOT (lower(close::VARCHAR) LIKE '%nan')) AS n_rows,
             bool_or(day IS NULL) AS invalid
           FROM feed GROUP BY batch_id, ticker) s USING (batch_id, ticker)
"""

RUN_OUTCOMES_SQL = """
SELECT run_id, sum(copies)::BIGINT AS n_rows, count(*) AS attempts, min(run_at) AS first_run_at,
  max(run_at) AS last_run_at, arg_max(status, (run_at, status)) AS final_status,
  bool_or(status = 'SUCCESS') AS completed
FROM (SELECT run_id, run_at, tickers, rows_fetched, rows_inserted, status, error_msg, count(*) AS copies
      FROM run_log GROUP BY ALL)
GROUP BY run_id
"""

WATCHLIST_MEMBERS_SQL = """
SELECT list_id, min(trim(list_name)) AS list_name, upper(trim(ticker)) AS ticker, min(added_at) AS added_at
FROM watchlists WHERE removed_at IS NULL GROUP BY list_id, upper(trim(ticker))
"""

LATE_BATCHES_SQL = """
SELECT i.batch_id, i.requested_at, i.landed_at,
  CAST(floor(epoch_us(i.landed_at) / 1e6 - epoch_us(i.requested_at) / 1e6) AS BIGINT) AS delay_seconds,
  count(*) AS n_overtaken
FROM feed_batches i JOIN feed_batches j
  ON (j.requested_at > i.requested_at OR (j.requested_at = i.requested_at AND j.batch_id > i.batch_id))
 AND j.landed_at < i.landed_at
GROUP BY ALL
"""

READ_BARS_SQL = _BASE + """
SELECT ticker, date, open, high, low, close, adj_close, volume FROM prices
WHERE date >= DATE '2026-01-01' - INTERVAL 90 DAY AND date < DATE '2026-01-01'
"""

MOVING_AVERAGES_SQL = _BASE + "SELECT ticker, date, close, sma_10, sma_50, sma_200 FROM joined"

CANDLES_SQL = _BASE + """
SELECT ticker, date, open, high, low, close,
  CASE WHEN open IS NULL THEN NULL ELSE close >= open END AS bullish,
  abs(close - open) AS body_height,
  CASE WHEN open IS NULL THEN NULL ELSE least(open, close) END AS body_bottom,
  low AS wick_low, high AS wick_high
FROM prices QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) <= 60
"""

STALE_TICKERS_SQL = _BASE + """
SELECT ticker, max_date, CAST(newest - max_date AS INTEGER) AS days_behind
FROM (SELECT ticker, max(date) AS max_date FROM prices GROUP BY ticker),
     (SELECT max(date) AS newest FROM prices)
WHERE max_date < newest
"""

BATCH_AUDIT_SQL = _BASE + """,
status AS (
  SELECT r.batch_id, r.ticker,
    CASE WHEN s.invalid THEN 'PARSE_ERROR' WHEN COALESCE(s.n_rows, 0) = 0 THEN 'NO_DATA' ELSE 'OK' END AS status
  FROM (SELECT DISTINCT batch_id, unnest(requested) AS ticker FROM feed_batches) r
  LEFT JOIN (SELECT batch_id, ticker,
               count(DISTINCT date) FILTER (close IS NOT NULL AND NOT (lower(close::VARCHAR) LIKE '%nan')) AS n_rows,
               bool_or(day IS NULL) AS invalid
             FROM feed GROUP BY batch_id, ticker) s USING (batch_id, ticker)
),
n AS (SELECT batch_id, count(*) AS n FROM clean_bars GROUP BY batch_id),
bad_batches AS (SELECT batch_id, bool_or(status <> 'OK') AS some_bad FROM status GROUP BY batch_id)
SELECT b.batch_id AS run_id, b.requested_at AS run_at, array_to_string(b.requested, ',') AS tickers,
  COALESCE(n.n, 0) AS rows_fetched, COALESCE(n.n, 0) AS rows_inserted,
  CASE WHEN COALESCE(n.n, 0) = 0 THEN 'FAILED' WHEN COALESCE(bb.some_bad, false) THEN 'PARTIAL' ELSE 'SUCCESS' END AS status,
  CASE WHEN COALESCE(n.n, 0) = 0 THEN 'No data fetched for any ticker' END AS error_msg,
  COALESCE(n.n, 0) > 0 AND NOT COALESCE(bb.some_bad, false) AS run_ok
FROM feed_batches b LEFT JOIN n USING (batch_id) LEFT JOIN bad_batches bb USING (batch_id)
"""

LATE_CORRECTIONS_SQL = _BASE + """
SELECT s.ticker, s.date, w.batch_id, s.open AS old_open, w.open AS new_open, s.close AS old_close,
  w.close AS new_close, s.adj_close AS old_adj_close, w.adj_close AS new_adj_close,
  s.volume AS old_volume, w.volume AS new_volume
FROM stored_prices s JOIN winners w USING (ticker, date)
WHERE w.open IS DISTINCT FROM s.open OR w.high IS DISTINCT FROM s.high OR w.low IS DISTINCT FROM s.low
   OR w.close IS DISTINCT FROM s.close OR w.adj_close IS DISTINCT FROM s.adj_close
   OR w.volume IS DISTINCT FROM s.volume
"""

RESTATED_BAR_COUNTS_SQL = _BASE + """,
versions AS (
  SELECT ticker, date, batch_id, open, high, low, close, adj_close, volume, requested_at AS o1, batch_id AS o2 FROM delivered
  UNION ALL
  SELECT ticker, date, NULL, open, high, low, close, adj_close, volume, NULL, NULL FROM stored_prices
),
cmp AS (
  SELECT batch_id,
    lag(1) OVER w AS has_prev,
    (lag(open) OVER w IS DISTINCT FROM open OR lag(high) OVER w IS DISTINCT FROM high
     OR lag(low) OVER w IS DISTINCT FROM low OR lag(close) OVER w IS DISTINCT FROM close
     OR lag(adj_close) OVER w IS DISTINCT FROM adj_close OR lag(volume) OVER w IS DISTINCT FROM volume) AS differs
  FROM versions
  WINDOW w AS (PARTITION BY ticker, date ORDER BY o1 ASC NULLS FIRST, o2 ASC NULLS FIRST)
),
c AS (
  SELECT batch_id, count(*) AS n_delivered, count(*) FILTER (has_prev IS NULL) AS n_new,
    count(*) FILTER (has_prev IS NOT NULL AND differs) AS n_restated,
    count(*) FILTER (has_prev IS NOT NULL AND NOT differs) AS n_same
  FROM cmp WHERE batch_id IS NOT NULL GROUP BY batch_id
)
SELECT b.batch_id, COALESCE(n_delivered, 0) AS n_delivered, COALESCE(n_new, 0) AS n_new,
  COALESCE(n_restated, 0) AS n_restated, COALESCE(n_same, 0) AS n_same
FROM feed_batches b LEFT JOIN c USING (batch_id)
"""

FEED_COVERAGE_SQL = (
    "SELECT ticker, count(*) AS n_requests, count(*) FILTER (status = 'PARSE_ERROR') AS n_parse_errors, "
    "max(requested_at) AS last_requested FROM (" + TICKER_STATUS_SQL + ") st JOIN feed_batches USING (batch_id) "
    "GROUP BY ticker HAVING count(*) FILTER (status = 'OK') = 0"
)

PERIOD_SUMMARY_SQL = _BASE + """
SELECT ticker, annualised_return_pct, avg_rsi, period_low, period_high, trading_days,
  CAST(row_number() OVER (ORDER BY annualised_return_pct DESC NULLS FIRST, ticker) AS INTEGER) AS rank
FROM (SELECT ticker, round(avg(daily_return) * 252 * 100, 2) AS annualised_return_pct,
        round(avg(rsi_14), 1) AS avg_rsi, round(min(close), 2) AS period_low, round(max(close), 2) AS period_high,
        count(*) AS trading_days
      FROM joined WHERE close IS NOT NULL GROUP BY ticker)
"""

GAINERS_LOSERS_SQL = _BASE + """
SELECT ticker, round(close, 2) AS close, round(daily_return * 100, 2) AS change_pct, round(rsi_14, 1) AS rsi,
  CASE WHEN round(daily_return * 100, 2) >= 0 THEN 'UP' ELSE 'DOWN' END AS direction,
  CAST(row_number() OVER (ORDER BY daily_return DESC, ticker) AS INTEGER) AS rank
FROM latest JOIN metrics USING (ticker, date) WHERE daily_return IS NOT NULL
"""

RECENT_RUNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY run_at DESC, run_id) AS INTEGER) AS rank, run_id, run_at, status,
  rows_fetched, rows_inserted, error_msg, COALESCE(status = 'SUCCESS', false) AS run_ok
FROM run_log ORDER BY run_at DESC, run_id LIMIT 20
"""

BENCHMARK_BETA_SQL = _BASE + """
SELECT m.ticker, count(*) AS n_dates,
  CASE WHEN count(*) >= 2 AND var_samp(b.daily_return) <> 0
       THEN covar_samp(m.daily_return, b.daily_return) / var_samp(b.daily_return) END AS beta,
  CASE WHEN count(*) >= 2 AND stddev_samp(b.daily_return) <> 0 AND stddev_samp(m.daily_return) <> 0
       THEN corr(m.daily_return, b.daily_return) END AS corr
FROM metrics m JOIN metrics b ON b.ticker = '^TMX' AND b.date = m.date
WHERE m.ticker <> '^TMX' AND m.daily_return IS NOT NULL AND b.daily_return IS NOT NULL
GROUP BY m.ticker
"""

_SIGNAL_ROWS = """,
sig0 AS (
  SELECT ticker, date, close, sma_10, sma_50, round(sma_10, 8) > round(sma_50, 8) AS above
  FROM joined WHERE sma_10 IS NOT NULL AND sma_50 IS NOT NULL
),
sig AS (
  SELECT *, CASE WHEN above AND NOT lag(above) OVER w THEN 'BUY'
                 WHEN NOT above AND lag(above) OVER w THEN 'SELL' END AS signal,
    above <> lag(above) OVER w AS crossed
  FROM sig0 WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
"""

CROSSOVER_SIGNALS_SQL = _BASE + _SIGNAL_ROWS + "SELECT ticker, date, close, sma_10, sma_50, above, signal FROM sig"

CROSSING_FLAGS_SQL = _BASE + _SIGNAL_ROWS + "SELECT ticker, date, above, crossed FROM sig"

SIGNAL_COUNTS_SQL = _BASE + _SIGNAL_ROWS + """
SELECT t.ticker, COALESCE(n_buy, 0) AS n_buy, COALESCE(n_sell, 0) AS n_sell
FROM (SELECT DISTINCT ticker FROM prices) t
LEFT JOIN (SELECT ticker, count(*) FILTER (signal = 'BUY') AS n_buy, count(*) FILTER (signal = 'SELL') AS n_sell
           FROM sig GROUP BY ticker) c USING (ticker)
"""

ACTIVE_SIGNALS_SQL = _BASE + _SIGNAL_ROWS + """
SELECT ticker, date, signal FROM sig WHERE signal IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1
"""

_SNAPSHOT_ROWS = """,
snap AS (
  SELECT ticker, date, round(close, 2) AS close, round(daily_return * 100, 2) AS daily_ret_pct,
    round(sma_10, 2) AS sma_10, round(sma_50, 2) AS sma_50, round(rsi_14, 1) AS rsi_14,
    round(volatility_30d * 100, 2) AS vol_30d_pct,
    CASE WHEN round(rsi_14, 1) >= 70 THEN 'OVERBOUGHT' WHEN round(rsi_14, 1) <= 30 THEN 'OVERSOLD' ELSE 'NONE' END AS rsi_zone,
    CASE WHEN round(daily_return * 100, 2) >= 0 THEN 'UP' ELSE 'DOWN' END AS direction
  FROM latest LEFT JOIN metrics USING (ticker, date)
),
members AS (
  SELECT list_id, min(trim(list_name)) AS list_name, upper(trim(ticker)) AS ticker, min(added_at) AS added_at
  FROM watchlists WHERE removed_at IS NULL GROUP BY list_id, upper(trim(ticker))
)
"""

RSI_ZONE_COUNTS_SQL = _BASE + _SNAPSHOT_ROWS + """
SELECT z.rsi_zone, COALESCE(n, 0) AS n
FROM (VALUES ('OVERBOUGHT'), ('OVERSOLD'), ('NONE')) z(rsi_zone)
LEFT JOIN (SELECT rsi_zone, count(*) AS n FROM snap GROUP BY rsi_zone) c USING (rsi_zone)
"""

WATCHLIST_SNAPSHOT_SQL = _BASE + _SNAPSHOT_ROWS + """
SELECT m.list_id, m.list_name, s.* FROM members m JOIN snap s USING (ticker)
"""

UNIVERSE_BARS_SQL = _BASE + """
SELECT * FROM prices WHERE ticker IN (SELECT upper(trim(ticker)) FROM watchlists WHERE removed_at IS NULL)
"""

WATCHLIST_PERFORMANCE_SQL = _BASE + """,
members AS (SELECT DISTINCT list_id, upper(trim(ticker)) AS ticker FROM watchlists WHERE removed_at IS NULL),
daily AS (
  SELECT list_id, date, count(*) AS n_members, avg(daily_return) AS list_return
  FROM metrics JOIN members USING (ticker) WHERE daily_return IS NOT NULL GROUP BY list_id, date
)
SELECT list_id, date, n_members, list_return,
  exp(sum(ln(1 + list_return)) OVER (PARTITION BY list_id ORDER BY date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS growth
FROM daily
"""

ADJUSTED_METRICS_SQL = _BASE.replace(
    "FROM prices\n),\nm1", "FROM (SELECT ticker, date, adj_close AS close, volume FROM prices)\n),\nm1"
) + "SELECT * FROM metrics"

LOOKBACK_METRICS_SQL = _BASE.replace(
    "FROM prices\n),\nm1",
    "FROM prices WHERE date >= DATE '2026-01-01' - INTERVAL 90 DAY AND date < DATE '2026-01-01'\n),\nm1",
) + "SELECT * FROM metrics"

DRAWDOWN_SERIES_SQL = _BASE + """
SELECT ticker, date, close, peak_close, CASE WHEN peak_close > 0 THEN 1 - close / peak_close END AS drawdown
FROM (SELECT ticker, date, close,
        max(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
          AS peak_close
      FROM prices)
"""

MAX_DRAWDOWN_SQL = _BASE + """,
dd AS (
  SELECT ticker, date, close,
    max(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM prices
),
dd2 AS (SELECT *, CASE WHEN peak > 0 THEN 1 - close / peak END AS drawdown FROM dd),
trough AS (
  SELECT * FROM dd2 WHERE drawdown IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY drawdown DESC, date) = 1
)
SELECT t.ticker, t.drawdown AS max_drawdown,
  (SELECT min(p.date) FROM prices p WHERE p.ticker = t.ticker AND p.date <= t.date AND p.close = t.peak) AS peak_date,
  t.peak AS peak_close, t.date AS trough_date, t.close AS trough_close
FROM trough t
"""

RECENT_SPIKES_SQL = VOLUME_SPIKES_SQL.replace(_BASE, _BASE + ", spikes AS (", 1) + """)
SELECT ticker, date, close, volume,
  CAST(row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS INTEGER) AS rank
FROM spikes WHERE is_spike
QUALIFY rank <= 5
"""

TOP_MOVERS_SQL = GAINERS_LOSERS_SQL.replace(_BASE, _BASE + ", board AS (", 1) + """)
SELECT 'TOP' AS which, ticker, change_pct FROM board WHERE rank = 1
UNION ALL
SELECT 'BOTTOM', ticker, change_pct FROM board WHERE rank = (SELECT max(rank) FROM board)
"""

BEST_WORST_PERFORMERS_SQL = PERIOD_SUMMARY_SQL.replace(_BASE, _BASE + ", summary AS (", 1) + """)
SELECT * FROM (SELECT 'BEST' AS which, ticker, annualised_return_pct FROM summary
               WHERE annualised_return_pct IS NOT NULL ORDER BY annualised_return_pct DESC, ticker LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'WORST', ticker, annualised_return_pct FROM summary
               WHERE annualised_return_pct IS NOT NULL ORDER BY annualised_return_pct, ticker LIMIT 1)
"""

RSI_GRID_SQL = _BASE + """,
r AS (SELECT ticker, date, rsi_14 FROM metrics WHERE rsi_14 IS NOT NULL),
grid AS (SELECT DISTINCT date FROM r ORDER BY date DESC LIMIT 60),
on_grid AS (SELECT r.* FROM r JOIN grid USING (date))
SELECT * FROM on_grid
UNION ALL
SELECT DISTINCT ticker, NULL::DATE, NULL::DOUBLE FROM r WHERE ticker NOT IN (SELECT ticker FROM on_grid)
"""

TOP_CORRELATED_PAIRS_SQL = RETURN_CORRELATION_SQL.replace(_BASE, _BASE + ", pairs AS (", 1) + """)
SELECT ticker_a, ticker_b, corr, 1 AS rank FROM pairs WHERE corr IS NOT NULL
ORDER BY corr DESC, ticker_a, ticker_b LIMIT 1
"""

ROLLING_BENCHMARK_CORRELATION_SQL = EXCESS_RETURNS_SQL.replace(_BASE, _BASE + ", ex AS (", 1) + """)
SELECT ticker, date,
  CASE WHEN count(*) OVER w = 30 AND stddev_samp(daily_return) OVER w <> 0 AND stddev_samp(benchmark_return) OVER w <> 0
       THEN corr(daily_return, benchmark_return) OVER w END AS corr_30
FROM ex
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

WATCHLIST_GAINERS_SQL = _BASE + _SNAPSHOT_ROWS + """,
board AS (
  SELECT ticker, round(close, 2) AS close, round(daily_return * 100, 2) AS change_pct, round(rsi_14, 1) AS rsi,
    CASE WHEN round(daily_return * 100, 2) >= 0 THEN 'UP' ELSE 'DOWN' END AS direction, daily_return
  FROM latest JOIN metrics USING (ticker, date) WHERE daily_return IS NOT NULL
)
SELECT m.list_id, b.ticker, b.close, b.change_pct, b.rsi, b.direction,
  CAST(row_number() OVER (PARTITION BY m.list_id ORDER BY b.daily_return DESC, b.ticker) AS INTEGER) AS rank_in_list
FROM members m JOIN board b USING (ticker)
"""

WATCHLIST_CORRELATION_SQL = RETURN_CORRELATION_SQL.replace(_BASE, _BASE + ", pairs AS (", 1) + """),
members AS (SELECT DISTINCT list_id, upper(trim(ticker)) AS ticker FROM watchlists WHERE removed_at IS NULL)
SELECT a.list_id, p.ticker_a, p.ticker_b, p.n_dates, p.corr
FROM members a JOIN members b ON a.list_id = b.list_id AND a.ticker < b.ticker
JOIN pairs p ON p.ticker_a = a.ticker AND p.ticker_b = b.ticker
"""

RUN_SUMMARIES_SQL = """
SELECT run_id, run_at,
  '[Price Ingest] ' || status || ' — ' || strftime(run_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS subject,
  'Date    : ' || strftime(run_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || chr(10) ||
  'Status  : ' || status || chr(10) ||
  'Tickers : ' || replace(tickers, ',', ', ') || chr(10) ||
  'Rows    : ' || CAST(rows_inserted AS VARCHAR) || chr(10) ||
  'Error   : ' || CASE WHEN error_msg IS NULL OR error_msg = '' THEN 'None' ELSE error_msg END AS body
FROM (SELECT DISTINCT * FROM run_log)
"""

# The wide download as long bars: one row per date and non-empty ticker column.
_WIDE_LONG = r"""
wide_cells AS (
  UNPIVOT wide_download ON COLUMNS(* EXCLUDE (date)) INTO NAME col VALUE bar
),
wide_long AS (
  SELECT regexp_replace(regexp_replace(upper(col), '^IDX_', '^'), '_NS$', '.NS') AS ticker,
    CAST(date AS DATE) AS date,
    CASE WHEN (lower(bar.open::VARCHAR) LIKE '%nan') THEN NULL ELSE bar.open END AS open,
    CASE WHEN (lower(bar.high::VARCHAR) LIKE '%nan') THEN NULL ELSE bar.high END AS high,
    CASE WHEN (lower(bar.low::VARCHAR) LIKE '%nan') THEN NULL ELSE bar.low END AS low,
    bar.close AS close,
    CASE WHEN (lower(bar.adj_close::VARCHAR) LIKE '%nan') THEN NULL ELSE bar.adj_close END AS adj_close,
    COALESCE(CAST(trunc(CASE WHEN (lower(bar.volume::VARCHAR) LIKE '%nan') THEN NULL ELSE bar.volume END) AS BIGINT), 0)
      AS volume
  FROM wide_cells
  WHERE bar IS NOT NULL AND bar.close IS NOT NULL AND NOT (lower(bar.close::VARCHAR) LIKE '%nan')
),
"""

_BASE_WITH_WIDE = _BASE.replace("WITH feed AS (", "WITH " + _WIDE_LONG + "feed AS (", 1)

WIDE_TO_LONG_SQL = _BASE_WITH_WIDE + "SELECT * FROM wide_long"

UNION_FEEDS_SQL = _BASE_WITH_WIDE + """
SELECT 'feed' AS source, ticker, date, open, high, low, close, adj_close, volume FROM clean_bars
UNION ALL
SELECT 'wide' AS source, ticker, date, open, high, low, close, adj_close, volume FROM wide_long
"""

# Indicators over the wide download alone: the price table is replaced by its bars.
WIDE_DOWNLOAD_METRICS_SQL = _BASE_WITH_WIDE.replace(
    "FROM prices\n),\nm1", "FROM wide_long\n),\nm1"
) + "SELECT * FROM metrics"

# The ten tickers of the wide download with their column names, in binary ticker order.
_WIDE_TICKERS = [
    ("AXIY", "axiy"), ("EIGZ", "eigz"), ("HTZW", "htzw"), ("ITDA", "itda"), ("LEXX", "lexx"),
    ("PPUY", "ppuy"), ("TASZ", "tasz"), ("WLLX", "wllx"), ("XLPA.NS", "xlpa_ns"), ("^TMX", "idx_tmx"),
]

# Column order of the wide download itself.
_WIDE_COLUMN_ORDER = ["idx_tmx", "htzw", "wllx", "lexx", "axiy", "ppuy", "eigz", "tasz", "itda", "xlpa_ns"]

_WIDE_COLUMN = dict((c, t) for t, c in _WIDE_TICKERS)

RETURNS_WIDE_SQL = WIDE_DOWNLOAD_METRICS_SQL.replace(
    "SELECT * FROM metrics", ", wret AS (SELECT * FROM metrics WHERE daily_return IS NOT NULL)\nSELECT date, "
    + ", ".join(f"max(CASE WHEN ticker = '{_WIDE_COLUMN[c]}' THEN daily_return END) AS {c}" for c in _WIDE_COLUMN_ORDER)
    + "\nFROM wret GROUP BY date"
)

CORRELATION_MATRIX_SQL = WIDE_DOWNLOAD_METRICS_SQL.replace(
    "SELECT * FROM metrics",
    """, wret AS (SELECT ticker, date, daily_return FROM metrics WHERE daily_return IS NOT NULL),
tickers AS (SELECT * FROM (VALUES """
    + ", ".join(f"('{t}', {i + 1})" for i, (t, _) in enumerate(_WIDE_TICKERS))
    + """) v(ticker, row_no)),
cells AS (
  SELECT a.ticker AS row_t, b.ticker AS col_t,
    CASE WHEN count(*) >= 2 AND stddev_samp(a.daily_return) > 0 AND stddev_samp(b.daily_return) > 0
         THEN CASE WHEN a.ticker = b.ticker THEN 1.0 ELSE corr(a.daily_return, b.daily_return) END END AS corr
  FROM wret a JOIN wret b ON a.date = b.date
  GROUP BY a.ticker, b.ticker
)
SELECT t.ticker, CAST(t.row_no AS INTEGER) AS row_no, """
    + ", ".join(
        f"max(CASE WHEN c.col_t = '{tk}' AND {i + 1} <= t.row_no THEN c.corr END) AS {col}"
        for i, (tk, col) in enumerate(_WIDE_TICKERS)
    )
    + "\nFROM tickers t LEFT JOIN cells c ON c.row_t = t.ticker GROUP BY t.ticker, t.row_no",
)

DIVERSIFIERS_SQL = RETURN_CORRELATION_SQL.replace(_BASE, _BASE + ", pairs AS (", 1) + """),
sides AS (
  SELECT ticker_a AS ticker, corr FROM pairs WHERE corr IS NOT NULL
  UNION ALL
  SELECT ticker_b AS ticker, corr FROM pairs WHERE corr IS NOT NULL
),
per AS (
  SELECT ticker, count(*) AS n_peers, avg(CASE WHEN corr < 0.10 THEN 1.0 ELSE 0.0 END) AS share_below,
    avg(corr) AS mean_corr
  FROM sides GROUP BY ticker
)
SELECT *, CAST(row_number() OVER (ORDER BY share_below DESC, mean_corr, ticker) AS INTEGER) AS rank FROM per
"""

CROSSOVER_BACKTEST_SQL = _BASE + _SIGNAL_ROWS + """,
trades AS (
  SELECT b.ticker, b.date AS entry_date, b.close AS entry_close,
    (SELECT min(s.date) FROM sig s WHERE s.ticker = b.ticker AND s.signal = 'SELL' AND s.date > b.date) AS sell_date
  FROM sig b WHERE b.signal = 'BUY'
),
ends AS (SELECT ticker, max(date) AS last_date FROM sig GROUP BY ticker),
exits AS (
  SELECT t.*, s.close AS exit_close,
    CASE WHEN t.entry_close <> 0 THEN s.close / t.entry_close - 1 END AS ret
  FROM trades t JOIN ends e USING (ticker)
  JOIN sig s ON s.ticker = t.ticker AND s.date = coalesce(t.sell_date, e.last_date)
)
SELECT ticker, count(*) AS n_trades,
  CAST(arg_max(CASE WHEN sell_date IS NULL THEN 1 ELSE 0 END, entry_date) AS INTEGER) AS n_open,
  coalesce(product(1 + ret) FILTER (WHERE ret IS NOT NULL) - 1, 0.0) AS total_return,
  avg(CASE WHEN ret > 0 THEN 1.0 ELSE 0.0 END) FILTER (WHERE ret IS NOT NULL) AS win_rate,
  max(entry_date) AS last_entry_date
FROM exits GROUP BY ticker
"""


def _per_batch_indicators() -> str:
    """The indicator expressions of the price table, partitioned by batch over cleaned bars."""
    import re

    chunk = _BASE[_BASE.index("m0 AS ("):_BASE.index("joined AS (")]
    chunk = chunk.replace("PARTITION BY ticker", "PARTITION BY batch_id, ticker")
    chunk = chunk.replace("SELECT ticker, date,", "SELECT batch_id, ticker, date,")
    chunk = chunk.replace("FROM prices\n", "FROM clean_bars\n")
    chunk = re.sub(r"\bm([012])\b", r"bm\1", chunk).replace("metrics AS (", "bmetrics AS (")
    return chunk


BATCH_WINDOW_METRICS_SQL = _BASE.replace("joined AS (", _per_batch_indicators() + "joined AS (", 1) + """
SELECT ticker, date, batch_id, daily_return, volatility_7d, volatility_30d, sma_10, sma_50, sma_200, rsi_14,
  volume_avg_10
FROM bmetrics JOIN feed_batches USING (batch_id)
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY requested_at DESC, batch_id DESC) = 1
"""

DATABASE_ROUNDTRIP_SQL = "SELECT * FROM stored_prices"

REFRESH_METRICS_SQL = UPSERT_PRICES_SQL.replace(_BASE, _BASE + ", actions AS (", 1) + """),
starts AS (SELECT ticker, min(date) AS first_changed FROM actions WHERE action IN ('INSERT', 'UPDATE') GROUP BY ticker)
SELECT m.* FROM metrics m JOIN starts s ON s.ticker = m.ticker AND m.date >= s.first_changed
"""

# Connected components by reachability: every ticker reaches itself and the
# neighbours of what it reaches; the cluster is the smallest ticker reached.
CORRELATION_CLUSTERS_SQL = RETURN_CORRELATION_SQL.replace(_BASE, _BASE + ", pairs AS (", 1).replace(
    "WITH feed AS (", "WITH RECURSIVE feed AS (", 1
) + """),
links AS (SELECT ticker_a AS a, ticker_b AS b FROM pairs WHERE n_dates >= 60 AND corr >= 0.8),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
nodes AS (SELECT DISTINCT ticker FROM metrics WHERE daily_return IS NOT NULL),
reach(ticker, other) AS (
  SELECT ticker, ticker FROM nodes
  UNION
  SELECT r.ticker, e.b FROM reach r JOIN edges e ON e.a = r.other
),
labels AS (SELECT ticker, min(other) AS cluster FROM reach GROUP BY ticker)
SELECT ticker, cluster, count(*) OVER (PARTITION BY cluster) AS cluster_size FROM labels
"""

TRADE_LOG_SQL = CROSSOVER_BACKTEST_SQL[:CROSSOVER_BACKTEST_SQL.index("SELECT ticker, count(*) AS n_trades")].replace(
    "SELECT t.*, s.close AS exit_close,", "SELECT t.*, s.date AS exit_date, s.close AS exit_close,", 1
) + """
SELECT ticker, entry_date, entry_close, exit_date, exit_close, sell_date IS NOT NULL AS closed, ret AS trade_return
FROM exits
"""

WEEKLY_BARS_SQL = _BASE + """
SELECT DISTINCT ticker, CAST(date_trunc('week', date) AS DATE) AS week, first_value(open) OVER w AS open, max(high) OVER w AS high,
  min(low) OVER w AS low, last_value(close) OVER w AS close, last_value(adj_close) OVER w AS adj_close,
  CAST(sum(volume) OVER w AS BIGINT) AS volume, count(*) OVER w AS n_bars
FROM prices
WINDOW w AS (PARTITION BY ticker, date_trunc('week', date) ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""

SUSPECT_BARS_SQL = _BASE + """
, near AS (SELECT *, lag(close) OVER w AS before, lead(close) OVER w AS after FROM prices WINDOW w AS (PARTITION BY ticker ORDER BY date))
SELECT ticker, date, 'NOT_POSITIVE' AS rule, open, high, low, close, adj_close FROM near
WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR adj_close <= 0
UNION ALL
SELECT ticker, date, 'OUT_OF_RANGE', open, high, low, close, adj_close FROM near
WHERE high < low OR open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high
UNION ALL
SELECT ticker, date, 'LONE_JUMP', open, high, low, close, adj_close FROM near
WHERE close > 2 * greatest(before, after) AND before + after IS NOT NULL OR close < least(before, after) / 2 AND before + after IS NOT NULL"""
