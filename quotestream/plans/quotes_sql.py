"""Reference SQL (DuckDB dialect) stating what the landed-quote jobs return.

Each constant is a self-contained query over views named after the stored tables
(``landed_quotes``, ``events``).  The test suite runs them beside the Spark jobs.
"""

# Poll-time text read as a UTC instant: 'yyyy-MM-dd HH:mm:ss', 'yyyy-MM-dd' or
# ISO-8601 with an explicit offset; anything else is null.
_PARSED = r"""
parsed AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}')
        THEN try_strptime(timestamp, '%Y-%m-%d')
      WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}([+-]\d{2}:\d{2}|Z)')
        THEN timezone('UTC', try_strptime(replace(timestamp, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z'))
    END AS ts
  FROM landed_quotes)"""

_CLEAN = _PARSED + r""",
usable AS (
  SELECT symbol, ts, price::DOUBLE AS price, high::DOUBLE AS high, low::DOUBLE AS low,
         open::DOUBLE AS open, "partition", "offset"
  FROM parsed
  WHERE symbol IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL
    AND NOT isnan(price) AND isfinite(price) AND price > 0),
clean AS (
  SELECT symbol, ts, price, high, low, open, "partition", "offset" FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, ts
      ORDER BY "partition", "offset", price NULLS FIRST, high NULLS FIRST, low NULLS FIRST,
               open NULLS FIRST) AS rn
    FROM usable) WHERE rn = 1)"""

_BARS = _CLEAN + r""",
bars AS (
  SELECT symbol, ts::DATE AS day, arg_min(price, ts) AS open, max(price) AS high,
         min(price) AS low, arg_max(price, ts) AS close, count(*) AS n_ticks
  FROM clean GROUP BY symbol, ts::DATE)"""

_RETURNS = _BARS + r""",
lagged AS (
  SELECT symbol, day, close,
         lag(day) OVER (PARTITION BY symbol ORDER BY day) AS prev_day,
         lag(close) OVER (PARTITION BY symbol ORDER BY day) AS prev_close
  FROM bars),
returns AS (
  SELECT symbol, day, prev_day, prev_close, close, close / prev_close - 1 AS ret
  FROM lagged WHERE prev_day IS NOT NULL)"""

CLEAN_QUOTES_SQL = "WITH " + _CLEAN + "\nSELECT * FROM clean"

ENRICH_QUOTES_SQL = "WITH " + _CLEAN + r"""
SELECT symbol, ts, price, high, low, open, ts::DATE AS trade_date, price - open AS change,
       CASE WHEN open IS NULL OR open = 0 THEN NULL ELSE 100 * (price - open) / open END AS change_pct,
       high - low AS day_range
FROM clean"""

DAILY_BARS_SQL = "WITH " + _BARS + "\nSELECT * FROM bars"

LATEST_QUOTES_SQL = "WITH " + _CLEAN + r"""
SELECT symbol, ts, price, high, low, open FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS rn FROM clean) WHERE rn = 1"""

PRICE_OUT_OF_DAY_RANGE_SQL = "WITH " + _CLEAN + r"""
SELECT * FROM (
  SELECT symbol, ts, price, high, low,
         CASE WHEN low > high THEN 'inverted' WHEN price > high THEN 'above_high'
              WHEN price < low THEN 'below_low' END AS issue
  FROM clean WHERE high IS NOT NULL AND low IS NOT NULL) WHERE issue IS NOT NULL"""

DAY_FIELD_CONSISTENCY_SQL = "WITH " + _CLEAN + r"""
SELECT symbol, day, price_high, price_low, reported_high, reported_low,
       coalesce(price_high > reported_high, false) OR coalesce(price_low < reported_low, false) AS flagged
FROM (SELECT symbol, ts::DATE AS day, max(price) AS price_high, min(price) AS price_low,
             max(high) AS reported_high, min(low) AS reported_low
      FROM clean GROUP BY 1, 2)"""

DAILY_RETURNS_SQL = "WITH " + _RETURNS + "\nSELECT * FROM returns"

ROLLING_VOLATILITY_SQL = "WITH " + _RETURNS + r"""
SELECT symbol, day,
       count(ret) OVER w::INTEGER AS n_returns,
       CASE WHEN count(ret) OVER w >= 2 THEN stddev_samp(ret) OVER w END AS vol
FROM returns
WINDOW w AS (PARTITION BY symbol ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""

MARKET_BETA_SQL = "WITH " + _RETURNS + r""",
market AS (SELECT day, avg(ret) AS m FROM returns GROUP BY day),
joined AS (SELECT r.symbol, r.ret, m.m FROM returns r JOIN market m USING (day))
SELECT symbol, count(*) AS n_days,
       CASE WHEN count(*) >= 5 AND var_pop(m) <> 0 THEN covar_pop(ret, m) / var_pop(m) END AS beta
FROM joined GROUP BY symbol"""

TOP_MOVERS_DAILY_SQL = "WITH " + _BARS + r"""
SELECT day, rank, symbol, open, close, move FROM (
  SELECT day, symbol, open, close, close / open - 1 AS move,
         row_number() OVER (PARTITION BY day ORDER BY abs(close / open - 1) DESC, symbol ASC)::INTEGER AS rank
  FROM bars) WHERE rank <= 10"""

MOVING_AVERAGE_TICKS_SQL = "WITH " + _CLEAN + r"""
SELECT symbol, ts, price, count(*) OVER w::INTEGER AS n, avg(price) OVER w AS ma20
FROM clean
WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""

PRICE_JUMPS_SQL = "WITH " + _CLEAN + r"""
SELECT * FROM (
  SELECT symbol, ts, lag(ts) OVER w AS prev_ts, lag(price) OVER w AS prev_price, price,
         price / lag(price) OVER w - 1 AS jump
  FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY ts))
WHERE prev_ts IS NOT NULL AND abs(jump) > 0.10"""

QUOTE_GAPS_SQL = "WITH " + _CLEAN + r""",
seq AS (SELECT DISTINCT symbol, ts FROM usable),
lagged AS (SELECT symbol, lag(ts) OVER (PARTITION BY symbol ORDER BY ts) AS gap_start, ts AS gap_end FROM seq)
SELECT symbol, gap_start, gap_end, (epoch(gap_end) - epoch(gap_start))::BIGINT AS gap_seconds
FROM lagged WHERE gap_start IS NOT NULL AND epoch(gap_end) - epoch(gap_start) > 1800"""

INVALID_QUOTE_REASONS_SQL = "WITH " + _PARSED + r""",
tagged AS (
  SELECT symbol, timestamp, price, high, low, open, "partition", "offset", ts,
    CASE WHEN symbol IS NULL THEN 'no_symbol'
         WHEN ts IS NULL THEN 'bad_timestamp'
         WHEN price IS NULL THEN 'no_price'
         WHEN isnan(price) OR NOT isfinite(price) THEN 'nan_price'
         WHEN price <= 0 THEN 'non_positive' END AS reason
  FROM parsed),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, ts
      ORDER BY "partition", "offset", price NULLS FIRST, high NULLS FIRST, low NULLS FIRST,
               open NULLS FIRST) AS rn
  FROM tagged WHERE reason IS NULL)
SELECT symbol, timestamp, price, "partition", "offset", reason FROM tagged WHERE reason IS NOT NULL
UNION ALL
SELECT symbol, timestamp, price, "partition", "offset", 'duplicate' FROM ranked WHERE rn > 1"""

DAILY_BARS_FROM_EVENTS_SQL = r"""
SELECT 'S' || user_id AS symbol, strftime(ts, '%Y-%m-%d') AS day,
       arg_min(value, (date_trunc('second', ts), event_id)) AS open, max(value) AS high,
       min(value) AS low, arg_max(value, (date_trunc('second', ts), event_id)) AS close,
       count(*) AS n_ticks
FROM events
WHERE event_type IS NOT NULL AND event_type <> 'error' AND user_id IS NOT NULL
  AND ts IS NOT NULL AND value IS NOT NULL
GROUP BY 1, 2"""

QUOTE_PRICE_GRID_SQL = "WITH " + _CLEAN + r""",
slots AS (
  SELECT symbol, unnest(generate_series(day, day + INTERVAL '1435 minutes', INTERVAL 5 minutes)) AS slot
  FROM (SELECT DISTINCT symbol, ts::DATE::TIMESTAMP AS day FROM clean))
SELECT s.symbol, s.slot, q.price, q.ts AS quote_ts
FROM slots s ASOF JOIN clean q ON s.symbol = q.symbol AND s.slot >= q.ts
WHERE q.ts::DATE = s.slot::DATE"""

RETURN_CORRELATIONS_SQL = "WITH " + _RETURNS + r"""
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_days,
       CASE WHEN min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret) THEN corr(a.ret, b.ret) END AS corr
FROM returns a JOIN returns b ON a.day = b.day AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol HAVING count(*) >= 5"""
