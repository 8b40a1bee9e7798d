"""Reference SQL (DuckDB dialect) stating what the history-table jobs return,
over views named after the stored tables (``landed_quotes``, ``quote_history``)."""

from quotestream.plans.quotes_sql import _CLEAN, _PARSED

# Landed rows in the history table's shape.
_CONVERTED = _PARSED + r""",
converted AS (
  SELECT symbol, price::DOUBLE AS price, high::DOUBLE AS high, low::DOUBLE AS low,
         open::DOUBLE AS open, ts AS timestamp
  FROM parsed)"""

_HISTORY = """SELECT symbol, price, high, low, open, timezone('UTC', timestamp) AS timestamp FROM quote_history"""

LOAD_QUOTE_HISTORY_APPEND_SQL = "WITH " + _CONVERTED + f"""
{_HISTORY}
UNION ALL
SELECT * FROM converted"""

LOAD_QUOTE_HISTORY_UPSERT_SQL = "WITH " + _CONVERTED + f""",
history AS ({_HISTORY})
SELECT * FROM history
UNION ALL
(SELECT * FROM converted EXCEPT SELECT * FROM history)"""

MERGE_QUOTE_HISTORY_SQL = "WITH " + _CLEAN + f""",
history AS ({_HISTORY})
SELECT * FROM history
UNION ALL
SELECT c.symbol, c.price, c.high, c.low, c.open, c.ts AS timestamp FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM history h
                  WHERE h.symbol IS NOT DISTINCT FROM c.symbol AND h.timestamp IS NOT DISTINCT FROM c.ts)"""

HISTORY_DUPLICATE_REPORT_SQL = f"""
SELECT symbol, price, high, low, open, timestamp, count(*) AS copies
FROM ({_HISTORY}) GROUP BY ALL HAVING count(*) > 1"""

DEDUPE_QUOTE_HISTORY_SQL = f"SELECT DISTINCT * FROM ({_HISTORY})"

HISTORY_LOAD_RECONCILE_SQL = "WITH " + _CONVERTED + f""",
history AS ({_HISTORY}),
landed AS (SELECT DISTINCT * FROM converted),
loaded AS (SELECT * FROM landed INTERSECT SELECT * FROM history),
per_landed AS (
  SELECT l.symbol, count(*) AS landed,
         count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM loaded x WHERE x.symbol IS NOT DISTINCT FROM l.symbol
             AND x.price IS NOT DISTINCT FROM l.price AND x.high IS NOT DISTINCT FROM l.high
             AND x.low IS NOT DISTINCT FROM l.low AND x.open IS NOT DISTINCT FROM l.open
             AND x.timestamp IS NOT DISTINCT FROM l.timestamp)) AS loaded
  FROM landed l GROUP BY l.symbol),
per_history AS (SELECT symbol, count(*) AS history_rows FROM history GROUP BY symbol)
SELECT coalesce(p.symbol, h.symbol) AS symbol, coalesce(p.landed, 0) AS landed,
       coalesce(p.loaded, 0) AS loaded, coalesce(p.landed, 0) - coalesce(p.loaded, 0) AS missing,
       coalesce(h.history_rows, 0) AS history_rows
FROM per_landed p FULL OUTER JOIN per_history h ON p.symbol IS NOT DISTINCT FROM h.symbol"""

HISTORY_DAILY_BARS_SQL = f"""
WITH rows AS (
  SELECT DISTINCT * FROM ({_HISTORY})
  WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND price IS NOT NULL
    AND NOT isnan(price) AND isfinite(price) AND price > 0)
SELECT symbol, timestamp::DATE AS day, arg_min(price, (timestamp, price)) AS open, max(price) AS high,
       min(price) AS low, arg_max(price, (timestamp, price)) AS close, count(*) AS n_ticks
FROM rows GROUP BY 1, 2"""
