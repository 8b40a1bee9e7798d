"""Reference SQL (DuckDB dialect) for the poll-result and watch-list jobs, over views
named after the stored tables (``api_responses``, ``tickers``)."""

# A usable quote: no client error, status 200 and a body that is one JSON object
# holding the keys c, h, l and o.
_OUTCOME = """
outcome AS (
  SELECT *,
    exception IS NULL AND coalesce(status = 200, false)
      AND CASE WHEN coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
               THEN list_has_all(json_keys(body), ['c', 'h', 'l', 'o']) ELSE false END AS is_quote
  FROM api_responses)"""

# A body value as a double when it is a JSON number, else null.
def _num(key: str) -> str:
    return (f"CASE WHEN NOT coalesce(json_valid(body), false) THEN NULL "
            f"WHEN json_type(body, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract(body, '$.{key}') AS DOUBLE) END")


NORMALIZE_RESPONSES_SQL = "WITH " + _OUTCOME + f"""
SELECT response_id, symbol, {_num('c')} AS price, {_num('h')} AS high, {_num('l')} AS low, {_num('o')} AS open
FROM outcome WHERE is_quote"""

MARK_RESPONSE_ERRORS_SQL = "WITH " + _OUTCOME + r"""
SELECT response_id, symbol,
       CASE WHEN exception IS NOT NULL
            THEN regexp_replace(exception, 'token=[^&\s"''()]*', 'token=***', 'g')
            ELSE 'Invalid API response' END AS error
FROM outcome WHERE NOT is_quote"""

RESPONSE_STATUS_SUMMARY_SQL = "WITH " + _OUTCOME + """
SELECT symbol, timezone('UTC', fetched_at)::DATE AS day, count(*) AS polls,
       count(*) FILTER (WHERE is_quote) AS quotes,
       count(*) FILTER (WHERE status = 200 AND NOT is_quote) AS bad_body,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 200) AS http_errors,
       count(*) FILTER (WHERE exception IS NOT NULL) AS failures,
       (count(*) - count(*) FILTER (WHERE is_quote)) / count(*) AS error_rate
FROM outcome GROUP BY 1, 2"""

EXCHANGE_DAILY_SUMMARY_SQL = "WITH " + _OUTCOME + """
SELECT t.exchange, timezone('UTC', o.fetched_at)::DATE AS day, count(*) AS polls,
       count(*) FILTER (WHERE o.is_quote) AS quotes,
       count(*) - count(*) FILTER (WHERE o.is_quote) AS failed,
       count(DISTINCT o.ticker_id) AS entries
FROM outcome o LEFT JOIN tickers t USING (ticker_id)
GROUP BY 1, 2"""

POLL_COVERAGE_DAILY_SQL = "WITH " + _OUTCOME + """,
active AS (SELECT DISTINCT ticker_id FROM tickers WHERE active),
days AS (SELECT DISTINCT timezone('UTC', fetched_at)::DATE AS day FROM api_responses),
covered AS (SELECT timezone('UTC', fetched_at)::DATE AS day, count(DISTINCT ticker_id) AS covered
            FROM outcome WHERE is_quote AND ticker_id IN (SELECT ticker_id FROM active) GROUP BY 1)
SELECT d.day, (SELECT count(*) FROM active) AS active_entries, coalesce(c.covered, 0) AS covered,
       (SELECT count(*) FROM active) - coalesce(c.covered, 0) AS uncovered,
       coalesce(c.covered, 0) / (SELECT count(*) FROM active) AS coverage
FROM days d LEFT JOIN covered c USING (day)"""

POLL_TARGETS_SQL = """
SELECT upper(trim(symbol)) AS symbol, min(ticker_id) AS ticker_id, count(*) AS entries
FROM tickers WHERE active AND length(trim(symbol)) > 0
GROUP BY 1"""
