"""Polling the quote API from Spark tasks.

``fetch_quotes`` sends one request per watch-list row, spread over tasks with
``mapInPandas``; every task opens its own transport.  A transport is a callable
``symbol -> (status, body, exception)``; the default one issues an HTTP GET with a
timeout.  Polling cannot be replayed (a retried task fetches newer prices), so the
result should be written once before anything branches on it.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotestream.session import materialize, ship_python_code

#: Schema of a raw poll result.
RESPONSE_SCHEMA = ("ticker_id bigint, symbol string, status int, body string, exception string, "
                   "fetched_at timestamp, elapsed_ms int")


def http_transport(base_url: str, token: str, timeout: float = 5.0):
    """GET ``base_url?symbol=...&token=...`` with a timeout; error texts hide the token."""

    def fetch(symbol: str):
        url = f"{base_url}?{urllib.parse.urlencode({'symbol': symbol, 'token': token})}"
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace"), None
        except Exception as e:
            text = f"{type(e).__name__}: {e} (url: {url})"
            for secret in {token, urllib.parse.quote_plus(token)} - {""}:
                text = text.replace(secret, "***")
            return None, None, text

    return fetch


def poll_rows(rows: pd.DataFrame, fetch) -> pd.DataFrame:
    """Fetch every row's symbol once; returns raw poll results."""
    out = []
    for ticker_id, symbol in zip(rows["ticker_id"], rows["symbol"]):
        start = time.monotonic()
        try:
            status, body, exception = fetch(symbol)
        except Exception as e:
            status, body, exception = None, None, f"{type(e).__name__}: {e}"
        elapsed = int((time.monotonic() - start) * 1000)
        fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        out.append((ticker_id, symbol, status, body, exception, fetched_at, elapsed))
    frame = pd.DataFrame(out, columns=["ticker_id", "symbol", "status", "body", "exception",
                                       "fetched_at", "elapsed_ms"])
    frame["status"] = frame["status"].astype("Int32")
    frame["elapsed_ms"] = frame["elapsed_ms"].astype("Int32")
    frame["fetched_at"] = pd.to_datetime(frame["fetched_at"])
    return frame


def fetch_quotes(targets: DataFrame, base_url: str = "", token: str = "", timeout: float = 5.0,
                 transport=None, tasks: int | None = None) -> DataFrame:
    """Poll every ``(ticker_id, symbol)`` row once, in parallel across ``tasks``.

    ``tasks`` bounds concurrent requests (and so the request rate).  ``transport``
    replaces HTTP, e.g. for a vendor client; it must be importable on executors or
    picklable.
    """
    ship_python_code()

    def run(batches):
        fetch = transport or http_transport(base_url, token, timeout)
        for pdf in batches:
            yield poll_rows(pdf, fetch)

    rows = targets.select("ticker_id", "symbol")
    if tasks:
        rows = rows.repartition(tasks)
    return rows.mapInPandas(run, RESPONSE_SCHEMA)


#: What a rate-limited request adds to its row.
SENT_SCHEMA = "attempt int, status int, body string, exception string, sent_at timestamp"

#: Status of a request that the API refuses because its quota is used up.
QUOTA_EXCEEDED = 429


def request_spacing(budget: int, tasks: int) -> float:
    """Seconds between two requests of a task, such that ``tasks`` tasks together start at most
    ``budget`` requests within any one second."""
    share = budget // tasks
    if share < 2:
        raise ValueError(f"a budget of {budget} requests a second is too small for {tasks} tasks; use at most {budget // 2}")
    # One second holds one request more than it has whole gaps.
    return 1.001 / (share - 1)


def _send(targets: DataFrame, request, attempt: int, budget: int, tasks: int) -> DataFrame:
    """Send one request per row, each task at its share of the budget."""
    ship_python_code()
    spacing = request_spacing(budget, tasks)
    schema = StructType([*targets.schema.fields, *StructType.fromDDL(SENT_SCHEMA).fields])

    def run(batches):
        due = 0.0
        for rows in batches:
            sent = []
            for row in rows.itertuples(index=False):
                time.sleep(max(0.0, due - time.time()))
                started = time.time()
                due = started + spacing
                try:
                    status, body, exception = request(row)
                except Exception as e:
                    status, body, exception = None, None, f"{type(e).__name__}: {e}"
                sent.append((attempt, None if pd.isna(status) else int(status), body, exception,
                             dt.datetime.fromtimestamp(started, dt.timezone.utc)))
            answers = pd.DataFrame(sent, columns=["attempt", "status", "body", "exception", "sent_at"])
            answers["status"] = answers["status"].astype("Int32")
            yield pd.concat([rows.reset_index(drop=True), answers], axis=1)

    return targets.repartition(tasks).mapInPandas(run, schema)


def fetch_within_budget(targets: DataFrame, request, budget: int = 200, retry_delay_s: float = 1.0, tasks: int = 8,
                        attach=None) -> DataFrame:
    """Request a quote for every row of ``targets`` within one budget of requests a second.

    ``request(row)`` calls the API and returns status, body and exception.  What the API refuses
    for exceeded quota is requested again, at least ``retry_delay_s`` seconds later, until another
    answer comes.  The budget is dealt to ``tasks`` tasks, of which Spark may run fewer at a time.
    ``attach(rows, attempt)`` may add columns to the rows of an attempt before they are sent.
    Returns one row per request: the target's columns and those of ``SENT_SCHEMA``.
    """
    due, sent, attempt = targets, None, 0
    while attempt == 0 or not due.isEmpty():
        if attempt:
            # A whole second also keeps the last requests of one attempt apart from the next one's.
            time.sleep(max(1.0, retry_delay_s))
        attempt += 1
        rows = attach(due, attempt) if attach else due
        answers = materialize(_send(rows, request, attempt, budget, tasks), "requests")
        sent = answers if sent is None else sent.unionByName(answers)
        due = answers.where(F.col("status") == QUOTA_EXCEEDED).select(*targets.columns)
    return sent
