"""A streaming source that polls the watch list in rounds.

Registered as the Python data source ``quote_poll``.  Every round is one offset;
a micro-batch covers the rounds due since the last one, and each round is split
into ``shards`` input partitions, which hold the symbols they poll and return raw poll
results.  ``rounds`` limits the stream; without it the stream is unbounded.

The offset is saved in the stream's checkpoint.  A restarted stream goes on after the last
saved round, and its next rounds are due from then on, so a stop neither repeats a round nor
makes up for the time that has passed.
"""

from __future__ import annotations

import datetime as dt
import importlib
import time

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from quotestream.session import ship_python_code
from quotestream.sources.api import RESPONSE_SCHEMA, http_transport, poll_rows


def _load_transport(spec: str):
    """Resolve ``module:function``, a transport importable on the executors."""
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


class _RoundShard(InputPartition):
    def __init__(self, round_no: int, targets: list):
        self.round_no = round_no
        self.targets = targets


class _PollReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.watchlist = options["watchlist"]
        self.rounds = int(options["rounds"]) if options.get("rounds") else None
        self.interval = float(options.get("interval_s", "5"))
        self.shards = int(options.get("shards", "4"))
        self.base_url = options.get("base_url", "")
        self.token = options.get("token", "")
        self.timeout = float(options.get("timeout_s", "5"))
        self.transport = options.get("transport", "")
        self.started = time.time()
        self.before = None  # rounds that were done when this run began

    def initialOffset(self):
        self.before = 0
        return {"round": 0}

    def latestOffset(self):
        before = self.before or 0
        due = before + int((time.time() - self.started) // self.interval) + 1 if self.interval > 0 else 1 << 30
        return {"round": max(before, due if self.rounds is None else min(due, self.rounds))}

    def partitions(self, start, end):
        if self.before is None:
            # A restarted stream first plans its last saved batch.
            self.before = end["round"]
        shards = self._shards() if end["round"] > start["round"] else []
        return [_RoundShard(r, targets) for r in range(start["round"], end["round"]) for targets in shards]

    def _shards(self) -> list:
        """The symbols to poll, read once per micro-batch and dealt to the shards."""
        import pyarrow.parquet as pq

        rows = pq.read_table(self.watchlist, columns=["ticker_id", "symbol", "active"]).to_pandas()
        rows = rows[rows["active"].fillna(False).astype(bool)].copy()
        rows["symbol"] = rows["symbol"].str.strip().str.upper()
        rows = rows[rows["symbol"].str.len() > 0].sort_values("ticker_id").drop_duplicates("symbol")
        targets = list(zip(rows["ticker_id"].tolist(), rows["symbol"].tolist()))
        return [part for part in (targets[n::self.shards] for n in range(self.shards)) if part]

    def read(self, partition):
        rows = pd.DataFrame(partition.targets, columns=["ticker_id", "symbol"])
        fetch = _load_transport(self.transport) if self.transport else http_transport(
            self.base_url, self.token, self.timeout)
        polled = poll_rows(rows, fetch).astype(object)
        polled = polled.where(polled.notna(), None)
        for rec in polled.itertuples(index=False):
            ticker_id, symbol, status, body, exception, fetched_at, elapsed = rec
            yield (ticker_id, symbol, status, body, exception,
                   fetched_at.to_pydatetime().replace(tzinfo=dt.timezone.utc), elapsed)

    def commit(self, end):
        pass


class QuotePollSource(DataSource):
    @classmethod
    def name(cls):
        return "quote_poll"

    def schema(self):
        return RESPONSE_SCHEMA

    def streamReader(self, schema):
        return _PollReader(self.options)


def register(spark: SparkSession) -> None:
    ship_python_code()
    spark.dataSource.register(QuotePollSource)


def poll_stream(spark: SparkSession, watchlist: str, rounds: int | None = None, interval_s: float = 5.0,
                shards: int = 4, base_url: str = "", token: str = "", timeout_s: float = 5.0,
                transport: str = ""):
    """Streaming DataFrame of raw poll results, one round every ``interval_s``.

    ``transport`` may name a ``module:function`` transport importable on the
    executors (a vendor client); by default requests go over HTTP."""
    register(spark)
    opts = {"watchlist": watchlist, "interval_s": str(interval_s), "shards": str(shards),
            "base_url": base_url, "token": token, "timeout_s": str(timeout_s), "transport": transport}
    if rounds is not None:
        opts["rounds"] = str(rounds)
    return spark.readStream.format("quote_poll").options(**opts).load()
