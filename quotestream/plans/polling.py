"""Jobs that poll the quote API for the watch list.

The API address and token come from the session settings ``quotestream.api.url``
and ``quotestream.api.token``.  Without network access every request fails fast
and becomes an error row carrying the client's error text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotestream.operators.responses import poll_targets
from quotestream.session import materialize, new_run_dir
from quotestream.sources.api import fetch_quotes
from quotestream.sources.poll_source import poll_stream
from quotestream.sources.tables import read_table, table_path
from quotestream.streaming.landing import drain
from quotestream.streaming.rounds import Ask, http_api, poll_rounds, read_polls

DEFAULT_API_URL = "https://quotes.invalid/api/v1/quote"


def _api(spark: SparkSession):
    return (spark.conf.get("quotestream.api.url", DEFAULT_API_URL),
            spark.conf.get("quotestream.api.token", ""))


def quote_api(spark: SparkSession, timeout_s: float = 5.0) -> Ask:
    """The API that the session names, for :func:`poll_rounds`."""
    return http_api(*_api(spark), timeout_s)


def poll_in_rounds(spark: SparkSession, data_dir: str, ask: Ask | None = None, rounds: int = 10,
                   interval_s: float = 5.0, folder: str | None = None, stop_after: int | None = None) -> DataFrame:
    """Poll the watch list in rounds; return everything stored in ``folder`` so far.

    With the ``folder`` of a stopped run, polling goes on behind its last round."""
    folder = folder or new_run_dir(spark, "poll-rounds")
    targets = materialize(poll_targets(read_table(spark, data_dir, "tickers")), "poll-targets")
    poll_rounds(targets, ask or quote_api(spark), folder, rounds, interval_s, stop_after=stop_after)
    return read_polls(spark, folder)


def fetch_quote_responses(spark: SparkSession, data_dir: str, timeout_s: float = 5.0, tasks: int = 8) -> DataFrame:
    """Poll every active watch-list symbol once, in parallel; results are written
    once to the shared folder (a poll cannot be replayed) and read back."""
    url, token = _api(spark)
    targets = poll_targets(read_table(spark, data_dir, "tickers"))
    out = new_run_dir(spark, "polls")
    fetch_quotes(targets, url, token, timeout_s, tasks=tasks).write.parquet(out)
    return spark.read.parquet(out)


def poll_quote_source(spark: SparkSession, data_dir: str, rounds: int = 2, interval_s: float = 1.0) -> DataFrame:
    """Poll the watch list for ``rounds`` rounds as a stream; return what was polled."""
    url, token = _api(spark)
    run = new_run_dir(spark, "poll-stream")
    stream = poll_stream(spark, table_path(data_dir, "tickers"), rounds=rounds, interval_s=interval_s,
                         base_url=url, token=token, timeout_s=2.0)
    q = (stream.writeStream.format("parquet").option("checkpointLocation", f"{run}/checkpoint")
         .trigger(processingTime="1 second").start(f"{run}/data"))
    q.processAllAvailable()
    import time

    time.sleep(interval_s * rounds)
    q.processAllAvailable()
    q.stop()
    drain(q)
    return spark.read.parquet(f"{run}/data")
