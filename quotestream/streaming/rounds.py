"""Polling the watch list in rounds, with a saved position.

The quote API is a function ``ask(targets, round_no)`` that polls every row of ``targets``
(``ticker_id``, ``symbol``) once and returns the raw results as a DataFrame.  So a round is one
distributed job, and tests or vendor clients bring their own function.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.sources.api import fetch_quotes

Ask = Callable[[DataFrame, int], DataFrame]


def http_api(base_url: str, token: str, timeout: float = 5.0, tasks: int = 8) -> Ask:
    """The quote API over HTTP, with at most ``tasks`` requests at a time."""
    def ask(targets: DataFrame, round_no: int) -> DataFrame:
        polls = fetch_quotes(targets, base_url, token, timeout, tasks=tasks)
        return polls.withColumn("response_id", F.lit(None).cast("bigint"))
    return ask


def poll_rounds(targets: DataFrame, ask: Ask, folder: str, rounds: int = 10, interval_s: float = 5.0,
                publish: Callable[[DataFrame], None] | None = None, stop_after: int | None = None) -> None:
    """Poll all ``targets`` in ``rounds`` rounds that start ``interval_s`` seconds apart.

    A round's results are stored in ``folder`` and handed to ``publish`` before the next round
    begins; then the position is saved.  A run that finds a position goes on behind it, so a
    stop neither repeats nor skips a round.  Results that were stored but not published are
    published, not polled again; a stop during ``publish`` repeats that call.  ``stop_after``
    ends this run after the round of that number.  One run at a time may use a folder.
    """
    spark = targets.sparkSession
    done = _position(spark, folder)
    due = time.monotonic()
    for number in range(done.get("published", 0) + 1, min(rounds, stop_after or rounds) + 1):
        time.sleep(max(0.0, due - time.monotonic()))
        due = time.monotonic() + interval_s
        results = f"{folder}/polls/round={number}"
        if number > done.get("polled", 0):
            ask(targets, number).write.mode("overwrite").parquet(results)
            _save(spark, folder, "polled", number)
        if publish:
            publish(spark.read.parquet(results))
        _save(spark, folder, "published", number)


def _position_dir(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/position")
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _save(spark: SparkSession, folder: str, step: str, number: int) -> None:
    """Note that a step of a round is done, as an empty file."""
    path, files = _position_dir(spark, folder)
    files.create(path.suffix(f"/{step}-{number}")).close()


def _position(spark: SparkSession, folder: str) -> dict:
    """The last round of each step."""
    path, files = _position_dir(spark, folder)
    done = {}
    for status in files.listStatus(path) if files.exists(path) else []:
        step, _, number = status.getPath().getName().partition("-")
        done[step] = max(done.get(step, 0), int(number))
    return done


def read_polls(spark: SparkSession, folder: str) -> DataFrame:
    """All stored results, with their ``round``."""
    return spark.read.parquet(f"{folder}/polls")
