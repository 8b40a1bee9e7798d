"""Streaming jobs that read the stored topic table as a file stream.  Each run uses
fresh folders under the session's shared folder (``spark.checkpoint.dir``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotestream.session import new_run_dir
from quotestream.sources.landed import read_landed
from quotestream.sources.tables import read_or_empty, table_path
from quotestream.sources.topic import read_topic, read_topic_stream
from quotestream.streaming import landing, live


def land_topic_folder(spark: SparkSession, source: str, run: str | None = None, runs: int = 1) -> DataFrame:
    """Land the topic at ``source`` (``runs`` times into one folder and checkpoint)
    and return the landing folder's content."""
    run = run or new_run_dir(spark, "landing")
    for _ in range(runs):
        landing.land_stream(spark, source, f"{run}/data", f"{run}/checkpoint")
    return read_landed(spark, f"{run}/data")


def land_quote_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every topic record into a Parquet folder exactly once; return the folder."""
    return land_topic_folder(spark, table_path(data_dir, "topic_messages"))


def land_quote_stream_timed(spark: SparkSession, data_dir: str, seconds: float = 15.0) -> DataFrame:
    """Land the topic for a fixed wall-clock time, then stop; return what landed."""
    run = new_run_dir(spark, "landing-timed")
    source = table_path(data_dir, "topic_messages")
    landing.land_stream(spark, source, f"{run}/data", f"{run}/checkpoint", seconds=seconds)
    # Nothing has landed from an empty topic, and then no file tells the columns.
    return read_or_empty(spark, f"{run}/data", landing.landing_rows(read_topic(spark, source)).schema)


def land_quote_stream_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic into a Delta table; fails clearly without the Delta package."""
    run = new_run_dir(spark, "landing-delta")
    return landing.land_stream_delta(spark, table_path(data_dir, "topic_messages"), f"{run}/table",
                                     f"{run}/checkpoint")


def land_quotes_and_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land quotes and error records into two folders; return the quotes folder."""
    run = new_run_dir(spark, "landing-split")
    landing.land_quotes_and_errors(spark, table_path(data_dir, "topic_messages"), f"{run}/quotes",
                                   f"{run}/errors", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/quotes").drop("batch")


def preview_quote_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded topic stream as the in-memory table ``quote_preview``."""
    run = new_run_dir(spark, "preview")
    return landing.preview_stream(spark, table_path(data_dir, "topic_messages"), "quote_preview", run)


def _live(spark, data_dir, build, mode, label):
    run = new_run_dir(spark, label)
    stream = build(read_topic_stream(spark, table_path(data_dir, "topic_messages")))
    return live.run_to_table(spark, stream, mode, f"{run}/result", f"{run}/checkpoint")


def clean_quote_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable topic quotes, deduplicated within a one-minute watermark."""
    return _live(spark, data_dir, live.clean_quote_stream, "append", "clean-stream")


def minute_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars per symbol, emitted as the watermark closes each window."""
    return _live(spark, data_dir, live.minute_bars_stream, "append", "minute-bars")


def latest_quotes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest valid quote per symbol after the whole topic has streamed in."""
    return _live(spark, data_dir, live.latest_quotes_stream, "complete", "latest-stream")


def error_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error messages per symbol and five-minute window of log time."""
    return _live(spark, data_dir, live.error_count_stream, "complete", "error-counts")
