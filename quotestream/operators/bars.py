"""Open/high/low/close bars from polled prices.

Bars use the polled ``price`` alone: the API's high, low and open fields are
day-level values repeated on every poll, not per-interval values.  Every bar is one
partial aggregation (``min_by``/``max_by``/``max``/``min``/``count``), so hot symbols
are combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotestream.functions.times import utc_date, utc_hour


def ohlc(df: DataFrame, keys, order: Column, price: str = "price") -> DataFrame:
    """Bars per ``keys``: first and last price by ``order``, max, min and count."""
    return df.groupBy(*keys).agg(
        F.min_by(price, order).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(price, order).alias("close"),
        F.count(F.lit(1)).alias("n_ticks"),
    )


def daily_bars(quotes: DataFrame) -> DataFrame:
    """One bar per symbol and UTC day from clean quotes (unique ``ts`` per symbol)."""
    return ohlc(quotes.withColumn("day", utc_date("ts")), ["symbol", "day"], F.col("ts")).select(
        "symbol", "day", "open", "high", "low", "close", "n_ticks")


#: A stored daily bar.  The times of its first and last quote let later quotes be merged in.
SUMMARY_SCHEMA = ("symbol string, day date, open double, high double, low double, close double, n_ticks bigint, "
                  "first_ts timestamp, last_ts timestamp")


def bar_summaries(quotes: DataFrame) -> DataFrame:
    """Daily bars that can be merged, from clean quotes with their ``day``."""
    return quotes.groupBy("symbol", "day").agg(
        F.min_by("price", "ts").alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", "ts").alias("close"), F.count(F.lit(1)).alias("n_ticks"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """One bar per symbol and day from summaries of different quotes; ``load`` is the latest."""
    return summaries.groupBy("symbol", "day").agg(
        F.min_by("open", "first_ts").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "last_ts").alias("close"), F.sum("n_ticks").alias("n_ticks"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.max("load").alias("load"))


def hourly_bars(quotes: DataFrame) -> DataFrame:
    """One bar per symbol and UTC hour from clean quotes."""
    return ohlc(quotes.withColumn("hour", utc_hour("ts")), ["symbol", "hour"], F.col("ts")).select(
        "symbol", "hour", "open", "high", "low", "close", "n_ticks")


def interval_bars(quotes: DataFrame, every: str, ts: str = "ts") -> DataFrame:
    """Bars per symbol and tumbling ``window(ts, every)``; works on streams too."""
    g = quotes.groupBy("symbol", F.window(ts, every).alias("window")).agg(
        F.min_by("price", F.col(ts)).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", F.col(ts)).alias("close"),
        F.count(F.lit(1)).alias("n_ticks"),
    )
    return g.select("symbol", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "open", "high", "low", "close", "n_ticks")


def event_quote_bars(events: DataFrame) -> DataFrame:
    """Daily bars from an event log read as quote messages.

    Each event is a message of symbol ``'S' || user_id`` with price ``value``;
    ``error`` events are error messages and are skipped.  The day is the event time
    formatted as ``yyyy-MM-dd``; open and close are the first and last values by
    (time truncated to the second, event id).
    """
    rows = events.where(
        F.col("event_type").isNotNull() & (F.col("event_type") != "error")
        & F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("value").isNotNull())
    rows = rows.select(
        F.concat(F.lit("S"), F.col("user_id").cast("string")).alias("symbol"),
        F.date_format("ts", "yyyy-MM-dd").alias("day"),
        F.col("value").cast("double").alias("price"),
        F.struct(F.date_trunc("second", "ts").alias("sec"), F.col("event_id")).alias("_order"),
    )
    return ohlc(rows, ["symbol", "day"], F.col("_order")).select(
        "symbol", "day", "open", "high", "low", "close", "n_ticks")


def aggregate_history(quotes: DataFrame, every: str = "1 day", watermark: str | None = None,
                      ts: str = "ts") -> DataFrame:
    """Bars per symbol and tumbling window of ``every`` (epoch-aligned, so "1 day" is
    the UTC day), on batch or streaming clean quotes.  With ``watermark`` a stream
    emits each window once the watermark passes its end (append mode)."""
    if watermark:
        quotes = quotes.withWatermark(ts, watermark)
    return interval_bars(quotes, every, ts)
