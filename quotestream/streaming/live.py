"""Live views maintained while the topic streams in.

* ``clean_quote_stream`` drops unusable quotes and repeats of a symbol and poll time
  seen within the watermark.
* ``minute_bars_stream`` builds one-minute bars, emitted once the watermark closes
  their window (append mode).
* ``latest_quotes_stream`` keeps the newest valid quote per symbol (complete mode,
  no watermark: late records still count).
* ``error_count_stream`` counts error messages per symbol in five-minute windows of
  log time (complete mode).

Each function returns the streaming DataFrame; :func:`run_to_table` runs it until
the available data is consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.functions.payloads import PRICE_FIELDS
from quotestream.operators.bars import interval_bars
from quotestream.operators.cleaning import valid_topic_quotes
from quotestream.operators.messages import error_records
from quotestream.streaming.landing import drain


def clean_quote_stream(messages: DataFrame, watermark: str = "1 minute") -> DataFrame:
    """Usable quotes, deduplicated on (symbol, ts) within the watermark."""
    v = valid_topic_quotes(messages)
    return (v.withWatermark("ts", watermark)
            .dropDuplicatesWithinWatermark(["symbol", "ts"])
            .select("symbol", "ts", *PRICE_FIELDS, "topic", "partition", "offset", "broker_ts"))


def minute_bars_stream(messages: DataFrame, watermark: str = "1 minute", every: str = "1 minute") -> DataFrame:
    """One bar per symbol and window from the cleaned stream (repeats of a symbol and
    poll time dropped), emitted when the watermark passes the window's end."""
    return interval_bars(clean_quote_stream(messages, watermark), every)


def latest_quotes_stream(messages: DataFrame) -> DataFrame:
    """Newest valid quote per symbol; ties on poll time go to the lowest position.

    The state holds one row per symbol, so it stays bounded without a watermark and
    late records still count."""
    v = valid_topic_quotes(messages)
    order = F.struct((-F.unix_micros("ts")).alias("t"), "topic", "partition", "offset")
    best = F.min_by(F.struct("ts", *PRICE_FIELDS), order)
    return v.groupBy("symbol").agg(best.alias("_b")).select("symbol", "_b.*")


def error_count_stream(messages: DataFrame, every: str = "5 minutes", watermark: str | None = None) -> DataFrame:
    """Error messages per symbol and tumbling window of log time.

    Without ``watermark`` every window stays open (late records count, state grows
    with time); with one, windows older than the watermark are finalised and their
    state dropped."""
    e = error_records(messages)
    if watermark:
        e = e.withWatermark("broker_ts", watermark)
    g = e.groupBy("symbol", F.window("broker_ts", every).alias("w")).agg(F.count(F.lit(1)).alias("errors"))
    return g.select("symbol", F.col("w.start").alias("window_start"), "errors")


def run_to_table(spark: SparkSession, stream: DataFrame, mode: str, path: str, checkpoint: str) -> DataFrame:
    """Run ``stream`` until the available data is consumed and return its result.

    Append-mode results are appended to a Parquet folder by the file sink.  For
    complete mode every micro-batch rewrites the folder with the full result table,
    so the folder always holds the latest complete result.
    """
    if mode == "append":
        q = (stream.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(path))
        drain(q)
        return spark.read.parquet(path)

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/epoch={batch_id}")
        spark.createDataFrame([(batch_id,)], "epoch bigint").write.mode("overwrite").parquet(f"{path}/_latest")

    q = (stream.writeStream.outputMode(mode).foreachBatch(replace)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    drain(q)
    latest = spark.read.parquet(f"{path}/_latest").first()[0]
    return spark.read.parquet(f"{path}/epoch={latest}")
