"""The quote topic as a DataFrame: a message-log topic read through Spark's Kafka
source, or a Parquet folder (or stored table file) holding records with the same
envelope, read as a batch or as a file stream.

Envelope columns: ``topic, partition, offset, broker_ts, timestamp_type, key, value``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.session import apply_required_conf
from quotestream.sources import topic_stream

#: Envelope of a topic record, as stored in a topic folder.
ENVELOPE = ("topic STRING, partition INT, offset BIGINT, broker_ts TIMESTAMP, "
            "timestamp_type INT, key BINARY, value BINARY")


def is_kafka(source: str) -> bool:
    return source.startswith("kafka://")


def _kafka_options(source: str, starting: str, fail_on_data_loss: bool) -> dict:
    servers, _, topic = source[len("kafka://"):].partition("/")
    return {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting,
            "failOnDataLoss": str(fail_on_data_loss).lower()}


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select("topic", "partition", "offset", F.col("timestamp").alias("broker_ts"),
                     F.col("timestampType").alias("timestamp_type"), "key", "value")


def stream_path(path: str) -> str:
    """File-stream sources watch a folder or a glob; a single stored table file is
    addressed as a glob matching only itself."""
    if path.endswith(".parquet") and not os.path.isdir(path) and "*" not in path and "[" not in path:
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_topic(spark: SparkSession, source: str, starting: str = "earliest",
               fail_on_data_loss: bool = False) -> DataFrame:
    """The topic as a batch DataFrame, from ``starting`` to the present end.

    ``latest`` would leave nothing to read and is refused."""
    if starting == "latest":
        raise ValueError("a batch read cannot start at the latest offset")
    apply_required_conf(spark)
    if is_kafka(source):
        opts = _kafka_options(source, starting, fail_on_data_loss)
        return _from_kafka(spark.read.format("kafka").options(**opts).load())
    return spark.read.schema(ENVELOPE).parquet(source)


def read_topic_stream(spark: SparkSession, source: str, starting: str = "earliest",
                      fail_on_data_loss: bool = False, max_files_per_trigger: int | None = None,
                      max_offsets_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None,
                      min_partitions: int | None = None, start_file: str | None = None) -> DataFrame:
    """The topic as a streaming DataFrame.

    The stream starts at ``starting`` (``earliest`` lands the retained backlog; ``latest``
    only new records), and ``max_offsets_per_trigger`` bounds a micro-batch.  For a
    message-log topic, ``fail_on_data_loss=False`` carries on past offsets deleted by
    retention, and ``min_partitions`` splits busy topic partitions into more Spark tasks,
    so read parallelism is not capped by the topic's partition count.  A topic folder is
    read file by file, or by offsets if one of the first two settings asks for it;
    ``start_file`` then keeps where the stream began, as a message log's own source does.
    ``max_files_per_trigger`` or ``max_bytes_per_trigger`` bounds a micro-batch read file by
    file; it takes one file at least.
    """
    apply_required_conf(spark)
    if is_kafka(source):
        r = spark.readStream.format("kafka").options(**_kafka_options(source, starting, fail_on_data_loss))
        if max_offsets_per_trigger:
            r = r.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        if min_partitions:
            r = r.option("minPartitions", min_partitions)
        return _from_kafka(r.load())
    if starting == "latest" or max_offsets_per_trigger:
        topic_stream.register(spark)
        options = {"path": source, "starting": starting, "start_file": start_file,
                   "max_offsets_per_trigger": max_offsets_per_trigger}
        return spark.readStream.format("topic_folder").options(**{k: v for k, v in options.items() if v}).load()
    r = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        r = r.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return r.parquet(stream_path(source))
