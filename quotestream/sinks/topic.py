"""Publishing records to the quote topic.

For a message-log topic (``kafka://servers/topic``) rows go through Spark's Kafka
sink, which assigns offsets.  For a topic folder the records get the envelope here:
the partition is taken from a ``partition`` column or spread by task, and the offsets of
each partition continue without gaps after its highest one, in the order of the rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotestream.session import materialize
from quotestream.sources.topic import ENVELOPE, is_kafka

# A generated row id holds the task number above this many bits.
_TASK_BITS = 33


def _next_offsets(df: DataFrame, target: str, topic: str) -> DataFrame:
    """The first free offset of each partition that the topic folder holds."""
    spark = df.sparkSession
    try:
        existing = spark.read.parquet(target)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        existing = spark.createDataFrame([], ENVELOPE)
    return existing.where(F.col("topic") == topic).groupBy("partition").agg((F.max("offset") + 1).alias("_free"))


def _with_offsets(rows: DataFrame, free: DataFrame) -> DataFrame:
    """Number the rows of each partition: first the runs that each task wrote, then the
    rows inside a run, so no task sees a whole partition."""
    rows = rows.withColumn("_task", F.shiftright("_row", _TASK_BITS))
    runs = rows.groupBy("partition", "_task").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("partition").orderBy("_task")) - F.col("_n")
    starts = runs.withColumn("_start", before).join(free, "partition", "left").select(
        "partition", "_task", (F.col("_start") + F.coalesce("_free", F.lit(0))).alias("_start"))
    place = F.row_number().over(Window.partitionBy("partition", "_task").orderBy("_row")) - 1
    return rows.join(starts, ["partition", "_task"]).withColumn("offset", F.col("_start") + place)


def write_topic(df: DataFrame, target: str, topic: str = "quotes.raw", partitions: int = 3) -> None:
    """Append ``value`` (and optional ``key``, ``partition``) rows to the topic.

    One writer at a time may append to a topic folder."""
    if is_kafka(target):
        servers, _, name = target[len("kafka://"):].partition("/")
        cols = [c for c in ("key", "value", "partition") if c in df.columns]
        df.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", servers) \
            .option("topic", name or topic).save()
        return
    key = F.col("key") if "key" in df.columns else F.lit(None).cast("binary")
    part = (F.col("partition") if "partition" in df.columns
            else F.pmod(F.spark_partition_id(), F.lit(partitions))).cast("int")
    rows = materialize(df.select(part.alias("partition"), key.alias("key"), F.col("value").cast("binary").alias("value"),
                                 F.monotonically_increasing_id().alias("_row")), "topic-rows")
    out = _with_offsets(rows, _next_offsets(df, target, topic)).select(
        F.lit(topic).alias("topic"), "partition", "offset", F.current_timestamp().alias("broker_ts"),
        F.lit(1).alias("timestamp_type"), "key", "value")
    out.write.mode("append").parquet(target)
