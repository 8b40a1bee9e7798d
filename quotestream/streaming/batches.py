"""Landing jobs that keep each micro-batch in a folder of its own.

A batch that is tried again after a failure replaces its folder, so every record lands once, and
a landed row can be traced to its ``batch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.operators.sequences import range_bucket, with_previous
from quotestream.operators.topic_reports import OFFSET_BUCKET
from quotestream.sources.tables import read_or_empty
from quotestream.sources.topic import read_topic_stream
from quotestream.streaming.landing import drain, landing_rows

LAST_OFFSETS = "topic string, partition int, offset bigint"
GAPS = "topic string, partition int, prev_offset bigint, next_offset bigint, missing bigint, run int"


def land_batches(spark: SparkSession, source: str, path: str, checkpoint: str, starting: str = "latest",
                 max_offsets: int | None = None) -> None:
    """Land what the topic holds behind the stream's position, in batches of at most
    ``max_offsets`` offsets, and stop.

    The first start fixes where the stream begins: ``latest`` leaves out what the topic holds
    by then.  Every later start goes on from the checkpoint, whatever ``starting`` says.
    """
    stream = read_topic_stream(spark, source, starting, max_offsets_per_trigger=max_offsets,
                               start_file=f"{checkpoint}-start.json")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        landing_rows(batch).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    query = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def land_with_gap_alerts(spark: SparkSession, source: str, path: str, alerts: str, checkpoint: str, run: int) -> None:
    """Land all new records and write the offsets missing between them to ``alerts``.

    The last offset of each topic partition is kept with every batch, so a gap between two runs is
    found by the later one.  ``run`` marks the gaps of this run.  Missing records do not stop it.
    """
    stream = read_topic_stream(spark, source, fail_on_data_loss=False)
    keys = ["topic", "partition"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        landed = f"{path}/batch={batch_id}"
        landing_rows(batch).write.mode("overwrite").parquet(landed)
        before = read_or_empty(spark, f"{alerts}/last/batch={batch_id - 1}", LAST_OFFSETS)
        offsets = spark.read.parquet(landed).select(*keys, "offset").union(before).distinct()
        steps = with_previous(offsets, keys, ["offset"], [], range_bucket("offset", OFFSET_BUCKET))
        gaps = steps.where(F.col("offset") - F.col("prev_offset") > 1).select(
            *keys, "prev_offset", F.col("offset").alias("next_offset"),
            (F.col("offset") - F.col("prev_offset") - 1).alias("missing"), F.lit(run).alias("run"))
        gaps.write.mode("overwrite").parquet(f"{alerts}/gaps/batch={batch_id}")
        offsets.groupBy(*keys).agg(F.max("offset").alias("offset")).write.mode("overwrite").parquet(
            f"{alerts}/last/batch={batch_id}")

    drain(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
          .trigger(availableNow=True).start())


def read_gap_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """The gaps that all runs so far have found."""
    return read_or_empty(spark, f"{alerts}/gaps", f"{GAPS}, batch bigint").drop("batch")
