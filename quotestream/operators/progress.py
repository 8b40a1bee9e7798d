"""Reports over the landing stream's progress log (one row per micro-batch and
topic partition: ``stream_id, batch_id, batch_ts, topic, partition, end_offset``).

The log grows with the number of micro-batches, not with the data volume, so its
per-stream scans are ordinary windows; the rewind scan still uses batch-range
buckets so that very long-lived streams stay parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotestream.operators.sequences import range_bucket, with_previous

BATCH_BUCKET = 1 << 16
_KEY = ["stream_id", "batch_id", "topic", "partition"]


def checkpoint_rewinds(offsets: DataFrame, bucket_width: int = BATCH_BUCKET) -> DataFrame:
    """Micro-batches whose committed end offset moved backwards for a partition."""
    o = offsets.dropDuplicates(_KEY).select(*_KEY, "end_offset")
    p = with_previous(o, ["stream_id", "topic", "partition"], ["batch_id"], ["end_offset"],
                      range_bucket("batch_id", bucket_width))
    return (p.where(F.col("end_offset") < F.col("prev_end_offset"))
            .select("stream_id", "batch_id", "topic", "partition", F.col("prev_end_offset"),
                    "end_offset", (F.col("prev_end_offset") - F.col("end_offset")).alias("rewound")))


def batch_throughput(offsets: DataFrame) -> DataFrame:
    """Offsets each micro-batch advanced and the time since the previous batch.

    A partition's advance is measured against the stream's previous batch; a
    partition absent there counts from offset 0, and a negative advance counts 0.
    """
    o = offsets.dropDuplicates(_KEY)
    batches = o.groupBy("stream_id", "batch_id").agg(F.min("batch_ts").alias("batch_ts"))
    w = Window.partitionBy("stream_id").orderBy("batch_id")
    batches = batches.select("stream_id", "batch_id", "batch_ts",
                             F.lag("batch_id").over(w).alias("prev_batch_id"),
                             F.lag("batch_ts").over(w).alias("prev_batch_ts"))
    cur = o.join(batches.select("stream_id", "batch_id", "prev_batch_id"), ["stream_id", "batch_id"])
    prev = o.select("stream_id", F.col("batch_id").alias("prev_batch_id"), "topic", "partition",
                    F.col("end_offset").alias("prev_end"))
    adv = (cur.join(prev, ["stream_id", "prev_batch_id", "topic", "partition"], "left")
           .withColumn("advance", F.greatest(F.col("end_offset") - F.coalesce("prev_end", F.lit(0)), F.lit(0))))
    per_batch = adv.groupBy("stream_id", "batch_id").agg(
        F.sum("advance").cast("bigint").alias("offsets"),
        F.count_distinct("topic", "partition").cast("int").alias("partitions"))
    gap = (F.unix_micros("batch_ts") - F.unix_micros("prev_batch_ts")) / F.lit(1e6)
    return (batches.where(F.col("prev_batch_id").isNotNull())
            .join(per_batch, ["stream_id", "batch_id"])
            .select("stream_id", "batch_id", "batch_ts", "offsets", "partitions", gap.alias("gap_seconds")))
