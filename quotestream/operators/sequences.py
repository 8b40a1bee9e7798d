"""Ordered per-key computations that stay parallel when one key is hot.

A plain ``Window.partitionBy(symbol)`` sends all of a symbol's history to one task.
Here every key's sequence is cut into ordered buckets (a symbol's UTC hour, an offset
range of a topic partition).  Each bucket is processed on its own, and the little
state that crosses a bucket edge (the previous row, the last few rows, a running
maximum, an EMA level) is derived from a per-bucket summary table, which holds one
row per key and bucket (or a few rows per bucket), and joined or added back to the
bucket's rows.  No task holds more than one bucket of rows; only a key's bucket
summaries are scanned together.  Results equal those of one ordered pass over the
whole sequence (the EMA to rounding, see :func:`with_ema`).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotestream.functions.times import utc_hour
from quotestream.session import materialize, ship_python_code

_B = "_bucket"
_HALO = "_halo"
#: ``exp`` of this leaves doubles room for sums of prices.
_LARGEST_EXPONENT = 460


def hour_bucket(ts: str = "ts") -> Column:
    """Default bucket for quote sequences: the UTC hour of the poll time.  Polls of
    a symbol arrive at a fixed interval, so an hour bounds a bucket's rows."""
    return F.unix_micros(utc_hour(ts))


def range_bucket(position: str, width: int) -> Column:
    """Bucket of a dense integer position (an offset, a batch id)."""
    return F.floor(F.col(position) / F.lit(width))


def with_previous(df: DataFrame, keys, order, cols, bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for every column of ``order`` and ``cols``: the value on the
    previous row of the same key in ``order`` (null on a key's first row).

    ``order`` must be unique within a key and ``bucket`` non-decreasing along it.
    """
    carried = list(dict.fromkeys([*order, *cols]))
    d = materialize(df.withColumn(_B, bucket), "sequence")
    last = d.groupBy(*keys, _B).agg(F.max_by(F.struct(*carried), F.struct(*order)).alias("_last"))
    carry = (last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy(_B)))
             .where(F.col("_carry").isNotNull())
             .select(*keys, _B, *[F.col("_carry")[c].alias(c) for c in carried],
                     F.lit(True).alias(_HALO)))
    u = d.withColumn(_HALO, F.lit(False)).unionByName(carry, allowMissingColumns=True)
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    u = u.withColumns({prefix + c: F.lag(c).over(w) for c in carried})
    return u.where(~F.col(_HALO)).drop(_HALO, _B)


def with_running_max(df: DataFrame, keys, order, value: str, bucket: Column, name: str) -> DataFrame:
    """Add ``name`` = greatest ``value`` over the earlier rows of the key (strictly
    before the row in ``order``; nulls ignored; null when there is none)."""
    d = materialize(df.withColumn(_B, bucket), "sequence")
    per_bucket = d.groupBy(*keys, _B).agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, _B, F.max("_bmax").over(before).alias("_carry"))
    inner = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = (d.join(carry, [*keys, _B], "left")
           .withColumn(name, F.greatest(F.col("_carry"), F.max(value).over(inner))))
    return out.drop(_B, "_carry")


def with_trailing_mean(df: DataFrame, keys, order, value: str, rows: int, bucket: Column,
                       mean: str = "mean", count: str = "n") -> DataFrame:
    """Add the mean and count of ``value`` over this row and up to ``rows - 1``
    preceding rows of the key in ``order``.

    Inside a bucket a bounded row frame does the work.  The first ``rows - 1`` rows
    of a bucket also need the values just before the bucket.  Those come from the
    tail table (the last ``rows - 1`` rows of every bucket, a small table): along a
    key's tails, the ``rows - 1`` tail rows before a bucket's first tail row are
    exactly the values preceding the bucket, gathered by a bounded row frame.
    """
    k = rows - 1
    d = df.withColumn(_B, bucket)
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    d = (d.withColumn("_rn", F.row_number().over(w))
         .withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy(*keys, _B)))
         .withColumn("_lsum", F.sum(value).over(w.rowsBetween(-k, 0)))
         .withColumn("_lcnt", F.count(value).over(w.rowsBetween(-k, 0))))
    done = ["_rn", "_cnt", "_lsum", "_lcnt", _B]
    if k == 0:
        return (d.withColumn(mean, F.col("_lsum") / F.col("_lcnt"))
                .withColumn(count, F.col("_lcnt").cast("int")).drop(*done))
    d = materialize(d, "sequence")
    first_tail = F.greatest(F.col("_cnt") - k + 1, F.lit(1))
    tails = d.where(F.col("_rn") >= first_tail).select(*keys, _B, *order, value, "_rn", "_cnt")
    along = Window.partitionBy(*keys).orderBy(_B, *order).rowsBetween(-k, -1)
    halos = (tails.withColumn("_halo", F.collect_list(value).over(along))
             .where(F.col("_rn") == first_tail)
             .select(*keys, _B, "_halo"))
    out = d.join(halos, [*keys, _B], "left")
    # The row at position rn of its bucket takes the last (rows - rn) halo values.
    take = F.least(F.lit(rows) - F.col("_rn"), F.size("_halo"))
    picked = F.slice("_halo", F.size("_halo") - take + 1, take)
    head = (F.col("_rn") <= k) & F.col("_halo").isNotNull() & (take > 0)
    xs = F.when(head, F.aggregate(picked, F.lit(0.0), lambda acc, v: acc + v)).otherwise(F.lit(0.0))
    xc = F.when(head, take).otherwise(F.lit(0))
    return (out.withColumn(mean, (F.col("_lsum") + xs) / (F.col("_lcnt") + xc))
            .withColumn(count, (F.col("_lcnt") + xc).cast("int"))
            .drop(*done, "_halo"))


def with_ema(df: DataFrame, keys, order, value: str, alpha: float, bucket: Column,
             name: str = "ema", block: int = 512) -> DataFrame:
    """Add the exponential moving average of ``value`` along ``order`` per key:
    first row = its value, then ``alpha * value + (1 - alpha) * previous``.

    Each bucket is cut into blocks of at most ``block`` rows.  Inside a block the
    recurrence has a closed form over window functions: with ``d = 1 - alpha`` and
    ``S_r = sum(value_i * d^-i)`` over the block's first r rows,
    ``ema_r = d^r * (level + alpha * S_r)``, where ``level`` is the EMA before the
    block (or the block's first value when it opens the key).  Blocks are shorter for a
    large ``alpha``, which keeps ``d^-r`` far from overflow.  A per-key scan of the block summaries (one row per
    block) chains the levels: ``level_next = d^m * level + alpha * d^m * S_m``.
    """
    decay = 1.0 - alpha
    if decay <= 0:
        return df.withColumn(name, F.col(value).cast("double"))
    ship_python_code()
    block = max(1, min(block, int(_LARGEST_EXPONENT / -math.log(decay))))
    d = df.withColumn(_B, bucket)
    in_bucket = Window.partitionBy(*keys, _B).orderBy(*order)
    d = d.withColumn("_blk", F.floor((F.row_number().over(in_bucket) - 1) / block).cast("bigint"))
    group = [*keys, _B, "_blk"]
    in_block = Window.partitionBy(*group).orderBy(*order)
    running = in_block.rowsBetween(Window.unboundedPreceding, 0)
    d = (d.withColumn("_r", F.row_number().over(in_block))
         .withColumn("_s", F.sum(F.col(value) * F.pow(F.lit(decay), -F.col("_r"))).over(running))
         .withColumn("_p1", F.first(value).over(running)))
    d = materialize(d, "sequence")

    summary = d.groupBy(*group).agg(F.max_by(F.struct("_r", "_s", "_p1"), "_r").alias("_last")).select(
        *group, F.col("_last._r").alias("_m"), F.col("_last._s").alias("_sm"), F.col("_last._p1").alias("_p1"))
    types = {f.name: f.dataType.simpleString() for f in summary.schema.fields}
    key_ddl = ", ".join(f"`{k}` {types[k]}" for k in group)

    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values([_B, "_blk"], kind="mergesort")
        levels, level = [], None
        for m, sm, p1 in zip(pdf["_m"], pdf["_sm"], pdf["_p1"]):
            levels.append(np.nan if level is None else level)
            start = p1 if level is None else level
            level = decay ** int(m) * (start + alpha * sm)
        out = pdf[group].copy()
        out["_level"] = levels
        return out

    levels = summary.groupBy(*keys).applyInPandas(chain, f"{key_ddl}, _level double")
    j = d.join(levels, group, "left")
    scale = F.pow(F.lit(decay), F.col("_r"))
    opening = F.col("_level").isNull()
    ema = (F.when(opening & (F.col("_r") == 1), F.col(value).cast("double"))
           .when(opening, scale * (F.col("_p1") + F.lit(alpha) * F.col("_s")))
           .otherwise(scale * (F.col("_level") + F.lit(alpha) * F.col("_s"))))
    return j.withColumn(name, ema).drop(_B, "_blk", "_r", "_s", "_p1", "_level")
