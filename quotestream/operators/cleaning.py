"""Cleaning of landed quotes and of quote records on the topic.

A usable quote has a symbol, a readable poll time and a finite price above zero.
Polls are deduplicated on ``(symbol, ts)``, keeping the copy at the lowest log
position.  Deduplication is a partial (map-side) aggregation with ``min_by``, so the
shuffle carries at most one row per key and task, and a hot symbol is spread over
its many poll times instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotestream.functions.payloads import (
    PRICE_FIELDS, evaluated, is_error_payload, payload_json, with_quote_fields)
from quotestream.functions.times import parse_quote_ts
from quotestream.session import materialize

_INF = float("inf")

#: Order that picks the kept copy of a landed poll: lowest log position, then (for
#: rows that share a position but differ) the price fields, nulls first.
LANDED_POSITION = ["partition", "offset", *PRICE_FIELDS]


def usable_price(price="price") -> Column:
    """Finite and strictly positive (Spark orders NaN above every number, so NaN is
    excluded explicitly)."""
    p = F.col(price) if isinstance(price, str) else price
    return p.isNotNull() & ~F.isnan(p) & (p > 0) & (p < F.lit(_INF))


def with_poll_ts(df: DataFrame, text: str = "timestamp", tz: str = "UTC", name: str = "ts") -> DataFrame:
    return df.withColumn(name, parse_quote_ts(text, tz))


def usable_landed(landed: DataFrame) -> DataFrame:
    """Landed rows that pass the row checks, with ``ts`` and prices widened to double."""
    cheap = landed.where(F.col("symbol").isNotNull() & usable_price("price"))
    return (evaluated(with_poll_ts(cheap)).where(F.col("ts").isNotNull())
            .select("symbol", "ts", *[F.col(p).cast("double").alias(p) for p in PRICE_FIELDS],
                    "partition", "offset"))


def first_per_key(df: DataFrame, keys, position, columns) -> DataFrame:
    """One row per ``keys``: the one with the lowest ``position`` (a list of columns)."""
    best = F.min_by(F.struct(*columns), F.struct(*position))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, "_best.*")


def clean_quotes(landed: DataFrame) -> DataFrame:
    """Usable landed quotes, one per ``(symbol, ts)`` at the lowest (partition, offset)
    (ties between different rows at one position go to the lower price fields).

    Columns: symbol, ts, price, high, low, open (doubles), partition, offset.
    """
    rows = usable_landed(landed)
    cols = [*PRICE_FIELDS, "partition", "offset"]
    return first_per_key(rows, ["symbol", "ts"], LANDED_POSITION, cols).select(
        "symbol", "ts", *PRICE_FIELDS, "partition", "offset")


def invalid_reason(df: DataFrame) -> Column:
    """First row check a landed row fails, or null when it passes them all."""
    p = F.col("price")
    return (F.when(F.col("symbol").isNull(), F.lit("no_symbol"))
            .when(F.col("ts").isNull(), F.lit("bad_timestamp"))
            .when(p.isNull(), F.lit("no_price"))
            .when(F.isnan(p) | (p == F.lit(_INF)) | (p == F.lit(-_INF)), F.lit("nan_price"))
            .when(p <= 0, F.lit("non_positive")))


def quarantine_landed(landed: DataFrame) -> DataFrame:
    """Every landed row that cleaning drops, with the first reason it fails.

    Repeats of the kept row are tagged ``duplicate`` one by one.  Each row gets a
    stable row id, the kept id per ``(symbol, ts)`` comes from a partial aggregate,
    and the duplicates are found by joining back on the key, so even a key holding
    a large share of all rows is split by adaptive skew-join handling instead of one
    task sorting it.
    """
    rows = with_poll_ts(landed).withColumn("_rid", F.monotonically_increasing_id())
    # Written once, so both branches below see the same row ids even if a task is
    # recomputed after an executor loss.
    rows = materialize(evaluated(rows.withColumn("reason", invalid_reason(rows))), "quarantine-rows")
    out_cols = ["symbol", "timestamp", "price", "partition", "offset", "reason"]
    bad = rows.where(F.col("reason").isNotNull()).select(*out_cols)
    good = rows.where(F.col("reason").isNull())
    kept = good.groupBy("symbol", "ts").agg(
        F.min_by("_rid", F.struct(*LANDED_POSITION, "_rid")).alias("_kept"))
    dup = (good.join(kept, ["symbol", "ts"]).where(F.col("_rid") != F.col("_kept"))
           .withColumn("reason", F.lit("duplicate")).select(*out_cols))
    return bad.unionByName(dup)


def decode_topic_quotes(messages: DataFrame, keep=("topic", "partition", "offset", "broker_ts"),
                        typed_symbol: bool = True) -> DataFrame:
    """Topic records decoded as quotes with ``ts``.  With ``typed_symbol`` the symbol
    counts only when the payload holds it as a JSON string; records of other shapes
    decode to null fields and fail the usability checks later."""
    return (with_quote_fields(messages, payload_json("value"), keep, typed_symbol=typed_symbol)
            .withColumn("ts", parse_quote_ts("timestamp")))


def judged_topic_quotes(messages: DataFrame, keep, typed_symbol: bool = True) -> DataFrame:
    """Topic records decoded as quotes, with ``usable``: a text symbol, a readable poll time
    and a finite price > 0.

    Error payloads are not usable even when they carry a price; malformed payloads decode to
    nulls, so they are not either, nor are numeric symbols unless ``typed_symbol`` is off.
    """
    text = payload_json("value")
    # Only a payload that may hold the key is parsed for it.
    errors = F.coalesce(text.rlike(r'"error"|\\u'), F.lit(False)) & is_error_payload(text)
    marked = decode_topic_quotes(messages.withColumn("_error", errors), (*keep, "_error"), typed_symbol)
    usable = ~F.col("_error") & F.col("symbol").isNotNull() & F.col("ts").isNotNull() & usable_price("price")
    return evaluated(marked).withColumn("usable", usable).drop("_error")


def valid_topic_quotes(messages: DataFrame, keep=("topic", "partition", "offset", "broker_ts"),
                       typed_symbol: bool = True) -> DataFrame:
    """The usable quotes on the topic (see :func:`judged_topic_quotes`).

    Repeated payloads are kept; see :func:`clean_topic_quotes`.
    """
    return judged_topic_quotes(messages, keep, typed_symbol).where("usable").drop("usable")


def clean_topic_quotes(messages: DataFrame, columns=None) -> DataFrame:
    """Valid topic quotes, one per ``(symbol, ts)`` at the lowest (topic, partition, offset).

    ``columns`` limits the carried values (all quote and envelope fields by default);
    the deduplication shuffle then moves only those."""
    rows = valid_topic_quotes(messages)
    cols = list(columns) if columns is not None else [*PRICE_FIELDS, "topic", "partition", "offset", "broker_ts"]
    return first_per_key(rows, ["symbol", "ts"], ["topic", "partition", "offset"], cols).select(
        "symbol", "ts", *cols)
