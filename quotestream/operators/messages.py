"""Decoding and splitting of topic records.

Input is the topic with its envelope: ``topic, partition, offset, broker_ts,
timestamp_type, key, value``.  All operators are narrow (no shuffle) and work on
batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.functions.payloads import (
    dynamic_fields, evaluated, payload_json, payload_keys, payload_map, payload_text, with_quote_fields,
)

POSITION = ["topic", "partition", "offset"]


def message_text(messages: DataFrame) -> DataFrame:
    """Each record's payload as UTF-8 text beside its position."""
    return messages.select(*POSITION, payload_text("value").alias("text"))


def decode_quotes(messages: DataFrame, price_type: str = "double", keep=("broker_ts",)) -> DataFrame:
    """Every record decoded into the six quote fields; nothing is dropped.

    ``price_type="float"`` rounds prices to 32 bits as the landing folder stores them.
    """
    return with_quote_fields(messages, payload_json("value"), [*POSITION, *keep], price_type)


def decode_dynamic(messages: DataFrame) -> DataFrame:
    """Schema-free decode: one row per JSON-object payload with a key -> text map."""
    fields = dynamic_fields(payload_json("value"))
    return evaluated(messages.select(*POSITION, fields.alias("fields"))).where(F.col("fields").isNotNull())


def classify(messages: DataFrame, keep=None, with_fields: bool = True) -> DataFrame:
    """Add ``text`` (null for invalid UTF-8), ``kind`` (malformed, error or quote) and, with ``with_fields``,
    ``fields``: the top-level key -> text map.

    ``keep`` names the input columns to carry (all by default); naming only the
    needed ones lets the scan skip the others."""
    text = payload_json("value")
    carried = list(messages.columns if keep is None else keep)
    base = messages.select(*carried, text.alias("text"))
    if with_fields:
        base = base.withColumn("fields", payload_map("text"))
        keys = F.map_keys("fields")
    else:
        base = base.withColumn("_keys", payload_keys("text"))
        keys = F.col("_keys")
    kind = (F.when(keys.isNull(), F.lit("malformed"))
            .when(F.array_contains(keys, F.lit("error")), F.lit("error"))
            .otherwise(F.lit("quote")))
    out = evaluated(base.withColumn("kind", kind))
    return out if with_fields else out.drop("_keys")


def quote_records(messages: DataFrame, price_type: str = "double", keep=()) -> DataFrame:
    """Records that are not error messages, decoded into the six quote fields.

    Malformed, null and empty payloads count as quotes with all fields null, as the
    landing stream would store them.
    """
    c = classify(messages, keep=[*POSITION, *keep], with_fields=False).where(F.col("kind") != "error")
    return with_quote_fields(c, "text", [*POSITION, *keep], price_type)


def error_records(messages: DataFrame) -> DataFrame:
    """Records whose payload is an error message, with their error text kept whole."""
    c = classify(messages, keep=[*POSITION, "broker_ts"], with_fields=False).where(F.col("kind") == "error")
    fields = c.select(*POSITION, "broker_ts", payload_map("text").alias("_fields"))
    return fields.select(*POSITION, "broker_ts", F.col("_fields")["symbol"].alias("symbol"),
                         F.col("_fields")["error"].alias("error"))


def malformed_records(messages: DataFrame) -> DataFrame:
    """Records whose payload is not exactly one JSON object, with raw text and reason."""
    c = (classify(messages, keep=[*POSITION, "broker_ts", "value"], with_fields=False)
         .where(F.col("kind") == "malformed"))
    reason = (F.when(F.col("value").isNull(), F.lit("null"))
              .when(F.length("value") == 0, F.lit("empty"))
              .otherwise(F.lit("not_object")))
    return c.select(*POSITION, "broker_ts", reason.alias("reason"), payload_text("value").alias("raw"))
