"""Repairs of the history table: lost rows, narrowed prices and renamed symbols."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quotestream.functions.payloads import PRICE_FIELDS
from quotestream.functions.times import utc_date
from quotestream.operators.cleaning import first_per_key, usable_landed, usable_price, with_poll_ts
from quotestream.operators.messages import quote_records
from quotestream.session import materialize


def rebuild_history(messages: DataFrame, landed: DataFrame, history: DataFrame) -> DataFrame:
    """One usable quote per symbol and poll time from everything still stored.

    The topic keeps prices as sent, so it wins over the landing folder (32-bit prices),
    which wins over the old history.  Within a source the lowest log position wins, then
    the lowest prices, nulls first.  ``source`` names where a row comes from.
    """
    topic = with_poll_ts(quote_records(messages)).where(
        F.col("symbol").isNotNull() & F.col("ts").isNotNull() & usable_price("price"))
    old = history.withColumnRenamed("timestamp", "ts").where(
        F.col("symbol").isNotNull() & F.col("ts").isNotNull() & usable_price("price"))
    values = ["symbol", "ts", *PRICE_FIELDS]
    rows = None
    for rank, (source, table) in enumerate((("topic", topic), ("landing", usable_landed(landed)), ("history", old))):
        position = [c for c in ("topic", "partition", "offset") if c in table.columns]
        part = table.select(*values, *position, F.lit(rank).alias("rank"), F.lit(source).alias("source"))
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    best = first_per_key(rows, ["symbol", "ts"], ["rank", "topic", "partition", "offset", *PRICE_FIELDS],
                         [*PRICE_FIELDS, "source"])
    return best.withColumnRenamed("ts", "timestamp")


@F.pandas_udf(DoubleType())
def _shortest_decimal(values: pd.Series) -> pd.Series:
    """The shortest decimals that read back as the same 32-bit floats.

    The text that the JVM gives for a float is not always the shortest one."""
    with np.errstate(over="ignore"):
        return pd.Series(values.to_numpy(np.float64).astype(np.float32).astype(str).astype(np.float64))


def repair_precision(history: DataFrame) -> DataFrame:
    """Undo the narrowing of prices to 32 bits: 245.5500030517578 becomes 245.55.

    Only finite values that equal a 32-bit float change, so a second run changes nothing.
    ``repaired`` counts the changed values of a row.
    """
    fixed = history.select("symbol", "timestamp", *PRICE_FIELDS,
                           *[_shortest_decimal(F.col(p)).alias(f"_{p}") for p in PRICE_FIELDS])
    prices, changes = [], F.lit(0)
    for p in PRICE_FIELDS:
        value = F.col(p)
        narrowed = (F.abs(value) < float("inf")) & (value.cast("float").cast("double") == value)
        prices.append(F.when(narrowed, F.col(f"_{p}")).otherwise(value).alias(p))
        changes += F.coalesce(narrowed & (F.col(f"_{p}") != value), F.lit(False)).cast("int")
    return fixed.select("symbol", *prices, "timestamp", changes.alias("repaired"))


def final_names(renames: DataFrame) -> DataFrame:
    """For each old symbol and rename, the last name that the company took.

    Returns ``old_symbol``, ``valid_from`` (inclusive, null: always), ``valid_until``
    (exclusive, the date of the rename) and ``final_symbol``.  Chains are followed by
    doubling: every pass joins each rename with where its successor already leads, so a
    chain of n renames takes about log2(n) passes over the rename table.
    """
    dated = Window.partitionBy("old_symbol").orderBy("effective_date")
    spans = renames.select("old_symbol", "new_symbol", "effective_date").distinct().select(
        "old_symbol", F.lag("effective_date").over(dated).alias("valid_from"),
        F.col("effective_date").alias("valid_until"), F.col("new_symbol").alias("final_symbol"))
    spans = materialize(spans, "renames")
    later = spans.select(F.col("old_symbol").alias("next_symbol"), F.col("valid_from").alias("next_from"),
                         F.col("valid_until").alias("next_until"))
    links = materialize(spans.join(later, _applies("final_symbol", "valid_until", "next_symbol", "next_from",
                                                   "next_until"), "left").drop("next_symbol", "next_from"), "renames")
    while not links.where("next_until IS NOT NULL").isEmpty():
        onward = links.select(F.col("old_symbol").alias("via"), F.col("valid_until").alias("via_until"),
                              F.col("final_symbol").alias("via_final"), F.col("next_until").alias("via_next"))
        met = (F.col("final_symbol") == F.col("via")) & (F.col("next_until") == F.col("via_until"))
        links = materialize(links.join(onward, met, "left").select(
            "old_symbol", "valid_from", "valid_until", F.coalesce("via_final", "final_symbol").alias("final_symbol"),
            F.col("via_next").alias("next_until")), "renames")
    return links.drop("next_until")


def _applies(symbol: str, date: str, old: str, since: str, until: str) -> F.Column:
    """True for the earliest rename of ``symbol`` after ``date``."""
    return ((F.col(symbol) == F.col(old)) & (F.col(date) < F.col(until))
            & (F.col(since).isNull() | (F.col(date) >= F.col(since))))


def rename_symbols(history: DataFrame, renames: DataFrame) -> DataFrame:
    """History rows under the company's last name; ``old_symbol`` keeps the stored one.

    A quote follows the first rename after its UTC day, then that name's later renames.
    Rows without a symbol or time keep their symbol.
    """
    names = final_names(renames).withColumnRenamed("old_symbol", "renamed")
    rows = history.withColumn("_day", utc_date("timestamp"))
    return rows.join(names, _applies("symbol", "_day", "renamed", "valid_from", "valid_until"), "left").select(
        F.coalesce("final_symbol", "symbol").alias("symbol"), F.col("symbol").alias("old_symbol"), *PRICE_FIELDS,
        "timestamp")
