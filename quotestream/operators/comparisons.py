"""Comparisons between symbols: prices at equal times and correlated returns."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotestream.session import materialize

_MINUTE = 60_000_000
_DAY = 1440 * _MINUTE


def price_grid(quotes: DataFrame, minutes: int = 5) -> DataFrame:
    """The last known price of every symbol at each full ``minutes`` of the UTC day.

    A day starts at the first slot with a quote at or before it and runs to the day's last
    slot; nothing is carried over midnight.  ``minutes`` must divide a day.  Only the newest
    quote before each slot is kept before the slots are put in order, so a symbol's day
    orders at most one row per slot, however many quotes it has.
    """
    step = minutes * _MINUTE
    micros = F.unix_micros("ts")
    timed = quotes.select("symbol", "ts", "price", (micros + F.pmod(-micros, F.lit(step))).alias("at"))
    # A quote after the day's last slot would first count at midnight.
    timed = timed.where((F.pmod("at", F.lit(_DAY)) != 0) | (F.col("at") == F.unix_micros("ts")))
    newest = timed.groupBy("symbol", "at").agg(F.max_by(F.struct("price", "ts"), "ts").alias("quote"))
    newest = newest.withColumn("day", F.col("at") - F.pmod("at", F.lit(_DAY)))
    following = F.lead("at").over(Window.partitionBy("symbol", "day").orderBy("at"))
    runs = newest.withColumn("until", F.coalesce(following, F.col("day") + _DAY) - step)
    return runs.select("symbol", F.explode(F.sequence("at", "until", F.lit(step))).alias("at"), "quote").select(
        "symbol", F.timestamp_micros("at").alias("slot"), "quote.price", F.col("quote.ts").alias("quote_ts"))


def return_correlations(returns: DataFrame, min_days: int = 5, block_symbols: int = 256) -> DataFrame:
    """Pearson correlation of the daily returns of every two symbols over their common days.

    Pairs with fewer than ``min_days`` common days are left out; ``corr`` is null where one
    symbol's returns are all equal.  Symbols are dealt into blocks of about ``block_symbols``,
    and one task compares two blocks.  So a symbol's returns travel once per block instead of
    once per other symbol and day.
    """
    series = returns.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct(F.unix_date("day").alias("day"), "ret"))).alias("series"))
    series = materialize(series.select("symbol", F.col("series.day").alias("days"), F.col("series.ret").alias("returns")),
                         "return-series")
    blocks = max(1, -(-series.count() // block_symbols))
    dealt = series.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(blocks)))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    return dealt.groupBy(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).applyInPandas(
        _correlate_blocks(min_days), "symbol_a string, symbol_b string, n_days long, corr double")


def _correlate_blocks(min_days: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def correlate(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("symbol")
        days = np.unique(np.concatenate(rows["days"].to_list()))
        table = np.full((len(rows), len(days)), np.nan)
        for line, at, values in zip(table, rows["days"], rows["returns"], strict=True):
            line[np.searchsorted(days, at)] = values
        symbols, blocks = rows["symbol"].to_numpy(), rows["block"].to_numpy()
        found = [pd.DataFrame({"symbol_a": [], "symbol_b": [], "n_days": [], "corr": []})]
        for i, first in enumerate(table):
            later = i + 1 + np.flatnonzero((blocks[i + 1:] != blocks[i]) | (key[0] == key[1]))
            common = ~np.isnan(table[later]) & ~np.isnan(first)
            enough = common.sum(axis=1) >= min_days
            if enough.any():
                later, common = later[enough], common[enough]
                found.append(pd.DataFrame({"symbol_a": symbols[i], "symbol_b": symbols[later],
                                           "n_days": common.sum(axis=1), "corr": _pearson(first, table[later], common)}))
        return pd.concat(found[1:] or found)

    return correlate


def _pearson(first: np.ndarray, others: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Correlation of ``first`` with each row of ``others`` where ``common``; NaN if either is constant."""
    deviations, constant = [], np.zeros(len(others), bool)
    for values in (np.broadcast_to(first, others.shape), others):
        mean = np.where(common, values, 0).sum(axis=1) / common.sum(axis=1)
        deviations.append(np.where(common, values - mean[:, None], 0))
        constant |= np.where(common, values, -np.inf).max(axis=1) == np.where(common, values, np.inf).min(axis=1)
    x, y = deviations
    with np.errstate(invalid="ignore", divide="ignore"):
        corr = (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    return np.where(constant, np.nan, np.clip(corr, -1, 1))
