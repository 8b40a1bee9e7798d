"""Loads that build on earlier ones: numbered history loads and stored daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.functions.times import utc_date
from quotestream.operators import bars, cleaning, history
from quotestream.session import materialize, new_run_dir
from quotestream.sinks.loads import finished_loads, read_loads, write_load
from quotestream.sources.landed import file_table, landed_since
from quotestream.sources.tables import read_table

_HISTORY = "symbol string, price double, high double, low double, open double, timestamp timestamp"
_COUNTED = "symbol string, ts timestamp, day date"


def load_history(spark: SparkSession, landing: str, table: str, load: int) -> None:
    """Append the rows that landed since the earlier loads to the history table, as load ``load``.

    A finished load is recognised by its number and adds nothing.  One that failed half-way is
    done again in full; it replaces what it left.
    """
    if load in finished_loads(spark, f"{table}/rows"):
        return
    earlier = [n for n in finished_loads(spark, f"{table}/rows") if n < load]
    rows, files = landed_since(spark, landing, read_loads(spark, f"{table}/files", "file string", earlier))
    write_load(file_table(spark, files), f"{table}/files", load)
    write_load(history.conform_history(rows), f"{table}/rows", load)


def read_loaded_history(spark: SparkSession, table: str) -> DataFrame:
    """The rows of all finished loads with their ``load``."""
    return read_loads(spark, f"{table}/rows", _HISTORY)


def load_bars(spark: SparkSession, quotes: DataFrame, store: str, load: int) -> None:
    """Merge clean ``quotes`` (``symbol``, ``ts``, ``price``; one per symbol and poll time) into
    the stored daily bars.

    A poll that an earlier load counted is left out.  The load writes only the bars that its
    quotes touch, merged with their stored values; they count once all are written.  Which polls
    were counted is stored by day, so a load reads only the days that it touches.
    """
    earlier = [n for n in finished_loads(spark, f"{store}/bars") if n != load]
    quotes = materialize(quotes.select("symbol", "ts", "price", utc_date("ts").alias("day")), "bar-quotes")
    counted = read_loads(spark, f"{store}/counted", _COUNTED, earlier)
    counted = counted.join(F.broadcast(quotes.select("day").distinct()), "day", "left_semi")
    fresh = materialize(quotes.join(counted, ["day", "symbol", "ts"], "left_anti"), "bar-quotes")
    write_load(fresh.select("symbol", "ts", "day").repartition("day"), f"{store}/counted", load, ["day"])

    added = bars.bar_summaries(fresh).withColumn("load", F.lit(load))
    touched = _stored(spark, store, earlier).join(added.select("symbol", "day"), ["symbol", "day"], "left_semi")
    write_load(bars.merge_summaries(touched.unionByName(added)).drop("load"), f"{store}/bars", load)


def _stored(spark: SparkSession, store: str, loads: list[int]) -> DataFrame:
    """The newest value of every bar."""
    rows = read_loads(spark, f"{store}/bars", bars.SUMMARY_SCHEMA, loads)
    newest = F.max_by(F.struct(*[c for c in rows.columns if c not in ("symbol", "day")]), "load")
    return rows.groupBy("symbol", "day").agg(newest.alias("bar")).select("symbol", "day", "bar.*")


def read_bars(spark: SparkSession, store: str) -> DataFrame:
    """The stored daily bars, with the load that last added a quote to each."""
    return _stored(spark, store, finished_loads(spark, f"{store}/bars")).select(
        "symbol", "day", "open", "high", "low", "close", "n_ticks", F.col("load").alias("last_load"))


def update_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars from the landing folder, brought up to date with the quotes of the topic."""
    store = f"{new_run_dir(spark, 'stored-bars')}/daily"
    landed = cleaning.clean_quotes(read_table(spark, data_dir, "landed_quotes"))
    load_bars(spark, landed, store, 1)
    valid = cleaning.valid_topic_quotes(read_table(spark, data_dir, "topic_messages"), typed_symbol=False)
    load_bars(spark, cleaning.first_per_key(valid, ["symbol", "ts"], ["topic", "partition", "offset"], ["price"]), store, 2)
    return read_bars(spark, store)
