"""Loading landed quotes into the history table, and repairing that table.

History rows are ``symbol, price, high, low, open, timestamp`` with double prices
and an instant.  Row identity is all six columns compared null-safely, with NaN
equal to NaN (Spark's grouping and set semantics).  Every operator here is a
distinct, set difference or anti join that Spark plans as partial aggregation plus
a hash shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.functions.times import parse_quote_ts, utc_date
from quotestream.operators.cleaning import usable_price

HISTORY_COLUMNS = ["symbol", "price", "high", "low", "open", "timestamp"]


def conform_history(landed: DataFrame, tz: str = "UTC") -> DataFrame:
    """Landed rows in the history table's shape: prices widened from 32-bit floats to
    double, timestamp text read as an instant (junk gives null, never an error)."""
    return landed.select(
        "symbol", *[F.col(p).cast("double").alias(p) for p in ["price", "high", "low", "open"]],
        parse_quote_ts("timestamp", tz).alias("timestamp"))


#: Partition column of a stored history table: the UTC day of the poll time.
HISTORY_PARTITION = "day"

#: Schema of a stored history table, which may hold no rows yet.
HISTORY_SCHEMA = ("symbol string, price double, high double, low double, open double, timestamp timestamp, "
                  f"{HISTORY_PARTITION} date")


def with_history_partition(rows: DataFrame) -> DataFrame:
    """History rows with their storage partition (null poll time -> null day)."""
    return rows.withColumn(HISTORY_PARTITION, utc_date("timestamp"))


def touched_partitions(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """The history rows in the days the candidates fall on.

    A row can only equal a candidate if it shares its day, so a load reads only
    those days.  The semi join on the partition column lets Spark prune the other
    day folders of a partitioned history table; rows without a poll time sit in the
    null-day folder, which is read only when a candidate has no poll time.
    """
    days = with_history_partition(candidates).select(HISTORY_PARTITION).distinct()
    h = history if HISTORY_PARTITION in history.columns else with_history_partition(history)
    dated = h.join(days.where(F.col(HISTORY_PARTITION).isNotNull()), HISTORY_PARTITION, "left_semi")
    if candidates.where(F.col("timestamp").isNull()).limit(1).count() == 0:
        return dated
    return dated.unionByName(h.where(F.col(HISTORY_PARTITION).isNull()))


def new_rows(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Distinct candidate rows equal to no history row (null-safe, NaN equal)."""
    existing = touched_partitions(candidates, history)
    return candidates.select(*HISTORY_COLUMNS).subtract(existing.select(*HISTORY_COLUMNS))


def new_keys(candidates: DataFrame, history: DataFrame, keys=("symbol", "timestamp")) -> DataFrame:
    """Candidate rows whose key matches no history row (null-safe)."""
    h = history.select(*keys).distinct()
    cond = [candidates[k].eqNullSafe(h[k]) for k in keys]
    return candidates.join(h, cond, "left_anti")


_PRICES = ["price", "high", "low", "open"]


def _prices_as(rows: DataFrame, kind: str) -> DataFrame:
    """Prices as text, which tells 0.0 from -0.0 where grouping does not, or back as doubles."""
    return rows.withColumns({p: F.col(p).cast(kind) for p in _PRICES})


def duplicate_rows(history: DataFrame) -> DataFrame:
    """History rows stored more than once, with their number of copies."""
    copies = _prices_as(history, "string").groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return _prices_as(copies.where(F.col("copies") > 1), "double")


def dedupe_history(history: DataFrame) -> DataFrame:
    """Exactly one copy of every distinct history row."""
    return _prices_as(_prices_as(history.select(*HISTORY_COLUMNS), "string").distinct(), "double")


def load_reconcile(landed_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Per symbol: distinct landed rows, how many are loaded and missing, history rows."""
    distinct_landed = landed_rows.select(*HISTORY_COLUMNS).distinct()
    loaded_rows = history.select([F.col(c).alias(f"h_{c}") for c in HISTORY_COLUMNS]).distinct()
    cond = [distinct_landed[c].eqNullSafe(loaded_rows[f"h_{c}"]) for c in HISTORY_COLUMNS]
    marked = distinct_landed.join(loaded_rows.withColumn("_hit", F.lit(True)), cond, "left").select(
        "symbol", F.coalesce(F.col("_hit"), F.lit(False)).alias("_loaded"))
    per_landed = marked.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("landed"), F.count_if("_loaded").alias("loaded"))
    per_history = history.groupBy(F.col("symbol").alias("h_symbol")).agg(F.count(F.lit(1)).alias("history_rows"))
    j = per_landed.join(per_history, per_landed["symbol"].eqNullSafe(per_history["h_symbol"]), "full")
    landed = F.coalesce(F.col("landed"), F.lit(0))
    loaded = F.coalesce(F.col("loaded"), F.lit(0))
    return j.select(F.when(F.col("landed").isNotNull(), F.col("symbol")).otherwise(F.col("h_symbol")).alias("symbol"),
                    landed.alias("landed"), loaded.alias("loaded"), (landed - loaded).alias("missing"),
                    F.coalesce(F.col("history_rows"), F.lit(0)).alias("history_rows"))


def history_daily_bars(history: DataFrame) -> DataFrame:
    """Daily bars from the history table; repeated rows count once, and equal poll
    times are ordered by price."""
    rows = (history.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull() & usable_price("price"))
            .select(*HISTORY_COLUMNS).distinct())
    order = F.struct("timestamp", "price")
    return rows.groupBy("symbol", utc_date("timestamp").alias("day")).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"),
        F.min("price").alias("low"), F.max_by("price", order).alias("close"),
        F.count(F.lit(1)).alias("n_ticks"))


def landed_freshness(landed: DataFrame) -> DataFrame:
    """Per trade date (null without a readable poll time): newest poll time and rows."""
    times = landed.select(parse_quote_ts("timestamp").alias("ts"))
    return times.groupBy(utc_date("ts").alias("trade_date")).agg(
        F.max("ts").alias("newest_ts"), F.count(F.lit(1)).alias("n_rows"))
