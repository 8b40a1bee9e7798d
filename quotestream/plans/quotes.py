"""Jobs over the Parquet landing folder (``landed_quotes``): cleaning, bars and
price analytics for the dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.operators import analytics, bars, cleaning, comparisons
from quotestream.session import new_run_dir
from quotestream.sources.tables import read_table


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_quotes(read_table(spark, data_dir, "landed_quotes"))


def clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable landed quotes, one per symbol and poll time, with instants and doubles."""
    return _clean(spark, data_dir)


def enrich_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean quotes with trade date, change from open, percent change and day range."""
    return analytics.enrich_quotes(_clean(spark, data_dir))


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily open/high/low/close bars per symbol from clean landed quotes."""
    return bars.daily_bars(_clean(spark, data_dir))


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest clean landed quote per symbol."""
    return analytics.latest_per_symbol(_clean(spark, data_dir))


def price_out_of_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean quotes outside their reported day range, or with an inverted range."""
    return analytics.price_out_of_day_range(_clean(spark, data_dir))


def day_field_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported day high/low against the polled price range, per symbol and day."""
    return analytics.day_field_consistency(_clean(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-to-close returns between consecutive bar days."""
    return analytics.daily_returns(bars.daily_bars(_clean(spark, data_dir)))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of the last five daily returns."""
    return analytics.rolling_volatility(daily_returns(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beta of daily returns on the equal-weighted market return."""
    return analytics.market_beta(daily_returns(spark, data_dir))


def top_movers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the ten bars with the largest open-to-close move."""
    return analytics.top_movers(bars.daily_bars(_clean(spark, data_dir)))


def moving_average_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing mean of the last twenty clean quotes of each symbol."""
    return analytics.moving_average_ticks(_clean(spark, data_dir))


def ema_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponential moving average (smoothing 0.1) of each symbol's prices."""
    return analytics.ema_price(_clean(spark, data_dir))


def price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive clean quotes whose price moved by more than ten percent."""
    return analytics.price_jumps(_clean(spark, data_dir))


def quote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods over thirty minutes in which a symbol got no clean quote."""
    rows = cleaning.usable_landed(read_table(spark, data_dir, "landed_quotes"))
    return analytics.quote_gaps(rows)


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each symbol's clean prices."""
    return analytics.price_quantiles(_clean(spark, data_dir))


def invalid_quote_reasons_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows that cleaning drops, with the first reason each fails."""
    return cleaning.quarantine_landed(read_table(spark, data_dir, "landed_quotes"))


def invalid_quote_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: dropped landed rows with their reason, written to their own folder
    and read back."""
    out = new_run_dir(spark, "quarantine")
    invalid_quote_reasons_rows(spark, data_dir).write.parquet(out)
    return spark.read.parquet(out)


def daily_bars_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars from the shared event log read as quote messages."""
    return bars.event_quote_bars(read_table(spark, data_dir, "events"))


def parse_quote_timestamps(spark: SparkSession, data_dir: str, zones=("UTC", "America/New_York")) -> DataFrame:
    """Landed timestamp text read as instants, zoneless text in each of ``zones``."""
    from quotestream.functions.times import parse_quote_ts

    landed = read_table(spark, data_dir, "landed_quotes").select("partition", "offset", "timestamp")
    out = None
    for tz in zones:
        part = landed.select("partition", "offset", F.lit(tz).alias("tz"), "timestamp",
                             parse_quote_ts("timestamp", tz).alias("ts"))
        out = part if out is None else out.unionByName(part)
    return out


def quote_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last known price of each symbol at every full five minutes of its quoted days."""
    return comparisons.price_grid(_clean(spark, data_dir))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the daily returns of every two symbols with five common days or more."""
    return comparisons.return_correlations(daily_returns(spark, data_dir))
