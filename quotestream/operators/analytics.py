"""Price analytics over clean quotes and daily bars.

Tick-level sequences (jumps, gaps, moving averages, EMA) run through the bucketed
helpers of :mod:`quotestream.operators.sequences`, so a hot symbol is processed hour
by hour in parallel.  Day-level analytics run on daily bars, which hold one row per
symbol and day; their per-symbol windows are bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotestream.functions.times import utc_date
from quotestream.operators.sequences import hour_bucket, with_ema, with_previous, with_trailing_mean


def enrich_quotes(quotes: DataFrame) -> DataFrame:
    """Add trade date, change from open, percentage change and day range."""
    change = F.col("price") - F.col("open")
    pct = F.when(F.col("open").isNull() | (F.col("open") == 0), F.lit(None).cast("double")) \
        .otherwise(F.lit(100.0) * change / F.col("open"))
    return quotes.select(
        "symbol", "ts", "price", "high", "low", "open",
        utc_date("ts").alias("trade_date"),
        change.alias("change"),
        pct.alias("change_pct"),
        (F.col("high") - F.col("low")).alias("day_range"),
    )


def latest_per_symbol(quotes: DataFrame, order=("ts",), cols=("ts", "price", "high", "low", "open")) -> DataFrame:
    """Newest row per symbol by ``order`` (a partial aggregate, safe for hot symbols)."""
    best = F.max_by(F.struct(*cols), F.struct(*order))
    return quotes.groupBy("symbol").agg(best.alias("_b")).select("symbol", "_b.*")


def price_out_of_day_range(quotes: DataFrame) -> DataFrame:
    """Quotes whose price lies outside the reported day range, or whose range is inverted."""
    issue = (F.when(F.col("low") > F.col("high"), F.lit("inverted"))
             .when(F.col("price") > F.col("high"), F.lit("above_high"))
             .when(F.col("price") < F.col("low"), F.lit("below_low")))
    return (quotes.where(F.col("high").isNotNull() & F.col("low").isNotNull())
            .withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("symbol", "ts", "price", "high", "low", "issue"))


def day_field_consistency(quotes: DataFrame) -> DataFrame:
    """Per symbol and day: polled price range against the reported day high and low."""
    g = quotes.groupBy("symbol", utc_date("ts").alias("day")).agg(
        F.max("price").alias("price_high"), F.min("price").alias("price_low"),
        F.max("high").alias("reported_high"), F.min("low").alias("reported_low"))
    flagged = (F.coalesce(F.col("price_high") > F.col("reported_high"), F.lit(False))
               | F.coalesce(F.col("price_low") < F.col("reported_low"), F.lit(False)))
    return g.withColumn("flagged", flagged)


def daily_returns(bars: DataFrame) -> DataFrame:
    """Close-to-close return from each bar day to the symbol's next bar day."""
    w = Window.partitionBy("symbol").orderBy("day")
    r = bars.select("symbol", "day", "close",
                    F.lag("day").over(w).alias("prev_day"), F.lag("close").over(w).alias("prev_close"))
    return (r.where(F.col("prev_day").isNotNull())
            .select("symbol", "day", "prev_day", "prev_close", "close",
                    (F.col("close") / F.col("prev_close") - 1).alias("ret")))


def rolling_volatility(returns: DataFrame, window: int = 5) -> DataFrame:
    """Sample standard deviation of the last ``window`` daily returns per symbol."""
    w = Window.partitionBy("symbol").orderBy("day").rowsBetween(-(window - 1), 0)
    n = F.count("ret").over(w)
    return returns.select("symbol", "day", n.cast("int").alias("n_returns"),
                          F.when(n >= 2, F.stddev_samp("ret").over(w)).alias("vol"))


def market_beta(returns: DataFrame, min_days: int = 5) -> DataFrame:
    """Beta of each symbol's daily returns on the equal-weighted market return.

    The market table has one row per day, so Spark usually broadcasts it.
    """
    market = returns.groupBy("day").agg(F.avg("ret").alias("m"))
    j = returns.join(market, "day")
    g = j.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_days"),
                                F.covar_pop("ret", "m").alias("_cov"), F.var_pop("m").alias("_var"))
    beta = F.when((F.col("n_days") >= min_days) & (F.col("_var") != 0), F.col("_cov") / F.col("_var"))
    return g.select("symbol", "n_days", beta.alias("beta"))


def top_movers(bars: DataFrame, n: int = 10) -> DataFrame:
    """Per day, the ``n`` bars that moved most from open to close, either way."""
    m = bars.withColumn("move", F.col("close") / F.col("open") - 1)
    w = Window.partitionBy("day").orderBy(F.abs("move").desc(), F.col("symbol").asc())
    return (m.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("day", F.col("rank").cast("int").alias("rank"), "symbol", "open", "close", "move"))


def moving_average_ticks(quotes: DataFrame, ticks: int = 20) -> DataFrame:
    """Mean price over each quote and up to ``ticks - 1`` preceding quotes of its symbol."""
    q = quotes.select("symbol", "ts", "price")
    out = with_trailing_mean(q, ["symbol"], ["ts"], "price", ticks, hour_bucket("ts"), mean="ma", count="n")
    return out.select("symbol", "ts", "price", "n", F.col("ma").alias(f"ma{ticks}"))


def ema_price(quotes: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Exponential moving average of each symbol's prices with smoothing ``alpha``."""
    q = quotes.select("symbol", "ts", "price")
    return with_ema(q, ["symbol"], ["ts"], "price", alpha, hour_bucket("ts")).select(
        "symbol", "ts", "price", "ema")


def price_jumps(quotes: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Consecutive quotes of a symbol whose price moved by more than ``threshold``."""
    q = quotes.select("symbol", "ts", "price")
    p = with_previous(q, ["symbol"], ["ts"], ["price"], hour_bucket("ts"))
    jump = F.col("price") / F.col("prev_price") - 1
    return (p.where(F.col("prev_ts").isNotNull()).withColumn("jump", jump)
            .where(F.abs("jump") > threshold)
            .select("symbol", "ts", "prev_ts", "prev_price", "price", "jump"))


def quote_gaps(quotes: DataFrame, max_seconds: int = 1800) -> DataFrame:
    """Periods longer than ``max_seconds`` with no quote for a symbol."""
    q = quotes.select("symbol", "ts").distinct()
    p = with_previous(q, ["symbol"], ["ts"], [], hour_bucket("ts"))
    secs = F.unix_seconds("ts") - F.unix_seconds("prev_ts")
    return (p.where(F.col("prev_ts").isNotNull()).withColumn("gap_seconds", secs)
            .where(F.col("gap_seconds") > max_seconds)
            .select("symbol", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"), "gap_seconds"))


def price_quantiles(quotes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per symbol (rank error within 1/accuracy of the count)."""
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return quotes.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "symbol", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))
