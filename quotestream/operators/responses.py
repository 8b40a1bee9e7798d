"""From raw API poll results to topic messages, and poll-outcome summaries.

A poll row is ``response_id, ticker_id, symbol, status, body, exception,
fetched_at, elapsed_ms``.  All producer steps are narrow projections, so they run
wherever the polls were fetched, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.functions.responses import INVALID_RESPONSE, body_prices, is_quote_response, mask_tokens
from quotestream.functions.payloads import evaluated, payload_keys
from quotestream.functions.times import utc_date, wall_clock_text
from quotestream.operators.messages import quote_records


def with_outcome(responses: DataFrame, keep=None, with_prices: bool = False) -> DataFrame:
    """Add ``is_quote`` (usable quote body) to poll rows and, with ``with_prices``,
    ``_prices``: the body's ``c, h, l, o`` struct.

    The body's key set and price struct are each computed once, as whole columns
    behind a generator, so the optimizer cannot split them into one parse per field.
    ``keep`` names the columns to carry (all by default)."""
    carried = list(responses.columns if keep is None else keep)
    cols = [*carried, payload_keys("body").alias("_keys"), F.col("status").alias("_status"),
            F.col("exception").alias("_exception")]
    if with_prices:
        cols.append(body_prices("body").alias("_prices"))
    base = evaluated(responses.select(*cols))
    outcome = is_quote_response("_status", "body", "_exception", keys="_keys")
    return base.withColumn("is_quote", outcome).drop("_keys", "_status", "_exception")


def normalize_responses(responses: DataFrame) -> DataFrame:
    """Usable polls as quote rows: requested symbol with c, h, l, o as doubles."""
    b = F.col("_prices")
    return (with_outcome(responses, ["response_id", "symbol"], with_prices=True).where("is_quote")
            .select("response_id", "symbol", b["c"].alias("price"), b["h"].alias("high"),
                    b["l"].alias("low"), b["o"].alias("open")))


def error_text() -> F.Column:
    """Masked client error text, or the fixed text for an unusable response."""
    return F.when(F.col("exception").isNotNull(), mask_tokens("exception")).otherwise(F.lit(INVALID_RESPONSE))


def mark_response_errors(responses: DataFrame) -> DataFrame:
    """Failed polls with their error message (tokens masked)."""
    return (with_outcome(responses, ["response_id", "symbol", "exception"]).where(~F.col("is_quote"))
            .select("response_id", "symbol", error_text().alias("error")))


def stamp_quote_times(responses: DataFrame, zones) -> DataFrame:
    """Fetch instants as message timestamp text in each of ``zones``, one row per zone."""
    rows = None
    for tz in zones:
        part = responses.select("response_id", F.lit(tz).alias("tz"),
                                wall_clock_text("fetched_at", tz).alias("message_ts"))
        rows = part if rows is None else rows.unionByName(part)
    return rows


def publish_messages(responses: DataFrame) -> DataFrame:
    """The message the producer publishes for every poll: a quote or an error."""
    r = with_outcome(responses, ["response_id", "symbol", "exception", "fetched_at"], with_prices=True)
    b = F.col("_prices")
    q = F.col("is_quote")
    return r.select(
        "response_id", "symbol",
        F.when(q, b["c"]).alias("price"), F.when(q, b["h"]).alias("high"),
        F.when(q, b["l"]).alias("low"), F.when(q, b["o"]).alias("open"),
        F.when(q, wall_clock_text("fetched_at", "UTC")).alias("message_ts"),
        F.when(~q, error_text()).alias("error"),
        (~q).alias("is_error"),
    )


def lost_polls(responses: DataFrame, messages: DataFrame) -> DataFrame:
    """Quote messages of usable polls that no quote on the topic answers.

    A message answers every poll with its symbol and timestamp text.  Polls older than
    the oldest topic record are left out, as their messages may have expired.
    """
    oldest = messages.agg(F.min(F.unix_micros("broker_ts"))).first()[0]
    kept = responses if oldest is None else responses.where(F.unix_micros("fetched_at") >= oldest)
    arrived = quote_records(messages).select(F.col("symbol").alias("_symbol"), F.col("timestamp").alias("_text"))
    polls = publish_messages(kept).where(~F.col("is_error"))
    return polls.join(arrived, (F.col("symbol") == F.col("_symbol")) & (F.col("message_ts") == F.col("_text")),
                      "left_anti")


def message_bytes() -> F.Column:
    """UTF-8 JSON bytes of a message row, with numbers that are not finite written bare."""
    body = F.to_json(F.struct(
        "symbol", "price", "high", "low", "open", F.col("message_ts").alias("timestamp"), "error"))
    bare = F.regexp_replace(body, '"(price|high|low|open)":"(NaN|-?Infinity)"', '"$1":$2')
    return bare.cast("binary")


def encode_messages(messages: DataFrame) -> DataFrame:
    """UTF-8 JSON bytes of each message; null fields are left out, which yields the
    two shapes ``{symbol, price, high, low, open, timestamp}`` and ``{symbol, error}``."""
    return messages.select("response_id", message_bytes().alias("value"))


def keyed_messages(messages: DataFrame, partitions: int) -> DataFrame:
    """Messages keyed by symbol, with the topic partition each key maps to, so a
    symbol keeps one partition."""
    key = F.col("symbol").cast("binary")
    part = F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")
    return messages.select("response_id", key.alias("key"), part.alias("partition"), message_bytes().alias("value"))


def response_status_summary(responses: DataFrame) -> DataFrame:
    """Poll outcomes per requested symbol and UTC day."""
    r = with_outcome(responses, ["symbol", "fetched_at", "status", "exception"])
    g = r.groupBy("symbol", utc_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if("is_quote").alias("quotes"),
        F.count_if((F.col("status") == 200) & ~F.col("is_quote")).alias("bad_body"),
        F.count_if(F.col("status").isNotNull() & (F.col("status") != 200)).alias("http_errors"),
        F.count_if(F.col("exception").isNotNull()).alias("failures"))
    return g.withColumn("error_rate", (F.col("polls") - F.col("quotes")) / F.col("polls"))


def poll_coverage_daily(responses: DataFrame, tickers: DataFrame) -> DataFrame:
    """Per UTC day: active watch-list entries with and without a usable quote."""
    active = tickers.where(F.coalesce(F.col("active"), F.lit(False))).select("ticker_id").distinct()
    n_active = active.count()
    r = with_outcome(responses, ["ticker_id", "fetched_at"]).withColumn("day", utc_date("fetched_at"))
    entries = r.groupBy("day", "ticker_id").agg(F.bool_or("is_quote").alias("quoted"))
    j = (entries.join(active.withColumn("_active", F.lit(True)), "ticker_id", "left")
         .groupBy("day").agg(F.count_if(F.col("quoted") & F.col("_active")).alias("covered"))
         .withColumn("active_entries", F.lit(n_active).cast("bigint")))
    c = F.col("covered")
    return j.select("day", "active_entries", "covered",
                    (F.col("active_entries") - c).alias("uncovered"),
                    F.try_divide(c, F.col("active_entries")).alias("coverage"))


def response_latency_quantiles(responses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 round-trip times per outcome class."""
    status = F.col("status")
    outcome = (F.when(F.col("exception").isNotNull(), F.lit("failed"))
               .when(status == 200, F.lit("ok"))
               .when(status.between(400, 499), F.lit("4xx"))
               .when(status.between(500, 599), F.lit("5xx"))
               .otherwise(F.lit("other")))
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    g = (responses.where(F.col("elapsed_ms").isNotNull()).withColumn("outcome", outcome)
         .groupBy("outcome").agg(F.count(F.lit(1)).alias("polls"), q.alias("_q")))
    return g.select("outcome", "polls", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p95"), F.col("_q")[2].cast("int").alias("p99"))


def exchange_daily_summary(responses: DataFrame, tickers: DataFrame) -> DataFrame:
    """Per venue and UTC day: polls, usable quotes, failures and entries polled."""
    venues = tickers.select("ticker_id", "exchange")
    r = with_outcome(responses, ["ticker_id", "fetched_at"]).join(venues, "ticker_id", "left")
    g = r.groupBy("exchange", utc_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("polls"), F.count_if("is_quote").alias("quotes"),
        F.count_distinct("ticker_id").alias("entries"))
    return g.select("exchange", "day", "polls", "quotes", (F.col("polls") - F.col("quotes")).alias("failed"),
                    "entries")


def poll_targets(tickers: DataFrame) -> DataFrame:
    """Distinct normalised symbols of active watch-list entries, for the poller."""
    from quotestream.functions.symbols import normalize_symbol

    a = (tickers.where(F.coalesce(F.col("active"), F.lit(False)))
         .withColumn("symbol", normalize_symbol("symbol")).where(F.length("symbol") > 0))
    return a.groupBy("symbol").agg(F.min("ticker_id").alias("ticker_id"),
                                   F.count(F.lit(1)).alias("entries"))
