"""Jobs over raw API poll results (``api_responses``) and the watch list (``tickers``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quotestream.operators import responses
from quotestream.sinks.topic import write_topic
from quotestream.session import materialize, new_run_dir
from quotestream.sources.tables import read_table

#: Partitions of the quote topic written by the keyed producer.
TOPIC_PARTITIONS = 3


def _responses(spark, data_dir):
    return read_table(spark, data_dir, "api_responses")


def normalize_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable polls as quote rows."""
    return responses.normalize_responses(_responses(spark, data_dir))


def mark_response_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed polls with their masked error message."""
    return responses.mark_response_errors(_responses(spark, data_dir))


def stamp_quote_times(spark: SparkSession, data_dir: str, zones=("UTC", "Europe/Berlin")) -> DataFrame:
    """Fetch instants as message timestamp text in each zone."""
    return responses.stamp_quote_times(_responses(spark, data_dir), zones)


def encode_quote_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTF-8 JSON message bytes for every poll."""
    return responses.encode_messages(responses.publish_messages(_responses(spark, data_dir)))


def publish_quote_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer messages for every poll, published to a quote topic folder."""
    msgs = responses.publish_messages(_responses(spark, data_dir))
    topic_dir = new_run_dir(spark, "quote-topic")
    write_topic(responses.encode_messages(msgs).select("value"), topic_dir, topic="quotes.raw")
    return msgs


def publish_keyed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer messages keyed by symbol, written to a keyed quote topic folder."""
    polls = _responses(spark, data_dir)
    publish_keyed(polls, new_run_dir(spark, "keyed-topic"))
    return responses.keyed_messages(responses.publish_messages(polls), TOPIC_PARTITIONS)


def publish_keyed(polls: DataFrame, topic_dir: str, order=("fetched_at", "response_id"),
                  counts: Observation | None = None) -> None:
    """Append keyed messages in the ``order`` of the polls, so that offsets order the polls
    of a symbol; without ``order``, in no certain one.  ``counts`` is given the number of
    ``messages`` and of ``errors`` among them."""
    ordered = polls.repartitionByRange(*order).sortWithinPartitions(*order) if order else polls
    messages = responses.publish_messages(ordered)
    if counts:
        messages = messages.observe(counts, F.count(F.lit(1)).alias("messages"), F.count_if("is_error").alias("errors"))
    keyed = responses.keyed_messages(messages, TOPIC_PARTITIONS)
    write_topic(keyed.select("key", "value", "partition"), topic_dir, topic="quotes.raw")


def publish_lost_polls(spark: SparkSession, polls: DataFrame, topic_dir: str) -> DataFrame:
    """Append a quote message to the topic for every usable poll that it lacks."""
    lost = materialize(responses.lost_polls(polls, spark.read.parquet(topic_dir)), "lost-polls")
    if not lost.isEmpty():
        write_topic(responses.encode_messages(lost).select("value"), topic_dir, topic="quotes.raw")
    return lost.select("response_id", "symbol", "message_ts", "price", "high", "low", "open")


def republish_lost_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the usable polls whose message never reached the topic, on a copy of it."""
    topic_dir = new_run_dir(spark, "republished-topic")
    read_table(spark, data_dir, "topic_messages").write.parquet(topic_dir)
    return publish_lost_polls(spark, _responses(spark, data_dir), topic_dir)


def response_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll outcomes per symbol and day."""
    return responses.response_status_summary(_responses(spark, data_dir))


def poll_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active watch-list entries with and without a usable quote, per day."""
    return responses.poll_coverage_daily(_responses(spark, data_dir), read_table(spark, data_dir, "tickers"))


def response_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate round-trip time percentiles per outcome class."""
    return responses.response_latency_quantiles(_responses(spark, data_dir))


def exchange_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls and outcomes per venue and day."""
    return responses.exchange_daily_summary(_responses(spark, data_dir), read_table(spark, data_dir, "tickers"))


def poll_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalised symbols the poller should request."""
    return responses.poll_targets(read_table(spark, data_dir, "tickers"))
