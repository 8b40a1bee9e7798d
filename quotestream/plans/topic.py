"""Jobs over the quote topic (``topic_messages``) and the landing stream's progress
log (``stream_offsets``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotestream.operators import bars, cleaning, messages, progress, topic_repair, topic_reports
from quotestream.session import new_run_dir
from quotestream.sources.tables import read_table, table_path
from quotestream.sources.topic import read_topic


def _topic(spark, data_dir):
    return read_topic(spark, table_path(data_dir, "topic_messages"))


def decode_message_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's payload as UTF-8 text beside its position."""
    return messages.message_text(_topic(spark, data_dir))


def decode_quotes_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record decoded into the six quote fields with double prices."""
    return messages.decode_quotes(_topic(spark, data_dir), "double")


def decode_dynamic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each JSON-object payload as a field-name -> text map."""
    return messages.decode_dynamic(_topic(spark, data_dir))


def quote_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that are not error messages, decoded into the six quote fields."""
    return messages.quote_records(_topic(spark, data_dir))


def error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error records with their text, written to their own folder and read back."""
    out = new_run_dir(spark, "error-messages")
    messages.error_records(_topic(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def malformed_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose payload is not one JSON object, set aside in their own folder."""
    out = new_run_dir(spark, "malformed-messages")
    messages.malformed_records(_topic(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bars per symbol from valid, deduplicated topic quotes."""
    return bars.hourly_bars(cleaning.clean_topic_quotes(_topic(spark, data_dir), columns=["price"]))


def ingest_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts per ingest stage."""
    return topic_reports.ingest_stage_counts(_topic(spark, data_dir))


def symbol_activity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols ranked by valid quote records on the topic."""
    return topic_reports.symbol_activity_rank(_topic(spark, data_dir))


def daily_symbol_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct symbols quoted per day."""
    return topic_reports.daily_symbol_count_approx(_topic(spark, data_dir))


def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, bytes and hot-symbol share per topic partition."""
    return topic_reports.partition_skew_report(_topic(spark, data_dir))


def unknown_symbol_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic symbols that match no watch-list entry."""
    return topic_reports.unknown_symbol_report(_topic(spark, data_dir), read_table(spark, data_dir, "tickers"))


def inactive_ticker_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid quotes for symbols whose watch-list entries are all switched off."""
    return topic_reports.inactive_ticker_quotes(_topic(spark, data_dir), read_table(spark, data_dir, "tickers"))


def quote_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest valid poll per active watch symbol and its age at the end of the log."""
    return topic_reports.quote_staleness(_topic(spark, data_dir), read_table(spark, data_dir, "tickers"))


def token_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored texts that still carry an unmasked access token."""
    a = topic_reports.token_leaks_in_responses(read_table(spark, data_dir, "api_responses"))
    b = topic_reports.token_leaks_in_messages(_topic(spark, data_dir))
    return a.unionByName(b)


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets missing inside each topic partition."""
    return topic_reports.offset_gaps(_topic(spark, data_dir))


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose poll time trails the partition's high-water mark by over a minute."""
    return topic_reports.late_messages(_topic(spark, data_dir))


def broker_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll-to-log delay statistics per topic and day."""
    return topic_reports.broker_lag_stats(_topic(spark, data_dir))


def duplicate_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads written to the topic more than once."""
    return topic_reports.duplicate_payloads(_topic(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the landing stream's committed offsets trail each topic partition."""
    return topic_reports.consumer_lag(_topic(spark, data_dir), read_table(spark, data_dir, "stream_offsets"))


def checkpoint_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Micro-batches whose committed end offset moved backwards."""
    return progress.checkpoint_rewinds(read_table(spark, data_dir, "stream_offsets"))


def batch_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets advanced per micro-batch and the time since the previous batch."""
    return progress.batch_throughput(read_table(spark, data_dir, "stream_offsets"))


def landing_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw-topic partition: topic records against the landing folder's rows."""
    return topic_reports.landing_reconcile(_topic(spark, data_dir), read_table(spark, data_dir, "landed_quotes"))


def mask_topic_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of the topic, written with its offsets, in which access tokens are masked."""
    out = new_run_dir(spark, "masked-topic")
    topic_repair.mask_topic_tokens(_topic(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def salvage_rejected_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes in records that normal decoding rejects for their form."""
    return topic_repair.salvage_rejected_quotes(_topic(spark, data_dir))
