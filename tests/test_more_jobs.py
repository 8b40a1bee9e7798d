"""Remaining report jobs against plain-Python statements of their results."""

import pytest

from quotestream.plans import history, ingest, quotes, responses, topic, views
from quotestream.sources.tables import read_table
from tests import brute
from tests.compare import assert_same_rows, rows_of


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


CASES = {
    "ema_price": (quotes.ema_price, brute.ema),
    "partition_skew_report": (topic.partition_skew_report, brute.partition_skew),
    "unknown_symbol_report": (topic.unknown_symbol_report, brute.unknown_symbols),
    "inactive_ticker_quotes": (topic.inactive_ticker_quotes, brute.inactive_quotes),
    "quote_staleness": (topic.quote_staleness, brute.staleness),
    "broker_lag_stats": (topic.broker_lag_stats, brute.broker_lag),
    "consumer_lag": (topic.consumer_lag, brute.consumer_lag),
    "checkpoint_rewinds": (topic.checkpoint_rewinds, brute.rewinds),
    "batch_throughput": (topic.batch_throughput, brute.throughput),
    "response_status_summary": (responses.response_status_summary, brute.status_summary),
    "poll_coverage_daily": (responses.poll_coverage_daily, brute.coverage),
    "exchange_daily_summary": (responses.exchange_daily_summary, brute.exchange_summary),
    "parse_quote_timestamps": (quotes.parse_quote_timestamps, brute.parsed_landed_times),
    "run_quote_ingest": (ingest.run_quote_ingest, brute.ingest_history),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_python_statement(spark, data_dir, name):
    job, expected = CASES[name]
    assert_same_rows(rows_of(job(spark, data_dir)), expected(data_dir))


def test_normalize_and_errors_cover_all_responses(spark, data_dir):
    ok = responses.normalize_responses(spark, data_dir)
    bad = responses.mark_response_errors(spark, data_dir)
    total = read_table(spark, data_dir, "api_responses").count()
    assert ok.count() + bad.count() == total
    assert ok.join(bad, "response_id").count() == 0
    assert bad.where("error IS NULL").count() == 0
    assert bad.where("error RLIKE 'token=[^&\\\\s\\\"''()*][^&\\\\s\\\"''()]*'").count() == 0


def test_sql_views_sizes(spark, data_dir):
    got = {r["view"]: r["n_rows"] for r in views.quote_sql_views(spark, data_dir).collect()}
    assert got == {"quotes": quotes.clean_quotes(spark, data_dir).count(),
                   "daily_bars": quotes.daily_bars(spark, data_dir).count(),
                   "latest_quotes": quotes.latest_quotes(spark, data_dir).count()}
    assert spark.sql("SELECT count(*) FROM latest_quotes").first()[0] == got["latest_quotes"]


def test_compaction_keeps_every_row(spark, data_dir):
    compacted = history.compact_landed_files(spark, data_dir, target_rows_per_file=1000)
    assert_same_rows(rows_of(compacted), rows_of(read_table(spark, data_dir, "landed_quotes")))


def test_partitioned_export_reads_back_by_date(spark, data_dir):
    out = history.history_partitioned_export(spark, data_dir)
    assert_same_rows(rows_of(out), rows_of(quotes.enrich_quotes(spark, data_dir).select(*out.columns)))
    day = out.select("trade_date").first()[0]
    assert out.where(out.trade_date == day).count() == out.where(f"trade_date = DATE'{day}'").count()


def test_ingest_rerun_adds_nothing(spark, sf0001, tmp_path):
    folders = ingest.IngestFolders.under(str(tmp_path))
    history.seed_history_table(spark, read_table(spark, sf0001, "quote_history"), folders.history)
    polls = read_table(spark, sf0001, "api_responses")
    ingest.run_ingest(spark, polls, folders)
    once = rows_of(history.read_history(spark, folders.history))
    ingest.run_ingest(spark, polls, folders)
    assert_same_rows(rows_of(history.read_history(spark, folders.history)), once)


def test_landing_reconcile(spark, data_dir):
    assert_same_rows(rows_of(topic.landing_reconcile(spark, data_dir)), brute.landing_reconcile(data_dir))


def test_partition_overwrite_replaces_rewritten_dates(spark, sf001, tmp_path):
    from quotestream.operators.analytics import enrich_quotes
    from quotestream.operators.cleaning import clean_quotes
    from quotestream.sinks.tables import overwrite_partitions

    out = str(tmp_path / "by-date")
    rows = enrich_quotes(clean_quotes(read_table(spark, sf001, "landed_quotes"))).select(
        "symbol", "ts", "price", "trade_date")
    overwrite_partitions(rows, out, ["trade_date"])
    first = rows_of(spark.read.parquet(out))
    day = rows.select("trade_date").first()[0]
    overwrite_partitions(rows.where(rows.trade_date == day), out, ["trade_date"])
    assert_same_rows(rows_of(spark.read.parquet(out)), first)


def test_daily_windows_equal_daily_bars(spark, sf001):
    from pyspark.sql import functions as F

    from quotestream.operators.bars import aggregate_history

    clean = quotes.clean_quotes(spark, sf001)
    windows = aggregate_history(clean, "1 day").select(
        "symbol", F.to_date("window_start").alias("day"), "open", "high", "low", "close", "n_ticks")
    assert_same_rows(rows_of(windows), rows_of(quotes.daily_bars(spark, sf001)))
