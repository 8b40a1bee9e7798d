"""Topic and response jobs against plain-Python statements of their results."""

import pytest

from quotestream.plans import responses, topic
from tests import brute
from tests.compare import assert_same_rows, rows_of


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_decode_quotes_double(spark, data_dir):
    assert_same_rows(rows_of(topic.decode_quotes_double(spark, data_dir)), brute.decode_quotes_double(data_dir))


def test_quote_and_error_split(spark, data_dir):
    quotes, errors = brute.quote_and_error_split(data_dir)
    assert_same_rows(rows_of(topic.quote_messages(spark, data_dir)), quotes)
    assert_same_rows(rows_of(topic.error_messages(spark, data_dir)), errors)


def test_decode_dynamic(spark, data_dir):
    assert_same_rows(rows_of(topic.decode_dynamic_messages(spark, data_dir)), brute.decode_dynamic(data_dir))


def test_malformed_quarantine(spark, data_dir):
    assert_same_rows(rows_of(topic.malformed_message_quarantine(spark, data_dir)), brute.malformed(data_dir))


def test_ingest_stage_counts(spark, data_dir):
    assert_same_rows(rows_of(topic.ingest_stage_counts(spark, data_dir)), brute.ingest_stage_counts(data_dir))


def test_hourly_bars(spark, data_dir):
    assert_same_rows(rows_of(topic.hourly_bars(spark, data_dir)), brute.hourly_bars(data_dir))


def test_symbol_activity_rank(spark, data_dir):
    assert_same_rows(rows_of(topic.symbol_activity_rank(spark, data_dir)), brute.symbol_activity_rank(data_dir))


def test_token_leak_audit(spark, data_dir):
    assert_same_rows(rows_of(topic.token_leak_audit(spark, data_dir)), brute.token_leak_audit(data_dir))


def test_offset_gaps(spark, data_dir):
    assert_same_rows(rows_of(topic.offset_gap_report(spark, data_dir)), brute.offset_gaps(data_dir))


def test_late_messages(spark, data_dir):
    assert_same_rows(rows_of(topic.late_message_report(spark, data_dir)), brute.late_messages(data_dir))


def test_duplicate_payloads(spark, data_dir):
    assert_same_rows(rows_of(topic.duplicate_message_report(spark, data_dir)), brute.duplicate_payloads(data_dir))


def test_publish_messages(spark, data_dir):
    assert_same_rows(rows_of(responses.publish_quote_messages(spark, data_dir)), brute.publish_messages(data_dir))


def test_stamp_quote_times(spark, data_dir):
    assert_same_rows(rows_of(responses.stamp_quote_times(spark, data_dir)), brute.stamp_quote_times(data_dir))


def test_poll_targets(spark, data_dir):
    assert_same_rows(rows_of(responses.poll_targets(spark, data_dir)), brute.poll_targets(data_dir))
