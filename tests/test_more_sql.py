"""Position, progress and poll-result jobs against reference SQL."""

import pytest

from quotestream.plans import responses, responses_sql, topic, topic_sql
from tests.compare import assert_same_rows, duck, duck_rows, rows_of

CASES = {
    "offset_gap_report": (topic.offset_gap_report, topic_sql.OFFSET_GAP_REPORT_SQL),
    "checkpoint_rewinds": (topic.checkpoint_rewinds, topic_sql.CHECKPOINT_REWINDS_SQL),
    "batch_throughput": (topic.batch_throughput, topic_sql.BATCH_THROUGHPUT_SQL),
    "consumer_lag": (topic.consumer_lag, topic_sql.CONSUMER_LAG_SQL),
    "normalize_responses": (responses.normalize_responses, responses_sql.NORMALIZE_RESPONSES_SQL),
    "mark_response_errors": (responses.mark_response_errors, responses_sql.MARK_RESPONSE_ERRORS_SQL),
    "response_status_summary": (responses.response_status_summary, responses_sql.RESPONSE_STATUS_SUMMARY_SQL),
    "exchange_daily_summary": (responses.exchange_daily_summary, responses_sql.EXCHANGE_DAILY_SUMMARY_SQL),
    "poll_coverage_daily": (responses.poll_coverage_daily, responses_sql.POLL_COVERAGE_DAILY_SQL),
    "poll_targets": (responses.poll_targets, responses_sql.POLL_TARGETS_SQL),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(rows_of(job(spark, data_dir)), duck_rows(duck(data_dir), sql))
