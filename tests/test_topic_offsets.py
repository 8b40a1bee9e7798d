"""Offsets of messages appended to a topic folder."""

from collections import defaultdict

from quotestream.plans.responses import publish_keyed
from quotestream.sources.tables import read_table
from tests import brute


def test_offsets_have_no_gaps_and_follow_poll_times(spark, sf001, tmp_path):
    topic = str(tmp_path / "topic")
    polls = read_table(spark, sf001, "api_responses").repartition(7)
    publish_keyed(polls, topic)
    publish_keyed(polls, topic)
    offsets, texts = defaultdict(list), defaultdict(list)
    for row in sorted(spark.read.parquet(topic).collect(), key=lambda r: (r.partition, r.offset)):
        offsets[row.partition].append(row.offset)
        message = brute.parse_payload(row.value)
        if "timestamp" in message:
            texts[message["symbol"]].append(message["timestamp"])
    assert sum(map(len, offsets.values())) == 2 * polls.count()
    assert len(offsets) > 1
    assert all(found == list(range(len(found))) for found in offsets.values())
    for times in texts.values():
        half = len(times) // 2
        assert times == sorted(times[:half]) * 2
