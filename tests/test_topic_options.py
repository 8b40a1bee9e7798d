"""Topic addressing: message-log options and stored-table globs (no broker needed)."""

from quotestream.sources.topic import _kafka_options, is_kafka, stream_path


def test_kafka_options_subscribe_from_earliest_and_survive_data_loss():
    # The broker addresses are made up for the test.
    opts = _kafka_options("kafka://broker-1:9092,broker-2:9092/quotes.raw", "earliest", False)
    assert opts == {"kafka.bootstrap.servers": "broker-1:9092,broker-2:9092", "subscribe": "quotes.raw",
                    "startingOffsets": "earliest", "failOnDataLoss": "false"}
    assert is_kafka("kafka://b:9092/t") and not is_kafka("/data/topic")


def test_stored_table_file_is_streamed_through_a_one_file_glob(tmp_path):
    f = tmp_path / "topic_messages.parquet"
    f.write_bytes(b"")
    assert stream_path(str(f)) == str(f)[:-1] + "[t]"
    assert stream_path(str(tmp_path)) == str(tmp_path)
    assert stream_path("/data/topic/*") == "/data/topic/*"
