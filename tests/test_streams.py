"""Streaming jobs: final results equal the batch statement of the same result."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quotestream.operators import messages
from quotestream.plans import streams, topic
from quotestream.sources.tables import table_path
from quotestream.sources.topic import ENVELOPE, read_topic_stream
from quotestream.streaming import live
from tests import brute
from tests.compare import assert_same_rows, rows_of


def test_landing_lands_every_record_once(spark, sf001):
    landed = streams.land_quote_stream(spark, sf001)
    expected = messages.decode_quotes(topic._topic(spark, sf001), "float", keep=())
    assert_same_rows(rows_of(landed), rows_of(expected))


def test_second_run_appends_nothing(spark, sf0001, tmp_path):
    source = table_path(sf0001, "topic_messages")
    run = str(tmp_path)
    once = rows_of(streams.land_topic_folder(spark, source, run))
    assert_same_rows(rows_of(streams.land_topic_folder(spark, source, run)), once)


def test_quotes_and_errors_split(spark, sf001):
    quotes = streams.land_quotes_and_errors(spark, sf001)
    expected = messages.quote_records(topic._topic(spark, sf001), keep=("broker_ts",))
    assert_same_rows(rows_of(quotes.select(*expected.columns)), rows_of(expected))


def test_preview_holds_decoded_rows(spark, sf0001):
    preview = streams.preview_quote_stream(spark, sf0001)
    expected = messages.decode_quotes(topic._topic(spark, sf0001), "float", keep=())
    assert_same_rows(rows_of(spark.table("quote_preview")), rows_of(expected))
    assert preview.count() == expected.count()


def test_latest_quotes_stream(spark, sf001):
    best = {}
    for rec, q, ts in brute.valid_quotes(sf001):
        key = (-ts.timestamp(), rec["topic"], rec["partition"], rec["offset"])
        if q["symbol"] not in best or key < best[q["symbol"]][0]:
            best[q["symbol"]] = (key, (q["symbol"], brute.naive(ts), q["price"], q["high"], q["low"], q["open"]))
    assert_same_rows(rows_of(streams.latest_quotes_stream(spark, sf001)), [v for _, v in best.values()])


def test_error_count_stream(spark, sf001):
    _, errors = brute.quote_and_error_split(sf001)
    counts = {}
    for _, _, _, broker_ts, symbol, _ in errors:
        t = dt.datetime.fromisoformat(broker_ts)
        start = t.replace(minute=t.minute - t.minute % 5, second=0, microsecond=0).isoformat()
        counts[(symbol, start)] = counts.get((symbol, start), 0) + 1
    assert_same_rows(rows_of(streams.error_count_stream(spark, sf001)), [(s, w, n) for (s, w), n in counts.items()])


def _drop(spark, folder, batch, times):
    """One file drop of made-up quote records for one symbol (invented for the test)."""
    rows = []
    for i, t in enumerate(times):
        payload = {"symbol": "A", "price": 10.0 + i, "high": 12.0, "low": 9.0, "open": 10.0,
                   "timestamp": f"2025-02-25 {t}"}
        rows.append(("quotes.raw", 0, batch * 100 + i, dt.datetime(2025, 2, 25, 11, 0), 0, None,
                     json.dumps(payload).encode()))
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.parquet(f"{folder}/drop={batch}")


@pytest.fixture
def late_data_topic(spark, tmp_path):
    folder = str(tmp_path / "topic")
    drops = [["10:00:05", "10:00:05", "10:00:40"], ["10:05:00"], ["10:06:00"], ["10:00:50", "10:20:00"]]
    for i, times in enumerate(drops):
        _drop(spark, folder, i, times)
    return folder


def test_minute_bars_drop_late_rows(spark, late_data_topic, tmp_path):
    stream = read_topic_stream(spark, f"{late_data_topic}/*", max_files_per_trigger=1)
    bars = live.run_to_table(spark, live.minute_bars_stream(stream), "append", str(tmp_path / "bars"),
                             str(tmp_path / "cp"))
    got = {r["window_start"].strftime("%H:%M"): r["n_ticks"] for r in bars.collect()}
    assert got == {"10:00": 2, "10:05": 1, "10:06": 1}


def test_clean_stream_drops_repeats_within_watermark(spark, late_data_topic, tmp_path):
    stream = read_topic_stream(spark, f"{late_data_topic}/*", max_files_per_trigger=1)
    rows = live.run_to_table(spark, live.clean_quote_stream(stream), "append", str(tmp_path / "clean"),
                             str(tmp_path / "cp"))
    times = sorted(r["ts"].strftime("%H:%M:%S") for r in rows.collect())
    assert times == ["10:00:05", "10:00:40", "10:05:00", "10:06:00", "10:20:00"]


def test_timed_landing_stops(spark, sf0001):
    landed = streams.land_quote_stream_timed(spark, sf0001, seconds=8)
    total = spark.read.parquet(table_path(sf0001, "topic_messages")).count()
    assert 0 <= landed.count() <= total
    assert landed.select(F.countDistinct("topic", "partition", "offset")).first()[0] == landed.count()


def test_timed_landing_finishes_a_first_batch_that_takes_longer(spark, sf001):
    source = table_path(sf001, "topic_messages")
    landed = streams.land_quote_stream_timed(spark, sf001, seconds=0.5)
    assert landed.count() == spark.read.parquet(source).count()


def test_timed_landing_of_an_empty_topic_has_no_rows(spark, tmp_path):
    spark.createDataFrame([], ENVELOPE).write.parquet(str(tmp_path / "topic_messages.parquet"))
    landed = streams.land_quote_stream_timed(spark, str(tmp_path), seconds=1)
    assert landed.count() == 0 and "price" in landed.columns
