"""Approximate reports within their stated error, message encoding round trips,
keyed publishing and the poller with an injected transport."""

import json
import math
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quotestream.operators.responses import keyed_messages, publish_messages
from quotestream.plans import quotes, responses, topic
from quotestream.sources.api import fetch_quotes
from quotestream.sources.tables import read_table
from tests import brute


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _rank_ok(sorted_values, value, q, tolerance=0.01):
    n = len(sorted_values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(r - target) <= tolerance * n for r in ranks)


def test_daily_symbol_count_within_five_percent(spark, data_dir):
    days = defaultdict(list)
    for rec, q, _ in brute.valid_quotes(data_dir):
        days[rec["broker_ts"].astimezone(brute.UTC).date()].append(q["symbol"])
    got = {r["day"]: (r["records"], r["symbols"]) for r in topic.daily_symbol_count_approx(spark, data_dir).collect()}
    assert set(got) == set(days)
    for day, syms in days.items():
        assert got[day][0] == len(syms)
        assert abs(got[day][1] - len(set(syms))) <= 0.05 * len(set(syms))


def test_price_quartiles_within_rank_error(spark, data_dir):
    prices = defaultdict(list)
    for sym, _, p in brute.landed_clean(data_dir):
        prices[sym].append(p)
    rows = quotes.price_quantiles_approx(spark, data_dir).collect()
    assert {r["symbol"] for r in rows} == set(prices)
    for r in rows:
        values = sorted(prices[r["symbol"]])
        assert r["n"] == len(values)
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            assert _rank_ok(values, r[col], q), (r["symbol"], col)


def test_latency_quantiles_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for r in brute.table(data_dir, "api_responses"):
        if r["elapsed_ms"] is None:
            continue
        s = r["status"]
        outcome = ("failed" if r["exception"] is not None else "ok" if s == 200
                   else "4xx" if s is not None and 400 <= s <= 499
                   else "5xx" if s is not None and 500 <= s <= 599 else "other")
        groups[outcome].append(r["elapsed_ms"])
    rows = responses.response_latency_quantiles(spark, data_dir).collect()
    assert {r["outcome"] for r in rows} == set(groups)
    for r in rows:
        values = sorted(groups[r["outcome"]])
        assert r["polls"] == len(values)
        for q, col in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            assert _rank_ok(values, r[col], q), (r["outcome"], col)


def test_encoded_messages_parse_back_to_their_fields(spark, data_dir):
    expected = {row[0]: row for row in brute.publish_messages(data_dir)}
    got = responses.encode_quote_messages(spark, data_dir).collect()
    assert len(got) == len(expected)
    for r in got:
        obj = json.loads(bytes(r["value"]).decode("utf-8"))
        _, symbol, price, high, low, open_, ts, error, _ = expected[r["response_id"]]
        fields = {"symbol": symbol, "price": price, "high": high, "low": low, "open": open_,
                  "timestamp": ts, "error": error}
        assert obj == {k: v for k, v in fields.items() if v is not None}


def test_keyed_messages_keep_one_partition_per_key(spark, data_dir):
    keyed = responses.publish_keyed_messages(spark, data_dir)
    per_key = keyed.groupBy("key").agg(F.countDistinct("partition").alias("n"))
    assert per_key.where("n > 1").count() == 0
    polls = read_table(spark, data_dir, "api_responses")
    assert keyed.count() == polls.count()
    same = keyed.join(polls.select("response_id", F.col("symbol").cast("binary").alias("key")),
                      ["response_id", "key"])
    assert same.count() == polls.count()


def test_message_text_keeps_payloads_whole(spark, data_dir):
    got = {(r["topic"], r["partition"], r["offset"]): r["text"]
           for r in topic.decode_message_text(spark, data_dir).collect()}
    for rec in brute.table(data_dir, "topic_messages"):
        assert got[(rec["topic"], rec["partition"], rec["offset"])] == brute.text_of(rec["value"])


def fixed_transport(symbol):
    """A made-up quote API for the test: one symbol fails, one is rate limited,
    the rest answer with a fixed body."""
    if symbol == "FAIL":
        return None, None, "ConnectionError: host unreachable (url: /quote?symbol=FAIL&token=tk123)"
    if symbol == "SLOW":
        return 429, '{"error": "rate limited"}', None
    return 200, '{"c": 1.5, "h": 2, "l": 1, "o": 1.25, "pc": 1.4}', None


def test_fetch_with_injected_transport(spark):
    targets = spark.createDataFrame([(1, "AAA"), (2, "FAIL"), (3, "SLOW"), (4, "BBB")], "ticker_id long, symbol string")
    polls = fetch_quotes(targets, transport=fixed_transport, tasks=2)
    rows = {r["symbol"]: r for r in polls.collect()}
    assert set(rows) == {"AAA", "FAIL", "SLOW", "BBB"}
    assert rows["FAIL"]["status"] is None and "ConnectionError" in rows["FAIL"]["exception"]
    assert rows["SLOW"]["status"] == 429
    assert rows["AAA"]["status"] == 200 and rows["AAA"]["fetched_at"] is not None
    msgs = {r["symbol"]: r for r in publish_messages(polls.withColumn("response_id", F.col("ticker_id"))).collect()}
    assert msgs["AAA"]["price"] == 1.5 and not msgs["AAA"]["is_error"]
    assert msgs["FAIL"]["error"].endswith("token=***)") and msgs["SLOW"]["error"] == "Invalid API response"
    keyed = keyed_messages(publish_messages(polls.withColumn("response_id", F.col("ticker_id"))), 3)
    assert keyed.count() == 4


def test_poll_stream_rounds(spark, sf0001, tmp_path):
    from quotestream.sources.poll_source import poll_stream
    from quotestream.sources.tables import table_path

    stream = poll_stream(spark, table_path(sf0001, "tickers"), rounds=2, interval_s=0.1, shards=3,
                         transport="tests.transports:fixed_quote")
    # Rounds fall due by wall-clock time, so the query runs until both are due.
    q = (stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "cp"))
         .trigger(processingTime="0.2 seconds").start(str(tmp_path / "out")))
    time.sleep(1.0)
    q.processAllAvailable()
    q.stop()
    polls = spark.read.parquet(str(tmp_path / "out"))
    targets = responses.poll_targets(spark, sf0001)
    assert polls.count() == 2 * targets.count()
    per_symbol = polls.groupBy("symbol").count()
    assert per_symbol.where("count != 2").count() == 0
    assert per_symbol.join(targets, "symbol", "left_anti").count() == 0
    assert polls.where("status = 200 AND exception IS NULL").count() == polls.count()


def test_restarted_poll_stream_goes_on_with_the_next_round(spark, sf0001, tmp_path):
    from quotestream.sources.poll_source import poll_stream
    from quotestream.sources.tables import table_path

    def run(rounds):
        stream = poll_stream(spark, table_path(sf0001, "tickers"), rounds=rounds, interval_s=0.1, shards=2,
                             transport="tests.transports:fixed_quote")
        q = (stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "cp"))
             .trigger(processingTime="0.1 seconds").start(str(tmp_path / "out")))
        time.sleep(1.0)
        q.processAllAvailable()
        q.stop()
        return {r["count"] for r in spark.read.parquet(str(tmp_path / "out")).groupBy("symbol").count().collect()}

    assert [run(1), run(3), run(3)] == [{1}, {3}, {3}]
