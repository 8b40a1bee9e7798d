"""Polling in rounds and the ingest chain behind it, with made-up API answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotestream.plans import history, ingest
from quotestream.streaming.rounds import poll_rounds, read_polls
from tests.compare import assert_same_rows, rows_of

ANSWER = "symbol string, response_id long, status int, body string, exception string, fetched_at timestamp"


@pytest.fixture
def targets(spark):
    return spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "ticker_id long, symbol string")


def answers(targets, round_no):
    """A answers every time, B only in even rounds, C fails."""
    body = F.format_string('{"c": %d.5, "h": 9, "l": 1, "o": 2}', F.lit(round_no))
    ok = (F.col("symbol") == "A") | ((F.col("symbol") == "B") & F.lit(round_no % 2 == 0))
    return targets.select(
        "symbol", (F.lit(round_no * 10) + F.col("ticker_id")).alias("response_id"),
        F.when(ok, 200).otherwise(500).alias("status"), F.when(ok, body).otherwise(F.lit("{}")).alias("body"),
        F.when(F.col("symbol") == "C", F.lit("timeout at /quote?token=tk1&x=1")).alias("exception"),
        F.lit(dt.datetime(2026, 3, 2, 10, 0, round_no)).alias("fetched_at"))


def test_each_round_is_published_before_the_next(spark, targets, tmp_path):
    events = []

    def ask(rows, round_no):
        events.append(f"ask {round_no}")
        return answers(rows, round_no)

    def publish(polls):
        events.append(f"publish {polls.agg(F.min('response_id')).first()[0] // 10}")

    folder = str(tmp_path)
    poll_rounds(targets, ask, folder, rounds=3, interval_s=0, publish=publish, stop_after=2)
    poll_rounds(targets, ask, folder, rounds=3, interval_s=0, publish=publish)
    poll_rounds(targets, ask, folder, rounds=3, interval_s=0, publish=publish)
    assert events == [f"{step} {n}" for n in (1, 2, 3) for step in ("ask", "publish")]
    assert {(r.symbol, r["round"]) for r in read_polls(spark, folder).collect()} == {(s, n) for s in "ABC" for n in (1, 2, 3)}


def test_results_that_failed_to_publish_are_not_polled_again(spark, targets, tmp_path):
    asked, published = [], []

    def ask(rows, round_no):
        asked.append(round_no)
        return answers(rows, round_no)

    def publish(polls):
        published.append(polls.count())
        if len(published) == 2:
            raise ConnectionError("topic unreachable")

    with pytest.raises(ConnectionError):
        poll_rounds(targets, ask, str(tmp_path), rounds=3, interval_s=0, publish=publish)
    poll_rounds(targets, ask, str(tmp_path), rounds=3, interval_s=0, publish=publish)
    assert asked == [1, 2, 3] and published == [3, 3, 3, 3]


def test_live_ingest_counts_and_loads(spark, targets, tmp_path):
    folders = ingest.IngestFolders.under(str(tmp_path))
    history.seed_history_table(spark, spark.createDataFrame([], ingest.history.HISTORY_SCHEMA), folders.history)
    counts = ingest.run_live_ingest(spark, targets, answers, folders, rounds=4, interval_s=0).counts
    assert counts == {"produce": {"messages": 12, "errors": 6}, "land": {"quotes": 6, "errors": 6}, "load": {"appended": 6}}
    loaded = [(s, n + 0.5, 9.0, 1.0, 2.0, dt.datetime(2026, 3, 2, 10, 0, n)) for s, n in
              [("A", 1), ("A", 2), ("A", 3), ("A", 4), ("B", 2), ("B", 4)]]
    assert_same_rows(rows_of(history.read_history(spark, folders.history)), loaded)
    messages = ingest.landed_messages(spark, folders)
    errors = {(r.symbol, r.error) for r in messages.where("error IS NOT NULL").collect()}
    assert messages.count() == 12
    assert errors == {("B", "Invalid API response"), ("C", "timeout at /quote?token=***&x=1")}


def test_a_failed_stage_stops_the_later_ones(spark, targets, tmp_path):
    folders = ingest.IngestFolders.under(str(tmp_path))

    def ask(rows, round_no):
        raise ConnectionError("no network")
    with pytest.raises(ConnectionError):
        ingest.run_live_ingest(spark, targets, ask, folders, rounds=1, interval_s=0)
    assert not list(tmp_path.iterdir())


def test_the_lowest_poll_wins_among_tasks(spark, tmp_path):
    """Two polls of a symbol in one second, in every order of tasks."""
    body = '{"c": %d, "h": 9, "l": 1, "o": 2}'
    at = dt.datetime(2026, 3, 2, 10, 0, 0)
    rows = [(f"S{n % 50}", 1000 - n, 200, body % (1000 - n), None, at) for n in range(100)]
    folders = ingest.IngestFolders.under(str(tmp_path))
    history.seed_history_table(spark, spark.createDataFrame([], ingest.history.HISTORY_SCHEMA), folders.history)
    ingest.run_ingest(spark, spark.createDataFrame(rows, ANSWER).repartition(8), folders)
    found = {r.symbol: r.price for r in history.read_history(spark, folders.history).collect()}
    assert found == {f"S{n % 50}": float(1000 - n) for n in range(50, 100)}
