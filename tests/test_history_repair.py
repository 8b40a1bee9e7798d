"""History repairs and lost polls against plain-Python statements of their results."""

import datetime as dt
import math
import struct
from collections import Counter

import pytest

from quotestream.operators import history_repair
from quotestream.plans import history, responses
from quotestream.sources.tables import read_table
from tests import brute
from tests.compare import assert_same_rows, rows_of

PRICES = ("price", "high", "low", "open")
folders = pytest.mark.parametrize("folder", ["sf001", "odd"])


def order(value):
    """Nulls first, NaN last."""
    return (0, 0) if value is None else (2, 0) if value != value else (1, value)


def rebuilt(data_dir):
    best = {}

    def offer(symbol, ts, values, source, rank, position):
        if symbol is None or ts is None or not brute.usable(values[0]):
            return
        place = (rank, position, [order(v) for v in values])
        if (symbol, ts) not in best or place < best[symbol, ts][0]:
            best[symbol, ts] = place, (*values, source)

    for r in brute.table(data_dir, "topic_messages"):
        obj, q = brute.decoded(r)
        if obj is not None and "error" not in obj:
            offer(q["symbol"], brute.poll_time(q["timestamp"]), [q[p] for p in PRICES], "topic", 0,
                  (r["topic"], r["partition"], r["offset"]))
    for r in brute.table(data_dir, "landed_quotes"):
        offer(r["symbol"], brute.poll_time(r["timestamp"]), [r[p] for p in PRICES], "landing", 1,
              (r["partition"], r["offset"]))
    for r in brute.table(data_dir, "quote_history"):
        offer(r["symbol"], r["timestamp"], [r[p] for p in PRICES], "history", 2, ())
    return [(*key, *row) for key, (_, row) in best.items()]


@folders
def test_rebuilt_history(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = history.rebuild_quote_history(spark, data_dir)
    assert_same_rows(rows_of(found), rebuilt(data_dir))
    again = history_repair.rebuild_history(
        read_table(spark, data_dir, "topic_messages"), read_table(spark, data_dir, "landed_quotes"), found.drop("source"))
    assert_same_rows(rows_of(again.drop("source")), rows_of(found.drop("source")))


def widened(value):
    """The shortest decimal of a 32-bit value, found by trying ever more digits."""
    if value is None or not math.isfinite(value) or abs(value) > 3.4028234663852886e38:
        return value
    narrow = struct.pack("f", value)
    if struct.unpack("f", narrow)[0] != value:
        return value
    return next(float(t) for t in (f"{value:.{n}e}" for n in range(17)) if struct.pack("f", float(t)) == narrow)


@folders
def test_repaired_precision(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for r in brute.table(data_dir, "quote_history"):
        new = [widened(r[p]) for p in PRICES]
        changed = sum(a != b and a == a for a, b in zip((r[p] for p in PRICES), new))
        expected.append((r["symbol"], *new, r["timestamp"], changed))
    found = history.repair_history_precision(spark, data_dir)
    assert any(row[-1] for row in expected)
    assert_same_rows(rows_of(found), expected, rel=0)
    assert history_repair.repair_precision(found.drop("repaired")).where("repaired > 0").isEmpty()


def test_precision_of_unusual_values(spark):
    values = [245.5500030517578, 245.55, 0.5, -0.0, 1e300, float("nan"), float("inf"), None, 1.401298464324817e-45,
              2.0 ** -44, 2.0 ** 100, -17.299999237060547, 16777216.0, 3.4028234663852886e38]
    table = spark.createDataFrame([("A", v, None, v, 1.0, None) for v in values],
                                  "symbol string, price double, high double, low double, open double, timestamp timestamp")
    expected = [("A", widened(v), None, widened(v), 1.0, None, 2 * (v == v and widened(v) != v)) for v in values]
    assert_same_rows(rows_of(history_repair.repair_precision(table)), expected, rel=0)


def renamed(symbol, day, renames):
    while fitting := [r for r in renames if r[0] == symbol and r[2] > day]:
        _, symbol, day = min(fitting, key=lambda r: r[2])
    return symbol


@folders
def test_renamed_history(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    renames = [(r["old_symbol"], r["new_symbol"], r["effective_date"]) for r in brute.table(data_dir, "symbol_renames")]
    expected = []
    for r in brute.table(data_dir, "quote_history"):
        known = r["symbol"] is not None and r["timestamp"] is not None
        name = renamed(r["symbol"], r["timestamp"].astimezone(dt.timezone.utc).date(), renames) if known else r["symbol"]
        expected.append((name, r["symbol"], *(r[p] for p in PRICES), r["timestamp"]))
    assert any(row[0] != row[1] for row in expected)
    assert_same_rows(rows_of(history.symbol_rename_map(spark, data_dir)), expected)


def test_long_chains_and_reused_symbols(spark):
    first = dt.date(2026, 1, 1)
    # A moves to B and back every few days; one company takes eleven names in a row.
    renames = [("A", "B", first), ("B", "A", first + dt.timedelta(3)), ("A", "C", first + dt.timedelta(6))]
    renames += [(f"N{i}", f"N{i + 1}", first + dt.timedelta(i)) for i in range(11)]
    quotes = [(s, dt.datetime(2026, 1, d, 12)) for s in ("A", "B", "C", "N0", "N4", "N11") for d in range(1, 13)]
    quotes += [("A", dt.datetime(2025, 12, 31)), ("N0", dt.datetime(2025, 12, 31, 23, 59)), (None, None), ("A", None)]
    table = spark.createDataFrame([(s, 1.0, 1.0, 1.0, 1.0, t) for s, t in quotes],
                                  "symbol string, price double, high double, low double, open double, timestamp timestamp")
    found = history_repair.rename_symbols(
        table, spark.createDataFrame(renames * 2, "old_symbol string, new_symbol string, effective_date date"))
    expected = [(renamed(s, t.date(), renames) if s and t else s, s, t) for s, t in quotes]
    assert_same_rows(rows_of(found.select("symbol", "old_symbol", "timestamp")), expected)


@folders
def test_landed_freshness(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    times = [brute.poll_time(r["timestamp"]) for r in brute.table(data_dir, "landed_quotes")]
    rows = Counter(t and t.date() for t in times)
    expected = [(day, max((t for t in times if t and t.date() == day), default=None), n) for day, n in rows.items()]
    assert_same_rows(rows_of(history.landed_partition_freshness(spark, data_dir)), expected)


@folders
def test_lost_polls_are_published_once(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    messages = brute.table(data_dir, "topic_messages")
    arrived = {(q["symbol"], q["timestamp"]) for obj, q in map(brute.decoded, messages) if obj and "error" not in obj}
    oldest = min(r["broker_ts"] for r in messages)
    fetched = {r["response_id"]: r["fetched_at"] for r in brute.table(data_dir, "api_responses")}
    expected = [(m[0], m[1], m[6], *m[2:6]) for m in brute.publish_messages(data_dir)
                if not m[8] and fetched[m[0]] >= oldest and (m[1], m[6]) not in arrived]
    topic = str(tmp_path / "topic")
    read_table(spark, data_dir, "topic_messages").write.parquet(topic)
    polls = read_table(spark, data_dir, "api_responses")
    assert expected
    assert_same_rows(rows_of(responses.publish_lost_polls(spark, polls, topic)), expected)
    assert spark.read.parquet(topic).count() > len(messages)
    assert responses.publish_lost_polls(spark, polls, topic).isEmpty()
