"""Loads that build on earlier ones: stored bars, numbered history loads and compaction."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quotestream.plans import loads
from quotestream.sources.landed import compact_landed, read_compacted
from tests import brute
from tests.compare import assert_same_rows, rows_of

LANDED = "symbol string, price float, high float, low float, open float, timestamp string, partition int, offset bigint"


def daily_bars(data_dir):
    counted = {(s, brute.naive(ts)): (price, 1) for s, ts, price, *_ in brute.landed_clean(data_dir)}
    topic = sorted(brute.valid_quotes(data_dir, numeric_symbols=True),
                   key=lambda v: (v[0]["topic"], v[0]["partition"], v[0]["offset"]))
    for _, quote, ts in topic:
        counted.setdefault((quote["symbol"], brute.naive(ts)), (quote["price"], 2))
    days = defaultdict(list)
    for (symbol, ts), (price, load) in counted.items():
        days[symbol, str(ts)[:10]].append((str(ts), price, load))
    return [(symbol, day, min(q)[1], max(p for _, p, _ in q), min(p for _, p, _ in q), max(q)[1], len(q),
             max(load for *_, load in q)) for (symbol, day), q in days.items()]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_updated_bars_equal_bars_from_scratch(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(rows_of(loads.update_daily_bars(spark, data_dir)), daily_bars(data_dir))


def test_repeated_and_failed_bar_loads_change_nothing(spark, tmp_path):
    def quotes(*rows):
        return spark.createDataFrame([(s, dt.datetime(2026, 3, 2, h), p) for s, h, p in rows],
                                     "symbol string, ts timestamp, price double")
    store = str(tmp_path / "bars")
    loads.load_bars(spark, quotes(("A", 10, 5.0), ("A", 12, 7.0), ("B", 9, 1.0)), store, 1)
    loads.load_bars(spark, quotes(("A", 9, 6.0), ("A", 10, 99.0)), store, 2)
    day = dt.date(2026, 3, 2)
    expected = [("A", day, 6.0, 7.0, 5.0, 7.0, 3, 2), ("B", day, 1.0, 1.0, 1.0, 1.0, 1, 1)]
    assert_same_rows(rows_of(loads.read_bars(spark, store)), expected)
    loads.load_bars(spark, quotes(("A", 9, 6.0), ("B", 9, 4.0)), store, 3)
    assert_same_rows(rows_of(loads.read_bars(spark, store)), expected)
    # Only the touched bar was written by the second load.
    assert [r.symbol for r in spark.read.parquet(f"{store}/bars/load=2").collect()] == ["A"]
    bad = quotes(("A", 8, 1.0)).withColumn("price", F.when(F.raise_error(F.lit("lost")).isNull(), 1.0))
    with pytest.raises(Exception, match="lost"):
        loads.load_bars(spark, bad, store, 4)
    assert_same_rows(rows_of(loads.read_bars(spark, store)), expected)


def _land(spark, folder, *offsets):
    rows = [(f"S{n}", 1.5, None, float("nan"), 2.0, "2026-03-02 10:00:00", 0, n) for n in offsets]
    spark.createDataFrame(rows, LANDED).repartition(len(offsets)).write.mode("append").parquet(folder)


def test_history_loads_take_new_files_once(spark, tmp_path):
    landing, table = str(tmp_path / "landed"), str(tmp_path / "history")

    def loaded():
        return sorted((r.symbol, r.load) for r in loads.read_loaded_history(spark, table).collect())
    _land(spark, landing, 1, 1, 2)
    loads.load_history(spark, landing, table, 1)
    _land(spark, landing, 2, 3)
    loads.load_history(spark, landing, table, 1)
    assert loaded() == [("S1", 1), ("S1", 1), ("S2", 1)]
    # A load that was lost half-way has written rows, but is not finished.
    spark.read.parquet(f"{table}/rows/load=1").write.parquet(f"{table}/rows/load=2")
    (tmp_path / "history/rows/load=2/_SUCCESS").unlink()
    assert loaded() == [("S1", 1), ("S1", 1), ("S2", 1)]
    loads.load_history(spark, landing, table, 2)
    loads.load_history(spark, landing, table, 3)
    assert loaded() == [("S1", 1), ("S1", 1), ("S2", 1), ("S2", 2), ("S3", 2)]


def test_compaction_leaves_few_files_and_later_rows_visible(spark, tmp_path):
    landing, store = str(tmp_path / "landed"), str(tmp_path / "compacted")

    def offsets():
        return sorted(r.offset for r in read_compacted(spark, landing, store).collect())
    _land(spark, landing, *range(12))
    assert offsets() == list(range(12))
    compact_landed(spark, landing, store, rows_per_file=6)
    assert len(read_compacted(spark, landing, store).inputFiles()) == 2
    _land(spark, landing, 5, 12)
    assert offsets() == sorted([*range(13), 5])
    compact_landed(spark, landing, store)
    assert len(read_compacted(spark, landing, store).inputFiles()) == 1 and offsets() == sorted([*range(13), 5])
