"""Repairs of the topic and the landing folder.  All payloads and tokens here are made up for the tests."""

import datetime as dt
import math
import re

import pytest

from quotestream.operators.topic_repair import mask_topic_tokens, salvage_rejected_quotes
from quotestream.plans import history, topic
from quotestream.sources.landed import read_compacted, repair_landed
from quotestream.sources.tables import read_table
from tests import brute
from tests.compare import assert_same_rows, rows_of


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _messages(spark, values):
    return spark.createDataFrame([("t", 0, n, value) for n, value in enumerate(values)],
                                 "topic string, partition int, offset long, value binary")


def test_masking_changes_nothing_but_tokens(spark):
    values = {
        b'{"error": "GET /q?token=abc&s=1 token=d\\"e token=***"}': (b'{"error": "GET /q?token=***&s=1 token=***\\"e token=***"}', 2),
        b"\xff\x00token=\xe9\xfe\x85 \xff": (b"\xff\x00token=*** \xff", 1),
        b"token=token=a\x0btoken=": (b"token=***\x0btoken=", 1),
        b"Token=abc": (b"Token=abc", 0), b"": (b"", 0), None: (None, 0),
    }
    once = mask_topic_tokens(_messages(spark, values))
    assert [(r.value and bytes(r.value), r.masked) for r in once.orderBy("offset").collect()] == list(values.values())
    again = mask_topic_tokens(once.drop("masked"))
    assert again.where("masked > 0").isEmpty()
    assert_same_rows(rows_of(again.drop("masked")), rows_of(once.drop("masked")))


def test_masked_topic_keeps_every_record(spark, data_dir):
    def clean(value):
        tokens = re.findall(rb"""token=([^&"'()\\\s]+)""", value or b"")
        return (value and re.sub(rb"""token=[^&"'()\\\s]+""", b"token=***", value), sum(t != b"***" for t in tokens))

    found = topic.mask_topic_tokens(spark, data_dir)
    assert_same_rows(rows_of(found), [
        (*(r[c] for c in found.columns[:-2]), *clean(r["value"])) for r in brute.table(data_dir, "topic_messages")])


SALVAGED = {
    '{"symbol": "A", "price": "245.55", "timestamp": "2024-01-02"}': [(1, "A", 245.55, None)],
    '{"SYMBOL": 1.50, "Price": 2, "PRICE": 3, "price": 4, "High": "-3", "Timestamp": "2024-01-02"}': [(1, "1.50", 4.0, -3.0)],
    '{"symbol": "A", "Price": 2, "PRICE": 3, "high": "1e3", "timestamp": "2024-01-02"}': [(1, "A", 2.0, None)],
    '[7, {"symbol": "A", "price": 1, "timestamp": "2024-01-02", "high": NaN}, [], {"symbol": "B"}]': [(2, "A", 1.0, math.nan)],
    '[{"symbol": "\\ud800", "price": 1, "timestamp": "2024-01-02"}]': [(1, "?", 1.0, None)],
    '{"symbol": "A", "price": 1, "timestamp": "2024-01-02"}': [],
    '{"symbol": "A", "price": "1", "timestamp": "2024-01-02", "ERROR": null}': [],
    '{"symbol": "A", "price": "١", "timestamp": "2024-01-02"}': [],
    '{"symbol": "A", "price": "1", "timestamp": 2024}': [],
    '{"symbol": "A", "price": "1", "timestamp": "2024-01-02"': [],
    '{"symbol": true, "price": "1", "timestamp": "2024-01-02"}': [],
    '{"symbol": "A", "price": Infinity, "timestamp": "2024-01-02"}': [],
    "[" * 100_000 + "{": [], "[]": [], "": [], None: [],
}


def test_salvaged_forms(spark):
    values = [text if text is None else text.encode() for text in SALVAGED]
    found = salvage_rejected_quotes(_messages(spark, [*values, b'\xff{"symbol": "A"}']))
    expected = [("t", 0, n, item, symbol, dt.datetime(2024, 1, 2), price, high, None, None)
                for n, rows in enumerate(SALVAGED.values()) for item, symbol, price, high in rows]
    assert_same_rows(rows_of(found), expected)


def test_salvage_covers_the_topic(spark, data_dir):
    assert_same_rows(rows_of(topic.salvage_rejected_quotes(spark, data_dir)), brute.salvaged_quotes(data_dir))


def test_repaired_landing_folder(spark, data_dir):
    assert_same_rows(rows_of(history.repair_landing_folder(spark, data_dir)), brute.repaired_landing(data_dir))


def test_landing_goes_on_after_a_repair(spark, sf0001, tmp_path):
    rows = read_table(spark, sf0001, "landed_quotes").distinct().limit(60)
    rows.write.parquet(str(tmp_path / "first"))
    rows = spark.read.parquet(str(tmp_path / "first"))
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    rows.where("offset % 2 = 0").union(rows.where("offset % 4 = 0")).write.parquet(landing)
    repair_landed(spark, rows.where("offset % 3 > 0"), landing, store)
    assert_same_rows(rows_of(read_compacted(spark, landing, store)), rows_of(rows.where("offset % 6 != 3")))
    rows.where("offset % 6 = 3").write.mode("append").parquet(landing)
    assert_same_rows(rows_of(read_compacted(spark, landing, store)), rows_of(rows))
    repair_landed(spark, rows, landing, store)
    assert_same_rows(rows_of(read_compacted(spark, landing, store)), rows_of(rows))
