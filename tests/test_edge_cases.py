"""Edge cases on small rows built here: payload decoding, response handling and
poll-time parsing.  All payloads, bodies and tokens below are made up for the test."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from quotestream.functions.payloads import (
    decode_landed_quote, decode_quote, dynamic_fields, is_error_payload, is_object_payload)
from quotestream.functions.responses import mask_tokens, token_leaks
from quotestream.functions.times import parse_quote_ts, wall_clock_text
from quotestream.operators.cleaning import clean_quotes, quarantine_landed, valid_topic_quotes
from quotestream.operators.messages import malformed_records
from quotestream.operators.responses import encode_messages, mark_response_errors, normalize_responses, publish_messages
from quotestream.sources.api import http_transport

PAYLOADS = [
    ('{"symbol":"A","price":245.55,"high":247,"low":244.1,"open":245,"timestamp":"2025-02-25 13:00:00"}',
     ("A", 245.55, 247.0, 244.1, 245.0, "2025-02-25 13:00:00"), True, False),
    ('{"symbol":"A","error":"x"}', ("A", None, None, None, None, None), True, True),
    ('{"symbol":"A","error":null}', ("A", None, None, None, None, None), True, True),
    ('{"symbol":"A","price":"abc","high":2.0}', ("A", None, 2.0, None, None, None), True, False),
    ('{"symbol":"A","price":"1.5"}', ("A", None, None, None, None, None), True, False),
    ('{"symbol":"A","price":NaN}', ("A", math.nan, None, None, None, None), True, False),
    ('{"Symbol":"A","price":1}', (None, 1.0, None, None, None, None), True, False),
    ('{"symbol":7,"price":1,"x":2}', ("7", 1.0, None, None, None, None), True, False),
    ('{}', (None,) * 6, True, False),
    ('not json', (None,) * 6, False, False),
    ('{"symbol":"A","price":1.5,', (None,) * 6, False, False),
    ('[{"symbol":"A"}]', (None,) * 6, False, False),
    ('null', (None,) * 6, False, False),
    ('', (None,) * 6, False, False),
    (None, (None,) * 6, False, False),
    ('{"symbol":"A"} trailing', (None,) * 6, False, False),
    ('{"symbol":"A"}{"symbol":"B"}', (None,) * 6, False, False),
    ('{"symbol":"A"},{"symbol":"B"}', (None,) * 6, False, False),
    ("{'symbol':'A'}", (None,) * 6, False, False),
    ('{"symbol":"A","price":"NaN","high":"1.5","low":-2,"open":1e3}', ("A", None, None, -2.0, 1000.0, None), True, False),
    ('{"symbol":true,"price":{"a":1},"timestamp":5}', (None,) * 6, True, False),
    ('{"symbol":{"a":1},"price":false}', (None,) * 6, True, False),
]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-12)
    return a == b


@pytest.fixture(scope="module")
def payloads(spark):
    rows = [(i, None if text is None else text.encode("utf-8")) for i, (text, *_rest) in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, "id int, value binary")


def test_decode_cases(spark, payloads):
    text = F.col("value").cast("string")
    got = {r["id"]: r for r in payloads.select(
        "id", decode_quote(text).alias("q"), is_object_payload(text).alias("obj"),
        is_error_payload(text).alias("err")).collect()}
    for i, (_, fields, is_obj, is_err) in enumerate(PAYLOADS):
        q = got[i]["q"]
        values = (None,) * 6 if q is None else tuple(q)
        assert all(_same(a, b) for a, b in zip(values, fields)), (i, values, fields)
        assert got[i]["obj"] == is_obj and got[i]["err"] == is_err, i


def test_landed_decode_rounds_to_float(spark, payloads):
    r = payloads.where("id = 0").select(decode_landed_quote(F.col("value").cast("string")).alias("q")).first()["q"]
    assert r["price"] == pytest.approx(245.5500030517578, rel=1e-15)
    assert r["low"] == pytest.approx(244.10000610351562, rel=1e-15)


def test_dynamic_fields_keep_numbers_as_written(spark):
    text = r'{"a":1.50,"b":1e3,"c":[-0.10,{"d":NaN}],"e":"say \"1.50\", 2","f":true,"g":"NaN","1":-Infinity}'
    df = spark.createDataFrame([(text,), ('{"a":01}',), ('{"a":1.5} 2',)], "t string")
    got = [r.m for r in df.select(dynamic_fields("t").alias("m")).collect()]
    assert got == [{"a": "1.50", "b": "1e3", "c": '[-0.10,{"d":NaN}]', "e": 'say "1.50", 2', "f": "true",
                    "g": "NaN", "1": "-Infinity"}, None, None]


def test_invalid_utf8_is_malformed(spark):
    rows = [("t", 0, 0, None, bytearray(b'{"symbol":"\xff"}')), ("t", 0, 1, None, bytearray(b'{"symbol":"A"}'))]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, broker_ts timestamp, value binary")
    assert [(r.offset, r.reason, r.raw) for r in malformed_records(df).collect()] == [
        (0, "not_object", '{"symbol":"\ufffd"}')]


def test_numbers_that_are_not_finite_are_encoded_bare(spark):
    body = '{"c":NaN,"h":"NaN","l":1,"o":2}'
    rows = [(1, "A", 200, body, None, None), (2, "A", 200, body + " more", None, None)]
    df = spark.createDataFrame(rows, "response_id long, symbol string, status int, body string, exception string, "
                                     "fetched_at timestamp")
    sent = {r.response_id: bytes(r.value).decode() for r in encode_messages(publish_messages(df)).collect()}
    assert sent[1] == '{"symbol":"A","price":NaN,"low":1.0,"open":2.0}'
    assert sent[2] == '{"symbol":"A","error":"Invalid API response"}'


def test_dynamic_fields_keep_literals(spark, payloads):
    got = {r["id"]: r["m"] for r in payloads.select("id", dynamic_fields(F.col("value").cast("string")).alias("m")).collect()}
    assert got[5] == {"symbol": "A", "price": "NaN"}
    assert got[2] == {"symbol": "A", "error": None}
    assert got[7] == {"symbol": "7", "price": "1", "x": "2"}
    assert got[8] == {} and got[9] is None and got[13] is None


TIMES = [
    ("2025-02-25 13:00:00", "UTC", dt.datetime(2025, 2, 25, 13, 0)),
    ("2025-02-25", "UTC", dt.datetime(2025, 2, 25, 0, 0)),
    ("2025-02-25T13:00:00+01:00", "UTC", dt.datetime(2025, 2, 25, 12, 0)),
    ("2025-02-25T13:00:00+01:00", "Europe/Berlin", dt.datetime(2025, 2, 25, 12, 0)),
    ("junk", "UTC", None),
    ("2026-03-0", "UTC", None),
    ("0000-00-00 00:00:00", "UTC", None),
    ("2025-02-30 10:00:00", "UTC", None),
    (" 2025-02-25 13:00:00", "UTC", None),
    (None, "UTC", None),
    ("2025-03-30 02:30:00", "Europe/Berlin", dt.datetime(2025, 3, 30, 1, 30)),
    ("2025-10-26 02:30:00", "Europe/Berlin", dt.datetime(2025, 10, 26, 0, 30)),
    ("2025-03-09 02:30:00", "America/New_York", dt.datetime(2025, 3, 9, 7, 30)),
    ("2025-11-02 01:30:00", "America/New_York", dt.datetime(2025, 11, 2, 5, 30)),
]


def test_poll_time_cases(spark):
    df = spark.createDataFrame([(i, t, z) for i, (t, z, _) in enumerate(TIMES)], "id int, t string, tz string")
    got = {r["id"]: r["ts"] for r in df.select("id", parse_quote_ts("t", F.col("tz")).alias("ts")).collect()}
    for i, (_, _, expected) in enumerate(TIMES):
        assert got[i] == expected, (i, TIMES[i], got[i])


def test_wall_clock_text_drops_fraction_and_follows_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 2, 25, 13, 0, 0, 999999),),
                                (dt.datetime(2025, 7, 1, 22, 30, 5),)], "at timestamp")
    utc = [r[0] for r in df.select(wall_clock_text("at", "UTC")).collect()]
    berlin = [r[0] for r in df.select(wall_clock_text("at", "Europe/Berlin")).collect()]
    assert utc == ["2025-02-25 13:00:00", "2025-07-01 22:30:05"]
    assert berlin == ["2025-02-25 14:00:00", "2025-07-02 00:30:05"]


RESPONSES = [
    # response_id, symbol, status, body, exception
    (1, "A", 200, '{"c":245.55,"h":247,"l":244.1,"o":245,"x":1}', None),
    (2, "A", 200, '{"c":0,"h":0,"l":0,"o":0}', None),
    (3, "A", 200, '{"c":null,"h":1,"l":1,"o":1}', None),
    (4, "A", 401, '{"error":"bad token"}', None),
    (5, "A", 429, "<html>slow down</html>", None),
    (6, " a", None, None, "ConnectionError: /quote?symbol=A&token=tk0secret (read timeout)"),
    (7, "A", 200, "{}", None),
    (8, "A", 200, '{"c":1,"h":2,', None),
    (9, "A", 200, '{"o":1,"l":1,"h":1,"c":"1.5"}', None),
    (10, "A", 200, '{"c":1,"h":1,"l":1,"o":1}', "Timeout: token=tk1secret&x=1 token='tk2secret'"),
]


@pytest.fixture(scope="module")
def polls(spark):
    return spark.createDataFrame(
        [(i, s, st, b, e, dt.datetime(2025, 2, 25, 13, 0, 0, 500000)) for i, s, st, b, e in RESPONSES],
        "response_id long, symbol string, status int, body string, exception string, fetched_at timestamp")


def test_response_cases(spark, polls):
    quotes = {r["response_id"]: r for r in normalize_responses(polls).collect()}
    errors = {r["response_id"]: r["error"] for r in mark_response_errors(polls).collect()}
    assert set(quotes) == {1, 2, 3, 9}
    assert set(errors) == {4, 5, 6, 7, 8, 10}
    assert tuple(quotes[1])[1:] == ("A", 245.55, 247.0, 244.1, 245.0)
    assert tuple(quotes[2])[2:] == (0.0, 0.0, 0.0, 0.0)
    assert quotes[3]["price"] is None and quotes[9]["price"] is None and quotes[9]["open"] == 1.0
    assert errors[4] == errors[5] == errors[7] == errors[8] == "Invalid API response"
    assert errors[6] == "ConnectionError: /quote?symbol=A&token=*** (read timeout)"
    # The value after the second token= is empty (a quote follows), so only the mask is inserted.
    assert errors[10] == "Timeout: token=***&x=1 token=***'tk2secret'"


def test_messages_and_masking(spark, polls):
    msgs = {r["response_id"]: r for r in publish_messages(polls).collect()}
    assert msgs[1]["message_ts"] == "2025-02-25 13:00:00" and not msgs[1]["is_error"]
    assert msgs[6]["symbol"] == " a" and msgs[6]["is_error"]
    df = spark.createDataFrame([("a token=abc&b token=*** c token=",), (None,), ("token=x)token=y",)], "t string")
    rows = df.select(mask_tokens("t").alias("m"), token_leaks("t").alias("n")).collect()
    assert [r["n"] for r in rows] == [1, 0, 2]
    assert rows[0]["m"] == "a token=***&b token=*** c token=***" and rows[2]["m"] == "token=***)token=***"


def test_cleaning_and_quarantine_partition_rows(spark):
    # Made-up landed rows: a kept quote, its exact repeat, the same poll at a later
    # offset, and one row per rejection reason.
    rows = [
        ("A", 10.0, 11.0, 9.0, 10.0, "2025-02-25 13:00:00", 0, 5),
        ("A", 10.0, 11.0, 9.0, 10.0, "2025-02-25 13:00:00", 0, 5),
        ("A", 10.5, 11.0, 9.0, 10.0, "2025-02-25 13:00:00", 1, 2),
        (None, 1.0, None, None, None, "2025-02-25 13:00:00", 0, 6),
        ("A", 1.0, None, None, None, "N/A", 0, 7),
        ("A", None, None, None, None, "2025-02-25 13:00:01", 0, 8),
        ("A", float("nan"), None, None, None, "2025-02-25 13:00:02", 0, 9),
        ("A", float("inf"), None, None, None, "2025-02-25 13:00:03", 0, 10),
        ("A", 0.0, None, None, None, "2025-02-25 13:00:04", 0, 11),
        ("A", -1.0, None, None, None, "2025-02-25 13:00:05", 0, 12),
        ("a", 10.0, None, None, None, "2025-02-25", 0, 13),
    ]
    landed = spark.createDataFrame(rows, "symbol string, price float, high float, low float, open float, "
                                         "timestamp string, partition int, offset bigint")
    kept = clean_quotes(landed).collect()
    assert sorted((r["symbol"], r["offset"]) for r in kept) == [("A", 5), ("a", 13)]
    reasons = sorted((r["offset"], r["reason"]) for r in quarantine_landed(landed).collect())
    assert reasons == [(2, "duplicate"), (5, "duplicate"), (6, "no_symbol"), (7, "bad_timestamp"),
                       (8, "no_price"), (9, "nan_price"), (10, "nan_price"), (11, "non_positive"),
                       (12, "non_positive")]
    assert len(kept) + len(reasons) == len(rows)


def test_iso_poll_times_in_all_usual_forms(spark):
    expected = {
        "2025-02-25T13:00:00.123456789Z": "2025-02-25 13:00:00.123456", "2025-02-25T13:00Z": "2025-02-25 13:00:00",
        "2025-02-25T13:00:00+0100": "2025-02-25 12:00:00", "2025-02-25T13:00:00-05": "2025-02-25 18:00:00",
        "2025-02-25T13:00+05:30": "2025-02-25 07:30:00", "2025-02-25T13:00:00,5Z": "2025-02-25 13:00:00.5",
        "2025-02-25T13:00:00": None, "2025-02-25T13Z": None, "2025-02-30T13:00Z": None}
    rows = spark.createDataFrame([(t,) for t in expected], "timestamp string").select(
        "timestamp", parse_quote_ts("timestamp").cast("string").alias("ts")).collect()
    assert {r.timestamp: r.ts for r in rows} == expected


def test_request_errors_hide_the_token():
    _, _, text = http_transport("http://127.0.0.1:9/none", "made up/token", 0.2)("ABC")
    assert "made" not in text and "***" in text


def test_error_payload_with_a_price_is_no_valid_quote(spark):
    quote = '"symbol":"A","price":1.5,"timestamp":"2026-03-02 10:00:00"'
    values = [("t", 0, 1, None, f"{{{quote}}}".encode()), ("t", 0, 2, None, f'{{{quote},"error":null}}'.encode())]
    messages = spark.createDataFrame(values, "topic string, partition int, offset long, broker_ts timestamp, value binary")
    assert [r.offset for r in valid_topic_quotes(messages).collect()] == [1]


def test_numeric_symbols_keep_their_digits(spark):
    from quotestream.functions.payloads import payload_symbol, with_quote_fields

    texts = {'{"symbol": 1.50, "price": 2.0}': "1.50", '{"price":1,"symbol":1e3}': "1e3", '{"symbol":-0}': "-0",
             '{"symbol":"1.50"}': "1.50", '{"note":"\\"symbol\\": 7","symbol":true}': None, '{"symbol":571}': "571",
             '{"note":{"symbol": 7},"symbol":"A"}': "A", '{"symbol": 1.50} x': None}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    decoded = with_quote_fields(rows, "text", ["text"]).collect()
    assert {r.text: r.symbol for r in decoded} == texts
    assert {r.text: r.s for r in rows.select("text", payload_symbol("text").alias("s")).collect()} == texts


def test_rows_that_differ_in_the_sign_of_zero_stay_apart(spark):
    from quotestream.operators.history import dedupe_history, duplicate_rows

    rows = spark.createDataFrame([("A", 245.55000305175781, v, float("nan"), None, None) for v in (0.0, -0.0, 0.0)],
                                 "symbol string, price double, high double, low double, open double, timestamp timestamp")
    assert sorted(str(r.high) for r in dedupe_history(rows).collect()) == ["-0.0", "0.0"]
    assert [(str(r.high), r.copies, r.price) for r in duplicate_rows(rows).collect()] == [("0.0", 2, 245.55000305175781)]
