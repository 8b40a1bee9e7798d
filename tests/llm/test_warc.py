import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from quotestream.llm import warc

PAGES = {1: "", 2: None, 3: "same", 4: "same", 5: "é" * 40_000, 6: "x\r\n\r\nWARC/1.1\r\ny\r\n\r\nWARC/1.1\r\n", 7: "\r\n\r\n",
         8: "0\r\n\r\n" * 9000, 9: "é" * 40_000, 10: "\r\n\r\nWARC/1.1\r\n" * 3000}


@pytest.mark.parametrize("least", [0, 10])
def test_archives_give_the_pages_back(spark, tmp_path, least):
    table = spark.createDataFrame([(k, "http://a/\r\nb", v, "z") for k, v in PAGES.items()],
                                  "page_id long, url string, html string, value string")
    warc.write_warc(table.repartition(3), str(tmp_path / "w"), least_revisit_bytes=least)
    found = {r.page_id: r for r in warc.read_warc(spark, str(tmp_path / "w")).collect()}
    assert len(found) == len(PAGES)
    revisits = {2: 1, 4: 3, 9: 5} if least == 0 else {9: 5}
    for key, html in PAGES.items():
        data = (html or "").encode()
        row = found[key]
        assert row.complete
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (row.record_type, row.refers_to) == (("revisit", revisits[key]) if key in revisits else ("response", None))
        assert row.payload is None if key in revisits else bytes(row.payload) == data


def test_missing_segments_are_reported(spark, tmp_path):
    table = spark.createDataFrame([(1, "u", "é" * 40_000)], "page_id long, url string, html string")
    warc.write_warc(table, str(tmp_path / "w"))
    end = "\r\n\r\n"
    lines = spark.read.option("lineSep", end + "WARC/1.1\r\n").text(str(tmp_path / "w"))
    some = lines.where(~F.col("value").contains("WARC-Segment-Number: 2")).withColumn(
        "value", F.concat(F.lit("WARC/1.1\r\n"), F.ltrim(F.regexp_replace("value", r"^WARC/1\.1\r\n", ""))))
    some.write.option("lineSep", end).text(str(tmp_path / "cut"))
    assert [r.complete for r in warc.read_warc(spark, str(tmp_path / "cut")).collect()] == [False]


def test_pages_without_an_id(spark, tmp_path):
    table = spark.createDataFrame([(None, "u", "same"), (4, "u", "same"), (None, "u", "alone"), (None, "v", "alone"),
                                   (None, "w", "é" * 40_000)], "page_id long, url string, html string")
    warc.write_warc(table, str(tmp_path / "w"))
    found = warc.read_warc(spark, str(tmp_path / "w")).collect()
    assert all(r.complete for r in found)
    assert sorted((r.page_id or 0, r.refers_to or 0, bytes(r.payload or b"").decode()) for r in found) == [
        (0, 0, "alone"), (0, 0, "alone"), (0, 0, "é" * 40_000), (0, 4, ""), (4, 0, "same")]


def test_revisits_name_their_response(spark, tmp_path):
    table = spark.createDataFrame([(2, "u", "same", None), (1, "v", "same", "2024-05-06 07:08:09")],
                                  "page_id long, url string, html string, fetched string")
    warc.write_warc(table.withColumn("fetched", F.to_timestamp("fetched")), str(tmp_path / "w"), date_col="fetched")
    first, second = warc.read_warc(spark, str(tmp_path / "w")).orderBy("page_id").collect()
    assert second.refers_to_id == first.record_id
    text = "".join(r.value for r in spark.read.text(str(tmp_path / "w"), wholetext=True).collect())
    assert text.count("WARC-Date: ") == 2 and "WARC-Date: 2024-05-06T07:08:09Z" in text
    assert text.count("WARC-Profile: ") == 1


def test_archives_of_other_makers(spark, tmp_path):
    """The records are made up for the test."""
    def record(kind, number, block, *fields):
        lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{number}>", f"content-length:{len(block)}", *fields]
        return b"WARC/1.0\r\n" + "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n"
    framed = b"3;a=b\r\n\xff\r\n\r\n2\r\nbc\r\n0\r\n\r\n"
    digest = base64.b32encode(hashlib.sha1(framed).digest()).decode()
    (tmp_path / "a.warc").write_bytes(
        record("warcinfo", 0, b"software: x\r\n") + record("request", 1, b"GET / HTTP/1.1\r\n\r\n")
        + record("response", 2, http + b"\r\n\xffplain")
        + record("response", 3, http + b"Transfer-Encoding:chunked\r\n\r\n" + framed, f"WARC-Payload-Digest: sha1:{digest}")
        + record("response", 4, http + b"Transfer-Encoding: chunked\r\n\r\nnot framed")
        + record("response", 5, http + b"\r\nx", "WARC-Payload-Digest: sha1:WRONG")
        + record("revisit", 6, b"", "WARC-Refers-To: <urn:uuid:2>") + record("resource", 7, b"file"))
    found = {r.record_id: r for r in warc.read_warc(spark, str(tmp_path / "a.warc")).collect()}
    assert {name[10:-1]: (r.payload and bytes(r.payload), r.complete) for name, r in found.items()} == {
        "2": (b"\xffplain", True), "3": (b"\xff\r\nbc", True), "4": (b"not framed", True), "5": (b"x", False),
        "6": (None, True), "7": (b"file", True)}
    assert found["<urn:uuid:6>"].refers_to_id == "<urn:uuid:2>"
    assert {r.page_id for r in found.values()} == {None}


def test_empty_table(spark, tmp_path):
    table = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_warc(table, str(tmp_path / "w"))
    assert warc.read_warc(spark, str(tmp_path / "w")).collect() == []
