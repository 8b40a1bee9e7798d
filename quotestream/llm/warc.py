"""WARC archives of web pages, written and read as line-delimited text by Spark.

Records are separated by the empty lines that end each of them, so Spark's own text reader
streams an archive record by record, however large the file is.  Long pages are written as
segments: a first record and continuations, which the reader joins again.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = b"WARC/1.1\r\n"
#: Begins a record of every version of the format.
_START = b"WARC/1."
_END = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
#: Bytes of a record's block beyond which it continues in another record, and of a chunk.
SEGMENT_BYTES = 16_384
CHUNK_BYTES = 4_096


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               least_revisit_bytes: int = 0, date_col: str | None = None) -> None:
    """Write one record per page to the folder ``path``, in gzip-compressed files.

    Of pages with the same payload of ``least_revisit_bytes`` or more, the one with the
    smallest id is a ``response`` and the others are ``revisit`` records that refer to it.
    Null pages have an empty payload; repeated rows are repeated.  Pages without an id are
    never referred to, but may refer to one with an id.  ``date_col`` holds the times of capture;
    without one, or where it is null, the time of writing is given.  Pages are read twice and must
    come in the same order both times, as from a stored table, for revisits to name their response.
    """
    date = F.current_timestamp() if date_col is None else F.coalesce(F.col(date_col), F.current_timestamp())
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"),
                        F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary").alias("payload"),
                        F.date_format(F.to_utc_timestamp(date, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"))
    rows = rows.withColumns({"sha1": F.sha1("payload"), "row": F.monotonically_increasing_id()})
    first = rows.where("id IS NOT NULL").groupBy("sha1").agg(F.min(F.struct("id", "row")).alias("first"))
    revisits = (F.col("id").isNull() | (F.col("first.id") < F.col("id"))) & (F.length("payload") >= least_revisit_bytes)
    records = rows.join(first, "sha1", "left").withColumn("first", F.when(revisits, F.col("first")))
    (records.select("id", "row", "url", "date", "first", "sha1", F.when(F.col("first").isNull(), F.col("payload")).alias("payload"))
     .mapInArrow(_write_records, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", _END.decode()).option("compression", "gzip").text(path))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the page records of the archives in ``path``.

    Returns ``record_id``, ``url``, ``record_type``, ``refers_to_id`` (a record, for revisits),
    ``payload_digest``, ``payload`` (null for revisits) and ``complete``, false when segments
    are missing or lengths or digests do not agree.  ``page_id`` and ``refers_to`` are the page
    ids that ``write_warc`` puts in record names, null in archives of other makers.  Records that
    hold no page, such as requests, are left out.  A page in another maker's archive that itself
    has an empty line followed by the start of a record is cut there, and not complete.
    """
    lines = spark.read.option("lineSep", (_END + _START).decode()).schema("value string").text(path)
    records = lines.select(F.col("value").cast("binary").alias("value")).mapInArrow(
        _read_records, "record_id string, url string, record_type string, refers_to string, payload_digest string, "
                       "segment int, total long, block binary, whole boolean")
    single = records.where("segment IS NULL").withColumn("complete", F.col("whole"))
    parts = records.where("segment IS NOT NULL").groupBy("record_id").agg(
        *(F.max(c).alias(c) for c in ("url", "refers_to", "payload_digest", "total")),
        F.max(F.when(F.col("segment") == 1, F.col("record_type"))).alias("record_type"),
        F.min("whole").alias("whole"), F.count("*").alias("found"), F.max("segment").alias("last"),
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"))
    joined = parts.withColumn("block", F.aggregate("parts", F.lit(b""), lambda text, part: F.concat(text, part.block)))
    joined = joined.withColumn("complete", F.coalesce(
        F.col("whole") & (F.col("found") == F.col("last")) & (F.length("block") == F.col("total")), F.lit(False)))
    columns = ["record_id", "url", "record_type", "refers_to", "payload_digest", "block", "complete"]
    pages = single.select(*columns).union(joined.select(*columns)).where(
        "record_type IS NULL OR record_type IN ('response', 'resource', 'revisit')")
    return pages.mapInArrow(
        _read_payloads, "record_id string, page_id long, url string, record_type string, refers_to_id string, "
                        "refers_to long, payload_digest string, payload binary, complete boolean")


def _chunked(payload: bytes) -> bytes:
    """Chunked transfer framing; the start of a record inside a payload is cut in two."""
    inside = [match.start() + 4 for match in re.finditer(re.escape(_START), payload)]
    cuts = sorted({*range(0, len(payload), CHUNK_BYTES), *inside, len(payload)})
    pieces = [payload[a:b] for a, b in pairwise(cuts)]
    return b"".join(b"%x\r\n%b\r\n" % (len(piece), piece) for piece in pieces) + b"0\r\n\r\n"


def _unchunked(framed: bytes) -> bytes:
    """The payload without its framing, or as it is if it has none."""
    pieces, at = [], 0
    while size := re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n").match(framed, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(pieces)
        pieces.append(framed[size.end():size.end() + length])
        at = size.end() + length + 2
    return framed


def _record(kind: bytes, fields: list[tuple[bytes, object]], block: bytes) -> bytes:
    lines = b"".join(b"%b: %b\r\n" % (name, str(value).encode()) for name, value in fields if value is not None)
    return b"%bWARC-Type: %b\r\n%bContent-Length: %d\r\n\r\n%b" % (VERSION, kind, lines, len(block), block)


def _write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = []
        for row in batch.to_pylist():
            name = _record_name(row)
            fields = [(b"WARC-Record-ID", name), (b"WARC-Date", row["date"]), (b"WARC-Target-URI", row["url"].replace("\r", "").replace("\n", "")),
                      (b"WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(row["sha1"])).decode())]
            if row["first"] is not None:
                records.append(_record(b"revisit", [*fields, (b"WARC-Profile", _REVISIT_PROFILE),
                                                    (b"WARC-Refers-To", _record_name(row["first"]))], b""))
                continue
            block = _HTTP + _chunked(row["payload"])
            parts = [block[i:i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
            number = (b"WARC-Segment-Number", 1 if len(parts) > 1 else None)
            records.append(_record(b"response", [*fields, (b"Content-Type", "application/http; msgtype=response"), number],
                                   parts[0]))
            for at, part in enumerate(parts[1:], 2):
                records.append(_record(b"continuation", [
                    (b"WARC-Record-ID", f"{name[:-1]}:{at}>"), (b"WARC-Date", row["date"]), (b"WARC-Segment-Origin-ID", name),
                    (b"WARC-Segment-Number", at),
                    (b"WARC-Segment-Total-Length", len(block) if at == len(parts) else None)], part))
        yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["value"])


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = {"record_id": pa.string(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.string(),
             "payload_digest": pa.string(), "segment": pa.int32(), "total": pa.int64(), "block": pa.binary(),
             "whole": pa.bool_()}
    for batch in batches:
        rows = []
        for value in batch["value"].to_pylist():
            head, _, rest = value.partition(_END)
            fields = {k.lower(): v.strip() for k, _, v in (
                line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))}
            size = int(fields.get("content-length") or 0)
            segment, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
            rows.append({
                "record_id": fields.get("warc-segment-origin-id") or fields.get("warc-record-id"),
                "url": fields.get("warc-target-uri"), "record_type": fields.get("warc-type"),
                "refers_to": fields.get("warc-refers-to"), "payload_digest": fields.get("warc-payload-digest"),
                "segment": segment and int(segment), "total": total and int(total), "block": rest[:size],
                "whole": len(rest) >= size})
        yield pa.RecordBatch.from_pylist(rows, pa.schema(list(types.items())))


def _read_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, payloads, complete = [], [], []
        for row in batch.to_pylist():
            payload, digest, good = None, row["payload_digest"], row["complete"]
            if row["record_type"] in ("response", "resource") and good:
                payload = stored = row["block"]
                if row["record_type"] == "response":
                    head, _, payload = stored.partition(_END)
                    stored = payload
                    if re.search(rb"\r\ntransfer-encoding:\s*chunked", head.lower()):
                        payload = _unchunked(payload)
                # Some archives give the digest of the payload with its framing, or none.
                digest = digest or _digest(payload)
                good = not digest.startswith("sha1:") or digest in (_digest(payload), _digest(stored))
            digests.append((digest or "").removeprefix("sha1:"))
            payloads.append(payload)
            complete.append(good)
        pages, refers = ([_page(name) for name in batch[c].to_pylist()] for c in ("record_id", "refers_to"))
        yield pa.RecordBatch.from_arrays(
            [batch["record_id"], pa.array(pages, pa.int64()), batch["url"], batch["record_type"], batch["refers_to"],
             pa.array(refers, pa.int64()), pa.array(digests, pa.string()), pa.array(payloads, pa.binary()),
             pa.array(complete, pa.bool_())],
            ["record_id", "page_id", "url", "record_type", "refers_to_id", "refers_to", "payload_digest", "payload", "complete"])


def _digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_name(page: dict) -> str:
    return f"<urn:page:{'' if page['id'] is None else page['id']}:{page['row']}>"


def _page(name: str | None) -> int | None:
    """The page id in a record name of ours, null for a page without one."""
    found = re.match(r"<urn:page:(-?\d+):", name or "")
    return int(found[1]) if found else None
