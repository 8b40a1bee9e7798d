"""Poll-time parsing on many generated texts against the zoneinfo-based statement.

The texts are made up for the test: wall times around daylight-saving changes in
several zones, date-only and ISO forms with offsets, impossible dates and junk."""

import random

from pyspark.sql import functions as F

from quotestream.functions.times import parse_quote_ts
from tests import brute

ZONES = ["UTC", "Europe/Berlin", "America/New_York", "Australia/Sydney", "Asia/Kolkata", "America/Sao_Paulo"]


def _texts(n=3000, seed=7):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        kind = rng.random()
        y, mo, d = rng.choice([2024, 2025, 2026]), rng.randint(1, 12), rng.randint(1, 31)
        h, mi, s = rng.randint(0, 23), rng.randint(0, 59), rng.randint(0, 59)
        if kind < 0.15:
            mo, d, h = rng.choice([(3, rng.randint(8, 31)), (10, rng.randint(1, 31)), (11, rng.randint(1, 7)),
                                   (4, rng.randint(1, 7))]) + (rng.randint(0, 4),)
        if kind < 0.6:
            text = f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}"
        elif kind < 0.75:
            text = f"{y:04d}-{mo:02d}-{d:02d}"
        elif kind < 0.9:
            off = rng.choice(["+01:00", "-05:00", "+05:30", "Z", "+00:00", "-03:00"])
            text = f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}{off}"
        else:
            text = rng.choice(["junk", "", "N/A", "yesterday", f"{y}-{mo}-{d}", f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}",
                               f"{y:04d}/{mo:02d}/{d:02d}", f" {y:04d}-{mo:02d}-{d:02d}", "2025-02-29 10:00:00"])
        out.append((text, rng.choice(ZONES)))
    return out


def test_generated_poll_times(spark):
    cases = _texts()
    df = spark.createDataFrame([(i, t, z) for i, (t, z) in enumerate(cases)], "id int, t string, tz string")
    got = {r["id"]: r["ts"] for r in df.select("id", parse_quote_ts("t", F.col("tz")).alias("ts")).collect()}
    bad = []
    for i, (t, z) in enumerate(cases):
        expected = brute.poll_time(t, z)
        expected = None if expected is None else expected.astimezone(brute.UTC).replace(tzinfo=None)
        if got[i] != expected:
            bad.append((t, z, got[i], expected))
    assert not bad, bad[:10]
