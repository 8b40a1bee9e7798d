"""Requests within one budget for all tasks, with a made-up API that refuses some of them."""

import pytest

from quotestream.sources.api import fetch_within_budget, request_spacing


@pytest.mark.parametrize("budget, tasks", [(200, 1), (200, 8), (200, 100), (7, 3)])
def test_spacing_keeps_any_second_within_the_budget(budget, tasks):
    spacing = request_spacing(budget, tasks)
    assert tasks * (int(1 / spacing) + 1) <= budget


def test_too_many_tasks_are_refused():
    with pytest.raises(ValueError, match="at most 10"):
        request_spacing(20, 11)


def test_refused_requests_are_repeated_later(spark):
    def request(row):
        if row.symbol == "DOWN":
            raise ConnectionError("unreachable")
        return (429 if row.attempt_no < row.refusals + 1 else 200), "{}", None

    from pyspark.sql import functions as F
    targets = spark.createDataFrame([(f"S{n}", n % 3) for n in range(40)] + [("DOWN", 0)], "symbol string, refusals int")
    sent = fetch_within_budget(targets, request, budget=40, tasks=4,
                               attach=lambda rows, attempt: rows.withColumn("attempt_no", F.lit(attempt))).collect()
    by_target = {}
    for row in sorted(sent, key=lambda r: r.attempt):
        by_target.setdefault(row.symbol, []).append(row)
    assert {s: [r.status for r in rows] for s, rows in by_target.items()} == {
        **{f"S{n}": [429] * (n % 3) + [200] for n in range(40)}, "DOWN": [None]}
    assert "unreachable" in by_target["DOWN"][0].exception
    for rows in by_target.values():
        assert all((b.sent_at - a.sent_at).total_seconds() >= 1 for a, b in zip(rows, rows[1:]))
    times = sorted(r.sent_at for r in sent)
    assert all((later - first).total_seconds() >= 1 for first, later in zip(times, times[40:]))
