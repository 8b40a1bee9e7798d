from datetime import datetime as at

from quotestream.llm.url_filter import entry_intervals, listed_captures

CHANGES = [("spam", "Bad.example", at(2026, 1, 1), True), ("spam", "bad.example", at(2026, 1, 2), True),
           ("spam", "bad.example", at(2026, 2, 1), False), ("spam", "bad.example", at(2026, 3, 1), True),
           ("adult", "ok.example/x", at(2026, 1, 1), True), ("spam", "ok.example", at(2026, 1, 5), False),
           ("spam", None, at(2026, 1, 1), True)]
CAPTURES = [(1, "http://bad.example/a", at(2026, 1, 1)), (2, "https://u:p@www.BAD.example:80?q", at(2026, 1, 31)),
            (3, "http://bad.example", at(2026, 2, 1)), (4, "http://bad.example", at(2026, 5, 1)),
            (5, "http://notbad.example", at(2026, 1, 9)), (6, "http://ok.example/x/y?z", at(2026, 1, 9)),
            (7, "http://ok.example/xy", at(2026, 1, 9)), (8, None, at(2026, 1, 9)), (9, "http://bad.example", None),
            (10, "", at(2026, 1, 9)), (None, "http://bad.example", at(2026, 1, 9))]


def test_entries_count_only_while_they_are_listed(spark):
    changes = spark.createDataFrame(CHANGES, "list_name string, pattern string, changed_at timestamp, listed boolean")
    captures = spark.createDataFrame(CAPTURES, "capture_id long, url string, fetched_at timestamp")
    found = {r.capture_id: r.list_names for r in listed_captures(captures, entry_intervals(changes)).collect()}
    assert found == {1: ["spam"], 2: ["spam"], 3: [], 4: ["spam"], 5: [], 6: ["adult"], 7: [], 8: [], 9: [], 10: [],
                     None: ["spam"]}
    assert listed_captures(captures.where("capture_id = 99"), entry_intervals(changes)).collect() == []
    assert listed_captures(captures, entry_intervals(changes.where("listed IS NULL"))).count() == len(CAPTURES)


def test_repeated_ids_are_judged_row_by_row(spark):
    changes = spark.createDataFrame(CHANGES, "list_name string, pattern string, changed_at timestamp, listed boolean")
    rows = [(1, "http://bad.example", at(2026, 1, 9), "x"), (1, "http://fine.example", at(2026, 1, 9), "y"),
            (1, "http://bad.example", at(2026, 2, 9), None), (1, "http://bad.example", at(2026, 1, 9), "x")]
    captures = spark.createDataFrame(rows, "capture_id long, url string, fetched_at timestamp, pattern string")
    found = listed_captures(captures, entry_intervals(changes)).collect()
    assert sorted(r.patterns for r in found) == [[], [], ["bad.example"], ["bad.example"]]
