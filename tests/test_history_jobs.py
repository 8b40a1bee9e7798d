"""History-table jobs against reference SQL, and their rerun laws."""

import pytest

from quotestream.operators import history as hist
from quotestream.plans import history, history_sql
from quotestream.sources.tables import read_table
from tests.compare import assert_same_rows, duck, duck_rows, rows_of

CASES = {
    "load_quote_history_append": (history.load_quote_history_append, history_sql.LOAD_QUOTE_HISTORY_APPEND_SQL),
    "load_quote_history_upsert": (history.load_quote_history_upsert, history_sql.LOAD_QUOTE_HISTORY_UPSERT_SQL),
    "merge_quote_history": (history.merge_quote_history, history_sql.MERGE_QUOTE_HISTORY_SQL),
    "history_duplicate_report": (history.history_duplicate_report, history_sql.HISTORY_DUPLICATE_REPORT_SQL),
    "dedupe_quote_history": (history.dedupe_quote_history, history_sql.DEDUPE_QUOTE_HISTORY_SQL),
    "history_load_reconcile": (history.history_load_reconcile, history_sql.HISTORY_LOAD_RECONCILE_SQL),
    "history_daily_bars": (history.history_daily_bars, history_sql.HISTORY_DAILY_BARS_SQL),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(rows_of(job(spark, data_dir)), duck_rows(duck(data_dir), sql))


def test_upsert_twice_equals_once(spark, sf001, tmp_path):
    target = str(tmp_path / "history")
    history.seed_history_table(spark, read_table(spark, sf001, "quote_history"), target)
    landed = read_table(spark, sf001, "landed_quotes")
    history.load_new_history_rows(spark, landed, target)
    once = rows_of(history.read_history(spark, target))
    history.load_new_history_rows(spark, landed, target)
    assert_same_rows(rows_of(history.read_history(spark, target)), once)


def test_dedupe_is_idempotent(spark, odd):
    rows = read_table(spark, odd, "quote_history")
    once = hist.dedupe_history(rows)
    assert_same_rows(rows_of(hist.dedupe_history(once)), rows_of(once))


def test_small_days_have_one_file(spark, sf001, tmp_path):
    target = str(tmp_path / "history")
    history.seed_history_table(spark, read_table(spark, sf001, "quote_history").repartition(8), target)
    files = spark.read.parquet(target).selectExpr("day", "_metadata.file_path AS file").distinct()
    assert files.groupBy("day").count().where("count > 1").isEmpty()
