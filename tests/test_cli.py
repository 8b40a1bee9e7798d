"""The command-line runner finds every job and runs one."""

from quotestream.__main__ import jobs, main


def test_jobs_cover_the_main_reports():
    names = set(jobs())
    for name in ["clean_quotes", "daily_bars", "hourly_bars", "run_quote_ingest", "land_quote_stream",
                 "load_quote_history_upsert", "quote_sql_views", "late_message_report"]:
        assert name in names


def test_runs_a_job_into_a_folder(spark, sf0001, tmp_path):
    out = str(tmp_path / "targets")
    main(["poll_targets", sf0001, "--out", out])
    assert spark.read.parquet(out).count() > 0
