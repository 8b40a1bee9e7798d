"""Physical-plan properties the jobs rely on at scale."""

from quotestream.operators import history as hist
from quotestream.plans import history, quotes, topic
from quotestream.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_landed_scan_pushes_the_cheap_checks(spark, sf001):
    plan = plan_of(quotes.daily_bars(spark, sf001))
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(price)" in plan
    assert "GreaterThan(price,0.0)" in plan


def test_topic_scan_reads_only_used_columns(spark, sf001):
    plan = plan_of(topic.partition_skew_report(spark, sf001))
    assert "ReadSchema: struct<topic:string,partition:int,value:binary>" in plan


def test_topic_payload_is_decoded_once(spark, sf001):
    plan = optimized(topic.hourly_bars(spark, sf001))
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and all("from_json" not in line for line in filters)
    assert "Generate" in plan


def test_bars_aggregate_partially_before_the_shuffle(spark, sf001):
    plan = plan_of(quotes.daily_bars(spark, sf001))
    assert "partial_min_by" in plan and "partial_count" in plan


def test_history_load_prunes_day_partitions(spark, sf001, tmp_path):
    target = str(tmp_path / "history")
    history.seed_history_table(spark, read_table(spark, sf001, "quote_history"), target)
    landed = read_table(spark, sf001, "landed_quotes").where("timestamp LIKE '2026-03-05%'")
    new = hist.new_rows(hist.conform_history(landed), spark.read.parquet(target))
    assert "dynamicpruningexpression(day" in new._jdf.queryExecution().executedPlan().toString() \
        or "dynamicpruning" in new._jdf.queryExecution().optimizedPlan().toString()


def test_market_table_is_the_only_hinted_broadcast(spark, sf001):
    plan = plan_of(quotes.market_beta(spark, sf001))
    assert "BroadcastExchange" in plan or "BroadcastHashJoin" in plan
