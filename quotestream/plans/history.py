"""Jobs that load landed quotes into the history table and repair it.

The history table here is a Parquet table in the session's shared folder, seeded
with the stored ``quote_history`` rows; :mod:`quotestream.sinks.jdbc` holds the same
loads for a relational database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.operators import cleaning, history, history_repair
from quotestream.operators.analytics import enrich_quotes
from quotestream.sinks.tables import append_folder, overwrite_partitions, publish_version, register_folder
from quotestream.session import materialize, new_run_dir
from quotestream.sources.landed import compact_landed, read_compacted, repair_landed
from quotestream.sources.tables import read_table, table_path
from quotestream.streaming.landing import landing_rows


def _by_day(rows: DataFrame) -> DataFrame:
    """History rows dealt by storage day: small days fill one file, large ones are split."""
    return history.with_history_partition(rows.select(*history.HISTORY_COLUMNS)).hint(
        "rebalance", history.HISTORY_PARTITION)


def seed_history_table(spark: SparkSession, rows: DataFrame, target: str) -> None:
    """Create a history table folder, partitioned by the UTC day of the poll time."""
    _by_day(rows).write.partitionBy(history.HISTORY_PARTITION).parquet(target)


def append_history(rows: DataFrame, target: str) -> None:
    append_folder(history.with_history_partition(rows.select(*history.HISTORY_COLUMNS)), target,
                  partition_by=[history.HISTORY_PARTITION])


def read_history(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(history.HISTORY_SCHEMA).parquet(target).select(*history.HISTORY_COLUMNS)


def _seed_history(spark: SparkSession, data_dir: str, partitioned: bool = True) -> str:
    run = new_run_dir(spark, "history")
    rows = read_table(spark, data_dir, "quote_history")
    if partitioned:
        seed_history_table(spark, rows, f"{run}/table")
    else:
        rows.select(*history.HISTORY_COLUMNS).write.parquet(f"{run}/table")
    return f"{run}/table"


def load_quote_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every landed row, converted, to the history table (the plain load)."""
    target = _seed_history(spark, data_dir)
    rows = history.conform_history(read_table(spark, data_dir, "landed_quotes"))
    rows.printSchema()
    append_history(rows, target)
    return read_history(spark, target)


def load_new_history_rows(spark: SparkSession, landed: DataFrame, target: str) -> None:
    """Append the converted landed rows that the history table lacks, once each."""
    existing = spark.read.schema(history.HISTORY_SCHEMA).parquet(target)
    candidates = materialize(history.conform_history(landed), "load-candidates")
    append_history(history.new_rows(candidates, existing), target)


def load_quote_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only converted landed rows not yet in the history table."""
    target = _seed_history(spark, data_dir)
    load_new_history_rows(spark, read_table(spark, data_dir, "landed_quotes"), target)
    return read_history(spark, target)


def merge_quote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert clean landed quotes whose (symbol, timestamp) the history table lacks.

    New rows are staged in their own folder first and then added to the table in
    one write, so a failed merge adds nothing."""
    target = _seed_history(spark, data_dir)
    clean = materialize(cleaning.clean_quotes(read_table(spark, data_dir, "landed_quotes"))
                        .withColumnRenamed("ts", "timestamp"), "merge-candidates")
    staged = f"{target}-staging"
    existing = history.touched_partitions(clean, spark.read.parquet(target))
    history.new_keys(clean.select(*history.HISTORY_COLUMNS), existing).write.parquet(staged)
    append_history(spark.read.parquet(staged), target)
    return read_history(spark, target)


def history_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows stored more than once, with their copies."""
    return history.duplicate_rows(read_table(spark, data_dir, "quote_history"))


def dedupe_quote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the history table by one copy of each distinct row, in one catalog switch."""
    root = new_run_dir(spark, "history-dedupe")
    register_folder(spark, "quote_history_table", _seed_history(spark, data_dir, partitioned=False))
    repaired = history.dedupe_history(spark.table("quote_history_table"))
    publish_version(spark, "quote_history_table", repaired, root)
    return spark.table("quote_history_table")


def _replace_history(spark: SparkSession, data_dir: str, label: str, rows: DataFrame) -> DataFrame:
    """Replace the history table by ``rows`` in one catalog switch and return them as written.

    The old table stays as it was when writing fails.  Columns that the table lacks are
    in the returned rows only."""
    register_folder(spark, "quote_history_table", _seed_history(spark, data_dir, partitioned=False))
    version = publish_version(spark, "quote_history_table", rows, new_run_dir(spark, label))
    return spark.read.schema(rows.schema).parquet(version)


def rebuild_quote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the history table by one built from the topic, the landing folder and itself."""
    rows = history_repair.rebuild_history(*[
        read_table(spark, data_dir, name) for name in ("topic_messages", "landed_quotes", "quote_history")])
    return _replace_history(spark, data_dir, "history-rebuild", rows)


def repair_history_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the history table by one with the decimal prices that the API sent."""
    rows = history_repair.repair_precision(read_table(spark, data_dir, "quote_history"))
    return _replace_history(spark, data_dir, "history-precision", rows)


def symbol_rename_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows joined up across ticker changes."""
    return history_repair.rename_symbols(
        read_table(spark, data_dir, "quote_history"), read_table(spark, data_dir, "symbol_renames"))


def landed_partition_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest poll time and number of rows per trade date of the landing folder."""
    return history.landed_freshness(read_table(spark, data_dir, "landed_quotes"))


def history_load_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: landed rows already loaded into the history table and missing."""
    landed = history.conform_history(read_table(spark, data_dir, "landed_quotes"))
    return history.load_reconcile(landed, read_table(spark, data_dir, "quote_history"))


def history_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars computed from the history table."""
    return history.history_daily_bars(read_table(spark, data_dir, "quote_history"))


def history_partitioned_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean quotes written as a Parquet folder partitioned by trade date."""
    out = new_run_dir(spark, "quotes-by-date")
    q = enrich_quotes(cleaning.clean_quotes(read_table(spark, data_dir, "landed_quotes")))
    rows = q.select("symbol", "ts", "price", "high", "low", "open", "trade_date")
    # Range partitioning keeps each task on a contiguous run of dates (few files per
    # date folder) while a busy date still spreads over many evenly sized tasks.
    overwrite_partitions(rows.repartitionByRange("trade_date", "symbol", "ts"), out, ["trade_date"])
    return spark.read.parquet(out).select("symbol", "ts", "price", "high", "low", "open", "trade_date")


def compact_landed_files(spark: SparkSession, data_dir: str, target_rows_per_file: int = 1_000_000) -> DataFrame:
    """The landing folder's rows from a compacted copy, which later landings join at once."""
    landing, store = table_path(data_dir, "landed_quotes"), new_run_dir(spark, "landed-compact")
    compact_landed(spark, landing, store, target_rows_per_file)
    return read_compacted(spark, landing, store)


def repair_landing_folder(spark: SparkSession, data_dir: str, topic: str = "quotes.raw") -> DataFrame:
    """The landing folder with the topic records that it lacks and without repeated rows."""
    landing, store = table_path(data_dir, "landed_quotes"), new_run_dir(spark, "landed-repair")
    messages = read_table(spark, data_dir, "topic_messages").where(F.col("topic") == topic)
    repair_landed(spark, landing_rows(messages), landing, store)
    return read_compacted(spark, landing, store)
