"""Reading the Parquet landing folder.

A folder written by the streaming file sink carries a log of committed files
(``_spark_metadata``); ``spark.read.parquet`` on the folder lists files from that
log, so files of an unfinished micro-batch are never read.  A glob over the folder's
files would bypass the log, so readers always address the folder itself.

Landed files never change.  So a list of file names says what a load or a compaction has
covered, and what has landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotestream.sinks.loads import finished_loads, read_loads, write_load

_FILES = "file string"


def read_landed(spark: SparkSession, path: str, show_schema: bool = False) -> DataFrame:
    """All committed rows of a landing folder; optionally prints the schema of the
    rows converted for the history table (timestamp text read as an instant)."""
    df = spark.read.parquet(path)
    if show_schema:
        from quotestream.operators.history import conform_history

        conform_history(df).printSchema()
    return df


def landed_since(spark: SparkSession, path: str, covered: DataFrame) -> tuple[DataFrame, list[str]]:
    """The rows in files of the landing folder that ``covered`` does not name, and those files.

    Only these files are read.  Their names pass through the Spark driver, as they do whenever
    Spark lists a folder."""
    landed = read_landed(spark, path)
    known = {row.file for row in covered.select("file").collect()}
    files = [file for file in landed.inputFiles() if file not in known]
    return (spark.read.schema(landed.schema).parquet(*files) if files else landed.limit(0)), files


def file_table(spark: SparkSession, files: list[str]) -> DataFrame:
    return spark.createDataFrame([(file,) for file in files], _FILES).coalesce(1)


def compact_landed(spark: SparkSession, path: str, store: str, rows_per_file: int = 1_000_000) -> None:
    """Rewrite everything landed so far into few files under ``store``.

    The landing folder stays as it is, for the stream that appends to it.  The list of the files
    covered is written last and makes the copy valid, so readers see the old copy or the new one."""
    rows, files = _copy_and_recent(spark, path, store)
    _replace_copy(rows.repartition(max(1, -(-rows.count() // rows_per_file))), files, store)


def repair_landed(spark: SparkSession, topic_rows: DataFrame, path: str, store: str) -> None:
    """Replace the copy under ``store`` by everything landed so far and ``topic_rows``, each row once.

    ``topic_rows`` are the topic's records in the landing schema.  Rows that differ in any column
    all stay.  The copy is replaced in one step, and the stream can go on appending to the landing
    folder.  Records that it lands only after the repair are there twice until the next one, so
    let it catch up first."""
    rows, files = _copy_and_recent(spark, path, store)
    _replace_copy(rows.unionByName(topic_rows.select(*rows.columns)).distinct().hint("rebalance"), files, store)


def read_compacted(spark: SparkSession, path: str, store: str) -> DataFrame:
    """All landed rows: the newest copy under ``store``, and the files that landed since."""
    return _copy_and_recent(spark, path, store)[0]


def _copy_and_recent(spark: SparkSession, path: str, store: str) -> tuple[DataFrame, DataFrame]:
    """All landed rows, and the names of the landed files that hold them."""
    newest = finished_loads(spark, f"{store}/files")[-1:]
    covered = read_loads(spark, f"{store}/files", _FILES, newest).select("file")
    recent, files = landed_since(spark, path, covered)
    if not newest:
        return recent, file_table(spark, files)
    copy = spark.read.schema(recent.schema).parquet(f"{store}/rows/load={newest[0]}")
    return copy.unionByName(recent), covered.unionByName(file_table(spark, files)).coalesce(1)


def _replace_copy(rows: DataFrame, files: DataFrame, store: str) -> None:
    number = max(finished_loads(rows.sparkSession, f"{store}/files"), default=0) + 1
    write_load(rows, f"{store}/rows", number)
    write_load(files, f"{store}/files", number)
