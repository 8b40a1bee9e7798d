"""Access to the stored tables of a quote warehouse folder.

A warehouse folder holds one Parquet table per stage: ``tickers`` (watch list),
``api_responses`` (raw polls), ``topic_messages`` (topic records with their
envelope), ``landed_quotes`` (the landing folder), ``quote_history`` (the history
table) and ``stream_offsets`` (the landing stream's progress log).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotestream.session import apply_required_conf

TABLES = ("tickers", "api_responses", "topic_messages", "landed_quotes", "quote_history",
          "stream_offsets", "events")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table; the session zone is pinned to UTC first."""
    apply_required_conf(spark)
    return spark.read.parquet(table_path(data_dir, name))


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A Parquet folder that a job of an earlier run may have written, or no rows."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
