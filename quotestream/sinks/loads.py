"""Numbered loads: parts of a table that are written once each, whatever fails in between.

A load writes a folder of its own, ``<table>/load=<number>``.  It counts from the moment that
Spark has finished the folder; until then readers leave it out, and repeating the load replaces
what a failed attempt left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def finished_loads(spark: SparkSession, table: str) -> list[int]:
    """The numbers of all finished loads of a table, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/load=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(int(status.getPath().getParent().getName().removeprefix("load=")) for status in found or [])


def write_load(rows: DataFrame, table: str, load: int, partition_by=()) -> None:
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{table}/load={load}")


def read_loads(spark: SparkSession, table: str, schema: str, loads: list[int] | None = None) -> DataFrame:
    """The rows of the given loads (all finished ones by default) with their ``load``."""
    loads = finished_loads(spark, table) if loads is None else loads
    if not loads:
        return spark.createDataFrame([], f"{schema}, load int")
    return spark.read.schema(f"{schema}, load int").parquet(table).where(F.col("load").isin(loads))
