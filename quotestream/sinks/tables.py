"""Folder and catalog-table writers.

Replacing a table's content is done by writing a complete new version folder and
then pointing the catalog table at it with one metadata update, so readers of the
table see either the old or the new content, never a half-written folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def append_folder(df: DataFrame, path: str, partition_by=None) -> None:
    """Append to a Parquet folder.  Spark's commit protocol publishes a task's files
    only once, so retried tasks add no rows twice."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by) -> None:
    """Write a partitioned Parquet folder, replacing only the partitions written."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def publish_version(spark: SparkSession, table: str, df: DataFrame, root: str,
                    files: int | None = None) -> str:
    """Write ``df`` as a new version folder under ``root`` and switch ``table`` to it.

    ``files`` sets the number of output files (by an even repartition).  Returns the
    version folder.
    """
    version = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    out = df.repartition(files) if files else df
    out.write.parquet(version)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{version}'")
    return version


def register_folder(spark: SparkSession, table: str, path: str) -> None:
    """Register an existing Parquet folder as a catalog table."""
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
