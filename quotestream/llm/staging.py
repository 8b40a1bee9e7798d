"""Intermediate tables of one job run, kept on the shared storage of the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotestream.session import new_run_dir


#: Bytes of rows that travel to a Python worker at once; long texts would otherwise fill it.
BATCH_BYTES = 4 * 2**20


def limit_batches(spark: SparkSession) -> None:
    """Bound the memory that a batch of texts takes in a Python worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


class Staging:
    """Writes intermediate tables to a folder of its own under ``spark.checkpoint.dir``.

    A written table cuts the lineage: branches that reuse it read it instead of computing
    it again, and a lost executor costs no more than the tasks that it was running.
    ``clear`` removes the folder once nothing reads from it any more.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        limit_batches(spark)
        self.path = new_run_dir(spark, label)
        self.tables = 0

    def keep(self, table: DataFrame) -> DataFrame:
        """Write ``table`` and return the written copy."""
        path = f"{self.path}/{self.tables}"
        self.tables += 1
        table.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)

    def finish(self, result: DataFrame) -> DataFrame:
        """Write ``result`` to a folder of its own, remove the intermediate tables and
        return the written copy."""
        path = f"{self.path}-result"
        result.write.option("compression", "zstd").parquet(path)
        self.clear()
        return self.spark.read.schema(result.schema).parquet(path)

    def clear(self) -> None:
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
