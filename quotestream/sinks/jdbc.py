"""History-table writers for a relational database over JDBC.

``append_jdbc`` appends every row (the plain load; repeated loads multiply rows).
``merge_jdbc`` stages the rows in a scratch table and inserts only absent keys in
one statement, so a rerun or a retried task cannot insert a row twice; the target
is expected to carry a unique index on the key columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

def append_jdbc(df: DataFrame, url: str, table: str, properties: dict) -> None:
    """Append all rows to ``table`` (one transaction per partition).  A table that does not
    exist gets the database's own types for text, 64-bit floats and timestamps."""
    df.write.mode("append").jdbc(url, table, properties=properties)


def load_jdbc(spark: SparkSession, df: DataFrame, url: str, table: str, properties: dict,
              keys=None) -> None:
    """Load rows into the history table.

    Without ``keys`` every row is appended (the plain load).  With ``keys`` the rows
    are first reduced to one per key, then only keys absent from the target
    (compared null-safely) are appended, so a rerun of the same load adds nothing.
    """
    if not keys:
        append_jdbc(df, url, table, properties)
        return
    rows = df.dropDuplicates(list(keys))
    existing = read_jdbc(spark, url, table, properties).select(*keys).distinct()
    cond = [rows[k].eqNullSafe(existing[k]) for k in keys]
    append_jdbc(rows.join(existing, cond, "left_anti"), url, table, properties)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict, partitions: int = 1,
              partition_column: str | None = None, lower: int = 0, upper: int = 0) -> DataFrame:
    """Read a table; with ``partition_column`` the read is split into range scans."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def merge_jdbc(spark: SparkSession, df: DataFrame, url: str, table: str, properties: dict,
               keys=("symbol", "timestamp")) -> None:
    """Stage ``df`` and insert its rows whose key the target lacks, in one statement."""
    staging = f"{table}_staging"
    df.write.mode("overwrite").jdbc(url, staging, properties=properties)
    cols = ", ".join(df.columns)
    match = " AND ".join(f"t.{k} IS NOT DISTINCT FROM s.{k}" for k in keys)
    statement = (f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} s "
                 f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {match})")
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(statement)
        stmt.executeUpdate(f"DROP TABLE {staging}")
        conn.commit()
    finally:
        conn.close()
