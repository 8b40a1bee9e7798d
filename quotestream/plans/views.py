"""SQL views that dashboards query over stored quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.operators import analytics, bars, cleaning
from quotestream.sources.tables import read_table

VIEWS = ("quotes", "daily_bars", "latest_quotes")


def register_views(spark: SparkSession, landed: DataFrame) -> None:
    """Register ``quotes`` (clean quotes), ``daily_bars`` and ``latest_quotes``."""
    quotes = cleaning.clean_quotes(landed)
    quotes.createOrReplaceTempView("quotes")
    bars.daily_bars(spark.table("quotes")).createOrReplaceTempView("daily_bars")
    analytics.latest_per_symbol(spark.table("quotes")).createOrReplaceTempView("latest_quotes")


def quote_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the dashboard views and report how many rows each returns."""
    register_views(spark, read_table(spark, data_dir, "landed_quotes"))
    sizes = [spark.sql(f"SELECT '{v}' AS view, count(*) AS n_rows FROM {v}") for v in VIEWS]
    out = sizes[0]
    for s in sizes[1:]:
        out = out.unionByName(s)
    return out.select("view", F.col("n_rows").cast("bigint").alias("n_rows"))
