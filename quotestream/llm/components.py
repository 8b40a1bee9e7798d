"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.llm.staging import Staging


def component_labels(links: DataFrame, staging: Staging) -> DataFrame:
    """Label every id that occurs in ``links`` with the smallest id that it can reach.

    ``links`` has columns ``a`` and ``b``; order, repeats and self links do not matter.
    Returns ``id`` and ``label`` without the ids that are their own label.  Each round
    hangs every neighbour of an id below the smallest id around it, first for larger and
    then for smaller neighbours, so long chains shrink fast and no task gathers the
    links of one id.
    """
    edges = staging.keep(_downward(links.select("a", "b")))
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = staging.keep(_rehang(both, both.where("b > a")))
        edges = staging.keep(_rehang(edges, edges, keep_centre=True))
        now = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("label"))
        before = now


def _downward(links: DataFrame) -> DataFrame:
    """Links from the larger to the smaller id, without repeats."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _rehang(around: DataFrame, moved: DataFrame, keep_centre: bool = False) -> DataFrame:
    """Link the ``b`` end of each row of ``moved`` to the smallest id around its ``a``."""
    centre = around.groupBy(F.col("a").alias("centre")).agg(F.min("b").alias("low"))
    centre = centre.withColumn("low", F.least("centre", "low"))
    hung = moved.join(centre, moved.a == centre.centre).select(F.col("b").alias("a"), F.col("low").alias("b"))
    if keep_centre:
        hung = hung.union(centre.select(F.col("centre").alias("a"), F.col("low").alias("b")))
    return _downward(hung)
