"""URL filtering by lists whose entries come and go.

A dated history of list changes becomes one validity interval per stay of an entry on a
list.  A capture is then judged by the entries that were active when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def entry_intervals(changes: DataFrame) -> DataFrame:
    """Turn ``changes`` (list_name, pattern, changed_at, listed) into intervals.

    Each row of the result holds a list, a pattern, and the time from which (inclusive) and
    until which (exclusive, null: still) it was listed.  Repeated changes to the same state
    change nothing; of several changes at one time the removal counts.  Rows with a null
    in any of the four columns are ignored.
    """
    states = changes.select("list_name", F.lower("pattern").alias("pattern"), "changed_at", "listed").dropna()
    states = states.groupBy("list_name", "pattern", "changed_at").agg(F.min("listed").alias("listed"))
    ordered = Window.partitionBy("list_name", "pattern").orderBy("changed_at")
    turns = states.withColumn("before", F.lag("listed").over(ordered)).where("before IS NULL OR before != listed")
    return turns.withColumn("valid_until", F.lead("changed_at").over(ordered)).where("listed").select(
        "list_name", "pattern", F.col("changed_at").alias("valid_from"), "valid_until")


def listed_captures(captures: DataFrame, intervals: DataFrame, id_col: str = "capture_id", url_col: str = "url",
                    time_col: str = "fetched_at") -> DataFrame:
    """Find the list entries that applied to each capture when it was fetched.

    A pattern is a host, which covers its subdomains, or a host with a path, which covers
    everything below that path.  Returns ``capture_id``, ``list_names`` and ``patterns`` for
    each capture row; both are empty, never null, where nothing applied or where the URL or
    time is null.  Each row is judged by its own URL and time, also without an id or with a
    repeated one.
    """
    rows = captures.select(F.col(id_col).alias("capture_id"), F.col(url_col).alias("url"), F.col(time_col).alias("time"))
    parts = rows.where("url IS NOT NULL AND time IS NOT NULL").select(
        "url", "time",
        F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)).alias("host"),
        F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]+/([^?#]*)", 1)).alias("path"))
    labels, folders = F.split("host", r"\."), F.filter(F.split("path", "/"), lambda part: part != "")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(0), F.size(folders)),
                        lambda i: F.concat_ws("/", F.col("host"), F.when(i > 0, F.array_join(F.slice(folders, F.lit(1), i), "/"))))
    keys = parts.select("url", "time", F.explode(F.array_distinct(F.concat(hosts, paths))).alias("pattern"))
    found = keys.join(intervals, "pattern").where(
        "time >= valid_from AND (valid_until IS NULL OR time < valid_until)")
    hits = found.groupBy("url", "time").agg(F.sort_array(F.collect_set("list_name")).alias("list_names"),
                                            F.sort_array(F.collect_set("pattern")).alias("patterns"))
    nothing = F.array().cast("array<string>")
    return rows.join(hits, ["url", "time"], "left").select(
        "capture_id", F.coalesce("list_names", nothing).alias("list_names"), F.coalesce("patterns", nothing).alias("patterns"))
