"""Merkle manifests: one digest that vouches for a whole table, and a proof for each row.

Rows are the leaves of a tree per group (a source, a crawl, a shard).  In the order of their ids,
``FAN`` neighbours at a time become their parent, until one digest is left: the group's root.
The groups' roots make up a tree of the same kind, whose root stands for the table.

A node stays in the row of its first leaf.  So on every level the siblings stand a fixed number
of rows before and behind, where lag and lead columns find them: the place of a node in its run
and the length of the run mask what belongs to it, and first children hash the parents.  Blocks
of ``FAN ** LEVELS`` leaves are sorted by themselves; their roots are the leaves of the next
round.  No task holds more than its blocks, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotestream.llm.staging import Staging

#: Children of a node.
FAN = 3
#: Levels of the tree that are built within one block of leaves.
LEVELS = 6
BLOCK = FAN**LEVELS

# A generated row id holds the place within a task below this many bits.
_TASK_BITS = 33
_SIBLINGS = "array<struct<before:string,after:string>>"


def record_digest(*columns) -> Column:
    """Digest of one record: SHA-256, in lowercase hex, of its values one after another.

    A value is its length in bytes of UTF-8, a colon and its text, a null is ``-``.  So no two
    records read alike: null differs from empty text, and no value can run into the next.
    """
    values = [F.col(c) if isinstance(c, str) else c for c in columns]
    texts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")),
                        F.lit("-")) for v in values]
    return F.sha2(F.concat(*texts), 256)


def add_proofs(table: DataFrame, digest_col: str = "leaf", group_col: str = "source",
               order_col: str = "doc_id") -> DataFrame:
    """Build the manifest of ``table``, whose column ``digest_col`` holds a digest per row.

    Adds ``siblings`` (for each level from the leaf to the root, the digests before and behind
    it in its run), ``subroot`` (of the row's group) and ``root`` (of the table).  A run of one
    node has a parent too; a tree of one leaf is that leaf.  Rows with equal ids are ordered by
    their digests, so the root depends on the rows alone.  Null ids come first in their group, and
    a null group is a group of its own and comes first; the others are ordered by their bytes.
    Columns of ``table`` that are called like the added ones are replaced.  An empty table gives
    an empty one.
    """
    staging = Staging(table.sparkSession, "merkle")
    # A mark before every name keeps null apart from an empty name, and first in order.
    group = F.coalesce(F.concat(F.lit("."), F.col(group_col).cast("string")), F.lit(""))
    kept = [c for c in table.columns if c not in ("siblings", "subroot", "root")]
    leaves = staging.keep(table.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), group.alias("tree"), F.col(order_col).alias("id"),
        F.col(digest_col).alias("node")))
    leaves, most = _placed(leaves, staging)
    blocks = staging.keep(_with_siblings(staging.keep(_parents(leaves)), -(-most // BLOCK), staging))

    subroots = blocks.where("place = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("top").alias("node"))
    trees, count = _placed(staging.keep(subroots), staging)
    trees = _with_siblings(trees, count, staging).select(
        F.col("id").alias("tree"), F.col("siblings").alias("higher"), F.col("top").alias("root"))
    blocks = blocks.join(trees, "tree").select(
        "tree", "place", F.concat("siblings", "higher").alias("siblings"), F.struct(F.col("top").alias("subroot"), "root").alias("top"))
    return staging.finish(_below(leaves, blocks).select("row.*", "siblings", "top.subroot", "top.root"))


def fold(digest, siblings="siblings") -> Column:
    """The root that follows from a row's digest and its siblings: the manifest's, if the row
    is what it was."""
    return F.aggregate(siblings, F.col(digest) if isinstance(digest, str) else digest,
                       lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(siblings="siblings") -> Column:
    """One digest for all siblings of a row, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _placed(nodes: DataFrame, staging: Staging) -> tuple[DataFrame, int]:
    """Number the nodes of every tree from 0 in the order of ``id``, and add the tree's ``size``.
    Also returns the largest size.

    Ranges of the sorted table are numbered where they lie; what stands before a range follows
    from one row for each tree in each range.  Rows that are equal in all respects are dealt out
    by their number, so that many copies do not meet in one range.
    """
    ordered = ["tree", "id", "node", "copy"]
    nodes = nodes.withColumn("copy", F.monotonically_increasing_id())
    nodes = staging.keep(nodes.repartitionByRange(*ordered).sortWithinPartitions(*ordered).drop("copy").withColumn(
        "at", F.monotonically_increasing_id())).withColumn("range", F.shiftright("at", _TASK_BITS))
    runs = nodes.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    runs = staging.keep(runs.select(
        "tree", "range", (F.col("first") - F.sum("rows").over(tree.orderBy("range")) + F.col("rows")).alias("shift"),
        F.sum("rows").over(tree).alias("size")))
    most = runs.agg(F.max("size")).first()[0] or 0
    return nodes.join(runs, ["tree", "range"]).withColumn("place", F.col("at") - F.col("shift")).drop(
        "at", "range", "shift"), most


def _with_siblings(nodes: DataFrame, most: int, staging: Staging) -> DataFrame:
    """Add ``siblings`` and ``top``, the root of the tree; no tree has over ``most`` nodes."""
    if most <= 1:
        return nodes.select("*", F.array().cast(_SIBLINGS).alias("siblings"), F.col("node").alias("top"))
    blocks = staging.keep(_parents(nodes))
    return _below(nodes, _with_siblings(blocks, -(-most // BLOCK), staging))


def _parents(nodes: DataFrame) -> DataFrame:
    """The nodes that are left after ``LEVELS`` levels, one for each block."""
    return _levels(nodes.select("tree", "place", "size", "node", (F.floor(F.col("place") / BLOCK)).alias("block"))).where(
        F.col("place") % BLOCK == 0).select("tree", F.col("block").alias("place"),
                                            F.ceil(F.col("size") / BLOCK).alias("size"), "node")


def _below(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Give the nodes their siblings within their block and those of the block itself."""
    blocks = blocks.select("tree", F.col("place").alias("block"), F.col("siblings").alias("higher"), "top")
    nodes = nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).join(blocks, ["tree", "block"])
    levels = _levels(nodes)
    own = F.filter(F.array(*[F.col(f"siblings{n}") for n in range(LEVELS)]), lambda level: level.isNotNull())
    return levels.withColumn("siblings", F.concat(own, "higher")).drop(
        "block", "higher", *[f"siblings{n}" for n in range(LEVELS)])


def _levels(nodes: DataFrame) -> DataFrame:
    """Climb ``LEVELS`` levels: ``node`` becomes the highest node that starts in the row, and
    ``siblings0`` and so on are those of the row's node on each level (null above the root)."""
    block = Window.partitionBy("tree", "block").orderBy("place")
    for level in range(LEVELS):
        step = FAN**level
        slot = F.floor(F.col("place") / step) % FAN

        def neighbour(reach, distance: int, same_run: Column, step=step) -> Column:
            return F.coalesce(F.when(same_run, reach("node", distance * step).over(block)), F.lit(""))
        before = F.concat(*[neighbour(F.lag, n, slot >= n) for n in range(FAN - 1, 0, -1)])
        after = F.concat(*[neighbour(F.lead, n, slot + n < FAN) for n in range(1, FAN)])
        starts, open_run = F.col("place") % step == 0, F.col("size") > step
        nodes = nodes.withColumn("found", F.when(starts & open_run, F.struct(before.alias("before"), after.alias("after"))))
        parent = F.when(open_run, F.sha2(F.concat("node", "found.after"), 256)).otherwise(F.col("node"))
        nodes = nodes.select(
            *[c for c in nodes.columns if c not in ("node", "found")],
            F.when(F.col("place") % (step * FAN) == 0, parent).alias("node"),
            F.last("found", ignorenulls=True).over(block).alias(f"siblings{level}"))
    return nodes
