"""A Merkle manifest of a table: one digest that fixes every row, and a proof per row.

The digests of a source's rows, in the order of their ids, are joined into long hex
strings, each for an aligned block of 256 rows.  Fixed-width substrings of such a
string are the runs of 16 digests whose hash is a parent, and what flanks a
digest in its run are its siblings.  The parents of all blocks are rows of the next,
256 times smaller table, which is treated alike; so are the sources' roots at last.
No step gathers more than one block, however many rows a source has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.session import cut_lineage

RUN = 16
_DIGEST = 64
_RUN_WIDTH = RUN * _DIGEST
#: Nodes whose digests are kept in one string: two levels of the tree.
BLOCK = RUN * RUN
_PATH = "array<struct<before: string, after: string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 byte count, a colon and itself; ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proof_digest(siblings: Column) -> Column:
    """SHA-256 of all siblings, level by level, each level from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that a row's digest and its siblings lead to."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def manifest(rows: DataFrame, leaf: str = "leaf", id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``siblings``, the proof of every row.

    ``leaf`` names the column with the rows' digests.  Within a source, leaves stand in
    the order of their ids; rows that repeat an id in that of their digests.  Rows
    without an id come first, and those without a source form one of their own,
    ahead of the others.  A source with one row has its leaf as subroot.  All columns
    of ``rows`` are kept, so leave out those with long values: they are sorted along.
    """
    nodes = rows.select(
        # Sorts as the source does, and is never null.
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("tree"),
        F.col(leaf).alias("digest"),
        F.col(id_col).alias("id"),
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
    )
    by_source = _levels(_placed(nodes, ["id", "digest"]))
    subroots = by_source[-1].select(
        F.lit("").alias("tree"), F.col("top").alias("digest"), F.col("tree").alias("id"), F.struct("tree").alias("row")
    )
    together = _levels(_placed(subroots, ["id"]))
    top = together[-1].select("tree", F.lit(0).cast("long").alias("block"), F.col("top").alias("root"), F.array().cast(_PATH).alias("path"))
    sources = reduce(_one_level_down, reversed(together), top).select(
        F.col("row.tree").alias("tree"), F.lit(0).cast("long").alias("block"), "root", "path"
    )
    proved = reduce(_one_level_down, reversed(by_source), sources)
    subroot = by_source[-1].select("tree", F.col("top").alias("subroot"))
    return proved.join(subroot, "tree").select("row.*", "subroot", "root", F.col("path").alias("siblings"))


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``tree, place, total, digest, row``: places from 0 within each tree, in ``order``.

    Rows are sorted into ranges over all trees, so that a large tree lies in many;
    each range is numbered by itself, after those before it.
    """
    # Stored, so that every later step sees the same ranges.
    ranged = cut_lineage(nodes.repartitionByRange("tree", *order)).withColumn("range", F.spark_partition_id())
    before = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("n"))
    ahead = sizes.select(
        "tree", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"),
        F.sum("n").over(Window.partitionBy("tree")).alias("total"),
    )
    within = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order))
    return ranged.withColumn("within", within).join(ahead, ["tree", "range"]).select(
        "tree", (F.col("ahead") + F.col("within") - 1).alias("place"), "total", "digest", "row"
    )


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """Tables of blocks, from those of ``nodes`` to one block a tree."""
    levels = []
    while True:
        members = F.array_sort(F.collect_list(F.struct("place", "digest", "row")))
        block = F.floor(F.col("place") / BLOCK).alias("block")
        hashed = nodes.groupBy("tree", block).agg(F.first("total").alias("total"), members.alias("members"))
        hashed = hashed.withColumn("nodes", F.array_join(F.col("members.digest"), ""))
        hashed = hashed.withColumn("parents", F.when(F.col("total") > RUN, _parents(F.col("nodes"))))
        single = F.when(F.col("total") == 1, F.col("nodes"))
        top = F.coalesce(single, F.sha2(F.coalesce("parents", "nodes"), 256))
        levels.append(cut_lineage(hashed.withColumn("top", top)))
        largest = levels[-1].agg(F.max("total")).first()[0]
        if (largest or 0) <= BLOCK:
            return levels
        nodes = levels[-1].select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("total") / BLOCK).alias("total"),
            F.col("top").alias("digest"), F.struct(F.lit(0)).alias("row"),
        )


def _parents(nodes: Column) -> Column:
    """The joined digests of all runs in a string of joined digests."""
    starts = F.sequence(F.lit(1), F.length(nodes), F.lit(_RUN_WIDTH))
    return F.array_join(F.transform(starts, lambda at: F.sha2(F.substring(nodes, at, F.lit(_RUN_WIDTH)), 256)), "")


def _flanks(level: Column, index: Column) -> Column:
    """What stands before and after digest number ``index`` in its run."""
    start, inside = F.floor(index / RUN) * _RUN_WIDTH, index % RUN * _DIGEST
    at = (start + inside).cast("int")
    return F.struct(
        F.substring(level, (start + 1).cast("int"), inside.cast("int")).alias("before"),
        F.substring(level, at + _DIGEST + 1, F.lit(_RUN_WIDTH - _DIGEST) - inside.cast("int")).alias("after"),
    )


def _one_level_down(above: DataFrame, blocks: DataFrame) -> DataFrame:
    """``tree, block, row, root, path`` of a level's nodes, from those of their blocks.

    ``block`` is a node's place, which is the number of its block one level further down.
    """
    index = F.col("place") % BLOCK
    lowest = F.when(F.col("total") > 1, F.array(_flanks(F.col("nodes"), index))).otherwise(F.array().cast(_PATH))
    second = F.when(F.col("total") > RUN, F.array(_flanks(F.col("parents"), F.floor(index / RUN)))).otherwise(F.array().cast(_PATH))
    return (
        blocks.join(above.select("tree", "block", "root", "path"), ["tree", "block"])
        .select("tree", "total", "nodes", "parents", "root", "path", F.inline("members"))
        .select("tree", F.col("place").alias("block"), "row", "root", F.concat(lowest, second, "path").alias("path"))
    )
