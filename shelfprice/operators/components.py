"""Connected components of a graph given as an edge table.

Alternates two steps until the edges stop changing (Kiveris et al., 2014):
every node hands its larger neighbours the smallest node that it knows, then
its smaller ones.  A chain halves with every round, so the rounds grow with the
logarithm of the longest path and need no limit.  Each step is a partial
aggregate joined back to the edges; no neighbour list is ever gathered, so a
node with very many edges is split like any other skewed join key.  The edges are
stored after each round, so the next one reads them in as few tasks as their size needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.session import drop_written, release_shuffles, written_table


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for every node of ``edges``.

    ``component`` is the smallest node reachable over the edges, in either
    direction.  Loops, repeated edges and edges with a null end add nothing;
    a node that only has such edges does not appear.
    """
    links = (
        edges.select(
            F.greatest(F.col(src), F.col(dst)).alias("u"), F.least(F.col(src), F.col(dst)).alias("v")
        )
        .where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
    )
    links, before = written_table(links, "links"), None
    while (state := _state(links)) != before:
        before, last = state, links
        links = written_table(_to_smaller(_to_larger(last)), "links")
        drop_written(last)
        release_shuffles(edges.sparkSession)
    roots = links.select(F.col("v").alias("node")).distinct()
    components = links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
    stored = written_table(components, "components")
    drop_written(links)
    return stored


def _pairs(*pairs: tuple[str, str]) -> Column:
    """One row ``u, v`` for each of the pairs of columns."""
    return F.inline(F.array(*[F.struct(F.col(u).alias("u"), F.col(v).alias("v")) for u, v in pairs]))


def _to_larger(links: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to its smallest neighbour or itself.

    Links may repeat, but there are never more than before.
    """
    smallest = links.select(_pairs(("u", "v"), ("v", "u"))).groupBy("u").agg(F.min("v").alias("m"))
    return links.join(smallest.withColumnRenamed("u", "v"), "v").select("u", F.least("v", "m").alias("v"))


def _to_smaller(links: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    return links.join(smallest, "u").select(_pairs(("v", "m"), ("u", "m"))).where("u != v").distinct()


def _state(links: DataFrame) -> tuple:
    """Number and order-free fingerprint of the links."""
    mixed = F.xxhash64("u", "v")
    return tuple(
        links.agg(F.count(F.lit(1)), F.bit_xor(mixed), F.sum(mixed.bitwiseAND(F.lit(0xFFFFFFFF)))).first()
    )
