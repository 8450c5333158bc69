"""Exact set-similarity join and groups of similar rows, as DataFrame jobs.

:func:`jaccard_pairs` finds every pair of rows whose token sets have Jaccard
similarity at least ``t`` without comparing all pairs: the tokens of a set are
ordered by how many sets of its block hold them (rarest first), and two sets with
J >= t share ``k`` tokens among the first ``|A| - ceil(t·|A|) + k`` tokens of each
(prefix filtering).  Candidates come from an equi-join on combinations of ``k``
such tokens, so names that have only their pack size or their brand in common
never meet.  Those that can still be similar are then verified exactly.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .components import connected_components

#: Tokens that two sets share before they are compared (the ``k`` above).
SHARED = 2


def jaccard_pairs(nodes: DataFrame, id_col: str, tokens_col: str, block_cols: list[str], threshold: float) -> DataFrame:
    """Pairs ``(a, b)`` with ``a < b``, equal (null-safe) block columns and
    Jaccard similarity of their token sets >= ``threshold``."""
    t = Fraction(threshold).limit_denominator(1000)
    block = F.struct(F.lit(0), *[F.col(c).cast("string") for c in block_cols])
    sets = nodes.select(
        F.col(id_col).alias("id"), block.alias("block"), F.array_distinct(tokens_col).alias("tokens")
    ).where(F.size("tokens") > 0)
    keys = _keys(sets, t)
    n, m = F.col("l.n"), F.col("r.n")
    # Tokens ahead of the shared ones are in one of the two sets only.
    most = F.least(n - F.col("l.ahead"), m - F.col("r.ahead"))
    candidates = (
        keys.alias("l")
        .join(keys.alias("r"), "key")
        .where(F.col("l.id") < F.col("r.id"))
        .where(most * (t.numerator + t.denominator) >= (n + m) * t.numerator)
        .select(F.col("l.id").alias("a"), F.col("r.id").alias("b"))
        .distinct()
    )
    left = sets.select(F.col("id").alias("a"), F.col("block").alias("_ba"), F.col("tokens").alias("_ta"))
    right = sets.select(F.col("id").alias("b"), F.col("block").alias("_bb"), F.col("tokens").alias("_tb"))
    scored = candidates.join(left, "a").join(right, "b").where(F.col("_ba").eqNullSafe(F.col("_bb")))
    inter = F.size(F.array_intersect("_ta", "_tb"))
    union = F.size(F.array_union("_ta", "_tb"))
    return scored.where(inter * t.denominator >= union * t.numerator).select("a", "b")


def _keys(sets: DataFrame, t: Fraction) -> DataFrame:
    """``key, id, n, ahead``: the pairs of tokens in which similar sets meet.

    ``n`` is the size of the set and ``ahead`` the number of its tokens that come before
    the second of the pair and are not part of it."""
    # Only sets of one block are compared, so a token is rare or common within its block.
    tokens = sets.select("id", F.explode("tokens").alias("token"), "block").select(
        "id", F.xxhash64("block", "token").alias("token")
    )
    common = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    ranked = (
        tokens.join(common, "token")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "token"))).alias("order"))
    )
    n = F.col("n")
    # ceil(t·n) with exact integer arithmetic.
    need = F.floor((n * t.numerator + (t.denominator - 1)) / t.denominator)
    # Tokens of no other set come first; they are left out and only counted.
    prefix = (n - need + SHARED - (n - F.size("order"))).cast("int")
    # A token that all sets have fills up those with one token only.
    filled = F.concat(F.transform("order", lambda item: item["token"]), F.array(F.lit(0).cast("long")))
    lone = n - F.size("order")
    firsts = (
        sets.select("id", F.size("tokens").alias("n"))
        .join(ranked, "id")
        .select("id", "n", lone.alias("lone"), F.when(prefix >= SHARED, F.slice(filled, F.lit(1), prefix)).alias("prefix"))
        .select("*", F.posexplode("prefix").alias("place", "one"))
    )
    later = F.slice("prefix", F.col("place") + 2, F.size("prefix"))
    return firsts.select("id", "n", "lone", "place", "one", F.posexplode(later).alias("gap", "two")).select(
        F.xxhash64("one", "two").alias("key"), "id", "n", (F.col("lone") + F.col("place") + F.col("gap")).alias("ahead")
    )


def similar_groups(
    nodes: DataFrame, id_col: str, tokens_col: str, block_cols: list[str], threshold: float
) -> DataFrame:
    """``(node, label, group_size)`` for every node linked to at least one
    other: links join nodes with equal (null-safe) block columns and token-set
    Jaccard similarity >= ``threshold``; ``label`` is the smallest node id of
    the connected component.

    Nodes with identical token sets and blocks are collapsed to one
    representative first and attached to it as a star, so repeated names
    never produce all pairs; the similarity join runs between distinct sets
    only."""
    keyed = nodes.select(
        F.col(id_col).alias("node"),
        F.array_sort(F.array_distinct(tokens_col)).alias("_set"),
        *block_cols,
    ).where(F.size("_set") > 0)
    group_keys = ["_set"] + block_cols
    blocks = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")).alias(f"_k{i}") for i, c in enumerate(block_cols)]
    nulls = [F.col(c).isNull().alias(f"_z{i}") for i, c in enumerate(block_cols)]
    keyed = keyed.select("node", "_set", *block_cols, *blocks, *nulls)
    join_keys = ["_set"] + [f"_k{i}" for i in range(len(block_cols))] + [f"_z{i}" for i in range(len(block_cols))]
    reps = keyed.groupBy(*join_keys).agg(F.min("node").alias("rep"), F.first(F.struct(*block_cols)).alias("_b"))
    stars = keyed.join(reps.select(*join_keys, "rep"), join_keys).where(F.col("node") != F.col("rep")).select(
        F.col("rep").alias("a"), F.col("node").alias("b")
    )
    distinct_sets = reps.select("rep", "_set", *[F.col(f"_b.{c}").alias(c) for c in block_cols])
    pairs = jaccard_pairs(distinct_sets, "rep", "_set", block_cols, threshold)
    edges = cut_lineage(stars.unionByName(pairs))
    labels = connected_components(edges, "a", "b").withColumnRenamed("component", "label")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("node", "label", "group_size")
