"""Similarity join, components and tiers against brute force on made-up rows."""

import itertools
import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfprice.operators.components import connected_components
from shelfprice.operators.similarity import _keys, jaccard_pairs, similar_groups
from shelfprice.operators.tiers import optimal_three_cuts, three_tiers

WORDS = ["arroz", "agulha", "extra", "bio", "gama", "beta", "500", "g", "1kg", "premium", "light", "o'lima"]


def _nodes(n=120, seed=1):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        k = rnd.randint(1, 7)
        toks = rnd.sample(WORDS, k)
        out.append((f"n{i:03d}", toks, rnd.choice(["g", "ml", None]), rnd.choice([1.0, 2.0])))
    return out


def test_jaccard_pairs_match_brute_force(spark):
    nodes = _nodes()
    df = spark.createDataFrame(nodes, "node string, tokens array<string>, unit string, amount double")
    got = {(r.a, r.b) for r in jaccard_pairs(df, "node", "tokens", ["unit", "amount"], 0.8).collect()}
    want = set()
    for (a, ta, ua, aa), (b, tb, ub, ab) in itertools.combinations(nodes, 2):
        sa, sb = set(ta), set(tb)
        if ua == ub and aa == ab and sa and sb and len(sa & sb) / len(sa | sb) >= 0.8:
            want.add((min(a, b), max(a, b)))
    assert got == want


def test_names_that_share_their_pack_size_only_are_not_compared(spark):
    # The pack size is rarer than any other word of all names, yet every name of its block has it.
    words = [[f"{part}{i // 20 if part == 'a' else i % 20}" for part in "ab"] for i in range(400)]
    names = [(f"{pack}-{i}", [*own, "x", "y", pack], pack) for i, own in enumerate(words) for pack in ("1kg", "2kg", "3kg")]
    df = spark.createDataFrame(names, "id string, tokens array<string>, block string")
    keys = _keys(df, Fraction(4, 5))
    met = keys.alias("l").join(keys.alias("r"), "key").where("l.id < r.id").select("l.id", "r.id").distinct().count()
    # Names that share both own words or one of them and a common one, not all 239,400 pairs of a block.
    assert met <= 3 * 400 * 38 / 2


def test_components_match_brute_force(spark):
    rnd = random.Random(4)
    nodes = [f"v{i:02d}" for i in range(40)]
    edges = [tuple(sorted(rnd.sample(nodes, 2))) for _ in range(30)]
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    linked = {v for edge in edges for v in edge}
    want = {v: min(u for u in nodes if find(u) == find(v)) for v in linked}
    e = spark.createDataFrame(edges, "a string, b string")
    assert {r.node: r.component for r in connected_components(e, "a", "b").collect()} == want


def test_components_of_a_long_chain(spark):
    order = random.Random(1).sample(range(300), 300)
    chain = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    found = connected_components(chain).collect()
    assert len(found) == 300 and {r.component for r in found} == {0}


def test_components_of_few_edges_take_few_tasks(spark):
    """Many partitions must not make every step over a small table as many tasks."""
    partitions, context = 40, spark.sparkContext
    settings = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    edges = spark.range(12).selectExpr("id AS src", "id + 1 AS dst")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        context.setJobGroup("few-edges", "components of few edges")
        found = connected_components(edges).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {tuple(r) for r in found} == {(i, 0) for i in range(13)}
    status = context.statusTracker()
    stages = {s for job in status.getJobIdsForGroup("few-edges") for s in status.getJobInfo(job).stageIds}
    tasks = sum(info.numCompletedTasks for s in stages if (info := status.getStageInfo(s)))
    assert tasks < 30 * partitions


def _brute_cuts(values, weights):
    best = None
    m = len(values)
    for i in range(1, m - 1):
        for j in range(i + 1, m):
            cost = 0.0
            for a, b in ((0, i), (i, j), (j, m)):
                w = weights[a:b]
                x = values[a:b]
                mean = np.sum(w * x) / np.sum(w)
                cost += float(np.sum(w * (x - mean) ** 2))
            if best is None or cost < best[0] - 1e-12:
                best = (cost, i, j)
    return best[1], best[2]


@pytest.mark.parametrize("seed", range(6))
def test_optimal_cuts_match_brute_force(seed):
    rnd = np.random.default_rng(seed)
    values = np.unique(np.round(rnd.lognormal(0, 1, size=rnd.integers(3, 25)), 2))
    if len(values) < 3:
        values = np.array([1.0, 2.0, 3.0])
    logs = np.log(values)
    weights = rnd.integers(1, 4, size=len(values)).astype(float)
    assert optimal_three_cuts(logs, weights) == _brute_cuts(logs, weights)


def test_optimal_cuts_of_many_values():
    values = np.unique(np.random.default_rng(3).lognormal(0, 1, 90))
    weights = np.random.default_rng(4).integers(1, 9, len(values)).astype(float)
    assert optimal_three_cuts(np.log(values), weights) == _brute_cuts(np.log(values), weights)


def test_three_tiers_groups(spark):
    rows = [("a", f"p{i}", v) for i, v in enumerate([1.0, 1.1, 1.2, 5.0, 5.5, 20.0, 21.0])]
    rows += [("b", "q1", 1.0), ("b", "q2", 1.0), ("b", "q3", 2.0)]  # only two distinct values
    df = spark.createDataFrame(rows, "g string, product_id string, v double")
    got = {(r.g, r.product_id): r.tier for r in three_tiers(df, ["g"], "v", "product_id").collect()}
    assert got == {("a", "p0"): 1, ("a", "p1"): 1, ("a", "p2"): 1, ("a", "p3"): 2, ("a", "p4"): 2, ("a", "p5"): 3, ("a", "p6"): 3}


def test_similar_groups_match_brute_force(spark):
    nodes = _nodes(n=90, seed=9)
    # Repeated identical names must join one group without listing all pairs.
    nodes += [(f"r{i:02d}", ["arroz"], None, 1.0) for i in range(12)]
    df = spark.createDataFrame(nodes, "node string, tokens array<string>, unit string, amount double")
    got = {(r.node, r.label, r.group_size) for r in similar_groups(df, "node", "tokens", ["unit", "amount"], 0.8).collect()}
    parent = {n[0]: n[0] for n in nodes}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for (a, ta, ua, aa), (b, tb, ub, ab) in itertools.combinations(nodes, 2):
        sa, sb = set(ta), set(tb)
        if ua == ub and aa == ab and sa and sb and len(sa & sb) / len(sa | sb) >= 0.8:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in parent:
        members.setdefault(find(n), []).append(n)
    want = {(n, min(m), len(m)) for m in members.values() if len(m) > 1 for n in m}
    assert got == want


def test_three_tiers_leave_a_large_group_spread_out(spark):
    rows = spark.range(0, 4000, 1, 8).selectExpr("string(null) AS g", "id AS product_id", "exp(id % 3) + id % 2 / 100 AS v")
    found = three_tiers(rows, ["g"], "v", "product_id").withColumn("task", F.spark_partition_id()).collect()
    assert len(found) == 4000 and all(r.tier == r.product_id % 3 + 1 for r in found)
    assert len({r.task for r in found}) == 8
