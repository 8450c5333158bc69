"""The manifest against a plain tree of lists, on rows made up for the tests."""

import hashlib
import itertools
import random

from pyspark.sql import functions as F

from shelfprice.llm.merkle import folded_root, leaf_digest, manifest, proof_digest

SCHEMA = "doc_id long, source string, text string, tree int"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[str]]:
    """The root of ``nodes`` and the joined siblings of each, by plain recursion."""
    if len(nodes) == 1:
        return nodes[0], [""]
    runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
    root, above = climb([digest("".join(run)) for run in runs])
    own = ["".join(run[:i] + run[i + 1 :]) + above[k] for k, run in enumerate(runs) for i in range(len(run))]
    return root, own


def expected(rows: list[tuple]) -> dict:
    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    by_source = lambda r: (r[1] is not None, (r[1] or "").encode())
    leaf = lambda r: digest(field(r[0]) + field(r[1]) + field(r[2]))
    ordered = sorted(rows, key=lambda r: (*by_source(r), r[0] is not None, r[0] or 0, leaf(r)))
    sources = [list(group) for _, group in itertools.groupby(ordered, key=by_source)]
    trees = [climb([leaf(r) for r in group]) for group in sources]
    root, above = climb([subroot for subroot, _ in trees]) if trees else ("", [])
    found = [
        (r[0], leaf(r), subroot, root, digest(proof + upper))
        for group, (subroot, proofs), upper in zip(sources, trees, above)
        for r, proof in zip(group, proofs)
    ]
    return sorted(found, key=repr)


def test_manifest_equals_a_plain_tree(spark):
    draw = random.Random(3)
    sizes = {"hot": 5000, "b": 257, "c": 256, "d": 17, "é": 16, "one": 1, None: 33, "": 2} | {f"s{i}": 1 for i in range(20)}
    ids = iter(draw.sample(range(10**6), 20_000))
    rows = [(next(ids), source, "x" * draw.randrange(9) + "ü", 0) for source, n in sizes.items() for _ in range(n)]
    rows += [(None, "b", None, 0), (5, "b", "twice", 0), (5, "b", "twice", 0), (5, "b", "other", 0), (6, "d", "", None)]
    draw.shuffle(rows)
    for some in (rows, rows[:1], []):
        table = spark.createDataFrame(some, SCHEMA).withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("source"), F.col("text")))
        proved = manifest(table).withColumn("folded", folded_root(F.col("leaf"), F.col("siblings")))
        found = proved.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("siblings")), "folded", "tree").collect()
        assert sorted([tuple(r)[:5] for r in found], key=repr) == expected(some)
        assert all(r.folded == r.root for r in found)


def test_changed_rows_lead_to_another_root(spark):
    rows = [(i, "news" if i % 3 else None, f"text {i}", 0) for i in range(700)]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("text")))
    table = table.withColumn("held", leaf_digest(F.col("doc_id"), F.when(F.col("doc_id") != 50, F.col("text"))))
    found = manifest(table).where(folded_root(F.col("held"), F.col("siblings")) != F.col("root"))
    assert [r.doc_id for r in found.collect()] == [50]
