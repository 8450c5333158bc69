"""Near-duplicate vectors and hard negatives against all pairs, on vectors made up for the tests."""

import numpy as np
import pytest

from shelfprice.llm import hard_negatives, vector_dedup
from shelfprice.llm.vector_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, cell int"


def crowded_vectors(rng) -> np.ndarray:
    """Near copies in small and large groups, some of them at the edge of being linked."""
    centres = rng.normal(size=(400, 24))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    groups = [centres[i] + 0.03 * rng.normal(size=(n, 24)) for i, n in enumerate([700, 90, 40, 9, 5, 2, 2])]
    groups += [centres[7] + 0.05 * rng.normal(size=(400, 24)), np.repeat(centres[8:9], 300, axis=0), centres[9:]]
    return (np.concatenate(groups) * rng.uniform(0.5, 3, (1939, 1))).astype(np.float32)


def all_pairs(vectors: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    exact = vectors.astype(np.float64)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    linked = exact @ exact.T >= cosine
    label, before = np.arange(len(exact)), None
    while before is None or (label != before).any():
        before, label = label, np.where(linked, label, len(exact)).min(axis=1)
    return linked.sum(axis=1) - 1, label


@pytest.mark.parametrize("block", [4000, 150])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", block)
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", 300)
    vectors = crowded_vectors(np.random.default_rng(5))
    np.random.default_rng(6).shuffle(vectors)
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0] * 3]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(5000 + i, v, 0) for i, v in enumerate(odd)]
    found = near_duplicate_vectors(spark.createDataFrame(rows + [(None, [1.0] * 24, None)], SCHEMA)).collect()
    assert len(found) == len(rows) + 1
    by_id = {r.vec_id: r for r in found}
    assert all(by_id[5000 + i][1:] == (0, 5000 + i, True) for i in range(len(odd)))
    assert by_id[None][1:] == (0, None, True)
    links, component = all_pairs(vectors, 0.95)
    mine = np.array([by_id[i].n_links for i in range(len(vectors))])
    assert (mine <= links).all() and mine.sum() >= 0.998 * links.sum()
    assert np.mean([by_id[i].component_id == component[i] for i in range(len(vectors))]) >= 0.998
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_no_and_few_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_vectors(empty).count() == 0
    rows = [(7, [1.0, 0.0], 0), (3, [1.0, 0.0], 0), (3, [1.0, 0.01], 0), (9, [0.0, 1.0], 0)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id, r.component_id, r.kept) for r in found) == [(3, 3, True), (3, 3, True), (7, 3, False), (9, 9, True)]


def plain_negatives(rows: list[tuple]) -> list[tuple]:
    """Hard negatives of every seventh row, by scoring all rows."""
    usable = [(i, label, np.floor(256 * np.float32(v).astype(np.float64))) for i, label, v in rows if label is not None]
    ids, labels = np.array([r[0] for r in usable]), np.array([r[1] for r in usable])
    scores = np.stack([r[2] for r in usable]) @ np.stack([r[2] for r in usable]).T
    found = []
    for a in np.flatnonzero(ids % 7 == 0):
        order = np.lexsort((ids, -scores[a]))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * scores[a, p] <= 100 * scores[a, i] <= 95 * scores[a, p]]
            found += [(ids[a], ids[p], rank, ids[n], scores[a, p], scores[a, n]) for rank, n in enumerate(fits[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [10_000, 400])
def test_hard_negatives_equal_scoring_all_rows(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(1500, 12)) + 2 * rng.normal(size=(20, 12))[rng.integers(0, 20, 1500)]
    vectors[200:600] = vectors[200]
    vectors[700] = 0
    labels = [None if i % 50 == 3 else int(x) for i, x in enumerate(rng.integers(0, 4, 1500))]
    rows = [(i, label, v.tolist()) for i, (label, v) in enumerate(zip(labels, vectors))]
    odd = [None, [], [float("inf")] * 12, [None] * 12, [1.0] * 3]
    table = spark.createDataFrame(rows + [(7000 + i, 1, v) for i, v in enumerate(odd)], "vec_id long, label int, embedding array<float>")
    found = hard_negatives.hard_negatives(table.withColumn("part", table.label), "vec_id % 7 = 0").collect()
    assert sorted(tuple(r) for r in found) == plain_negatives(rows)
    assert hard_negatives.hard_negatives(table.where("vec_id < 0"), "true").count() == 0
    assert hard_negatives.hard_negatives(table.where("vec_id < 9"), "false").count() == 0
