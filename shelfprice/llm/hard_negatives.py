"""Hard negatives: the nearest vectors of other labels that are still clearly less near than a positive.

Anchors are clustered.  For a cluster, all candidates are sorted once by the largest
inner product that their length and their angle to the cluster's centre allow with
any of its anchors.  Every anchor walks that one list from the top and stops as soon
as the bound certifies that nothing further down can belong to its answer, so the
answers are exact.  Anchors and candidates are dealt over tasks in blocks; only the few
best of each block are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.session import cut_lineage, ship_package

#: Anchors and candidates that meet in one task, at most about so many of each.
BLOCK_ROWS = 10_000
#: Clusters are fitted on about this many anchors; every anchor is assigned to one.
SAMPLE_ROWS = 10_000
CLUSTERS = 64
#: Candidates that a cluster's anchors take from their list at once.
_STRIDE = 512
_FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def _whole_steps(vectors: pd.Series) -> np.ndarray:
    """Components in whole steps of 1/256, rounded down."""
    return np.floor(256 * np.stack(vectors).astype(np.float64))


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(lengths > 0, lengths, 1)[:, None], lengths


def cluster_centres(vectors: np.ndarray, clusters: int) -> np.ndarray:
    """Directions that anchors gather around, by a few rounds of spherical k-means."""
    units, _ = _directions(vectors)
    centres = units[np.random.default_rng(3).choice(len(units), clusters, replace=False)]
    for _ in range(6):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = np.where(np.abs(sums).max(axis=1, keepdims=True) > 0, _directions(sums)[0], centres)
    return centres


class SharedList:
    """Candidates in the order of the most that any anchor of one cluster can score with them."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, away: np.ndarray, widest: float):
        bounds = np.linalg.norm(vectors, axis=1) * np.cos(np.maximum(away - widest, 0))
        order = np.argsort(-bounds, kind="stable")
        self._ids, self._labels, self._vectors, self._bounds = ids[order], labels[order], vectors[order], bounds[order]

    def best(
        self, anchors: np.ndarray, anchor_ids: np.ndarray, labels: np.ndarray, owner: np.ndarray,
        low: np.ndarray, high: np.ndarray, same: bool, k: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(query, id, score)`` of the ``k`` best for every query, ties to smaller ids.

        Query ``q`` belongs to anchor ``owner[q]`` and takes scores from ``low[q]`` to
        ``high[q]``, of candidates with the anchor's label (``same``) or with others.
        """
        query, ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        lengths, least = np.linalg.norm(anchors, axis=1)[owner], low.astype(np.float64)
        walking = np.flatnonzero(low <= high)
        for start in range(0, len(self._ids), _STRIDE):
            # The margin covers rounding in the bounds.
            walking = walking[lengths[walking] * self._bounds[start] * (1 + 1e-9) + 1e-3 >= least[walking]]
            if not len(walking):
                break
            rows = slice(start, start + _STRIDE)
            own, place = np.unique(owner[walking], return_inverse=True)
            found = (anchors[own] @ self._vectors[rows].T)[place]
            fits = (self._labels[rows] == labels[owner[walking], None]) == same
            fits &= self._ids[rows] != anchor_ids[owner[walking], None]
            fits &= (found >= least[walking, None]) & (found <= high[walking, None])
            kth = np.where(fits, found, -np.inf)
            if kth.shape[1] > k:
                fits &= found >= np.partition(kth, -k, axis=1)[:, -k, None]
            at, candidate = np.nonzero(fits)
            if not len(at):
                continue
            query = np.concatenate([query, walking[at]])
            ids = np.concatenate([ids, self._ids[rows][candidate]])
            scores = np.concatenate([scores, found[at, candidate]])
            order = np.lexsort((ids, -scores, query))
            query, ids, scores = query[order], ids[order], scores[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            full = rank == k - 1
            least[query[full]] = scores[full]
            query, ids, scores = query[rank < k], ids[rank < k], scores[rank < k]
        return query, ids, scores


def _walked(candidates: DataFrame, anchors: DataFrame, centres: np.ndarray, same: bool, k: int, share: tuple[int, int]) -> DataFrame:
    """The ``k`` best candidates of every block for each anchor, or for each of its positives."""

    def walk(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({c.split()[0]: np.zeros(0, np.int64) for c in _FOUND.split(", ")})]
        if len(rows) and len(asked):
            ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), _whole_steps(rows["vector"])
            wanted = _whole_steps(asked["wanted"])
            away = np.arccos(np.clip(_directions(vectors)[0] @ centres.T, -1, 1))
            apart = np.arccos(np.clip(_directions(wanted)[0] @ centres.T, -1, 1))
            nearest = apart.argmin(axis=1)
            for cluster in np.unique(nearest):
                members = asked[nearest == cluster]
                shared = SharedList(ids, labels, vectors, away[:, cluster], apart[nearest == cluster, cluster].max())
                positives = members["positives"].tolist()
                owner = np.repeat(np.arange(len(members)), [len(p) for p in positives])
                positive = np.array([p["id"] for ps in positives for p in ps], np.int64)
                score = np.array([p["score"] for ps in positives for p in ps], np.int64)
                low, high = (np.full(len(owner), -np.inf), np.full(len(owner), np.inf)) if same else (-(-score * share[0] // 100), score * share[1] // 100)
                anchor_ids = members["anchor_id"].to_numpy()
                query, hit, value = shared.best(
                    wanted[nearest == cluster], anchor_ids, members["anchor_label"].to_numpy(), owner, low, high, same, k
                )
                found.append(pd.DataFrame({
                    "anchor_id": anchor_ids[owner[query]], "positive_id": positive[query], "positive_score": score[query],
                    "id": hit, "score": value.astype(np.int64),
                }))
        return pd.concat(found)

    keys = ["part", "block"]
    return candidates.groupBy(*keys).cogroup(anchors.groupBy(*keys)).applyInPandas(walk, _FOUND)


def _best(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", order).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: str,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Scores are inner products of the vectors in whole steps of 1/256, exact up to 2**53.
    An anchor (a row that satisfies the SQL condition ``is_anchor``) has as positives its
    ``positives`` best other rows of the same label.  For each of them come the
    ``negatives`` best rows of other labels whose score lies within ``percent`` of the
    positive's, ties to the smaller id.  Rows take no part if their id or label is null,
    or if their vector is null, of another length than most, or holds a null or
    non-finite component.  Rows that repeat an anchor's id aren't its positives.
    """
    ship_package(vectors.sparkSession)
    vector = F.col("vector")
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<float>").alias("vector"), F.expr(is_anchor).alias("asks"),
    ).where(
        F.col("id").isNotNull() & F.col("label").isNotNull()
        & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    )
    lengths = rows.groupBy(F.size(vector).alias("n")).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), "n").first()
    size = lengths["n"] if lengths else 0
    rows = rows.where(F.size(vector) == size)
    asking = rows.where("asks")
    total, asked = rows.count(), asking.count()
    # The limit only guards against an uneven hash.
    drawn = asking.where(F.pmod(F.xxhash64("id"), F.lit(max(asked, 1))) < SAMPLE_ROWS).select("vector").limit(2 * SAMPLE_ROWS)
    sample = drawn.toPandas()["vector"]
    centres = cluster_centres(_whole_steps(sample), max(1, min(CLUSTERS, len(sample) // 64))) if len(sample) else np.ones((1, size))

    parts, blocks = max(1, math.ceil(total / BLOCK_ROWS)), max(1, math.ceil(asked / BLOCK_ROWS))
    part, block = (F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in (parts, blocks))
    every_part, every_block = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (parts, blocks))
    candidates = rows.select("id", "label", "vector", part.alias("part"), every_block.alias("block"))
    # Names of its own, as the two sides of a cogroup come from one table.
    own = [F.col(c).alias(name) for c, name in (("id", "anchor_id"), ("label", "anchor_label"), ("vector", "wanted"))]
    dealt = asking.select(*own, block.alias("block"), every_part.alias("part"))

    one = F.array(F.struct(F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score")))
    near = _walked(candidates, dealt.withColumn("positives", one), centres, True, positives, percent)
    chosen = cut_lineage(_best(near, ["anchor_id"], positives).select("anchor_id", "id", "score"))
    listed = chosen.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    found = _walked(candidates, dealt.join(listed, "anchor_id"), centres, False, negatives, percent)
    return _best(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
