"""Approximate nearest neighbours by stable projections to a few dimensions.

Gaussian projections keep distances in the sense that the squared projected
distance of two vectors, over their squared distance, follows a chi-square law with
as many degrees of freedom as there are projections.  Neighbours are therefore
visited in the order of their projected distance, on a kd-tree, and verified on
the original vectors.  The search stops once a vector as near as the k-th best so
far would, with probability ``confidence``, have been projected nearer than all that
is left.

The top of the kd-tree deals all vectors to cells that fit in one task.  A query is
first answered in its own cell; the distance found there says which other cells
the stopping test still leaves open, and only those are searched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfprice.llm.chi_square import quantile
from shelfprice.session import cut_lineage, ship_package

PROJECTIONS = 8
#: Vectors searched together in one task.
CELL_ROWS = 10_000
#: The cells are fitted on about this many projected vectors.
SAMPLE_ROWS = 50_000
_LEAF_ROWS = 64


class KdTree:
    """Median splits of points down to ``2**depth`` boxes."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = depth
        self.axis = np.zeros(1 << depth, np.int64)
        self.value = np.zeros(1 << depth)
        self.low = np.full((1 << depth, points.shape[1]), -np.inf)
        self.high = np.full((1 << depth, points.shape[1]), np.inf)
        self._split(1, points, self.low[0].copy(), self.high[0].copy())

    def _split(self, node: int, points: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        if node >= 1 << self.depth:
            self.low[node - (1 << self.depth)], self.high[node - (1 << self.depth)] = low, high
            return
        axis = int(np.argmax(np.ptp(points, axis=0))) if len(points) else 0
        value = float(np.median(points[:, axis])) if len(points) else 0.0
        self.axis[node], self.value[node] = axis, value
        right = points[:, axis] > value
        for child, part in ((2 * node, ~right), (2 * node + 1, right)):
            ends = low.copy(), high.copy()
            ends[1 - child % 2][axis] = value
            self._split(child, points[part], *ends)

    def box_of(self, points: np.ndarray) -> np.ndarray:
        """Number of the box that each point lies in."""
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (points[np.arange(len(points)), self.axis[node]] > self.value[node])
        return node - (1 << self.depth)

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Smallest squared distance of a point to every box."""
        return (np.maximum(np.maximum(self.low - point, point - self.high), 0) ** 2).sum(axis=1)


class CellIndex:
    """The vectors of one cell, searched in the order of their projected distance."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, vectors: np.ndarray):
        self._tree = KdTree(points, max(0, math.ceil(math.log2(len(ids) / _LEAF_ROWS))))
        leaf = self._tree.box_of(points)
        order = np.argsort(leaf, kind="stable")
        self._ends = np.searchsorted(leaf[order], np.arange(len(self._tree.low) + 1))
        self._ids, self._points, self._vectors = ids[order], points[order], vectors[order].astype(np.float64)

    def nearest(self, point: np.ndarray, vector: np.ndarray, k: int, stop: float, bound: float) -> list[tuple[int, float]]:
        """Up to ``k`` (id, distance) found, nearest first, ties to smaller ids.

        ``bound`` is a distance within which ``k`` vectors are known already.
        """
        away = self._tree.distances(point)
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        for leaf in np.argsort(away, kind="stable"):
            if away[leaf] > stop * bound * bound:
                break
            rows = slice(self._ends[leaf], self._ends[leaf + 1])
            near = ((self._points[rows] - point) ** 2).sum(axis=1) <= stop * bound * bound
            apart = np.sqrt(((self._vectors[rows][near] - vector) ** 2).sum(axis=1))
            ids, scores = np.concatenate([ids, self._ids[rows][near]]), np.concatenate([scores, apart])
            best = np.lexsort((ids, scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k:
                bound = min(bound, scores[-1])
        return list(zip(ids.tolist(), scores.tolist()))


def _answers(cells: DataFrame, queries: DataFrame, k: int, stop: float) -> DataFrame:
    """``query, id, score`` from every cell that a query is sent to."""

    def answer(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, float]] = []
        if len(rows) and len(asked):
            index = CellIndex(rows["id"].to_numpy(), np.stack(rows["point"]), np.stack(rows["vector"]))
            for row in asked.itertuples():
                best = index.nearest(row.point, row.vector.astype(np.float64), k, stop, row.bound)
                found += [(row.query, *one) for one in best]
        return pd.DataFrame(found, columns=["query", "id", "score"])

    keys = ["cell", "part"]
    return cells.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(answer, "query long, id long, score double")


def _projected(rows: DataFrame, dimensions: int) -> DataFrame:
    """``rows`` with ``point``, the projections of ``vector``."""
    matrix = np.random.default_rng(11).standard_normal((dimensions, PROJECTIONS))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").flatten().to_numpy().reshape(-1, dimensions)
            flat = pa.array((vectors.astype(np.float64) @ matrix).ravel())
            ends = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * PROJECTIONS)
            points = pa.ListArray.from_arrays(ends, flat)
            yield pa.RecordBatch.from_arrays([*batch.columns, points], [*batch.schema.names, "point"])

    return rows.mapInArrow(project, "id long, vector array<float>, point array<double>")


def nearest_neighbours(
    vectors: DataFrame,
    is_query: str,
    k: int = 10,
    confidence: float = 0.99,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for every query.

    Queries are the rows that satisfy the SQL condition ``is_query``; candidates are all
    rows but the query's own.  ``score`` is the Euclidean distance in double precision,
    ``rank`` starts at 1 and ties go to the smaller id.  Vectors that are null, zero,
    of another length than most, or hold a null or non-finite component take no
    part.  Only the cells are fitted on a sample; every row is indexed.
    """
    ship_package(vectors.sparkSession)
    vector = F.col("vector")
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("vector"),
        F.expr(is_query).alias("asks"),
    ).where(
        F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    )
    lengths = rows.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return rows.select(
            F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias(id_col), F.lit(0.0).alias("score")
        )
    rows = rows.where(F.size(vector) == lengths["n"])
    # Of equal vectors only the smallest ids can be among the nearest of any query.
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    indexed = rows.select("id", "vector", first.alias("place")).where(F.col("place") <= k + 1)
    indexed = cut_lineage(_projected(indexed.select("id", "vector"), lengths["n"]))
    total = indexed.count()
    # The limit only guards against an uneven hash.
    drawn = F.pmod(F.xxhash64("id"), F.lit(total)) < SAMPLE_ROWS
    sample = indexed.where(drawn).select("point").limit(2 * SAMPLE_ROWS)
    points = np.array([row[0] for row in sample.collect()])
    cells = min(math.ceil(total / CELL_ROWS), SAMPLE_ROWS // 16)
    tree = KdTree(points, math.ceil(math.log2(cells)))
    # Beyond that many cells, each is dealt over several tasks.
    parts = math.ceil(total / CELL_ROWS / (1 << tree.depth))
    stop = quantile(confidence, PROJECTIONS)

    @F.pandas_udf("array<int>")
    def open_cells(point: pd.Series, bound: pd.Series) -> pd.Series:
        """The own cell without a bound, else all others that the stopping test leaves open."""
        boxes = tree.box_of(np.stack(point)) if len(point) else []
        out = []
        for own, at, near in zip(boxes, point, bound):
            cells = np.flatnonzero(tree.distances(at) <= stop * near * near)
            out.append([own] if np.isnan(near) else cells[cells != own])
        return pd.Series(out)

    def sent(queries: DataFrame) -> DataFrame:
        part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
        cell = F.explode(open_cells("point", "bound")).alias("cell")
        known = F.when(F.isnan("bound"), float("inf")).otherwise(F.col("bound")).alias("bound")
        return queries.select("query", "vector", "point", "bound", cell).select("query", "vector", "point", known, "cell", part)

    own_cell = open_cells("point", F.lit(float("nan")))[0]
    dealt = indexed.select("*", own_cell.alias("cell"), F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"))
    asking = rows.where("asks").select("id", "vector")
    # Equal query vectors are searched once.
    distinct = _projected(asking.groupBy("vector").agg(F.min("id").alias("id")).select("id", "vector"), lengths["n"])
    distinct = distinct.withColumnRenamed("id", "query").withColumn("bound", F.lit(float("nan")))
    near = cut_lineage(_answers(dealt, sent(distinct), k + 1, stop))
    bounds = _best(near, "query", k + 1).groupBy("query").agg(F.max("score").alias("far"), F.count("score").alias("n"))
    bound = F.when(F.col("n") > k, F.col("far")).otherwise(float("inf")).alias("bound")
    again = distinct.drop("bound").join(bounds, "query", "left").select("query", "vector", "point", bound)
    found = _best(near.unionByName(_answers(dealt, sent(again), k + 1, stop)), "query", k + 1)
    keys = distinct.select("query", "vector")
    answers = (
        asking.join(keys, "vector").select(F.col("id").alias("query_id"), "query").join(found, "query").where("query_id != id")
    )
    return _best(answers, "query_id", k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def _best(answers: DataFrame, query: str, k: int) -> DataFrame:
    order = F.row_number().over(Window.partitionBy(query).orderBy("score", "id"))
    return answers.withColumn("rank", order).where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id % 100 = 0")
