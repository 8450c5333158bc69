"""Near-duplicate vectors, by counting collisions of one-dimensional projections.

Two vectors collide in a projection if one lies in a window centred on the other.
Near copies collide in most of many projections and others in few, so only
pairs with a high enough count are verified on the vectors themselves.

* Pairs are counted in cells only, or their number would grow with the square of the
  table.  A cell is what several projections, each sorted and cut at its
  median, leave together.  Several independent sets of cells catch what one parts.
* The number of sets and the least count are calibrated: on a sample of the
  vectors, each with a partner made at exactly the least cosine, both must keep all
  but a thousandth of the pairs.
* Crowds, large groups of near copies, are found on the same sample.  All that
  lies within half the largest distance around a crowd's centre is linked with
  each other, which needs no pairs.  Only vectors near such a ball meet its members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.operators.components import connected_components
from shelfprice.session import cut_lineage, release_shuffles, ship_package

#: Projections whose collisions are counted.
COUNTED = 32
#: Share of the pairs at exactly the least cosine that each calibrated step may lose.
LOSS = 0.0005
#: Vectors that an average cell holds, and those above which a cell is dealt over tasks.
CELL_ROWS, BLOCK_ROWS = 1000, 4000
#: Vectors on which crowds, medians, cells and counts are fitted; all are compared.
SAMPLE_ROWS = 8000
#: A group with fewer vectors in the sample is no crowd.
_CROWD_SAMPLE = 20
#: Sets of cells whose rows are shuffled at once.
_SETS_TOGETHER = 4
#: Codes are bytes, and so is the difference of two of them; a window takes differences up to ``_STEPS``.
_LIMIT, _STEPS = 63, 12
_ENTRY = "id long, copies long, vector array<float>, code binary, cells array<int>, crowd int, visits array<int>"


class Projections:
    """Everything that is fitted on the sample: cells, windows, the least count and crowds."""

    def __init__(self, sample: np.ndarray, total: int, cosine: float):
        draw = np.random.default_rng(23)
        dimensions = sample.shape[1]
        self.far = math.sqrt(2 - 2 * cosine)
        # A projection's window takes differences up to 1.5 times the largest distance.
        self.counted = draw.standard_normal((dimensions, COUNTED)) * (_STEPS / (1.5 * self.far))
        noise = draw.standard_normal(sample.shape)
        noise -= (noise * sample).sum(axis=1, keepdims=True) * sample
        noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-300)
        partners = cosine * sample + math.sqrt(1 - cosine * cosine) * noise
        hits = (np.abs(self.codes(sample) - self.codes(partners)) <= _STEPS).sum(axis=1)
        self.least = int(np.sort(hits)[int(LOSS * len(hits))])
        cuts = max(0, math.ceil(math.log2(total / CELL_ROWS)))
        self.cuts: list[tuple[np.ndarray, np.ndarray]] = []
        missed = np.ones(len(sample), bool)
        while not self.cuts or missed.mean() > LOSS:
            directions = draw.standard_normal((dimensions, cuts))
            self.cuts.append((directions, np.median(sample @ directions, axis=0)))
            missed &= self._cell(sample, -1) != self._cell(partners, -1)
        self.radius = self.far / 2 - 1e-6
        self.centres = self._crowds(sample.astype(np.float32))

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Projections in steps; nothing beyond the ends is lost, as it only moves closer."""
        return np.clip(np.round(vectors @ self.counted), -_LIMIT, _LIMIT).astype(np.int16)

    def _cell(self, vectors: np.ndarray, number: int) -> np.ndarray:
        directions, medians = self.cuts[number]
        return (vectors @ directions > medians) @ (1 << np.arange(len(medians)))

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        return np.stack([self._cell(vectors, i) for i in range(len(self.cuts))], axis=1).astype(np.int32)

    def _crowds(self, sample: np.ndarray) -> np.ndarray:
        """Centres of the groups that hold many vectors of the sample, densest first."""
        # Members of a ball lie about this far from each other.
        near = np.concatenate([sample[i : i + 500] @ sample.T >= 1 - self.radius**2 for i in range(0, len(sample), 500)])
        density, centres = near.sum(axis=1), []
        while density.max() >= _CROWD_SAMPLE:
            first = int(density.argmax())
            centre = sample[near[first] & (density > 0)].mean(axis=0).astype(np.float64)
            centre /= np.linalg.norm(centre)
            gone = (self.apart(sample, centre[None])[:, 0] <= self.radius) & (density > 0)
            if gone.sum() >= _CROWD_SAMPLE:
                centres.append(centre)
            gone[first] = True
            density = density - near[:, gone].sum(axis=1)
            density[gone] = 0
            density[density < 0] = 0
        return np.array(centres).reshape(-1, sample.shape[1])

    def apart(self, vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * (vectors @ centres.T), 0))

    def placed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds codes, cells, the own crowd and the crowds whose members may be linked."""
        for batch in batches:
            if not batch.num_rows:
                continue
            units = _unit(batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1))
            crowd, visits = np.full(len(units), -1), [[]] * len(units)
            if len(self.centres):
                away = self.apart(units, self.centres)
                crowd = np.where(away.min(axis=1) <= self.radius, away.argmin(axis=1), -1)
                # Of two crowds, the members of the later one visit the earlier one.
                close = away <= self.far + self.radius + 1e-6
                close &= (crowd[:, None] < 0) | (np.arange(len(self.centres)) < crowd[:, None])
                visits = [np.flatnonzero(row) for row in close]
            codes = [row.tobytes() for row in self.codes(units).astype(np.int8)]
            added = [
                pa.array(codes, pa.binary()), pa.array(list(self.cells(units)), pa.list_(pa.int32())),
                pa.array(crowd, pa.int32()), pa.array(visits, pa.list_(pa.int32())),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "code", "cells", "crowd", "visits"])


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    # Scaled first, so that no square overflows or vanishes.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class _Side:
    """Vectors that meet in a task, sorted along the first projection."""

    def __init__(self, rows: pd.DataFrame):
        codes = np.frombuffer(b"".join(rows["code"]), np.int8).reshape(-1, COUNTED)
        order = np.argsort(codes[:, 0], kind="stable")
        self.first = codes[order, 0].astype(np.int64)
        self.codes = np.ascontiguousarray(codes[order].T).view(np.uint8)
        self.units = _unit(np.stack(rows["vector"]))[order]
        self.cells = np.stack(rows["cells"])[order]
        self.ids, self.copies = rows["id"].to_numpy()[order], rows["copies"].to_numpy()[order]


def _linked(left: _Side, right: _Side, least: int, cosine: float, earlier: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked pairs; those that met in one of the ``earlier`` sets are left out."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for start in range(0, len(left.ids), 256):
        rows = slice(start, min(start + 256, len(left.ids)))
        # A near pair differs by more than 2.7 windows in no more than one case in 20,000.
        low = start if left is right else np.searchsorted(right.first, left.first[start] - 2.7 * _STEPS)
        high = np.searchsorted(right.first, left.first[rows.stop - 1] + 2.7 * _STEPS, "right")
        counts = np.zeros((rows.stop - start, max(high - low, 0)), np.uint8)
        for own, other in zip(left.codes, right.codes):
            counts += (other[None, low:high] - (own[rows] - np.uint8(_STEPS))[:, None]) <= 2 * _STEPS
        a, b = np.nonzero(counts >= least)
        a, b = a + start, b + low
        if left is right:
            a, b = a[a < b], b[a < b]
        for i in range(0, len(a), 1 << 16):
            x, y = a[i : i + (1 << 16)], b[i : i + (1 << 16)]
            new = np.einsum("ij,ij->i", left.units[x], right.units[y]) >= cosine
            new &= ~(left.cells[x, :earlier] == right.cells[y, :earlier]).any(axis=1)
            found.append((x[new], y[new]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _smallest(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes the smallest one that the links ``a``-``b`` lead to."""
    label, before = np.arange(size), None
    while before is None or (label != before).any():
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
    return label


def _links(entries: DataFrame, fitted: Projections, cosine: float) -> DataFrame:
    """``id, links, other``: how many vectors each is linked with, and one that its links lead to."""
    least = fitted.least

    def links(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        left = _Side(rows[rows["side"] == 0])
        right = _Side(rows[rows["side"] == 1]) if (rows["side"] == 1).any() else left
        alone = key[0] < 0 and left is right
        a, b = (np.zeros(0, np.int64),) * 2 if alone else _linked(left, right, least, cosine, max(key[0], 0))
        ids, copies = left.ids, left.copies
        if left is not right:
            b = b + len(ids)
            ids, copies = np.concatenate([ids, right.ids]), np.concatenate([copies, right.copies])
        count = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        some = count > 0
        other = ids[_smallest(len(ids), a, b)]
        return pd.DataFrame({"id": ids[some], "links": count[some].astype(np.int64), "other": other[some]})

    return entries.groupBy("set", "cell", "i", "j").applyInPandas(links, "id long, links long, other long")


def _dealt(entries: DataFrame) -> DataFrame:
    """``entries`` with ``i`` and ``j``: any two rows of a cell that must meet do so in one task.

    Rows of ``side`` 0 meet those of side 1, or each other in a cell that has no others.
    """
    keys = ["set", "cell"]
    on = [F.sum((F.col("side") == side).cast("long")) for side in (0, 1)]
    parts = [F.ceil(n / BLOCK_ROWS).cast("int").alias(f"parts{side}") for side, n in enumerate(on)]
    large = cut_lineage(entries.groupBy(*keys).agg(*parts).where("parts0 > 1 OR parts1 > 1"))
    known = [F.coalesce(f"parts{side}", F.lit(1)) for side in (0, 1)]
    own = F.pmod(F.xxhash64("id"), F.when(F.col("side") == 0, known[0]).otherwise(known[1])).cast("int")
    visited = F.col("set") < 0
    others = F.when(visited & (F.col("side") == 0), F.greatest(known[1], F.lit(1))).otherwise(known[0])
    met = entries.join(large, keys, "left").withColumn("own", own).withColumn("o", F.explode(F.sequence(F.lit(0), others - 1)))
    among = [F.least("own", "o"), F.greatest("own", "o"), (F.col("own") > F.col("o")).cast("int")]
    between = [F.when(F.col("side") == 0, F.col("own")).otherwise(F.col("o")), F.when(F.col("side") == 0, F.col("o")).otherwise(F.col("own")), F.col("side")]
    return met.select(
        *keys, "id", "copies", "vector", "code", "cells",
        *[F.when(visited, b).otherwise(a).alias(name) for name, a, b in zip(("i", "j", "side"), among, between)],
    )


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row.

    Two vectors are linked if their cosine, in double precision, is at least ``cosine``.
    Nearly all such pairs are found, and no others.  ``component_id`` is the smallest
    id that links lead to, the own one included, and ``kept`` says whether it is the
    own one.  Vectors that are null, zero, of another length than most, or hold a
    null or non-finite component are linked with nothing, nor are rows without an
    id, which are kept.  Rows that repeat an id share their links.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vector = F.col("vector")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("vector"))
    valid = rows.where(
        F.col("id").isNotNull()
        & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    )
    lengths = valid.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    everyone = rows.select("id")
    if lengths is None:
        return _result(everyone.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component")), id_col)
    valid = valid.where(F.size(vector) == lengths["n"])
    # Equal vectors are compared once.
    distinct = valid.groupBy("vector").agg(F.min("id").alias("id"), F.count("id").alias("copies")).select("id", "copies", "vector")
    distinct = cut_lineage(distinct)
    total = distinct.count()
    # The limit only guards against an uneven hash.
    drawn = distinct.where(F.pmod(F.xxhash64("id"), F.lit(total)) < SAMPLE_ROWS).select("vector").limit(2 * SAMPLE_ROWS)
    sample = drawn.toPandas()["vector"]
    fitted = Projections(_unit(np.stack(sample if len(sample) else [distinct.first()["vector"]])), total, cosine)
    placed = cut_lineage(distinct.mapInArrow(fitted.placed, _ENTRY))

    crowds = placed.where("crowd >= 0").groupBy("crowd").agg(F.min("id").alias("other"), F.sum("copies").alias("members"))
    together = placed.join(F.broadcast(crowds), "crowd").select("id", (F.col("members") - F.col("copies")).alias("links"), "other")
    visitors = placed.select("*", F.explode("visits").alias("cell"), F.lit(1).alias("side"))
    hosts = placed.where("crowd >= 0").select("*", F.col("crowd").alias("cell"), F.lit(0).alias("side"))
    visited = visitors.select("cell").distinct()
    meetings = hosts.join(F.broadcast(visited), "cell", "left_semi").unionByName(visitors).withColumn("set", F.lit(-1))
    found = [together, cut_lineage(_links(_dealt(meetings), fitted, cosine))]
    for first in range(0, len(fitted.cuts), _SETS_TOGETHER):
        sets = F.array(*[F.lit(i) for i in range(first, min(first + _SETS_TOGETHER, len(fitted.cuts)))])
        entries = placed.where("crowd < 0").withColumn("set", F.explode(sets))
        entries = entries.select("*", F.col("cells")[F.col("set")].alias("cell"), F.lit(0).alias("side"))
        found.append(cut_lineage(_links(_dealt(entries), fitted, cosine)))
        release_shuffles(spark)
    links = cut_lineage(reduce(DataFrame.unionByName, found))

    components = connected_components(links, "id", "other").withColumnRenamed("node", "id")
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    of_distinct = distinct.join(counted, "id", "left").join(components, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    linked = valid.join(of_distinct, "vector").where("n_links > 0").groupBy("id").agg(
        F.max("n_links").alias("n_links"), F.min("component").alias("component")
    )
    own = F.coalesce("component", "id").alias("component")
    return _result(everyone.join(linked, "id", "left").select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own), id_col)


def _result(rows: DataFrame, id_col: str) -> DataFrame:
    kept = F.col("id").eqNullSafe(F.col("component")).alias("kept")
    return rows.select(F.col("id").alias(id_col), "n_links", F.col("component").alias("component_id"), kept)


def deduplicated_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.95 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
