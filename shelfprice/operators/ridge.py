"""Ridge regression on the words of texts, with one free level per source.

Explains a value by the level of the row's source and the weights of its words; the
weights are penalised by their squares, the levels aren't.  Spark reduces the
rows to how often two words, or a source and a word, occur together, so what is left
for one group to solve grows with its vocabulary, not with its rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts with more words are kept as they are instead of as pairs of words, whose number
#: grows with the square; the solution is the same.
WORDS_IN_PAIRS = 60


class _Normal:
    """The normal equations of one group: ``apply`` multiplies by their matrix."""

    def __init__(self, rows: pd.DataFrame):
        pairs, long = rows[rows["features"].isna()], rows[rows["features"].notna()]
        sizes = long["features"].map(len).to_numpy(np.int64)
        flat = [word for words in long["features"] for word in words]
        codes, self.names = pd.factorize(np.concatenate([pairs["a"], pairs["b"], np.array(flat, object)]))
        self._a, self._b, self._long = np.split(codes, [len(pairs), 2 * len(pairs)])
        self._n, self._long_n = pairs["n"].to_numpy(float), long["n"].to_numpy(float)
        self._row = np.repeat(np.arange(len(long)), sizes)
        same, size = self._a == self._b, len(self.names)
        self.levels = np.flatnonzero([name.startswith(" ") for name in self.names])
        self.rows = np.bincount(self._a[same], self._n[same], size) + np.bincount(self._long, self._long_n[self._row], size)
        self.right = np.bincount(self._a[same], pairs["total"].to_numpy(float)[same], size)
        self.right += np.bincount(self._long, long["total"].to_numpy(float)[self._row], size)
        penalty = np.ones(size)
        penalty[self.levels] = 0
        self.diagonal = self.rows + penalty
        self._n = np.where(same, 0, self._n)
        self._own = np.bincount(self._a[same], pairs["n"].to_numpy(float)[same], size) + penalty

    def apply(self, x: np.ndarray) -> np.ndarray:
        out = self._own * x
        out += np.bincount(self._a, self._n * x[self._b], len(x)) + np.bincount(self._b, self._n * x[self._a], len(x))
        sums = np.bincount(self._row, x[self._long], len(self._long_n)) * self._long_n
        return out + np.bincount(self._long, sums[self._row], len(x))

    def solve(self) -> np.ndarray:
        """Conjugate gradients, scaled by the diagonal, until rounding ends the progress."""
        x, left = np.zeros(len(self.right)), self.right.copy()
        scaled = left / self.diagonal
        step, size = scaled.copy(), left @ scaled
        goal = 1e-24 * size
        for _ in range(100 + 20 * len(x)):
            if size <= goal:
                break
            moved = self.apply(step)
            length = size / (step @ moved)
            x += length * step
            left -= length * moved
            scaled = left / self.diagonal
            before, size = size, left @ scaled
            step = scaled + size / before * step
        return x


def source_levels(rows: DataFrame, group: list[str], source: str, words: str, value: str) -> DataFrame:
    """``group, source, rows, level`` of every source in every group.

    ``words`` is an array of distinct words without spaces; rows with a null in it, in
    the source or in the value have to be left out before.
    """
    # No word begins with a space.
    features = F.array_sort(F.concat(F.array(F.concat(F.lit(" "), F.col(source))), F.col(words)))
    texts = rows.groupBy(*group, features.alias("features")).agg(F.count(value).alias("n"), F.sum(value).alias("total"))
    later = lambda x, i: F.transform(F.slice("features", i + 1, F.size("features")), lambda y: F.struct(x.alias("a"), y.alias("b")))
    pairs = texts.where(F.size("features") <= WORDS_IN_PAIRS).select(*group, "n", "total", F.inline(F.flatten(F.transform("features", later))))
    counts = pairs.groupBy(*group, "a", "b").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    long = texts.where(F.size("features") > WORDS_IN_PAIRS)
    together = counts.unionByName(long, allowMissingColumns=True)
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = ", ".join(f"{c} {types[c]}" for c in group) + f", {source} string, rows bigint, level double"

    def levels(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        equations = _Normal(rows)
        at, solution = equations.levels, equations.solve()
        found = {name: [value] * len(at) for name, value in zip(group, key)}
        found |= {source: [name[1:] for name in equations.names[at]], "rows": equations.rows[at].astype(np.int64), "level": solution[at]}
        return pd.DataFrame(found)

    return together.groupBy(*group).applyInPandas(levels, schema)
