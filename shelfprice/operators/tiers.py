"""Optimal split of a group's values into three contiguous tiers.

Within one group the values' natural logs are sorted and cut into three
non-empty runs, never between equal values, so that the total within-run sum
of squared deviations from the run means is smallest (the global optimum).
Among equally good cuts the leftmost first cut wins, then the leftmost second.

Runs are built over distinct values with their multiplicities and scored with
prefix sums.  The best second cut never moves left when the first moves right, so
halving the range of first cuts also splits that of second cuts, and a group of
``m`` distinct values costs O(m log m).  Only a group's distinct values and their
counts come together in one task; its rows stay where they are and get the two cuts.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package


def optimal_three_cuts(values: np.ndarray, weights: np.ndarray) -> tuple[int, int]:
    """Cut indices ``(i, j)`` over sorted distinct ``values``: runs are
    ``[0, i)``, ``[i, j)`` and ``[j, m)``."""
    m = len(values)
    s1 = np.concatenate(([0.0], np.cumsum(weights * values)))
    s2 = np.concatenate(([0.0], np.cumsum(weights * values * values)))
    w = np.concatenate(([0.0], np.cumsum(weights)))

    def cost(a, b):
        n = w[b] - w[a]
        s = s1[b] - s1[a]
        return (s2[b] - s2[a]) - s * s / n

    best = (np.inf, 1, 2)
    # Ranges of first cuts, each with the range its best second cuts lie in.
    todo = [(1, m - 2, 2, m - 1)]
    while todo:
        low, high, left, right = todo.pop()
        i = (low + high) // 2
        js = np.arange(max(left, i + 1), right + 1)
        total = cost(0, i) + cost(i, js) + cost(js, m)
        k = int(np.argmin(total))
        j = int(js[k])
        best = min(best, (float(total[k]), i, j))
        if low < i:
            todo.append((low, i - 1, left, j))
        if i < high:
            todo.append((i + 1, high, j, right))
    return best[1], best[2]


def _tier_starts(values: np.ndarray, counts: np.ndarray) -> tuple[float, float] | None:
    """Smallest values of tiers 2 and 3; None if fewer than three differ."""
    distinct, inverse = np.unique(np.log(values), return_inverse=True)
    if len(distinct) < 3:
        return None
    i, j = optimal_three_cuts(distinct, np.bincount(inverse, counts))
    return float(values[inverse == i].min()), float(values[inverse == j].min())


def three_tiers(values: DataFrame, group: list[str], value_col: str, id_col: str) -> DataFrame:
    """Tier 1 (cheapest) to 3 for every row of groups with at least three
    distinct positive values; other groups are skipped."""
    ship_package(values.sparkSession)
    rows = values.where(F.col(value_col) > 0).select(*group, id_col, value_col)
    counted = rows.groupBy(*group, F.col(value_col).cast("double").alias("_value")).agg(F.count(F.lit(1)).alias("_count"))
    keys = [f"_{name}" for name in group]
    schema = T.StructType(
        [T.StructField(key, rows.schema[name].dataType) for key, name in zip(keys, group)]
        + [T.StructField("_second", T.DoubleType()), T.StructField("_third", T.DoubleType())]
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        starts = _tier_starts(pdf["_value"].to_numpy(), pdf["_count"].to_numpy(dtype=float))
        one = pdf[group].iloc[: 1 if starts else 0].set_axis(keys, axis=1)
        second, third = starts or (0.0, 0.0)
        return one.assign(_second=second, _third=third)

    starts = counted.groupBy(*group).applyInPandas(run, schema)
    same = reduce(and_, [rows[name].eqNullSafe(starts[key]) for key, name in zip(keys, group)])
    value = F.col(value_col)
    tier = F.when(value < F.col("_second"), 1).when(value < F.col("_third"), 2).otherwise(3)
    # One small row per group, so a large group is not gathered for the join either.
    return rows.join(F.broadcast(starts), same).select(*group, id_col, value_col, tier.alias("tier"))
