"""Runs of days on which a key kept one value, as a table that days are merged into.

A run has the key, the value's columns and ``days``, the sorted dates on which the value
was observed without another one in between.  Keeping the dates makes merges exact for
days that come late, fall into the middle of a run, or are merged again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = "snapshot_date"


def runs_of(daily: DataFrame, key: list[str], value: list[str]) -> DataFrame:
    """Runs of a table with one row per key and day; a null equals a null."""
    order = Window.partitionBy(*key).orderBy(DAY)
    same = F.lit(True)
    for column in value:
        same = same & F.lag(column).over(order).eqNullSafe(F.col(column))
    starts = F.lag(DAY).over(order).isNull() | ~same
    numbered = daily.select(*key, *value, DAY, starts.alias("_starts")).withColumn(
        "_run", F.sum(F.col("_starts").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return (
        numbered.groupBy(*key, "_run")
        .agg(*[F.first(c).alias(c) for c in value], F.array_sort(F.collect_list(DAY)).alias("days"))
        .drop("_run")
    )


def merge_runs(runs: DataFrame, daily: DataFrame, key: list[str], value: list[str]) -> DataFrame:
    """``runs`` with more days, in any order; what a key had on such a day is replaced.

    Most keys only get their last run extended, or closed by a new one; keys without
    a row in ``daily`` stay as they are.
    """
    touched = daily.select(*key).distinct()
    known = runs.join(touched, key, "left_semi").select(*key, *value, F.explode("days").alias(DAY))
    kept = known.join(daily.select(*key, DAY), [*key, DAY], "left_anti")
    merged = runs_of(kept.unionByName(daily.select(*key, *value, DAY)), key, value)
    return runs.join(touched, key, "left_anti").unionByName(merged)
