"""Lets tables pass through an operator whatever their columns are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def carried(rows: DataFrame, left_out: list[str]) -> tuple[list[Column], list[Column]]:
    """The columns of ``rows`` under names that nothing else has, and back under their own.

    ``left_out`` names those that the operator replaces, in any case.  Compute added columns before
    the step that gives the names back, or expressions may take one of them for their own.
    """
    names = [c for c in rows.columns if c.lower() not in {name.lower() for name in left_out}]
    inside = [f"_carried{i}" for i in range(len(names))]
    return (
        [F.col(f"`{c}`").alias(other) for c, other in zip(names, inside)],
        [F.col(other).alias(c) for c, other in zip(names, inside)],
    )
