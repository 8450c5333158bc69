"""Gapless numbers for rows within a key, however many rows a key has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one key that are numbered together in one task.
_ROWS_TOGETHER = 200_000


def numbered(rows: DataFrame, key: str, spread_by: list[str], counts: DataFrame, name: str) -> DataFrame:
    """``rows`` with a long column ``name``: 0, 1, 2, ... within each ``key``.

    ``counts`` holds ``key`` and its number of rows, ``n_rows``, and is a table of
    bounded size.  A key with many rows is dealt over parts by a hash of
    ``spread_by``; each part is numbered by itself, after the parts before it.
    Rows that agree in ``spread_by`` are interchangeable.
    """
    parts = F.ceil(F.col("n_rows") / F.lit(_ROWS_TOGETHER))
    dealt = rows.join(F.broadcast(counts.select(key, "n_rows")), key).withColumn(
        "_part", F.pmod(F.xxhash64(*spread_by), parts)
    )
    sizes = dealt.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_size"))
    ahead: Column = F.sum("_size").over(Window.partitionBy(key).orderBy("_part")) - F.col("_size")
    within = F.row_number().over(Window.partitionBy(key, "_part").orderBy(*spread_by))
    return (
        dealt.join(sizes.select(key, "_part", ahead.alias("_ahead")), [key, "_part"])
        .withColumn(name, F.col("_ahead") + within - 1)
        .drop("_part", "_ahead", "n_rows")
    )
