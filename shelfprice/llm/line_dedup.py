"""Removes lines that many sites share.

How widely a line is spread is estimated by a HyperLogLog sketch of its sites, which
merges like any other aggregate, so a line on every page of the corpus costs no more
than a rare one.  Only lines whose estimate lies near the threshold get an exact
count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm.columns import carried
from shelfprice.session import cut_lineage

#: Sketches with 2**12 registers have a standard error of 1.6 %; estimates within this
#: share of the threshold are counted exactly.
_SKETCH_BITS = 12
_NEAR = 0.1


def _line_key(line: Column) -> Column:
    """Key of a line without the white space around it; null if nothing is left."""
    bare = F.btrim(line, F.lit(" \t\n\v\f\r"))
    return F.when(bare != "", F.xxhash64(bare))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``line, first`` for each line on ``min_sites`` sites or more.

    ``lines`` has ``line`` (a key), ``site`` and ``doc``; ``first`` is the smallest
    document that has the line.
    """
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(_SKETCH_BITS))).alias("sites"), F.min("doc").alias("first")
    )
    spread = cut_lineage(spread.where(F.col("sites") >= min_sites * (1 - _NEAR)))
    near = F.col("sites") <= min_sites * (1 + _NEAR)
    exact = (
        lines.join(spread.where(near).select("line", "first"), "line")
        .groupBy("line", "site")
        .agg(F.first("first").alias("first"))
        .groupBy("line")
        .agg(F.count("site").alias("sites"), F.first("first").alias("first"))
        .where(F.col("sites") >= min_sites)
    )
    return spread.where(~near).select("line", "first").unionByName(exact.select("line", "first"))


def without_widespread_lines(
    docs: DataFrame, min_sites: int = 10, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source"
) -> DataFrame:
    """``docs`` less the lines that ``min_sites`` sites share, with ``n_lines`` and ``n_removed``.

    Lines are compared without the white space around them; empty ones always stay.
    The document with the smallest id keeps a shared line, so that no text is lost
    altogether, also when whole documents were copied to many sites.  A null text stays null
    and has no lines, a null site is no site, and a row without an id keeps its lines.
    Repeated rows stay, as do all other columns but those with the name of an added one.
    """
    inside, back = carried(docs, [text_col, "n_lines", "n_removed"])
    named = [F.col(f"`{c}`") for c in (id_col, site_col, text_col)]
    docs = docs.select(*inside, *[c.alias(name) for c, name in zip(named, ("_id", "_site", "_text"))])
    split = F.split("_text", "\n")
    lines = cut_lineage(
        docs.select(
            F.col("_id").alias("doc"), F.col("_site").cast("string").alias("site"), F.explode(split).alias("line")
        )
        .select("doc", "site", _line_key(F.col("line")).alias("line"))
        .where("line IS NOT NULL AND doc IS NOT NULL")
    )
    shared = (
        lines.join(widespread_lines(lines, min_sites), "line")
        .where("doc != first")
        .groupBy(F.col("doc").alias("_doc"))
        .agg(F.collect_set("line").alias("_shared"))
    )
    kept = F.filter(split, lambda line: ~F.coalesce(F.array_contains("_shared", _line_key(line)), F.lit(False)))
    joined = docs.join(shared, F.col("_id") == F.col("_doc"), "left")
    size = F.coalesce(F.size(split), F.lit(0))
    whole = F.col("_shared").isNull()
    found = joined.withColumns({
        "_left": F.when(whole, F.col("_text")).otherwise(F.array_join(kept, "\n")),
        "n_lines": F.when(F.col("_text").isNull(), 0).otherwise(size),
        "n_removed": F.when(whole, 0).otherwise(size - F.size(kept)),
    })
    return found.select(*back, F.col("_left").alias(text_col), "n_lines", "n_removed")


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that ten sources or more share."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    return without_widespread_lines(docs)
