"""The current product catalogue of all retailers, from the archive and the landed pages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.packs import parse_pack_size, standardize_pack_size
from ..sources.archive import path_columns
from ..sources.tables import RETAILERS, snapshot
from .landed_jobs import ingest_listings

PRODUCT = ["retailer", "product_id"]
_SEEN = [*PRODUCT, "snapshot_date", "category", "product_name", "brand", "image"]


def _described(rows: DataFrame, retailer: str, archived: bool) -> DataFrame:
    """Rows with a product's description, of either source of one retailer."""
    placed = path_columns(retailer) if archived else {}
    kept = rows.where(placed["well_formed"]) if archived else rows
    return kept.select(
        F.lit(retailer).alias("retailer"), "product_id",
        placed.get("snapshot_date", F.col("snapshot_date")).alias("snapshot_date"),
        placed.get("category", F.col("category")).alias("category"),
        "product_name",
        (F.col("brand") if retailer == "alfa" else F.lit(None).cast("string")).alias("brand"),
        F.col("image_url" if retailer == "alfa" else "product_image").alias("image"),
    )


def _latest_known(column: str) -> Column:
    """The last non-empty value; of several on that day the smallest."""
    known = F.when(F.col(column) != "", F.struct((-F.unix_date("snapshot_date")).alias("age"), F.col(column).alias("value")))
    return F.min(known)["value"].alias(column)


def catalogue_of(rows: DataFrame) -> DataFrame:
    """One row per product, with each field's latest known value on its own date."""
    last = F.max("snapshot_date")
    seen = F.collect_set(F.struct("snapshot_date", "category"))
    products = rows.where(F.col("product_id") != "").groupBy(*PRODUCT).agg(
        *[_latest_known(c) for c in ("product_name", "brand", "image")],
        F.min("snapshot_date").alias("first_seen"), last.alias("last_seen"), seen.alias("seen"),
    )
    on_last = F.filter("seen", lambda s: s["snapshot_date"] == F.col("last_seen"))
    categories = F.array_sort(F.transform(on_last, lambda s: s["category"]))
    sized = products.select("*", F.inline(F.array(standardize_pack_size(parse_pack_size(F.col("product_name"))))))
    return sized.select(
        *PRODUCT, "product_name", "brand", "image", categories.alias("categories"), "amount", "amount_unit", "pieces", "first_seen", "last_seen"
    )


def product_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Every product of all retailers with its latest name, brand, picture, categories and pack size."""
    archived = [_described(snapshot(spark, root, r), r, True) for r in RETAILERS]
    landed = [_described(ingest_listings(spark, root, r), r, False) for r in RETAILERS]
    return catalogue_of(reduce(DataFrame.unionByName, archived + landed).select(*_SEEN))
