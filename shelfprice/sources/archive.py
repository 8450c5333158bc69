"""The daily CSV snapshot archive of the three retailers.

Archive rows arrive as three tables (one per retailer layout) that carry the
file each row came from, ``raw/<retailer>/<6-digit store>/<yyyyMMdd>/<file>.csv``.
The store exists only in the path, and for beta and gama so does the category
(``beta-<slug>.csv`` and ``<slug>_<yyyyMMdd>.csv``); alfa rows carry their
category slug in ``cgid``.

:func:`archive_frame` gives every retailer the same typed columns:

``retailer, file_path, well_formed, store_id, snapshot_date, category,
product_id, product_name, price, brand, row_date, row_stamp_ok, text_price``

* ``price`` is the listed price: alfa ``price`` (null for a failed tile, whose
  product_id is null), beta ``product_price`` text parsed, gama
  ``product_price``;
* ``text_price`` is the price read from price text, as the merged price summary
  does: alfa ``price_per_unit``, beta ``product_price``, gama ``product_price``
  written as its shortest decimal text (so NaN and infinities become null);
* ``row_date`` is the date of the row's own stamp.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.prices import clean_price, finite
from .tables import RETAILERS, snapshot

PATH_PATTERN = r"^raw/([^/]+)/([0-9]{6})/([0-9]{8})/([^/]+)\.csv$"
# Merged-table source label of each retailer.
SOURCE_NAMES = {"alfa": "Alfa", "beta": "Beta Market", "gama": "Gama"}

ARCHIVE_COLUMNS = [
    "retailer",
    "file_path",
    "well_formed",
    "store_id",
    "snapshot_date",
    "category",
    "product_id",
    "product_name",
    "price",
    "brand",
    "row_date",
    "row_stamp_ok",
    "text_price",
]


def _part(i: int) -> Column:
    return F.regexp_extract(F.col("file_path"), PATH_PATTERN, i)


def _category(retailer: str) -> Column:
    stem = _part(4)
    if retailer == "alfa":
        return F.col("cgid")
    if retailer == "beta":
        return F.when(stem.startswith("beta-") & (F.length(stem) > 5), F.substr(stem, F.lit(6)))
    return F.nullif(F.regexp_extract(stem, r"^(.+)_[0-9]{8}$", 1), F.lit(""))


def _row_date(retailer: str) -> Column:
    if retailer == "alfa":
        return F.try_to_date(F.col("tracking_date"), "yyyy-MM-dd")
    if retailer == "beta":
        return F.to_date(F.try_to_timestamp(F.col("timestamp"), F.lit("yyyyMMdd_HHmmss")))
    return F.try_to_date(F.col("timestamp"), "yyyyMMdd")


def path_columns(retailer: str) -> dict[str, Column]:
    """store_id, snapshot_date (folder date), category and well_formed of a
    row, all from its file path (alfa's category from ``cgid``)."""
    matched = F.col("file_path").rlike(PATH_PATTERN)
    folder_date = F.try_to_date(_part(3), "yyyyMMdd")
    category = _category(retailer)
    well_formed = (
        matched
        & (_part(1) == retailer)
        & folder_date.isNotNull()
        & category.isNotNull()
        & (category != "")
    )
    return {
        "well_formed": F.coalesce(well_formed, F.lit(False)),
        "store_id": F.when(well_formed, _part(2).try_cast("bigint")),
        "snapshot_date": F.when(well_formed, folder_date),
        "category": F.when(well_formed, category),
    }


def archive_frame(spark: SparkSession, root: str, retailer: str) -> DataFrame:
    """One retailer's archive rows in the uniform typed layout."""
    raw = snapshot(spark, root, retailer)
    if retailer == "alfa":
        name, pid, brand = F.col("product_name"), F.col("product_id"), F.col("brand")
        price = F.when(pid.isNotNull(), F.col("price"))
        text_price = clean_price(F.col("price_per_unit"))
    elif retailer == "beta":
        name, pid, brand = F.col("product_name"), F.col("product_id"), F.lit(None).cast("string")
        price = clean_price(F.col("product_price"))
        text_price = price
    else:
        name, pid, brand = F.col("product_name"), F.col("product_id"), F.lit(None).cast("string")
        price = F.col("product_price")
        text_price = finite(F.col("product_price"))
    row_date = _row_date(retailer)
    return raw.select(
        F.lit(retailer).alias("retailer"),
        F.col("file_path"),
        *[c.alias(n) for n, c in path_columns(retailer).items()],
        pid.alias("product_id"),
        name.alias("product_name"),
        price.cast("double").alias("price"),
        brand.alias("brand"),
        row_date.alias("row_date"),
        row_date.isNotNull().alias("row_stamp_ok"),
        text_price.cast("double").alias("text_price"),
    )


def archive_all(spark: SparkSession, root: str) -> DataFrame:
    """The three retailers' archive rows together, aligned by column name."""
    frames = [archive_frame(spark, root, r) for r in RETAILERS]
    return reduce(lambda a, b: a.unionByName(b), frames)


def well_formed_archive(spark: SparkSession, root: str) -> DataFrame:
    return archive_all(spark, root).where("well_formed")


def with_source(df: DataFrame) -> DataFrame:
    """Adds the merged-table source label of each row's retailer."""
    label = F.when(F.col("retailer") == "alfa", SOURCE_NAMES["alfa"])
    label = label.when(F.col("retailer") == "beta", SOURCE_NAMES["beta"])
    label = label.when(F.col("retailer") == "gama", SOURCE_NAMES["gama"])
    return df.withColumn("source", label)
