"""Readers for the input tables, each a Parquet file ``<root>/<name>.parquet``.

Every table is read with its declared schema, so no footer is opened on the
driver to infer types and a file with a different layout fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTING_KEYS = ["retailer", "store_id", "category", "snapshot_date"]
RETAILERS = ("alfa", "beta", "gama")


def _fields(*spec: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in spec])


S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
TS = T.TimestampNTZType()

TABLE_SCHEMAS = {
    "shop_categories": _fields(
        ("category_id", L), ("retailer", S), ("category", S), ("display_name", S), ("page_size", I)
    ),
    "landed_pages": _fields(
        ("page_id", L),
        ("crawl_id", L),
        ("retailer", S),
        ("store_id", L),
        ("category", S),
        ("snapshot_date", T.DateType()),
        ("page_no", I),
        ("url", S),
        ("status", I),
        ("fetched_at", TS),
        ("landed_at", TS),
        ("html", S),
    ),
    "product_pages": _fields(
        ("fetch_id", L), ("retailer", S), ("product_id", S), ("url", S), ("fetched_at", TS), ("html", S)
    ),
    "alfa_snapshot": _fields(
        ("product_name", S),
        ("product_id", S),
        ("price", D),
        ("price_per_unit", S),
        ("brand", S),
        ("category", S),
        ("image_url", S),
        ("minimum_quantity", S),
        ("product_link", S),
        ("cgid", S),
        ("tracking_date", S),
        ("source", S),
        ("file_path", S),
    ),
    "beta_snapshot": _fields(
        *[(n, S) for n in ("product_id", "product_name", "product_price", "product_image", "product_url", "product_rating", "source", "timestamp", "file_path")]
    ),
    "gama_snapshot": _fields(
        ("product_id", S),
        ("product_name", S),
        ("product_price", D),
        *[
            (n, S)
            for n in (
                "product_category",
                "product_category2",
                "product_category3",
                "product_image",
                "product_urls",
                "product_ratings",
                "product_labels",
                "product_promotions",
                "source",
                "timestamp",
                "file_path",
            )
        ],
    ),
    "merged_snapshot": _fields(
        ("retailer", S), ("snapshot_date", T.DateType()), ("product_id", S), ("product_name", S), ("price", D), ("file_path", S)
    ),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def landed_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_pages")


def shop_categories(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_categories")


def product_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_pages")


def snapshot(spark: SparkSession, root: str, retailer: str) -> DataFrame:
    return read_table(spark, root, f"{retailer}_snapshot")


def merged_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Weekly rows of all retailers in one layout, with ``store_id`` read from the file path
    (null where that part isn't six digits)."""
    store = F.get(F.split("file_path", "/"), F.lit(2))
    rows = read_table(spark, root, "merged_snapshot")
    return rows.withColumn("store_id", F.when(store.rlike("^[0-9]{6}$"), store.cast("bigint")))
