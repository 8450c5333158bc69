"""Readers for files as they land: the daily CSV snapshot archive and saved
HTML pages.

Both take the archive or page folder and return the same columns as the
corresponding input tables, so every job runs on them unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()

# Header names and types of each retailer's snapshot CSV, in file order.
SNAPSHOT_LAYOUTS = {
    "alfa": [
        ("Product Name", "product_name", S),
        ("Product ID", "product_id", S),
        ("Price", "price", T.DoubleType()),
        ("Price per unit", "price_per_unit", S),
        ("Brand", "brand", S),
        ("Category", "category", S),
        ("Image URL", "image_url", S),
        ("Minimum Quantity", "minimum_quantity", S),
        ("Product Link", "product_link", S),
        ("cgid", "cgid", S),
        ("tracking_date", "tracking_date", S),
        ("source", "source", S),
    ],
    "beta": [
        (n, n, S)
        for n in ("product_id", "product_name", "product_price", "product_image", "product_url", "product_rating", "source", "timestamp")
    ],
    "gama": [
        ("product_id", "product_id", S),
        ("product_name", "product_name", S),
        ("product_price", "product_price", T.DoubleType()),
    ]
    + [
        (n, n, S)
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
        )
    ],
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order: present ones cast to the declared
    type, missing ones as typed nulls, extra ones dropped.  An empty input
    keeps the schema."""
    present = set(df.columns)
    cols: list[Column] = [
        (F.col(f"`{f.name}`").cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


def read_snapshot_csv(spark: SparkSession, archive_root: str, retailer: str) -> DataFrame:
    """Every ``*.csv`` under ``<archive_root>/raw/<retailer>/`` as the
    retailer's snapshot table (snake_case columns plus ``file_path`` relative
    to ``archive_root``).  Types are declared, never inferred; quotes are
    doubled, fields may span lines, and only an empty field is null."""
    layout = SNAPSHOT_LAYOUTS[retailer]
    schema = T.StructType([T.StructField(header, S) for header, _, _ in layout])
    base = archive_root.rstrip("/")
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", True)
        .csv(f"{base}/raw/{retailer}")
    )
    # Spark gives the path as a URI; a plus sign stands for itself there.
    uri = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    path = F.regexp_extract(F.url_decode(uri), r"(raw/[^/]+/[^/]+/[^/]+/[^/]+\.csv)$", 1)
    typed = [F.col(f"`{header}`").try_cast(dtype).alias(name) for header, name, dtype in layout]
    return raw.select(*typed, path.alias("file_path"))


def read_html_pages(spark: SparkSession, pages_root: str) -> DataFrame:
    """Saved listing pages ``<root>/<retailer>/<store>/<yyyy-MM-dd>/<category>/<crawl>/<page_no>.html``
    as landed-page rows (status 200, fetch time from the file's modification
    time), one row per file with the whole file as ``html``."""
    pattern = r"/([^/]+)/([0-9]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)/([0-9]+)/([0-9]+)\.html$"
    files = spark.read.option("wholetext", True).option("pathGlobFilter", "*.html").option(
        "recursiveFileLookup", True
    ).text(pages_root.rstrip("/"))
    path = F.url_decode(F.col("_metadata.file_path"))
    def part(i: int) -> Column:
        return F.regexp_extract(path, pattern, i)

    fetched = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return files.select(
        F.xxhash64(path).alias("page_id"),
        part(5).cast("bigint").alias("crawl_id"),
        part(1).alias("retailer"),
        part(2).cast("bigint").alias("store_id"),
        part(4).alias("category"),
        F.to_date(part(3)).alias("snapshot_date"),
        part(6).cast("int").alias("page_no"),
        path.alias("url"),
        F.lit(200).alias("status"),
        fetched.alias("fetched_at"),
        fetched.alias("landed_at"),
        F.col("value").alias("html"),
    )
