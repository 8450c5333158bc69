"""Jobs over the CSV snapshot archive: loading, validation, price summaries,
row counts, duplicates, listing sizes, assortment changes and price indices.

Every job takes the session and the folder that holds the input tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.prices import clean_price, strip_text
from ..functions.text import name_key, parse_label_list
from ..sources.archive import (
    archive_all,
    archive_frame,
    well_formed_archive,
    with_source,
)
from ..session import output_path, ship_package
from ..sources.tables import snapshot

ARCHIVE_LISTING = ["retailer", "store_id", "category"]


def load_snapshot_archive(spark: SparkSession, root: str) -> DataFrame:
    """One typed product table from the three archives; store, date and
    category come from the file path, repeated rows stay repeated."""
    return well_formed_archive(spark, root).select(
        "retailer",
        "store_id",
        "snapshot_date",
        "category",
        "product_id",
        "product_name",
        "price",
        "row_date",
    )


def union_retailer_archive_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every well-formed archive row with its listed price and source label."""
    return with_source(well_formed_archive(spark, root)).select(
        "retailer",
        "source",
        "store_id",
        "snapshot_date",
        "category",
        "product_id",
        "product_name",
        "price",
    )


# ------------------------------------------------------------------ validation
def classify_archive_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every archive row with ``reason``: the first failed check, or null for a
    clean row.  Checks, in order: bad_path, no_id, no_name, bad_price, bad_date."""
    rows = archive_all(spark, root)
    price = F.col("price")
    bad_price = (
        price.isNull()
        | F.isnan(price)
        | (F.abs(price) == F.lit(float("inf")))
        | (price <= 0)
    )
    date_ok = F.col("row_stamp_ok") & (
        (F.col("row_date") == F.col("snapshot_date"))
        | (F.col("row_date") == F.date_add(F.col("snapshot_date"), 1))
    )
    reason = (
        F.when(~F.col("well_formed"), "bad_path")
        .when(F.col("product_id").isNull() | (F.col("product_id") == ""), "no_id")
        .when(F.col("product_name").isNull() | (strip_text(F.col("product_name")) == ""), "no_name")
        .when(bad_price, "bad_price")
        .when(~F.coalesce(date_ok, F.lit(False)), "bad_date")
    )
    return rows.withColumn("reason", reason)


def quarantine_bad_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows that fail validation, each with the first failed check."""
    return (
        classify_archive_rows(spark, root)
        .where(F.col("reason").isNotNull())
        .select("retailer", "file_path", "product_id", "reason")
    )


def clean_archive_rows(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows that pass every check, for downstream price analysis."""
    return classify_archive_rows(spark, root).where(F.col("reason").isNull()).drop("reason")


def write_quarantine(spark: SparkSession, root: str, out_dir: str) -> None:
    """Writes quarantined rows (with reason) and clean rows as two Parquet tables."""
    classified = classify_archive_rows(spark, root).persist()
    try:
        (
            classified.where(F.col("reason").isNotNull())
            .write.mode("overwrite")
            .parquet(f"{out_dir}/quarantine")
        )
        (
            classified.where(F.col("reason").isNull())
            .drop("reason")
            .write.mode("overwrite")
            .partitionBy("retailer", "snapshot_date")
            .parquet(f"{out_dir}/clean")
        )
    finally:
        classified.unpersist()


def stored_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Writes quarantined and clean rows as tables and returns the former."""
    out = output_path(spark, "snapshot_quarantine")
    write_quarantine(spark, root, out)
    return spark.read.parquet(f"{out}/quarantine").select("retailer", "file_path", "product_id", "reason")


# ------------------------------------------------------------- price summary
def merged_prices(spark: SparkSession, root: str, corrected: bool = False) -> DataFrame:
    """Name, price, source and folder date of every well-formed archive row.

    By default the price is read from price text and alfa contributes its
    per-unit price text, so the summary mixes bases; ``corrected`` uses alfa's
    listed price instead."""
    rows = with_source(well_formed_archive(spark, root))
    price = F.col("text_price")
    if corrected:
        price = F.when(F.col("retailer") == "alfa", F.col("price")).otherwise(price)
    return rows.select("product_name", price.alias("price"), "source", "snapshot_date")


def price_summary_report(
    spark: SparkSession, root: str, folder_date: date | str | None = None, corrected: bool = False
) -> DataFrame:
    """Merged name-price-source table of one folder date; the latest folder
    date when none is given.  Rows with a null price are kept."""
    merged = merged_prices(spark, root, corrected)
    if folder_date is None:
        latest = merged.agg(F.max("snapshot_date").alias("_d"))
        merged = merged.join(latest, merged["snapshot_date"] == latest["_d"], "left_semi")
    else:
        merged = merged.where(F.col("snapshot_date") == F.lit(folder_date).cast("date"))
    return merged.select("product_name", "price", "source")


def describe_prices(spark: SparkSession, root: str, corrected: bool = False) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max
    of the merged prices per source and folder date."""
    merged = merged_prices(spark, root, corrected)
    q = F.percentile(F.col("price"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (
        merged.groupBy("source", "snapshot_date")
        .agg(
            F.count("price").alias("n"),
            F.avg("price").alias("mean"),
            F.stddev_samp("price").alias("stddev"),
            F.min("price").alias("min"),
            q.alias("_q"),
            F.max("price").alias("max"),
        )
        .select(
            "source",
            "snapshot_date",
            "n",
            "mean",
            "stddev",
            "min",
            F.col("_q")[0].alias("q25"),
            F.col("_q")[1].alias("q50"),
            F.col("_q")[2].alias("q75"),
            "max",
        )
    )


def write_price_summary(spark: SparkSession, root: str, out_file_dir: str, folder_date=None) -> None:
    """Writes the merged table of one date as one headed CSV without row index."""
    (
        price_summary_report(spark, root, folder_date)
        .repartition(1)  # one file, while the rows are still read by many tasks
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(out_file_dir)
    )


def stored_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Writes the latest date's price summary as one CSV and returns its rows."""
    write_price_summary(spark, root, output_path(spark, "price_summary"))
    return price_summary_report(spark, root)


# ----------------------------------------------------------------- row counts
def archive_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct products per retailer, date and category, and per
    retailer; rows with a malformed path count under a null date and category."""
    rows = archive_all(spark, root)
    return (
        rows.groupingSets(
            [["retailer", "snapshot_date", "category"], ["retailer"]],
            "retailer",
            "snapshot_date",
            "category",
        )
        .agg(
            F.grouping_id().alias("_g"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("product_id").alias("products"),
        )
        .select(
            F.when(F.col("_g") == 0, "category").otherwise("retailer").alias("level"),
            "retailer",
            "snapshot_date",
            "category",
            "rows",
            "products",
        )
    )


def clean_price_text(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct price text of the archive with its number (or null)."""
    texts = (
        snapshot(spark, root, "beta").select(F.col("product_price").alias("price_text"))
        .unionByName(snapshot(spark, root, "alfa").select(F.col("price_per_unit").alias("price_text")))
        .where(F.col("price_text").isNotNull())
        .distinct()
    )
    return texts.select("price_text", clean_price(F.col("price_text")).alias("price"))


def duplicate_archive_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct archive rows that occur two or more times (all columns equal,
    nulls equal to nulls), with their number of copies.

    Rows are first counted by a 128-bit fingerprint of all columns, so only
    16 bytes per row cross the shuffle; the few rows whose fingerprint repeats
    are then grouped exactly, so a fingerprint collision can never produce a
    wrong answer."""
    out = None
    for retailer in ("alfa", "beta", "gama"):
        raw = snapshot(spark, root, retailer)
        cols = [F.col(c) for c in raw.columns]
        # Each column with a null marker, so null and empty text differ.
        parts = [F.coalesce(c.cast("string"), F.lit("")) for c in cols] + [c.isNull().cast("string") for c in cols]
        fingerprinted = raw.withColumns({"_h1": F.xxhash64(*parts), "_h2": F.hash(*parts)})
        repeated = (
            fingerprinted.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
        )
        candidates = fingerprinted.join(repeated.select("_h1", "_h2"), ["_h1", "_h2"], "left_semi").drop("_h1", "_h2")
        dup = (
            candidates.groupBy(*raw.columns)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select(F.lit(retailer).alias("retailer"), "file_path", "product_id", "copies")
        )
        out = dup if out is None else out.unionByName(dup)
    return out


def folder_date_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Archive files holding rows whose own date differs from the folder date."""
    rows = archive_all(spark, root).where(
        F.col("well_formed") & F.col("row_stamp_ok") & (F.col("row_date") != F.col("snapshot_date"))
    )
    return rows.groupBy("retailer", "file_path").agg(
        F.first("snapshot_date").alias("folder_date"),
        F.min("row_date").alias("row_date"),
        F.count(F.lit(1)).alias("rows"),
    )


def archive_listing_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Each archive listing's row count against the listing's previous day."""
    sizes = (
        well_formed_archive(spark, root)
        .groupBy(*ARCHIVE_LISTING, "snapshot_date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    w = Window.partitionBy(*ARCHIVE_LISTING).orderBy("snapshot_date")
    out = sizes.select(
        *ARCHIVE_LISTING,
        "snapshot_date",
        "rows",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        F.lag("rows").over(w).alias("prev_rows"),
    )
    ratio = F.try_divide("rows", "prev_rows")
    return out.withColumn("ratio", ratio).withColumn("shrunk", F.col("ratio") < 0.5)


# ------------------------------------------------------------------- labels
def gama_labelled_rows(spark: SparkSession, root: str) -> DataFrame:
    """gama archive rows with their label list parsed (null when unreadable)."""
    raw = snapshot(spark, root, "gama")
    return raw.withColumn("labels", parse_label_list(F.col("product_labels")))


def gama_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows and distinct products carrying each (alt, title) label."""
    rows = gama_labelled_rows(spark, root).where(F.col("labels").isNotNull())
    exploded = rows.select("product_id", F.explode(F.array_distinct("labels")).alias("l"))
    return exploded.groupBy(F.col("l.alt").alias("alt"), F.col("l.title").alias("title")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("product_id").alias("products"),
    )


def own_brand_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of alfa's own brand among distinct products per category and day."""
    rows = archive_frame(spark, root, "alfa").where(
        F.col("product_id").isNotNull() & F.col("snapshot_date").isNotNull()
    )
    agg = rows.groupBy(F.col("category").alias("cgid"), "snapshot_date").agg(
        F.count_distinct("product_id").alias("products"),
        F.count_distinct(F.when(F.col("brand") == "Alfa", F.col("product_id"))).alias("own_brand"),
    )
    return agg.withColumn("share", F.try_divide("own_brand", "products"))


# --------------------------------------------------------------- assortment
def assortment_changes(spark: SparkSession, root: str) -> DataFrame:
    """Products added to or removed from each archive listing between its
    consecutive archive days."""
    present = (
        well_formed_archive(spark, root)
        .where(F.col("product_id").isNotNull() & (F.col("product_id") != ""))
        .select(*ARCHIVE_LISTING, "snapshot_date", "product_id")
        .distinct()
    )
    days = present.select(*ARCHIVE_LISTING, "snapshot_date").distinct()
    w = Window.partitionBy(*ARCHIVE_LISTING).orderBy("snapshot_date")
    days = days.select(
        *ARCHIVE_LISTING,
        "snapshot_date",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        F.lead("snapshot_date").over(w).alias("next_date"),
    )
    dated = present.join(days, ARCHIVE_LISTING + ["snapshot_date"])
    current = dated.where(F.col("prev_date").isNotNull()).select(
        *ARCHIVE_LISTING, "snapshot_date", "product_id", F.col("prev_date").alias("cur_prev")
    )
    shifted = dated.where(F.col("next_date").isNotNull()).select(
        *ARCHIVE_LISTING,
        F.col("next_date").alias("snapshot_date"),
        "product_id",
        F.col("snapshot_date").alias("shift_prev"),
    )
    both = current.join(shifted, ARCHIVE_LISTING + ["snapshot_date", "product_id"], "full_outer")
    return both.where(F.col("cur_prev").isNull() | F.col("shift_prev").isNull()).select(
        *ARCHIVE_LISTING,
        "snapshot_date",
        F.coalesce("cur_prev", "shift_prev").alias("prev_date"),
        "product_id",
        F.when(F.col("shift_prev").isNull(), "added").otherwise("removed").alias("change"),
    )


# ------------------------------------------------------------ price compare
def cross_retailer_price_gap(spark: SparkSession, root: str) -> DataFrame:
    """Same-named products priced by two or more sources on an archive date:
    spread between the cheapest and the dearest source."""
    ship_package(spark)
    prices = union_retailer_archive_prices(spark, root).where(
        F.col("price").isNotNull() & F.col("product_name").isNotNull()
    )
    # Reduce to one row per written name, date and source before the Python key.
    per_name = prices.groupBy("product_name", "snapshot_date", "source").agg(
        F.min("price").alias("price")
    )
    keyed = per_name.withColumn("name_key", name_key(F.col("product_name")))
    per_source = keyed.groupBy("name_key", "snapshot_date", "source").agg(F.min("price").alias("price"))
    best = F.min(F.struct("price", "source"))
    return (
        per_source.groupBy("name_key", "snapshot_date")
        .agg(
            F.count(F.lit(1)).cast("int").alias("sources"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            best["source"].alias("cheapest"),
        )
        .where(F.col("sources") >= 2)
        .withColumn("gap", F.try_divide("max_price", "min_price") - 1)
    )


def category_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Chained price index per source and category, 100 on its first date; each
    link is the geometric mean of price ratios of products priced on both of two
    consecutive dates in the same store."""
    rows = union_retailer_archive_prices(spark, root).where((F.col("price") > 0) & F.col("product_id").isNotNull())
    group = ["source", "category"]
    dates = rows.select(*group, "snapshot_date").distinct()
    w = Window.partitionBy(*group).orderBy("snapshot_date")
    dates = dates.withColumn("prev_date", F.lag("snapshot_date").over(w))
    item_keys = group + ["store_id", "product_id"]
    item = Window.partitionBy(*item_keys).orderBy("snapshot_date")
    # A product's own previous date is the category's only if it was priced then.
    pairs = (
        # Dealt by product, so that the daily prices and the window share one shuffle.
        rows.repartition(*item_keys)
        .groupBy(*item_keys, "snapshot_date")
        .agg(F.min("price").alias("price"))
        .withColumn("prev_date", F.lag("snapshot_date").over(item))
        .withColumn("prev_price", F.lag("price").over(item))
    )
    links = (
        pairs.join(dates, group + ["snapshot_date", "prev_date"])
        .groupBy(*group, "snapshot_date")
        .agg(
            F.avg(F.log(F.try_divide("price", "prev_price"))).alias("log_link"),
            F.count(F.lit(1)).alias("pairs"),
        )
    )
    chained = dates.join(links, group + ["snapshot_date"], "left").select(
        *group,
        "snapshot_date",
        F.coalesce("log_link", F.lit(0.0)).alias("log_link"),
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
    )
    run = Window.partitionBy(*group).orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    return chained.select(
        *group,
        "snapshot_date",
        (F.lit(100.0) * F.exp(F.sum("log_link").over(run))).alias("index"),
        "pairs",
    )
