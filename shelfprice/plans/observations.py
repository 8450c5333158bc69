"""Daily price observations and the price-history jobs built on them.

An observation is one (retailer, store_id, product_id, snapshot_date) with the
smallest listed price seen that day, from the CSV archive and from ingested
landed pages together.  History jobs partition by product and store (or by
product), so their windows spread evenly however skewed categories are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.prices import clean_price
from ..sources.archive import well_formed_archive
from ..sources.tables import RETAILERS
from .archive_reports import union_retailer_archive_prices
from .landed_jobs import ingest_listings

KEY = ["retailer", "store_id", "product_id"]
OBSERVATION = KEY + ["snapshot_date"]


def on_days(rows: DataFrame, days: list | None) -> DataFrame:
    """``rows`` of the given snapshot dates, or all of them without any given."""
    return rows if days is None else rows.where(F.col("snapshot_date").isin([F.lit(d).cast("date") for d in days]))


def landed_prices(spark: SparkSession, root: str, days: list | None = None, retailers: tuple[str, ...] = RETAILERS) -> DataFrame:
    """Ingested product rows with their listed price as a number."""
    frames = []
    for retailer in retailers:
        rows = ingest_listings(spark, root, retailer, days)
        if retailer == "alfa":
            price = F.when(F.col("json_ok"), F.col("price"))
        elif retailer == "beta":
            price = clean_price(F.col("product_price"))
        else:
            price = F.col("product_price")
        frames.append(
            rows.select(
                "retailer", "store_id", "category", "snapshot_date", "page_no", "position",
                "product_id", "product_name", price.cast("double").alias("price"),
            )
        )
    return reduce(DataFrame.unionByName, frames)


def observations_from(archive: DataFrame | None, landed: DataFrame | None) -> DataFrame:
    """Daily observations from archive and/or landed price rows
    (columns retailer, store_id, product_id, snapshot_date, price)."""
    parts = []
    if archive is not None:
        parts.append(archive.select(*OBSERVATION, "price", F.lit(1).alias("_a"), F.lit(0).alias("_l")))
    if landed is not None:
        parts.append(landed.select(*OBSERVATION, "price", F.lit(0).alias("_a"), F.lit(1).alias("_l")))
    rows = reduce(DataFrame.unionByName, parts).where(
        F.col("product_id").isNotNull() & (F.col("product_id") != "")
    )
    agg = rows.groupBy(*OBSERVATION).agg(
        F.min("price").alias("price"),
        F.count(F.lit(1)).alias("rows"),
        F.max("_a").alias("_a"),
        F.max("_l").alias("_l"),
    )
    origin = F.when((F.col("_a") == 1) & (F.col("_l") == 1), "both").when(F.col("_a") == 1, "archive").otherwise("landed")
    return agg.select(*OBSERVATION, "price", "rows", origin.alias("origin"))


def price_observations(spark: SparkSession, root: str, days: list | None = None) -> DataFrame:
    """One price observation per retailer, store, product and day from the
    archive and the landed pages together; ``days`` limits the snapshot dates."""
    archive = on_days(union_retailer_archive_prices(spark, root), days)
    return observations_from(archive, landed_prices(spark, root, days))


def _priced(spark: SparkSession, root: str) -> DataFrame:
    return price_observations(spark, root).where(F.col("price").isNotNull())


# ------------------------------------------------------------- current prices
def current_prices(observations: DataFrame) -> DataFrame:
    """Per key: first day observed, latest priced day and its price."""
    latest = F.max(F.when(F.col("price").isNotNull(), F.struct("snapshot_date", "price")))
    return observations.groupBy(*KEY).agg(
        F.min("snapshot_date").alias("first_seen"), latest.alias("_l")
    ).select(*KEY, "first_seen", F.col("_l.snapshot_date").alias("last_seen"), F.col("_l.price").alias("price"))


def merge_current_prices(current: DataFrame, day: DataFrame) -> DataFrame:
    """Upserts one batch of observations into the current-price table.

    Matches are updated and new keys inserted.  The merge is commutative and
    idempotent: an older day never overwrites a newer price, and merging a day
    twice changes nothing, so any merge order ends in the same table."""
    incoming = current_prices(day)
    a, b = current.alias("a"), incoming.alias("b")
    joined = a.join(b, KEY, "full_outer")
    # The later priced day wins; on the same day the lower price wins, so the
    # merge is commutative.  A side without a priced day (or absent from the
    # outer join) has a null date, which orders first, so the other side wins.
    winner = F.greatest(
        F.struct(F.col("a.last_seen").alias("d"), (-F.col("a.price")).alias("np")),
        F.struct(F.col("b.last_seen").alias("d"), (-F.col("b.price")).alias("np")),
    )
    return joined.select(
        *KEY,
        F.least("a.first_seen", "b.first_seen").alias("first_seen"),
        winner["d"].alias("last_seen"),
        (-winner["np"]).alias("price"),
    )


# ---------------------------------------------------------------- changes
def price_changes_from(priced: DataFrame) -> DataFrame:
    w = Window.partitionBy(*KEY).orderBy("snapshot_date")
    prev = priced.select(
        *KEY, "snapshot_date", "price",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        F.lag("price").over(w).alias("prev_price"),
    )
    return prev.where(F.col("prev_price").isNotNull() & (F.col("price") != F.col("prev_price"))).select(
        *KEY, "prev_date", "prev_price", "snapshot_date", "price",
        (F.try_divide("price", "prev_price") - 1).alias("change"),
    )


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every price change between consecutive priced observations of a
    product in a store."""
    return price_changes_from(_priced(spark, root))


def _day_number() -> F.Column:
    return F.datediff(F.col("snapshot_date"), F.lit("1970-01-01").cast("date"))


def promotion_flags(spark: SparkSession, root: str) -> DataFrame:
    """Observations priced at or below 85% of the median price of the same
    product and store over the previous 28 days (at least 3 observations)."""
    return promotion_flags_from(_priced(spark, root))


def promotion_flags_from(priced: DataFrame, days: int = 28, min_obs: int = 3, ratio: float = 0.85) -> DataFrame:
    """Priced observations at or below ``ratio`` of their key's median price
    over the previous ``days`` days (needing ``min_obs`` observations)."""
    priced = priced.withColumn("_day", _day_number())
    w = Window.partitionBy(*KEY).orderBy("_day").rangeBetween(-days, -1)
    ref = priced.select(
        *KEY, "snapshot_date", "price",
        F.percentile("price", 0.5).over(w).alias("reference"),
        F.count("price").over(w).alias("_n"),
    )
    return ref.where((F.col("_n") >= min_obs) & (F.col("price") <= ratio * F.col("reference"))).select(
        *KEY, "snapshot_date", "price", "reference", (1 - F.try_divide("price", "reference")).alias("discount")
    )


def lowest_price_prior_30_days(spark: SparkSession, root: str) -> DataFrame:
    """Each priced observation with the lowest price of the previous 30 days."""
    return prior_low_from(_priced(spark, root))


def prior_low_from(priced: DataFrame, days: int = 30, also: tuple[str, ...] = ()) -> DataFrame:
    """Each priced observation with its key's lowest price of the previous ``days`` days
    and the columns ``also``."""
    priced = priced.withColumn("_day", _day_number())
    w = Window.partitionBy(*KEY).orderBy("_day").rangeBetween(-days, -1)
    out = priced.select(*KEY, "snapshot_date", "price", *also, F.min("price").over(w).alias("prior_low"))
    return out.withColumn("below_prior_low", F.col("price") < F.col("prior_low"))


def price_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Per product: days, distinct prices, mean, sample deviation and
    coefficient of variation of its daily lowest price over stores."""
    daily = _priced(spark, root).groupBy("retailer", "product_id", "snapshot_date").agg(F.min("price").alias("price"))
    agg = daily.groupBy("retailer", "product_id").agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.count_distinct("price").cast("int").alias("distinct_prices"),
        F.avg("price").alias("mean"),
        F.stddev_samp("price").alias("stddev"),
    )
    return agg.withColumn("cv", F.try_divide("stddev", "mean"))


def product_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per product: first and last day seen, days seen and stores."""
    obs = price_observations(spark, root)
    return obs.groupBy("retailer", "product_id").agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.count_distinct("snapshot_date").cast("int").alias("days"),
        F.count_distinct("store_id").cast("int").alias("stores"),
    )


def store_price_dispersion(spark: SparkSession, root: str) -> DataFrame:
    """Spread of one product's price across stores on the same day."""
    priced = _priced(spark, root)
    agg = priced.groupBy("retailer", "product_id", "snapshot_date").agg(
        F.count_distinct("store_id").cast("int").alias("stores"),
        F.min("price").alias("min"),
        F.max("price").alias("max"),
    )
    return agg.where(F.col("stores") >= 2).withColumn("spread", F.try_divide("max", "min") - 1)


def approx_distinct_products_per_day(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct products per retailer and day (HyperLogLog++), with the
    source rows fed straight into the sketches."""
    seen = ["retailer", "snapshot_date", "product_id"]
    rows = well_formed_archive(spark, root).select(seen).unionByName(landed_prices(spark, root).select(seen))
    return rows.where(F.col("product_id").isNotNull() & (F.col("product_id") != "")).groupBy("retailer", "snapshot_date").agg(
        F.approx_count_distinct("product_id", rsd).cast("double").alias("products_estimate")
    )


# ---------------------------------------------------------- listing content
def products_per_store_category(spark: SparkSession, root: str) -> DataFrame:
    """Distinct products and rows per retailer, store, category and day, from
    archive and landed data together."""
    archive = well_formed_archive(spark, root).select("retailer", "store_id", "category", "snapshot_date", "product_id")
    landed = landed_prices(spark, root).select("retailer", "store_id", "category", "snapshot_date", "product_id")
    rows = archive.unionByName(landed).where(F.col("product_id").isNotNull() & (F.col("product_id") != ""))
    return rows.groupBy("retailer", "store_id", "category", "snapshot_date").agg(
        F.count_distinct("product_id").alias("products"), F.count(F.lit(1)).alias("rows")
    )


def listing_position_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each product within its landed listing and its move since the
    listing's previous crawl day that showed it."""
    rows = landed_prices(spark, root).where(F.col("product_id").isNotNull() & (F.col("product_id") != ""))
    listing = ["retailer", "store_id", "category", "snapshot_date"]
    first = rows.groupBy(*listing, "product_id").agg(F.min(F.struct("page_no", "position")).alias("_first"))
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy(*listing).orderBy("_first")).cast("int"))
    w = Window.partitionBy("retailer", "store_id", "category", "product_id").orderBy("snapshot_date")
    out = ranked.select(
        *listing, "product_id", "rank",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        F.lag("rank").over(w).alias("prev_rank"),
    )
    return out.withColumn("move", (F.col("prev_rank") - F.col("rank")).cast("int"))


def beta_sort_order_violations(spark: SparkSession, root: str) -> DataFrame:
    """beta product rows priced below an earlier row of the same listing,
    although listings are requested lowest price first."""
    rows = ingest_listings(spark, root, "beta").withColumn("price", clean_price(F.col("product_price")))
    listing = ["retailer", "store_id", "category", "snapshot_date"]
    w = Window.partitionBy(*listing).orderBy("page_no", "position").rowsBetween(Window.unboundedPreceding, -1)
    out = rows.withColumn("prev_max", F.max("price").over(w))
    return out.where(F.col("price") < F.col("prev_max")).select(
        *listing, "page_no", "position", "product_id", "price", "prev_max"
    )


def daily_attributes(spark: SparkSession, root: str, days: list | None = None) -> DataFrame:
    """Each product's most frequent (name, brand) pair of every day."""
    archive = on_days(well_formed_archive(spark, root), days).select("retailer", "product_id", "snapshot_date", "product_name", "brand")
    landed = reduce(
        DataFrame.unionByName,
        [
            ingest_listings(spark, root, r, days).select(
                "retailer", "product_id", "snapshot_date", "product_name",
                (F.col("brand") if r == "alfa" else F.lit(None).cast("string")).alias("brand"),
            )
            for r in RETAILERS
        ],
    )
    rows = archive.unionByName(landed).where(F.col("product_id").isNotNull())
    counts = rows.groupBy("retailer", "product_id", "snapshot_date", "product_name", "brand").agg(
        F.count(F.lit(1)).alias("_n")
    )
    day = Window.partitionBy("retailer", "product_id", "snapshot_date").orderBy(
        F.col("_n").desc(), F.col("product_name").asc_nulls_first(), F.col("brand").asc_nulls_first()
    )
    best = counts.withColumn("_r", F.row_number().over(day)).where("_r = 1")
    return best.select("retailer", "product_id", "snapshot_date", "product_name", "brand")
