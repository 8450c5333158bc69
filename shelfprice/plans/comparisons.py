"""Comparisons between retailers that sell different products: how dear each one is
overall, and which of their categories hold the same kind of products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import name_key, name_tokens
from ..operators.ridge import source_levels
from ..session import ship_package
from .archive_reports import load_snapshot_archive
from .unit_prices import unit_prices_all_retailers

CATEGORY = ["retailer", "category"]


def _words() -> Column:
    """Distinct words of a product's name; case, spacing and kinds of spaces don't matter."""
    return F.filter(name_tokens(name_key(F.col("product_name"))), lambda word: word != "")


def price_levels(unit_prices: DataFrame) -> DataFrame:
    """Index of every source per date and unit, with 100 as the sources' geometric mean.

    The logarithm of a price per unit is explained by a level of the source and by weights of
    the name's words, so that sources are compared on like products.  Prices have to
    be finite and above 0.
    """
    group = ["snapshot_date", "amount_unit"]
    price = F.col("price_per_unit")
    usable = unit_prices.where((price > 0) & (price < float("inf")) & F.col("product_name").isNotNull())
    rows = usable.select(*group, "source", _words().alias("words"), F.log(price).alias("log_price"))
    levels = source_levels(rows, group, "source", "words", "log_price")
    mean = F.avg("level").over(Window.partitionBy(*group))
    return levels.select(*group, "source", "rows", (100 * F.exp(F.col("level") - mean)).alias("index"))


def retailer_price_level(spark: SparkSession, root: str) -> DataFrame:
    """How dear each retailer is overall on every archive date, comparing like with like."""
    ship_package(spark)
    return price_levels(unit_prices_all_retailers(spark, root))


def similar_categories(products: DataFrame) -> DataFrame:
    """For every category the most similar one of each other retailer.

    Categories are similar if their products' names share words that few categories
    have (cosine of counts of products weighted by the words' rarity).  Only categories that
    share such a word are compared; one without any gets the retailer's first category
    with similarity 0.
    """
    named = products.where((F.col("product_id") != "") & F.col("product_name").isNotNull()).select(*CATEGORY, "product_id", "product_name")
    categories = named.select(*CATEGORY).distinct()
    total = categories.agg(F.count(F.lit(1)).alias("categories"))
    # Names are split once, however often they were seen.
    words = named.distinct().select(*CATEGORY, "product_id", F.explode(_words()).alias("word"))
    counts = words.groupBy(*CATEGORY, "word").agg(F.count_distinct("product_id").alias("n"))
    holders = counts.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    rarity = F.log(F.col("categories") / F.col("holders"))
    weights = (
        counts.join(holders, "word").join(F.broadcast(total)).where("holders < categories")
        .select(*CATEGORY, "word", (F.col("n") * rarity).alias("weight"))
    )
    lengths = weights.groupBy(*CATEGORY).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    others = weights.select(F.col("retailer").alias("other_retailer"), F.col("category").alias("other_category"), "word", F.col("weight").alias("other"))
    other_lengths = lengths.select(F.col("retailer").alias("other_retailer"), F.col("category").alias("other_category"), F.col("length").alias("other_length"))
    shared = (
        weights.join(others, "word").where("retailer != other_retailer")
        .groupBy(*CATEGORY, "other_retailer", "other_category").agg(F.sum(F.col("weight") * F.col("other")).alias("product"))
    )
    similarity = F.col("product") / (F.col("length") * F.col("other_length"))
    alike = shared.join(lengths, CATEGORY).join(other_lengths, ["other_retailer", "other_category"]).withColumn("similarity", similarity)
    # Sums in another order differ in their last digits, which must not decide between equals.
    order = Window.partitionBy(*CATEGORY, "other_retailer").orderBy(F.round("similarity", 12).desc(), "other_category")
    best = alike.withColumn("place", F.row_number().over(order)).where("place = 1").drop("place")
    first = categories.groupBy(F.col("retailer").alias("other_retailer")).agg(F.min("category").alias("first_category"))
    # One row a retailer.
    pairs = categories.join(F.broadcast(first), F.col("retailer") != F.col("other_retailer"))
    return pairs.join(best, [*CATEGORY, "other_retailer"], "left").select(
        *CATEGORY, "other_retailer",
        F.coalesce("other_category", "first_category").alias("other_category"),
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
    )


def category_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """The most similar category of every other retailer for each category of the archive."""
    ship_package(spark)
    return similar_categories(load_snapshot_archive(spark, root))
