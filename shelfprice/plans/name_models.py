"""Jobs over product names: category and brand prediction, near-duplicate
groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.packs import parse_pack_size, standardize_pack_size
from ..functions.text import name_key, name_tokens
from ..operators.name_models import predict_brands, predict_naive_bayes, train_brand_dictionary, train_naive_bayes
from ..operators.similarity import similar_groups
from ..session import cut_lineage, ship_package
from ..sources.archive import well_formed_archive
from ..sources.tables import shop_categories, snapshot
from .landed_jobs import all_ingested


def most_frequent_name(rows: DataFrame, key: list[str]) -> DataFrame:
    """Each key's most frequent product name (ties: smallest); null where it has none."""
    counts = rows.groupBy(*key, "product_name").agg(F.count(F.lit(1)).alias("_n"))
    named = F.when(F.col("product_name").isNotNull(), F.struct((-F.col("_n")).alias("rank"), "product_name"))
    return counts.groupBy(*key).agg(F.min(named).alias("_first")).select(*key, "_first.product_name")


def category_classifier_from_names(spark: SparkSession, root: str) -> DataFrame:
    """Category of every landed product predicted from its name and retailer by
    naive Bayes trained on the archive (classes: the retailer's configured
    categories)."""
    configured = shop_categories(spark, root).select("retailer", "category")
    docs = (
        well_formed_archive(spark, root)
        .where(F.col("product_name").isNotNull())
        .select("retailer", "product_id", "category", "product_name")
        .distinct()
        .join(configured, ["retailer", "category"], "left_semi")
    )
    classes, counts = train_naive_bayes(docs, "retailer", "category", "product_name")
    products = all_ingested(spark, root, ["retailer", "product_id", "product_name"]).where(
        F.col("product_id").isNotNull() & (F.col("product_id") != "")
    )
    # Every landed product gets a prediction; one without any name is scored
    # by the class priors alone.  Stored, since scoring reads the names several
    # times and each time would parse all pages.
    items = cut_lineage(most_frequent_name(products, ["retailer", "product_id"]))
    predicted = predict_naive_bayes(items, ["retailer", "product_id"], "retailer", "category", "product_name", classes, counts)
    return predicted.select("retailer", "product_id", F.col("category").alias("predicted_category"))


def held_out(product_id) -> F.Column:
    """alfa products kept out of brand training: ids ending in 0 or 5."""
    return product_id.rlike("[05]$")


def brand_from_name(spark: SparkSession, root: str) -> DataFrame:
    """Brand of beta, gama and held-out alfa products inferred from their names,
    with the brand vocabulary learned from alfa names and brands (alfa
    products whose id ends in 0 or 5 are held out of training)."""
    alfa = snapshot(spark, root, "alfa").where(
        F.col("brand").isNotNull() & (F.col("brand") != "") & F.col("product_name").isNotNull()
    )
    train = alfa.where(F.col("product_id").isNull() | ~held_out(F.col("product_id")))
    model = train_brand_dictionary(train.select("brand"), "brand")
    alfa_rows = snapshot(spark, root, "alfa").where(F.col("product_id").isNotNull() & held_out(F.col("product_id")))
    rows = (
        alfa_rows.select(F.lit("alfa").alias("retailer"), "product_id", "product_name")
        .unionByName(snapshot(spark, root, "beta").select(F.lit("beta").alias("retailer"), "product_id", "product_name"))
        .unionByName(snapshot(spark, root, "gama").select(F.lit("gama").alias("retailer"), "product_id", "product_name"))
        .where(F.col("product_id").isNotNull())
    )
    names = most_frequent_name(rows, ["retailer", "product_id"])
    predicted = predict_brands(names.where("product_name IS NOT NULL"), ["retailer", "product_id"], "product_name", model)
    return names.select("retailer", "product_id").join(predicted, ["retailer", "product_id"], "left").select(
        "retailer", "product_id", F.col("label").alias("predicted_brand")
    )


def near_duplicate_name_groups(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Groups of products, within and across retailers, whose name keys have
    token-set Jaccard similarity >= ``threshold`` and whose standard pack sizes
    are equal; groups are connected components of such links."""
    ship_package(spark)
    rows = well_formed_archive(spark, root).where(
        F.col("product_id").isNotNull() & (F.col("product_id") != "") & F.col("product_name").isNotNull()
    )
    named = most_frequent_name(rows, ["retailer", "product_id"])
    std = standardize_pack_size(parse_pack_size(F.col("product_name")))
    nodes = named.select(
        F.concat_ws(":", "retailer", "product_id").alias("node"),
        "retailer",
        "product_id",
        name_tokens(name_key(F.col("product_name"))).alias("tokens"),
        F.inline(F.array(std)),
    )
    nodes = cut_lineage(nodes)
    groups = similar_groups(nodes, "node", "tokens", ["amount", "amount_unit", "pieces"], threshold)
    return groups.join(nodes.select("node", "retailer", "product_id"), "node").select(
        "retailer", "product_id", F.col("label").alias("group_id"), "group_size"
    )
