"""Pack sizes, unit prices and per-category unit-price statistics.

Pack sizes are read from names with native regular expressions
(``functions.packs``); distinct names are parsed once and joined back only
where the per-row output needs them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.packs import corrected_pack_amount, parse_pack_size, standardize_pack_size, unit_price
from ..operators.tiers import three_tiers
from ..session import output_path, spread_rows
from ..sources.tables import RETAILERS, snapshot
from .archive_reports import gama_labelled_rows, union_retailer_archive_prices

PER_PRODUCT_GROUP = ["source", "snapshot_date", "category", "amount_unit"]


def archive_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null product names of the three archives."""
    names = reduce(
        DataFrame.unionByName,
        [snapshot(spark, root, r).select("product_name") for r in RETAILERS],
    )
    return names.where(F.col("product_name").isNotNull()).distinct()


def parse_pack_sizes(spark: SparkSession, root: str) -> DataFrame:
    """(value, unit, count) read from every distinct archive product name."""
    names = archive_names(spark, root)
    return names.select("product_name", F.inline(F.array(parse_pack_size(F.col("product_name")))))


def standardize_pack_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Amount in g or ml, or a piece count, for every distinct archive name."""
    return with_amounts(archive_names(spark, root))


def with_amounts(df: DataFrame, corrected: bool = False) -> DataFrame:
    name = F.col("product_name")
    std = corrected_pack_amount(name) if corrected else standardize_pack_size(parse_pack_size(name))
    # inline(array(...)) evaluates the rule chain once per row; selecting the
    # struct's fields directly would let the optimiser copy it per field.
    return spread_rows(df).select("*", F.inline(F.array(std)))


def unit_price_report(spark: SparkSession, root: str) -> DataFrame:
    """Standard pack amount and price per g or ml of every gama archive row."""
    rows = snapshot(spark, root, "gama").select("product_name", "product_price")
    with_amount = with_amounts(rows)
    return with_amount.select(
        F.col("amount").alias("weight_value"),
        F.col("amount_unit").alias("weight_unit"),
        F.col("pieces").alias("quantity"),
        "product_name",
        "product_price",
        unit_price(F.col("product_price"), F.col("amount")).alias("price_per_unit"),
    )


def write_unit_price_report(spark: SparkSession, root: str, out_dir: str) -> None:
    """Writes the gama unit-price report as one headed CSV in ``out_dir``
    (keep it outside the archive folder so later reads never pick it up)."""
    (
        unit_price_report(spark, root)
        .repartition(1)  # one file, while pack sizes are still read by many tasks
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(out_dir)
    )


def stored_unit_price_report(spark: SparkSession, root: str) -> DataFrame:
    """Writes the unit-price report as one CSV and returns its rows."""
    write_unit_price_report(spark, root, output_path(spark, "unit_price_report"))
    return unit_price_report(spark, root)


def _unit_prices(spark: SparkSession, root: str, corrected: bool) -> DataFrame:
    rows = with_amounts(union_retailer_archive_prices(spark, root), corrected)
    return rows.withColumn("price_per_unit", unit_price(F.col("price"), F.col("amount")))


def unit_prices_all_retailers(spark: SparkSession, root: str) -> DataFrame:
    """Price per g or ml of every well-formed archive row of all retailers."""
    return _unit_prices(spark, root, corrected=False)


def unit_prices_corrected(spark: SparkSession, root: str) -> DataFrame:
    """As unit_prices_all_retailers, with the corrected pack-size reading."""
    return _unit_prices(spark, root, corrected=True)


def cheapest_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Smallest price per unit of each product per source, date, category and
    unit, over stores and repeated rows."""
    rows = unit_prices_all_retailers(spark, root).where(
        F.col("price_per_unit").isNotNull() & F.col("product_id").isNotNull()
    )
    return rows.groupBy(*PER_PRODUCT_GROUP, "product_id").agg(F.min("price_per_unit").alias("price_per_unit"))


def cheapest_per_unit_top_k(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` cheapest products per g or ml in every source, category, date
    and unit (ties by product id)."""
    values = cheapest_per_product(spark, root)
    w = Window.partitionBy(*PER_PRODUCT_GROUP).orderBy("price_per_unit", "product_id")
    ranked = values.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(*PER_PRODUCT_GROUP, F.col("rank").cast("int").alias("rank"), "product_id", "price_per_unit")


def category_unit_price_stats(spark: SparkSession, root: str) -> DataFrame:
    """Product count, exact median, minimum and maximum price per unit per
    source, date, category and unit."""
    values = cheapest_per_product(spark, root)
    return values.groupBy(*PER_PRODUCT_GROUP).agg(
        F.count(F.lit(1)).alias("products"),
        F.min("price_per_unit").alias("min"),
        F.percentile("price_per_unit", 0.5).alias("median"),
        F.max("price_per_unit").alias("max"),
    ).select(*PER_PRODUCT_GROUP, "products", "min", "median", "max")


def price_outliers_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Products whose price per unit lies beyond 1.5 interquartile ranges of
    their group (groups of at least four products)."""
    values = cheapest_per_product(spark, root)
    quartiles = values.groupBy(*PER_PRODUCT_GROUP).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile("price_per_unit", F.array(F.lit(0.25), F.lit(0.75))).alias("_q"),
    ).where(F.col("_n") >= 4)
    joined = values.join(quartiles, PER_PRODUCT_GROUP)
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    iqr = q3 - q1
    side = F.when(F.col("price_per_unit") < q1 - 1.5 * iqr, "low").when(
        F.col("price_per_unit") > q3 + 1.5 * iqr, "high"
    )
    return joined.withColumn("side", side).where(F.col("side").isNotNull()).select(
        "source", "snapshot_date", "category", "amount_unit", "product_id", "price_per_unit",
        q1.alias("q1"), q3.alias("q3"), "side",
    )


def label_price_premium(spark: SparkSession, root: str) -> DataFrame:
    """How much more gama products with a label cost per unit than unlabelled
    products of the same category and unit (medians)."""
    rows = with_amounts(gama_labelled_rows(spark, root).select("product_name", "product_price", "product_category", "labels"))
    rows = rows.withColumn("ppu", unit_price(F.col("product_price"), F.col("amount"))).where(
        F.col("ppu").isNotNull() & F.col("labels").isNotNull()
    )
    group = ["product_category", "amount_unit"]
    without = rows.where(F.size("labels") == 0).groupBy(*group).agg(
        F.percentile("ppu", 0.5).alias("without_label")
    )
    labelled = rows.select(*group, "ppu", F.explode(F.array_distinct(F.transform("labels", lambda l: l["alt"]))).alias("label"))
    with_label = labelled.groupBy(*group, "label").agg(F.percentile("ppu", 0.5).alias("with_label"))
    return with_label.join(without, group).select(
        "product_category",
        F.col("amount_unit").alias("weight_unit"),
        "label",
        "with_label",
        "without_label",
        (F.try_divide("with_label", "without_label") - 1).alias("premium"),
    )


def pack_size_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per retailer, distinct names giving an amount, a piece count or neither."""
    names = reduce(
        DataFrame.unionByName,
        [snapshot(spark, root, r).select(F.lit(r).alias("retailer"), "product_name") for r in RETAILERS],
    ).where(F.col("product_name").isNotNull()).distinct()
    sized = with_amounts(names)
    return sized.groupBy("retailer").agg(
        F.count(F.lit(1)).alias("names"),
        F.count("amount").alias("with_amount"),
        F.count("pieces").alias("with_pieces"),
        F.sum(F.when(F.col("amount").isNull() & F.col("pieces").isNull(), 1).otherwise(0)).cast("bigint").alias("with_neither"),
    )


def approx_unit_price_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile price per unit per source,
    category and unit over the whole period (rank error about n/accuracy)."""
    rows = unit_prices_all_retailers(spark, root).where(F.col("price_per_unit").isNotNull())
    q = F.percentile_approx("price_per_unit", [0.1, 0.5, 0.9], accuracy)
    return rows.groupBy("source", "category", "amount_unit").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(
        "source", "category", "amount_unit", "n",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
    )


def approx_heavy_brands(spark: SparkSession, root: str, report_share: float = 0.045) -> DataFrame:
    """Brands holding a large share of each alfa category's archive rows.

    One scan with map-side partial counts per (category, brand); the result
    holds one small row per pair, so the shares are exact and every brand at
    or above ``report_share`` is reported."""
    rows = snapshot(spark, root, "alfa").where(F.col("brand").isNotNull()).select("cgid", "brand")
    counts = rows.groupBy("cgid", "brand").agg(F.count(F.lit(1)).alias("_n"))
    share = F.col("_n") / F.sum("_n").over(Window.partitionBy("cgid"))
    return counts.withColumn("share_estimate", share).where(F.col("share_estimate") >= report_share).select(
        "cgid", "brand", "share_estimate"
    )


def price_tiers_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Budget, standard and premium tiers of each category's unit prices on its
    latest archive date, by optimal one-dimensional clustering of log prices."""
    values = cheapest_per_product(spark, root)
    group = ["source", "category", "amount_unit"]
    # Latest date per group as a partial aggregate joined back (one small row
    # per group), not a window that would hold a category's whole history.
    latest = values.groupBy(*group).agg(F.max("snapshot_date").alias("snapshot_date"))
    values = values.join(latest, group + ["snapshot_date"], "left_semi").select(*group, "product_id", "price_per_unit")
    return three_tiers(values, group, "price_per_unit", "product_id")


def unit_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily lowest price per gram or millilitre of every product, over stores,
    from the archive and the landed pages together, with the pack amount and
    listed price of that cheapest row (follows shrinkflation: a smaller pack
    at the same price shows as a higher unit price)."""
    from .observations import landed_prices

    archive = union_retailer_archive_prices(spark, root).select(
        "retailer", "product_id", "snapshot_date", "product_name", "price"
    )
    landed = landed_prices(spark, root).select("retailer", "product_id", "snapshot_date", "product_name", "price")
    rows = with_amounts(
        archive.unionByName(landed).where(F.col("product_id").isNotNull() & (F.col("product_id") != ""))
    )
    return cheapest_per_day(rows)


def cheapest_per_day(rows: DataFrame) -> DataFrame:
    """Each product's row with the lowest price per unit of every day and unit; of equally
    cheap ones that with the smallest amount."""
    priced = rows.withColumn("price_per_unit", unit_price(F.col("price"), F.col("amount"))).where(
        F.col("price_per_unit").isNotNull()
    )
    best = F.min(F.struct("price_per_unit", "amount", "price"))
    return priced.groupBy("retailer", "product_id", "snapshot_date", "amount_unit").agg(best.alias("_b")).select(
        "retailer",
        "product_id",
        "snapshot_date",
        "amount_unit",
        F.col("_b.amount").alias("amount"),
        F.col("_b.price").alias("price"),
        F.col("_b.price_per_unit").alias("price_per_unit"),
    )


def pack_size_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes of a product's standard pack amount between its consecutive
    observed days (per retailer, product and unit, from the daily cheapest
    row), with the listed prices on both days, whether the price stayed, and
    the resulting change of the price per unit."""
    daily = unit_price_history(spark, root)
    w = Window.partitionBy("retailer", "product_id", "amount_unit").orderBy("snapshot_date")
    with_prev = daily.select(
        "*",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        F.lag("amount").over(w).alias("prev_amount"),
        F.lag("price").over(w).alias("prev_price"),
        F.lag("price_per_unit").over(w).alias("prev_price_per_unit"),
    )
    return with_prev.where(F.col("prev_amount").isNotNull() & (F.col("amount") != F.col("prev_amount"))).select(
        "retailer",
        "product_id",
        "amount_unit",
        "prev_date",
        "snapshot_date",
        "prev_amount",
        "amount",
        "prev_price",
        "price",
        (F.col("price") == F.col("prev_price")).alias("price_kept"),
        (F.try_divide("price_per_unit", "prev_price_per_unit") - 1).alias("unit_price_change"),
    )
