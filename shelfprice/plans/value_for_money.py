"""What shoppers get for their money: shrinking packs, advertised discounts, stated unit
prices, nutrients per euro and the cost of a basket of staple foods.

Every job reduces its rows to one small record per product or store and day before
anything else is shuffled, so the hot category needs no special care.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.packs import corrected_pack_amount
from ..functions.prices import clean_price, strip_text
from ..functions.text import name_key
from ..session import ship_package
from ..sources.archive import path_columns
from ..sources.tables import merged_snapshot, snapshot
from .archive_reports import union_retailer_archive_prices
from .landed_jobs import ingest_listings
from .nutrition import nutrient_values
from .observations import OBSERVATION, landed_prices, prior_low_from
from .unit_prices import cheapest_per_day, with_amounts

# A percentage in a promotion text; digits are never tried from their middle.
PERCENTAGE = r"(?U)(?<![0-9])([0-9]++(?:[.,][0-9]++)?+)\s*+%"
# Amount of each staple food in the basket, in the unit that its packs state.
STAPLES = {
    "arroz": (1000, "g"),
    "farinha": (1000, "g"),
    "açúcar": (1000, "g"),
    "massa": (500, "g"),
    "feijão": (500, "g"),
    "café": (250, "g"),
    "manteiga": (250, "g"),
    "atum": (120, "g"),
    "azeite": (750, "ml"),
    "leite": (1000, "ml"),
}


def _above_zero(number: Column) -> Column:
    return (number > 0) & ~F.isnan(number)


def listed_prices(spark: SparkSession, root: str, weekly: DataFrame) -> DataFrame:
    """Rows of the archive, the landed pages and the ``weekly`` table with their listed price."""
    columns = ["retailer", "store_id", "snapshot_date", "product_id", "product_name", "price"]
    archived, landed = union_retailer_archive_prices(spark, root), landed_prices(spark, root)
    return archived.select(columns).unionByName(landed.select(columns)).unionByName(weekly.select(columns))


# ------------------------------------------------------------- shrinking packs
def shrunk_packs(rows: DataFrame) -> DataFrame:
    """Days on which a product's pack holds less than on its previous day for the same or a higher price."""
    named = rows.where((F.col("product_id") != "") & _above_zero(F.col("price")))
    daily = cheapest_per_day(with_amounts(named).where("amount > 0"))
    days = Window.partitionBy("retailer", "product_id", "amount_unit").orderBy("snapshot_date")
    before = {c: F.lag(c).over(days) for c in ("snapshot_date", "amount", "price", "price_per_unit")}
    return (
        daily.select("*", *[c.alias(f"prev_{name}") for name, c in before.items()])
        .where("amount < prev_amount and price >= prev_price")
        .select(
            "retailer", "product_id", "amount_unit", "snapshot_date", F.col("prev_snapshot_date").alias("prev_date"),
            "prev_amount", "amount", "prev_price", "price",
            (F.try_divide("price_per_unit", "prev_price_per_unit") - 1).alias("unit_price_change"),
        )
    )


def pack_amount_shrinkflation(spark: SparkSession, root: str) -> DataFrame:
    """Products whose pack amount falls while the listed price stays or rises."""
    return shrunk_packs(listed_prices(spark, root, merged_snapshot(spark, root)))


# -------------------------------------------------------- advertised discounts
def claimed_discount(text: Column) -> Column:
    """The largest percentage in a promotion text as a share; null if it names none."""
    numbers = F.regexp_extract_all(text, F.lit(PERCENTAGE), 1)
    return F.array_max(F.transform(numbers, lambda n: F.replace(n, F.lit(","), F.lit(".")).cast("double"))) / 100


def checked_discounts(rows: DataFrame) -> DataFrame:
    """Claimed discounts beside the real fall from the lowest price of the 30 days before.

    ``rows`` hold ``product_promotions`` and the listed price of every product shown, with
    or without a claim.  ``actual`` is negative when the product is dearer than before.
    """
    daily = rows.where(F.col("product_id") != "").groupBy(*OBSERVATION).agg(
        F.min("price").alias("price"), F.max(claimed_discount(F.col("product_promotions"))).alias("claimed")
    )
    lows = prior_low_from(daily.where(F.col("price").isNotNull()), also=("claimed",))
    return lows.where(F.col("claimed").isNotNull()).select(
        "store_id", "product_id", "snapshot_date", "price", "prior_low", "claimed",
        (1 - F.try_divide("price", "prior_low")).alias("actual"),
    )


def advertised_discount_check(spark: SparkSession, root: str) -> DataFrame:
    """Discounts that gama advertises against the real fall in price."""
    place = path_columns("gama")
    shown = ["product_id", F.col("product_price").alias("price"), "product_promotions"]
    archived = snapshot(spark, root, "gama").where(place["well_formed"]).select(
        F.lit("gama").alias("retailer"), place["store_id"].alias("store_id"), place["snapshot_date"].alias("snapshot_date"), *shown
    )
    landed = ingest_listings(spark, root, "gama").select("retailer", "store_id", "snapshot_date", *shown)
    return checked_discounts(archived.unionByName(landed))


# ---------------------------------------------------------- stated unit prices
def implied_amounts(rows: DataFrame) -> DataFrame:
    """Pack amounts that prices and stated prices per kg or l imply, beside those read from names."""
    stated = clean_price(F.col("price_per_unit"))
    per = F.lower(strip_text(F.regexp_extract("price_per_unit", r"(?s)^[^/]*+/(.*)$", 1)))
    unit = F.when(per == "kg", "g").when(per == "l", "ml")
    group = ["product_id", "product_name", "amount_unit"]
    pairs = (
        rows.where((F.col("product_id") != "") & _above_zero(F.col("price")))
        .select("product_id", "product_name", unit.alias("amount_unit"), "price", stated.alias("stated"))
        .where(F.col("amount_unit").isNotNull() & _above_zero(F.col("stated")))
        .distinct()
    )
    implied = pairs.groupBy(*group).agg(F.median(1000 * F.col("price") / F.col("stated")).alias("implied_amount"))
    read = implied.select("*", F.array(corrected_pack_amount(F.col("product_name"))).alias("read"))
    named = read.select(*group, "implied_amount", F.inline("read").alias("name_amount", "name_unit", "pieces"))
    name_amount = F.when(F.col("name_unit") == F.col("amount_unit"), F.col("name_amount"))
    return named.select(
        *group, "implied_amount", name_amount.alias("name_amount"), F.try_divide(name_amount, "implied_amount").alias("ratio")
    )


def pack_amount_check(spark: SparkSession, root: str) -> DataFrame:
    """Pack amounts in alfa's names checked against its stated unit prices; amounts that names lack are supplied."""
    columns = ["product_id", "product_name", "price", "price_per_unit"]
    landed = ingest_listings(spark, root, "alfa").select(columns)
    return implied_amounts(snapshot(spark, root, "alfa").select(columns).unionByName(landed))


# ----------------------------------------------------------- nutrients per euro
def products_on_sale(rows: DataFrame) -> DataFrame:
    """Each product's latest known name with its pack size, and its lowest price on the last day that showed one."""
    age = (-F.unix_date("snapshot_date")).alias("age")
    latest = lambda known, column: F.min(F.when(known, F.struct(age, column)))[column].alias(column)
    products = rows.where(F.col("product_id") != "").groupBy("retailer", "product_id").agg(
        latest(F.col("product_name") != "", "product_name"), latest(F.col("price").isNotNull(), "price")
    )
    return with_amounts(products)


def nutrients_for_a_euro(nutrients: DataFrame, products: DataFrame) -> DataFrame:
    """How much of each nutrient one euro buys; nutrient values hold for 100 g or 100 ml."""
    exact = nutrients.where(F.col("value").isNotNull() & ~F.col("upper_bound")).drop("upper_bound")
    sold = products.where((F.col("amount") > 0) & _above_zero(F.col("price")))
    return exact.join(sold, "product_id").select(
        "product_id", "nutrient_key", "ordinal", "product_name", "unit", "value", "amount", "amount_unit", "price",
        (F.col("value") * F.col("amount") / (100 * F.col("price"))).alias("per_euro"),
    )


def nutrients_per_euro(spark: SparkSession, root: str) -> DataFrame:
    """How much of each nutrient one euro buys in every alfa product at its current price."""
    columns = ["retailer", "product_id", "snapshot_date", "product_name", "price"]
    archived = union_retailer_archive_prices(spark, root).where("retailer = 'alfa'").select(columns)
    landed = landed_prices(spark, root, retailers=("alfa",)).select(columns)
    return nutrients_for_a_euro(nutrient_values(spark, root), products_on_sale(archived.unionByName(landed)))


# --------------------------------------------------------------- staple basket
def basket_costs(rows: DataFrame) -> DataFrame:
    """Cost of the staple basket per store and day, null where ``missing`` names foods without an offer.

    A product offers a food if its name begins with that word and states an amount in the
    food's unit.  Other names are dropped before pack sizes are read.
    """
    place = ["retailer", "store_id", "snapshot_date"]
    food = F.split(name_key(F.col("product_name")), " ")[0]
    priced = rows.where(_above_zero(F.col("price"))).select(*place, "product_name", "price", food.alias("food"))
    offers = with_amounts(priced.withColumn("product_name", F.when(F.col("food").isin(*STAPLES), F.col("product_name"))), corrected=True)
    per_unit = F.when(F.col("amount") > 0, F.try_divide("price", "amount"))
    cheapest = [
        (amount * F.min(F.when((F.col("food") == name) & (F.col("amount_unit") == unit), per_unit))).alias(name)
        for name, (amount, unit) in STAPLES.items()
    ]
    costs = offers.groupBy(*place).agg(*cheapest)
    total = sum((F.col(name) for name in STAPLES), F.lit(0.0))
    missing = F.array_compact(F.array(*[F.when(F.col(name).isNull(), name) for name in sorted(STAPLES)]))
    return costs.select(*place, total.alias("cost"), missing.alias("missing"))


def staple_basket_cost(spark: SparkSession, root: str) -> DataFrame:
    """What ten staple foods cost in every store on every observed day."""
    ship_package(spark)
    # Weekly rows whose path names no store belong to no basket.
    weekly = merged_snapshot(spark, root).where(F.col("store_id").isNotNull())
    return basket_costs(listed_prices(spark, root, weekly))
