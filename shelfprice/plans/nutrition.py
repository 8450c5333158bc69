"""Nutrition facts from fetched product pages.

Pages are parsed once per job in the Arrow stage; serving info, nutrient rows
and description sections each succeed or fail on their own.  The current
record of a product comes from its latest usable fetch, picked with a
map-side-combined ``max`` over (fetched_at, fetch_id), so only one small
partial result per product crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.prices import strip_text
from ..functions.text import name_key
from ..operators.extract import extract_pages
from ..session import cut_lineage, output_path, path_exists
from ..sources.tables import product_pages


def parsed_product_pages(spark: SparkSession, root: str) -> DataFrame:
    pages = product_pages(spark, root).where(F.col("html").isNotNull())
    return extract_pages(pages.select("fetch_id", "product_id", "fetched_at", "html"), "product")


def serving_info_from(parsed: DataFrame) -> DataFrame:
    return parsed.where("serving_ok").select(
        "fetch_id", "product_id", "reference_intake", "serving_size", "serving_unit"
    )


def serving_info(spark: SparkSession, root: str) -> DataFrame:
    """Reference intake, serving size and unit of every fetched product page."""
    return serving_info_from(parsed_product_pages(spark, root))


def nutrient_rows(spark: SparkSession, root: str) -> DataFrame:
    """Nutrient rows (three cells) of every fetched product page."""
    parsed = parsed_product_pages(spark, root)
    rows = parsed.select("fetch_id", "product_id", F.explode("nutrients").alias("n"))
    return rows.select(
        "fetch_id", "product_id",
        F.col("n.position").alias("position"),
        F.col("n.nutrient").alias("nutrient"),
        F.col("n.quantity").alias("quantity"),
        F.col("n.unit").alias("unit"),
    )


def last_heading_wins(sections: Column) -> Column:
    """Sections with only the last occurrence of each heading kept, in page
    order; works inside the array, so no shuffle is needed."""
    indexed = F.transform(sections, lambda s, i: F.struct(i.alias("i"), s["heading"].alias("heading"), s["value"].alias("value")))
    kept = F.filter(
        indexed,
        lambda x: ~F.exists(indexed, lambda y: (y["heading"] == x["heading"]) & (y["i"] > x["i"])),
    )
    return F.transform(kept, lambda x: F.struct(x["heading"].alias("heading"), x["value"].alias("value")))


def description_sections(spark: SparkSession, root: str) -> DataFrame:
    """Heading-to-text description sections of every product page; the last
    duplicate heading wins."""
    parsed = parsed_product_pages(spark, root).where("description_ok")
    rows = parsed.select("fetch_id", "product_id", F.explode(last_heading_wins(F.col("sections"))).alias("s"))
    return rows.select("fetch_id", "product_id", F.col("s.heading").alias("heading"), F.col("s.value").alias("value"))


def nutrition_records(parsed: DataFrame) -> DataFrame:
    """Current nutrition record per product (with its ``fetched_at``) from the
    latest fetch whose serving info and description both read (ties: larger
    fetch_id)."""
    usable = parsed.where(F.col("serving_ok") & F.col("description_ok"))
    record = F.struct(
        F.col("fetched_at"),
        F.col("fetch_id"),
        F.col("reference_intake"),
        F.col("serving_size"),
        F.col("serving_unit"),
        F.transform(
            "nutrients",
            lambda n: F.struct(n["nutrient"].alias("nutrient"), n["quantity"].alias("quantity"), n["unit"].alias("unit")),
        ).alias("nutrients"),
        F.map_from_entries(last_heading_wins(F.col("sections"))).alias("description"),
    )
    newest = F.struct(F.col("fetched_at"), F.col("fetch_id"))
    latest = usable.groupBy("product_id").agg(F.max_by(record, newest).alias("r"))
    return latest.select(
        "product_id",
        "r.fetch_id",
        "r.reference_intake",
        "r.serving_size",
        "r.serving_unit",
        "r.nutrients",
        "r.description",
        "r.fetched_at",
    )


def nutrition_facts_extract(spark: SparkSession, root: str) -> DataFrame:
    """The current nutrition record of every product."""
    return nutrition_records(parsed_product_pages(spark, root)).drop("fetched_at")


def merge_nutrition(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Replaces records of refetched products: per product the record with the
    later (fetched_at, fetch_id) wins; merging twice changes nothing."""
    both = existing.unionByName(fresh)
    cols = [c for c in both.columns if c != "product_id"]
    record = F.struct(*[F.col(c) for c in cols])
    newest = F.struct(F.col("fetched_at"), F.col("fetch_id"))
    best = both.groupBy("product_id").agg(F.max_by(record, newest).alias("r"))
    return best.select("product_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def write_nutrition(spark: SparkSession, root: str, table_dir: str) -> None:
    """Writes the nutrition table (one row per product); when the table exists
    the fresh records replace those of refetched products."""
    fresh = nutrition_records(parsed_product_pages(spark, root))
    if path_exists(spark, table_dir):
        merged = merge_nutrition(spark.read.parquet(table_dir), fresh)
    else:
        merged = fresh
    # The merge reads the table it replaces, so stage the result in the
    # checkpoint folder first.
    cut_lineage(merged).write.mode("overwrite").parquet(table_dir)


def stored_nutrition_facts(spark: SparkSession, root: str) -> DataFrame:
    """Merges the current records into the nutrition table and returns it."""
    table = output_path(spark, "nutrition_facts")
    write_nutrition(spark, root, table)
    return spark.read.parquet(table).drop("fetched_at")


_DECIMAL = r"^[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)$"


def nutrient_values(spark: SparkSession, root: str) -> DataFrame:
    """Numeric nutrient quantities of each product's current record; ``<x``
    marks an upper bound."""
    facts = nutrition_facts_extract(spark, root)
    rows = facts.select("product_id", F.posexplode("nutrients").alias("pos", "n"))
    key = F.lower(F.regexp_replace(strip_text(F.col("n.nutrient")), r"(?U)\s+", " "))
    t = strip_text(F.col("n.quantity"))
    bound = t.startswith("<")
    rest = strip_text(F.when(bound, F.substr(t, F.lit(2))).otherwise(t))
    value = F.when(rest.rlike(_DECIMAL), F.replace(rest, F.lit(","), F.lit(".")).try_cast("double"))
    out = rows.select(
        "product_id", "pos", key.alias("nutrient_key"), value.alias("value"),
        F.coalesce(bound, F.lit(False)).alias("upper_bound"), F.col("n.unit").alias("unit"),
    )
    w = Window.partitionBy("product_id", "nutrient_key").orderBy("pos")
    return out.select(
        "product_id", "nutrient_key", F.row_number().over(w).cast("int").alias("ordinal"),
        "value", "upper_bound", "unit",
    )


def _record_fields(usable: DataFrame) -> DataFrame:
    """Usable fetches with ``fields``, their (field, value) pairs: the three
    serving fields, ``nutrient:<name>`` (first row of a name) and
    ``description:<heading>`` (last duplicate heading wins)."""
    serving = F.array(
        *[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in ("reference_intake", "serving_size", "serving_unit")]
    )
    nutrients = F.transform(
        F.filter(
            F.transform("nutrients", lambda n, i: F.struct(i.alias("i"), n["nutrient"].alias("k"), n["quantity"].alias("v"))),
            lambda x: ~F.exists(
                F.transform("nutrients", lambda n, j: F.struct(j.alias("j"), n["nutrient"].alias("k"))),
                lambda y: (y["k"] == x["k"]) & (y["j"] < x["i"]),
            ),
        ),
        lambda x: F.struct(F.concat(F.lit("nutrient:"), x["k"]).alias("field"), x["v"].alias("value")),
    )
    sections = F.transform(
        last_heading_wins(F.col("sections")),
        lambda s: F.struct(F.concat(F.lit("description:"), s["heading"]).alias("field"), s["value"].alias("value")),
    )
    return usable.select("product_id", "fetch_id", "fetched_at", F.concat(serving, nutrients, sections).alias("fields"))


def nutrition_changes(spark: SparkSession, root: str) -> DataFrame:
    """Fields of a product's nutrition record that differ between consecutive
    usable fetches (ordered by fetched_at, then fetch_id): changed, added
    (``prev_value`` null) or removed (``value`` null) fields.

    Each fetch is laid beside the one before it, so pages are parsed once and
    everything happens within a product's partition."""
    usable = parsed_product_pages(spark, root).where(F.col("serving_ok") & F.col("description_ok"))
    w = Window.partitionBy("product_id").orderBy("fetched_at", "fetch_id")
    pairs = _record_fields(usable).select(
        "product_id",
        "fetch_id",
        "fields",
        F.lag("fetch_id").over(w).alias("prev_fetch_id"),
        F.lag("fields").over(w).alias("prev_fields"),
    )
    no_value = F.lit(None).cast("string")
    sides = F.concat(
        F.transform("fields", lambda f: F.struct(f["field"].alias("field"), f["value"].alias("value"), no_value.alias("prev_value"))),
        F.transform("prev_fields", lambda f: F.struct(f["field"].alias("field"), no_value.alias("value"), f["value"].alias("prev_value"))),
    )
    both = (
        pairs.where(F.col("prev_fetch_id").isNotNull())
        .select("product_id", "fetch_id", "prev_fetch_id", F.inline(sides))
        .groupBy("product_id", "fetch_id", "prev_fetch_id", "field")
        .agg(F.max("value").alias("value"), F.max("prev_value").alias("prev_value"))
    )
    return both.where(~F.col("value").eqNullSafe(F.col("prev_value"))).select(
        "product_id", "prev_fetch_id", "fetch_id", "field", "prev_value", "value"
    )


# Portuguese words that name each allergen, as name keys.
ALLERGEN_TERMS = {
    "celery": ["aipo"],
    "crustaceans": ["crustáceos", "camarão"],
    "eggs": ["ovo", "ovos"],
    "fish": ["peixe"],
    "gluten": ["glúten", "trigo", "centeio", "cevada", "aveia"],
    "lupin": ["tremoço"],
    "milk": ["leite", "lactose"],
    "molluscs": ["moluscos"],
    "mustard": ["mostarda"],
    "nuts": ["casca rija", "amêndoa", "avelã", "noz", "nozes", "caju"],
    "peanuts": ["amendoim", "amendoins"],
    "sesame": ["sésamo"],
    "soy": ["soja"],
    "sulphites": ["sulfitos"],
}
ALLERGEN_HEADINGS = ["Ingredientes", "Alergénios"]
MAY_CONTAIN = "pode conter"


def allergens_from(facts: DataFrame) -> DataFrame:
    """Allergens that each record's description names as contained, or only as possible traces.

    What follows "pode conter" in a sentence is a possible trace.  Both lists are null
    for a product whose description has neither heading.
    """
    texts = [F.col("description")[h] for h in ALLERGEN_HEADINGS]
    described = F.exists(F.map_keys("description"), lambda h: h.isin(ALLERGEN_HEADINGS))
    keyed = facts.select("product_id", described.alias("described"), name_key(F.concat_ws(".", *texts)).alias("text"))
    sentences = F.split("text", r"\.")
    start = lambda s: F.instr(s, MAY_CONTAIN)
    # The words "pode conter" stay on both sides, so that each term keeps its neighbours.
    before = F.transform(sentences, lambda s: F.when(start(s) > 0, F.substr(s, F.lit(1), start(s) + len(MAY_CONTAIN) - 1)).otherwise(s))
    after = F.transform(sentences, lambda s: F.when(start(s) > 0, F.substr(s, start(s))))
    sides = keyed.select("product_id", "described", F.array_join(before, ".").alias("before"), F.array_join(after, ".").alias("after"))

    def named(side: str) -> Column:
        found = [
            F.when(F.col(side).rlike(rf"(?<![\p{{L}}\p{{Nd}}])(?:{'|'.join(terms)})(?![\p{{L}}\p{{Nd}}])"), allergen)
            for allergen, terms in sorted(ALLERGEN_TERMS.items())
        ]
        return F.when(F.col("described"), F.array_compact(F.array(*found)))

    lists = sides.select("product_id", named("before").alias("contains"), named("after").alias("traces"))
    return lists.withColumn("traces", F.array_except("traces", "contains"))


def product_allergens(spark: SparkSession, root: str) -> DataFrame:
    """Allergens that every product's current description names as contained or as possible traces."""
    return allergens_from(nutrition_facts_extract(spark, root))
