"""Jobs over landed listing pages: extraction, page status, request plans,
page acceptance, product ingestion and crawl reports.

Per retailer the flow is one map-only parse of the html (``extract_pages``),
then window logic partitioned by listing (``operators.paging``), then an
explode of the kept pages' products.  Html never crosses a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.extract import extract_pages
from ..operators.paging import LISTING, counter_total, decide, mark_current_crawl, numbered_pages, with_page_status
from ..sources.tables import RETAILERS, landed_pages, shop_categories

PAGE_COLUMNS = [
    "page_id",
    "crawl_id",
    "retailer",
    "store_id",
    "category",
    "snapshot_date",
    "page_no",
    "status",
    "fetched_at",
]
# Source label written on ingested rows of each retailer.
INGEST_SOURCE = {"alfa": "Alfa", "beta": "beta-market", "gama": "gama"}

ALFA_FIELDS = [
    "product_id",
    "product_name",
    "price",
    "brand",
    "product_category",
    "json_ok",
    "image_url",
    "price_per_unit",
    "minimum_quantity",
    "product_link",
]
BETA_FIELDS = ["product_id", "product_name", "product_price", "product_image", "product_url", "product_rating"]
GAMA_FIELDS = [
    "product_id",
    "product_name",
    "product_price",
    "product_category",
    "product_category2",
    "product_category3",
    "product_image",
    "product_urls",
    "product_ratings",
    "labels",
    "product_promotions",
]
ITEM_FIELDS = {"alfa": ALFA_FIELDS, "beta": BETA_FIELDS, "gama": GAMA_FIELDS}
INGEST_COLUMNS = {
    "alfa": [
        "product_id",
        "product_name",
        "price",
        "price_per_unit",
        "brand",
        "product_category",
        "json_ok",
        "image_url",
        "minimum_quantity",
        "product_link",
    ],
    "beta": BETA_FIELDS + ["fetched_at"],
    "gama": GAMA_FIELDS,
}


# ----------------------------------------------------------------- extraction
def parsed_pages(spark: SparkSession, root: str, retailer: str, date=None) -> DataFrame:
    """The retailer's landed pages, parsed, with ``ok`` and ``products``; for
    alfa and gama also the configured ``page_size``.  ``date`` (one date or a
    list) limits the pages to those snapshot dates (pushed down to the scan)."""
    pages = landed_pages(spark, root).where(F.col("retailer") == retailer)
    if isinstance(date, (list, tuple)):
        pages = pages.where(F.col("snapshot_date").isin([F.lit(d).cast("date") for d in date]))
    elif date is not None:
        pages = pages.where(F.col("snapshot_date") == F.lit(date).cast("date"))
    parsed = with_page_status(extract_pages(pages.select(*PAGE_COLUMNS, "html"), retailer))
    if retailer in ("alfa", "gama"):
        sizes = shop_categories(spark, root).select("retailer", "category", "page_size")
        parsed = parsed.join(sizes, ["retailer", "category"], "left")
    return parsed


def _explode_items(pages: DataFrame, keys: list[str], retailer: str) -> DataFrame:
    rows = pages.select(*keys, F.posexplode("items").alias("_pos", "_item"))
    return rows.select(
        *keys,
        (F.col("_pos") + 1).cast("int").alias("position"),
        *[F.col("_item")[f].alias(f) for f in ITEM_FIELDS[retailer]],
    )


def _extract_query(spark: SparkSession, root: str, retailer: str) -> DataFrame:
    pages = landed_pages(spark, root).where(
        (F.col("retailer") == retailer) & F.col("html").isNotNull()
    )
    parsed = extract_pages(pages.select("page_id", "html"), retailer)
    return _explode_items(parsed.where("parse_ok"), ["page_id"], retailer)


def extract_alfa_tiles(spark: SparkSession, root: str) -> DataFrame:
    """One row per alfa product tile of every landed page, all crawls."""
    return _extract_query(spark, root, "alfa")


def extract_beta_cards(spark: SparkSession, root: str) -> DataFrame:
    """One row per beta product card of every landed page, all crawls."""
    return _extract_query(spark, root, "beta")


def extract_gama_products(spark: SparkSession, root: str) -> DataFrame:
    """One row per gama product block of every landed page, all crawls."""
    return _extract_query(spark, root, "gama")


def page_extraction_status(spark: SparkSession, root: str) -> DataFrame:
    """Every landed page classified usable or not, with its product count."""
    frames = []
    for retailer in RETAILERS:
        pages = landed_pages(spark, root).where(F.col("retailer") == retailer)
        parsed = with_page_status(
            extract_pages(pages.select("page_id", "retailer", "status", "html"), retailer)
        )
        reason = (
            F.when(F.col("parse_ok").isNull() | F.col("status").isNull(), "fetch_failed")
            .when(F.col("status") != 200, "http_status")
            .when(~F.col("parse_ok"), "bad_content")
        )
        frames.append(
            parsed.select(
                "page_id", "retailer", "ok", F.col("products").cast("int").alias("products"), reason.alias("reason")
            )
        )
    return reduce(DataFrame.unionByName, frames)


def listing_totals(spark: SparkSession, root: str, corrected: bool = False) -> DataFrame:
    """Product total read from the results counter of every alfa page."""
    pages = landed_pages(spark, root).where((F.col("retailer") == "alfa") & F.col("html").isNotNull())
    parsed = extract_pages(pages.select("page_id", "crawl_id", "page_no", "html"), "alfa")
    return parsed.select(
        "page_id", "crawl_id", "page_no", counter_total(F.col("counter_text"), corrected).alias("total")
    )


def listing_last_pages(spark: SparkSession, root: str) -> DataFrame:
    """Last page number from the pager of every beta page."""
    pages = landed_pages(spark, root).where((F.col("retailer") == "beta") & F.col("html").isNotNull())
    parsed = extract_pages(pages.select("page_id", "crawl_id", "page_no", "html"), "beta")
    return parsed.select("page_id", "crawl_id", "page_no", "pager_found", "last_page")


# ----------------------------------------------------------------- decisions
def decided_pages(spark: SparkSession, root: str, retailer: str, date=None) -> DataFrame:
    """Current, de-duplicated pages of every listing with the crawl's plan and
    acceptance decided (``planned``/``kept`` flags)."""
    return decide(parsed_pages(spark, root, retailer, date), retailer)


def accept_pages(spark: SparkSession, root: str, retailer: str) -> DataFrame:
    return decided_pages(spark, root, retailer).where("kept").select(
        *LISTING, "page_no", "page_id", "crawl_id", F.col("products").cast("int").alias("products")
    )


def accept_alfa_pages(spark: SparkSession, root: str) -> DataFrame:
    """alfa pages kept: planned pages before the first failure."""
    return accept_pages(spark, root, "alfa")


def accept_beta_pages(spark: SparkSession, root: str) -> DataFrame:
    """beta pages kept: every planned page that is ok."""
    return accept_pages(spark, root, "beta")


def accept_gama_pages(spark: SparkSession, root: str) -> DataFrame:
    """gama pages kept: in order until a short page, stopping before a failure."""
    return accept_pages(spark, root, "gama")


def offset_pages(decided: DataFrame) -> DataFrame:
    """Planned pages of every alfa listing with their offsets.

    A total so large that the offsets leave the 32-bit range can't be right, so its
    listing gets no plan."""
    size = F.col("page_size").cast("long")
    first = decided.where((F.col("page_no") == 1) & ((F.col("planned_pages") - 1) * size < 2**31))
    planned = numbered_pages(first.select(*LISTING, "page_size", "planned_pages"), F.col("planned_pages"))
    return planned.select(
        *LISTING, "page_no", ((F.col("page_no") - 1) * F.col("page_size")).cast("int").alias("start"), F.col("page_size").cast("int").alias("sz")
    )


def plan_alfa_requests(spark: SparkSession, root: str) -> DataFrame:
    """Offset requests of every alfa listing, from the total on its first page."""
    return offset_pages(decided_pages(spark, root, "alfa"))


def plan_beta_requests(spark: SparkSession, root: str) -> DataFrame:
    """Numbered page requests of every beta listing, from its first page's pager."""
    first = decided_pages(spark, root, "beta").where("page_no = 1")
    return numbered_pages(first.select(*LISTING, "planned_pages"), F.col("planned_pages")).select(*LISTING, "page_no")


def plan_gama_next_requests(spark: SparkSession, root: str) -> DataFrame:
    """Next offset of every gama listing whose pages so far all came back full."""
    decided = decided_pages(spark, root, "gama").where(
        F.col("next_start").isNotNull() & (F.col("page_no") == F.col("max_page"))
    )
    return decided.select(
        *LISTING,
        (F.col("max_page") + 1).cast("int").alias("page_no"),
        F.col("next_start").cast("int").alias("start"),
    )


# ----------------------------------------------------------------- ingestion
def ingest_rows(decided: DataFrame, retailer: str) -> DataFrame:
    """Product rows of the kept pages, with listing keys, page and position."""
    keys = LISTING + ["page_no"] + (["fetched_at"] if retailer == "beta" else [])
    rows = _explode_items(decided.where("kept"), keys, retailer)
    return rows.select(
        *LISTING,
        "page_no",
        "position",
        *INGEST_COLUMNS[retailer],
        F.lit(INGEST_SOURCE[retailer]).alias("source"),
    )


def ingest_listings(spark: SparkSession, root: str, retailer: str, date=None) -> DataFrame:
    return ingest_rows(decided_pages(spark, root, retailer, date), retailer)


def ingest_alfa_listings(spark: SparkSession, root: str) -> DataFrame:
    """Dated alfa product rows of each listing's current crawl, pages kept
    until the first error."""
    return ingest_listings(spark, root, "alfa")


def ingest_beta_listings(spark: SparkSession, root: str) -> DataFrame:
    """Dated beta product rows of each listing's current crawl, failed pages
    skipped."""
    return ingest_listings(spark, root, "beta")


def ingest_gama_listings(spark: SparkSession, root: str) -> DataFrame:
    """Dated gama product rows of each listing's current crawl, pages read
    until a short one."""
    return ingest_listings(spark, root, "gama")


def all_ingested(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """The three retailers' ingested rows, reduced to shared columns."""
    return reduce(
        DataFrame.unionByName,
        [ingest_listings(spark, root, r).select(*columns) for r in RETAILERS],
    )


def running_rows_by_page(spark: SparkSession, root: str) -> DataFrame:
    """Products per kept page and the running total within its listing."""
    kept = reduce(DataFrame.unionByName, [accept_pages(spark, root, r) for r in RETAILERS])
    w = Window.partitionBy(*LISTING).orderBy("page_no").rowsBetween(Window.unboundedPreceding, 0)
    return kept.select(
        *LISTING,
        "page_no",
        F.col("products").cast("bigint").alias("products"),
        F.sum("products").over(w).cast("bigint").alias("running_products"),
    )


def listing_outcomes(decided: DataFrame, retailer: str, also: list | None = None) -> DataFrame:
    """Per listing of the current crawls: kept pages, kept products, the
    page-1 total (alfa) and whether the kept pages cover the whole listing:
    alfa – the kept products reach the page-1 total; beta – every planned
    page was kept and at least one was planned; gama – the last kept page is
    short.  ``also`` holds further aggregates over a listing's pages."""
    kept_products = F.sum(F.when(F.col("kept"), F.col("products")))
    measures = [
        *(also or []),
        F.sum(F.col("kept").cast("int")).alias("pages_kept"),
        F.coalesce(kept_products, F.lit(0)).cast("bigint").alias("products_kept"),
    ]
    if retailer == "alfa":
        measures.append(F.max(F.when(F.col("page_no") == 1, F.col("total"))).alias("expected_total"))
        complete = F.col("expected_total").isNotNull() & (F.col("products_kept") >= F.col("expected_total"))
    else:
        measures.append(F.lit(None).cast("bigint").alias("expected_total"))
    if retailer == "beta":
        # Planned pages that never landed are not kept, so they count as missed.
        measures.append(F.max("planned_pages").alias("_planned_pages"))
        complete = (F.col("_planned_pages") >= 1) & (F.col("pages_kept") == F.col("_planned_pages"))
    if retailer == "gama":
        last_kept = F.max(F.when(F.col("kept"), F.struct("page_no", "products", "page_size")))
        measures.append(last_kept.alias("_last_kept"))
        complete = F.col("_last_kept.products") < F.col("_last_kept.page_size")
    agg = decided.groupBy(*LISTING).agg(*measures)
    return agg.withColumn("complete", F.coalesce(complete, F.lit(False)))


def listing_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per landed listing: crawls, pages landed, planned and kept, and whether
    the accepted pages cover the whole listing."""
    meta = landed_pages(spark, root).select(*PAGE_COLUMNS)
    marked = mark_current_crawl(meta)
    landed = marked.groupBy(*LISTING).agg(
        F.count_distinct("crawl_id").cast("int").alias("crawls"),
        F.sum(F.col("is_current").cast("int")).cast("int").alias("pages_landed"),
    )
    outcomes = reduce(
        DataFrame.unionByName,
        [
            listing_outcomes(decided_pages(spark, root, r), r).select(
                *LISTING, "pages_kept", "products_kept", "expected_total", "complete"
            )
            for r in RETAILERS
        ],
    )
    return landed.join(outcomes, LISTING, "left").select(
        *LISTING,
        "crawls",
        "pages_landed",
        F.coalesce("pages_kept", F.lit(0)).cast("int").alias("pages_kept"),
        F.coalesce("products_kept", F.lit(0)).cast("bigint").alias("products_kept"),
        F.col("expected_total").cast("bigint").alias("expected_total"),
        F.coalesce("complete", F.lit(False)).alias("complete"),
    )


def listing_report(
    spark: SparkSession,
    root: str,
    date=None,
    decided: dict | None = None,
    failed_retailers: set | None = None,
) -> DataFrame:
    """Every configured listing of a crawl day – shop categories crossed with
    the stores that landed any page of that retailer that day – with pages
    kept, products and outcome (not_crawled, failed, empty or written).

    ``decided`` may hold already computed page decisions per retailer; a
    retailer in ``failed_retailers`` reports its crawled listings as failed."""
    decided = decided or {}
    failed_retailers = failed_retailers or set()
    outcomes = reduce(
        DataFrame.unionByName,
        [
            listing_outcomes(decided[r] if r in decided else decided_pages(spark, root, r, date), r).select(
                *LISTING, "pages_kept", "products_kept"
            )
            for r in RETAILERS
            if r not in failed_retailers
        ],
    )
    return report_outcomes(spark, root, outcomes, date)


def report_outcomes(spark: SparkSession, root: str, outcomes: DataFrame, date=None) -> DataFrame:
    """Every configured listing of each crawl day with what ``outcomes`` says of it."""
    meta = landed_pages(spark, root).select(*LISTING)
    if date is not None:
        meta = meta.where(F.col("snapshot_date") == F.lit(date).cast("date"))
    stores = meta.select("retailer", "store_id", "snapshot_date").distinct()
    crawled = meta.distinct().withColumn("_landed", F.lit(True))
    configured = shop_categories(spark, root).select("retailer", "category")
    universe = stores.join(configured, "retailer")
    report = universe.join(crawled, LISTING, "left").join(outcomes, LISTING, "left")
    pages_kept = F.coalesce("pages_kept", F.lit(0)).cast("int")
    products = F.coalesce("products_kept", F.lit(0)).cast("bigint")
    outcome = (
        F.when(F.col("_landed").isNull(), "not_crawled")
        .when(pages_kept == 0, "failed")
        .when(products == 0, "empty")
        .otherwise("written")
    )
    return report.select(
        *LISTING, pages_kept.alias("pages_kept"), products.alias("products"), outcome.alias("outcome")
    )


def empty_category_report(spark: SparkSession, root: str) -> DataFrame:
    """Configured listings that produced no rows on a crawl day, and why."""
    report = listing_report(spark, root)
    return report.where(F.col("outcome") != "written").select(*LISTING, F.col("outcome").alias("reason"))


# ------------------------------------------------------------- crawl reports
def current_crawl_pages(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each listing's current crawl, whatever their status."""
    meta = landed_pages(spark, root).select(*PAGE_COLUMNS)
    return (
        mark_current_crawl(meta)
        .where("is_current")
        .select("page_id", "crawl_id", "retailer", "store_id", "category", "snapshot_date", "page_no", "status")
    )


def crawl_timing_report(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl: pages, failures, duration, past-midnight flag and lateness."""
    pages = landed_pages(spark, root).select(
        *PAGE_COLUMNS, "landed_at", F.col("html").isNull().alias("_no_html")
    )
    failed = F.coalesce(F.col("status") != 200, F.lit(True)) | F.col("_no_html")
    delay = F.timestamp_diff("MICROSECOND", F.col("fetched_at"), F.col("landed_at"))
    agg = pages.groupBy("crawl_id").agg(
        F.first("retailer").alias("retailer"),
        F.first("store_id").alias("store_id"),
        F.first("category").alias("category"),
        F.first("snapshot_date").alias("snapshot_date"),
        F.count(F.lit(1)).cast("int").alias("pages"),
        F.sum(failed.cast("int")).cast("int").alias("failed"),
        F.min("fetched_at").alias("started"),
        F.max("fetched_at").alias("finished"),
        F.max(delay).alias("_delay"),
    )
    seconds = F.timestamp_diff("MICROSECOND", F.col("started"), F.col("finished")) / 1_000_000
    return agg.select(
        "crawl_id",
        "retailer",
        "store_id",
        "category",
        "snapshot_date",
        "pages",
        "failed",
        "started",
        "finished",
        F.floor(seconds).cast("bigint").alias("seconds"),
        (F.to_date("finished") > F.col("snapshot_date")).alias("past_midnight"),
        F.floor(F.col("_delay") / 1_000_000).cast("bigint").alias("max_landing_delay_seconds"),
    )


def fetch_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Landed pages per retailer, day and status class, with their share."""
    pages = landed_pages(spark, root).select("retailer", "snapshot_date", "status")
    status_class = F.when(F.col("status").isNull(), "none").otherwise(
        F.concat(F.substring(F.col("status").cast("string"), 1, 1), F.lit("xx"))
    )
    counts = pages.groupBy("retailer", "snapshot_date", status_class.alias("status_class")).agg(
        F.count(F.lit(1)).alias("pages")
    )
    day = Window.partitionBy("retailer", "snapshot_date")
    return counts.withColumn("share", F.col("pages") / F.sum("pages").over(day))


def late_landing_report(spark: SparkSession, root: str) -> DataFrame:
    """Landed pages that reached the table more than a day after their fetch."""
    pages = landed_pages(spark, root).select(
        "page_id", "crawl_id", "retailer", "snapshot_date", "fetched_at", "landed_at"
    )
    micros = F.timestamp_diff("MICROSECOND", F.col("fetched_at"), F.col("landed_at"))
    return pages.where(micros > 24 * 3600 * 1_000_000).withColumn("delay_hours", micros / 3.6e9)


def crawl_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per retailer and crawl day: configured listings (categories × stores
    that landed pages), and how many were not crawled, failed, came back
    empty or were written, with the written share."""
    report = listing_report(spark, root)
    counts = report.groupBy("retailer", "snapshot_date").agg(
        F.count(F.lit(1)).alias("listings"),
        *[
            F.sum((F.col("outcome") == o).cast("long")).alias(o)
            for o in ("not_crawled", "failed", "empty", "written")
        ],
    )
    return counts.withColumn("written_share", F.col("written") / F.col("listings"))
