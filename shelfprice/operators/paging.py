"""Which landed pages a crawl asks for and which it keeps.

The crawler walks a listing page by page and stops on its own rules; here the
same decisions are set logic over all landed pages of a listing
``(retailer, store_id, category, snapshot_date)``:

* only the listing's **current crawl** counts – the crawl whose earliest
  ``fetched_at`` is latest (ties: larger ``crawl_id``), so a same-day rerun
  replaces the earlier one; a page number held twice counts once (the later
  fetch, ties: larger ``page_id``);
* a page is **ok** when its status is 200, it has html and extraction found
  every required item;
* **alfa** plans offsets ``0, sz, 2·sz, …`` below the page-1 total and keeps
  planned pages before the first failure;
* **beta** plans pages ``1..last`` from the page-1 pager and keeps every planned
  page that is ok;
* **gama** walks pages in order, stops before a failure or gap and after the
  first short page (fewer than ``sz`` products).

Every window here is partitioned by the listing keys, so the whole decision
costs one shuffle of page summaries (never of html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LISTING = ["retailer", "store_id", "category", "snapshot_date"]


def counter_total(counter_text: Column, corrected: bool = False) -> Column:
    """Numerically largest run of ASCII digits in the counter text.  As the
    crawler did, a thousands dot splits a number ('1.234' gives 234) unless
    ``corrected`` joins digit groups first."""
    text = counter_text
    if corrected:
        text = F.regexp_replace(text, r"(?<=[0-9])[.](?=[0-9]{3}(?![0-9]))", "")
    runs = F.regexp_extract_all(text, F.lit("[0-9]+"), 0)
    return F.array_max(F.transform(runs, lambda r: r.try_cast("decimal(38,0)"))).try_cast("bigint")


def with_page_status(extracted: DataFrame) -> DataFrame:
    """Adds ``ok`` and ``products`` (product count of an ok page, else null)."""
    ok = (F.col("status") == 200) & F.coalesce(F.col("parse_ok"), F.lit(False))
    ok = F.coalesce(ok, F.lit(False))
    return extracted.withColumn("ok", ok).withColumn(
        "products", F.when(ok, F.size("items"))
    )


def mark_current_crawl(pages: DataFrame) -> DataFrame:
    """Adds ``is_current``: the row belongs to its listing's current crawl."""
    same_crawl = Window.partitionBy(*LISTING).orderBy("crawl_id").rangeBetween(0, 0)
    listing = Window.partitionBy(*LISTING)
    crawl_start = F.min("fetched_at").over(same_crawl)
    marked = pages.withColumn("_crawl_start", crawl_start)
    best = F.max(F.struct(F.col("_crawl_start"), F.col("crawl_id"))).over(listing)
    return marked.withColumn("is_current", best["crawl_id"] == F.col("crawl_id")).drop("_crawl_start")


def current_pages(pages: DataFrame) -> DataFrame:
    """Pages of each listing's current crawl, one per page number (the later
    fetch, ties: larger page_id)."""
    current = mark_current_crawl(pages).where("is_current").drop("is_current")
    order = Window.partitionBy(*LISTING).orderBy(
        "page_no", F.col("fetched_at").desc(), F.col("page_id").desc()
    )
    first_of_page = F.coalesce(F.lag("page_no").over(order) != F.col("page_no"), F.lit(True))
    return current.withColumn("_first", first_of_page).where("_first").drop("_first")


def _page_one(col: str) -> Column:
    return F.max(F.when(F.col("page_no") == 1, F.col(col))).over(Window.partitionBy(*LISTING))


def _page_one_present() -> Column:
    return F.max(F.col("page_no") == 1).over(Window.partitionBy(*LISTING))


def _ordered(frame_end: int | None = 0):
    w = Window.partitionBy(*LISTING).orderBy("page_no")
    if frame_end is None:
        return w
    return w.rowsBetween(Window.unboundedPreceding, frame_end)


def _no_break_so_far() -> Column:
    """True while every page up to this one is present (no gap) and ok."""
    gap_or_bad = (F.row_number().over(_ordered(None)) != F.col("page_no")) | ~F.col("ok")
    return F.sum(F.when(gap_or_bad, 1).otherwise(0)).over(_ordered(0)) == 0


def decide_alfa(pages: DataFrame, corrected_total: bool = False) -> DataFrame:
    """Current, de-duplicated alfa pages with ``total``, ``planned_pages``,
    ``planned`` and ``kept``.  Needs ``page_size`` on every row."""
    cur = current_pages(pages).withColumn("total", counter_total(F.col("counter_text"), corrected_total))
    page1_usable = (
        (_page_one("status") == 200) & _page_one("parse_ok").isNotNull() & _page_one("total").isNotNull()
    )
    sz = F.col("page_size")
    planned_pages = F.when(
        page1_usable & (sz > 0),
        F.ceil(F.greatest(_page_one("total"), F.lit(1)) / sz),
    )
    cur = cur.withColumn("planned_pages", planned_pages)
    planned = F.coalesce((F.col("page_no") >= 1) & (F.col("page_no") <= F.col("planned_pages")), F.lit(False))
    return cur.withColumn("planned", planned).withColumn("kept", planned & _no_break_so_far())


def decide_beta(pages: DataFrame) -> DataFrame:
    """Current, de-duplicated beta pages with ``last``, ``planned`` and ``kept``."""
    cur = current_pages(pages)
    page1_fetched = (_page_one("status") == 200) & _page_one("parse_ok").isNotNull()
    pager_found = _page_one("pager_found")
    last = (
        F.when(~page1_fetched, F.lit(None))
        .when(pager_found, _page_one("last_page"))
        .otherwise(F.lit(1))
    )
    cur = cur.withColumn("planned_pages", F.when(last >= 1, last))
    planned = F.coalesce((F.col("page_no") >= 1) & (F.col("page_no") <= F.col("planned_pages")), F.lit(False))
    return cur.withColumn("planned", planned).withColumn("kept", planned & F.col("ok"))


def decide_gama(pages: DataFrame) -> DataFrame:
    """Current, de-duplicated gama pages with ``kept`` and ``next_start``
    (non-null on every row of a listing whose pages so far all came back
    full).  Needs ``page_size`` on every row."""
    cur = current_pages(pages)
    short = F.coalesce(F.col("products") < F.col("page_size"), F.lit(False))
    short_before = F.sum(F.when(short, 1).otherwise(0)).over(_ordered(-1))
    kept = _no_break_so_far() & (F.coalesce(short_before, F.lit(0)) == 0)
    listing = Window.partitionBy(*LISTING)
    m = F.max("page_no").over(listing)
    n = F.count(F.lit(1)).over(listing)
    all_full = F.min(
        F.coalesce(F.col("ok") & (F.col("products") == F.col("page_size")), F.lit(False))
    ).over(listing)
    full_run = (n == m) & (F.min("page_no").over(listing) == 1) & all_full
    return (
        cur.withColumn("kept", kept)
        .withColumn("max_page", m)
        .withColumn("next_start", F.when(full_run, m * F.col("page_size")))
    )


#: Page numbers made from one array.
_PAGES_TOGETHER = 4096


def numbered_pages(listings: DataFrame, last: Column) -> DataFrame:
    """``listings`` once for every ``page_no`` from 1 to ``last``.

    Numbers are made in blocks, so a listing with very many pages builds no long array."""
    counted = listings.withColumn("_last", last.cast("long")).where("_last >= 1")
    blocks = counted.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_last") - 1) / _PAGES_TOGETHER))))
    first = F.col("_block") * _PAGES_TOGETHER + 1
    pages = F.sequence(first, F.least(first + _PAGES_TOGETHER - 1, F.col("_last")))
    numbered = blocks.withColumn("_page", F.explode(pages)).drop("_last", "_block")
    return numbered.withColumn("page_no", F.col("_page").cast("int")).drop("_page")


def decide(pages: DataFrame, retailer: str) -> DataFrame:
    if retailer == "alfa":
        return decide_alfa(pages)
    if retailer == "beta":
        return decide_beta(pages)
    return decide_gama(pages)
