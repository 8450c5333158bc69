"""What crawls have to fetch, and how each day's ingestion went."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.paging import LISTING, numbered_pages
from ..session import cut_lineage
from ..sources.tables import RETAILERS, landed_pages
from .landed_jobs import (
    INGEST_COLUMNS,
    ITEM_FIELDS,
    decided_pages,
    listing_outcomes,
    offset_pages,
    report_outcomes,
)

_GRID = "/on/demandware.store/Search-UpdateGrid?cgid="


def percent_encoded(text: Column) -> Column:
    """UTF-8 percent-encoding of all but ASCII letters, digits and ``-._~``."""
    # The built-in function encodes forms, where a space is a plus and a star stays.
    form = F.url_encode(text)
    return F.replace(F.replace(F.replace(form, F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def request_url(retailer: str) -> Column:
    """URL of one listing page; needs the listing's keys, ``page_no``, ``start`` and ``sz``."""
    category, store = percent_encoded(F.col("category")), F.col("store_id").cast("string")
    if retailer == "alfa":
        parts = [f"https://www.alfa-mercado.example{_GRID}", category, "&pmin=0.01&start=", F.col("start"), "&sz=", F.col("sz"), "&store=", store]
    elif retailer == "beta":
        parts = [
            "https://loja.beta-market.example/wp-admin/admin-ajax.php?q=&o=maisbaixo&categoria=", category,
            "&subcategorias=&filtros=&cp=", F.col("page_no"), "&novidades=0&loja=", store,
        ]
    else:
        padded = F.when(F.length(store) < 3, F.lpad(store, 3, "0")).otherwise(store)
        parts = [
            f"https://www.gama-hiper.example{_GRID}", category, "&prefn1=soldInStores&prefv1=", padded,
            "&start=", F.col("start"), "&sz=", F.col("sz"), "&next=true",
        ]
    return F.concat(*[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts])


def crawl_work_list(spark: SparkSession, root: str) -> DataFrame:
    """Every page request of each listing's crawl, with its URL and whether the page is in hand.

    Page 1 is always requested; what follows is planned from the pages at hand.  Offset
    listings without a page size above 0 can't be requested."""
    listings = landed_pages(spark, root).select(*LISTING).distinct()
    lists = []
    for retailer in RETAILERS:
        decided = decided_pages(spark, root, retailer)
        facts = [c for c in ("planned_pages", "max_page", "next_start") if c in decided.columns]
        sized = "page_size" in decided.columns
        # Small rows without the products, read several times below.
        pages = cut_lineage(decided.select(*LISTING, "page_no", "ok", *facts, *(["page_size"] if sized else [])))
        first = listings.where(F.col("retailer") == retailer).withColumn("page_no", F.lit(1))
        if retailer == "alfa":
            planned = offset_pages(pages).select(*LISTING, "page_no")
        elif retailer == "beta":
            planned = numbered_pages(pages.where("page_no = 1").select(*LISTING, "planned_pages"), F.col("planned_pages")).select(*LISTING, "page_no")
        else:
            last = F.max(F.col("max_page") + F.col("next_start").isNotNull().cast("int")).alias("last")
            planned = numbered_pages(pages.groupBy(*LISTING).agg(last), F.col("last")).select(*LISTING, "page_no")
        requests = first.unionByName(planned).distinct()
        if sized:
            sizes = pages.groupBy(*LISTING).agg(F.max("page_size").alias("sz")).where("sz > 0")
            requests = requests.join(sizes, LISTING)
        else:
            requests = requests.withColumn("sz", F.lit(None).cast("int"))
        held = pages.where("ok").select(*LISTING, "page_no", F.lit(True).alias("held"))
        start = ((F.col("page_no") - 1) * F.col("sz")).cast("int")
        lists.append(
            requests.join(held, [*LISTING, "page_no"], "left")
            .withColumn("start", start)
            .select(*LISTING, "page_no", "start", "sz", request_url(retailer).alias("url"), F.coalesce("held", F.lit(False)).alias("in_hand"))
        )
    return reduce(DataFrame.unionByName, lists)


def _nulls_by_column(retailer: str) -> list[Column]:
    """Per listing, how many ingested rows have a null in each column."""
    found = []
    fixed = [*LISTING, "page_no"]
    for column in [*fixed, *INGEST_COLUMNS[retailer]]:
        if column in ITEM_FIELDS[retailer]:
            nulls = F.size(F.filter("items", lambda item: item[column].isNull()))
        else:
            nulls = F.when(F.col(column).isNull(), F.size("items"))
        found.append(F.sum(F.when(F.col("kept"), nulls)).alias(f"null {column}"))
    return found


def ingest_run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Files, lines, seconds, nulls per column and status of every retailer's daily run.

    Pages are parsed once a retailer; nulls are counted inside the pages' products, so
    no product row is shuffled."""
    outcomes, nulls = [], []
    day = ["retailer", "snapshot_date"]
    for retailer in RETAILERS:
        measures = _nulls_by_column(retailer)
        found = cut_lineage(listing_outcomes(decided_pages(spark, root, retailer), retailer, measures))
        outcomes.append(found.select(*LISTING, "pages_kept", "products_kept"))
        columns = [c for c in found.columns if c.startswith("null ")]
        sums = found.groupBy(*day).agg(*[F.coalesce(F.sum(f"`{c}`"), F.lit(0)).alias(c) for c in columns])
        # The row's place in its page and its source are made by the ingestion.
        entries = [F.lit(0).cast("long").alias(c) for c in ("null position", "null source")]
        filled = sums.select(*day, *[F.col(f"`{c}`") for c in columns], *entries)
        keys = [part for c in filled.columns[len(day):] for part in (F.lit(c.removeprefix("null ")), F.col(f"`{c}`").cast("long"))]
        nulls.append(filled.select(*day, F.create_map(*keys).alias("nulls")))
    report = report_outcomes(spark, root, cut_lineage(reduce(DataFrame.unionByName, outcomes)))
    incomplete = F.max(F.col("outcome").isin("failed", "not_crawled"))
    runs = report.groupBy(*day).agg(incomplete.alias("incomplete"))
    written = reduce(DataFrame.unionByName, outcomes).groupBy(*day).agg(
        F.sum((F.col("products_kept") > 0).cast("long")).alias("files"), F.sum("products_kept").cast("long").alias("lines")
    )
    seconds = F.timestamp_diff("SECOND", F.min("fetched_at"), F.max("fetched_at"))
    days = landed_pages(spark, root).groupBy(*day).agg(seconds.alias("elapsed_seconds"))
    status = F.when(F.col("lines") == 0, "failed").when(F.col("incomplete"), "partial").otherwise("complete")
    found = days.join(written, day, "left").join(reduce(DataFrame.unionByName, nulls), day, "left").join(runs, day, "left")
    return found.select(
        *day, F.coalesce("files", F.lit(0)).alias("files"), F.coalesce("lines", F.lit(0)).alias("lines"), "elapsed_seconds", "nulls", status.alias("status")
    )
