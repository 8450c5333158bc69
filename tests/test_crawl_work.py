"""Work lists, run metrics and the catalogue, on pages and rows made up for the tests."""

import collections
import datetime as dt
import urllib.parse

import pytest
from pyspark.sql import functions as F

from shelfprice.plans import crawl_work, landed_jobs
from shelfprice.plans.catalogue import catalogue_of, product_catalogue

from .page_fixtures import DAY, alfa_page, beta_page, gama_page, page_row, write_tables

ODD = "café *~+/ a"


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    pages = [
        page_row(1, 1, "alfa", "c", 1, alfa_page(2, total=5)),
        page_row(2, 1, "alfa", "c", 2, None, status=500, minute=1),
        page_row(3, 2, "alfa", ODD, 1, alfa_page(1, total=9999999999999)),
        page_row(4, 3, "beta", "c", 1, beta_page(2, last=3)),
        page_row(5, 3, "beta", "c", 3, beta_page(1), minute=2),
        page_row(6, 4, "beta", ODD, 1, beta_page(1) + "<div class='page js-change-page' data-page='3000000'></div>"),
        page_row(7, 5, "gama", "c", 1, gama_page(2), store=7),
        page_row(8, 5, "gama", "c", 2, gama_page(2), minute=1, store=7),
        page_row(9, 6, "gama", ODD, 1, gama_page(1), store=1234),
        page_row(10, 7, "gama", "unsized", 1, gama_page(1)),
        page_row(11, 8, "beta", "c", 1, None, status=None, day=DAY + dt.timedelta(days=1)),
    ]
    categories = [("alfa", "c", 2), ("alfa", ODD, 2), ("beta", "c", None), ("beta", ODD, None), ("gama", "c", 2), ("gama", ODD, 2), ("gama", "unsized", 0)]
    return write_tables(str(tmp_path_factory.mktemp("tables")), pages, categories)


def test_huge_counters_only_concern_their_listing(spark, root):
    offsets = landed_jobs.plan_alfa_requests(spark, root).collect()
    assert [(r.category, r.page_no, r.start) for r in sorted(offsets)] == [("c", 1, 0), ("c", 2, 2), ("c", 3, 4)]
    pages = landed_jobs.plan_beta_requests(spark, root).groupBy("category").agg(F.count_distinct("page_no"), F.min("page_no"), F.max("page_no"))
    assert {tuple(r) for r in pages.collect()} == {("c", 3, 1, 3), (ODD, 3_000_000, 1, 3_000_000)}


def test_work_list_names_every_request(spark, root):
    rows = crawl_work.crawl_work_list(spark, root).where("page_no < 10").collect()
    held = {(r.retailer, r.category, r.snapshot_date, r.page_no): r for r in rows}
    assert len(held) == len(rows)
    by_listing = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: r.page_no):
        by_listing[r.retailer, r.category, (r.snapshot_date - DAY).days].append(r.in_hand)
    assert by_listing == {
        ("alfa", "c", 0): [True, False, False], ("alfa", ODD, 0): [True], ("beta", "c", 0): [True, False, True],
        ("beta", ODD, 0): [True] + [False] * 8, ("gama", "c", 0): [True, True, False], ("gama", ODD, 0): [True], ("beta", "c", 1): [False],
    }
    coded = urllib.parse.quote(ODD, safe="-._~")
    assert held["alfa", ODD, DAY, 1].url == (
        f"https://www.alfa-mercado.example/on/demandware.store/Search-UpdateGrid?cgid={coded}&pmin=0.01&start=0&sz=2&store=1"
    )
    assert held["beta", ODD, DAY, 2].url == (
        "https://loja.beta-market.example/wp-admin/admin-ajax.php?q=&o=maisbaixo"
        f"&categoria={coded}&subcategorias=&filtros=&cp=2&novidades=0&loja=1"
    )
    grid = "https://www.gama-hiper.example/on/demandware.store/Search-UpdateGrid?cgid="
    assert held["gama", "c", DAY, 3].url == f"{grid}c&prefn1=soldInStores&prefv1=007&start=4&sz=2&next=true"
    assert "prefv1=1234&" in held["gama", ODD, DAY, 1].url


def brute_metrics(spark, root) -> dict:
    found = {}
    report = landed_jobs.listing_report(spark, root).collect()
    fetched = landed_jobs.landed_pages(spark, root).select("retailer", "snapshot_date", "fetched_at").collect()
    for retailer in ("alfa", "beta", "gama"):
        ingested = landed_jobs.ingest_listings(spark, root, retailer)
        rows = ingested.collect()
        for day in {r.snapshot_date for r in fetched if r.retailer == retailer}:
            mine = [r for r in rows if r.snapshot_date == day]
            times = [r.fetched_at for r in fetched if (r.retailer, r.snapshot_date) == (retailer, day)]
            outcomes = {r.outcome for r in report if (r.retailer, r.snapshot_date) == (retailer, day)}
            status = "partial" if outcomes & {"failed", "not_crawled"} else "complete"
            found[retailer, day] = (
                len({(r.store_id, r.category) for r in mine}), len(mine), int((max(times) - min(times)).total_seconds()),
                {c: sum(r[c] is None for r in mine) for c in ingested.columns}, status if mine else "failed",
            )
    return found


def test_run_metrics_equal_counting_the_rows(spark, root, sf0001):
    for folder in (root, sf0001):
        rows = crawl_work.ingest_run_metrics(spark, folder).collect()
        assert {(r.retailer, r.snapshot_date): tuple(r)[2:] for r in rows} == brute_metrics(spark, folder)


def test_catalogue_keeps_each_fields_latest_value(spark, sf0001):
    day = lambda d: dt.date(2025, 1, d)
    rows = [
        ("alfa", "p", day(1), "b", "Arroz 1kg", "M", "old.jpg"), ("alfa", "p", day(2), "b", "Arroz 2kg", None, ""),
        ("alfa", "p", day(2), "a", "Arroz 1,5kg", "", None), ("alfa", "p", day(2), "a", "Arroz 2kg", None, None),
        ("beta", "p", day(3), "c", None, None, None), ("beta", "", day(3), "c", "x", None, None), ("beta", None, day(3), "c", "x", None, None),
    ]
    table = spark.createDataFrame(rows, "retailer string, product_id string, snapshot_date date, category string, product_name string, brand string, image string")
    found = {r.retailer: tuple(r)[2:] for r in catalogue_of(table).collect()}
    assert found == {
        "alfa": ("Arroz 1,5kg", "M", "old.jpg", ["a", "b"], 5000.0, "g", None, day(1), day(2)),
        "beta": (None, None, None, ["c"], None, None, None, day(3), day(3)),
    }
    whole = product_catalogue(spark, sf0001)
    assert whole.count() == whole.select("retailer", "product_id").distinct().count() > 0
