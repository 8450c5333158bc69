"""Crawl plans and page acceptance on hand-made listings (page size 2).

Each scenario lists the products on landed pages 1, 2, 3...; ``None`` is a
failed fetch."""

import pytest

from shelfprice.plans import landed_jobs

from .page_fixtures import alfa_page, beta_page, gama_page, page_row, write_tables

FAILED = None


def _alfa(n, total, page_no):
    return alfa_page(n, total=total if page_no == 1 else None, first=10 * page_no)


def _listing(retailer, category, pages, page_html, start_id):
    rows = []
    for i, n in enumerate(pages, start=1):
        html = None if n is FAILED else page_html(n, i)
        rows.append(page_row(start_id + i, start_id, retailer, category, i, html, status=500 if n is FAILED else 200, minute=i))
    return rows


ALFA_CASES = {
    # category: (total on page 1, products per page, pages kept)
    "total5": (5, [2, 2, 1], [1, 2, 3]),
    "total4": (4, [2, 2, 2], [1, 2]),
    "failed2": (6, [2, FAILED, 2], [1]),
    "nototal": (None, [2, 2], []),
    "zero": (0, [0], [1]),
}
BETA_CASES = {
    # category: (pager's last page, products per page, pages kept)
    "last3": (3, [2, FAILED, 2], [1, 3]),
    "nopager": (None, [2, 2], [1]),
    "first_failed": (2, [FAILED, 2], []),
}
GAMA_CASES = {
    "short_middle": ([2, 1, 2], [1, 2]),
    "empty_last": ([2, 2, 0], [1, 2, 3]),
    "failed2": ([2, FAILED, 2], [1]),
    "all_full": ([2, 2], [1, 2]),
}


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    rows, categories, next_id = [], [], 100
    for cat, (total, pages, _) in ALFA_CASES.items():
        rows += _listing("alfa", cat, pages, lambda n, i, t=total: _alfa(n, t, i), next_id)
        categories.append(("alfa", cat, 2))
        next_id += 100
    for cat, (last, pages, _) in BETA_CASES.items():
        rows += _listing("beta", cat, pages, lambda n, i, last=last: beta_page(n, last=last if i == 1 else None, first=10 * i), next_id)
        categories.append(("beta", cat, None))
        next_id += 100
    for cat, (pages, _) in GAMA_CASES.items():
        rows += _listing("gama", cat, pages, lambda n, i: gama_page(n, first=10 * i), next_id)
        categories.append(("gama", cat, 2))
        next_id += 100
    # A same-day rerun: crawl 900 starts later and replaces crawl 800; it holds
    # page 1 twice, and the later fetch counts.
    rows += [
        page_row(801, 800, "gama", "rerun", 1, gama_page(1), minute=1),
        page_row(901, 900, "gama", "rerun", 1, gama_page(2, bad=True), minute=5),
        page_row(902, 900, "gama", "rerun", 1, gama_page(2), minute=6),
        page_row(903, 900, "gama", "rerun", 2, gama_page(1), minute=7),
    ]
    categories.append(("gama", "rerun", 2))
    categories.append(("gama", "never", 2))
    return write_tables(str(tmp_path_factory.mktemp("paging")), rows, categories)


def _kept(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.category, []).append(r.page_no)
    return {k: sorted(v) for k, v in out.items()}


def test_alfa_until_error(spark, root):
    kept = _kept(landed_jobs.accept_alfa_pages(spark, root))
    for cat, (_, _, want) in ALFA_CASES.items():
        assert kept.get(cat, []) == want, cat
    plans = _kept(landed_jobs.plan_alfa_requests(spark, root))
    assert plans["total5"] == [1, 2, 3] and plans["total4"] == [1, 2] and plans["zero"] == [1]
    assert "nototal" not in plans


def test_beta_skip_errors(spark, root):
    kept = _kept(landed_jobs.accept_beta_pages(spark, root))
    for cat, (_, _, want) in BETA_CASES.items():
        assert kept.get(cat, []) == want, cat
    plans = _kept(landed_jobs.plan_beta_requests(spark, root))
    assert plans == {"last3": [1, 2, 3], "nopager": [1]}


def test_gama_until_short(spark, root):
    kept = _kept(landed_jobs.accept_gama_pages(spark, root))
    for cat, (_, want) in GAMA_CASES.items():
        assert kept.get(cat, []) == want, cat
    nxt = {r.category: (r.page_no, r.start) for r in landed_jobs.plan_gama_next_requests(spark, root).collect()}
    assert nxt == {"all_full": (3, 4)}


def test_rerun_replaces_earlier_crawl(spark, root):
    pages = landed_jobs.accept_gama_pages(spark, root).where("category = 'rerun'").collect()
    assert sorted((r.page_no, r.page_id, r.products) for r in pages) == [(1, 902, 2), (2, 903, 1)]
    current = {r.page_id for r in landed_jobs.current_crawl_pages(spark, root).where("category = 'rerun'").collect()}
    assert current == {901, 902, 903}


def test_ingest_rows_and_reports(spark, root):
    rows = landed_jobs.ingest_gama_listings(spark, root).where("category = 'short_middle'").collect()
    assert sorted((r.page_no, r.position) for r in rows) == [(1, 1), (1, 2), (2, 1)]
    assert {r.source for r in rows} == {"gama"}
    report = {(r.retailer, r.category): r.reason for r in landed_jobs.empty_category_report(spark, root).collect()}
    assert report[("alfa", "nototal")] == "failed"
    assert report[("alfa", "zero")] == "empty"
    assert report[("gama", "never")] == "not_crawled"
    assert report[("beta", "first_failed")] == "failed"
    assert ("gama", "short_middle") not in report
    running = {
        (r.category, r.page_no): r.running_products
        for r in landed_jobs.running_rows_by_page(spark, root).where("retailer = 'alfa'").collect()
    }
    assert running[("total5", 3)] == 5
    complete = {(r.retailer, r.category): r.complete for r in landed_jobs.listing_completeness(spark, root).collect()}
    assert complete[("alfa", "total5")] and not complete[("alfa", "failed2")]
    assert complete[("beta", "nopager")] and not complete[("beta", "last3")]
    assert complete[("gama", "short_middle")] and not complete[("gama", "all_full")]


def test_crawl_coverage_adds_up(spark, root):
    rows = landed_jobs.crawl_coverage(spark, root).collect()
    for r in rows:
        assert r.listings == r.not_crawled + r.failed + r.empty + r.written
    by_retailer = {r.retailer: r for r in rows}
    assert by_retailer["gama"].not_crawled == 1
    assert (by_retailer["alfa"].failed, by_retailer["alfa"].empty) == (1, 1)
