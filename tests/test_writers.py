"""Written tables: reruns, resumed runs, CSV snapshots, nutrition records and
the streaming ingestion with late pages."""

import csv
import datetime as dt
import glob
import os
import urllib.parse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfprice.plans import landed_jobs, nutrition

from .page_fixtures import DAY, alfa_page, beta_page, gama_page, page_row, write_tables

DAYS = [DAY + dt.timedelta(days=i) for i in range(3)]
ROW_KEYS = ["retailer", "store_id", "category", "snapshot_date", "page_no", "position", "product_id", "product_name"]


def _pages():
    rows, pid = [], 0
    for d in DAYS:
        for cat in ("mercearia", "a/b"):
            pid += 1
            rows.append(page_row(pid, pid, "alfa", cat, 1, alfa_page(2, total=2, first=pid), day=d))
            pid += 1
            rows.append(page_row(pid, pid, "beta", cat, 1, beta_page(1, first=pid), day=d))
            pid += 1
            rows.append(page_row(pid, pid, "gama", cat, 1, gama_page(1, first=pid), day=d))
    return rows


CATEGORIES = [(r, c, 2 if r != "beta" else None) for r in ("alfa", "beta", "gama") for c in ("mercearia", "a/b")]


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return write_tables(str(tmp_path_factory.mktemp("tables")), _pages(), CATEGORIES)


def _batch_rows(spark, root):
    return sorted(tuple(r) for r in landed_jobs.all_ingested(spark, root, ROW_KEYS).collect())


def test_nutrition_refetch_replaces_record(spark, scratch):
    schema = pa.schema([("fetch_id", pa.int64()), ("retailer", pa.string()), ("product_id", pa.string()),
                        ("url", pa.string()), ("fetched_at", pa.timestamp("us")), ("html", pa.string())])
    page = '<div class="serving-size"><p>Porção</p><p>{}</p></div>'
    t0 = dt.datetime(2025, 2, 1, 8)
    first = os.path.join(scratch, "first")
    os.makedirs(first)
    pq.write_table(pa.Table.from_pylist([
        {"fetch_id": 1, "retailer": "alfa", "product_id": "7", "url": "u", "fetched_at": t0, "html": page.format("100")},
        {"fetch_id": 2, "retailer": "alfa", "product_id": "8", "url": "u", "fetched_at": t0, "html": page.format("50")},
    ], schema=schema), os.path.join(first, "product_pages.parquet"))
    second = os.path.join(scratch, "second")
    os.makedirs(second)
    pq.write_table(pa.Table.from_pylist([
        {"fetch_id": 3, "retailer": "alfa", "product_id": "7", "url": "u", "fetched_at": t0 + dt.timedelta(days=1), "html": page.format("120")},
        {"fetch_id": 4, "retailer": "alfa", "product_id": "8", "url": "u", "fetched_at": t0 + dt.timedelta(days=1), "html": None},
    ], schema=schema), os.path.join(second, "product_pages.parquet"))
    table = os.path.join(scratch, "nutrition")
    nutrition.write_nutrition(spark, first, table)
    nutrition.write_nutrition(spark, second, table)
    nutrition.write_nutrition(spark, second, table)
    got = {r.product_id: (r.fetch_id, r.serving_size) for r in spark.read.parquet(table).collect()}
    assert got == {"7": (3, "120"), "8": (2, "50")}


def test_nutrition_changes_between_fetches(spark, scratch):
    # Made-up product pages: one product fetched twice with a changed serving
    # size, a changed nutrient, a new section and a dropped one.
    schema = pa.schema([("fetch_id", pa.int64()), ("retailer", pa.string()), ("product_id", pa.string()),
                        ("url", pa.string()), ("fetched_at", pa.timestamp("us")), ("html", pa.string())])

    def page(serving, salt, sections):
        rows = "".join(
            f'<p class="mb-0">{h}:</p><p>{v}</p>' for h, v in sections
        )
        return (
            f'<div class="serving-size"><p>Porção</p><p>{serving}</p></div>'
            '<div class="nutrients-table"><div class="nutrients-row">h</div>'
            f'<div class="nutrients-row"><div class="nutriInfo-details">sal</div><div class="nutriInfo-details">{salt}</div>'
            '<div class="nutriInfo-details">g</div></div></div>'
            f'<div class="ct-pdp--description-content">{rows}</div>'
        )

    t0 = dt.datetime(2025, 2, 1, 8)
    pq.write_table(pa.Table.from_pylist([
        {"fetch_id": 1, "retailer": "alfa", "product_id": "7", "url": "u", "fetched_at": t0,
         "html": page("100", "0,1", [("Origem", "Portugal"), ("Marca", "X")])},
        {"fetch_id": 2, "retailer": "alfa", "product_id": "7", "url": "u", "fetched_at": t0 + dt.timedelta(days=1),
         "html": page("90", "0,1", [("Origem", "Espanha"), ("Alergénios", "leite")])},
        {"fetch_id": 3, "retailer": "alfa", "product_id": "8", "url": "u", "fetched_at": t0, "html": page("50", "1", [])},
    ], schema=schema), os.path.join(scratch, "product_pages.parquet"))
    got = {(r.prev_fetch_id, r.fetch_id, r.field, r.prev_value, r.value) for r in nutrition.nutrition_changes(spark, scratch).collect()}
    assert got == {
        (1, 2, "serving_size", "100", "90"),
        (1, 2, "description:Origem", "Portugal", "Espanha"),
        (1, 2, "description:Marca", "X", None),
        (1, 2, "description:Alergénios", None, "leite"),
    }
