"""Listing positions, sort-order checks and attribute versions on made-up
landed pages and archive rows."""

import datetime as dt
import os

import pytest

from shelfprice.plans import histories, observations
from shelfprice.sources.tables import TABLE_SCHEMAS

from .page_fixtures import DAY, page_row, write_tables


def _beta_page(cards):
    body = "".join(
        f'<div class="product-cards"><a class="product-cards__link" href="https://shop.example/p/{pid}/">'
        f'<img class="product-cards__image" src="/i.jpg"><h3 class="product-cards__title">{pid} 1 kg</h3>'
        f'<span class="product-cards_price">{price}€ / UN</span></a></div>'
        for pid, price in cards
    )
    return f"<html><body>{body}</body></html>"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("history"))
    d2 = DAY + dt.timedelta(days=1)
    pages = [
        page_row(1, 1, "beta", "c", 1, _beta_page([("a", "1,00"), ("b", "2,00"), ("c", "3,00")])),
        # Day two: c moves up, a repeats (keeps its first rank), prices dip.
        page_row(2, 2, "beta", "c", 1, _beta_page([("c", "3,00"), ("a", "1,00"), ("a", "1,00"), ("d", "2,50")]), day=d2),
    ]
    write_tables(folder, pages, [("beta", "c", None)])
    rows = {
        "alfa": [
            ("Arroz 1kg", "7", 1.0, None, "Marca", "X", None, None, None, "c", "2024-10-01", "Alfa", "raw/alfa/000001/20241001/c.csv"),
            ("Arroz 1kg", "7", 1.0, None, "Marca", "X", None, None, None, "c", "2024-10-02", "Alfa", "raw/alfa/000001/20241002/c.csv"),
            ("ARROZ 1KG", "7", 1.0, None, "Marca", "X", None, None, None, "c", "2024-10-03", "Alfa", "raw/alfa/000001/20241003/c.csv"),
            ("ARROZ 1KG", "7", 1.0, None, "Marca", "X", None, None, None, "c", "2024-10-03", "Alfa", "raw/alfa/000002/20241003/c.csv"),
            ("Arroz 1kg", "7", 1.0, None, "Marca", "X", None, None, None, "c", "2024-10-03", "Alfa", "raw/alfa/000003/20241003/c.csv"),
            ("Arroz 1kg", "7", 1.0, None, "Outra", "X", None, None, None, "c", "2024-10-05", "Alfa", "raw/alfa/000001/20241005/c.csv"),
        ],
        "beta": [
            ("a", "a 1 kg", "0,90€ / UN", None, None, None, "beta-market", "20250201_070000", "raw/beta/000001/20250201/beta-c.csv"),
            ("z", "z 1 kg", "5,00€ / UN", None, None, None, "beta-market", "20250201_070000", "raw/beta/000001/20250201/beta-c.csv"),
        ],
        "gama": [
            ("g7", "ARROZ\u00a0 1KG", 0.8, "A", None, None, None, None, None, "[]", None, "gama", "20241001", "raw/gama/000001/20241001/c_20241001.csv"),
        ],
    }
    for retailer, data in rows.items():
        spark.createDataFrame(data, TABLE_SCHEMAS[f"{retailer}_snapshot"]).write.parquet(
            os.path.join(folder, f"{retailer}_snapshot.parquet")
        )
    return folder


def test_listing_positions(spark, root):
    got = {
        (r.snapshot_date.day, r.product_id): (r.rank, r.prev_rank, r.move)
        for r in observations.listing_position_changes(spark, root).collect()
    }
    assert got == {
        (1, "a"): (1, None, None),
        (1, "b"): (2, None, None),
        (1, "c"): (3, None, None),
        (2, "c"): (1, 3, 2),
        (2, "a"): (2, 1, -1),
        (2, "d"): (3, None, None),
    }


def test_beta_sort_order_violations(spark, root):
    got = [(r.snapshot_date.day, r.position, r.product_id, r.price, r.prev_max) for r in observations.beta_sort_order_violations(spark, root).collect()]
    assert sorted(got) == [(2, 2, "a", 1.0, 3.0), (2, 3, "a", 1.0, 3.0), (2, 4, "d", 2.5, 3.0)]


def test_attribute_versions(spark, root):
    got = [
        (r.valid_from.day, r.valid_to.day if r.valid_to else None, r.product_name, r.brand, r.is_current)
        for r in histories.product_attribute_history(spark, root).where("retailer = 'alfa'").orderBy("valid_from").collect()
    ]
    # Day 3 has two upper-case rows against one: the upper-case name wins.
    assert got == [
        (1, 2, "Arroz 1kg", "Marca", False),
        (3, 4, "ARROZ 1KG", "Marca", False),
        (5, None, "Arroz 1kg", "Outra", True),
    ]


def test_observation_origins(spark, root):
    got = {
        (r.retailer, r.product_id, r.snapshot_date.day): (r.price, r.rows, r.origin)
        for r in observations.price_observations(spark, root).where("retailer = 'beta'").collect()
    }
    assert got[("beta", "a", 1)] == (0.9, 2, "both")
    assert got[("beta", "z", 1)] == (5.0, 1, "archive")
    assert got[("beta", "b", 1)] == (2.0, 1, "landed")
    assert got[("beta", "a", 2)] == (1.0, 2, "landed")


def test_cross_retailer_gap_ignores_case_and_spacing(spark, root):
    from shelfprice.plans.archive_reports import cross_retailer_price_gap

    (row,) = cross_retailer_price_gap(spark, root).collect()
    assert (row.name_key, row.sources, row.min_price, row.max_price, row.cheapest) == ("arroz 1kg", 2, 0.8, 1.0, "Gama")
    assert row.gap == pytest.approx(0.25)


def test_pack_size_changes_flag_shrinking_packs(spark, tmp_path):
    from shelfprice.plans.unit_prices import pack_size_changes

    folder = str(tmp_path)
    write_tables(folder, [], [("beta", "c", None)])
    # Made-up archive rows: the same product shrinks from 1 kg to 900 g at one price.
    gama = [
        ("g1", "Arroz 1kg", 2.0, None, None, None, None, None, None, "[]", None, "gama", "20241001", "raw/gama/000001/20241001/c_20241001.csv"),
        ("g1", "Arroz 1kg", 2.0, None, None, None, None, None, None, "[]", None, "gama", "20241002", "raw/gama/000001/20241002/c_20241002.csv"),
        ("g1", "Arroz 900g", 2.0, None, None, None, None, None, None, "[]", None, "gama", "20241003", "raw/gama/000001/20241003/c_20241003.csv"),
    ]
    for retailer, data in (("alfa", []), ("beta", []), ("gama", gama)):
        spark.createDataFrame(data, TABLE_SCHEMAS[f"{retailer}_snapshot"]).write.parquet(
            os.path.join(folder, f"{retailer}_snapshot.parquet")
        )
    (row,) = pack_size_changes(spark, folder).collect()
    assert (row.product_id, row.prev_amount, row.amount, row.price_kept) == ("g1", 1000.0, 900.0, True)
    assert row.prev_date.day == 2 and row.snapshot_date.day == 3
    assert row.unit_price_change == pytest.approx(1000 / 900 - 1)
