"""Page parsers on hand-made pages, and the Arrow extraction stage."""

import pyarrow as pa

from shelfprice.operators.extract import PAGES_AT_ONCE, _mapper
from shelfprice.operators.page_parsers import parse_alfa_page, parse_beta_page, parse_gama_page, parse_product_page
from shelfprice.plans import landed_jobs

from .page_fixtures import alfa_page, beta_page, gama_page, gama_product, page_row, write_tables

ALFA_MINIMAL = """
<div class="search-results-products-counter d-flex justify-content-center">216 de 500</div>
<div class="product-tile" data-product-tile-impression="{&quot;name&quot;:&quot;arroz&quot;,&quot;id&quot;:&quot;7&quot;,&quot;price&quot;:1.29,&quot;brand&quot;:&quot;B&quot;,&quot;category&quot;:&quot;C&quot;}">
  <a href="/p/7"><img class="ct-tile-image" data-src="/i/7.jpg"></a>
  <p class="pwc-tile--quantity">emb. 1 kg</p>
  <div class="pwc-tile--price-secondary"><span>€1,29</span> <span>/kg</span></div>
</div>
"""


def test_alfa_minimal_page():
    counter, tiles = parse_alfa_page(ALFA_MINIMAL)
    assert counter == "216 de 500"
    (tile,) = tiles
    assert tile["price"] == 1.29 and tile["price_per_unit"] == "€1,29/kg"
    assert tile["product_id"] == "7" and tile["json_ok"] and tile["image_url"] == "/i/7.jpg"
    assert tile["minimum_quantity"] == "emb. 1 kg" and tile["product_link"] == "/p/7"


def test_alfa_json_cases():
    # Made-up tiles: an apostrophe in the JSON, a missing key, an explicit
    # null, no attribute at all, and broken JSON.
    page = (
        '<div class="product-tile" data-product-tile-impression="{&quot;name&quot;: &quot;O\'Lima&quot;, &quot;id&quot;: &quot;1&quot;, &quot;price&quot;: 2}"></div>'
        '<div class="product-tile" data-product-tile-impression="{&quot;name&quot;: null, &quot;id&quot;: &quot;2&quot;}"></div>'
        '<div class="product-tile"></div>'
        '<div class="product-tile" data-product-tile-impression="{broken"></div>'
        '<div class="product-tile-other"></div>'
    )
    _, tiles = parse_alfa_page(page)
    assert len(tiles) == 4
    assert tiles[0]["product_name"] == "O'Lima" and tiles[0]["brand"] == "" and tiles[0]["price"] == 2.0
    assert tiles[1]["product_name"] is None and tiles[1]["price"] == 0.0 and tiles[1]["json_ok"]
    assert tiles[2]["json_ok"] is False and tiles[2]["product_id"] == "" and tiles[2]["image_url"] == ""
    assert tiles[3]["json_ok"] is False and tiles[3]["price"] == 0.0
    assert tiles[2]["price_per_unit"] is None and tiles[2]["product_link"] == ""


def test_alfa_missing_data_src_loses_page_but_keeps_counter():
    page = alfa_page(2, total=5).replace(' data-src="/i/1.jpg"', "")
    counter, tiles = parse_alfa_page(page)
    assert counter == "2 de 5" and tiles is None


def test_beta_pages():
    pager_found, last, cards = parse_beta_page(beta_page(2, last=3))
    assert pager_found and last == 3 and len(cards) == 2
    assert cards[0]["product_id"] == "item-0" and cards[0]["product_name"] == "Item 0 70 g"
    assert cards[0]["product_rating"] is None
    # The last pager element wins even when it is a "next" link.
    page = beta_page(1).replace("</body>", '<div class="page js-change-page" data-page="5"></div><div class="page js-change-page" data-page="2"></div></body>')
    assert parse_beta_page(page)[1] == 2
    assert parse_beta_page(beta_page(2, last=2, bad=True))[2] is None
    assert parse_beta_page(beta_page(1))[:2] == (False, None)
    assert parse_beta_page(beta_page(1).replace("</body>", '<div class="page js-change-page" data-page="next"></div></body>'))[:2] == (True, None)


def test_gama_pages():
    (product,) = parse_gama_page(gama_page(1))
    assert product["product_price"] == 2.49 and product["product_category3"] is None
    assert product["labels"] == [{"alt": "bio", "title": "Biológico"}] and product["product_promotions"] is None
    assert product["product_name"] == "iogurte 0 4x125g"
    for bad in (gama_page(2, bad=True), gama_product(1, gtm="{not json"), gama_product(1, price="abc")):
        try:
            parse_gama_page(bad)
        except Exception as exc:
            assert type(exc).__name__ == "MissingItem"
        else:
            raise AssertionError("bad page parsed")


def test_product_page():
    page = """
<div class="serving-size"><p>Porção</p><p>100</p></div>
<div class="serving-size--uom"><p>Unidade</p><p>g </p></div>
<div class="nutrients-table">
  <div class="nutrients-row">cabeçalho</div>
  <div class="nutrients-row"><div class="nutriInfo-details">sal</div><div class="nutriInfo-details">0,1</div><div class="nutriInfo-details">g</div></div>
  <div class="nutrients-row"><div class="nutriInfo-details">incompleta</div></div>
  <div class="nutrients-row"><div class="nutriInfo-details"> açúcares </div><div class="nutriInfo-details">&lt;0,5</div><div class="nutriInfo-details">g</div></div>
</div>
<div class="ct-pdp--description-content">
  <p class="mb-0">Origem:</p><p>Portugal</p><p class="mb-0">Origem:</p><div>x</div><p>Espanha</p>
</div>"""
    out = parse_product_page(page)
    assert out["reference_intake"] == "Not found" and out["serving_size"] == "100" and out["serving_unit"] == "g"
    assert [(n["position"], n["nutrient"], n["quantity"]) for n in out["nutrients"]] == [(1, "sal", "0,1"), (3, "açúcares", "<0,5")]
    assert out["sections"] == [{"heading": "Origem", "value": "Portugal"}, {"heading": "Origem", "value": "Espanha"}]
    assert parse_product_page('<div class="serving-size"><p>only</p></div>')["serving_ok"] is False
    assert parse_product_page('<div class="ct-pdp--description-content"><p class="mb-0">A</p></div>')["description_ok"] is False


def test_truncated_and_unrelated_html_never_fail():
    for page in (alfa_page(3, total=3)[:-150], "<html><body><div><p>unrelated", "", "<<<>>>&&&"):
        parse_alfa_page(page)
        parse_beta_page(page)
        try:
            parse_gama_page(page)
        except Exception as exc:
            assert type(exc).__name__ == "MissingItem"
        parse_product_page(page)


def test_extract_jobs_over_table(spark, scratch):
    pages = [
        page_row(1, 1, "alfa", "c", 1, alfa_page(2, total=2)),
        page_row(2, 2, "alfa", "d", 1, alfa_page(2, total=2).replace(' data-src="/i/0.jpg"', "")),
        page_row(3, 3, "alfa", "e", 1, None, status=None),
        page_row(4, 4, "beta", "c", 1, beta_page(3, last=1)),
        page_row(5, 5, "gama", "c", 1, gama_page(2, bad=True)),
        page_row(6, 6, "gama", "d", 1, gama_page(2), status=404),
    ]
    root = write_tables(scratch, pages, [("alfa", "c", 2), ("beta", "c", None), ("gama", "c", 2)])
    tiles = landed_jobs.extract_alfa_tiles(spark, root).collect()
    assert sorted((r.page_id, r.position) for r in tiles) == [(1, 1), (1, 2)]
    assert len(landed_jobs.extract_beta_cards(spark, root).collect()) == 3
    status = {r.page_id: (r.ok, r.products, r.reason) for r in landed_jobs.page_extraction_status(spark, root).collect()}
    assert status == {
        1: (True, 2, None),
        2: (False, None, "bad_content"),
        3: (False, None, "fetch_failed"),
        4: (True, 3, None),
        5: (False, None, "bad_content"),
        6: (False, None, "http_status"),
    }
    totals = {r.page_id: r.total for r in landed_jobs.listing_totals(spark, root).collect()}
    assert totals == {1: 2, 2: 2}


def test_a_large_batch_of_pages_is_parsed_and_handed_on_in_small_parts():
    pages = pa.record_batch({"page_id": list(range(1000)), "html": [beta_page(1)] * 1000})
    parts = list(_mapper("beta", "html")(iter([pages])))
    assert max(part.num_rows for part in parts) <= PAGES_AT_ONCE
    rows = pa.Table.from_batches(parts).to_pylist()
    assert [row["page_id"] for row in rows] == list(range(1000))
    assert all(row["parse_ok"] and len(row["items"]) == 1 for row in rows)
