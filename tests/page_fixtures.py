"""Small listing pages and landed-page tables built by the tests.

All page content here is invented for the tests."""

from __future__ import annotations

import datetime as dt
import html as htmlmod
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq


def alfa_tile(i: int, name: str | None = None, with_json: bool = True, data_src: bool = True) -> str:
    info = {"name": name or f"arroz {i} 1kg", "id": str(100 + i), "price": 1.0 + i, "brand": "B", "category": "C"}
    attr = f' data-product-tile-impression="{htmlmod.escape(json.dumps(info, ensure_ascii=False))}"' if with_json else ""
    src = f' data-src="/i/{i}.jpg"' if data_src else ""
    return (
        f'<div class="product-tile"{attr}><a href="/p/{i}"><img class="ct-tile-image"{src}></a>'
        f'<p class="pwc-tile--quantity">emb. 1 kg</p>'
        f'<div class="pwc-tile--price-secondary"><span>€1,29</span> <span>/kg</span></div></div>'
    )


def alfa_page(tiles: int, total: int | str | None = None, first: int = 0) -> str:
    counter = (
        f'<div class="search-results-products-counter d-flex justify-content-center">{tiles} de {total}</div>'
        if total is not None
        else ""
    )
    return f"<html><body>{counter}<main>{''.join(alfa_tile(first + i) for i in range(tiles))}</main></body></html>"


def beta_card(i: int, price: bool = True) -> str:
    price_html = f'<span class="product-cards_price">{i},95€ / UN</span>' if price else ""
    return (
        f'<div class="product-cards"><a class="product-cards__link" href="https://shop.example/p/item-{i}/">'
        f'<img class="product-cards__image" src="/i/{i}.jpg"><h3 class="product-cards__title"> Item {i} 70 g </h3>'
        f"{price_html}</a></div>"
    )


def beta_page(cards: int, last: int | None = None, first: int = 0, bad: bool = False) -> str:
    pager = "".join(f'<div class="page js-change-page" data-page="{p}"></div>' for p in range(1, (last or 0) + 1))
    body = "".join(beta_card(first + i, price=not (bad and i == 0)) for i in range(cards))
    return f"<html><body>{body}{pager}</body></html>"


def gama_product(i: int, price: str = "2.49", gtm: str | None = None) -> str:
    gtm = gtm if gtm is not None else json.dumps({"item_category": "A", "item_category2": "B"})
    return (
        f'<div class="product" data-pid="{i}"><div class="product-tile" data-urls=\'{{"url":"/p/{i}"}}\' '
        f"data-gtm-new='{gtm}'><div class=\"image-container\"><img src=\"/i/{i}.jpg\"></div>"
        f'<img class="auc-product-labels__icon" alt="bio" title="Biológico">'
        f'<div class="pdp-link"><a> iogurte {i} 4x125g </a></div>'
        f'<div class="auc-product-tile__bazaarvoice--ratings" data-bv-product-id="{i}"></div>'
        f'<span class="value" content="{price}"></span></div></div>'
    )


def gama_page(products: int, first: int = 0, bad: bool = False) -> str:
    body = "".join(gama_product(first + i, price="" if (bad and i == 0) else "2.49") for i in range(products))
    return f"<html><body>{body}</body></html>"


LANDED_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("crawl_id", pa.int64()),
        ("retailer", pa.string()),
        ("store_id", pa.int64()),
        ("category", pa.string()),
        ("snapshot_date", pa.date32()),
        ("page_no", pa.int32()),
        ("url", pa.string()),
        ("status", pa.int32()),
        ("fetched_at", pa.timestamp("us")),
        ("landed_at", pa.timestamp("us")),
        ("html", pa.string()),
    ]
)
CATEGORY_SCHEMA = pa.schema(
    [
        ("category_id", pa.int64()),
        ("retailer", pa.string()),
        ("category", pa.string()),
        ("display_name", pa.string()),
        ("page_size", pa.int32()),
    ]
)

DAY = dt.date(2025, 2, 1)


def page_row(page_id, crawl_id, retailer, category, page_no, html, status=200, minute=0, store=1, day=DAY, late_days=0):
    fetched = dt.datetime.combine(day, dt.time(6, 0)) + dt.timedelta(minutes=minute)
    return {
        "page_id": page_id,
        "crawl_id": crawl_id,
        "retailer": retailer,
        "store_id": store,
        "category": category,
        "snapshot_date": day,
        "page_no": page_no,
        "url": f"https://{retailer}.example/{category}?p={page_no}",
        "status": status if html is not None or status is not None else None,
        "fetched_at": fetched,
        "landed_at": fetched + dt.timedelta(days=late_days, seconds=30),
        "html": html,
    }


def write_tables(root: str, pages: list[dict], categories: list[tuple[str, str, int | None]]) -> str:
    os.makedirs(root, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(pages, schema=LANDED_SCHEMA), os.path.join(root, "landed_pages.parquet"))
    rows = [
        {"category_id": i + 1, "retailer": r, "category": c, "display_name": c.title(), "page_size": sz}
        for i, (r, c, sz) in enumerate(categories)
    ]
    pq.write_table(pa.Table.from_pylist(rows, schema=CATEGORY_SCHEMA), os.path.join(root, "shop_categories.parquet"))
    return root
