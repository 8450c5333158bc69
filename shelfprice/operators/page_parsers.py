"""Per-page field extraction for the three listing layouts and product pages.

Each parser takes one page's HTML and returns plain Python values; the Spark
stage in ``extract.py`` runs them over Arrow batches.  A required item that is
missing raises :class:`MissingItem`, which makes the whole page unusable
(``parse_ok`` false), exactly as one bad tile loses its page in the crawler.

Layouts (selectors by tag and class token):

* **alfa** – ``div.product-tile`` tiles carrying a JSON impression attribute,
  a results counter, offset paging.
* **beta** – ``div.product-cards`` cards, numbered pager
  ``div[class="page js-change-page"]``.
* **gama** – ``div.product`` blocks with price, category JSON and labels.
"""

from __future__ import annotations

import json
import re

from .html_tree import Node, parse_html


class MissingItem(Exception):
    """A required element, attribute or value is absent or unreadable."""


# Plain decimal or exponent number, the only numeric text accepted.
_NUMBER = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
_INTEGER = re.compile(r"[+-]?[0-9]+")

ALFA_COUNTER_CLASS = "search-results-products-counter d-flex justify-content-center"
BETA_PAGER_CLASS = "page js-change-page"


def _required(value, what: str):
    if value is None:
        raise MissingItem(what)
    return value


def _attr(node: Node | None, name: str, what: str) -> str:
    node = _required(node, what)
    if name not in node.attrs:
        raise MissingItem(f"{what}@{name}")
    return node.attrs[name]


def _json_text(value):
    """A JSON value as text: strings stay, null stays null, others re-encoded."""
    if value is None:
        return None
    text = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    # JSON can hold half a surrogate pair, which is no text; it is replaced.
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _json_double(value):
    if value is None or isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        return float(value) if abs(value) < 1e308 else None
    if isinstance(value, str) and _NUMBER.fullmatch(value.strip()):
        return float(value)
    return None


# ---------------------------------------------------------------- alfa
def parse_alfa_page(html: str):
    """Returns ``(counter_text, tiles)``; ``tiles`` is None for a bad page, while
    the counter is read either way."""
    root = parse_html(html)
    counter = root.find("div", ALFA_COUNTER_CLASS)
    counter_text = counter.text().strip() if counter is not None else None
    try:
        tiles = [_alfa_tile(tile) for tile in root.find_all("div", "product-tile")]
    except MissingItem:
        tiles = None
    return counter_text, tiles


def _alfa_tile(tile: Node) -> dict:
    raw = tile.attrs.get("data-product-tile-impression")
    info = None
    if raw:
        try:
            info = json.loads(raw)
        except ValueError:
            info = None
        if not isinstance(info, dict):
            info = None
    if info is None:
        name = pid = brand = category = ""
        price = 0.0
        json_ok = False
    else:
        name = _json_text(info.get("name", ""))
        pid = _json_text(info.get("id", ""))
        brand = _json_text(info.get("brand", ""))
        category = _json_text(info.get("category", ""))
        price = _json_double(info["price"]) if "price" in info else 0.0
        json_ok = True
    img = tile.find("img", "ct-tile-image")
    image_url = _attr(img, "data-src", "tile image") if img is not None else ""
    secondary = tile.find("div", "pwc-tile--price-secondary")
    quantity = tile.find("p", "pwc-tile--quantity")
    link = tile.find("a", attr="href")
    return {
        "product_id": pid,
        "product_name": name,
        "price": price,
        "brand": brand,
        "product_category": category,
        "json_ok": json_ok,
        "image_url": image_url,
        "price_per_unit": secondary.tight_text() if secondary is not None else None,
        "minimum_quantity": quantity.tight_text() if quantity is not None else None,
        "product_link": link.attrs["href"] if link is not None else "",
    }


# ---------------------------------------------------------------- beta
def _last_segment_but_one(url: str):
    parts = url.split("/")
    return parts[-2] if len(parts) >= 2 else None


def _int_or_none(text: str) -> int | None:
    """The number, if it fits a 32-bit column."""
    digits = text.lstrip("+-").lstrip("0") or "0"
    number = int(digits[:11]) * (-1 if text[0] == "-" else 1)
    return number if -(2**31) <= number < 2**31 else None


def parse_beta_page(html: str):
    """Returns ``(pager_found, last_page, cards)``; ``cards`` is None for a bad
    page, while the pager is read either way."""
    root = parse_html(html)
    pager = root.find_all("div", BETA_PAGER_CLASS)
    last_page = None
    if pager:
        value = pager[-1].attrs.get("data-page")
        if value is not None and _INTEGER.fullmatch(value.strip()):
            last_page = _int_or_none(value.strip())
    try:
        cards = [_beta_card(card) for card in root.find_all("div", "product-cards")]
    except MissingItem:
        cards = None
    return bool(pager), last_page, cards


def _beta_card(card: Node) -> dict:
    url = _attr(card.find("a", "product-cards__link"), "href", "card link")
    title = _required(card.find("h3", "product-cards__title"), "card title")
    price = _required(card.find("span", "product-cards_price"), "card price")
    image = _attr(card.find("img", "product-cards__image"), "src", "card image")
    rating = card.find("div", "bv_text")
    return {
        "product_id": _last_segment_but_one(url),
        "product_name": title.text().strip(),
        "product_price": price.text().strip(),
        "product_image": image,
        "product_url": url,
        "product_rating": rating.text().strip() if rating is not None else None,
    }


# ---------------------------------------------------------------- gama
def parse_gama_page(html: str):
    """Returns the product list; raises MissingItem for a bad page."""
    root = parse_html(html)
    return [_gama_product(p) for p in root.find_all("div", "product")]


def _gama_product(product: Node) -> dict:
    pid = _attr(product, "data-pid", "product id")
    tile = product.find("div", "product-tile")
    urls = _attr(tile, "data-urls", "tile urls")
    link = _required(product.find("div", "pdp-link"), "name block")
    name = _required(link.find("a"), "name link").text().strip()
    content = _attr(product.find("span", "value"), "content", "price").strip()
    if not _NUMBER.fullmatch(content):
        raise MissingItem("price value")
    gtm = _attr(tile, "data-gtm-new", "category json")
    try:
        categories = json.loads(gtm)
    except ValueError as exc:
        raise MissingItem("category json") from exc
    if not isinstance(categories, dict):
        raise MissingItem("category json")
    container = _required(product.find("div", "image-container"), "image block")
    image = _attr(container.find("img"), "src", "image")
    ratings = _attr(
        product.find("div", "auc-product-tile__bazaarvoice--ratings"),
        "data-bv-product-id",
        "ratings",
    )
    labels = [
        {"alt": _attr(img, "alt", "label"), "title": _attr(img, "title", "label")}
        for img in product.find_all("img", "auc-product-labels__icon")
    ]
    promotion = product.find("div", "auc-price__promotion__label")
    return {
        "product_id": pid,
        "product_name": name,
        "product_price": float(content),
        "product_category": _json_text(categories.get("item_category")),
        "product_category2": _json_text(categories.get("item_category2")),
        "product_category3": _json_text(categories.get("item_category3")),
        "product_image": image,
        "product_urls": urls,
        "product_ratings": ratings,
        "labels": labels,
        "product_promotions": promotion.text().strip() if promotion is not None else None,
    }


# ---------------------------------------------------------------- product page
SERVING_BLOCKS = (
    ("reference_intake", "daily-value-intake-reference"),
    ("serving_size", "serving-size"),
    ("serving_unit", "serving-size--uom"),
)
NOT_FOUND = "Not found"


def parse_product_page(html: str) -> dict:
    """Serving info, nutrient rows and description sections of one product page.

    Each part succeeds or fails on its own: ``serving_ok`` is false when a
    serving block has fewer than two ``p``; ``description_ok`` is false when a
    heading has no following sibling ``p``.
    """
    root = parse_html(html)
    out: dict = {"serving_ok": True}
    for field, cls in SERVING_BLOCKS:
        block = root.find("div", cls)
        if block is None:
            out[field] = NOT_FOUND
            continue
        paragraphs = block.find_all("p")
        if len(paragraphs) < 2:
            out["serving_ok"] = False
            out[field] = None
        else:
            out[field] = paragraphs[1].tight_text()
    if not out["serving_ok"]:
        for field, _ in SERVING_BLOCKS:
            out[field] = None

    nutrients = []
    table = root.find("div", "nutrients-table")
    if table is not None:
        for position, row in enumerate(table.find_all("div", "nutrients-row")):
            if position == 0:
                continue
            cells = row.find_all("div", "nutriInfo-details")
            if len(cells) == 3:
                nutrients.append(
                    {
                        "position": position,
                        "nutrient": cells[0].tight_text(),
                        "quantity": cells[1].tight_text(),
                        "unit": cells[2].tight_text(),
                    }
                )
    out["nutrients"] = nutrients

    sections = []
    out["description_ok"] = True
    content = root.find("div", "ct-pdp--description-content")
    if content is not None:
        for heading in content.find_all("p", "mb-0"):
            value = heading.next_sibling("p")
            if value is None:
                out["description_ok"] = False
                sections = None
                break
            sections.append(
                {"heading": heading.tight_text().replace(":", ""), "value": value.tight_text()}
            )
    out["sections"] = sections
    return out
