"""The one Python stage: parse landed HTML pages inside Spark tasks.

Pages go through ``mapInArrow`` in Arrow batches.  The stage keeps every input
column except ``html`` and appends what the page holds, so empty and failed
pages stay visible to the paging logic:

* ``parse_ok`` – true when every required item was found (null without html);
* ``items`` – the page's products in document order (null when not parse_ok);
* alfa adds ``counter_text`` (the results counter), beta adds ``pager_found``
  and ``last_page``.

Select only the columns you need before calling: the optimiser cannot prune
columns through a Python stage.  Typing, JSON flattening and filtering happen
afterwards in native expressions.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ..session import ship_package, spread_rows
from .page_parsers import MissingItem, parse_alfa_page, parse_beta_page, parse_gama_page, parse_product_page

S = T.StringType()

#: Pages parsed before their rows are handed on, so that a task holds the products of
#: a few pages only, however many pages an Arrow batch brings.
PAGES_AT_ONCE = 32

ALFA_TILE = T.StructType(
    [
        T.StructField("product_id", S),
        T.StructField("product_name", S),
        T.StructField("price", T.DoubleType()),
        T.StructField("brand", S),
        T.StructField("product_category", S),
        T.StructField("json_ok", T.BooleanType()),
        T.StructField("image_url", S),
        T.StructField("price_per_unit", S),
        T.StructField("minimum_quantity", S),
        T.StructField("product_link", S),
    ]
)
BETA_CARD = T.StructType(
    [
        T.StructField(n, S)
        for n in ("product_id", "product_name", "product_price", "product_image", "product_url", "product_rating")
    ]
)
LABEL = T.StructType([T.StructField("alt", S), T.StructField("title", S)])
GAMA_PRODUCT = T.StructType(
    [
        T.StructField("product_id", S),
        T.StructField("product_name", S),
        T.StructField("product_price", T.DoubleType()),
        T.StructField("product_category", S),
        T.StructField("product_category2", S),
        T.StructField("product_category3", S),
        T.StructField("product_image", S),
        T.StructField("product_urls", S),
        T.StructField("product_ratings", S),
        T.StructField("labels", T.ArrayType(LABEL)),
        T.StructField("product_promotions", S),
    ]
)
NUTRIENT = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("nutrient", S),
        T.StructField("quantity", S),
        T.StructField("unit", S),
    ]
)
SECTION = T.StructType([T.StructField("heading", S), T.StructField("value", S)])

LAYOUT_FIELDS = {
    "alfa": [
        T.StructField("parse_ok", T.BooleanType()),
        T.StructField("counter_text", S),
        T.StructField("items", T.ArrayType(ALFA_TILE)),
    ],
    "beta": [
        T.StructField("parse_ok", T.BooleanType()),
        T.StructField("pager_found", T.BooleanType()),
        T.StructField("last_page", T.IntegerType()),
        T.StructField("items", T.ArrayType(BETA_CARD)),
    ],
    "gama": [
        T.StructField("parse_ok", T.BooleanType()),
        T.StructField("items", T.ArrayType(GAMA_PRODUCT)),
    ],
    "product": [
        T.StructField("serving_ok", T.BooleanType()),
        T.StructField("reference_intake", S),
        T.StructField("serving_size", S),
        T.StructField("serving_unit", S),
        T.StructField("nutrients", T.ArrayType(NUTRIENT)),
        T.StructField("description_ok", T.BooleanType()),
        T.StructField("sections", T.ArrayType(SECTION)),
    ],
}

_A_STR = pa.string()
_ARROW_LABEL = pa.struct([("alt", _A_STR), ("title", _A_STR)])


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.StringType):
        return _A_STR
    if isinstance(dt, T.DoubleType):
        return pa.float64()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    if isinstance(dt, T.StructType):
        return pa.struct([(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    raise TypeError(f"no Arrow mapping for {dt}")


def _parse_listing(layout: str, html: str | None) -> dict:
    if html is None:
        return {}
    if layout == "alfa":
        counter, tiles = parse_alfa_page(html)
        return {"parse_ok": tiles is not None, "counter_text": counter, "items": tiles}
    if layout == "beta":
        pager_found, last_page, cards = parse_beta_page(html)
        return {
            "parse_ok": cards is not None,
            "pager_found": pager_found,
            "last_page": last_page,
            "items": cards,
        }
    if layout == "gama":
        try:
            products = parse_gama_page(html)
        except MissingItem:
            return {"parse_ok": False, "items": None}
        return {"parse_ok": True, "items": products}
    return parse_product_page(html)


def _mapper(layout: str, html_column: str):
    fields = LAYOUT_FIELDS[layout]
    arrow_fields = [(f.name, _arrow_type(f.dataType)) for f in fields]

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                yield parse(batch.slice(start, PAGES_AT_ONCE))

    def parse(pages):
        names = pages.schema.names
        html = pages.column(names.index(html_column)).to_pylist()
        parsed = [_parse_listing(layout, h) for h in html]
        kept = [(n, pages.column(i)) for i, n in enumerate(names) if n != html_column]
        extra = [
            (name, pa.array([p.get(name) for p in parsed], type=atype))
            for name, atype in arrow_fields
        ]
        columns = kept + extra
        return pa.RecordBatch.from_arrays([c for _, c in columns], names=[n for n, _ in columns])

    return run


def extract_pages(df: DataFrame, layout: str, html_column: str = "html") -> DataFrame:
    """Parse every row's ``html`` with the given layout (alfa, beta, gama or
    product) and append the extracted fields; all other columns pass through."""
    ship_package(df.sparkSession)
    df = spread_rows(df)
    kept = [f for f in df.schema.fields if f.name != html_column]
    schema = T.StructType(kept + LAYOUT_FIELDS[layout])
    return df.mapInArrow(_mapper(layout, html_column), schema)
