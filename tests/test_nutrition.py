"""Nutrition jobs against plain Python over the same page parser, on the
sf0.01 product pages."""

import os
import re

import pyarrow.parquet as pq

from shelfprice.operators.page_parsers import parse_product_page
from shelfprice.plans import nutrition


def _pages(root):
    t = pq.read_table(os.path.join(root, "product_pages.parquet")).to_pylist()
    return [r for r in t if r["html"] is not None]


def test_current_records_match_python(spark, sf001):
    best = {}
    for r in _pages(sf001):
        out = parse_product_page(r["html"])
        if not (out["serving_ok"] and out["description_ok"]):
            continue
        key = (r["fetched_at"], r["fetch_id"])
        if r["product_id"] not in best or key > best[r["product_id"]][0]:
            sections = {}
            for s in out["sections"]:
                sections.pop(s["heading"], None)
                sections[s["heading"]] = s["value"]
            nutrients = [(n["nutrient"], n["quantity"], n["unit"]) for n in out["nutrients"]]
            best[r["product_id"]] = (key, r["fetch_id"], out["serving_size"], nutrients, sections)
    got = {r.product_id: r for r in nutrition.nutrition_facts_extract(spark, sf001).collect()}
    assert set(got) == set(best)
    for pid, (_, fetch_id, serving, nutrients, sections) in best.items():
        row = got[pid]
        assert row.fetch_id == fetch_id and row.serving_size == serving
        assert [tuple(n) for n in row.nutrients] == nutrients
        assert dict(row.description) == sections


def test_nutrient_values_match_python(spark, sf001):
    facts = {r.product_id: r for r in nutrition.nutrition_facts_extract(spark, sf001).collect()}
    want = set()
    for pid, row in facts.items():
        seen = {}
        for n in row.nutrients:
            key = " ".join(n.nutrient.split()).lower()
            seen[key] = seen.get(key, 0) + 1
            t = n.quantity.strip()
            bound = t.startswith("<")
            rest = t[1:].strip() if bound else t
            value = float(rest.replace(",", ".")) if re.fullmatch(r"[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)", rest) else None
            want.add((pid, key, seen[key], value, bound, n.unit))
    got = {tuple(r) for r in nutrition.nutrient_values(spark, sf001).collect()}
    assert got == want
