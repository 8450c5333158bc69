"""Comparisons between retailers against direct solutions, on products made up for the tests."""

import collections
import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfprice.operators import ridge
from shelfprice.plans.comparisons import price_levels, similar_categories

PRICES = "snapshot_date date, amount_unit string, source string, product_name string, price_per_unit double"
DAY = dt.date(2025, 1, 1)


def priced_rows(seed: int = 4) -> list[tuple]:
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["Água", "ARROZ"]
    rows = []
    for source, level in (("A", 0.0), ("B", 0.3), ("C", -0.2)):
        for _ in range(300):
            picked = draw.sample(words, draw.choice([1, 2, 3, 5, 9]))
            price = math.exp(level + sum(len(w) * 0.1 for w in picked) + draw.gauss(0, 0.2))
            rows.append((DAY, draw.choice(["g", "g", "ml"]), source, "  ".join(picked), price))
    return rows + rows[:40]


def direct(rows: list[tuple]) -> dict:
    """Indexes from the full normal equations."""
    found = {}
    for unit in {r[1] for r in rows}:
        mine = [r for r in rows if r[1] == unit]
        sources = sorted({r[2] for r in mine})
        texts = [set(r[3].casefold().split()) for r in mine]
        words = sorted(set().union(*texts))
        design = np.array([[r[2] == s for s in sources] + [w in t for w in words] for r, t in zip(mine, texts)], float)
        penalty = np.diag([0.0] * len(sources) + [1.0] * len(words))
        level = np.linalg.solve(design.T @ design + penalty, design.T @ np.log([r[4] for r in mine]))[: len(sources)]
        for source, value in zip(sources, level):
            found[unit, source] = (sum(r[2] == source for r in mine), 100 * math.exp(value - level.mean()))
    return found


@pytest.mark.parametrize("in_pairs", [60, 4])
def test_price_levels_equal_the_direct_solution(spark, monkeypatch, in_pairs):
    monkeypatch.setattr(ridge, "WORDS_IN_PAIRS", in_pairs)
    rows = priced_rows() + [(DAY, "g", "A", " ".join(f"long{i}" for i in range(3000)), 2.0), (DAY, "g", "B", " ", 1.5)]
    odd = [(DAY, "g", "A", "w1", 0.0), (DAY, "g", "A", "w1", None), (DAY, "g", "A", None, 3.0), (DAY, "g", "A", "w2", float("inf"))]
    table = spark.createDataFrame(rows + odd, PRICES)
    expected = direct(rows)
    for factor in (1, 1000):
        found = price_levels(table.withColumn("price_per_unit", F.col("price_per_unit") * factor)).collect()
        assert len(found) == len(expected)
        for r in found:
            count, index = expected[r.amount_unit, r.source]
            assert r.rows == count and r["index"] == pytest.approx(index, rel=1e-6)


def brute_similar(rows: list[tuple]) -> dict:
    products = collections.defaultdict(lambda: collections.defaultdict(set))
    for retailer, category, product, name in rows:
        if product and name is not None:
            products[retailer, category][""].add(product)
            for word in name.casefold().split():
                products[retailer, category][word].add(product)
    holders = collections.Counter(w for words in products.values() for w in words)
    weight = {
        c: {w: len(p) * math.log(len(products) / holders[w]) for w, p in words.items() if w} for c, words in products.items()
    }
    length = {c: math.sqrt(sum(v * v for v in w.values())) for c, w in weight.items()}
    found = {}
    for c in products:
        for other in {r for r, _ in products} - {c[0]}:
            scored = []
            for d in (d for d in products if d[0] == other):
                dot = sum(v * weight[d].get(w, 0) for w, v in weight[c].items())
                scored.append((-round(dot / (length[c] * length[d]), 12) if length[c] and length[d] else 0.0, d[1]))
            found[(*c, other)] = (min(scored)[1], -min(scored)[0])
    return found


def test_similar_categories_equal_comparing_all(spark):
    draw = random.Random(8)
    themes = {"leite": ["leite", "gordo", "magro"], "pão": ["pão", "forma"], "arroz": ["arroz", "agulha", "basmati"]}
    rows = []
    for retailer in ("alfa", "beta", "gama"):
        for theme, words in themes.items():
            for i in range(12):
                name = " ".join([draw.choice(words).upper(), draw.choice(["1kg", "500g"]), "marca"])
                rows.append((retailer, f"{retailer}-{theme}", f"{theme}{i}", name))
    # Two equal categories, one with a common word only, one without words.
    rows += [("beta", f"twin{i}", "p", "Leite gordo") for i in range(2)]
    rows += [("gama", "common", "q", "marca"), ("gama", "blank", "r", " "), ("gama", "none", "", "x"), ("gama", "none", "s", None)]
    table = spark.createDataFrame(rows + rows[:20], "retailer string, category string, product_id string, product_name string")
    found = {tuple(r)[:3]: (r.other_category, r.similarity) for r in similar_categories(table).collect()}
    expected = brute_similar(rows)
    assert found.keys() == expected.keys()
    for key, (category, similarity) in expected.items():
        assert found[key][0] == category and found[key][1] == pytest.approx(similarity, abs=1e-9)
    same = table.where("retailer = 'alfa'").withColumn("category", F.lit("only"))
    assert similar_categories(same).count() == 0
    both = same.unionByName(same.withColumn("retailer", F.lit("beta")))
    assert [r.similarity for r in similar_categories(both).collect()] == [0.0, 0.0]
