"""Jobs on what shoppers get for their money, against plain Python; all rows here are made up for the tests."""

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from shelfprice.plans import nutrition
from shelfprice.plans import value_for_money as value
from shelfprice.plans.observations import lowest_price_prior_30_days
from shelfprice.sources.tables import merged_snapshot

DAY = dt.date(2025, 3, 1)
LISTED = "retailer string, store_id bigint, snapshot_date date, product_id string, product_name string, price double"


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def test_shrunk_packs(spark):
    rows = [
        ("beta", 1, day(0), "p", "Arroz 1kg", 2.0), ("beta", 2, day(0), "p", "Arroz 1kg", 3.0),
        ("beta", 1, day(1), "p", "Arroz 1000 g", 2.0), ("beta", 1, day(1), "p", "Arroz 1000 g", 2.0),
        ("beta", 1, day(3), "p", "Arroz 900g", 2.0), ("beta", 1, day(4), "p", "Arroz 800g", 1.9), ("beta", 1, day(5), "p", "Arroz 1kg", 5.0),
        # Another unit, no price, no amount, no id, and an amount too large for a number.
        ("beta", 1, day(6), "p", "Arroz 1ml", 9.0), ("beta", 1, day(6), "p", "Arroz 1g", None), ("beta", 1, day(6), "p", "Arroz 0g", 1.0),
        ("beta", 1, day(6), "p", None, 1.0), ("beta", 1, day(6), "", "Arroz 1g", 9.0), ("beta", 1, day(6), None, "Arroz 1g", 9.0),
        ("beta", 1, day(6), "p", "Arroz 1g", float("nan")), ("beta", 1, day(6), "q", "Arroz " + "9" * 400 + "kg", 1.0), ("beta", 1, day(7), "q", "Arroz 1kg", 1.0),
    ]
    found = [tuple(r) for r in value.shrunk_packs(spark.createDataFrame(rows, LISTED)).where("product_id = 'p'").collect()]
    assert found == [("beta", "p", "g", day(3), day(1), 1000.0, 900.0, 2.0, 2.0, pytest.approx(1 / 0.9 - 1))]
    assert value.shrunk_packs(spark.createDataFrame([], LISTED)).collect() == []


def test_shrinkflation_reads_the_weekly_table(spark, sf001):
    found = value.pack_amount_shrinkflation(spark, sf001).collect()
    assert max(r.snapshot_date for r in found) > dt.date(2025, 4, 1)
    assert all(r.amount < r.prev_amount and r.price >= r.prev_price and r.unit_price_change > 0 for r in found)


def test_claimed_discounts(spark):
    texts = {
        "Desconto 25%": 0.25, "12,5 % ou 7.5%": 0.125, "10% e 30 %": 0.3, "1.234,5%": 2.345, "Leve 3 pague 2": None, "%": None, "": None, None: None,
        "9" * 500_000: None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", value.claimed_discount(F.col("text")).alias("claim"))
    assert {r.text: r.claim for r in rows.collect()} == {t: c if c is None else pytest.approx(c) for t, c in texts.items()}


def test_discounts_against_the_prior_low(spark, sf001):
    schema = "retailer string, store_id bigint, product_id string, snapshot_date date, price double, product_promotions string"
    rows = [
        ("gama", 1, "p", day(0), 4.0, None), ("gama", 1, "p", day(5), 3.0, "Desconto 25%"), ("gama", 1, "p", day(5), None, "50%"),
        ("gama", 1, "p", day(6), 6.0, "10%"), ("gama", 2, "p", day(6), 6.0, "10%"), ("gama", 1, "p", day(60), 1.0, "5%"),
        ("gama", 1, "free", day(0), 0.0, None), ("gama", 1, "free", day(1), 1.0, "5%"), ("gama", 1, "unpriced", day(1), None, "5%"), ("gama", 1, None, day(1), 1.0, "5%"),
    ]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in value.checked_discounts(spark.createDataFrame(rows, schema)).collect()}
    assert found == {
        (1, "p", day(5)): (3.0, 4.0, 0.5, 0.25), (1, "p", day(6)): (6.0, 3.0, 0.1, -1.0), (2, "p", day(6)): (6.0, None, 0.1, None),
        (1, "p", day(60)): (1.0, None, 0.05, None), (1, "free", day(1)): (1.0, 0.0, 0.05, None),
    }
    key = ["store_id", "product_id", "snapshot_date", "price", "prior_low"]
    checked = {tuple(r) for r in value.advertised_discount_check(spark, sf001).select(key).collect()}
    lows = lowest_price_prior_30_days(spark, sf001).where("retailer = 'gama'").select(key)
    assert checked and checked <= {tuple(r) for r in lows.collect()}


def test_implied_amounts(spark):
    rows = [
        ("p", "Arroz 1kg", 2.0, "€2,00/kg"), ("p", "Arroz 1kg", 2.0, "€2,00/kg"), ("p", "Arroz 1kg", 3.0, "2,00€/ KG "), ("p", "Arroz 1kg", 1.0, "€0,50/l"),
        ("p", None, 1.0, "€4/kg"), ("q", "Sumo", 1.5, "€1,00/l"), ("q", "Sumo", 1.5, "€1,00/un"), ("q", "Sumo", 0.0, "€1,00/l"), ("q", "Sumo", 1.0, "€0/l"),
        ("q", "Sumo", 1.0, None), ("", "Sumo", 1.0, "€1/l"), (None, "Sumo", 1.0, "€1/l"), ("q", "Sumo", 1.0, "€1/kg/l"),
    ]
    table = spark.createDataFrame(rows, "product_id string, product_name string, price double, price_per_unit string")
    assert {tuple(r) for r in value.implied_amounts(table).collect()} == {
        ("p", "Arroz 1kg", "g", statistics.median([1000.0, 1500.0]), 1000.0, 0.8), ("p", "Arroz 1kg", "ml", 2000.0, None, None),
        ("p", None, "g", 250.0, None, None), ("q", "Sumo", "ml", 1500.0, None, None),
    }


def test_nutrients_for_a_euro(spark, sf001):
    listed = [
        ("alfa", 1, day(0), "p", "Leite 1l", 1.0), ("alfa", 2, day(1), "p", "", 3.0), ("alfa", 1, day(1), "p", None, 2.0), ("alfa", 1, day(2), "p", "Leite 2l", None),
        ("alfa", 1, day(0), "free", "Leite 2l", 0.0), ("alfa", 1, day(0), "unsized", "Leite", 1.0),
    ]
    nutrients = [("p", "sal", 1, 0.5, False, "g"), ("p", "sal", 2, 0.0, False, "mg"), ("p", "fibra", 1, 0.5, True, "g"), ("p", "lípidos", 1, None, False, "g")]
    nutrients += [(p, "sal", 1, 1.0, False, "g") for p in ("free", "unsized", "unknown")]
    table = spark.createDataFrame(nutrients, "product_id string, nutrient_key string, ordinal int, value double, upper_bound boolean, unit string")
    found = {(r.nutrient_key, r.ordinal): (r.product_name, r.price, r.per_euro) for r in value.nutrients_for_a_euro(table, value.products_on_sale(spark.createDataFrame(listed, LISTED))).collect()}
    assert found == {("sal", 1): ("Leite 2l", 2.0, 5.0), ("sal", 2): ("Leite 2l", 2.0, 0.0)}
    assert value.nutrients_per_euro(spark, sf001).where("per_euro >= 0").count() > 0


def test_basket_costs(spark, sf001):
    full = [(food.upper() + f"  bom {2 * amount}{unit}", 2.0) for food, (amount, unit) in value.STAPLES.items()]
    rows = [("alfa", 1, day(0), None, name, price) for name, price in full + [("Arroz 1KG", 0.5), ("Arroz 1l", 0.1), ("Arrozal 9kg", 0.1), (None, 1.0)]]
    rows += [("alfa", 1, day(1), "p", name, price) for name, price in full[2:]] + [("beta", 2, day(0), "p", "Sumo", 1.0), ("beta", 3, day(0), "p", "Leite 1l", 0.0)]
    found = {tuple(r)[:3]: (r.cost, r.missing) for r in value.basket_costs(spark.createDataFrame(rows, LISTED)).collect()}
    assert found == {
        ("alfa", 1, day(0)): (pytest.approx(9.5), []), ("alfa", 1, day(1)): (None, ["arroz", "farinha"]), ("beta", 2, day(0)): (None, sorted(value.STAPLES)),
    }
    costs = value.staple_basket_cost(spark, sf001)
    weekly = merged_snapshot(spark, sf001).where("price > 0 and store_id is not null").select("retailer", "store_id", "snapshot_date").distinct()
    assert weekly.exceptAll(costs.select(weekly.columns)).count() == 0


def test_allergens(spark):
    descriptions = {
        "both": {"Ingredientes": "LEITE  em pó, farinha de trigo. Pode conter soja e leite", "Alergénios": "Casca  rija."},
        "words": {"Ingredientes": "novos, soja1, ovo-branco. pode conter aipo. peixe, pode conter lactose"},
        "empty": {"Ingredientes": ""}, "other": {"Conservação": "leite"}, "none": {},
    }
    table = spark.createDataFrame(list(descriptions.items()), "product_id string, description map<string,string>")
    assert {r.product_id: (r.contains, r.traces) for r in nutrition.allergens_from(table).collect()} == {
        "both": (["gluten", "milk", "nuts"], ["soy"]), "words": (["eggs", "fish"], ["celery", "milk"]), "empty": ([], []), "other": (None, None), "none": (None, None),
    }
