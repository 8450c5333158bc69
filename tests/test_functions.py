"""Price text, pack sizes and label lists on hand-made vectors."""

import math

import pytest
from pyspark.sql import functions as F

from shelfprice.functions.packs import corrected_pack_amount, parse_pack_size, standardize_pack_size, unit_price
from shelfprice.functions.prices import clean_price
from shelfprice.functions.text import name_key, parse_label_list

PRICE_VECTORS = [
    ("0,95€ / UN", 0.95),
    ("€1.234,56/kg", 1234.56),
    ("2.49", 2.49),
    ("1.234", 1.234),
    ("1,234.56", 1.23456),
    ("2,49 €", 2.49),
    ("0,58 € / KG", 0.58),
    ("1,2,3", None),
    ("1,99€ un", None),
    ("1d", None),
    ("nan", None),
    ("inf", None),
    ("indisponível", None),
    ("", None),
    (None, None),
    ("  3  ", 3.0),
    ("1e3", 1000.0),
]


def test_clean_price_vectors(spark):
    df = spark.createDataFrame(PRICE_VECTORS, "t string, want double")
    got = df.select("t", "want", clean_price(F.col("t")).alias("got")).collect()
    for row in got:
        if row.want is None:
            assert row.got is None, row
        else:
            assert row.got == pytest.approx(row.want), row


# (name, parsed (value, unit, count), standardised (amount, unit, pieces))
PACK_VECTORS = [
    ("arroz 1kg", (1, "kg", None), (1000, "g", None)),
    ("salada 70 g", (70, "g", None), (70, "g", None)),
    ("azeite 0.75l", (0.75, "l", None), (750, "ml", None)),
    ("champô 250ml", (250, "ml", None), (250, "ml", None)),
    ("iogurte 4x125g", (125, "g", 4), (125, "g", None)),
    ("sumo 3x200ml", (200, "ml", 3), (200, "ml", None)),
    ("cerveja 6x25cl", (25, "cl", 6), (None, None, None)),
    ("vinho 75cl", (None, None, None), (None, None, None)),
    ("película 20mt", (None, "mt", 20), (None, None, None)),
    ("vitamina 500mg", (None, "m", 500), (None, None, None)),
    ("detergente 3l 60 doses", (None, "doses", 60), (None, None, 60)),
    ("luvas 1par", (None, "par", 1), (None, None, 1)),
    ("papel 12 rolos", (None, "rolos", 12), (None, None, 12)),
    ("cápsulas 16 un", (None, "un", 16), (None, None, 16)),
    ("velas 4 units", (None, "un", 4), (None, None, 4)),
    ("ovos 2 dozen", (24, "dozen", 2), (None, None, 2)),
    ("ovos 1 meia dúzia", (12, "meia dúzia", 1), (None, None, 1)),
    ("pack 2 rolos 60 doses", (None, "rolos", 2), (None, None, 2)),
    ("água 1,5l", (5, "l", None), (5000, "ml", None)),
    ("Gaspacho 1 L", (None, None, None), (None, None, None)),
    ("Burguers 2×135 g", (135, "g", None), (135, "g", None)),
    ("cápsulas 16nun", (None, None, None), (None, None, None)),
    ("2 garrafas 750ml", (2, "g", None), (2, "g", None)),
    ("amostra 0g", (0, "g", None), (0, "g", None)),
    ("salada 70 g", (70, "g", None), (70, "g", None)),
    (None, (None, None, None), (None, None, None)),
]


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(b, str):
        return a == b
    return math.isclose(a, b)


def test_pack_size_vectors(spark):
    df = spark.createDataFrame([(n,) for n, _, _ in PACK_VECTORS], "name string")
    parsed = parse_pack_size(F.col("name"))
    out = df.select(
        "name",
        parsed.alias("p"),
        standardize_pack_size(parsed).alias("s"),
    ).collect()
    by_name = {r.name: r for r in out}
    for name, want_p, want_s in PACK_VECTORS:
        row = by_name[name]
        got_p = (row.p["value"], row.p["unit"], row.p["count"])
        got_s = (row.s.amount, row.s.amount_unit, row.s.pieces)
        assert all(_same(g, w) for g, w in zip(got_p, want_p)), (name, got_p)
        assert all(_same(g, w) for g, w in zip(got_s, want_s)), (name, got_s)


CORRECTED_VECTORS = [
    ("iogurte 4x125g", (500, "g", None)),
    ("Burguers 2×135 g", (270, "g", None)),
    ("água 1,5l", (1500, "ml", None)),
    ("Gaspacho 1 L", (1000, "ml", None)),
    ("vinho 75cl", (750, "ml", None)),
    ("cerveja 6x25cl", (1500, "ml", None)),
    ("2 garrafas 750ml", (750, "ml", None)),
    ("vitamina 500mg", (None, None, None)),
    ("ovos 2 dozen", (None, None, 24)),
    ("Massa espiral light Costa Azul meia dúzia", (None, None, 6)),
    ("cápsulas 16 UN", (None, None, 16)),
    ("película 20mt", (None, None, None)),
    ("ARROZ 1KG", (1000, "g", None)),
]


def test_corrected_pack_amounts(spark):
    df = spark.createDataFrame([(n,) for n, _ in CORRECTED_VECTORS], "name string")
    out = {r.name: r.s for r in df.select("name", corrected_pack_amount(F.col("name")).alias("s")).collect()}
    for name, want in CORRECTED_VECTORS:
        got = (out[name].amount, out[name].amount_unit, out[name].pieces)
        assert all(_same(g, w) for g, w in zip(got, want)), (name, got)


def test_unit_price_never_infinite(spark):
    df = spark.createDataFrame([(1.0, 0.0), (2.0, None), (3.0, 1000.0)], "p double, a double")
    got = [r.u for r in df.select(unit_price(F.col("p"), F.col("a")).alias("u")).collect()]
    assert got[0] is None and got[1] is None and got[2] == pytest.approx(0.003)


def test_name_key_and_labels(spark):
    df = spark.createDataFrame(
        [
            ("  Leite  MEIO  gordo ", "[{'alt': 'bio', 'title': 'Biológico'}, {'alt': 'pt', 'title': \"Pão d'Avó\"}]"),
            ("ﬁgo", "[]"),
            ("x", "not a list"),
        ],
        "n string, l string",
    )
    rows = df.select(name_key(F.col("n")).alias("k"), parse_label_list(F.col("l")).alias("labels")).collect()
    assert rows[0].k == "leite meio gordo"
    assert [(x.alt, x.title) for x in rows[0].labels] == [("bio", "Biológico"), ("pt", "Pão d'Avó")]
    assert rows[1].k == "figo" and rows[1].labels == []
    assert rows[2].labels is None


def test_counter_total_default_and_corrected(spark):
    from shelfprice.operators.paging import counter_total

    df = spark.createDataFrame(
        [("216 de 500",), ("216 de 1.234",), ("sem resultados",), (None,), ("0 de 0",), ("9" * 30,)], "t string"
    )
    rows = df.select(counter_total(F.col("t")).alias("d"), counter_total(F.col("t"), corrected=True).alias("c")).collect()
    assert [(r.d, r.c) for r in rows] == [(500, 500), (234, 1234), (None, None), (None, None), (0, 0), (None, None)]
