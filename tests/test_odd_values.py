"""Single odd values, made up for the tests, never stop a job or change other rows."""

import json

from pyspark.sql import functions as F

from shelfprice.functions.packs import corrected_pack_amount
from shelfprice.functions.text import parse_label_list
from shelfprice.operators.name_models import predict_brands, train_brand_dictionary
from shelfprice.operators.page_parsers import parse_alfa_page, parse_beta_page
from shelfprice.plans.observations import price_changes_from
from shelfprice.sources.files import SNAPSHOT_LAYOUTS, read_snapshot_csv


def test_half_a_surrogate_pair_is_replaced():
    tile = json.dumps({"name": "x"}).replace("x", "a\\ud83d")
    _, tiles = parse_alfa_page(f"<div class='product-tile' data-product-tile-impression='{tile}'></div>")
    assert tiles[0]["product_name"] == "a\ufffd"


def test_oversized_page_number_counts_as_none():
    assert parse_beta_page("<div class='x' data-page='99999999999'></div>")[1] is None


def test_labels_keep_escapes_and_length(spark):
    labels = [{"alt": "a\xa0b\n", "title": "l'x \"q\" \\"}, {"alt": "x" * 10_000, "title": "it's"}]
    rows = spark.createDataFrame([(repr(labels),), ("[]",), ("no list",)], "text string")
    found = [r[0] for r in rows.select(parse_label_list(F.col("text"))).collect()]
    assert [r.asDict() for r in found[0]] == labels and found[1:] == [[], None]


def test_volume_packs_come_before_weight_packs(spark):
    names = spark.createDataFrame([("cesta 4x125g e 6x25cl",)], "name string")
    assert names.select(corrected_pack_amount(F.col("name"))["amount"]).first()[0] == 1500


def test_brands_of_many_words_are_learned(spark):
    known = spark.createDataFrame([("Casa da Quinta do Monte",)], "brand string")
    items = spark.createDataFrame([(1, "arroz casa da quinta do monte 1kg")], "id long, name string")
    found = predict_brands(items, ["id"], "name", train_brand_dictionary(known, "brand")).first()
    assert found.label == "Casa da Quinta do Monte"


def test_brands_are_found_in_very_long_names(spark):
    known = spark.createDataFrame([("Casa Boa",), ("Sol",)], "brand string")
    long = " ".join(f"w{i}" for i in range(30_000)) + " CASA boa"
    items = spark.createDataFrame([(1, long), (2, "sol"), (3, None), (4, "")], "id long, name string")
    found = dict(predict_brands(items, ["id"], "name", train_brand_dictionary(known, "brand")).collect())
    assert found == {1: "Casa Boa", 2: "Sol", 3: None, 4: None}


def test_snapshot_paths_are_plain_text(spark, tmp_path):
    folder = tmp_path / "raw" / "beta" / "000001" / "20250101"
    folder.mkdir(parents=True)
    header = ",".join(name for name, _, _ in SNAPSHOT_LAYOUTS["beta"])
    (folder / "beta-pão fresco+.csv").write_text(header + "\n1" + "," * header.count(",") + "\n", encoding="utf-8")
    paths = [r.file_path for r in read_snapshot_csv(spark, str(tmp_path), "beta").select("file_path").collect()]
    assert all(path.endswith("beta-pão fresco+.csv") for path in paths)


def test_price_change_from_zero_has_no_ratio(spark):
    rows = spark.sql("""SELECT 'alfa' retailer, 1L store_id, 'p' product_id, date'2025-01-01' + i snapshot_date,
        double(i) price FROM VALUES (0), (1), (2) AS t(i)""")
    assert [r.change for r in price_changes_from(rows).orderBy("snapshot_date").collect()] == [None, 1.0]
