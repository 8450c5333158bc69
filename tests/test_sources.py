"""CSV archive and HTML file readers: round trips on files the tests write.

All rows here are invented for the tests."""

import csv
import os

from pyspark.sql import types as T

from shelfprice.sources.files import conform, read_html_pages, read_snapshot_csv

from .page_fixtures import gama_page


def _write(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        w.writerows(rows)


def test_snapshot_csv_round_trip(spark, scratch):
    tricky = 'Queijo "Serra", 1,5 kg\nlinha dois  '
    _write(
        os.path.join(scratch, "raw/beta/000001/20241113/beta-mercearia.csv"),
        ["product_id", "product_name", "product_price", "product_image", "product_url", "product_rating", "source", "timestamp"],
        [["queijo-1", tricky, "1.234,56€ / UN", "", "https://x.example/p/queijo-1/", "", "beta-market", "20241113_101010"],
         ["pão-2", "Pão  de Avó 400 gr", "NA", "/i.jpg", "https://x.example/p/pão-2/", "4,3", "beta-market", "20241113_101011"]],
    )
    _write(
        os.path.join(scratch, "raw/gama/000002/20241113/mercearia_20241113.csv"),
        ["product_id", "product_name", "product_price", "product_category", "product_category2", "product_category3",
         "product_image", "product_urls", "product_ratings", "product_labels", "product_promotions", "source", "timestamp"],
        [["30", "Arroz 1kg", "2.49", "A", "B", "", "/i", '{"url": "/p/30"}', "30", "[]", "", "gama", "20241113"]],
    )
    beta = read_snapshot_csv(spark, scratch, "beta").orderBy("product_id").collect()
    assert beta[1].product_name == tricky and beta[1].product_price == "1.234,56€ / UN"
    assert beta[1].product_image is None and beta[1].file_path == "raw/beta/000001/20241113/beta-mercearia.csv"
    assert beta[0].product_price == "NA"
    gama = read_snapshot_csv(spark, scratch, "gama").collect()
    assert gama[0].product_price == 2.49 and gama[0].product_category3 is None


def test_conform_orders_adds_and_drops(spark):
    df = spark.createDataFrame([("x", 1, True)], "b string, a int, extra boolean")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType()), T.StructField("c", T.DoubleType())])
    out = conform(df, schema)
    assert out.schema == schema and out.collect()[0] == (1, "x", None)
    assert conform(df.limit(0), schema).schema == schema


def test_html_files_become_landed_rows(spark, scratch):
    path = os.path.join(scratch, "gama/1/2025-02-01/mercearia/77/2.html")
    os.makedirs(os.path.dirname(path))
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(gama_page(2))
    (row,) = read_html_pages(spark, scratch).collect()
    assert (row.retailer, row.store_id, row.category, row.crawl_id, row.page_no) == ("gama", 1, "mercearia", 77, 2)
    assert "product-tile" in row.html and row.status == 200
