"""Name-learned models: held-out accuracy on the sf0.01 tables, and the
brand-span rule on made-up names."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfprice.operators.name_models import brand_span
from shelfprice.plans import name_models
from shelfprice.plans.landed_jobs import all_ingested
from shelfprice.sources.tables import snapshot


def test_brand_span_vectors(spark):
    names = [
        ("Papel higiénico tradicional Encosta 2 dozen", "Encosta"),
        ("Feijão encarnado light Três Pinheiros 2 dozen", "Três Pinheiros"),
        ("Massa espiral light Costa Azul meia dúzia", "Costa Azul"),
        ("Vinho tinto Alfa 2 garrafas 750ml", "Alfa"),
        ("Massa espiral familiar O'Lima 9x15kg", "O'Lima"),
        ("arroz agulha", None),
        ("Arroz", None),
    ]
    df = spark.createDataFrame(names, "n string, want string")
    for r in df.select("want", brand_span(F.col("n")).alias("got")).collect():
        assert r.got == r.want


def test_brand_held_out_accuracy(spark, sf001):
    predicted = name_models.brand_from_name(spark, sf001).where("retailer = 'alfa'")
    alfa = snapshot(spark, sf001, "alfa").where(F.col("brand").isNotNull() & F.col("product_id").rlike("[05]$"))
    counts = alfa.groupBy("product_id", "brand").count()
    w = Window.partitionBy("product_id").orderBy(F.desc("count"), "brand")
    truth = counts.withColumn("r", F.row_number().over(w)).where("r = 1")
    joined = predicted.join(truth, "product_id")
    accuracy = joined.agg(F.avg((F.col("predicted_brand") == F.col("brand")).cast("double"))).first()[0]
    assert joined.count() > 0 and accuracy >= 0.9


def test_category_classifier_beats_majority(spark, sf001):
    predicted = name_models.category_classifier_from_names(spark, sf001)
    landed = all_ingested(spark, sf001, ["retailer", "product_id", "category"]).distinct()
    right = predicted.join(landed, ["retailer", "product_id"]).groupBy("retailer", "product_id").agg(
        F.max((F.col("predicted_category") == F.col("category")).cast("int")).alias("ok")
    )
    accuracy = right.agg(F.avg("ok")).first()[0]
    products = landed.select("retailer", "product_id").distinct().count()
    majority = landed.groupBy("category").count().agg(F.max("count")).first()[0] / products
    assert predicted.count() == products
    assert accuracy >= majority + 0.2
