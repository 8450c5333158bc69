"""Tables that each day's observations are merged into: current prices, price spells and
versions of product attributes.

A run reads only the days that are new or have grown since the last one, and merges
them into the table below ``spark.shelfprice.outputDir``.  Without that setting every run
starts with an empty table, so all days are new.  Merges take days in any order and
take a day twice without harm; so a run that was stopped is simply run again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.runs import merge_runs, runs_of
from ..session import output_path, path_exists, written_table
from ..sources.archive import archive_all
from ..sources.tables import landed_pages
from .observations import KEY, current_prices, daily_attributes, merge_current_prices, price_observations

PRODUCT = ["retailer", "product_id"]
ATTRIBUTES = ["product_name", "brand"]
_SOURCE_DAY = ["retailer", "snapshot_date"]


def source_days(spark: SparkSession, root: str) -> DataFrame:
    """Days of every retailer with the number of rows that their sources hold by now."""
    archive = archive_all(spark, root).where("well_formed").select(*_SOURCE_DAY)
    rows = archive.unionByName(landed_pages(spark, root).select(*_SOURCE_DAY))
    return rows.groupBy(*_SOURCE_DAY).agg(F.count(F.lit(1)).alias("source_rows"))


def merge_new_days(
    spark: SparkSession, root: str, table: str, observed: Callable[[list], DataFrame], merge: Callable[[DataFrame | None, DataFrame], DataFrame]
) -> DataFrame:
    """Merges the days that ``table`` lacks, or has with fewer source rows, and returns it.

    ``observed`` gives the observations of a list of days.  The table is kept by retailer, and
    only those retailers' files are replaced whose days are merged.  Days are recorded
    once they are in the table.
    """
    rows, merged = f"{table}/rows", f"{table}/merged_days"
    days = source_days(spark, root)
    known = path_exists(spark, merged)
    if known:
        days = days.join(spark.read.schema(days.schema).parquet(merged), days.columns, "left_anti")
    days = written_table(days, "new_days")
    pending = [r[0] for r in days.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    new = observed(pending)
    schema = merge(None, new).schema
    stored = spark.read.schema(schema).parquet(rows) if known else None
    if pending or not known:
        retailers = [r[0] for r in days.select("retailer").distinct().collect()]
        (
            merge(stored, new).where(F.col("retailer").isin(retailers))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("retailer").parquet(rows)
        )
        days.write.mode("append").parquet(merged)
    return spark.read.schema(schema).parquet(rows)


def latest_prices_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current price per retailer, store and product, updated by each day's observations."""

    def merge(current: DataFrame | None, days: DataFrame) -> DataFrame:
        return current_prices(days) if current is None else merge_current_prices(current, days)

    observed = lambda days: price_observations(spark, root, days)
    table = merge_new_days(spark, root, output_path(spark, "latest_prices"), observed, merge)
    return table.select(*KEY, "first_seen", "last_seen", "price")


def spells_from(runs: DataFrame) -> DataFrame:
    """Price spells with their first and last day; the last one of a key is open."""
    last = F.max(F.element_at("days", 1)).over(Window.partitionBy(*KEY))
    start = F.element_at("days", 1)
    return runs.select(
        *KEY, start.alias("valid_from"), F.element_at("days", -1).alias("valid_to"), "price",
        F.size("days").alias("observations"), (start == last).alias("is_open"),
    )


def price_spells(spark: SparkSession, root: str) -> DataFrame:
    """Runs of unchanged price per retailer, store and product, extended or closed by each day."""
    observed = lambda days: price_observations(spark, root, days).where(F.col("price").isNotNull())
    merge = _merging_runs(KEY, ["price"])
    return spells_from(merge_new_days(spark, root, output_path(spark, "price_spells"), observed, merge))


def versions_from(runs: DataFrame) -> DataFrame:
    """Versions of attributes; each holds until the day before the next one begins."""
    start = F.element_at("days", 1)
    following = F.lead(start).over(Window.partitionBy(*PRODUCT).orderBy(start))
    return runs.select(
        *PRODUCT, start.alias("valid_from"), F.date_sub(following, 1).alias("valid_to"), *ATTRIBUTES, following.isNull().alias("is_current")
    )


def product_attribute_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of every product's name and brand, the current one closed when a day differs."""
    observed = lambda days: daily_attributes(spark, root, days)
    merge = _merging_runs(PRODUCT, ATTRIBUTES)
    return versions_from(merge_new_days(spark, root, output_path(spark, "product_attributes"), observed, merge))


def _merging_runs(key: list[str], value: list[str]) -> Callable[[DataFrame | None, DataFrame], DataFrame]:
    def merge(current: DataFrame | None, days: DataFrame) -> DataFrame:
        if current is None:
            return runs_of(days, key, value)
        # Read by both the merge and its complement.
        return merge_runs(current, written_table(days, "observed_days"), key, value)

    return merge
