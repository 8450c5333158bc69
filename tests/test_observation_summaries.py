"""Summaries of price observations against the same figures computed with pandas,
and the written CSV reports against the tables they hold."""

import glob
import os

import pandas as pd
import pytest

from shelfprice.plans import archive_reports, observations, unit_prices

DAILY = ["retailer", "product_id", "snapshot_date"]
PRODUCT = ["retailer", "product_id"]


@pytest.fixture(scope="module")
def seen(spark, sf0001):
    return observations.price_observations(spark, sf0001).toPandas()


def _same(got: pd.DataFrame, want: pd.DataFrame, keys: list[str]) -> None:
    got = got.sort_values(keys).reset_index(drop=True)
    want = want.sort_values(keys).reset_index(drop=True)[list(got.columns)]
    assert len(got)
    pd.testing.assert_frame_equal(got, want, check_dtype=False)


def test_price_volatility(spark, sf0001, seen):
    daily = seen.dropna(subset="price").groupby(DAILY, as_index=False).price.min()
    want = daily.groupby(PRODUCT, as_index=False).agg(
        days=("price", "size"), distinct_prices=("price", "nunique"), mean=("price", "mean"), stddev=("price", "std")
    )
    want["cv"] = want["stddev"] / want["mean"]
    _same(observations.price_volatility(spark, sf0001).toPandas(), want, PRODUCT)


def test_product_first_last_seen(spark, sf0001, seen):
    want = seen.groupby(PRODUCT, as_index=False).agg(
        first_seen=("snapshot_date", "min"), last_seen=("snapshot_date", "max"),
        days=("snapshot_date", "nunique"), stores=("store_id", "nunique"),
    )
    _same(observations.product_first_last_seen(spark, sf0001).toPandas(), want, PRODUCT)


def test_store_price_dispersion(spark, sf0001, seen):
    want = seen.dropna(subset="price").groupby(DAILY, as_index=False).agg(
        stores=("store_id", "nunique"), min=("price", "min"), max=("price", "max")
    )
    want = want[want.stores >= 2].assign(spread=lambda d: d["max"] / d["min"] - 1)
    _same(observations.store_price_dispersion(spark, sf0001).toPandas(), want, DAILY)


def test_approximate_products_per_day_are_close(spark, sf0001, seen):
    exact = seen.groupby(["retailer", "snapshot_date"]).product_id.nunique()
    got = observations.approx_distinct_products_per_day(spark, sf0001).toPandas()
    got = got.set_index(["retailer", "snapshot_date"]).products_estimate
    assert set(got.index) == set(exact.index)
    assert ((got - exact).abs() <= 0.05 * exact + 1).all()


def test_csv_reports_are_one_headed_file(spark, sf0001, scratch):
    for name, write, report in (
        ("prices", archive_reports.write_price_summary, archive_reports.price_summary_report),
        ("units", unit_prices.write_unit_price_report, unit_prices.unit_price_report),
    ):
        out = os.path.join(scratch, name)
        write(spark, sf0001, out)
        write(spark, sf0001, out)  # a rerun replaces the file
        (path,) = glob.glob(f"{out}/*.csv")
        want = report(spark, sf0001)
        got = pd.read_csv(path)
        assert list(got.columns) == want.columns and len(got) == want.count()


def test_quarantine_and_clean_rows_are_written(spark, sf0001, scratch):
    archive_reports.write_quarantine(spark, sf0001, scratch)
    bad, clean = spark.read.parquet(f"{scratch}/quarantine"), spark.read.parquet(f"{scratch}/clean")
    assert bad.count() == archive_reports.quarantine_bad_snapshot_rows(spark, sf0001).count() > 0
    assert clean.count() == archive_reports.clean_archive_rows(spark, sf0001).count() > 0
