"""Approximate jobs against exact answers on the sf0.01 tables."""

import bisect

from pyspark.sql import functions as F

from shelfprice.plans import observations, unit_prices
from shelfprice.sources.tables import snapshot


def test_distinct_products_within_five_percent(spark, sf001):
    estimate = {
        (r.retailer, r.snapshot_date): r.products_estimate
        for r in observations.approx_distinct_products_per_day(spark, sf001).collect()
    }
    exact = (
        observations.price_observations(spark, sf001)
        .groupBy("retailer", "snapshot_date")
        .agg(F.count_distinct("product_id").alias("n"))
        .collect()
    )
    assert len(exact) == len(estimate)
    for r in exact:
        assert abs(estimate[(r.retailer, r.snapshot_date)] - r.n) <= 0.05 * r.n


def test_unit_price_quantile_ranks(spark, sf001):
    approx = {(r.source, r.category, r.amount_unit): r for r in unit_prices.approx_unit_price_quantiles(spark, sf001).collect()}
    values = {}
    for r in unit_prices.unit_prices_all_retailers(spark, sf001).where("price_per_unit IS NOT NULL").collect():
        values.setdefault((r.source, r.category, r.amount_unit), []).append(r.price_per_unit)
    assert set(values) == set(approx)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        row = approx[key]
        assert row.n == n
        for p, got in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            lo, hi = bisect.bisect_left(vals, got), bisect.bisect_right(vals, got)
            # Some rank held by the value lies within 1% of n of the target.
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n, (key, p, got)


def test_heavy_brands_thresholds(spark, sf001):
    reported = {(r.cgid, r.brand): r.share_estimate for r in unit_prices.approx_heavy_brands(spark, sf001).collect()}
    rows = snapshot(spark, sf001, "alfa").where("brand IS NOT NULL").groupBy("cgid", "brand").count().collect()
    totals = {}
    for r in rows:
        totals[r.cgid] = totals.get(r.cgid, 0) + r["count"]
    for r in rows:
        share = r["count"] / totals[r.cgid]
        key = (r.cgid, r.brand)
        if share >= 0.05:
            assert key in reported and abs(reported[key] - share) <= 0.005
        if share < 0.04:
            assert key not in reported
