"""Price history operators against brute-force Python on made-up observations."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from shelfprice.operators.runs import merge_runs, runs_of
from shelfprice.plans.histories import spells_from
from shelfprice.plans.observations import (
    KEY,
    current_prices,
    merge_current_prices,
    price_changes_from,
    prior_low_from,
    promotion_flags_from,
)

D0 = dt.date(2025, 1, 1)
SCHEMA = "retailer string, store_id bigint, product_id string, snapshot_date date, price double"


def _observations(seed=7, products=6, days=30):
    rnd = random.Random(seed)
    rows = []
    for p in range(products):
        price = 1.0 + p
        for d in range(days):
            if rnd.random() < 0.3:
                continue
            if rnd.random() < 0.25:
                price = round(price * rnd.choice([0.75, 1.1, 1.0]), 2)
            rows.append(("alfa", 1 + p % 2, f"p{p}", D0 + dt.timedelta(days=d), None if rnd.random() < 0.05 else price))
    return rows


def _spells_brute(rows):
    out = set()
    by_key = {}
    for r in rows:
        if r[4] is not None:
            by_key.setdefault(r[:3], []).append((r[3], r[4]))
    for key, obs in by_key.items():
        obs.sort()
        spells = []
        for d, p in obs:
            if spells and spells[-1][2] == p:
                spells[-1][1] = d
                spells[-1][3] += 1
            else:
                spells.append([d, d, p, 1])
        for i, (a, b, p, n) in enumerate(spells):
            out.add(key + (a, b, p, n, i == len(spells) - 1))
    return out


def test_spells_and_changes(spark):
    rows = _observations()
    df = spark.createDataFrame(rows, SCHEMA).where(F.col("price").isNotNull())
    got = {tuple(r) for r in spells_from(runs_of(df, KEY, ["price"])).collect()}
    assert got == _spells_brute(rows)
    changes = price_changes_from(df).collect()
    brute = []
    by_key = {}
    for r in rows:
        if r[4] is not None:
            by_key.setdefault(r[:3], []).append((r[3], r[4]))
    for key, obs in by_key.items():
        obs.sort()
        for (d0, p0), (d1, p1) in zip(obs, obs[1:]):
            if p0 != p1:
                brute.append(key + (d0, p0, d1, p1))
    assert sorted(tuple(r)[:7] for r in changes) == sorted(brute)


def test_spells_merge_days_in_any_order(spark):
    rows = [r for r in _observations(seed=3, products=4, days=8) if r[4] is not None]
    days = sorted({r[3] for r in rows})
    late = days[:4] + days[5:] + [days[4], days[2]]
    for order in (late, random.Random(2).sample(days, len(days))):
        runs = runs_of(spark.createDataFrame([], SCHEMA), KEY, ["price"])
        for d in order:
            runs = merge_runs(runs, spark.createDataFrame([r for r in rows if r[3] == d], SCHEMA), KEY, ["price"])
            runs = spark.createDataFrame(runs.collect(), runs.schema)
        assert {tuple(r) for r in spells_from(runs).collect()} == _spells_brute(rows)


def test_current_price_merge_is_order_independent(spark):
    rows = _observations(seed=11)
    full = {tuple(r) for r in current_prices(spark.createDataFrame(rows, SCHEMA)).collect()}
    days = sorted({r[3] for r in rows})
    for order in (days, list(reversed(days)), random.Random(5).sample(days, len(days))):
        table = current_prices(spark.createDataFrame([r for r in rows if r[3] == order[0]], SCHEMA))
        for d in order[1:] + order[:2]:  # the first two days merge twice
            table = merge_current_prices(table, spark.createDataFrame([r for r in rows if r[3] == d], SCHEMA))
            table = spark.createDataFrame(table.collect(), table.schema)
        assert {tuple(r) for r in table.collect()} == full


def test_windowed_reference_prices(spark):
    rows = [r for r in _observations(seed=5, days=60) if r[4] is not None]
    df = spark.createDataFrame(rows, SCHEMA)
    flags = {(r.product_id, r.store_id, r.snapshot_date): r for r in promotion_flags_from(df).collect()}
    lows = {(r.product_id, r.store_id, r.snapshot_date): r.prior_low for r in prior_low_from(df).collect()}
    for r in rows:
        key = (r[2], r[1], r[3])
        window28 = [x[4] for x in rows if x[:3] == r[:3] and 1 <= (r[3] - x[3]).days <= 28]
        window30 = [x[4] for x in rows if x[:3] == r[:3] and 1 <= (r[3] - x[3]).days <= 30]
        assert lows[key] == (min(window30) if window30 else None)
        flagged = len(window28) >= 3 and r[4] <= 0.85 * statistics.median(window28)
        assert (key in flags) == flagged, key
        if flagged:
            assert flags[key].reference == pytest.approx(statistics.median(window28))


def test_unit_price_history_is_the_daily_minimum(spark, sf001):
    from shelfprice.plans.unit_prices import unit_price_history, unit_prices_all_retailers

    history = unit_price_history(spark, sf001)
    rows = history.collect()
    assert len({(r.retailer, r.product_id, r.snapshot_date, r.amount_unit) for r in rows}) == len(rows)
    assert all(r.price_per_unit == pytest.approx(r.price / r.amount) for r in rows)
    # Never above the archive's own cheapest row of that product and day.
    archive = (
        unit_prices_all_retailers(spark, sf001)
        .where(F.col("price_per_unit").isNotNull())
        .groupBy("retailer", "product_id", "snapshot_date", "amount_unit")
        .agg(F.min("price_per_unit").alias("m"))
    )
    joined = history.join(archive, ["retailer", "product_id", "snapshot_date", "amount_unit"])
    assert joined.where(F.col("price_per_unit") > F.col("m") + 1e-12).count() == 0
    assert joined.count() == archive.count()


def test_pack_size_changes_are_consistent(spark, sf001):
    from shelfprice.plans.unit_prices import pack_size_changes

    rows = pack_size_changes(spark, sf001).collect()
    for r in rows:
        assert r.prev_date < r.snapshot_date and r.amount != r.prev_amount
        assert r.price_kept == (r.price == r.prev_price)
        expected = (r.price / r.amount) / (r.prev_price / r.prev_amount) - 1
        assert r.unit_price_change == pytest.approx(expected)
