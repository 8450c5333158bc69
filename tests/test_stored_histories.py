"""Stored histories: tables that grow between runs end as if all had been there at once."""

import datetime as dt

import pytest

from shelfprice.plans import histories
from shelfprice.session import OUTPUT_CONF
from shelfprice.sources.tables import TABLE_SCHEMAS

JOBS = [histories.latest_prices_upsert, histories.price_spells, histories.product_attribute_history]


def gama_row(product: str, name: str, price: float | None, day: int, store: int = 1) -> tuple:
    path = f"raw/gama/{store:06d}/202410{day:02d}/c_202410{day:02d}.csv"
    return (product, name, price, None, None, None, None, None, None, "[]", None, "gama", f"202410{day:02d}", path)


def write_archive(spark, folder: str, gama: list[tuple]) -> str:
    rows = {"gama_snapshot": gama, "alfa_snapshot": [], "beta_snapshot": [], "landed_pages": [], "shop_categories": []}
    for name, data in rows.items():
        spark.createDataFrame(data, TABLE_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_new_late_and_grown_days_are_merged(spark, tmp_path, job):
    # Made-up archive: day 3 comes late, and day 5 grows after it was merged.
    first = [gama_row("p", "Arroz", 2.0, d) for d in (1, 2, 4, 5)] + [gama_row("q", "Sal", None, 1)]
    late = [gama_row("p", "ARROZ", 1.5, 3), gama_row("p", "Arroz", 1.8, 5), gama_row("q", "Sal", 0.5, 6, store=2)]
    folders = [write_archive(spark, str(tmp_path / f"in{i}"), rows) for i, rows in enumerate([[], first, first + late])]
    spark.conf.set(OUTPUT_CONF, str(tmp_path / "out"))
    try:
        found = [sorted(job(spark, folder).collect(), key=str) for folder in [*folders, folders[-1]]]
    finally:
        spark.conf.unset(OUTPUT_CONF)
    at_once = sorted(job(spark, folders[-1]).collect(), key=str)
    assert found[0] == [] and found[1] != found[2]
    assert found[2] == found[3] == at_once


def test_versions_and_spells_around_a_late_day(spark, tmp_path):
    rows = [gama_row("p", "Arroz", 2.0, d) for d in (1, 2, 4)] + [gama_row("p", "ARROZ", 1.5, 3)]
    folder = write_archive(spark, str(tmp_path / "in"), rows)
    day = lambda d: dt.date(2024, 10, d)
    versions = {tuple(r)[2:] for r in histories.product_attribute_history(spark, folder).collect()}
    assert versions == {
        (day(1), day(2), "Arroz", None, False), (day(3), day(3), "ARROZ", None, False), (day(4), None, "Arroz", None, True)
    }
    spells = {tuple(r)[3:] for r in histories.price_spells(spark, folder).collect()}
    assert spells == {(day(1), day(2), 2.0, 2, False), (day(3), day(3), 1.5, 1, False), (day(4), day(4), 2.0, 1, True)}
