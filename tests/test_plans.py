"""Physical-plan checks: Python only where it is needed, filters pushed to
the scan, and no keyed shuffle in per-row jobs."""

import re

from shelfprice.plans import archive_reports, landed_jobs, unit_prices

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_price_and_pack_jobs_stay_native(spark, sf001):
    for job in (
        unit_prices.unit_prices_all_retailers,
        unit_prices.unit_prices_corrected,
        unit_prices.standardize_pack_sizes,
        archive_reports.clean_price_text,
        archive_reports.describe_prices,
        archive_reports.quarantine_bad_snapshot_rows,
    ):
        plan = _plan(job(spark, sf001))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_unit_price_job_has_no_keyed_shuffle(spark, sf001):
    plan = _plan(unit_prices.unit_prices_all_retailers(spark, sf001))
    assert not re.findall(r"Exchange (\w+)", plan)


def test_ingestion_parses_once_and_pushes_the_retailer_filter(spark, sf001):
    df = landed_jobs.ingest_beta_listings(spark, sf001)
    plan = _plan(df)
    assert plan.count("MapInArrow") == 1
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "EqualTo(retailer,beta)" in formatted
    # The html column is read for parsing but never shuffled by key: every
    # hash exchange sits above the Arrow stage.
    above, _, below = plan.partition("MapInArrow")
    assert "hashpartitioning" not in below
