"""Physical plans: stay on the JVM, prune columns, never pair all rows."""

from __future__ import annotations

import datetime as dt

import pytest

from dealerlake.plans import cleaning, marts, quality, reports

JOBS = {
    "sales_mart": lambda s, d: marts.sales_mart_from_raw(s, d),
    "aftersales_mart": lambda s, d: marts.aftersales_mart_from_raw(s, d),
    "quality_counts": quality.quality_counts,
    "customer_lifetime_summary": reports.customer_lifetime_summary,
    "vin_ownership_mismatch": reports.vin_ownership_mismatch,
    "service_interval_stats": reports.service_interval_stats,
    "top_serviced_vins_per_year": reports.top_serviced_vins_per_year,
    "service_reminders": reports.service_reminders,
    "repeat_buyers": reports.repeat_buyers,
    "clean_sales": lambda s, d: cleaning.clean_sales_frame(
        s.read.parquet(f"{d}/sales_raw.parquet"), dt.datetime(2026, 12, 31)),
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_pairing_joins(spark, sf0001, name):
    plan = plan_text(JOBS[name](spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_top_k_limits_before_the_shuffle(spark, sf0001):
    df = reports.top_serviced_vins_per_year(spark, sf0001)
    df.collect()
    assert "WindowGroupLimit" in plan_text(df)


def test_mart_scans_read_only_needed_columns(spark, sf0001):
    df = marts.aftersales_mart_from_raw(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    visits_scan = [line for line in plan.split("\n") if "after_sales_raw" in line]
    assert visits_scan, plan
    for unused in ("service_type", "created_at", "model"):
        assert all(unused not in line.split("ReadSchema")[-1] for line in visits_scan), unused
